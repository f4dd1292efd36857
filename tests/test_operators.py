"""Compare the generic operators with brute-force results on their unsplit and split code paths."""

import random
import time
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgersieve import session
from ledgersieve.functions.literals import literal
from ledgersieve.functions.times import WindowFrame
from ledgersieve.operators.concurrency import once, run_concurrently
from ledgersieve.operators.ordered import (
    BOOKING_ORDER,
    OrderedGroups,
    add_frame_min_max,
)
from ledgersieve.operators.partners import (
    filter_with_larger_match,
    filter_with_smaller_match,
)
from ledgersieve.operators.relational import (
    collect_bounded,
    join_lookup,
    filter_by_group_aggregates,
)
from ledgersieve.operators.staging import short_lived_stages, stage, stage_with_metrics
from ledgersieve.operators.substrings import TokenSearch
from ledgersieve.sources import files
from tests.rows import TICK, configured

SPAN = timedelta(seconds=3)
FRAMES = [
    WindowFrame.after(SPAN),
    WindowFrame.before(SPAN),
    WindowFrame.opening(SPAN),
    WindowFrame.trailing(SPAN),
]


@pytest.fixture(params=[10_000, 25], ids=["whole", "split"])
def group_limit(spark, request):
    with configured(spark, {session.MAX_GROUP_ROWS: request.param}):
        yield request.param


@pytest.fixture(scope="module")
def timeline(spark):
    """Return entries around the Unix epoch with many tied timestamps and one hot key."""
    rng = random.Random(1)
    rows = [
        (
            entry_id,
            rng.choice(["hot"] * 8 + [None] * 3 + ["a", "b"]),
            datetime(1970, 1, 1)
            + timedelta(0, rng.randint(-9, 9), rng.choice([0, 0, 1])),
            rng.choice(
                [None, *(Decimal(rng.randint(0, 40)).scaleb(-2) for _ in range(9))]
            ),
        )
        for entry_id in range(260)
    ]
    schema = "entry_id bigint, key string, ts timestamp_ntz, amount decimal(18,2)"
    return stage(spark.createDataFrame(rows, schema))


def get_rows_in_frame(row, rows, frame):
    return [
        other
        for other in rows
        if other.key == row.key
        and frame.first <= (other.ts - row.ts) // TICK <= frame.last
        and not (
            frame.stops_at_entry and (other.ts, other.entry_id) > (row.ts, row.entry_id)
        )
    ]


@pytest.mark.parametrize("frame", FRAMES)
def test_frame_sums(timeline, group_limit, frame):
    groups = OrderedGroups.of(timeline, ["key"])
    assert (groups.oversized is not None) == (group_limit == 25)
    rows = groups.sums(frame, n="1", value="amount").rows.collect()
    assert len(rows) == 260
    for row in rows:
        frame_rows = get_rows_in_frame(row, rows, frame)
        assert (row.n, row.value) == (
            len(frame_rows),
            sum(r.amount or 0 for r in frame_rows),
        )


def test_running_aggregates_lag_and_group_aggregates(timeline, group_limit):
    groups = (
        OrderedGroups.of(timeline, ["key"])
        .running(BOOKING_ORDER, place=("sum", "1"), peak=("max", "amount"))
        .previous(BOOKING_ORDER, last_amount="amount")
        .overall(size="count(1)")
    )
    rows_by_key = defaultdict(list)
    for row in sorted(groups.rows.collect(), key=lambda row: (row.ts, row.entry_id)):
        rows_by_key[row.key].append(row)
    assert sum(map(len, rows_by_key.values())) == 260
    for rows in rows_by_key.values():
        for row_number, row in enumerate(rows, start=1):
            amounts = [
                other.amount for other in rows[:row_number] if other.amount is not None
            ]
            assert (row.place, row.size, row.peak) == (
                row_number,
                len(rows),
                max(amounts, default=None),
            )
            assert row.last_amount == (
                rows[row_number - 2].amount if row_number > 1 else None
            )


def test_all_groups_are_split_when_too_many_are_oversized(spark):
    df = spark.range(3_500).selectExpr("id", "id % 1200 AS key")
    with configured(spark, {session.MAX_GROUP_ROWS: 2}):
        groups = OrderedGroups.of(df, ["key"])
    assert groups.fitting.isEmpty() and groups.oversized.count() == 3_500


def test_group_with_identical_timestamps_is_split_across_partitions(spark):
    df = spark.range(30_000).selectExpr(
        "id AS entry_id", "'hot' AS key", "TIMESTAMP_NTZ '2025-01-01' AS ts"
    )
    conf = {
        session.MAX_GROUP_ROWS: 1_000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, conf):
        result_df = (
            OrderedGroups.of(df, ["key"]).sums(WindowFrame.opening(SPAN), n="1").rows
        )
        counts_df = (
            result_df.selectExpr("spark_partition_id() AS task", "n")
            .groupBy("task", "n")
            .count()
        )
        partition_counts = counts_df.collect()
    assert {row.n for row in partition_counts} == {30_000}
    assert max(row["count"] for row in partition_counts) < 2_000


@pytest.mark.parametrize("frame", FRAMES[:3])
def test_frame_min_max(timeline, group_limit, frame):
    values_df = timeline.selectExpr("key", "ts", "amount AS value")
    actual = add_frame_min_max(timeline, values_df, ["key"], frame).collect()
    rows = timeline.collect()
    amounts_by_entry = {
        row.entry_id: [
            r.amount
            for r in get_rows_in_frame(row, rows, frame)
            if r.amount is not None
        ]
        for row in rows
    }
    assert {row.entry_id: (row.lowest, row.highest) for row in actual} == {
        entry_id: (min(values), max(values))
        for entry_id, values in amounts_by_entry.items()
        if values
    }


@pytest.mark.parametrize(
    "ratio", [Decimal(text) for text in ("0", "0.1", "0.5", "0.93", "1")]
)
def test_smaller_and_larger_match_filters(timeline, ratio):
    entries_df = timeline.where("amount IS NOT NULL")
    frame = WindowFrame.after(timedelta(seconds=1))
    rows = entries_df.collect()

    def semi_join(predicate):
        return [
            r
            for r in rows
            if any(
                predicate(r.amount, other.amount)
                for other in get_rows_in_frame(r, rows, frame)
            )
        ]

    with_smaller = filter_with_smaller_match(
        entries_df, entries_df, ["key"], frame, ratio
    ).collect()
    with_larger = filter_with_larger_match(
        entries_df, entries_df, ["key"], frame, ratio
    ).collect()
    assert sorted(with_smaller) == sorted(
        semi_join(lambda left, right: ratio * left <= right <= left)
    )
    assert sorted(with_larger) == sorted(
        semi_join(lambda left, right: ratio * right <= left <= right)
    )


@pytest.mark.parametrize("budget", [1_000, 20, 6], ids=["whole", "stems", "lengths"])
@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    tokens=st.lists(
        st.text("ab\\.é😀\n", min_size=1, max_size=6), min_size=8, max_size=20
    ),
    texts=st.lists(
        st.none() | st.text("abA\\.é😀\n\0", max_size=30), min_size=20, max_size=40
    ),
)
def test_token_search(spark, budget, tokens, texts):
    tokens = [*tokens, "ab.ab.", "éab", "😀b", ".a", "\\"]
    texts = [*texts, "z" * 20_000 + tokens[0]]
    texts_df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    with configured(spark, {session.MAX_BROADCAST_CHARS: budget}):
        search = TokenSearch(
            spark.createDataFrame([(token,) for token in tokens], "token string")
        )
    expected = {
        (n, t) for n, text in enumerate(texts) for t in tokens if t in (text or "")
    }
    assert sorted(map(tuple, search.matches(texts_df, "text").collect())) == sorted(
        expected
    )
    match_flags = dict(
        search.mark(texts_df, "text", "id", "found").select("id", "found").collect()
    )
    assert match_flags == {
        n: any(n == text_id for text_id, _ in expected) for n in range(len(texts))
    }


@pytest.mark.parametrize("shortfall", [10, 100])
def test_token_search_over_broadcast_limit_filters_before_shuffle(spark, shortfall):
    """References share a prefix, so prefix matching alone would filter out almost nothing."""
    references_df = spark.range(100_000).selectExpr(
        "id", "'REP-' || lpad(id * 7, 10, '0') AS token"
    )
    with configured(spark, {session.MAX_BROADCAST_CHARS: 1_000 * 14 // shortfall}):
        search = TokenSearch(references_df.where("id % 100 = 0"))
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    texts_df = references_df.selectExpr("id", "'paid|' || token || '|ok' AS text")
    assert (
        1_000 <= texts_df.select(F.explode(search.candidates("text"))).count() < 1_050
    )
    flagged_df = search.mark(
        texts_df.mapInArrow(count_rows, texts_df.schema), "text", "id", "found"
    )
    assert (
        flagged_df.where("found = (id % 100 = 0)").count()
        == rows_evaluated.value
        == 100_000
    )


def test_group_aggregate_lookup_uses_skew_join_for_hot_key(spark, capsys):
    df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with configured(spark, skew_join_conf):
        joined_df = filter_by_group_aggregates(df, ["key"], "size > 0", size="count(1)")
        totals_df = joined_df.groupBy("size").sum("id")
        assert len(totals_df.collect()) == 2
        totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_null_safe_lookup_join_is_opt_in(spark):
    df = spark.sql("VALUES (1, 'a'), (2, NULL), (3, '') AS t(id, key)")
    lookup_df = spark.sql("VALUES ('a', 10), (NULL, 20) AS t(key, value)")

    def get_joined_values(**options):
        return [
            row.value
            for row in sorted(join_lookup(df, lookup_df, ["key"], **options).collect())
        ]

    assert get_joined_values() == [10, None, None]
    assert get_joined_values(nulls_match=True) == [10, 20, None]


def test_staging_uses_shared_checkpoint_directory(spark):
    staged_df = stage(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )
    assert staged_df.count() == 3


def test_cleanup_removes_only_temporary_staging_files(spark, tmp_path):
    existing_df = stage(spark.range(1))
    with short_lived_stages(spark):
        temp_paths = run_concurrently(
            spark, [lambda: stage(spark.range(2)).inputFiles()[0]] * 2
        )
        persistent_df = stage(spark.range(3), lasting=True)
    assert not any(files.is_file(spark, path) for path in temp_paths)
    assert (existing_df.count(), persistent_df.count()) == (1, 3)
    with pytest.raises(ValueError, match="not a scratch folder"):
        files.remove_scratch(spark, str(tmp_path))


def test_metrics_are_recomputed_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(
        "pyspark.sql.Observation.get", property(lambda _: time.sleep(5))
    )
    monkeypatch.setattr("ledgersieve.operators.staging._OBSERVATION_WAIT_SECONDS", 0.1)
    assert stage_with_metrics(spark.range(4), total="sum(id)")[1] == {"total": 6}


def test_collect_bounded_rejects_table_over_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "limits")) == 5
    with pytest.raises(ValueError, match="limits has more than 5 rows"):
        collect_bounded(spark.range(6), 5, "limits")


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's \\ ${env:HOME} {x} \n é",
        -3,
        Decimal("0.93"),
        timedelta(-7, microseconds=1),
    ]
    values += [datetime(2025, 10, 5, 2, 30, 0, 1), datetime(2025, 1, 1).date(), None]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )


def test_concurrent_actions_share_cached_result_and_propagate_errors(spark):
    class Counter:
        calls = 0

        @once
        def value(self):
            self.calls += 1
            return spark.range(7).count()

    counter = Counter()
    assert run_concurrently(spark, [lambda: counter.value] * 4) == [7] * 4
    assert counter.calls == 1
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
