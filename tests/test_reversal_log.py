"""Tests for pruning the reversal log to the rows relevant to a delivery. All corruption is simulated."""

import random

import pytest

from ledgersieve import Books, Inputs, session
from ledgersieve.cleaning.reversal_log import LoggedReversals, ReversalLog
from ledgersieve.operators.relational import create_local_df
from ledgersieve.operators.staging import stage
from ledgersieve.operators.text_filter import NgramBloomFilter
from ledgersieve.plans.deliveries import MergedLedger
from ledgersieve.sources import extras
from ledgersieve.sources.outputs import OutputFolder
from tests.plans import get_shuffle_columns
from tests.rows import DAY, configured, entry, write_tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def create_delivery(spark, folder, rows):
    return Books.in_folder(spark, write_tables(folder, ledger=rows))


@pytest.mark.parametrize(("words", "false_passes"), [(10_000, 5), (40, 500), (1, 500)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, false_passes):
    rng = random.Random(5)
    codes = list(map(str, rng.sample(range(10**10, 10**11), 700)))
    texts = [f"café 货款\\|{code}|x" for code in codes[:200]] + ["y" * 99 + "z"]
    substrings = {
        text[rng.randrange(len(text)) :][: rng.randint(1, 70)] for text in texts
    }
    candidates_df = create_local_df(
        spark, zip([*substrings, *codes[200:]]), "piece string"
    )
    with configured(spark, {session.MAX_FILTER_WORDS: words}):
        bloom_filter = NgramBloomFilter(
            create_local_df(spark, zip([*texts, None, ""]), "notes string")
        )
        matches = {
            candidate
            for (candidate,) in bloom_filter.passing(candidates_df, "piece").collect()
        }
    assert substrings <= matches and len(matches - substrings) <= false_passes


def test_empty_bloom_filter_matches_nothing(spark):
    candidates_df = create_local_df(spark, zip(["a", "reference"]), "piece string")
    assert (
        NgramBloomFilter(candidates_df.where("false"))
        .passing(candidates_df, "piece")
        .isEmpty()
    )


def test_pruned_log_gives_same_reversal_counts_as_full_log(spark, dense, tmp_path):
    books = Books.in_folder(spark, dense.folder)
    entries_df = stage(
        books.kept().drop("recorded_at").where("entry_id % 3 = 0").distinct()
    )
    expected = sorted(books.reversals.tally(entries_df).collect())
    with configured(spark, NO_BROADCAST_CONF):
        pruned_log = (
            ReversalLog(spark, str(tmp_path)).add(1, books).concerning(entries_df)
        )
    assert expected and sorted(pruned_log.tally(entries_df).collect()) == expected
    assert pruned_log.entries.count() < books.reversals.entries.count()


def test_pruned_log_size_is_constant_as_log_grows(spark, tmp_path):
    codes = iter(map(str, random.Random(3).sample(range(10**10, 10**11), 200)))
    originals = [
        entry(at=n * DAY, txn_id=n * 5_000, code=next(codes)) for n in range(200)
    ]
    entries_df = stage(create_delivery(spark, tmp_path / "kept", originals[:2]).kept())
    log = ReversalLog(spark, f"{tmp_path}/log")
    pruned_counts = []
    for batch_id, reversed_rows in enumerate([originals[:50], originals[50:]]):
        rows = [
            entry(at=-DAY, notes=f"RVSL_TRF_{row['txn_id']}") for row in reversed_rows
        ]
        rows += [entry(at=row["ts"], txn_type="Adjustment") for row in reversed_rows]
        rows += [
            entry(notes="Reversal: " + row["notes"].split("\\|")[12])
            for row in reversed_rows
        ]
        with configured(spark, NO_BROADCAST_CONF):
            logged_reversals = log.add(
                batch_id, create_delivery(spark, tmp_path / str(batch_id), rows)
            )
            pruned_counts.append(
                logged_reversals.concerning(entries_df).entries.count()
            )
    assert pruned_counts == [6, 6]


def test_skips_log_files_outside_time_and_transaction_ranges(
    spark, tmp_path, monkeypatch
):
    originals = [entry(at=n * 9 * DAY, txn_id=n * 5_000) for n in range(3)]
    log = ReversalLog(spark, f"{tmp_path}/log")
    for batch_id, row in enumerate(originals):
        rows = [entry(at=row["ts"] + DAY, notes=f"RVSL_TRF_{row['txn_id']}")]
        rows.append(entry(at=row["ts"], txn_type="Adjustment"))
        with configured(spark, NO_BROADCAST_CONF if row is originals[-1] else {}):
            logged_reversals = log.add(
                batch_id, create_delivery(spark, tmp_path / str(batch_id), rows)
            )
    for path in tmp_path.glob("log/batch=[02]/*.parquet"):
        path.write_bytes(b"made-up damage")
    # Stub out the token search because it scans every file.
    monkeypatch.setattr(
        NgramBloomFilter, "passing", lambda _, df, column: df.where("false")
    )
    entries_df = stage(create_delivery(spark, tmp_path / "kept", originals[1:2]).kept())
    assert (
        logged_reversals.concerning(entries_df).tally(entries_df).first().reversal_count
        == 2
    )


def test_large_log_handles_late_arriving_originals_and_cancellations(spark, tmp_path):
    reinstated, reversed_by_id, never_reversed = (
        entry(account, txn_id=n * 5_000) for n, account in enumerate("ABC")
    )
    reversed_by_token = entry("D", code="zq")
    adjusted = entry("E", at=None)
    system_reversals = [
        entry(row["account_id"], 100, days * DAY, notes=f"RVSL_TRF_{row['txn_id']}")
        for days, row in enumerate(
            [reinstated, reversed_by_id, never_reversed], start=30
        )
    ]
    late_cancellation, _, early_cancellation = (
        entry(r["account_id"], 100, r["ts"], txn_type="Adjustment")
        for r in system_reversals
    )
    other_reversals = [
        entry(notes="Reversal: zq"),
        entry("E", 100, None, txn_type="Adjustment"),
    ]
    deliveries = [
        [reinstated, *system_reversals, early_cancellation, *other_reversals],
        [
            late_cancellation,
            reversed_by_id,
            never_reversed,
            reversed_by_token,
            adjusted,
        ],
    ]
    ledger = MergedLedger(OutputFolder(spark, tmp_path / "store"))
    with configured(spark, NO_BROADCAST_CONF):
        for batch_id, rows in enumerate(deliveries):
            ledger.merge(
                batch_id, create_delivery(spark, tmp_path / str(batch_id), rows)
            )
    assert sorted(
        ledger.entries().select("account_id", "first_status", "status").collect()
    ) == [
        ("A", "reversed", "successful"),
        ("B", "reversed", "reversed"),
        ("C", "successful", "successful"),
        ("D", "reversed", "reversed"),
        ("E", "reversed", "reversed"),
    ]


def test_late_reversal_preserves_extra_columns_missing_from_its_delivery(
    spark, tmp_path
):
    original = entry()
    ledger = MergedLedger(OutputFolder(spark, tmp_path / "store"))
    inputs = Inputs.in_folder(spark, write_tables(tmp_path / "1", ledger=[original]))
    with_branch_df = inputs["ledger"].selectExpr("*", "'north' AS branch")
    ledger.merge(
        1, Books.of(Inputs(spark, {"ledger": with_branch_df, "loans": inputs["loans"]}))
    )
    reversal = entry(at=DAY, notes=f"RVSL_TRF_{original['txn_id']}")
    ledger.merge(2, create_delivery(spark, tmp_path / "2", [reversal]))
    stored_df = extras.rename_to_headers(ledger.entries())
    assert stored_df.select("status", "branch").collect() == [("reversed", "north")]


def test_merge_deduplicates_against_stored_entries_without_shuffling_notes(
    spark, tmp_path, monkeypatch
):
    rows = [entry(at=n % 60 * DAY) for n in range(240)]
    ledger = MergedLedger(OutputFolder(spark, tmp_path / "store"))
    ledger.merge(1, create_delivery(spark, tmp_path / "1", rows[:120]))
    shuffle_columns = []
    original_concerning = LoggedReversals.concerning

    def record_shuffle_columns(logged_reversals, entries_df):
        shuffle_columns.extend(get_shuffle_columns(entries_df))
        return original_concerning(logged_reversals, entries_df)

    monkeypatch.setattr(LoggedReversals, "concerning", record_shuffle_columns)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 4_000}):
        ledger.merge(2, create_delivery(spark, tmp_path / "2", rows[117:]))
    assert not any("notes" in columns for columns in shuffle_columns)
    actual = sorted(ledger.entries().select("entry_id", "delivery").collect())
    assert actual == [(row["entry_id"], 1 + n // 120) for n, row in enumerate(rows)]


def test_large_delivery_prunes_tokens_only_above_broadcast_limit(spark, tmp_path):
    template_df = create_delivery(
        spark, tmp_path / "kept", [entry(to=None, code="zq")]
    ).kept()
    entries_df = stage(
        template_df.drop("entry_id").crossJoin(spark.range(60_000).toDF("entry_id"))
    )
    reversals = [entry(notes=f"Reversal: {token}") for token in ("zq", "elsewhere")]
    log = ReversalLog(spark, f"{tmp_path}/log")
    with configured(spark, NO_BROADCAST_CONF):
        logged_reversals = log.add(1, create_delivery(spark, tmp_path / "1", reversals))
        assert logged_reversals.concerning(entries_df).entries.count() == 2
        with configured(spark, {session.MAX_BROADCAST_CHARS: 5}):
            assert logged_reversals.concerning(entries_df).entries.select(
                "token"
            ).collect() == [("zq",)]
