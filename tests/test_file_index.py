"""Tests that searches of stored ledgers read only candidate files. All corruption is simulated."""

import random
import tracemalloc
from datetime import timedelta

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve import Books
from ledgersieve.cli import main
from ledgersieve.plans import queries
from ledgersieve.plans.archive import LedgerArchive
from ledgersieve.plans.deliveries import MergedLedger
from ledgersieve.sources import file_index, summaries
from ledgersieve.sources.batches import AppendOnlyTable
from ledgersieve.sources.file_index import FileIndex
from ledgersieve.sources.outputs import OutputFolder
from tests.expected import assert_tables_equal
from tests.rows import DAY, NOON, entry, write_tables


def generate_references(count):
    return list(map(str, random.Random(3).sample(range(10**10, 10**11), count)))


def create_delivery(spark, folder, rows):
    return Books.in_folder(spark, write_tables(folder, ledger=rows))


TEXT_STRATEGY = st.lists(st.sampled_from([*"ab01|é货\0", "3001004"]), max_size=30).map(
    "".join
)


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5), st.data())
def test_summaries_have_no_false_negatives_for_substrings_or_keys(texts, data):
    keys = [data.draw(st.integers(-(2**63), 2**63 - 1)) for _ in texts]
    columns = {
        "file": ["f"] * len(texts),
        "text": pa.array(texts, pa.binary()),
        "key": keys,
    }
    file_summaries = list(summaries.summed_up(["key"], [pa.record_batch(columns)]))
    text = data.draw(st.sampled_from(texts))
    substring = text[data.draw(st.integers(0, 30)) :][
        : data.draw(st.integers(1, 70))
    ].encode()
    for probe in summaries.SummaryProbe(
        [b"x" * 60, substring], {}
    ), summaries.SummaryProbe([], {"key": keys[:1]}):
        assert probe.fits_all or len(next(probe.matching(file_summaries))) == 1


def test_index_handles_compaction_interrupted_writes_and_search_term_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgersieve.sources.batches._FAN_IN", 2)
    table = AppendOnlyTable(
        spark, f"{tmp_path}/a [1]", "id", "side", FileIndex({"id": "id"}, "note")
    )

    def write_batch(batch_id):
        table.write(
            batch_id,
            spark.sql(f"SELECT {batch_id} AS id, id AS side, 'note{batch_id}' AS note"),
        )

    def read_ids(terms_sql):
        return sorted(
            row.id
            for row in table.read(leads=spark.sql(f"SELECT {terms_sql}")).collect()
        )

    for batch_id in range(4):
        write_batch(batch_id)
    assert (
        read_ids("1 AS id"),
        read_ids("'te3' AS text"),
        read_ids("9 AS id, NULL AS text"),
    ) == ([1], [3], [])
    assert [read_ids(f"'{text}' AS text") for text in ("e3", "2", "")] == [
        [3],
        [2],
        [0, 1, 2, 3],
    ]

    # Simulate an interruption after a batch is written but before its summaries are committed.
    (tmp_path / "a [1]/batch=3/_index/summaries/_SUCCESS").unlink()
    assert read_ids("1 AS id") == [1, 3]
    write_batch(4)
    assert read_ids("1 AS id") == [1]
    monkeypatch.setattr(file_index, "MAX_LEADS", 1)
    assert read_ids("explode(array(1, 2)) AS id") == [0, 1, 2, 3, 4]


def test_merge_reads_only_date_partitions_referenced_by_reversals(spark, tmp_path):
    codes = generate_references(400)
    ledger = [
        entry(f"A{n}", -5, n // 20 * DAY, code=code) for n, code in enumerate(codes)
    ]
    merged = MergedLedger(OutputFolder(spark, tmp_path / "store"))
    merged.merge(1, create_delivery(spark, tmp_path / "1", ledger))

    oldest, token_target, adjusted, newest = targets = [
        ledger[n] for n in (0, 150, 250, 399)
    ]
    reversals = [
        entry(at=99 * DAY, notes=f"RVSL_TRF_{row['txn_id']}")
        for row in (oldest, newest)
    ]
    reversals.append(
        entry(at=99 * DAY, notes=f"Reversal: {codes[ledger.index(token_target)][1:]}")
    )
    reversals.append(
        entry(adjusted["account_id"], 5, adjusted["ts"], txn_type="Adjustment")
    )
    target_partitions = {f"txn_date={row['ts'].date()}" for row in targets}
    data_files = tmp_path.glob("store/transactions/batch=1/txn_date=*/*.parquet")
    unrelated_files = {
        path: path.read_bytes()
        for path in data_files
        if path.parent.name not in target_partitions
    }
    for path in unrelated_files:
        path.write_bytes(b"made-up damage")
    merged.merge(2, create_delivery(spark, tmp_path / "2", reversals))

    for path, content in unrelated_files.items():
        path.write_bytes(content)
    actual = merged.entries().where("status = 'reversed'").select("entry_id").collect()
    assert len(unrelated_files) == 16 and sorted(actual) == [
        (row["entry_id"],) for row in targets
    ]


def test_two_character_token_reverses_stored_entries(spark, tmp_path):
    ledger = [
        entry("A", at=n * DAY, code=code)
        for n, code in enumerate(["zq", "z q", "azqa"])
    ]
    merged = MergedLedger(OutputFolder(spark, tmp_path / "store"))
    for delivery_id, rows in enumerate([ledger, [entry(notes="Reversal: zq")]]):
        merged.merge(
            delivery_id, create_delivery(spark, tmp_path / str(delivery_id), rows)
        )
    statuses = [row.status for row in merged.entries().orderBy("ts").collect()]
    assert statuses == ["reversed", "successful", "reversed"]


def test_search_reads_same_number_of_files_as_history_grows(spark, tmp_path):
    codes = generate_references(2400)
    archive = LedgerArchive(OutputFolder(spark, tmp_path))
    ledger = [
        entry(at=n * timedelta(hours=3), code=code) for n, code in enumerate(codes)
    ]
    file_counts = []
    for delivery_id, rows in enumerate([ledger[:600], ledger[500:]]):
        archive.add(
            delivery_id, create_delivery(spark, tmp_path / str(delivery_id), rows)
        )
        matches_df = archive.find([codes[3], None], [ledger[550]["txn_id"], None, -1])
        assert sorted(row.entry_id for row in matches_df.collect()) == [
            ledger[n]["entry_id"] for n in (3, 550)
        ]
        file_counts.append(sum("/archive/" in path for path in matches_df.inputFiles()))
    assert file_counts == [2, 2] and len(archive.entries().inputFiles()) > 10
    assert archive.entries().count() == len(ledger)


def test_search_terms_of_any_length_match_literally(spark, tmp_path):
    notes = [None, "", "Café", "café", "a café\\|b", "支付货款", "x" * 9_000 + "y"]
    ledger = [entry(at=NOON if text else None, notes=text) for text in notes]
    tables_dir = write_tables(tmp_path, ledger=ledger * 2)
    terms = ["", "é", "café", "café", "\\|", "货款", "x" * 8_000 + "y", "x" * 99 + "z"]
    main(["archive", "--delivery", "1", "--tables", tables_dir, "--output", tables_dir])
    main(
        [
            "find",
            "--archive",
            tables_dir,
            "--output",
            tables_dir,
            *(f"--text={term}" for term in terms),
        ]
    )
    actual = spark.read.parquet(f"{tmp_path}/found").select("term", "notes").collect()
    assert sorted(actual) == sorted(
        (t, note) for t in set(terms) for note in notes[1:] if t in note
    )


def test_lookup_is_unaffected_by_delivery_cutoffs_or_interrupted_write(
    spark, sample, tmp_path
):
    cutoffs = queries.DEFAULT_DELIVERY_CUTS[1:2]
    queries.ledger_lookup(spark, sample.folder, str(tmp_path), texts=[], cuts=cutoffs)
    (tmp_path / "archive/batch=2/_SUCCESS").unlink()
    matches_df = queries.ledger_lookup(
        spark, sample.folder, str(tmp_path), cuts=cutoffs
    )
    assert_tables_equal(matches_df, sample["ledger_lookup"])


def test_probing_with_many_keys_uses_bounded_memory():
    keys = np.arange(file_index.MAX_LEADS)
    columns = {
        "file": ["f"] * 2,
        "text": pa.nulls(2, pa.binary()),
        "key": [-1, keys[-1]],
    }
    file_summaries = list(summaries.summed_up(["key"], [pa.record_batch(columns)]))
    probe = summaries.SummaryProbe([], {"key": keys})
    tracemalloc.start()
    try:
        assert len(next(probe.matching(file_summaries))) == 1
        assert tracemalloc.get_traced_memory()[1] < keys.nbytes
    finally:
        tracemalloc.stop()


def test_file_summary_cost_scales_linearly_with_batches(monkeypatch):
    texts = pa.array(generate_references(5_000)).cast(pa.binary())
    rows = pa.record_batch({"file": ["f"] * len(texts), "text": texts})
    merge_sizes = []
    original_distinct = summaries._distinct

    def distinct_spy(parts):
        merge_sizes.append(sum(map(len, parts)))
        return original_distinct(parts)

    monkeypatch.setattr(summaries, "_distinct", distinct_spy)
    expected = list(summaries.summed_up([], [rows]))
    single_batch_cost = sum(merge_sizes)
    merge_sizes.clear()
    batches = (rows[offset : offset + 50] for offset in range(0, len(rows), 50))
    assert list(summaries.summed_up([], batches)) == expected
    assert sum(merge_sizes) < 5 * single_batch_cost
