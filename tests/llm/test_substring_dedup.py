"""Tests for substring deduplication against a brute-force comparison of word windows."""

import random
from functools import partial

import duckdb
import pyarrow as pa
import pytest

from ledgersieve.llm import definitions, parcels, queries, substring_dedup
from ledgersieve.llm.substring_dedup import remove_repeats
from tests.expected import assert_tables_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    generate_text,
    table,
    with_extra_columns,
    create_documents_df,
)


def brute_force_dedup(documents: list[tuple], window: int) -> list[list[bytes]]:
    seen, deduped = set(), []
    for _, text in sorted(documents):
        words = (text or "").encode().split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        deduped.append([word for i, word in enumerate(words) if i not in removed])
        seen.update(ngrams)
    return deduped


def test_query_matches_reference_sql(spark, folder):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    expected = pa.table(conn.sql(definitions.REPEATED_PASSAGES))
    assert sum(expected["n_removed"].to_pylist()) > 1000
    assert_tables_equal(queries.repeated_passages(spark, folder), expected)


@pytest.mark.parametrize("window", [1, 6, 13])
def test_matches_brute_force_with_unordered_ids_and_edge_case_texts(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abc", [6, 2, 1], k=rng.randrange(60))) for _ in range(300)
    ]
    texts += EDGE_CASE_TEXTS * 2
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), len(texts) - 2)]
    documents = list(zip(ids, texts))
    rows = by_id(
        remove_repeats(create_documents_df(spark, documents).repartition(5), window)
    )
    for row, (_, text), expected in zip(
        rows, sorted(documents), brute_force_dedup(documents, window)
    ):
        assert (row["text"] or "").encode().split() == expected
        assert row["n_words"] == len((text or "").encode().split())
        assert row["n_removed"] == row["n_words"] - len(expected)
        boundaries = [boundary for span in row["spans"] for boundary in span.values()]
        assert boundaries == sorted(set(boundaries))
        assert row["spans"] or row["text"] == text
    assert len(rows) == len(documents)


def test_preserves_whitespace_and_within_document_repeats(spark):
    texts = [
        "a b c a b c",
        " x\n\na b c\ty  z\n",
        "a b c end",
        "start\na b c ",
        " a b c ",
    ]
    deduped = [row["text"] for row in by_id(remove_repeats(table(spark, texts), 3))]
    assert deduped == ["a b c a b c", " x\n\ny  z\n", "end", "start", ""]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    documents = [(1, "a b"), (1, "a b"), (2, "a b c"), (2, "a b c"), (None, "a b")]
    df = with_extra_columns(
        create_documents_df(spark, documents), "spans", "n_words", "starts", "bucket"
    )
    deduped = by_id(remove_repeats(df, 2))
    assert [row["text"] for row in deduped] == ["a b", "a b", "c", "c", "a b"]
    assert [row["n_words"] for row in deduped] == [2, 2, 3, 3, 2]
    assert {(row["starts"], row["bucket"]) for row in deduped} == {("starts", "bucket")}
    assert remove_repeats(df.limit(0)).collect() == []


def test_window_shared_by_all_documents_does_not_skew_buckets():
    texts = [f"one common window {generate_text(n, 2)}".encode() for n in range(5000)]
    batch = pa.record_batch({"doc_id": range(5000), "text": texts})
    (blocks,) = substring_dedup._partition_windows(
        3, parcels.BucketShuffler(32, 1, max_direct=32), [batch]
    )
    sizes = blocks["size"].to_pylist()
    assert max(sizes) < 1.5 * sum(sizes) / 32


def test_duplicate_rows_emit_windows_once():
    batch = pa.record_batch({"doc_id": [7] * 1000, "text": [b"a b c d"] * 1000})
    (blocks,) = substring_dedup._partition_windows(
        3, parcels.BucketShuffler(4, 1, max_direct=4), [batch]
    )
    assert sum(blocks["size"].to_pylist()) == 2


def test_chunked_bucket_processing_finds_same_spans(monkeypatch):
    monkeypatch.setattr(parcels, "_ROWS_AT_ONCE", 3)
    shuffler = parcels.BucketShuffler(1, 1, max_direct=1)
    batches = [
        pa.record_batch({"doc_id": [n], "text": [b"a b a b"]}) for n in (5, 9, 2, 7)
    ]
    windows = parcels.unpack_blocks(
        substring_dedup._partition_windows(2, shuffler, batches)
    )
    (result,) = substring_dedup._merge_windows_into_spans(
        2,
        parcels.unpack_blocks(
            substring_dedup._emit_repeated_windows(shuffler, windows)
        ),
    )
    assert result.to_pydict() == {
        "doc_id": [5, 7, 9],
        "spans": [[{"start": 0, "stop": 4}]] * 3,
    }


def test_multi_stage_shuffle_of_small_buckets_matches_direct_shuffle(
    spark, folder, monkeypatch
):
    df = spark.read.parquet(f"{folder}/documents.parquet").repartition(3)
    expected = by_id(substring_dedup.find_repeated_spans(df))
    monkeypatch.setattr(substring_dedup, "_MAX_DIRECT_BUCKETS", 10)
    assert (
        by_id(substring_dedup.find_repeated_spans(df, bucket_bytes=20_000))
        == expected
        != []
    )


def test_two_pass_shuffle_splits_windows_evenly(spark):
    df = table(spark, [generate_text(n, 102) for n in range(100)])
    df = df.selectExpr("doc_id", "binary(text) AS text")
    partition_fn = partial(
        substring_dedup._partition_windows,
        3,
        parcels.BucketShuffler(16, 1, max_direct=4),
    )
    pass_dfs = [
        df.mapInArrow(partial(partition_fn, share=i), parcels.PACKED_BLOCK_SCHEMA)
        for i in (0, 1)
    ]
    sizes = [pass_df.selectExpr("sum(size)").first()[0] for pass_df in pass_dfs]
    assert sum(sizes) == 10_000 and max(sizes) < 5200


def test_merges_adjacent_overlapping_and_nested_spans_across_passes(spark):
    spans = [
        (1, [(0, 3), (10, 20), (30, 33)]),
        (1, [(3, 6), (12, 15), (18, 29)]),
        (2, [(4, 7)]),
    ]
    merged_df = substring_dedup._merged(
        spark.createDataFrame(spans, substring_dedup._SPANS_SCHEMA)
    )
    assert sorted(merged_df.collect()) == [
        (1, [(0, 6), (10, 29), (30, 33)]),
        (2, [(4, 7)]),
    ]
