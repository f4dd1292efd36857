"""Deduplicate substrings by removing passages that appear in an earlier document.

Every window of consecutive words gets two independent 64-bit Rabin-Karp hashes. Spark shuffles the
windows into buckets by one hash, and each bucket detects duplicates by the other. Windows that also
occur in a document with a smaller id are shuffled back by document and merged into maximal spans.

Duplicate detection shuffles no text: each window takes about ten bytes, packed with others for the
same bucket. Each input slice is deduplicated locally first and emits a given window for only one of
its documents, so even a passage found in a third of all documents causes no bucket skew. As a
result, a window's routing depends on its slice. The texts are therefore read from files, so that a
task retried after executor loss sees the same slices.

If the corpus is large enough to need a two-hop shuffle, it is processed in two passes, each over
half of the hashes. This keeps local disk usage per byte of text from exceeding the one-hop case.

Windows are considered equal if their bucket and hash match. Bucket size stays constant as the
corpus grows, so the collision probability per window stays near 1e-13.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.parcels import PACKED_BLOCK_SCHEMA, BucketShuffler
from ledgersieve.llm.tasks import (
    release_memory,
    run_starts,
    limit_arrow_batch_size,
    iter_slices,
    stage_and_free_shuffles,
    encode_utf8,
    with_arrow_columns,
)
from ledgersieve.operators.relational import summarize, union
from ledgersieve.operators.staging import stage

# Up to this many buckets, each text slice still yields a few dozen windows per bucket.
_MAX_DIRECT_BUCKETS = 10_000
# Bases of the two rolling hashes. Both are odd, so they are invertible modulo 2 ** 64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
# Column indices of the window matrix (one row per window). Known duplicates are flagged during the
# shuffle by storing the bitwise complement of their start.
_DOCUMENT, _START, _HASH = range(3)
_SPANS_SCHEMA = "doc_id long, spans array<struct<start: int, stop: int>>"


def remove_repeats(
    documents: DataFrame, window: int = 13, from_files: bool = False
) -> DataFrame:
    """Remove from each ``text`` the spans that ``find_repeated_spans`` finds with these arguments.

    Adds ``spans``, ``n_words`` (the count before removal) and ``n_removed``. The remaining text
    keeps its whitespace. No rows are dropped: null text stays null, text shorter than a window is
    unchanged, and fully duplicated text is left with no words.
    """
    repeated_spans = find_repeated_spans(documents, window, from_files=from_files)
    rows = documents.drop("spans")
    spans = F.coalesce(repeated_spans["spans"], F.array()).alias("spans")
    joined = rows.join(
        repeated_spans, rows["doc_id"] == repeated_spans["doc_id"], "left"
    ).select(rows["*"], spans)
    output_schema = "text string, n_words long, n_removed long"
    text = F.make_valid_utf8("text").cast("binary")
    return with_arrow_columns(
        joined, output_schema, _remove_spans_batch, text, F.col("spans")
    )


def find_repeated_spans(
    documents: DataFrame,
    window: int = 13,
    bucket_bytes: int = 1 << 23,
    from_files: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that repeats text from a smaller id.

    Text is split on ASCII whitespace and words are compared without normalization. Each span is a
    zero-based, half-open word range ``[start, stop)``, and a document's spans are never adjacent or
    overlapping. Repeats within a document are ignored. Rows that share an id are treated as copies
    of one document, and rows with a null id are skipped.

    Args:
        documents: Rows with an integer ``doc_id`` and a ``text``.
        window: Minimum length of a repeated passage, in words.
        bucket_bytes: Target bytes of input text per bucket, which bounds a bucket's memory use.
        from_files: Whether the documents are read from files with no intervening shuffle, which
            could make row order nondeterministic. If false, the texts are staged first.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    texts = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )
    if not from_files:
        texts = stage(texts)
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * (total_bytes // (bucket_bytes * num_partitions) + 1)
    buckets = BucketShuffler(num_buckets, num_partitions, _MAX_DIRECT_BUCKETS)

    pass_results = []
    for pass_index in range(buckets.hops):
        windows = texts.mapInArrow(
            partial(_partition_windows, window, buckets, share=pass_index),
            PACKED_BLOCK_SCHEMA,
        )
        repeats = buckets.deliver(
            windows, partial(_emit_repeated_windows, buckets), PACKED_BLOCK_SCHEMA
        )
        spans = buckets.deliver(
            repeats, partial(_merge_windows_into_spans, window), _SPANS_SCHEMA
        )
        # The shuffle files are larger than the corpus and are not needed once the spans are staged.
        pass_results.append(stage_and_free_shuffles(spans))
    return pass_results[0] if len(pass_results) == 1 else _merged(union(pass_results))


def _merged(found: DataFrame) -> DataFrame:
    """Merge each document's span lists (at most one per pass) into disjoint spans.

    With starts and stops sorted independently, a gap occurs where a start exceeds the previous stop.
    """
    endpoints = summarize(
        found,
        ["doc_id"],
        starts="sort_array(flatten(collect_list(spans.start)))",
        stops="sort_array(flatten(collect_list(spans.stop)))",
    )
    starts_expr = (
        "filter(starts, (start, n) -> coalesce(start > get(stops, n - 1), true))"
    )
    stops_expr = "filter(stops, (stop, n) -> coalesce(get(starts, n + 1) > stop, true))"
    to_span = "(start, stop) -> named_struct('start', start, 'stop', stop)"
    return endpoints.selectExpr(
        "doc_id", f"zip_with({starts_expr}, {stops_expr}, {to_span}) AS spans"
    )


def _partition_windows(
    window: int,
    buckets: BucketShuffler,
    batches: Iterator[pa.RecordBatch],
    share: int = 0,
):
    """Partition the windows of pass ``share`` by hash, or by document for slice-local duplicates."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            windows, partition_hashes = _hash_windows(
                *_distinct(batch[row_slice]), window
            )
            if buckets.hops > 1:
                in_pass = (partition_hashes >> 32) % buckets.hops == share
                windows = windows[in_pass]
                partition_hashes = partition_hashes[in_pass]
            is_repeat = _occurs_in_earlier_document(windows)
            repeats = _clear_hashes(windows[is_repeat])
            repeats[:, _START] = ~repeats[:, _START]
            partition_hashes = np.concatenate(
                [partition_hashes[~is_repeat], _document_partition_hash(repeats)]
            )
            yield buckets.send(
                np.concatenate([windows[~is_repeat], repeats]), partition_hashes
            )
    release_memory()


def _distinct(rows: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    """Return a batch's ids and texts, deduplicating rows with the same id and text."""
    if len(rows["doc_id"].unique()) < rows.num_rows:
        index_by_row = {
            row: index for index, row in enumerate(zip(*rows.to_pydict().values()))
        }
        rows = rows.take(list(index_by_row.values()))
    return rows["doc_id"].to_numpy(), rows["text"]


def _hash_windows(
    ids: np.ndarray, texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window matrix for the texts and each window's partition hash."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    words = tokens.flatten().filter(is_word).view(pa.binary()).dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, words.dictionary.to_pylist()))
    word_hashes = np.frombuffer(digests, "<u8").reshape(-1, 2).T

    end_doc_indices = doc_indices[window - 1 :]
    offsets = np.flatnonzero(doc_indices[: len(end_doc_indices)] == end_doc_indices)
    hashes, partition_hashes = (
        _rolling_hashes(lane[words.indices.to_numpy()], window, base)[offsets]
        for lane, base in zip(word_hashes, _HASH_BASES)
    )
    starts = (
        offsets
        - np.searchsorted(doc_indices, np.arange(len(ids)))[doc_indices[offsets]]
    )
    return (
        np.column_stack([ids[doc_indices[offsets]], starts, hashes.view(np.int64)]),
        partition_hashes,
    )


def _rolling_hashes(word_hashes: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute each window's polynomial hash modulo ``2 ** 64`` using prefix sums."""
    powers = np.cumprod(np.full(len(word_hashes), base, np.uint64))
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers, out=prefix_sums[1:])
    window_sums = prefix_sums[window:] - prefix_sums[:-window]
    return window_sums * np.cumprod(
        np.full(len(window_sums), pow(base, -1, 1 << 64), np.uint64)
    )


def _occurs_in_earlier_document(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs in a document with a smaller id."""
    order = np.argsort(windows[:, _HASH])
    counts = np.diff(run_starts(windows[order, _HASH]), append=len(order))
    duplicate_rows = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    doc_ids = windows[duplicate_rows, _DOCUMENT]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.cumsum(counts) - counts)
    is_repeat = np.zeros(len(windows), bool)
    is_repeat[duplicate_rows] = doc_ids > np.repeat(min_doc_ids, counts)
    return is_repeat


def _emit_repeated_windows(
    buckets: BucketShuffler, portions: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Emit a bucket's repeated windows, keeping only each hash's earliest document in memory."""
    earliest = np.empty((0, 3), np.int64)
    for chunk in portions:
        is_known_repeat = chunk[:, _START] < 0
        known_repeats = chunk[is_known_repeat]
        known_repeats[:, _START] = ~known_repeats[:, _START]
        earliest = np.concatenate([earliest, chunk[~is_known_repeat]])
        is_repeat = _occurs_in_earlier_document(earliest)
        repeats = np.concatenate([known_repeats, _clear_hashes(earliest[is_repeat])])
        earliest = earliest[~is_repeat]
        yield buckets.send(repeats, _document_partition_hash(repeats))


def _merge_windows_into_spans(
    window: int, portions: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Merge each document's adjacent or overlapping repeated windows into spans."""
    windows = np.concatenate(list(portions))
    ids, starts, _ = windows[np.lexsort(windows.T[[_START, _DOCUMENT]])].T
    is_boundary = (ids[1:] != ids[:-1]) | (np.diff(starts) > window)
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    endpoints = starts[is_first].astype(np.int32), (starts[is_last] + window).astype(
        np.int32
    )
    spans = pa.StructArray.from_arrays(endpoints, ["start", "stop"])
    doc_offsets = run_starts(ids[is_first])
    span_lists = pa.ListArray.from_arrays(np.append(doc_offsets, len(spans)), spans)
    yield pa.record_batch({"doc_id": ids[is_first][doc_offsets], "spans": span_lists})


def _clear_hashes(repeats: np.ndarray) -> np.ndarray:
    """Zero the hashes in place, since they are no longer needed and do not compress."""
    repeats[:, _HASH] = 0
    return repeats


def _document_partition_hash(windows: np.ndarray) -> np.ndarray:
    return windows[:, _DOCUMENT].view(np.uint64) * _HASH_BASES[0] >> 32


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> list[tuple]:
    return list(zip(*map(_remove_spans, texts.to_pylist(), spans.to_pylist())))


def _remove_spans(
    text: bytes | None, spans: list[dict]
) -> tuple[bytes | None, int, int]:
    """Return the text without the spans, its original word count, and the removed word count."""
    if text is None:
        return None, 0, 0
    byte_values = np.frombuffer(b" " + text + b" ", np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    word_starts = boundaries[::2]
    word_ends = boundaries[1::2]
    num_words = len(boundaries) // 2
    removed_ranges, num_removed = [(0, 0)], 0
    for span in spans:
        start = span["start"]
        stop = min(span["stop"], num_words)
        if stop < num_words:
            removed_ranges.append((word_starts[start], word_starts[stop]))
        elif start < num_words:
            removed_ranges.append((word_ends[start - 1] if start else 0, len(text)))
        num_removed += max(stop - start, 0)
    fragments = (
        text[left[1] : right[0]]
        for left, right in pairwise([*removed_ranges, (None, None)])
    )
    return b"".join(fragments), num_words, num_removed
