"""Align the tokens of two tokenizers to transfer labels, losses or embeddings between them.

Both tokenizations decode to the same bytes. Two tokens overlap if and only if one starts inside
the other, so an as-of join on start offsets in each direction finds all links (overlapping token
pairs). A group ends wherever two linked tokens share an end offset, so both sides of a group cover
the same bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions.literals import quoted
from ledgersieve.llm.tasks import (
    split_bytes,
    run_starts,
    encode_utf8,
    with_arrow_columns,
)
from ledgersieve.llm.vocabularies import JointEncoder, Vocabulary
from ledgersieve.operators.relational import summarize
from ledgersieve.operators.staging import stage, stage_counted

_COUNT_COLUMN_TYPES = dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], "long")
DETAIL_COLUMN_TYPES = {
    "ids_a": "array<int>",
    "ids_b": "array<int>",
    "links": "array<struct<a int, b int, n_bytes int>>",
    "groups": "string",
    "id_pairs": "array<struct<id_a int, id_b int, links int>>",
}

_PAIR_COLUMNS = ["id_a", "id_b"]
# Delimiters that can follow a token id in the ``groups`` column.
_DELIMITERS = (",", "|", ";", "")


def align(
    documents: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    details: Sequence[str] = tuple(DETAIL_COLUMN_TYPES),
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, prefixed with a space, with both vocabularies and link the overlaps.

    Adds the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and the requested detail
    columns:

    - ``ids_a`` and ``ids_b``: the token ids.
    - ``links``: token positions ``a`` and ``b`` and their overlap in bytes, in text order.
    - ``groups``: the token ids of each group, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``id_pairs``: the distinct linked id pairs in ascending order, with their link counts.

    A text yields no tokens if it is null or empty, or if either tokenization does not round-trip
    to the same bytes. Its counts are then 0 and its details empty. Rows are aligned independently,
    so duplicates are preserved and no id column is needed. Texts are never truncated, and memory
    use is proportional to text length. Input columns are preserved unless an output column has the
    same name.
    """
    if unknown := sorted(set(details).difference(DETAIL_COLUMN_TYPES)):
        raise ValueError(
            f"Unknown details {unknown}; choose from {', '.join(DETAIL_COLUMN_TYPES)}"
        )
    columns = _COUNT_COLUMN_TYPES | {
        name: DETAIL_COLUMN_TYPES[name] for name in details
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return with_arrow_columns(
        documents, schema, _Aligner((a, b), list(columns)), encode_utf8(text_col)
    )


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Return the total link ``count`` per ``id_a`` and ``id_b`` across all ``id_pairs``.

    ``is_best`` marks the highest count for each ``id_b``, including ties. Those rows map the
    second vocabulary to the first.
    """
    counts = summarize(
        aligned.select(F.inline("id_pairs")), _PAIR_COLUMNS, count="sum(links)"
    )
    # Each window partition has at most one row per token of the other vocabulary.
    max_count = F.max("count").over(Window.partitionBy("id_b"))
    return counts.withColumn("is_best", F.col("count") == max_count)


def with_agreement(
    aligned: DataFrame, max_broadcast_pairs: int = 2_000_000
) -> DataFrame:
    """Score each row's ``id_pairs`` by their frequency across all rows, including duplicates.

    Adds ``n_best``, the number of the row's links that ``count_token_pairs`` marks as best, and
    ``count_sum``, the sum of the pair counts over all its links. Both are 0 for rows without links.
    The input is staged to avoid tokenizing twice, so drop unneeded columns first.

    Args:
        aligned: Rows with ``id_pairs``. All other columns are preserved unless an output column
            has the same name.
        max_broadcast_pairs: How many of the most frequent pairs to broadcast. The remaining pairs
            use a shuffle join, which then has no hot keys. Does not affect the result.
    """
    payload = F.struct("*").dropFields("id_pairs", "n_best", "count_sum").alias("row")
    rows = stage(
        aligned.select(
            payload, "id_pairs", F.monotonically_increasing_id().alias("key")
        )
    )
    counts, num_pairs = stage_counted(count_token_pairs(rows))
    counts = counts.select(_pair_key(), "count", "is_best")
    pairs = rows.select("key", F.inline("id_pairs")).select("key", _pair_key(), "links")
    if num_pairs <= max_broadcast_pairs:
        joined = pairs.join(F.broadcast(counts), "pair")
    else:
        frequent = F.broadcast(
            stage(counts.orderBy(F.desc("count")).limit(max_broadcast_pairs))
        )
        rare = pairs.join(frequent, "pair", "anti").join(counts, "pair")
        joined = pairs.join(frequent, "pair").unionByName(rare)
    totals = summarize(
        joined,
        ["key"],
        n_best="sum(if(is_best, links, 0))",
        count_sum="sum(links * count)",
    )
    scored = rows.join(totals, "key", "left").fillna(0, ["n_best", "count_sum"])
    return scored.select("row.*", "n_best", "count_sum")


def project_token_values(
    aligned: DataFrame, values_col: str, how: str = "sum"
) -> DataFrame:
    """Project per-token values from the first tokenization onto the second, as ``carried``.

    The result is null if a row's links or values are null, or if it does not have exactly one
    value per token. A null or NaN value yields null for the tokens it overlaps. A row with no
    tokens yields an empty array. Each row is processed independently and in full, so duplicates
    are preserved and no shuffle is needed.

    Args:
        aligned: Rows with ``links``. All columns are preserved, except an existing ``carried``.
        values_col: Name of the array column of numeric or boolean values.
        how: ``sum`` splits each value in proportion to byte overlap, preserving a text's total
            loss or log probability. ``mean`` takes the byte-weighted average for each token, which
            suits masks and scores.
    """
    if how not in ("sum", "mean"):
        raise ValueError(f"Numbers are carried over by sum or mean, not by {how}")
    numbers = F.col(quoted(values_col)).cast("array<double>")
    project = partial(_carried, how == "sum")
    return with_arrow_columns(
        aligned, "carried array<double>", project, F.col("links"), numbers
    )


def _carried(
    keeps_total: bool, links: pa.ListArray, numbers: pa.ListArray
) -> list[pa.Array]:
    row_idx = pc.list_parent_indices(links).to_numpy()
    idx_a, idx_b, overlap = (field.to_numpy() for field in links.flatten().flatten())
    token_counts = np.zeros((2, len(links)), np.int64)
    for counts, positions in zip(token_counts, (idx_a, idx_b)):
        np.maximum.at(counts, row_idx, positions.astype(np.int64) + 1)
    num_values = pc.list_value_length(numbers).fill_null(-1).to_numpy()
    is_valid = np.asarray(links.is_valid()) & (num_values == token_counts[0])

    offsets_a, offsets_b = (
        np.cumsum([0, *counts * is_valid]) for counts in token_counts
    )
    link_mask = is_valid[row_idx]
    idx_a = (offsets_a[row_idx] + idx_a)[link_mask]
    idx_b = (offsets_b[row_idx] + idx_b)[link_mask]
    norm_idx = idx_a if keeps_total else idx_b
    weights = overlap[link_mask] / np.bincount(norm_idx, overlap[link_mask])[norm_idx]
    values = numbers.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    results = pa.array(
        np.bincount(idx_b, values[idx_a] * weights), pa.float64(), from_pandas=True
    )
    return [pa.ListArray.from_arrays(offsets_b, results, mask=pa.array(~is_valid))]


def _pair_key():
    return (F.shiftleft(F.col("id_a").cast("long"), 32) + F.col("id_b")).alias("pair")


class _Aligner:
    """Computes the requested alignment columns for each batch of texts."""

    def __init__(self, vocabularies: Sequence[Vocabulary], columns: list[str]):
        self._vocabularies = vocabularies
        self._columns = columns
        self._encoder = JointEncoder(vocabularies)

    def __call__(self, texts: pa.Array) -> list:
        tokenized = map(
            _TokenizedBatch, self._encoder.encode(texts), self._vocabularies
        )
        batch = _AlignedBatch(*tokenized, self._numerals)
        return [getattr(batch, column) for column in self._columns]

    @cached_property
    def _numerals(self) -> pa.StringArray:
        """Lookup table of every token id as a string, followed by each possible delimiter."""
        ids = range(max(len(vocabulary.spellings) for vocabulary in self._vocabularies))
        return pa.array([f"{token_id}{sep}" for token_id in ids for sep in _DELIMITERS])


class _TokenizedBatch:
    """A batch tokenized with one vocabulary. Token indices and byte offsets are batch-wide."""

    def __init__(self, token_ids: pa.ListArray, vocabulary: Vocabulary):
        self.lists = token_ids
        self.id_count = len(vocabulary.spellings)
        self.ids = token_ids.values.to_numpy()
        self.firsts = token_ids.offsets.to_numpy()
        self.documents = np.arange(len(token_ids)).repeat(np.diff(self.firsts))
        byte_lengths = pc.binary_length(vocabulary.spellings).to_numpy()[self.ids]
        self.ends = np.cumsum(byte_lengths, dtype=np.int32)
        self.starts = self.ends - byte_lengths

    def covering(self, other: _TokenizedBatch) -> np.ndarray:
        """For each token in ``other``, return the index of the token here containing its start."""
        left = pd.DataFrame(
            {"document": other.documents, "start": other.starts}, copy=False
        )
        token_idx = np.arange(len(self.ids), dtype=np.int32)
        right = {"document": self.documents, "start": self.starts, "token": token_idx}
        joined = pd.merge_asof(
            left, pd.DataFrame(right, copy=False), on="start", by="document"
        )
        return joined["token"].to_numpy(np.int32)


class _AlignedBatch:
    """The alignment of a batch of texts, with an attribute for each column ``align`` can add."""

    def __init__(
        self, a: _TokenizedBatch, b: _TokenizedBatch, id_strings: pa.StringArray
    ):
        self._a = a
        self._b = b
        self._numerals = id_strings
        a_to_b, b_to_a = b.covering(a), a.covering(b)
        # Tokens with the same start offset match in both directions, so deduplicate those links.
        mid_token_b = np.flatnonzero(a.starts[b_to_a] != b.starts)
        self._linked_a = np.concatenate([np.arange(len(a.ids)), b_to_a[mid_token_b]])
        self._linked_b = np.concatenate([a_to_b, mid_token_b])
        group_ends = np.flatnonzero(a.ends[self._linked_a] == b.ends[self._linked_b])
        # Index of each group's last token on each side.
        self._last_a = np.sort(self._linked_a[group_ends], kind="stable")
        self._last_b = np.sort(self._linked_b[group_ends], kind="stable")

        self.ids_a, self.ids_b = a.lists, b.lists
        self.n_a = np.diff(a.firsts)
        self.n_b = np.diff(b.firsts)
        self.n_groups = np.diff(np.searchsorted(self._last_a, a.firsts))
        self.n_links = self.n_a + np.diff(np.searchsorted(mid_token_b, b.firsts))

    @property
    def links(self) -> pa.ListArray:
        a, b = self._a, self._b
        # The alignment is monotonic, so each side can be sorted independently.
        idx_a, idx_b = (
            np.sort(side, kind="stable") for side in (self._linked_a, self._linked_b)
        )
        starts = np.maximum(a.starts[idx_a], b.starts[idx_b])
        return _to_struct_lists(
            np.cumsum([0, *self.n_links]),
            a=idx_a - a.firsts[a.documents[idx_a]],
            b=idx_b - b.firsts[b.documents[idx_b]],
            n_bytes=np.minimum(a.ends[idx_a], b.ends[idx_b]) - starts,
        )

    @property
    def groups(self) -> pa.Array:
        a, b = self._a, self._b
        codes_a = a.ids * len(_DELIMITERS)
        codes_b = b.ids * len(_DELIMITERS)
        codes_a[self._last_a] += _DELIMITERS.index("|")
        codes_b[self._last_b] += _DELIMITERS.index(";")
        codes_b[b.firsts[1:][self.n_b > 0] - 1] += _DELIMITERS.index(
            ""
        ) - _DELIMITERS.index(";")

        group_sizes = np.diff(
            np.column_stack([self._last_a, self._last_b]), axis=0, prepend=-1
        )
        is_a = np.tile([True, False], len(group_sizes)).repeat(group_sizes.ravel())
        interleaved = np.empty(len(is_a), np.int32)
        interleaved[np.flatnonzero(is_a)], interleaved[np.flatnonzero(~is_a)] = (
            codes_a,
            codes_b,
        )
        _, offsets, data = self._numerals.take(interleaved).buffers()
        return split_bytes(data, np.frombuffer(offsets, np.int32)[a.firsts + b.firsts])

    @property
    def id_pairs(self) -> pa.ListArray:
        a, b = self._a, self._b
        bits = max(a.id_count, b.id_count).bit_length()
        keys = ((a.documents << bits | a.ids) << bits)[self._linked_a] | b.ids[
            self._linked_b
        ]
        keys.sort()
        run_offsets = run_starts(keys)
        distinct = keys[run_offsets]
        mask = (1 << bits) - 1
        return _to_struct_lists(
            np.searchsorted(distinct, np.arange(len(a.firsts)) << 2 * bits),
            id_a=distinct >> bits & mask,
            id_b=distinct & mask,
            links=np.diff(run_offsets, append=len(keys)),
        )


def _to_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    values = [field.astype(np.int32) for field in fields.values()]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(values, list(fields))
    )
