"""Find and collapse periodic runs of repeated words, such as those in spam and decoding loops.

In a run of period q, every word except the last q equals the word q positions later. A long enough
run therefore contains such a word on a sampling grid whose step grows with q, and the grids for all
periods total about n log n points. From each point, longest common extension queries on the text's
grammar give the exact bounds of the repetition. Every period is checked, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.literals import quoted
from ledgersieve.llm.recompression import BACKWARD, FORWARD, Grammar
from ledgersieve.llm.tasks import (
    split_bytes,
    run_starts,
    encode_utf8,
    with_arrow_columns,
)

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "n_words long, runs array<struct<start long, length long, period long>>,"
    " n_dropped long, collapsed binary"
)
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_POINT_BATCH_SIZE = 1 << 18


def find_runs(
    documents: DataFrame,
    min_repeats: int = 4,
    min_words: int = 6,
    text_col: str = "text",
) -> DataFrame:
    """Find periodic runs, adding the columns ``n_words``, ``runs``, ``n_dropped``, ``collapsed``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    span of words: it cannot be extended in either direction under its smallest period. Runs may
    overlap. Each has a ``start``, ``length`` and ``period``; they are sorted by start, then period.

    Collapsing drops every word after the first period of a run, along with the preceding
    whitespace, and changes nothing else. Null or blank text has no runs and is left unchanged. Rows
    are processed independently, so duplicate rows are preserved and no id is needed. Texts of any
    length are searched in full, using memory proportional to their length.

    Args:
        documents: The input rows. Existing columns are kept unless a result has the same name.
        min_repeats: The minimum number of periods in a run. Must be at least 2.
        min_words: The minimum number of words in a run.
        text_col: The name of the text column.
    """
    if min_repeats < 2:
        raise ValueError("A run needs at least two repeats")
    runs_df = with_arrow_columns(
        documents,
        _RESULT_SCHEMA,
        _RunFinder(min_repeats, min_words),
        encode_utf8(text_col),
    )
    original_text = F.col(quoted(text_col)).cast("string")
    return runs_df.withColumn(
        "collapsed", F.coalesce(F.col("collapsed").cast("string"), original_text)
    )


def most_repeated_run(runs_col: str = "runs") -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly, and ties go to the first run.
    """

    def pick_more_repeated(best: Column, run: Column) -> Column:
        is_greater = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(is_greater, run).otherwise(best)

    return F.aggregate(runs_col, F.get(runs_col, 0), pick_more_repeated)


class _WordSequence:
    """A batch of texts as one sequence of word symbols, with a unique sentinel after each text.

    Attributes:
        symbols: The dictionary-encoded words and sentinels.
        firsts: The offset of each text's first symbol, followed by the length of the sequence.
    """

    def __init__(self, texts: pa.Array):
        # Append a placeholder word to each text, to be replaced by its sentinel.
        self._padded = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()), b"$", b"", b" "
        )
        self._bytes = np.frombuffer(b"".join(self._padded.to_pylist()), np.uint8)
        boundaries = run_starts(_IS_WHITESPACE[self._bytes])[1:]
        words_and_gaps = split_bytes(self._bytes, boundaries)
        encoded = words_and_gaps.take(
            np.arange(0, len(boundaries), 2)
        ).dictionary_encode()

        self._ends = boundaries[1::2]
        self._bounds = np.cumsum([0, *pc.binary_length(self._padded).to_pylist()])
        self.firsts = np.searchsorted(self._ends, self._bounds)
        self.symbols = encoded.indices.to_numpy().copy()
        self.symbols[self.firsts[1:] - 1] = len(encoded.dictionary) + np.arange(
            len(texts)
        )

    def without(self, dropped: np.ndarray) -> list[bytes | None]:
        """Return each text minus the dropped words and preceding whitespace (None if unchanged)."""
        is_kept = ~_coverage_mask(
            self._ends[dropped - 1], self._ends[dropped], len(self._bytes)
        )
        texts = [None] * len(self._padded)
        for index in np.flatnonzero(np.diff(np.searchsorted(dropped, self.firsts))):
            span = slice(
                self._bounds[index] + len(" "), self._bounds[index + 1] - len(" $ ")
            )
            texts[index] = self._bytes[span][is_kept[span]].tobytes()
        return texts


@dataclass(frozen=True)
class _RunFinder:
    min_repeats: int
    min_words: int

    def __call__(self, texts: pa.Array) -> tuple:
        words = _WordSequence(texts)
        starts, stops, periods = self._runs(words)
        offsets = np.searchsorted(starts, words.firsts)
        text_starts = words.firsts[:-1].repeat(np.diff(offsets))
        runs = pa.StructArray.from_arrays(
            [starts - text_starts, stops - starts, periods], _RUN_FIELDS
        )
        dropped = np.flatnonzero(
            _coverage_mask(starts + periods, stops, len(words.symbols))
        )
        return (
            np.diff(words.firsts) - 1,
            pa.ListArray.from_arrays(offsets, runs),
            np.diff(np.searchsorted(dropped, words.firsts)),
            words.without(dropped),
        )

    def _runs(self, words: _WordSequence) -> np.ndarray:
        """Return the starts, stops and periods of all runs, sorted by start and then period."""
        grammar = Grammar(words.symbols)
        run_batches = [np.empty((3, 0), np.int64)]
        for points, periods in self._grid(words.firsts):
            is_repeated = words.symbols[points] == words.symbols[points + periods]
            points = points[is_repeated]
            periods = periods[is_repeated]
            shifted_points = points + periods
            starts = points - grammar.extensions(
                points - 1, shifted_points - 1, BACKWARD
            )
            stops = shifted_points + grammar.extensions(points, shifted_points, FORWARD)
            is_run = stops - starts >= self._shortest(periods)
            run_batches.append(
                _deduplicate_runs(np.stack([starts, stops, periods])[:, is_run])
            )
        runs = _deduplicate_runs(np.hstack(run_batches))
        return runs[:, np.lexsort((runs[2], runs[0]))]

    def _grid(
        self, text_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of grid points and their periods.

        Every run contains a grid point at least one period before its end.
        """
        sizes = np.diff(text_offsets) - 1
        text_ids, periods = _expand_counts(sizes // self.min_repeats)
        steps = self._shortest(periods) - periods
        counts = (sizes[text_ids] - periods) // steps
        base_offsets = text_offsets[text_ids] - 1
        batch_starts = run_starts((np.cumsum(counts) - counts) // _POINT_BATCH_SIZE)
        for batch in (
            slice(*bounds) for bounds in pairwise([*batch_starts, len(counts)])
        ):
            grid_ids, ordinals = _expand_counts(counts[batch])
            yield base_offsets[batch][grid_ids] + ordinals * steps[batch][
                grid_ids
            ], periods[batch][grid_ids]

    def _shortest(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods)


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period per span, as a run is also found at multiples of its period."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_starts(runs[0] << 32 | runs[1])]


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, along with ordinals from 1 to that count."""
    indices = np.arange(len(counts)).repeat(counts)
    return (
        indices,
        np.arange(1, len(indices) + 1) - (np.cumsum(counts) - counts)[indices],
    )


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions within any ``[start, stop)`` range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
