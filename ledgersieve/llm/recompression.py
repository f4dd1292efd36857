"""Build a run-length grammar of a sequence and answer longest common extension (LCE) queries.

Recompression alternates two steps until one symbol remains. Block compression replaces each maximal
repeat ``a^k`` with a new symbol. Pair compression partitions the symbols into left and right sets
and replaces each adjacent left-right pair with a new symbol. Both depend only on neighbouring
symbols, so equal substrings have the same derivation except for one node per level at either end.
Two positions can therefore be compared in one ascent and one descent, with constant work per level.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgersieve.llm.tasks import run_starts

FORWARD, BACKWARD = 1, -1


class Level(NamedTuple):
    """One level of the derivation tree.

    Attributes:
        symbols: The symbol of each node. Equal symbols derive equal substrings.
        firsts: The offset of each node's first child in the level below, then that level's size.
        of_blocks: Whether a node's children are copies of one symbol rather than a pair.
    """

    symbols: np.ndarray
    firsts: np.ndarray | None = None
    of_blocks: bool = False

    def entrance(self, nodes: np.ndarray, direction: int) -> np.ndarray:
        """Return the position of each node's first child in the given traversal direction."""
        return (
            self.firsts[nodes] if direction == FORWARD else self.firsts[nodes + 1] - 1
        )

    def agree(self, positions: np.ndarray) -> np.ndarray:
        return self.symbols[positions[0]] == self.symbols[positions[1]]


class Grammar:
    """A run-length grammar of a sequence of non-negative integers.

    Symbols are partitioned by a random hash, which shortens a level by a quarter on average, so the
    expected depth is logarithmic and the size linear. Query results do not depend on the hash.
    """

    def __init__(self, sequence: np.ndarray):
        # Two unique sentinels stop every traversal at the ends of the sequence.
        self._unused = int(sequence.max(initial=0)) + 3
        sentinels = self._unused - 2, self._unused - 1
        self.levels = [
            Level(
                np.concatenate([sentinels[:1], sequence, sentinels[1:]], dtype=np.int32)
            )
        ]
        rng = np.random.default_rng(0)
        while len(self.levels[-1].symbols) > 1:
            self._compress_blocks()
            self._compress_pairs(*rng.integers(1 << 64, size=2, dtype=np.uint64))

    def extensions(
        self, positions_a: np.ndarray, positions_b: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the LCE length in the given direction for each pair of distinct positions.

        A position may be one step outside the sequence, in which case the length is 0.
        """
        query_ids = np.arange(len(positions_a))
        positions = np.stack([positions_a, positions_b]) + 1
        stack = []
        for child_level, level in pairwise(self.levels):
            if not len(query_ids):
                break
            positions, parents, ascends = _ascend_level(
                child_level, level, positions, direction
            )
            stack.append(
                (child_level, level, query_ids[~ascends], positions[:, ~ascends])
            )
            query_ids = query_ids[ascends]
            positions = parents[:, ascends]
        for child_level, level, stopped_ids, stopped_positions in reversed(stack):
            query_ids = np.concatenate([query_ids, stopped_ids])
            positions = np.hstack(
                [
                    _descend_level(child_level, level, positions, direction),
                    stopped_positions,
                ]
            )
        mismatch_positions = np.empty(len(positions_a), np.int64)
        mismatch_positions[query_ids] = positions[0] - 1
        return (mismatch_positions - positions_a) * direction

    def _compress_blocks(self) -> None:
        symbols = self.levels[-1].symbols
        offsets = np.append(run_starts(symbols), len(symbols))
        compressed = symbols[offsets[:-1]]
        run_lengths = np.diff(offsets)
        if len(blocks := np.flatnonzero(run_lengths > 1)):
            compressed[blocks] = self._symbols_for(
                compressed[blocks], run_lengths[blocks]
            )
            self.levels.append(
                Level(compressed, offsets.astype(np.int32), of_blocks=True)
            )

    def _compress_pairs(self, multiplier: np.uint64, increment: np.uint64) -> None:
        symbols = self.levels[-1].symbols
        is_left = symbols.astype(np.uint64) * multiplier + increment >= 1 << 63
        if len(pair_starts := np.flatnonzero(is_left[:-1] > is_left[1:])):
            is_first_child = np.ones(len(symbols) + 1, bool)
            is_first_child[pair_starts + 1] = False
            offsets = np.flatnonzero(is_first_child)
            compressed = symbols[offsets[:-1]]
            pairs = pair_starts - np.arange(len(pair_starts))
            compressed[pairs] = self._symbols_for(
                symbols[pair_starts], symbols[pair_starts + 1]
            )
            self.levels.append(Level(compressed, offsets.astype(np.int32)))

    def _symbols_for(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Assign a new symbol to each distinct rule: (symbol, run length) or (left, right)."""
        rules = pa.array(heads.astype(np.int64) << 32 | tails).dictionary_encode()
        first_symbol, self._unused = self._unused, self._unused + len(rules.dictionary)
        return rules.indices.to_numpy() + first_symbol


def _ascend_level(
    child_level: Level, level: Level, positions: np.ndarray, direction: int
):
    """Advance pairs of positions to node boundaries on the next level up.

    Returns the new positions, the parent nodes, and a mask of the pairs that reached a boundary.
    The remaining pairs stop at mismatching symbols.
    """
    parents = np.searchsorted(level.firsts, positions.astype(np.int32), "right") - 1
    is_match = child_level.agree(positions)
    is_mid_node = is_match & (positions != level.entrance(parents, direction)).any(
        axis=0
    )
    remaining = (level.entrance(parents, -direction) - positions) * direction + 1
    ascends = is_match & (~is_mid_node | (remaining[0] == remaining[1]))
    return (
        positions + direction * is_mid_node * remaining.min(axis=0),
        parents + direction * is_mid_node,
        ascends,
    )


def _descend_level(
    child_level: Level, level: Level, nodes: np.ndarray, direction: int
) -> np.ndarray:
    """Map pairs of mismatching nodes to their first mismatching positions on the level below."""
    positions = level.entrance(nodes, direction)
    skip_length = (
        (level.firsts[nodes + 1] - level.firsts[nodes]).min(axis=0)
        if level.of_blocks
        else 1
    )
    return positions + direction * child_level.agree(positions) * skip_length
