"""Bloom filter pre-filtering, without a shuffle, for joins to tables too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve import session
from ledgersieve.operators.relational import fits_broadcast, join_lookup, summarize

# This many keys per 64-bit word gives a false positive rate of about 1 in 300.
_KEYS_PER_WORD = 4
# Above this load most rows would be false positives, so the filter is not worth broadcasting.
_MAX_KEYS_PER_WORD = 24
# The high bits of a key's hash select a word, and the low bits select six bits in that word.
_BIT_SHIFTS = range(0, 36, 6)
_WORD_SHIFT = 36


class KeyBloomFilter:
    """A Bloom filter over join keys, stored as a broadcast table of 64-bit words.

    The table is capped at ``spark.ledgersieve.maxFilterWords`` rows. More keys only raise the
    false positive rate; there are no false negatives. Matching is null-safe.

    Args:
        keys: The join keys, with the same column names as the DataFrame to filter. Scanned twice.
    """

    def __init__(self, keys: DataFrame):
        num_keys = keys.count()
        max_words = session.limit(keys.sparkSession, session.MAX_FILTER_WORDS)
        num_words = min(num_keys // _KEYS_PER_WORD + 1, max_words)
        hash_expr = f"xxhash64({', '.join(f'CAST({key} AS {dtype})' for key, dtype in keys.dtypes)})"
        self._place = f"({hash_expr} >>> {_WORD_SHIFT}) % {num_words}"
        self._bits = " | ".join(
            f"shiftleft(1L, int(({hash_expr} >>> {n}) & 63))" for n in _BIT_SHIFTS
        )
        self._words = None
        if num_keys <= num_words * _MAX_KEYS_PER_WORD:
            indexed_df = keys.selectExpr("*", f"{self._place} AS _place")
            self._words = summarize(
                indexed_df, ["_place"], _word=f"bit_or({self._bits})"
            )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches."""
        if self._words is None:
            return df, df.where("false")
        word_index = self._words["_place"]
        word = self._words["_word"]
        mask = F.expr(self._bits)
        joined_df = df.join(
            F.broadcast(self._words), F.expr(self._place) == word_index, "left"
        )
        might_match = word.bitwiseAND(mask).eqNullSafe(mask)
        return joined_df.where(might_match).drop(word_index, word), joined_df.where(
            ~might_match
        ).drop(word_index, word)


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join to a materialized key table, shuffling only possible matches."""
    candidates_df = df if fits_broadcast(keys) else KeyBloomFilter(keys).split(df)[0]
    return join_lookup(candidates_df, keys, keys.columns, "semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left anti join to a materialized key table, shuffling only possible matches."""
    if fits_broadcast(keys):
        return join_lookup(df, keys, keys.columns, "anti")
    candidates_df, unmatched_df = KeyBloomFilter(keys).split(df)
    return unmatched_df.union(join_lookup(candidates_df, keys, keys.columns, "anti"))
