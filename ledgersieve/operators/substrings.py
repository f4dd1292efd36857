"""Multi-pattern substring search over large token sets, without a cross join.

If the tokens fit the broadcast limit, they are broadcast as an Aho-Corasick automaton and matched
in one pass over the texts. Otherwise the automaton holds only the longest token prefixes that fit.
At each prefix match, the pass extracts a candidate substring for every token length with that
prefix. A size-bounded Bloom filter of the full tokens drops nearly all false positives right away,
and an equi-join with the token table verifies the rest. Both paths give the same result, and texts
are never truncated.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve import session
from ledgersieve.operators.relational import extend, join_lookup, summarize
from ledgersieve.operators.staging import stage

_PREFIX_LENGTHS = (64, 32, 24, 20, 16, 14, 12, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1)

# Max 64-bit Bloom filter words per character of broadcast limit; less than the automaton uses.
_WORDS_PER_CHARACTER = 4
# In each of a token's two hashes, the high bits select a word and the low bits six bits in it.
_BIT_SHIFTS = range(0, 36, 6)
_WORD_SHIFT = 36
# The initial seed of Spark's ``xxhash64``, which seeds each later argument with the previous hash.
_SPARK_HASH_SEED = 42


class TokenSearch:
    """A literal, case-sensitive substring search.

    Args:
        tokens: Non-empty strings in a ``token`` column. Duplicates are allowed.
        characters: An upper bound on the total token length, if already known.
    """

    def __init__(self, tokens: DataFrame, characters: int | None = None):
        spark = tokens.sparkSession
        max_chars = session.limit(spark, session.MAX_BROADCAST_CHARS)
        if characters is None:
            characters = tokens.selectExpr("coalesce(sum(length(token)), 0)").first()[0]
        self._tokens = tokens.select("token")
        self._is_empty = characters == 0
        self._is_whole = characters <= max_chars

        if self._is_whole:
            prefixes = [(token, len(token)) for (token,) in self._tokens.collect()]
            bloom_filter = None
        else:
            prefixes = _select_token_prefixes(self._tokens, max_chars)
            bloom_filter = _build_bloom_filter(
                self._tokens, min(characters, _WORDS_PER_CHARACTER * max_chars)
            )
        lengths_by_prefix = defaultdict(set)
        for prefix, length in prefixes:
            lengths_by_prefix[prefix].add(length)
        empty_prefix_lengths = tuple(lengths_by_prefix.pop("", ()))
        automaton = ahocorasick.Automaton()
        for prefix, token_lengths in lengths_by_prefix.items():
            automaton.add_word(prefix, (len(prefix), tuple(token_lengths)))
        automaton.make_automaton()
        self._sieve = spark.sparkContext.broadcast(
            (automaton, empty_prefix_lengths, bloom_filter)
        )

    def candidates(self, text_col: str) -> Column:
        """Return a text's distinct candidate substrings: all matches and few false positives."""
        return _candidates(self._sieve, text_col)

    def matches(self, df: DataFrame, text_col: str) -> DataFrame:
        """Explode each row by the distinct ``token`` values in its text, dropping ``text_col``."""
        if self._is_empty:
            return extend(df.where("false").drop(text_col), token="string(NULL)")
        candidates_df = df.withColumn("token", F.explode(self.candidates(text_col)))
        return self._confirmed(candidates_df.drop(text_col))

    def mark(
        self, df: DataFrame, text_col: str, key_col: str, flag_col: str
    ) -> DataFrame:
        """Flag rows whose text contains any token. Rows sharing a key must have the same text."""
        if self._is_empty:
            return extend(df, **{flag_col: "false"})
        if self._is_whole:
            return df.withColumn(flag_col, _contains_any_token(self._sieve, text_col))
        # Stage so that the rows are computed once, and shuffle only those with a candidate.
        staged_df = stage(df.withColumn("_candidates", self.candidates(text_col)))
        unmatched_df, candidates_df = (
            staged_df.where(f"size(_candidates) {op} 0") for op in ("=", ">")
        )
        matches_df = self._confirmed(
            candidates_df.selectExpr(key_col, "explode(_candidates) AS token")
        )
        verified_df = join_lookup(
            candidates_df,
            matches_df.selectExpr(key_col, f"true AS {flag_col}").distinct(),
            [key_col],
        )
        flagged_df = extend(unmatched_df, **{flag_col: "false"}).union(
            verified_df.fillna(False, [flag_col])
        )
        return flagged_df.drop("_candidates")

    def _confirmed(self, candidates_df: DataFrame) -> DataFrame:
        if self._is_whole:
            return candidates_df
        return join_lookup(candidates_df, self._tokens.distinct(), ["token"], "semi")


def _select_token_prefixes(tokens: DataFrame, max_chars: int) -> list[tuple[str, int]]:
    """Return distinct ``(prefix, token length)`` pairs, using the longest prefixes that fit."""
    hash_exprs = (f"xxhash64(left(token, {n}), length(token))" for n in _PREFIX_LENGTHS)
    estimates = tokens.selectExpr(
        *(f"approx_count_distinct({expr})" for expr in hash_exprs)
    ).first()
    candidate_lengths = [
        n
        for n, estimate in zip(_PREFIX_LENGTHS, estimates)
        if estimate * n <= max_chars
    ]
    for n in [*candidate_lengths, 0]:
        max_prefixes = max_chars // max(n, 1)
        prefixes_df = tokens.selectExpr(f"left(token, {n})", "length(token)").distinct()
        prefixes = prefixes_df.limit(max_prefixes + 1).collect()
        if len(prefixes) <= max_prefixes:
            return prefixes
    raise ValueError(
        f"{session.MAX_BROADCAST_CHARS} is below the number of token lengths"
    )


def _build_bloom_filter(tokens: DataFrame, num_words: int) -> np.ndarray:
    """Build a Bloom filter of the tokens as an array of ``num_words`` 64-bit words."""
    hashes_df = tokens.selectExpr(
        "explode(array(xxhash64(token), xxhash64(token, token))) AS hash"
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int((hash >>> {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    indexed_df = extend(hashes_df, place=f"(hash >>> {_WORD_SHIFT}) % {num_words}")
    nonzero_words = summarize(
        indexed_df, ["place"], word=f"bit_or({mask_expr})"
    ).toArrow()
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return words.view(np.uint64)


def _contains_any_token(matcher: Broadcast, text_col: str) -> Column:
    @F.arrow_udf("boolean")
    def contains_any_token(texts: pa.Array) -> pa.Array:
        search = matcher.value[0].iter
        values = texts.fill_null("").to_numpy(zero_copy_only=False)
        return pa.array([any(search(value)) for value in values], pa.bool_())

    return contains_any_token(text_col)


def _candidates(matcher: Broadcast, text_col: str) -> Column:
    @F.arrow_udf("array<string>")
    def candidate_tokens(texts: pa.Array) -> pa.Array:
        automaton, empty_prefix_lengths, bloom_filter = matcher.value

        def might_be_token(substring: str) -> bool:
            encoded = substring.encode()
            hash_value = _SPARK_HASH_SEED
            for _ in range(2):
                hash_value = xxhash.xxh64_intdigest(encoded, hash_value)
                word = bloom_filter.item(
                    (hash_value >> _WORD_SHIFT) % len(bloom_filter)
                )
                for shift in _BIT_SHIFTS:
                    if not word >> (hash_value >> shift & 63) & 1:
                        return False
            return True

        def extract_candidates(value: str) -> list[str]:
            if empty_prefix_lengths:
                prefix_matches = (
                    (start, empty_prefix_lengths) for start in range(len(value))
                )
            else:
                prefix_matches = (
                    (end + 1 - prefix_len, lengths)
                    for end, (prefix_len, lengths) in automaton.iter(value)
                )
            substrings = {
                value[start : start + n]
                for start, lengths in prefix_matches
                for n in lengths
            }
            return list(
                substrings
                if bloom_filter is None
                else filter(might_be_token, substrings)
            )

        values = texts.fill_null("").to_numpy(zero_copy_only=False)
        return pa.array(
            [extract_candidates(value) for value in values], pa.list_(pa.string())
        )

    return candidate_tokens(text_col)
