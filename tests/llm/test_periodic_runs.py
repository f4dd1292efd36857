"""Tests for periodic runs and longest common extensions against brute force, on synthetic texts."""

import hashlib
import random
import re
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve.llm import periodic_runs, queries
from ledgersieve.llm.recompression import BACKWARD, FORWARD, Grammar
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    table,
    with_extra_columns,
    create_documents_df,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_runs(words, min_repeats=4, min_words=6):
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        for start, end in np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_repeats * period):
                run = symbols[start : end + period]
                if not any(np.array_equal(run[q:], run[:-q]) for q in range(1, period)):
                    runs.append((start, len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_runs(words, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in dropped]


def summary(doc_id, words):
    runs = brute_force_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = "".join("{},{},{}\n".format(*run) for run in runs), " ".join(
        remove_repeated_runs(words, runs)
    )
    digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def nested_repeats(seed):
    rng, words = random.Random(seed), []
    for _ in range(rng.randint(1, 12)):
        words += rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 4))
        suffix = words[-rng.randint(1, 25) :]
        words += (suffix * 6)[: rng.randint(0, 6 * len(suffix))]
    return " ".join(words)


def generate_fibonacci_text(min_words):
    previous, current = "a", "ab"
    while len(current) < min_words:
        previous, current = current, current + previous
    return " ".join(current)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=4), st.integers(1, 5)),
        max_size=5,
    )
)
def test_longest_common_extensions_match_brute_force(segments):
    sequence = [symbol for pattern, repeats in segments for symbol in pattern * repeats]
    grammar = Grammar(np.array(sequence, np.int32))
    positions = range(-1, len(sequence) + 1)
    pairs = [(i, j) for i, j in product(positions, positions) if i != j]

    def compute_extension(i, j, direction):
        in_bounds = 0 <= min(i, j) and max(i, j) < len(sequence)
        is_match = in_bounds and sequence[i] == sequence[j]
        return (
            1 + compute_extension(i + direction, j + direction, direction)
            if is_match
            else 0
        )

    for direction in (FORWARD, BACKWARD):
        actual = grammar.extensions(*np.array(pairs).T, direction)
        assert actual.tolist() == [
            compute_extension(*pair, direction) for pair in pairs
        ]


def test_repetitive_sequence_yields_small_shallow_grammar():
    grammar = Grammar(np.tile(np.arange(7), 20_000))
    assert len(grammar.levels) < 60 and any(level.of_blocks for level in grammar.levels)
    assert len(set().union(*(level.symbols.tolist() for level in grammar.levels))) < 50


@pytest.mark.parametrize("min_repeats, min_words", [(4, 6), (2, 1), (3, 20)])
def test_runs_match_brute_force(spark, min_repeats, min_words):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *map(nested_repeats, range(200)),
        generate_fibonacci_text(600),
    ]
    texts += [
        "x " * 5,
        "x " * 6,
        "$ " * 5,
        "$ " * 7,
        "a b " * 3 + "a",
        "a b " * 4,
        "a A " * 3,
    ]
    actual = by_id(periodic_runs.find_runs(table(spark, texts), min_repeats, min_words))
    for text, row in zip(texts, actual, strict=True):
        words = WORD_PATTERN.findall(text or "")
        runs = brute_force_runs(words, min_repeats, min_words)
        collapsed_words = remove_repeated_runs(words, runs)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert (row["n_words"], row["n_dropped"]) == (
            len(words),
            len(words) - len(collapsed_words),
        )
        assert (
            WORD_PATTERN.findall(row["collapsed"]) == collapsed_words
            if runs
            else row["collapsed"] == text
        )


def test_handles_long_texts_and_periods_without_truncation(spark):
    texts = [
        EDGE_CASE_TEXTS[-1],
        "ha " * 400_000,
        " ".join(map(str, range(300_000))) + " no" * 6,
    ]
    actual = by_id(periodic_runs.find_runs(table(spark, texts)))
    assert [[tuple(run.values()) for run in row["runs"]] for row in actual] == [
        [(0, 60_000, 7919)],
        [(0, 400_000, 1)],
        [(300_000, 6, 1)],
    ]


def test_collapsing_preserves_surrounding_whitespace(spark):
    text = "\tSay  it:\n" + "so\u00a0much  more " * 4 + "so\u00a0much\n\nEnd. "
    (row,) = periodic_runs.find_runs(table(spark, [text])).collect()
    assert row.collapsed == "\tSay  it:\nso\u00a0much  more\n\nEnd. "


def test_summaries_match_brute_force(spark, corpus):
    tied_runs_text = "a b " * 6 + "c " * 6
    texts = [
        None,
        "",
        tied_runs_text,
        *map(nested_repeats, range(50)),
        *(d["text"] for d in corpus[:200]),
    ]
    actual = [
        tuple(row.values()) for row in by_id(queries.run_summaries(table(spark, texts)))
    ]
    assert actual == [
        summary(n, WORD_PATTERN.findall(text or "")) for n, text in enumerate(texts)
    ]
    assert actual[2][1:6] == (2, 0, 12, 2, 6000)


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    df = with_extra_columns(
        create_documents_df(spark, [(None, "go " * 6)] * 2), "runs", "Collapsed", "top"
    )
    runs_df = periodic_runs.find_runs(df)
    assert (
        runs_df.select("top", "`odd.``name`", "collapsed").collect()
        == [("top", "odd.`name", "go ")] * 2
    )
    assert [row.n_runs for row in queries.run_summaries(df).collect()] == [1, 1]
    assert queries.run_summaries(df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="two repeats"):
        periodic_runs.find_runs(df, min_repeats=1)
