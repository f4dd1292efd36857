"""Tests for token counts against the Unigram model from the tokenizers library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import models

from ledgersieve.llm import queries
from ledgersieve.llm.token_counts import Unigrams, count_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    table,
    with_extra_columns,
    create_documents_df,
)


@pytest.fixture(scope="module")
def library_count():
    sp = SentencePieceProcessor(
        model_file=str(queries.tokenizer_file(queries.PIECES_FILE))
    )
    pieces = [(sp.id_to_piece(i), sp.get_score(i)) for i in range(sp.get_piece_size())]
    model = models.Unigram(pieces, sp.unk_id(), True)
    return lambda text: len(model.tokenize(sp.normalize(text or "")))


def count(model: Unigrams, text: str) -> int:
    words = model.words(text)
    return sum(map(model.count_words(words).get, words))


def test_query_matches_tokenizers_on_sample_corpus(
    spark, folder, corpus, library_count
):
    counts = [row["n_tokens"] for row in by_id(queries.unigram_counts(spark, folder))]
    assert counts == [library_count(document["text"]) for document in corpus]


def test_handles_edge_case_texts(spark, library_count):
    model = Unigrams.from_sentencepiece(queries.tokenizer_file(queries.PIECES_FILE))
    rows = by_id(count_tokens(table(spark, EDGE_CASE_TEXTS), model))
    assert [row["n_tokens"] for row in rows] == list(
        map(library_count, EDGE_CASE_TEXTS)
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.text("aabb▁é", max_size=20),
    st.booleans(),
)
def test_matches_tokenizers_with_tied_scores_and_unknown_characters(
    scores, text, byte_fallback
):
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    model = models.Unigram(
        [*((token, 0) for token in reserved), *scores.items()], 0, byte_fallback
    )
    assert count(Unigrams(scores, byte_fallback), text) == len(model.tokenize(text))


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {"a": -1, "b": -1, "c": -9, "d": -1, "cd": -1, "abc": -2}
    assert count(Unigrams(scores), "abcd") == 3


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    model = Unigrams({"a": -1.0})
    df = with_extra_columns(
        create_documents_df(spark, [(1, "aa"), (1, "aa"), (None, "a")]), "n_tokens"
    )
    result_df = count_tokens(df, model)
    assert result_df.columns == ["doc_id", "text", "odd.`name", "n_tokens"]
    assert [row["n_tokens"] for row in by_id(result_df)] == [2, 2, 1]
    assert count_tokens(df.limit(0), model).collect() == []
