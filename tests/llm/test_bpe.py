"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import sys
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from ledgersieve.llm import bpe, queries
from ledgersieve.llm.tasks import WordCache
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    table,
    with_extra_columns,
    create_documents_df,
)


@pytest.fixture(scope="module", params=[queries.BPE_FILE, "byte_bpe_50k.json"])
def pair(request):
    path = queries.tokenizer_file(request.param)
    return bpe.BytePairTokenizer(path), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(spark, pair, texts):
    tokenizer, reference = pair
    rows = by_id(bpe.decode(bpe.encode(table(spark, texts), tokenizer), tokenizer))
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_edge_case_texts_match_reference(spark, pair):
    assert_matches_reference_tokenizer(spark, pair, EDGE_CASE_TEXTS)


def test_unicode_characters_match_reference(spark, pair):
    codes = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 97),
    ]
    texts = [
        "".join(f"a{chr(c)} {chr(c)}b  {chr(c)}" for c in codes[n::50])
        for n in range(50)
    ]
    assert_matches_reference_tokenizer(spark, pair, texts)


def test_letter_punctuation_and_whitespace_combinations_match_reference(spark, pair):
    parts = [
        "a",
        "S",
        "é",
        "'",
        "s",
        "1",
        ",",
        " ",
        "\n",
        "\N{NO-BREAK SPACE}",
        "<|endoftext|>",
    ]
    assert_matches_reference_tokenizer(
        spark, pair, list(map("".join, product(parts, repeat=4)))
    )


def test_round_trip_query_digests_match_reference(spark, folder, corpus):
    reference = Tokenizer.from_file(str(queries.tokenizer_file(queries.BPE_FILE)))
    result_df = queries.bpe_round_trip(spark, folder)
    assert result_df.dtypes[1] == ("n_tokens", "bigint")
    for row, document in zip(by_id(result_df), corpus, strict=True):
        ids = reference.encode(document["text"], add_special_tokens=False).ids
        assert row == {
            "doc_id": document["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(np.array(ids, "<u4")).hexdigest(),
            "decoded_sha256": sha256(reference.decode(ids, False).encode()).hexdigest(),
        }


@settings(max_examples=200, deadline=None)
@given(
    st.data(), st.sets(st.text("ab", min_size=1, max_size=24), min_size=1, max_size=30)
)
def test_arbitrary_merge_rules_match_reference(data, words):
    vocabulary, merges = {"a": 0, "b": 1}, []
    for _ in range(data.draw(st.integers(0, 20))):
        left, right = (data.draw(st.sampled_from(list(vocabulary))) for _ in range(2))
        if left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            merges.append((left, right))
    reference = models.BPE(vocabulary, merges)
    encoded = bpe.MergeTable(vocabulary, merges).encode_words(words)
    assert {
        word: np.frombuffer(ids, "<u4").tolist() for word, ids in encoded.items()
    } == {word: [token.id for token in reference.tokenize(word)] for word in words}


def test_decode_skips_null_and_unknown_ids(spark, pair):
    tokenizer, reference = pair
    id_lists = [None, [], [None, 320, -1, 10**6, 321], [320]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    expected = ["", "", reference.decode([320, 321]), reference.decode([320])]
    assert [row["decoded"] for row in by_id(bpe.decode(df, tokenizer))] == expected


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark, pair):
    tokenizer, reference = pair
    df = with_extra_columns(
        create_documents_df(spark, [(1, "a"), (1, "a"), (None, "a")]),
        "TOKEN_IDS",
        "input0",
    )
    encoded_df = bpe.encode(df, tokenizer)
    assert encoded_df.columns == ["doc_id", "text", "input0", "odd.`name", "token_ids"]
    assert [row["token_ids"] for row in by_id(encoded_df)] == [
        reference.encode("a").ids
    ] * 3
    assert bpe.decode(bpe.encode(df.limit(0), tokenizer), tokenizer).collect() == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        queries.tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="how it cuts words"):
        bpe.BytePairTokenizer(tmp_path / "changed.json")


def test_word_cache_reuses_results_and_evicts_when_full():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words)
        return {word: len(word) for word in words}

    cache = WordCache(compute_lengths, max_characters=5)
    cache.covering([["ab", "ab"], ["c"]])
    assert cache.covering([["ab", "defg"]]) == {"ab": 2, "c": 1, "defg": 4}
    assert cache.covering([["c"]]) == {"c": 1}
    assert sorted(computed_words) == ["ab", "c", "c", "defg"]
