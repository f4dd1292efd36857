"""Test token alignment against the tokenizer libraries and a brute-force, per-byte reference."""

import hashlib
import json
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from ledgersieve.llm import alignment, queries, vocabularies
from ledgersieve.llm.vocabularies import JointEncoder, Vocabulary
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    table,
    with_extra_columns,
    create_documents_df,
)
from tests.rows import configured

# Synthetic fragments that exercise the word-splitting rules of both tokenizers.
FUZZ_FRAGMENTS = [
    *"    \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\x00",
    *"aZ9é€漢🙂.'«",
    "the",
]
FUZZ_FRAGMENTS += [
    "'s",
    "'ll",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
    "\ufffd",
    "\u0301",
]
NON_ROUNDTRIP_TEXT = "a \N{LOWER ONE EIGHTH BLOCK}b c"


def generate_fuzz_texts(count):
    rng = random.Random(2)
    return [
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def paths():
    return [
        queries.tokenizer_file(name)
        for name in (queries.BYTES_FILE, queries.PIECES_FILE)
    ]


@pytest.fixture(scope="module")
def sides(paths):
    return [Vocabulary.at(path) for path in paths]


@pytest.fixture(scope="module")
def brute_force(paths):
    tokenizer_a = tokenizers.Tokenizer.from_file(str(paths[0]))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(model_file=str(paths[1]))

    def count_piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id).replace(
            "\N{LOWER ONE EIGHTH BLOCK}", " "
        )
        return 1 if tokenizer_b.is_byte(token_id) else len(piece.encode())

    def align_text(text):
        ids_a, ids_b = [], []
        if text and "\N{LOWER ONE EIGHTH BLOCK}" not in text:
            ids_a = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
            ids_b = tokenizer_b.encode(text)
        token_sizes = [len(tokenizer_a.id_to_token(n)) for n in ids_a], list(
            map(count_piece_bytes, ids_b)
        )
        byte_to_token = (
            [i for i, size in enumerate(sizes) for _ in range(size)]
            for sizes in token_sizes
        )
        links = Counter(zip(*byte_to_token, strict=True))
        boundaries = set(accumulate(token_sizes[0])) & set(accumulate(token_sizes[1]))
        serialized_ids = (
            "".join(
                f"{n}{';' if end in boundaries else ','}"
                for n, end in zip(ids, accumulate(sizes))
            )
            for ids, sizes in zip((ids_a, ids_b), token_sizes)
        )
        groups = list(
            map("|".join, zip(*(ids.split(";")[:-1] for ids in serialized_ids)))
        )
        pairs = Counter((ids_a[a], ids_b[b]) for a, b in links)
        return {
            "n_a": len(ids_a),
            "n_b": len(ids_b),
            "n_groups": len(groups),
            "n_links": len(links),
            "ids_a": ids_a,
            "ids_b": ids_b,
            "links": [
                {"a": a, "b": b, "n_bytes": size} for (a, b), size in links.items()
            ],
            "groups": ";".join(groups),
            "id_pairs": [
                {"id_a": a, "id_b": b, "links": n}
                for (a, b), n in sorted(pairs.items())
            ],
        }

    return align_text


def compute_agreement_counts(rows):
    pairs_by_row = [
        [(r["ids_a"][x["a"]], r["ids_b"][x["b"]]) for x in r["links"]] for r in rows
    ]
    counts = Counter(pair for pairs in pairs_by_row for pair in pairs)
    max_counts = defaultdict(int)
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    return [
        (
            sum(counts[pair] == max_counts[pair[1]] for pair in pairs),
            sum(map(counts.get, pairs)),
        )
        for pairs in pairs_by_row
    ]


def test_all_alignment_columns_match_brute_force(spark, sides, brute_force):
    texts = [
        *EDGE_CASE_TEXTS,
        NON_ROUNDTRIP_TEXT,
        " ",
        "  x",
        " " * 99,
        *generate_fuzz_texts(5000),
    ]
    actual = by_id(alignment.align(table(spark, texts), *sides))
    for doc_id, (text, row) in enumerate(zip(texts, actual, strict=True)):
        assert row == {"doc_id": doc_id, "text": text, **brute_force(text)}


def test_token_alignment_query_matches_brute_force(spark, folder, corpus, brute_force):
    rows = [brute_force(document["text"]) for document in corpus]
    expected = []
    for document, row, agreement in zip(corpus, rows, compute_agreement_counts(rows)):
        digest = row["groups"] and hashlib.sha256(row["groups"].encode()).hexdigest()
        expected.append(
            (document["doc_id"], *list(row.values())[:4], *agreement, digest)
        )
    result_df = queries.token_alignment(spark, folder)
    assert {dtype for _, dtype in result_df.dtypes[:-1]} == {"bigint"}
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize("max_broadcast_pairs", [5, 10_000])
def test_agreement_handles_ties_and_duplicates_at_any_broadcast_limit(
    spark, sides, brute_force, max_broadcast_pairs
):
    texts = [None, NON_ROUNDTRIP_TEXT, *["a hot pair"] * 100, *generate_fuzz_texts(200)]
    df = with_extra_columns(
        create_documents_df(spark, ((None, text) for text in texts)),
        "key",
        "row",
        "N_best",
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        aligned_df = alignment.align(
            with_extra_columns(df, "id_pairs"), *sides, ["id_pairs"]
        )
        scored_df = alignment.with_agreement(aligned_df, max_broadcast_pairs)
        actual = scored_df.select("text", "key", "row", "n_best", "count_sum").collect()
    expected = zip(texts, compute_agreement_counts(list(map(brute_force, texts))))
    assert Counter(actual) == Counter(
        (text, "key", "row", *sums) for text, sums in expected
    )


@pytest.mark.parametrize("how", ["sum", "mean"])
def test_projected_values_match_per_byte_reference(spark, sides, how):
    texts = [*EDGE_CASE_TEXTS, NON_ROUNDTRIP_TEXT, *generate_fuzz_texts(300) * 2]
    aligned_df = alignment.align(table(spark, texts), *sides, ["ids_a", "links"])
    for row in by_id(
        alignment.project_token_values(
            with_extra_columns(aligned_df, "Carried"), "ids_a", how
        )
    ):
        byte_to_tokens = [
            (link["a"], link["b"])
            for link in row["links"]
            for _ in range(link["n_bytes"])
        ]
        sizes_a, sizes_b = (
            Counter(pair[side] for pair in byte_to_tokens) for side in (0, 1)
        )
        expected = [0] * row["n_b"]
        for a, b in byte_to_tokens:
            expected[b] += row["ids_a"][a] / (
                sizes_a[a] if how == "sum" else sizes_b[b]
            )
        assert row["carried"] == pytest.approx(expected)


def test_projection_returns_null_for_null_or_mismatched_inputs(spark, sides):
    cases = [
        ("a b", None, None),
        ("a b", [True], None),
        ("a b", [None, True], [None, 1]),
        ("", [], []),
        ("a b", [False, True], [0, 1]),
        (None, [], None),
    ]
    df = spark.createDataFrame(
        cases, "text string, `a.mask` array<boolean>, wanted array<int>"
    )
    aligned_df = alignment.align(df, *sides, ["links"])
    aligned_df = aligned_df.selectExpr(
        "`a.mask`", "wanted", "if(text IS NULL, NULL, links) AS links"
    )
    for subset_df in (
        aligned_df,
        aligned_df.where("text = ''"),
        aligned_df.where("false"),
    ):
        actual = alignment.project_token_values(subset_df, "a.mask", "mean").collect()
        assert [row.carried for row in actual] == [
            row.wanted for row in subset_df.collect()
        ]


def test_handles_documents_without_tokens_and_empty_tables(spark, tmp_path):
    no_tokens_df = spark.sql(
        "VALUES (1L, NULL), (2L, ''), (3L, string(X'61FF')) AS t(doc_id, text)"
    )
    for num_rows in (3, 0):
        no_tokens_df.limit(num_rows).write.parquet(
            f"{tmp_path}/{num_rows}/documents.parquet"
        )
        actual = sorted(
            queries.token_alignment(spark, f"{tmp_path}/{num_rows}").collect()
        )
        assert actual == [(doc_id + 1, *[0] * 6, "") for doc_id in range(num_rows)]


def test_word_cache_hits_and_evictions_preserve_encoding(
    sides, brute_force, monkeypatch
):
    monkeypatch.setattr(vocabularies, "_MAX_REMEMBERED_BYTES", 2_000)
    encoder = JointEncoder(sides)
    texts = generate_fuzz_texts(600)
    for start in (0, 0, *range(0, 600, 25)):
        batch = texts[start : start + 50]
        actual = encoder.encode(pa.array(batch, pa.binary()))
        for name, ids in zip(("ids_a", "ids_b"), actual):
            assert ids.to_pylist() == [brute_force(text)[name] for text in batch]


def test_tokenizer_without_word_splitting_encodes_full_texts(paths, tmp_path):
    config = json.loads(paths[0].read_text())
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "uncut.json").write_text(json.dumps(config))
    vocabulary = Vocabulary.at(tmp_path / "uncut.json")
    texts = generate_fuzz_texts(100)
    (actual,) = JointEncoder([vocabulary]).encode(pa.array(texts, pa.binary()))
    assert not vocabulary.is_wordwise
    assert actual.to_pylist() == vocabulary.encode([f" {text}" for text in texts])
