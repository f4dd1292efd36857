"""Tests for language identification, fitted on a bounded sample and evaluated on held-out data."""

from zlib import crc32

import pytest
import xxhash
from pyspark.sql import functions as F

from ledgersieve.llm import language, queries
from ledgersieve.llm.language import fit_dictionaries, identify
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    generate_text,
    table,
    with_extra_columns,
    create_documents_df,
)

# Two synthetic languages.
SYLLABLES = {"aa": "ka lo mi ne su ta ri po", "bb": "ер ст но ви да жу пе ко"}
SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(n, 120, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(60)
    ]
    rows += [(None, "no label"), ("cc", None), ("cc", "12 34"), *[rows[0]] * 100]
    return with_extra_columns(spark.createDataFrame(rows, SCHEMA), "ticket", "passage")


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(labelled)


def test_held_out_accuracy_on_sample_corpus(spark, folder, corpus):
    rows = by_id(queries.document_languages(spark, folder))
    assert [row["held_out"] for row in rows] == [
        crc32(b"%d" % d["doc_id"]) % 4 == 2 for d in corpus
    ]
    correct = [
        row["lang_pred"] == d["lang"] for row, d in zip(rows, corpus) if row["held_out"]
    ]
    assert sum(correct) >= 0.97 * len(correct)
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert sum(row["rejected"] for row in rows) <= 0.01 * len(rows)


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, folder, tmp_path
):
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    overrides = {
        "lang": F.when(~queries.held_out(), F.col("lang")).otherwise("xx"),
        "source": F.lit(""),
    }
    documents_df.withColumns(overrides).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        by_id(queries.document_languages(spark, path)) for path in (folder, tmp_path)
    )
    assert before == after


def test_training_sample_is_bounded_and_independent_of_duplicates_and_row_order(
    labelled,
):
    small_dictionaries = fit_dictionaries(
        labelled, passages_per_language=8, passage_length=100
    )
    assert small_dictionaries.keys() == SYLLABLES.keys()
    assert all(
        700 < len(content.decode()) <= 8 * 102
        for content in small_dictionaries.values()
    )
    assert (
        fit_dictionaries(labelled.distinct().repartition(5), 8, 100)
        == small_dictionaries
    )
    with pytest.raises(ValueError, match="more than"):
        fit_dictionaries(labelled, max_languages=1)


def test_scores_full_text_and_preserves_margin_for_long_documents(spark, dictionaries):
    texts = [
        generate_text(100, 2000, SYLLABLES["aa"])
        + " "
        + generate_text(101, 40_000, SYLLABLES["bb"]),
        "Kalo mine.",
    ]
    rows = by_id(identify(table(spark, texts), dictionaries))
    assert [(row["lang_pred"], row["rejected"]) for row in rows] == [
        ("bb", False),
        ("aa", False),
    ]


def test_tie_is_broken_alphabetically_and_marked_rejected(spark, dictionaries):
    identical_dictionaries = {"y": dictionaries["aa"], "x": dictionaries["aa"]}
    assert identify(
        table(spark, [generate_text(5, 50)]), identical_dictionaries
    ).first()[2:] == ("x", 0.0, True)


def test_handles_edge_case_texts(spark, dictionaries):
    rows = by_id(identify(table(spark, ["12 + 3 🙂", *EDGE_CASE_TEXTS]), dictionaries))
    assert {(r["lang_pred"], r["score"], r["rejected"]) for r in rows[:4]} == {
        ("und", 0.0, True)
    }
    assert all(
        row["lang_pred"] in SYLLABLES and 0 <= row["score"] <= 1 for row in rows[4:]
    )


def test_handles_zero_or_one_training_language(spark, labelled):
    df = table(spark, ["word"])
    single_language = fit_dictionaries(spark.createDataFrame([("aa", "a")], SCHEMA))
    assert identify(df, single_language).first()[2:] == ("aa", 1.0, False)
    assert identify(df, fit_dictionaries(labelled.limit(0))).first()[2:] == (
        "und",
        0.0,
        True,
    )


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(
    spark, dictionaries
):
    df = with_extra_columns(
        create_documents_df(spark, [(n, generate_text(99, 40)) for n in (1, 1, None)]),
        "score",
    )
    predictions_df = identify(df, dictionaries)
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "odd.`name",
        "lang_pred",
        "score",
        "rejected",
    ]
    assert [row.lang_pred for row in predictions_df.collect()] == ["aa"] * 3
    assert identify(df.limit(0), dictionaries).collect() == []


def test_sampling_and_margins_match_reference_implementation(spark, labelled):
    dictionaries = fit_dictionaries(
        labelled, passages_per_language=10, passage_length=5_000
    )
    for lang, syllables in SYLLABLES.items():
        texts = [generate_text(n, 120, syllables) for n in range(60)]
        texts.sort(key=lambda text: xxhash.xxh64_intdigest(text.encode(), 42))
        assert dictionaries[lang].decode() == "".join(
            f" {text} " for text in texts[:10]
        )

    mixed_texts = [
        f"{generate_text(n, 90 * n)} {generate_text(n, 400, SYLLABLES['bb'])}"
        for n in range(1, 12)
    ]
    for text, row in zip(
        mixed_texts,
        by_id(identify(table(spark, mixed_texts), dictionaries)),
        strict=True,
    ):
        padded = f" {text} ".encode()
        blocks = [
            padded[offset : offset + 4096] + bytes(64)
            for offset in range(0, len(padded), 4096)
        ]
        (best_size, lang), (second_best_size, _) = sorted(
            (
                sum(
                    len(language._make_compressor(content).compress(block))
                    for block in blocks
                ),
                lang,
            )
            for lang, content in dictionaries.items()
        )
        assert (row["lang_pred"], row["score"]) == (
            lang,
            1 - best_size / second_best_size,
        )
        assert row["rejected"] == (row["score"] < 0.01)
