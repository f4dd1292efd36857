"""Predefined queries over a directory with the ``documents``, ``pages`` and ``embeddings`` tables.

The conversation and run summaries take a DataFrame instead. Tokenizer files are loaded from a
directory that defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.llm import (
    alignment,
    approximate_search,
    bpe,
    chat,
    exact_search,
    html_extraction,
    language,
    licenses,
    mixing,
    periodic_runs,
    simhash,
    substring_dedup,
    token_counts,
)
from ledgersieve.llm.vocabularies import Vocabulary

BPE_FILE = "word_bpe_49k.json"
BYTES_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer = bpe.BytePairTokenizer(tokenizer_file(BPE_FILE, tokenizer_dir))
    return bpe.round_trip(_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted_df = html_extraction.extract_text(_table(spark, data_dir, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    scanned_df = licenses.scan(_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", "license", "dice", "matches")


def unigram_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring SentencePiece segmentation."""
    model = token_counts.Unigrams.from_sentencepiece(
        tokenizer_file(PIECES_FILE, tokenizer_dir)
    )
    counts_df = token_counts.count_tokens(_table(spark, data_dir, "documents"), model)
    return counts_df.select("doc_id", "n_tokens")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    documents = _table(spark, data_dir, "documents")
    deduped_df = substring_dedup.remove_repeats(documents, window=13, from_files=True)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _words_digest("text").alias("kept_sha256")
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rows by inner product for every 20th id, quantizing in steps of 1/64."""
    embeddings = _table(spark, data_dir, "embeddings")
    return exact_search.top_k(
        embeddings.where("vec_id % 20 = 0"), embeddings, 20, scale=64
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours for every 100th id, using the graph index."""
    embeddings = _table(spark, data_dir, "embeddings")
    index = approximate_search.build_index(embeddings)
    return approximate_search.nearest(embeddings.where("vec_id % 100 = 0"), index, 10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's allocation in a corpus-sized mix with round-robin source weights."""
    documents = _table(spark, data_dir, "documents")
    return mixing.SourceMixer(
        documents, mixing.round_robin_weights(*SOURCE_WEIGHTS)
    ).allotment()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        _table(spark, data_dir, "documents"), 3, max_distance=2
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    documents = _table(spark, data_dir, "documents")
    dictionaries = language.fit_dictionaries(documents.where(~held_out()))
    return language.identify(documents, dictionaries).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def conversation_summaries(turns: DataFrame) -> DataFrame:
    """Format and reparse conversations; return digests of their turns and loss-covered text."""
    parts_df = chat.parse_conversations(chat.format_conversations(turns))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    text_cols = F.concat_ws("", lines).alias("turns"), F.concat_ws(
        "", "loss_texts"
    ).alias("loss")
    conversations_df = parts_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("part", *text_cols))).alias("parts"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.sum("n_escaped").alias("n_escaped"),
    )
    loss_text = F.concat_ws("", "parts.loss")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2(F.concat_ws("", "parts.turns"), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )


def run_summaries(documents: DataFrame) -> DataFrame:
    """Return each document's most repeated run and digests of its runs and collapsed text."""
    runs_df = periodic_runs.find_runs(
        documents.select("doc_id", "text"), min_repeats=4, min_words=6
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", run.start, run["length"], run.period),
    )
    return runs_df.withColumn("top", periodic_runs.most_repeated_run()).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        _words_digest("collapsed").alias("collapsed_sha256"),
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and score how common its token links are."""
    vocabularies = (
        Vocabulary.at(tokenizer_file(name, tokenizer_dir))
        for name in (BYTES_FILE, PIECES_FILE)
    )
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    aligned_df = alignment.align(
        documents, *vocabularies, details=["groups", "id_pairs"]
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    summary_cols = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    hashed_df = aligned_df.select(
        *summary_cols, digest.alias("groups_sha256"), "id_pairs"
    )
    scored_df = alignment.with_agreement(hashed_df)
    return scored_df.select(*summary_cols, "n_best", "count_sum", "groups_sha256")


def held_out() -> Column:
    """Return a predicate for the 25% of ids held out to evaluate language identification."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)


def _words_digest(text_col: str) -> Column:
    """Return the SHA-256 digest of a text's words joined by single spaces."""
    normalized_text = F.trim(
        F.regexp_replace(text_col, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return F.sha2(F.coalesce(normalized_text, F.lit("")), 256)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
