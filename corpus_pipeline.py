"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes the session, the materialized output of the previous stage, and the input table
directory. Every stage except the last preserves its input columns. All stages accept an empty
DataFrame and process the full text without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.llm import bpe, language, mixing, queries, simhash, substring_dedup
from ledgersieve.operators.staging import stage


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, including null and letterless texts.

    The language dictionaries are fitted on the documents' own labels, so all documents are dropped
    if none is labeled. A null label alone does not drop a document, and labels are not modified.
    Ties between languages are rejected. Duplicate rows are either all kept or all dropped.
    """
    dictionaries = language.fit_dictionaries(docs.where(~queries.held_out()))
    classified_df = language.identify(_pack_row_struct(docs), dictionaries)
    return classified_df.where("NOT rejected").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group, plus all rows with a null id.

    Null and blank texts count as duplicates of each other. Identical rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and update ``n_chars``.

    A document is dropped if all its words are removed. If none are removed it is unchanged, even
    if it is null or empty. Rows that share an id are not deduplicated against each other, so
    duplicate rows get the same result.
    """
    deduped_df = substring_dedup.remove_repeats(
        _pack_row_struct(docs), window=13, from_files=True
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(F.col("n_removed") > 0, updated_row).otherwise(F.col("row"))
    retained_df = deduped_df.where("n_removed = 0 OR n_removed < n_words")
    return retained_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, keeping its id, to match the source weights.

    A null source is treated like any other source. Null and empty texts count as zero words but
    are still sampled by id. Duplicate rows all count and are sampled the same number of times.
    """
    return mixing.SourceMixer(
        docs, mixing.round_robin_weights(*queries.SOURCE_WEIGHTS)
    ).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a SHA-256 hash of the decoded text.

    Null or blank text yields no tokens and no decoded text. Duplicate rows are preserved.
    """
    tokenizer = bpe.BytePairTokenizer(queries.tokenizer_file(queries.BPE_FILE))
    return bpe.round_trip(docs, tokenizer).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging each result as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select id and text, and pack all columns into ``row`` so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
