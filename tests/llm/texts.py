"""Synthetic documents and DataFrame helpers for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Synthetic edge cases: blank texts, unusual characters, very long texts and one duplicate.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "one",
    "Two  WORDS\n",
    "it's 'S I'll 12.5% a_b",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ",
    "cafe\N{COMBINING ACUTE ACCENT} café no\N{NO-BREAK SPACE}break\x85next\x1cfield\x00nul",
    "漢字とかな。🙂👍🏽 \N{LINE SEPARATOR} \N{ZERO WIDTH SPACE}",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "a" * 30_001,
    " ".join(f"w{number % 7919}" for number in range(60_000)),
]


def table(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus one whose name needs quoting, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in [*names, "odd.`name"]})


def by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key])
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate a text of random words, each with one to four syllables."""
    rng = random.Random(seed)
    pool = syllables.split()
    return " ".join(
        "".join(rng.choices(pool, k=rng.randint(1, 4))) for _ in range(num_words)
    )
