"""Pre-filter many substrings to those that may occur in a set of texts, shuffling neither side."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve import session
from ledgersieve.operators.relational import summarize
from ledgersieve.sources import summaries
from ledgersieve.sources.summaries import PROBED_BYTES, TEXT_INDEX_NAME

# Most n-grams repeat across texts, so one filter word can cover several bytes of text.
_BYTES_PER_WORD = 8
# Above this load most substrings would be false positives, so the filter is not worth building.
_MAX_BYTES_PER_WORD = 256


class NgramBloomFilter:
    """A Bloom filter over the n-grams of a text column.

    The filter is capped at ``spark.ledgersieve.maxFilterWords`` words. More text only raises the
    false positive rate; there are no false negatives.

    Args:
        texts: A DataFrame with a single nullable text column. Scanned twice.
    """

    def __init__(self, texts: DataFrame):
        spark = texts.sparkSession
        texts = texts.toDF(TEXT_INDEX_NAME).selectExpr(
            f"binary({TEXT_INDEX_NAME}) AS {TEXT_INDEX_NAME}"
        )
        total_bytes = texts.selectExpr(
            f"coalesce(sum(length({TEXT_INDEX_NAME})), 0)"
        ).first()[0]
        num_words = min(
            total_bytes // _BYTES_PER_WORD + 1,
            session.limit(spark, session.MAX_FILTER_WORDS),
        )
        self._words = None
        if total_bytes <= num_words * _MAX_BYTES_PER_WORD:
            partial_words_df = texts.mapInArrow(
                partial(summaries.gram_words, num_words), "place long, word long"
            )
            nonzero_words = summarize(
                partial_words_df, ["place"], word="bit_or(word)"
            ).toArrow()
            words = np.zeros(num_words, np.int64)
            words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
            self._words = spark.sparkContext.broadcast(words.tobytes())

    def passing(self, df: DataFrame, substring_expr: str) -> DataFrame:
        """Keep rows whose substring may occur in a text. Substrings must not be null or empty."""
        if (words := self._words) is None:
            return df

        @F.arrow_udf("boolean")
        def might_contain(substrings: pa.Array) -> pa.Array:
            return pa.array(
                summaries.might_contain_substrings(
                    words.value, substrings.fill_null(b"").to_pylist()
                )
            )

        return df.where(
            might_contain(
                F.expr(f"substr(binary({substring_expr}), 1, {PROBED_BYTES})")
            )
        )
