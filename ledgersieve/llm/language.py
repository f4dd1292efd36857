"""Identify the language of a text by finding the dictionary that compresses it best.

Each language has a zstandard raw-content dictionary built from a bounded sample of its labelled
text. Fitting scans the labelled texts once and shuffles only the sample. Identification requires no
shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import nsmallest
from itertools import accumulate, groupby
from math import log

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.tasks import decode_utf8, encode_utf8, with_arrow_columns
from ledgersieve.operators.relational import collect_bounded, create_local_df, summarize
from ledgersieve.operators.staging import stage

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_NON_WORD_CHARS = regex.compile(r"[^\p{L}\p{M} ][^\p{L}\p{M}]*")
# A larger block would act as its own dictionary, shrinking the margins between languages.
_BLOCK_BYTES = 4096
_COMPRESSION_LEVEL = 5
# Makes zstandard compress even a two-word block, which it would otherwise store uncompressed.
_PADDING = bytes(64)
# Number of log-scale bins for the sampling hash (the "ticket" column). Each bin's upper bound is
# about 20% higher than the previous one.
_HISTOGRAM_BINS = 256


def fit_dictionaries(
    labelled: DataFrame,
    passages_per_language: int = 512,
    passage_length: int = 512,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from the ``text`` of its rows.

    Rows with a null label or no letters are ignored, and duplicate texts count once. The sample
    depends only on the texts, not on ids, row order or partitioning.

    Args:
        labelled: DataFrame with ``text`` and ``lang``. Empty input produces no dictionaries.
        passages_per_language: Maximum sample size per language. The texts with the lowest hashes
            are selected.
        passage_length: Maximum characters taken from each text, at an offset derived from its hash.
        max_languages: Maximum number of distinct labels. Exceeding it raises an error, because
            every task holds all dictionaries in memory.
    """
    max_offset = F.greatest(F.length("text") - passage_length, F.lit(0))
    start = (F.pmod("ticket", max_offset + 1) + 1).cast("int")
    passages_df = (
        labelled.select(
            F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
        )
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("ticket", F.shiftrightunsigned(F.xxhash64("text"), 1))
        .select(
            "lang",
            "ticket",
            F.substring("text", start, passage_length).alias("passage"),
        )
    )
    candidates_df = passages_df.mapInArrow(
        partial(_sample_partition, passages_per_language), passages_df.schema
    )
    samples = _sample_per_language(
        stage(candidates_df.distinct()), passages_per_language, max_languages
    )
    return _join_without_outliers(
        {language: list(map(_words, texts)) for language, texts in samples.items()}
    )


def identify(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    text: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, computed from the full text column only.

    ``lang_pred`` is the language with the smallest compressed size, with ties broken by name.
    ``score`` is its margin: the fraction of bytes saved relative to the runner-up, or 1 if there is
    no runner-up. A row is ``rejected`` if the margin is below ``min_margin``.

    Texts that are null or contain no letters are rejected as ``und`` with score 0, as are all texts
    if there are no dictionaries. Duplicate rows are preserved.
    """
    classifier = _LanguageClassifier(dictionaries, min_margin)
    output_schema = "lang_pred string, score double, rejected boolean"
    return with_arrow_columns(
        documents, output_schema, classifier.verdicts, encode_utf8(text)
    )


class _LanguageClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float = 0.0):
        self._dictionaries = dict(dictionaries)
        self._min_margin = min_margin
        self._compressors = None

    def verdicts(self, texts: pa.Array) -> list[tuple]:
        return list(zip(*map(self._verdict, decode_utf8(texts))))

    def best(self, normalized_text: bytes) -> tuple[str, float]:
        """Return the language with the smallest compressed size and its margin."""
        if self._compressors is None:
            self._compressors = {
                language: _make_compressor(d)
                for language, d in self._dictionaries.items()
            }
        offsets = range(0, len(normalized_text), _BLOCK_BYTES)
        blocks = [
            normalized_text[offset : offset + _BLOCK_BYTES] + _PADDING
            for offset in offsets
        ]
        (size, language), *runners_up = sorted(
            (sum(map(len, map(compressor.compress, blocks))), language)
            for language, compressor in self._compressors.items()
        )
        return language, 1 - size / runners_up[0][0] if runners_up else 1.0

    def _verdict(self, text: str) -> tuple[str, float, bool]:
        if not (self._dictionaries and _LETTER.search(text)):
            return UNDETERMINED, 0.0, True
        language, margin = self.best(_words(text))
        return language, margin, margin < self._min_margin


def _join_without_outliers(samples: dict[str, list[bytes]]) -> dict[str, bytes]:
    """Concatenate each language's passages, dropping those misclassified in 2-fold cross-validation.

    Labelled texts can quote other languages, and a quotation in a dictionary would cause false
    matches for the quoted language. If a language would lose at least half of its passages, its
    sample is too small to detect outliers reliably, so all of them are kept.
    """
    classifiers = [
        _LanguageClassifier(
            {
                language: b"".join(passages[fold::2])
                for language, passages in samples.items()
            }
        )
        for fold in (1, 0)
    ]
    dictionaries = {}
    for language, passages in samples.items():
        inliers = [
            passage
            for i, passage in enumerate(passages)
            if classifiers[i % 2].best(passage)[0] == language
        ]
        dictionaries[language] = b"".join(
            inliers if 2 * len(inliers) > len(passages) else passages
        )
    return dictionaries


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor with minimal frame overhead, so output sizes reflect only the text."""
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _words(text: str) -> bytes:
    """Normalize text to lowercase words. Digits, symbols and case carry little language signal."""
    return _NON_WORD_CHARS.sub(" ", f" {text.lower()}\n").encode()


def _sample_per_language(
    passages_df: DataFrame, count: int, max_languages: int
) -> dict[str, list]:
    """Return up to ``count`` passages per language, choosing those with the lowest hashes.

    A histogram of the hashes gives a cutoff bin per language, which limits the rows collected.
    """
    binned_df = passages_df.withColumn(
        "grade", F.floor(F.log1p("ticket") * _HISTOGRAM_BINS / log(2**63))
    )
    histograms_df = summarize(
        summarize(binned_df, ["lang", "grade"], size="count(1)"),
        ["lang"],
        sizes="sort_array(collect_list(struct(grade, size)))",
    )
    cutoffs, expected_rows = [], 0
    for language, bins in collect_bounded(
        histograms_df, max_languages, "The list of languages"
    ):
        cumulative_counts = list(accumulate(size for _, size in bins))
        cutoff_index = min(bisect_left(cumulative_counts, count), len(bins) - 1)
        cutoffs.append((language, bins[cutoff_index].grade))
        expected_rows += cumulative_counts[cutoff_index]
    cutoffs_df = create_local_df(
        passages_df.sparkSession, cutoffs, "lang string, reach long"
    )
    candidates_df = binned_df.join(F.broadcast(cutoffs_df), "lang").where(
        "grade <= reach"
    )
    rows = sorted(
        collect_bounded(
            candidates_df.select(*passages_df.columns), expected_rows, "The sample"
        )
    )
    by_language = groupby(rows, key=lambda row: row.lang)
    return {
        language: [row.passage for row in group][:count]
        for language, group in by_language
    }


def _sample_partition(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's ``count`` distinct passages with the lowest hashes for each language."""
    candidates, schema = defaultdict(set), None
    for batch in batches:
        schema = batch.schema
        for row in zip(*batch.to_pydict().values()):
            candidates[row[0]].add(row)
        for language, rows in candidates.items():
            candidates[language] = set(nsmallest(count, rows))
    for rows in candidates.values():
        yield pa.record_batch(
            [list(column) for column in zip(*sorted(rows))], schema=schema
        )
