"""Helpers for running Python functions over a DataFrame in Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgersieve import session
from ledgersieve.functions.literals import quoted
from ledgersieve.operators.staging import AppendableStage, stage

SLICE_BYTES = 1 << 21

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_arrow_columns(
    df: DataFrame, schema: str, compute: Callable[..., Sequence], *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``compute`` receives one Arrow array per input and returns one array or list per new column.
    Only the inputs leave the JVM, in slices holding about ``SLICE_BYTES`` of the first input.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0]):
                results = compute(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_memory()

    input_struct = F.struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    result = F.arrow_udf(process_batches, output_schema)(input_struct)
    passthrough_cols = [
        quoted(name) for name in df.columns if name.lower() not in output_schema.names
    ]
    # Wrap the UDF in a generator: Catalyst would duplicate a plain call into every filter or
    # Python UDF that uses its result.
    return df.select(*passthrough_cols, F.inline(F.array(result)))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the user has configured a size."""
    session.set_default_conf(spark, _ARROW_BATCH_BYTES_CONF, str(SLICE_BYTES))


def stage_and_free_shuffles(
    df: DataFrame, target: AppendableStage | None = None
) -> DataFrame:
    """Stage the DataFrame and have Spark delete its shuffle files as soon as the query finishes."""
    with session.overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return stage(df, target)


def release_memory() -> None:
    """Release unused Arrow memory to the OS; a worker would otherwise retain it between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def encode_utf8(col_name: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(quoted(col_name)).cast("string"), F.lit("")).cast("binary")


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode an ``encode_utf8`` column. Invalid UTF-8 bytes become replacement characters."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def split_bytes(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Split a buffer into the byte ranges between consecutive offsets, without copying it."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of texts or integer lists that exceed ``target_bytes`` by at most the last row."""
    if pa.types.is_list(values.type):
        lengths = (
            pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64) * 4
        )
    else:
        lengths = pc.binary_length(values).fill_null(0).to_numpy()
    starts = run_starts((np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


class WordCache:
    """Per-task cache of results by word, cleared once its keys exceed ``max_characters`` in total."""

    def __init__(
        self, compute: Callable[[set[str]], Mapping], max_characters: int = 4_000_000
    ):
        self._compute = compute
        self._max_characters = max_characters
        self._characters = 0
        self._known = {}

    def covering(self, texts: Iterable[list[str]]) -> Mapping:
        """Return a mapping that includes every word in ``texts``, computing any cache misses."""
        if self._characters > self._max_characters:
            self._known, self._characters = {}, 0
        missing_words = set(chain.from_iterable(texts)).difference(self._known)
        self._characters += sum(map(len, missing_words))
        self._known.update(self._compute(missing_words))
        return self._known
