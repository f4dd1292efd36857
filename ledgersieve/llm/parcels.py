"""Shuffle large numbers of narrow integer rows, packed into one Spark row per sender and bucket.

Packing only pays off when each block holds many rows. When there are too many buckets for that,
the shuffle takes two hops: rows first go to a relay for a range of buckets and are repacked there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgersieve.llm.tasks import release_memory, run_starts

PACKED_BLOCK_SCHEMA = "bucket int, size int, content binary"

_ROWS_AT_ONCE = 1 << 19

# Consumes the rows of one bucket in chunks of bounded size.
BucketReducer = Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]]


class BucketShuffler:
    """Hash-partitions the rows of 64-bit integer matrices into numbered buckets.

    Args:
        count: The number of buckets.
        num_partitions: The number of Spark partitions to spread the buckets across.
        max_direct: The maximum bucket count for a direct shuffle. Above it, rows go via a relay.
    """

    def __init__(self, count: int, num_partitions: int, max_direct: int):
        self._count = count
        self._partitions = num_partitions
        self._per_relay = isqrt(count) if count > max_direct else 0

    @property
    def hops(self) -> int:
        """The number of shuffles each row goes through."""
        return 2 if self._per_relay else 1

    def send(self, rows: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        """Bucket rows by their unsigned hashes and pack them into blocks. Call inside a task."""
        buckets = (hashes % self._count).astype(np.int64)
        if not self._per_relay:
            return _pack_blocks(rows, buckets)
        # Each bucket range has as many relays as buckets, and each task uses only one of them.
        relay_offset = TaskContext.get().partitionId() % self._per_relay
        return _pack_blocks(
            np.column_stack([rows, buckets]),
            buckets - buckets % self._per_relay + relay_offset,
        )

    def deliver(
        self, blocks_df: DataFrame, reducer: BucketReducer, schema: str
    ) -> DataFrame:
        """Shuffle the packed blocks and return the result of applying the reducer per bucket."""
        if self._per_relay:
            blocks_df = self._gathered(blocks_df, _relay_blocks, PACKED_BLOCK_SCHEMA)
        return self._gathered(blocks_df, reducer, schema)

    def _gathered(
        self, blocks_df: DataFrame, reducer: BucketReducer, schema: str
    ) -> DataFrame:
        def reduce_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from reducer(unpack_blocks(batches))
            release_memory()

        partitioned_df = blocks_df.repartitionById(self._partitions, "bucket")
        return partitioned_df.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Decode packed blocks and yield their rows in chunks of bounded size."""
    buffered, count = [], 0
    for batch in batches:
        for size, content in zip(batch["size"].to_pylist(), batch["content"]):
            byte_planes = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, size)
            rows = byte_planes.T.copy().view("<i8")
            rows[:, 0] = np.cumsum(rows[:, 0])
            buffered.append(rows)
            count += size
            if count >= _ROWS_AT_ONCE:
                chunk = np.concatenate(buffered)
                buffered = []
                count = 0
                yield chunk
    if buffered:
        yield np.concatenate(buffered)


def _relay_blocks(portions: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    return (_pack_blocks(rows[:, :-1], rows[:, -1]) for rows in portions)


def _pack_blocks(rows: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack rows into one block per bucket.

    The first column is delta-encoded and the bytes are transposed so that zeros compress well.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    block_starts = run_starts(buckets[order])
    encoded = np.ascontiguousarray(rows[order], "<i8")
    encoded[1:, 0] = np.diff(encoded[:, 0])
    encoded[block_starts, 0] = rows[order[block_starts], 0]
    blocks = np.split(encoded.view(np.uint8), block_starts)[1:]
    return pa.record_batch(
        {
            "bucket": buckets[order[block_starts]].astype(np.int32),
            "size": np.diff(block_starts, append=len(rows)).astype(np.int32),
            "content": pa.array([block.T.tobytes() for block in blocks], pa.binary()),
        }
    )
