"""Run top-k vector search in bounded tiles (one query block by one shard) and merge the results.

Candidates are hash-partitioned into shards by id, so duplicate vectors spread evenly, and each
shard is stored as a single row. This is the only time they are shuffled. Queries are broadcast one
block at a time, each block is searched against all shards in one scan, and only the top results are
shuffled. Completed blocks are never recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgersieve.llm.tasks import limit_arrow_batch_size, stage_and_free_shuffles
from ledgersieve.operators.relational import summarize
from ledgersieve.operators.staging import AppendableStage, stage

# Minimum dimension used for sizing: for very short vectors, ids and links dominate the cost.
_MIN_WIDTH = 32
# Kept small because a reader may load all rows of a file at once.
_SHARDS_PER_FILE = 4


def group_by_shard(vectors: DataFrame, values_per_shard: int) -> GroupedData:
    """Group vectors into shards of about ``values_per_shard`` components, balanced across tasks."""
    sharded, num_shards = _assign_partitions(vectors, "shard", values_per_shard)
    shuffle_partitions = int(
        vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = max(
        min(num_shards, shuffle_partitions), -(-num_shards // _SHARDS_PER_FILE)
    )
    return sharded.repartitionById(num_tasks, "shard").groupBy("shard")


class TileSearch(NamedTuple):
    """A search strategy that finds each query's top ``k`` candidates, one tile at a time.

    Attributes:
        search: Returns the query ids, candidate ids and scores for a query block and a shard.
            A score is null if it overflows its type in the worst-ranking direction.
        score_type: ``long`` or ``double``.
        order: Sort expression that puts the best ``score`` first and nulls last.
        k: Number of results to keep per query.
    """

    search: Callable[[pa.Table, pa.Table], Iterable[np.ndarray]]
    score_type: str
    order: Column
    k: int

    def best(
        self, queries: DataFrame, shards: DataFrame, values_per_block: int
    ) -> DataFrame:
        """Return the staged top ``k`` of all shards: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Args:
            queries: Rows of ``id`` and ``vector``.
            shards: One stored row per shard, whose array columns have one element per vector.
            values_per_block: Approximate number of query vector components per broadcast.
        """
        spark = queries.sparkSession
        results = AppendableStage(queries.sparkSession)
        limit_arrow_batch_size(spark)
        unique_queries = stage(summarize(queries, ["id"], vector="min(vector)"))
        partitioned, num_blocks = _assign_partitions(
            unique_queries, "block", values_per_block
        )
        max_block_rows = 2 * values_per_block // _MIN_WIDTH + 100
        for block_id in range(num_blocks):
            block = (
                partitioned.where(f"block = {block_id}")
                .limit(max_block_rows + 1)
                .toArrow()
            )
            if len(block) > max_block_rows:
                raise ValueError(
                    f"More than {max_block_rows:,} queries have ids that hash alike"
                )
            broadcast_block = spark.sparkContext.broadcast(block)
            stage_and_free_shuffles(
                self._merged(self._found(broadcast_block, shards)), results
            )
            broadcast_block.destroy()
        return results.rows

    def _found(self, block: Broadcast, shards: DataFrame) -> DataFrame:
        search = self.search
        arrow_score_type = {"long": pa.int64(), "double": pa.float64()}[self.score_type]
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": arrow_score_type}
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch) if len(block.value) else 0):
                    shard = pa.table(
                        {name: batch[name][row].values for name in batch.column_names}
                    )
                    yield pa.record_batch(
                        list(search(block.value, shard)), schema=schema
                    )

        return shards.mapInArrow(search_shards, from_arrow_schema(schema))

    def _merged(self, candidates: DataFrame) -> DataFrame:
        """Keep the top ``k`` per query. Spark also applies this limit per task before the shuffle."""
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(self.order, "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        overflow_error = F.expr(
            "raise_error('A score of query ' || query_id || ' does not fit 64 bits')"
        )
        top_k = ranked.where(F.col("rank") <= self.k)
        return top_k.withColumn("score", F.coalesce("score", overflow_error))


def _assign_partitions(
    vectors: DataFrame, col_name: str, values_per_partition: int
) -> tuple[DataFrame, int]:
    """Add a hash partition id column and return the DataFrame and the number of partitions.

    Each partition holds about ``values_per_partition`` vector components.
    """
    num_vectors, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_partitions = max(
        1, -(-num_vectors * max(max_dim or 0, _MIN_WIDTH) // values_per_partition)
    )
    return (
        vectors.withColumn(
            col_name, F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )
