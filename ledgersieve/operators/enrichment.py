"""Enrich wide rows from several lookup tables while shuffling the rows at most once.

A table small enough to broadcast is joined in the scan stage. Each larger one would require
shuffling all rows by its own join key, usually for few matches. Large tables are therefore joined
to just the key columns, prefiltered by a Bloom filter, and the matches are attached in a single
shuffle by row id. Deduplication and writing can reuse that same shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve import session
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.key_filter import KeyBloomFilter
from ledgersieve.operators.relational import (
    extend,
    fits_broadcast,
    join_lookup,
    summarize,
    union,
)
from ledgersieve.operators.staging import stage, stage_with_metrics

BUCKET_COLUMN = "_bucket"

# A task buffers its rows up to three times: to attach lookups, to deduplicate and to sort.
_WIDE_ROWS_PER_TASK = 100_000


class LookupTable(NamedTuple):
    """A table with one row per join key, whose other columns are added to the input rows.

    Attributes:
        table: The lookup data.
        keys: The join key columns.
        nulls_match: Whether to use null-safe equality on the keys.
        is_sparse: Whether most input rows are expected to have no match.
    """

    table: DataFrame
    keys: Sequence[str]
    nulls_match: bool = False
    is_sparse: bool = True

    def added_to(self, rows: DataFrame) -> DataFrame:
        return join_lookup(rows, self.table, self.keys, nulls_match=self.nulls_match)

    def found_for(self, rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns`` of the matching rows, along with the table's value columns."""
        table, rows = self.table, rows.select(
            *dict.fromkeys([*keep_columns, *self.keys])
        )
        if self.is_sparse:
            table = stage(table)
            rows, _ = KeyBloomFilter(table.select(*self.keys)).split(rows)
        value_columns = [column for column in table.columns if column not in self.keys]
        return join_lookup(rows, table, self.keys, "inner", self.nulls_match).select(
            *keep_columns, *value_columns
        )


class DayBucketPartitioner:
    """Repartitions rows so that each task holds whole files of a table partitioned by day.

    Each day gets as many buckets as its row count requires, and a hash of the row id selects one.
    Duplicates are therefore colocated, while a skewed day or account is spread evenly. Buckets are
    packed into tasks in date order, so no task gets much more than twice the size of a bucket.

    Args:
        rows: An approximation of the rows to be partitioned. Only the date column is read.
        day: The name of that date column.
        id_column: The row id column, whose values are shared only by duplicates.
    """

    def __init__(self, rows: DataFrame, day: str, id_column: str):
        spark = rows.sparkSession
        self.day = day
        self._identity = id_column
        max_bucket_rows = min(
            session.limit(spark, session.MAX_GROUP_ROWS), _WIDE_ROWS_PER_TASK
        )
        daily_counts, metrics = stage_with_metrics(
            summarize(rows, [day], size="count(1)"), size="sum(size)"
        )
        total_rows = metrics["size"] or 0
        self._share = min(
            max_bucket_rows, total_rows // spark.sparkContext.defaultParallelism + 1
        )
        self._tasks = total_rows // self._share + 1
        # The unpartitioned window is safe because there is at most one row per calendar day.
        self._days = daily_counts.selectExpr(
            day,
            f"sum(size) OVER (ORDER BY {day}) - size AS _before",
            f"(size - 1) div {max_bucket_rows} + 1 AS _count",
            "size AS _size",
        )

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Add each row's partition id as ``BUCKET_COLUMN`` and repartition by it."""
        with_day_stats = join_lookup(
            rows, F.broadcast(self._days), [self.day], nulls_match=True
        )
        bucket_offset = (
            f"_before + pmod(xxhash64({self._identity}), _count) * _size div _count"
        )
        bucket_expr = (
            f"int(coalesce({bucket_offset}, 0) div {self._share}) AS {BUCKET_COLUMN}"
        )
        return with_day_stats.selectExpr(*rows.columns, bucket_expr).repartitionById(
            self._tasks, BUCKET_COLUMN
        )


def enrich_rows(
    rows: DataFrame,
    keys_df: DataFrame,
    id_column: str,
    lookups: Sequence[LookupTable],
    partitioner: DayBucketPartitioner | None = None,
) -> DataFrame:
    """Add the columns of all lookup tables to the rows, with nulls where there is no match.

    Args:
        rows: The wide rows to enrich.
        keys_df: A superset of those rows, from a source where the key columns are cheap to read.
        id_column: A non-null row id column, whose values are shared only by duplicates.
        lookups: The lookup tables.
        partitioner: How to partition the result, if required.
    """
    large_lookups = []
    for lookup in lookups:
        if fits_broadcast(lookup.table):
            rows = lookup.added_to(rows)
        else:
            large_lookups.append(lookup)
    if not large_lookups:
        return partitioner.dealt(rows) if partitioner else rows

    key_columns = [id_column, partitioner.day] if partitioner else [id_column]
    lookup_jobs = (
        partial(lookup.found_for, keys_df, key_columns) for lookup in large_lookups
    )
    matches = union(run_concurrently(rows.sparkSession, lookup_jobs))
    aggs = {
        column: f"max({column})"
        for column in matches.columns
        if column not in key_columns
    }
    if not partitioner:
        return rows.join(summarize(matches, key_columns, **aggs), id_column, "left")
    # A join would reshuffle on all its keys, whereas a window reuses the bucket partitioning.
    combined = partitioner.dealt(union([extend(rows, _is_row="true"), matches]))
    window_clause = (
        f"OVER (PARTITION BY {partitioner.day}, {BUCKET_COLUMN}, {id_column})"
    )
    enriched = combined.withColumns(
        {name: F.expr(f"{aggs[name]} {window_clause}") for name in aggs}
    )
    return enriched.where("_is_row").drop("_is_row")
