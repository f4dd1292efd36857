"""Projections, aggregates and many-to-one joins over SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersieve import session
from ledgersieve.functions.literals import named


def extend(rows: DataFrame, **columns: str) -> DataFrame:
    """Add columns from SQL expressions. Each expression may reference the ones before it."""
    return rows.selectExpr("*", *named(**columns))


def add_column_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Catalyst inlines a projected expression into every filter that it pushes below the projection,
    but it does not inline generator output.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def summarize(rows: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by the keys and compute the named aggregates."""
    return rows.groupBy(*keys).agg(*map(F.expr, named(**aggregates)))


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join to a lookup table with one row per key, tolerating skewed join keys.

    Spark broadcasts the table if it is small enough and shuffles otherwise. Adaptive query
    execution (AQE) can split a skewed partition only if both sides come directly from a shuffle,
    which is not true of a table just grouped by the join keys. A null-safe condition partitions
    differently from that grouping, so the table gets its own shuffle and skew handling applies.
    """
    session.set_default_conf(
        rows.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"
    )
    if not nulls_match:
        table = table.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined_df = rows.join(table.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df if how in ("semi", "anti") else joined_df.drop(*aliases.values())


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for the table is within the auto-broadcast threshold."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def filter_by_group_aggregates(
    rows: DataFrame, keys: Sequence[str], having: str, **aggregates: str
) -> DataFrame:
    """Keep rows whose group aggregates satisfy ``having``, and add those aggregates as columns.

    Unlike a window, this never needs a whole group in one task. Rows with a null key are dropped.
    """
    return join_lookup(
        rows, summarize(rows, keys, **aggregates).where(having), keys, "inner"
    )


def underutilizes_cores(spark: SparkSession, num_tasks: float) -> bool:
    """Return whether this many equally sized tasks would leave at least half of the cores idle."""
    return 2 * num_tasks <= spark.sparkContext.defaultParallelism


def spread(rows: DataFrame) -> DataFrame:
    """Repartition the rows round-robin to the default parallelism."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it needs no Python workers."""
    columns = StructType.fromDDL(schema)
    records = [dict(zip(columns.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(columns)), columns
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small config table to the driver, raising if it has more than ``max_rows`` rows."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return collected
