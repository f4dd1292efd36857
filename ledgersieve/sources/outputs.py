"""Write and read the Parquet output tables of jobs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersieve import session
from ledgersieve.functions.literals import quoted
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.staging import new_scratch_path
from ledgersieve.sources import extras, files
from ledgersieve.sources.versions import VersionedTableSet

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class OutputFolder:
    """A folder of named Parquet tables. Defaults to a scratch folder that is deleted on exit.

    A table is replaced only after its new version has been fully written.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = new_scratch_path(spark) if path is None else str(path).rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        return self.write_together(name, {name: rows})[name]

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        writes = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def write_together(
        self, set_name: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write a set of tables atomically, so readers never see a mix of old and new versions."""
        with self.replacing(set_name) as draft:
            schemas = draft.write_all(tables)
        return {
            name: read_parquet(self.spark, self / name, schemas[name])
            for name in tables
        }

    @contextmanager
    def replacing(self, set_name: str) -> Iterator[DraftVersion]:
        """Yield a draft version of a table set, and publish it if the block exits without error."""
        with VersionedTableSet(
            self.spark, self.path, set_name
        ).replacing() as get_table_path:
            yield DraftVersion(self.spark, get_table_path)

    def read(self, name: str, set_name: str | None = None) -> DataFrame:
        """Read the current version of a table, written either on its own or as part of a set."""
        path = VersionedTableSet(self.spark, self.path, set_name or name).locate(name)
        if schema := load_schema(self.spark, path):
            return read_parquet(self.spark, path, schema)
        return self.spark.read.parquet(files.verbatim(path))


class DraftVersion:
    """An unpublished version of a table set. ``place`` maps a table name to its path."""

    def __init__(self, spark: SparkSession, place: Callable[[str], str]):
        self.spark, self.place = spark, place

    def write(
        self, name: str, rows: DataFrame, dealt_by: str | None = None
    ) -> StructType:
        """Write a table and return its schema.

        If ``dealt_by`` is set, the output is partitioned by that column, and ``rows`` must already
        be repartitioned by it.
        """
        rows = extras.rename_to_headers(rows)
        rows.write.parquet(self.place(name), partitionBy=dealt_by)
        if dealt_by:
            save_schema(rows, self.place(name))
        return rows.schema

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, StructType]:
        writes = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, writes)))


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_col: str | None = None,
    sort_col: str | None = None,
) -> None:
    """Overwrite a table, optionally partitioned by one column and sorted by another."""
    partition_cols = [partition_col] if partition_col else []
    if partition_col:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rows = rows.hint("rebalance", partition_col)
    if sort_col:
        rows = rows.sortWithinPartitions(*partition_cols, sort_col)
    writer = rows.write.options(
        partitionOverwriteMode="static", **{_SUCCESS_MARKER_CONF: True}
    )
    writer.parquet(path, "overwrite", partition_cols)


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table with its columns in schema order, whether or not it is partitioned.

    If partition ``folders`` are given, all other partitions are pruned without being listed.
    """
    session.configure_listing_parallelism(spark)
    reader, paths = spark.read.schema(schema), [path]
    if folders is not None:
        reader = reader.option("basePath", path)
        paths = [f"{path}/{name}" for name in folders]
    df = (
        reader.parquet(*map(files.verbatim, paths))
        if paths
        else _create_empty_df(spark, schema)
    )
    return df if df.columns == schema.names else df.select(*map(quoted, schema.names))


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return a table's partition values exactly as they appear in the folder names."""
    return [
        folder.rpartition("=")[2]
        for folder in files.matching(spark, path, f"{column}=*")
    ]


def save_schema(rows: DataFrame, path: str) -> None:
    """Save a table's schema, since its data files may omit columns or there may be no files."""
    files.write_note(rows.sparkSession, f"{path}/_schema.json", rows.schema.json())


def load_schema(spark: SparkSession, path: str) -> StructType | None:
    schema_json = files.read_marker(spark, f"{path}/_schema.json")
    return StructType.fromJson(json.loads(schema_json)) if schema_json else None


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = (
        F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema
    )
    return spark.range(0).select(*null_cols)
