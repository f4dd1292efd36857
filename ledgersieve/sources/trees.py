"""List a directory tree as a DataFrame, including the files that Spark's file discovery skips."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions.literals import case_when, literal, named
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.relational import extend, create_local_df
from ledgersieve.operators.staging import (
    AppendableStage,
    new_scratch_path,
    stage_with_metrics,
)
from ledgersieve.sources import files
from ledgersieve.sources.storage import HIDDEN_PREFIXES, Storage

log = logging.getLogger(__name__)

# Files that Spark writes alongside its output: success markers, checksums and temporary files.
_METADATA_FILE_PATTERN = r"(^|/)(_SUCCESS$|\.[^/]*\.crc$|_temporary/|\.spark-staging-)"
IS_METADATA_FILE = f"file_path RLIKE {literal(_METADATA_FILE_PATTERN)}"
IS_HIDDEN = f"file_path RLIKE '(^|/)[{''.join(HIDDEN_PREFIXES)}]'"

_FILE_NAME_SQL = "substring_index(file_path, '/', -1)"
_FORMAT_CASES = [
    (f"contains({_FILE_NAME_SQL}, '.xls')", "'workbook'"),
    (f"endswith({_FILE_NAME_SQL}, '.csv')", "'csv'"),
    (f"endswith({_FILE_NAME_SQL}, '.parquet')", "'parquet'"),
]
_LISTING_SCHEMA = "file_path string, size bigint, stamp bigint"
_FOLDERS_PER_WALK = 200


@dataclass(frozen=True)
class ExportFiles:
    """A set of export files that executors can read.

    Attributes:
        table: One row per file, with its relative ``file_path``, ``format`` (nullable), ``size``,
            a ``stamp`` that changes when the file is rewritten, its ``root`` directory if it has
            one, and its ``content`` unless executors can read the file from that directory.
        is_listing: Whether the table holds only metadata and is therefore cheap to scan.
        is_plain_table: Whether contents would have to be loaded, but all files are Parquet and
            share one partition layout, so Spark's file discovery finds all of them.
    """

    table: DataFrame
    is_listing: bool = False
    is_plain_table: bool = False

    @classmethod
    def in_table(cls, contents_df: DataFrame) -> ExportFiles:
        """Create a file set from a DataFrame with ``file_path`` and ``content`` columns."""
        metadata_exprs = named(
            size="bigint(length(content))",
            stamp="xxhash64(content)",
            format=case_when(_FORMAT_CASES),
        )
        return cls(
            contents_df.selectExpr(
                "file_path", *metadata_exprs, "string(NULL) AS root", "content"
            )
        )

    @classmethod
    def below(cls, spark: SparkSession, path: str) -> ExportFiles:
        """List the directory tree or single file at ``path``, on the executors where possible.

        If the directory name ends in ``.parquet``, non-hidden files without an extension are
        treated as Parquet.

        Raises:
            FileNotFoundError: If the path does not exist.
        """
        root = files.qualify_path(spark, path)
        if not files.exists(spark, root):
            raise FileNotFoundError(f"No export in {path}, which does not exist")
        only = None
        if files.is_file(spark, root):
            root, _, only = root.rpartition("/")
        format_cases = [(IS_METADATA_FILE, "NULL"), *_FORMAT_CASES]
        if root.endswith(".parquet"):
            format_cases.append(
                (
                    f"NOT {IS_HIDDEN} AND NOT contains({_FILE_NAME_SQL}, '.')",
                    "'parquet'",
                )
            )
        add_metadata = partial(
            extend, format=case_when(format_cases), root=literal(root)
        )

        if (listing_df := _list_files_distributed(spark, root, only)) is not None:
            return cls(
                extend(add_metadata(listing_df), content="binary(NULL)"),
                is_listing=True,
            )
        log.info("Only Spark's own readers can open %s, so the driver lists it", path)
        paths = [file.removeprefix(f"{root}/") for file in files.leaves(spark, path)]
        contents_df = add_metadata(_read_binary_files(spark, root, paths))
        return cls(contents_df, is_plain_table=_is_plain_table(paths))

    def where(self, condition: str) -> ExportFiles:
        return replace(self, table=self.table.where(condition))

    def unchanged_for(self, min_age: timedelta) -> ExportFiles:
        """Filter a directory listing to exclude recent files, which may still be being written."""
        now_ms = int(time.time() * 1000)
        min_age_ms = min_age // timedelta(milliseconds=1)
        return self.where(f"abs(stamp - {now_ms}) >= {min_age_ms}")


def _list_files_distributed(
    spark: SparkSession, root: str, only: str | None
) -> DataFrame | None:
    """List the files under ``root``, or return None if executors cannot access it.

    Each task lists a bounded number of directories and returns the rest to be redistributed in the
    next round. A small tree therefore takes one job, while a large one is listed on all cores.
    """
    max_subfolders = 0 if only else _FOLDERS_PER_WALK

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders = [
            folder for batch in batches for folder in batch["file_path"].to_pylist()
        ]
        schema = pa.schema(
            {"file_path": pa.string(), "size": pa.int64(), "stamp": pa.int64()}
        )
        try:
            entries = Storage(root).walk(folders, max_subfolders)
        except (OSError, pa.ArrowException):
            entries = iter([(None, 0, 0)])
        while chunk := list(islice(entries, 10_000)):
            yield pa.record_batch(list(zip(*chunk)), schema)

    listing = AppendableStage(spark)
    pending_df = spark.range(1, numPartitions=1).selectExpr("'' AS file_path")
    while True:
        entries_df, metrics = stage_with_metrics(
            pending_df.mapInArrow(list_folders, _LISTING_SCHEMA),
            listing,
            folders="count_if(size IS NULL)",
            failures="count_if(file_path IS NULL)",
        )
        if metrics["failures"]:
            return None
        if only or not metrics["folders"]:
            file_filter = f"file_path = {literal(only)}" if only else "size IS NOT NULL"
            return listing.rows.where(file_filter)
        num_partitions = min(metrics["folders"], spark.sparkContext.defaultParallelism)
        pending_df = entries_df.where("size IS NULL").repartition(num_partitions)


def _is_plain_table(paths: list[str]) -> bool:
    data_paths = (path for path in paths if not re.search(_METADATA_FILE_PATTERN, path))
    matches = [
        re.fullmatch(r"((?:[^_./][^/=]*=[^/]+/)*)[^_./][^/]*\.parquet", p)
        for p in data_paths
    ]
    return (
        all(matches) and len({re.sub("=[^/]+", "", match[1]) for match in matches}) == 1
    )


def _read_binary_files(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Load the files' contents. Hidden files are read from scratch copies, as Spark skips them."""
    scratch_dir = files.qualify_path(spark, new_scratch_path(spark))
    hidden_paths = [
        path for path in paths if path.rpartition("/")[2].startswith(HIDDEN_PREFIXES)
    ]
    read_paths = {path: f"{root}/{path}" for path in paths}
    read_paths |= {path: f"{scratch_dir}/{i}" for i, path in enumerate(hidden_paths)}
    run_concurrently(
        spark,
        (
            partial(files.copy, spark, f"{root}/{p}", read_paths[p])
            for p in hidden_paths
        ),
    )

    paths_df = create_local_df(
        spark, read_paths.items(), "file_path string, path string"
    )
    binary_df = spark.read.load(
        list(map(files.verbatim, read_paths.values())), "binaryFile"
    )
    # The binaryFile source returns no row for an empty file.
    file_exprs = named(
        size="coalesce(length, 0)",
        stamp="coalesce(unix_millis(modificationTime), 0)",
        content="coalesce(content, X'')",
    )
    return paths_df.join(binary_df, "path", "left").selectExpr("file_path", *file_exprs)
