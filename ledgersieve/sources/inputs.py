"""Load a job's input tables and conform each to its declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy
from dataclasses import replace
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions.literals import literal
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.relational import union
from ledgersieve.sources import files
from ledgersieve.sources.exports import (
    LINEAGE_COLUMNS,
    ExportDataset,
    conform_to_layout,
)
from ledgersieve.sources.layouts import LAYOUTS, ExportStyle, InputError, Layout
from ledgersieve.sources.storage import HIDDEN_PREFIXES
from ledgersieve.sources.trees import IS_METADATA_FILE, ExportFiles

Source = str | DataFrame | ExportFiles

# Inputs whose rows, including their extra columns, appear in reports.
_REPORTED_INPUTS = ("ledger", "signups", "catalogue")
# Inputs with one row per file. These are Parquet tables of file contents, not export directories.
_FILE_TABLES = ("export_files", "ledger_workbooks")


class Inputs:
    """Input tables by name. Each table is loaded and validated lazily on first access.

    Args:
        spark: The Spark session.
        tables: For each input, a DataFrame, its ``ExportFiles``, or the path to a file or directory
            tree of Parquet, CSV or ``.xlsx`` exports.
        headers: For each input, additional mappings from export header to column name.
        carried: For the ledger, signups and catalogue, passthrough columns to include in reports as
            strings, given as a mapping from export header to column name.
        keep_extras: Whether reports also include all remaining columns of those inputs, with their
            original headers and types.
        style: Format options for CSV files and workbooks.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, Source],
        headers: Mapping[str, Mapping[str, str]] | None = None,
        carried: Mapping[str, Mapping[str, str]] | None = None,
        keep_extras: bool = True,
        style: ExportStyle = ExportStyle(),
    ):
        self.spark = spark
        self._sources = dict(tables)
        self._headers = headers or {}
        self._carried = carried or {}
        self._keep_extras = keep_extras
        self._style = style
        self._opened: dict[str, DataFrame] = {}
        self._exports: dict[str, ExportDataset] = {}
        self._locks = {name: Lock() for name in LAYOUTS}
        unknown = sorted(
            {*self._sources, *self._headers, *self._carried} - set(LAYOUTS)
        )
        if unknown:
            raise InputError(f"Unknown inputs: {', '.join(unknown)}")

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Create inputs from the ``<name>.parquet`` tables in a folder."""
        return cls(spark, find_input_tables(spark, folder))

    def __contains__(self, name: str) -> bool:
        return name in self._sources

    def __getitem__(self, name: str) -> DataFrame:
        """Return all of an input's exports, unioned by column name.

        Raises:
            FileNotFoundError: If no export is found.
            InputError: If a required column is missing or has an incompatible type.
        """
        with self._locks[name]:
            if name not in self._opened:
                self._opened[name] = self._open(name)
            return self._opened[name]

    def open_all(self) -> None:
        """Eagerly load and validate all tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.__getitem__, name) for name in self._sources)
        )

    def without_variants(self, name: str) -> DataFrame:
        """Return an input in which any rows that share a key are exact duplicates.

        Parquet exports are assumed to satisfy this already, except in strict mode. Other exports
        are deduplicated by key, keeping the first record by file path and row number.
        """
        df, exports = self[name], self._exports.get(name)
        if exports is None or exports.is_all_parquet and not self._style.strict:
            return df
        return exports.first_copies.drop(*LINEAGE_COLUMNS)

    def problems(self) -> DataFrame | None:
        """Return read problems for the inputs loaded so far, or None if all were single tables."""
        problem_dfs = [
            exports.problems.selectExpr(f"{literal(name)} AS input", "*")
            for name, exports in sorted(self._exports.items())
        ]
        return (
            union(problem_dfs).where(f"reason != 'ignored' OR NOT {IS_METADATA_FILE}")
            if problem_dfs
            else None
        )

    def reopened(self) -> Inputs:
        """Return a copy with empty caches, so that input paths are listed and read again."""
        refreshed = copy(self)
        refreshed._opened, refreshed._exports = {}, {}
        return refreshed

    def layout(self, name: str) -> Layout:
        layout = LAYOUTS[name].with_headers(self._headers.get(name, {}))
        return replace(
            layout.carrying(self._carried.get(name, {})),
            keeps_extras=self._keep_extras and name in _REPORTED_INPUTS,
            style=self._style,
        )

    def path(self, name: str) -> str:
        source = self._source(name)
        if isinstance(source, (DataFrame, ExportFiles)):
            raise InputError(f"The {name} input must be given as a path")
        return str(source)

    def _open(self, name: str) -> DataFrame:
        source = self._source(name)
        layout = self.layout(name)
        if not isinstance(source, (DataFrame, ExportFiles)):
            load_source = (
                _read_parquet_table if name in _FILE_TABLES else _resolve_input
            )
            source = load_source(self.spark, str(source))
        if isinstance(source, DataFrame):
            layout.require(layout.places(dict(enumerate(source.columns))))
            return conform_to_layout(source, layout)
        exports = ExportDataset(source, layout)
        exports.require_files()
        exports.require_columns()
        self._exports[name] = exports
        return exports.rows.drop(*LINEAGE_COLUMNS)

    def _source(self, name: str) -> Source:
        if name not in self._sources:
            raise FileNotFoundError(f"The {name} input is needed but was not found")
        return self._sources[name]


def find_input_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of each ``<name>.parquet`` input in a folder, keyed by input name."""
    paths = files.matching(spark, str(folder), "{" + ",".join(LAYOUTS) + "}.parquet")
    return {path.rpartition("/")[2].removesuffix(".parquet"): path for path in paths}


def _read_parquet_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or a folder of part files. A corrupt part file fails the job."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No table in {path}, which does not exist")
    return spark.read.parquet(
        files.verbatim(path), mergeSchema=True, recursiveFileLookup=True
    )


def _resolve_input(spark: SparkSession, path: str) -> DataFrame | ExportFiles:
    """List the export files at a path, or read them with Spark's native reader where preferable.

    The native reader is used only where it cannot skip any file: for a single Parquet file, and
    for a plain Parquet table whose footers tasks could only read by fetching the whole files.
    """
    name = path.rpartition("/")[2]
    if (
        name.endswith(".parquet")
        and not name.startswith(HIDDEN_PREFIXES)
        and files.is_file(spark, path)
    ):
        return spark.read.parquet(files.verbatim(path))
    export_files = ExportFiles.below(spark, path)
    if export_files.is_plain_table:
        return spark.read.parquet(files.verbatim(path), mergeSchema=True)
    return export_files
