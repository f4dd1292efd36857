"""Resumable Parquet tables that are written in numbered batches.

Each batch is one directory and becomes visible only once Spark has committed it. Rewriting a batch
overwrites it, and a job that computes batch *n* reads only the batches before *n*. Replaying a
batch after a failure is therefore idempotent, and earlier batches are never rewritten.

Compaction is tiered: every few batches are merged into one directory, and every few of those into
a larger one. A small manifest lists the active directories, so a reader opens a logarithmic number
of them. Compaction does not delete its inputs; ``superseded`` lists them for external cleanup.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersieve import session
from ledgersieve.operators.relational import extend, join_lookup, summarize, union
from ledgersieve.operators.staging import stage
from ledgersieve.sources import files
from ledgersieve.sources.file_index import FileIndex
from ledgersieve.sources.outputs import read_parquet, write_parquet
from ledgersieve.sources.storage import NULL_PARTITION

# Number of directories at the same compaction level that are merged into one.
_FAN_IN = 8


@dataclass
class _BatchManifest:
    """Metadata that tracks a table's active directories and schema.

    Attributes:
        recent: Batches that have been started but not compacted.
        compacted: The compaction level and ``[first, last]`` batch ranges of each compacted
            directory, oldest first.
        fields: The merged schema fields of all batches.
        version: Incremented on every save.
    """

    recent: list[int]
    compacted: list[tuple[int, list[list[int]]]] = field(default_factory=list)
    fields: list[dict] = field(default_factory=list)
    version: int = 0


class AppendOnlyTable:
    """A table to which each batch appends rows.

    Args:
        spark: The Spark session.
        path: The table's root directory.
        order: Column to sort by, which enables data skipping.
        partition: Column to partition by, which enables partition pruning.
        file_index: Definition of the per-file summaries that let searches skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: str | None = None,
        partition: str | None = None,
        file_index: FileIndex | None = None,
    ):
        self.spark = spark
        self.path = path
        self._order = order
        self._partition = partition
        self._file_index = file_index
        session.configure_listing_parallelism(spark)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        manifest = self._index()
        ranges = (
            range(first, last + 1)
            for _, bounds in manifest.compacted
            for first, last in bounds
        )
        return [batch for batch_ids in ranges for batch in batch_ids] + self._committed(
            manifest
        )

    def write(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write one batch and return its rows, read back from storage."""
        manifest = self._index()
        if manifest.compacted and batch <= manifest.compacted[-1][1][-1][1]:
            raise ValueError(
                f"Batch {batch} of {self.path} is compacted and cannot be replaced"
            )
        existing = {column["name"] for column in manifest.fields}
        manifest.fields += [
            column.jsonValue() for column in rows.schema if column.name not in existing
        ]
        self._compact(manifest, before=batch)
        manifest.recent = sorted({*manifest.recent, batch})
        self._save(manifest)
        batch_path = f"{self.path}/{_folder(batch)}"
        write_parquet(rows, batch_path, self._partition, self._order)
        written_df = read_parquet(self.spark, batch_path, rows.schema)
        self.complete_index({_folder(batch): written_df})
        return written_df

    def read(
        self,
        before: int | None = None,
        with_batch: bool = False,
        leads: DataFrame | None = None,
        days: Iterable[date | None] | None = None,
    ) -> DataFrame | None:
        """Return the rows of the committed batches, or None if there are no such batches.

        If ``leads`` (lookup values for the file index) is given, only files that may match are
        read. Otherwise, if ``days`` is given, only those date partitions are listed and read.
        """
        manifest = self._index()
        paths = {folder: [folder] for folder in self._live(manifest, before)}
        if not paths:
            return None
        if leads is not None:
            paths = self._file_index.narrow(leads, self.path, list(paths))
        elif days is not None:
            requested = {f"{self._partition}={day or NULL_PARTITION}" for day in days}
            paths = {
                folder: [
                    f"{folder}/{name}" for name in requested & self._inside(folder)
                ]
                for folder in paths
            }
        df = self._rows(manifest, paths)
        if manifest.compacted and before is not None:
            df = df.where(f"batch < {before}")
        return df if with_batch else df.drop("batch")

    def partitions(self, before: int | None = None) -> list[str]:
        """Return the distinct partition values as they appear in directory names."""
        names = chain.from_iterable(
            map(self._inside, self._live(self._index(), before))
        )
        return sorted({name.partition("=")[2] for name in names})

    def complete_index(self, scans: Mapping[str, DataFrame] | None = None) -> None:
        """Build any missing file index summaries, for example after an interrupted write.

        Searches scan a directory in full until it has been indexed.
        """
        if self._file_index is None:
            return
        manifest = self._index()
        for folder in self._live(manifest):
            if not self._file_index.covers(self.spark, self.path, folder):
                scan_df = (scans or {}).get(folder) or self._rows(
                    manifest, {folder: [folder]}
                )
                self._file_index.build(
                    scan_df, self.path, folder, 2 if self._partition else 1
                )

    def superseded(self) -> list[str]:
        """Return the directories replaced by compaction, which readers no longer open."""
        compacted = [bounds for _, bounds in self._index().compacted]
        if not compacted:
            return []
        active_folders = tuple(map(_compacted_folder, compacted))
        return [
            folder
            for folder in files.matching(
                self.spark, self.path, "{batch=*,_compacted/*}"
            )
            if int(re.findall(r"\d+", folder)[-1]) <= compacted[-1][-1][1]
            and not folder.endswith(active_folders)
        ]

    def _compact(self, manifest: _BatchManifest, before: int) -> None:
        """Merge full levels into one directory. Takes effect only once the manifest is saved."""
        committed = self._committed(manifest, before)
        if len(committed) < _FAN_IN:
            return
        level, ranges_to_merge = 1, []
        while [lvl for lvl, _ in manifest.compacted[1 - _FAN_IN :]] == [level] * (
            _FAN_IN - 1
        ):
            ranges_to_merge[:0] = [
                bounds for _, bounds in manifest.compacted[1 - _FAN_IN :]
            ]
            del manifest.compacted[1 - _FAN_IN :]
            level += 1
        ranges = []
        for first, last in chain(*ranges_to_merge, zip(committed, committed)):
            if ranges and ranges[-1][1] + 1 == first:
                first = ranges.pop()[0]
            ranges.append([first, last])
        folders = [*map(_compacted_folder, ranges_to_merge), *map(_folder, committed)]
        df = self._rows(manifest, {folder: [folder] for folder in folders})
        if self._order and not self._partition:
            df = df.repartitionByRange(self._order)
        target_path = f"{self.path}/{_compacted_folder(ranges)}"
        write_parquet(df, target_path, self._partition, self._order)
        manifest.compacted.append((level, ranges))
        manifest.recent = [batch for batch in manifest.recent if batch >= before]

    def _inside(self, folder: str) -> set[str]:
        """Return the names of the partition directories in a folder."""
        partition_paths = files.matching(
            self.spark, f"{self.path}/{folder}", f"{self._partition}=*"
        )
        return {path.rpartition("/")[2] for path in partition_paths}

    def _live(self, manifest: _BatchManifest, before: int | None = None) -> list[str]:
        """Return the active directories with committed batches, relative to the table root."""
        compacted = (
            bounds
            for _, bounds in manifest.compacted
            if before is None or bounds[0][0] < before
        )
        return [
            *map(_compacted_folder, compacted),
            *map(_folder, self._committed(manifest, before)),
        ]

    def _rows(
        self, manifest: _BatchManifest, paths: Mapping[str, list[str]]
    ) -> DataFrame:
        """Read paths grouped by folder. Uncompacted batches take their ID from the folder name."""
        schema = StructType.fromJson({"fields": manifest.fields}).add("batch", "long")
        paths_by_base = defaultdict(list)
        for folder, folder_paths in paths.items():
            for path in folder_paths:
                base_path = (
                    self.path
                    if folder.startswith("batch=")
                    else f"{self.path}/{folder}"
                )
                paths_by_base[base_path].append(files.verbatim(f"{self.path}/{path}"))
        if not paths_by_base:
            null_columns = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(0).select(*null_columns)

        def read_paths(base_path: str) -> DataFrame:
            reader = self.spark.read.option("basePath", base_path)
            if not manifest.fields:
                return reader.parquet(*paths_by_base[base_path])
            return (
                reader.schema(schema)
                .parquet(*paths_by_base[base_path])
                .select(*schema.names)
            )

        return union(map(read_paths, paths_by_base))

    def _committed(
        self, manifest: _BatchManifest, before: int | None = None
    ) -> list[int]:
        started = (
            batch for batch in manifest.recent if before is None or batch < before
        )
        return [
            b
            for b in started
            if files.is_file(self.spark, f"{self.path}/{_folder(b)}/_SUCCESS")
        ]

    def _index(self) -> _BatchManifest:
        """Load the latest manifest. Saves alternate two files, so a crash corrupts at most one."""
        manifests = []
        for slot in range(2):
            with suppress(json.JSONDecodeError):
                text = files.read_marker(self.spark, f"{self.path}/_index/{slot}") or ""
                manifests.append(_BatchManifest(**json.loads(text)))
        if manifests:
            return max(manifests, key=lambda manifest: manifest.version)
        folders = files.matching(self.spark, self.path, "batch=*")
        return _BatchManifest(
            sorted(int(folder.rpartition("=")[2]) for folder in folders)
        )

    def _save(self, manifest: _BatchManifest) -> None:
        manifest.version += 1
        manifest_path = f"{self.path}/_index/{manifest.version % 2}"
        files.write_note(self.spark, manifest_path, json.dumps(asdict(manifest)))


class UpsertTable:
    """A merge-on-read table with one current row per key. Each batch stores only its changes.

    All versions of a key must have the same ``partition`` value and ``file_index`` values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: str | None = None,
        partition: str | None = None,
        file_index: FileIndex | None = None,
    ):
        self.key = tuple(key)
        self.changes = AppendOnlyTable(spark, path, order, partition, file_index)

    def batches(self) -> list[int]:
        return self.changes.batches()

    def upsert(
        self,
        batch: int,
        rows: DataFrame,
        is_new: str = "false",
        is_deleted: str = "false",
    ) -> DataFrame:
        """Insert or replace rows by key, and return the changes read back from storage.

        Args:
            batch: The batch ID. For each key, the highest ID takes precedence.
            rows: The changes, with at most one row per key.
            is_new: SQL predicate for rows whose key is known to be new. These are cheaper to read.
            is_deleted: SQL predicate for rows whose key should be deleted instead.
        """
        return self.changes.write(
            batch, extend(rows, _is_new=is_new, _is_deleted=is_deleted)
        )

    def read(self, before: int | None = None) -> DataFrame | None:
        """Return the current rows, or None if no batch is committed."""
        versions_df = self.versions(before)
        return None if versions_df is None else self.current(versions_df)

    def versions(self, before: int | None = None) -> DataFrame | None:
        """Return all row versions with their metadata columns, or None if no batch is committed."""
        return self.changes.read(before, with_batch=True)

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest row for each key that is not deleted, given all of its versions."""
        # Stage the small set of updated keys so it can be broadcast, avoiding a table shuffle.
        updated_keys_df = stage(
            summarize(versions_df.where("NOT _is_new"), self.key, _last="max(batch)")
        )
        latest_df = join_lookup(versions_df, updated_keys_df, self.key).where(
            "batch >= coalesce(_last, 0)"
        )
        return latest_df.where("NOT _is_deleted").drop(
            "batch", "_is_new", "_is_deleted", "_last"
        )


def _folder(batch: int) -> str:
    return f"batch={batch}"


def _compacted_folder(ranges: list[list[int]]) -> str:
    return f"_compacted/{ranges[0][0]}-{ranges[-1][1]}"
