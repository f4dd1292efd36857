"""Versioned table sets that are replaced atomically, so a failed run cannot destroy a good result.

A run writes its tables to a new version directory. Once all are complete, it commits by updating a
small pointer file, after which readers see the new set. The tables are then moved to their canonical
paths for tools that are not version-aware, and the tables they replace are archived in the version
directory. A crash at any point leaves one complete set, and the next run finishes any pending
moves. Each version records its predecessor, so earlier versions remain accessible. Nothing is
deleted; ``superseded`` lists the directories that can be cleaned up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from ledgersieve.sources import files

_COMMIT_MARKER = "finished"
_VERSION_PATTERN = "v[0-9]*-*"


class VersionedTableSet:
    """A set of tables that are committed together. Supports only one writer at a time.

    Args:
        spark: The Spark session.
        root: The base directory of the tables' canonical paths.
        name: The name of the set and of its pointer file in the ``_runs`` directory.
        suffix: Appended to the table name in each path, such as a date partition directory.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, suffix: str = ""):
        self._spark = spark
        self._root = root
        self._suffix = suffix
        self._pointer = f"{root}/_runs/{name}"
        self._versions = f"{root}/_versions/{name}"

    def version(self) -> str | None:
        """Return the name of the current committed version, or None if there is none."""
        pointer_text = files.read_marker(self._spark, self._pointer)
        if pointer_text is None:
            # A crash mid-commit can leave the pointer empty; its target was the latest version.
            manifests = files.matching(
                self._spark, self._versions, f"{_VERSION_PATTERN}/_tables"
            )
            nonempty_manifests = (
                path for path in manifests if files.read_marker(self._spark, path)
            )
            return max(
                (path.split("/")[-2] for path in nonempty_manifests), default=None
            )
        state, _, version = pointer_text.partition(" ")
        return version if state == _COMMIT_MARKER else None

    def locate(self, table: str) -> str:
        """Return the path of a table's current version."""
        version = self.version()
        if version and files.exists(
            self._spark, staging_path := self._draft(version, table)
        ):
            return staging_path
        return self._usual_place(table)

    def history(self) -> dict[str, dict[str, str]]:
        """Return the table paths of each committed version that is still intact, newest first."""
        paths_by_version, version, locate = {}, self.version(), self.locate
        while version and (manifest := self._contents(version)):
            table_paths = {table: locate(table) for table in manifest["new"]}
            if all(
                path and files.exists(self._spark, path)
                for path in table_paths.values()
            ):
                paths_by_version[version] = table_paths
            version, locate = manifest.get("previous"), partial(
                self._replaced_by, version
            )
        return paths_by_version

    @contextmanager
    def replacing(self) -> Iterator[Callable[[str], str]]:
        """Yield a function that assigns each table a staging path, and commit all on success."""
        previous = self.version()
        previous_tables = self._install(previous) if previous else []
        version_dirs = files.matching(self._spark, self._versions, _VERSION_PATTERN)
        version_number = (
            max((int(path.rpartition("/v")[2][:6]) for path in version_dirs), default=0)
            + 1
        )
        version = f"v{version_number:06d}-{uuid.uuid4().hex[:8]}"
        tables = set()

        def register_table(table: str) -> str:
            tables.add(table)
            return self._draft(version, table)

        yield register_table
        dropped_tables = sorted(set(previous_tables) - tables)
        manifest = {
            "new": sorted(tables),
            "dropped": dropped_tables,
            "previous": previous,
        }
        files.write_note(
            self._spark, f"{self._versions}/{version}/_tables", json.dumps(manifest)
        )
        files.write_note(self._spark, self._pointer, f"{_COMMIT_MARKER} {version}")
        self._install(version)

    def superseded(self) -> list[str]:
        """List the directories of replaced tables and failed runs. Only ``history`` needs any."""
        current = self.version() or ""
        version_dirs = files.matching(self._spark, self._versions, _VERSION_PATTERN)
        older_dirs = [
            path for path in version_dirs if path.rpartition("/")[2] < current
        ]
        return older_dirs + files.matching(
            self._spark, self._versions, f"{current}/_replaced"
        )

    def _install(self, version: str) -> list[str]:
        """Idempotently move a version's tables to their canonical paths and return their names."""
        version_dir = f"{self._versions}/{version}"
        manifest = self._contents(version)
        new_tables = manifest.get("new", [])
        dropped_tables = manifest.get("dropped", [])
        staged_tables = [
            table
            for table in new_tables
            if files.exists(self._spark, self._draft(version, table))
        ]
        for table in [*staged_tables, *dropped_tables]:
            target_path = self._usual_place(table)
            archive_path = f"{version_dir}/_replaced/{table}"
            if files.exists(self._spark, target_path) and not files.exists(
                self._spark, archive_path
            ):
                files.move(self._spark, target_path, archive_path)
            if table in staged_tables:
                files.move(self._spark, self._draft(version, table), target_path)
        return new_tables

    def _contents(self, version: str) -> dict:
        manifest_json = files.read_marker(
            self._spark, f"{self._versions}/{version}/_tables"
        )
        return json.loads(manifest_json or "{}")

    def _replaced_by(self, version: str, table: str) -> str | None:
        """Return the path of the table that a version replaced, or None if it has been deleted."""
        archive_path = f"{self._versions}/{version}/_replaced/{table}"
        if files.exists(self._spark, archive_path):
            return archive_path
        is_dropped = (
            version == self.version() and table in self._contents(version)["dropped"]
        )
        is_staged = files.exists(self._spark, self._draft(version, table))
        return self._usual_place(table) if is_dropped or is_staged else None

    def _draft(self, version: str, table: str) -> str:
        return f"{self._versions}/{version}/{table}{self._suffix}"

    def _usual_place(self, table: str) -> str:
        return f"{self._root}/{table}{self._suffix}"
