"""Base classes for streaming jobs: file source, checkpoint and trigger configuration."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgersieve.cleaning.books import Books
from ledgersieve.cleaning.master_data import MasterData
from ledgersieve.functions.literals import case_when
from ledgersieve.operators.staging import short_lived_stages
from ledgersieve.rules import ALL_RULES, Rule
from ledgersieve.sources import files
from ledgersieve.sources.batches import AppendOnlyTable, UpsertTable
from ledgersieve.sources.outputs import OutputFolder
from ledgersieve.sources.trees import IS_HIDDEN, ExportFiles

log = logging.getLogger(__name__)

# Approximate micro-batch size when processing a backlog.
_BYTES_PER_BATCH = 64 * 2**30

# Per-type sentinels that never occur in an export. The Parquet reader uses them for missing columns.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "decimal(18,2)": "-9999999999999999.97BD",
    "string": "'column absent 5d0f8c1e'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999997'",
}

# Returns the streaming DataFrame for a named input.
StreamSource = Callable[[str], DataFrame]


class StreamJob(ABC):
    """Incrementally updates the tables in an output folder from incoming Parquet files.

    When restarted on the same folder, the job resumes from its checkpoint. It fails if a file is
    missing a required column. Master data is reloaded once it is older than ``refresh_after``.

    Spark's file source skips hidden paths and non-Parquet files. These exports are listed in
    ``quarantine/unread_<input>`` at startup and on each refresh.
    """

    def __init__(
        self,
        master: MasterData,
        output: OutputFolder,
        rules: Sequence[Rule] = ALL_RULES,
        refresh_after: timedelta = timedelta(minutes=10),
    ):
        self.spark = output.spark
        self.master = master
        self.output = output
        self.rules = rules
        self._refresh_after = refresh_after
        self._refreshed_at = time.monotonic()
        self._inboxes: dict[str, str] = {}

    @abstractmethod
    def writers(self, read_stream: StreamSource) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, without a checkpoint or trigger set."""

    @property
    @abstractmethod
    def table(self) -> AppendOnlyTable | UpsertTable:
        """The job's main table."""

    def start(
        self, every: timedelta | None = None, files_per_batch: int | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval, or with ``availableNow`` if none is given."""
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"} if every else {}
        )
        return [
            writer.option("checkpointLocation", self.output / f"_checkpoints/{name}")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
            for name, writer in self.writers(
                partial(self._arrivals, files_per_batch)
            ).items()
        ]

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files and return the main table."""
        queries = self.start(files_per_batch=files_per_batch)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        result_df = self.table.read()
        if result_df is None:
            raise FileNotFoundError("No export has arrived")
        return result_df

    def current_master(self) -> MasterData:
        """Return the master data for the next micro-batch, refreshing it if stale."""
        if time.monotonic() - self._refreshed_at >= self._refresh_after.total_seconds():
            self.master, self._refreshed_at = self.master.renewed(), time.monotonic()
            for source in self._inboxes:
                self._list_unread(source)
        return self.master

    def _list_unread(self, source: str) -> None:
        name = f"quarantine/unread_{source}"
        is_unread = f"format != 'parquet' OR {IS_HIDDEN}"
        with short_lived_stages(self.spark):
            files_df = ExportFiles.below(self.spark, self._inboxes[source]).table
            exports_df = files_df.where("format IS NOT NULL").select(
                "file_path", "format"
            )
            unread_df = exports_df.where(is_unread)
            if count := unread_df.count():
                log.warning(
                    "The stream cannot read %d exports of %s; see %s",
                    count,
                    source,
                    name,
                )
            if count or files.exists(self.spark, self.output / name):
                self.output.write(name, unread_df)

    def _arrivals(self, files_per_batch: int | None, source: str) -> DataFrame:
        layout = self.master.inputs.layout(source)
        input_path = self.master.inputs.path(source)
        path = files.verbatim(input_path)
        if files.is_file(self.spark, input_path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            folder, slash, name = path.rpartition("/")
            path = folder + slash + "{" + name + "}"
        else:
            self._inboxes[source] = input_path
            self._list_unread(source)
        schema = StructType.fromDDL(layout.schema)
        column_checks = []
        for column, dtype in layout.types.items():
            if column not in layout.optional:
                schema[column].metadata = {
                    "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]
                }
                message_expr = (
                    f"_metadata.file_path || ' lacks the required column {column}'"
                )
                column_checks.append(
                    (
                        f"{column} = {_MISSING_COLUMN_SENTINELS[dtype]}",
                        f"raise_error({message_expr})",
                    )
                )
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
        glob_filter = (
            "*" if input_path.rstrip("/").endswith(".parquet") else "*.parquet"
        )
        df = reader.parquet(path, pathGlobFilter=glob_filter, recursiveFileLookup=True)
        columns = (
            df[column].alias(column, metadata={"input": source})
            for column in layout.types
        )
        return df.where(case_when(column_checks, "true")).select(*columns)


class LedgerJob(StreamJob):
    """A streaming job that processes each ledger micro-batch as a ``Books`` instance."""

    @abstractmethod
    def absorb(self, books: Books, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent for a given batch."""

    def writers(self, read_stream: StreamSource) -> dict[str, DataStreamWriter]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_stages(self.spark):
                self.absorb(
                    Books(batch_df, self.current_master(), reconcile=False), batch_id
                )

        ledger_df = read_stream("ledger").where("entry_id IS NOT NULL")
        return {"ledger": ledger_df.writeStream.foreachBatch(process_batch)}
