"""Incrementally ingest an export directory, each file once, as numbered typed Parquet deliveries.

A manifest records every ingested file with its size and modification stamp. Each run compares the
directory listing with the manifest and opens only new and changed files, so callers need not
specify which files make up a delivery. A partially written file is reported as a problem and is
ingested again once it changes.

A delivery is committed by renaming its folder into ``records``. Its manifest and problems are
written first, and are overwritten on retry if the job failed before the commit. Since only
complete, non-hidden Parquet files are ever added to ``records``, it can serve as a streaming source
regardless of the exports' formats and file names.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame

from ledgersieve.functions.literals import literal
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.key_filter import bloom_semi_join, bloom_anti_join
from ledgersieve.operators.relational import join_lookup, summarize
from ledgersieve.operators.staging import short_lived_stages, stage, stage_counted
from ledgersieve.sources import extras, files
from ledgersieve.sources.batches import AppendOnlyTable
from ledgersieve.sources.exports import LINEAGE_COLUMNS, ExportDataset
from ledgersieve.sources.layouts import LEDGER, Layout
from ledgersieve.sources.outputs import OutputFolder
from ledgersieve.sources.trees import IS_METADATA_FILE, ExportFiles

log = logging.getLogger(__name__)

_FILE_VERSION_COLUMNS = ("file_path", "size", "stamp")
_DELIVERY_PREFIX = "delivery-"


class ExportInbox:
    """The ingested deliveries of one input. Only one job at a time may ingest into a folder.

    Ledger entries are deduplicated, keeping the first occurrence by delivery, file and row, so a
    file that was appended to contributes only its new entries. Other inputs keep all records,
    because their keys are not necessarily unique.

    Args:
        folder: Where deliveries are stored. It must be outside the export directory.
        layout: The input's schema definition.
    """

    def __init__(self, folder: OutputFolder, layout: Layout = LEDGER):
        self._spark = folder.spark
        self._folder = folder
        self._layout = layout
        self._manifest = AppendOnlyTable(folder.spark, folder / "manifest")
        self._problems = AppendOnlyTable(folder.spark, folder / "problems")
        self.records_path = folder / "records"

    def deliveries(self) -> list[int]:
        paths = files.matching(self._spark, self.records_path, f"{_DELIVERY_PREFIX}*")
        return sorted(int(path.rpartition(_DELIVERY_PREFIX)[2]) for path in paths)

    def collect(self, export_files: ExportFiles, source: str = "") -> int | None:
        """Ingest any new and changed files as the next delivery, and return its number.

        Args:
            export_files: The full current file listing. Deleted files have no effect.
            source: A name that distinguishes this directory from others ingested into this inbox.
        """
        delivery = self._next_delivery()
        with short_lived_stages(self._spark):
            new_files_df, file_count = stage_counted(
                self._unseen(export_files, source, delivery)
            )
            if not file_count:
                return None
            new_files = replace(
                export_files,
                table=bloom_semi_join(
                    export_files.table, new_files_df.select("file_path")
                ),
            )
            exports = ExportDataset(new_files, self._layout)
            manifest_df = exports.manifest.join(new_files_df, "file_path")
            select_exprs = f"{literal(source)} AS source", "*"
            staging_path = self._folder / f"_drafts/{uuid.uuid4().hex}"
            writes = [
                lambda: extras.rename_to_headers(
                    self._new_records(exports, delivery)
                ).write.parquet(staging_path),
                lambda: self._manifest.write(
                    delivery, manifest_df.selectExpr(*select_exprs)
                ),
                lambda: self._problems.write(
                    delivery, exports.problems.selectExpr(*select_exprs)
                ),
            ]
            run_concurrently(self._spark, writes)
            files.move(self._spark, staging_path, self._path(delivery))
        log.info(
            "Delivery %d of %s has %d files", delivery, self._layout.name, file_count
        )
        return delivery

    def records(self, delivery: int) -> DataFrame:
        """Read a delivery's rows in the input's layout, plus any extra columns from its files."""
        return extras.restore_encoded_names(
            self._spark.read.parquet(files.verbatim(self._path(delivery)))
        )

    def manifest(self) -> DataFrame:
        """Return one row per ``delivery`` and ingested file, with its status and record count."""
        return self._of_deliveries(self._manifest)

    def problems(self) -> DataFrame:
        """Return the unresolved ingestion problems, i.e. data missing from the stored records.

        Problems for rejected files and records are cleared once the file is ingested again. A cell
        that was stored as null stays listed, because later file versions never replace its record.
        """
        file_key = "source", "file_path"
        latest_df = summarize(self.manifest(), file_key, latest="max(delivery)")
        problems_df = join_lookup(
            self._of_deliveries(self._problems), latest_df, file_key
        )
        is_unresolved = "delivery = latest OR reason IN ('bad_cell', 'missing_column')"
        return problems_df.where(is_unresolved).drop("latest")

    def _unseen(
        self, export_files: ExportFiles, source: str, delivery: int
    ) -> DataFrame:
        """Return the files that are new or have changed since they were last ingested."""
        listing_df = export_files.table.where(f"NOT {IS_METADATA_FILE}").select(
            *_FILE_VERSION_COLUMNS
        )
        if delivery == 1:
            return listing_df
        latest_aggs = {
            column: f"max_by({column}, delivery)" for column in ("size", "stamp")
        }
        ingested_df = self.manifest().where(f"source = {literal(source)}")
        return join_lookup(
            listing_df,
            summarize(ingested_df, ["file_path"], **latest_aggs),
            _FILE_VERSION_COLUMNS,
            "anti",
        )

    def _new_records(self, exports: ExportDataset, delivery: int) -> DataFrame:
        """Return the records to store for a delivery.

        To deduplicate ledger entries, only stored IDs within the delivery's ID range are read.
        """
        if self._layout.name != LEDGER.name:
            return exports.rows.drop(*LINEAGE_COLUMNS)
        entries_df = exports.first_copies.drop(*LINEAGE_COLUMNS).where(
            "entry_id IS NOT NULL"
        )
        if delivery == 1:
            return entries_df
        ids_df = exports.rows.select("entry_id")
        min_id, max_id = map(
            literal, ids_df.selectExpr("min(entry_id)", "max(entry_id)").first()
        )
        reader = self._spark.read.schema(ids_df.schema).option(
            "recursiveFileLookup", True
        )
        existing_ids_df = reader.parquet(files.verbatim(self.records_path))
        in_range_df = existing_ids_df.where(f"entry_id BETWEEN {min_id} AND {max_id}")
        return bloom_anti_join(
            entries_df, stage(in_range_df.join(ids_df, "entry_id", "semi"))
        )

    def _of_deliveries(self, table: AppendOnlyTable) -> DataFrame:
        df = table.read(before=self._next_delivery(), with_batch=True)
        if df is None:
            raise FileNotFoundError("No export has been collected yet")
        return df.selectExpr("int(batch) AS delivery", "*").drop("batch")

    def _next_delivery(self) -> int:
        return max(self.deliveries(), default=0) + 1

    def _path(self, delivery: int) -> str:
        return f"{self.records_path}/{_DELIVERY_PREFIX}{delivery:06d}"
