"""A cleaned ledger table, updated incrementally with each delivery."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from ledgersieve.cleaning.account_days import AccountDailyTotals
from ledgersieve.cleaning.books import (
    CLEAN_COLUMNS,
    ENTRY_KIND_CONDITIONS,
    Books,
    CleanedBooks,
)
from ledgersieve.cleaning.master_data import MasterData
from ledgersieve.cleaning.reversal_log import (
    ORIGINALS_INDEX,
    LoggedReversals,
    ReversalLog,
)
from ledgersieve.cleaning.reversals import STATUS
from ledgersieve.functions.literals import literal, named
from ledgersieve.functions.narration import (
    PARTY_FIELDS,
    PLAIN_NOTES,
    extract_party_columns,
    split_fields,
)
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.key_filter import bloom_anti_join
from ledgersieve.operators.relational import extend, union
from ledgersieve.operators.staging import short_lived_stages, stage, stage_with_metrics
from ledgersieve.settings import Period
from ledgersieve.sources import files
from ledgersieve.sources.batches import AppendOnlyTable, UpsertTable
from ledgersieve.sources.inbox import ExportInbox
from ledgersieve.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

# Marker file recording which inbox, if any, assigns the delivery numbers.
_INBOX_MARKER = "_inbox"


class MergedLedger:
    """A table that, after each merge, equals the result of cleaning all rows delivered so far.

    A merge upserts only the delivery's new entries and the existing entries whose status changes.
    Entries are partitioned by booking day, with a file index for lookups by later reversals.
    Daily account totals let screenings skip reading older entries. A delivery is committed once
    it has been written to both tables.
    """

    def __init__(self, folder: OutputFolder):
        spark, self._folder = folder.spark, folder
        self._entries = UpsertTable(
            spark,
            folder / "transactions",
            ["entry_id"],
            "entry_id",
            "txn_date",
            ORIGINALS_INDEX,
        )
        self._days = AccountDailyTotals(spark, folder / "account_days")
        self._reversals = ReversalLog(spark, folder / "reversals")

    def merged_deliveries(self) -> list[int]:
        return sorted(set(self._entries.batches()) & set(self._days.deliveries()))

    def merge(self, delivery: int, books: Books) -> None:
        """Merge a delivery unless it is already merged. Delivery numbers must be increasing."""
        if source := files.read_marker(books.spark, self._folder / _INBOX_MARKER):
            raise ValueError(f"{self._folder.path} takes its deliveries from {source}")
        self._merge_next(delivery, books)

    def catch_up(self, inbox: ExportInbox, master_data: MasterData) -> None:
        """Merge the inbox's pending deliveries, using its delivery numbers.

        Raises:
            ValueError: If the table has deliveries from another source, whose numbers could
                collide with the inbox's and cause its deliveries to be skipped.
        """
        spark = self._folder.spark
        marker_path = self._folder / _INBOX_MARKER
        source = files.qualify_path(spark, inbox.records_path)
        merged = self.merged_deliveries()
        if not merged:
            files.write_note(spark, marker_path, source)
        elif files.read_marker(spark, marker_path) != source:
            raise ValueError(
                f"{self._folder.path} holds deliveries that are not from {source}"
            )
        for delivery in sorted(set(inbox.deliveries()).difference(merged)):
            self._merge_next(delivery, Books(inbox.records(delivery), master_data))

    def entries(self) -> DataFrame:
        """Return the cleaned entries, each with its source ``delivery`` and ``first_status``."""
        return self._current(self._next_delivery(), None)

    def account_days(self) -> AccountDailyTotals:
        """Return the daily account totals of the merged entries."""
        return AccountDailyTotals(
            self._folder.spark, self._folder / "account_days", self._next_delivery()
        )

    def books(self, master_data: MasterData) -> CleanedBooks:
        """Return a snapshot of the table for screening. Later merges do not affect it."""
        next_delivery = self._next_delivery()
        schema_df = self._entries.changes.read(next_delivery, days=[])
        daily_totals = AccountDailyTotals(
            self._folder.spark, self._folder / "account_days", next_delivery
        )
        return CleanedBooks(
            schema_df,
            master_data,
            days=daily_totals,
            stored=partial(self._current, next_delivery),
        )

    def _merge_next(self, delivery: int, books: Books) -> None:
        merged = self.merged_deliveries()
        if delivery in merged:
            log.info("Delivery %d is already merged", delivery)
            return
        if merged and delivery < merged[-1]:
            raise ValueError(f"Delivery {delivery} cannot follow delivery {merged[-1]}")
        if incomplete := set(self._reversals.deliveries()) - {*merged, delivery}:
            raise ValueError(
                f"Delivery {min(incomplete)} was stopped midway; merge it again first"
            )
        with short_lived_stages(books.spark):
            self._merge(delivery, books)

    def _merge(self, delivery: int, books: Books) -> None:
        reversals, new_df = run_concurrently(
            books.spark,
            [
                lambda: self._reversals.add(delivery, books),
                lambda: _select_new_entries(delivery, books, self._entries.changes),
            ],
        )
        entries_df = union([new_df, *self._revisited(reversals)])
        with_status_df = extend(
            reversals.concerning(entries_df).mark(entries_df), new_status=STATUS
        )
        # Existing entries keep all their columns, including any missing from this delivery.
        status_exprs = {
            "status": "new_status",
            "first_status": "coalesce(first_status, new_status)",
        }
        columns = *entries_df.drop(*status_exprs).columns, *named(**status_exprs)
        changes_df = with_status_df.where("NOT status <=> new_status").selectExpr(
            *columns
        )
        is_new = f"delivery = {delivery}"
        is_newly_reversed_outflow = (
            f"NOT {is_new} AND status = 'reversed' AND category = 'Outflow'"
        )
        # Derive the totals from the written changes to avoid staging all narrations again.
        upserted_df = self._entries.upsert(delivery, changes_df, is_new)
        self._days.add(
            delivery,
            upserted_df,
            is_new,
            is_newly_reversed_outflow,
            ENTRY_KIND_CONDITIONS["is_out"],
        )

    def _next_delivery(self) -> int:
        if not (merged := self.merged_deliveries()):
            raise FileNotFoundError("No delivery has been merged yet")
        return merged[-1] + 1

    def _current(self, before: int, period: Period | None) -> DataFrame:
        changelog = self._entries.changes
        days = period and period.days_among(changelog.partitions(before))
        latest_df = self._entries.current(
            changelog.read(before, with_batch=True, days=days)
        )
        columns = {column: column for column in (*CLEAN_COLUMNS, *latest_df.columns)}
        columns.update(
            extract_party_columns(split_fields(PLAIN_NOTES)), notes=PLAIN_NOTES
        )
        return latest_df.selectExpr(*named(**columns))

    def _revisited(self, reversals: LoggedReversals) -> list[DataFrame]:
        """Return existing entries whose status the delivery may change; ``[]`` if none are stored."""
        versions_df = reversals.affected(self._entries.changes)
        return [] if versions_df is None else [self._entries.current(versions_df)]


def _immutable_columns(books: Books) -> list[str]:
    """List the immutable columns. Notes stay raw for reversal matching and are parsed on read."""
    columns = (*CLEAN_COLUMNS, *books.carried)
    return [column for column in columns if column not in ("status", *PARTY_FIELDS)]


def _select_new_entries(
    delivery: int, books: Books, changelog: AppendOnlyTable
) -> DataFrame:
    """Return a delivery's retained entries not yet in their day partitions, with null statuses."""
    retained_df = books.categorized(books.kept()).select(*_immutable_columns(books))
    metric_exprs = {
        "days": "collect_set(txn_date)",
        "first": "min(entry_id)",
        "last": "max(entry_id)",
    }
    entries_df, metrics = stage_with_metrics(
        books.without_copies(retained_df), **metric_exprs
    )
    if (
        existing_df := changelog.read(before=delivery, days=[*metrics["days"], None])
    ) is not None:
        # Find the few duplicates once, by id only, so that no later pass shuffles narrations.
        in_id_range = f"entry_id BETWEEN {literal(metrics['first'])} AND {literal(metrics['last'])}"
        existing_ids_df = existing_df.where(in_id_range).select("entry_id")
        duplicate_ids_df = entries_df.select("entry_id").join(
            existing_ids_df, "entry_id", "semi"
        )
        entries_df = bloom_anti_join(entries_df, stage(duplicate_ids_df))
    null_statuses = dict.fromkeys(["status", "first_status"], "string(NULL)")
    return extend(entries_df, delivery=f"int({delivery})", **null_statuses)
