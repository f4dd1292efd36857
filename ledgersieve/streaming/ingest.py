"""Streaming ingestion jobs for ledger entries, single-entry alerts and account records."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgersieve import session
from ledgersieve.cleaning.books import ENTRY_COLUMNS, Books
from ledgersieve.cleaning.entries import classify_entry_kind
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.relational import summarize
from ledgersieve.rules import SingleEntryRule
from ledgersieve.rules.single_entry import find_single_entry_hits
from ledgersieve.sources.batches import AppendOnlyTable, UpsertTable
from ledgersieve.streaming.job import StreamSource, LedgerJob, StreamJob

_INGESTED_COLUMNS = (
    *ENTRY_COLUMNS,
    "balance",
    "wallet",
    "category",
    "ledger_type",
    "receiver_account",
    "receiver_bank",
    "sender_account",
    "sender_bank",
    "created_at",
    "tier",
)

# An account's current record is the one that sorts last by these columns.
_RECENCY_ORDER = (
    "last_modified",
    "created_at",
    "account_state",
    "balance",
    "account_name",
    "account_officer",
)

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class LedgerIngest(LedgerJob):
    """Writes each entry once: to ``entries``, or to ``set_aside`` with its kind if excluded."""

    @cached_property
    def table(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.output / "entries", order="entry_id")

    @cached_property
    def set_aside(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.output / "set_aside", order="entry_id")

    def absorb(self, books: Books, batch_id: int) -> None:
        excluded_df = classify_entry_kind(books.rows).where("kind != 'kept'").distinct()
        run_concurrently(
            self.spark,
            [
                lambda: _append_new_entries(
                    self.table, books.entries(_INGESTED_COLUMNS), books, batch_id
                ),
                lambda: _append_new_entries(
                    self.set_aside, excluded_df, books, batch_id
                ),
            ],
        )


class EntryAlerts(LedgerJob):
    """Applies single-entry rules to incoming entries. A later reversal does not retract alerts."""

    @cached_property
    def table(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.output / "alerts", order="entry_id")

    def absorb(self, books: Books, batch_id: int) -> None:
        rules = [rule for rule in self.rules if isinstance(rule, SingleEntryRule)]
        columns = [*ENTRY_COLUMNS, *(column for rule in rules for column in rule.reads)]
        entries_df = books.entries(columns).where("ts IS NOT NULL")
        _append_new_entries(
            self.table,
            find_single_entry_hits(entries_df, rules, books.bank),
            books,
            batch_id,
        )


class SignupUpsert(StreamJob):
    """Upserts each account's latest record into ``accounts`` and quarantines rows without an ID."""

    @cached_property
    def table(self) -> UpsertTable:
        return UpsertTable(self.spark, self.output / "accounts", ["account_id"])

    def writers(self, source: StreamSource) -> dict[str, DataStreamWriter]:
        signups_df = source("signups")
        # The state store holds one record per account, however often the account is exported.
        session.set_default_conf(self.spark, _STATE_STORE_CONF, _ROCKSDB_PROVIDER)
        latest_df = summarize(
            signups_df.where("account_id IS NOT NULL"),
            ["account_id"],
            record=f"max(struct({', '.join(_RECENCY_ORDER)}))",
        )
        accounts_df = latest_df.select("account_id", "record.*").select(
            *signups_df.columns
        )
        return {
            "accounts": accounts_df.writeStream.outputMode("update").foreachBatch(
                self._store
            ),
            "quarantine": signups_df.where("account_id IS NULL")
            .writeStream.format("parquet")
            .option("path", self.output / "quarantine/signups"),
        }

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, updates_df)


def _append_new_entries(
    table: AppendOnlyTable, df: DataFrame, books: Books, batch_id: int
) -> None:
    table.write(batch_id, books.not_yet_in(table.read(before=batch_id), df))
