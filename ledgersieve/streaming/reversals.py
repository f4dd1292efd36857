"""Streaming updates to reversed entries, where originals and reversals arrive in any order."""

from __future__ import annotations

from functools import cached_property

from ledgersieve.cleaning.books import ENTRY_COLUMNS, Books
from ledgersieve.cleaning.reversal_log import ORIGINALS_INDEX, ReversalLog
from ledgersieve.cleaning.reversals import IS_REVERSED
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.relational import union
from ledgersieve.operators.staging import stage
from ledgersieve.sources.batches import AppendOnlyTable, UpsertTable
from ledgersieve.streaming.job import LedgerJob

_MATCHED_COLUMNS = (*ENTRY_COLUMNS, "txn_id", "notes")


class ReversalStatus(LedgerJob):
    """Recomputes reversal counts only for a batch's entries and the earlier entries it affects."""

    @cached_property
    def table(self) -> UpsertTable:
        return UpsertTable(self.spark, self.output / "reversed_entries", ["entry_id"])

    def absorb(self, books: Books, batch_id: int) -> None:
        originals_table = AppendOnlyTable(
            self.spark,
            self.output / "originals",
            order="entry_id",
            file_index=ORIGINALS_INDEX,
        )
        reversal_log = ReversalLog(self.spark, self.output / "reversals")
        batch_df, logged_reversals = run_concurrently(
            self.spark,
            [
                lambda: originals_table.write(
                    batch_id, books.kept().selectExpr(*_MATCHED_COLUMNS)
                ),
                lambda: reversal_log.add(batch_id, books),
            ],
        )
        affected_df = logged_reversals.affected(originals_table)
        prior_dfs = [] if affected_df is None else [affected_df.drop("batch")]
        reversals = logged_reversals.concerning(union([batch_df, *prior_dfs]))
        reversed_df = (
            reversals.mark(batch_df).where(IS_REVERSED).selectExpr(*_MATCHED_COLUMNS)
        )
        entries_df = stage(union([reversed_df, *prior_dfs]).distinct())
        updates_df = entries_df.select(*ENTRY_COLUMNS).join(
            reversals.tally(entries_df), "entry_id", "left"
        )
        self.table.upsert(batch_id, updates_df, is_deleted="reversal_count IS NULL")
