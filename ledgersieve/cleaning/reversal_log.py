"""Persist reversals across deliveries so they can match originals that arrive earlier or later.

A small log is read in full. Once it is too large to broadcast, its files are indexed by referenced
transaction id and booking hour, and each delivery reads only the relevant files. A token can occur
in any narration, so tokens are prefiltered with a Bloom filter of the delivery's narrations.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgersieve import session
from ledgersieve.cleaning.books import Books
from ledgersieve.cleaning.entries import (
    extract_reversal_entries,
    filter_with_reversal_candidates,
)
from ledgersieve.cleaning.reversals import IS_REVERSED, MATCH_KEY, Reversals
from ledgersieve.functions.literals import named
from ledgersieve.functions.times import to_ticks
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.relational import fits_broadcast, join_lookup, union
from ledgersieve.operators.staging import stage, stage_with_metrics
from ledgersieve.operators.text_filter import NgramBloomFilter
from ledgersieve.sources.batches import AppendOnlyTable
from ledgersieve.sources.file_index import FileIndex

_TICK = f"coalesce({to_ticks('ts')}, 0)"
# Index for looking up a reversal's originals by transaction id, booking time and narration.
ORIGINALS_INDEX = FileIndex({"txn_id": "txn_id", "tick": _TICK}, "notes")
# Index for looking up an original's reversals. Coarse keys keep cardinality low in large deliveries.
_LOG_INDEX = FileIndex(
    {"id_block": "reversed_txn_id >> 10", "hour": f"{_TICK} div 3600000000"}
)
# Above this row count, Bloom filtering costs more than searching for all tokens, if they fit a task.
_ROWS_ALWAYS_SIFTED = 50_000


class ReversalLog:
    """An append-only log of reversal entries, stored by delivery number."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendOnlyTable(spark, path, order="entry_id")
        self._indexed = AppendOnlyTable(
            spark, path, order="entry_id", file_index=_LOG_INDEX
        )

    def deliveries(self) -> list[int]:
        return self._table.batches()

    def add(self, delivery: int, books: Books) -> LoggedReversals:
        """Append a delivery's new reversals and return them together with all earlier ones."""
        if (existing_df := self._table.read(before=delivery)) is not None:
            # Excluding already logged reversals takes a second pass, so stage the few candidate rows.
            books = replace(
                books,
                ledger=stage(filter_with_reversal_candidates(books.ledger, "false")),
            )
        new_df = books.not_yet_in(
            existing_df, extract_reversal_entries(books.ledger, books.bank)
        )
        return LoggedReversals(
            self._indexed, delivery, self._table.write(delivery, new_df)
        )


class LoggedReversals:
    """A snapshot of the log after a delivery, where ``new`` holds the reversals it added."""

    def __init__(self, table: AppendOnlyTable, delivery: int, new: DataFrame):
        self._table = table
        self._delivery = delivery
        self._new = new
        self._all = table.read(before=delivery + 1)
        self._whole = Reversals(self._all) if fits_broadcast(self._all) else None
        if self._whole is None:
            table.complete_index()

    def concerning(self, retained_df: DataFrame) -> Reversals:
        """Return the reversals relevant to the given retained rows, which must be materialized.

        ``mark`` and ``tally`` give the same results for these rows as with the full log.
        """
        if self._whole is not None:
            return self._whole
        keys, row_count = _collect_index_keys(retained_df)
        tasks = [
            lambda: self._naming(keys),
            lambda: self._quoting(retained_df, row_count),
        ]
        return Reversals.staged(
            union(run_concurrently(retained_df.sparkSession, tasks))
        )

    def affected(self, originals_table: AppendOnlyTable) -> DataFrame | None:
        """Return earlier retained rows whose reversal flags may change, with their ``batch``.

        These are the rows referenced by this delivery's reversals, or by a system reversal that
        one of its adjustments now cancels. The table must use ``ORIGINALS_INDEX``, and only files
        that may contain such a row are read. Returns None if there are no earlier batches.
        """
        if not any(batch < self._delivery for batch in originals_table.batches()):
            return None
        adjustment_keys_df = (
            self._new.where("kind = 'adjustment'").select(*MATCH_KEY).distinct()
        )
        system_df = self._near("system", "hour", adjustment_keys_df)
        cancelled_df = join_lookup(
            system_df, adjustment_keys_df, MATCH_KEY, "semi", nulls_match=True
        )
        changed_reversals = Reversals.staged(
            union([self._new, cancelled_df]), cancel_duplicates=False
        )
        tick_expr = f"if(kind = 'adjustment', {_TICK}, NULL)"
        lookup_keys_df = changed_reversals.entries.selectExpr(
            *named(text="token", txn_id="reversed_txn_id", tick=tick_expr)
        )
        candidates_df = originals_table.read(
            before=self._delivery, with_batch=True, leads=lookup_keys_df
        )
        return stage(
            changed_reversals.mark(candidates_df)
            .where(IS_REVERSED)
            .selectExpr(*candidates_df.columns)
        )

    def _naming(self, keys: DataFrame) -> DataFrame:
        """Look up system reversals by index key, plus adjustments that may match them or the rows."""
        system_df = stage(self._under("system", "id_block", keys.select("id_block")))
        hours_df = union(
            [keys.select("hour"), system_df.selectExpr(_index_key_expr("hour"))]
        )
        return union(
            [system_df, self._under("adjustment", "hour", stage(hours_df.distinct()))]
        )

    def _quoting(self, retained_df: DataFrame, size: int) -> DataFrame:
        """Return free-text reversals whose token may occur in a row. Reads only two log columns."""
        tokens_df = self._all.select("entry_id", "token").where("token IS NOT NULL")
        if size > _ROWS_ALWAYS_SIFTED:
            total_chars = tokens_df.selectExpr(
                "coalesce(sum(length(token)), 0)"
            ).first()[0]
            if total_chars <= session.limit(
                retained_df.sparkSession, session.MAX_BROADCAST_CHARS
            ):
                return tokens_df
        return NgramBloomFilter(retained_df.select("notes")).passing(tokens_df, "token")

    def _near(self, kind: str, key: str, rows: DataFrame) -> DataFrame:
        """Return a superset of the reversals of one kind that share an index key with ``rows``."""
        if self._whole is not None:
            return self._all.where(f"kind = '{kind}'")
        return self._under(
            kind, key, stage(rows.selectExpr(_index_key_expr(key)).distinct())
        )

    def _under(self, kind: str, key: str, leads: DataFrame) -> DataFrame:
        """Return the reversals of one kind whose index key is in the materialized ``leads``."""
        candidates_df = self._table.read(before=self._delivery + 1, leads=leads).where(
            f"kind = '{kind}'"
        )
        return join_lookup(
            candidates_df.selectExpr("*", _index_key_expr(key)), leads, [key], "semi"
        ).drop(key)


def _index_key_expr(key: str) -> str:
    return f"{_LOG_INDEX.keys[key]} AS {key}"


def _collect_index_keys(retained_df: DataFrame) -> tuple[DataFrame, int]:
    """Compute the distinct values of each log index key and the input row count in one pass."""
    keys_df = retained_df.selectExpr("txn_id AS reversed_txn_id", "ts").selectExpr(
        *named(**_LOG_INDEX.keys)
    )
    key_counts_df = keys_df.groupingSets(
        [["id_block"], ["hour"]], "id_block", "hour"
    ).count()
    # Every row has a non-null hour, even without a booking time, so the hour groups cover all rows.
    staged_df, metrics = stage_with_metrics(
        key_counts_df, size="sum(if(hour IS NULL, 0, count))"
    )
    return staged_df, metrics["size"] or 0
