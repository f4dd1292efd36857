"""Streaming time-window alerts that remain exact with arbitrarily late data.

Event time is divided into buckets (the ``cell`` column). An alert belongs to one bucket of one
account or receiver and depends only on entries in a few neighboring buckets. Each micro-batch
therefore re-evaluates only the buckets its entries can affect, using the nearby stored entries.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta
from functools import cached_property
from heapq import nlargest
from itertools import chain, pairwise
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve import rules
from ledgersieve.cleaning.account_days import ACCOUNT_DAY
from ledgersieve.cleaning.books import ENTRY_COLUMNS, Books
from ledgersieve.functions.literals import named
from ledgersieve.functions.money import cast_total, total
from ledgersieve.functions.times import WindowFrame, time_bucket
from ledgersieve.operators.ordered import BOOKING_ORDER, OrderedGroups
from ledgersieve.operators.relational import extend, join_lookup, summarize
from ledgersieve.operators.staging import stage
from ledgersieve.rules.turnover import is_paid_out, with_following_outflows
from ledgersieve.sources.batches import AppendOnlyTable, UpsertTable
from ledgersieve.streaming.job import LedgerJob

# Maximum number of disjoint time ranges to scan when reading stored entries.
_MAX_TIME_RANGES = 32


class WindowMonitor(LedgerJob):
    """Maintains ``alerts`` for one rule. New entries can update an alert but never retract it."""

    rule_type: ClassVar[type[rules.EntryRule]]
    # The grouping column; each of its values is monitored independently.
    subject: ClassVar[str] = "account_id"
    # The alert's key columns, and the time column that determines its bucket.
    alert_key: ClassVar[tuple[str, ...]] = ("entry_id",)
    alert_time: ClassVar[str] = "ts"
    # The number of preceding and following buckets that an alert depends on.
    cells_before: ClassVar[int] = 0
    cells_after: ClassVar[int] = 0

    @cached_property
    def table(self) -> UpsertTable:
        return UpsertTable(self.spark, self.output / "alerts", self.alert_key)

    @cached_property
    def rule(self) -> rules.EntryRule:
        return rules.chosen(self.rules, self.rule_type)

    @property
    def cell(self) -> timedelta:
        return timedelta(days=1)

    @abstractmethod
    def judge(self, entries_df: DataFrame) -> DataFrame:
        """Evaluate the rule on deduplicated entries and return the alerts."""

    def absorb(self, books: Books, batch_id: int) -> None:
        entries_df = books.entries((*ENTRY_COLUMNS, *self.rule.reads)).where(
            f"account_id IS NOT NULL AND ts IS NOT NULL AND ({self.rule.condition(books.bank)})"
        )
        entries_table = AppendOnlyTable(
            self.spark, self.output / "entries", order="cell"
        )
        batch_df = entries_table.write(batch_id, self._in_cell(entries_df, "ts"))
        history_df = entries_table.read(before=batch_id)
        if history_df is None:
            self.table.upsert(batch_id, self.judge(batch_df), is_new="true")
            return
        context_df = self._surroundings(batch_df, history_df.unionByName(batch_df))
        alerts_df = self._in_cell(self.judge(context_df), self.alert_time)
        affected_df = self._near(
            alerts_df, batch_df, self.cells_after, self.cells_before
        )
        self.table.upsert(batch_id, affected_df.drop("cell"))

    def _surroundings(self, batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return all entries needed to recompute the alerts affected by the batch."""
        radius = self.cells_before + self.cells_after
        in_range_df = stored_df.where(_affected_cells_predicate(batch_df, radius))
        return stage(self._near(in_range_df, batch_df, radius, radius).distinct())

    def _near(
        self, df: DataFrame, batch_df: DataFrame, before: int, after: int
    ) -> DataFrame:
        """Keep rows within the given bucket offsets of a batch entry with the same grouping key."""
        buckets_expr = f"explode(sequence(cell - {before}, cell + {after})) AS cell"
        buckets_df = batch_df.selectExpr(self.subject, buckets_expr).distinct()
        return join_lookup(df, buckets_df, [self.subject, "cell"], "semi")

    def _in_cell(self, df: DataFrame, time_column: str) -> DataFrame:
        return extend(
            df, cell=time_bucket(f"CAST({time_column} AS timestamp_ntz)", self.cell)
        )


class DailyLimitMonitor(WindowMonitor):
    """Reports each day a tier-1 account exceeds its spending limit, and the time of the breach."""

    rule_type = rules.Tier1DailyLimit
    alert_key = ACCOUNT_DAY
    alert_time = "txn_date"

    def judge(self, entries_df: DataFrame) -> DataFrame:
        debit_groups = OrderedGroups.of(
            entries_df.where("ledger_type = 'debit'"), ACCOUNT_DAY
        )
        daily_df = summarize(
            debit_groups.running(BOOKING_ORDER, spent=("sum", "amount")).rows,
            ACCOUNT_DAY,
            debit_count="count(1)",
            day_total=total(),
            breached_at=self.rule.sql("min(if(spent > {daily_limit}, ts, NULL))"),
        )
        return daily_df.where("breached_at IS NOT NULL")


class VelocityMonitor(WindowMonitor):
    """Alerts on every large payment over the velocity limit, not just an account's first."""

    rule_type = rules.HighVelocity
    cells_before = 1

    @property
    def cell(self) -> timedelta:
        return self.rule.window

    def judge(self, entries_df: DataFrame) -> DataFrame:
        window_totals = OrderedGroups.of(entries_df, ["account_id"]).sums(
            WindowFrame.trailing(self.rule.window),
            window_count="1",
            window_total="amount",
        )
        return window_totals.rows.where(
            self.rule.sql("window_count > {max_count}")
        ).selectExpr(
            *ENTRY_COLUMNS,
            "window_count",
            *named(window_total=cast_total("window_total")),
        )


class TurnoverMonitor(WindowMonitor):
    """Alerts on every large credit that is paid out again within the rule's time window."""

    rule_type = rules.RapidTurnover
    cells_after = 1

    @property
    def cell(self) -> timedelta:
        return self.rule.window

    def judge(self, entries_df: DataFrame) -> DataFrame:
        account_groups = OrderedGroups.of(entries_df, ["account_id"])
        with_outflows = with_following_outflows(account_groups, self.rule.window)
        return with_outflows.rows.where(is_paid_out(self.rule.min_ratio)).selectExpr(
            *ENTRY_COLUMNS,
            "outflow_count",
            *named(outflow_total=cast_total("outflow_total")),
        )


class SharedReceiverMonitor(WindowMonitor):
    """Alerts on external receivers paid by many accounts within seven consecutive calendar days."""

    rule_type = rules.SharedReceiver
    subject = "receiver_account"
    alert_key = ("receiver_account", "window_start")
    alert_time = "window_start"
    cells_after = 6

    def judge(self, entries_df: DataFrame) -> DataFrame:
        daily_df = summarize(
            extend(entries_df, txn_date="date(ts)"),
            ["receiver_account", *ACCOUNT_DAY],
            txn_count="count(1)",
            txn_value=total(),
        )
        starts_expr = f"explode(sequence(txn_date - {self.cells_after}, txn_date)) AS window_start"
        weekly_df = summarize(
            daily_df.selectExpr("*", starts_expr),
            self.alert_key,
            sender_count="count(DISTINCT account_id)",
            txn_count="sum(txn_count)",
            txn_value=total("txn_value"),
        )
        return weekly_df.where(self.rule.sql("sender_count >= {min_senders}"))


def _affected_cells_predicate(batch_df: DataFrame, radius: int) -> str:
    """Build a pushdown predicate for buckets near batch entries, so Parquet skips other days."""
    bounds_df = batch_df.groupBy(F.to_date("ts")).agg(
        F.min("cell") - radius, F.max("cell") + radius
    )
    ranges = sorted(row[1:] for row in bounds_df.collect())
    if not ranges:
        return "false"
    gaps = [
        (earlier[1], later[0])
        for earlier, later in pairwise(ranges)
        if earlier[1] < later[0]
    ]
    largest_gaps = sorted(
        nlargest(_MAX_TIME_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    endpoints = [ranges[0][0], *chain(*largest_gaps), ranges[-1][1]]
    return " OR ".join(
        map("cell BETWEEN {} AND {}".format, endpoints[::2], endpoints[1::2])
    )
