"""Rules that detect bursts of entries in a time window. Each flags only a group's first burst."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from ledgersieve.functions.literals import literal
from ledgersieve.functions.money import cast_total
from ledgersieve.functions.times import WindowFrame
from ledgersieve.operators.ordered import OrderedGroups
from ledgersieve.operators.relational import extend
from ledgersieve.rules.base import PatternRule, Scope


@dataclass(frozen=True)
class HighVelocity(PatternRule):
    """Flags more than ``max_count`` large payments from one account within ``window``."""

    name = "high_velocity"
    flag = "flag_high_velocity"
    per_account = True
    reads = ("is_out",)
    evidence = ("burst_start",)
    considers = "is_out AND amount >= {min_amount}"

    min_amount: Decimal = Decimal(1_000_000)
    max_count: int = 5
    window: timedelta = timedelta(minutes=5)

    def find(self, candidates_df: DataFrame, scope: Scope) -> DataFrame:
        burst_df = select_first_qualifying_window(
            scope.by_account(candidates_df),
            WindowFrame.trailing(self.window),
            self.sql("frame_count > {max_count}"),
        )
        # The first burst has only max_count + 1 entries, so each window partition is small.
        return extend(burst_df, burst_start="min(ts) OVER (PARTITION BY account_id)")


@dataclass(frozen=True)
class StructuredOutflow(PatternRule):
    """Flags a large total sent to one receiver as mid-sized payments within ``window``.

    The window must contain no mid-sized payments to other receivers.
    """

    name = "structured_outflow"
    flag = "weekly_flag_structuring"
    per_account = True
    reads = ("is_out", "receiver_account")
    evidence = ("receiver_account", "window_total")
    considers = "is_out AND amount BETWEEN {min_amount} AND {max_amount}"

    min_amount: Decimal = Decimal(1_000_000)
    max_amount: Decimal = Decimal(5_000_000)
    min_total: Decimal = Decimal(10_000_000)
    window: timedelta = timedelta(days=7)

    def find(self, candidates_df: DataFrame, scope: Scope) -> DataFrame:
        frame = WindowFrame.trailing(self.window)
        receiver_counts = scope.by_account(candidates_df, "receiver_account").sums(
            frame, to_receiver="1"
        )
        predicate = self.sql("frame_total >= {min_total} AND frame_count = to_receiver")
        return select_first_qualifying_window(
            scope.by_account(receiver_counts.rows), frame, predicate
        )


@dataclass(frozen=True)
class StructuredTransfers(PatternRule):
    """Flags multiple payments to one receiver whose total reaches the first-used wallet's limit."""

    name = "structured_transfers"
    flag = "flag_structured_transfer"
    per_account = is_broad = True
    reads = ("is_out", "receiver_account", "txn_limit")
    evidence = ("receiver_account", "window_start", "window_total")
    considers = "is_out AND receiver_account IS NOT NULL"

    min_count: int = 3
    window: timedelta = timedelta(minutes=60)

    def find(self, candidates_df: DataFrame, scope: Scope) -> DataFrame:
        prefiltered_df = scope.promising(
            candidates_df,
            ["receiver_account"],
            self.sql("payments >= {min_count} AND coalesce(paid, 0) >= lowest_limit"),
            payments="count(1)",
            paid="sum(amount)",
            lowest_limit="min(txn_limit)",
        )
        groups = scope.by_account(prefiltered_df, "receiver_account").overall(
            first_limit="min_by(txn_limit, struct(ts, entry_id))"
        )
        predicate = self.sql(
            "frame_count >= {min_count} AND frame_total >= first_limit"
        )
        return select_first_qualifying_window(
            groups, WindowFrame.opening(self.window), predicate
        )


@dataclass(frozen=True)
class LargeInflowBurst(PatternRule):
    """Flags a burst of credits to one account, each at or above its wallet's limit."""

    name = "large_inflow_burst"
    flag = "flag_high_value_spike_inflows"
    per_account = True
    reads = ("is_in", "txn_limit")
    evidence = ("window_start", "window_count")
    considers = "is_in AND amount >= txn_limit"

    min_count: int = 5
    window: timedelta = timedelta(hours=24)

    def find(self, candidates_df: DataFrame, scope: Scope) -> DataFrame:
        predicate = self.sql("frame_count >= {min_count}")
        return select_first_qualifying_window(
            scope.by_account(candidates_df), WindowFrame.opening(self.window), predicate
        )


@dataclass(frozen=True)
class DuplicateDebit(PatternRule):
    """Flags repeated debits of the same amount to the same receiver within ``window``."""

    name = "duplicate_debit"
    flag = "flag_duplicate_debit"
    per_account = is_broad = True
    reads = ("is_out", "receiver_account")
    evidence = ("receiver_account", "window_start", "window_count")
    considers = "is_out AND receiver_account IS NOT NULL AND amount IS NOT NULL"

    min_count: int = 3
    window: timedelta = timedelta(minutes=5)

    def find(self, candidates_df: DataFrame, scope: Scope) -> DataFrame:
        group_keys = ("receiver_account", "amount")
        having = self.sql("payments >= {min_count}")
        prefiltered_df = scope.promising(
            candidates_df, group_keys, having, payments="count(1)"
        )
        groups = scope.by_account(prefiltered_df, *group_keys)
        predicate = self.sql("frame_count >= {min_count}")
        return select_first_qualifying_window(
            groups, WindowFrame.opening(self.window), predicate
        )


def select_first_qualifying_window(
    groups: OrderedGroups, frame: WindowFrame, predicate: str
) -> DataFrame:
    """Return the entries in the window frame of each group's first entry matching ``predicate``.

    The predicate may reference the entry's ``frame_count`` and ``frame_total``. The matching
    entry's values are returned as ``window_count`` and ``window_total``, with ``window_start``.
    """
    with_first_match = groups.sums(
        frame, frame_count="1", frame_total="amount"
    ).overall(
        chosen=f"min(if({predicate}, struct(ts, entry_id, frame_count, frame_total), NULL))"
    )
    start, end = (
        f"chosen.ts + {literal(timedelta(microseconds=offset))}"
        for offset in (frame.first, frame.last)
    )
    in_window = f"ts BETWEEN {start} AND {end}"
    if frame.stops_at_entry:
        in_window += " AND (ts < chosen.ts OR entry_id <= chosen.entry_id)"
    return extend(
        with_first_match.rows.where(in_window),
        window_start=start,
        window_count="chosen.frame_count",
        window_total=cast_total("chosen.frame_total"),
    )
