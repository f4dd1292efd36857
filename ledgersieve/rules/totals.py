"""Rules based on aggregates per day, account or receiver.

Unless a group is known to fit in one task, it is aggregated first and the result is joined back,
so its rows are never collected in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from ledgersieve.functions.money import cast_total
from ledgersieve.operators.relational import extend, filter_by_group_aggregates
from ledgersieve.rules.base import PatternRule, Scope


@dataclass(frozen=True)
class RoundFigure(PatternRule):
    """Flag large round-amount payments when an account makes more than ``max_per_day`` in a day."""

    name = "round_figure"
    flag = "round_figure_flag"
    per_account = True
    reads = ("is_out", "txn_date")
    evidence = ("day_count",)
    considers = "is_out AND amount >= {min_amount} AND amount % {multiple_of} = 0"

    min_amount: Decimal = Decimal(100_000)
    multiple_of: Decimal = Decimal(1_000)
    max_per_day: int = 5

    def find(self, candidates: DataFrame, scope: Scope) -> DataFrame:
        over_limit = self.sql("day_count > {max_per_day}")
        return scope.groups_having(
            candidates, ["txn_date"], over_limit, day_count="count(1)"
        )


@dataclass(frozen=True)
class Tier1DailyLimit(PatternRule):
    """Flag all entries on days when a tier-1 (minimal KYC) account spends above ``daily_limit``."""

    name = "tier1_daily_limit"
    flag = "tier1_daily_limit_flag"
    per_account = is_broad = True
    reads = ("tier", "status", "ledger_type", "txn_date")
    evidence = ("day_total",)
    considers = "tier = 1"

    daily_limit: Decimal = Decimal(50_000)

    def find(self, candidates: DataFrame, scope: Scope) -> DataFrame:
        is_spend = (
            "status = 'successful' AND ledger_type = 'debit' AND amount IS NOT NULL"
        )
        over_limit = self.sql("spent > {daily_limit}")
        spend_expr = f"sum(if({is_spend}, amount, 0))"
        flagged = scope.groups_having(
            candidates, ["txn_date"], over_limit, spent=spend_expr
        )
        return extend(flagged, day_total=cast_total("spent"))


@dataclass(frozen=True)
class NewAccountInflow(PatternRule):
    """Flag third-party credits to a new account that total at least ``min_total``.

    Credits count if booked before account opening or within ``max_age`` after it.
    """

    name = "new_account_inflow"
    flag = "flag_early_50m_inflow"
    per_account = True
    reads = ("is_in", "sender_name", "created_at")
    evidence = ("early_total",)
    considers = "is_in AND sender_name IS DISTINCT FROM {organisation} AND ts <= created_at + {max_age}"

    max_age: timedelta = timedelta(hours=48)
    min_total: Decimal = Decimal(50_000_000)

    def find(self, candidates: DataFrame, scope: Scope) -> DataFrame:
        meets_threshold = self.sql("received >= {min_total}")
        flagged = scope.groups_having(
            candidates, [], meets_threshold, received="sum(coalesce(amount, 0))"
        )
        return extend(flagged, early_total=cast_total("received"))


@dataclass(frozen=True)
class SharedReceiver(PatternRule):
    """Flag large payments from at least ``min_senders`` accounts to the same external receiver."""

    name = "shared_receiver"
    flag = "flag_shared_receiver"
    reads = ("is_out", "receiver_account", "receiver_bank", "to_own_account")
    evidence = ("receiver_account", "sender_count")
    considers = "is_out AND amount >= {min_amount} AND receiver_bank != {bank_name} AND NOT to_own_account"

    min_amount: Decimal = Decimal(100_000)
    min_senders: int = 5

    def find(self, candidates: DataFrame, scope: Scope) -> DataFrame:
        return filter_by_group_aggregates(
            candidates,
            ["receiver_account"],
            self.sql("sender_count >= {min_senders}"),
            sender_count="count(DISTINCT account_id)",
        )
