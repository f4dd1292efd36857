"""Rules that detect pass-through activity: credits that are quickly paid out again."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from ledgersieve.functions.literals import literal
from ledgersieve.functions.times import WindowFrame
from ledgersieve.operators.ordered import OrderedGroups, prefilter_after_anchors
from ledgersieve.operators.relational import extend
from ledgersieve.rules.base import PatternRule, Scope


@dataclass(frozen=True)
class RapidTurnover(PatternRule):
    """Flag large credits that are paid out within minutes, and the matching payments."""

    name = "rapid_turnover"
    flag = "flag_rapid_turnover"
    per_account = is_broad = True
    reads = ("is_in", "is_out")
    evidence = ("role",)
    considers = "is_out OR is_in AND amount >= {min_amount}"

    min_amount: Decimal = Decimal(5_000_000)
    min_ratio: Decimal = Decimal("0.9")
    window: timedelta = timedelta(minutes=5)

    def find(self, candidates: DataFrame, scope: Scope) -> DataFrame:
        return _find_pass_through_entries(
            candidates, scope, self.window, self.min_ratio
        )


@dataclass(frozen=True)
class RapidCashout(PatternRule):
    """Flag large credits that a new tier-3 (full KYC) account pays out within a day.

    The matching payments are flagged too. Account age is measured at the period's latest entry.
    Transfers from and to the bank's own accounts are excluded.
    """

    name = "rapid_cashout"
    flag = "flag_suspicious_rapid_cashout"
    per_account = is_broad = True
    reads = (
        "is_in",
        "is_out",
        "tier",
        "created_at",
        "from_own_account",
        "to_own_account",
    )
    evidence = ("role",)
    considers = (
        "tier = 3 AND (is_out AND NOT to_own_account"
        " OR is_in AND NOT from_own_account AND amount > {above_amount})"
    )
    uses_span = True

    above_amount: Decimal = Decimal(5_000_000)
    min_ratio: Decimal = Decimal("0.9")
    window: timedelta = timedelta(hours=24)
    max_age: timedelta = timedelta(days=30)

    def find(
        self, candidates: DataFrame, scope: Scope, apart_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the flagged entries, grouping by account and any extra ``apart_by`` columns."""
        latest_ts = (scope.span or scope.period).end
        new_account_entries = candidates.where(
            f"created_at >= {literal(latest_ts - self.max_age)}"
        )
        return _find_pass_through_entries(
            new_account_entries, scope, self.window, self.min_ratio, *apart_by
        )


def with_following_outflows(
    account_groups: OrderedGroups, window: timedelta
) -> OrderedGroups:
    """Add ``outflow_count`` and ``outflow_total`` for payments in the window after each entry."""
    return account_groups.sums(
        WindowFrame.after(window),
        outflow_count="int(is_out)",
        outflow_total="if(is_out, amount, NULL)",
    )


def is_paid_out(min_ratio: Decimal) -> str:
    """Return a SQL predicate for credits whose following payments reach ``min_ratio`` of them."""
    return f"is_in AND outflow_count > 0 AND outflow_total >= {literal(min_ratio)} * amount"


def _find_pass_through_entries(
    entries: DataFrame,
    scope: Scope,
    window: timedelta,
    min_ratio: Decimal,
    *extra_keys: str,
) -> DataFrame:
    """Return the credits that are paid out within the window, and the payments that follow them."""
    if not scope.is_colocated:
        entries = prefilter_after_anchors(
            entries, entries.where("is_in"), ["account_id"], window
        )
    prefiltered = scope.promising(
        entries, extra_keys, "has_credit", has_credit="max(is_in)"
    )
    account_groups = scope.by_account(prefiltered, *extra_keys)
    paid_out = is_paid_out(min_ratio)
    with_counts = with_following_outflows(account_groups, window).sums(
        WindowFrame.before(window), credits_drawn_on=f"int({paid_out})"
    )
    flagged = with_counts.rows.where(f"{paid_out} OR is_out AND credits_drawn_on > 0")
    return extend(flagged, role="if(is_in, 'inflow', 'outflow')")
