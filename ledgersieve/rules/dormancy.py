"""Rule that detects reactivation of dormant accounts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgersieve.cleaning.account_days import ACCOUNT_DAY
from ledgersieve.operators.relational import extend, summarize, union
from ledgersieve.rules.base import AccountRule, Scope


@dataclass(frozen=True)
class DormantReactivation(AccountRule):
    """Flag accounts whose two latest entries are more than ``silent_days`` calendar days apart.

    The later entry must fall on a day that starts at or after the period's earliest entry.
    """

    name = "dormant_reactivation"
    flag = "dormant_activity_flag"
    reads = ("txn_date",)
    uses_history = True

    silent_days: int = 180

    def hits(self, scope: Scope) -> DataFrame:
        # Only each account's last active day is needed from the history before the period.
        active_days = union(
            [
                scope.books.last_active(scope.period.start),
                summarize(scope.entries, ACCOUNT_DAY, has_one_entry="count(1) = 1"),
            ]
        ).where("account_id IS NOT NULL")
        # An account has at most one row per calendar day here.
        over = "OVER (PARTITION BY account_id ORDER BY txn_date)"
        gaps = extend(
            active_days,
            previous_date=f"lag(txn_date) {over}",
            next_date=f"lead(txn_date) {over}",
        )
        is_reactivated = self.sql(
            "next_date IS NULL AND has_one_entry AND CAST(txn_date AS timestamp_ntz) >= {earliest}"
            " AND datediff(txn_date, previous_date) > {silent_days}",
            earliest=scope.span and scope.span.start,
        )
        return gaps.where(is_reactivated).selectExpr(
            "account_id",
            "previous_date",
            "txn_date AS last_date",
            "datediff(txn_date, previous_date) AS gap_days",
        )
