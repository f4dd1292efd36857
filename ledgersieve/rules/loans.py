"""Rules that detect loans used to move or launder money. All avoid pairwise joins of entries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from ledgersieve.cleaning.books import ENTRY_COLUMNS
from ledgersieve.functions.literals import literal
from ledgersieve.functions.times import WindowFrame
from ledgersieve.operators.ordered import prefilter_after_anchors
from ledgersieve.operators.partners import (
    filter_with_larger_match,
    filter_with_smaller_match,
)
from ledgersieve.operators.relational import extend, filter_by_group_aggregates, union
from ledgersieve.rules.base import PatternRule, Scope


@dataclass(frozen=True)
class EarlyRepayment(PatternRule):
    """Flag a loan and a single repayment of at least ``min_ratio`` of it within ``window``."""

    name = "early_repayment"
    flag = "flag_early_repayment"
    per_account = True
    reads = ("is_loan", "is_repay")
    evidence = ("role",)
    considers = (
        "(is_loan OR is_repay) AND account_id IS NOT NULL AND amount IS NOT NULL"
    )

    min_ratio: Decimal = Decimal("0.5")
    window: timedelta = timedelta(days=7)

    def __post_init__(self) -> None:
        if not 0 <= self.min_ratio <= 1:
            raise ValueError(f"min_ratio must be from 0 to 1, not {self.min_ratio}")

    def find(self, candidates: DataFrame, scope: Scope) -> DataFrame:
        loans, repayments = (
            candidates.where(condition).selectExpr(
                *ENTRY_COLUMNS, f"{literal(role)} AS role"
            )
            for condition, role in (("is_loan", "loan"), ("is_repay", "repayment"))
        )
        kwargs = {
            "keys": ["account_id"],
            "ratio": self.min_ratio,
            "at_most": scope.size,
        }
        return union(
            [
                filter_with_smaller_match(
                    loans, repayments, frame=WindowFrame.after(self.window), **kwargs
                ),
                filter_with_larger_match(
                    repayments, loans, frame=WindowFrame.before(self.window), **kwargs
                ),
            ]
        )


@dataclass(frozen=True)
class LoanAfterDeposit(PatternRule):
    """Flag a large credit that makes an account look solvent and a loan disbursed soon after it."""

    name = "loan_after_deposit"
    flag = "flag_loan_after_deposit"
    per_account = True
    reads = ("is_loan", "is_in")
    evidence = ("role",)
    considers = "is_loan OR is_in AND amount >= {min_amount}"

    min_amount: Decimal = Decimal(1_000_000)
    window: timedelta = timedelta(days=1)

    def find(self, candidates: DataFrame, scope: Scope) -> DataFrame:
        with_counts = (
            scope.by_account(candidates)
            .sums(WindowFrame.after(self.window), loans_after="int(is_loan)")
            .sums(WindowFrame.before(self.window), deposits_before="int(is_in)")
        )
        flagged = with_counts.rows.where(
            "if(is_loan, deposits_before, loans_after) > 0"
        )
        return extend(flagged, role="if(is_loan, 'loan', 'deposit')")


@dataclass(frozen=True)
class LoanFunnel(PatternRule):
    """Flag payments from multiple recent borrowers to the same external receiver."""

    name = "loan_funnel"
    flag = "flag_structured_loan_withdrawal"
    reads = ("is_loan", "is_out", "receiver_account", "receiver_bank", "to_own_account")
    evidence = ("receiver_account", "borrower_count")
    considers = (
        "is_loan OR is_out AND receiver_account IS NOT NULL AND NOT to_own_account"
        " AND receiver_bank IS DISTINCT FROM {bank_name}"
    )

    min_borrowers: int = 2
    window: timedelta = timedelta(days=7)

    def find(self, candidates: DataFrame, scope: Scope) -> DataFrame:
        loans = candidates.where("is_loan")
        prefiltered = prefilter_after_anchors(
            candidates, loans, ["account_id"], self.window
        )
        with_counts = scope.by_account(prefiltered).sums(
            WindowFrame.before(self.window), recent_loans="int(is_loan)"
        )
        return filter_by_group_aggregates(
            with_counts.rows.where("is_out AND recent_loans > 0"),
            ["receiver_account"],
            self.sql("borrower_count >= {min_borrowers}"),
            borrower_count="count(DISTINCT account_id)",
        )
