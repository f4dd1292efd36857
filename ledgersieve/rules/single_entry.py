"""Row-level rules that evaluate each entry independently."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from ledgersieve.cleaning.books import ENTRY_COLUMNS
from ledgersieve.functions.literals import literal
from ledgersieve.functions.text import normalized
from ledgersieve.rules.base import SingleEntryRule
from ledgersieve.settings import Bank


@dataclass(frozen=True)
class NegativeBalance(SingleEntryRule):
    """Flag entries of any status that leave the account overdrawn."""

    name = "negative_balance"
    flag = "negative_balance_flag"
    reads = evidence = ("balance",)
    considers = "balance < 0"


@dataclass(frozen=True)
class Tier1BalanceLimit(SingleEntryRule):
    """Flag successful entries that leave a tier-1 (minimal KYC) account above ``max_balance``."""

    name = "tier1_balance_limit"
    flag = "tier1_balance_limit_flag"
    reads = ("tier", "status", "balance")
    evidence = ("balance",)
    considers = "tier = 1 AND status = 'successful' AND balance > {max_balance}"

    max_balance: Decimal = Decimal(300_000)


@dataclass(frozen=True)
class OddHour(SingleEntryRule):
    """Flag payments sent at night, from ``from_hour`` (inclusive) to ``until_hour`` (exclusive)."""

    name = "odd_hour"
    flag = "flag_odd_hour"
    reads = ("is_out", "txn_hour")
    evidence = ("txn_hour",)
    considers = "is_out AND pmod(txn_hour - {from_hour}, 24) < pmod({until_hour} - {from_hour}, 24)"

    from_hour: int = 0
    until_hour: int = 5


@dataclass(frozen=True)
class SingleTxnLimit(SingleEntryRule):
    """Flag payments that exceed the wallet's per-transaction limit."""

    name = "single_txn_limit"
    flag = "single_trans_flag"
    reads = ("is_out", "txn_limit")
    evidence = ("txn_limit",)
    considers = "is_out AND amount > txn_limit"


@dataclass(frozen=True)
class NewAccountOutflow(SingleEntryRule):
    """Flag large payments made before account opening or within ``max_age`` after it."""

    name = "new_account_outflow"
    flag = "new_account_outflow_flag"
    reads = ("is_out", "created_at")
    evidence = ("created_at",)
    considers = "is_out AND amount >= {min_amount} AND ts <= created_at + {max_age}"

    min_amount: Decimal = Decimal(50_000)
    max_age: timedelta = timedelta(hours=24)


@dataclass(frozen=True)
class ThirdPartyRepayment(SingleEntryRule):
    """Flag loan repayments whose sender bank is external or missing from the narration."""

    name = "third_party_repayment"
    flag = "flag_third_party_repayment"
    reads = ("is_repay", "sender_bank")
    evidence = ("sender_bank",)
    considers = (
        "is_repay AND contains(lower(sender_bank), lower({bank_name})) IS NOT TRUE"
    )


@dataclass(frozen=True)
class StudentWithdrawal(SingleEntryRule):
    """Flag payments of at least ``min_amount`` from student accounts."""

    name = "student_withdrawal"
    flag = "flag_high_student_withdrawal"
    reads = ("is_out", "business_line")
    considers = "is_out AND amount >= {min_amount} AND 'student' = " + normalized(
        "business_line"
    )

    min_amount: Decimal = Decimal(1_000_000)


def find_single_entry_hits(
    entries: DataFrame, rules: Sequence[SingleEntryRule], bank: Bank
) -> DataFrame:
    """Evaluate the rules in a single pass and return one row per ``flag_name`` and entry."""
    flag_exprs = ", ".join(
        f"if({rule.condition(bank)}, {literal(rule.flag)}, NULL)" for rule in rules
    )
    flagged = entries.where(" OR ".join(f"({rule.condition(bank)})" for rule in rules))
    hits = flagged.selectExpr(
        f"explode(array({flag_exprs})) AS flag_name", *ENTRY_COLUMNS
    )
    return hits.where("flag_name IS NOT NULL")
