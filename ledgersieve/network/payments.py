"""Select the payments that form the edges of the account graph."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from ledgersieve.cleaning.books import ENTRY_COLUMNS, Books
from ledgersieve.functions.literals import literal
from ledgersieve.operators.relational import join_lookup
from ledgersieve.settings import Period

PAYMENT_COLUMNS = (*ENTRY_COLUMNS, "receiver_account")

# Smaller payments are routine and would connect nearly all accounts.
DEFAULT_MIN_AMOUNT = Decimal(100_000)


def get_large_payments(
    books: Books, period: Period, min_amount: Decimal = DEFAULT_MIN_AMOUNT
) -> DataFrame:
    """Return the period's successful outflows of at least ``min_amount``."""
    entries = books.entries((*PAYMENT_COLUMNS, "is_out"), period)
    return entries.where(f"is_out AND amount >= {literal(min_amount)}").drop("is_out")


def filter_internal_transfers(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep the payments between two different known accounts."""
    transfers = payments.where("account_id != receiver_account")
    for join_key in ("receiver_account", "account_id"):
        transfers = join_lookup(
            transfers,
            accounts.selectExpr(f"account_id AS {join_key}"),
            [join_key],
            "semi",
        )
    return transfers
