"""Query entry points that run the network analyses on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.configuration import DEFAULTS, Configuration
from ledgersieve.functions.literals import literal
from ledgersieve.network.loan_tracing import trace_loans
from ledgersieve.network.payments import (
    PAYMENT_COLUMNS,
    DEFAULT_MIN_AMOUNT,
    filter_internal_transfers,
    get_large_payments,
)
from ledgersieve.network.propagation import propagate_risk
from ledgersieve.network.rings import cases, find_rings
from ledgersieve.network.round_trips import RoundTripFinder
from ledgersieve.rules import Scope


def account_rings(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Find rings of accounts connected transitively by shared holders or large transfers."""
    books = config.books(spark, folder)
    payments = get_large_payments(books, config.period)
    return find_rings(
        books.master.accounts,
        filter_internal_transfers(payments, books.master.accounts),
    )


def transfer_communities(
    spark: SparkSession,
    folder: str,
    resolution: float = 1.0,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Split rings into communities to investigate as cases; higher resolution gives smaller ones."""
    books = config.books(spark, folder)
    payments = get_large_payments(books, config.period)
    return cases(books.master.accounts, payments, resolution)


def loan_fund_tracing(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Find the large payments that move loan funds from account to account."""
    is_payment = f"is_out AND amount >= {literal(DEFAULT_MIN_AMOUNT)}"
    columns = ["receiver_account", "is_loan", "is_out"]
    scope = Scope(
        config.books(spark, folder), config.period, columns, f"is_loan OR {is_payment}"
    )
    payments = scope.entries.where(is_payment).select(*PAYMENT_COLUMNS)
    return trace_loans(scope.entries.where("is_loan"), payments, at_most=scope.size)


def round_trip_transfers(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Find large transfers whose funds return to the sender via other accounts within a week."""
    books = config.books(spark, folder)
    payments = get_large_payments(books, config.period)
    return RoundTripFinder().find(
        filter_internal_transfers(payments, books.master.accounts)
    )


def risk_propagation(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Propagate risk along internal transfers to surface low-risk accounts paid by risky ones."""
    screening = config.screening(spark, folder)
    scores = screening.scored(screening.accounts).selectExpr(
        "account_id", "coalesce(risk_score, 0) AS own_score"
    )
    payments = screening.scope.entries.where("is_out AND amount > 0")
    return propagate_risk(
        scores, filter_internal_transfers(payments, screening.books.master.accounts)
    )
