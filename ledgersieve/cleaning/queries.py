"""Cleaning steps and data quality checks, exposed as queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from ledgersieve.cleaning.books import (
    CLEAN_COLUMNS,
    ENTRY_COLUMNS,
    ENTRY_KIND_CONDITIONS,
)
from ledgersieve.cleaning.entries import classify_entry_kind, extract_reversal_entries
from ledgersieve.cleaning.reversals import IS_REVERSED
from ledgersieve.configuration import DEFAULTS, Configuration
from ledgersieve.functions.narration import PARTY_FIELDS
from ledgersieve.operators.relational import join_lookup, summarize
from ledgersieve.sources.outputs import OutputFolder


def classify_entries(
    spark: SparkSession, input_dir: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Classify each entry as noise, one of the reversal kinds, or retained for screening."""
    classified_df = classify_entry_kind(config.books(spark, input_dir).rows)
    return classified_df.select("entry_id", "account_id", "ts", "kind").distinct()


def system_reversals(
    spark: SparkSession, input_dir: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return system reversals with the transaction id and category they reverse.

    Reversals duplicated by an adjustment are excluded.
    """
    system_df = config.books(spark, input_dir).reversals.system
    return system_df.select(*ENTRY_COLUMNS, "reversed_txn_id", "category")


def reversal_tokens(
    spark: SparkSession, input_dir: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Count free-text reversals per referenced token."""
    books = config.books(spark, input_dir)
    token_reversals_df = extract_reversal_entries(books.ledger, books.bank).where(
        "token IS NOT NULL"
    )
    return summarize(token_reversals_df, ["token"], reversal_count="count(1)")


def reversal_matches(
    spark: SparkSession, input_dir: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return the reversed entries, with a flag for each of the three match strategies."""
    books = config.books(spark, input_dir)
    reversed_df = books.marked(books.kept()).where(IS_REVERSED)
    return reversed_df.select(
        "entry_id", "account_id", "by_adjustment", "by_token", "by_id"
    ).distinct()


def tag_loans(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Tag each entry with its loan category and quarantine conflicting loan rows."""
    books = config.books(spark, input_dir)
    OutputFolder(spark, output).write("quarantine/loans", books.master.rejected_loans())
    entries_df = books.ledger.select("entry_id", "txn_id").distinct()
    tagged_df = join_lookup(entries_df, books.master.loan_categories, ["txn_id"])
    return tagged_df.fillna(False, ["loan_conflict"])


def categorize_entries(
    spark: SparkSession, input_dir: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return each retained entry's business category, direction and absolute amount."""
    return config.books(spark, input_dir).entries(["category", "ledger_type", "amount"])


def parse_narration(
    spark: SparkSession, input_dir: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Parse the receiver and sender from each retained entry's pipe-delimited narration."""
    return config.books(spark, input_dir).entries(["notes", *PARTY_FIELDS])


def clean_ledger(
    spark: SparkSession, input_dir: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Drop noise, reversals and duplicates from the ledger and add status, category and parties."""
    return config.books(spark, input_dir).entries(CLEAN_COLUMNS)


def build_accounts(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Return one row per account and quarantine export rows with a null id or a conflict."""
    master_data = config.master(spark, input_dir)
    quarantine_tables = {
        f"quarantine/{input_name}": master_data.rejected_account_rows(input_name)
        for input_name in ("signups", "account_info")
    }
    OutputFolder(spark, output).write_all(quarantine_tables)
    return master_data.accounts


def period_transactions(
    spark: SparkSession, input_dir: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return a period's entries with the kind flags and transaction limit shared by the rules."""
    columns = (
        *ENTRY_COLUMNS,
        "status",
        "category",
        *ENTRY_KIND_CONDITIONS,
        "txn_limit",
    )
    return config.books(spark, input_dir).entries(columns, config.period)
