"""Row-level cleaning steps that require no joins or lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersieve.functions import narration
from ledgersieve.functions.literals import named
from ledgersieve.operators.relational import extend, add_column_once
from ledgersieve.settings import Bank


def classify_entry_kind(ledger: DataFrame) -> DataFrame:
    """Add each row's ``kind``: noise, one of the reversal kinds, or kept for screening."""
    lowercased_df = _with_lower_notes(ledger)
    return add_column_once(lowercased_df, "kind", narration.kind("_lower_notes")).drop(
        "_lower_notes"
    )


def drop_noise_and_reversals(ledger: DataFrame) -> DataFrame:
    """Return the rows that are neither noise nor reversals."""
    return classify_entry_kind(ledger).where("kind = 'kept'").drop("kind")


def filter_with_reversal_candidates(ledger: DataFrame, condition: str) -> DataFrame:
    """Return the rows that match ``condition``, plus any other rows that may be reversals."""
    lowercased_df = add_column_once(
        ledger, "_other_notes", f"if({condition}, NULL, lower(notes))"
    )
    predicate = f"({condition}) OR {narration.is_reversal_candidate('_other_notes')}"
    return lowercased_df.where(predicate).drop("_other_notes")


def extract_reversal_entries(ledger: DataFrame, bank: Bank) -> DataFrame:
    """Return one row per reversal entry, with the transaction id or token that it references.

    ``category`` describes the original payment, so it is computed with the amount's sign flipped.
    """
    candidates = (
        _with_lower_notes(ledger)
        .where(narration.is_reversal_candidate("_lower_notes"))
        .selectExpr(
            "entry_id",
            "account_id",
            "ts",
            "signed_amount",
            "txn_type",
            "channel",
            "notes",
        )
        .distinct()
    )
    reversals = classify_entry_kind(candidates).where("kind != 'noise'")
    detail_exprs = named(**reversal_detail_columns(bank))
    return reversals.selectExpr("entry_id", "account_id", "ts", "kind", *detail_exprs)


def reversal_detail_columns(bank: Bank) -> dict[str, str]:
    """Return SQL expressions for the original payment's details on a classified reversal entry."""
    return {
        "amount": "abs(signed_amount)",
        "reversed_txn_id": f"if(kind = 'system', {narration.reversed_txn_id()}, NULL)",
        "token": f"if(kind = 'free_text', {narration.extract_reversal_token(bank.fixed_tokens)}, NULL)",
        "category": narration.keyword_category("-signed_amount", bank.not_repayments),
    }


def with_derived_columns(df: DataFrame, bank: Bank) -> DataFrame:
    """Add debit/credit type, absolute amount, booking date and hour, and keyword-based category."""
    return extend(
        df,
        ledger_type="if(signed_amount < 0, 'debit', 'credit')",
        amount="abs(signed_amount)",
        txn_date="date(ts)",
        txn_hour="hour(ts)",
        keyword_category=narration.keyword_category(
            "signed_amount", bank.not_repayments
        ),
    )


def with_parties(df: DataFrame) -> DataFrame:
    """Add the receiver, sender and time parsed from a structured narration."""
    with_fields = add_column_once(
        df, "_fields", narration.split_fields(narration.PLAIN_NOTES)
    )
    return extend(with_fields, **narration.extract_party_columns("_fields")).drop(
        "_fields"
    )


def _with_lower_notes(df: DataFrame) -> DataFrame:
    return add_column_once(df, "_lower_notes", "lower(notes)")
