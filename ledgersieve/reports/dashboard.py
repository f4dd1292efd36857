"""Views of screening results for dashboards and investigators."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.cleaning.books import ENTRY_COLUMNS
from ledgersieve.functions.literals import named
from ledgersieve.functions.money import total
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.relational import extend, join_lookup, summarize
from ledgersieve.reports.scoring import REVIEW_SCORE, FlagBitmask, risk_level
from ledgersieve.reports.screening import Screening


class DashboardSource(Protocol):
    """Data source for the three dashboard views: a screening or its stored reports."""

    flags: FlagBitmask
    accounts: DataFrame
    entries: DataFrame

    def scored(self, df: DataFrame) -> DataFrame: ...


def compute_risk_distribution(screening: DashboardSource) -> DataFrame:
    """Return the count and share of accounts at each risk level, overall and per tier."""
    segment_expr = (
        "explode(array('all', 'tier ' || coalesce(string(tier), 'unknown'))) AS segment"
    )
    accounts = screening.scored(screening.accounts).selectExpr(
        segment_expr, "risk_level"
    )
    counts = summarize(accounts, ["segment", "risk_level"], account_count="count(1)")
    return extend(
        counts, share="account_count / sum(account_count) OVER (PARTITION BY segment)"
    )


def rank_riskiest_entries(screening: DashboardSource, limit: int) -> DataFrame:
    """Return the top ``limit`` flagged entries by risk score, with their rank and flag names."""
    # Round so that equal sums of different weights tie despite floating-point error.
    flagged = extend(
        screening.scored(screening.entries.where("flag_bits != 0")),
        urgency="-round(risk_score, 9)",
    )
    top_entries = flagged.orderBy(F.asc_nulls_last("urgency"), "entry_id").limit(limit)
    return top_entries.selectExpr(
        "row_number() OVER (ORDER BY urgency NULLS LAST, entry_id) AS risk_rank",
        *ENTRY_COLUMNS,
        "receiver_account",
        "risk_score",
        "risk_level",
        f"{screening.flags.listed()} AS flags",
    )


def summarize_daily_risk(screening: DashboardSource) -> DataFrame:
    """Aggregate entry count, total value and distinct accounts by booking date and risk level."""
    return summarize(
        screening.scored(screening.entries),
        ["txn_date", "risk_level"],
        txn_count="count(1)",
        txn_value=total(),
        account_count="count(DISTINCT account_id)",
    )


def find_changed_accounts(before: Screening, after: Screening) -> DataFrame:
    """Return the accounts whose flags differ between two screenings with the same rules."""
    if before.flags != after.flags:
        raise ValueError("Only screenings with the same flags can be compared")
    before_df, after_df = run_concurrently(
        after.books.spark, [lambda: before.accounts, lambda: after.accounts]
    )
    joined = before_df.selectExpr("account_id", "flag_bits AS old_bits").join(
        after_df, "account_id"
    )
    flags = after.flags
    return joined.where("old_bits != flag_bits").selectExpr(
        "account_id",
        *named(
            score_before=before.weights.score(flags, "old_bits"),
            level_before=risk_level("score_before"),
            score_after=after.weights.score(flags),
            level_after=risk_level("score_after"),
            flags_gained=flags.listed("flag_bits & ~old_bits"),
            flags_lost=flags.listed("old_bits & ~flag_bits"),
        ),
    )


def score_persons(screening: Screening) -> DataFrame:
    """Score each holder on the flags of all their accounts, alongside their top account score."""
    persons = summarize(
        screening.accounts.where("bvn IS NOT NULL"),
        ["bvn"],
        account_count="count(1)",
        max_account_score=f"max({screening.weights.score(screening.flags)})",
        flag_bits="bit_or(flag_bits)",
    )
    return screening.scored(persons).select(
        "bvn",
        "account_count",
        "flag_count",
        "risk_score",
        "risk_level",
        "max_account_score",
    )


def compute_receiver_exposure(screening: Screening) -> DataFrame:
    """Return each receiver's payment totals, flagged value and number of senders under review.

    The screening must include the ``receiver_name`` column.
    """
    payment_filter = "is_out AND receiver_account IS NOT NULL"
    per_sender = summarize(
        screening.entries.where(payment_filter),
        ["receiver_account", "account_id"],
        txn_count="count(1)",
        txn_value=total(),
        flagged_value=total(where="flag_bits != 0"),
    )
    risky_accounts = screening.scored(screening.accounts).where(
        f"risk_score >= {REVIEW_SCORE}"
    )
    totals = summarize(
        join_lookup(
            per_sender,
            risky_accounts.select("account_id", "risk_score"),
            ["account_id"],
        ),
        ["receiver_account"],
        txn_count="sum(txn_count)",
        txn_value=total("txn_value"),
        sender_count="count(account_id)",
        risky_senders="count(risk_score)",
        flagged_value=total("flagged_value"),
    )
    name_counts = summarize(
        screening.scope.entries.where(payment_filter),
        ["receiver_account", "receiver_name"],
        uses="count(1)",
    )
    most_common_names = summarize(
        name_counts,
        ["receiver_account"],
        receiver_name="min_by(receiver_name, struct(-uses, receiver_name))",
    )
    return most_common_names.join(totals, "receiver_account")
