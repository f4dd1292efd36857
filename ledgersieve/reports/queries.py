"""Risk score, summary and report queries over a folder of input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.cleaning.books import ENTRY_COLUMNS
from ledgersieve.configuration import DEFAULTS, Configuration
from ledgersieve.reports import (
    cases,
    dashboard,
    episodes,
    estimates,
    exemptions,
    tuning,
)
from ledgersieve.reports.screening import Screening
from ledgersieve.rules import (
    DormantReactivation,
    EntryRule,
    HighVelocity,
    Scope,
    chosen,
)
from ledgersieve.settings import DEFAULT_RUN_TIME, Period
from ledgersieve.sources.outputs import OutputFolder

_SCORE_COLUMNS = ("flag_count", "risk_score", "risk_level")

# Rule name -> amount threshold field that a threshold sweep varies by default.
AMOUNT_THRESHOLDS = MappingProxyType(
    {
        "round_figure": "min_amount",
        "tier1_daily_limit": "daily_limit",
        "high_velocity": "min_amount",
        "rapid_turnover": "min_amount",
        "shared_receiver": "min_amount",
    }
)

# Example configuration change: a new bank name, a higher wallet limit and four stricter rules.
EXAMPLE_CHANGE = Configuration.from_toml("""
    bank.name = "Quorvale Bank"
    bank.organisation = "Quorvale Group"
    bank.wallet_limits."Retail Wallet" = 2_000_000
    rules.transaction_surge.method = "zscore"
    rules.high_velocity.window = { minutes = 10 }
    rules.duplicate_debit.min_count = 2
    rules.dormant_reactivation.silent_days = 90
    """)
EXAMPLE_BASELINE = Configuration(
    period=Period(datetime(2025, 11, 15), datetime(2026, 1, 3))
)


def rule_hits(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return all hits from the 23 entry-level rules."""
    return config.screening(spark, folder).hits


def flag_matrix(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return all 25 flags as 0/1 columns for each known account."""
    return config.screening(spark, folder).flag_matrix()


def account_risk(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return the weighted risk score and risk level of each known account."""
    screening = config.screening(spark, folder)
    return screening.scored(screening.accounts).select("account_id", *_SCORE_COLUMNS)


def unlisted_account_risk(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Score flagged accounts missing from the signup exports, which the risk report excludes."""
    screening = config.screening(spark, folder)
    scored_df = screening.scored(screening.unlisted_accounts())
    return scored_df.selectExpr(
        "account_id", *_SCORE_COLUMNS, f"{screening.flags.listed()} AS flags"
    )


def transaction_risk(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return the weighted risk score and risk level of each screened entry."""
    screening = config.screening(spark, folder)
    return screening.scored(screening.entries).select(*ENTRY_COLUMNS, *_SCORE_COLUMNS)


def rule_summary(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return the flagged account count, entry count and total amount per catalogue rule."""
    return config.screening(spark, folder).summary()


def risk_distribution(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return the distribution of accounts across risk levels, overall and per tier."""
    return dashboard.compute_risk_distribution(config.screening(spark, folder))


def high_risk_drilldown(
    spark: SparkSession, folder: str, k: int = 100, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return the top k entries by risk, with the rules each one triggered."""
    return dashboard.rank_riskiest_entries(
        config.screening(spark, folder, ["receiver_account"]), k
    )


def risk_trend(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return daily transaction volume and value per risk level."""
    return dashboard.summarize_daily_risk(config.screening(spark, folder, ["txn_date"]))


def risk_migration(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Return the accounts that gained or lost flags since the previous week's run."""
    periods = [Period.before_run(run_time - timedelta(weeks=weeks)) for weeks in (1, 0)]
    books = config.books(spark, folder).with_history(periods[0].start)
    return dashboard.find_changed_accounts(
        *(Screening(books, period, config.rules) for period in periods)
    )


def person_risk(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Score each person across all their accounts, to detect risk split between accounts."""
    return dashboard.score_persons(config.screening(spark, folder))


def receiver_exposure(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return the amount paid to each receiver from flagged entries and risky accounts."""
    return dashboard.compute_receiver_exposure(
        config.screening(spark, folder, ["receiver_name"])
    )


def rule_overlap(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return the pairwise overlap in flagged accounts, to identify redundant rules."""
    return tuning.compute_flag_overlaps(config.screening(spark, folder))


def rule_removal_impact(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return how account risk levels would change if each rule were removed from the catalogue."""
    return tuning.compute_removal_impact(config.screening(spark, folder))


def threshold_sweep(
    spark: SparkSession,
    folder: str,
    thresholds: Mapping[str, str] = AMOUNT_THRESHOLDS,
    factors: Sequence[float] = (0.5, 1, 2),
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Return alert volumes at stricter and looser thresholds, to help set risk appetite."""
    books = config.books(spark, folder)
    return tuning.sweep_thresholds(
        books, config.period, thresholds, factors, config.rules
    )


def settings_change_impact(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    proposed: Configuration = EXAMPLE_CHANGE,
    config: Configuration = EXAMPLE_BASELINE,
) -> DataFrame:
    """Count alerts gained and lost per rule under the proposed settings for the current period."""
    books = config.books(spark, folder).with_history(config.period.start)
    before = Screening(books, config.period, config.rules)
    after = Screening(books.of_bank(proposed.bank), config.period, proposed.rules)
    return tuning.compute_change_impact(before, after, OutputFolder(spark, output))


def own_account_exemptions(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return the alerts suppressed by the exemption of each of the bank's own accounts."""
    return exemptions.find_suppressed_alerts(
        config.books(spark, folder), config.period, config.rules
    )


def alert_cases(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    gap: timedelta = timedelta(hours=168),
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Group entry-level alerts into cases per account holder and rank them as a review queue."""
    rules = [rule for rule in config.rules if isinstance(rule, EntryRule)]
    screening = Screening(config.books(spark, folder), config.period, rules)
    return cases.open_cases(screening, gap, OutputFolder(spark, output))


def velocity_episodes(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return every burst of large payments in the ledger, not just the first per account."""
    return episodes.find_burst_episodes(
        config.books(spark, folder), chosen(config.rules, HighVelocity)
    )


def dormancy_episodes(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return every dormant account reactivation and the outflow in the following week."""
    rule = chosen(config.rules, DormantReactivation)
    return episodes.find_reactivations(config.books(spark, folder), rule)


def approx_receiver_senders(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Estimate distinct senders per receiver, to cheaply distinguish merchants from collectors."""
    return estimates.estimate_senders_per_receiver(config.books(spark, folder))


def approx_amount_quantiles(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Estimate amount percentiles per tier and category, as a basis for choosing thresholds."""
    return estimates.estimate_amount_quantiles(config.books(spark, folder))


def approx_weekly_active_accounts(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Estimate active accounts per trailing week, as the denominator for alert rates."""
    return estimates.estimate_active_accounts(config.books(spark, folder))
