"""Standalone query for each rule over a folder of input tables. Quoted thresholds are defaults."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgersieve import rules
from ledgersieve.configuration import DEFAULTS, Configuration


def _run_rule(
    rule_cls: type[rules.Rule],
    spark: SparkSession,
    folder: str,
    config: Configuration,
    **overrides: str,
) -> DataFrame:
    rule = replace(rules.chosen(config.rules, rule_cls), **overrides)
    return rule.run(config.books(spark, folder), config.period)


def negative_balance(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return entries that leave an account overdrawn."""
    return _run_rule(rules.NegativeBalance, spark, folder, config)


def round_figure(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return large round-amount payments on days when the account made more than five of them."""
    return _run_rule(rules.RoundFigure, spark, folder, config)


def tier1_daily_limit(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return all entries for days on which a tier-1 account exceeded its spending limit."""
    return _run_rule(rules.Tier1DailyLimit, spark, folder, config)


def tier1_balance_limit(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return entries that leave a tier-1 account above its balance limit."""
    return _run_rule(rules.Tier1BalanceLimit, spark, folder, config)


def odd_hour(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return payments sent between 00:00 and 05:00."""
    return _run_rule(rules.OddHour, spark, folder, config)


def single_txn_limit(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return payments above the wallet's per-transaction limit."""
    return _run_rule(rules.SingleTxnLimit, spark, folder, config)


def new_account_inflow(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return credits that total a very large amount within two days of account opening."""
    return _run_rule(rules.NewAccountInflow, spark, folder, config)


def new_account_outflow(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return large payments made within a day of account opening."""
    return _run_rule(rules.NewAccountOutflow, spark, folder, config)


def student_withdrawal(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return large payments from student accounts."""
    return _run_rule(rules.StudentWithdrawal, spark, folder, config)


def third_party_repayment(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return loan repayments from an external or unknown bank."""
    return _run_rule(rules.ThirdPartyRepayment, spark, folder, config)


def high_velocity(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return each account's first burst of six large payments within five minutes."""
    return _run_rule(rules.HighVelocity, spark, folder, config)


def structured_outflow(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return mid-sized payments to one receiver that total a large amount within a week."""
    return _run_rule(rules.StructuredOutflow, spark, folder, config)


def structured_transfers(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return payments to one receiver within an hour that together reach the wallet's limit."""
    return _run_rule(rules.StructuredTransfers, spark, folder, config)


def large_inflow_burst(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return each account's first burst of five or more limit-sized credits within a day."""
    return _run_rule(rules.LargeInflowBurst, spark, folder, config)


def duplicate_debit(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return payments with the same amount and receiver sent at least three times in five minutes."""
    return _run_rule(rules.DuplicateDebit, spark, folder, config)


def rapid_turnover(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return large credits paid out within five minutes, and the matching payments."""
    return _run_rule(rules.RapidTurnover, spark, folder, config)


def rapid_cashout(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return large credits that a new tier-3 account pays out within a day, and those payments."""
    return _run_rule(rules.RapidCashout, spark, folder, config)


def early_repayment(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return loans at least half repaid in one payment within a week, and those repayments."""
    return _run_rule(rules.EarlyRepayment, spark, folder, config)


def loan_after_deposit(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return loans disbursed within a day after a large credit, and those credits."""
    return _run_rule(rules.LoanAfterDeposit, spark, folder, config)


def loan_funnel(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return payments from multiple recent borrowers to the same external receiver."""
    return _run_rule(rules.LoanFunnel, spark, folder, config)


def dormant_reactivation(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return accounts whose latest entry follows more than 180 days of inactivity."""
    return _run_rule(rules.DormantReactivation, spark, folder, config)


def linked_accounts(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return accounts whose holder has more than one account."""
    return _run_rule(rules.LinkedAccounts, spark, folder, config)


def linked_transfers(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return credits and the payments that split them across the holder's accounts within a day."""
    return _run_rule(rules.LinkedTransfers, spark, folder, config)


def shared_receiver(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return large payments to external receivers paid by five or more accounts."""
    return _run_rule(rules.SharedReceiver, spark, folder, config)


def transaction_surge_hybrid(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return outflows on days that exceed the account's baseline by both multiplier and z-score."""
    return _run_rule(rules.TransactionSurge, spark, folder, config, method="hybrid")


def transaction_surge_multiplier(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return outflows on days above ten times the account's daily means."""
    return _run_rule(rules.TransactionSurge, spark, folder, config, method="multiplier")


def transaction_surge_zscore(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return outflows on days four or more standard deviations above the account's means."""
    return _run_rule(rules.TransactionSurge, spark, folder, config, method="zscore")


def transaction_surge_percentile(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return outflows on days that reach the account's 99th percentiles."""
    return _run_rule(rules.TransactionSurge, spark, folder, config, method="percentile")


def surge_baseline(
    spark: SparkSession, folder: str, config: Configuration = DEFAULTS
) -> DataFrame:
    """Return each account's daily outflow statistics before the period, used to detect surges."""
    scope = rules.Scope(config.books(spark, folder), config.period, columns=())
    return rules.chosen(config.rules, rules.TransactionSurge).baseline(scope)
