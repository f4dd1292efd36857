"""Entry points that run the streaming jobs on the files available in an input folder.

Each returns the job's main table. Rerunning with the same ``output`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.configuration import DEFAULTS, Configuration
from ledgersieve.sources.outputs import OutputFolder
from ledgersieve.streaming import ingest, new_accounts, reversals, windows
from ledgersieve.streaming.job import StreamJob


def _run_stream_job(
    job_cls: type[StreamJob],
    spark: SparkSession,
    folder: str,
    output: str | None,
    config: Configuration,
) -> DataFrame:
    return job_cls(
        config.master(spark, folder), OutputFolder(spark, output), config.rules
    ).catch_up()


def stream_ledger_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Clean incoming ledger exports and store each retained entry exactly once."""
    return _run_stream_job(ingest.LedgerIngest, spark, folder, output, config)


def stream_signup_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Upsert overlapping signup exports into one current record per account."""
    return _run_stream_job(ingest.SignupUpsert, spark, folder, output, config)


def stream_entry_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Raise provisional alerts on incoming entries for the seven single-entry rules."""
    return _run_stream_job(ingest.EntryAlerts, spark, folder, output, config)


def stream_new_account_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Alert on large transactions in new accounts, as signups and entries arrive in any order."""
    return _run_stream_job(new_accounts.NewAccountAlerts, spark, folder, output, config)


def stream_reversal_status(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Maintain the table of reversed entries as originals and reversals arrive in any order."""
    return _run_stream_job(reversals.ReversalStatus, spark, folder, output, config)


def stream_tier1_daily_limit(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Track the daily spending of tier-1 accounts and report each day that exceeds the limit."""
    return _run_stream_job(windows.DailyLimitMonitor, spark, folder, output, config)


def stream_velocity_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Alert on each large payment that brings an account's five-minute count above five."""
    return _run_stream_job(windows.VelocityMonitor, spark, folder, output, config)


def stream_rapid_turnover(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Alert when a large credit is paid out again within five minutes."""
    return _run_stream_job(windows.TurnoverMonitor, spark, folder, output, config)


def stream_shared_receivers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Maintain a watchlist of external receivers paid by five or more accounts in a rolling week."""
    return _run_stream_job(windows.SharedReceiverMonitor, spark, folder, output, config)
