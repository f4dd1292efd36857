"""Daily totals per account, stored so that surge and dormancy checks need not scan old entries.

Each batch stores only deltas per account and day: positive for the entries and payments it adds,
negative for the payments it reverses. Deltas are summed on read, so a merge never has to read the
stored totals to update them. Payments are also stored with their exact timestamps, for the two
boundary days that a baseline covers only partially.

A snapshot for the first of each month holds every account's last active date before that month.
Entries are never deleted, so a late-arriving entry can only advance that date and is appended to
the later snapshots. The last active date before any timestamp can then be computed from one
snapshot and the daily totals after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions.literals import literal
from ledgersieve.functions.money import total
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.relational import extend, join_lookup, summarize, union
from ledgersieve.settings import Period
from ledgersieve.sources.batches import AppendOnlyTable

ACCOUNT_DAY = ("account_id", "txn_date")
_DAILY_OUTFLOW_COLUMNS = (*ACCOUNT_DAY, "out_count", "out_value")

# A batch creates no snapshot for a month with less than this fraction of the entries in its busiest
# month (e.g. from a mistyped date). Lookups in that month fall back to the previous snapshot.
_SNAPSHOT_MIN_FRACTION = 0.01


class AccountDailyTotals:
    """Append-only store of daily totals per account.

    Args:
        spark: The Spark session.
        path: Root directory of the tables.
        before: Exclusive upper bound on the batch ids to read, used to hide incomplete batches.
    """

    def __init__(self, spark: SparkSession, path: str, before: int | None = None):
        self._changes = AppendOnlyTable(
            spark, f"{path}/totals", "txn_date", partition="month"
        )
        self._snapshots = AppendOnlyTable(
            spark, f"{path}/last_active", partition="month"
        )
        self._payments = AppendOnlyTable(
            spark, f"{path}/payments", "txn_date", partition="month"
        )
        self._spark, self._before = spark, before

    def deliveries(self) -> list[int]:
        tables = self._changes, self._snapshots, self._payments
        return sorted(set.intersection(*(set(table.batches()) for table in tables)))

    def add(
        self, batch_id: int, entries: DataFrame, is_new: str, was_out: str, is_out: str
    ) -> None:
        """Write a batch's deltas. Idempotent: rerunning a batch overwrites its previous output.

        Args:
            batch_id: The batch number, greater than all previous ones.
            entries: Entries that the batch inserts or whose status it updates, without duplicates.
            is_new: SQL predicate matching the inserted entries.
            was_out: SQL predicate matching entries that counted as payments before this batch.
            is_out: SQL predicate matching entries that count as payments after this batch.
        """
        entry_deltas = extend(
            entries.where("account_id IS NOT NULL AND txn_date IS NOT NULL"),
            month="trunc(txn_date, 'month')",
            out_count=f"if({is_out}, 1, 0) - if({was_out}, 1, 0)",
            out_value="CAST(out_count * amount AS decimal(18,2))",
        )
        payments = entry_deltas.where("out_count != 0").select(
            *_DAILY_OUTFLOW_COLUMNS, "ts", "month"
        )
        daily_deltas = summarize(
            entry_deltas,
            [*ACCOUNT_DAY, "month"],
            entry_count=f"count_if({is_new})",
            out_count="sum(out_count)",
            out_value=total("out_value"),
            first_ts="min(ts)",
        ).where("entry_count != 0 OR out_count != 0 OR out_value != 0")
        prior_deltas = self._changes.read(batch_id)

        def write_deltas_and_snapshots() -> None:
            active_days = self._changes.write(batch_id, daily_deltas).where(
                "entry_count > 0"
            )
            self._snapshots.write(
                batch_id, self._snapshot_rows(batch_id, active_days, prior_deltas)
            )

        run_concurrently(
            self._spark,
            [
                write_deltas_and_snapshots,
                lambda: self._payments.write(batch_id, payments),
            ],
        )

    def totals(self, since: date | None = None) -> DataFrame:
        """Return totals per account and active day, optionally starting at ``since``.

        The columns are ``entry_count``, ``out_count``, ``out_value``, ``previous_date`` (the
        account's previous active day) and ``revisions`` (how many later batches updated the day).
        """
        # Each window partition has at most one row per calendar day.
        previous_date = "lag(txn_date) OVER (PARTITION BY account_id ORDER BY txn_date)"
        aggregates = {name: f"sum({name})" for name in ("entry_count", "out_count")}
        aggregates["out_value"] = total("out_value")
        deltas = _read_date_range(self._changes, since, None, self._before)
        daily_totals = summarize(
            deltas, ACCOUNT_DAY, **aggregates, revisions="int(count(1) - 1)"
        )
        if since is not None:
            last_active_df = self.last_active(datetime.combine(since, time()))
            daily_totals = join_lookup(
                daily_totals,
                last_active_df.toDF("account_id", "earlier"),
                ["account_id"],
            )
            previous_date = f"coalesce({previous_date}, earlier)"
        return daily_totals.selectExpr(
            *ACCOUNT_DAY, *aggregates, f"{previous_date} AS previous_date", "revisions"
        )

    def outflows(self, period: Period) -> DataFrame:
        """Return ``day_count`` and ``day_value`` of a period's payments per account and day."""
        start_date = period.start.date()
        end_date = period.end.date()
        one_day = timedelta(days=1)
        dfs = [
            _read_date_range(
                self._changes, start_date + one_day, end_date - one_day, self._before
            )
        ]
        for boundary in {start_date, end_date}:
            dfs.append(
                _read_date_range(
                    self._payments, boundary, boundary, self._before
                ).where(period.condition)
            )
        deltas = union(df.select(*_DAILY_OUTFLOW_COLUMNS) for df in dfs)
        aggregates = {"day_count": "sum(out_count)", "day_value": total("out_value")}
        nonzero_deltas = deltas.where("out_count != 0 OR out_value != 0")
        return summarize(nonzero_deltas, ACCOUNT_DAY, **aggregates).where(
            "day_count > 0"
        )

    def last_active(self, before: datetime) -> DataFrame:
        """Return the ``txn_date`` of the latest entry before a timestamp, per ``account_id``."""
        base_month = _latest_month_on_or_before(
            self._snapshot_months(self._before), before.date()
        )
        deltas = _read_date_range(
            self._changes, base_month, before.date(), self._before
        )
        active_days = self._with_snapshot(
            deltas.where(f"first_ts < {literal(before)}"), base_month, self._before
        )
        return summarize(active_days, ["account_id"], txn_date="max(txn_date)")

    def _snapshot_rows(
        self, batch_id: int, active_days: DataFrame, prior_deltas: DataFrame | None
    ) -> DataFrame:
        """Build a batch's additions to existing snapshots, plus full snapshots for new months.

        The rows are derived from earlier batches' totals and this batch's ``active_days`` (the
        days with new entries), without rescanning the entries themselves.
        """
        # Safe to collect: there is at most one row per calendar month.
        entry_counts = dict(active_days.groupBy("month").sum("entry_count").collect())
        min_count = _SNAPSHOT_MIN_FRACTION * max(entry_counts.values(), default=0)
        existing_months = self._snapshot_months(batch_id)
        new_months = sorted(
            month
            for month in entry_counts
            if month not in existing_months and entry_counts[month] >= min_count
        )

        snapshot_dfs = [_latest_days_before_month(active_days, existing_months)]
        for base_month, months in groupby(
            new_months,
            key=lambda month: _latest_month_on_or_before(existing_months, month),
        ):
            months = list(months)
            prior_dfs = (
                []
                if prior_deltas is None
                else [_within(prior_deltas, base_month, months[-1])]
            )
            account_days = union(
                df.select(*ACCOUNT_DAY) for df in [active_days, *prior_dfs]
            )
            snapshot_dfs.append(
                _latest_days_before_month(
                    self._with_snapshot(account_days, base_month, batch_id), months
                )
            )
        return union(snapshot_dfs)

    def _snapshot_months(self, before: int | None) -> list[date]:
        return list(map(date.fromisoformat, self._snapshots.partitions(before)))

    def _with_snapshot(
        self, account_days: DataFrame, month: date | None, before: int | None
    ) -> DataFrame:
        snapshot_dfs = (
            [self._snapshots.read(before).where(f"month = {literal(month)}")]
            if month
            else []
        )
        return union(df.select(*ACCOUNT_DAY) for df in [account_days, *snapshot_dfs])


def _read_date_range(
    table: AppendOnlyTable,
    start_date: date | None,
    end_date: date | None,
    before: int | None,
) -> DataFrame:
    """Read an inclusive date range from the batches with ids below ``before``."""
    df = table.read(before)
    if df is None:
        raise FileNotFoundError(f"There are no daily totals in {table.path}")
    return _within(df, start_date, end_date)


def _within(df: DataFrame, start_date: date | None, end_date: date | None) -> DataFrame:
    """Filter to an inclusive date range, pruning the partitions of other months."""
    for bound, op in ((start_date, ">="), (end_date, "<=")):
        if bound is not None:
            month = literal(bound.replace(day=1))
            df = df.where(f"month {op} {month} AND txn_date {op} {literal(bound)}")
    return df


def _latest_month_on_or_before(months: Sequence[date], day: date) -> date | None:
    return max((month for month in months if month <= day), default=None)


def _latest_days_before_month(
    account_days: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Return each account's last active date before each of the given months."""
    account_days = account_days.where(
        f"txn_date < {literal(max(months, default=None))}"
    ).select(*ACCOUNT_DAY)
    with_month = extend(account_days, own="trunc(txn_date, 'month')")
    latest_per_month = summarize(
        with_month, ["account_id", "own"], txn_date="max(txn_date)"
    )
    months_array = f"CAST(array({', '.join(map(literal, months))}) AS array<date>)"
    applicable_months = (
        f"filter({months_array}, m -> m > txn_date AND coalesce(m <= next_date, true))"
    )
    next_date = "lead(txn_date) OVER (PARTITION BY account_id ORDER BY txn_date)"
    with_next_date = extend(latest_per_month, next_date=next_date)
    return with_next_date.selectExpr(
        *ACCOUNT_DAY, f"explode({applicable_months}) AS month"
    )
