"""A register that deduplicates alerts across overlapping daily runs, so each is reviewed once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from ledgersieve.cleaning.books import Books
from ledgersieve.functions.literals import literal, named
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.relational import extend
from ledgersieve.operators.staging import short_lived_stages
from ledgersieve.plans.runs import RUNS_AT_ONCE, shared_by_runs
from ledgersieve.reports.screening import Screening
from ledgersieve.rules import ALL_RULES, EntryRule, Rule
from ledgersieve.settings import Period
from ledgersieve.sources.batches import UpsertTable
from ledgersieve.sources.outputs import OutputFolder

_ALERT_KEY = ["flag_name", "entry_id"]
_DATE_KEY_FORMAT = "%Y%m%d"


class AlertRegister:
    """Tracks every flag raised on an entry and the runs that raised it. Rows are never deleted."""

    def __init__(self, folder: OutputFolder):
        self._folder = folder
        self._table = UpsertTable(folder.spark, folder / "alert_register", _ALERT_KEY)

    def merged_runs(self) -> list[date]:
        return [
            datetime.strptime(str(batch), _DATE_KEY_FORMAT).date()
            for batch in self._table.batches()
        ]

    def catch_up(
        self,
        books: Books,
        run_times: Iterable[datetime],
        rules: Sequence[Rule] = ALL_RULES,
    ) -> None:
        """Backfill and merge missing runs, each using the rows recorded as of its run time."""
        merged_dates = self.merged_runs()
        pending_runs = sorted(
            run_time for run_time in run_times if run_time.date() not in merged_dates
        )
        entry_rules = [rule for rule in rules if isinstance(rule, EntryRule)]

        def compute_hits(run_time: datetime) -> DataFrame:
            snapshot = books.as_recorded_by(run_time)
            return Screening(snapshot, Period.before_run(run_time), entry_rules).hits

        if not pending_runs:
            return
        with short_lived_stages(books.spark):
            books = shared_by_runs(books, pending_runs, rules)
            for start in range(0, len(pending_runs), RUNS_AT_ONCE):
                run_batch = pending_runs[start : start + RUNS_AT_ONCE]
                with short_lived_stages(books.spark):
                    hits_per_run = run_concurrently(
                        books.spark, (partial(compute_hits, ts) for ts in run_batch)
                    )
                    for run_time, hits in zip(run_batch, hits_per_run):
                        self.merge(run_time.date(), hits)

    def merge(self, run_date: date, hits: DataFrame) -> None:
        """Upsert one run's hits and write its new alerts. Does nothing if already merged."""
        merged_dates = self.merged_runs()
        if run_date in merged_dates:
            return
        if merged_dates and run_date < merged_dates[-1]:
            raise ValueError(
                f"The run of {run_date} cannot follow that of {merged_dates[-1]}"
            )

        if merged_dates:
            existing_alerts = self._table.read().select(
                *_ALERT_KEY, "first_run", "run_count"
            )
            hits = hits.join(existing_alerts, _ALERT_KEY, "left")
        else:
            hits = extend(hits, first_run="date(NULL)", run_count="int(NULL)")
        run_date_sql = literal(run_date)
        alerts = hits.selectExpr(
            *_ALERT_KEY,
            "account_id",
            "amount",
            *named(
                first_run=f"coalesce(first_run, {run_date_sql})",
                last_run=run_date_sql,
                run_count="coalesce(run_count, 0) + 1",
            ),
        )
        # The upsert marks the run as merged, so it has to come last.
        self._folder.write(
            f"new_alerts/run_date={run_date}", alerts.where("run_count = 1")
        )
        self._table.upsert(
            int(run_date.strftime(_DATE_KEY_FORMAT)), alerts, is_new="run_count = 1"
        )

    def alerts(self) -> DataFrame:
        """Return all alerts, with ``in_latest_run`` marking those raised by the latest run."""
        merged_dates = self.merged_runs()
        if not merged_dates:
            raise FileNotFoundError("No run has been merged yet")
        return extend(
            self._table.read(), in_latest_run=f"last_run = {literal(merged_dates[-1])}"
        )
