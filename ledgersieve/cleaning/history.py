"""Summarize a full raw ledger for screening, in a single scan of its narrations.

The summary holds every reversal, regardless of booking time, and each account's active days.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from ledgersieve.cleaning.entries import (
    classify_entry_kind,
    reversal_detail_columns,
    filter_with_reversal_candidates,
)
from ledgersieve.functions.literals import case_when, literal, named
from ledgersieve.operators.concurrency import once
from ledgersieve.operators.relational import summarize
from ledgersieve.operators.staging import stage
from ledgersieve.settings import Bank

# Fall back to the booking time for rows without a recording time.
RECORDED_TIME = "coalesce(recorded_at, ts)"


class LedgerHistory:
    """A ledger summary that can be queried for the current state or as of any of ``times``.

    Activity booked before ``since`` is reduced to each account's last active day. Of the entries
    booked at or after ``until``, only reversals are retained.
    """

    def __init__(
        self,
        ledger: DataFrame,
        bank: Bank,
        times: Iterable[datetime] = (),
        since: datetime = datetime.min,
        until: datetime = datetime.max,
    ):
        self._ledger = ledger
        self._bank = bank
        self._times = sorted(times)
        self.since, self.until = since, until

    def serves(
        self, times: Iterable[datetime], since: datetime, until: datetime
    ) -> bool:
        """Return whether this history covers the given as-of times and time range."""
        return (
            self.since <= since
            and until <= self.until
            and set(times) <= set(self._times)
        )

    def reversals(self, as_of: datetime | None = None) -> DataFrame:
        """Return the same rows as ``extract_reversal_entries``."""
        return self._known(as_of).where("entry_id IS NOT NULL")

    def active_days(self, as_of: datetime | None = None) -> DataFrame:
        """Return at least the earliest ``ts`` per ``account_id`` and day with a retained entry."""
        return self._known(as_of).where("entry_id IS NULL").select("account_id", "ts")

    @once
    def digest(self) -> DataFrame:
        detail_exprs = {"entry_id": "entry_id", **reversal_detail_columns(self._bank)}
        as_of_cases = (
            (f"{RECORDED_TIME} <= {literal(as_of)}", str(i))
            for i, as_of in enumerate(self._times)
        )
        filtered_df = filter_with_reversal_candidates(
            self._ledger, f"ts < {literal(self.until)}"
        )
        df = classify_entry_kind(filtered_df).where("kind != 'noise'")
        df = df.selectExpr(
            "account_id",
            "kind",
            *named(
                **{
                    name: f"if(kind = 'kept', NULL, {expr})"
                    for name, expr in detail_exprs.items()
                }
            ),
            *named(
                known_from=case_when(as_of_cases, str(len(self._times))),
                txn_date=f"if(ts < {literal(self.since)}, NULL, date(ts))",
            ),
            "ts",
        )
        ts_agg = "if(txn_date IS NULL, max(ts), min(ts))"
        summary_df = summarize(df, df.columns[:-1], ts=ts_agg).drop("txn_date")
        # Sort so that reading the few reversals can skip the Parquet pages of the many activity rows.
        return stage(summary_df.sortWithinPartitions("entry_id"))

    def _known(self, as_of: datetime | None) -> DataFrame:
        as_of_index = len(self._times) if as_of is None else self._times.index(as_of)
        return self.digest.where(f"known_from <= {as_of_index}").drop("known_from")
