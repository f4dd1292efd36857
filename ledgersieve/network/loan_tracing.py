"""Trace loan funds from account to account."""

from __future__ import annotations

from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame

from ledgersieve.functions.times import WindowFrame
from ledgersieve.network.payments import PAYMENT_COLUMNS
from ledgersieve.operators.ordered import add_frame_min_max, prefilter_after_anchors
from ledgersieve.operators.staging import AppendableStage, stage_counted


def trace_loans(
    loans: DataFrame,
    payments: DataFrame,
    max_wait: timedelta = timedelta(hours=24),
    at_most: int | None = None,
) -> DataFrame:
    """Return the payments reachable from a loan, with the minimum ``hops`` and the source loan.

    Each hop leaves the account that received the previous one, within ``max_wait``. The search is
    breadth-first and has no depth limit. A payment needs only the smallest loan id among the
    preceding inflows, so a sliding-window minimum avoids a pairwise join of inflows and payments.

    Args:
        loans: ``entry_id``, ``account_id`` and ``ts`` of the disbursed loans.
        payments: A materialized table of ``PAYMENT_COLUMNS``; it is scanned once per hop.
        max_wait: The maximum time between consecutive hops.
        at_most: An upper bound on the combined row count of both tables, if known.
    """
    inflows = loans.selectExpr("account_id", "ts", "entry_id AS value")
    visited = AppendableStage(payments.sparkSession)
    for hops in count(1):
        candidates = prefilter_after_anchors(
            payments, inflows, ["account_id"], max_wait
        )
        if hops > 1:
            candidates = candidates.join(visited.rows, "entry_id", "anti")
        matched = add_frame_min_max(
            candidates, inflows, ["account_id"], WindowFrame.before(max_wait), at_most
        )
        traced = matched.selectExpr(
            *PAYMENT_COLUMNS, f"{hops} AS hops", "lowest AS loan_entry_id"
        )
        frontier, row_count = stage_counted(traced, into=visited)
        if not row_count:
            return visited.rows
        inflows = frontier.select("receiver_account", "ts", "loan_entry_id").toDF(
            *inflows.columns
        )
