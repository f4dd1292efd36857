"""Group alerts into cases per account holder and rank the cases as a review queue."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from ledgersieve.cleaning.books import ENTRY_COLUMNS
from ledgersieve.functions.literals import literal
from ledgersieve.functions.money import total
from ledgersieve.operators.ordered import BOOKING_ORDER, OrderedGroups
from ledgersieve.operators.relational import extend, join_lookup, summarize
from ledgersieve.operators.staging import stage, stage_counted
from ledgersieve.reports.screening import Screening
from ledgersieve.sources.outputs import OutputFolder

_SUBJECT_KEY = ("subject_type", "subject")
_CASE_KEY = (*_SUBJECT_KEY, "opened_at")
# Round so that scores differing only by floating-point summation order tie.
_QUEUE_ORDER = (
    "risk_score IS NULL",
    "-round(risk_score, 9)",
    "-flagged_value",
    "case_id",
)


def open_cases(screening: Screening, gap: timedelta, output: OutputFolder) -> DataFrame:
    """Write ``cases`` and the alert-to-case mapping ``case_alerts``; return the cases.

    A case's subject is a person, or an account if its holder is unknown. Each subject's alerts are
    sessionized in booking order: a new case starts when an alert comes more than ``gap`` after the
    previous one. The case id is its smallest entry id, and the score is based on its distinct
    flags. Alerts without an account are excluded. Neither a skewed subject's alerts (such as a
    placeholder person's) nor the queue are ever sorted in a single task.
    """
    if gap < timedelta(0):
        raise ValueError("The gap between a case's alerts cannot be negative")
    entries = _assign_cases(screening, gap)
    aggregations = {
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
        "alert_count": "sum(bit_count(flag_bits))",
        "entry_count": "count(1)",
        "account_count": "count(DISTINCT account_id)",
        "flagged_value": total(),
    }
    cases = summarize(
        entries,
        _CASE_KEY,
        case_id="min(entry_id)",
        **aggregations,
        flag_bits="bit_or(flag_bits)",
    )
    cases, case_count = stage_counted(extend(screening.scored(cases), queue="1"))
    queue = OrderedGroups.of(cases, ["queue"], case_count).running(
        _QUEUE_ORDER, queue_rank=("sum", "1")
    )

    score_columns = "flag_count", "risk_score", "risk_level"
    case_entries = join_lookup(entries, cases.select(*_CASE_KEY, "case_id"), _CASE_KEY)
    flag_name_expr = f"explode({screening.flags.raised()}) AS flag_name"
    tables = {
        "cases": queue.rows.select(
            "case_id", *_SUBJECT_KEY, *aggregations, *score_columns, "queue_rank"
        ),
        "case_alerts": case_entries.selectExpr(
            "case_id", flag_name_expr, *ENTRY_COLUMNS
        ),
    }
    return output.write_together("cases", tables)["cases"]


def _assign_cases(screening: Screening, gap: timedelta) -> DataFrame:
    """Return the flagged entries, each with its subject and the start time of its case."""
    holders = screening.books.master.accounts.select("account_id", "bvn")
    flagged = screening.flagged_entries().where("account_id IS NOT NULL")
    with_holders = join_lookup(flagged, holders, ["account_id"])
    subject_exprs = {
        "subject_type": "nvl2(bvn, 'person', 'account')",
        "subject": "nvl(bvn, account_id)",
    }
    entries, entry_count = stage_counted(
        extend(with_holders, **subject_exprs).drop("bvn")
    )
    case_start_expr = f"if(ts <= previous_ts + {literal(gap)}, NULL, ts)"
    ordered = OrderedGroups.of(entries, _SUBJECT_KEY, entry_count).previous(
        BOOKING_ORDER, previous_ts="ts"
    )
    return stage(
        ordered.running(BOOKING_ORDER, opened_at=("max", case_start_expr)).rows
    )
