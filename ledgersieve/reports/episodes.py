"""Full-ledger scans for every occurrence of patterns that the rules report only once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from ledgersieve.cleaning.books import ENTRY_COLUMNS, Books
from ledgersieve.functions.literals import literal, named
from ledgersieve.functions.money import cast_total, total
from ledgersieve.functions.times import WindowFrame
from ledgersieve.operators.ordered import BOOKING_ORDER, OrderedGroups
from ledgersieve.operators.relational import extend, join_lookup, summarize
from ledgersieve.operators.staging import stage, stage_counted
from ledgersieve.rules import DormantReactivation, HighVelocity


def find_burst_episodes(books: Books, rule: HighVelocity = HighVelocity()) -> DataFrame:
    """Find all bursts of large payments, merging bursts that share an entry into one episode."""
    entries = books.entries((*ENTRY_COLUMNS, *rule.reads)).where(
        rule.condition(books.bank)
    )
    payments, payment_count = stage_counted(
        entries.where("account_id IS NOT NULL AND ts IS NOT NULL")
    )
    # An entry is in a burst if a burst ends within max_count rows after it. It starts an episode if
    # the nearest end is exactly that far away, since no burst then also contains the previous row.
    max_offset = rule.max_count
    windowed = (
        OrderedGroups.of(payments, ["account_id"], at_most=payment_count)
        .sums(WindowFrame.trailing(rule.window), recent="1")
        .running(BOOKING_ORDER, place=("sum", "1"))
        .running(
            ["-place"], next_end=("min", f"if(recent > {max_offset}, place, NULL)")
        )
        .running(
            ["place"],
            episode=("max", f"if(next_end - place = {max_offset}, place, NULL)"),
        )
    )
    episodes = summarize(
        windowed.rows.where(f"next_end - place <= {max_offset}"),
        ["account_id", "episode"],
        first_entry_id="min_by(entry_id, place)",
        start_ts="min(ts)",
        end_ts="max(ts)",
        txn_count="count(1)",
        txn_value=total(),
    )
    return episodes.select(
        "first_entry_id", "account_id", "start_ts", "end_ts", "txn_count", "txn_value"
    )


def find_reactivations(
    books: Books,
    rule: DormantReactivation = DormantReactivation(),
    follow_up: timedelta = timedelta(days=7),
) -> DataFrame:
    """Find every entry that reactivates a dormant account, with the outflow during ``follow_up``."""
    if follow_up.days >= rule.silent_days:
        raise ValueError("The follow-up must be shorter than the silence")
    daily_activity = summarize(
        books.kept().where("account_id IS NOT NULL AND ts IS NOT NULL"),
        ["account_id", "txn_date"],
        opening="min(struct(ts, entry_id))",
        closing_ts="max(ts)",
    )
    # Window partitions stay small: each account has at most one row per calendar day.
    gaps = extend(
        daily_activity,
        previous_ts="lag(closing_ts) OVER (PARTITION BY account_id ORDER BY txn_date)",
    ).selectExpr(
        "opening.entry_id",
        "account_id",
        "opening.ts",
        "previous_ts",
        "datediff(txn_date, date(previous_ts)) AS gap_days",
    )
    reactivations = stage(gaps.where(rule.sql("gap_days > {silent_days}")))

    follow_up_days = reactivations.selectExpr(
        "account_id",
        *named(waking_id="entry_id", since="ts", until=f"ts + {literal(follow_up)}"),
    ).selectExpr("*", "explode(sequence(date(since), date(until))) AS txn_date")
    payments = books.entries((*ENTRY_COLUMNS, "txn_date", "is_out")).where("is_out")
    outflows = summarize(
        join_lookup(payments, follow_up_days, ["account_id", "txn_date"], "inner"),
        ["waking_id"],
        sent=total(where="ts BETWEEN since AND until"),
    ).withColumnRenamed("waking_id", "entry_id")
    return reactivations.join(outflows, "entry_id", "left").selectExpr(
        *reactivations.columns, f"{cast_total('coalesce(sent, 0)')} AS week_outflow"
    )
