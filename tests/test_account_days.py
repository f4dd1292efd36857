"""Tests for stored daily totals and snapshots against their source entries.

All file corruption in these tests is simulated.
"""

import random
from datetime import date, datetime

import pytest

from ledgersieve import Books, Period, rules
from ledgersieve.cleaning.account_days import AccountDailyTotals
from ledgersieve.operators.relational import create_local_df
from ledgersieve.plans import loading, queries
from ledgersieve.plans.deliveries import MergedLedger
from ledgersieve.rules import Scope
from ledgersieve.settings import DEFAULT_RUN_TIME
from ledgersieve.sources.outputs import OutputFolder
from tests.expected import assert_tables_equal
from tests.rows import DAY, HOUR, TICK, entry, write_tables


def add_entries_at_times(spark, daily_totals, batch_id, events):
    events_df = create_local_df(spark, events, "account_id string, ts timestamp_ntz")
    entries_df = events_df.selectExpr("*", "date(ts) AS txn_date", "1.00 AS amount")
    daily_totals.add(
        batch_id, entries_df, is_new="true", was_out="false", is_out="true"
    )


def test_last_active_is_point_in_time_correct_with_late_arriving_entries(
    spark, tmp_path
):
    rng, daily_totals, all_events = (
        random.Random(4),
        AccountDailyTotals(spark, str(tmp_path)),
        [],
    )
    for batch_id, months in enumerate([[3, 4], [9, 3], [1, 6, 10], [], [12, 5, 1]]):
        events = [
            (
                f"A{rng.randrange(30)}",
                datetime(2025, month, rng.choice([1, 2, 28]), hour),
            )
            for month in months
            for hour in rng.choices([0, 6, 12], k=12)
        ]
        add_entries_at_times(
            spark,
            daily_totals,
            batch_id,
            [*events, (None, datetime(2025, 2, 1)), ("A0", None)],
        )
        all_events += events
    for month, day, hour in [
        (1, 1, 0),
        (3, 1, 0),
        (4, 1, 6),
        (5, 2, 7),
        (8, 9, 0),
        (12, 28, 6),
    ]:
        cutoff = datetime(2025, month, day, hour)
        expected = {
            account: ts.date() for account, ts in sorted(all_events) if ts < cutoff
        }
        assert sorted(daily_totals.last_active(cutoff).collect()) == sorted(
            expected.items()
        )
    recent_rows = daily_totals.totals().where("txn_date >= '2025-06-02'").collect()
    assert sorted(daily_totals.totals(since=date(2025, 6, 2)).collect()) == sorted(
        recent_rows
    )


def test_last_active_scan_size_is_independent_of_history_length(spark, tmp_path):
    now, row_counts = datetime(2025, 12, 20), []
    for num_days in (200, 400):
        folder = tmp_path / str(num_days)
        daily_totals = AccountDailyTotals(spark, str(folder))
        events = [
            (account, now - n * DAY) for account in "ABC" for n in range(1, num_days)
        ]
        add_entries_at_times(
            spark, daily_totals, 1, [*events, ("asleep", now - num_days * DAY)]
        )
        for path in folder.glob("*/*/month=*/*.parquet"):
            if path.parent.name != "month=2025-12-01":
                path.write_bytes(b"made-up damage")
        assert (
            dict(daily_totals.last_active(now).collect())["asleep"]
            == (now - num_days * DAY).date()
        )
        row_counts.append(spark.read.parquet(f"{folder}/*/*/month=2025-12-01").count())
    assert row_counts[0] == row_counts[1]


def test_late_reversals_decrease_and_late_adjustments_increase_past_totals(
    spark, tmp_path
):
    payment = entry("A", -10)
    other_payment = entry("A", -7)
    reversal = entry("B", 3, 40 * DAY, notes=f"RVSL_TRF_{payment['txn_id']}")
    # A new payment replaces a reversed one of the same amount, so only the entry count changes.
    swap = [
        entry("A", -7, HOUR),
        entry("B", 1, notes=f"RVSL_TRF_{other_payment['txn_id']}"),
    ]
    cancellation = entry("B", -3, 40 * DAY, txn_type="Adjustment")
    ledger, states = MergedLedger(OutputFolder(spark, tmp_path)), []
    for batch_id, rows in enumerate(
        [[payment, other_payment], [reversal, payment], swap, [cancellation]]
    ):
        books = Books.in_folder(
            spark, write_tables(tmp_path / str(batch_id), ledger=rows)
        )
        ledger.merge(batch_id, books)
        states += [row[2:] for row in ledger.account_days().totals().collect()]
    assert [state[:3] for state in states] == [
        (2, 2, 17),
        (2, 1, 7),
        (3, 1, 7),
        (3, 2, 17),
    ]
    assert [state[3:] for state in states] == [
        (None, revisions) for revisions in range(4)
    ]

    # Simulate the last merge failing after it wrote its entries but before it wrote its snapshots.
    (tmp_path / "account_days/last_active/batch=3/_SUCCESS").unlink()
    assert ledger.account_days().totals().first()[2:] == states[2]
    assert ledger.entries().where("status = 'successful'").count() == 1
    with pytest.raises(ValueError, match="Delivery 3 was stopped midway"):
        ledger.merge(4, books)
    ledger.merge(3, books)
    assert ledger.account_days().totals().first()[2:] == states[3]


def test_stored_baseline_does_not_scan_entries_before_period(spark, dense, tmp_path):
    queries.account_day_totals_merge(spark, dense.folder, str(tmp_path))
    raw = Books.in_folder(spark, dense.folder)
    stored = MergedLedger(OutputFolder(spark, tmp_path)).books(raw.master)
    midnight = datetime(2025, 10, 1)
    morning = datetime(2025, 12, 22, 4, 56)
    for bounds in [
        (midnight, midnight + DAY - TICK),
        (midnight + TICK, morning),
        (morning, morning),
    ]:
        period = Period(*bounds)
        assert_tables_equal(
            stored.daily_outflows(period), raw.daily_outflows(period).toArrow()
        )

    for path in tmp_path.glob("transactions/*/txn_date=*/*.parquet"):
        if path.parent.name < "txn_date=2025-12-24":
            path.write_bytes(b"made-up damage")
    rule = rules.TransactionSurge()
    baseline_df = rule.baseline(
        Scope(stored, Period.before_run(DEFAULT_RUN_TIME), rule.reads)
    )
    assert_tables_equal(baseline_df, dense.for_run(DEFAULT_RUN_TIME)["surge_baseline"])


@pytest.mark.parametrize("job", ["load", "merge"])
def test_stored_books_list_only_partitions_in_period(spark, tmp_path, job):
    rows = [entry("A", -1, n * DAY) for n in (-40, 0, 1, 2, 40)]
    raw = Books.in_folder(spark, write_tables(tmp_path / "first", ledger=rows))
    store = OutputFolder(spark, tmp_path / "store [1]")
    if job == "load":
        loading.load(raw, store)
        books = loading.read_loaded_books(store, raw.master)
    else:
        MergedLedger(store).merge(1, raw)
        books = MergedLedger(store).books(raw.master)

    period = Period(rows[1]["ts"] + TICK, rows[3]["ts"])
    df = books.kept(period)
    assert sorted(row.entry_id for row in df.collect()) == [
        row["entry_id"] for row in rows[2:4]
    ]
    assert len([path for path in df.inputFiles() if "txn_date=" in path]) == 3
    assert (
        books.kept().count()
        == books.kept(Period(datetime.min, datetime.max)).count()
        == 5
    )
    assert books.kept(Period(datetime(2020, 1, 1), datetime(2020, 2, 1))).isEmpty()

    next_batch = Books.in_folder(
        spark, write_tables(tmp_path / "later", ledger=[entry("B", -1, DAY)])
    )
    if job == "load":
        loading.load(next_batch, store)
        with pytest.raises(RuntimeError, match="loaded again"):
            books.kept(period)
    else:
        MergedLedger(store).merge(2, next_batch)
        assert books.kept(period).count() == 2
