"""Tests that a screening reads and shuffles only the rows its rules need."""

from contextlib import contextmanager

import pytest

from ledgersieve import Books, Configuration, Screening, session
from ledgersieve.cleaning import history
from ledgersieve.operators.ordered import OrderedGroups
from ledgersieve.operators.staging import stage
from ledgersieve.reports.queries import risk_migration
from ledgersieve.rules import (
    DormantReactivation,
    DuplicateDebit,
    HighVelocity,
    NegativeBalance,
    RapidTurnover,
    Scope,
    StructuredTransfers,
    TransactionSurge,
)
from ledgersieve.settings import DEFAULT_PERIOD, DEFAULT_RUN_TIME, Period
from tests.plans import NO_BROADCAST_CONF, get_shuffle_columns
from tests.rows import DAY, MILLION, MINUTE, NOON, configured, entry, write_tables


def test_large_amount_rules_skip_small_payments(spark, tmp_path, monkeypatch):
    large_debits = [entry("A", -MILLION - n) for n in range(6)]
    small_debits = [entry("B", -5) for _ in range(40)]
    credits = [entry("B", 5) for _ in range(100)]
    books = Books.in_folder(
        spark, write_tables(tmp_path, ledger=large_debits + small_debits + credits)
    )
    row_counts = []
    original_divided_by_account = Scope.divided_by_account

    @contextmanager
    def spy_divided_by_account(scope, rules):
        with original_divided_by_account(scope, rules) as parts:
            row_counts.extend(part.entries.count() for part in parts)
            yield parts

    monkeypatch.setattr(Scope, "divided_by_account", spy_divided_by_account)
    hits_df = Screening(books, DEFAULT_PERIOD, [HighVelocity(), DuplicateDebit()]).hits
    flag_counts = dict(hits_df.groupBy("flag_name").count().collect())
    assert flag_counts == {HighVelocity.flag: 6, DuplicateDebit.flag: 40}
    assert sorted(row_counts) == [6, 46]


def test_oversized_accounts_are_staged_separately(spark, tmp_path):
    ledger = [entry("HOT") for _ in range(30)] + [entry(f"A{n}") for n in range(30)]
    books = Books.in_folder(spark, write_tables(tmp_path, ledger=ledger))
    rule = DuplicateDebit()
    with configured(spark, {session.MAX_GROUP_ROWS: 20}):
        with Scope(books, DEFAULT_PERIOD, rule.reads).divided_by_account([rule]) as (
            _,
            oversized,
        ):
            scanned_df = spark.read.parquet(*oversized.entries.inputFiles())
            assert scanned_df.groupBy("account_id").count().collect() == [("HOT", 30)]


@pytest.fixture
def digests(monkeypatch) -> list[int]:
    """Record the row count of each full-ledger digest as it is staged."""
    row_counts = []

    def spy_stage(df):
        staged_df = stage(df)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(history, "stage", spy_stage)
    return row_counts


def test_risk_migration_keeps_one_prior_day_per_account(spark, tmp_path, digests):
    ledger = [entry(at=DEFAULT_RUN_TIME - days * DAY) for days in [3, *range(200, 250)]]
    ledger.append(entry("B", at=DEFAULT_RUN_TIME - 5 * DAY))
    tables = write_tables(
        tmp_path, ledger=ledger, signups=[("A",)], account_info=[("A", 2)]
    )
    migration_df = risk_migration(
        spark, tables, config=Configuration(rules=(DormantReactivation(),))
    )
    assert migration_df.select("account_id", "flags_gained").collect() == [
        ("A", DormantReactivation.flag)
    ]
    assert digests == [3]


@pytest.mark.parametrize("is_shared", [False, True])
def test_baselines_are_computed_only_for_surge_candidates(
    spark, tmp_path, monkeypatch, is_shared
):
    today_counts = {
        "SURGING": 11,
        "USUAL": 10,
        "QUIET": 3,
        "NEW": 4,
        "NEW AND QUIET": 3,
    }
    ledger = [
        entry(account, -50_000)
        for account, count in today_counts.items()
        for _ in range(count)
    ]
    ledger += [
        entry(account, at=-10 * DAY) for account in ("SURGING", "USUAL", "QUIET")
    ]
    books = Books.in_folder(spark, write_tables(tmp_path, ledger=ledger))
    if is_shared:
        books = books.sharing_history(baselines=Period(NOON - 100 * DAY, NOON))
    aggregated_accounts = []
    original_daily_outflows = Books.daily_outflows

    def spy_daily_outflows(*args):
        outflows_df = original_daily_outflows(*args)
        aggregated_accounts.extend(row.account_id for row in outflows_df.collect())
        return outflows_df

    monkeypatch.setattr(Books, "daily_outflows", spy_daily_outflows)
    hits_df = TransactionSurge().run(books, Period(NOON - DAY, NOON + DAY))
    assert dict(hits_df.groupBy("account_id").count().collect()) == {
        "SURGING": 11,
        "NEW": 4,
    }
    assert sorted(aggregated_accounts) == ["SURGING", "USUAL"]


def test_shared_payments_keep_only_notes_quoted_by_reversals(spark, tmp_path):
    reversed_by_id = entry()
    reversed_by_notes = entry(notes="invoice 4711")
    unreversed = entry()
    reversals = [
        entry(amount=100, notes=notes)
        for notes in (f"RVSL_TRF_{reversed_by_id['txn_id']}", "Reversal: invoice 4711")
    ]
    tables = write_tables(
        tmp_path, ledger=[reversed_by_id, reversed_by_notes, unreversed, *reversals]
    )
    _, payments_df = (
        Books.in_folder(spark, tables)
        .sharing_history(baselines=DEFAULT_PERIOD)
        .payments
    )
    actual = payments_df.orderBy("entry_id").select("in_doubt", "notes").collect()
    assert actual == [(True, None), (True, "invoice 4711"), (False, None)]


def test_single_screening_digests_only_reversals_for_its_period(
    spark, tmp_path, digests
):
    ledger = [entry(at=days * DAY) for days in [-300, *range(20)]]
    ledger.append(
        entry(amount=100, at=30 * DAY, notes=f"RVSL_TRF_{ledger[1]['txn_id']}")
    )
    books = Books.in_folder(spark, write_tables(tmp_path, ledger=ledger))
    screening = Screening(
        books, DEFAULT_PERIOD, [DormantReactivation()], keep=["status"]
    )
    status_counts = screening.entries.groupBy("status").count().collect()
    assert dict(status_counts) == {"reversed": 1, "successful": 19}
    assert digests == [2]
    assert screening.books.last_active(NOON + DAY).collect() == [("A", NOON.date())]


def test_account_fields_are_not_shuffled_once_per_entry(spark, tmp_path):
    ledger = [entry("A"), entry("UNKNOWN"), entry(None)]
    tables = write_tables(
        tmp_path, ledger=ledger * 2, signups=[("A",)], account_info=[("A", 2)]
    )
    with configured(spark, NO_BROADCAST_CONF):
        entries_df = Books.in_folder(spark, tables).entries(["tier", "account_id"])
        assert not any(
            {"entry_id", "tier"} <= columns
            for columns in get_shuffle_columns(entries_df)
        )
        actual = [row[1:] for row in sorted(entries_df.collect())]
    assert actual == [(2, "A"), (None, "UNKNOWN"), (None, None)]


@pytest.mark.parametrize(
    "rule, flagged",
    [(DuplicateDebit(), 3), (StructuredTransfers(), 3), (RapidTurnover(), 4)],
)
def test_window_sums_are_computed_only_for_candidate_rows(
    spark, tmp_path, monkeypatch, rule, flagged
):
    ledger = [
        entry("A", 6 * MILLION),
        *(entry("A", -2 * MILLION, MINUTE) for _ in range(3)),
    ]
    ledger += [entry("B", -1 - n) for n in range(40)]
    books = Books.in_folder(spark, write_tables(tmp_path, ledger=ledger))
    row_counts = set()
    original_sums = OrderedGroups.sums

    def spy_sums(groups, frame, **values):
        row_counts.add(groups.rows.count())
        return original_sums(groups, frame, **values)

    monkeypatch.setattr(OrderedGroups, "sums", spy_sums)
    hits_df = Screening(books, DEFAULT_PERIOD, [rule]).hits
    assert hits_df.groupBy("account_id").count().collect() == [("A", flagged)]
    assert row_counts == {flagged}
