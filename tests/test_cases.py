"""Tests for investigation cases and the own-account exemption audit."""

import pytest

from ledgersieve import Configuration, rules, session
from ledgersieve.reports import queries
from tests.expected import assert_tables_equal
from tests.plans import NO_BROADCAST_CONF
from tests.rows import DAY, HOUR, MILLION, NOON, TICK, configured, entry, write_tables

PRUNING_RULES = (rules.RapidCashout(), rules.SharedReceiver(), rules.LoanFunnel())


def test_case_groups_alerts_by_person_across_accounts_until_gap_is_exceeded(
    spark, tmp_path
):
    ledger = [
        entry("B", -1, DAY, balance=-1),
        entry("A", None, balance=-1),
        entry("A", -2 * MILLION, 2 * DAY + TICK, balance=-1),
        entry("V1", -3, balance=-1),
        entry(None, -4, balance=-1),
    ]
    holders = [(account, 2, None, "V1") for account in "AB"]
    folder = write_tables(
        tmp_path, ledger=ledger, signups=[("A",), ("B",)], account_info=holders
    )
    config = Configuration(rules=(rules.NegativeBalance(), rules.SingleTxnLimit()))
    cases = (
        queries.alert_cases(spark, folder, folder, DAY, config)
        .orderBy("queue_rank")
        .collect()
    )

    ids = [row["entry_id"] for row in ledger]
    assert [(*row[:3], *row[5:10]) for row in cases] == [
        (ids[2], "person", "V1", 2, 1, 1, 2 * MILLION, 2),
        (ids[3], "account", "V1", 1, 1, 1, 3, 1),
        (ids[0], "person", "V1", 2, 2, 2, 1, 1),
    ]
    alerts = (
        spark.read.parquet(f"{folder}/case_alerts")
        .select("entry_id", "case_id")
        .collect()
    )
    assert sorted(alerts) == [
        (ids[n], ids[c]) for n, c in [(0, 0), (1, 0), (2, 2), (2, 2), (3, 3)]
    ]


@pytest.mark.parametrize("query", [queries.alert_cases, queries.own_account_exemptions])
def test_chunked_sort_of_skewed_subjects_and_long_queue_preserves_results(
    spark, dense, query
):
    config = Configuration(rules=(*PRUNING_RULES, rules.OddHour()))
    expected = query(spark, dense.folder, config=config).toArrow()
    with configured(spark, {**NO_BROADCAST_CONF, session.MAX_GROUP_ROWS: 25}):
        assert_tables_equal(query(spark, dense.folder, config=config), expected)
    assert len(expected) > 25


def test_exemption_audit_reports_alerts_suppressed_by_each_own_account(spark, tmp_path):
    ledger = [
        entry("A", 10 * MILLION, sender="OWN1"),
        entry("A", -9 * MILLION, HOUR),
        entry("B", 10 * MILLION, sender="OWN1"),
        entry("B", -9 * MILLION, HOUR, to="OWN2"),
        *(entry(payer, -100_000, to="OWN2") for payer in [*"CDEF", None]),
    ]
    folder = write_tables(
        tmp_path,
        ledger=ledger,
        signups=[("A", NOON), ("B", NOON)],
        account_info=[("A", 3), ("B", 3)],
        own_accounts=[("OWN1",), ("OWN2",), ("OWN3",)],
    )
    exemptions = queries.own_account_exemptions(spark, folder).collect()
    assert sorted(
        (row.own_account, row.entry_id, row.new_for_account) for row in exemptions
    ) == [
        (own_account, row["entry_id"], row["account_id"] is not None)
        for own_account, rows in (("OWN1", ledger[:2]), ("OWN2", ledger[3:]))
        for row in rows
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", ["OWN"]),
        ("bank.own_accounts = ['X']", ["X"]),
        ("bank.own_accounts = []", []),
    ],
)
def test_configured_own_accounts_override_input_table(spark, dense, text, expected):
    assert (
        Configuration.from_toml(text).master(spark, dense.folder).own_accounts
        == expected
    )
