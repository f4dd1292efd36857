"""Tests for ledger cleaning on hand-written rows. All narrations are synthetic."""

from datetime import datetime

import pytest

from ledgersieve import Bank, Books, Configuration, Inputs, Period
from ledgersieve.cleaning import queries
from ledgersieve.cleaning.entries import extract_reversal_entries
from tests.expected import assert_tables_equal
from tests.rows import DAY, NOON, configured, entry, write_tables

# Each case is (notes, expected kind, expected reversed transaction ID, expected token).
NARRATIONS = [
    ("Transfer Fee\\|x", "noise", None, None),
    ("RVSL_FEE_7 transfer fee\\", "noise", None, None),
    ("first line\nsmall BALANCE", "noise", None, None),
    ("School Fee", "kept", None, None),
    (None, "kept", None, None),
    ("RVSL_TRF_42", "system", 42, None),
    ("pay|RVSLBP_BILL_0043|REVERSAL: x", "system", 43, None),
    ("RVSL_ see RVSLBP_BILL_44", "system", None, None),
    ("RVSL_TRF_99999999999999999999", "system", None, None),
    ("rvsl_trf_42", "system", None, None),
    ("RVSL\\|REP-777\\|x", "free_text", None, "777"),
    ("RVSL\\|nothing\\|Reversal: INV1", "free_text", None, None),
    ("RVSL - ETRN_888_x", "free_text", None, "888"),
    ("RVSL-ETRN_889ETRN_1", "free_text", None, "889"),
    ("RVSL-ETRN__x", "free_text", None, None),
    ("Reversal:  INV9 \nmore", "free_text", None, " INV9 "),
    ("Reversal: INV8Reversal: again", "free_text", None, "INV8"),
    ("Reversal INV7\tmore", "free_text", None, "INV7"),
    ("REVERSAL: INV9", "free_text", None, None),
    ("xRVSLx", "mention", None, None),
]


def collect_column_in_order(rows, result_df, column):
    values_by_id = {row.entry_id: row[column] for row in result_df.collect()}
    return [values_by_id.get(row["entry_id"]) for row in rows]


def test_parses_kind_reversed_txn_id_and_token_from_narrations(spark, tmp_path):
    notes, kinds, txn_ids, tokens = map(list, zip(*NARRATIONS))
    rows = [entry(notes=text) for text in notes]
    folder = write_tables(tmp_path, ledger=rows)
    reversals_df = extract_reversal_entries(
        Books.in_folder(spark, folder).ledger, Bank()
    )
    assert (
        collect_column_in_order(rows, queries.classify_entries(spark, folder), "kind")
        == kinds
    )
    assert collect_column_in_order(rows, reversals_df, "reversed_txn_id") == txn_ids
    assert collect_column_in_order(rows, reversals_df, "token") == tokens


def test_type_and_channel_matching_ignores_case_and_padding(spark, tmp_path):
    rows = [
        entry(txn_type=" BRANCH CHANGED\t"),
        entry(channel="\u2003stamp duties\u00a0"),
        entry(channel="Stamp Duties Desk"),
        entry(txn_type="TRANSFER_ADJUSTMENT", notes="RVSL_TRF_1"),
    ]
    result_df = queries.classify_entries(spark, write_tables(tmp_path, ledger=rows))
    assert collect_column_in_order(rows, result_df, "kind") == [
        "noise",
        "noise",
        "kept",
        "adjustment",
    ]


def test_matches_reversals_by_adjustment_token_and_txn_id(spark, tmp_path):
    rows = [
        entry("A", -10),
        entry(None, None, None),
        entry("B", -20, notes="x" * 9_000 + "preINV9post"),
        reversal_target := entry("C", -30),
        cancelled_reversal_target := entry("D", -40),
        entry("E", -50, notes="inv9"),
        entry("F", -60, notes=None, txn_id=None),
    ]
    reversals = [
        entry("A", 10, txn_type="Adjustment"),
        entry(None, None, None, txn_type="Adjustment"),
        entry("Z", 1, notes="Reversal: INV9"),
        entry("Z", 2, 300 * DAY, notes=f"RVSL_TRF_{reversal_target['txn_id']}"),
        entry("Z", 3, notes=f"RVSL_TRF_{cancelled_reversal_target['txn_id']}"),
        entry("Z", -3, txn_type="Adjustment"),
        entry("Z", 4, notes="RVSL_ without a number"),
    ]
    cleaned_df = queries.clean_ledger(
        spark, write_tables(tmp_path, ledger=2 * (rows + reversals))
    )
    assert cleaned_df.count() == len(rows)
    assert (
        collect_column_in_order(rows, cleaned_df, "status")
        == ["reversed"] * 4 + ["successful"] * 3
    )


def test_categorizes_entries_and_quarantines_conflicting_loans(spark, tmp_path):
    cases = [
        (entry(amount=1, code="PSCRDBP LOANDIS"), "Nano"),
        (entry(amount=1, code="Repayment"), "Inflow"),
        (entry(amount=-1, code="ETPRCH Repayment"), "Loan Repayment"),
        (entry(amount=-1, code="repayment LOANDIS"), "Outflow"),
        (entry(amount=-1, code="CTVPRCH"), "Cable TV"),
        (entry(amount=0, code="LOANDIS"), None),
        (entry(amount=None, txn_id=-1), "Staff Loan"),
        (entry(amount=-1, txn_id=-2), "Outflow"),
    ]
    rows, categories = map(list, zip(*cases))
    loans = [
        (-1, "Staff Loan"),
        (-1, "Staff Loan"),
        (-1, None),
        (-2, "Nano"),
        (-2, "nano"),
    ]
    folder = write_tables(tmp_path / "in", ledger=rows, loans=loans)
    assert (
        collect_column_in_order(
            rows, queries.categorize_entries(spark, folder), "category"
        )
        == categories
    )

    queries.tag_loans(spark, folder, output=str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/loans"))
    assert sorted(quarantined_df.collect()) == [
        (-2, "Nano", "conflict"),
        (-2, "nano", "conflict"),
    ]


def test_parsing_parties_requires_at_least_fourteen_fields(spark, tmp_path):
    rows = [
        entry(notes="1| a\\ |B|2||D|5|0|7|r|d|ok|t|app|more"),
        entry(notes="|" * 13),
        entry(notes="|" * 12),
    ]
    parsed_df = queries.parse_narration(spark, write_tables(tmp_path, ledger=rows))
    assert [row[2:] for row in sorted(parsed_df.collect())] == [
        ("1", " a ", "B", "2", "", "D", "d"),
        ("",) * 7,
        (None,) * 7,
    ]


def test_applies_overrides_from_bank_settings(spark, tmp_path):
    rows = [entry(code="Repayment of deposit"), entry(code="Repayment TOKEN-1")]
    folder = write_tables(tmp_path, ledger=[*rows, entry(notes="please reverse it")])
    bank = Bank(
        not_repayments=("Repayment of deposit",), fixed_tokens={"reverse": "TOKEN-1"}
    )
    cleaned_df = Books.of(Inputs.in_folder(spark, folder), bank).entries(
        ["category", "status"]
    )
    assert [row[1:] for row in sorted(cleaned_df.collect())] == [
        ("Outflow", "successful"),
        ("Loan Repayment", "reversed"),
    ]


def test_build_accounts_coalesces_fields_and_quarantines_invalid_rows(spark, tmp_path):
    later_signup = datetime(2025, 12, 1)
    folder = write_tables(
        tmp_path / "in",
        signups=[
            ("A", NOON),
            ("A", None),
            ("B", NOON),
            ("B", later_signup),
            (None, NOON),
        ],
        account_info=[
            ("A", 1, None, "V"),
            ("A", None, "Cook", "V"),
            ("B", 2),
            ("ONLY_HERE", 3),
        ],
    )
    accounts_df = queries.build_accounts(spark, folder, output=str(tmp_path))
    assert sorted(accounts_df.collect()) == [
        ("A", NOON, 1, "Cook", "V", False),
        ("B", None, 2, None, None, True),
    ]
    quarantined_rows = spark.read.parquet(
        str(tmp_path / "quarantine/signups")
    ).collect()
    assert sorted(row.reason for row in quarantined_rows) == [
        "conflict",
        "conflict",
        "no_account_id",
    ]


def test_period_query_on_large_ledger_pushes_down_entry_id_range(spark, sample, capsys):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        entries_df = queries.period_transactions(spark, sample.folder)
        entries_df.explain("formatted")
        assert_tables_equal(entries_df, sample["period_transactions"])
        empty_period = Period(datetime(2001, 1, 1), datetime(2001, 2, 1))
        config = Configuration(period=empty_period)
        assert queries.period_transactions(spark, sample.folder, config).isEmpty()
    assert "GreaterThanOrEqual(entry_id," in capsys.readouterr().out


@pytest.mark.parametrize("unused", ["wallet", "txn_id", "recorded_at"])
def test_narrow_projection_prunes_columns_and_skips_joins(
    spark, sample, capsys, unused
):
    entries_df = Books.in_folder(spark, sample.folder).entries(["balance"])
    entries_df.where("balance < 0").explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThan(balance,0.00)" in plan
    assert unused not in plan and "Join" not in plan
