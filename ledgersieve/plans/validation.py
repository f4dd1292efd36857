"""Data quality checks to run on the inputs before screening."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgersieve.cleaning.books import Books
from ledgersieve.functions.literals import literal, is_in
from ledgersieve.operators.relational import join_lookup, summarize, union
from ledgersieve.rules import ALL_RULES
from ledgersieve.sources.outputs import OutputFolder

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


class _CheckSuite(NamedTuple):
    """Data quality checks for one record type.

    Attributes:
        items: The records to count as checked.
        examined: The records enriched with the columns that the checks need.
        fails_if: The SQL failure condition for each check name.
    """

    items: DataFrame
    examined: DataFrame
    fails_if: Mapping[str, str]

    def failures(self) -> DataFrame:
        checks_sql = ", ".join(
            f"if({condition}, {literal(name)}, NULL)"
            for name, condition in self.fails_if.items()
        )
        exploded = self.examined.selectExpr(
            f"explode(array({checks_sql})) AS check_name", "*"
        )
        return exploded.where("check_name IS NOT NULL")

    def coverage(self) -> DataFrame:
        check_names = ", ".join(map(literal, self.fails_if))
        count_df = self.items.selectExpr("count(1) AS checked")
        return count_df.selectExpr(
            f"explode(array({check_names})) AS check_name", "checked"
        )


def validate(books: Books, output: OutputFolder) -> DataFrame:
    """Write the failing records under ``failures``; return checked and failed counts per check.

    Raises:
        InputError: If a required input column is missing or has an incompatible type.
    """
    suites = {
        "ledger": _build_entry_checks(books),
        "loans": _build_loan_checks(books),
        "accounts": _build_account_checks(books),
        "catalogue": _build_catalogue_checks(books),
    }
    failures = {f"failures/{name}": suite.failures() for name, suite in suites.items()}
    written_failures = output.write_all(failures)
    counts = union(
        [
            *(suite.coverage() for suite in suites.values()),
            *(
                failed_df.select("check_name")
                for failed_df in written_failures.values()
            ),
        ]
    )
    return summarize(
        counts,
        ["check_name"],
        checked="max(checked)",
        failed="count_if(checked IS NULL)",
    )


def _build_entry_checks(books: Books) -> _CheckSuite:
    columns = ["entry_id", "account_id", "ts", "signed_amount", "wallet", "recorded_at"]
    accounts = books.master.accounts.selectExpr(
        "account_id", "created_at", "true AS is_signed_up"
    )
    return _CheckSuite(
        books.ledger.select("entry_id").distinct(),
        join_lookup(
            summarize(books.ledger, columns, copies="count(1)"),
            accounts,
            ["account_id"],
        ),
        {
            "entry_repeated": "copies > 1",
            "entry_incomplete": "account_id IS NULL OR ts IS NULL OR signed_amount IS NULL",
            "entry_late": f"recorded_at > ts + {literal(LATE_ARRIVAL_THRESHOLD)}",
            "entry_unknown_account": "account_id IS NOT NULL AND is_signed_up IS NULL",
            "entry_without_limit": f"NOT {is_in('wallet', books.master.wallet_limits)}",
            "entry_before_opening": "ts < created_at",
        },
    )


def _build_loan_checks(books: Books) -> _CheckSuite:
    loans = summarize(
        books.master.inputs["loans"].where("txn_id IS NOT NULL"),
        ["txn_id"],
        first_category="min(loan_category)",
        last_category="max(loan_category)",
    )
    booked_txns = summarize(books.ledger, ["txn_id"], is_booked="true")
    return _CheckSuite(
        loans,
        loans.join(booked_txns, "txn_id", "left"),
        {
            "loan_conflict": "first_category != last_category",
            "loan_unbooked": "is_booked IS NULL",
        },
    )


def _build_account_checks(books: Books) -> _CheckSuite:
    accounts = books.master.accounts
    accounts_with_info = summarize(
        books.master.inputs["account_info"], ["account_id"], has_info="true"
    )
    return _CheckSuite(
        accounts,
        accounts.join(accounts_with_info, "account_id", "left"),
        {"account_conflict": "conflict", "account_without_info": "has_info IS NULL"},
    )


def _build_catalogue_checks(books: Books) -> _CheckSuite:
    catalogue = books.master.inputs["catalogue"]
    is_known_flag = is_in("flag_name", (rule.flag for rule in ALL_RULES))
    return _CheckSuite(
        catalogue,
        catalogue,
        {
            "rule_unknown": f"NOT {is_known_flag}",
            "rule_without_weight": "weight IS NULL",
        },
    )
