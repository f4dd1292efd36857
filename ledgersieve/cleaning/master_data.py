"""Accounts, loan categories and bank settings, deduplicated to one row per key.

Exports contain duplicate and conflicting rows. Conflicting values become null and their source
rows are quarantined, so that a join with the ledger never duplicates or drops an entry.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from ledgersieve.functions.literals import named
from ledgersieve.operators.concurrency import once
from ledgersieve.operators.relational import (
    collect_bounded,
    extend,
    join_lookup,
    summarize,
    union,
)
from ledgersieve.operators.staging import AppendableStage, stage
from ledgersieve.settings import Bank
from ledgersieve.sources import extras
from ledgersieve.sources.inputs import Inputs
from ledgersieve.sources.layouts import InputError

ACCOUNT_FIELDS = ("created_at", "tier", "business_line", "bvn")

# Own accounts and wallet limits become literals in the query plan, so their row count is capped.
_MAX_SETTING_ROWS = 50_000


def deduplicate_accounts(
    signups_df: DataFrame,
    account_info_df: DataFrame,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per signed-up account, with ``conflict`` set if its exports disagree."""
    signed_up_df = signups_df.selectExpr(
        "account_id", "created_at", *passthrough_columns, "true AS known"
    )
    deduplicated_df = summarize(
        union([signed_up_df, account_info_df]).where("account_id IS NOT NULL"),
        ["account_id"],
        **{field: unique_value_or_null(field) for field in ACCOUNT_FIELDS},
        conflict=" OR ".join(map(_has_conflict, ACCOUNT_FIELDS)),
        known="bool_or(known)",
        **{column: unique_value_or_null(column) for column in passthrough_columns},
    )
    return deduplicated_df.where("known").drop("known")


def deduplicate_loans(loans_df: DataFrame) -> DataFrame:
    """Return one row per ``txn_id``. ``loan_category`` is null when ``loan_conflict`` is true."""
    return summarize(
        loans_df.where("txn_id IS NOT NULL AND loan_category IS NOT NULL"),
        ["txn_id"],
        loan_category=unique_value_or_null("loan_category"),
        loan_conflict=_has_conflict("loan_category"),
    )


class MasterData:
    """Lookup data for enriching ledger entries. Each dataset is built lazily on first use."""

    def __init__(self, inputs: Inputs, bank: Bank = Bank()):
        self.inputs = inputs
        self.bank = bank
        self._staged: list[AppendableStage] = []

    @once
    def accounts(self) -> DataFrame:
        signups_df = self.inputs["signups"]
        account_info_df = self.inputs["account_info"]
        return self._stage(
            deduplicate_accounts(signups_df, account_info_df, self.carried("signups"))
        )

    @once
    def loan_categories(self) -> DataFrame:
        return deduplicate_loans(self.inputs["loans"])

    @once
    def own_accounts(self) -> list[str]:
        account_ids = self.bank.own_accounts
        if account_ids is None:
            account_ids = (row.account_id for row in self._setting_rows("own_accounts"))
        return sorted(set(account_ids) - {None})

    @once
    def wallet_limits(self) -> dict[str, Decimal]:
        return {**dict(self._setting_rows("wallet_limits")), **self.bank.wallet_limits}

    def require_wallet_limits(self) -> None:
        """Raise if no wallet limits were provided, since rules that use them would find nothing."""
        if not self.wallet_limits and "wallet_limits" not in self.inputs:
            raise InputError(
                "A rule needs the wallets' limits. Give them as the wallet_limits input or as"
                " bank.wallet_limits in the settings, or turn off the rules that read them."
            )

    def renewed(self) -> MasterData:
        """Reload the master data from its files. This instance must not be used afterwards."""
        for table in self._staged:
            table.release()
        return MasterData(self.inputs.reopened(), self.bank)

    def carried(self, input_name: str) -> tuple[str, ...]:
        """Return an input's user-defined passthrough columns, which come last in reports."""
        return (
            *self.inputs.layout(input_name).carried,
            *extras.filter_extra_columns(self.inputs[input_name].columns),
        )

    def rejected_loans(self) -> DataFrame:
        """Return the loan rows of transactions with conflicting categories."""
        conflicts_df = self.loan_categories.where("loan_conflict").select("txn_id")
        rejected_df = join_lookup(
            self.inputs["loans"], conflicts_df, ["txn_id"], "semi"
        )
        return extend(rejected_df, reason="'conflict'")

    def rejected_account_rows(self, input_name: str) -> DataFrame:
        """Return ``signups`` or ``account_info`` rows with a null id or a conflicting account."""
        input_df = self.inputs[input_name]
        conflicts_df = self.accounts.where("conflict").select("account_id", "conflict")
        rejected_df = join_lookup(input_df, conflicts_df, ["account_id"]).where(
            "conflict OR account_id IS NULL"
        )
        reason_exprs = named(reason="if(conflict, 'conflict', 'no_account_id')")
        return rejected_df.selectExpr(*input_df.columns, *reason_exprs)

    def _stage(self, df: DataFrame) -> DataFrame:
        self._staged.append(table := AppendableStage(self.inputs.spark, lasting=True))
        return stage(df, table)

    def _setting_rows(self, input_name: str) -> list:
        if input_name not in self.inputs:
            return []
        return collect_bounded(self.inputs[input_name], _MAX_SETTING_ROWS, input_name)


def unique_value_or_null(column: str) -> str:
    """Build a SQL aggregate for a group's single distinct value, or null if there are several."""
    return f"if(min({column}) = max({column}), min({column}), NULL)"


def _has_conflict(column: str) -> str:
    return f"coalesce(min({column}) != max({column}), false)"
