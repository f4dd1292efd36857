"""Rules for accounts that share a holder, identified by bank verification number (BVN)."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from ledgersieve.cleaning.books import ENTRY_COLUMNS
from ledgersieve.functions.times import WindowFrame
from ledgersieve.operators.ordered import add_frame_min_max
from ledgersieve.operators.relational import (
    extend,
    join_lookup,
    filter_by_group_aggregates,
    summarize,
)
from ledgersieve.operators.staging import stage_counted
from ledgersieve.rules.base import AccountRule, PatternRule, Scope


@dataclass(frozen=True)
class LinkedAccounts(AccountRule):
    """Flag accounts whose holder has more than ``max_accounts`` accounts, active or not."""

    name = "linked_accounts"
    flag = "linked_bvn_flag"

    max_accounts: int = 1

    def hits(self, scope: Scope) -> DataFrame:
        accounts = scope.books.master.accounts.select("account_id", "bvn")
        over_limit = self.sql("account_count > {max_accounts}")
        return filter_by_group_aggregates(
            accounts, ["bvn"], over_limit, account_count="count(1)"
        )


@dataclass(frozen=True)
class LinkedTransfers(PatternRule):
    """Flag a credit and the payments to two or more of the holder's accounts within a day after it.

    Entries of any status are included. Only the first matching credit per holder is flagged.
    """

    name = "linked_transfers"
    flag = "flag_structured_linked_outflow"
    reads = ("category", "receiver_account", "bvn")
    evidence = ("bvn", "role")
    considers = "category IN ('Inflow', 'Outflow') AND bvn IS NOT NULL"

    window: timedelta = timedelta(days=1)

    def find(self, candidates: DataFrame, scope: Scope) -> DataFrame:
        linked = (
            LinkedAccounts().hits(scope).selectExpr("account_id AS credited", "bvn")
        )
        transfers = extend(
            candidates,
            role="lower(category)",
            credited="if(role = 'inflow', account_id, receiver_account)",
        ).selectExpr(*ENTRY_COLUMNS, "bvn", "role", "credited")
        entries, count = stage_counted(
            join_lookup(transfers, linked, ["credited", "bvn"], "semi")
        )

        # The payments after a credit have at least two distinct receivers if min and max differ.
        receiver_bounds = add_frame_min_max(
            entries.where("role = 'inflow'").selectExpr("bvn", "ts", "entry_id"),
            entries.where("role = 'outflow'").selectExpr(
                "bvn", "ts", "credited AS value"
            ),
            ["bvn"],
            WindowFrame.after(self.window),
            at_most=count,
        )
        first_credits = summarize(
            receiver_bounds.where("lowest != highest"),
            ["bvn"],
            credit="min(struct(ts, entry_id))",
        )
        in_window = self.sql(
            "role = 'outflow' AND ts > credit.ts AND ts <= credit.ts + {window}"
        )
        return join_lookup(entries, first_credits, ["bvn"], "inner").where(
            f"entry_id = credit.entry_id OR {in_window}"
        )
