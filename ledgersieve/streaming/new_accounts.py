"""Streaming alerts on new accounts, whose signups and entries may arrive in any order."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgersieve import rules
from ledgersieve.cleaning.books import ENTRY_COLUMNS, Books
from ledgersieve.cleaning.master_data import unique_value_or_null
from ledgersieve.functions.literals import literal, named
from ledgersieve.functions.money import total
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.key_filter import bloom_semi_join
from ledgersieve.operators.relational import (
    extend,
    join_lookup,
    filter_by_group_aggregates,
    summarize,
    union,
)
from ledgersieve.operators.staging import short_lived_stages, stage
from ledgersieve.sources.batches import AppendOnlyTable, UpsertTable
from ledgersieve.sources.file_index import FileIndex
from ledgersieve.streaming.job import StreamSource, StreamJob

_RULE_INPUT_COLUMNS = (*ENTRY_COLUMNS, "is_in", "is_out", "sender_name")
_ACCOUNT_INDEX = FileIndex({"account": "xxhash64(account_id)"})


class NewAccountAlerts(StreamJob):
    """Maintains ``alerts`` for the two new-account rules from the ledger and signup streams.

    Both inputs feed one query, so their batches never race. A batch re-evaluates only accounts
    whose creation time becomes known or ambiguous, and accounts with a new entry dated soon after
    creation. It reads only the stored files that may contain their entries, and looks up the
    creation times of its accounts without shuffling those of other accounts.
    """

    @cached_property
    def table(self) -> UpsertTable:
        key = ["flag_name", "entry_id"]
        return UpsertTable(self.spark, self.output / "alerts", key, order="account_id")

    def writers(self, read_stream: StreamSource) -> dict[str, DataStreamWriter]:
        ledger_df = read_stream("ledger").where("entry_id IS NOT NULL")
        signups_df = read_stream("signups").where("created_at IS NOT NULL")
        combined_df = union([ledger_df, signups_df.select("account_id", "created_at")])
        valid_df = combined_df.where("account_id IS NOT NULL")
        return {"ledger_and_signups": valid_df.writeStream.foreachBatch(self._absorb)}

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        entries_table = AppendOnlyTable(
            self.spark,
            self.output / "entries",
            order="account_id",
            file_index=_ACCOUNT_INDEX,
        )
        signups_table = AppendOnlyTable(
            self.spark, self.output / "openings", order="account_id"
        )
        with short_lived_stages(self.spark):
            entries_df, batch_signups_df = run_concurrently(
                self.spark,
                [
                    lambda: entries_table.write(batch_id, self._candidates(batch_df)),
                    lambda: stage(_get_account_creation_times(batch_df)),
                ],
            )
            known_signup_dfs = []
            if (prior_signups_df := signups_table.read(before=batch_id)) is not None:
                account_ids_df = (
                    union([entries_df, batch_signups_df])
                    .select("account_id")
                    .distinct()
                )
                known_signup_dfs.append(
                    stage(bloom_semi_join(prior_signups_df, stage(account_ids_df)))
                )
                batch_signups_df = batch_signups_df.join(
                    known_signup_dfs[0], batch_signups_df.columns, "anti"
                )
            new_signups_df = signups_table.write(batch_id, batch_signups_df)
            signups_df = union([new_signups_df, *known_signup_dfs])
            accounts_df = stage(
                summarize(
                    signups_df,
                    ["account_id"],
                    created_at=unique_value_or_null("created_at"),
                )
            )
            eligible_df = join_lookup(entries_df, accounts_df, ["account_id"]).where(
                self._is_considered
            )
            changed_ids_df = (
                union([eligible_df, new_signups_df]).select("account_id").distinct()
            )
            affected_df = stage(_filter_by_accounts(accounts_df, changed_ids_df))

            index_keys_df = affected_df.selectExpr(*named(**_ACCOUNT_INDEX.keys))
            stored_df = entries_table.read(before=batch_id + 1, leads=index_keys_df)
            alerts_df = self._judge(
                join_lookup(stored_df, affected_df, ["account_id"], "inner")
            )
            history_df = self.table.versions(before=batch_id)
            if history_df is not None:
                active_alerts_df = self.table.current(
                    _filter_by_accounts(history_df, affected_df)
                )
                alert_keys_df = active_alerts_df.select(*self.table.key, "account_id")
                alerts_df = alerts_df.join(alert_keys_df, alert_keys_df.columns, "full")
            self.table.upsert(
                batch_id,
                alerts_df,
                literal(history_df is None),
                is_deleted="ts IS NULL",
            )

    def _candidates(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch entries that would be eligible for a rule if their account were new."""
        ledger_df = batch_df.where("entry_id IS NOT NULL").drop("created_at")
        entries_df = Books(ledger_df, self.current_master(), reconcile=False).entries(
            _RULE_INPUT_COLUMNS
        )
        return (
            extend(entries_df, created_at="ts")
            .where(self._is_considered)
            .drop("created_at")
        )

    def _judge(self, entries_df: DataFrame) -> DataFrame:
        """Compute alerts. Requires all stored entries for each account, with ``created_at``."""
        outflow, inflow = self._rules
        eligible_df = stage(entries_df.where(self._is_considered).distinct())
        credits_df = eligible_df.where(inflow.condition(self.master.bank))
        meets_threshold = inflow.sql("early_total >= {min_total}")
        large_inflows_df = filter_by_group_aggregates(
            credits_df, ["account_id"], meets_threshold, early_total=total()
        )
        matches = {
            outflow.flag: eligible_df.where(outflow.condition(self.master.bank)),
            inflow.flag: large_inflows_df,
        }
        alerts_df = union(
            extend(df, flag_name=literal(flag)) for flag, df in matches.items()
        )
        return alerts_df.select(
            "flag_name", *ENTRY_COLUMNS, "created_at", "early_total"
        )

    @property
    def _rules(self) -> tuple[rules.NewAccountOutflow, rules.NewAccountInflow]:
        rule_types = rules.NewAccountOutflow, rules.NewAccountInflow
        return tuple(rules.chosen(self.rules, rule_type) for rule_type in rule_types)

    @property
    def _is_considered(self) -> str:
        return " OR ".join(
            f"({rule.condition(self.master.bank)})" for rule in self._rules
        )


def _get_account_creation_times(batch_df: DataFrame) -> DataFrame:
    return (
        batch_df.where("entry_id IS NULL").select("account_id", "created_at").distinct()
    )


def _filter_by_accounts(df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    return join_lookup(df, accounts_df.select("account_id"), ["account_id"], "semi")
