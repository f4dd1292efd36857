"""Apply a set of rules to one period and build the resulting report tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.cleaning.books import ENTRY_COLUMNS, REPORTED_COLUMNS, Books
from ledgersieve.functions.literals import case_when, literal, named
from ledgersieve.functions.money import total
from ledgersieve.functions.text import normalized
from ledgersieve.operators.concurrency import once, run_concurrently
from ledgersieve.operators.relational import extend, create_local_df, summarize, union
from ledgersieve.operators.staging import AppendableStage, stage
from ledgersieve.reports.scoring import FlagBitmask, Weights, risk_level
from ledgersieve.rules import (
    ALL_RULES,
    AccountRule,
    EntryRule,
    Rule,
    Scope,
    SingleEntryRule,
)
from ledgersieve.rules.single_entry import find_single_entry_hits
from ledgersieve.settings import DEFAULT_PERIOD, Period
from ledgersieve.sources import extras
from ledgersieve.sources.layouts import CATALOGUE

_TOTALS_SCHEMA = (
    "flag_name string, users_flagged bigint, txn_count bigint, txn_value decimal(28,2)"
)
_SCORE_COLUMNS = ("risk_score", "risk_level")
_NULL_ENTRY_COLUMNS = named(
    entry_id="bigint(NULL)",
    account_id="account_id",
    ts="CAST(NULL AS timestamp_ntz)",
    amount="CAST(NULL AS decimal(18,2))",
)


class Screening:
    """A screening run that cleans the period and evaluates each rule once for all its reports.

    Args:
        books: The ledger and its master data.
        period: The booking time range to screen.
        rules: The rules to apply, with their thresholds.
        keep: Cleaned columns to retain in ``entries`` in addition to those the rules read.
    """

    def __init__(
        self,
        books: Books,
        period: Period,
        rules: Sequence[Rule] = ALL_RULES,
        keep: Sequence[str] = (),
    ):
        self.books = books = books.with_history(period.start, until=period.start)
        self.rules = tuple(rules)
        self.flags = FlagBitmask(tuple(rule.flag for rule in rules))
        self.entry_flags = [rule.flag for rule in rules if isinstance(rule, EntryRule)]
        rule_columns = [column for rule in rules for column in rule.reads]
        self.scope = Scope(books, period, [*keep, *rule_columns, *books.carried])

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, keep: Sequence[str] = ()
    ) -> Screening:
        """Create a screening of the folder's inputs with all rules and the default period."""
        return cls(Books.in_folder(spark, folder), DEFAULT_PERIOD, keep=keep)

    @property
    def catalogue(self) -> DataFrame:
        return self.books.master.inputs["catalogue"]

    @once
    def weights(self) -> Weights:
        return Weights.of(self.catalogue)

    @once
    def hits(self) -> DataFrame:
        """Entry-level hits, with one row per flag and flagged entry."""
        return self._findings.where("entry_id IS NOT NULL")

    @once
    def accounts(self) -> DataFrame:
        """All known accounts with their ``flag_bits``."""
        return self._with_flag_bits(self.books.master.accounts, "account_id")

    @once
    def entries(self) -> DataFrame:
        """All entries in the period with their ``flag_bits``."""
        return self._with_flag_bits(self.scope.entries, "entry_id")

    def flagged_entries(self) -> DataFrame:
        """Return ``ENTRY_COLUMNS`` and ``flag_bits`` for entries with at least one flag."""
        return self._flag_bits(*ENTRY_COLUMNS).where("entry_id IS NOT NULL")

    def alerts(self) -> DataFrame:
        """Return ``hits`` plus one row per flag and flagged known account (null ``entry_id``)."""
        flag_name_expr = f"explode({self.flags.raised()}) AS flag_name"
        flagged_df = self.accounts.where("flag_bits != 0").selectExpr(
            flag_name_expr, *_NULL_ENTRY_COLUMNS
        )
        return self.hits.unionByName(flagged_df)

    def unlisted_accounts(self) -> DataFrame:
        """Return flagged accounts missing from the master data, with their ``flag_bits``."""
        flagged_df = self._flag_bits("account_id").where("account_id IS NOT NULL")
        return flagged_df.join(self.books.master.accounts, "account_id", "anti")

    def scored(self, df: DataFrame) -> DataFrame:
        """Add ``flag_count``, ``risk_score`` and ``risk_level``, derived from ``flag_bits``."""
        return extend(
            df,
            flag_count="bit_count(flag_bits)",
            risk_score=self.weights.score(self.flags),
            risk_level=risk_level(),
        )

    def flag_matrix(self) -> DataFrame:
        """Return all known accounts with one 0/1 column per flag."""
        return self.accounts.selectExpr(*self._matrix_columns())

    def risk_report(self) -> DataFrame:
        """Return the flag matrix with each account's risk score and level."""
        scored_df = self.scored(self.accounts)
        extra_columns = self.books.master.carried("signups")
        return extras.rename_to_headers(
            scored_df.selectExpr(
                *self._matrix_columns(), *_SCORE_COLUMNS, *extra_columns
            )
        )

    def screened_entries(self) -> DataFrame:
        """Return all entries with their flags, risk score and level.

        The screening must have been created with ``REPORTED_COLUMNS`` in ``keep``.
        """
        flag_exprs = named(
            **{flag: f"{self.flags.value(flag)} = 1" for flag in self.entry_flags}
        )
        scored_df = self.scored(self.entries)
        extra_columns = self.books.carried
        return extras.rename_to_headers(
            scored_df.selectExpr(
                *REPORTED_COLUMNS, *flag_exprs, *_SCORE_COLUMNS, *extra_columns
            )
        )

    @once
    def totals(self) -> dict[str, tuple]:
        """Known account count per flag, plus entry count and total amount for entry rules."""
        per_account_df = summarize(
            self._findings,
            ["flag_name", "account_id"],
            entries="count(1)",
            amount=total(),
        )
        known_df = self.books.master.accounts.selectExpr(
            "account_id", "true AS is_known"
        )
        per_flag_df = summarize(
            per_account_df.join(known_df, "account_id", "left"),
            ["flag_name"],
            accounts="count(is_known)",
            entries="sum(entries)",
            amount=total(),
        )
        totals = dict.fromkeys(self.flags.names, (0, 0, 0))
        totals.update((row.flag_name, row[1:]) for row in per_flag_df.collect())
        return {
            flag: row if flag in self.entry_flags else row[:1]
            for flag, row in totals.items()
        }

    def summary(self) -> DataFrame:
        """Join the catalogue with each rule's totals. Totals that do not apply are null."""
        rows = ((flag, *metrics) for flag, metrics in self.totals.items())
        totals_df = create_local_df(self.books.spark, rows, _TOTALS_SCHEMA)
        columns = (
            *CATALOGUE.types,
            *totals_df.columns[1:],
            *self.books.master.carried("catalogue"),
        )
        return extras.rename_to_headers(
            self.catalogue.join(totals_df, "flag_name", "left").select(*columns)
        )

    @once
    def _findings(self) -> DataFrame:
        """Staged hits from all rules. Account-level hits have a null ``entry_id``."""
        spark = self.books.spark
        hits_table = AppendableStage(self.books.spark)
        single_entry_rules = [
            rule for rule in self.rules if isinstance(rule, SingleEntryRule)
        ]
        per_account_rules = [rule for rule in self.rules if rule.per_account]

        def run_rule(rule: Rule, scope: Scope) -> None:
            stage(_evaluate_rule(rule, scope), hits_table)

        def run_single_entry_rules() -> None:
            stage(
                find_single_entry_hits(
                    self.scope.entries, single_entry_rules, self.books.bank
                ),
                hits_table,
            )

        def run_rule_batch(batch: Sequence[Rule]) -> None:
            with self.scope.divided_by_account(batch) as (
                colocated_scope,
                *skewed_scopes,
            ):
                hit_dfs = run_concurrently(
                    spark,
                    (partial(_evaluate_rule, rule, colocated_scope) for rule in batch),
                )
                skewed_jobs = (
                    partial(run_rule, rule, scope)
                    for scope in skewed_scopes
                    for rule in batch
                )
                run_concurrently(
                    spark, [partial(stage, union(hit_dfs), hits_table), *skewed_jobs]
                )

        def run_per_account_rules() -> None:
            broad_rules = [rule for rule in per_account_rules if rule.is_broad]
            narrow_rules = [rule for rule in per_account_rules if not rule.is_broad]
            run_concurrently(
                spark,
                (
                    partial(run_rule_batch, batch)
                    for batch in (broad_rules, narrow_rules)
                    if batch
                ),
            )

        # Rules that read ledger history are the slowest, so schedule them first.
        other_rules = set(self.rules).difference(single_entry_rules, per_account_rules)
        sorted_rules = sorted(
            other_rules, key=lambda rule: (not rule.uses_history, rule.name)
        )
        batch_jobs = [
            job
            for job, rules in (
                (run_per_account_rules, per_account_rules),
                (run_single_entry_rules, single_entry_rules),
            )
            if rules
        ]
        run_concurrently(
            spark,
            [
                *batch_jobs,
                *(partial(run_rule, rule, self.scope) for rule in sorted_rules),
            ],
        )
        return hits_table.rows

    def _flag_bits(self, *keys: str) -> DataFrame:
        bit_expr = case_when(
            (f"flag_name = {literal(f)}", self.flags.bit(f)) for f in self.flags.names
        )
        return summarize(self._findings, keys, flag_bits=f"bit_or({bit_expr})")

    def _with_flag_bits(self, df: DataFrame, join_key: str) -> DataFrame:
        return df.join(self._flag_bits(join_key), join_key, "left").fillna(
            0, ["flag_bits"]
        )

    def _matrix_columns(self) -> list[str]:
        flag_exprs = {flag: self.flags.value(flag) for flag in self.flags.names}
        business_line = named(business_line=normalized("business_line"))
        return [
            "account_id",
            "created_at",
            "tier",
            *business_line,
            "bvn",
            *named(**flag_exprs),
        ]


def _evaluate_rule(rule: Rule, scope: Scope) -> DataFrame:
    columns = _NULL_ENTRY_COLUMNS if isinstance(rule, AccountRule) else ENTRY_COLUMNS
    return rule.hits(scope).selectExpr(f"{literal(rule.flag)} AS flag_name", *columns)
