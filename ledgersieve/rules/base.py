"""Base classes for detection rules and the scope that provides their input.

A rule is a frozen dataclass whose fields are its thresholds. Class attributes declare the flag it
sets and the cleaned columns it reads, so that a screening only prepares the data its rules need.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any, ClassVar, TypeVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve import session
from ledgersieve.cleaning.books import ENTRY_COLUMNS, ENTRY_KIND_CONDITIONS, Books
from ledgersieve.functions.literals import case_when, literal
from ledgersieve.functions.times import from_ticks, to_ticks
from ledgersieve.operators.concurrency import once
from ledgersieve.operators.ordered import OrderedGroups
from ledgersieve.operators.relational import filter_by_group_aggregates
from ledgersieve.operators.staging import stage, stage_counted, stage_with_metrics
from ledgersieve.settings import Bank, Period

SomeRule = TypeVar("SomeRule", bound="Rule")

_MIN_ROWS_PER_TASK = 20_000


class Scope:
    """The entries of a period, cleaned once and staged for reuse across rules.

    Args:
        books: The ledger and its master data.
        period: The booking time range to screen.
        columns: The columns to select in addition to ``ENTRY_COLUMNS``.
        predicate: A SQL filter that excludes entries no rule needs.
    """

    # Whether entries are already partitioned by account, so grouping them needs no shuffle.
    is_colocated = False

    def __init__(
        self,
        books: Books,
        period: Period,
        columns: Sequence[str],
        predicate: str = "true",
    ):
        self.books = books
        self.period = period
        self._columns = (*ENTRY_COLUMNS, *columns)
        self._only = predicate
        self._max_group_rows = session.limit(books.spark, session.MAX_GROUP_ROWS)

    @classmethod
    def for_rules(
        cls, books: Books, period: Period, rules: Sequence[EntryRule]
    ) -> Scope:
        """Create a scope with only the rows and columns the given rules need."""
        rule_filter = " OR ".join(f"({rule.condition(books.bank)})" for rule in rules)
        predicate = "true" if any(rule.uses_span for rule in rules) else rule_filter
        return cls(
            books,
            period,
            [column for rule in rules for column in rule.reads],
            predicate,
        )

    @property
    def entries(self) -> DataFrame:
        return self._staged[0]

    @property
    def size(self) -> int:
        return self._staged[1]["size"]

    @property
    def span(self) -> Period | None:
        """The time range from the earliest to the latest entry, or None if the scope is empty."""
        metrics = self._staged[1]
        if not self.size:
            return None
        return Period(from_ticks(metrics["earliest"]), from_ticks(metrics["latest"]))

    def by_account(self, entries: DataFrame, *extra_keys: str) -> OrderedGroups:
        """Group a subset of the scope's entries by account and extra keys, dropping null accounts."""
        keyed_df = entries.where("account_id IS NOT NULL")
        size_bound = self._account_size_bound
        if size_bound > self._max_group_rows:
            # Stage first so that counting and splitting groups does not rescan the whole period.
            keyed_df, size_bound = stage_counted(keyed_df)
        return OrderedGroups.of(keyed_df, ["account_id", *extra_keys], size_bound)

    def groups_having(
        self,
        entries: DataFrame,
        extra_keys: Sequence[str],
        having: str,
        **aggregates: str,
    ) -> DataFrame:
        """Add aggregates by account and extra keys to the entries, then filter on ``having``."""
        if self.is_colocated:
            return (
                self.by_account(entries, *extra_keys)
                .overall(**aggregates)
                .rows.where(having)
            )
        return filter_by_group_aggregates(
            entries, ["account_id", *extra_keys], having, **aggregates
        )

    def promising(
        self,
        entries: DataFrame,
        extra_keys: Sequence[str],
        having: str,
        **aggregates: str,
    ) -> DataFrame:
        """Prefilter entries on group aggregates before evaluating window frames.

        Groups that satisfy ``having`` are always kept. The rest are dropped only if that requires
        no shuffle.
        """
        if not self.is_colocated:
            return entries
        return self.groups_having(entries, extra_keys, having, **aggregates).drop(
            *aggregates
        )

    @contextmanager
    def divided_by_account(self, rules: Sequence[Rule]) -> Iterator[list[Scope]]:
        """Yield scopes with disjoint accounts, for rules that evaluate each account independently.

        Accounts that fit in one task are shuffled once for all the rules. Any skewed accounts go
        into a second scope, where each rule splits them as needed. Because every rule scans a
        whole scope, both are pruned to the rows and columns that at least one rule needs.
        """
        rule_columns = (column for rule in rules for column in rule.reads)
        columns = dict.fromkeys([*ENTRY_COLUMNS, *rule_columns])
        predicate = " OR ".join(
            (
                f"({rule.condition(self.books.bank)})"
                if isinstance(rule, PatternRule)
                else "true"
            )
            for rule in rules
        )
        keyed_df = (
            self.entries.where("account_id IS NOT NULL")
            .where(predicate)
            .select(*columns)
        )
        skew_candidates_df = self._crowded and self._crowded.where(predicate)
        groups = OrderedGroups.of(
            keyed_df, ["account_id"], self._account_size_bound, skew_candidates_df
        )
        parallelism = self.books.spark.sparkContext.defaultParallelism
        min_partitions = min(parallelism, self.size // _MIN_ROWS_PER_TASK + 1)
        num_partitions = max(min_partitions, self.size // self._max_group_rows + 1)
        partitioned_df = groups.fitting.repartition(num_partitions, "account_id")
        # Rules group by prefixes of these sort keys, so none of them needs its own sort.
        sort_keys = [
            key
            for key in ("account_id", "receiver_account", "amount")
            if key in columns
        ]
        cached_df = partitioned_df.sortWithinPartitions(*sort_keys).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            cached_df.write.format("noop").mode("append").save()
            scopes = [_ScopeSubset(self, cached_df, is_colocated=True)]
            if groups.oversized is not None:
                # Stage the few skewed accounts so each rule does not rescan the whole period.
                scopes.append(
                    _ScopeSubset(self, stage(groups.oversized), is_colocated=False)
                )
            yield scopes
        finally:
            cached_df.unpersist()

    @once
    def _staged(self) -> tuple[DataFrame, dict[str, Any]]:
        entries = self.books.entries(self._columns, self.period).where(self._only)
        # Most rules filter for large amounts of one kind. Sorting enables Parquet page skipping.
        kinds = [kind for kind in ENTRY_KIND_CONDITIONS if kind in self._columns]
        kind_index = case_when(
            [(kind, str(n)) for n, kind in enumerate(kinds)], otherwise="-1"
        )
        amount_bucket = "int(log2(coalesce(amount, 0) + 1D))"
        return stage_with_metrics(
            entries.sortWithinPartitions(
                F.expr(f"100 * {kind_index} + {amount_bucket}")
            ),
            size="count(1)",
            earliest=to_ticks("min(ts)"),
            latest=to_ticks("max(ts)"),
        )

    @once
    def _crowded(self) -> DataFrame | None:
        """Entries of skewed accounts too large for one task, detected once for all rules."""
        keyed_df = self.entries.where("account_id IS NOT NULL")
        return OrderedGroups.of(keyed_df, ["account_id"], self.size).oversized

    @property
    def _account_size_bound(self) -> int:
        return (
            min(self.size, self._max_group_rows) if self._crowded is None else self.size
        )


class _ScopeSubset(Scope):
    """A subset of a scope's accounts. ``size`` and ``span`` still describe the parent scope."""

    def __init__(self, parent: Scope, entries: DataFrame, is_colocated: bool):
        super().__init__(parent.books, parent.period, entries.columns)
        self._whole = parent
        self._entries = entries
        self.is_colocated = is_colocated

    @property
    def _staged(self) -> tuple[DataFrame, dict[str, Any]]:
        return self._entries, self._whole._staged[1]

    @property
    def _account_size_bound(self) -> int:
        return self._max_group_rows if self.is_colocated else self.size


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for detection rules."""

    # The rule's name in the configuration.
    name: ClassVar[str]
    # The flag column in reports, also the lookup key for the rule's catalogue weight.
    flag: ClassVar[str]
    # Cleaned columns required in addition to ``ENTRY_COLUMNS``.
    reads: ClassVar[tuple[str, ...]] = ()
    # Whether the rule also reads entries from before the period.
    uses_history: ClassVar[bool] = False
    # Whether the rule groups the period's entries by account and evaluates each group in isolation.
    per_account: ClassVar[bool] = False
    # Whether the rule reads routine payments, not just large or rare ones. Performance hint only.
    is_broad: ClassVar[bool] = False

    @abstractmethod
    def hits(self, scope: Scope) -> DataFrame:
        """Return one row per flagged entry or account, with the supporting evidence."""

    def run(self, books: Books, period: Period) -> DataFrame:
        """Run this rule standalone."""
        return self.hits(Scope(books, period, self.reads))

    def sql(self, template: str, **extra_values: object) -> str:
        """Fill a template's ``{placeholders}`` with the rule's thresholds as SQL literals."""
        values = {**asdict(self), **extra_values}
        return re.sub(
            r"\{(\w+)\}", lambda placeholder: literal(values[placeholder[1]]), template
        )


@dataclass(frozen=True)
class AccountRule(Rule):
    """Flags accounts without flagging any individual entries."""


@dataclass(frozen=True)
class EntryRule(Rule):
    """Flags entries and the accounts they belong to."""

    # Predicate that selects candidate entries, as a template for ``sql``.
    considers: ClassVar[str]
    # Output columns in addition to ``ENTRY_COLUMNS``.
    evidence: ClassVar[tuple[str, ...]] = ()
    # Whether the rule depends on the earliest or latest timestamp of all the period's entries.
    uses_span: ClassVar[bool] = False

    def condition(self, bank: Bank) -> str:
        return self.sql(
            self.considers, bank_name=bank.name, organisation=bank.organisation
        )

    def _report(self, entries: DataFrame) -> DataFrame:
        return entries.selectExpr(*ENTRY_COLUMNS, *self.evidence)


@dataclass(frozen=True)
class SingleEntryRule(EntryRule):
    """Flags every entry that matches its predicate. Stateless, so it also supports streaming."""

    def hits(self, scope: Scope) -> DataFrame:
        return self._report(scope.entries.where(self.condition(scope.books.bank)))

    def run(self, books: Books, period: Period) -> DataFrame:
        entries = books.entries((*ENTRY_COLUMNS, *self.reads), period)
        return self._report(entries.where(self.condition(books.bank)))


@dataclass(frozen=True)
class PatternRule(EntryRule):
    """Flags candidate entries that together match a pattern."""

    @abstractmethod
    def find(self, candidates_df: DataFrame, scope: Scope) -> DataFrame:
        """Return one row per entry that is part of the pattern, with the evidence columns."""

    def hits(self, scope: Scope) -> DataFrame:
        candidates_df = scope.entries.where(self.condition(scope.books.bank))
        return self._report(
            self.find(candidates_df.selectExpr(*ENTRY_COLUMNS, *self.reads), scope)
        )

    def run(self, books: Books, period: Period) -> DataFrame:
        return self.hits(Scope.for_rules(books, period, [self]))


def chosen(rules: Sequence[Rule], rule_type: type[SomeRule]) -> SomeRule:
    """Return the configured instance of ``rule_type`` from ``rules``."""
    for rule in rules:
        if isinstance(rule, rule_type):
            return rule
    raise ValueError(f"This job needs the rule {rule_type.name}, which is turned off")
