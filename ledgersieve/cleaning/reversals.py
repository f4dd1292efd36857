"""Match reversals to their original entries.

There are three match strategies. An adjustment matches on account, timestamp and amount. A system
reversal references the original's transaction id. A free-text reversal references a token in the
original's narration. Reversals are aggregated by join key before any join, so one-to-many and
many-to-one matches never duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgersieve.functions.money import total
from ledgersieve.operators.concurrency import once
from ledgersieve.operators.enrichment import (
    DayBucketPartitioner,
    LookupTable,
    enrich_rows,
)
from ledgersieve.operators.relational import join_lookup, summarize, union
from ledgersieve.operators.staging import stage_with_metrics
from ledgersieve.operators.substrings import TokenSearch

MATCH_KEY = ("account_id", "ts", "amount")
IS_REVERSED = "(by_adjustment OR by_token OR by_id)"
STATUS = f"if({IS_REVERSED}, 'reversed', 'successful')"


@dataclass(frozen=True)
class Reversals:
    """A set of reversal entries.

    The retained rows passed to the methods must have ``entry_id``, ``txn_id``, ``account_id``,
    ``ts``, the absolute ``amount`` and the raw ``notes``.

    Attributes:
        entries: A materialized table of distinct rows from ``extract_reversal_entries``.
        token_characters: The total length of their tokens, if known.
        cancel_duplicates: Whether an adjustment cancels a system reversal with the same key.
    """

    entries: DataFrame
    token_characters: int | None = None
    cancel_duplicates: bool = True

    @classmethod
    def staged(cls, entries_df: DataFrame, cancel_duplicates: bool = True) -> Reversals:
        """Materialize the entries, which also tells Spark if they are small enough to broadcast."""
        staged_df, metrics = stage_with_metrics(
            entries_df, characters="sum(length(token))"
        )
        return cls(staged_df, metrics["characters"] or 0, cancel_duplicates)

    @once
    def adjustments(self) -> DataFrame:
        return self.entries.where("kind = 'adjustment'")

    @once
    def system(self) -> DataFrame:
        """System reversals, excluding those duplicated by an adjustment if ``cancel_duplicates``."""
        system_df = self.entries.where("kind = 'system'")
        if not self.cancel_duplicates:
            return system_df
        return join_lookup(
            system_df, self._adjusted, MATCH_KEY, "anti", nulls_match=True
        )

    @once
    def quoting(self) -> DataFrame:
        """Free-text reversals that reference a token."""
        return self.entries.where("token IS NOT NULL")

    @once
    def search(self) -> TokenSearch:
        return TokenSearch(self.quoting, self.token_characters)

    def mark(
        self,
        retained_df: DataFrame,
        keys_df: DataFrame | None = None,
        lookups: Sequence[LookupTable] = (),
        partitioner: DayBucketPartitioner | None = None,
    ) -> DataFrame:
        """Add the ``by_adjustment``, ``by_token`` and ``by_id`` flags, one per match strategy.

        Rows are shuffled at most once, even with additional lookups. The other arguments are as
        in ``enrich_rows``; ``keys_df`` defaults to ``retained_df``.
        """
        return self.mark_named(
            self.mark_quoted(retained_df), keys_df or retained_df, lookups, partitioner
        )

    def mark_quoted(self, retained_df: DataFrame) -> DataFrame:
        """Add ``by_token``. This is the first step of ``mark`` and the only one to read ``notes``."""
        return self.search.mark(retained_df, "notes", "entry_id", "by_token")

    def mark_named(
        self,
        retained_df: DataFrame,
        keys_df: DataFrame,
        lookups: Sequence[LookupTable] = (),
        partitioner: DayBucketPartitioner | None = None,
    ) -> DataFrame:
        """Add ``by_adjustment``, ``by_id`` and any extra lookups, as the second step of ``mark``."""
        reversal_lookups = [
            LookupTable(self._adjusted, MATCH_KEY, True),
            LookupTable(self._named_ids, ["txn_id"]),
        ]
        flagged_df = enrich_rows(
            retained_df, keys_df, "entry_id", [*reversal_lookups, *lookups], partitioner
        )
        return flagged_df.fillna(False, ["by_adjustment", "by_id"])

    def tally(self, retained_df: DataFrame) -> DataFrame:
        """Return the number of matching reversals and the lowest reversal id per reversed entry.

        ``retained_df`` must be deduplicated.
        """

        def count_by_key(
            reversals_df: DataFrame, join_keys: Sequence[str]
        ) -> DataFrame:
            return summarize(
                reversals_df, join_keys, marks="count(1)", first_mark="min(entry_id)"
            )

        system_df = self.system.selectExpr("reversed_txn_id AS txn_id", "entry_id")
        adjustment_counts_df = count_by_key(self.adjustments, MATCH_KEY)
        match_dfs = [
            join_lookup(
                retained_df, adjustment_counts_df, MATCH_KEY, "inner", nulls_match=True
            ),
            join_lookup(
                retained_df, count_by_key(system_df, ["txn_id"]), ["txn_id"], "inner"
            ),
            join_lookup(
                self._tokens_in(retained_df),
                count_by_key(self.quoting, ["token"]),
                ["token"],
                "inner",
            ),
        ]
        return summarize(
            union(match_dfs),
            ["entry_id"],
            reversal_count="sum(marks)",
            first_reversal_id="min(first_mark)",
        )

    def reach(self, reversed_df: DataFrame) -> DataFrame:
        """Aggregate the entries that each reversal matches by its own strategy.

        ``reversed_df`` must be deduplicated. ``plausible_entries`` counts the matched entries
        with the same account and amount as the reversal.
        """
        system_df = self.system.selectExpr("*", "reversed_txn_id AS txn_id")
        join_specs = [
            (self.adjustments, reversed_df, MATCH_KEY, True),
            (system_df, reversed_df, ["txn_id"], False),
            (self.quoting, self._tokens_in(reversed_df), ["token"], False),
        ]
        aggregations = {
            "marked_txns": "count(DISTINCT txn_id) + count_if(txn_id IS NULL)",
            "marked_entries": "count(1)",
            "marked_accounts": "count(DISTINCT account_id)",
            "marked_value": total(),
        }
        result_dfs = []
        for reversals_df, originals_df, join_keys, nulls_match in join_specs:
            matched_df = join_lookup(
                reversals_df,
                summarize(originals_df, join_keys, **aggregations),
                join_keys,
                "inner",
                nulls_match,
            )
            strict_keys = list(dict.fromkeys([*join_keys, "account_id", "amount"]))
            plausible_df = summarize(
                originals_df, strict_keys, plausible_entries="count(1)"
            )
            result_dfs.append(
                join_lookup(matched_df, plausible_df, strict_keys).fillna(
                    0, ["plausible_entries"]
                )
            )
        return union(result_dfs).select(
            "entry_id", "kind", *MATCH_KEY, *aggregations, "plausible_entries"
        )

    def unmatched(self, reversed_df: DataFrame) -> DataFrame:
        """Return the reversals that match no row by their own strategy, with a ``reason``."""
        keys_df = reversed_df.select(*MATCH_KEY).distinct()
        txn_ids_df = reversed_df.selectExpr("txn_id AS reversed_txn_id").distinct()
        tokens_df = self._tokens_in(reversed_df.select("notes")).distinct()
        text_reversals_df = self.entries.where("kind IN ('free_text', 'mention')")
        unmatched_df = union(
            [
                join_lookup(
                    self.adjustments, keys_df, MATCH_KEY, "anti", nulls_match=True
                ),
                join_lookup(self.system, txn_ids_df, ["reversed_txn_id"], "anti"),
                join_lookup(text_reversals_df, tokens_df, ["token"], "anti"),
            ]
        )
        has_no_reference = (
            "kind != 'adjustment' AND reversed_txn_id IS NULL AND token IS NULL"
        )
        reason_expr = f"if({has_no_reference}, 'no_reference', 'no_original') AS reason"
        return unmatched_df.selectExpr("entry_id", *MATCH_KEY, "kind", reason_expr)

    def _tokens_in(self, df: DataFrame) -> DataFrame:
        return self.search.matches(df, "notes")

    @once
    def _adjusted(self) -> DataFrame:
        return summarize(self.adjustments, MATCH_KEY, by_adjustment="true")

    @once
    def _named_ids(self) -> DataFrame:
        return self.system.selectExpr(
            "reversed_txn_id AS txn_id", "true AS by_id"
        ).distinct()
