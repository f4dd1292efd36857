"""An archive of the full ledger, indexed for search by narration substring or transaction id."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from ledgersieve.cleaning.books import Books
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.relational import extend, join_lookup, create_local_df, union
from ledgersieve.operators.staging import stage, stage_with_metrics
from ledgersieve.operators.substrings import TokenSearch
from ledgersieve.sources.batches import AppendOnlyTable
from ledgersieve.sources.file_index import FileIndex
from ledgersieve.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

_SEARCH_RESULT_COLUMNS = (
    "entry_id",
    "txn_id",
    "account_id",
    "ts",
    "signed_amount",
    "notes",
)


class LedgerArchive:
    """Deduplicated raw entries, including noise and reversals, partitioned by booking month."""

    def __init__(self, folder: OutputFolder):
        self._spark = folder.spark
        index = FileIndex({"txn_id": "txn_id"}, text="notes")
        self._table = AppendOnlyTable(
            folder.spark, folder / "archive", "entry_id", "month", index
        )

    def add(self, delivery: int, books: Books) -> None:
        """Append and index a delivery's new entries, unless it is already archived."""
        if delivery in self._table.batches():
            log.info("Delivery %d is already archived", delivery)
            self._table.complete_index()
            return
        new_df = books.not_yet_in(self._table.read(), books.ledger)
        entries_df = extend(
            books.without_copies(new_df), month="trunc(date(ts), 'month')"
        )
        self._table.write(delivery, entries_df)

    def entries(self) -> DataFrame:
        return self._existing(self._table.read()).drop("month")

    def find(
        self,
        texts: DataFrame | Iterable[str] = (),
        txn_ids: DataFrame | Iterable[int] = (),
    ) -> DataFrame:
        """Return one row per distinct search term and matching entry, reading only candidate files.

        A text matches entries whose raw notes contain it as an exact substring, even inside a word.
        An id matches the entries of that transaction. Nulls match nothing.

        Args:
            texts: Substrings to search for, as an iterable or a single-column DataFrame.
            txn_ids: Transaction ids to search for, as an iterable or a single-column DataFrame.
        """
        searches = [
            lambda: self._by_text(self._terms(texts, "token", "string")),
            lambda: self._by_id(self._terms(txn_ids, "txn_id", "bigint")),
        ]
        return union(run_concurrently(self._spark, searches))

    def _by_text(self, tokens_df: DataFrame) -> DataFrame:
        tokens_df, metrics = stage_with_metrics(
            tokens_df,
            characters="coalesce(sum(length(token)), 0)",
            empty="count_if(token = '')",
        )
        candidates_df = self._candidates(tokens_df.toDF("text")).where(
            "notes IS NOT NULL"
        )
        search = TokenSearch(tokens_df.where("token != ''"), metrics["characters"])
        matches_df = search.matches(extend(candidates_df, searched="notes"), "searched")
        if metrics["empty"]:
            matches_df = matches_df.unionByName(extend(candidates_df, token="''"))
        return matches_df.selectExpr(
            "'text' AS term_type", "token AS term", *_SEARCH_RESULT_COLUMNS
        )

    def _by_id(self, txn_ids_df: DataFrame) -> DataFrame:
        txn_ids_df = stage(txn_ids_df)
        matches_df = join_lookup(
            self._candidates(txn_ids_df), txn_ids_df, ["txn_id"], "semi"
        )
        return matches_df.selectExpr(
            "'txn_id' AS term_type", "string(txn_id) AS term", *_SEARCH_RESULT_COLUMNS
        )

    def _terms(self, terms: DataFrame | Iterable, column: str, dtype: str) -> DataFrame:
        if not isinstance(terms, DataFrame):
            terms = create_local_df(self._spark, zip(terms), f"{column} {dtype}")
        return (
            terms.toDF(column)
            .selectExpr(f"CAST({column} AS {dtype})")
            .dropna()
            .distinct()
        )

    def _candidates(self, terms_df: DataFrame) -> DataFrame:
        return self._existing(self._table.read(leads=terms_df)).select(
            *_SEARCH_RESULT_COLUMNS
        )

    def _existing(self, df: DataFrame | None) -> DataFrame:
        if df is None:
            raise FileNotFoundError("No delivery has been archived yet")
        return df
