"""The cleaned ledger, computed lazily for only the rows and columns that a job needs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.cleaning.account_days import ACCOUNT_DAY, AccountDailyTotals
from ledgersieve.cleaning.entries import (
    with_derived_columns,
    drop_noise_and_reversals,
    extract_reversal_entries,
    with_parties,
)
from ledgersieve.cleaning.history import RECORDED_TIME, LedgerHistory
from ledgersieve.cleaning.master_data import ACCOUNT_FIELDS, MasterData
from ledgersieve.cleaning.reversals import IS_REVERSED, STATUS, Reversals
from ledgersieve.functions.literals import literal, named, is_in
from ledgersieve.functions.money import total
from ledgersieve.functions.narration import (
    PARTY_FIELDS,
    PLAIN_NOTES,
    extract_party_columns,
    split_fields,
)
from ledgersieve.operators.concurrency import once, run_concurrently
from ledgersieve.operators.enrichment import (
    BUCKET_COLUMN,
    DayBucketPartitioner,
    LookupTable,
    enrich_rows,
)
from ledgersieve.operators.key_filter import KeyBloomFilter
from ledgersieve.operators.relational import (
    extend,
    fits_broadcast,
    underutilizes_cores,
    join_lookup,
    spread,
    summarize,
    union,
)
from ledgersieve.operators.staging import stage
from ledgersieve.settings import Bank, Period
from ledgersieve.sources import extras
from ledgersieve.sources.inputs import Inputs

ENTRY_COLUMNS = ("entry_id", "account_id", "ts", "amount")
REPORTED_COLUMNS = (
    "entry_id",
    "txn_id",
    "account_id",
    "ts",
    "balance",
    "channel",
    "notes",
    "wallet",
    "status",
    "category",
    *PARTY_FIELDS,
    "ledger_type",
    "amount",
)
CLEAN_COLUMNS = (*REPORTED_COLUMNS, "txn_date", "txn_hour")
TRANSACTION_COLUMNS = (*CLEAN_COLUMNS, "created_at", "tier")

# The loan system's categories for loan disbursements, in lower case.
LOAN_CATEGORIES = ("salary loan", "staff loan", "business loans")

# SQL predicates for the entry kinds shared across rules.
ENTRY_KIND_CONDITIONS = {
    "is_out": "status = 'successful' AND category <=> 'Outflow'",
    "is_in": "status = 'successful' AND category <=> 'Inflow'",
    "is_loan": is_in("lower(category)", LOAN_CATEGORIES),
    "is_repay": "lower(category) <=> 'loan repayment'",
}
_OWN_ACCOUNT_FLAGS = {
    "to_own_account": "receiver_account",
    "from_own_account": "sender_account",
}
_CATEGORY = "coalesce(loan_category, keyword_category)"

_STATUS_DEPENDENT_COLUMNS = {"status", "is_out", "is_in"}
_CATEGORY_DEPENDENT_COLUMNS = {"category", *ENTRY_KIND_CONDITIONS}
_PARTY_DEPENDENT_COLUMNS = {*PARTY_FIELDS, *_OWN_ACCOUNT_FLAGS}

# Below this row count, cleaning in a single task takes about as long as repartitioning would.
_REPARTITION_MIN_ROWS = 150_000
_ID_RANGE_AGGREGATES = {
    "lowest": "min(entry_id)",
    "highest": "max(entry_id)",
    "size": "count(1)",
}


@dataclass(frozen=True)
class Books:
    """A raw ledger and its master data.

    Attributes:
        ledger: Rows in the ledger schema. Rows that share an ``entry_id`` are duplicates.
        master: Accounts, loans and bank settings.
        reconcile: If false, reversal matching is skipped and every entry counts as successful.
        is_bunched: Whether the rows are in so few partitions that repartitioning is worthwhile.
        history: A summary of the full ledger, which may be shared with other instances.
        as_of: The point in time that these books represent, or None for the current state.
        payments: A period and its outflows, shared by several screenings for their baselines.
        places: Optional partition statistics: the ``lowest`` and ``highest`` id and the ``size`` of
            each group of rows with the same ``split`` and ``txn_date``. They must cover every row.
    """

    ledger: DataFrame
    master: MasterData
    reconcile: bool = True
    is_bunched: bool = False
    history: LedgerHistory | None = None
    as_of: datetime | None = None
    payments: tuple[Period, DataFrame] | None = None
    places: DataFrame | None = None

    @classmethod
    def of(cls, inputs: Inputs, bank: Bank = Bank()) -> Books:
        """Create books from the inputs, dropping rows without an entry id, such as footers."""
        ledger = inputs.without_variants("ledger").where("entry_id IS NOT NULL")
        return cls(ledger, MasterData(inputs, bank))

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Books:
        return cls.of(Inputs.in_folder(spark, folder))

    @property
    def spark(self) -> SparkSession:
        return self.ledger.sparkSession

    @property
    def bank(self) -> Bank:
        return self.master.bank

    @property
    def carried(self) -> tuple[str, ...]:
        """User-defined passthrough columns of the ledger, which appear last in reports."""
        return (
            *self.master.inputs.layout("ledger").carried,
            *extras.filter_extra_columns(self.ledger.columns),
        )

    def with_history(
        self, since: datetime = datetime.min, until: datetime = datetime.max
    ) -> Books:
        """Attach a history that finds all reversals and a time range's active days in one scan."""
        history = self.history or LedgerHistory(
            self.ledger, self.bank, since=since, until=until
        )
        return replace(self, history=history)

    def sharing_history(
        self,
        as_of_times: Iterable[datetime] = (),
        since: datetime = datetime.min,
        baselines: Period | None = None,
        until: datetime = datetime.max,
    ) -> Books:
        """Materialize the history for reuse by screenings of the current state or ``as_of_times``.

        Payments in ``baselines``, a period covering every screening's baseline, are also cleaned
        once. Nothing is recomputed if the existing history and payments both cover the request.
        """
        as_of_times = list(as_of_times)
        has_payments = (
            not baselines or self.payments and self.payments[0].covers(baselines)
        )
        has_history = (
            self.history
            and not self.as_of
            and self.history.serves(as_of_times, since, until)
        )
        if has_payments and has_history:
            history, payments = self.history, self.payments
        else:
            history, payments = (
                LedgerHistory(self.ledger, self.bank, as_of_times, since, until),
                None,
            )
        run_concurrently(
            self.spark, [lambda: history.digest, lambda: self.master.accounts]
        )
        books = replace(self, history=history, as_of=None, payments=payments)
        if payments or not baselines:
            return books
        return replace(books, payments=(baselines, books._payments(baselines)))

    def of_bank(self, bank: Bank) -> Books:
        """Return a copy with other bank settings, reusing the history if the fixed tokens match."""
        history = self.history if bank.fixed_tokens == self.bank.fixed_tokens else None
        master = MasterData(self.master.inputs, bank)
        as_of = history and self.as_of
        return replace(self, master=master, history=history, as_of=as_of, payments=None)

    def as_recorded_by(self, as_of: datetime) -> Books:
        """Return a point-in-time view. A shared history must have been built for ``as_of``."""
        recorded_df = self.ledger.where(f"{RECORDED_TIME} <= {literal(as_of)}")
        return replace(self, ledger=recorded_df, as_of=self.history and as_of)

    def appended(self, incoming_df: DataFrame) -> Books:
        """Return new books with the incoming rows whose ids are not yet in the ledger appended.

        ``incoming_df`` must have one row per id. The ledger scan that finds the duplicate ids also
        computes the partition statistics (``places``).
        """
        incoming_ids = incoming_df.selectExpr("entry_id", "entry_id AS repeated_id")
        joined_df = join_lookup(
            _select_row_locations(self.ledger, "spark_partition_id()"),
            incoming_ids,
            ["entry_id"],
        )
        ledger_stats = stage(
            summarize(
                joined_df, ["split", "txn_date", "repeated_id"], **_ID_RANGE_AGGREGATES
            )
        )
        duplicate_ids = ledger_stats.selectExpr("repeated_id AS entry_id").where(
            "entry_id IS NOT NULL"
        )
        # Neither side has a hot key, so a plain join can preserve the partitioning by id.
        new_df = stage(incoming_df.join(duplicate_ids, "entry_id", "anti"))
        # Use negative partition ids for the new rows to avoid collisions with the ledger's.
        new_locations = _select_row_locations(new_df, "-1 - spark_partition_id()")
        partition_stats = union(
            [
                ledger_stats,
                extend(new_locations, lowest="entry_id", highest="entry_id", size="1L"),
            ]
        )
        return Books(union([self.ledger, new_df]), self.master, places=partition_stats)

    def narrowed(self, condition: str) -> Books:
        """Return the books filtered by a predicate on the timestamp columns.

        Spark does not skip Parquet row groups on local timestamps, and a short time range may fall
        in only a few partitions. On a large ledger it is therefore cheaper to locate the rows from
        two narrow columns before reading any narrations. If set, ``places`` replaces that scan.
        """
        filtered_df = self.ledger.where(condition)
        if self._is_small:
            return replace(self, ledger=filtered_df)
        id_filter, is_skewed = _build_id_range_filter(filtered_df, self.places)
        return replace(self, ledger=filtered_df.where(id_filter), is_bunched=is_skewed)

    @once
    def reversals(self) -> Reversals:
        """All reversals regardless of booking time, since one booked after a period still applies."""
        if self.history:
            return Reversals.staged(self.history.reversals(self.as_of))
        return Reversals.staged(extract_reversal_entries(self.ledger, self.bank))

    def last_active(self, before: datetime) -> DataFrame:
        """Return the ``txn_date`` of each account's latest retained entry before a timestamp."""
        is_in_history = (
            self.history and self.history.since <= before <= self.history.until
        )
        activity_df = (
            self.history.active_days(self.as_of) if is_in_history else self.kept()
        )
        prior_activity_df = activity_df.where(f"ts < {literal(before)}")
        return summarize(prior_activity_df, ["account_id"], txn_date="date(max(ts))")

    def daily_outflows(
        self, period: Period, accounts: KeyBloomFilter | None = None
    ) -> DataFrame:
        """Return ``day_count`` and ``day_value`` of a period's payments per account and day.

        If ``accounts`` is given, accounts that do not pass that Bloom filter are excluded.
        """
        if not (self.payments and self.payments[0].covers(period)):
            entries = self.entries(
                [*ACCOUNT_DAY, "amount", "is_out"], period, accounts=accounts
            )
            return aggregate_daily_outflows(entries.where("is_out"))
        payments = _filter_by_keys(self.payments[1].where(period.condition), accounts)
        if self.as_of:
            payments = payments.where(f"{RECORDED_TIME} <= {literal(self.as_of)}")
        unreversed_df = self.reversals.mark(payments.where("in_doubt")).where(
            f"NOT {IS_REVERSED}"
        )
        return aggregate_daily_outflows(
            union([payments.where("NOT in_doubt"), unreversed_df])
        )

    @property
    def rows(self) -> DataFrame:
        """The ledger, repartitioned if needed so that row-level work uses all cores."""
        return spread(self.ledger) if self.is_bunched else self.ledger

    def kept(self, period: Period | None = None) -> DataFrame:
        """Return the rows retained for screening, with derived columns but not yet deduplicated."""
        books = self if period is None else self._during(period)
        return with_derived_columns(drop_noise_and_reversals(books.rows), self.bank)

    def marked(self, df: DataFrame) -> DataFrame:
        """Flag a subset of this ledger's rows with the match methods by which each is reversed."""
        return self.reversals.mark(df, self._keys)

    def categorized(self, df: DataFrame) -> DataFrame:
        """Add ``category`` from the loan system, falling back to the keyword-based category."""
        enriched_df = enrich_rows(
            df, self._keys, "entry_id", self._lookups(["category"])
        )
        return extend(enriched_df, category=_CATEGORY)

    def entries(
        self,
        columns: Sequence[str],
        period: Period | None = None,
        by_day: bool = False,
        accounts: KeyBloomFilter | None = None,
    ) -> DataFrame:
        """Return one row per retained entry, with ``entry_id`` and the requested columns.

        Available columns are ``CLEAN_COLUMNS``, ``ACCOUNT_FIELDS``, ``ENTRY_KIND_CONDITIONS``,
        ``txn_limit``, ``to_own_account`` and ``from_own_account``. Unneeded lookups are skipped.
        Deduplication runs last, when rows are narrowest and the caller's filter has been applied.

        Narrations are shuffled once, regardless of lookup size. With ``by_day``, that shuffle also
        distributes the entries for a table partitioned by ``txn_date``. With an ``accounts``
        filter, only the entries of matching accounts are cleaned, but all reversals still apply.
        """
        required_cols = list(
            dict.fromkeys(["entry_id", *columns, *["txn_date", BUCKET_COLUMN] * by_day])
        )
        needs_status = self.reconcile and _has_any_column(
            required_cols, _STATUS_DEPENDENT_COLUMNS
        )

        def prepare_input() -> tuple[Books, DayBucketPartitioner | None]:
            books = self if period is None else self._during(period)
            books = replace(books, ledger=_filter_by_keys(books.ledger, accounts))
            return books, (
                DayBucketPartitioner(books._keys, "txn_date", "entry_id")
                if by_day
                else None
            )

        actions = [prepare_input, *self._preparations(required_cols, needs_status)]
        (books, partitioner), *_ = run_concurrently(self.spark, actions)
        output_cols = required_cols
        deferred_lookup = self._added_last(required_cols)
        if deferred_lookup:
            required_cols = [
                column for column in required_cols if column not in ACCOUNT_FIELDS
            ]
        parse_parties_early = (
            _has_any_column(required_cols, _PARTY_DEPENDENT_COLUMNS)
            and "notes" not in required_cols
        )
        df = with_parties(books.kept()) if parse_parties_early else books.kept()
        lookups = self._lookups(required_cols)
        if needs_status:
            df = extend(
                self.reversals.mark(df, books._keys, lookups, partitioner),
                status=STATUS,
            )
        else:
            df = enrich_rows(df, books._keys, "entry_id", lookups, partitioner)
            df = extend(df, status="'successful'")
        if _has_any_column(required_cols, _CATEGORY_DEPENDENT_COLUMNS):
            df = extend(df, category=_CATEGORY)

        exprs = {column: self._expression(column) for column in required_cols}
        if "notes" not in required_cols:
            deduped_df = self.without_copies(df.selectExpr(*named(**exprs))).drop(
                BUCKET_COLUMN
            )
            return (
                deferred_lookup.added_to(deduped_df).select(*output_cols)
                if deferred_lookup
                else deduped_df
            )
        # Party columns duplicate data in the notes, so parse them only after the shuffle.
        pre_shuffle_exprs = {
            column: exprs[column]
            for column in required_cols
            if column not in _PARTY_DEPENDENT_COLUMNS
        }
        deduped_df = self.without_copies(
            df.selectExpr(*named(**{**pre_shuffle_exprs, "notes": PLAIN_NOTES}))
        )
        post_shuffle_exprs = {
            column: column if column in pre_shuffle_exprs else exprs[column]
            for column in required_cols
        }
        parsed_df = extend(deduped_df, **extract_party_columns(split_fields("notes")))
        return parsed_df.selectExpr(*named(**post_shuffle_exprs)).drop(BUCKET_COLUMN)

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate entries, keeping the maximum value of each passthrough column."""
        passthrough_aggs = {
            column: f"max({column})" for column in self.carried if column in df.columns
        }
        if not passthrough_aggs:
            return df.distinct()
        group_cols = [column for column in df.columns if column not in passthrough_aggs]
        return summarize(df, group_cols, **passthrough_aggs).select(*df.columns)

    def not_yet_in(self, existing_df: DataFrame | None, df: DataFrame) -> DataFrame:
        """Anti-join a subset of this ledger's rows against an existing table on ``entry_id``."""
        if existing_df is None:
            return df
        return join_lookup(
            df,
            existing_df.where(self._all_ids).select("entry_id"),
            ["entry_id"],
            "anti",
        )

    @once
    def _all_ids(self) -> str:
        return _build_id_range_filter(self.ledger)[0]

    @once
    def _is_small(self) -> bool:
        return underutilizes_cores(self.spark, self.ledger.rdd.getNumPartitions())

    @property
    def _keys(self) -> DataFrame:
        """The join keys of all rows, retained or not, computed without reading narrations."""
        key_cols = "entry_id", "txn_id", "account_id", "ts"
        derived_exprs = named(amount="abs(signed_amount)", txn_date="date(ts)")
        return self.ledger.selectExpr(*key_cols, *derived_exprs)

    def _during(self, period: Period) -> Books:
        """Filter the books to a period, using the partition statistics for its days if available."""
        if self.places is None:
            return self.narrowed(period.condition)
        date_filter = f"txn_date BETWEEN {literal(period.start.date())} AND {literal(period.end.date())}"
        return replace(self, places=self.places.where(date_filter)).narrowed(
            period.condition
        )

    def _payments(self, period: Period) -> DataFrame:
        """Materialize a period's outflows, regardless of recording time or status.

        Outflows that no reversal ever references are always successful. The few others are flagged
        ``in_doubt``, and each screening resolves them for its own as-of time. That needs the notes
        only if a reversal matches them by token, so all other notes are nulled before the shuffle.
        """
        books = self._during(period)
        all_reversals = Reversals.staged(
            self.history.reversals(), cancel_duplicates=False
        )
        token_flagged_df = all_reversals.mark_quoted(books.kept())
        token_flagged_df = token_flagged_df.withColumn(
            "notes", F.expr("if(by_token, notes, NULL)")
        )
        flagged_df = all_reversals.mark_named(
            token_flagged_df, books._keys, self._lookups(["category"])
        )
        reversal_exprs = named(in_doubt=IS_REVERSED, notes="notes")
        outflows = flagged_df.where(f"{_CATEGORY} = 'Outflow'").selectExpr(
            *ENTRY_COLUMNS, "txn_id", "txn_date", *reversal_exprs, "recorded_at"
        )
        deduped_df = summarize(
            outflows, outflows.columns[:-1], recorded_at=f"min({RECORDED_TIME})"
        )
        return stage(deduped_df.sortWithinPartitions("in_doubt"))

    def _preparations(
        self, columns: Sequence[str], needs_status: bool
    ) -> list[Callable]:
        """Return the actions that compute the lookups required by the given columns."""
        actions = [
            (needs_status, lambda: self.reversals.search),
            (
                _has_any_column(columns, _CATEGORY_DEPENDENT_COLUMNS),
                lambda: self.master.loan_categories,
            ),
            (_has_any_column(columns, ACCOUNT_FIELDS), lambda: self.master.accounts),
            (
                _has_any_column(columns, _OWN_ACCOUNT_FLAGS),
                lambda: self.master.own_accounts,
            ),
            ("txn_limit" in columns, self.master.require_wallet_limits),
        ]
        return [action for is_needed, action in actions if is_needed]

    def _lookups(self, columns: Sequence[str]) -> list[LookupTable]:
        """Return the master data lookup tables required by the given columns."""
        lookups = []
        if _has_any_column(columns, _CATEGORY_DEPENDENT_COLUMNS):
            lookups.append(LookupTable(self.master.loan_categories, ["txn_id"]))
        if account_cols := [column for column in ACCOUNT_FIELDS if column in columns]:
            accounts = self.master.accounts.select("account_id", *account_cols)
            lookups.append(LookupTable(accounts, ["account_id"], is_sparse=False))
        return lookups

    def _added_last(self, columns: Sequence[str]) -> LookupTable | None:
        """Return the account lookup if it should be deferred until after deduplication.

        It is deferred when the accounts table is too large to broadcast and narrations are not
        requested. Nearly every entry has a match, so shuffling the entries is cheaper than
        shuffling their keys and the matched rows.
        """
        if "account_id" not in columns or _has_any_column(
            columns, ["notes", BUCKET_COLUMN]
        ):
            return None
        lookups = self._lookups(
            [column for column in columns if column in ACCOUNT_FIELDS]
        )
        return next(
            (lookup for lookup in lookups if not fits_broadcast(lookup.table)), None
        )

    def _expression(self, column: str) -> str:
        """Return the SQL expression that computes an output column from the cleaned columns."""
        if column in _OWN_ACCOUNT_FLAGS:
            return is_in(_OWN_ACCOUNT_FLAGS[column], self.master.own_accounts)
        if column == "txn_limit":
            self.master.require_wallet_limits()
            limits = ", ".join(map(literal, chain(*self.master.wallet_limits.items())))
            return f"CAST(map({limits}) AS map<string, decimal(18,2)>)[wallet]"
        return ENTRY_KIND_CONDITIONS.get(column, column)


@dataclass(frozen=True)
class CleanedBooks(Books):
    """Books backed by the ``txn_date``-partitioned table that the load and merge jobs maintain.

    Screening lists and reads only the partitions it needs, whereas raw books must first scan all
    narrations for reversals.

    Attributes:
        ledger: An empty DataFrame with the stored table's schema.
        days: The stored daily totals, used instead of scanning the entries before a period.
        stored: Reads the entries for a period's days, or all entries, with ``CLEAN_COLUMNS``.
    """

    days: AccountDailyTotals = field(kw_only=True)
    stored: Callable[[Period | None], DataFrame] = field(kw_only=True)

    def with_history(
        self, since: datetime = datetime.min, until: datetime = datetime.max
    ) -> Books:
        return self

    def last_active(self, before: datetime) -> DataFrame:
        return self.days.last_active(before)

    def daily_outflows(
        self, period: Period, accounts: KeyBloomFilter | None = None
    ) -> DataFrame:
        return _filter_by_keys(self.days.outflows(period), accounts)

    def kept(self, period: Period | None = None) -> DataFrame:
        df = self.stored(period).select(*CLEAN_COLUMNS, *self.carried)
        return df.where(period.condition) if period else df

    def entries(
        self,
        columns: Sequence[str],
        period: Period | None = None,
        by_day: bool = False,
        accounts: KeyBloomFilter | None = None,
    ) -> DataFrame:
        df = _filter_by_keys(self.kept(period), accounts)
        for lookup in self._lookups(
            [column for column in columns if column in ACCOUNT_FIELDS]
        ):
            df = lookup.added_to(df)
        if by_day:
            df = DayBucketPartitioner(df, "txn_date", "entry_id").dealt(df)
        output_cols = ["entry_id", *columns, *["txn_date"] * by_day]
        return df.selectExpr(
            *named(**{column: self._expression(column) for column in output_cols})
        )


def aggregate_daily_outflows(payments: DataFrame) -> DataFrame:
    account_payments = payments.where("account_id IS NOT NULL")
    return summarize(
        account_payments, ACCOUNT_DAY, day_count="count(1)", day_value=total()
    )


def _filter_by_keys(df: DataFrame, key_filter: KeyBloomFilter | None) -> DataFrame:
    return key_filter.split(df)[0] if key_filter else df


def _select_row_locations(df: DataFrame, partition_id_expr: str) -> DataFrame:
    return df.selectExpr(
        "entry_id", *named(split=partition_id_expr, txn_date="date(ts)")
    )


def _build_id_range_filter(
    df: DataFrame, partition_stats: DataFrame | None = None
) -> tuple[str, bool]:
    """Return a predicate for the rows' id range, and whether they are skewed into few partitions.

    Ids increase over time, so the predicate lets Parquet skip most rows outside the time range. If
    ``partition_stats`` covering the rows are given, they are read instead of ``df``.
    """
    if partition_stats is None:
        ids = df.selectExpr("entry_id", "spark_partition_id() AS split")
        id_ranges = summarize(ids, ["split"], **_ID_RANGE_AGGREGATES)
    else:
        id_ranges = summarize(
            partition_stats,
            ["split"],
            lowest="min(lowest)",
            highest="max(highest)",
            size="sum(size)",
        )
    overall_stats = id_ranges.selectExpr(
        "min(lowest)", "max(highest)", "sum(size)", "coalesce(max(size), 0)"
    )
    min_id, max_id, row_count, max_partition_rows = overall_stats.first()
    is_skewed = max_partition_rows > _REPARTITION_MIN_ROWS and underutilizes_cores(
        df.sparkSession, row_count / max_partition_rows
    )
    return f"entry_id BETWEEN {literal(min_id)} AND {literal(max_id)}", is_skewed


def _has_any_column(columns: Iterable[str], names: Iterable[str]) -> bool:
    return not set(columns).isdisjoint(names)
