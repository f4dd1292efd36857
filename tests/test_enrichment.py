"""Tests that non-broadcast lookups shuffle join keys and shuffle narrations only once."""

import pyarrow.parquet as pq
import pytest

from ledgersieve import Books, session
from ledgersieve.cleaning.books import TRANSACTION_COLUMNS
from ledgersieve.cleaning.queries import clean_ledger
from ledgersieve.operators.enrichment import DayBucketPartitioner
from ledgersieve.operators.key_filter import KeyBloomFilter
from ledgersieve.plans.queries import load_transactions
from tests.expected import assert_tables_equal
from tests.plans import NO_BROADCAST_CONF, get_shuffle_columns
from tests.rows import configured, entry, write_tables


@pytest.mark.parametrize(
    "words, most_passed", [(10_000, 1_600), (100, 12_000), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_passed):
    df = spark.range(100_000).selectExpr(
        "int(id)", "nullif(string(id % 3), '0') AS name"
    )
    keys_df = df.where("id % 100 = 0").selectExpr("bigint(id)", "name")
    with configured(spark, {session.MAX_FILTER_WORDS: words}):
        candidates_df, unmatched_df = KeyBloomFilter(keys_df).split(df)
    assert candidates_df.columns == unmatched_df.columns == df.columns
    assert candidates_df.where("id % 100 = 0").count() == 1_000
    assert 100_000 - unmatched_df.count() == candidates_df.count() <= most_passed


def test_empty_bloom_filter_matches_no_rows(spark):
    assert [
        df.count() for df in KeyBloomFilter(spark.range(0)).split(spark.range(9))
    ] == [0, 9]


def test_cleaning_shuffles_narrations_once(spark, dense):
    with configured(spark, NO_BROADCAST_CONF):
        cleaned_df = clean_ledger(spark, dense.folder)
        assert (
            sum("notes" in columns for columns in get_shuffle_columns(cleaned_df)) == 1
        )
        assert_tables_equal(cleaned_df, dense["clean_ledger"])


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_load_uses_one_shuffle_for_lookups_deduplication_and_write(
    spark, dense, tmp_path, settings
):
    with configured(spark, settings):
        entries_df = Books.in_folder(spark, dense.folder).entries(
            TRANSACTION_COLUMNS, by_day=True
        )
        assert (
            sum("notes" in columns for columns in get_shuffle_columns(entries_df)) == 1
        )
        loaded_df = load_transactions(spark, dense.folder, str(tmp_path))
    assert_tables_equal(loaded_df, dense["load_transactions"])
    assert len(loaded_df.inputFiles()) == len(
        list(tmp_path.glob("transactions/txn_date=*"))
    )


@pytest.mark.parametrize("when", [{}, {"at": None}])
def test_skewed_account_day_is_split_and_still_deduplicated(spark, tmp_path, when):
    ledger = [entry("HOT", **when) for _ in range(500)]
    accounts = {"signups": [("HOT",)], "account_info": [("HOT", 2)]}
    tables_dir = write_tables(tmp_path, ledger=ledger * 2, **accounts)
    with configured(spark, {**NO_BROADCAST_CONF, session.MAX_GROUP_ROWS: 100}):
        loaded_df = load_transactions(spark, tables_dir, str(tmp_path))
    actual = loaded_df.select("entry_id", "tier").collect()
    assert sorted(actual) == [(row["entry_id"], 2) for row in ledger]
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("transactions/*/*.parquet")
    ]
    assert len(row_counts) >= 5 and max(row_counts) < 200


@pytest.mark.parametrize("size", [1_000_000, 3_000_000])
def test_partition_size_stays_bounded_as_daily_volume_grows(spark, size):
    df = spark.range(size).selectExpr("id", "DATE '2025-01-01' + int(id % 50) AS day")
    partition_ids_df = (
        DayBucketPartitioner(df, "day", "id")
        .dealt(df)
        .selectExpr("spark_partition_id() AS task")
    )
    row_counts = [
        count for _, count in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(row_counts) == size and max(row_counts) <= 400_000
