"""Tests that a rerun failing at any step leaves one complete table set. Failures are simulated."""

import shutil
from datetime import date
from itertools import count

import pytest

from ledgersieve import Books, Screening
from ledgersieve.plans import loading, queries
from ledgersieve.settings import DEFAULT_PERIOD
from ledgersieve.sources.outputs import DraftVersion, OutputFolder
from tests.rows import entry, write_tables

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def marked(spark, marker, table_names="ab"):
    return dict.fromkeys(table_names, spark.sql(f"SELECT {marker} AS mark"))


def marks(store):
    return {
        row.mark
        for name in "ab"
        for row in store.read(name, [MONDAY, TUESDAY]).collect()
    }


def get_published_markers(store, version):
    return [df.first() for df in store.as_published(MONDAY, version).values()]


def test_failed_load_preserves_all_previous_tables(spark, tmp_path, monkeypatch):
    first_input = write_tables(
        tmp_path / "first", ledger=[entry("A", balance=-1)], signups=[("A",)]
    )
    second_input = write_tables(
        tmp_path / "second", ledger=[entry("B")], signups=[("B",)]
    )
    store = OutputFolder(spark, tmp_path / "store")
    original_write = DraftVersion.write
    queries.load_transactions(spark, first_input, store.path)

    def fail_after_transactions(draft, name, *args, **kwargs):
        schema = original_write(draft, name, *args, **kwargs)
        if name == "transactions":
            raise OSError("disk full")
        return schema

    monkeypatch.setattr(DraftVersion, "write", fail_after_transactions)
    with pytest.raises(OSError, match="disk full"):
        queries.load_transactions(spark, second_input, store.path)
    for name in ("transactions", "accounts"):
        assert spark.read.parquet(store / name).select("account_id").collect() == [
            ("A",)
        ]
    books = loading.read_loaded_books(store, Books.in_folder(spark, first_input).master)
    assert Screening(books, DEFAULT_PERIOD).scope.entries.first().account_id == "A"
