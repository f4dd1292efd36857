"""Helpers to compute expected results from the SQL definitions and compare them with Spark's."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from ledgersieve import definitions
from ledgersieve.sources.layouts import LAYOUTS


class SqlOracle:
    """Computes expected results by running the SQL definitions in DuckDB.

    Args:
        folder: The directory containing the input tables.
        ledger: A query over ``whole_ledger`` that defines the ``ledger`` view.
        replacements: String replacements to apply to the SQL, such as dates and thresholds.
    """

    def __init__(self, folder, ledger="SELECT * FROM whole_ledger", replacements=None):
        self.folder = str(folder)
        self._rewrite = replacements or {}
        self._database = duckdb.connect()
        for name in LAYOUTS:
            view = "whole_ledger" if name == "ledger" else name
            path = Path(folder, f"{name}.parquet")
            self._database.execute(f"CREATE VIEW {view} AS SELECT * FROM '{path}'")
        self._database.execute(f"CREATE VIEW ledger AS {ledger}")

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}", name)

    def query(self, sql: str, *dependencies: str) -> pa.Table:
        """Run SQL against the input tables and the named definitions."""
        for name in dependencies:
            for table_name in [*definitions.resolve_dependencies(name), name]:
                statement = definitions.statements()[table_name]
                for old, new in self._rewrite.items():
                    statement = statement.replace(old, new)
                self._database.execute(
                    f"CREATE TABLE IF NOT EXISTS {table_name} AS {statement}"
                )
        return pa.table(self._database.sql(sql))

    def for_run(self, run_time: datetime, as_recorded: bool = False) -> SqlOracle:
        """Return an oracle over the same tables, using the date range of a daily run."""
        as_of_filter = (
            f"recorded_at <= TIMESTAMP '{run_time}'" if as_recorded else "true"
        )
        dates = {
            "'2025-10-01'": f"'{run_time - timedelta(days=8)}'",
            "'2025-12-31'": f"'{run_time - timedelta(days=1)}'",
            "'2026-01-05'": f"'{run_time.date()}'",
        }
        return SqlOracle(
            self.folder, f"SELECT * FROM whole_ledger WHERE {as_of_filter}", dates
        )


def assert_tables_equal(actual, expected: pa.Table, allow_empty: bool = False) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert table.column_names == expected.column_names
    assert table.schema.types == expected.schema.types
    assert (
        allow_empty or expected.num_rows
    ), "the expected result is empty, so it proves nothing"
    assert table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(table), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    key_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in key_indices]
    )
