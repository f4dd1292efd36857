"""Tests for multi-part file tables. All exports, including corrupt ones, are synthetic."""

from dataclasses import replace

import pytest

from ledgersieve.plans import queries
from ledgersieve.rules import NegativeBalance
from ledgersieve.sources.layouts import LAYOUTS, LEDGER
from tests.rows import NOON, entry, parquet
from tests.spreadsheets import build_export_workbook, put, workbook

RULE = NegativeBalance()
CONFIG = replace(queries.STRICT_EXPORTS, rules=(RULE,))
CENTRAL = entry()
OVERDRAWN = entry(balance=-5)
NORTH = entry(balance=-5)
SOUTH = entry()


@pytest.fixture(scope="module")
def in_parts(tmp_path_factory) -> str:
    """Return an input folder whose two file tables have one Parquet part file per export."""
    folder = tmp_path_factory.mktemp("parts")
    master_data = {
        "loans": [(0, "Nano")],
        "signups": [("A", NOON)],
        "account_info": [("A", 2)],
        "catalogue": [(RULE.flag, 1.0)],
    }
    cells = [SOUTH[column] for column in LEDGER.headers.values()]
    file_tables = {
        "export_files": [
            ("ledger/a.xlsx", build_export_workbook(LEDGER, [CENTRAL])),
            ("ledger/b.xlsx", build_export_workbook(LEDGER, [OVERDRAWN])),
            *(
                (f"{name}/all.parquet", parquet(rows, name))
                for name, rows in master_data.items()
            ),
        ],
        "ledger_workbooks": [
            ("north.xlsx", build_export_workbook(LEDGER, [NORTH])),
            ("south.xlsx", workbook([[*LEDGER.headers, "Teller"], [*cells, "T7"]])),
            ("damaged.xlsx", b"no workbook"),
        ],
    }
    for name in LAYOUTS.keys() - file_tables:
        put(folder / f"{name}.parquet", parquet(master_data.get(name, []), name))
    for name, rows in file_tables.items():
        put(folder / f"{name}.parquet/_SUCCESS", b"")
        for part_number, row in enumerate(rows):
            put(
                folder / f"{name}.parquet/part-{part_number}.parquet",
                parquet([row], name),
            )
    return str(folder)


def test_merges_exports_from_all_part_files(spark, in_parts):
    merged_rows = queries.export_inbox_merge(spark, in_parts).collect()
    expected = [row["entry_id"] for row in (CENTRAL, OVERDRAWN, NORTH, SOUTH)]
    assert sorted(row.entry_id for row in merged_rows) == expected


def test_decodes_workbooks_from_all_part_files(spark, in_parts):
    rows = (
        queries.workbook_ingest(spark, in_parts)
        .select("file_path", "entry_id")
        .collect()
    )
    assert sorted(rows) == [
        ("north.xlsx", NORTH["entry_id"]),
        ("south.xlsx", SOUTH["entry_id"]),
    ]
