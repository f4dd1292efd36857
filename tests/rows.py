"""Builders for small input tables. All accounts, names and narrations are synthetic test data."""

from __future__ import annotations

import io
import itertools
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgersieve.rules import ALL_RULES
from ledgersieve.sources.layouts import LAYOUTS

NOON = datetime(2025, 11, 10, 12)
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MILLION = 1_000_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
_DEFAULT_CONFIG_TABLES = {
    "catalogue": [
        (rule.flag, 1.0 + n % 4, rule.name) for n, rule in enumerate(ALL_RULES)
    ],
    "own_accounts": [("OWN",)],
    "wallet_limits": [("Retail Wallet", MILLION), ("Business Wallet", 10 * MILLION)],
}
_ids = itertools.count(1)


def entry(
    account="A",
    amount=-100,
    at=NOON,
    *,
    to="X",
    to_bank="Other Bank",
    sender="S",
    sender_name="Payer",
    sender_bank="Home Bank",
    code="TRF",
    **columns,
) -> dict:
    """Build a ledger row with a unique ID and a structured narration.

    ``at`` may be a timestamp or an offset from ``NOON``.
    """
    entry_id = next(_ids)
    ts = NOON + at if isinstance(at, timedelta) else at
    parties = [to, "Payee", to_bank, sender, sender_name, sender_bank]
    details = [
        "0",
        "0",
        str(entry_id),
        f"REP-{entry_id:07d}",
        "some day",
        "OK",
        code,
        "APP",
    ]
    return {
        "entry_id": entry_id,
        "txn_id": entry_id,
        "account_id": account,
        "ts": ts,
        "signed_amount": amount,
        "balance": 0,
        "txn_type": "Transfer",
        "channel": "Mobile",
        "notes": f"cash {code}" if to is None else "\\|".join(parties + details),
        "wallet": "Retail Wallet",
        "internal_transfer": "No",
        "recorded_at": ts or NOON,
        **columns,
    }


def to_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table with the schema of the named input.

    Each row is either a dict or a tuple of values for the leading columns.
    """
    types = LAYOUTS[name].types
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]

    def cast(value, dtype):
        return (
            Decimal(str(value))
            if value is not None and dtype.startswith("decimal")
            else value
        )

    return pa.table(
        {
            column: pa.array(
                [cast(row.get(column), dtype) for row in records], _ARROW_TYPES[dtype]
            )
            for column, dtype in types.items()
        }
    )


def parquet(rows, name="ledger", **extra_columns) -> bytes:
    table = to_arrow_table(name, rows)
    sink = io.BytesIO()
    for column, values in extra_columns.items():
        table = table.drop_columns([column]) if column in table.column_names else table
        table = table.append_column(column, pa.array(values))
    pq.write_table(table, sink)
    return sink.getvalue()


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to ``folder``. Omitted tables are empty or use the default config."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in LAYOUTS:
        rows = tables.get(name, _DEFAULT_CONFIG_TABLES.get(name, []))
        pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


@contextmanager
def configured(spark, settings: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)
