"""Schema definitions for all inputs, with mappings from export headers to column names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import TypeVar

Place = TypeVar("Place")

# For each declared type, the other source types that can be cast to it.
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_CONVERTIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "string": _INTEGER_TYPES,
    "decimal": (*_INTEGER_TYPES, "double"),
    "double": (*_INTEGER_TYPES, "float", "decimal"),
    "timestamp_ntz": ("timestamp", "date"),
}


class InputError(ValueError):
    """Raised when an input does not have the required columns or types."""


@dataclass(frozen=True)
class ExportStyle:
    """Format options for parsing export files.

    Attributes:
        time_format: A pattern such as ``dd/MM/yyyy HH:mm`` for parsing non-ISO timestamps.
        line_breaks: Whether CSV fields may contain line breaks. If not, large files are split
            without first scanning their quote state.
        strict: Whether to accept only the core banking system's exact export format. In strict
            mode, records without a key are rejected, quoted empty fields are null, partition
            folders such as ``wallet=Savings`` do not become columns, and CSV fields may not use
            thousands separators or alternative ISO timestamp formats. Parquet files are fully
            scanned once, so that corrupt data in a file with a valid footer is reported instead
            of failing the job.
    """

    time_format: str = ""
    line_breaks: bool = True
    strict: bool = False


@dataclass(frozen=True)
class Layout:
    """The schema and header mapping of one input table.

    Attributes:
        name: The input's name.
        types: Spark types by column name, with the key column first.
        optional: Columns that are filled with nulls if missing from the input.
        headers: Mapping from export header to column name.
        carried: User-defined passthrough string columns, shown in reports but unused by rules.
        accepts_names: Whether to fall back to a column's name when its export header is missing.
        keeps_extras: Whether to also keep columns with unmapped headers.
        style: Format options for the input's CSV files and workbooks.
    """

    name: str
    types: Mapping[str, str]
    optional: tuple[str, ...] = ()
    headers: Mapping[str, str] = field(default_factory=dict)
    carried: tuple[str, ...] = ()
    accepts_names: bool = True
    keeps_extras: bool = False
    style: ExportStyle = ExportStyle()

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    @property
    def key(self) -> str:
        return next(iter(self.types))

    @property
    def exported(self) -> list[str]:
        """The columns that an export is expected to have."""
        mapped = set(self.headers.values())
        return [
            column
            for column in self.types
            if column in mapped or column not in self.optional
        ]

    def accepts(self, column: str, stored: str) -> bool:
        """Return whether a column can be cast directly from type ``stored`` to its declared type."""
        actual, expected = (
            dtype.partition("(")[0] for dtype in (stored, self.types[column])
        )
        return (
            actual in (expected, "void", *_CONVERTIBLE_TYPES.get(expected, ()))
            or column in self.carried
        )

    def places(self, header_row: Mapping[Place, str]) -> dict[str, Place]:
        """Map each column to the position of its first export header, falling back to its name."""
        columns_by_name = {
            column: column for column in self.types if self.accepts_names
        }
        positions = {}
        for column_by_header in (self.headers, columns_by_name):
            for position, header in header_row.items():
                if column_by_header.get(header) in self.types:
                    positions.setdefault(column_by_header[header], position)
        return positions

    def extra_places(self, header_row: Mapping[Place, str]) -> dict[str, Place]:
        """Map each extra header to the position of its first occurrence in the header row."""
        mapped = set(self.places(header_row).values())
        positions = {}
        for position, header in header_row.items():
            if (
                self.keeps_extras
                and header
                and header not in self.headers
                and position not in mapped
            ):
                positions.setdefault(header, position)
        return positions

    def with_headers(self, headers: Mapping[str, str]) -> Layout:
        unknown = sorted(set(headers.values()) - set(self.types))
        if unknown:
            raise InputError(f"{self.name} has no column {', '.join(unknown)}")
        return replace(self, headers={**self.headers, **headers})

    def carrying(self, headers: Mapping[str, str]) -> Layout:
        """Return a copy with passthrough string columns, given as a header-to-column mapping."""
        passthrough = tuple(dict.fromkeys(headers.values()))
        for column in passthrough:
            if column in self.types or not re.fullmatch(r"[a-z][a-z0-9_]*", column):
                raise InputError(
                    f"{column!r} is no usable name for a new column of {self.name}"
                )
        types = {**self.types, **dict.fromkeys(passthrough, "string")}
        extended = replace(
            self, types=types, optional=self.optional + passthrough, carried=passthrough
        )
        return extended.with_headers(headers)

    def without(self, column: str) -> Layout:
        return replace(
            self, types={c: dtype for c, dtype in self.types.items() if c != column}
        )

    def require(self, columns: Iterable[str]) -> None:
        """Raise ``InputError`` if any required column is missing from ``columns``."""
        present_or_optional = {*columns, *self.optional}
        missing = [column for column in self.types if column not in present_or_optional]
        if missing:
            raise InputError(
                f"{self.name} lacks the required columns {', '.join(missing)}"
            )


MONEY_TYPE = "decimal(18,2)"

LEDGER = Layout(
    "ledger",
    {
        "entry_id": "bigint",
        "txn_id": "bigint",
        "account_id": "string",
        "ts": "timestamp_ntz",
        "signed_amount": MONEY_TYPE,
        "balance": MONEY_TYPE,
        "txn_type": "string",
        "channel": "string",
        "notes": "string",
        "wallet": "string",
        "internal_transfer": "string",
        "recorded_at": "timestamp_ntz",
    },
    optional=("internal_transfer", "recorded_at"),
    # Column headers of the core banking system's ledger export.
    headers={
        "Entry ID": "entry_id",
        "Transaction ID": "txn_id",
        "Account ID (Transaction)": "account_id",
        "Booking Date (Entry Date)": "ts",
        "Amount (Transaction)": "signed_amount",
        "Total Balance (Transaction)": "balance",
        "Type (Transaction)": "txn_type",
        "Channel (Transaction)": "channel",
        "Notes (Transaction)": "notes",
        "GL Account Name": "wallet",
        "Internal Transfer (Transaction)": "internal_transfer",
    },
)
LOANS = Layout(
    "loans",
    {"txn_id": "bigint", "loan_category": "string"},
    headers={"CoreTransactionId": "txn_id", "category": "loan_category"},
)
SIGNUPS = Layout(
    "signups",
    {
        "account_id": "string",
        "created_at": "timestamp_ntz",
        "account_name": "string",
        "balance": MONEY_TYPE,
        "last_modified": "timestamp_ntz",
        "account_state": "string",
        "account_officer": "string",
    },
    optional=(
        "account_name",
        "balance",
        "last_modified",
        "account_state",
        "account_officer",
    ),
    # Column headers of the core banking system's account list.
    headers={
        "Account ID": "account_id",
        "Created": "created_at",
        "Account": "account_name",
        "Balance": "balance",
        "Last Modified": "last_modified",
        "Account State": "account_state",
        "Account Officer": "account_officer",
    },
)
ACCOUNT_INFO = Layout(
    "account_info",
    {"account_id": "string", "tier": "int", "business_line": "string", "bvn": "string"},
    headers={
        "CoreAccountID": "account_id",
        "Tier": "tier",
        "BusinessLine": "business_line",
        "BVN": "bvn",
    },
)
CATALOGUE = Layout(
    "catalogue",
    {"flag_name": "string", "weight": "double", "description": "string"},
    optional=("description",),
    headers={
        "Flag Name": "flag_name",
        "Weight": "weight",
        "Description": "description",
    },
)
OWN_ACCOUNTS = Layout("own_accounts", {"account_id": "string"})
WALLET_LIMITS = Layout("wallet_limits", {"wallet": "string", "txn_limit": MONEY_TYPE})
LEDGER_WORKBOOKS = Layout(
    "ledger_workbooks", {"file_path": "string", "content": "binary"}
)
EXPORT_FILES = Layout("export_files", LEDGER_WORKBOOKS.types)
CASE_OUTCOMES = Layout(
    "case_outcomes",
    {"account_id": "string", "closed_at": "timestamp_ntz", "confirmed": "boolean"},
)

LAYOUTS = {
    layout.name: layout
    for layout in (
        LEDGER,
        LOANS,
        SIGNUPS,
        ACCOUNT_INFO,
        CATALOGUE,
        OWN_ACCOUNTS,
        WALLET_LIMITS,
        LEDGER_WORKBOOKS,
        EXPORT_FILES,
        CASE_OUTCOMES,
    )
}
