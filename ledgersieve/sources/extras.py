"""Helpers for undeclared (extra) export columns, which rules ignore but reports include.

A header can be any string and may collide with a standard report column. Within a job, each extra
column is therefore named after its hex-encoded header and data type.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from ledgersieve.functions.literals import literal, quoted

_PREFIX = "_extra_"
# Column metadata key that stores the original header.
_HEADER_METADATA_KEY = "export_header"
_VALUE_TYPES = {
    "text_value": "string",
    "number_value": "double",
    "time_value": "timestamp_ntz",
}


def encode_column_name(header: str, data_type: str) -> str:
    return f"{_PREFIX}{header.encode().hex()}_{data_type.encode().hex()}"


def filter_extra_columns(columns: Iterable[str]) -> list[str]:
    return [column for column in columns if column.startswith(_PREFIX)]


def sort_by_header(columns: Iterable[str]) -> list[str]:
    """Return the extra columns sorted by header, then by data type."""
    return sorted(filter_extra_columns(columns), key=lambda column: column.split("_"))


def rename_to_headers(df: DataFrame) -> DataFrame:
    """Rename extra columns to their original headers, adding a numeric suffix on collision."""
    extra_columns = filter_extra_columns(df.columns)
    if not extra_columns:
        return df
    used_names = {column.lower() for column in df.columns} | {"run_date"}
    renamed_columns = {}
    for column in extra_columns:
        header = bytes.fromhex(column.removeprefix(_PREFIX).partition("_")[0]).decode()
        candidates = chain([header], (f"{header} ({suffix})" for suffix in count(2)))
        name = next(name for name in candidates if name.lower() not in used_names)
        used_names.add(name.lower())
        renamed_columns[column] = F.col(column).alias(
            name, metadata={_HEADER_METADATA_KEY: header}
        )
    return df.select(*(renamed_columns.get(column, column) for column in df.columns))


def restore_encoded_names(df: DataFrame) -> DataFrame:
    """Undo ``rename_to_headers`` so that a stored table can be used in another job."""
    encoded_names = {
        field.name: encode_column_name(
            field.metadata[_HEADER_METADATA_KEY], field.dataType.simpleString()
        )
        for field in _get_extra_fields(df)
    }
    return df.toDF(*(encoded_names.get(column, column) for column in df.columns))


def drop_extra_columns(report_df: DataFrame) -> DataFrame:
    """Return the report with only its standard columns."""
    extra_names = {field.name for field in _get_extra_fields(report_df)}
    return report_df.select(
        *(quoted(column) for column in report_df.columns if column not in extra_names)
    )


def get_extra_column(report_df: DataFrame, header: str, data_type: str) -> Column:
    """Return an extra column cast to ``data_type``, or null if it is missing or the cast fails."""
    fields = (
        field
        for field in _get_extra_fields(report_df)
        if field.metadata[_HEADER_METADATA_KEY] == header
    )
    cast_columns = (
        F.col(quoted(field.name)).cast("string").try_cast(data_type) for field in fields
    )
    return F.coalesce(*cast_columns, F.lit(None).cast(data_type)).alias(header)


def unpivot_extras(
    report_df: DataFrame, key: str, *passthrough_columns: str
) -> DataFrame:
    """Unpivot extra columns into rows of ``column_name`` and a text, number or time value.

    A report row with no extra values produces a single row in which these columns are null.
    """

    def build_struct(header: str | None, target_field: str | None, value: str) -> str:
        value_exprs = (
            f"CAST({value if name == target_field else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in _VALUE_TYPES.items()
        )
        fields = ", ".join([f"string({literal(header)}) AS column_name", *value_exprs])
        return f"if({value} IS NULL, NULL, struct({fields}))"

    structs = [build_struct(None, None, "NULL")]
    for field in _get_extra_fields(report_df):
        header, data_type = field.metadata[_HEADER_METADATA_KEY], field.dataType
        is_temporal = isinstance(data_type, (DateType, TimestampType, TimestampNTZType))
        target_field = (
            "number_value" if isinstance(data_type, NumericType) else "text_value"
        )
        column = encode_column_name(header, data_type.simpleString())
        structs.append(
            build_struct(header, "time_value" if is_temporal else target_field, column)
        )
    unpivot_expr = f"inline_outer(array_compact(array({', '.join(structs)})))"
    return restore_encoded_names(report_df).selectExpr(
        key, unpivot_expr, *passthrough_columns
    )


def _get_extra_fields(df: DataFrame) -> list[StructField]:
    return [field for field in df.schema if _HEADER_METADATA_KEY in field.metadata]
