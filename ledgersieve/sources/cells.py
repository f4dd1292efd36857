"""SQL expressions that cast a cell's text to its column type, or to null if it is invalid.

They depend on two other columns: the file's ``_format``, and ``_from_1904`` for serial dates.
"""

from __future__ import annotations

from ledgersieve.functions.literals import case_when, literal
from ledgersieve.sources.layouts import ExportStyle

_WHOLE_SECONDS_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_PLAIN_NUMBER_PATTERN = r"\A\s*[-+]?[\d.]+([eE][-+]?\d+)?\s*\z"
# Commas are treated as thousands separators only if a decimal point follows.
_GROUPED_NUMBER_PATTERN = r"\A[-+]?\d{1,3}(,\d{3})+\.\d+\z"


def cast_cell(cell: str, data_type: str, style: ExportStyle) -> str:
    if data_type == "string":
        return cell
    if data_type == "binary":
        return f"unhex({cell})"
    if data_type == "timestamp_ntz":
        return _parse_timestamp(cell, style)
    if not style.strict:
        is_grouped = (
            f"contains({cell}, ',') AND {cell} RLIKE {literal(_GROUPED_NUMBER_PATTERN)}"
        )
        cell = f"if(_format = 'csv' AND {is_grouped}, replace({cell}, ','), {cell})"
    if data_type in ("int", "bigint"):
        # Integers may be written with a decimal point or an exponent.
        as_decimal = f"try_cast({cell} AS decimal(38,18))"
        as_integer = (
            f"if({as_decimal} % 1 = 0, try_cast({as_decimal} AS {data_type}), NULL)"
        )
        return f"coalesce(try_cast({cell} AS {data_type}), {as_integer})"
    if data_type == "double":
        is_number = (
            f"_format = 'parquet' OR {cell} RLIKE {literal(_PLAIN_NUMBER_PATTERN)}"
        )
        return f"if({is_number}, try_cast({cell} AS double), NULL)"
    return f"try_cast({cell} AS {data_type})"


def _parse_timestamp(cell: str, style: ExportStyle) -> str:
    iso_timestamp = f"try_cast({cell} AS timestamp_ntz)"
    # Excel serial dates count days from the 1900 or 1904 epoch, up to the end of year 9999.
    days = f"(try_cast({cell} AS decimal(24,16)) + if(_from_1904, 1462, 0))"
    exact_cases = [
        (f"{cell} RLIKE {literal(_WHOLE_SECONDS_PATTERN)}", iso_timestamp),
        (
            f"{cell} RLIKE {literal(_PLAIN_NUMBER_PATTERN)} AND {days} >= 0 AND {days} < 2958465.99999",
            f"TIMESTAMP_NTZ '1899-12-30' + bigint(round({days} * 86400)) * INTERVAL 1 SECOND",
        ),
        (
            f"_format = 'parquet' AND endswith({cell}, 'Z')",
            f"CAST(try_cast({cell} AS timestamp) AS timestamp_ntz)",
        ),
    ]
    parse_exprs = [case_when(exact_cases)]
    if style.time_format:
        # from_csv is Spark's only format-based timestamp_ntz parser that returns null on bad input.
        options = (
            f"map('timestampNTZFormat', {literal(style.time_format)}, 'sep', '\\u001f')"
        )
        parse_exprs.append(f"from_csv({cell}, 'time timestamp_ntz', {options}).time")
    is_lenient = "_format = 'parquet'" if style.strict else "_format != 'workbook'"
    return (
        f"coalesce({', '.join(parse_exprs)}, if({is_lenient}, {iso_timestamp}, NULL))"
    )
