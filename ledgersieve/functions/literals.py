"""Helpers for building Spark SQL literals and expressions from Python values."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal

# Escape dollar signs because Spark applies ``${name}`` variable substitution inside literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: object) -> str:
    """Format a value as a SQL literal. Fractional numbers become decimals for exact comparison."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (float, Decimal)):
        return str(int(value)) if value == int(value) else f"{Decimal(str(value)):f}BD"
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError(
                f"Booking times are local and carry no zone, but got {value}"
            )
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, timedelta):
        seconds = Decimal(value // timedelta.resolution).scaleb(-6)
        return f"INTERVAL '{seconds:f}' SECOND"
    raise TypeError(f"No SQL literal for a value of type {type(value).__name__}")


def quoted(name: str) -> str:
    """Quote a column name with backticks so that special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format a Python float as a SQL double with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_in(expression: str, values: Iterable[object]) -> str:
    """Build an ``IN`` predicate that is false for a null expression or an empty list."""
    in_list = ", ".join(literal(value) for value in values)
    return (
        f"({expression} IS NOT NULL AND {expression} IN ({in_list}))"
        if in_list
        else "false"
    )


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from ``(condition, result)`` pairs; the first match wins."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def named(**expressions: str) -> list[str]:
    """Alias each expression with its keyword, for use in ``selectExpr``."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]
