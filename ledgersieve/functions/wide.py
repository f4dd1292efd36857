"""Exact sums, products and comparisons of whole numbers beyond the 38 digits of a decimal.

A wide number is an array of coefficients of the powers of a million, lowest first. Nothing is
carried until two are compared, which leaves room for products of five factors.
"""

from __future__ import annotations

from functools import reduce

_COEFFICIENT = "decimal(38,0)"
_ZERO = f"CAST(array() AS array<{_COEFFICIENT}>)"


def of(whole: str | int) -> str:
    """The absolute value of a whole number as a wide one."""
    groups = f"regexp_extract_all(reverse(string({whole})), '[0-9]{{1,6}}', 0)"
    return f"transform({groups}, digits -> CAST(reverse(digits) AS {_COEFFICIENT}))"


def wide_add(left: str, right: str) -> str:
    return _combine_elementwise(left, "+", right)


def wide_product(*factors: str) -> str:
    return reduce(_times, factors)


def wide_sum_of_squares(wholes: str) -> str:
    """The wide sum of the squares of an array of whole numbers."""
    added = wide_add("squares", wide_product(of("whole"), of("whole")))
    return f"aggregate({wholes}, {_ZERO}, (squares, whole) -> {added})"


def wide_gte(left: str, right: str) -> str:
    """Whether the left is no less than the right, so that their difference borrows nothing."""
    carried = f"CAST(floor((carry + gap) / 1000000) AS {_COEFFICIENT})"
    gaps = _combine_elementwise(left, "-", right)
    return (
        f"aggregate({gaps}, CAST(0 AS {_COEFFICIENT}), (carry, gap) -> {carried}) >= 0"
    )


def _times(left: str, right: str) -> str:
    added = wide_add(
        "array_prepend(higher, 0)", f"transform({left}, place -> place * factor)"
    )
    return f"aggregate(reverse({right}), {_ZERO}, (higher, factor) -> {added})"


def _combine_elementwise(left: str, operator: str, right: str) -> str:
    return (
        f"zip_with({left}, {right}, (l, r) -> coalesce(l, 0) {operator} coalesce(r, 0))"
    )
