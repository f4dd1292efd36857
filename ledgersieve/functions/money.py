"""Sum and bucket monetary amounts. Totals use decimals, so they do not depend on row order."""

from __future__ import annotations

import math
from decimal import Decimal

from ledgersieve.functions.literals import double


def cast_total(amount: str) -> str:
    return f"CAST({amount} AS decimal(28,2))"


def total(amount: str = "amount", where: str = "true") -> str:
    """Sum the amounts that match a condition, returning 0 if none match."""
    return cast_total(f"coalesce(sum(if({where}, {amount}, NULL)), 0)")


def band(amount: str, ratio: Decimal) -> str:
    """Bucket amounts into ascending bands so that any two in a band are within ``ratio``.

    Zero is never within a positive ratio of another amount, so it gets its own band (null on the
    logarithmic scale).
    """
    if ratio == 0:
        return "0L"
    if ratio == 1:
        return f"bigint(({amount}) * 100)"
    # Narrow the bands slightly so the ratio bound holds despite rounding error in the logarithms.
    return f"floor(ln({amount}) / {double(-0.999 * math.log(ratio))})"


def bands_between(low: str, high: str, ratio: Decimal) -> str:
    """Return an array of all bands that overlap the amount range from ``low`` to ``high``."""
    return f"coalesce(sequence({band(low, ratio)}, {band(high, ratio)}), array(NULL))"
