"""Filter to entries with a match close in both time and amount, without a pairwise join.

Amounts are bucketed into bands narrow enough that an entry's target range includes at least one end
of every band it overlaps. If a band contains any match within the time frame, its minimum or
maximum amount is therefore also a match, so only those two need to be checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from ledgersieve.functions.literals import literal
from ledgersieve.functions.money import band, bands_between
from ledgersieve.functions.times import WindowFrame
from ledgersieve.operators.ordered import add_frame_min_max


def filter_with_smaller_match(
    entries: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    frame: WindowFrame,
    ratio: Decimal,
    at_most: int | None = None,
) -> DataFrame:
    """Keep entries whose frame has a candidate worth ``ratio`` to 1 times their ``amount``."""
    bands_expr = bands_between(f"amount * {literal(ratio)}", "amount", ratio)
    match_template = "{0} BETWEEN " + f"amount * {literal(ratio)} AND amount"
    return _filter_with_match(
        entries, candidates, keys, frame, ratio, bands_expr, match_template, at_most
    )


def filter_with_larger_match(
    entries: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    frame: WindowFrame,
    ratio: Decimal,
    at_most: int | None = None,
) -> DataFrame:
    """Keep entries whose ``amount`` is ``ratio`` to 1 times that of a candidate in their frame."""
    bands_expr = bands_between("amount", f"amount / {literal(ratio)}", ratio)
    match_template = "amount BETWEEN {0} * " + literal(ratio) + " AND {0}"
    return _filter_with_match(
        entries, candidates, keys, frame, ratio, bands_expr, match_template, at_most
    )


def _filter_with_match(
    entries: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    frame: WindowFrame,
    ratio: Decimal,
    bands_expr: str,
    match_template: str,
    at_most: int | None,
) -> DataFrame:
    probes_df = entries.selectExpr("*", f"explode({bands_expr}) AS band")
    values_df = candidates.selectExpr(
        *keys, "ts", "amount AS value", f"{band('amount', ratio)} AS band"
    )
    min_max_df = add_frame_min_max(
        probes_df, values_df, [*keys, "band"], frame, at_most
    )
    matched_df = min_max_df.where(
        f"{match_template.format('lowest')} OR {match_template.format('highest')}"
    )
    return matched_df.selectExpr(*entries.columns).distinct()
