"""Flag bitmask encoding and SQL expressions for weighted risk scores and risk levels."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgersieve.functions.literals import double, case_when, literal
from ledgersieve.operators.relational import collect_bounded
from ledgersieve.sources.layouts import InputError

# Minimum score for each risk level above "Low".
LEVEL_THRESHOLDS = {"Critical": 30, "High": 10, "Medium": 5}
LEVELS = (*LEVEL_THRESHOLDS, "Low")
# Accounts at or above this score are queued for review.
REVIEW_SCORE = LEVEL_THRESHOLDS["High"]

# Weights are inlined as literals in the query plan, so the catalogue size is capped.
_MAX_CATALOGUE_ROWS = 10_000


@dataclass(frozen=True)
class FlagBitmask:
    """Flag names in bit order, with SQL expression builders for the bitmask.

    Flags stay packed in a single ``flag_bits`` column until a report expands them. This keeps
    shuffled rows narrow, and rolling entries up to accounts or persons is a single ``bit_or``.
    """

    names: tuple[str, ...]

    def __post_init__(self) -> None:
        if not 0 < len(self.names) < 64 or len(set(self.names)) < len(self.names):
            raise ValueError(
                "A screening needs from 1 to 63 rules, each with a flag of its own"
            )

    def bit(self, name: str) -> str:
        return f"{1 << self.names.index(name)}L"

    def is_raised(self, name: str, bitmask: str = "flag_bits") -> str:
        return f"(({bitmask}) & {self.bit(name)} != 0)"

    def value(self, name: str, bitmask: str = "flag_bits") -> str:
        """Return a SQL expression for the flag's value as 0 or 1."""
        return f"getbit({bitmask}, {self.names.index(name)})"

    def raised(self, bitmask: str = "flag_bits") -> str:
        """Return a SQL expression for the names of the set flags as a sorted array."""
        return f"array_compact(array({self._names_or_nulls(bitmask)}))"

    def listed(self, bitmask: str = "flag_bits") -> str:
        """Return a SQL expression for the names of the set flags, sorted and comma-separated."""
        return f"concat_ws(',', {self._names_or_nulls(bitmask)})"

    def _names_or_nulls(self, bitmask: str) -> str:
        names = sorted(self.names)
        return ", ".join(
            f"if({self.is_raised(name, bitmask)}, {literal(name)}, NULL)"
            for name in names
        )


@dataclass(frozen=True)
class Weights:
    """Catalogue weights keyed by flag name."""

    by_flag: Mapping[str, float]

    @classmethod
    def of(cls, catalogue_df: DataFrame) -> Weights:
        """Load weights from the catalogue, treating null weights as 0.

        Raises:
            InputError: If a flag name is duplicated, which would make its weight ambiguous.
        """
        weights_df = (
            catalogue_df.where("flag_name IS NOT NULL")
            .select("flag_name", "weight")
            .fillna(0)
        )
        rows = collect_bounded(weights_df, _MAX_CATALOGUE_ROWS, "catalogue")
        duplicates = sorted(
            name for name, n in Counter(name for name, _ in rows).items() if n > 1
        )
        if duplicates:
            raise InputError(
                f"The catalogue repeats the flag names {', '.join(duplicates)}"
            )
        return cls(dict(rows))

    @property
    def total(self) -> float:
        return math.fsum(self.by_flag.values())

    def without(self, name: str) -> Weights:
        return Weights(
            {flag: weight for flag, weight in self.by_flag.items() if flag != name}
        )

    def score(self, flags: FlagBitmask, bitmask: str = "flag_bits") -> str:
        """Return a SQL expression for the set flags' percentage of the total weight.

        The expression evaluates to null if the weights sum to 0.
        """
        weights = {name: double(self.by_flag.get(name, 0)) for name in flags.names}
        return weighted_score_expr(flags, weights, double(self.total), bitmask)


def weighted_score_expr(
    flags: FlagBitmask, weights: Mapping[str, str], divisor: str, bitmask: str
) -> str:
    """Build the risk score expression from SQL expressions for the weights and divisor."""
    # Avoid FlagBitmask.value here: if other columns use the same expressions, Catalyst would
    # infer a constraint for every subset of them and never finish planning.
    weight_sum = " + ".join(
        f"if({flags.is_raised(n, bitmask)}, {weights[n]}, 0)" for n in flags.names
    )
    return f"(try_divide({weight_sum}, {divisor}) * 100)"


def risk_level(score: str = "risk_score") -> str:
    branches = (
        (f"{score} >= {cutoff}", literal(level))
        for level, cutoff in LEVEL_THRESHOLDS.items()
    )
    return case_when(branches, "'Low'")


def level_rank_expr(score: str) -> str:
    """Return a SQL expression for the risk level's ordinal rank, starting at 0 for "Low"."""
    return " + ".join(
        f"if({score} >= {cutoff}, 1, 0)" for cutoff in LEVEL_THRESHOLDS.values()
    )
