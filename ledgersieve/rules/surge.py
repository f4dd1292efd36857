"""Rule that detects days on which an account's outflows far exceed its historical baseline.

Daily counts are small integers and often fall exactly on a threshold. To avoid rounding errors,
comparisons are cross-multiplied over integers (counts and cents), with no division or square roots.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from ledgersieve.cleaning.account_days import ACCOUNT_DAY
from ledgersieve.cleaning.books import aggregate_daily_outflows
from ledgersieve.functions import wide
from ledgersieve.functions.literals import named
from ledgersieve.functions.times import TICK
from ledgersieve.operators.key_filter import KeyBloomFilter
from ledgersieve.operators.relational import extend, join_lookup, summarize
from ledgersieve.operators.staging import stage
from ledgersieve.rules.base import PatternRule, Scope
from ledgersieve.settings import Period

METHODS = ("hybrid", "multiplier", "zscore", "percentile")

# Scale factor that converts each daily metric to an integer.
_UNIT_SCALES = {"count": 1, "value": 100}


@dataclass(frozen=True)
class TransactionSurge(PatternRule):
    """Flag days on which both payment count and value far exceed the account's baseline.

    The baseline is computed from the account's active days before the period. ``method`` selects
    the threshold: above ``multiplier`` times the mean, a z-score of at least ``min_z``, at least
    the ``quantile``, or (``hybrid``) the first two together. An account without history has a
    baseline of zero, and a standard deviation of zero is treated as one. All of the day's outflows
    are flagged, including reversed ones.
    """

    name = "transaction_surge"
    flag = "flag_txn_surge"
    reads = ("category", "is_out", "txn_date")
    evidence = ("day_count", "day_value")
    considers = "category = 'Outflow'"
    uses_span = uses_history = True

    method: str = "hybrid"
    baseline_days: int = 90
    multiplier: Decimal = Decimal(10)
    min_z: Decimal = Decimal(4)
    quantile: Decimal = Decimal("0.99")
    above_value: Decimal = Decimal(10_000)

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(
                f"Unknown surge method {self.method!r}; choose from {METHODS}"
            )
        if self.min_z < 0 or not 0 <= self.quantile <= 1:
            raise ValueError(
                "min_z must not be negative, and quantile must be from 0 to 1"
            )

    def find(self, candidates: DataFrame, scope: Scope) -> DataFrame:
        checks = {
            "multiplier": [self._is_multiple],
            "zscore": [self._is_outlier],
            "percentile": [self._reaches_quantile],
            "hybrid": [self._is_multiple, self._is_outlier],
        }[self.method]
        daily = _scale_to_integers(aggregate_daily_outflows(candidates.where("is_out")))
        daily = daily.where(self.sql("day_value > {above_value}"))
        account_filter = None
        if self.method == "hybrid":
            # With history, the mean count is at least one, so a surge must exceed the multiplier.
            # Without history, the z-score equals the count. So most accounts need no baseline.
            daily = stage(
                daily.where(
                    self.sql("day_count > {multiplier} OR day_count >= {min_z}")
                )
            )
            account_filter = KeyBloomFilter(daily.select("account_id"))
            candidates, _ = KeyBloomFilter(daily.select(*ACCOUNT_DAY)).split(candidates)
        is_surge = " AND ".join(
            f"({check(metric)})" for check in checks for metric in _UNIT_SCALES
        )
        with_baseline = join_lookup(
            daily, self._habits(scope, account_filter), ["account_id"]
        )
        surge_days = with_baseline.where(is_surge).select(*ACCOUNT_DAY, *self.evidence)
        return join_lookup(candidates, surge_days, ACCOUNT_DAY, "inner")

    @property
    def reach(self) -> timedelta:
        """Maximum lookback of the baseline from the start of a period."""
        return timedelta(days=self.baseline_days + 1)

    def baseline(self, scope: Scope) -> DataFrame:
        """Return each account's mean, standard deviation and quantile of daily count and value."""
        denominator = _to_fraction(self.quantile).denominator
        label = f"p{self.quantile * 100:.0f}"
        stats = {}
        for metric, scale in _UNIT_SCALES.items():
            stats[f"mean_{metric}"] = f"double(sum_{metric}) / active_days / {scale}"
            stats[f"std_{metric}"] = (
                f"if(varies_{metric}, deviation_{metric} / {scale}, 0)"
            )
            stats[f"{label}_{metric}"] = (
                f"double({self._scaled_quantile(metric)}) / {denominator * scale}"
            )
        return self._habits(scope).selectExpr(
            "account_id", "active_days", *named(**stats)
        )

    def _habits(
        self, scope: Scope, account_filter: KeyBloomFilter | None = None
    ) -> DataFrame:
        span = scope.span
        if span is None:
            baseline_period = Period(scope.period.start, scope.period.start - TICK)
        else:
            lookback_days = self.baseline_days + max((span.end - span.start).days, 1)
            baseline_period = Period(
                span.end - timedelta(days=lookback_days), span.start - TICK
            )
        daily = _scale_to_integers(
            scope.books.daily_outflows(baseline_period, account_filter)
        )
        aggs = {"active_days": "count(1)"}
        for metric in _UNIT_SCALES:
            square = _exact_product_expr(f"whole_{metric}", f"whole_{metric}")
            aggs[f"sum_{metric}"] = f"sum(whole_{metric})"
            aggs[f"squares_{metric}"] = (
                f"if(count({square}) = count(1), try_sum({square}), NULL)"
            )
            aggs[f"varies_{metric}"] = f"min(whole_{metric}) != max(whole_{metric})"
            aggs[f"deviation_{metric}"] = f"stddev_samp(whole_{metric})"
            # The array is bounded at one element per baseline day, regardless of account volume.
            aggs[f"sorted_{metric}"] = f"sort_array(collect_list(whole_{metric}))"
        return summarize(daily, ["account_id"], **aggs)

    def _is_multiple(self, metric: str) -> str:
        factor = _to_fraction(self.multiplier)
        return (
            f"whole_{metric} * coalesce(active_days, 1) * {factor.denominator}"
            f" > coalesce(sum_{metric}, 0) * {factor.numerator}"
        )

    def _is_outlier(self, metric: str) -> str:
        z = _to_fraction(self.min_z)
        n = "coalesce(active_days, 1)"
        scaled_diff = f"(whole_{metric} * {n} - coalesce(sum_{metric}, 0))"
        scaled_variance = f"({_exact_product_expr(f'squares_{metric}', n)} - {_exact_product_expr(f'sum_{metric}', f'sum_{metric}')})"
        decimal_check = (
            f"{_exact_product_expr(scaled_diff, scaled_diff, f'{n} - 1', z.denominator**2)}"
            f" >= {_exact_product_expr(scaled_variance, n, z.numerator**2)}"
        )
        # Equivalent but much slower fallback for days on which a square overflows 38 digits.
        wide_check = wide.wide_gte(
            wide.wide_add(
                _wide_product_expr(
                    scaled_diff, scaled_diff, f"{n} - 1", z.denominator**2
                ),
                _wide_product_expr(f"sum_{metric}", f"sum_{metric}", n, z.numerator**2),
            ),
            wide.wide_product(
                wide.wide_sum_of_squares(f"sorted_{metric}"),
                _wide_product_expr(n, n, z.numerator**2),
            ),
        )
        zscore_check = f"{scaled_diff} >= 0 AND coalesce({decimal_check}, {wide_check})"
        zero_variance_check = f"{scaled_diff} * {z.denominator} >= {n} * {z.numerator * _UNIT_SCALES[metric]}"
        return f"if(varies_{metric}, {zscore_check}, {zero_variance_check})"

    def _reaches_quantile(self, metric: str) -> str:
        denominator = _to_fraction(self.quantile).denominator
        return f"whole_{metric} * {denominator} >= coalesce({self._scaled_quantile(metric)}, 0)"

    def _scaled_quantile(self, metric: str) -> str:
        """Return SQL for the linearly interpolated quantile, scaled by ``quantile``'s denominator."""
        q = _to_fraction(self.quantile)
        position = f"((active_days - 1) * {q.numerator})"
        index = f"int({position} div {q.denominator})"
        lower = f"get(sorted_{metric}, {index})"
        step = f"coalesce(get(sorted_{metric}, {index} + 1) - {lower}, 0)"
        return f"({lower} * {q.denominator} + {step} * ({position} % {q.denominator}))"


def _scale_to_integers(daily: DataFrame) -> DataFrame:
    exprs = {
        f"whole_{metric}": f"CAST(day_{metric} * {scale} AS decimal(30,0))"
        for metric, scale in _UNIT_SCALES.items()
    }
    return extend(daily, **exprs)


def _to_fraction(number: Decimal | float) -> Fraction:
    return Fraction(str(number))


def _exact_product_expr(*factors: str | int) -> str:
    """Return SQL for the exact product, which evaluates to null on overflow."""
    return reduce(lambda left, right: f"try_multiply({left}, {right})", factors)


def _wide_product_expr(*factors: str | int) -> str:
    return wide.wide_product(*map(wide.of, factors))
