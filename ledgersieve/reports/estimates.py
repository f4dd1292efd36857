"""Approximate full-ledger statistics from mergeable sketches, using bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersieve.cleaning.books import Books
from ledgersieve.functions.literals import named
from ledgersieve.functions.money import cast_total
from ledgersieve.operators.relational import join_lookup, summarize
from ledgersieve.operators.staging import stage_with_metrics

# 2^14 registers give a standard error of 0.8%. Ids are hashed because the HyperLogLog sketch
# ignores empty strings.
_ACCOUNT_SKETCH = "hll_sketch_agg(xxhash64(account_id), 14)"

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 10_000
_DOUBLE_CENT_PRECISION_LIMIT = 10**13


def estimate_senders_per_receiver(books: Books) -> DataFrame:
    """Return the exact payment count and approximate distinct sender count per receiver."""
    payments = books.entries(["account_id", "receiver_account", "is_out"]).where(
        "is_out AND account_id IS NOT NULL AND receiver_account IS NOT NULL"
    )
    return summarize(
        payments,
        ["receiver_account"],
        txn_count="count(1)",
        approx_senders=f"hll_sketch_estimate({_ACCOUNT_SKETCH})",
    )


def estimate_amount_quantiles(books: Books) -> DataFrame:
    """Return approximate percentiles of successful entry amounts per tier and category."""
    keys = ["tier", "category"]
    entries = books.entries([*keys, "status", "amount"])
    entries = entries.where("status = 'successful' AND amount IS NOT NULL")
    quantile_array = _approx_quantile_expr(
        "amount", f"array{tuple(_QUANTILES.values())}"
    )
    quantile_exprs = {
        name: cast_total(f"{quantile_array}[{i}]") for i, name in enumerate(_QUANTILES)
    }
    estimates, metrics = stage_with_metrics(
        summarize(entries, keys, txn_count="count(1)", **quantile_exprs),
        blurred=f"count_if(greatest({', '.join(_QUANTILES)}) >= {_DOUBLE_CENT_PRECISION_LIMIT})",
    )
    if metrics["blurred"]:
        # The sketch uses doubles, which lose cent precision on large amounts. Residuals from the
        # first estimate are small enough to keep it.
        corrected_exprs = {
            name: f"max({name}) + {cast_total(_approx_quantile_expr(f'amount - {name}', str(share)))}"
            for name, share in _QUANTILES.items()
        }
        with_estimates = join_lookup(
            entries, estimates.drop("txn_count"), keys, nulls_match=True
        )
        estimates = summarize(
            with_estimates, keys, txn_count="count(1)", **corrected_exprs
        )
    decimal_casts = {name: f"CAST({name} AS decimal(18,2))" for name in _QUANTILES}
    return estimates.selectExpr(*keys, "txn_count", *named(**decimal_casts))


def estimate_active_accounts(books: Books) -> DataFrame:
    """Return the trailing 7-day entry count and approximate distinct accounts per booking date."""
    entries = books.entries(["account_id", "txn_date"])
    daily_sketches = summarize(
        entries.where("account_id IS NOT NULL AND txn_date IS NOT NULL"),
        ["txn_date"],
        entries="count(1)",
        sketch=_ACCOUNT_SKETCH,
    )
    exploded = daily_sketches.selectExpr(
        "entries",
        "sketch",
        "posexplode(sequence(txn_date, txn_date + 6)) AS (age, txn_date)",
    )
    rolling_totals = summarize(
        exploded,
        ["txn_date"],
        week_entries="sum(entries)",
        approx_accounts="hll_sketch_estimate(hll_union_agg(sketch))",
        has_entries="min(age) = 0",
    )
    return rolling_totals.where("has_entries").drop("has_entries")


def _approx_quantile_expr(amount_expr: str, share: str) -> str:
    return f"percentile_approx(double({amount_expr}), {share}, {_PERCENTILE_ACCURACY})"
