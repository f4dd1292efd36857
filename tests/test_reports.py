"""Tests for risk scores, threshold sweeps and approximate aggregates."""

from itertools import product

import pytest

from ledgersieve import rules
from ledgersieve.reports import queries
from ledgersieve.reports.scoring import FlagBitmask, Weights, risk_level
from ledgersieve.sources.layouts import InputError
from tests.expected import SqlOracle
from tests.rows import entry, write_tables


def scores(spark, weights, bitmasks):
    score_expr = Weights(weights).score(FlagBitmask(("a", "b", "c")))
    flags_df = spark.sql(f"SELECT explode(array{tuple(bitmasks)}) AS flag_bits")
    return flags_df.selectExpr(f"{score_expr} AS risk_score", risk_level()).collect()


def test_risk_level_lower_bounds_are_inclusive(spark):
    actual = scores(
        spark, {"a": 5, "b": 5, "c": 20, "never raised": 70}, [0b0, 0b1, 0b11, 0b111]
    )
    assert actual == [(0, "Low"), (5, "Medium"), (10, "High"), (30, "Critical")]


def test_score_is_null_when_total_weight_is_zero(spark):
    assert scores(spark, {"a": 0}, [0b0, 0b111]) == [(None, "Low")] * 2


def test_duplicate_flag_name_is_rejected(spark):
    weights_df = spark.sql(
        "VALUES ('a', 1D), ('b', NULL), ('a', 1D) AS t(flag_name, weight)"
    )
    with pytest.raises(InputError, match="repeats the flag names a"):
        Weights.of(weights_df)


def test_threshold_sweep_rejects_unknown_threshold(spark, dense):
    with pytest.raises(ValueError, match="odd_hour.colour"):
        queries.threshold_sweep(spark, dense.folder, {"odd_hour": "colour"})


def test_approx_receiver_senders(spark, sample):
    sql = """SELECT receiver_account, count(*) AS n, count(DISTINCT account_id) AS senders
        FROM marked_transactions
        WHERE is_out AND account_id IS NOT NULL AND receiver_account IS NOT NULL
        GROUP BY ALL ORDER BY 1"""
    exact = sample.query(sql, "marked_transactions").to_pylist()
    estimates = sorted(queries.approx_receiver_senders(spark, sample.folder).collect())
    assert estimates == [
        (r["receiver_account"], r["n"], pytest.approx(r["senders"], rel=0.05))
        for r in exact
    ]


def test_approx_weekly_active_accounts(spark, sample):
    sql = """WITH entries AS (SELECT * FROM clean_ledger WHERE account_id IS NOT NULL)
        SELECT day, count(*) AS n, count(DISTINCT account_id) AS accounts
        FROM (SELECT DISTINCT txn_date AS day FROM entries)
        JOIN entries ON txn_date BETWEEN day - 6 AND day GROUP BY ALL ORDER BY 1"""
    exact = sample.query(sql, "clean_ledger").to_pylist()
    estimates = sorted(
        queries.approx_weekly_active_accounts(spark, sample.folder).collect()
    )
    assert estimates == [
        (r["day"], r["n"], pytest.approx(r["accounts"], rel=0.05)) for r in exact
    ]


def assert_quantiles_are_close(spark, oracle):
    sql = """SELECT tier, category, list(amount ORDER BY amount) AS amounts FROM load_transactions
        WHERE status = 'successful' AND amount IS NOT NULL GROUP BY ALL"""
    groups = oracle.query(sql, "load_transactions").to_pylist()
    amounts_by_group = {
        (group["tier"], group["category"]): group["amounts"] for group in groups
    }
    estimates = queries.approx_amount_quantiles(spark, oracle.folder).collect()
    assert {row[:2]: row.txn_count for row in estimates} == {
        key: len(amounts_by_group[key]) for key in amounts_by_group
    }
    for row in estimates:
        n = row.txn_count
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [
                i
                for i, amount in enumerate(amounts_by_group[row[:2]], start=1)
                if amount == estimate
            ]
            assert any(abs(rank - quantile * n) <= 0.001 * n + 1 for rank in ranks)


def test_approx_quantiles(spark, sample):
    assert_quantiles_are_close(spark, sample)


def test_approx_quantiles_preserve_decimal_precision(spark, tmp_path):
    rows = [entry(amount=f"9000000000000000.{cents:02d}") for cents in range(1, 100)]
    assert_quantiles_are_close(
        spark, SqlOracle(write_tables(tmp_path, ledger=[*rows, entry()]))
    )
