"""Tests that wide-number arithmetic matches Python integer arithmetic exactly."""

import random
from decimal import Decimal

from ledgersieve.functions import wide
from ledgersieve.operators.relational import create_local_df


def test_compares_equal_and_off_by_one_products_and_squares(spark):
    rng = random.Random(0)
    midpoints = [
        1,
        10**6,
        10**36,
        10**38 - 2,
        *(rng.randrange(1, 10**n) for n in range(1, 38)),
    ]
    rows = [tuple(map(Decimal, (n - 1, n, n + 1))) for n in midpoints]
    numbers_df = create_local_df(
        spark, rows, "a decimal(38,0), b decimal(38,0), c decimal(38,0)"
    )
    a, b, c = map(wide.of, "abc")

    def build_gte_exprs(left: str, right: str) -> list[str]:
        return [wide.wide_gte(left, right), wide.wide_gte(right, left)]

    comparisons_df = numbers_df.selectExpr(
        *build_gte_exprs(wide.wide_product(b, b), wide.wide_product(a, c)),
        *build_gte_exprs(
            wide.wide_product(a, b, c, c, b), wide.wide_product(c, c, b, b, a)
        ),
        *build_gte_exprs(
            wide.wide_sum_of_squares("array(a, c)"),
            wide.wide_add(wide.wide_product(b, b, wide.of(2)), wide.of(2)),
        ),
    )
    assert set(map(tuple, comparisons_df.collect())) == {
        (True, False, True, True, True, True)
    }
