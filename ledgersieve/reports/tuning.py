"""What-if analyses for tuning rules: overlaps, thresholds and weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from decimal import Decimal
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame

from ledgersieve.cleaning.books import ENTRY_COLUMNS, Books
from ledgersieve.functions.literals import double, literal, named, is_in
from ledgersieve.functions.money import total
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.relational import extend, create_local_df, summarize, union
from ledgersieve.operators.staging import stage, stage_concurrently
from ledgersieve.reports.scoring import (
    REVIEW_SCORE,
    level_rank_expr,
    weighted_score_expr,
)
from ledgersieve.reports.screening import Screening
from ledgersieve.rules import ALL_RULES, EntryRule, Rule, Scope
from ledgersieve.settings import Period
from ledgersieve.sources.outputs import OutputFolder


def compute_flag_overlaps(screening: Screening) -> DataFrame:
    """For each flag pair, count accounts with each flag and both, and compute the Jaccard index."""
    flags = screening.flags
    pairs = ", ".join(
        f"({literal(a)}, {literal(b)}, {flags.bit(a)}, {flags.bit(b)})"
        for a, b in combinations(sorted(flags.names), 2)
    )
    pairs_df = _count_flag_combinations(screening).selectExpr(
        "*", f"inline(array({pairs})) AS (flag_a, flag_b, bit_a, bit_b)"
    )

    def count_accounts_expr(mask: str) -> str:
        return f"sum(if(flag_bits & ({mask}) = ({mask}), accounts, 0))"

    counts_df = summarize(
        pairs_df,
        ["flag_a", "flag_b"],
        accounts_a=count_accounts_expr("bit_a"),
        accounts_b=count_accounts_expr("bit_b"),
        accounts_both=count_accounts_expr("bit_a | bit_b"),
    )
    union_size = "accounts_a + accounts_b - accounts_both"
    return extend(counts_df, jaccard=f"try_divide(accounts_both, {union_size})")


def compute_removal_impact(screening: Screening) -> DataFrame:
    """Compute how account risk levels would change if each catalogue row were removed."""
    flags = screening.flags
    weights = screening.weights
    names = ", ".join(map(literal, weights.by_flag))
    divisors = ", ".join(
        double(weights.without(name).total) for name in weights.by_flag
    )
    divisor_map = f"CAST(map_from_arrays(array({names}), array({divisors})) AS map<string, double>)"
    remaining_weights = {
        flag: f"if(flag_name = {literal(flag)}, 0, {double(weights.by_flag.get(flag, 0))})"
        for flag in flags.names
    }
    scenarios_df = screening.scored(_count_flag_combinations(screening)).selectExpr(
        "*", f"explode({divisor_map}) AS (flag_name, divisor)"
    )
    rescored_df = extend(
        scenarios_df,
        new_score=weighted_score_expr(flags, remaining_weights, "divisor", "flag_bits"),
        move=f"({level_rank_expr('new_score')}) - ({level_rank_expr('risk_score')})",
    )
    return summarize(
        rescored_df,
        ["flag_name"],
        accounts_down="sum(if(move < 0, accounts, 0))",
        accounts_up="sum(if(move > 0, accounts, 0))",
        review_accounts=f"sum(if(new_score >= {REVIEW_SCORE}, accounts, 0))",
    )


def sweep_thresholds(
    books: Books,
    period: Period,
    thresholds: Mapping[str, str],
    factors: Sequence[float],
    rules: Sequence[Rule] = ALL_RULES,
) -> DataFrame:
    """Compute the alert volume of entry rules with one threshold scaled by each factor.

    Args:
        books: The ledger, which is cleaned once for all scenarios.
        period: The booking time range to screen.
        thresholds: Mapping of rule name to the threshold field to vary.
        factors: Multipliers to apply to each threshold.
        rules: The baseline rules.
    """
    rules_by_name = {rule.name: rule for rule in rules if isinstance(rule, EntryRule)}
    scenarios = []
    for name, field in thresholds.items():
        value = getattr(rules_by_name.get(name), field, None)
        if not isinstance(value, (int, float, Decimal)):
            raise ValueError(
                f"{name}.{field} is not a numeric threshold of an entry rule"
            )
        for factor in factors:
            scaled_value = Decimal(str(value)) * Decimal(str(factor))
            scenarios.append(
                (replace(rules_by_name[name], **{field: scaled_value}), factor)
            )
    scope = Scope.for_rules(books, period, [rule for rule, _ in scenarios])

    def compute_alert_volume(rule: EntryRule, factor: float) -> DataFrame:
        return rule.hits(scope).selectExpr(
            *named(
                rule_name=literal(rule.name),
                factor=double(factor),
                account_count="count(DISTINCT account_id)",
                txn_count="count(1)",
                txn_value=total(),
            )
        )

    return stage_concurrently(
        books.spark,
        [partial(compute_alert_volume, *scenario) for scenario in scenarios],
    )


def compute_change_impact(
    before: Screening, after: Screening, output: OutputFolder
) -> DataFrame:
    """Count the accounts and entries flagged before, after, gained and lost, per flag.

    Alerts found by only one screening are written to ``changed_alerts``, labelled ``gained`` or
    ``lost``. Entry counts are null for account-level flags.
    """
    spark = output.spark
    alert_key = ["flag_name", *ENTRY_COLUMNS]
    before_df, after_df = run_concurrently(spark, [before.alerts, after.alerts])
    combined_df = union(
        [extend(before_df, side="'lost'"), extend(after_df, side="'gained'")]
    )
    alerts_df = stage(
        summarize(combined_df, alert_key, change="if(count(1) = 1, min(side), 'kept')")
    )
    output.write("changed_alerts", alerts_df.where("change != 'kept'"))

    change_filters = {
        "before": "!= 'gained'",
        "after": "!= 'lost'",
        "gained": "= 'gained'",
        "lost": "= 'lost'",
    }
    count_exprs = {
        f"{entity}_{name}": f"count_if(entry_id {null_check} AND change {change_filter})"
        for entity, null_check in (("accounts", "IS NULL"), ("entries", "IS NOT NULL"))
        for name, change_filter in change_filters.items()
    }
    is_entry_flag = is_in(
        "flag_name", sorted({*before.entry_flags, *after.entry_flags})
    )
    aggregates = {
        name: (
            f"if({is_entry_flag}, {expr}, NULL)" if name.startswith("entries") else expr
        )
        for name, expr in count_exprs.items()
    }
    flags_df = create_local_df(
        spark, zip({*before.flags.names, *after.flags.names}), "flag_name string"
    )
    return summarize(union([alerts_df, flags_df]), ["flag_name"], **aggregates)


def _count_flag_combinations(screening: Screening) -> DataFrame:
    """Count ``accounts`` per flag combination, adding a zero row so the result is never empty."""
    counts_df = summarize(screening.accounts, ["flag_bits"], accounts="count(1)")
    return counts_df.union(screening.books.spark.sql("VALUES (0L, 0L)"))
