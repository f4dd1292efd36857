"""Find the alerts suppressed by each account on the bank's own-account exemption list.

The rules are not rerun for each own account. Two of them evaluate each receiver independently, so
one run with an empty list covers all own accounts. The third runs on an account's entries
replicated once for each own account it transacts with.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.cleaning.books import ENTRY_COLUMNS, Books
from ledgersieve.functions.literals import literal
from ledgersieve.operators.relational import extend, join_lookup, summarize, union
from ledgersieve.operators.staging import stage, stage_concurrently
from ledgersieve.rules import (
    LoanFunnel,
    PatternRule,
    RapidCashout,
    Rule,
    Scope,
    SharedReceiver,
)
from ledgersieve.settings import Period

_RULES_WITH_EXEMPTIONS = (RapidCashout, SharedReceiver, LoanFunnel)
_PARTY_COLUMNS = (
    "sender_account",
    "from_own_account",
    "receiver_account",
    "to_own_account",
)
# The own account that makes an entry exempt, or NULL if there is none.
_EXEMPT_ACCOUNT_SQL = """CASE
    WHEN is_out AND to_own_account THEN receiver_account
    WHEN is_in AND from_own_account THEN sender_account END"""


def find_suppressed_alerts(
    books: Books, period: Period, rules: Sequence[Rule]
) -> DataFrame:
    """Return, per ``own_account``, the hits added by removing only that account from the list.

    ``new_for_account`` is true if, with the full exemption list, the rule flags no entries for the
    hit's ``account_id``.
    """
    exempting_rules = [
        rule for rule in rules if isinstance(rule, _RULES_WITH_EXEMPTIONS)
    ]
    if not exempting_rules:
        raise ValueError(
            "This job needs a rule that spares own accounts, but all are turned off"
        )
    required_columns = [column for rule in exempting_rules for column in rule.reads]
    scope = Scope(
        books, period, [*required_columns, "is_in", "is_out", *_PARTY_COLUMNS]
    )
    return stage_concurrently(
        books.spark,
        [partial(_find_suppressed_hits, rule, scope) for rule in exempting_rules],
    )


def _find_suppressed_hits(rule: PatternRule, scope: Scope) -> DataFrame:
    exemption_overrides = dict.fromkeys(
        ["from_own_account", "to_own_account"], F.lit(False)
    )
    entries = extend(scope.entries, own_account=_EXEMPT_ACCOUNT_SQL).withColumns(
        exemption_overrides
    )
    candidates = entries.where(rule.condition(scope.books.bank))
    exempt, non_exempt = (
        candidates.where(f"own_account IS {null_check}")
        for null_check in ("NOT NULL", "NULL")
    )
    if isinstance(rule, RapidCashout):
        account_pairs = exempt.select("account_id", "own_account").distinct()
        replicated = union(
            [exempt, non_exempt.drop("own_account").join(account_pairs, "account_id")]
        )
        hits = rule.find(replicated, scope, apart_by=["own_account"])
    else:
        hits = rule.find(union([exempt, non_exempt.where("NOT is_out")]), scope)

    baseline_hits = stage(rule.hits(scope).select("entry_id", "account_id"))
    flagged_accounts = summarize(baseline_hits, ["account_id"], is_flagged="true")
    return join_lookup(
        hits.join(baseline_hits, "entry_id", "anti"), flagged_accounts, ["account_id"]
    ).selectExpr(
        "own_account",
        f"{literal(rule.flag)} AS flag_name",
        *ENTRY_COLUMNS,
        "account_id IS NOT NULL AND is_flagged IS NULL AS new_for_account",
    )
