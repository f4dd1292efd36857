"""Boundary tests for each rule's thresholds.

Every case has its own account, named after it. Entries marked with ``hit`` must be flagged by the
case's rule, and its other entries must not. All cases share a single screening run.
"""

from datetime import datetime
from decimal import Decimal

import pytest

from ledgersieve import Books, Screening, rules
from ledgersieve.settings import DEFAULT_PERIOD
from tests.rows import DAY, HOUR, MILLION, MINUTE, NOON, TICK, entry, write_tables

CENT = Decimal("0.01")
WEEK = 7 * DAY
LATEST = NOON + 20 * DAY
MIDNIGHT_OFFSET = -12 * HOUR
CASES = {}


def make_debits(amount, at=0 * TICK, times=1, **overrides):
    return [entry(None, -amount, at, **overrides) for _ in range(times)]


def make_credits(amount, at=0 * TICK, times=1, **overrides):
    return make_debits(-amount, at, times, **overrides)


def loan(amount, at=0 * TICK, category="Salary Loan", **overrides):
    return make_credits(amount, at, loan_category=category, **overrides)


def make_repayment(amount, at=0 * TICK, **overrides):
    return make_debits(amount, at, code="Repayment", **overrides)


def hit(*groups):
    return [{**row, "is_hit": True} for rows in groups for row in rows]


def register_case(
    rule, name, *groups, tier=2, opened=NOON - 400 * DAY, line=None, bvn=None
):
    rows = [
        {**row, "account_id": row["account_id"] or name}
        for rows in groups
        for row in rows
    ]
    CASES[name] = {
        "rule": rule,
        "rows": rows,
        "opened": opened,
        "info": (tier, line, bvn),
    }


def senders(receiver, count, amount, **overrides):
    return [
        make_debits(amount, account_id=f"{receiver} {n}", to=receiver, **overrides)[0]
        for n in range(count)
    ]


rule = rules.NegativeBalance
register_case(
    rule,
    "overdrawn",
    hit(make_debits(1, balance=-CENT, undone=True)),
    make_debits(1),
    make_debits(1, balance=None),
)

rule = rules.RoundFigure
register_case(
    rule,
    "six round sums",
    hit(make_debits(100_000, times=6)),
    make_debits(100_500),
    make_debits(99_000),
)
register_case(
    rule,
    "five round sums",
    make_debits(100_000, times=5),
    make_debits(100_000, undone=True),
)
register_case(
    rule,
    "round sums over midnight",
    make_debits(100_000, MIDNIGHT_OFFSET - TICK, 3),
    make_debits(100_000, MIDNIGHT_OFFSET, 3),
)

rule = rules.Tier1DailyLimit
register_case(
    rule,
    "overspent",
    hit(make_debits(50_000), make_debits(CENT, code="ATPRCH"), make_credits(5)),
    make_debits(1, DAY),
    tier=1,
)
register_case(
    rule, "spent the limit", make_debits(50_000), make_debits(1, undone=True), tier=1
)
register_case(rule, "higher tier", make_debits(60_000))

rule = rules.Tier1BalanceLimit
register_case(
    rule, "holds too much", hit(make_credits(1, balance=300_000 + CENT)), tier=1
)
register_case(
    rule,
    "holds the limit",
    make_debits(1, balance=300_000),
    make_debits(1, balance=MILLION, undone=True),
    tier=1,
)

rule = rules.OddHour
register_case(
    rule,
    "night",
    hit(make_debits(1, MIDNIGHT_OFFSET), make_debits(1, -7 * HOUR - TICK)),
    make_debits(1, -7 * HOUR),
)
register_case(rule, "airtime at night", make_debits(1, -10 * HOUR, code="ATPRCH"))

rule = rules.HighVelocity
register_case(
    rule,
    "six in five minutes",
    hit(make_debits(MILLION, times=5), make_debits(MILLION, 5 * MINUTE)),
)
register_case(
    rule,
    "a tied seventh",
    hit(make_debits(MILLION, times=6)),
    make_debits(MILLION),
    make_debits(MILLION, DAY, 6),
)
register_case(
    rule,
    "a moment too slow",
    make_debits(MILLION, times=5),
    make_debits(MILLION, 5 * MINUTE + TICK),
)

rule = rules.StructuredOutflow
register_case(
    rule,
    "halves a week apart",
    hit(make_debits(5 * MILLION), make_debits(5 * MILLION, WEEK)),
    make_debits(9, to="Y"),
)
register_case(
    rule,
    "unnamed receivers",
    hit(make_debits(5 * MILLION, times=2, to=None)),
    make_debits(MILLION, to=""),
)
register_case(
    rule,
    "someone between",
    make_debits(5 * MILLION),
    make_debits(MILLION, DAY, to="Y"),
    make_debits(5 * MILLION, WEEK),
)

rule = rules.StructuredTransfers
register_case(
    rule,
    "limit in three",
    hit(make_debits(400_000, times=2), make_debits(200_000, HOUR)),
    make_debits(1, HOUR + TICK),
)
register_case(
    rule,
    "first wallet has no limit",
    make_debits(1, -DAY, wallet="Savings"),
    make_debits(400_000, times=3),
)
register_case(rule, "no receiver", make_debits(400_000, times=3, to=None))

rule = rules.LargeInflowBurst
register_case(
    rule,
    "five credits in a day",
    hit(make_credits(MILLION, times=4), make_credits(MILLION, DAY)),
)
register_case(
    rule,
    "one credit short",
    make_credits(MILLION, times=4),
    make_credits(MILLION - CENT),
)

rule = rules.EarlyRepayment
register_case(
    rule,
    "repaid soon",
    hit(loan(100), make_repayment(50, WEEK), make_repayment(100, TICK)),
    make_repayment(100 + CENT, DAY),
)
register_case(
    rule,
    "repaid amiss",
    loan(100),
    make_repayment(30, DAY, times=2),
    make_repayment(60),
    make_repayment(60, WEEK + TICK),
)
register_case(
    rule,
    "between two misfits",
    hit(loan(100), make_repayment(70, DAY)),
    make_repayment(49, DAY),
    make_repayment(101, DAY),
)

rule = rules.TransactionSurge
register_case(
    rule,
    "four without history",
    hit(make_debits(3_000, times=4), make_debits(1, undone=True)),
    make_credits(1),
)
register_case(
    rule,
    "three without history",
    make_debits(4_000, times=3),
    make_debits(2_500, DAY, 4),
)
register_case(
    rule,
    "tenfold",
    make_debits(100, -60 * DAY),
    make_debits(5_000, times=10),
    hit(make_debits(5_000, DAY, 11)),
)

rule = rules.SingleTxnLimit
register_case(
    rule,
    "above the limit",
    hit(make_debits(MILLION + CENT)),
    make_debits(MILLION),
    make_debits(9 * MILLION, wallet=None),
)

rule = rules.NewAccountInflow
register_case(
    rule,
    "rich at once",
    hit(make_credits(25 * MILLION, times=2, to=None)),
    opened=NOON - 2 * DAY,
)
register_case(
    rule,
    "paid by ourselves",
    make_credits(50 * MILLION, sender_name="Home Org"),
    opened=NOON,
)

rule = rules.NewAccountOutflow
register_case(
    rule,
    "pays at once",
    hit(make_debits(50_000, DAY), make_debits(50_000, -DAY)),
    opened=NOON,
)
register_case(
    rule,
    "pays later or less",
    make_debits(50_000, DAY + TICK),
    make_debits(50_000 - CENT),
    opened=NOON,
)

rule = rules.RapidTurnover
register_case(
    rule,
    "in and out",
    hit(make_credits(5 * MILLION), make_debits(2_250_000, 5 * MINUTE, 2)),
    make_debits(1),
)
register_case(
    rule,
    "out too little",
    make_credits(5 * MILLION),
    make_debits(4_500_000 - CENT, MINUTE),
    make_debits(MILLION),
)

rule = rules.DuplicateDebit
register_case(
    rule,
    "three alike",
    hit(make_debits(7, to=""), make_debits(7, 5 * MINUTE, 2, to="")),
    make_debits(7, DAY, 3, to=""),
)
register_case(
    rule,
    "two alike",
    make_debits(7, times=2),
    make_debits(8),
    make_debits(7, times=3, to=None),
)

rule = rules.ThirdPartyRepayment
register_case(
    rule,
    "from elsewhere",
    hit(make_repayment(1, sender_bank="Other Bank"), make_repayment(1, to=None)),
)
register_case(rule, "from home", make_repayment(1, sender_bank="HOME BANK PLC"))

rule = rules.LinkedTransfers
register_case(
    rule,
    "sibling",
    make_credits(1, 3 * DAY),
    make_debits(1, 3 * DAY + TICK, to="sibling"),
    bvn="V1",
)
register_case(
    rule,
    "spread",
    hit(
        make_credits(1),
        make_debits(1, HOUR, to="sibling"),
        make_debits(1, DAY, to="spread"),
    ),
    bvn="V1",
)
register_case(
    rule, "second episode", make_debits(1, 3 * DAY + HOUR, to="spread"), bvn="V1"
)
register_case(rule, "twin", make_debits(1, HOUR, to="sibling"), bvn="V2")
register_case(
    rule, "one target", make_credits(1), make_debits(1, HOUR, 2, to="twin"), bvn="V2"
)

rule = rules.RapidCashout
NEW_ACCOUNT_KWARGS = {"tier": 3, "opened": LATEST - 30 * DAY}
register_case(
    rule,
    "drain",
    hit(make_credits(6 * MILLION), make_debits(5_400_000, DAY)),
    make_debits(9, HOUR, to="OWN"),
    **NEW_ACCOUNT_KWARGS,
)
register_case(
    rule,
    "just five million",
    make_credits(5 * MILLION),
    make_debits(5 * MILLION, HOUR),
    **NEW_ACCOUNT_KWARGS,
)
register_case(
    rule,
    "funded by us",
    make_credits(6 * MILLION, sender="OWN"),
    make_debits(6 * MILLION, HOUR),
    **NEW_ACCOUNT_KWARGS,
)
NEW_ACCOUNT_KWARGS["opened"] -= TICK
register_case(
    rule,
    "a moment too old",
    make_credits(6 * MILLION),
    make_debits(6 * MILLION, HOUR),
    **NEW_ACCOUNT_KWARGS,
)

rule = rules.StudentWithdrawal
register_case(
    rule,
    "student",
    hit(make_debits(MILLION)),
    make_debits(MILLION - CENT),
    line="\u00a0STUDENT\t",
)
register_case(rule, "students", make_debits(MILLION), line="students")

rule = rules.SharedReceiver
register_case(
    rule,
    "five senders",
    hit(senders("collector", 5, 100_000)),
    make_debits(99_999, to="collector"),
)
register_case(rule, "one sender", make_debits(100_000, times=5, to="landlord"))
register_case(
    rule, "inside the bank", senders("neighbour", 5, 100_000, to_bank="Home Bank")
)

rule = rules.LoanAfterDeposit
register_case(
    rule,
    "loan a day later",
    hit(make_credits(MILLION), loan(5, DAY)),
    loan(5, DAY + TICK),
)
register_case(
    rule, "loan first or tiny", loan(5), make_credits(MILLION), loan(5, HOUR, "Nano")
)

rule = rules.LoanFunnel
register_case(
    rule,
    "first borrower",
    loan(5),
    hit(make_debits(1, WEEK, to="funnel")),
    make_debits(1, to="funnel"),
)
register_case(
    rule, "second borrower", loan(5), loan(5), hit(make_debits(1, TICK, to="funnel"))
)
register_case(rule, "lone borrower", loan(5), make_debits(1, HOUR, 2, to="shop"))


def create_books(spark, folder, rows, **tables):
    reversals = [
        entry(notes=f"RVSL_TRF_{row['txn_id']}") for row in rows if row.get("undone")
    ]
    loans = [(row["txn_id"], row.get("loan_category")) for row in rows]
    return Books.in_folder(
        spark, write_tables(folder, ledger=rows + reversals, loans=loans, **tables)
    )


@pytest.fixture(scope="module")
def hits(spark, tmp_path_factory):
    cases_by_account = {
        row["account_id"]: case for case in CASES.values() for row in case["rows"]
    }
    books = create_books(
        spark,
        tmp_path_factory.mktemp("cases"),
        [
            entry("last", 1, LATEST),
            *(row for case in CASES.values() for row in case["rows"]),
        ],
        signups=[
            (account, case["opened"]) for account, case in cases_by_account.items()
        ],
        account_info=[
            (account, *case["info"]) for account, case in cases_by_account.items()
        ],
    )
    return set(
        Screening(books, DEFAULT_PERIOD).hits.select("flag_name", "entry_id").collect()
    )


@pytest.mark.parametrize("name", CASES)
def test_rule_flags_only_expected_entries(hits, name):
    flag = CASES[name]["rule"].flag
    rows = CASES[name]["rows"]
    assert [(flag, row["entry_id"]) in hits for row in rows] == [
        "is_hit" in row for row in rows
    ]


def test_every_entry_rule_has_positive_case():
    covered_rules = {
        case["rule"]
        for case in CASES.values()
        for row in case["rows"]
        if "is_hit" in row
    }
    assert covered_rules == {
        type(r) for r in rules.ALL_RULES if isinstance(r, rules.EntryRule)
    }


def test_dormant_reactivation(spark, tmp_path):
    first_day = datetime(2025, 10, 1, 9)
    timestamps_by_account = {
        "wakes": [NOON - 181 * DAY, NOON, datetime(2026, 1, 2)],
        "too short": [NOON - 180 * DAY, NOON],
        "twice after": [NOON - 181 * DAY, NOON, NOON + HOUR],
        "only once": [NOON],
        "on the first day": [first_day - 200 * DAY, first_day],
    }
    rows = [
        entry(account, 1, ts)
        for account, timestamps in timestamps_by_account.items()
        for ts in timestamps
    ]
    reactivated_df = rules.DormantReactivation().run(
        create_books(spark, tmp_path, 2 * rows), DEFAULT_PERIOD
    )
    assert reactivated_df.collect() == [
        ("wakes", (NOON - 181 * DAY).date(), NOON.date(), 181)
    ]


def test_linked_accounts_require_shared_holder(spark, tmp_path):
    account_info = [
        ("A", 1, None, ""),
        ("B", 1, None, ""),
        ("C",),
        ("D",),
        *2 * [("E", 1, None, "V")],
    ]
    books = create_books(
        spark,
        tmp_path,
        [],
        signups=[row[:1] for row in account_info],
        account_info=account_info,
    )
    linked_df = rules.LinkedAccounts().run(books, DEFAULT_PERIOD)
    assert sorted(linked_df.collect()) == [("A", "", 2), ("B", "", 2)]


@pytest.mark.parametrize("unit", [Decimal("3333.33"), Decimal("9876543210987654.32")])
def test_surge_z_score_threshold_is_inclusive(spark, tmp_path, unit):
    """Daily counts of 1, 2 and 3 have mean 2 and standard deviation 1, so 6 has a z-score of 4."""
    baseline = [
        row
        for n in (1, 2, 3)
        for row in make_debits(unit, -(50 + n) * DAY, n, account_id="A")
    ]
    at_threshold = make_debits(unit, times=6, account_id="A")
    below_threshold = make_debits(unit, DAY, 5, account_id="A") + make_debits(
        unit - CENT, DAY, account_id="A"
    )
    books = create_books(spark, tmp_path, baseline + at_threshold + below_threshold)
    flagged_rows = (
        rules.TransactionSurge(method="zscore").run(books, DEFAULT_PERIOD).collect()
    )
    assert {row.entry_id for row in flagged_rows} == {
        row["entry_id"] for row in at_threshold
    }


def test_maximum_amounts_do_not_overflow(spark, tmp_path):
    max_amount = Decimal(10**16) - CENT
    baseline = [
        row
        for n in (1, 2)
        for row in make_debits(max_amount, -(50 + n) * DAY, n, account_id="A")
    ]
    surge_rows = make_debits(max_amount, MINUTE, 30, account_id="A") + make_credits(
        max_amount, account_id="A"
    )
    loan_rows = loan(max_amount, account_id="A") + make_repayment(
        max_amount, DAY, account_id="A"
    )
    screening = Screening(
        create_books(spark, tmp_path, baseline + surge_rows + loan_rows), DEFAULT_PERIOD
    )
    totals = {row.flag_name: row.txn_value for row in screening.summary().collect()}
    assert totals["flag_txn_surge"] == 30 * max_amount
    assert totals["flag_rapid_turnover"] == 31 * max_amount
    assert totals["flag_early_repayment"] == 2 * max_amount


def test_thresholds_are_configurable(spark, tmp_path):
    rows = [
        row
        for n in range(3)
        for row in make_debits(10, 11 * HOUR + n * HOUR, account_id="A")
    ]
    books = create_books(spark, tmp_path, rows)
    velocity_rule = rules.HighVelocity(
        min_amount=Decimal("9.5"), max_count=2, window=2 * HOUR
    )
    assert velocity_rule.run(books, DEFAULT_PERIOD).count() == 3
    assert (
        rules.OddHour(from_hour=23, until_hour=1).run(books, DEFAULT_PERIOD).count()
        == 2
    )


def test_unknown_surge_method_is_rejected():
    with pytest.raises(ValueError, match="Unknown surge method"):
        rules.TransactionSurge(method="median")
