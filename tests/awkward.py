"""Synthetic edge-case tables with many ties, nulls, duplicates and boundary values."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

from ledgersieve.rules import ALL_RULES
from tests.rows import DAY, HOUR, MILLION, MINUTE, TICK, entry, write_tables

HOT_ACCOUNT = "A00"
ACCOUNTS = [f"A{n:02d}" for n in range(14)]

# Includes both boundaries of the default period and a DST gap in the test session's time zone.
_BASE_TIMESTAMPS = [
    datetime(2025, 7, 3),
    datetime(2025, 8, 20, 9),
    datetime(2025, 10, 1),
    datetime(2025, 10, 5, 2),
    datetime(2025, 12, 1),
    datetime(2025, 12, 22, 4, 55),
    datetime(2025, 12, 23, 4, 55),
    datetime(2025, 12, 29, 4, 55),
    datetime(2025, 12, 30),
    datetime(2025, 12, 31),
]
_OFFSETS = [
    0 * TICK,
    0 * TICK,
    -TICK,
    MINUTE,
    5 * MINUTE,
    5 * MINUTE + TICK,
    HOUR,
    HOUR + TICK,
]
_AMOUNTS = [
    0,
    "0.01",
    25_000,
    50_000,
    100_000,
    100_500,
    500_000,
    "999999.99",
    MILLION,
    MILLION,
]
_AMOUNTS += [
    4_050_000,
    4_500_000,
    5 * MILLION,
    5 * MILLION,
    "5000000.01",
    10 * MILLION,
    None,
]
_LOAN_CATEGORIES = [
    "Salary Loan",
    "STAFF LOAN",
    "Salary Loan ",
    "Nano",
    "loan repayment",
    None,
]


def write(folder: Path, seed: int = 5) -> str:
    rng = random.Random(seed)
    entries = [_random_entry(rng) for _ in range(2400)]
    ledger = entries + [
        _random_reversal(rng, original) for original in rng.sample(entries, 150)
    ]
    ledger += _rare_pattern_entries() + rng.choices(ledger, k=100) + [entries[0]] * 300
    rng.shuffle(ledger)
    loan_entries = rng.choices(entries, k=300)
    loans = [(row["txn_id"], rng.choice(_LOAN_CATEGORIES)) for row in loan_entries]
    known_accounts = [*ACCOUNTS[:-2], "WAKES", "UNUSED"]
    creation_times = [
        _BASE_TIMESTAMPS[4],
        _BASE_TIMESTAMPS[5] - DAY,
        _BASE_TIMESTAMPS[7] - 2 * DAY,
        _BASE_TIMESTAMPS[0],
        None,
    ]
    signups = [
        (account, creation_times[i % 5]) for i, account in enumerate(known_accounts)
    ]
    occupations = ["\u00a0Student\t", "students", "Trader", None]
    account_info = [
        (account, 3 - i % 3, occupations[i % 4], f"V{i // 3}" if i < 10 else None)
        for i, account in enumerate(known_accounts)
    ]
    return write_tables(
        folder,
        ledger=ledger,
        loans=[*loans, (None, "Salary Loan"), (-1, "Nano")],
        signups=[
            *signups,
            *signups[:3],
            (None, _BASE_TIMESTAMPS[0]),
            (known_accounts[8], _BASE_TIMESTAMPS[1], "Twice"),
        ],
        account_info=[
            *account_info,
            (known_accounts[7], 1),
            (None, 1),
            ("ONLY_HERE", 1, None, "V0"),
        ],
        catalogue=[
            *((rule.flag, 0.5 * (i % 7), None) for i, rule in enumerate(ALL_RULES[1:])),
            ("retired", 4.0, "No longer raised"),
            ("planned", None, None),
        ],
    )


def _rare_pattern_entries() -> list[dict]:
    """Return entries for patterns unlikely to occur in the high-volume random accounts."""
    rows = [entry("STIRS", -9, _BASE_TIMESTAMPS[6] + 7 * DAY)]
    for account, dormant_days in {"WAKES": 181, "DOZES": 180, "STIRS": 200}.items():
        rows += [
            entry(account, -5, _BASE_TIMESTAMPS[6] - dormant_days * DAY),
            entry(account, -7, _BASE_TIMESTAMPS[6]),
        ]
    rows += [entry("NEWCOMER", -3_000, _BASE_TIMESTAMPS[7]) for _ in range(4)]
    return rows + [
        entry("SPLITS", -5 * MILLION, _BASE_TIMESTAMPS[i], to=None) for i in (5, 7)
    ]


def _random_entry(rng: random.Random) -> dict:
    account = HOT_ACCOUNT if rng.random() < 0.3 else rng.choice([*ACCOUNTS, None])
    amount = rng.choice(_AMOUNTS)
    ts = rng.choice(_BASE_TIMESTAMPS) + rng.choice(_OFFSETS)
    row = entry(
        account,
        amount if amount is None or rng.random() < 0.35 else f"-{amount}",
        None if rng.random() < 0.02 else ts,
        to=rng.choice(
            ["X1", "X1", "X1", "X2", "", "OWN", None, *rng.sample(ACCOUNTS, 3)]
        ),
        to_bank=rng.choice(["Other Bank", "Other Bank", "Home Bank", "HOME BANK", ""]),
        sender=rng.choice(["S", "S", "OWN"]),
        sender_name=rng.choice(["Zoë", "Home Org"]),
        sender_bank=rng.choice(["HOME BANK PLC", "Other Bank", ""]),
        code=rng.choice(
            ["TRF"] * 12 + ["Repayment", "Repayment", "LOANDIS", "ATPRCH", "VAT"]
        ),
        balance=rng.choice([0, 0, "-0.01", 300_000, "300000.01", None]),
        wallet=rng.choice(
            ["Retail Wallet"] * 4 + ["Business Wallet", "retail wallet", None]
        ),
        recorded_at=ts
        + rng.choice([TICK, TICK, TICK, DAY, DAY + TICK, 9 * DAY, 40 * DAY]),
    )
    return {
        **row,
        "txn_id": rng.choice([row["txn_id"]] * 20 + [row["txn_id"] - 1, None]),
    }


def _random_reversal(rng: random.Random, original: dict) -> dict:
    entry_id = original["entry_id"]
    reversal_fields = rng.choice(
        [
            {"txn_type": "Withdrawal Adjustment", "notes": None},
            {"notes": f"RVSL_TRF_{entry_id}"},
            {"notes": f"desk|RVSLBP_BILL_00{entry_id}|Repayment"},
            {"notes": f"RVSL\\|REP-{entry_id:07d}\\|timeout"},
            {"notes": f"Reversal: EP-{entry_id:07d}\\|some day\\|OK\nagreed"},
            {"notes": f"Reversal {entry_id + 9_000_000}"},
            {"notes": "xRVSLx"},
        ]
    )
    return entry(
        original["account_id"],
        original["signed_amount"],
        original["ts"],
        recorded_at=original["recorded_at"]
        + rng.choice([-35 * DAY, TICK, 2 * DAY, 35 * DAY]),
        **reversal_fields,
    )
