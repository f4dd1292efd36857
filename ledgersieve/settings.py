"""Bank and date range settings for a screening run."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import Decimal

from ledgersieve.functions.literals import literal


@dataclass(frozen=True)
class Bank:
    """The institution whose ledger is screened.

    Attributes:
        name: The bank's name as it appears in narrations.
        organisation: The sender name on the institution's own payouts.
        own_accounts: Settlement accounts. If set, even to an empty list, overrides that input.
        wallet_limits: Payment limit per wallet; overrides a ``wallet_limits`` input.
        fixed_tokens: Phrase-to-token mapping for free-text reversals that contain no reference.
        not_repayments: Phrases that contain the loan repayment keyword but are not repayments.
    """

    name: str = "Home Bank"
    organisation: str = "Home Org"
    own_accounts: tuple[str, ...] | None = None
    wallet_limits: Mapping[str, Decimal] = field(default_factory=dict)
    fixed_tokens: Mapping[str, str] = field(default_factory=dict)
    not_repayments: tuple[str, ...] = ()


@dataclass(frozen=True)
class Period:
    """An inclusive range of local booking times."""

    start: datetime
    end: datetime

    @classmethod
    def before_run(cls, run_time: datetime) -> Period:
        """Return the week screened by a scheduled run, ending one day before ``run_time``."""
        return cls(run_time - timedelta(days=8), run_time - timedelta(days=1))

    def covers(self, other: Period) -> bool:
        return self.start <= other.start and other.end <= self.end

    def days_among(self, names: Iterable[str]) -> list[date]:
        """Return the ISO dates in ``names`` that overlap the period, skipping other names."""
        start_date = str(self.start.date())
        end_date = str(self.end.date())
        return [
            date.fromisoformat(name) for name in names if start_date <= name <= end_date
        ]

    @property
    def condition(self) -> str:
        return f"ts BETWEEN {literal(self.start)} AND {literal(self.end)}"


# Default dates for the built-in queries.
DEFAULT_PERIOD = Period(datetime(2025, 10, 1), datetime(2025, 12, 31))
DEFAULT_RUN_TIME = datetime(2026, 1, 1, 6)
