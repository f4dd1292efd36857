"""The 25 detection rules."""

from ledgersieve.rules.base import (
    AccountRule,
    EntryRule,
    PatternRule,
    Rule,
    Scope,
    SingleEntryRule,
    chosen,
)
from ledgersieve.rules.bursts import (
    DuplicateDebit,
    HighVelocity,
    LargeInflowBurst,
    StructuredOutflow,
    StructuredTransfers,
)
from ledgersieve.rules.dormancy import DormantReactivation
from ledgersieve.rules.holders import LinkedAccounts, LinkedTransfers
from ledgersieve.rules.loans import EarlyRepayment, LoanAfterDeposit, LoanFunnel
from ledgersieve.rules.single_entry import (
    NegativeBalance,
    NewAccountOutflow,
    OddHour,
    SingleTxnLimit,
    StudentWithdrawal,
    ThirdPartyRepayment,
    Tier1BalanceLimit,
)
from ledgersieve.rules.surge import TransactionSurge
from ledgersieve.rules.totals import (
    NewAccountInflow,
    RoundFigure,
    SharedReceiver,
    Tier1DailyLimit,
)
from ledgersieve.rules.turnover import RapidCashout, RapidTurnover

# All rules with their default thresholds, in the order of the flag columns in reports.
ALL_RULES: tuple[Rule, ...] = (
    NegativeBalance(),
    RoundFigure(),
    Tier1DailyLimit(),
    Tier1BalanceLimit(),
    OddHour(),
    DormantReactivation(),
    HighVelocity(),
    StructuredOutflow(),
    StructuredTransfers(),
    LargeInflowBurst(),
    EarlyRepayment(),
    LinkedAccounts(),
    TransactionSurge(),
    SingleTxnLimit(),
    NewAccountInflow(),
    NewAccountOutflow(),
    RapidTurnover(),
    DuplicateDebit(),
    ThirdPartyRepayment(),
    LinkedTransfers(),
    RapidCashout(),
    StudentWithdrawal(),
    SharedReceiver(),
    LoanAfterDeposit(),
    LoanFunnel(),
)

__all__ = [
    "ALL_RULES",
    "AccountRule",
    "EntryRule",
    "PatternRule",
    "Rule",
    "Scope",
    "SingleEntryRule",
    "chosen",
    *(type(rule).__name__ for rule in ALL_RULES),
]
