"""Screen a bank ledger for fraud and money laundering on Spark."""

from ledgersieve.cleaning.books import Books
from ledgersieve.configuration import Configuration
from ledgersieve.reports.screening import Screening
from ledgersieve.settings import Bank, Period
from ledgersieve.sources.inputs import Inputs

__all__ = ["Bank", "Books", "Configuration", "Inputs", "Period", "Screening"]
