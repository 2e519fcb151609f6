"""Ledger analytics on Spark: bank, card and payroll exports to P&L, cash flow, payroll and runway."""

from ledgerspark.operators.selection import Period
from ledgerspark.plans.model import LedgerModel

__all__ = ["LedgerModel", "Period"]
