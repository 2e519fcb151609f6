"""The ledger model: typed tables, calendar, fact and report views as lazy plans.

A ``LedgerModel`` holds the landed feeds and builds every derived table on
first use. Nothing is computed until an action runs, so a job that needs only
the fact never reads the pay-slip feed, and Catalyst prunes each scan to the
columns the job touches.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import calendar as cal
from ledgerspark.operators import ledger, statements
from ledgerspark.operators.typing import typed_bank_ledger, typed_payroll, typed_payroll_detail
from ledgerspark.session import stored
from ledgerspark.sources.feeds import read_feeds


class LedgerModel:
    """Typed ledger tables and views derived from the five landed feeds.

    ``strict`` makes any rejected date or money text fail the job that
    evaluates it; otherwise rejected values are NULL. ``today`` fixes the
    calendar's fallback day when no row is dated.
    """

    def __init__(self, feeds: dict[str, DataFrame], strict: bool = False, today: dt.date | str | None = None):
        self.feeds = feeds
        self.strict = strict
        self.today = today

    @classmethod
    def from_dir(
        cls, spark: SparkSession, feeds_dir: str, strict: bool = False, today: dt.date | str | None = None
    ) -> LedgerModel:
        return cls(read_feeds(spark, feeds_dir), strict=strict, today=today)

    @classmethod
    def from_typed(cls, tables: dict[str, DataFrame], today: dt.date | str | None = None) -> LedgerModel:
        """A model over already typed tables (bank_main, bank_secondary, card, payroll, payroll_detail)."""
        model = cls({}, strict=False, today=today)
        for name, df in tables.items():
            model.__dict__[name] = df
        return model

    def _feed(self, name: str) -> DataFrame:
        if name not in self.feeds:
            raise KeyError(f"the model has no {name} feed")
        return self.feeds[name]

    # Typed tables.
    @cached_property
    def bank_main(self) -> DataFrame:
        return typed_bank_ledger(self._feed("bank_main_raw"), self.strict)

    @cached_property
    def bank_secondary(self) -> DataFrame:
        return typed_bank_ledger(self._feed("bank_secondary_raw"), self.strict)

    @cached_property
    def bank(self) -> DataFrame:
        return ledger.union_accounts({"Main": self.bank_main, "Secondary": self.bank_secondary})

    @cached_property
    def card(self) -> DataFrame:
        return typed_bank_ledger(self._feed("card_raw"), self.strict)

    @cached_property
    def payroll(self) -> DataFrame:
        return typed_payroll(self._feed("payroll_raw"), self.strict)

    @cached_property
    def payroll_detail(self) -> DataFrame:
        return typed_payroll_detail(self._feed("payroll_detail_raw"), self.strict)

    # Dimensions.
    @cached_property
    def bounds(self) -> DataFrame:
        """(dmin, dmax) of the calendar.

        When the model already holds the stored per-day rollup, the bounds are
        read from it at no cost. Otherwise they come from one aggregation over
        the date columns of the three payment feeds, so a job that needs only
        the bounds (month slices of the cash-flow, category and payroll views)
        reads one column per feed and stores no rollup. Both give the same
        row; the choice only saves work.
        """
        if "daily" in self.__dict__:
            return cal.bounds_from_days(self.daily, self.today)
        return cal.date_bounds(self.bank, self.card, self.payroll, self.today)

    @cached_property
    def calendar(self) -> DataFrame:
        return cal.calendar(cal.date_spine(self.bounds))

    @cached_property
    def months(self) -> DataFrame:
        return cal.months(self.bounds)

    # Fact and views.
    @cached_property
    def fact(self) -> DataFrame:
        return ledger.cash_transactions(self.bank, self.card, self.payroll)

    @cached_property
    def daily(self) -> DataFrame:
        """The fact rolled up to one row per day, stored once in the checkpoint folder.

        The calendar, the daily views and the day measures all read it, so the
        fact is scanned once per model, not once per view. It holds one row per
        day, whatever the transaction volume; a reliable checkpoint survives the
        loss of the executors that computed it.
        """
        return stored(statements.daily_rollup(self.fact))

    @cached_property
    def monthly_pnl(self) -> DataFrame:
        daily = self.daily
        return statements.monthly_pnl(self.fact, self.calendar, daily)

    @cached_property
    def monthly_cashflow(self) -> DataFrame:
        return statements.monthly_cashflow(self.fact, self.__dict__.get("daily"))  # the rollup, if it is stored already

    @cached_property
    def monthly_payroll(self) -> DataFrame:
        return statements.monthly_payroll(self.payroll_detail)

    @cached_property
    def daily_bank_net(self) -> DataFrame:
        daily = self.daily
        return statements.daily_bank_net(self.fact, self.calendar, daily)

    @cached_property
    def daily_cash_balance(self) -> DataFrame:
        daily = self.daily
        return statements.daily_cash_balance(self.fact, self.calendar, daily)

    @cached_property
    def burn_mtd(self) -> DataFrame:
        daily = self.daily
        return statements.daily_burn_mtd(self.fact, self.calendar, daily)

    @cached_property
    def expense_by_category_month(self) -> DataFrame:
        return statements.expense_by_category_month(self.fact)

    def views(self) -> dict[str, DataFrame]:
        """The fact and the five report views by their published names."""
        return {
            "fact": self.fact,
            "monthly_pnl": self.monthly_pnl,
            "monthly_cashflow": self.monthly_cashflow,
            "monthly_payroll": self.monthly_payroll,
            "daily_cash_balance": self.daily_cash_balance,
            "expense_by_category_month": self.expense_by_category_month,
        }

    def typed_tables(self) -> dict[str, DataFrame]:
        """The six typed tables by their published names."""
        return {
            "bank_main": self.bank_main,
            "bank_secondary": self.bank_secondary,
            "bank": self.bank,
            "card": self.card,
            "payroll": self.payroll,
            "payroll_detail": self.payroll_detail,
        }
