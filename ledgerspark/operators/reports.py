"""Datasets behind the four report pages (overview, cash, expenses, payroll).

Each function takes a ``LedgerModel`` and a ``Period``. Look-back figures
(balances, month-to-date burn, previous month, year-earlier values) are
computed over the whole calendar first and sliced last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators import measures as M
from ledgerspark.operators.ledger import category_label
from ledgerspark.operators.selection import Period, slice_daily, slice_monthly
from ledgerspark.schemas import FACT_COLUMNS, MONEY_SUM


def _money(c) -> F.Column:
    return c.cast(MONEY_SUM)


def overview_kpis(model, period: Period) -> DataFrame:
    """One row: revenue, expenses, net income, margin, revenue YoY, cash and runway.

    Four one-row aggregates set side by side; each is computed exactly as its
    own measure.
    """
    totals = M.day_totals(model, period)
    kpis = totals.select(
        "revenue", "expenses", "net_income", M.ratio(F.col("net_income"), F.col("revenue")).alias("margin")
    )
    return M.beside(
        kpis,
        M.revenue_yoy(model, period).select("revenue_yoy"),
        M.cash_balance(model, period),
        M.runway_months(model, period),
    ).select("revenue", "expenses", "net_income", "margin", "revenue_yoy", "cash", "runway")


def inflow_outflow_split(model, period: Period) -> DataFrame:
    """(month, inflow, outflow) over the selected days, all sources; both non-negative.

    Partial months contribute only their selected days.
    """
    a = F.col("amount")
    return (
        slice_daily(model.fact, period)
        .groupBy(F.trunc("txn_date", "month").alias("month"))
        .agg(
            _money(F.sum(F.when(a > 0, a).otherwise(F.lit(0)))).alias("inflow"),
            _money(F.sum(F.when(a < 0, -a).otherwise(F.lit(0)))).alias("outflow"),
        )
    )


# Ordering of outflows: most negative first, then every other fact column
# ascending with NULLs last, so only identical rows tie.
def _outflow_order() -> list[F.Column]:
    others = [c for c in FACT_COLUMNS if c != "amount"]
    return [F.asc("amount")] + [F.asc_nulls_last(c) for c in others]


def top_outflows(model, period: Period, n: int = 10) -> DataFrame:
    """The n most negative transactions of the selected days, ranked 1..n.

    A distributed top-k: each partition keeps its n best rows before the merge.
    """
    order = _outflow_order()
    top = slice_daily(model.fact, period).filter(F.col("amount") < 0).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *FACT_COLUMNS)


def top_expense_categories(model, period: Period, n: int = 10) -> DataFrame:
    """The n categories with the largest positive expenses over the selected months, ranked 1..n."""
    order = [F.desc("expenses"), F.asc("category")]
    top = M.category_expenses(model, period).filter(F.col("expenses") > 0).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "category", "expenses")


def expense_mom_waterfall(model, period: Period) -> DataFrame:
    """(month, previous, change, expenses) for the selected months.

    previous comes from the gap-free P&L over the whole calendar, so the month
    before the selection still supplies it; it is NULL in the calendar's first
    month. The ordered window runs over monthly rows only.
    """
    by_month = Window.orderBy("month")
    waterfall = model.monthly_pnl.select(
        "month", "expenses", F.lag("expenses").over(by_month).alias("previous")
    ).select(
        "month",
        _money(F.col("previous")).alias("previous"),
        _money(F.col("expenses") - F.col("previous")).alias("change"),
        "expenses",
    )
    return slice_monthly(waterfall, M.months_of(model, period))


def expense_transactions(model, period: Period, categories: list[str] | None = None) -> DataFrame:
    """Outflow rows of the selected days with labelled category and a positive expense column."""
    rows = slice_daily(model.fact, period).filter(F.col("amount") < 0).withColumn("category", category_label())
    if categories is not None:
        rows = rows.filter(F.col("category").isin(list(categories)))
    return rows.select(
        "txn_date",
        "transaction_id",
        "description",
        "category",
        "type",
        "source",
        (-F.col("amount")).cast("decimal(20,6)").alias("expense"),
    )


def payroll_summary(model, period: Period) -> DataFrame:
    """Per selected month: gross, net, deductions, taxes, contributions, travel, share of revenue, headcount.

    A missing payroll month or NULL component counts as 0; share is net pay over
    the month's P&L revenue; headcount is the exact number of employees paid.
    """
    pnl = model.monthly_pnl
    months = M.months_of(model, period).select(F.col("month_start").alias("month"))
    pay = slice_monthly(model.monthly_payroll, M.months_of(model, period))
    revenue = slice_monthly(pnl.select("month", "revenue"), M.months_of(model, period))
    heads = M.monthly_headcount(model, M.months_of(model, period))
    joined = months.join(pay, "month", "left").join(revenue, "month", "left").join(heads, "month", "left")

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0))

    gross, net = z("gross_pay"), z("net_pay")
    return joined.select(
        "month",
        _money(gross).alias("gross"),
        _money(net).alias("net"),
        _money(gross - net).alias("deductions"),
        _money(z("federal_tax") + z("provincial_tax")).alias("taxes"),
        _money(z("cpp") + z("ei")).alias("employee_contributions"),
        _money(z("employer_cpp") + z("employer_ei")).alias("employer_contributions"),
        _money(z("travel_reimbursement")).alias("travel"),
        M.ratio(net, F.col("revenue")).alias("share"),
        F.coalesce(F.col("headcount"), F.lit(0)).cast("bigint").alias("headcount"),
    )


def chosen_days_and_months(model, days: list[dt.date], months: list[dt.date]) -> DataFrame:
    """Figures of freely chosen days, and of chosen whole months, per month that they touch.

    The two selections are reported apart, as ``selection`` 'days' and 'months'.
    Days outside the calendar are left out. ``revenue`` and ``expenses`` cover
    the selected days only, the columns beginning with ``month_`` the whole month.
    """
    daily = model.daily
    chosen = {"days": F.col("date").isin(days), "months": F.col("month_start").isin([d.replace(day=1) for d in months])}
    label = F.explode(F.filter(F.array(*(F.when(c, F.lit(name)) for name, c in chosen.items())), lambda name: name.isNotNull()))
    selected = model.calendar.select(F.col("month_start").alias("month"), F.col("date").alias("txn_date"), label.alias("selection"))
    money = "decimal(38,6)"
    sums = selected.join(daily.select("txn_date", "inflow", "outflow"), "txn_date", "left").groupBy("selection", "month")
    figures = sums.agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("inflow"), F.lit(0)).cast(money).alias("revenue"),
        F.coalesce(F.sum("outflow"), F.lit(0)).cast(money).alias("expenses"),
    )
    pnl = model.monthly_pnl.select("month", F.col("revenue").alias("month_revenue"), F.col("expenses").alias("month_expenses"))
    pay = model.monthly_payroll.select("month", "net_pay")
    net_pay = F.coalesce("net_pay", F.lit(0)).cast(money).alias("month_net_pay")
    return figures.join(pnl, "month", "left").join(pay, "month", "left").select(
        "selection", "month", "days", "revenue", "expenses", "month_revenue", "month_expenses", net_pay
    )


def calendar_selections(calendar: DataFrame) -> DataFrame:
    """(selection, date): every year, quarter and month of the calendar, all weekends, and all Decembers."""
    year = F.col("year").cast("string")
    names = F.array(
        year,
        F.concat(year, F.lit("-Q"), "quarter"),
        F.col("year_month"),
        F.when(F.weekday("date") >= 5, "weekends"),
        F.when(F.col("month") == 12, "decembers"),
    )
    return calendar.select(F.explode(F.array_compact(names)).alias("selection"), "date")


def report_by_selection(model, selections: DataFrame) -> DataFrame:
    """The key figures of many selections at once; ``selections`` (selection, date) may be any sets of days.

    Days outside the calendar drop out, and with them selections without a day.
    ``cash`` is the balance on a selection's last day. Pay and its share of revenue
    cover the whole months that a selection touches.
    """
    days = selections.distinct().join(model.calendar.select("date", "month_start"), "date")
    sums = days.join(model.daily.withColumnRenamed("txn_date", "date"), "date", "left").groupBy("selection")
    figures = sums.agg(
        F.count(F.lit(1)).alias("days"),
        *(_money(F.coalesce(F.sum(c), F.lit(0))).alias(name) for c, name in (("inflow", "revenue"), ("outflow", "expenses"), ("net", "net_income"))),
        F.max("date").alias("date"),
    )
    balances = model.daily_cash_balance.select("date", _money(F.col("cash_balance")).alias("cash"))
    paid = M.payroll_rows(model).select(F.col("txn_date").alias("date"), "transaction_id").distinct()
    staff = days.join(paid, "date").groupBy("selection").agg(F.count_distinct("transaction_id").alias("employees"))
    months = days.select("selection", F.col("month_start").alias("month")).distinct()
    months = months.join(model.monthly_pnl.select("month", "revenue"), "month", "left").join(model.monthly_payroll.select("month", "net_pay", "gross_pay"), "month", "left")
    pay = months.groupBy("selection").agg(
        F.sum("revenue").alias("month_revenue"), *(_money(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in ("net_pay", "gross_pay"))
    )
    return figures.join(balances, "date", "left").join(staff, "selection", "left").join(pay, "selection").select(
        "selection",
        "days",
        "revenue",
        "expenses",
        "net_income",
        M.ratio(F.col("net_income"), F.col("revenue")).alias("margin"),
        "cash",
        F.coalesce("employees", F.lit(0)).alias("employees"),
        "net_pay",
        "gross_pay",
        *(M.ratio(F.col(c), F.col("month_revenue")).alias(f"{c}_share") for c in ("net_pay", "gross_pay")),
    )
