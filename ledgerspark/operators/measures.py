"""Report measures under a date selection.

Each measure takes a ``LedgerModel`` and a ``Period`` and returns a DataFrame,
one row unless stated. Day measures filter the stored per-day rollup; month measures read the monthly views through a
broadcast semi-join on the selected months (a partial month counts whole).
Totals over no rows are 0. Ratios are fractions as doubles, NULL when the
denominator is 0 or missing; both sides are converted to double before
dividing. Balances, ratios and headcounts are recomputed at each grain and
never summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.ledger import PAYROLL_SOURCE
from ledgerspark.operators.selection import Period, selected_months, slice_daily, slice_monthly
from ledgerspark.schemas import MONEY_SUM
from ledgerspark.session import stored


def _money(c: Column) -> Column:
    return c.cast(MONEY_SUM)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double")).cast("double")


def beside(first: DataFrame, *others: DataFrame) -> DataFrame:
    """The columns of one-row results side by side, as one row.

    Every other result is evaluated once as a scalar subquery packed into a
    struct, so no join is planned between them.
    """
    packed = [
        other.select(F.struct(*other.columns).alias("_row")).scalar().alias(f"_part{i}")
        for i, other in enumerate(others)
    ]
    unpacked = [
        F.col(f"_part{i}").getField(name).alias(name) for i, other in enumerate(others) for name in other.columns
    ]
    return first.select("*", *packed).select(*first.columns, *unpacked)


def day_totals(model, period: Period) -> DataFrame:
    """One row: revenue, expenses and net income of the fact rows dated on selected days.

    Summed from the model's per-day rollup, whose inflow and outflow columns
    are the days' positive and negative sums.
    """
    return slice_daily(model.daily, period).agg(
        _money(F.coalesce(F.sum("inflow"), F.lit(0))).alias("revenue"),
        _money(F.coalesce(F.sum("outflow"), F.lit(0))).alias("expenses"),
        _money(F.coalesce(F.sum("net"), F.lit(0))).alias("net_income"),
    )


def total_revenue(model, period: Period) -> DataFrame:
    """Total Revenue: positive fact amounts on the selected days, all sources, duplicates counted."""
    return day_totals(model, period).select("revenue")


def total_expenses(model, period: Period) -> DataFrame:
    """Total Expenses: negative fact amounts on the selected days, as a positive number."""
    return day_totals(model, period).select("expenses")


def net_income(model, period: Period) -> DataFrame:
    """Net Income: signed sum of the selected days' amounts (revenue minus expenses)."""
    return day_totals(model, period).select("net_income")


def net_income_margin(model, period: Period) -> DataFrame:
    """Net Income Margin: net income / revenue of the selected days; NULL when revenue is 0."""
    return day_totals(model, period).select(ratio(F.col("net_income"), F.col("revenue")).alias("margin"))


def revenue_yoy(model, period: Period) -> DataFrame:
    """Revenue YoY: (current - prior) / prior, prior being revenue over the range a year earlier.

    An open side of the range ends with the calendar. One pass over the per-day
    rollup reads both ranges; each day is summed into the range(s) it falls in.
    """
    daily = model.daily
    period = period.closed(model.bounds)
    prior_period = period.year_earlier()
    a = F.col("inflow")
    in_now, in_prior = period.contains("txn_date"), prior_period.contains("txn_date")
    totals = daily.filter(in_now | in_prior).agg(
        _money(F.coalesce(F.sum(F.when(in_now, a)), F.lit(0))).alias("current"),
        _money(F.coalesce(F.sum(F.when(in_prior, a)), F.lit(0))).alias("prior"),
    )
    return totals.select(
        "current", "prior", ratio(F.col("current") - F.col("prior"), F.col("prior")).alias("revenue_yoy")
    )


def burn_mtd(model, period: Period) -> DataFrame:
    """Monthly Burn (MTD): per selected day, gross outflow of all sources since the first of its month.

    The running sum is computed over whole months first, so days before the
    selection's start still count.
    """
    return slice_daily(model.burn_mtd, period, "date")


def _last_selected(df: DataFrame, period: Period, value: str) -> DataFrame:
    return slice_daily(df, period, "date").agg(F.max_by(value, "date").alias(value))


def cash_balance(model, period: Period) -> DataFrame:
    """Cash Balance: the running bank balance on the last selected day; NULL when no day is selected."""
    return _last_selected(model.daily_cash_balance, period, "cash_balance").select(
        _money(F.col("cash_balance")).alias("cash")
    )


def runway_months(model, period: Period) -> DataFrame:
    """Runway (months): cash balance / month-to-date burn on the last selected day.

    Negative cash gives negative runway; NULL when burn is 0 or no day is selected.
    """
    days = model.daily_cash_balance.join(model.burn_mtd, on="date", how="inner")
    last = slice_daily(days, period, "date").agg(
        F.max_by(F.struct("cash_balance", "burn_mtd"), "date").alias("last")
    )
    return last.select(ratio(F.col("last.cash_balance"), F.col("last.burn_mtd")).alias("runway"))


def months_of(model, period: Period) -> DataFrame:
    """The selected months (month_start) of a period."""
    return selected_months(model.bounds, period)


def monthly_revenue(model, period: Period) -> DataFrame:
    """Monthly Revenue: P&L revenue of each selected month, whole months."""
    return slice_monthly(model.monthly_pnl, months_of(model, period)).select("month", "revenue")


def monthly_expenses(model, period: Period) -> DataFrame:
    """Monthly Expenses: P&L expenses of each selected month."""
    return slice_monthly(model.monthly_pnl, months_of(model, period)).select("month", "expenses")


def monthly_net_income(model, period: Period) -> DataFrame:
    """Monthly Net Income: P&L net income of each selected month, NULL kept."""
    return slice_monthly(model.monthly_pnl, months_of(model, period)).select("month", "net_income")


def net_cash_flow_monthly(model, period: Period) -> DataFrame:
    """Net Cash Flow (Monthly): the cash-flow rows of the selected months; never the NULL month."""
    return slice_monthly(model.monthly_cashflow, months_of(model, period))


def category_expenses(model, period: Period) -> DataFrame:
    """Category Expenses: expenses per labelled category over the selected whole months."""
    rows = slice_monthly(model.expense_by_category_month, months_of(model, period))
    return rows.groupBy("category").agg(_money(F.sum("expenses")).alias("expenses"))


def _payroll_sum(model, period: Period, column: str) -> Column:
    return _money(F.coalesce(F.sum(column), F.lit(0)))


def selected_payroll(model, period: Period) -> DataFrame:
    """The monthly payroll rows of the selected months (never the NULL month or months outside the calendar)."""
    return slice_monthly(model.monthly_payroll, months_of(model, period))


def total_payroll_net(model, period: Period) -> DataFrame:
    """Total Payroll (Net): pay-slip net pay over the selected months."""
    return selected_payroll(model, period).agg(_payroll_sum(model, period, "net_pay").alias("net_pay"))


def total_payroll_gross(model, period: Period) -> DataFrame:
    """Total Payroll (Gross): pay-slip gross pay over the selected months."""
    return selected_payroll(model, period).agg(_payroll_sum(model, period, "gross_pay").alias("gross_pay"))


def employer_contributions(model, period: Period) -> DataFrame:
    """Employer Contributions: employer pension plus insurance over the selected months, a missing part as 0."""
    return selected_payroll(model, period).agg(
        _money(
            F.coalesce(F.sum("employer_cpp"), F.lit(0)) + F.coalesce(F.sum("employer_ei"), F.lit(0))
        ).alias("employer_contributions")
    )


def payroll_pct_revenue(model, period: Period) -> DataFrame:
    """Payroll % of Revenue: net pay / P&L revenue over the same whole months, a ratio of sums."""
    pnl = model.monthly_pnl
    months = months_of(model, period)
    pay = total_payroll_net(model, period)
    revenue = slice_monthly(pnl, months).agg(
        _money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue")
    )
    return beside(pay, revenue).select(
        "net_pay", "revenue", ratio(F.col("net_pay"), F.col("revenue")).alias("share")
    )


def payroll_yoy(model, period: Period) -> DataFrame:
    """Payroll YoY: net pay of the selected months against the same months a year earlier.

    Prior months are the selected months moved back twelve months, kept only
    when they are calendar months.
    """
    months = months_of(model, period)
    prior_months = months.select(F.add_months("month_start", -12).alias("month_start")).join(
        F.broadcast(model.months), on="month_start", how="left_semi"
    )
    current = total_payroll_net(model, period).select(F.col("net_pay").alias("current"))
    prior = slice_monthly(model.monthly_payroll, prior_months).agg(
        _money(F.coalesce(F.sum("net_pay"), F.lit(0))).alias("prior")
    )
    return beside(current, prior).select(
        "current", "prior", ratio(F.col("current") - F.col("prior"), F.col("prior")).alias("payroll_yoy")
    )


def payroll_ratios_by_basis(model, bases: tuple[str, ...] = ("net_pay", "gross_pay")) -> DataFrame:
    """Per calendar month and pay component: payroll, its share of revenue, and its change from a year earlier.

    A month without pay slips has a payroll of 0. The month a year earlier
    counts even if it lies before the calendar.
    """
    pnl = model.monthly_pnl
    values = F.explode(F.array(*(F.struct(F.lit(b).alias("basis"), F.coalesce(b, F.lit(0)).alias("payroll")) for b in bases)))
    pay = stored(model.monthly_payroll.where("month IS NOT NULL").select("month", values.alias("v")).select("month", "v.*"))
    earlier = pay.select(F.add_months("month", 12).alias("month"), "basis", F.col("payroll").alias("prior_payroll"))
    rows = pnl.select("month", "revenue", F.explode(F.array(*map(F.lit, bases))).alias("basis"))
    rows = rows.join(pay, ["month", "basis"], "left").join(earlier, ["month", "basis"], "left")
    payroll, prior = (_money(F.coalesce(c, F.lit(0))) for c in ("payroll", "prior_payroll"))
    return rows.select("month", "basis", payroll.alias("payroll"), "revenue", prior.alias("prior_payroll")).select(
        "month",
        "basis",
        "payroll",
        "revenue",
        ratio(F.col("payroll"), F.col("revenue")).alias("share"),
        "prior_payroll",
        ratio(F.col("payroll") - F.col("prior_payroll"), F.col("prior_payroll")).alias("yoy"),
    )


def payroll_rows(model) -> DataFrame:
    return model.fact.filter(F.col("source") == PAYROLL_SOURCE)


def employees(model, period: Period) -> DataFrame:
    """Employees: distinct non-NULL employee ids among payroll payments on the selected days (exact)."""
    return slice_daily(payroll_rows(model), period).agg(
        F.count_distinct("transaction_id").cast("bigint").alias("employees")
    )


def monthly_headcount(model, months: DataFrame | None = None) -> DataFrame:
    """(month, headcount): exact distinct employee ids paid per month, optionally only for ``months``."""
    rows = payroll_rows(model).withColumn("month", F.trunc("txn_date", "month"))
    if months is not None:
        rows = slice_monthly(rows, months)
    return rows.groupBy("month").agg(F.count_distinct("transaction_id").cast("bigint").alias("headcount"))


def approx_employees_monthly(model, relative_error: float = 0.01) -> DataFrame:
    """(month, employees_estimate) for every calendar month from one HyperLogLog++ pass.

    Each month's sketch is built from map-side partial sketches, so no task ever
    holds a month's ids. The default 1% standard error keeps estimates well
    within 5% of the exact count; a month without payments is exactly 0.
    """
    sketches = (
        payroll_rows(model)
        .groupBy(F.trunc("txn_date", "month").alias("month_start"))
        .agg(F.approx_count_distinct("transaction_id", relative_error).alias("estimate"))
    )
    return model.months.join(sketches, on="month_start", how="left").select(
        F.col("month_start").alias("month"),
        F.coalesce(F.col("estimate"), F.lit(0)).cast("double").alias("employees_estimate"),
    )
