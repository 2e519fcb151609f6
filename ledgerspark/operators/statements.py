"""The six report views and the aggregates behind them.

Every view aggregates transactions before it meets the calendar: the fact is
rolled up to one row per day (a partial aggregate on each partition, then one
shuffle of at most one row per day per partition), and only that rollup is
joined to the calendar. Join sides are therefore bounded by the date span,
whatever the transaction volume, and payday or hot-merchant skew is absorbed by
the map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.ledger import BANK_SOURCES, category_label
from ledgerspark.schemas import MONEY_SUM, PAY_COMPONENTS


def _money(c) -> F.Column:
    return c.cast(MONEY_SUM)


def inflow(amount: str = "amount") -> F.Column:
    """Positive amounts, else 0 (NULL amounts count as 0)."""
    a = F.col(amount)
    return F.when(a > 0, a).otherwise(F.lit(0))


def outflow(amount: str = "amount") -> F.Column:
    """Negative amounts as positive numbers, else 0."""
    a = F.col(amount)
    return F.when(a < 0, -a).otherwise(F.lit(0))


def daily_rollup(fact: DataFrame) -> DataFrame:
    """One row per txn_date (NULL date included) with the day's partial sums.

    rows: fact rows; amounts: non-NULL amounts; inflow and outflow: positive
    sums; net: signed sum (NULL when the day has no amount); bank_net: signed
    sum of the checking-account rows only.
    """
    a = F.col("amount")
    return fact.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(a).alias("amounts"),
        F.sum(inflow()).alias("inflow"),
        F.sum(outflow()).alias("outflow"),
        F.sum(a).alias("net"),
        F.sum(F.when(F.col("source").isin(BANK_SOURCES), a)).alias("bank_net"),
    )


def calendar_days(calendar: DataFrame, daily: DataFrame) -> DataFrame:
    """Every calendar day with its rollup columns, NULL on idle days. Undated rows match no day."""
    return calendar.select("date", "month_start").join(
        daily.withColumnRenamed("txn_date", "date"), on="date", how="left"
    )


def calendar_fill(calendar: DataFrame, daily: DataFrame) -> DataFrame:
    """(date, txn_rows, net_amount) for every calendar day; 0 rows and NULL net when idle."""
    days = calendar_days(calendar, daily)
    return days.select(
        "date",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("txn_rows"),
        _money(F.col("net")).alias("net_amount"),
    )


def monthly_pnl(fact: DataFrame, calendar: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Revenue, expenses and net income per calendar month.

    revenue and expenses are 0 for a month without amounts, while net_income is
    the signed sum and stays NULL there: it is not revenue minus expenses.
    Undated transactions are dropped.
    """
    days = calendar_days(calendar, daily if daily is not None else daily_rollup(fact))
    return days.groupBy(F.col("month_start").alias("month")).agg(
        _money(F.coalesce(F.sum("inflow"), F.lit(0))).alias("revenue"),
        _money(F.coalesce(F.sum("outflow"), F.lit(0))).alias("expenses"),
        _money(F.sum("net")).alias("net_income"),
    )


def monthly_cashflow(fact: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Signed sum per transaction month over all sources, without the calendar.

    Undated rows form one group with a NULL month; a group of only NULL amounts
    sums to NULL. With ``daily`` (a ``daily_rollup`` of the fact) its days are
    summed instead of the fact.
    """
    amounts = fact.select("txn_date", "amount") if daily is None else daily.select("txn_date", F.col("net").alias("amount"))
    return amounts.groupBy(F.trunc("txn_date", "month").alias("month")).agg(
        _money(F.sum("amount")).alias("net_cash_flow")
    )


def monthly_payroll(payroll_detail: DataFrame) -> DataFrame:
    """Each of the eleven pay-slip components summed per pay month (NULL month for undated slips)."""
    return payroll_detail.groupBy(F.trunc("pay_date", "month").alias("month")).agg(
        *[_money(F.sum(c)).alias(c) for c in PAY_COMPONENTS]
    )


def daily_bank_net(fact: DataFrame, calendar: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """(date, daily_net): net checking-account movement of every calendar day, 0 when idle.

    With ``daily`` (a ``daily_rollup`` of the fact) its bank_net column is used
    instead of aggregating the fact again.
    """
    if daily is not None:
        per_day = daily.select(F.col("txn_date").alias("date"), F.col("bank_net").alias("net"))
    else:
        bank = fact.filter(F.col("source").isin(BANK_SOURCES))
        per_day = bank.groupBy(F.col("txn_date").alias("date")).agg(F.sum("amount").alias("net"))
    return calendar.select("date").join(per_day, on="date", how="left").select(
        "date", _money(F.coalesce(F.col("net"), F.lit(0))).alias("daily_net")
    )


def running_total(days: DataFrame, value: str, out: str, date_col: str = "date") -> DataFrame:
    """Cumulative sum of ``value`` in date order over a gap-free daily table.

    A single ordered window would put every day into one task. Instead the days
    are summed per year in a window partitioned by year, and each year adds the
    total of all earlier years, taken from a window over the (at most 10,000)
    yearly totals, which is broadcast back.
    """
    with_year = days.withColumn("_year", F.year(date_col))
    yearly = with_year.groupBy("_year").agg(F.sum(value).alias("_year_total"))
    before = Window.orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = yearly.select("_year", F.coalesce(F.sum("_year_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_year").orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        with_year.join(F.broadcast(offsets), on="_year", how="inner")
        .withColumn(out, _money(F.col("_offset") + F.sum(value).over(within)))
        .drop("_year", "_offset")
    )


def daily_cash_balance(fact: DataFrame, calendar: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """(date, cash_balance): running bank movement from zero over the whole calendar.

    The exported balance column is ignored; card and payroll rows never move the
    balance, and days after the last bank row carry the final value forward.
    """
    return running_total(daily_bank_net(fact, calendar, daily), "daily_net", "cash_balance").select(
        "date", "cash_balance"
    )


def daily_burn_mtd(fact: DataFrame, calendar: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """(date, burn_mtd): gross outflow of all sources from the first of the month to each day.

    A window partitioned by month keeps the running sum distributed.
    """
    days = calendar_days(calendar, daily if daily is not None else daily_rollup(fact))
    mtd = Window.partitionBy("month_start").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "date",
        _money(F.sum(F.coalesce(F.col("outflow"), F.lit(0))).over(mtd)).alias("burn_mtd"),
    )


def expense_by_category_month(fact: DataFrame) -> DataFrame:
    """Outflows as a positive number per transaction month and labelled category.

    NULL, empty and a literal '(Uncategorized)' share one label; case and spaces
    are significant. An inflow-only pair appears with 0; undated rows form the
    NULL month.
    """
    return fact.groupBy(
        F.trunc("txn_date", "month").alias("month"), category_label("category").alias("category")
    ).agg(_money(F.sum(outflow())).alias("expenses"))


def transaction_count(fact: DataFrame) -> DataFrame:
    """One row: the fact's row count, undated and repeated rows included."""
    return fact.agg(F.count(F.lit(1)).alias("fact_rows"))


def report_order(expenses_by_category: DataFrame) -> DataFrame:
    """Number the category view in report order: month ascending (NULL last), expenses descending, category.

    A single ordered window would number every row in one task. Instead each
    month's rows are numbered in a window partitioned by month, and each month
    adds the number of rows of all earlier months, taken from a window over
    one count per month (bounded by the calendar's months, plus the NULL
    month) and broadcast back.
    """
    within = Window.partitionBy("month").orderBy(F.desc("expenses"), F.asc("category"))
    ranked = expenses_by_category.withColumn("_rank", F.row_number().over(within))
    counts = expenses_by_category.groupBy("month").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(F.asc_nulls_last("month")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("month").alias("_month"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    joined = ranked.join(F.broadcast(offsets), on=ranked["month"].eqNullSafe(offsets["_month"]), how="inner")
    return joined.select(
        (F.col("_offset") + F.col("_rank")).cast("bigint").alias("position"), "month", "category", "expenses"
    )


def preview(view: DataFrame, n: int = 5, order_by: str = "month") -> DataFrame:
    """The first ``n`` rows of a view in ``order_by`` order (a distributed top-k)."""
    return view.orderBy(F.asc_nulls_last(order_by)).limit(n)
