"""Recurring outflows: the counterparties paid month after month.

Rent, utilities, insurance, software and salaries are paid in nearly every
month between the first and the last payment; purchases come and go. Knowing
which outflows recur, and what they cost per month, separates the fixed part
of the burn from the variable part, which is what runway planning needs.

The fact's dated outflows are first summed per (description, month), with
partial sums on every partition before the shuffle, so the hot card merchant
(about a tenth of the card rows) becomes one small row per task and month.
The second aggregation then meets at most one row per description and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.schemas import MONEY_SUM

# A description is recurring when it was paid in at least this many months...
MIN_MONTHS = 3
# ...and in at least this share of the months from its first payment to its last.
MIN_COVERAGE = 0.75


def _description_months(fact: DataFrame) -> DataFrame:
    """(description, month, outflow, rows): dated outflows summed per description and month."""
    return (
        fact.filter((F.col("amount") < 0) & F.col("txn_date").isNotNull())
        .groupBy("description", F.trunc("txn_date", "month").alias("month"))
        .agg(F.sum(-F.col("amount")).alias("outflow"), F.count(F.lit(1)).alias("rows"))
    )


def _is_recurring(months_active: F.Column, span: F.Column, min_months: int, min_coverage: float) -> F.Column:
    return (months_active >= F.lit(min_months)) & ((months_active / span) >= F.lit(min_coverage))


def recurring_outflows(fact: DataFrame, min_months: int = MIN_MONTHS, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Per fact description: how regularly it was paid and what it cost.

    (description, outflow_rows, months_active, first_month, last_month,
    span_months, coverage, total_outflow, avg_monthly_outflow, recurring).
    Only dated rows with a negative amount count; outflows are positive
    numbers. ``span_months`` counts the months from the first to the last
    payment, both included; ``coverage`` is ``months_active / span_months``;
    ``avg_monthly_outflow`` is the total over the active months. A NULL
    description forms its own row.
    """
    monthly = _description_months(fact)
    per_description = monthly.groupBy("description").agg(
        F.sum("rows").cast("bigint").alias("outflow_rows"),
        F.count(F.lit(1)).cast("bigint").alias("months_active"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.sum("outflow").cast(MONEY_SUM).alias("total_outflow"),
    )
    span = (F.months_between("last_month", "first_month").cast("int") + 1).alias("span_months")
    return per_description.select(
        "description",
        "outflow_rows",
        "months_active",
        "first_month",
        "last_month",
        span,
        (F.col("months_active") / span).alias("coverage"),
        "total_outflow",
        (F.col("total_outflow") / F.col("months_active")).cast(MONEY_SUM).alias("avg_monthly_outflow"),
    ).withColumn("recurring", _is_recurring(F.col("months_active"), F.col("span_months"), min_months, min_coverage))


def fixed_variable_burn(fact: DataFrame, min_months: int = MIN_MONTHS, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Per transaction month: outflows to recurring descriptions (fixed) and to all others (variable).

    (month, fixed_outflow, variable_outflow, total_outflow, fixed_share).
    A description is recurring as in ``recurring_outflows``, judged over the
    whole history, so a month's split does not depend on which months are
    shown. Only dated outflows count; months without any outflow are absent.

    The description's activity is taken with a window partitioned by
    description over its monthly rows (at most one per month), so no join
    and no broadcast of the description list is needed.
    """
    by_description = Window.partitionBy("description")
    monthly = _description_months(fact)
    first, last = F.min("month").over(by_description), F.max("month").over(by_description)
    months_active = F.count(F.lit(1)).over(by_description)
    span = F.months_between(last, first).cast("int") + 1
    flagged = monthly.select(
        "month", "outflow", _is_recurring(months_active, span, min_months, min_coverage).alias("recurring")
    )
    totals = flagged.groupBy("month").agg(
        F.coalesce(F.sum(F.when(F.col("recurring"), F.col("outflow"))), F.lit(0)).cast(MONEY_SUM).alias("fixed_outflow"),
        F.coalesce(F.sum(F.when(~F.col("recurring"), F.col("outflow"))), F.lit(0)).cast(MONEY_SUM).alias("variable_outflow"),
        F.sum("outflow").cast(MONEY_SUM).alias("total_outflow"),
    )
    share = F.try_divide(F.col("fixed_outflow").cast("double"), F.col("total_outflow").cast("double"))
    return totals.withColumn("fixed_share", share)
