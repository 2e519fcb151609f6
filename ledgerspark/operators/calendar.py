"""The day and month dimensions.

The calendar spans the earliest to the latest dated bank, card or payroll
payment, both ends included, with no gaps and without widening to whole months.
Pay-slip detail does not extend it. It is generated from a one-row bounds
aggregate, so its size depends on the date span only, never on the data volume:
at most one row per day of four-digit years.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _today(today: dt.date | str | None) -> Column:
    if today is None:
        return F.current_date()
    return F.lit(str(today)).cast("date")


def date_bounds(bank: DataFrame, card: DataFrame, payroll: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """One row (dmin, dmax): earliest and latest typed date over the three feeds.

    Both bounds fall back to ``today`` (the run's current date by default) when
    no row is dated. One pass computes both bounds from partial aggregates.
    """
    dates = (
        bank.select(F.col("txn_date").alias("d"))
        .unionByName(card.select(F.col("txn_date").alias("d")))
        .unionByName(payroll.select(F.col("pay_date").alias("d")))
    )
    return dates.agg(
        F.coalesce(F.min("d"), _today(today)).alias("dmin"),
        F.coalesce(F.max("d"), _today(today)).alias("dmax"),
    )


def bounds_from_days(daily: DataFrame, today: dt.date | str | None = None, date_col: str = "txn_date") -> DataFrame:
    """The same (dmin, dmax) as ``date_bounds``, read from a per-day rollup of the fact.

    The fact holds exactly the dated bank, card and payroll payments, so its
    days have the same span; a rollup has one row per day, whatever the volume.
    """
    return daily.agg(
        F.coalesce(F.min(date_col), _today(today)).alias("dmin"),
        F.coalesce(F.max(date_col), _today(today)).alias("dmax"),
    )


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per day from dmin to dmax, both included."""
    return bounds.select(F.explode(F.sequence("dmin", "dmax")).alias("date"))


def calendar(spine: DataFrame) -> DataFrame:
    """Day attributes: month start, year, quarter, month number and a ``yyyy-MM`` label."""
    d = F.col("date")
    return spine.select(
        d.alias("date"),
        F.trunc(d, "month").alias("month_start"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )


def months(bounds: DataFrame) -> DataFrame:
    """The month dimension: every month start from dmin's month to dmax's.

    Equal to the distinct month starts of the calendar, generated directly from
    the bounds instead of deduplicating days.
    """
    first = F.trunc("dmin", "month")
    last = F.trunc("dmax", "month")
    return bounds.select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
