"""Date selections: one inclusive range of days that filters daily and monthly data.

Selected days are the calendar days in ``[start, end]``. Daily tables are
filtered to exactly those days; monthly views are filtered to every month that
contains a selected day, so a partial month selects the whole month.

Every dated fact row lies inside the calendar (the calendar spans the same
feeds), so a day slice is a plain date predicate. On a stored typed table it
reaches the Parquet scan; raw feeds hold dates as text and are read whole. Month slices are left-semi joins against the selected months,
broadcast because there are at most 120,000 months in any calendar.
"""

from __future__ import annotations

import calendar as _pycal
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def shift_months(day: dt.date, months: int, keep_month_end: bool = False) -> dt.date:
    """Move a date by whole months; a day missing in the target month becomes its last day.

    With ``keep_month_end`` a month's last day maps to the target month's last
    day (2025-02-28 back 12 months is 2024-02-29).
    """
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = _pycal.monthrange(year, month + 1)[1]
    is_month_end = day.day == _pycal.monthrange(day.year, day.month)[1]
    target = last if (keep_month_end and is_month_end) else min(day.day, last)
    return dt.date(year, month + 1, target)


@dataclass(frozen=True)
class Period:
    """An inclusive date range; an open end selects the whole calendar on that side."""

    start: dt.date | str | None = None
    end: dt.date | str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))

    def contains(self, c: Column | str) -> Column:
        """Predicate: the date column lies in the range (NULL dates never do)."""
        col = F.col(c) if isinstance(c, str) else c
        cond = col.isNotNull()
        if self.start is not None:
            cond = cond & (col >= F.lit(self.start))
        if self.end is not None:
            cond = cond & (col <= F.lit(self.end))
        return cond

    def closed(self, bounds: DataFrame) -> Period:
        """The range with an open side ended at the calendar's; ``bounds`` is its one row of first and last day."""
        if self.start and self.end:
            return self
        dmin, dmax = bounds.select("dmin", "dmax").first()
        return Period(self.start or dmin, self.end or dmax)

    def year_earlier(self) -> Period:
        """The same closed range twelve months earlier; a month-end end stays a month end."""
        return Period(
            shift_months(self.start, -12) if self.start else None,
            shift_months(self.end, -12, keep_month_end=True) if self.end else None,
        )


def selected_months(bounds: DataFrame, period: Period) -> DataFrame:
    """(month_start) of every month holding a selected day.

    Calendar days are contiguous, so the selected days are the one range
    ``[max(start, dmin), min(end, dmax)]``; its months are generated from the
    one-row bounds without scanning days.
    """
    lo = F.col("dmin") if period.start is None else F.greatest(F.col("dmin"), F.lit(period.start))
    hi = F.col("dmax") if period.end is None else F.least(F.col("dmax"), F.lit(period.end))
    months = F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH"))
    return bounds.select(F.explode(F.when(lo <= hi, months)).alias("month_start"))


def slice_daily(df: DataFrame, period: Period, date_col: str = "txn_date") -> DataFrame:
    """Rows of a daily table or the fact dated on selected days; undated rows never qualify."""
    return df.filter(period.contains(date_col))


def slice_monthly(df: DataFrame, months: DataFrame, month_col: str = "month") -> DataFrame:
    """Rows of a monthly view whose month is one of ``months`` (a broadcast left-semi join)."""
    keys = F.broadcast(months.select(F.col("month_start").alias(month_col)))
    return df.join(keys, on=month_col, how="left_semi")


def bridge_selection(calendar: DataFrame, bounds: DataFrame, period: Period) -> DataFrame:
    """(date, month_start, selected): every day of the months the selection touches.

    Days select their months and those months select all their days; selected
    is true for the days inside the range itself.
    """
    months = selected_months(bounds, period)
    return calendar.join(F.broadcast(months), on="month_start", how="left_semi").select(
        "date", "month_start", period.contains("date").alias("selected")
    )
