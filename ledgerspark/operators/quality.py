"""Data-quality jobs over the landed feeds.

The profiles count every distinct raw text first (map-side partial counts,
one shuffle) and parse only the distinct values. Cell-level jobs read each feed
once, turning its typed columns into (column, text) cells with one ``explode``
instead of one scan per column.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import (
    EMPTY,
    NULL,
    OK,
    REJECTED,
    UNPARSED,
    date_status,
    money_status,
    try_parse_date,
    try_parse_money,
)
from ledgerspark.schemas import FACT_COLUMNS, FEEDS


def _union(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for df in frames[1:]:
        result = result.unionByName(df)
    return result


def date_cells(feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed, column, text) of the date column of every row of every feed."""
    return _union(
        [
            raw.select(F.lit(name).alias("feed"), F.lit(FEEDS[name][1]).alias("column"), F.col(FEEDS[name][1]).alias("text"))
            for name, raw in feeds.items()
        ]
    )


def money_cells(feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed, column, text) of every money cell of every feed, one scan per feed."""
    frames = []
    for name, raw in feeds.items():
        money = FEEDS[name][2]
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in money]))
        frames.append(raw.select(F.lit(name).alias("feed"), cells.alias("cell")).select("feed", "cell.column", "cell.text"))
    return _union(frames)


def date_text_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """(text, parsed, status, rows) for every distinct date text over all feeds, NULL as one group."""
    counts = date_cells(feeds).groupBy("text").agg(F.count(F.lit(1)).alias("rows"))
    status = date_status("text")
    return counts.select(
        "text",
        F.when(status == OK, try_parse_date("text")).alias("parsed"),
        status.alias("status"),
        "rows",
    )


def money_text_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """(text, value, status, rows) for every distinct money text over all money columns."""
    counts = money_cells(feeds).groupBy("text").agg(F.count(F.lit(1)).alias("rows"))
    status = money_status("text")
    return counts.select(
        "text",
        F.when(status == OK, try_parse_money("text")).alias("value"),
        status.alias("status"),
        "rows",
    )


def feed_validation_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed, column, rows, ok, missing, unparsed, rejected) per feed and typed column.

    Dates: missing is NULL text and unparsed any other shape, the empty text
    included. Money: missing is NULL or empty after the edits; unparsed is 0.
    The four counts add up to rows.
    """
    reports = []
    for name, raw in feeds.items():
        _, date_col, money, _ = FEEDS[name]
        status = {date_col: date_status(date_col)} | {c: money_status(c) for c in money}
        cells = raw.select(*(s.alias(column) for column, s in status.items()))  # each cell's status is worked out once
        counts = [
            F.struct(
                F.lit(column).alias("column"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(column) == OK).alias("ok"),
                F.count_if(F.col(column).isin(NULL, EMPTY)).alias("missing"),
                F.count_if(F.col(column) == UNPARSED).alias("unparsed"),
                F.count_if(F.col(column) == REJECTED).alias("rejected"),
            )
            for column in status
        ]
        reports.append(cells.agg(F.array(*counts).alias("counts")).select(F.lit(name).alias("feed"), F.inline("counts")))
    return _union(reports)


def assert_no_rejections(report: DataFrame) -> DataFrame:
    """Fail when any value of the validation report was rejected; return the report otherwise."""
    bad = report.filter(F.col("rejected") > 0).select("feed", "column", "rejected").collect()
    if bad:
        detail = ", ".join(f"{r.feed}.{r.column}: {r.rejected}" for r in bad)
        raise ValueError(f"rejected values in the feeds: {detail}")
    return report


def quarantine_rejected_values(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per rejected date or money cell, with the record id and delivery of its row.

    (feed, column, text, record_id, export_file, exported_at); each copy of a
    repeated raw row yields its own row. NULL, empty and other-shaped dates are
    not rejections.
    """
    frames = []
    for name, raw in feeds.items():
        columns, date_col, money, record_id = FEEDS[name]
        rejected = {date_col: date_status(date_col) == REJECTED} | {c: money_status(c) == REJECTED for c in money}
        cells = [F.when(is_rejected, F.struct(F.lit(c).alias("column"), F.col(c).alias("text"))) for c, is_rejected in rejected.items()]
        # Only the few rows that hold a rejected value are turned into cells.
        exploded = raw.filter(reduce(or_, rejected.values())).select(
            F.lit(name).alias("feed"),
            F.col(record_id).alias("record_id"),
            "export_file",
            "exported_at",
            F.explode(F.array_compact(F.array(*cells))).alias("cell"),
        )
        frames.append(exploded.select("feed", "cell.column", "cell.text", "record_id", "export_file", "exported_at"))
    return _union(frames)


def duplicate_export_rows(fact: DataFrame) -> DataFrame:
    """Fact rows that occur more than once with identical values in all eight columns, with their copies.

    Grouping treats NULL as equal to NULL and compares text exactly; partial
    counts on each partition collapse even a group holding a third of all rows.
    """
    return (
        fact.groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def late_export_rows(feeds: dict[str, DataFrame], lag_days: int = 14) -> DataFrame:
    """(feed, export_month, late_rows, max_delay_days) for rows delivered more than ``lag_days`` after their date.

    The delay runs from the typed date to the UTC date of delivery; rows whose
    date does not type are not counted.
    """
    frames = []
    for name, raw in feeds.items():
        date_col = FEEDS[name][1]
        delivered = utc_date("exported_at")
        frames.append(
            raw.select(
                F.lit(name).alias("feed"),
                F.trunc(delivered, "month").alias("export_month"),
                F.datediff(delivered, try_parse_date(date_col)).alias("delay"),
            )
        )
    late = _union(frames).filter(F.col("delay") > lag_days)
    return late.groupBy("feed", "export_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"), F.max("delay").cast("int").alias("max_delay_days")
    )
