"""Refreshes and ingest runs: what they store, and comparisons over open-ended periods."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import quality
from ledgerspark.operators.selection import Period
from ledgerspark.operators.typing import typed_feed
from ledgerspark.plans import jobs
from ledgerspark.sinks import tables as sinks
from ledgerspark.sources.feeds import read_feed

from frames import assert_same_bag


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_open_periods_compare_with_a_year_earlier(spark, data_root):
    """An open side means the calendar's end, so the range a year earlier never covers the range itself."""
    feeds_dir = f"{data_root}/odd"
    dmin, dmax = jobs.date_bounds(spark, feeds_dir).first()
    day = dt.date(2024, 3, 15)
    for start, end, closed in ((None, None, (dmin, dmax)), (day, None, (day, dmax)), (None, day, (dmin, day))):
        expected = jobs.revenue_yoy(spark, feeds_dir, *closed).first()
        assert jobs.revenue_yoy(spark, feeds_dir, start, end).first() == expected
        assert jobs.overview_kpis(spark, feeds_dir, start, end).first().revenue_yoy == expected.revenue_yoy
        assert expected.prior != expected.current
    assert Period(day, day).year_earlier() == Period(dt.date(2023, 3, 15), dt.date(2023, 3, 15))


def test_refresh_finds_date_ranges_without_reading_the_fact(spark, tmp_path):
    """The made-up rows count how often they are read whole: once, when they are stored."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        read.add(1)
        return f"row {i}"

    days = F.when(F.col("id") % 5 > 0, F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 90).cast("int")))
    df = spark.range(2_000).select(days.alias("txn_date"), text("id").alias("description"))
    stored = sinks.write_date_clustered(df, "txn_date", "ranges_check.fact", str(tmp_path / "fact"))
    assert read.value == 2_000
    assert_same_bag(_rows(stored), _rows(df))


def test_known_sums_per_day_save_a_scan_for_the_date_ranges(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("date")
    def day(i):
        read.add(1)
        return dt.date(2024, 1, 1 + i % 28) if i % 5 else None

    df = spark.range(500).select(day("id").alias("txn_date"), "id")
    day_rows = df.groupBy("txn_date").agg(F.count(F.lit(1)).alias("rows"), F.sum("id").alias("other")).localCheckpoint()
    before = read.value
    clustered = sinks.clustered_by_date(df, "txn_date", day_rows=day_rows)
    assert read.value == before
    assert_same_bag(_rows(clustered), _rows(df))


def test_rejected_values_are_found_without_making_cells_of_all_rows(spark, data_root):
    feeds = {"card_raw": read_feed(spark, f"{data_root}/odd", "card_raw")}
    plan = quality.quarantine_rejected_values(feeds)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan and "Filter" in plan[plan.index("Generate") :]
    assert "RLIKE" in plan[plan.index("Generate") :].split("Filter", 1)[1]
