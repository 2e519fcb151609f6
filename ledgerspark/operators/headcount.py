"""Distinct employees and merchants of any range of days, from one small sketch per day.

A sketch (HyperLogLog) stands for a set of names. Sketches of several days are merged
without counting anyone twice, so no range needs the transactions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.ledger import PAYROLL_SOURCE
from ledgerspark.operators.variants import payee_name, without_reference

#: 2 to this power counters per sketch: a standard error of 0.8 %, and at most 16 KB.
PRECISION = 14
EMPLOYEES, MERCHANTS = "employees", "merchants"


def daily_summaries(fact: DataFrame) -> DataFrame:
    """(date, employees, merchants): a sketch of those paid on each day; undated rows are left out.

    Employees are the ids of payroll payments, merchants the payees of all others.
    """
    dated = fact.where("txn_date IS NOT NULL").select(F.col("txn_date").alias("date"), "transaction_id", "source", without_reference(F.col("description")).alias("name"))
    paid = F.col("source") == PAYROLL_SOURCE
    staff = dated.where(paid).groupBy("date").agg(F.hll_sketch_agg("transaction_id", PRECISION).alias(EMPLOYEES))
    names = dated.where(~paid).select("date", "name").distinct().select("date", F.nullif(payee_name(F.col("name")), F.lit("")).alias("name"))
    return names.groupBy("date").agg(F.hll_sketch_agg("name", PRECISION).alias(MERCHANTS)).join(staff, "date", "full").select("date", EMPLOYEES, MERCHANTS)


def headcount(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (from_date, to_date, both included) with the estimated employees and merchants of each."""
    days = ranges.distinct().withColumn("date", F.explode(F.sequence("from_date", "to_date")))
    return _estimates(days.join(summaries, "date", "left").groupBy("from_date", "to_date"))


def headcount_of_month_ranges(summaries: DataFrame, months: DataFrame) -> DataFrame:
    """The estimates for each pair of ``months`` (month_start), from the first day of one to the last of the other."""
    by_month = summaries.groupBy(F.trunc("date", "month").alias("month")).agg(*(F.hll_union_agg(kind).alias(kind) for kind in (EMPLOYEES, MERCHANTS)))
    step = F.expr("INTERVAL 1 MONTH")
    last = months.agg(F.max("month_start").alias("last")).first().last
    pairs = months.select(F.col("month_start").alias("from_month"), F.explode(F.sequence("month_start", F.lit(last), step)).alias("to_month"))
    covered = pairs.withColumn("month", F.explode(F.sequence("from_month", "to_month", step)))
    return _estimates(covered.join(by_month, "month", "left").groupBy("from_month", "to_month"))


def _estimates(groups) -> DataFrame:
    return groups.agg(*(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(kind)), F.lit(0)).cast("double").alias(f"{kind}_estimate") for kind in (EMPLOYEES, MERCHANTS)))
