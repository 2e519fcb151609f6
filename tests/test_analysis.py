"""Reports over many selections, headcounts of any range and spending levels against plain versions."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random

import pytest

from ledgerspark.operators import headcount, levels, measures, reports
from ledgerspark.operators.selection import Period
from ledgerspark.operators.variants import payee_name
from ledgerspark.plans import jobs
from ledgerspark.plans.model import LedgerModel
from pyspark.sql import functions as F


def _plain_changes(values: list[float]) -> list[tuple[int, float, float]]:
    """The cheapest of all ways to cut a series."""
    n, ways = len(values), []
    noise = sum((b - a) ** 2 for a, b in itertools.pairwise(values)) / (n - 1) / 2
    for count in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), count):
            edges = [0, *cuts, n]
            if all(b - a >= 3 for a, b in itertools.pairwise(edges)):
                parts = [values[a:b] for a, b in itertools.pairwise(edges)]
                spread = sum((x - sum(part) / len(part)) ** 2 for part in parts for x in part)
                ways.append((round(spread + 3 * noise * math.log(n) * len(parts), 6), len(parts), cuts, [sum(part) / len(part) for part in parts]))
    _, _, cuts, means = min(ways)
    return [(cut, pytest.approx(means[i]), pytest.approx(means[i + 1])) for i, cut in enumerate(cuts)] if noise else []


def test_level_changes_are_the_cheapest_cuts():
    rnd = random.Random(8)
    found = 0
    for _ in range(150):
        size = rnd.randrange(6, 14)
        values = [float(rnd.choice([0, 40]) * (i > size // 2) + rnd.randrange(12)) for i in range(size)]
        changes = levels.level_changes(values)
        assert changes == _plain_changes(values)
        found += len(changes)
        assert [(i, 2 * a, 2 * b) for i, a, b in changes] == levels.level_changes([2 * v for v in values])
    assert found > 20
    assert levels.level_changes([1.0] * 40) == levels.level_changes([1.0, 9.0, 1.0, 9.0, 1.0]) == levels.level_changes([]) == []
    # Equal costs: the earliest cut.
    assert [i for i, *_ in levels.level_changes([0, 0, 0, 0, 50, 100, 100, 100, 100.0])] == [4]


def test_spending_changes(spark):
    rows = [(dt.date(2024 + i // 12, i % 12 + 1, 5), name, -100.0 if i < 10 else -500.0) for i in range(24) for name in (" Rent", "RENT ", None)]
    rows += [(None, "rent", -9999.0), (dt.date(2024, 1, 1), "", 70.0), (dt.date(2024, 1, 1), "once", None)]
    fact = spark.createDataFrame(rows, "txn_date date, category string, amount double").withColumn("amount", F.col("amount").cast("decimal(20,6)"))
    months = fact.where("txn_date IS NOT NULL").select(F.trunc("txn_date", "month").alias("month_start")).distinct()
    changes = {tuple(row) for row in levels.spending_changes(fact, months).collect()}
    assert changes == {("rent", dt.date(2024, 11, 1), 200.0, 1000.0), ("(uncategorized)", dt.date(2024, 11, 1), 100.0, 500.0)}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def feeds_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_headcount_of_any_range(spark, feeds_dir):
    fact = jobs.cash_transactions_fact(spark, feeds_dir).where("txn_date IS NOT NULL")
    people = [collections.defaultdict(set), collections.defaultdict(set)]
    for row in fact.select("txn_date", "source", "transaction_id", payee_name(F.col("description")).alias("payee")).collect():
        name = row.transaction_id if row.source == "Payroll" else row.payee
        if name:
            people[row.source != "Payroll"][row.txn_date.replace(day=1)].add(name)
    result = jobs.headcount_any_range(spark, feeds_dir).collect()
    months = {row.from_month for row in result}
    assert len(result) == len(months) * (len(months) + 1) // 2
    for row in result:
        for sets, estimate in zip(people, (row.employees_estimate, row.merchants_estimate)):
            exact = len(set().union(*(names for month, names in sets.items() if row.from_month <= month <= row.to_month)))
            assert abs(estimate - exact) <= 0.05 * exact
    day = dt.date(2024, 3, 15)
    ranges = spark.createDataFrame([(day, day + dt.timedelta(days=20))], "from_date date, to_date date")
    near = headcount.headcount(spark.table("analytics.daily_headcount"), ranges).first()
    exact = fact.where(F.col("txn_date").between(day, day + dt.timedelta(days=20)) & (F.col("source") == "Payroll")).select("transaction_id").distinct().count()
    assert near.employees_estimate == pytest.approx(exact, rel=0.05)


def test_report_by_selection_equals_single_reports(spark, feeds_dir):
    result = {row.selection: row for row in jobs.report_by_selection(spark, feeds_dir).collect()}
    assert {"2024", "2024-Q3", "2024-09", "weekends", "decembers"} <= set(result)
    model = LedgerModel.from_dir(spark, feeds_dir)
    quarter = Period("2024-07-01", "2024-09-30")
    row = result["2024-Q3"]
    assert row.days == 92
    single = reports.overview_kpis(model, quarter).first()
    assert [row[c] for c in ("revenue", "expenses", "net_income", "margin", "cash")] == [single[c] for c in ("revenue", "expenses", "net_income", "margin", "cash")]
    assert row.employees == measures.employees(model, quarter).first()[0]
    assert (row.net_pay, row.gross_pay) == (measures.total_payroll_net(model, quarter).first()[0], measures.total_payroll_gross(model, quarter).first()[0])
    assert row.net_pay_share == measures.payroll_pct_revenue(model, quarter).first().share
    assert result["decembers"].revenue == sum(r.revenue for name, r in result.items() if name.endswith("-12"))
    chosen = spark.createDataFrame([("x", dt.date(2024, 7, 1)), ("x", dt.date(2024, 7, 1)), ("x", dt.date(1900, 1, 1)), ("none", dt.date(1900, 1, 1))], "selection string, date date")
    only = jobs.report_by_selection(spark, feeds_dir, chosen).collect()
    assert [(r.selection, r.days, r.revenue) for r in only] == [("x", 1, measures.total_revenue(model, Period("2024-07-01", "2024-07-01")).first()[0])]
