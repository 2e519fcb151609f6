"""Months in which a category's spending moved to a new level."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_MONTHS = 3
PENALTY = 3.0
NO_CATEGORY = "(uncategorized)"


def level_changes(values: list[float]) -> list[tuple[int, float, float]]:
    """Where a series is cut into stretches of different levels: place, mean before and mean after.

    The cuts keep the squared distances from each stretch's mean small; a stretch
    costs ``PENALTY * v * ln(n)``, with ``v`` half the mean squared step between
    neighbours, so noise alone isn't cut. Among equal costs the fewest stretches and
    then the earliest cuts win. Series of under two stretches' length have no cuts.
    """
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * max(n - 1, 1))
    if n < 2 * LEAST_MONTHS or not noise:
        return []
    middle = math.fsum(values) / n
    sums, squares = [0.0], [0.0]
    for value in values:
        sums.append(sums[-1] + value - middle)
        squares.append(squares[-1] + (value - middle) ** 2)
    fixed, tie = PENALTY * noise * math.log(n), 1e-9 * squares[-1]
    best: list[tuple[float, list[int]] | None] = [(0.0, []), *[None] * n]  # per end: cost and starts of the stretches
    for end in range(LEAST_MONTHS, n + 1):
        for start in range(end - LEAST_MONTHS + 1):
            if best[start] is None:
                continue
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, starts = best[start][0] + spread + fixed, [*best[start][1], start]
            known = best[end]
            if known is None or cost < known[0] - tie or (cost <= known[0] + tie and (len(starts), starts) < (len(known[1]), known[1])):
                best[end] = cost, starts
    edges = [*best[n][1], n]
    means = [math.fsum(values[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
    return [(edges[i], means[i - 1], means[i]) for i in range(1, len(means))]


def spending_changes(fact: DataFrame, months: DataFrame) -> DataFrame:
    """(category, month, level_before, level_after): the first month of each new level of a category's outflows.

    Categories are compared in lower case without outer spaces, a missing one as
    ``(uncategorized)``. Months without outflows count as 0. A series has one value
    per month of the calendar, however many transactions there are.
    """
    calendar = [row.month_start for row in months.orderBy("month_start").collect()]
    places = {month: i for i, month in enumerate(calendar)}
    name = F.lower(F.trim("category"))
    spent = fact.where("txn_date IS NOT NULL").groupBy(F.when(name != "", name).otherwise(NO_CATEGORY).alias("category"), F.trunc("txn_date", "month").alias("month"))
    series = spent.agg(F.sum(F.greatest(-F.col("amount"), F.lit(0))).cast("double").alias("outflow")).groupBy("category").agg(F.collect_list(F.struct("month", "outflow")).alias("months"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for category, spent_in in zip(*(batch.column(name).to_pylist() for name in ("category", "months"))):
                values = [0.0] * len(calendar)
                for item in spent_in:
                    values[places[item["month"]]] = item["outflow"] or 0.0
                rows += ((category, calendar[at], before, after) for at, before, after in level_changes(values))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.string(), pa.date32(), pa.float64(), pa.float64()]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds)], ["category", "month", "level_before", "level_after"])

    return series.mapInArrow(cut, "category string, month date, level_before double, level_after double")
