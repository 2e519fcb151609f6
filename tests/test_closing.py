"""Restated months, category suggestions and the cash forecast on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from ledgerspark.operators.restatement import restated_months
from ledgerspark.operators.suggestions import suggest_categories
from ledgerspark.schemas import landed_schema


def test_rows_delivered_after_a_month_closed_are_late(spark):
    def row(date, kind, amount, exported):
        return (date, "id", "memo", None, kind, amount, None, "file.csv", exported and dt.datetime.fromisoformat(exported + "+00:00"))

    rows = [
        row("2024-01-31", "Credit", "100", "2024-02-10T23:59:59"),
        row("2024-01-05", "Credit", "7", "2024-02-11T00:00:00"),
        row("05.01.2024", "debit", "30,5", "2024-03-01T00:00:00"),
        row("2024-03-01", "Debit", "4", None),
        row("2024-03-01", "Debit", "", "2024-03-02T00:00:00"),
        row(None, "Debit", "9", "2024-03-02T00:00:00"),
    ]
    feeds = {"bank_main_raw": spark.createDataFrame(rows, landed_schema("bank_main_raw"))}
    got = sorted(map(tuple, restated_months(feeds).collect()))
    assert got == [(dt.date(2024, 1, 1), 100, 107, 0, D("30.5"), 2), (dt.date(2024, 3, 1), 0, 0, 4, 4, 0)]


def test_suggestions_follow_the_description_then_the_counterparty(spark):
    rows = [
        ("Beans #1", "Supplies"), ("Beans #2", " supplies "), ("BEANS #3", None), ("Beans #1", ""),
        ("Rent", "Housing"), ("Rent", "(uncategorized)"), ("Rent", " "), ("Unknown", None), (None, None), ("Till", "Sales"),
    ]
    got = {r.description: (r.rows, r.suggested_category) for r in suggest_categories(spark.createDataFrame(rows, "description string, category string")).collect()}
    assert {d: (n, c and c.lower()) for d, (n, c) in got.items()} == {
        "BEANS #3": (1, "supplies"), "Beans #1": (1, "supplies"), "Rent": (2, "housing"), "Unknown": (1, None)
    }
