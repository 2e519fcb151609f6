"""Merchants are found behind misspelled names, and feeds that stop delivering are reported."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import counterparties
from ledgerspark.operators.variants import payee_name
from ledgerspark.plans import jobs
from ledgerspark.sources.feeds import read_feed
from ledgerspark.streaming import alerts, replay


def _misspelled(name: str, rnd: random.Random) -> str:
    at = rnd.randrange(len(name))
    return name[:at] + rnd.choice(["", name[at] * 2, "q"]) + name[at + 1 :]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_misspelled_merchants_keep_their_label(spark, data_root, folder):
    """A hundredth of the rows with a common name gets a made-up misspelling."""
    rnd = random.Random(6)
    rows = jobs.cash_transactions_fact(spark, f"{data_root}/{folder}").where("source <> 'Payroll' AND description IS NOT NULL")
    rows = rows.select("description", "amount", payee_name(F.col("description")).alias("name")).collect()
    counts: dict[str, int] = {}
    for row in rows:
        counts[row.name] = counts.get(row.name, 0) + 1
    common = {name for name, n in counts.items() if n >= 20 and n * 5000 >= len(rows)}
    changed = [(row.name, _misspelled(row.name, rnd)) if row.name in common and len(row.name) >= 8 and rnd.random() < 0.01 else (row.name, None) for row in rows]
    table = spark.createDataFrame([(wrong or row.description, row.amount) for row, (_, wrong) in zip(rows, changed)], "description string, amount decimal(20,6)")
    result = {row.description: row for row in counterparties.counterparty_clusters(table).collect()}
    assert sum(row.rows for row in result.values()) == len(rows) and all(row.counterparty is not None for row in result.values())
    labels = {}
    for row, (name, wrong) in zip(rows, changed):
        if not wrong:
            assert labels.setdefault(name, result[row.description].counterparty) == result[row.description].counterparty
    assert len({labels[name] for name in common if name in labels}) == len(common)
    wrongs = [(name, wrong) for name, wrong in changed if wrong]
    assert wrongs and sum(result[wrong].counterparty == labels[name] for name, wrong in wrongs) >= 0.9 * len(wrongs)


def test_long_and_empty_names(spark):
    rows = [("x" * 5000, 30), ("x" * 4999, 1), (" #5", 1), ("", 40), ("Bean House #1", 40), ("BEAN HOUSE", 2), ("bean hose", 1), ("bean hosen", 1)]
    table = spark.createDataFrame([(name, None) for name, n in rows for _ in range(n)], "description string, amount decimal(20,6)")
    labels = {row.description: row.counterparty for row in counterparties.counterparty_clusters(table).collect()}
    assert labels["x" * 4999] == "x" * 5000 and labels[" #5"] == labels[""] == ""
    assert labels["Bean House #1"] == labels["BEAN HOUSE"] == labels["bean hose"] == "bean house" and labels["bean hosen"] == "bean hosen"
    assert counterparties.counterparty_clusters(table.where("false")).collect() == []


def _silences(times: dict[str, list[dt.datetime]], idle: dt.timedelta) -> set[tuple]:
    now = max((t for some in times.values() for t in some), default=None)
    result = set()
    for feed, some in times.items():
        some = sorted(some)
        result |= {(feed, a, b) for a, b in zip(some, some[1:]) if b - a > idle}
        if some and now - some[-1] > idle:
            result.add((feed, some[-1], None))
    return result


def test_alerts_are_raised_once_and_while_silent(spark):
    start, day = dt.datetime(2024, 1, 1, 8, 30), dt.timedelta(days=1)
    batches = [[("a", 0), ("b", 0), ("a", 3)], [("b", 11), ("b", 11)], [("b", 12), ("a", 19), ("a", 19.01)], [("b", 19.0), ("a", 26.02)]]
    known, seen = spark.createDataFrame([], alerts._SCHEMA), {"a": [], "b": []}
    for batch in batches:
        rows = spark.createDataFrame([(feed, start + day * at) for feed, at in batch], "feed string, exported_at timestamp")
        for feed, at in batch:
            seen[feed].append(start + day * at)
        known = alerts.merge_deliveries(known, rows)
        want = _silences(seen, 7 * day)
        assert {tuple(row) for row in alerts.delivery_alerts(known).collect()} == want
        again = alerts.delivery_alerts(alerts.merge_deliveries(known, rows)).collect()
        assert len(again) == len(want) and {tuple(row) for row in again} == want


def test_alerts_after_streaming_all_feeds(spark, data_root):
    folder = f"{data_root}/sf0.001"
    times = {feed: [row[0] for row in read_feed(spark, folder, feed).select("exported_at").distinct().collect()] for feed in alerts.ALL_FEEDS}
    result = replay.missing_delivery_alerts(spark, folder).collect()
    want = _silences(times, dt.timedelta(days=7))
    assert len(result) == len(want) and {tuple(row) for row in result} == want
