"""The public copy of the fact names no employee and keeps every figure."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import demo
from ledgerspark.plans import jobs

# Made up for the tests.
NAMES = ["Anna Lee", "anna leeson", " Jo Li ", "Mary  Ann O'Neil", "A B", "Cher", "", None, "Στέλιος Νίκος", "X.Y (Z) \\E|Q"]


def _plain(text: str | None) -> str | None:
    names = sorted({n.strip() for n in NAMES if n and len(n.split()) > 1}, key=len, reverse=True)
    return text and re.sub("|".join(map(re.escape, names)), demo.HIDDEN_NAME, text, flags=re.I)


def test_names_are_found_anywhere(spark):
    """Texts with names in them, put together at random, against one pattern of all names."""
    rnd = random.Random(3)
    parts = [*(n for n in NAMES if n), "ANNA LEE", "banjo line", "anna", "lee", " ", "  ", "-", "#12", "ΣΤΈΛΙΟΣ ΝΊΚΟΣ", "mary ann o'neil", "x" * 3000]
    texts = [None, "", " ", *("".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 7))) for _ in range(400))]
    texts += texts[:50]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, description string")
    names = spark.createDataFrame([(n,) for n in NAMES], "employee_name string")
    assert dict(map(tuple, demo.without_names(rows, names).collect())) == {n: _plain(t) for n, t in enumerate(texts)}
    assert sorted(map(tuple, demo.without_names(rows, names.where("false")).collect())) == list(enumerate(texts))
    assert demo.without_names(rows.where("false"), names).collect() == []


def test_texts_meet_only_names_that_they_hold(spark):
    """However many names begin alike, a text is searched for its own ones only."""
    names = spark.createDataFrame([(f"Anna Leeson{n}x",) for n in range(200)] + [("Weiß Öz",)], "employee_name string")
    texts = spark.createDataFrame([("Refund to ANNA leeson17x, table 4",), ("Anna Leeson",), ("for WEIẞ ÖZ",)], "description string")
    assert sorted(row.names for row in demo._name_patterns(texts, names).collect()) == ["(?iu)anna leeson17x", "(?iu)weiß öz"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_copy_keeps_all_but_names(spark, data_root, folder):
    fact = jobs.cash_transactions_fact(spark, f"{data_root}/{folder}")
    copy = jobs.public_demo_fact(spark, f"{data_root}/{folder}", secret="made up")
    assert copy.schema.names == fact.schema.names and [f.dataType for f in copy.schema] == [f.dataType for f in fact.schema]
    kept = ["txn_date", "category", "type", "amount", "balance", "source"]
    payroll = F.col("source") == "Payroll"
    assert copy.select(kept).exceptAll(fact.select(kept)).isEmpty() and copy.count() == fact.count()
    codes = {row.transaction_id for row in copy.where(payroll).select("transaction_id", "description").distinct().collect()}
    ids = {row.transaction_id for row in fact.where(payroll).select("transaction_id").distinct().collect()}
    assert len(codes) == len(ids) and not (codes - {None}) & ids and (None in codes) == (None in ids)
    assert copy.where(payroll & ~F.col("description").eqNullSafe(F.col("transaction_id"))).isEmpty()
    again = jobs.public_demo_fact(spark, f"{data_root}/{folder}", secret="made up").where(payroll)
    assert {row.transaction_id for row in again.select("transaction_id").distinct().collect()} == codes
    other = jobs.public_demo_fact(spark, f"{data_root}/{folder}").where(payroll)
    assert not {row.transaction_id for row in other.select("transaction_id").distinct().collect()} & (codes - {None})
