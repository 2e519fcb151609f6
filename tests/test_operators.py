"""Operator checks on small rows built here, odd values included, and on the sample feeds.

The bank, card and payroll rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.parsing import date_status, money_status, try_parse_date, try_parse_money
from ledgerspark.operators import ledger as L
from ledgerspark.operators.typing import typed_bank_ledger
from ledgerspark.plans import jobs
from ledgerspark.schemas import landed_schema

D = decimal.Decimal


def _texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "text string")


def test_date_rule(spark):
    cases = {
        "05.01.2024": (dt.date(2024, 1, 5), "ok"),
        "2024-01-05": (dt.date(2024, 1, 5), "ok"),
        "30.02.2024": (None, "rejected"),
        "2024-13-01": (None, "rejected"),
        "2024-1-5": (None, "unparsed"),
        "5.1.2024": (None, "unparsed"),
        "01/05/2024": (None, "unparsed"),
        "2024-01-05 ": (None, "unparsed"),
        "2024-01-05\n": (None, "unparsed"),
        "2024-01-05 10:00:00": (None, "unparsed"),
        "\n2024-01-05": (None, "unparsed"),
        "2024-01-0\uff15": (None, "unparsed"),
        "\u0660\u0665.01.2024": (None, "unparsed"),
        "2024/01/05": (None, "unparsed"),
        "05-01-2024": (None, "unparsed"),
        "00.00.0000": (None, "rejected"),
        "": (None, "unparsed"),
        None: (None, "null"),
    }
    rows = _texts(spark, list(cases)).select("text", try_parse_date("text"), date_status("text")).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == cases


def test_money_rule(spark):
    cases = {
        "1234.50": (D("1234.5"), "ok"),
        "1234,50": (D("1234.5"), "ok"),
        "1'234,50": (D("1234.5"), "ok"),
        "1,234": (D("1.234"), "ok"),
        "+12": (D("12"), "ok"),
        " -3.5 ": (D("-3.5"), "ok"),
        "1e2": (D("100"), "ok"),
        "": (None, "empty"),
        "'": (None, "empty"),
        " ": (None, "rejected"),
        "$12.50": (None, "rejected"),
        "(36.94)": (None, "rejected"),
        "1,234.56": (None, "rejected"),
        "123456789012345": (None, "rejected"),
        None: (None, "null"),
    }
    rows = _texts(spark, list(cases)).select("text", try_parse_money("text"), money_status("text")).collect()
    got = {r[0]: (None if r[1] is None else r[1].normalize(), r[2]) for r in rows}
    assert got == {k: (None if v is None else v.normalize(), s) for k, (v, s) in cases.items()}


def _bank(spark, rows):
    raw = spark.createDataFrame(
        [(d, i, "memo", "Food", t, a, None, "f.csv", dt.datetime(2024, 2, 1)) for d, i, t, a in rows],
        landed_schema("bank_main_raw"),
    )
    return typed_bank_ledger(raw, strict=False)


def test_bank_sign_negates_outflow_types_only(spark):
    bank = _bank(
        spark,
        [
            ("2024-01-02", "a", "Debit", "25"),
            ("2024-01-02", "b", "DEBIT", "-25"),
            ("2024-01-02", "c", " debit", "25"),
            ("2024-01-02", "d", None, "25"),
            ("2024-01-02", "e", "Credit", "-7"),
            ("2024-01-02", "f", "withdrawal", "1,5"),
        ],
    )
    signed = L.sign_bank(L.union_accounts({"Main": bank}))
    got = {r.transaction_id: r.amount for r in signed.collect()}
    assert got == {"a": D("-25"), "b": D("25"), "c": D("25"), "d": D("25"), "e": D("-7"), "f": D("-1.5")}
    assert {r.source for r in signed.collect()} == {"Main"}


def test_card_and_payroll_are_always_outflows(spark):
    card = _bank(spark, [("2024-01-02", "r", "Refund", "-10"), ("2024-01-02", "p", "Payment", "30")])
    assert sorted(r.amount for r in L.sign_card(card).collect()) == [D("-30"), D("-10")]
    payroll = spark.createDataFrame(
        [
            (dt.date(2024, 1, 5), "E1", "Ann", "Barista", "Hourly", D("-100"), "Main"),
            (dt.date(2024, 1, 5), "E2", None, "Cook", "Salary", D("200"), "Main"),
        ],
        "pay_date date, employee_id string, employee_name string, role string, type string, "
        "amount decimal(20,6), account string",
    )
    rows = {r.transaction_id: r for r in L.payroll_as_transactions(payroll).collect()}
    assert rows["E1"].amount == D("-100") and rows["E1"].description == "Ann | Barista"
    assert rows["E2"].amount == D("-200") and rows["E2"].description is None
    assert {r.source for r in rows.values()} == {"Payroll"}


def test_categories_labelled_exactly(spark):
    fact = spark.createDataFrame(
        [(None,), ("",), (" ",), ("(Uncategorized)",), ("food",), ("Food ",)], "category string"
    )
    got = sorted(r.category for r in L.label_categories(fact).collect())
    assert got == sorted(["(Uncategorized)", "(Uncategorized)", " ", "(Uncategorized)", "food", "Food "])


def test_strict_validation_fails_on_rejected_values(spark, data_root):
    with pytest.raises(Exception, match="rejected"):
        jobs.feed_validation_report(spark, f"{data_root}/odd", strict=True)


def test_date_clustered_files_hold_disjoint_ranges(spark, data_root):
    jobs.date_clustered_fact_write(spark, f"{data_root}/sf0.01").collect()
    stored = spark.table("analytics.fact")
    ranges = (
        stored.filter(F.col("txn_date").isNotNull())
        .groupBy(F.input_file_name().alias("file"))
        .agg(F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi"))
        .orderBy("lo", "hi")
        .collect()
    )
    assert len(ranges) > 1
    for before, after in zip(ranges, ranges[1:]):
        assert before.hi <= after.lo


def test_date_clustered_write_splits_a_hot_date_and_undated_rows(spark, tmp_path):
    from ledgerspark.sinks.tables import write_date_clustered

    # Made-up rows: a third identical undated rows, a third identical rows on
    # one day, and a third spread over many days.
    hot_day = dt.date(2024, 3, 1)
    rows = (
        [(None, "undated", D("-1"))] * 15000
        + [(hot_day, "hot", D("-2"))] * 15000
        + [(dt.date(2020, 1, 1) + dt.timedelta(days=i % 2000), f"r{i}", D(i)) for i in range(15000)]
    )
    df = spark.createDataFrame(rows, "txn_date date, description string, amount decimal(20,6)").repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = write_date_clustered(df, "txn_date", "skew_check.fact", str(tmp_path / "fact"))
        files = (
            stored.groupBy(F.input_file_name().alias("file"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.min("txn_date").alias("lo"),
                F.max("txn_date").alias("hi"),
                F.sum(F.col("txn_date").isNull().cast("int")).alias("undated"),
                F.sum((F.col("txn_date") == F.lit(hot_day)).cast("int")).alias("hot"),
            )
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(f.rows for f in files) == len(rows)
    assert sum(1 for f in files if f.undated) >= 2
    assert sum(1 for f in files if f.hot) >= 2
    assert max(f.rows for f in files) < len(rows) / 3
    dated = sorted((f for f in files if f.lo is not None), key=lambda f: (f.lo, f.hi))
    for before, after in zip(dated, dated[1:]):
        assert before.hi <= after.lo


def test_publishing_twice_gives_the_same_tables(spark, data_root):
    feeds_dir = f"{data_root}/odd"
    first = sorted(tuple(r) for r in jobs.publish_typed_tables(spark, feeds_dir).collect())
    second = sorted(tuple(r) for r in jobs.publish_typed_tables(spark, feeds_dir).collect())
    assert first == second
    assert not glob.glob(f"{feeds_dir}/*.crc")


SLIP_TERMS = ["gross_pay", "federal_tax", "provincial_tax", "cpp", "ei", "other_deductions", "net_pay"]


def _slip_expectation(values):
    """Brute-force reading of one slip: (status, difference, recovered_term, recovered_value)."""
    signs = [1, -1, -1, -1, -1, -1, -1]
    missing = [t for t, v in zip(SLIP_TERMS, values) if v is None]
    if not missing:
        diff = values[6] - (values[0] - sum(values[1:6]))
        return ("balanced" if diff == 0 else "unbalanced", diff, None, None)
    if len(missing) > 1:
        return ("incomplete", None, None, None)
    k = SLIP_TERMS.index(missing[0])
    rest = sum(s * v for s, v in zip(signs, values) if v is not None)
    return ("recoverable", None, missing[0], -signs[k] * rest)


def test_pay_slip_check_against_brute_force(spark):
    from ledgerspark.operators.reconciliation import pay_slip_check
    from ledgerspark.operators.typing import typed_payroll_detail

    full = ["1'000,00", "100", "50.5", "40", "10", "0,00", "799.5"]
    texts = {
        "balanced": full,
        "off by a cent": full[:6] + ["799.49"],
        "reversal": ["-1000", "-100", "-50.5", "-40", "-10", "0", "-799.5"],
        "two missing": [None, "100", "", "40", "10", "0", "799.5"],
    }
    # One slip per term with that term missing: NULL, empty and rejected text in turn.
    for i, term in enumerate(SLIP_TERMS):
        gap = [None, "", "$5"][i % 3]
        texts[f"no {term}"] = full[:i] + [gap] + full[i + 1 :]
    rows = [
        (name, "Test Person", "Barista", "2024-01-05", *t, "1", "1", None, None, "f.csv", dt.datetime(2024, 2, 1))
        for name, t in texts.items()
    ]
    slips = typed_payroll_detail(spark.createDataFrame(rows, landed_schema("payroll_detail_raw")), strict=False)
    result = pay_slip_check(slips)
    assert result.columns == [
        "employee_id", "employee_name", "role", "pay_date", "gross_pay", "deductions", "net_pay",
        "difference", "missing_terms", "status", "recovered_term", "recovered_value",
    ]
    got = {r.employee_id: r for r in result.collect()}
    assert len(got) == len(texts)
    typed = {r.employee_id: [r[t] for t in SLIP_TERMS] for r in slips.collect()}
    for name, values in typed.items():
        status, diff, term, value = _slip_expectation(values)
        row = got[name]
        assert (row.status, row.difference, row.recovered_term, row.recovered_value) == (status, diff, term, value), name
        assert row.missing_terms == sum(v is None for v in values)
    assert got["balanced"].deductions == D("200.5") and got["off by a cent"].difference == D("-0.01")
    assert got["no gross_pay"].recovered_value == D("1000") and got["no net_pay"].recovered_value == D("799.5")
    assert got["no cpp"].recovered_value == D("40") and got["reversal"].status == "balanced"


def test_recurring_outflows_against_brute_force(spark):
    from ledgerspark.operators.recurring import recurring_outflows

    # Made-up fact rows: monthly rent across a year end, a supplier with gaps,
    # a one-off purchase, a NULL description, an undated outflow and inflows.
    rows = []
    for month in range(1, 13):
        day = dt.date(2023 + (month + 8) // 12, (month + 8) % 12 + 1, 1)
        rows.append((day, "Rent", D("-1500")))
    for day in [dt.date(2024, 1, 3), dt.date(2024, 1, 20), dt.date(2024, 4, 2), dt.date(2024, 5, 9)]:
        rows.append((day, "Beans", D("-99.5")))
    rows += [
        (dt.date(2024, 2, 2), "Oven", D("-2500")),
        (dt.date(2024, 2, 2), None, D("-1")),
        (dt.date(2024, 3, 2), None, D("-2")),
        (None, "Rent", D("-1500")),
        (dt.date(2024, 2, 5), "Rent", D("40")),
        (dt.date(2024, 2, 5), "Till", D("300")),
    ]
    fact = spark.createDataFrame(rows, "txn_date date, description string, amount decimal(20,6)")
    got = {r.description: r for r in recurring_outflows(fact, min_months=3, min_coverage=0.75).collect()}

    expected = {}
    for desc in {r[1] for r in rows}:
        paid = [(d, -a) for d, name, a in rows if name == desc and d is not None and a < 0]
        if not paid:
            continue
        months = sorted({(d.year, d.month) for d, _ in paid})
        span = (months[-1][0] - months[0][0]) * 12 + months[-1][1] - months[0][1] + 1
        total = sum(a for _, a in paid)
        expected[desc] = (len(paid), len(months), span, total, len(months) >= 3 and len(months) / span >= 0.75)
    assert set(got) == set(expected) == {"Rent", "Beans", "Oven", None}
    for desc, (n, active, span, total, is_recurring) in expected.items():
        r = got[desc]
        assert (r.outflow_rows, r.months_active, r.span_months, r.total_outflow, r.recurring) == (
            n, active, span, total, is_recurring,
        ), desc
        assert r.coverage == pytest.approx(active / span)
        assert r.avg_monthly_outflow == (total / active).quantize(D("0.000001"))
    assert got["Rent"].recurring and got["Rent"].first_month == dt.date(2023, 10, 1) and got["Rent"].span_months == 12
    assert got["Beans"].months_active == 3 and got["Beans"].span_months == 5 and not got["Beans"].recurring


def test_report_order_numbers_across_months(spark):
    from ledgerspark.operators.statements import report_order

    # Made-up view rows: ties on expenses, a NULL expense and the NULL month.
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = [
        (feb, "Rent", D("100")),
        (jan, "Food", D("5")),
        (None, "Food", D("7")),
        (jan, "Bar", D("5")),
        (feb, "Fees", None),
        (jan, "Tea", D("9")),
        (None, "Rent", D("1")),
        (feb, "Zinc", D("100")),
    ]
    view = spark.createDataFrame(rows, "month date, category string, expenses decimal(38,6)")

    def key(r):
        month, category, expenses = r
        return (month is None, month or jan, expenses is None, -(expenses or 0), category)

    expected = [(i + 1, *r) for i, r in enumerate(sorted(rows, key=key))]
    got = sorted(tuple(r) for r in report_order(view).collect())
    assert got == expected


def test_fixed_variable_burn_against_brute_force(spark):
    from ledgerspark.operators.recurring import fixed_variable_burn

    # Made-up fact rows: rent every month, a supplier paid in 3 of 5 months,
    # a one-off purchase, a NULL description, an undated outflow and an inflow.
    rows = [(dt.date(2024, m, 1), "Rent", D("-1000")) for m in range(1, 7)]
    rows += [(dt.date(2024, m, 9), "Beans", D("-50")) for m in (1, 3, 5)]
    rows += [(dt.date(2024, 2, 2), "Oven", D("-700")), (dt.date(2024, 2, 2), None, D("-3"))]
    rows += [(None, "Rent", D("-1000")), (dt.date(2024, 2, 5), "Till", D("300"))]
    fact = spark.createDataFrame(rows, "txn_date date, description string, amount decimal(20,6)")

    paid = [(d.replace(day=1), name, -a) for d, name, a in rows if d is not None and a < 0]
    months_of = {}
    for month, name, _ in paid:
        months_of.setdefault(name, set()).add(month)

    def recurring(name):
        ms = sorted(months_of[name])
        span = (ms[-1].year - ms[0].year) * 12 + ms[-1].month - ms[0].month + 1
        return len(ms) >= 3 and len(ms) / span >= 0.75

    expected = {}
    for month, name, a in paid:
        fixed, variable = expected.get(month, (D(0), D(0)))
        expected[month] = (fixed + a, variable) if recurring(name) else (fixed, variable + a)
    got = {r.month: r for r in fixed_variable_burn(fact).collect()}
    assert set(got) == set(expected)
    for month, (fixed, variable) in expected.items():
        r = got[month]
        assert (r.fixed_outflow, r.variable_outflow, r.total_outflow) == (fixed, variable, fixed + variable), month
        assert r.fixed_share == pytest.approx(float(fixed / (fixed + variable)))
    assert got[dt.date(2024, 3, 1)].variable_outflow == D("50")
    assert got[dt.date(2024, 2, 1)].fixed_outflow == D("1000") and got[dt.date(2024, 2, 1)].variable_outflow == D("703")
