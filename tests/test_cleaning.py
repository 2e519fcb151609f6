"""Newest versions and label variants on small rows built here, odd rows included.

The transaction ids, merchants and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from ledgerspark.operators import corrections, variants
from ledgerspark.schemas import landed_schema

D = decimal.Decimal
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _ledger(spark, feed, rows):
    return spark.createDataFrame(rows, landed_schema(feed))


def _feeds(spark, main=(), secondary=(), card=()):
    return {
        "bank_main_raw": _ledger(spark, "bank_main_raw", list(main)),
        "bank_secondary_raw": _ledger(spark, "bank_secondary_raw", list(secondary)),
        "card_raw": _ledger(spark, "card_raw", list(card)),
    }


def _newest(spark, **feeds):
    rows = corrections.newest_versions(corrections.delivered_ledger_rows(_feeds(spark, **feeds)))
    return {(r.source, r.transaction_id, r.amount): r for r in rows.collect()}


def test_newest_delivery_wins_and_correction_is_flagged(spark):
    later = T0 + dt.timedelta(days=3)
    card = [
        ("2024-02-28", "CC1", "Shop", "Supplies", "Charge", "10.00", "", "card/a.csv", T0),
        ("2024-02-28", "CC1", "Shop", "Supplies", "Charge", "12,50", "", "card/a.csv", later),
        ("2024-02-28", "CC2", "Shop", "Supplies", "Charge", "5", "", "card/a.csv", T0),
        ("2024-02-28", "CC2", "Shop", "Supplies", "Charge", "5", "", "card/b.csv", later),
    ]
    got = _newest(spark, card=card)
    assert set(got) == {("CreditCard", "CC1", D("-12.5")), ("CreditCard", "CC2", D("-5"))}
    cc1, cc2 = got[("CreditCard", "CC1", D("-12.5"))], got[("CreditCard", "CC2", D("-5"))]
    assert (cc1.versions, cc1.corrected, cc1.exported_at) == (2, True, later)
    assert (cc2.versions, cc2.corrected) == (2, False)


def test_same_id_in_two_accounts_is_two_transactions_and_null_ids_stay(spark):
    main = [
        ("2024-01-05", "X1", "Rent", "Rent", "Debit", "100", "900", "main/a.csv", T0),
        ("2024-01-05", None, "Till", "Sales", "Credit", "40", "940", "main/a.csv", T0),
        ("2024-01-05", None, "Till", "Sales", "Credit", "40", "940", "main/a.csv", T0),
    ]
    secondary = [("05.01.2024", "X1", "Rent", "Rent", "Credit", "100", "100", "sec/a.csv", T0)]
    got = corrections.newest_versions(
        corrections.delivered_ledger_rows(_feeds(spark, main=main, secondary=secondary))
    ).collect()
    assert sorted((r.source, r.transaction_id, r.amount, r.versions) for r in got if r.transaction_id) == [
        ("Main", "X1", D("-100"), 1),
        ("Secondary", "X1", D("100"), 1),
    ]
    assert [(r.amount, r.versions, r.corrected) for r in got if r.transaction_id is None] == [
        (D("40"), 1, False),
        (D("40"), 1, False),
    ]


def test_tie_on_delivery_is_broken_by_the_row_itself(spark):
    card = [
        ("2024-02-28", "CC9", "Shop", "Supplies", "Charge", "7", "", "card/a.csv", T0),
        ("2024-02-28", "CC9", "Shop", "Supplies", "Charge", "9", "", "card/a.csv", T0),
        ("2024-02-28", "CC9", "Shop", "Supplies", "Charge", None, "", "card/a.csv", T0),
    ]
    got = _newest(spark, card=card)
    # Card amounts are outflows: -7 is the largest of -7, -9 and NULL.
    assert list(got) == [("CreditCard", "CC9", D("-7"))]
    assert got[("CreditCard", "CC9", D("-7"))].versions == 3


def _variants(spark, values, key):
    df = spark.createDataFrame([(v,) for v in values], "label string")
    return {r.label: (r.key, r.rows, r.variants, r.canonical) for r in variants.label_variants(df, "label", key, "key").collect()}


def test_category_variants_fold_case_and_spaces_only(spark):
    labels = ["Rent", "Rent", "rent", " Rent ", "RENT", "", " ", None, None, "Rent-Office"]
    got = _variants(spark, labels, variants.category_key(F.col("label")))
    assert got["Rent"] == ("rent", 2, 4, "Rent")
    assert got["rent"] == ("rent", 1, 4, "Rent")
    assert got[" Rent "] == ("rent", 1, 4, "Rent")
    assert got[""] == ("", 1, 2, "")
    assert got[" "] == ("", 1, 2, "")
    assert got[None] == (None, 2, 1, None)
    assert got["Rent-Office"] == ("rent-office", 1, 1, "Rent-Office")


def test_description_variants_match_composed_and_decomposed_accents(spark):
    composed, decomposed = "Caf\u00e9 Nord", "Cafe\u0301 Nord"
    labels = [composed, decomposed, decomposed, "CAF\u00c9 NORD", "Cafe Nord"]
    got = _variants(spark, labels, variants.description_key(F.col("label")))
    assert got[composed][0] == got[decomposed][0] == got["CAF\u00c9 NORD"][0] == "café nord"
    assert got[decomposed][1:] == (2, 3, decomposed)
    assert got["Cafe Nord"] == ("cafe nord", 1, 1, "Cafe Nord")


def test_payroll_reconciliation_keeps_unmatched_and_null_keys_apart(spark):
    from ledgerspark.operators import reconciliation
    from ledgerspark.schemas import PAY_COMPONENTS

    d = dt.date(2024, 1, 12)
    payroll = spark.createDataFrame(
        [
            ("E1", d, D("100"), "Hourly"),
            ("E1", d, D("5"), "Bonus"),
            ("E2", d, D("200"), "Salary"),
            (None, d, D("50"), "Hourly"),
            ("E3", None, D("70"), "Hourly"),
        ],
        "employee_id string, pay_date date, amount decimal(20,6), type string",
    )
    components = ", ".join(f"{c} decimal(20,6)" for c in PAY_COMPONENTS)
    slip = lambda emp, day, net: (emp, day, *[net if c == "net_pay" else None for c in PAY_COMPONENTS])
    detail = spark.createDataFrame(
        [slip("E1", d, D("90")), slip("E4", d, D("300")), slip("E3", None, D("65")), slip(None, d, D("40"))],
        f"employee_id string, pay_date date, {components}",
    )
    got = sorted(
        (r.employee_id or "", str(r.pay_date), r.payments, r.paid, r.slips, r.slip_net, r.status)
        for r in reconciliation.payroll_feeds(payroll, detail).collect()
    )
    assert got == sorted(
        [
            ("E1", str(d), 2, D("105"), 1, D("90"), "matched"),
            ("E2", str(d), 1, D("200"), 0, None, "payment_only"),
            ("E4", str(d), 0, None, 1, D("300"), "slip_only"),
            ("", str(d), 1, D("50"), 0, None, "payment_only"),
            ("", str(d), 0, None, 1, D("40"), "slip_only"),
            ("E3", "None", 1, D("70"), 0, None, "payment_only"),
            ("E3", "None", 0, None, 1, D("65"), "slip_only"),
        ]
    )
