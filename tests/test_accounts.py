"""Transfers, transaction history, double payments and card settlement against plain row-by-row versions."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import random
import unicodedata

import pytest

from ledgerspark.operators import history, transfers
from ledgerspark.plans import accounts
from ledgerspark.schemas import OTHER_ACCOUNT_FEEDS
from ledgerspark.sources.feeds import read_feeds

ROWS = "source string, transaction_id string, txn_date date, description string, category string, type string, amount decimal(20,6), balance decimal(20,6), exported_at timestamp"
CARDS = ("CreditCard", "SecondCard")


def _last(text: str | None) -> tuple[bool, str]:
    """Orders null after all texts."""
    return text is None, text or ""


def _lowest(value):
    return value is not None, value if value is not None else 0


def _made_up_rows() -> list[tuple]:
    """A few accounts in which one amount, day and id come up again and again."""
    rnd = random.Random(12)
    rows = []
    for i in range(1500):
        source = rnd.choice(["Main", "Secondary", "Savings", *CARDS])
        day = rnd.choice([None] + [dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(60)) for _ in range(30)])
        amount = rnd.choice([None, 0, 5, *[100] * 10, 20, 30])
        if amount is not None:
            amount = decimal.Decimal(-amount if source in CARDS else rnd.choice([-amount, amount]))
        number = rnd.choice([None, *(f"t{rnd.randrange(400)}" for _ in range(20))])
        category = rnd.choice(["Transfer", " transfer", "credit card", "Sales", None])
        row = (source, number, day, rnd.choice(["Bean Co #1", "bean co // x", "Café", "Café #22", " #3", None]), category, rnd.choice(["Payment ", "refund", "Charge", None]), amount, None)
        rows += [(*row, dt.datetime(2024, 5, rnd.randrange(1, 28)))] * rnd.choice([1, 1, 1, 2])
    return rows


@pytest.fixture(scope="module", params=["made up", "odd", "sf0.001"])
def rows(request, spark, data_root):
    if request.param == "made up":
        return spark.createDataFrame(_made_up_rows(), ROWS).repartition(4)
    return history.account_rows(read_feeds(spark, f"{data_root}/{request.param}", history.ACCOUNT_FEEDS)).select([c.split()[0] for c in ROWS.split(", ")])


def _plain_pairs(rows) -> list[tuple]:
    sides = set()
    for r in rows:
        if r.txn_date is None or not r.amount:
            continue
        category, kind = (r.category or "").strip(" ").lower(), (r.type or "").strip(" ").lower()
        key = (r.txn_date, r.source, r.transaction_id, abs(r.amount))
        if r.source in CARDS:
            if kind == "payment":
                sides.add(("card_payment", False, *key))
        elif category == "transfer":
            sides.add(("transfer", r.amount < 0, *key))
        elif category == "credit card" and r.amount < 0:
            sides.add(("card_payment", True, *key))
    ordered = sorted(sides, key=lambda s: (s[2], s[3], _last(s[4])))
    free = collections.defaultdict(list)
    for kind, out, *key in ordered:
        if not out:
            free[kind, key[3]].append(key)
    pairs = []
    for kind, out, day, account, number, amount in ordered:
        for inflow in free[kind, amount] if out else []:
            if 0 <= (inflow[0] - day).days <= 5 and inflow[1] != account:
                free[kind, amount].remove(inflow)
                pairs.append((kind, account, day, number, inflow[1], inflow[0], inflow[2], amount))
                break
    return pairs


def _plain_months(rows, pairs) -> set[tuple]:
    sides = {(p[1], p[2], p[3], p[7]) for p in pairs} | {(p[4], p[5], p[6], p[7]) for p in pairs}
    months = collections.defaultdict(lambda: [decimal.Decimal(0), decimal.Decimal(0)])
    for r in rows:
        if r.txn_date and r.amount is not None and (r.source, r.txn_date, r.transaction_id, abs(r.amount)) not in sides:
            months[r.txn_date.replace(day=1)][r.amount < 0] += abs(r.amount)
    return {(month, revenue, expenses, revenue - expenses) for month, (revenue, expenses) in months.items()}


def test_transfers_are_matched_and_netted_as_row_by_row(rows):
    plain = rows.collect()
    want = _plain_pairs(plain)
    pairs = transfers.transfer_pairs(rows)
    assert want and collections.Counter(map(tuple, pairs.collect())) == collections.Counter(want)
    assert {tuple(r) for r in transfers.netted_monthly_pnl(rows, pairs).collect()} == _plain_months(plain, want)


def _plain_history(rows) -> list[tuple]:
    deliveries, versions = collections.defaultdict(dict), []
    for r in rows:
        values = (r.amount, r.txn_date, r.balance, r.description, r.category, r.type)
        if r.transaction_id is None:
            versions.append((r.source, None, r.exported_at, None, values))
            continue
        at = deliveries[r.source, r.transaction_id]
        at[r.exported_at] = max(at.get(r.exported_at, values), values, key=lambda v: [_lowest(x) for x in v])
    for (source, number), at in deliveries.items():
        kept = []
        for time, values in sorted(at.items()):
            if not kept or kept[-1][1] != values:
                kept.append((time, values))
        ends = [time for time, _ in kept[1:]] + [None]
        versions += ((source, number, time, end, values) for (time, values), end in zip(kept, ends))
    return versions


def _payee(description: str | None) -> str:
    text = min(((description or "").split(mark)[0] for mark in (" #", " // ")), key=len)
    return unicodedata.normalize("NFC", text).lower().strip(" ")


def test_history_and_what_follows_from_it(rows):
    versions = _plain_history(rows.collect())
    table = history.transaction_history(rows)
    found = collections.Counter((r.source, r.transaction_id, r.valid_from, r.valid_to, tuple(r[name] for name in history.VERSION_VALUES)) for r in table.collect())
    assert found == collections.Counter(versions)
    moment = sorted(v[2] for v in versions)[len(versions) // 2]
    assert history.ledger_as_known(table, moment).count() == sum(v[2] <= moment and (v[3] is None or v[3] > moment) for v in versions)

    newest = [(source, number, *values) for source, number, _, end, values in versions if end is None]
    credit = {v for v in newest if v[0] in CARDS and (v[7] or "").strip(" ").lower() in ("payment", "credit", "refund")}

    groups = collections.defaultdict(list)
    for v in newest:
        if v[1] is not None and v[3] and v[2] is not None and v[2] < 0 and v not in credit and _payee(v[5]):
            groups[_payee(v[5]), -v[2]].append((v[3], v[0], v[1]))
    doubles = set()
    for (payee, amount), paid in groups.items():
        paid.sort()
        doubles |= {(payee, amount, b[1], b[2], b[0], a[1], a[2], a[0]) for a, b in zip(paid, paid[1:]) if (b[0] - a[0]).days <= 5}
    assert {tuple(r) for r in history.double_payments(table).collect()} == doubles

    settled = []
    for card in CARDS:
        dated = [v for v in newest if v[0] == card and v[3] and v[2]]
        paid = collections.Counter()
        for v in dated:
            if v in credit:
                paid[v[3]] += abs(v[2])
        owed = decimal.Decimal(0)
        for v in sorted((v for v in dated if v not in credit), key=lambda v: (v[3], _last(v[1]), abs(v[2]))):
            owed += abs(v[2])
            total, on = decimal.Decimal(0), None
            for day in sorted(paid):
                total += paid[day]
                if on is None and total >= owed:
                    on = max(day, v[3])
            settled.append((card, v[1], v[3], abs(v[2]), on, max(decimal.Decimal(0), min(abs(v[2]), owed - total))))
    assert collections.Counter(map(tuple, history.card_charge_settlement(table).collect())) == collections.Counter(settled)


def test_jobs_read_all_accounts_and_empty_feeds(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    assert {r.source for r in accounts.transaction_history(spark, folder).select("source").distinct().collect()} == {"Main", "Secondary", "Savings", *CARDS}
    assert accounts.netted_monthly_pnl(spark, folder).count() == 84
    for feed in [*history.ACCOUNT_FEEDS, "payroll_raw"]:
        spark.read.parquet(f"{folder}/{feed}.parquet").where("false").write.parquet(f"{tmp_path}/{feed}.parquet")
    assert set(OTHER_ACCOUNT_FEEDS) < set(history.ACCOUNT_FEEDS)
    for job in (accounts.transaction_history, accounts.double_payments, accounts.card_charge_settlement, accounts.transfer_pairs, accounts.netted_monthly_pnl):
        assert job(spark, str(tmp_path)).collect() == []


def test_double_payments_read_the_history_once(spark):
    """Neighbours within a day and across days come from the same rows, which aren't computed again for each."""
    day = dt.date(2024, 5, 6)
    schema = "source string, transaction_id string, valid_from timestamp, valid_to timestamp, txn_date date, description string, category string, type string, amount decimal(20,6), balance decimal(20,6)"
    rows = [("Main", f"T{n}", None, None, day + dt.timedelta(n // 2), "Müllerhof #1", None, None, decimal.Decimal(-5), None) for n in range(4)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    pairs = history.double_payments(spark.createDataFrame(rows, schema).mapInArrow(counted, schema)).collect()
    assert sorted((r.earlier_id, r.transaction_id) for r in pairs) == [("T0", "T1"), ("T1", "T2"), ("T2", "T3")]
    assert read.value == len(rows)


def test_double_payments_across_months_take_one_shuffle(spark):
    schema = "source string, transaction_id string, valid_to timestamp, txn_date date, description string, type string, amount decimal(20,6)"
    paid = {"A": "2024-01-30", "B": "2024-01-31", "C": "2024-02-01", "D": "2024-02-01", "E": "2024-02-28", "F": "2024-04-01", "G": "2024-04-02"}
    rows = [("Main", number, None, dt.date.fromisoformat(day), "Bean Co", None, decimal.Decimal(-5)) for number, day in paid.items()]
    rows += [("Main", f"{number}{text}", None, dt.date(2024, 2, 1), text, None, decimal.Decimal(-5)) for number in "HI" for text in (None, "", " #3")]
    payments = spark.createDataFrame(rows, schema)

    def pairs(max_days: int) -> list[str]:
        return sorted(r.earlier_id + r.transaction_id for r in history.double_payments(payments, max_days).collect())

    assert pairs(0) == ["CD"]
    assert pairs(5) == ["AB", "BC", "CD", "FG"]
    assert pairs(40) == ["AB", "BC", "CD", "DE", "EF", "FG"]
    plan = history.double_payments(payments)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_double_payments_scan_each_account_once(spark, data_root):
    plan = accounts.double_payments(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == len(history.ACCOUNT_FEEDS)
