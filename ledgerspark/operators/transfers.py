"""Transfers between own accounts and card payments: both sides matched one to one, and a result without them.

An outflow takes the first equal inflow of another account up to five days later
that no earlier outflow took. Rows of one side with the same amount, day and account
differ only by their id, so the matching works on their numbers: there are at most a
few such classes per day, however many rows share an amount. The rows are then
paired by their place in their class.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.history import CARD_FEEDS
from ledgerspark.schemas import MONEY_SUM

MAX_DAYS = 5
TRANSFER, CARD_PAYMENT = "transfer", "card_payment"


def _sides(rows: DataFrame) -> DataFrame:
    """The different rows that may be a side of a pair: kind, out, account, date, id and positive amount."""

    def word(column: str) -> F.Column:
        return F.lower(F.trim(column))

    card = F.col("source").isin(*CARD_FEEDS.values())
    moved = ~card & (word("category") == "transfer")
    paid_card = ~card & (word("category") == "credit card") & (F.col("amount") < 0)
    card_paid = card & (word("type") == "payment")
    kind = F.when(moved, TRANSFER).when(paid_card | card_paid, CARD_PAYMENT)
    sides = rows.where("txn_date IS NOT NULL AND amount <> 0").select(
        kind.alias("kind"),
        (~card & (F.col("amount") < 0)).alias("out"),
        F.col("source").alias("account"),
        F.col("txn_date").alias("date"),
        F.col("transaction_id").alias("id"),
        F.abs("amount").cast("decimal(20,6)").alias("amount"),
    )
    return sides.where("kind IS NOT NULL").distinct()


def match_classes(outflows: list[tuple], inflows: list[tuple], max_days: int) -> list[tuple]:
    """Pair classes (day, account, rows) of equal amount; (outflow class, first row, inflow class, first row, rows) each.

    Both lists are sorted. Days are whole numbers, and rows are taken in order.
    """
    free, pairs, first = [n for _, _, n in inflows], [], 0
    for i, (day, account, rows) in enumerate(outflows):
        while first < len(inflows) and inflows[first][0] < day:
            first += 1
        taken, j = 0, first
        while taken < rows and j < len(inflows) and inflows[j][0] <= day + max_days:
            if free[j] and inflows[j][1] != account:
                n = min(free[j], rows - taken)
                pairs.append((i, taken, j, inflows[j][2] - free[j], n))
                free[j] -= n
                taken += n
            j += 1
    return pairs


def transfer_pairs(rows: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """One row per pair of an outflow and the inflow it went to, over the rows of all own accounts."""
    key = ["kind", "amount", "out", "date", "account"]
    place = F.row_number().over(Window.partitionBy(*key).orderBy(F.asc_nulls_last("id")))
    sides = _sides(rows).withColumn("place", place)
    counts = sides.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    item = F.struct(F.unix_date("date").alias("day"), "account", "rows")
    groups = counts.groupBy("kind", "amount").agg(
        F.sort_array(F.collect_list(F.when(F.col("out"), item))).alias("outflows"), F.sort_array(F.collect_list(F.when(~F.col("out"), item))).alias("inflows")
    )
    groups = groups.where("size(outflows) > 0 AND size(inflows) > 0")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["kind", "amount", "out_day", "out_account", "out_place", "in_day", "in_account", "in_place", "rows"]
        for batch in batches:
            found = []
            for group in batch.to_pylist():
                outflows, inflows = ([tuple(item.values()) for item in group[side]] for side in ("outflows", "inflows"))
                for i, out_first, j, in_first, n in match_classes(outflows, inflows, max_days):
                    found.append((group["kind"], group["amount"], *outflows[i][:2], out_first + 1, *inflows[j][:2], in_first + 1, n))
            columns = zip(*found) if found else [[]] * len(names)
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    kinds = [pa.string(), pa.decimal128(20, 6), pa.int32(), pa.string(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    runs = groups.mapInArrow(match, "kind string, amount decimal(20,6), out_day int, out_account string, out_place bigint, in_day int, in_account string, in_place bigint, rows bigint")
    step = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("rows") - 1)).alias("step")
    pairs = runs.select("*", step).select(
        "kind",
        "amount",
        *(F.date_from_unix_date(f"{side}_day").alias(f"{side}_date") for side in ("out", "in")),
        "out_account",
        "in_account",
        *((F.col(f"{side}_place") + F.col("step")).alias(f"{side}_place") for side in ("out", "in")),
    )
    for side, flag in (("out", F.col("out")), ("in", ~F.col("out"))):
        names = {"date": f"{side}_date", "account": f"{side}_account", "place": f"{side}_place", "id": f"{side}_id"}
        ids = sides.where(flag).drop("out").withColumnsRenamed(names)
        pairs = pairs.join(ids, ["kind", "amount", f"{side}_date", f"{side}_account", f"{side}_place"])
    return pairs.select("kind", "out_account", "out_date", "out_id", "in_account", "in_date", "in_id", "amount")


def netted_monthly_pnl(transactions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Revenue, expenses and net income per month without either side of any pair, whose repeats go as well.

    ``transactions`` has the fact's columns. Rows without a date or amount are left
    out; a month without any other row has no result.
    """
    names = ["source", "txn_date", "transaction_id", "size"]
    sides = [pairs.select(f"{side}_account", f"{side}_date", f"{side}_id", "amount").toDF(*names) for side in ("out", "in")]
    paired = reduce(DataFrame.unionAll, sides).distinct()
    rows = transactions.where("txn_date IS NOT NULL AND amount IS NOT NULL").withColumn("size", F.abs("amount").cast("decimal(20,6)"))
    same = reduce(lambda a, b: a & b, [rows[name].eqNullSafe(paired[name]) for name in names])
    months = rows.join(paired, same, "left_anti").groupBy(F.trunc("txn_date", "month").alias("month"))
    result = months.agg(F.sum(F.greatest("amount", F.lit(0))).alias("revenue"), F.sum(F.greatest(-F.col("amount"), F.lit(0))).alias("expenses"))
    columns = {"revenue": F.col("revenue"), "expenses": F.col("expenses"), "net_income": F.col("revenue") - F.col("expenses")}
    return result.select("month", *(value.cast(MONEY_SUM).alias(name) for name, value in columns.items()))
