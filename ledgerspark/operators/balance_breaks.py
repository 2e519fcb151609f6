"""Check the running balances that a bank exports against the amounts it booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.corrections import delivered_ledger_rows
from ledgerspark.operators.ledger import BANK_SOURCES
from ledgerspark.schemas import MONEY_SUM
from ledgerspark.session import stored


def statement_balance_breaks(feeds: dict[str, DataFrame]) -> DataFrame:
    """Stretches of a checking account, from one exported balance to the next, that its booked amounts don't explain.

    Each transaction id counts in the version delivered last; rows without an id
    are left out. Rows are ordered by account and id. ``difference`` is the change
    of the balance less the amounts booked in the stretch: what is missing, altered
    or signed wrongly there.

    Running totals are taken within blocks of consecutive ids. Each block then adds
    the total of the earlier blocks and continues from their last balance, so no
    task holds an account.
    """
    values = F.struct("exported_at", "amount", "balance", "txn_date")
    rows = delivered_ledger_rows(feeds).where(F.col("source").isin(BANK_SOURCES) & F.col("transaction_id").isNotNull())
    newest = rows.groupBy(F.col("source").alias("account"), F.col("transaction_id").alias("id")).agg(F.max(values).alias("row"))
    newest = newest.select("account", "id", "row.amount", "row.balance", "row.txn_date")
    blocks = stored(newest.repartitionByRange("account", "id").withColumn("block", F.spark_partition_id()))

    in_block = Window.partitionBy("account", "block").orderBy("id")
    # The balance less all amounts booked so far stays equal for as long as they agree.
    booked = F.coalesce(F.sum("amount").over(in_block.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).cast(MONEY_SUM)
    totals = blocks.withColumn("booked", booked)
    with_balance = F.when(F.col("balance").isNotNull(), F.struct("id", "balance", "booked"))

    earlier = Window.partitionBy("account").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = totals.groupBy("account", "block").agg(F.sum("amount").alias("total"), F.max(with_balance).alias("last"))
    summary = summary.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast(MONEY_SUM))
    last = F.when(F.col("last").isNotNull(), F.struct("last.id", "last.balance", (F.col("last.booked") + F.col("before")).cast(MONEY_SUM).alias("booked")))
    summary = summary.withColumn("last", last).select("account", "block", "before", F.last("last", ignorenulls=True).over(earlier).alias("carried"))

    # One summary row for each block, that is, for each task of the range partitioning.
    balances = totals.where("balance IS NOT NULL").join(F.broadcast(summary), ["account", "block"])
    balances = balances.withColumn("booked", (F.col("booked") + F.col("before")).cast(MONEY_SUM))
    start = F.coalesce(F.lag(F.struct("id", "balance", "booked")).over(in_block), "carried")
    changes = balances.withColumn("start", start).select(
        "account",
        F.col("start.id").alias("from_id"),
        F.col("id").alias("to_id"),
        "txn_date",
        (F.col("balance") - F.col("start.balance")).cast(MONEY_SUM).alias("balance_change"),
        (F.col("booked") - F.col("start.booked")).cast(MONEY_SUM).alias("booked_change"),
    )
    difference = (F.col("balance_change") - F.col("booked_change")).cast(MONEY_SUM)
    return changes.withColumn("difference", difference).where("difference <> 0")
