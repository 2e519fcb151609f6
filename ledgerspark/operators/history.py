"""Every delivered version of every transaction of all own accounts, and what follows from the newest ones.

Exports deliver a transaction again, unchanged or corrected. The history keeps each
version with the time it was valid, so the ledger can be read as it was known at any
moment.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import try_parse_date, try_parse_money
from ledgerspark.operators.ledger import CARD_SOURCE, bank_signed_amount, card_signed_amount
from ledgerspark.operators.variants import payee_name

#: Account name of each bank feed and each card feed.
BANK_FEEDS = {"bank_main_raw": "Main", "bank_secondary_raw": "Secondary", "bank_savings_raw": "Savings"}
CARD_FEEDS = {"card_raw": CARD_SOURCE, "card_second_raw": "SecondCard"}
ACCOUNT_FEEDS = [*BANK_FEEDS, *CARD_FEEDS]
#: Types of card rows that bring money to the card, in lower case.
CARD_CREDIT_TYPES = ["payment", "credit", "refund"]
#: What makes two deliveries of a transaction different, most important first.
VERSION_VALUES = ["amount", "txn_date", "balance", "description", "category", "type"]
HISTORY_COLUMNS = ["source", "transaction_id", "valid_from", "valid_to", "txn_date", "description", "category", "type", "amount", "balance"]


def account_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """The rows of the given accounts, typed and signed as in the fact, each with its ``source`` and ``exported_at``."""
    frames = []
    for feed, raw in feeds.items():
        typed = raw.select(
            try_parse_date("date").alias("txn_date"),
            "transaction_id",
            "description",
            "category",
            "type",
            try_parse_money("amount").alias("amount"),
            try_parse_money("balance").alias("balance"),
            "exported_at",
        )
        signed = card_signed_amount() if feed in CARD_FEEDS else bank_signed_amount()
        frames.append(typed.withColumns({"amount": signed, "source": F.lit(CARD_FEEDS.get(feed) or BANK_FEEDS[feed])}))
    return reduce(DataFrame.unionByName, frames)


def transaction_history(rows: DataFrame) -> DataFrame:
    """A row per version of each transaction, valid from its delivery until the next version's.

    Of the rows of one transaction delivered at the same time, the greatest in
    ``VERSION_VALUES`` counts. A delivery without a change is no new version. Rows
    without an id can't be followed, so each is a transaction with one version.
    """
    values = F.struct(*VERSION_VALUES)
    # One shuffle serves both the deliveries and their order in time.
    followed = rows.where("transaction_id IS NOT NULL").repartition("source", "transaction_id")
    deliveries = followed.groupBy("source", "transaction_id", F.col("exported_at").alias("valid_from")).agg(F.max(values).alias("version"))
    by_time = Window.partitionBy("source", "transaction_id").orderBy("valid_from")
    changed = deliveries.withColumn("before", F.lag("version").over(by_time)).where(~F.col("version").eqNullSafe(F.col("before")))
    versions = changed.withColumn("valid_to", F.lead("valid_from").over(by_time)).select("*", "version.*")
    # As a constant, the missing id lets a reader that wants only rows with an id skip this scan.
    no_id = {"transaction_id": F.lit(None).cast("string"), "valid_from": F.col("exported_at"), "valid_to": F.lit(None).cast("timestamp")}
    alone = rows.where("transaction_id IS NULL").withColumns(no_id)
    return versions.select(HISTORY_COLUMNS).unionByName(alone.select(HISTORY_COLUMNS))


def ledger_as_known(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The versions that were valid at ``moment``: what the ledger held after all deliveries up to then."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def is_card_credit() -> F.Column:
    """Whether a card row is a payment to the card or a refund."""
    return F.col("source").isin(*CARD_FEEDS.values()) & F.coalesce(F.lower(F.trim("type")).isin(CARD_CREDIT_TYPES), F.lit(False))


def double_payments(history: DataFrame, max_days: int = 5) -> DataFrame:
    """Payments to the same payee over the same amount at most ``max_days`` after another one, with that one.

    Only newest versions with an id count, so a corrected or repeated delivery is no
    second payment. Neighbours are looked up month by month, so a payee with very many
    payments isn't sorted in one task. A payment near the end of its month is looked up
    in the next month too, where the one after it may lie.
    """
    newest = history.where("valid_to IS NULL AND transaction_id IS NOT NULL AND txn_date IS NOT NULL AND amount < 0").where(~is_card_credit())
    paid = newest.select(payee_name(F.col("description")).alias("payee"), (-F.col("amount")).cast("decimal(20,6)").alias("amount"), "source", "transaction_id", "txn_date")
    own_month, last_month = F.trunc("txn_date", "month"), F.trunc(F.date_add("txn_date", max_days), "month")
    months = F.explode(F.sequence(own_month, last_month, F.expr("INTERVAL 1 MONTH")))
    in_order = Window.partitionBy("payee", "amount", "month").orderBy("txn_date", "source", "transaction_id")
    neighbours = paid.where("payee <> ''").withColumn("month", months).withColumns(
        {
            "earlier_source": F.lag("source").over(in_order),
            "earlier_id": F.lag("transaction_id").over(in_order),
            "earlier_date": F.lag("txn_date").over(in_order),
        }
    )
    doubles = neighbours.where((F.col("month") == own_month) & (F.datediff("txn_date", "earlier_date") <= max_days))
    return doubles.select("payee", "amount", "source", "transaction_id", "txn_date", "earlier_source", "earlier_id", "earlier_date")


def card_charge_settlement(history: DataFrame) -> DataFrame:
    """For each card charge the day it was paid off, oldest charges first, and what is still owed.

    What an account owes after each charge is a running sum: whole days are summed
    first, so only the charges of one day are sorted together. The same sums of the
    credits then tell by day when that much had been paid.
    """
    newest = history.where("valid_to IS NULL AND txn_date IS NOT NULL AND amount <> 0").where(F.col("source").isin(*CARD_FEEDS.values()))
    rows = newest.select(F.col("source").alias("account"), "transaction_id", "txn_date", F.abs("amount").cast("decimal(20,6)").alias("amount"), is_card_credit().alias("credit"))
    charges = rows.where("NOT credit").drop("credit")
    by_day = Window.partitionBy("account").orderBy("txn_date")
    sums = rows.groupBy("account", "credit", "txn_date").agg(F.sum("amount").cast("decimal(38,6)").alias("day"))
    days = {credit: sums.where(F.col("credit") == credit).withColumn("until", F.sum("day").over(by_day)) for credit in (False, True)}
    # Each credit day pays the amounts owed above ``paid_before`` and up to ``paid``.
    paid = days[True].select("account", F.col("txn_date").alias("paid_on"), F.col("until").alias("paid"), (F.col("until") - F.col("day")).alias("paid_before"))
    owed = days[False].select("account", "txn_date", (F.col("until") - F.col("day")).alias("owed_before"), F.col("until").alias("owed_after"))
    meets = (F.col("paid") > F.col("owed_before")) & (F.col("paid_before") < F.col("owed_after"))
    payments = F.sort_array(F.collect_list(F.when(meets, F.struct("paid", "paid_on"))))
    # At most one row per account and pair of days, whatever the number of charges.
    owed = owed.join(paid, "account", "left").groupBy("account", "txn_date", "owed_before").agg(payments.alias("payments"), F.coalesce(F.max("paid"), F.lit(0)).alias("all_paid"))
    in_day = Window.partitionBy("account", "txn_date").orderBy(F.asc_nulls_last("transaction_id"), "amount").rowsBetween(Window.unboundedPreceding, 0)
    charges = charges.withColumn("in_day", F.sum("amount").over(in_day)).join(owed, ["account", "txn_date"])
    total = F.col("owed_before") + F.col("in_day")
    first = F.filter("payments", lambda payment: payment["paid"] >= total)
    return charges.select(
        "account",
        "transaction_id",
        "txn_date",
        "amount",
        F.greatest(F.get(first, F.lit(0))["paid_on"], F.when(total <= F.col("all_paid"), F.col("txn_date"))).alias("settled_on"),
        F.greatest(F.lit(0), F.least("amount", total - F.col("all_paid"))).cast("decimal(20,6)").alias("open_amount"),
    )
