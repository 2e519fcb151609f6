"""The newest delivered version of every bank and card transaction.

An export may deliver a transaction again: unchanged in a later file, or as a
correction that repeats its id with a new amount. The fact counts every
version; ``newest_versions`` keeps one row per transaction id and account, the
one delivered last, beside a count of its versions and whether its amount was
ever corrected.

The pick is one grouped aggregation: ``max_by`` over the delivery time keeps a
fixed-size partial result per id on every partition before the shuffle, so even
an id delivered a million times never gathers its versions in one task. Rows
without an id cannot be matched with other versions and are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import try_parse_date, try_parse_money
from ledgerspark.operators.ledger import BANK_ACCOUNTS, CARD_SOURCE, bank_signed_amount, card_signed_amount
from ledgerspark.schemas import FACT_COLUMNS

# Source label of each feed that carries the bank's own transaction ids.
LEDGER_SOURCES = {**BANK_ACCOUNTS, "card_raw": CARD_SOURCE}
# Columns of the result after the fact's eight columns.
VERSION_COLUMNS = ["versions", "corrected", "exported_at"]


def delivered_ledger_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Signed fact rows of the bank and card feeds, each with the file and time it was delivered in."""
    frames = []
    for feed, source in LEDGER_SOURCES.items():
        typed = feeds[feed].select(
            try_parse_date("date").alias("txn_date"),
            "transaction_id",
            "description",
            "category",
            "type",
            try_parse_money("amount").alias("amount"),
            try_parse_money("balance").alias("balance"),
            "export_file",
            "exported_at",
        )
        signed = bank_signed_amount() if source != CARD_SOURCE else card_signed_amount()
        frames.append(typed.withColumns({"amount": signed, "source": F.lit(source)}))
    rows = frames[0]
    for df in frames[1:]:
        rows = rows.unionByName(df)
    return rows.select(*FACT_COLUMNS, "export_file", "exported_at")


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per (source, transaction_id): the version delivered last, with its version count.

    "Last" orders by delivery time, then file name, then the row's own values,
    so the pick is the same on every run. ``corrected`` is true when the
    versions carry more than one non-NULL amount. Rows with a NULL id are
    returned unchanged as single versions.
    """
    values = [c for c in FACT_COLUMNS if c not in ("source", "transaction_id")]
    order = F.struct("exported_at", "export_file", *values)
    keyed = (
        rows.filter(F.col("transaction_id").isNotNull())
        .groupBy("source", "transaction_id")
        .agg(
            F.max_by(F.struct(*values, "exported_at"), order).alias("newest"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
            (F.min("amount") != F.max("amount")).alias("corrected"),
        )
        .select(
            *[F.col(f"newest.{c}").alias(c) if c in values else F.col(c) for c in FACT_COLUMNS],
            "versions",
            F.coalesce("corrected", F.lit(False)).alias("corrected"),
            F.col("newest.exported_at").alias("exported_at"),
        )
    )
    unkeyed = rows.filter(F.col("transaction_id").isNull()).select(
        *FACT_COLUMNS, F.lit(1).cast("bigint").alias("versions"), F.lit(False).alias("corrected"), "exported_at"
    )
    return keyed.unionByName(unkeyed)
