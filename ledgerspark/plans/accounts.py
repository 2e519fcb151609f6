"""Jobs over all own accounts, the savings account and the second card included.

As in ``jobs``, each takes the folder of landed feeds and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import history, transfers
from ledgerspark.operators.ledger import payroll_as_transactions
from ledgerspark.operators.typing import typed_payroll
from ledgerspark.schemas import FACT_COLUMNS
from ledgerspark.session import shared_dir
from ledgerspark.sinks import tables as sinks
from ledgerspark.sources.feeds import read_feed, read_feeds


def _history(spark: SparkSession, feeds_dir: str, feeds: list[str]) -> DataFrame:
    return history.transaction_history(history.account_rows(read_feeds(spark, feeds_dir, feeds)))


def _stored(df: DataFrame, name: str) -> DataFrame:
    return sinks.replace_table(df, f"analytics.{name}", f"{shared_dir(df.sparkSession)}/analytics/{name}")


def transaction_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every version of every transaction with the time it was valid, stored as ``analytics.transaction_history``.

    ``history.ledger_as_known`` reads the ledger of any past moment from it.
    """
    return _stored(_history(spark, feeds_dir, history.ACCOUNT_FEEDS), "transaction_history")


def double_payments(spark: SparkSession, feeds_dir: str, max_days: int = 5) -> DataFrame:
    """Payments that were probably made twice, each with the one before it."""
    return history.double_payments(_history(spark, feeds_dir, history.ACCOUNT_FEEDS), max_days)


def card_charge_settlement(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """When each charge of both cards was paid off, and what is still owed."""
    return history.card_charge_settlement(_history(spark, feeds_dir, list(history.CARD_FEEDS)))


def transfer_pairs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Transfers between own accounts and card payments, each outflow with its inflow."""
    return transfers.transfer_pairs(history.account_rows(read_feeds(spark, feeds_dir, history.ACCOUNT_FEEDS)))


def netted_monthly_pnl(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly profit and loss of all own accounts and payroll, without money that only changed accounts.

    The pairs are stored as ``analytics.transfer_pairs``, to see what was left out.
    """
    rows = history.account_rows(read_feeds(spark, feeds_dir, history.ACCOUNT_FEEDS))
    pairs = _stored(transfers.transfer_pairs(rows), "transfer_pairs")
    payroll = payroll_as_transactions(typed_payroll(read_feed(spark, feeds_dir, "payroll_raw"), strict=False))
    return transfers.netted_monthly_pnl(rows.select(FACT_COLUMNS).unionByName(payroll.select(FACT_COLUMNS)), pairs)
