"""Read the landed raw feeds.

A feed folder holds one Parquet dataset per export feed
(``bank_main_raw.parquet`` ...). Each is read with its fixed all-text schema,
so a column that drifted to another type fails the read instead of being
silently inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.schemas import FEEDS, OTHER_ACCOUNT_FEEDS, PAYMENT_FEEDS, landed_schema


def feed_path(feeds_dir: str, feed: str) -> str:
    return f"{feeds_dir.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, feeds_dir: str, feed: str) -> DataFrame:
    """One landed feed with its all-text schema and delivery columns."""
    if feed not in FEEDS and feed not in OTHER_ACCOUNT_FEEDS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {sorted([*FEEDS, *OTHER_ACCOUNT_FEEDS])}")
    return spark.read.schema(landed_schema(feed)).parquet(feed_path(feeds_dir, feed))


def read_feeds(spark: SparkSession, feeds_dir: str, feeds: list[str] | None = None) -> dict[str, DataFrame]:
    """The named feeds (all five by default) as lazy DataFrames."""
    return {name: read_feed(spark, feeds_dir, name) for name in (feeds or list(FEEDS))}


def read_payment_feeds(spark: SparkSession, feeds_dir: str) -> dict[str, DataFrame]:
    """The four feeds the transaction fact is built from (no pay-slip detail)."""
    return read_feeds(spark, feeds_dir, PAYMENT_FEEDS)
