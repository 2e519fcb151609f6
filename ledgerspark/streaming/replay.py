"""Build the streaming tables from history: replay landed feeds as delivery rounds.

The feed tables hold all deliveries so far; a file stream needs them as separate
files. Each round lands the rows exported in one slice
of the delivery period (sorted by exported_at) and then runs the stream with
``available_now``, which resumes from the checkpoint of the previous round.
The final tables therefore come from several stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.schemas import PAYMENT_FEEDS
from ledgerspark.session import shared_dir
from ledgerspark.sinks.tables import new_run_id
from ledgerspark.sources.feeds import read_feed
from ledgerspark.streaming import alerts, jobs

ROUNDS = 3


def _cutoffs(spark: SparkSession, sf_dir: str, feeds: list[str], rounds: int) -> list:
    stamps = None
    for feed in feeds:
        s = read_feed(spark, sf_dir, feed).select("exported_at")
        stamps = s if stamps is None else stamps.unionByName(s)
    lo, hi = stamps.agg(F.min("exported_at"), F.max("exported_at")).first()
    if lo is None:
        return [None]
    step = (hi - lo) / rounds
    return [lo + step * i for i in range(1, rounds)] + [None]


def _land_round(spark: SparkSession, sf_dir: str, landing: str, feeds: list[str], after, until) -> None:
    for feed in feeds:
        raw = read_feed(spark, sf_dir, feed)
        if after is not None:
            raw = raw.filter(F.col("exported_at") > F.lit(after))
        if until is not None:
            raw = raw.filter(F.col("exported_at") <= F.lit(until))
        raw.repartitionByRange("exported_at").sortWithinPartitions("exported_at").write.mode("append").parquet(jobs.landing_path(landing, feed))


def _run_in_rounds(spark: SparkSession, sf_dir: str, run, feeds: list[str] = PAYMENT_FEEDS, rounds: int = ROUNDS, **options) -> str:
    root = f"{shared_dir(spark)}/stream_rounds/{new_run_id()}"
    landing, table, checkpoint = f"{root}/landing", f"{root}/table", f"{root}/checkpoint"
    after = None
    for until in _cutoffs(spark, sf_dir, feeds, rounds):
        _land_round(spark, sf_dir, landing, feeds, after, until)
        run(spark, landing, table, checkpoint, available_now=True, **options)
        after = until
    return table


def streaming_fact_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The transaction fact after all deliveries were streamed."""
    return jobs.read_fact_table(spark, _run_in_rounds(spark, sf_dir, jobs.run_fact_ingest, max_files_per_trigger=4))


def streaming_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Totals per day and source after all deliveries were streamed."""
    return jobs.read_daily_totals(spark, _run_in_rounds(spark, sf_dir, jobs.run_daily_totals, max_files_per_trigger=4))


def streaming_monthly_pnl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The monthly profit and loss after all deliveries were streamed."""
    return jobs.read_monthly_pnl(spark, _run_in_rounds(spark, sf_dir, jobs.run_monthly_pnl, max_files_per_trigger=4))


def missing_delivery_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every silence of over a week of any export feed, after all deliveries were streamed."""
    return alerts.read_delivery_alerts(spark, _run_in_rounds(spark, sf_dir, alerts.run_delivery_alerts, alerts.ALL_FEEDS))
