"""Alerts for export feeds that stop delivering, raised while they are still silent.

Each micro-batch merges the new delivery times into a small versioned table: every
silence so far, and the last delivery of each feed. A batch that runs again after a
stop finds its own times there and changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.schemas import FEEDS, OTHER_ACCOUNT_FEEDS
from ledgerspark.streaming.jobs import VersionedTable, _finish, _start, feed_stream

ALL_FEEDS = [*FEEDS, *OTHER_ACCOUNT_FEEDS]
IDLE_DAYS = 7
_SCHEMA = T.StructType([T.StructField("feed", T.StringType()), T.StructField("last_delivery", T.TimestampType()), T.StructField("resumed_at", T.TimestampType())])


def _idle(since: str, until: str, idle_days: int) -> F.Column:
    return F.col(until) > F.col(since) + F.make_dt_interval(days=F.lit(idle_days))


def merge_deliveries(known: DataFrame, deliveries: DataFrame, idle_days: int = IDLE_DAYS) -> DataFrame:
    """``known`` (feed, last_delivery, resumed_at) with new ``deliveries`` (feed, exported_at).

    A row with ``resumed_at`` is a silence that ended, one without it a feed's last
    delivery. Times are first summed up by hour, so no task sorts single deliveries.
    """
    ended = known.where("resumed_at IS NOT NULL")
    times = deliveries.unionByName(known.where("resumed_at IS NULL").select("feed", F.col("last_delivery").alias("exported_at")))
    hours = times.groupBy("feed", F.date_trunc("hour", "exported_at").alias("hour")).agg(F.min("exported_at").alias("first"), F.max("exported_at").alias("last_delivery"))
    hours = hours.withColumn("resumed_at", F.lead("first").over(Window.partitionBy("feed").orderBy("hour")))
    kept = hours.where(F.col("resumed_at").isNull() | _idle("last_delivery", "resumed_at", idle_days)).select(known.columns)
    return ended.unionByName(kept).distinct()


def delivery_alerts(known: DataFrame, idle_days: int = IDLE_DAYS) -> DataFrame:
    """All silences, those included that last until the latest delivery of any feed."""
    now = known.agg(F.max(F.coalesce("resumed_at", "last_delivery")).alias("now"))
    still = known.join(F.broadcast(now)).where(F.col("resumed_at").isNotNull() | _idle("last_delivery", "now", idle_days))
    return still.select("feed", "last_delivery", "resumed_at")


def run_delivery_alerts(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = False, idle_days: int = IDLE_DAYS):
    """Keep the table of deliveries under ``table_dir`` current as files of any feed land."""
    table = VersionedTable(spark, table_dir, _SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.write(merge_deliveries(table.read(), batch, idle_days).coalesce(1), batch_id)

    streams = [feed_stream(spark, landing_dir, feed).select(F.lit(feed).alias("feed"), "exported_at") for feed in ALL_FEEDS]
    writer = reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(merge)
    return _finish(_start(writer, checkpoint_dir, available_now, "delivery_alerts"), available_now)


def read_delivery_alerts(spark: SparkSession, table_dir: str, idle_days: int = IDLE_DAYS) -> DataFrame:
    """The alerts raised so far: feed, its last delivery before the silence, and when it resumed, if it did."""
    return delivery_alerts(VersionedTable(spark, table_dir, _SCHEMA).read(), idle_days)
