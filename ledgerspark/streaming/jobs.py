"""Streaming jobs: the fact, daily totals and monthly profit and loss kept current as exports land.

Each payment feed lands as Parquet delivery files under ``<landing>/<feed>/``
(one or more files per delivery, in the feed's all-text landed schema). A file
stream over each folder types and signs the new rows exactly as the batch fact
does, and the four streams are unioned.

Progress lives in a checkpoint folder per job. A run started with
``available_now=True`` processes every file landed so far and stops, so a
scheduled job simply runs again later; a run without it keeps going until
stopped. Either way a restart resumes from the checkpoint with no row lost or
doubled:

* the fact is appended through the Parquet file sink, whose commit log makes
  every micro-batch land exactly once;
* the totals are kept in Spark's state store and every micro-batch upserts the
  changed keys into a versioned table (see ``VersionedTable``). A replayed
  batch writes the same full totals again, so the upsert is idempotent.

No watermark is set: late rows must update their own day however late they
arrive, and the state holds one row per day (and source), bounded by the date
span rather than by the data volume.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators import ledger as L
from ledgerspark.operators.statements import inflow, outflow
from ledgerspark.operators.typing import typed_feed
from ledgerspark.schemas import FACT_COLUMNS, MONEY_SUM, PAYMENT_FEEDS, landed_schema

_VERSION_PREFIX = "batch="
_DAILY_TOTALS_KEYS = ["txn_date", "source"]


def landing_path(landing_dir: str, feed: str) -> str:
    return f"{landing_dir.rstrip('/')}/{feed}"


def feed_stream(spark: SparkSession, landing_dir: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the delivery files of one feed, oldest file first."""
    reader = spark.readStream.schema(landed_schema(feed)).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path(landing_dir, feed))


def signed_stream(feed: str, raw: DataFrame) -> DataFrame:
    """Rows of one payment feed typed and signed as fact rows."""
    typed = typed_feed(feed, raw, strict=False)
    if feed in L.BANK_ACCOUNTS:
        return L.sign_bank(typed.withColumn("account_source", F.lit(L.BANK_ACCOUNTS[feed])))
    if feed == "card_raw":
        return L.sign_card(typed)
    if feed == "payroll_raw":
        return L.payroll_as_transactions(typed)
    raise ValueError(f"{feed!r} is not a payment feed")


def fact_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The signed transaction fact as a stream: a bag union of the four typed payment feeds."""
    streams = [
        signed_stream(feed, feed_stream(spark, landing_dir, feed, max_files_per_trigger)).select(*FACT_COLUMNS)
        for feed in PAYMENT_FEEDS
    ]
    result = streams[0]
    for s in streams[1:]:
        result = result.unionByName(s)
    return result


def _start(writer, checkpoint_dir: str, available_now: bool, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# --- Versioned upsert tables ------------------------------------------------------


class VersionedTable:
    """A small table rewritten once per micro-batch into ``<root>/batch=<id>-<token>``.

    A version counts once its ``_SUCCESS`` marker exists; readers take the
    committed version with the highest batch id. A batch replayed after a stop
    writes another folder for the same id with the same content, so nothing is
    ever overwritten or deleted, and a half-written folder is ignored.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def latest_path(self) -> str | None:
        path, fs = self._fs()
        if not fs.exists(path):
            return None
        jvm = self.spark.sparkContext._jvm
        best, best_id = None, -1
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(_VERSION_PREFIX)):
                continue
            batch_id = int(name[len(_VERSION_PREFIX):].split("-", 1)[0])
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            if committed and batch_id > best_id:
                best, best_id = status.getPath().toString(), batch_id
        return best

    def read(self) -> DataFrame:
        path = self.latest_path()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self.root}/{_VERSION_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.select([F.col(f.name).cast(f.dataType) for f in self.schema]).write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)


def _same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(previous: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``changed`` replace the rows of ``previous`` with the same key (NULL keys match NULL)."""
    kept = previous.join(changed, on=_same_keys(previous, changed, keys), how="left_anti")
    return kept.unionByName(changed.select(*previous.columns))


# --- Fact ------------------------------------------------------------------------


def run_fact_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the typed, signed rows of newly landed files to the fact table at ``table_dir``."""
    writer = fact_stream(spark, landing_dir, max_files_per_trigger).writeStream.format("parquet").option(
        "path", table_dir
    ).outputMode("append")
    return _finish(_start(writer, checkpoint_dir, available_now, "fact_ingest"), available_now)


def read_fact_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The streamed fact as committed by the file sink (files of unfinished batches are skipped)."""
    return spark.read.parquet(table_dir).select(*FACT_COLUMNS)


# --- Daily totals per source ---------------------------------------------------------

DAILY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("txn_date", T.DateType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("txn_rows", T.LongType(), True),
        T.StructField("net_amount", MONEY_SUM, True),
    ]
)


def daily_totals_stream(fact: DataFrame) -> DataFrame:
    """Running (txn_rows, net_amount) per (txn_date, source); undated rows under a NULL date."""
    return fact.groupBy("txn_date", "source").agg(
        F.count(F.lit(1)).cast("bigint").alias("txn_rows"),
        F.sum("amount").cast(MONEY_SUM).alias("net_amount"),
    )


def run_daily_totals(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the per-day, per-source totals table at ``table_dir`` current; changed keys are upserted."""
    table = VersionedTable(spark, table_dir, DAILY_TOTALS_SCHEMA)

    def upsert_batch(changed: DataFrame, batch_id: int) -> None:
        table.write(upsert(table.read(), changed, _DAILY_TOTALS_KEYS), batch_id)

    totals = daily_totals_stream(fact_stream(spark, landing_dir, max_files_per_trigger))
    writer = totals.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _finish(_start(writer, checkpoint_dir, available_now, "daily_totals"), available_now)


def read_daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return VersionedTable(spark, table_dir, DAILY_TOTALS_SCHEMA).read()


# --- Monthly profit and loss ---------------------------------------------------------

DAILY_ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("txn_date", T.DateType(), True),
        T.StructField("inflow", MONEY_SUM, True),
        T.StructField("outflow", MONEY_SUM, True),
        T.StructField("net", MONEY_SUM, True),
    ]
)
MONTHLY_PNL_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType(), True),
        T.StructField("revenue", MONEY_SUM, True),
        T.StructField("expenses", MONEY_SUM, True),
        T.StructField("net_income", MONEY_SUM, True),
    ]
)


def daily_rollup_stream(fact: DataFrame) -> DataFrame:
    """Running inflow, outflow and signed net per dated day (undated rows never reach a month)."""
    return (
        fact.filter(F.col("txn_date").isNotNull())
        .groupBy("txn_date")
        .agg(
            F.sum(inflow()).cast(MONEY_SUM).alias("inflow"),
            F.sum(outflow()).cast(MONEY_SUM).alias("outflow"),
            F.sum("amount").cast(MONEY_SUM).alias("net"),
        )
    )


def months_to_refresh(daily: DataFrame, changed: DataFrame, previous: DataFrame) -> DataFrame:
    """Months touched by the changed days, plus calendar months the previous table lacks.

    The calendar runs from the earliest to the latest dated day (today when
    there is none), so a new first or last date adds whole months at either end.
    """
    bounds = daily.agg(
        F.coalesce(F.min("txn_date"), F.current_date()).alias("dmin"),
        F.coalesce(F.max("txn_date"), F.current_date()).alias("dmax"),
    )
    span = bounds.select(
        F.explode(F.sequence(F.trunc("dmin", "month"), F.trunc("dmax", "month"), F.expr("INTERVAL 1 MONTH"))).alias(
            "month"
        )
    )
    missing = span.join(previous.select("month"), on="month", how="left_anti")
    touched = changed.select(F.trunc("txn_date", "month").alias("month"))
    return missing.unionByName(touched).distinct()


def recompute_months(daily: DataFrame, months: DataFrame) -> DataFrame:
    """monthly_pnl rows of the given months from the daily rollup: 0 revenue and expenses, NULL net when idle."""
    per_month = daily.groupBy(F.trunc("txn_date", "month").alias("month")).agg(
        F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"), F.sum("net").alias("net")
    )
    return months.join(per_month, on="month", how="left").select(
        "month",
        F.coalesce("inflow", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.coalesce("outflow", F.lit(0)).cast(MONEY_SUM).alias("expenses"),
        F.col("net").cast(MONEY_SUM).alias("net_income"),
    )


def run_monthly_pnl(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the monthly profit and loss table at ``table_dir/monthly_pnl`` current.

    Every micro-batch upserts the changed days into ``table_dir/daily`` and
    then recomputes only the months those days touch, plus months a grown
    calendar adds. Both tables hold one row per day or month.
    """
    root = table_dir.rstrip("/")
    daily_table = VersionedTable(spark, f"{root}/daily", DAILY_ROLLUP_SCHEMA)
    monthly_table = VersionedTable(spark, f"{root}/monthly_pnl", MONTHLY_PNL_SCHEMA)

    def refresh_batch(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            daily = daily_table.write(upsert(daily_table.read(), changed, ["txn_date"]), batch_id)
            previous = monthly_table.read()
            months = months_to_refresh(daily, changed, previous)
            monthly_table.write(upsert(previous, recompute_months(daily, months), ["month"]), batch_id)
        finally:
            changed.unpersist()

    rollup = daily_rollup_stream(fact_stream(spark, landing_dir, max_files_per_trigger))
    writer = rollup.writeStream.outputMode("update").foreachBatch(refresh_batch)
    return _finish(_start(writer, checkpoint_dir, available_now, "monthly_pnl"), available_now)


def read_monthly_pnl(spark: SparkSession, table_dir: str) -> DataFrame:
    return VersionedTable(spark, f"{table_dir.rstrip('/')}/monthly_pnl", MONTHLY_PNL_SCHEMA).read()
