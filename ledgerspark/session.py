"""Session settings and the shared output location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs rely on. Dates and export timestamps are read in
# UTC; adaptive execution coalesces small shuffles and splits skewed ones.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once no DataFrame refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerspark", **conf: str) -> SparkSession:
    """Create or reuse a session with the ledger settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for durable outputs: the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` names storage every executor can reach,
    so tables, snapshots and stream checkpoints are written under it. Only a
    local session without the setting gets a fresh private folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="ledgerspark-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/") + "/ledgerspark"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, with its lineage cut.

    For small intermediate results that several parts of one plan read: they
    are then read back instead of recomputed from the inputs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame) -> DataFrame:
    """``df`` written to a new Parquet folder of the shared folder and read back.

    As ``stored``, but Spark then knows how large the rows are, not only how large
    their inputs were. It sends a small result to all tasks of a join instead of
    shuffling the large table that it meets.
    """
    path = f"{shared_dir(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
