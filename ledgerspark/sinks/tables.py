"""Durable outputs: tables replaced atomically, a date-clustered fact, named views, snapshots.

Every write goes to a new versioned folder, ``<folder>/<run id>``, which no
reader knows about until the write has committed. The catalog table is then
pointed at the new folder in one metadata operation (``ALTER TABLE ... SET
LOCATION``), so a reader sees either the old or the new content, never a
partial one. A job stopped halfway leaves only an unreferenced folder behind and
the next run simply writes a fresh one. ``expire_versions`` deletes old versions that
this process wrote; those of earlier ones are left to the storage's retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.session import stored

#: Folders of the versions that this process wrote and didn't delete.
_written: set[str] = set()


def new_run_id() -> str:
    """A sortable, unique folder name for one write."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the namespace if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def write_version(df: DataFrame, folder: str, max_records_per_file: int | None = None) -> str:
    """Write ``df`` to a new folder under ``folder`` and return its path."""
    path = f"{folder.rstrip('/')}/{new_run_id()}"
    _written.add(path)
    writer = df.write.mode("errorifexists").format("parquet")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.save(path)
    return path


def point_table(spark: SparkSession, table: str, path: str, schema: T.StructType) -> DataFrame:
    """Let the catalog table ``database.name`` show the files under ``path``; both are created when missing."""
    database, name = table.split(".", 1)
    ensure_database(spark, database)
    quoted = _quote(table)
    if spark.catalog.tableExists(f"{database}.{name}"):
        current = spark.table(quoted).schema
        if [(f.name, f.dataType) for f in current] == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{path}'")
            spark.catalog.refreshTable(quoted)
            return spark.table(quoted)
        # A changed schema cannot be swapped in place: re-register the external
        # table (its files are untouched by the drop).
        spark.sql(f"DROP TABLE {quoted}")
    spark.catalog.createTable(quoted, path=path, source="parquet", schema=schema)
    return spark.table(quoted)


def replace_table(df: DataFrame, table: str, folder: str, max_records_per_file: int | None = None) -> DataFrame:
    """Write ``df`` as a new version under ``folder`` and swap the catalog table onto it.

    ``table`` is ``database.name``; the database is created when missing.
    Returns the table as stored.
    """
    return point_table(df.sparkSession, table, write_version(df, folder, max_records_per_file), df.schema)


def _versions_in_use(spark: SparkSession) -> set[str]:
    """The parts of all paths that a table or view of the catalog reads; run ids are among them and occur nowhere else."""
    paths = []
    for database in spark.catalog.listDatabases():
        for table in spark.catalog.listTables(database.name):
            if table.isTemporary:
                paths += spark.table(_quote(table.name)).inputFiles()
            else:
                details = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(f'{database.name}.{table.name}')}")
                paths += [row.data_type for row in details.where("col_name = 'Location'").collect()]
    return {part for path in paths for part in path.split("/")}


def expire_versions(spark: SparkSession, folder: str) -> list[str]:
    """Delete the versions under ``folder`` that this process wrote and that no table or view reads; returns their paths.

    Versions in use are found first and never touched, so a stopped run leaves all
    tables readable, and the next one deletes what is left.
    """
    mine = [path for path in sorted(_written) if path.startswith(f"{folder.rstrip('/')}/")]
    in_use = _versions_in_use(spark) if mine else set()
    expired = [path for path in mine if path.rsplit("/", 1)[1] not in in_use]
    for path in expired:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        _written.discard(path)
    return expired


def stored_versions(spark: SparkSession, folder: str) -> int:
    """How many versions of a dataset lie in its folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return sum(status.isDirectory() for status in target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(target))


def row_counts(frames: dict[str, DataFrame], key: str) -> DataFrame:
    """(key, rows): the row count of each named DataFrame, as one lazily unioned table."""
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias(key), "rows") for name, df in frames.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def write_date_clustered(df: DataFrame, date_col: str, table: str, folder: str, rows_per_file: int = 2_000_000) -> DataFrame:
    """Store a table clustered by date, in files of at most ``rows_per_file`` rows."""
    return replace_table(clustered_by_date(df, date_col), table, folder, max_records_per_file=rows_per_file)


def clustered_by_date(df: DataFrame, date_col: str, rows_per_range: int = 500_000, day_rows: DataFrame | None = None) -> DataFrame:
    """The rows range-partitioned and sorted by date, so that reads of a date range skip row groups.

    Undated rows are kept: they sort first and land in the first ranges. Each
    task holds one contiguous date range, and Parquet min/max statistics then
    let a date predicate skip every file and row group outside its range.

    The ranges are cut by the number of rows per day, which takes a scan of the
    date column only and has at most one row per day of four-digit years. Where it
    is known already, ``day_rows`` (``date_col``, rows) saves this scan. One
    date, the undated rows or a block of identical rows holding a large share of
    the table is split over several ranges instead of landing in one;
    neighbouring files then share at most their boundary date. A row's place
    among those of its day is fixed by the input partitioning, so a recomputed
    task places its rows the same way.
    """
    if day_rows is None:
        day_rows = stored(df.groupBy(date_col).agg(F.count(F.lit(1)).alias("rows")))
    days = day_rows.select(F.col(date_col).alias("__day"), F.col("rows").alias("__rows"))
    total = days.agg(F.sum("__rows")).first()[0] or 1
    ranges = max(df.sparkSession.sparkContext.defaultParallelism, -(-total // rows_per_range))
    earlier = Window.orderBy(F.asc_nulls_first("__day")).rowsBetween(Window.unboundedPreceding, -1)
    starts = days.withColumn("__start", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    place = F.col("__start") + F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("__rows"))
    return (
        df.join(F.broadcast(starts), F.col(date_col).eqNullSafe(F.col("__day")))
        .select(*df.columns, F.floor(place * ranges / total).cast("int").alias("__range"))
        .repartitionById(ranges, "__range")
        .sortWithinPartitions(F.col(date_col).asc_nulls_first())
        .drop("__range")
    )


def publish_views(views: dict[str, DataFrame]) -> DataFrame:
    """Register each DataFrame as a named view, replacing older definitions; (view_name, rows) by name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark = next(iter(views.values())).sparkSession
    return row_counts({name: spark.table(f"`{name}`") for name in views}, "view_name")


def export_report_snapshot(datasets: dict[str, DataFrame], path: str, database: str = "report_snapshot") -> DataFrame:
    """Copy report datasets out as Parquet folders, one per dataset under ``path``; a refresh replaces them.

    Each dataset is also registered as ``report_snapshot.<dataset>`` pointing at
    its newest complete version. Returns (dataset, rows) read back from storage.
    """
    stored = {name: replace_table(df, f"{database}.{name}", f"{path.rstrip('/')}/{name}") for name, df in datasets.items()}
    return row_counts(stored, "dataset")
