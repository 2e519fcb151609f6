"""Approximate nearest neighbours by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.storage import read_table, staged

NEIGHBOURS = 20
TABLES = 10
#: Buckets that a query looks into in each table, out of twice the number of dimensions.
PROBES = 14
#: Vectors of a bucket that are compared at once.
BLOCK_ROWS = 2048


def pseudo_rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Turn the vectors at random: three rounds of random signs and a fast Hadamard transform.

    The vectors are padded with zeros to a power of two dimensions.
    """
    signs = np.random.default_rng(seed)
    n = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.pad(vectors, ((0, 0), (0, n - vectors.shape[1])))
    for _ in range(3):
        turned = turned * signs.choice([-1.0, 1.0], n)
        half = 1
        while half < n:
            pairs = turned.reshape(len(turned), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(turned), n)
            half *= 2
    return turned / n**1.5


def nearest_axes(turned: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each vector, as twice the axis plus one for the positive side."""
    axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :count]
    return 2 * axes + (np.take_along_axis(turned, axes, 1) > 0)


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _in_buckets(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """Each vector once for every table and bucket that it falls into or looks into."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                vectors = _vectors(some.column("vector"))
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                for table in range(tables):
                    axes = nearest_axes(pseudo_rotate(vectors, table), probes)
                    repeated = some.take(pa.array(np.repeat(np.arange(len(axes)), axes.shape[1])))
                    bucket = pa.array(((int(size) * tables + table) << 24) + axes.ravel())
                    yield pa.record_batch([repeated.column("vec_id"), repeated.column("vector"), repeated.column("band"), bucket], ["vec_id", "vector", "band", "bucket"])

    vec_id = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(assign, f"vec_id {vec_id}, vector array<float>, band int, bucket bigint")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The vectors with the largest inner product with each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have the columns ``vec_id`` and ``embedding``. A query isn't its
    own neighbour. Ties go to the smaller ``vec_id``. Null and zero vectors, and
    those with a null or non-finite component, take no part; nor do rows without
    a ``vec_id``. Only vectors of the same length are compared.

    Each table turns the vectors at random and puts them into the bucket of the
    nearest signed axis; a query looks into the buckets of its ``probes`` nearest
    axes. All vectors in these are compared in double precision. Vectors whose
    lengths differ much are hashed apart, since the inner product depends on
    length. Of equal vectors only those that can be among the neighbours are
    hashed. Large buckets are compared in pairs of blocks. A query that finds fewer
    than ``neighbours`` in its buckets, though there are more, is compared with all
    vectors.
    """
    points = _valid(vectors)
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = points.withColumn("copy", copy).where(F.col("copy") <= neighbours + 1).drop("copy")
    points = staged(points, "vectors")
    bands = [row["band"] for row in points.select("band").distinct().collect()]  # one for each factor of two in length: at most 300
    asked = _valid(queries).withColumn("band", F.explode(F.array(*map(F.lit, bands)).cast("array<int>")))
    held = staged(_in_buckets(points, tables, 1), "buckets")
    looking = staged(_in_buckets(asked, tables, probes), "probes")

    ranked = staged(_compared(held, looking, neighbours), "neighbours")
    # Vectors of one length make one bucket for the queries that found too few.
    whole = ["vec_id", "vector", F.lit(0).alias("band"), F.size("vector").cast("bigint").alias("bucket")]
    everything = points.select(*whole)
    enough = everything.groupBy("bucket").agg(F.least(F.count("*"), F.lit(neighbours)).alias("enough"))
    counts = ranked.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("found"))
    short = _valid(queries).select(*whole).join(F.broadcast(enough), "bucket").join(counts, "vec_id", "left").where("coalesce(found, 0) < enough")
    short = staged(short.select("vec_id", "vector", "band", "bucket"), "short")
    if short.isEmpty():
        return ranked
    again = _compared(everything, short, neighbours)
    return ranked.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").select(again.columns).union(again)


def _compared(held: DataFrame, looking: DataFrame, neighbours: int) -> DataFrame:
    """The best vectors of ``held`` for each query of ``looking``, among those in the same buckets."""
    sizes = held.groupBy("band", "bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("point_blocks"))
    asking = looking.groupBy("band", "bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("query_blocks"))
    sizes = F.broadcast(sizes.join(asking, ["band", "bucket"]))  # one row for each table and signed axis

    def dealt(rows: DataFrame, own: str, other: str, is_query: bool):
        block = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")
        rows = rows.join(sizes, ["band", "bucket"]).select("*", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("other"))
        pair = ("own", "other") if is_query else ("other", "own")
        return rows.select("vec_id", "vector", F.lit(is_query).alias("is_query"), F.xxhash64("band", "bucket", *pair).alias("cell"))

    def search(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("vec_id").combine_chunks()
        is_query = cell.column("is_query").combine_chunks()
        parts = cell.filter(is_query), cell.filter(pa.compute.invert(is_query))
        (query_ids, q), (ids, p) = ((t.column("vec_id").to_numpy(), _vectors(t.column("vector").combine_chunks()) if len(t) else None) for t in parts)
        if q is None or p is None:
            return pa.table({"query_id": query_ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})
        scores = np.einsum("id,jd->ij", q, p)
        scores[query_ids[:, None] == ids] = -np.inf
        least = np.partition(scores, -neighbours, axis=1)[:, -neighbours, None] if len(ids) > neighbours else -np.inf
        row, column = np.nonzero((scores >= least) & (scores > -np.inf))
        return pa.table({"query_id": query_ids[row], "vec_id": ids[column], "score": scores[row, column]})

    cells = dealt(held, "point_blocks", "query_blocks", False).union(dealt(looking, "query_blocks", "point_blocks", True))
    vec_id = held.schema["vec_id"].dataType.simpleString()
    found = cells.groupBy("cell").applyInArrow(search, f"query_id {vec_id}, vec_id {vec_id}, score double")
    # A pair found in several buckets has equal scores and so takes one place.
    place = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= neighbours)
    return ranked.dropDuplicates(["query_id", "rank"]).select("query_id", "rank", "vec_id", "score")


def _valid(rows: DataFrame) -> DataFrame:
    """The vectors that can be compared, with the ``band`` of their length: the nearest power of two."""
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = rows.select("vec_id", F.col("embedding").cast("array<float>").alias("vector"), squares.alias("squares"))
    usable = usable.where("vec_id IS NOT NULL AND squares > 0 AND squares < double('infinity')")
    return usable.select("vec_id", "vector", F.round(F.log2("squares") / 2).cast("int").alias("band"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))
