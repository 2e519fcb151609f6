"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.storage import staged


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as (id, component); ids that are the smallest themselves are left out.

    ``links`` has two columns of ids, ``a`` and ``b``. Each round hangs the
    neighbours of every id on the smallest of them, first the larger ones and
    then the others (large-star and small-star), until nothing changes. The
    number of rounds grows with the logarithm of the longest chain. Smallest
    neighbours are found by partial sums, so an id with many links is no burden
    to a single task.
    """
    tree = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    tree, before = staged(tree, "links"), None
    while True:
        both = tree.union(tree.select("b", "a"))
        # Stored, so that the join below is split where one id has very many links.
        least = staged(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
        tree = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tree = tree.where("a <> b").distinct()
        least = tree.groupBy("a").agg(F.min("b").alias("least"))
        hung = tree.join(least, "a")
        tree = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(hung.select("a", "least")).where("a <> b").distinct()
        tree = staged(tree, "links")
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return tree.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
