"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Rows are the leaves of one binary tree per group, and the roots of these trees, in
the order of their groups, are the leaves of a last tree. Two neighbouring nodes
become the digest of both; a node without a neighbour becomes the digest of itself.

Only every sixth level is stored, as rows that hold up to 64 neighbouring nodes.
The levels between are worked out anew, one such row at a time, whenever a proof
needs them, so a manifest takes little more room than its leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.storage import read_table, staged

#: Levels from one stored level to the next.
LEVELS = 6
#: Stored rows whose proofs are passed on at once.
_ROWS_AT_ONCE = 32
_PARTITION_BITS = 33  # monotonically_increasing_id() counts the rows of a partition below these


def field_digest(*fields: Column) -> Column:
    """The SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def _step(nodes: list[str], i: int) -> tuple[str, str]:
    """What stands to the left and to the right of node ``i`` when its pair is hashed; empty if nothing."""
    if i % 2:
        return nodes[i - 1], ""
    return "", nodes[i + 1] if i + 1 < len(nodes) else ""


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _subtree(nodes: list[str], size: int) -> list[list[str]]:
    """The levels above up to 64 neighbouring nodes of a tree level with ``size`` nodes, themselves first."""
    levels = [nodes]
    for _ in range(min(LEVELS, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([_sha256("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``position`` in their ``tree`` and its ``size``.

    Rows are range-partitioned by tree and order, so a tree that holds most rows
    is spread over many tasks; only the row counts of the partitions are summed.
    """
    keys = ["tree", *order]
    rows = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    rows = staged(rows, "merkle-leaves").withColumn("part", F.shiftright("row", _PARTITION_BITS))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    runs = staged(runs.select("tree", "part", (F.col("first") - before).alias("shift"), F.sum("rows").over(tree).alias("size")), "merkle-runs")
    return rows.join(runs, ["tree", "part"]).withColumn("position", F.col("row") - F.col("shift")).drop("row", "part", "shift")


def _stored_level(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, position, size, digest and others) as rows of up to 64 neighbours, written to storage."""
    others = [name for name in nodes.columns if name not in ("tree", "size")]
    rows = nodes.groupBy("tree", F.shiftright("position", LEVELS).alias("subtree")).agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct(*others))).alias("nodes")
    )
    return staged(rows, "merkle-level")


def _tree_levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels of all trees, leaves first, and (tree, digest) of their roots."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_pylist()
            digests = (nodes.values.field("digest").to_pylist() for nodes in batch.column("nodes"))
            roots = [_subtree(nodes, size)[-1][0] for nodes, size in zip(digests, sizes)]
            above = [-(-size >> LEVELS) for size in sizes]
            yield pa.record_batch([batch.column("tree"), batch.column("subtree"), pa.array(above, pa.int64()), pa.array(roots, pa.string())], ["tree", "position", "size", "digest"])

    levels = [_stored_level(leaves)]
    while True:
        nodes = levels[-1].mapInArrow(climb, "tree string, position bigint, size bigint, digest string")
        largest = levels[-1].agg(F.max("size")).first()[0] or 0
        if largest <= 1 << LEVELS:
            return levels, staged(nodes.select("tree", "digest"), "merkle-roots")
        levels.append(_stored_level(nodes))


def _descend(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The leaves of ``levels`` with their neighbours on the way up, followed by the path of their tree.

    ``paths`` has (tree, left, right) and other columns, which all leaves of the tree get.
    """
    carried = [name for name in paths.columns if name not in ("tree", "left", "right")]
    paths = paths.withColumn("position", F.lit(0).cast("bigint"))
    for level in reversed(levels):
        rows = level.join(paths.withColumnRenamed("position", "subtree"), ["tree", "subtree"])
        node = next(field.dataType.elementType for field in level.schema if field.name == "nodes")
        kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
        schema = ", ".join(["tree string, node " + node.simpleString(), "left array<string>, right array<string>", *(f"{name} {kinds[name]}" for name in carried)])

        def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (whole.slice(i, _ROWS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, _ROWS_AT_ONCE)):
                nodes, sizes = batch.column("nodes"), batch.column("size").to_pylist()
                above = list(zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()))
                origin, left, right = [], [], []
                for row, (size, (left_above, right_above)) in enumerate(zip(sizes, above)):
                    subtree = _subtree(nodes[row].values.field("digest").to_pylist(), size)
                    for i in range(len(subtree[0])):
                        steps = [_step(nodes_there, i >> height) for height, nodes_there in enumerate(subtree[:-1])]
                        origin.append(row)
                        left.append([step[0] for step in steps] + left_above)
                        right.append([step[1] for step in steps] + right_above)
                paths = [pa.array(left, pa.list_(pa.string())), pa.array(right, pa.list_(pa.string()))]
                given = [batch.column(name).take(pa.array(origin, pa.int64())) for name in ("tree", *carried)]
                yield pa.record_batch([given[0], nodes.flatten(), *paths, *given[1:]], ["tree", "node", "left", "right", *carried])

        leaves = rows.mapInArrow(neighbours, schema)
        paths = leaves.select("tree", F.col("node.position").alias("position"), "left", "right", *carried)
    return leaves


def merkle_proofs(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Every leaf with the root of its group's tree, the root of all, and its proof.

    ``leaves`` has a column ``digest``; ``group`` is a text column, whose null comes
    first, and ``order`` sorts the leaves of a group. Leaves alike in all these may
    trade places. Adds ``subroot``, ``root``, and ``left`` and ``right``: per step up
    to the root the digest to put before and after the own one, empty if there is
    none. An empty table has no proofs.
    """
    columns = leaves.columns
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    levels, subroots = _tree_levels(_numbered(leaves.withColumn("tree", tree), [*order, "digest"]))
    tops = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top_levels, root = _tree_levels(_numbered(tops, ["name"]))
    none = F.array().cast("array<string>")
    top = _descend(top_levels, root.select("tree", none.alias("left"), none.alias("right"), F.col("digest").alias("root")))
    paths = top.select(F.col("node.name").alias("tree"), "left", "right", F.col("node.digest").alias("subroot"), "root")
    return _descend(levels, staged(paths, "merkle-paths")).select(*(F.col(f"node.{name}") for name in columns), "subroot", "root", "left", "right")


def folded_root(digest: Column, left: Column, right: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(F.arrays_zip(left.alias("left"), right.alias("right")), digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether a copy that may be altered still verifies.

    The copy differs from the document where 7 divides the CRC-32 of its id: one is
    added to its ``n_chars``. A null ``n_chars`` or id leaves it as it is.
    """
    docs = read_table(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    n_chars = F.col("n_chars").cast("bigint")

    def leaf(n_chars: Column) -> Column:
        return field_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaves = docs.select("doc_id", "lang", leaf(n_chars).alias("digest"), F.when(altered, leaf(n_chars + 1)).alias("altered"))
    proofs = merkle_proofs(leaves, "lang", ["doc_id"])
    siblings = F.array_join(F.zip_with("left", "right", lambda before, after: F.concat(before, after)), "")
    folded = folded_root(F.coalesce("altered", "digest"), F.col("left"), F.col("right"))
    result = proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
