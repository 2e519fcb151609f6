"""Near-duplicate documents by MinHash bands, odd sketches and a check of the full shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.components import components
from ledgerspark.llm.storage import read_table, staged
from ledgerspark.llm.words import Texts, mix, text_slices, windows

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

#: Two sets of similarity 0.8 share no band with a probability of 3 in a million.
BANDS, BAND_ROWS = 32, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
#: Sketches of sets with a similarity of 0.8 differ in 57 bits on average, and in more than this with a probability below one in a million.
MOST_DIFFERENT_BITS = 101
#: Groups of more rows, or of texts with more shingles, are compared block by block.
BLOCK_ROWS, BLOCK_SHINGLES = 250, 250_000

_FACTORS = np.random.default_rng(8).integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))
_CHUNK = 1 << 14


def shingle_sets(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, one text after another, and where each text starts (with the end last).

    A text with fewer words than a shingle has them all as its only shingle; one
    without words has none.
    """
    texts = Texts(column, fold_case=True)
    begins, ends = texts.words()
    owner, words = texts.text_of(begins), texts.hashes(begins, ends)
    n_words = np.bincount(owner, minlength=len(texts))
    found, owners = [], []
    for n in range(1, length + 1):
        some = slice(None) if n == length else n_words[owner] == n
        keys, first = windows(words[some], owner[some], n)
        found.append(mix(keys + np.uint64(n)))
        owners.append(owner[some][first])
    keys, owner = np.concatenate(found), np.concatenate(owners)
    edges = np.searchsorted(owners[-1], np.arange(len(texts) + 1))
    sets = [np.unique(found[-1][edges[i] : edges[i + 1]]) for i in range(len(texts))]
    for i in np.flatnonzero((n_words > 0) & (n_words < length)):
        sets[i] = keys[owner == i]
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=starts[1:])
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), starts


def min_hashes(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SAMPLES MinHash values of each set; no set may be empty."""
    result = np.empty((SAMPLES, len(starts) - 1), np.uint64)
    i = 0
    while i < len(starts) - 1:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _CHUNK)) - 1)
        part, edges = shingles[starts[i] : starts[j]], starts[i:j] - starts[i]
        for k, factor in enumerate(_FACTORS):
            result[k, i:j] = np.minimum.reduceat(part * factor, edges)
        i = j
    return result.T


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """A bitmap of SKETCH_BITS for each row of samples, in which a bit tells whether an odd number of them fell on it."""
    bits = mix(samples ^ _SALTS) % np.uint64(SKETCH_BITS)
    places = bits.astype(np.int64) + SKETCH_BITS * np.arange(len(samples))[:, None]
    odd = np.bincount(places.ravel(), minlength=SKETCH_BITS * len(samples)) & 1
    return np.packbits(odd.reshape(len(samples), SKETCH_BITS).astype(np.uint8), axis=1)


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    """Per document the size and digest of its shingle set, its band keys and its sketch; all but the size are null for an empty set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                shingles, starts = shingle_sets(part.column("text"), length)
                sizes = np.diff(starts)
                filled = np.flatnonzero(sizes)
                place = pa.array(np.where(sizes > 0, np.cumsum(sizes > 0) - 1, 0), mask=sizes == 0)
                if len(filled):
                    edges = starts[filled]
                    samples = min_hashes(shingles, np.append(edges, len(shingles)))
                    digests = [np.add.reduceat(mix(shingles ^ np.uint64(salt)), edges).view(np.int64) for salt in (1, 2)]
                    bands = np.zeros((len(filled), BANDS), np.uint64)
                    for row in range(BAND_ROWS):
                        bands = mix(bands + samples[:, row * BANDS : (row + 1) * BANDS] + _SALTS[:BANDS])
                    keys = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
                    columns = [*map(pa.array, digests), keys, pa.array([s.tobytes() for s in odd_sketches(samples)])]
                    columns = [c.take(place) for c in columns]
                else:
                    columns = [pa.nulls(len(sizes), t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())]
                yield pa.record_batch([part.column("doc_id"), pa.array(sizes), *columns], ["doc_id", "n_shingles", "digest", "digest2", "bands", "sketch"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, digest bigint, digest2 bigint, bands array<bigint>, sketch binary"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def _dealt(rows: DataFrame, key: str, value: str, places: F.Column) -> DataFrame:
    """A copy of each row for each of its ``places`` in its group, sorted by group and place, that is, by ``cell``."""
    dealt = rows.withColumn("place", F.explode(places)).select("doc_id", value, F.xxhash64(key, "place").alias("cell"))
    return dealt.repartition("cell").sortWithinPartitions("cell", "doc_id")


def _group_links(rows: DataFrame, groups: DataFrame, key: str, value: str, link: Callable[[pa.Table, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (a, b) that connect the rows of each group as ``link`` does by their ``value``, without holding a large group in one task.

    ``groups`` is a stored table with the ``size`` of each group, its smallest
    ``doc_id`` as ``leader``, and the number of ``blocks`` to cut it into.

    1. Each block is compared within itself and with the leader.
    2. Rows that this doesn't connect with the leader are compared with all blocks.

    So a group of copies that resemble one another takes time in proportion to its size.
    """
    schema = "a {0}, b {0}".format(rows.schema["doc_id"].dataType.simpleString())
    rows = staged(rows, "group-members")
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    every_block = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    places = F.when(F.col("doc_id") == F.col("leader"), every_block).otherwise(F.array(block))
    links = staged(_dealt(rows.join(groups, key), key, value, places).mapInArrow(_by_cell(link), schema), "block-links")

    large = groups.where("blocks > 1")
    if large.isEmpty():
        return links
    led = links.select(F.col("a").alias("doc_id"), F.col("b").alias("leader")).distinct()
    members = rows.select(key, "doc_id").join(large, key).where("doc_id <> leader")
    apart = staged(members.join(led, ["doc_id", "leader"], "left_anti").select(key, "doc_id"), "apart")
    if apart.isEmpty():
        return links
    strips = F.ceil(F.col("apart") * F.col("blocks") / F.col("size"))
    large = staged(large.join(apart.groupBy(key).agg(F.count("*").alias("apart")), key).withColumn("strips", strips), "apart-groups")
    # Place (strip, block) holds the rows apart of the strip and all rows of the block.
    strip = F.pmod(F.xxhash64("doc_id"), "strips")
    across = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("strips") - 1), lambda s: s * F.col("blocks") + block)
    along = F.transform(every_block, lambda b: strip * F.col("blocks") + b)
    places = F.when(F.col("is_apart"), F.array_union(across, along)).otherwise(across)
    compared = rows.join(large.drop("apart"), key).join(apart.withColumn("is_apart", F.lit(True)), [key, "doc_id"], "left")
    return links.union(_dealt(compared, key, value, places).mapInArrow(_by_cell(link), schema))


def _by_cell(link: Callable[[pa.Table, np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Call ``link`` with whole cells: rows sorted by cell, and where each cell starts (with the end last).

    It returns for each row the number of the first row that it is connected
    with. Rows connected with an earlier one are returned as links.
    """

    def links(table: pa.Table, cells: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
        root = link(table, np.append(starts, len(cells)))
        ids = table.column("doc_id").combine_chunks()
        hung = np.flatnonzero(root != np.arange(len(root)))
        return pa.record_batch([ids.take(pa.array(hung)), ids.take(pa.array(root[hung]))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch.column("cell").to_numpy()
            last = int(np.flatnonzero(cells == cells[-1])[0])
            if waiting and (last or waiting[-1].column("cell")[-1].as_py() != cells[-1]):
                table = pa.Table.from_batches([*waiting, batch.slice(0, last)])
                yield links(table, table.column("cell").to_numpy())
                waiting = []
            elif last:
                table = pa.Table.from_batches([batch.slice(0, last)])
                yield links(table, table.column("cell").to_numpy())
            waiting.append(batch.slice(last))
        if waiting:
            table = pa.Table.from_batches(waiting)
            yield links(table, table.column("cell").to_numpy())

    return run


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row connected with each of ``size`` rows by the links a-b."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _alike_sketches(table: pa.Table, starts: np.ndarray) -> np.ndarray:
    """Connect rows of a cell whose sketches differ in few bits."""
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)
    until = np.repeat(starts[1:], np.diff(starts))
    rows, apart, found = np.arange(len(until)), 1, []
    while len(rows := rows[rows + apart < until[rows]]):
        different = np.bitwise_count(sketches[rows] ^ sketches[rows + apart]).sum(1, dtype=np.int64)
        near = rows[different <= MOST_DIFFERENT_BITS]
        found.append((near, near + apart))
        apart += 1
    a, b = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
    return _roots(len(until), a, b)


def _alike_sets(length: int) -> Callable[[pa.Table, np.ndarray], np.ndarray]:
    """Connect rows of a cell whose full shingle sets are similar enough."""

    def link(table: pa.Table, starts: np.ndarray) -> np.ndarray:
        root = np.arange(table.num_rows)
        texts = table.column("text").combine_chunks()
        for begin, end in zip(starts[:-1], starts[1:]):
            if end - begin > 1:
                root[begin:end] = begin + similar_sets(*shingle_sets(texts.slice(begin, end - begin), length))
        return root

    return link


def similar_sets(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first set connected with each set by links of at least SIMILAR_PERCENT; sets may not be empty.

    Every set is compared with all those that aren't connected yet, so no link
    between two components is missed.
    """
    sizes, (kinds, code) = np.diff(starts), np.unique(shingles, return_inverse=True)
    root, held = np.full(len(sizes), -1), np.zeros(len(kinds), bool)
    for first in range(len(sizes)):
        if root[first] >= 0:
            continue
        root[first], waiting = first, [first]
        while waiting and (root < 0).any():
            i = waiting.pop()
            own = code[starts[i] : starts[i + 1]]
            held[own] = True
            common = np.add.reduceat(held[code], starts[:-1], dtype=np.int64)
            held[own] = False
            near = np.flatnonzero((root < 0) & (100 * common >= SIMILAR_PERCENT * (sizes + sizes[i] - common)))
            root[near] = first
            waiting += near.tolist()
    return root


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least 0.8.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that links lead to) and ``kept`` (whether that is the document
    itself). Documents without words, and rows without a ``doc_id``, are linked
    with nothing; the latter have no component and are kept.

    1. Documents with equal sets are represented by the smallest ``doc_id``.
    2. Representatives that share a MinHash band and have similar odd sketches
       make families. A family may hold too many documents, never too few.
    3. The texts of each family meet once, and their full sets decide.

    Large groups are compared block by block, and every step returns at most one
    link per document and block, never all pairs.
    """
    signatures = staged(_signatures(docs, shingle_words), "signatures")
    filled = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = staged(filled.groupBy("digest", "digest2").agg(F.min("doc_id").alias("first")), "equal-sets")
    single = filled.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    bands = single.select("doc_id", F.explode("bands").alias("band"))
    size, leader = F.count("*").alias("size"), F.min("doc_id").alias("leader")
    shared = bands.groupBy("band").agg(size, leader).where("size > 1").withColumn("blocks", F.ceil(F.col("size") / BLOCK_ROWS))
    shared = staged(shared, "bands")
    sketches = bands.join(shared.select("band"), "band", "left_semi").join(single.select("doc_id", "sketch"), "doc_id")
    families = components(_group_links(sketches, shared, "band", "sketch", _alike_sketches))

    members = families.select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    members = members.union(members.select("family", "family").distinct())
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_ROWS, F.col("shingles") / BLOCK_SHINGLES))
    sizes = members.join(single.select("doc_id", "n_shingles"), "doc_id").groupBy("family").agg(size, leader, F.sum("n_shingles").alias("shingles"))
    sizes = staged(sizes.withColumn("blocks", blocks).drop("shingles"), "families")
    texts = members.join(docs.select("doc_id", "text").dropDuplicates(["doc_id"]), "doc_id")
    groups = components(_group_links(texts, sizes, "family", "text", _alike_sets(shingle_words)))

    represented = signatures.select("doc_id", "n_shingles", "digest", "digest2").join(classes, ["digest", "digest2"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return represented.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to, by shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"), shingle_words=4)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with all their columns, one of each group of near-duplicates.

    Documents without an id, a text or a word have no duplicates and stay.
    """
    surplus = near_duplicates(docs.select("doc_id", "text")).where("NOT kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*(F.col(f"`{name}`") for name in docs.columns))
