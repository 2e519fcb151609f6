"""Best-fit packing: fill training sequences of fixed length with pieces of documents."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.storage import read_table

#: Characters in a sequence, about 2,000 tokens of English.
CAPACITY = 8192
#: Pieces that are packed together, on average.
BLOCK_PIECES = 4096


def pack(lengths: list[int], sources: list, clusters: list, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each piece.

    Pieces are placed from the longest to the shortest. Bins are ordered by the
    room they have left; the search starts at the first one with enough room and
    goes on to its successors until it meets one that may take the piece, which
    is then the tightest. Each bin carries a bitmap of the sources and one of the
    clusters of copies that it can't take any more: a second copy never joins a
    bin, and a source gets as many pieces per bin as it needs when it is spread
    evenly, most often one. A null source or cluster conflicts with nothing.
    """
    least_bins = max(1, math.ceil(sum(lengths) / capacity))
    quota = {source: math.ceil(n / least_bins) for source, n in Counter(sources).items()}
    source_bit = {source: 1 << i for i, source in enumerate(quota)} | {None: 0}
    cluster_bit = {c: 1 << i for i, c in enumerate(k for k, n in Counter(clusters).items() if n > 1 and k is not None)}
    by_room: list[tuple[int, int]] = []
    full_sources: list[int] = []
    held_clusters: list[int] = []
    held_sources: list[Counter] = []
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length, source = lengths[piece], sources[piece]
        source_mask, cluster_mask = source_bit[source], cluster_bit.get(clusters[piece], 0)
        at = bisect_left(by_room, (length, -1))
        while at < len(by_room) and (full_sources[by_room[at][1]] & source_mask or held_clusters[by_room[at][1]] & cluster_mask):
            at += 1
        if at < len(by_room):
            room, chosen = by_room.pop(at)
        else:
            room, chosen = capacity, len(full_sources)
            full_sources.append(0)
            held_clusters.append(0)
            held_sources.append(Counter())
        bins[piece], offsets[piece] = chosen, capacity - room
        held_clusters[chosen] |= cluster_mask
        held_sources[chosen][source] += 1
        if held_sources[chosen][source] >= quota[source]:
            full_sources[chosen] |= source_mask
        insort(by_room, (room - length, chosen))
    return bins, offsets


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Cut documents into pieces and place each in a sequence of at most ``capacity`` characters.

    ``docs`` has the columns ``doc_id``, ``text`` and ``source``. The result has
    one row per piece: ``doc_id``, ``start`` (its first character in the
    document), ``n_chars``, ``text``, ``sequence_id`` and ``offset``. Every
    character lands in exactly one piece; a null or empty text makes one empty
    piece. Equal texts are copies and never share a sequence.

    Pieces are dealt at random to blocks, whose number grows with the corpus, and
    each block is packed by itself, so a task holds a few thousand pieces
    however common a source or a text is.
    """
    text = F.coalesce("text", F.lit(""))
    n_pieces = F.greatest(F.lit(1), F.ceil(F.length(text) / capacity))
    total = docs.agg(F.sum(n_pieces)).first()[0] or 0
    blocks = max(1, math.ceil(total / block_pieces))
    start = F.col("piece") * capacity
    pieces = (
        docs.select("doc_id", "source", text.alias("text"), F.xxhash64(text).alias("cluster"), F.explode(F.sequence(F.lit(0), (n_pieces - 1).cast("int"))).alias("piece"))
        .select("doc_id", "source", "cluster", start.cast("bigint").alias("start"), F.substring("text", start + 1, F.lit(capacity)).alias("text"))
        .withColumns({"n_chars": F.length("text").cast("bigint"), "block": F.pmod(F.xxhash64("doc_id", "start", "cluster"), F.lit(blocks))})
    )

    def place(table: pa.Table) -> pa.Table:
        ordered = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("cluster", "ascending")])
        bins, offsets = pack(*(ordered.column(c).to_pylist() for c in ("n_chars", "source", "cluster")), capacity)
        first = ordered.column("block")[0].as_py() << 32
        kept = ordered.select(["doc_id", "start", "n_chars", "text"])
        return kept.append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(offsets))

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, start bigint, n_chars bigint, text string, sequence_id bigint, offset bigint"
    return pieces.groupBy("block").applyInArrow(place, schema)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """In which training sequence, and where in it, each piece of each document stands."""
    return pack_documents(read_table(spark, folder, "documents")).drop("text")


def pack_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their texts, each placed in a training sequence."""
    return pack_documents(docs)
