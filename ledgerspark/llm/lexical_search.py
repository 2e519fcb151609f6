"""Ranked search for whole texts by their words, exact over any number of documents.

The terms of the searched items are looked up in every document, and similar
documents are stored together in segments. In a segment each term has a list of its
documents in order of their similarity, cut into blocks. A block keeps, for every
term that some item holds beside its own, the largest value among its documents. No
document of a block can score more than the item's weights times these summaries, so
a block is left out only if that bound lies below the scores found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.storage import read_table, staged
from ledgerspark.llm.words import Texts, text_slices

BEST = 10
#: Documents of a block at most.
BLOCK = 64
#: Different terms that are searched at once, unless a single item has more.
TERMS_AT_ONCE = 8192
#: Values of a segment at most, as its documents times all terms.
SEGMENT_VALUES = 1 << 23
_SIMILARITY_BITS = 16

_CODES = np.arange(256)
#: Byte values outside terms: all ASCII characters but letters and digits.
_BETWEEN = (_CODES < 128) & ~np.array([chr(c).isalnum() for c in _CODES])


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text that each term stands in, and the term's hash; only A-Z are folded."""
    texts = Texts(column, fold_case=True)
    begins, ends = texts.words(_BETWEEN)
    return texts.text_of(begins), texts.hashes(begins, ends)


@dataclass
class Items:
    """Searched items by their terms, numbered from the rarest to the most frequent.

    ``terms`` and ``weights`` have an array per item. ``beside`` has, for each term,
    itself and the later terms that share an item with it; ``columns`` says where an
    item's own terms stand among those.
    """

    ids: list[int]
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    beside: list[np.ndarray]
    columns: list[list[np.ndarray]]


def _item_blocks(items: DataFrame) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Item ids and term hashes, in blocks of at most ``TERMS_AT_ONCE`` different terms."""
    ids, hashes, seen = [], [], set()
    for row in items.select("item_id", "text").where("item_id IS NOT NULL").toLocalIterator():
        own = _terms(pa.array([row.text], pa.string()))[1]
        if ids and len(seen.union(own.tolist())) > TERMS_AT_ONCE:
            yield ids, hashes
            ids, hashes, seen = [], [], set()
        ids.append(row.item_id)
        hashes.append(own)
        seen.update(own.tolist())
    if seen:
        yield ids, hashes


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, those in ``vocabulary`` by place and count, and a key that similar documents share."""
    planes = np.random.default_rng(11).standard_normal((len(vocabulary), _SIMILARITY_BITS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, "text")):
            owner, hashes = _terms(part.column("text"))
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            found, counts = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
            row, term = np.divmod(found, len(vocabulary))
            edges = np.searchsorted(row, np.arange(part.num_rows + 1))
            sums = np.zeros((len(term) + 1, _SIMILARITY_BITS))
            np.cumsum(planes[term], axis=0, out=sums[1:])
            key = (sums[edges[1:]] > sums[edges[:-1]]) @ (1 << np.arange(_SIMILARITY_BITS))
            lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values, pa.int32())) for values in (term, counts)]
            lengths = np.bincount(owner, minlength=part.num_rows)
            yield pa.record_batch([part.column("doc_id"), pa.array(lengths, pa.int64()), *lists, pa.array(key, pa.int32())], ["doc_id", "length", "terms", "counts", "likeness"])

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(count, "doc_id bigint, length bigint, terms array<int>, counts array<int>, likeness int")


def _numbered(ids: list[int], hashes: list[np.ndarray], vocabulary: np.ndarray, holders: np.ndarray, n_docs: int) -> tuple[Items, np.ndarray]:
    """The items, and the number of each term of ``vocabulary``, given how many documents hold it."""
    number = np.empty(len(vocabulary), np.int64)
    number[np.argsort(holders, kind="stable")] = np.arange(len(vocabulary))
    weight = np.empty(len(vocabulary), np.int64)
    weight[number] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()]
    terms, weights, beside = [], [], [[] for _ in vocabulary]
    for own in hashes:
        own, repeats = np.unique(number[np.searchsorted(vocabulary, own)], return_counts=True)
        terms.append(own)
        weights.append(weight[own] * repeats)
        for i, term in enumerate(own):
            beside[term].append(own[i:])
    beside = [np.unique(np.concatenate(some)) for some in beside]
    columns = [[np.searchsorted(beside[term], own[i:]) for i, term in enumerate(own)] for own in terms]
    return Items(ids, terms, weights, beside, columns), number


_SEGMENT = ["doc_ids", "edges", "terms", "values", "list_terms", "list_edges", "postings", "summaries"]


def _segments(counted: DataFrame, items: Items, number: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """The index: a row per segment of similar documents, with their values, posting lists and block summaries."""
    size = max(BLOCK, min(2048, SEGMENT_VALUES // len(number)))

    def build(part: pa.RecordBatch) -> list[np.ndarray]:
        lists = part.column("terms")
        edges = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        row = np.repeat(np.arange(part.num_rows), np.diff(edges))
        term = number[lists.flatten().to_numpy()]
        count = part.column("counts").flatten().to_numpy().astype(np.int64)
        norm = 25 + 75 * part.column("length").to_numpy() * n_docs // n_terms
        value = 1_000_000_000 * count // (1000 * count + 8 * norm[row])
        table = _table(part.num_rows, len(number), row, term, value)
        order = np.argsort(term, kind="stable")
        list_terms, list_starts = np.unique(term[order], return_index=True)
        list_edges, postings = np.append(list_starts, len(order)), row[order]
        summaries = [
            np.maximum.reduceat(table[np.ix_(postings[a:b], items.beside[t])], np.arange(0, b - a, BLOCK)).ravel()
            for t, a, b in zip(list_terms, list_edges, list_edges[1:])
        ]
        return [edges, term, value, list_terms, list_edges, postings, np.concatenate(summaries)]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, size) for batch in batches for i in range(0, batch.num_rows, size)):
            arrays = [pa.array([part.column("doc_id").to_numpy()], pa.list_(pa.int64())), *(pa.array([a.astype(np.int32)], pa.list_(pa.int32())) for a in build(part))]
            yield pa.record_batch(arrays, _SEGMENT)

    alike = counted.where(F.size("terms") > 0).repartitionByRange("likeness", "doc_id").sortWithinPartitions("likeness", "doc_id")
    return alike.mapInArrow(write, "doc_ids array<bigint>, " + ", ".join(f"{name} array<int>" for name in _SEGMENT[1:]))


def _table(rows: int, columns: int, row: np.ndarray, column: np.ndarray, value: np.ndarray) -> np.ndarray:
    table = np.zeros((rows, columns), np.int32)
    table[row, column] = value
    return table


class _Search:
    """The best documents of each item among the segments seen so far."""

    def __init__(self, items: Items, best: int):
        self.items, self.best = items, best
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.ids]
        self.widths = np.array([len(terms) for terms in items.beside])

    def add(self, segment: dict[str, np.ndarray]) -> None:
        doc_ids, lists, edges = segment["doc_ids"], segment["list_terms"], segment["list_edges"]
        row = np.repeat(np.arange(len(doc_ids)), np.diff(segment["edges"]))
        table = _table(len(doc_ids), len(self.widths), row, segment["terms"], segment["values"])
        starts = np.append(0, np.cumsum(-(-np.diff(edges) // BLOCK) * self.widths[lists]))
        place = np.full(len(self.widths), -1)
        place[lists] = np.arange(len(lists))
        for item, (terms, weights, columns) in enumerate(zip(self.items.terms, self.items.weights, self.items.columns)):
            at = place[terms]
            done = np.zeros(len(doc_ids), bool)
            for i in np.flatnonzero(at >= 0):  # a document is judged in the list of its rarest term
                here = at[i]
                blocks = segment["summaries"][starts[here] : starts[here + 1]].reshape(-1, self.widths[terms[i]])
                open_blocks = blocks[:, columns[i]] @ weights[i:] >= self._least(item)
                if open_blocks.any():
                    docs = segment["postings"][edges[here] : edges[here + 1]][np.repeat(open_blocks, BLOCK)[: edges[here + 1] - edges[here]]]
                    docs = docs[~done[docs]]
                    done[docs] = True
                    self._offer(item, doc_ids[docs], table[np.ix_(docs, terms)] @ weights)

    def _least(self, item: int) -> int:
        """The score that a document needs to be among the best."""
        scores = self.found[item][1]
        return scores[-1] if len(scores) == self.best else 1

    def _offer(self, item: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self._least(item)
        if good.any():
            ids, scores = (np.concatenate([old, new[good]]) for old, new in zip(self.found[item], (doc_ids, scores)))
            first = np.lexsort([ids, -scores])[: self.best]
            self.found[item] = ids[first], scores[first]


def _best_documents(index: DataFrame, items: Items, best: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Search(items, best)
        for batch in batches:
            for i in range(batch.num_rows):
                found.add({name: batch.column(name)[i].values.to_numpy() for name in _SEGMENT})
        for number, (item, (doc_ids, scores)) in enumerate(zip(items.ids, found.found)):
            yield pa.record_batch([pa.array([x] * len(doc_ids), pa.int64()) for x in (number, item)] + [pa.array(doc_ids), pa.array(scores)], ["number", "item_id", "doc_id", "score"])

    candidates = index.mapInArrow(search, "number bigint, item_id bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents with a score above 0 for each item: item_id, rank, doc_id, score.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms
    are runs of ASCII letters and digits and of all other characters beyond ASCII. A
    score grows with a term's count in the document and its rarity, and falls with
    the document's length. Equal scores rank by ``doc_id``. Null and empty texts have
    no terms: such items find nothing, and such documents aren't found or counted.
    Rows without an id take no part. Items that occur twice are ranked twice.
    """
    spark = docs.sparkSession
    result = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for ids, hashes in _item_blocks(items):
        vocabulary = np.unique(np.concatenate(hashes))
        counted = staged(_count_terms(docs, vocabulary), "terms")
        n_docs, n_terms = counted.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        if not n_docs:
            continue
        holders = np.zeros(len(vocabulary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row per searched term
            holders[term] = n
        searched, number = _numbered(ids, hashes, vocabulary, holders, n_docs)
        index = staged(_segments(counted, searched, number, n_docs, n_terms), "segments")
        result = result.unionByName(_best_documents(index, searched, best))
    return result


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item the ten documents most like it."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
