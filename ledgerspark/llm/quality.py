"""Quality rules: keep or reject documents by boosted trees over statistics of their texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.boosting import Trees, fit_trees
from ledgerspark.llm.storage import read_table
from ledgerspark.llm.words import IS_SPACE, STARTS_CHARACTER, Texts, count_between, mix, text_slices, windows

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: Labelled documents that the trees are fitted to, at most.
FIT_ROWS = 20_000
#: A document is rejected when the trees give good quality a lower probability than this.
LEAST_PROBABILITY = 0.2

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Features of the trees, each with the way in which it may move the probability of good quality.
FEATURES = {
    "log_words": 0,
    "mean_word_chars": 0,
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "distinct_word_share": 0,
    "upper_case_share": -1,
    "digit_share": -1,
    "punctuation_share": 0,
    "words_per_line": 0,
}

_CODES = np.arange(256)
_IS_SYMBOL = np.isin(_CODES, list(b"#*$%&|<>"))
_IS_UPPER = (_CODES >= 65) & (_CODES <= 90)
_IS_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_IS_PUNCTUATION = np.isin(_CODES, list(b"!\"'(),-./:;?@[\\]^_`{}~+="))


def text_statistics(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of COUNTS and the FEATURES matrix of each text; a null text counts as empty."""
    texts = Texts(column)
    data, inside = texts.data, ~IS_SPACE[texts.data]
    begins, ends = texts.words()
    owner = texts.text_of(begins)
    words = texts.hashes(begins, ends)
    n_words = np.bincount(owner, minlength=len(texts))

    line_begins, line_ends = texts.lines()
    filled = count_between(inside, line_begins, line_ends) > 0
    line_begins, line_ends = line_begins[filled], line_ends[filled]
    line_owner = texts.text_of(line_begins)
    line_keys = texts.hashes(line_begins, line_ends) ^ mix(line_owner.astype(np.uint64))
    n_lines = np.bincount(line_owner, minlength=len(texts))
    n_dup_lines = np.bincount(line_owner[_seen_before(line_keys)], minlength=len(texts))

    keys, first = windows(words, owner, WINDOW_WORDS)
    again = first[_found_twice(keys ^ mix(owner[first].astype(np.uint64)))]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW_WORDS, -1)
    n_repeat_words = np.bincount(owner[np.cumsum(covered)[:-1] > 0], minlength=len(texts))

    distinct = np.bincount(owner[~_seen_before(words ^ mix(owner.astype(np.uint64)))], minlength=len(texts))
    word_chars = texts.count(inside & STARTS_CHARACTER[data])
    n_symbols = texts.count(_IS_SYMBOL[data])
    counts = dict(zip(COUNTS, (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)))
    some_words, some_chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    features = np.stack(
        [
            np.log1p(n_words),
            word_chars / some_words,
            n_symbols / some_words,
            n_dup_lines / np.maximum(n_lines, 1),
            n_repeat_words / some_words,
            distinct / some_words,
            texts.count(_IS_UPPER[data]) / some_chars,
            texts.count(_IS_DIGIT[data]) / some_chars,
            texts.count(_IS_PUNCTUATION[data]) / some_chars,
            n_words / np.maximum(n_lines, 1),
        ],
        axis=1,
    )
    return counts, features


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands earlier in the array."""
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(len(keys), bool)
    seen[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return seen


def _found_twice(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands anywhere else in the array."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


@dataclass(frozen=True)
class QualityModel:
    trees: Trees
    least_probability: float = LEAST_PROBABILITY


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, least_probability: float = LEAST_PROBABILITY) -> QualityModel:
    """Fit the trees to documents with a quality label of 0 or 1.

    At most ``fit_rows`` labelled documents are used, chosen by a hash of their
    ids, so their statistics fit on the driver at any size of the corpus.
    Without labelled documents the trees reject nothing.
    """
    chosen = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                features = text_statistics(part.column("text"))[1]
                yield pa.record_batch([part.column("quality").cast(pa.int32()), *map(pa.array, features.T)], ["quality", *FEATURES])

    schema = "quality int, " + ", ".join(f"{name} double" for name in FEATURES)
    sample = rows.mapInArrow(measure, schema).toPandas().sort_values([*FEATURES, "quality"])
    directions = np.array(list(FEATURES.values()))
    return QualityModel(fit_trees(sample[list(FEATURES)].to_numpy(float), sample["quality"].to_numpy(float), directions), least_probability)


def judge_quality(rows: DataFrame, model: QualityModel) -> DataFrame:
    """Each row with its counts, ``base_failed``, ``probability`` and ``kept``.

    ``rows`` has a column ``text``; the others are returned as they are, apart
    from ``text``. A text fails outright with fewer than 20 words, or if over
    30 % of its words stand in windows of 8 words that it holds twice or more.
    The trees judge the rest. A null or empty text has no words, so it fails.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts, features = text_statistics(part.column("text"))
                failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])
                probability = model.trees.probability(features)
                kept = ~failed & (probability >= model.least_probability)
                own = [c for c in part.schema.names if c != "text"]
                new = [*map(pa.array, counts.values()), pa.array(failed), pa.array(probability), pa.array(kept)]
                yield pa.record_batch([*(part.column(c) for c in own), *new], [*own, *COUNTS, "base_failed", "probability", "kept"])

    schema = T.StructType([field for field in rows.schema if field.name != "text"])
    for name in COUNTS:
        schema = schema.add(name, T.LongType())
    schema = schema.add("base_failed", T.BooleanType()).add("probability", T.DoubleType()).add("kept", T.BooleanType())
    return rows.mapInArrow(judge, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return judge_quality(docs.select("doc_id", "text"), model)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep, with all their columns.

    The trees are fitted to the labelled documents among ``docs``.
    """
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    judged = judge_quality(docs.select(F.struct(*map(_column, docs.columns)).alias("document"), "text"), model)
    return judged.where("kept").select("document.*")


def _column(name: str):
    return F.col(f"`{name}`")
