"""Find personal data in whole texts: known forms by pattern, other kinds by a conditional random field.

E-mail and IP addresses, payment cards and phone numbers have a form of their own.
Names, postal addresses, dates of birth and identity numbers are told by the words
around them, so a field over word shapes and common words labels them. It is fitted
to a small labelled table within a second or two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.crf import LabelChain, fit_chain
from ledgerspark.llm.personal_examples import KINDS, labelled_sentences
from ledgerspark.llm.storage import read_table
from ledgerspark.llm.words import STARTS_CHARACTER, Texts, count_between, text_slices

FORMS = ["email", "ip", "card", "phone"]

# A run of digits is entered at its first digit only and never given back, so long runs take linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_BEFORE_AT = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_SUM = [[int(d) for d in "0123456789"], [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]]

Span = tuple[str, int, int]


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and sum(_DIGIT_SUM[i % 2][d] for i, d in enumerate(reversed(digits))) % 10 == 0


def known_forms(text: str) -> list[Span]:
    """E-mail and IP addresses, cards and phone numbers by (kind, start, end), ordered by start and kind."""
    spans, free = [], 0
    if "@" in text:
        for match in _DOMAIN.finditer(text):
            start = match.start()
            while start > free and text[start - 1] in _BEFORE_AT:
                start -= 1
            if start < match.start():
                spans.append(("email", start, match.end()))
                free = match.end()
    spans += (("ip", *m.span()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")))
    spans += (("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 12 and _is_card(m[0]))
    spans += (("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)
    return sorted(spans, key=lambda span: (span[1], FORMS.index(span[0])))


# --- Features of words -------------------------------------------------------------

_CODES = np.arange(256)
_UPPER, _DIGIT = (_CODES >= 65) & (_CODES <= 90), (_CODES >= 48) & (_CODES <= 57)
_JOINS = np.isin(_CODES, [*b"-/."])
#: ASCII characters that may stand before or after a word without being part of it.
_AROUND = np.isin(_CODES, [*b"\"'()[]{}<>.,;:!?|"])
_MARKS = np.zeros(256, np.int64)
for _mark, _characters in enumerate([b",;", b".!?", b":", b"()[]{}<>\"'|"], 1):
    _MARKS[[*_characters]] = _mark
_SHAPES, _N_MARKS = 4 * 7 * 2, 6
_WORD_OFFSETS, _SHAPE_OFFSETS, _MARK_OFFSETS, _REPEAT_OFFSETS = range(-3, 3), range(-2, 3), range(-1, 1), range(2)
#: How often a word occurs in the labelled table at least to be a feature itself.
_LEAST_SEEN = 9


class _Words:
    """The words of many texts without the punctuation around them, in sentences."""

    def __init__(self, column: pa.Array):
        texts, folded = Texts(column), Texts(column, fold_case=True)
        self.data = data = texts.data
        begins, ends = texts.words()
        self.text = texts.text_of(begins)
        self.begins, self.ends = begins.copy(), ends.copy()
        for _ in range(3):
            self.begins += (self.begins < self.ends - 1) & _AROUND[data[self.begins]]
            self.ends -= (self.begins < self.ends - 1) & _AROUND[data[self.ends - 1]]
        self.marks = np.where(self.ends < ends, _MARKS[data[np.minimum(self.ends, len(data) - 1)]], 0)
        self.hashes = folded.hashes(self.begins, self.ends)
        lengths = self.ends - self.begins
        digits, capitals = (count_between(flags[data], self.begins, self.ends) for flags in (_DIGIT, _UPPER))
        first = data[self.begins]
        accented = (first == 0xC3) & (data[np.minimum(self.begins + 1, len(data) - 1)] < 0x9F)
        case = np.where(_UPPER[first] | accented, np.where(lengths == 1, 2, np.where(capitals > 1, 3, 1)), 0)
        amount = np.searchsorted([1, 2, 3, 4, 5, 9], digits, "right")
        joined = count_between(_JOINS[data], self.begins, self.ends) > 0
        self.shapes = (case * 7 + amount) * 2 + joined
        # A line, or a word of over 3 bytes with a full stop, question or exclamation mark, ends a sentence.
        breaks = count_between(data == 10, ends[:-1], begins[1:]) > 0
        new = np.ones(len(begins), bool)
        new[1:] = breaks | (self.text[1:] != self.text[:-1]) | (self.marks == 2)[:-1] & (lengths > 3)[:-1]
        self.starts = np.append(np.flatnonzero(new), len(begins))
        self.sentence = np.cumsum(new)
        self.repeats = np.append(False, self.hashes[1:] == self.hashes[:-1])[: len(begins)].astype(np.int64)

    def features(self, vocabulary: np.ndarray) -> np.ndarray:
        """A number per word and feature group; words beyond a sentence have one of their own."""
        place = np.minimum(np.searchsorted(vocabulary, self.hashes), len(vocabulary) - 1)
        known = np.where(vocabulary[place] == self.hashes, place + 1, 0)
        groups, base = [], 0
        for values, size, offsets in ((known, len(vocabulary) + 1, _WORD_OFFSETS), (self.shapes, _SHAPES, _SHAPE_OFFSETS), (self.marks, _N_MARKS, _MARK_OFFSETS), (self.repeats, 2, _REPEAT_OFFSETS)):
            for offset in offsets:
                other = np.arange(len(values)) + offset
                inside = (other >= 0) & (other < len(values))
                other = np.clip(other, 0, max(len(values) - 1, 0))
                inside &= self.sentence[other] == self.sentence
                groups.append(base + np.where(inside, values[other], size))
                base += size + 1
        return np.stack(groups, axis=1)


def _n_features(n_words: int) -> int:
    return (n_words + 2) * len(_WORD_OFFSETS) + (_SHAPES + 1) * len(_SHAPE_OFFSETS) + (_N_MARKS + 1) * len(_MARK_OFFSETS) + 3 * len(_REPEAT_OFFSETS)


class PersonalDataTagger:
    """Labels words as the first or a further one of some kind of personal data, or as neither."""

    def __init__(self, sentences: list[tuple[str, list[Span]]], kinds: list[str]):
        self.kinds = kinds
        words = _Words(pa.array([text for text, _ in sentences], pa.string()))
        labels = np.zeros(len(words.begins), np.int64)
        first_word = np.searchsorted(words.text, np.arange(len(sentences) + 1))
        starts_at = np.cumsum([0, *(len(text.encode()) for text, _ in sentences)])
        for row, (text, spans) in enumerate(sentences):
            own = slice(first_word[row], first_word[row + 1])
            for kind, start, end in spans:
                start, end = (starts_at[row] + len(text[:edge].encode()) for edge in (start, end))
                inside = first_word[row] + np.flatnonzero((words.ends[own] > start) & (words.begins[own] < end))
                labels[inside] = 2 * kinds.index(kind) + 2
                labels[inside[:1]] -= 1
        hashes, seen = np.unique(words.hashes, return_counts=True)
        self.vocabulary = hashes[seen >= _LEAST_SEEN]
        allowed = np.ones((2 * len(kinds) + 1,) * 2, bool)
        for further in range(2, len(allowed), 2):
            allowed[:, further] = False
            allowed[further - 1 : further + 1, further] = True
        self.chain: LabelChain = fit_chain(words.features(self.vocabulary), _n_features(len(self.vocabulary)), words.starts, labels, allowed)

    def find(self, column: pa.Array) -> list[list[Span]]:
        """The personal data of each text by (kind, start, end) in characters; a null text has none."""
        found: list[list[Span]] = [[] for _ in range(len(column))]
        words = _Words(column)
        if not len(words.begins):
            return found
        labels = self.chain.label(words.features(self.vocabulary), words.starts)
        begins = np.flatnonzero(labels % 2 == 1)
        if len(begins):
            characters = np.append(0, np.cumsum(STARTS_CHARACTER[words.data]))
            text_starts = Texts(column).starts
            ends_at = np.append(np.flatnonzero((labels % 2 == 1) | (labels == 0)), len(labels))
            last = ends_at[np.searchsorted(ends_at, begins, "right")] - 1
            for row, label, begin, end in zip(words.text[begins], labels[begins], words.begins[begins], words.ends[last]):
                shift = characters[text_starts[row]]
                found[row].append((self.kinds[label // 2], int(characters[begin] - shift), int(characters[end] - shift)))
        return found


@lru_cache(maxsize=1)
def default_tagger() -> PersonalDataTagger:
    """The tagger fitted to the library's own labelled table."""
    return PersonalDataTagger(labelled_sentences(), KINDS)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, tagger: PersonalDataTagger | None = None) -> DataFrame:
    """``doc_id``, the spans of ``known`` forms and ``all`` spans of each whole text, as ``kind:start:end``, comma-joined.

    Starts and ends count characters from 0, the end excluded. Where a name or
    the like overlaps a known form, only the known form is listed. A null or empty
    text has no spans. Repeated rows are each searched.
    """
    tagger = tagger or default_tagger()
    order = {kind: i for i, kind in enumerate([*FORMS, *tagger.kinds])}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, "text")):
            known, everything, counts = [], [], []
            for text, others in zip(part.column("text").to_pylist(), tagger.find(part.column("text"))):
                forms = known_forms(text or "")
                others = [span for span in others if not any(span[1] < end and start < span[2] for _, start, end in forms)] if forms else others
                known.append(_joined(forms))
                everything.append(_joined(sorted(forms + others, key=lambda span: (span[1], order[span[0]]))))
                counts.append([sum(kind == form for kind, _, _ in forms) for form in FORMS])
            columns = [pa.array([row[i] for row in counts], pa.int64()) for i in range(len(FORMS))]
            yield pa.record_batch([part.column("doc_id"), *columns, pa.array(known, pa.string()), pa.array(everything, pa.string())], ["doc_id", *FORMS, "known", "all"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, " + ", ".join(f"{form} bigint" for form in FORMS) + ", known string, all string")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of spans of each known form, a digest of these, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    counts = [F.col(form).alias(f"n_{form}") for form in FORMS]
    return found.select("doc_id", *counts, F.sha2("known", 256).alias("base_sha256"), F.col("all").alias("spans"))
