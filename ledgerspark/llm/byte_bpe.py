"""Byte-level BPE: texts to token ids with offsets, and back, for the rank files of public tokenizers."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ledgerspark.llm.storage import read_table
from ledgerspark.llm.words import STARTS_CHARACTER, Texts, text_slices

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Pieces of text whose tokens a worker remembers.
REMEMBERED_PIECES = 1_000_000

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: Endings that are split off after an apostrophe.
_ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]


def byte_characters() -> list[str]:
    """A printable character for each byte, by which the tokenizers library spells byte-level tokens."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def _merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens of lower rank that merge into ``token``."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            raise ValueError(f"no merge leads to the token {token!r}")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


class ByteBPE:
    """A byte-level BPE vocabulary, read once and sent to the workers as a whole (a few MB)."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        spell = dict(enumerate(byte_characters()))
        spelled = {token: token.decode("latin-1").translate(spell) for token in ranks}
        merges = [tuple(spelled[part] for part in _merge_of(token, ranks)) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
        self.model = Tokenizer(models.BPE({spelled[token]: rank for token, rank in ranks.items()}, merges)).to_str()
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.classes = _character_classes()
        self._ready = False

    def __getstate__(self) -> dict:
        return {"model": self.model, "tokens": self.tokens, "classes": self.classes, "_ready": False}

    def _open(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_str(self.model)
        self._spell = dict(enumerate(byte_characters()))
        self._table = pa.array(self.tokens, pa.large_binary())
        self._sizes = np.array([len(t) for t in self.tokens])
        self._forget()
        self._ready = True

    def encode(self, column: pa.Array) -> tuple[pa.LargeListArray, pa.LargeListArray]:
        """The token ids of each text, and the character at which each token starts.

        A token that starts within a character has that character's position. A
        null text has no tokens, as an empty one.
        """
        if not self._ready:
            self._open()
        texts = Texts(column)
        begins = self._pieces(texts)
        ends = np.append(begins[1:], len(texts.data))
        keys, first, code = np.unique(texts.hashes(begins, ends), return_index=True, return_inverse=True)
        known = self._find(texts, keys, begins[first], ends[first])[code]
        length = self._lengths[known]
        before = np.cumsum(length) - length
        ids = self._ids[np.repeat(self._starts[known] - before, length) + np.arange(length.sum())]
        edges = np.append(before, len(ids))[np.searchsorted(begins, texts.starts)]

        byte = np.cumsum(self._sizes[ids]) - self._sizes[ids]
        characters = np.cumsum(STARTS_CHARACTER[texts.data]) - 1
        offsets = characters[byte] - np.repeat(np.append(characters, len(characters) and characters[-1] + 1)[texts.starts[:-1]], np.diff(edges))
        lists = [pa.LargeListArray.from_arrays(pa.array(edges, pa.int64()), pa.array(values.astype(np.int32))) for values in (ids, offsets)]
        return lists[0], lists[1]

    def decode(self, ids: pa.LargeListArray) -> pa.Array:
        """The bytes of each list of token ids."""
        if not self._ready:
            self._open()
        tokens = pa.LargeListArray.from_arrays(ids.offsets, self._table.take(ids.values))
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))

    def _forget(self) -> None:
        """The remembered pieces: their hashes in order, and the place and number of their tokens in ``_ids``."""
        self._hashes, self._starts, self._lengths, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _find(self, texts: Texts, keys: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each piece among the remembered ones; the tokenizers library encodes all new ones in one call."""
        new = np.flatnonzero(~np.isin(keys, self._hashes, assume_unique=True))
        if len(new) and len(self._hashes) + len(new) > REMEMBERED_PIECES:
            self._forget()
            new = np.arange(len(keys))
        if len(new):
            data = texts.data.tobytes()
            pieces = [data[a:b].decode("latin-1").translate(self._spell) for a, b in zip(begins[new].tolist(), ends[new].tolist())]
            encoded = self._tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
            lengths = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(new))
            place = np.searchsorted(self._hashes, keys[new])
            self._hashes = np.insert(self._hashes, place, keys[new])
            self._starts = np.insert(self._starts, place, len(self._ids) + np.cumsum(lengths) - lengths)
            self._lengths = np.insert(self._lengths, place, lengths)
            self._ids = np.concatenate([self._ids, np.array(encoded.ids, np.int32)])
        return np.searchsorted(self._hashes, keys)

    def _pieces(self, texts: Texts) -> np.ndarray:
        """Where the pieces start that are encoded by themselves, in bytes.

        A piece is a run of letters, of numbers or of other characters, with one
        space before it if there is one; or the rest of a run of white space; or
        one of the endings 's, 't, 're, 've, 'm, 'll and 'd.
        """
        points = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        at = np.flatnonzero(STARTS_CHARACTER[texts.data])
        n = len(points)
        if not n:
            return np.zeros(0, np.int64)
        kind = self.classes[points]
        opens = np.zeros(n + 1, bool)
        opens[np.searchsorted(at, texts.starts)] = True
        run = opens[:-1].copy()
        run[1:] |= kind[1:] != kind[:-1]
        blank_before = np.zeros(n, bool)
        blank_before[1:] = (points[:-1] == 32) & ~opens[1:-1]
        start = run & ~((kind != _SPACE) & blank_before)
        last_blank = np.zeros(n, bool)
        last_blank[:-1] = (kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~opens[1:-1]
        start |= last_blank
        marks = np.flatnonzero(start & (points == 39))
        padded, closed = np.append(points, [0, 0, 0]), np.append(opens, [True, True])
        for ending in _ENDINGS:
            size = len(ending)
            fits = np.ones(len(marks), bool)
            for i, letter in enumerate(ending, 1):
                fits &= (padded[marks + i] == ord(letter)) & ~closed[marks + i]
            found = marks[fits]
            start[found + 1] = False
            after = found + 1 + size
            start[after[after < n]] = True
        return at[start]


def _character_classes() -> np.ndarray:
    """Whether each code point is white space, a letter, a number or another character, by the tokenizers library."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    patterns = [(kind, pre_tokenizers.Split(Regex(p), "removed")) for kind, p in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"))]
    for first in range(0, 0x110000, 0x800):
        if 0xD800 <= first < 0xE000:  # surrogates, which no text holds
            continue
        some = "".join(map(chr, range(first, first + 0x800)))
        for kind, pattern in patterns:
            inside = np.ones(0x800, bool)
            for _, (begin, end) in pattern.pre_tokenize_str(some):
                inside[begin:end] = False
            classes[first : first + 0x800][inside] = kind
    return classes


def _map_texts(rows: DataFrame, convert: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield convert(part)

    return rows.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, the token ``ids`` of its text, and ``starts``, the character at which each token begins."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(ByteBPE(rank_file))

    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, starts = (lists.cast(pa.list_(pa.int32())) for lists in vocabulary.value.encode(part.column("text")))
        return pa.record_batch([part.column("doc_id"), ids, starts], ["doc_id", "ids", "starts"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, starts array<int>"
    return _map_texts(docs.select("doc_id", "text"), encode, schema)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` of its token ``ids``.

    The bytes of all tokens are joined before they become characters, so
    characters that were split between tokens come back whole. Bytes that make no
    character, as at the cut ends of a longer text, become U+FFFD.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ByteBPE(rank_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column("ids").cast(pa.large_list(pa.int32())), [])
            texts = [b.decode("utf-8", "replace") for b in vocabulary.value.decode(ids).to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string"
    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the number of tokens, a digest of their ids, and a digest of the bytes that they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = spark.sparkContext.broadcast(ByteBPE(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)))

    def digest(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, _ = vocabulary.value.encode(part.column("text"))
        numbers = pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets, ids.values.cast(pa.large_string())), pa.scalar(" ", pa.large_string()))
        digests = [
            pa.array([hashlib.sha256(value.as_buffer()).hexdigest() for value in values])
            for values in (numbers.cast(pa.large_binary()), vocabulary.value.decode(ids))
        ]
        return pa.record_batch([part.column("doc_id"), pc.list_value_length(ids), *digests], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _map_texts(docs, digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
