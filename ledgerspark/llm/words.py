"""Words and lines of many texts at once, as numpy arrays.

Texts are handled as UTF-8 bytes. A word is a maximal run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return; a hash of 64
bits stands for its spelling: its own bytes, spread, if there are at most 8, else a
BLAKE2 digest, so texts can't be written to collide. All functions take whole texts of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_CODES = np.arange(256)
IS_SPACE = (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13))
STARTS_CHARACTER = (_CODES & 0xC0) != 0x80
# Per length of up to 8 bytes: the bytes that belong to a word, and a mark behind them that UTF-8 never holds.
_FIRST_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_END_MARK = np.array([0xFF << (8 * n) if n < 8 else 0 for n in range(9)], np.uint64)
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any range of bits can be used as a hash."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about SLICE_BYTES of text, at least one row each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < batch.num_rows:
        before = ends[row - 1] if row else 0
        until = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(row, until - row)
        row = until


class Texts:
    """The texts of an Arrow column as one array of bytes; text ``i`` is ``data[starts[i]:starts[i + 1]]``."""

    def __init__(self, column: pa.Array, fold_case: bool = False):
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        if fold_case:
            self.data = _LOWER[self.data]
        self.starts = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.starts) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return count_between(flags, self.starts[:-1], self.starts[1:])

    def words(self, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, in order; ``between`` flags the byte values that stand between words."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~between[self.data]
        begins, ends = inside[1:] & ~inside[:-1], ~inside[1:] & inside[:-1]
        edges = self.starts[inside[self.starts + 1] & inside[self.starts]]  # a text starts right after the last word of another
        begins[edges] = ends[edges] = True
        return np.flatnonzero(begins), np.flatnonzero(ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every line, in order; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        begins = np.sort(np.concatenate([self.starts[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([breaks, self.starts[1:]]), kind="stable")
        return begins, ends

    def text_of(self, begins: np.ndarray) -> np.ndarray:
        """The text that holds each non-empty span."""
        return np.searchsorted(self.starts, begins, "right") - 1

    def hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal bytes have equal hashes in any text and process."""
        lengths = ends - begins
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_bytes = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        kept = np.minimum(lengths, 8)
        values = mix(eight_bytes[begins] & _FIRST_BYTES[kept] | _END_MARK[kept])
        long = np.flatnonzero(lengths > 8)
        if len(long):
            data = self.data.tobytes()
            digests = b"".join(hashlib.blake2b(data[i:j], digest_size=8).digest() for i, j in zip(begins[long].tolist(), ends[long].tolist()))
            values[long] = np.frombuffer(digests, "<u8")
        return values


def count_between(flags: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set from each begin to its end."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[ends] - total[begins]


def windows(words: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``length`` neighbouring words within a text, and the position of its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    combined = np.zeros(n, np.uint64)
    for i in range(length):
        combined = combined * np.uint64(_MULTIPLIER) + words[i : i + n]
    whole = np.flatnonzero(text[:n] == text[length - 1 :])
    return mix(combined[whole]), whole
