"""Texts of an Arrow batch as flat numpy arrays: words, lines, hashes.

Text operators read whole documents through :func:`map_texts`, which hands a
kernel one slice of about ``SLICE_BYTES`` at a time, so that memory follows the
slice (or one very long text) and not the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_root

SLICE_BYTES = 2 << 20
#: A word is a run of characters other than space, tab, line feed, vertical tab,
#: form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
_WORD_BYTE = np.ones(256, np.uint8)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = 0
#: Bytes of bare words: ASCII letters, digits and all characters beyond ASCII.
BARE = np.zeros(256, np.uint8)
BARE[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Texts:
    """The texts of one string column, concatenated; nulls count as empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string())
        if column.null_count:
            column = column.fill_null("")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = at - at[0]
        self.data = _LOWER[raw] if lower else raw
        self.count = len(column)

    def split_words(self, kind: np.ndarray = _WORD_BYTE) -> None:
        """Set ``starts`` and ``ends`` (bytes) of all words, and ``first``, the
        index of each document's first word (one more entry than documents).
        ``kind`` marks the bytes that words consist of."""
        self.split_marked(kind[self.data])

    def split_marked(self, word: np.ndarray) -> None:
        """Like ``split_words``, with 1 for each byte of the data that belongs to a word."""
        n = len(self.data)
        start, end = word.copy(), word.copy()
        if n:
            start[1:] &= 1 - word[:-1]
            end[:-1] &= 1 - word[1:]
            edge = self.offsets[self.offsets < n]
            start[edge] = word[edge]
            edge = self.offsets[self.offsets > 0] - 1
            end[edge] = word[edge]
        self.starts, self.ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.doc = np.repeat(np.arange(self.count), np.diff(self.first))

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each span of bytes, read eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        left = ends - starts
        out = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        live, at = np.arange(len(starts)), starts
        while len(live):
            part = eights[at] & _LOW_BYTES[np.minimum(left, 8)]
            out[live] = mix(out[live] * np.uint64(0x9FB21C651E98DF25) + part)
            more = left > 8
            live, at, left = live[more], at[more] + 8, left[more] - 8
        return out

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of spans of bytes that begin and end between characters."""
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        data = self.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
        return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())

    def word_hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each document."""
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``size`` words inside one document."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        out = np.zeros(n, np.uint64)
        for k in range(size):
            out = (out + hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        at = np.flatnonzero(self.doc[:n] == self.doc[size - 1:])
        return at, mix(out[at])


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about SLICE_BYTES of text, one row at least."""
    column = batch.column(text)
    size = np.cumsum(np.asarray(pc.binary_length(column).fill_null(0), np.int64) + 64)
    at = 0
    while at < len(size):
        done = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, done + SLICE_BYTES)))
        yield batch.slice(at, to - at)
        at = to


def map_texts(docs: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
              schema: str) -> DataFrame:
    """Apply ``kernel`` to the rows of ``docs`` (which has a column text), slice by slice."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield from map(kernel, slices(batch))
    return docs.mapInArrow(run, schema)


def texts_of(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id and text, with null texts as empty, and no other column than those named."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def saved(df: DataFrame) -> DataFrame:
    """Compute once into the shared checkpoint folder and cut the lineage there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
