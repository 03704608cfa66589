"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds the polynomial hash of each of its prefixes, modulo a
prime and for two bases. Two look-ups then give the hash of any span, so that any
two spans can be compared at once and the longest common extension of two
positions is found by binary search.

A fingerprint names the hash of the whole text, those of its prefixes at a ladder of
lengths, and the smallest hashes among all of its spans of SPAN characters. Two
fingerprints thus tell how long the texts agree from the start, again by binary
search, and estimate what share of their spans they have in common.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.texts import mix, texts_of

PRIME = np.uint64((1 << 31) - 1)
BASES = (1_000_003, 1_834_567_891)
SPAN = 12
KEPT = 64
#: Prefix lengths in a fingerprint: all up to 8, then four to each doubling.
LADDER = np.array([*range(1, 8), *(k << e for e in range(1, 40) for k in range(4, 8))], np.int64)


def _mod(x: np.ndarray) -> np.ndarray:
    """x modulo PRIME for x below 2**62; that prime needs shifts only."""
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


class _Powers:
    """Powers of the bases, extended as longer texts come."""

    def __init__(self) -> None:
        self.known = np.ones((2, 1), np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while self.known.shape[1] <= n:
            last = np.array([[pow(b, self.known.shape[1], int(PRIME))] for b in BASES], np.uint64)
            self.known = np.concatenate([self.known, _mod(self.known * last)], axis=1)
        return self.known[:, :n + 1]


_POWERS = _Powers()


class PrefixHashes:
    """Hashes of all spans of one text. Positions and lengths count code points."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.size = len(self.codes)
        powers = _POWERS.upto(self.size)
        terms = _mod((self.codes.astype(np.uint64) + np.uint64(1)) * powers[:, :self.size])
        # Sums of fewer than 2**31 terms below 2**31 stay within 62 bits.
        self.prefix = np.zeros((2, self.size + 1), np.uint64)
        self.prefix[:, 1:] = _mod(np.cumsum(terms, axis=1))

    def span(self, start: int, length: int, align: int) -> tuple[int, int]:
        """Hash of a span, shifted as if it began at position ``align`` (start at most)."""
        return tuple((int(self.prefix[k, start + length]) - int(self.prefix[k, start]))
                     * pow(b, align - start, int(PRIME)) % int(PRIME) for k, b in enumerate(BASES))

    def equal(self, start: int, other: PrefixHashes, at: int, length: int) -> bool:
        align = max(start, at)
        return self.span(start, length, align) == other.span(at, length, align)

    def common_extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """Most characters for which the texts agree from the two positions on."""
        low, high = 0, min(self.size - start, other.size - at)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.equal(start, other, at, middle) else (low, middle - 1)
        return low

    def smallest(self) -> np.ndarray:
        """The KEPT smallest mixed hashes of the spans of SPAN characters (or of the whole text)."""
        width = min(SPAN, self.size)
        if not width:
            return np.zeros(0, np.uint64)
        powers = _POWERS.upto(self.size)[0]
        spans = _mod(self.prefix[0, width:] + PRIME - self.prefix[0, :-width])
        # Raise each span to the power of the last one, then take that power out of all.
        raised = _mod(spans * powers[self.size - width::-1])
        spans = mix(_mod(raised * np.uint64(pow(BASES[0], width - self.size, int(PRIME)))))
        spans >>= np.uint64(32)
        few = 2 * KEPT
        while True:  # repeated spans may fill the first places
            least = np.unique(np.partition(spans, few)[:few] if few < len(spans) else spans)
            if len(least) >= KEPT or few >= len(spans):
                return least[:KEPT]
            few *= 8

    def fingerprint(self) -> str:
        ladder = self.prefix[0, LADDER[:np.searchsorted(LADDER, self.size, side="right")]]
        return "-".join([f"{self.size:x}", *(f"{h:08x}" for h in self.span(0, self.size, 0)),
                         ladder.astype(">u4").tobytes().hex(), self.smallest().astype(">u4").tobytes().hex()])


def likeness(one: str, other: str) -> float:
    """How alike two fingerprinted texts are, 0 to 1: the larger of the common start's
    share of the longer text and the estimated share of common spans."""
    if one == other:
        return 1.0
    (size, *_, steps, spans), (other_size, *_, other_steps, other_spans) = one.split("-"), other.split("-")
    low, high = 0, min(len(steps), len(other_steps)) // 8
    while low < high:
        middle = (low + high + 1) // 2
        same = steps[8 * middle - 8:8 * middle] == other_steps[8 * middle - 8:8 * middle]
        low, high = (middle, high) if same else (low, middle - 1)
    start = LADDER[low - 1] / max(int(size, 16), int(other_size, 16)) if low else 0.0
    a, b = ({x[k:k + 8] for k in range(0, len(x), 8)} for x in (spans, other_spans))
    both = sorted(a | b)[:KEPT]  # hexadecimal digits of one length sort as numbers do
    shared = len(a & b & set(both)) / max(len(both), 1)
    return float(max(start, 2 * shared / (1 + shared)))


def with_next(docs: DataFrame) -> DataFrame:
    """Documents cut into ranges of doc_id, each followed by the first document of the
    next range (after the last range: the very first), marked ``edge``.

    Rows come sorted by range, edge and doc_id, so each document's successor is the
    next row. Only one text a range is sent twice.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.min("doc_id").alias("least"), F.percentile_approx(
        "doc_id", [k / ranges for k in range(1, ranges)], 100 * ranges).alias("cuts")).first()
    starts = np.unique(np.array([found.least, *(found.cuts or [])] if found.least is not None else [0], np.int64))

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, ids.to_numpy(), side="right") - 1
        first = starts[own] == ids.to_numpy()
        return pd.Series([[k, (k - 1) % len(starts)] if f else [k] for k, f in zip(own.tolist(), first)])

    return (texts_of(docs).select("doc_id", "text", F.posexplode(places("doc_id")).alias("edge", "range"))
            .repartition("range").sortWithinPartitions("range", "edge", "doc_id"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it.

    In the copy the last quarter of the characters gives way to as many (or all) from
    the start of the next document by doc_id; after the last comes the first. Null
    texts count as empty; all empty texts share one fingerprint. ``common_start`` is
    the length of the longest common start of text and copy.
    """
    def run(batches):
        before = None
        for batch in batches:
            for place, edge, doc_id, text in zip(*(batch.column(c).to_pylist()
                                                   for c in ("range", "edge", "doc_id", "text"))):
                own = PrefixHashes(text)
                row = (place, doc_id, text, own, own.fingerprint())
                if before and before[0] == place:
                    yield _compare(before, row)
                before = None if edge else row

    def gathered(batches):
        rows = []
        for row in run(batches):
            rows.append(row)
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return with_next(docs).mapInArrow(
        gathered, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double, common_start long")


def _compare(row: tuple, after: tuple) -> dict:
    _, doc_id, text, own, mark = row
    cut = len(text) // 4
    edited = text[:len(text) - cut] + after[2][:cut]
    copy = PrefixHashes(edited)
    copy_mark = copy.fingerprint()
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": mark, "edited_fingerprint": copy_mark, "near_edited": likeness(mark, copy_mark),
            "near_next": likeness(mark, after[4]), "common_start": own.common_extension(0, copy, 0)}


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and how near it is to an edited copy and to the next one."""
    return fingerprint_documents(spark.read.parquet(f"{folder}/documents.parquet"))
