"""Quality grades: ordinal regression on graded ratings over hashed text.

A cumulative-link (proportional odds) model: one weight per hashed text feature,
shared by all grades, and one ordered threshold between neighbouring grades. It
gives the expected grade and the probability of reaching any grade.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.texts import Texts, map_texts, mix, texts_of

#: Slots of endings and shapes, and of whole words, which come after those.
SHAPES, WORDS = 1 << 10, 1 << 18
WIDTH = SHAPES + WORDS


def _features(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Slot and document of each feature: a whole word, its last three bytes, and its shape
    (letter case of both ends, length class, whether it repeats the word before)."""
    t.split_words()
    words, size = t.word_hashes(), t.ends - t.starts
    tail = np.zeros(len(words), np.uint64)
    for k in range(1, 4):
        tail = (tail << np.uint64(8)) | np.where(size >= k, t.data[np.maximum(t.ends - k, 0)], 0).astype(np.uint64)
    kind = np.zeros(256, np.uint64)
    kind[ord("a"):ord("z") + 1], kind[ord("A"):ord("Z") + 1], kind[128:] = 1, 2, 3
    again = np.zeros(len(words), np.uint64)
    again[1:] = (words[1:] == words[:-1]) & (t.doc[1:] == t.doc[:-1])
    second = np.where(size > 1, t.data[np.minimum(t.starts + 1, len(t.data) - 1)] if len(words) else 0, 0)
    shape = (((kind[t.data[t.starts]] * np.uint64(4) + kind[second]) * np.uint64(4)
              + np.minimum(size // 4, 3).astype(np.uint64)) * np.uint64(2) + again + np.uint64(1 << 32))
    slots = np.concatenate([mix(np.concatenate([tail, shape])) % np.uint64(SHAPES),
                            mix(words) % np.uint64(WORDS) + np.uint64(SHAPES)])
    return slots.astype(np.int64), np.concatenate([t.doc, t.doc, t.doc])


def hashed_text(docs: DataFrame) -> DataFrame:
    """doc_id, the slots of its hashed features and the share of each among its words."""
    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        t = Texts(batch.column("text"))
        slots, doc = _features(t)
        found, count = np.unique(doc * WIDTH + slots, return_counts=True)
        doc, slots = found // WIDTH, found % WIDTH
        share = (count / np.diff(t.first)[doc]).astype(np.float32)
        border = pa.array(np.searchsorted(doc, np.arange(t.count + 1)).astype(np.int32))
        return pa.record_batch([batch.column("doc_id"), *(pa.ListArray.from_arrays(border, pa.array(x))
                                                          for x in (slots.astype(np.int32), share))],
                               ["doc_id", "slots", "shares"])
    return map_texts(texts_of(docs), kernel, "doc_id long, slots array<int>, shares array<float>")


class Features:
    """A matrix of texts and features, of which only the entries other than 0 are kept."""

    def __init__(self, row: np.ndarray, slot: np.ndarray, share: np.ndarray, rows: int):
        self.row, self.slot, self.share, self.rows = row, slot, share, rows

    def scaled(self) -> tuple[Features, np.ndarray]:
        """Features of about equal spread, and the factor of each."""
        mean, square = (np.bincount(self.slot, x, WIDTH) / max(self.rows, 1) for x in (self.share, self.share**2))
        scale = 1 / (np.sqrt(np.maximum(square - mean**2, 0)) + 0.01)
        return Features(self.row, self.slot, self.share * scale[self.slot], self.rows), scale

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.share * weights[self.slot], self.rows)

    def summed(self, by_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.slot, self.share * by_row[self.row], WIDTH)


class CumulativeLink:
    """P(grade >= k) = logistic(w.x - t_k) with t_1 <= t_2 <= ..."""

    def fit(self, x: Features, grade: np.ndarray, grades: int, ridge: float = 1e-3,
            steps: int = 400, rate: float = 0.05) -> CumulativeLink:
        """Adam steps on the mean log-loss. Thresholds are a first value plus positive gaps."""
        x, self.scale = x.scaled()
        at_least = np.array([(np.mean(grade >= k) if x.rows else 0.5) for k in range(1, grades)])
        start = -np.log(np.clip(at_least, 1e-3, 1 - 1e-3) / (1 - np.clip(at_least, 1e-3, 1 - 1e-3)))
        raw = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 0.1))])
        p = np.concatenate([np.zeros(WIDTH), raw])
        mean, square = np.zeros_like(p), np.zeros_like(p)
        for step in range(1, steps + 1 if x.rows else 1):
            w, t = p[:WIDTH], self._ordered(p[WIDTH:])
            line = x.times(w)
            edge = 1 / (1 + np.exp(-np.clip(line[:, None] - t, -30, 30)))
            edge = np.column_stack([np.ones(x.rows), edge, np.zeros(x.rows)])
            slope, row = edge * (1 - edge), np.arange(x.rows)
            chance = np.maximum(edge[row, grade] - edge[row, grade + 1], 1e-9)
            up, down = slope[row, grade] / chance, slope[row, grade + 1] / chance
            g = np.zeros_like(p)
            g[:WIDTH] = -x.summed(up - down) / x.rows + ridge * w
            by_edge = np.array([(up * (grade == k)).sum() - (down * (grade == k - 1)).sum()
                                for k in range(1, grades)]) / x.rows
            later = np.cumsum(by_edge[::-1])[::-1]
            g[WIDTH:] = np.concatenate([later[:1], later[1:] * np.exp(p[WIDTH + 1:])])
            mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
            p = p - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        self.weights = p[:WIDTH] * self.scale
        self.thresholds = self._ordered(p[WIDTH:])
        return self

    @staticmethod
    def _ordered(raw: np.ndarray) -> np.ndarray:
        return raw[0] + np.concatenate([[0.0], np.cumsum(np.exp(raw[1:]))])

    def tails(self, line: np.ndarray) -> np.ndarray:
        """Probability of reaching grades 1, 2, ... for each value of w.x."""
        return 1 / (1 + np.exp(-np.clip(line[:, None] - self.thresholds, -30, 30)))


def fit_grades(docs: DataFrame, ratings: DataFrame, grades: int, most_rows: int = 8_000) -> CumulativeLink:
    """Fit on rated documents, ``most_rows`` at most, picked by a hash of doc_id.

    ``ratings`` has doc_id and grade (0 to grades - 1). The sample's bound keeps it
    small enough to send to every task, so the texts are read in place.
    """
    present = ratings.where(F.col("grade").isNotNull()).join(docs.select("doc_id"), "doc_id")
    sample = present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).select("doc_id", "grade")
    known = hashed_text(docs.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")).toArrow()
    grade = dict(map(tuple, sample.collect()))
    slots, shares = (known[c].combine_chunks() for c in ("slots", "shares"))
    row = np.repeat(np.arange(len(slots)), slots.value_lengths().to_numpy())
    x = Features(row, slots.flatten().to_numpy(), shares.flatten().to_numpy(), len(slots))
    y = np.array([grade[i] for i in known["doc_id"].to_pylist()], np.int64)
    return CumulativeLink().fit(x, y, grades)


def grade_documents(docs: DataFrame, model: CumulativeLink) -> DataFrame:
    """doc_id, expected grade and the probability of each grade or a better one.

    Null and empty texts have no features and get the thresholds' own probabilities.
    """
    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        t = Texts(batch.column("text"))
        slots, doc = _features(t)
        line = np.bincount(doc, model.weights[slots], t.count) / np.maximum(np.diff(t.first), 1)
        tails = model.tails(line)
        return pa.record_batch([batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(list(tails))],
                               ["doc_id", "expected_grade", "at_least"])
    return map_texts(texts_of(docs), kernel, "doc_id long, expected_grade double, at_least array<double>")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document, and whether it is worth keeping.

    Grades: 0 for low quality, 1 for good quality but toxic, 2 for good and clean.
    A document is kept where good quality is likelier than not.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    ratings = labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                            .when(F.col("toxic") == 0, 2).alias("grade"))
    graded = grade_documents(docs, fit_grades(docs, ratings, grades=3))
    tail = F.element_at("at_least", 1)
    return graded.select("doc_id", "expected_grade", tail.alias("p_good"),
                         F.element_at("at_least", 2).alias("p_good_and_clean"), (tail >= 0.5).alias("kept"))
