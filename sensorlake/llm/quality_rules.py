"""Quality rules: boosted trees over document statistics.

One pass over the texts counts words, symbols, repeated lines and repeated word
triples. Labelled rows then fit gradient-boosted trees whose output may only fall
as the share of symbols or repetition grows. The trees are flattened into node
arrays, so a batch of documents walks all trees at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.texts import Texts, map_texts, saved, texts_of

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_marks", "n_same")
#: Feature and the direction in which quality may move as it grows (0: either).
FEATURES = {"length": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeated": -1,
            "capitals": 0, "marks": 0, "same": -1}


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, np.uint8)
    out[list(characters.encode())] = 1
    return out


_SYMBOL, _MARK = _table("#*$%&|<>"), _table("!?.,;:")
_CAPITAL = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorting order of the keys, and which sorted entries equal the one before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order[1:]] == keys[order[:-1]]
    return order, same


def _count(batch: pa.RecordBatch) -> pa.RecordBatch:
    t = Texts(batch.column("text"))
    t.split_words()
    words, salt = t.word_hashes(), np.uint64(0xA24BAED4963EE407)
    # Lines: cut at line feeds and at document borders.
    feeds = np.flatnonzero(t.data == 10)
    starts = np.sort(np.concatenate([t.offsets[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([feeds, t.offsets[1:]]))
    doc = np.searchsorted(t.offsets[1:], ends, side="left")
    doc = np.maximum(doc, 0)
    full = np.searchsorted(t.starts, ends) > np.searchsorted(t.starts, starts)
    starts, ends, doc = starts[full], ends[full], doc[full]
    order, same = _repeats(t.hash_spans(starts, ends) + doc.astype(np.uint64) * salt)
    dup_lines = np.bincount(doc[order[same]], minlength=t.count)
    # Triples of words found twice or more cover their words.
    at, keys = t.windows(words, 3)
    order, same = _repeats(keys + t.doc[at].astype(np.uint64) * salt)
    same[:-1] |= same[1:]
    hit = at[order[same]]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[hit + k] = True
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (t.doc[1:] == t.doc[:-1])
    lead = (t.data & 0xC0) != 0x80  # first byte of each character
    inside = np.ones(len(t.data), bool)
    inside[np.isin(t.data, [0x20, *range(0x09, 0x0E)])] = False
    columns = [np.diff(t.first), t.per_text(lead & inside), t.per_text(_SYMBOL[t.data]), dup_lines,
               np.bincount(t.doc[covered], minlength=t.count), np.bincount(doc, minlength=t.count),
               t.per_text(_CAPITAL[t.data]), t.per_text(_MARK[t.data]),
               np.bincount(t.doc[again], minlength=t.count)]
    return pa.record_batch([batch.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in columns)],
                           ["doc_id", *COUNTS])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts named in COUNTS, over whole texts; a null text counts as empty."""
    return map_texts(texts_of(docs), _count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def _features(counts: pd.DataFrame) -> np.ndarray:
    words, chars = np.maximum(counts.n_words, 1), np.maximum(counts.word_chars, 1)
    return np.column_stack([
        np.log1p(counts.n_words), counts.word_chars / words, counts.n_symbols / words,
        counts.n_dup_lines / np.maximum(counts.n_lines, 1), counts.n_repeat_words / words,
        counts.n_capitals / chars, counts.n_marks / words, counts.n_same / words])


class BoostedTrees:
    """Binary log-loss boosting; each tree is complete, of one depth, in flat arrays.

    Node k of a tree has children 2k + 1 and 2k + 2. A row goes right where its
    feature exceeds the node's limit. Splits that break a feature's direction are
    not taken, and children keep to either side of their middle value, so the
    whole model is monotonic in the constrained features.
    """

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32,
                 least: float = 5.0):
        self.trees, self.depth, self.rate, self.bins, self.least = trees, depth, rate, bins, least

    def fit(self, x: np.ndarray, y: np.ndarray, directions: list[int]) -> BoostedTrees:
        n, width, inner = len(x), x.shape[1], 2**self.depth - 1
        cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, self.bins + 1)[1:-1])) if n else np.zeros(1)
                for f in range(width)]
        binned = [np.searchsorted(cuts[f], x[:, f], side="left") for f in range(width)]
        share = (y.sum() + 1) / (n + 2)
        self.base = float(np.log(share / (1 - share)))
        self.feature = np.zeros((self.trees, inner), np.int64)
        self.limit = np.full((self.trees, inner), np.inf)
        self.value = np.zeros((self.trees, 2 * inner + 1))
        margin = np.full(n, self.base)
        for tree in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            slope, curve = y - p, p * (1 - p)
            node = np.zeros(n, np.int64)
            low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
            for k in range(inner):
                rows = np.flatnonzero(node == k)
                best = (1e-6, 0, 0, 0.0, 0.0)
                g, h = slope[rows], curve[rows]
                for f in range(width):
                    size = len(cuts[f]) + 1
                    left_g = np.cumsum(np.bincount(binned[f][rows], g, size))[:-1]
                    left_h = np.cumsum(np.bincount(binned[f][rows], h, size))[:-1]
                    right_g, right_h = g.sum() - left_g, h.sum() - left_h
                    a = np.clip(left_g / (left_h + 1), low[k], high[k])
                    b = np.clip(right_g / (right_h + 1), low[k], high[k])
                    v = np.clip(g.sum() / (h.sum() + 1), low[k], high[k])
                    gain = (a * left_g - a * a * (left_h + 1) / 2 + b * right_g - b * b * (right_h + 1) / 2
                            - v * g.sum() + v * v * (h.sum() + 1) / 2)
                    gain[(np.minimum(left_h, right_h) < self.least) | ((b - a) * directions[f] < 0)] = 0
                    if len(gain) and gain.max() > best[0]:
                        at = int(gain.argmax())
                        best = (gain[at], f, at, a[at], b[at])
                gain, f, at, a, b = best
                for child in (2 * k + 1, 2 * k + 2):
                    low[child], high[child], self.value[tree, child] = low[k], high[k], self.value[tree, k]
                if gain > 1e-6:
                    self.feature[tree, k], self.limit[tree, k] = f, cuts[f][at]
                    self.value[tree, 2 * k + 1], self.value[tree, 2 * k + 2] = a, b
                    if directions[f]:
                        up, down = (2 * k + 2, 2 * k + 1) if directions[f] > 0 else (2 * k + 1, 2 * k + 2)
                        low[up] = high[down] = (a + b) / 2
                node[rows] = 2 * k + 1 + (x[rows, self.feature[tree, k]] > self.limit[tree, k])
            margin += self.rate * self.value[tree, node]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all trees at once."""
        node = np.zeros((len(x), self.trees), np.int64)
        tree, row = np.arange(self.trees), np.arange(len(x))[:, None]
        for _ in range(self.depth):
            right = x[row, self.feature[tree, node]] > self.limit[tree, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.base - self.rate * self.value[tree, node].sum(axis=1)))


def fit_rules(counts: DataFrame, labels: DataFrame, label: str = "quality",
              most_rows: int = 20_000) -> BoostedTrees:
    """Fit on labelled rows, ``most_rows`` of them at most, picked by a hash of doc_id."""
    known = (counts.join(labels.select("doc_id", F.col(label).alias("label")).where(F.col(label).isNotNull()),
                         "doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).toPandas())
    return BoostedTrees().fit(_features(known), known.label.to_numpy(float), list(FEATURES.values()))


def judge_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Counts of every document, whether it fails the base rules, its score, and the verdict.

    A document fails the base rules with fewer than 50 words, or with more than half
    of its words in repeated triples. Null and empty texts have no words and fail.
    Columns of ``docs`` other than doc_id and text are ignored. Without any labelled
    row the score is 0.5 for all, and the base rules decide.
    """
    counts = saved(document_statistics(docs))
    rules = fit_rules(counts, labels)

    def score(batches):
        for rows in batches:
            yield rows.assign(score=rules.score(_features(rows)))

    scored = counts.mapInPandas(score, f"{counts.schema.simpleString()[7:-1].replace(':', ' ')}, score double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping, with the counts that the verdict rests on."""
    judged = judge_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "score")
