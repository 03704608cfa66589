"""Toxicity: class-conditional Kneser-Ney models.

Two models, toxic and ordinary, give each word's probability after the word before it.
Pairs of words are counted as often as they occur. Single words, to which pairs back
off, count as Kneser-Ney models do: after how many different words they occur. From each
count a discount is taken, which is estimated for counts of one, two and more. The freed
mass goes to the backoff. Single words back off to the counts of both classes together.

Expressions that occur less than LEAST_SEEN times in both classes have no ratio of their
own but that of what they back off to, so only well-attested differences move the score. The
ratios are sent to the workers in parts, which keep them in files, and the texts stay in place.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.texts import BARE, Texts, map_texts, mix, saved, slices, texts_of
from sensorlake.session import work_dir

#: Words of the spans whose log-likelihood ratio is compared with the whole text's.
SPAN = 8
HELD_OUT = 2
KINDS = ("toxic", "ordinary")
#: Documents count as toxic from this score.
TOXIC_FROM = 0.3
#: Up to so many labels are sent to every task, so that texts stay in place; more are joined.
#: An executor holds them once for all its tasks.
FEW_LABELS = 2_000_000
#: A task that counts pairs of words holds about so many of them before it passes them on.
HELD_PAIRS = 500_000
#: One task adds up the pairs of about so many labelled texts.
TEXTS_PER_TASK = 2_000
#: Up to so many log ratios are sent to the workers at once; more go in several parts.
FEW_RATIOS = 2_000_000
#: A part has room for so many ratios at least, since each one costs a message.
SMALLEST_PART = 4096
#: Words (by the words they follow) and pairs need such a count in one of the classes.
LEAST_SEEN = 5
#: What the score is made of: log ratios by single words and by pairs.
MEASURES = ["mean", "peak", "pair_mean", "pair_peak"]
COMPARED = ", ".join(["doc_id long", *(f"{m} double" for m in MEASURES)])


def _before(t: Texts, words: np.ndarray) -> np.ndarray:
    """The word before each word of the same text; 0 at the start."""
    before = np.zeros(len(words), np.uint64)
    before[1:] = np.where(t.doc[1:] == t.doc[:-1], words[:-1], 0)
    return before


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(words + before * np.uint64(0x9E3779B97F4A7C15))


def _pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """How often each word follows each other one in toxic and in ordinary texts of a slice."""
    t = Texts(batch.column("text"), lower=True)
    t.split_words(BARE)
    words = t.word_hashes()
    before, toxic = _before(t, words), np.asarray(batch.column("toxic"), np.int64)[t.doc]
    _, once, pair = np.unique(_pair_keys(before, words), return_index=True, return_inverse=True)
    counts = [np.bincount(pair[toxic == k], minlength=len(once)).astype(np.int64) for k in (1, 0)]
    return pa.record_batch([*(pa.array(x[once].view(np.int64)) for x in (before, words)), *map(pa.array, counts)],
                           ["before", "word", "toxic", "ordinary"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a whole partition. They are added up over several slices, but not over
    all, so that memory does not follow the partition; a pair can come more than once."""
    def added_up() -> Iterator[pa.RecordBatch]:
        counts = pa.Table.from_batches(held).group_by(["before", "word"], use_threads=False)
        yield from counts.aggregate([(k, "sum") for k in KINDS]).rename_columns(["before", "word", *KINDS]).to_batches(1 << 16)

    held: list[pa.RecordBatch] = []
    for part in (part for batch in batches for part in slices(batch)):
        held.append(_pairs(part))
        if sum(map(len, held)) >= HELD_PAIRS:
            yield from added_up()
            held = []
    if held:
        yield from added_up()


def _discounts(counts: DataFrame) -> dict[str, list[float]]:
    """For each class, what to take from counts of 1, of 2 and of more, by how many counts of
    1 to 4 there are. Without any, the estimate is as if there were one of each."""
    found = counts.agg(*[F.count_if(F.col(k) == n).alias(f"{k}{n}") for k in KINDS for n in range(1, 5)]).first()
    out = {}
    for k in KINDS:
        n = [max(found[f"{k}{i}"], 1) for i in range(1, 5)]
        share = n[0] / (n[0] + 2 * n[1])
        out[k] = [min(max(i - (i + 1) * share * n[i] / n[i - 1], 0.1), i) for i in (1, 2, 3)]
    return out


def _taken(kind: str, discounts: dict[str, list[float]]) -> Column:
    one, two, more = discounts[kind]
    return F.when(F.col(kind) == 0, 0.0).when(F.col(kind) == 1, one).when(F.col(kind) == 2, two).otherwise(more)


def log_ratios(docs: DataFrame, labels: DataFrame, least_seen: int = LEAST_SEEN) -> DataFrame:
    """key (hash of a word or of a pair of words) and the log ratio of the last word's
    probability under the two models.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1). Words and pairs
    that neither class has ``least_seen`` times are left out.
    """
    labels = labels.select("doc_id", "toxic")
    n_labels = labels.count()
    known = texts_of(docs).join(F.broadcast(labels) if n_labels <= FEW_LABELS else labels, "doc_id").select("text", "toxic")
    folder = work_dir(docs.sparkSession, "toxicity-pairs")
    # Dealt out before they are grouped: most pairs of a partition differ, so a table of them would
    # save little there and grow with the partition.
    (known.mapInArrow(_count_pairs, "before long, word long, toxic long, ordinary long")
     .repartition(max(-(-n_labels // TEXTS_PER_TASK), 1), "before", "word")
     .groupBy("before", "word").agg(*(F.sum(k).alias(k) for k in KINDS)).write.parquet(folder))
    pairs = docs.sparkSession.read.parquet(folder)
    words = saved(pairs.groupBy("word").agg(*(F.sum((F.col(k) > 0).cast("long")).alias(k) for k in KINDS)))

    def sums(discounts: dict[str, list[float]]) -> list[Column]:
        return [F.sum(k).alias(f"{k}_all") for k in KINDS] + [F.sum(_taken(k, discounts)).alias(f"{k}_freed") for k in KINDS]

    of_words, of_pairs = _discounts(words), _discounts(pairs)
    total = {k: v or 0 for k, v in words.agg(*sums(of_words)).first().asDict().items()}
    size = {k: max(total[f"{k}_all"], 1) for k in KINDS}
    # Both models back off with the same weight, so that the backoff favours neither.
    weight = max(total[f"{k}_freed"] / size[k] for k in KINDS) or 1.0
    shared = weight * (F.col("toxic") + F.col("ordinary")) / sum(size.values())
    likely = saved(words.select("word", (F.greatest(*KINDS) >= least_seen).alias("seen"), *(
        ((F.col(k) - _taken(k, of_words)) / size[k] + shared).alias(f"{k}_word") for k in KINDS)))

    follow = pairs.where(F.greatest(*KINDS) >= least_seen).join(pairs.groupBy("before").agg(*sums(of_pairs)), "before").join(likely, "word")
    each = {k: F.greatest(f"{k}_all", F.lit(1)) for k in KINDS}
    weight = F.greatest(*(F.col(f"{k}_freed") / each[k] for k in KINDS))
    toxic, ordinary = ((F.col(k) - _taken(k, of_pairs)) / each[k] + weight * F.col(f"{k}_word") for k in KINDS)
    pair_ratios = follow.select("before", "word", F.log(toxic / ordinary).alias("ratio"))

    def keyed(batches):
        for batch in batches:
            before, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("before", "word"))
            yield pa.record_batch([pa.array(_pair_keys(before, word).view(np.int64)), batch.column("ratio")], ["key", "ratio"])

    word_ratios = likely.where("seen").select(F.col("word").alias("key"), F.log(F.col("toxic_word") / F.col("ordinary_word")).alias("ratio"))
    return word_ratios.union(pair_ratios.mapInArrow(keyed, "key long, ratio double"))


def _in_file(values: np.ndarray) -> np.ndarray:
    """The same values in a temporary file, of which memory holds what is looked at."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class RatioPart:
    """Some of the ratios, by ascending key. A worker that receives them puts them in a file."""

    def __init__(self, table: pa.Table):
        keys, ratios = table["key"].to_numpy(), table["ratio"].to_numpy().astype(np.float32)
        order = np.argsort(keys)
        self.keys, self.ratios = keys[order], ratios[order]

    def __setstate__(self, state: dict[str, np.ndarray]) -> None:
        self.__dict__ = {name: _in_file(values) for name, values in state.items()}

    def look_up(self, wanted: np.ndarray) -> np.ndarray:
        """The ratio of each wanted key, and NaN for keys that are not in this part."""
        if not len(self.keys):
            return np.full(wanted.shape, np.nan, np.float32)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ratios[at], np.float32(np.nan))


def _keys(t: Texts) -> np.ndarray:
    """The keys under which the ratio of each word is looked for, best first."""
    words = t.word_hashes()
    return np.stack([_pair_keys(_before(t, words), words), words]).view(np.int64)


def _summed(first: np.ndarray, found: np.ndarray) -> list[np.ndarray]:
    """Mean and peak of each text by single words, then by pairs, from what was found
    under the keys of its words. A pair without a ratio has its last word's."""
    of_pairs, of_words = found
    of_words = np.nan_to_num(of_words)
    start, end = first[:-1], first[1:]
    full = np.flatnonzero(end > start)
    # The last words of a text start shorter spans, which count as if filled up with zeros.
    stop = np.minimum(np.arange(len(of_words)) + SPAN, np.repeat(end, end - start))
    sums = []
    for ratio in (of_words, np.where(np.isnan(of_pairs), of_words, of_pairs)):
        total = np.concatenate([[0.0], np.cumsum(ratio, dtype=float)])
        peak = np.zeros(len(start))
        if len(full):
            peak[full] = np.maximum.reduceat(total[stop] - total[:-1], start[full]) / SPAN
        sums += [(total[end] - total[start]) / np.maximum(end - start, 1), peak]
    return sums


def compare_likelihoods(docs: DataFrame, ratios: DataFrame, few: int = FEW_RATIOS) -> DataFrame:
    """Per document the mean log ratio of its words (``mean``), and that of its most
    toxic SPAN words (``peak``), over the whole text; the same for words given the word
    before them (``pair_mean``, ``pair_peak``). Texts without words get 0.

    The ratios are sent in parts of about ``few``, so that the driver holds one part at a time.
    """
    parts = max(-(-ratios.count() // max(few, SMALLEST_PART)), 1)
    part_of = F.pmod("key", F.lit(parts))
    send = docs.sparkSession.sparkContext.broadcast
    shared = [send(RatioPart(ratios.where(part_of == k).select("key", "ratio").toArrow())) for k in range(parts)]

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        t = Texts(batch.column("text"), lower=True)
        t.split_words(BARE)
        keys = _keys(t)
        part, found = keys % parts, np.empty(keys.shape, np.float32)
        for k, ratios_of in enumerate(shared):
            found[part == k] = ratios_of.value.look_up(keys[part == k])
        return pa.record_batch([batch.column("doc_id"), *map(pa.array, _summed(t.first, found))], ["doc_id", *MEASURES])

    return map_texts(texts_of(docs), kernel, COMPARED)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the last one is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - ridge * w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """doc_id, held_out and score (0 to 1) of every document; null texts count as empty.

    A document whose crc32(doc_id) leaves 2 when divided by 4 is held out: its label
    is not used. Of those with remainder 3, up to ``most_rows`` turn the log ratios into a
    probability. All other labelled documents feed the two models.
    Without labels every score is 0.5. Documents without doc_id are scored like others.
    """
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isNotNull())
    aside = saved(known.where(part == 3).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows))
    ratios = saved(log_ratios(docs, known.where(part != HELD_OUT).join(aside.select("doc_id"), "doc_id", "left_anti")))
    compared = saved(compare_likelihoods(docs, ratios))
    sample = compared.join(aside, "doc_id").toPandas()
    x = sample[MEASURES].to_numpy(float)
    scale = np.maximum(x.std(axis=0), 1e-9) if len(x) else np.ones(len(MEASURES))
    *weights, constant = fit_logistic(x / scale, sample.toxic.to_numpy(float))
    line = sum((F.col(m) * float(w / s) for m, w, s in zip(MEASURES, weights, scale)), F.lit(float(constant)))
    return compared.select("doc_id", F.coalesce(part == HELD_OUT, F.lit(False)).alias("held_out"),
                           (1 / (1 + F.exp(-line))).alias("score"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and whether it reaches the limit TOXIC_FROM."""
    scored = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
