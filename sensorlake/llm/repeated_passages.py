"""Substring dedup: remove passages that already stand earlier in the corpus.

A passage counts as repeated where a window of 20 consecutive words also starts
earlier, in a document of smaller doc_id or further up in the same one.

1. Each window is represented by the least hash among its runs of eight words, so
   that equal windows agree on it. Representatives found in two documents or more
   go into a bit filter of bounded size.
2. Only windows that pass the filter are sent on. A sum over their hashes finds the
   first document of each window. Bits set by chance cost traffic, not correctness.
3. Each document gets back the windows that it is the first to hold, and drops the
   words of all other windows that passed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.texts import Texts, map_texts, mix, saved, texts_of

RUN = 8
#: The filter has 64 bits or more for each entry, up to this many bits in all.
MOST_BITS = 1 << 30
_SALT = np.uint64(0xA24BAED4963EE407)


def _windows(t: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and representative of each window inside one document."""
    words = t.word_hashes()
    at, keys = t.windows(words, size)
    if not len(at):
        return at, keys, keys
    runs = np.zeros(len(words), np.uint64)
    starts, hashes = t.windows(words, RUN)
    runs[starts] = hashes
    least, have, need = runs, 1, size - RUN + 1
    while have < need:  # least of ``have`` runs from each word on
        step = min(have, need - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return at, keys, least[at]


def _own(t: Texts, at: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Keys made different for each document of the slice."""
    return mix(keys + t.doc[at].astype(np.uint64) * _SALT)


def _filter(representatives: DataFrame) -> np.ndarray:
    """Bit filter of the values that occur in more than one document."""
    often = saved(representatives.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"))
    bits = min(max(1 << (64 * often.count()).bit_length(), 1 << 16), MOST_BITS)
    place = F.col("seed").bitwiseAND(bits - 1)
    filled = (often.groupBy(F.shiftright(place, 6).alias("part"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(seed & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(bits // 64, np.uint64)
    out[filled["part"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return out


def _passes(known: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    place = seeds & np.uint64(64 * len(known) - 1)
    return (known[(place >> np.uint64(6)).astype(np.int64)] >> (seeds & np.uint64(63))) & np.uint64(1) == 1


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """doc_id, text without repeated passages, n_words before and n_removed.

    Windows are judged on the input, not on what is left. The words that stay are
    joined by single spaces. Null, empty and short texts lose nothing; a null text
    comes back empty. Documents without doc_id come after all others; rows that share
    a doc_id (or have none) don't count as earlier than each other. ``size`` must be
    RUN words at least.
    """
    texts = texts_of(docs)

    def seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
        t = Texts(batch.column("text"))
        t.split_words()
        at, _, least = _windows(t, size)
        _, once = np.unique(_own(t, at, least), return_index=True)
        return pa.record_batch([pa.array(least[once].view(np.int64))], ["seed"])

    known = docs.sparkSession.sparkContext.broadcast(_filter(map_texts(texts, seeds, "seed long")))

    def candidates(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows with their hashes, which are the first of their kind in their
        document, and which may occur in other documents."""
        at, keys, least = _windows(t, size)
        fresh = np.zeros(len(at), bool)
        fresh[np.unique(_own(t, at, keys), return_index=True)[1]] = True
        return at, keys, fresh, _passes(known.value, least)

    def shared(batch: pa.RecordBatch) -> pa.RecordBatch:
        t = Texts(batch.column("text"))
        t.split_words()
        at, keys, fresh, passing = candidates(t)
        sent = fresh & passing
        return pa.record_batch([pa.array(keys[sent].view(np.int64)),
                                batch.column("doc_id").take(pa.array(t.doc[at[sent]]))], ["window", "doc_id"])

    firsts = (map_texts(texts, shared, "window long, doc_id long")
              .groupBy("window").agg(F.min("doc_id").alias("doc_id"))
              .groupBy("doc_id").agg(F.collect_list("window").alias("firsts")))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        t = Texts(batch.column("text"))
        t.split_words()
        at, keys, fresh, passing = candidates(t)
        own = batch.column("firsts")
        first = own.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        doc = np.repeat(np.arange(t.count), np.asarray(own.value_lengths().fill_null(0)))
        held = np.isin(_own(t, at, keys), mix(first + doc.astype(np.uint64) * _SALT))
        gone = at[~fresh | (passing & ~held)]
        depth = np.zeros(len(t.starts) + 1, np.int64)
        np.add.at(depth, gone, 1)
        np.add.at(depth, np.minimum(gone + size, len(t.starts)), -1)
        stays = np.cumsum(depth[:-1]) == 0
        # Copy the bytes of the words that stay, each followed by a space but the last of a text.
        doc, starts, sizes = t.doc[stays], t.starts[stays], (t.ends - t.starts)[stays] + 1
        if len(doc):
            sizes[np.append(doc[1:] != doc[:-1], True)] -= 1
        ends = np.cumsum(sizes)
        data = np.append(t.data, np.uint8(0x20))[
            np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]
        spaced = np.append(doc[1:] == doc[:-1], False) if len(doc) else np.zeros(0, bool)
        data[ends[spaced] - 1] = 0x20
        length = np.bincount(doc, sizes, t.count).astype(np.int64)
        kept = pa.LargeStringArray.from_buffers(t.count, pa.py_buffer(np.concatenate([[0], np.cumsum(length)])),
                                                pa.py_buffer(data))
        n_words = np.diff(t.first)
        return pa.record_batch([batch.column("doc_id"), kept.cast(pa.string()), pa.array(n_words),
                                pa.array(n_words - np.bincount(doc, minlength=t.count))],
                               ["doc_id", "text", "n_words", "n_removed"])

    own_firsts = texts.join(firsts, texts.doc_id.eqNullSafe(firsts.doc_id), "left").drop(firsts.doc_id)
    return map_texts(own_firsts, cut,
                     "doc_id long, text string, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses as repeats, and a digest of what it keeps."""
    return (remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
