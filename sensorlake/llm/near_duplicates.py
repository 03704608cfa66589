"""Near-duplicate documents by b-bit MinHash.

A document's set holds its distinct runs of five words. Each set is reduced to the
smallest values of 1,024 hash functions. Bands of five of the first 200 minima bring
candidates together. Of every minimum two bits are kept, packed into a few numbers:
counting the bits that differ, corrected for chance agreement, estimates how similar
two candidates are. What may reach the limit is checked on the full sets.

Equal sets are joined first, so that a text copied many times is compared once. No
list of all pairs in a band is made. First, over more and more bands, each member is
compared with one hub, which joins most of a large group. What then still shares a
band without sharing a group is compared in blocks of bounded size, of which only
the pairs near or above the limit come out.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.texts import Texts, map_texts, mix, saved, texts_of

WORDS = 5
BANDS, ROWS = 40, 5
HASHES = 1024
#: How many bands take part in each round of comparisons with hubs.
ROUNDS = (4, 12, 40)
#: Estimates below this similarity are more than four standard errors (0.016) under 0.75.
DOUBTFUL = 0.68
#: Members of a band that are compared with each other at a time.
BLOCK = 2048
#: Up to so many document ids are sent to every task to pick texts; more are joined.
FEW_IDS = 200_000
#: Full sets of up to so many bytes in all are sent to every task; larger ones are joined.
FEW_BYTES = 12 << 20

_RANDOM = np.random.default_rng(20_240_229)
_FACTORS = _RANDOM.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, HASHES, np.uint32)


def _shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all documents, document by document, and how many each has."""
    t = Texts(batch.column("text"), lower=True)
    t.split_words()
    words = t.word_hashes()
    at, keys = t.windows(words, WORDS)
    border = np.searchsorted(at, t.first)
    sets = []
    for k in range(t.count):
        own = keys[border[k]:border[k + 1]]
        if not len(own) and t.first[k + 1] > t.first[k]:  # fewer than five words: all as one
            whole = functools.reduce(lambda a, b: (a * 0x9E3779B97F4A7C15 + int(b)) % 2**64,
                                     words[t.first[k]:t.first[k + 1]], 1)
            own = np.array([whole], np.uint64)
        sets.append(np.unique(own))
    return np.concatenate(sets), np.array([len(s) for s in sets], np.int64)


def _sign(batch: pa.RecordBatch) -> pa.RecordBatch:
    shingles, size = _shingles(batch)
    full = np.flatnonzero(size)
    starts = (np.cumsum(size) - size)[full]
    sums = np.zeros((2, len(size)), np.uint64)
    bands, bits = np.zeros((BANDS, len(size)), np.uint64), np.zeros((HASHES // 32, len(size)), np.uint64)
    if len(full):
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for k, salt in enumerate((0x2545F4914F6CDD1D, 0xDA942042E4DD58B5)):
            sums[k, full] = np.add.reduceat(mix(shingles ^ np.uint64(salt)), starts)
        for k in range(HASHES):
            least = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], starts)
            band = k // ROWS
            if band < BANDS:
                bands[band, full] = mix(bands[band, full] + least + np.uint64((band + 1) << 33))
            low = (least * np.uint32(0x9E3779B1)) >> np.uint32(30)
            bits[k // 32, full] |= low.astype(np.uint64) << np.uint64(2 * (k % 32))

    def lists(rows: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * len(rows)),
                                        pa.array(np.ascontiguousarray(rows.T).ravel()))

    return pa.record_batch([batch.column("doc_id"), pa.array(size), *(pa.array(s.view(np.int64)) for s in sums),
                            lists((bands >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                            lists(bits.view(np.int64))], ["doc_id", "n_shingles", "sum1", "sum2", "bands", "bits"])


def _full_set(batch: pa.RecordBatch) -> pa.RecordBatch:
    shingles, size = _shingles(batch)
    border = np.concatenate([[0], np.cumsum(size)]) * 8
    flat = shingles.tobytes()
    return pa.record_batch([batch.column("doc_id"), pa.array(
        [flat[a:b] for a, b in zip(border[:-1], border[1:])], pa.binary())], ["doc_id", "shingles"])


def _likely(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether rows of kept bits may come from similar sets. The share of equal minima
    estimates the similarity; a quarter of the unequal ones agree by chance."""
    differ = one ^ other
    differ = (differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)
    return 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / HASHES / 0.75 >= DOUBTFUL


def _rows(column: pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.view(np.dtype(f"u{values.itemsize}")).reshape(-1, width)


def _with_hubs(named: DataFrame, bits: DataFrame) -> DataFrame:
    """Likely pairs of each member outside its band's first group with that group's first member."""
    hubs = named.where("root = low").groupBy("band").agg(F.min("doc").alias("hub"))
    pairs = named.where("root > low").join(hubs, "band").select("doc", "hub").distinct()

    def compare(batches):
        for batch in batches:
            keep = _likely(_rows(batch.column("bits"), HASHES // 32), _rows(batch.column("hub_bits"), HASHES // 32))
            yield batch.select(["doc", "hub"]).filter(pa.array(keep))

    return (pairs.join(bits, "doc").join(bits.select(F.col("doc").alias("hub"), F.col("bits").alias("hub_bits")), "hub")
            .select("doc", "hub", "bits", "hub_bits").mapInArrow(compare, "doc long, hub long"))


def _in_blocks(named: DataFrame, first: DataFrame) -> DataFrame:
    """Likely pairs of members of a band that belong to different groups, each pair once.

    A large band is cut into parts, and each two parts meet in one block.
    """
    sizes = named.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("doc"), F.col("parts"))
    blocks = (named.join(sizes, "band").withColumn("part", part)
              .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("band", F.least("part", "with").alias("low_part"), F.greatest("part", "with").alias("high_part"),
                      "part", "place", "doc", "root")
              .join(first.select("doc", "bits", "bands"), "doc"))

    def compare(block: pa.Table) -> pa.Table:
        root, doc, part = (block.column(c).to_numpy() for c in ("root", "doc", "part"))
        bits, bands = _rows(block.column("bits"), HASHES // 32), _rows(block.column("bands"), BANDS)
        place = block.column("place")[0].as_py()
        across = block.column("low_part")[0].as_py() != block.column("high_part")[0].as_py()
        names, own, size = np.unique(root, return_inverse=True, return_counts=True)
        order = np.lexsort((own, size[own]))  # a largest group comes last, whole, and meets only the others
        root, doc, part, bits, bands = root[order], doc[order], part[order], bits[order], bands[order]
        found = []
        for k in range(len(doc) - (size.max() if len(names) else 0)):
            others = k + 1 + np.flatnonzero((root[k + 1:] != root[k]) & (not across or part[k + 1:] != part[k]))
            others = others[_likely(bits[others], bits[k])]
            # A pair that meets in an earlier band too is left to that one.
            others = others[~(bands[others, :place] == bands[k, :place]).any(axis=1)]
            found.append(np.column_stack([np.maximum(doc[others], doc[k]), np.minimum(doc[others], doc[k])]))
        pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pa.table({"doc": pairs[:, 0], "hub": pairs[:, 1]})

    return blocks.groupBy("band", "low_part", "high_part").applyInArrow(compare, "doc long, hub long")


def _confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (doc, hub) whose full sets reach the similarity."""
    wanted = saved(pairs.select(F.col("doc").alias("doc_id")).union(pairs.select("hub")).distinct())
    ids = F.broadcast(wanted) if wanted.count() <= FEW_IDS else wanted
    sets = saved(map_texts(texts_of(docs).join(ids, "doc_id", "left_semi"), _full_set,
                           "doc_id long, shingles binary"))
    if (sets.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0) <= FEW_BYTES:
        sets = F.broadcast(sets)

    def compare(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a"), batch.column("b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["doc", "hub"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("doc_id").alias("doc"), F.col("shingles").alias("a")), "doc")
            .join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("b")), "hub")
            .select("doc", "hub", "a", "b").mapInArrow(compare, "doc long, hub long"))


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its component's least id.

    ``links`` has the columns node and root with node > root. Alternating star steps
    hang each node's neighbours on the least of them until nothing changes.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    edges = saved(links.distinct())
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        large = (both.join(least, "node").where(F.col("near") > F.col("node"))
                 .select(F.col("near").alias("node"), "root").distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").where(F.col("root") > F.col("least"))
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).union(least))
        edges = saved(small.distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges


def find_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked where their sets' intersection has at least ``percent`` of
    the union's size; component_id is the least doc_id that links lead to. ASCII
    letters count in lower case. A text of one to four words is one shingle. Null,
    empty and blank texts have none and stay alone. A document without doc_id joins the
    group of an equal text that has one, and else has no component_id.
    """
    spark = docs.sparkSession
    signed = saved(map_texts(texts_of(docs), _sign, "doc_id long, n_shingles long, sum1 long, sum2 long, "
                                                    "bands array<int>, bits array<long>"))
    own_set = ["n_shingles", "sum1", "sum2"]
    copies = saved(signed.where("n_shingles > 0").groupBy(own_set).agg(F.min("doc_id").alias("doc")))
    first = signed.withColumnRenamed("doc_id", "doc")  # signatures; only those of first copies are asked for
    members = (signed.select(F.col("doc_id").alias("doc"), F.posexplode("bands").alias("place", "band"))
               .join(copies.select("doc"), "doc", "left_semi")
               .select("doc", "place", (F.col("place") * (1 << 32) + F.col("band")).alias("band")))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(members.join(shared, "band").select("band", "place", "doc"))
    roots = spark.createDataFrame([], "node long, root long")
    for bands in (*ROUNDS, None):
        named = (members.where(F.col("place") < (bands or BANDS))
                 .join(roots.withColumnRenamed("node", "doc"), "doc", "left")
                 .select("band", "place", "doc", F.coalesce("root", "doc").alias("root")))
        mixed = named.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        named = saved(named.join(mixed, "band").select("band", "place", "doc", "root", "low"))
        likely = saved(_with_hubs(named, first.select("doc", "bits")) if bands else _in_blocks(named, first))
        if not likely.isEmpty():
            roots = connected(_confirm(likely, docs, percent).toDF("node", "root").union(roots))
    groups = copies
    groups = (groups.join(roots.withColumnRenamed("node", "doc"), "doc", "left")
              .select(*own_set, F.coalesce("root", "doc").alias("doc")))
    return (signed.select("doc_id", *own_set).join(groups, own_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("doc", "doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, of which the first one is kept."""
    found = find_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
