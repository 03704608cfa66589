"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots. Slot k gets the fractional part of k times the golden
ratio, and the source whose span of cumulative target shares holds that point. The
points fill the unit interval evenly, so any stretch of the mix holds the sources
in nearly their target shares. The r-th slot of a source takes the r-th block of
equally many words from the source's shuffled documents, and starts again from the
first block when all are used.

All steps are joins and sums over narrow rows; no source is gathered in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.texts import WORD, saved

GOLDEN = (math.sqrt(5) - 1) / 2
#: Points and shares meet in equal cells, so that no range join is needed.
CELLS = 4096
CHUNK = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most: float) -> DataFrame:
    """source, source_size and target words of each source, one row per source.

    Sources in code point order (null last) take the weights in turn and share
    ``total_share`` times all words. No target exceeds ``most`` times its source;
    what is above goes to the others by weight. The level at which that settles
    follows from running sums over the sources in the order in which they fill up.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    rows = by_source.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    full = F.sum("limit").over(fill.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("limit")
    open_weight = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (total_share * F.sum("source_size").over(every) - full) / open_weight
    # The level rises as long as the next source is full before it, and then falls.
    settled = F.max("level").over(every)
    return (rows.withColumn("level", level)
            .select("source", "source_size", F.least("limit", settled * F.col("weight")).alias("target")))


def _running(rows: DataFrame, keys: list[str], order: list[Column], value: str, part: str) -> Column:
    """Sum of ``value`` over the earlier rows of the same keys and part."""
    return F.coalesce(F.sum(value).over(Window.partitionBy(*keys, part).orderBy(*order)
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """slot, source_id and rank (from 0) of the slot among those of its source."""
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    share = Window.orderBy("source_id")
    spans = (targets.withColumn("high", F.sum("target").over(share) / max(total, 1.0))
             .withColumn("low", F.coalesce(F.lag("high").over(share), F.lit(0.0)))
             .where(F.col("high") > F.col("low"))
             .withColumn("cell", F.explode(F.sequence(
                 F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))
             .select("source_id", "low", "high", "cell"))
    # k * golden ratio in two parts keeps the fraction exact for very long mixes.
    high = F.expr(f"(id div {CHUNK})") * math.fmod(CHUNK * GOLDEN, 1)
    turn = high - F.floor(high) + (F.col("id") % CHUNK) * GOLDEN
    slots = (spark.range(round(total / block_words)).withColumn("point", turn - F.floor(turn))
             .withColumn("cell", F.floor(F.col("point") * CELLS)).join(spans, "cell")
             .where((F.col("point") >= F.col("low")) & ((F.col("point") < F.col("high")) | (F.col("high") >= 1)))
             .select(F.col("id").alias("slot"), "source_id", F.expr(f"id div {CHUNK}").alias("chunk")))
    chunks = slots.groupBy("source_id", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("source_id", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("source_id", "chunk").orderBy("slot")
    return (slots.withColumn("own", F.row_number().over(own)).join(chunks, ["source_id", "chunk"])
            .select("slot", "source_id", (F.col("before") + F.col("own") - 1).alias("rank")))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
                  most: float = 2.0, block_words: int = 256, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Plan a mix. Returns the documents with their targets, and the pieces of the mix.

    The first has doc_id, size (words), source_size and target. The second has slot,
    doc_id, begin (first word of the piece in its document) and words: in the order
    of slot and position the pieces are the mix. No document is taken more than
    ``most`` times (a whole number of times at most). Null sources form a source of
    their own. Null, empty and blank texts have no words and no pieces. Rows that
    share a doc_id (or have none) count as one document: the least by source and size.
    The same documents and seed give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = saved(docs.select("doc_id", F.struct("source", size.alias("size")).alias("row"))
                  .groupBy("doc_id").agg(F.min("row").alias("row")).select("doc_id", "row.*"))
    targets = saved(source_targets(sizes, weights, total_share, most).withColumn(
        "source_id", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    known = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop(targets.source)

    # Position of each document in its source's shuffled row of words: parts of
    # about 10,000 documents are summed first, so no source needs a single task.
    parts = 1 + sizes.count() // 10_000
    mark = F.xxhash64(F.col("doc_id"), F.lit(seed))
    placed = known.where(F.col("size") > 0).withColumn("mark", mark).withColumn("part", F.pmod("mark", F.lit(parts)))
    sums = placed.groupBy("source_id", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_id", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    within = _running(placed, ["source_id"], [F.col("mark"), F.col("doc_id")], "size", "part")
    placed = (placed.withColumn("within", within).join(sums, ["source_id", "part"])
              .withColumn("position", F.col("earlier") + F.col("within")))

    # Pieces: what each document has in each block of its source.
    first, last = F.expr(f"position div {block_words}"), F.expr(f"(position + size - 1) div {block_words}")
    begin = F.greatest(F.col("block") * block_words, F.col("position"))
    end = F.least((F.col("block") + 1) * block_words, F.col("position") + F.col("size"))
    pieces = (placed.withColumn("block", F.explode(F.sequence(first, last)))
              .select("source_id", "block", "doc_id", (begin - F.col("position")).alias("begin"),
                      (end - begin).alias("words")))
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = (schedule(targets, block_words).join(targets.select("source_id", "source_size"), "source_id")
             .where(F.col("rank") < math.floor(most) * blocks)
             .select("slot", "source_id", (F.col("rank") % blocks).alias("block")))
    mix = slots.join(pieces, ["source_id", "block"]).select("slot", "doc_id", "begin", "words")
    return known.select("doc_id", "size", "source_size", "target"), mix


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    planned, mix = mix_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return (planned.join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
