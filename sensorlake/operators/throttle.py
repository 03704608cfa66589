"""Throttling: of events that come too fast, choose those to let through.

The next event let through depends on the last one, so a plain solution walks through each
key's events in order, in one task. Here each event points to the one that would follow it.
Following these pointers from a key's first event, with twice as many steps in each round,
gives the chosen ones, and a key with very many events spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_root


def throttle(events: DataFrame, last: DataFrame, key: list[str], pause_seconds: int = 3600) -> DataFrame:
    """Events let through: the first of each key, then always the next one that comes at least
    the pause after the last one let through. Held-back events don't prolong the pause.

    ``events`` has the key, ``time`` (microseconds) and a unique ``id``; it is ordered by both.
    ``last`` has at most one row per key: time and id of the event let through last before these,
    and ``held``, how many were held back since. Returns the key, time, id, ``held`` (events held
    back since the key's event before) and ``place`` (among the key's events, from 1).
    """
    checkpoint_root(events.sparkSession)
    pause = pause_seconds * 1_000_000
    of_block = [*key, "block"]
    block = F.floor(F.col("at") / pause).alias("block")
    node = F.struct("time", "id")

    # Each event asks for the first event from the end of its pause on. Blocks are one pause long.
    known = events.select(*key, "time", "id", F.lit(None).cast("long").alias("held")).unionByName(last.select(*key, "time", "id", "held"))
    asked = known.select("*", (F.col("time") + pause).alias("at"), F.lit(0).alias("is_event"))
    given = events.select(*key, "time", "id", F.lit(None).cast("long").alias("held"), F.col("time").alias("at"), F.lit(1).alias("is_event"))
    both = asked.unionByName(given).select("*", block)
    blocks = both.groupBy(*of_block).agg(F.min(F.when(F.col("is_event") == 1, node)).alias("first"), F.sum("is_event").alias("n"))
    by_block = Window.partitionBy(*key).orderBy("block")
    blocks = blocks.select(*of_block, F.first("first", True).over(by_block.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
                           F.coalesce(F.sum("n").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    order = Window.partitionBy(*of_block).orderBy("at", "is_event", "id")
    placed = both.select("*", F.first(F.when(F.col("is_event") == 1, node), True).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("same"),
                         F.sum("is_event").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("in_block")).join(blocks, of_block)
    placed = placed.select(*key, "time", "id", "held", "is_event", F.coalesce("same", "later").alias("next"),
                           (F.col("earlier") + F.col("in_block")).alias("place")).checkpoint()
    places = placed.where("is_event = 1").select(*key, "time", "id", "place")
    jumps = placed.where("is_event = 0 AND next IS NOT NULL").select("id", F.col("next.id").alias("to"))

    first = places.groupBy(*key).agg(F.min(node).alias("first")).join(last.select(*key), key, "left_anti")
    reached = last.select("id").union(first.select("first.id")).checkpoint()
    while True:
        further = reached.join(jumps, "id").select(F.col("to").alias("id")).checkpoint()
        if further.isEmpty():
            break
        reached = reached.union(further).checkpoint()
        jumps = jumps.join(jumps.select(F.col("id").alias("to"), F.col("to").alias("beyond")), "to").select("id", F.col("beyond").alias("to")).checkpoint()

    chosen = places.join(reached, "id").unionByName(last.select(*key, "time", "id", (-F.col("held")).alias("place")).withColumn("old", F.lit(True)), True)
    in_order = Window.partitionBy(*key).orderBy("time", "id")
    held = F.col("place") - F.coalesce(F.lag("place").over(in_order), F.lit(0)) - 1
    return chosen.select(*key, "time", "id", held.alias("held"), "place", "old").where("old IS NULL").drop("old")
