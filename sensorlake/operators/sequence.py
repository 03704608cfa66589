"""Exact positions of rows in a total order, without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned on the sort key (Spark samples the key, so even a sensor
holding a third of all rows is split over many partitions), sorted within
partitions and checkpointed to the shared checkpoint folder so that the
partitioning is fixed. Each row's position is then the number of rows in
earlier partitions plus its index within its own partition. The only data
that crosses partitions is one count per partition, a table whose size is
bounded by the partition count, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def dense_positions(df: DataFrame, order: list[str | Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n in ascending ``order``; rows equal on the key take
    consecutive positions in an unspecified order.

    The result is backed by a reliable checkpoint, so it is computed once and
    survives the loss of executors. ``partitions`` fixes the range
    partition count; by default the planner chooses it.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count the range shuffle starts from the session's
    # (initial) partition number and adaptive execution coalesces it to the
    # advisory partition size, so partitions scale with the data.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    fixed = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    indexed = fixed.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_mid"))
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    in_part = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    out = indexed.join(F.broadcast(offsets), "_pid")
    return out.select(*[F.col(c) for c in df.columns],
                      (F.col("_offset") + in_part + F.lit(1)).cast("bigint").alias(name))


def lagged_values(df: DataFrame, position: str, group: str, columns: list[str], lags: int,
                  block: int = 100_000) -> DataFrame:
    """Add ``<col>_lag_<k>`` for k = 1..lags: the value ``k`` positions
    earlier when that row has the same ``group`` value, else null.

    Positions are cut into blocks of ``block`` rows (``lags`` at least), so a
    hot group spreads over many tasks. The last ``lags`` rows of a block are
    repeated at the head of the next one, where only they are looked back on.
    """
    own = F.floor((F.col(position) - 1) / block)
    near_end = (F.col(position) - 1) % block >= block - lags
    rows = df.select("*", F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))).alias("_block"))
    w = Window.partitionBy("_block").orderBy(position)
    earlier = [F.when(F.lag(group, k).over(w) == F.col(group), F.lag(c, k).over(w)).alias(f"{c}_lag_{k}")
               for c in columns for k in range(1, lags + 1)]
    return rows.select("*", *earlier).where(F.col("_block") == own).drop("_block")
