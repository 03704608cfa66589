"""Regular hourly series from irregular readings: spikes out, short gaps filled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.sequence import dense_positions

MEASURES = ("temperature", "humidity")
#: A spike is further from the median than this many median absolute deviations: three
#: standard deviations, each of which is 1.4826 of them for normally distributed values.
SPIKE_DEVIATIONS = 4.4478


def _median(values: Column) -> Column:
    """The median of a non-empty array."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.element_at(ordered, F.floor((n + 1) / 2).cast("int")) + F.element_at(ordered, F.floor(n / 2).cast("int") + 1)) / 2


def without_spikes(readings: DataFrame, around: int = 3, block: int = 100_000) -> DataFrame:
    """sensor_id, timestamp and measures, null where a value stands out from the sensor's
    ``around`` readings before and after it. Equal readings count once.

    Readings are put in order over all sensors and cut into blocks, so a sensor with very many
    readings spreads over many tasks. Those next to a block's edge are repeated in the next block.
    """
    placed = dense_positions(readings.select("sensor_id", "timestamp", *MEASURES).distinct(), ["sensor_id", "timestamp", *MEASURES])
    own = F.floor((F.col("position") - 1) / block)
    blocks = F.array_distinct(F.array(own, F.floor((F.col("position") - 1 - around) / block), F.floor((F.col("position") - 1 + around) / block)))
    near = Window.partitionBy("block", "sensor_id").orderBy("position").rowsBetween(-around, around)
    rows = placed.select("*", F.explode(blocks).alias("block")).select("*", *[F.collect_list(m).over(near).alias(f"near_{m}") for m in MEASURES])
    rows = rows.where(F.col("block") == own).select("*", *[_median(F.col(f"near_{m}")).alias(f"mid_{m}") for m in MEASURES])
    return rows.select("sensor_id", "timestamp", *[_unless_spike(m).alias(m) for m in MEASURES])


def _unless_spike(measure: str) -> Column:
    middle = F.col(f"mid_{measure}")
    deviation = _median(F.transform(f"near_{measure}", lambda x: F.abs(x - middle)))
    return F.when(F.abs(F.col(measure) - middle) <= SPIKE_DEVIATIONS * deviation, F.col(measure))


def hourly_series(readings: DataFrame, longest_gap_hours: int = 24) -> DataFrame:
    """Per sensor and clock hour the mean of each measure. Hours without a value lie on the straight
    line between the nearest ones that have one, if those are at most ``longest_gap_hours`` apart;
    ``<measure>_filled`` tells them. ``readings`` may hold nulls."""
    hourly = readings.groupBy("sensor_id", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(*[F.avg(m).alias(m) for m in MEASURES])
    points = hourly.select("sensor_id", (F.unix_seconds("hour_start") / 3600).cast("long").alias("hour"),
                           F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]))).where("value IS NOT NULL")
    order = Window.partitionBy("sensor_id", "measure").orderBy("hour")
    points = points.select("*", (F.lead("hour").over(order) - F.col("hour")).alias("gap"), F.lead("value").over(order).alias("next"))
    steps = F.sequence(F.lit(0).cast("long"), F.when(F.col("gap") <= longest_gap_hours, F.col("gap") - 1).otherwise(F.lit(0)))
    filled = points.select("*", F.explode(F.coalesce(steps, F.array(F.lit(0).cast("long")))).alias("step"))
    value = F.when(F.col("step") == 0, F.col("value")).otherwise(F.col("value") + (F.col("next") - F.col("value")) * F.col("step") / F.col("gap"))
    filled = filled.select("sensor_id", F.timestamp_seconds((F.col("hour") + F.col("step")) * 3600).alias("hour_start"), "measure",
                           value.alias("value"), (F.col("step") > 0).alias("filled"))
    of = lambda m, c: F.max(F.when(F.col("measure") == m, F.col(c)))
    return filled.groupBy("sensor_id", "hour_start").agg(
        *[of(m, "value").alias(m) for m in MEASURES], *[F.coalesce(of(m, "filled"), F.lit(False)).alias(f"{m}_filled") for m in MEASURES])
