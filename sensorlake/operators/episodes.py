"""Alert episodes that later records can still extend, join or split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Records of a sensor are put in order within cells of this many seconds.
CELL_SECONDS = 900
#: About so many records are sorted by one task, so that its memory does not grow with the input.
TASK_RECORDS = 200_000
EPISODE = ("sensor_id INT, first_offset BIGINT, start_time TIMESTAMP, end_time TIMESTAMP, readings BIGINT, "
           "max_temperature DOUBLE, min_humidity DOUBLE")


def _totals(parts=None) -> list:
    """Aggregates of runs (or of those ``parts`` of them) that make up one episode."""
    of = (lambda c: F.when(parts, c)) if parts is not None else (lambda c: c)
    return [F.min(of(F.struct("start_time", "first_offset"))).alias("first"), F.max(of(F.col("end_time"))).alias("end_time"),
            F.sum(of(F.col("readings"))).alias("readings"), F.max(of(F.col("max_temperature"))).alias("max_temperature"),
            F.min(of(F.col("min_humidity"))).alias("min_humidity")]


def episodes_so_far(records: DataFrame, carried: DataFrame, settled_before: int | None,
                    timeout_seconds: int = 3600) -> DataFrame:
    """Runs of consecutive alerts per sensor, each at most the timeout after the one before.

    ``records`` has sensor_id, event_time, msg_offset, is_alert, temperature and humidity;
    measures may be null, not NaN. ``carried`` has the episodes (EPISODE) that older records
    left open. No record before ``settled_before`` (microseconds) can arrive any more (null: any can).

    Returns the columns of EPISODE, ``is_open`` (a later record can still change it) and
    ``carried``: what its settled records add up to, if they are to be carried on.

    A sensor's records are first joined to runs within short cells of time. Only the first
    and the last run of a cell can go on in another one, so a sensor with very many records
    spreads over many tasks, and few runs are left to put in order per sensor.
    The number of tasks follows that of ``records``, which are read twice: keep them cached.
    """
    tasks = records.count() // TASK_RECORDS + 1
    settled_before = F.lit(settled_before).cast("long")
    pending = F.coalesce(F.unix_micros("event_time") >= settled_before, F.lit(True))
    cell = ["sensor_id", "cell", "pending"]
    order = Window.partitionBy(*cell).orderBy("event_time", "msg_offset")
    timed = records.select("*", pending.alias("pending"), F.floor(F.unix_seconds("event_time") / CELL_SECONDS).alias("cell"))
    turned = timed.repartition(tasks, *cell).select("*", F.coalesce(F.col("is_alert") != F.lag("is_alert").over(order), F.lit(False)).cast("int").alias("turn"))
    runs = turned.select("*", F.sum("turn").over(order).alias("run")).groupBy(*cell, "run", "is_alert").agg(
        F.min(F.struct("event_time", "msg_offset")).alias("first"), F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("max_temperature"), F.min("humidity").alias("min_humidity"))
    runs = runs.select("*", F.col("first.event_time").alias("start_time"), F.col("first.msg_offset").alias("first_offset"),
                       ((F.col("run") == 0) | (F.col("run") == F.max("run").over(Window.partitionBy(*cell)))).alias("at_edge"))
    columns = [c.split()[0] for c in EPISODE.split(", ")]
    inner = runs.where("is_alert AND NOT at_edge").select(*columns, F.col("pending").alias("is_open"))

    per_sensor = Window.partitionBy("sensor_id").orderBy("start_time", "first_offset")
    edges = runs.where("at_edge").select(*columns, "is_alert", "pending", "run").unionByName(
        carried.select(*columns, F.lit(True).alias("is_alert"), F.lit(False).alias("pending"), F.lit(0).alias("run")))
    gap = F.unix_micros("start_time") - F.unix_micros(F.lag("end_time").over(per_sensor))
    # Only a cell's first run can go on from an earlier one.
    goes_on = F.col("is_alert") & (F.col("run") == 0) & F.lag("is_alert").over(per_sensor) & (gap <= timeout_seconds * 1_000_000)
    parts = edges.repartition(tasks, "sensor_id").select("*", (~F.coalesce(goes_on, F.lit(False))).cast("int").alias("begins"),
                         (~F.col("pending") & F.coalesce(F.lead("pending").over(per_sensor), F.lit(True))).alias("settled_last"))
    parts = parts.select("*", F.sum("begins").over(per_sensor).alias("episode")).where("is_alert")
    whole = parts.groupBy("sensor_id", "episode").agg(
        *_totals(), F.max("pending").alias("has_pending"), F.max("settled_last").alias("settled_last"),
        F.struct(*_totals(~F.col("pending"))).alias("settled"))
    # What is settled goes on only from the sensor's last settled record, and within the timeout.
    can_go_on = F.col("settled_last") & F.coalesce(
        F.unix_micros("settled.end_time") + timeout_seconds * 1_000_000 >= settled_before, F.lit(True))
    joined = whole.select("sensor_id", F.col("first.first_offset"), F.col("first.start_time"), *columns[3:],
                          (F.col("has_pending") | can_go_on).alias("is_open"),
                          F.when(can_go_on, F.struct("sensor_id", F.col("settled.first.first_offset"), F.col("settled.first.start_time"),
                                                     *(F.col(f"settled.{c}") for c in columns[3:]))).alias("carried"))
    return joined.unionByName(inner, allowMissingColumns=True)
