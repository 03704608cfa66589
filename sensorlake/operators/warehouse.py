"""Star-schema warehouse: dimensions, the reading fact, key and limit checks,
and the star join the dashboard reads.

Dimension tables are small (one row per day, per location, per sensor) and
the fact is large, so joins aggregate or project the fact first and leave it to
adaptive execution to broadcast a dimension by its measured size.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import schemas as S
from sensorlake.operators.curate import date_id_column
from sensorlake.operators.sequence import dense_positions

# Seed rows of the warehouse's original DDL: three sensors and three locations.
SEED_SENSORS = [
    (1, "Sensor 1", "Temperature", "DHT22", "Active"),
    (2, "Sensor 2", "Humidity", "BME680", "Active"),
    (3, "Sensor 3", "Mixed", "DHT22+BME680", "Active"),
]
SEED_LOCATIONS = [
    (1, "Building A - Floor 3", "Building A", 3, "301"),
    (2, "Building B - Floor 2", "Building B", 2, "201"),
    (3, "Building C - Floor 1", "Building C", 1, "101"),
]


def seed_dim_sensor(spark, rows: list[tuple] | None = None, now: dt.datetime | None = None) -> DataFrame:
    """dim_sensor seed rows; ``creation_date`` defaults to the load time."""
    df = spark.createDataFrame(rows or SEED_SENSORS,
                               "sensor_id int, sensor_name string, sensor_type string, model string, status string")
    created = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.select("*", created.alias("creation_date"))


def seed_dim_location(spark, rows: list[tuple] | None = None) -> DataFrame:
    """dim_location seed rows."""
    return spark.createDataFrame(rows or SEED_LOCATIONS,
                                 "location_id int, location_name string, building string, floor int, room string")


def split_orphans(fact: DataFrame, dim_sensor: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(facts whose sensor is in dim_sensor or null, facts with an unknown
    sensor). The dimension is reduced to its ids and joined with a left
    semi / anti join; adaptive execution broadcasts it when it is small."""
    ids = dim_sensor.select("sensor_id").distinct()
    known = fact.where(F.col("sensor_id").isNull()).unionByName(fact.join(ids, "sensor_id", "left_semi"))
    orphans = fact.join(ids, "sensor_id", "left_anti").where(F.col("sensor_id").isNotNull())
    return known, orphans


def dim_date(curated: DataFrame) -> DataFrame:
    """One row per UTC date holding a curated reading, with its parts and the
    hour of that day's earliest reading. Partial aggregation keeps the
    shuffle to one row per day and partition."""
    days = curated.groupBy(date_id_column().alias("date_id")).agg(F.min("timestamp").alias("_first"))
    return days.select(
        "date_id",
        F.to_date("_first").alias("date_value"),
        F.year("_first").alias("year"),
        F.month("_first").alias("month"),
        F.dayofmonth("_first").alias("day"),
        F.date_format("_first", "EEEE").alias("day_name"),
        F.hour("_first").alias("hour"),
    )


def first_per_day(curated: DataFrame) -> DataFrame:
    """Per date_id, the whole curated row first in (timestamp, sensor_id,
    temperature, humidity) order, as a ``min`` over a struct (partial
    aggregation; no sort of the day's rows)."""
    cols = curated.columns
    best = curated.groupBy(date_id_column().alias("date_id")).agg(
        F.min(F.struct(*[F.col(c) for c in cols])).alias("_row"))
    return best.select("date_id", *[F.col("_row")[c].alias(c) for c in cols])


def assign_reading_id(curated: DataFrame) -> DataFrame:
    """Number curated readings 1..n in curated order (dense, no gaps)."""
    numbered = dense_positions(curated, S.CURATED_ORDER, name="reading_id")
    return numbered.select("reading_id", *curated.columns)


def fact_readings(numbered: DataFrame, now: dt.datetime | None = None,
                  sensor_locations: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """The eleven-column reading fact, after the columns ``keep``, from numbered
    curated rows that keep their two range flags. ``location_id`` is null unless
    ``sensor_locations`` (sensor_id, location_id) is given."""
    ingestion = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    base = numbered.select("*", date_id_column().alias("date_id"))
    if sensor_locations is not None:
        loc = sensor_locations.select("sensor_id", F.col("location_id").cast("int").alias("location_id"))
        base = base.join(loc, "sensor_id", "left")
        location = F.col("location_id")
    else:
        location = F.lit(None).cast("int")
    return base.select(
        *(keep or []), F.col("reading_id").cast("bigint").alias("reading_id"), "sensor_id", "date_id",
        location.alias("location_id"), "temperature", "humidity", "temp_anomaly", "humidity_anomaly",
        "anomaly_flag", "data_quality_score", ingestion.alias("ingestion_time"),
    )


def current_registrations(sensors: DataFrame) -> DataFrame:
    """Per sensor_id the current registration: latest creation_date (null
    earliest), ties to the greatest (status, sensor_name, sensor_type, model,
    location_id), nulls lowest. Struct ``max`` compares fields in order with
    nulls lowest, which is exactly that rule."""
    order = ["creation_date", "status", "sensor_name", "sensor_type", "model", "location_id"]
    best = sensors.groupBy("sensor_id").agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_r"))
    return best.select("sensor_id", *[F.col("_r")[c].alias(c) for c in order])


def registration_periods(sensors: DataFrame) -> DataFrame:
    """sensor_id, status and location_id of each registration, which holds from
    ``holds_from`` (null: always) until ``holds_until`` (null: still). Of
    registrations with the same creation_date the current one's rule picks one."""
    order = ["status", "sensor_name", "sensor_type", "model", "location_id"]
    best = sensors.groupBy("sensor_id", "creation_date").agg(F.max(F.struct(*order)).alias("_r"))
    later = Window.partitionBy("sensor_id").orderBy(F.col("creation_date").asc_nulls_first())
    return best.select("sensor_id", F.col("creation_date").alias("holds_from"),
                       F.lead("creation_date").over(later).alias("holds_until"), "_r.status", "_r.location_id")


def registered_in_time(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``registered``, ``status`` and ``location_id`` as the sensor's registration had them at the reading's time.

    A sensor has few registrations, so the join by sensor with its time condition
    makes no more than one row per reading; adaptive execution splits hot sensors.
    """
    p = registration_periods(sensors).withColumnRenamed("sensor_id", "_registered_id")
    holds = ((F.col("sensor_id") == F.col("_registered_id"))
             & (F.col("holds_from").isNull() | (F.col("timestamp") >= F.col("holds_from")))
             & (F.col("holds_until").isNull() | (F.col("timestamp") < F.col("holds_until"))))
    return readings.join(p, holds, "left").select(*readings.columns, F.col("_registered_id").isNotNull().alias("registered"), "status", "location_id")


def locate_in_time(readings: DataFrame, sensors: DataFrame, locations: DataFrame) -> DataFrame:
    """Each reading with the status and place its sensor had at the reading's time."""
    place = ["location_name", "building", "floor", "room"]
    places = locations.groupBy("location_id").agg(F.max(F.struct(*place)).alias("_place"))
    placed = registered_in_time(readings, sensors)
    return placed.join(places, "location_id", "left").select(*placed.columns, *[F.col("_place")[c].alias(c) for c in place])


def _limit_breaches(limits: dict[str, int]) -> Column:
    """Array of the broken ``too_long:<column>`` limits (empty when none)."""
    return F.filter(F.array(*[
        F.when(F.length(F.col(c)) > F.lit(n), F.lit(f"too_long:{c}")) for c, n in limits.items()
    ]), lambda x: x.isNotNull())


def _key_in_range(key: str) -> Column:
    return F.col(key).between(S.INT32_MIN, S.INT32_MAX)


def split_dim_sensor(sensors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dim_sensor, quarantine) from the device registry.

    The current registration of each sensor is loaded when its id fits 32
    bits and its texts fit their columns; otherwise it is quarantined with
    the broken limits, never truncated.
    """
    cur = current_registrations(sensors)
    problems = F.concat(
        F.when(~_key_in_range("sensor_id"), F.array(F.lit("key_out_of_range"))).otherwise(F.array()),
        _limit_breaches(S.DIM_SENSOR_LIMITS),
    )
    checked = cur.select("*", problems.alias("broken"))
    dim = checked.where(F.size("broken") == 0).select(
        F.col("sensor_id").cast("int").alias("sensor_id"), "sensor_name", "sensor_type", "model",
        "status", "creation_date")
    quarantine = checked.where(F.size("broken") > 0).select(
        "sensor_id", "sensor_name", "sensor_type", "model", "status", "creation_date", "location_id",
        F.array_join("broken", ",").alias("broken_limit"))
    return dim, quarantine


def split_dim_location(locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dim_location, quarantine) from the location list. A location_id held
    by more than one row sends all its rows to the quarantine."""
    keys = locations.groupBy("location_id").agg(F.count(F.lit(1)).alias("_n"))
    counted = locations.join(keys, "location_id")
    problems = F.concat(
        F.when(~_key_in_range("location_id"), F.array(F.lit("key_out_of_range"))).otherwise(F.array()),
        F.when(F.col("_n") > 1, F.array(F.lit("duplicate_key"))).otherwise(F.array()),
        _limit_breaches(S.DIM_LOCATION_LIMITS),
    )
    checked = counted.select("*", problems.alias("broken"))
    dim = checked.where(F.size("broken") == 0).select(
        F.col("location_id").cast("int").alias("location_id"), "location_name", "building",
        F.col("floor").cast("int").alias("floor"), "room")
    quarantine = checked.where(F.size("broken") > 0).select(
        *S.DIM_LOCATION_COLUMNS, F.array_join("broken", ",").alias("broken_limit"))
    return dim, quarantine


def constraint_violations(table_name: str, rows: DataFrame, key: str,
                          limits: dict[str, int]) -> DataFrame:
    """Rows that would break a dimension's key or column limits.

    One row per (rule, key_value) with the number of offending rows:
    ``duplicate_key``, ``null_key``, ``too_long:<column>`` and
    ``key_out_of_range``. Each check is a partial aggregation by key.
    """
    k = F.col(key).cast("bigint")
    rules = F.concat(
        F.when(F.col(key).isNull(), F.array(F.lit("null_key"))).otherwise(F.array()),
        F.when(F.col(key).isNotNull() & ~_key_in_range(key), F.array(F.lit("key_out_of_range")))
        .otherwise(F.array()),
        _limit_breaches(limits),
    )
    per_row = (rows.select(k.alias("key_value"), F.explode(rules).alias("rule"))
               .groupBy("rule", "key_value").agg(F.count(F.lit(1)).alias("offending_rows")))
    dups = (rows.where(F.col(key).isNotNull()).groupBy(k.alias("key_value"))
            .agg(F.count(F.lit(1)).alias("offending_rows")).where(F.col("offending_rows") > 1)
            .select(F.lit("duplicate_key").alias("rule"), "key_value", "offending_rows"))
    out = per_row.unionByName(dups)
    return out.select(F.lit(table_name).alias("table_name"), "rule",
                      F.when(F.col("rule") == "null_key", F.lit(None).cast("bigint"))
                      .otherwise(F.col("key_value")).alias("key_value"),
                      F.col("offending_rows").cast("bigint"))


def fk_orphans(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key and key value, the number of fact rows whose non-null
    key has no dimension row. The fact is counted per key first, so only one
    row per distinct key meets the dimension in the anti join."""
    parts = []
    for key, dim in dims.items():
        counts = (fact.where(F.col(key).isNotNull()).groupBy(key)
                  .agg(F.count(F.lit(1)).alias("fact_rows")))
        orphans = counts.join(dim.select(key).distinct(), key, "left_anti")
        parts.append(orphans.select(F.lit(key).alias("fk"), F.col(key).cast("bigint").alias("key_value"),
                                    F.col("fact_rows").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def star_join(fact: DataFrame, dim_sensor: DataFrame, dim_date_: DataFrame,
              dim_location: DataFrame) -> DataFrame:
    """Every fact row with its sensor, date and location attributes; left
    joins keep facts without a dimension row."""
    f = fact.drop("ingestion_time")
    s = dim_sensor.select("sensor_id", "sensor_name", "sensor_type", "model", "status")
    d = dim_date_.select("date_id", "date_value", "day_name")
    loc = dim_location.select("location_id", "location_name", "building", "floor", "room")
    out = f.join(s, "sensor_id", "left").join(d, "date_id", "left").join(loc, "location_id", "left")
    return out.select(
        "reading_id", "sensor_id", "date_id", "location_id", "temperature", "humidity",
        "anomaly_flag", "data_quality_score", "sensor_name", "sensor_type", "model", "status",
        "date_value", "day_name", "location_name", "building", "floor", "room")
