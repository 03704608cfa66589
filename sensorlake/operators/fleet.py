"""Comparisons across the fleet: firmware versions, sensors of one floor, registry and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import rules as R


def firmware_quality(records: DataFrame) -> DataFrame:
    """Per firmware version: sensors, records, and those that are incomplete or alerts.

    ``records`` has sensor_id, broker_time, msg_offset, event_time, the measures, anomaly_flag
    and ``fw``, which few records name. A record belongs to the version that its sensor named
    last, in this record or before it (by broker_time and msg_offset), or to null.

    The last version is first carried on within each sensor's clock hour, so that a sensor with
    very many records spreads over many tasks. What an hour ends with is carried on between the
    few rows that each hour adds up to.
    """
    known = records.where(F.col("sensor_id").isNotNull())
    hour = F.date_trunc("hour", "broker_time")
    before = Window.partitionBy("sensor_id", "hour").orderBy("broker_time", "msg_offset").rowsBetween(Window.unboundedPreceding, 0)
    missing = [F.col(c).isNull() | F.isnan(c) for c in ("temperature", "humidity")]
    named = known.select("*", hour.alias("hour")).select(
        "sensor_id", "hour", F.last("fw", ignorenulls=True).over(before).alias("fw"), F.struct("broker_time", "msg_offset").alias("at"),
        (missing[0] | missing[1] | F.col("event_time").isNull()).alias("incomplete"), (F.col("anomaly_flag") == R.STATUS_ALERT).alias("alert"))
    hours = named.groupBy("sensor_id", "hour", "fw").agg(F.max("at").alias("at"), F.count(F.lit(1)).alias("records"),
                                                         F.count_if("incomplete").alias("incomplete"), F.count_if("alert").alias("alerts"))
    earlier = Window.partitionBy("sensor_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counts = ["records", "incomplete", "alerts"]
    per_sensor = hours.select("sensor_id", F.last("fw", ignorenulls=True).over(earlier).alias("firmware"), *counts).groupBy(
        "firmware", "sensor_id").agg(*[F.sum(c).alias(c) for c in counts])
    return per_sensor.groupBy("firmware").agg(F.count(F.lit(1)).alias("sensors"), *[F.sum(c).alias(c) for c in counts])


def floor_peer_gaps(hourly: DataFrame, floors: DataFrame, least_peers: int = 2) -> DataFrame:
    """How far each sensor's hourly means lie from the median of the other sensors on its floor,
    on average over the hours in which at least ``least_peers`` of them reported.

    ``hourly`` has sensor_id, hour_start, avg_temperature and avg_humidity, ``floors`` has
    sensor_id, building and floor. No pairs of sensors are formed: without its own value, a
    sensor's median is one or two of the three values in the middle of the sorted list of all.
    """
    group = ["building", "floor", "hour_start"]
    all_of, rows = Window.partitionBy(*group), hourly.join(floors, "sensor_id")
    rows = rows.select("*", F.count(F.lit(1)).over(all_of).alias("n")).where(F.col("n") > least_peers)
    half = F.floor(F.col("n") / 2)
    for measure in ("temperature", "humidity"):
        value = f"avg_{measure}"
        rows = rows.withColumn("place", F.row_number().over(all_of.orderBy(value, "sensor_id")))
        below, middle, above = (F.max(F.when(F.col("place") == half + k, F.col(value))).over(all_of) for k in (0, 1, 2))
        # With an even number in all, one value is in the middle of the others; else two are.
        others = F.when(F.col("n") % 2 == 0, F.when(F.col("place") <= half, middle).otherwise(below)).otherwise(
            (F.when(F.col("place") <= half, middle).otherwise(below) + F.when(F.col("place") <= half + 1, above).otherwise(middle)) / 2)
        rows = rows.withColumn(f"{measure}_gap", F.col(value) - others)
    return rows.groupBy("sensor_id", "building", "floor").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("temperature_gap").alias("temperature_gap"), F.avg("humidity_gap").alias("humidity_gap"))


def registry_findings(records: DataFrame, registrations: DataFrame, live_seconds: int = 86_400) -> DataFrame:
    """Devices whose registration and traffic disagree: sensor_id, finding, status and last_seen.

    A device is live if its last record is at most ``live_seconds`` older than the newest of all.
    ``unregistered`` devices send without a registration, ``should_be_silent`` ones are live though
    inactive or retired, and ``silent`` ones are active but not live. ``records`` has sensor_id and
    broker_time, ``registrations`` one row per sensor_id with its status.
    """
    seen = records.groupBy(F.col("sensor_id").cast("long").alias("sensor_id")).agg(F.max("broker_time").alias("last_seen"))
    newest = records.agg(F.max("broker_time")).scalar()
    known = registrations.select("sensor_id", "status", F.lit(True).alias("registered"))
    live = F.coalesce(F.unix_micros(newest) - F.unix_micros("last_seen") <= live_seconds * 1_000_000, F.lit(False))
    status = F.lower(F.trim("status"))
    finding = (F.when(F.col("registered").isNull(), "unregistered").when(live & status.isin("inactive", "retired"), "should_be_silent")
               .when(~live & (status == "active"), "silent"))
    both = seen.where(F.col("sensor_id").isNotNull()).join(known, "sensor_id", "full")
    return both.select("sensor_id", finding.alias("finding"), "status", "last_seen").where(F.col("finding").isNotNull())


def floor_alert_peaks(records: DataFrame, floors: DataFrame, longest_seconds: int = 3600) -> DataFrame:
    """Per floor and date, how many sensors were in alert, the most at once, and the first moment of that.

    An alert lasts until the sensor's next record, but no longer than ``longest_seconds``.
    ``records`` has sensor_id, event_time (whole seconds), msg_offset and anomaly_flag, ``floors``
    has sensor_id, building and floor.

    Records are put in order within cells of the longest duration, so a sensor with very many
    records spreads over many tasks: what ends an alert lies in its own cell or the next. A floor's
    day has one row for each second at most when alerts are added up.
    """
    known = records.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "sensor_id", F.unix_seconds("event_time").alias("start"), "msg_offset", (F.col("anomaly_flag") == R.STATUS_ALERT).alias("alert"))
    known = known.select("*", F.floor(F.col("start") / longest_seconds).alias("cell"))
    order = Window.partitionBy("sensor_id", "cell").orderBy("start", "msg_offset")
    following = known.groupBy("sensor_id", (F.col("cell") - 1).alias("cell")).agg(F.min("start").alias("after_cell"))
    alerts = known.select("*", F.lead("start").over(order).alias("next")).where("alert").join(following, ["sensor_id", "cell"], "left")
    end = F.least(F.coalesce("next", "after_cell"), F.col("start") + longest_seconds)  # least skips nulls
    lasting = alerts.select("sensor_id", "start", end.alias("end")).where(F.col("end") > F.col("start")).join(floors, "sensor_id")

    day = 86_400
    days = F.sequence(F.floor(F.col("start") / day), F.floor((F.col("end") - 1) / day))
    pieces = lasting.select("*", F.explode(days).alias("day")).select(
        "building", "floor", "day", "sensor_id", F.greatest("start", F.col("day") * day).alias("start"),
        F.least("end", (F.col("day") + 1) * day).alias("end"))
    floor_day = ["building", "floor", "day"]
    turns = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    changes = pieces.select(*floor_day, turns).groupBy(*floor_day, "at").agg(F.sum("change").alias("change"))
    at_once = changes.select("*", F.sum("change").over(Window.partitionBy(*floor_day).orderBy("at")).alias("n"))
    peaks = at_once.groupBy(*floor_day).agg(F.min(F.struct((-F.col("n")).alias("n"), "at")).alias("peak"))
    counts = pieces.select(*floor_day, "sensor_id").distinct().groupBy(*floor_day).agg(F.count(F.lit(1)).alias("sensors"))
    return peaks.join(counts, floor_day).select(
        "building", "floor", F.date_from_unix_date(F.col("day").cast("int")).alias("event_date"), "sensors",
        (-F.col("peak.n")).alias("peak_sensors"), F.timestamp_seconds("peak.at").alias("peak_time"))
