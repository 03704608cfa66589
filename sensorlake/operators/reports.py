"""Aggregate reports over alert records and decoded broker records.

Every report is a grouped aggregation, which Spark runs as a partial
aggregate before the shuffle and a final one after it, so a hot sensor
costs one partial row per partition rather than a skewed task. Ordered
per-sensor logic (alert episodes) uses range-sorted positions instead of a
per-sensor window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import rules as R
from sensorlake.operators.sequence import dense_positions, lagged_values

ALERT_TYPES = [r.alert_type for r in R.RULES]


def _finite(c: str) -> Column:
    return F.when(~F.isnan(c), F.col(c))


def measure_stats(prefix_order: str = "avg_min_max") -> list[Column]:
    """Count, mean, min and max of both measures over non-null, non-NaN values."""
    t, h = _finite("temperature"), _finite("humidity")
    if prefix_order == "avg_max_min":
        return [F.avg(t).alias("avg_temperature"), F.max(t).alias("max_temperature"),
                F.min(t).alias("min_temperature"), F.avg(h).alias("avg_humidity"),
                F.max(h).alias("max_humidity"), F.min(h).alias("min_humidity")]
    return [F.avg(t).alias("avg_temperature"), F.min(t).alias("min_temperature"),
            F.max(t).alias("max_temperature"), F.avg(h).alias("avg_humidity"),
            F.min(h).alias("min_humidity"), F.max(h).alias("max_humidity")]


def hourly_sensor_stats(records: DataFrame) -> DataFrame:
    """Per sensor and clock hour of device time: count and measure statistics.
    Late records count like any other."""
    r = records.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    g = r.groupBy("sensor_id", F.date_trunc("hour", "event_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"), *measure_stats())
    return g.select("sensor_id", "window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "records", "avg_temperature", "min_temperature", "max_temperature",
                    "avg_humidity", "min_humidity", "max_humidity")


def daily_alert_trend(records: DataFrame) -> DataFrame:
    """Records per device day and alert type, and their share of the day."""
    g = records.groupBy(F.to_date("event_time").alias("event_date"), "alert_type").agg(
        F.count(F.lit(1)).alias("records"))
    day = Window.partitionBy("event_date")
    return g.select("event_date", "alert_type", "records",
                    (F.col("records") / F.sum("records").over(day)).alias("share"))


def alert_type_pivot(records: DataFrame) -> DataFrame:
    """One row per sensor, one count column per alert type, and the total.

    Conditional counts in one aggregation (no pivot discovery job)."""
    names = {R.NORMAL_TYPE: "normal", "HIGH_TEMP": "high_temp", "LOW_TEMP": "low_temp",
             "HIGH_HUMIDITY": "high_humidity", "LOW_HUMIDITY": "low_humidity"}
    g = records.groupBy("sensor_id").agg(
        *[F.count_if(F.col("alert_type") == t).alias(n) for t, n in names.items()],
        F.count(F.lit(1)).alias("total"))
    return g.select("sensor_id", *names.values(), "total")


def top_alerting_sensors(records: DataFrame, k: int = 10) -> DataFrame:
    """The k sensors with the most ALERT records; ties to the smaller id.

    Counts are aggregated per sensor first; the top-k is then a bounded
    ``orderBy().limit(k)``, which Spark runs as a per-partition top-k."""
    g = records.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.count_if(F.col("anomaly_flag") == R.STATUS_ALERT).alias("alerts"),
        F.count(F.lit(1)).alias("records"))
    top = g.orderBy(F.desc("alerts"), F.asc("sensor_id")).limit(k)
    ranked = top.select("*", F.row_number().over(
        Window.orderBy(F.desc("alerts"), F.asc("sensor_id"))).alias("rank"))
    return ranked.select(F.col("rank").cast("int"), "sensor_id", "alerts", "records",
                         (F.col("alerts") / F.col("records")).alias("alert_rate"))


def alert_episodes(records: DataFrame) -> DataFrame:
    """Maximal runs of consecutive ALERT records per sensor, in
    (event_time, msg_offset) order, with start, end, length and extremes.

    Gaps and islands without a per-sensor window: every row gets its
    position in (sensor_id, event_time, msg_offset) order, every ALERT row
    its position among ALERT rows in the same order; within a run both rise
    together, so their difference names the run. Both positions come from
    range sorts, so a hot sensor is spread over many tasks.
    """
    r = records.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "sensor_id", "event_time", "msg_offset", "temperature", "humidity",
        (F.col("anomaly_flag") == R.STATUS_ALERT).alias("_alert"))
    all_pos = dense_positions(r, ["sensor_id", "event_time", "msg_offset"], name="_p_all")
    alerts = all_pos.where("_alert").drop("_alert")
    alert_pos = dense_positions(alerts, ["_p_all"], name="_p_alert")
    runs = alert_pos.select("*", (F.col("_p_all") - F.col("_p_alert")).alias("_run"))
    g = runs.groupBy("sensor_id", "_run").agg(
        F.min(F.struct("_p_all", "msg_offset", "event_time")).alias("_first"),
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("readings"),
        F.max(_finite("temperature")).alias("max_temperature"),
        F.min(_finite("humidity")).alias("min_humidity"))
    return g.select("sensor_id", F.col("_first")["msg_offset"].alias("first_offset"),
                    F.col("_first")["event_time"].alias("start_time"), "end_time", "readings",
                    "max_temperature", "min_humidity")


def sensor_health_report(decoded: DataFrame, registry: DataFrame,
                         late_after: int = R.LATE_AFTER_SECONDS) -> DataFrame:
    """Per sensor seen on the topic: volume, incomplete and late records,
    first and last broker time, largest lag, and registration.

    The registry is reduced to its distinct ids before the join."""
    lag_us = F.unix_micros("broker_time") - F.unix_micros("event_time")
    incomplete = (F.col("temperature").isNull() | F.isnan("temperature") | F.col("humidity").isNull()
                  | F.isnan("humidity") | F.col("event_time").isNull())
    g = decoded.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(incomplete).alias("incomplete"),
        F.count_if(lag_us > F.lit(late_after * 1_000_000)).alias("late"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
        F.max(lag_us).alias("_max_lag_us"))
    ids = registry.select(F.col("sensor_id").alias("_rid")).distinct()
    joined = g.join(ids, g["sensor_id"] == ids["_rid"], "left")
    return joined.select(
        "sensor_id", "records", "incomplete", "late", "first_seen", "last_seen",
        (F.col("_max_lag_us") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
        F.col("_rid").isNotNull().alias("registered"))


def late_arrival_report(timed: DataFrame) -> DataFrame:
    """Per broker day: records by lag band (on time, late, very late, untimed)."""
    lag = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    g = timed.groupBy(F.to_date("broker_time").alias("broker_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("event_time").isNull()).alias("untimed"),
        F.count_if(lag <= R.LATE_AFTER_SECONDS).alias("on_time"),
        F.count_if((lag > R.LATE_AFTER_SECONDS) & (lag <= R.VERY_LATE_AFTER_SECONDS)).alias("late"),
        F.count_if(lag > R.VERY_LATE_AFTER_SECONDS).alias("very_late"),
        F.max(lag).alias("_max_lag"))
    return g.select("broker_date", "records", "untimed", "on_time", "late", "very_late",
                    F.col("_max_lag").cast("bigint").alias("max_lag_seconds"))


def approx_distinct_sensors_per_day(timed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per device day: exact record count and a HyperLogLog++ estimate of
    distinct sensors (relative standard deviation ``rsd``). The sketch is
    merged across partitions, so memory stays constant per day."""
    r = timed.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    return r.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("sensor_id", rsd).alias("distinct_sensors"))


def approx_temperature_percentiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sensor: exact count and p50, p95, p99 of temperature from a
    mergeable quantile summary with rank error at most n / ``accuracy``."""
    r = decoded.where(F.col("sensor_id").isNotNull() & F.col("temperature").isNotNull()
                      & ~F.isnan("temperature"))
    g = r.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temperature", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return g.select("sensor_id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"))


def broker_lag_percentiles(timed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per broker day: count of timed records and p50, p90, p99 of the lag
    from device time to broker time, in seconds."""
    lag = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    r = timed.where(F.col("event_time").isNotNull())
    g = r.groupBy(F.to_date("broker_time").alias("broker_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("broker_date", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def frequent_sensors(decoded: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sensors holding at least ``min_share`` of all records with a sensor id.

    Counts are exact (a partial aggregation per sensor); the total is a
    scalar subquery over the same counts, so no row reaches the driver."""
    counts = decoded.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records")).scalar()
    return counts.where(F.col("records") >= total * F.lit(min_share)).select(
        "sensor_id", "records", (F.col("records") / total).alias("share"))


def sensor_silences(timed: DataFrame, min_gap_seconds: int = 3600) -> DataFrame:
    """Per sensor, every silence longer than ``min_gap_seconds`` between
    consecutive device times: the reading before it, the one after it and
    the gap. Records are ordered by (event_time, msg_offset) within each
    sensor; positions come from a range sort and the previous record from a
    block of positions, so a hot sensor is not one task."""
    r = timed.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "sensor_id", "event_time", "msg_offset")
    pos = dense_positions(r, ["sensor_id", "event_time", "msg_offset"], name="_pos")
    with_prev = lagged_values(pos, "_pos", "sensor_id", ["event_time", "msg_offset"], 1)
    gap = F.unix_micros("event_time") - F.unix_micros("event_time_lag_1")
    out = with_prev.where(gap > F.lit(min_gap_seconds * 1_000_000))
    return out.select("sensor_id", F.col("event_time_lag_1").alias("silent_from"),
                      F.col("event_time").alias("heard_again"),
                      F.col("msg_offset").alias("msg_offset"),
                      (gap / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"))


def daily_issue_trend(decoded_with_time: DataFrame) -> DataFrame:
    """Per broker day and payload issue, the records with that issue and
    their share of the day's records; zero counts included. Issues are
    those of ``payload_validation_report``."""
    from sensorlake.operators.quality import ISSUES, issue_columns
    flagged = decoded_with_time.select(F.to_date("broker_time").alias("broker_date"),
                                       *issue_columns(decoded_with_time))
    counts = flagged.groupBy("broker_date").agg(
        F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(i)).alias(i) for i in ISSUES])
    stacked = counts.select("broker_date", "_total", F.expr("stack({n}, {pairs}) as (issue, records)".format(
        n=len(ISSUES), pairs=", ".join(f"'{i}', `{i}`" for i in ISSUES))))
    return stacked.select("broker_date", "issue", F.col("records").cast("bigint"),
                          (F.col("records") / F.col("_total")).alias("share"))


def sensor_drift_report(timed: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Per sensor and device day, mean temperature and humidity beside the
    mean over the sensor's previous ``baseline_days`` days, and the drift
    between them, to catch calibration drift.

    Readings are first reduced to one row per sensor and day (sums and
    counts of finite values); the trailing baseline is a range window over
    those daily rows, so the window never sees raw readings and a hot
    sensor contributes one row per day.
    """
    t, h = _finite("temperature"), _finite("humidity")
    daily = timed.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()).groupBy(
        "sensor_id", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(t).alias("_t_sum"), F.count(t).alias("_t_n"),
        F.sum(h).alias("_h_sum"), F.count(h).alias("_h_n"))
    day_no = F.unix_date("event_date")
    trailing = (Window.partitionBy("sensor_id").orderBy(day_no)
                .rangeBetween(-baseline_days, -1))
    base_t = F.sum("_t_sum").over(trailing) / F.sum("_t_n").over(trailing)
    base_h = F.sum("_h_sum").over(trailing) / F.sum("_h_n").over(trailing)
    out = daily.select(
        "sensor_id", "event_date", "records",
        (F.col("_t_sum") / F.col("_t_n")).alias("avg_temperature"), base_t.alias("baseline_temperature"),
        (F.col("_h_sum") / F.col("_h_n")).alias("avg_humidity"), base_h.alias("baseline_humidity"))
    return out.select("*", (F.col("avg_temperature") - F.col("baseline_temperature")).alias("temperature_drift"),
                      (F.col("avg_humidity") - F.col("baseline_humidity")).alias("humidity_drift"))
