"""Streaming jobs run to completion over the records table.

Each function reads ``sensor_messages`` as a stream, runs the job into a
fresh folder under the shared checkpoint folder until the backlog is
drained, and returns what the job wrote, read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas as S
from sensorlake.operators.warehouse import current_registrations
from sensorlake.plans.alerting import DECODED_CTE, FLAGS_CTE, MESSAGE_FIRST_SQL
from sensorlake.plans.reports import REDELIVERY_DEDUP_SQL
from sensorlake.session import work_dir
from sensorlake.sources import tables
from sensorlake.sources.files import CSV_READ_OPTIONS, read_if_present
from sensorlake.streaming import alert_jobs, jobs, warehouse_jobs
from sensorlake.streaming.sinks import latest_per_key

ALERT_RECORD_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()), T.StructField("sensor_id", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("humidity", T.DoubleType()),
    T.StructField("temp_high", T.IntegerType()), T.StructField("temp_low", T.IntegerType()),
    T.StructField("hum_high", T.IntegerType()), T.StructField("hum_low", T.IntegerType()),
    T.StructField("anomaly_flag", T.StringType()), T.StructField("alert_type", T.StringType()),
    T.StructField("alert_message", T.StringType()), T.StructField("ingestion_time", T.TimestampType()),
])


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV output back; batch-id folders add no column."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(*schema.fieldNames())


def land_raw_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "landing")
    jobs.land_stream(tables.message_stream(spark, folder), out, cp)
    return _read_csv(spark, out, S.READING)


def alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "alert-stream")
    jobs.alert_stream(tables.message_stream(spark, folder), out, cp)
    return _read_csv(spark, out, ALERT_RECORD_SCHEMA)


def fan_out_alerts(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "fan-out")
    jobs.fan_out(tables.message_stream(spark, folder), f"{out}/alerts", f"{out}/alert_log", cp)
    return _read_csv(spark, f"{out}/alerts", ALERT_RECORD_SCHEMA)


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "alert-feed")
    jobs.alert_feed(tables.message_stream(spark, folder), out, cp)
    return spark.read.text(out).select(F.col("value").alias("line"))


def running_stats(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "running-stats")
    jobs.running_stats(tables.message_stream(spark, folder), out, cp)
    return jobs.running_stats_table(out).read(spark)


def stream_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "alert-counts")
    jobs.stream_alert_counts(tables.message_stream(spark, folder), out, cp)
    return latest_per_key(spark, out, "alert_type", ["alert_type", "records"])


def windowed_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "windowed-stats")
    jobs.windowed_sensor_stats(tables.message_stream(spark, folder), out, cp)
    return spark.read.parquet(out)


def stream_curated_readings(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "curated-stream")
    jobs.curated_stream(tables.message_stream(spark, folder), out, cp)
    return read_if_present(spark, out, S.CURATED_BY_DATE).select(*S.CURATED_COLUMNS)


def sensor_current_state(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "current-state")
    jobs.current_state(tables.message_stream(spark, folder), out, cp)
    return jobs.read_current_state(spark, out)


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "dedup-stream")
    jobs.dedup_stream(tables.message_stream(spark, folder), out, cp, partitions=_topic_partitions(spark, folder))
    return jobs.read_deduplicated(spark, out).select(*S.SENSOR_MESSAGES.fieldNames())


def alert_loop_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the alert loop over the backlog, print the closing counts, and
    return the final snapshot."""
    from sensorlake.operators.alerts import alert_summary
    out, cp = _paths(spark, "alert-loop")
    jobs.alert_loop(tables.message_stream(spark, folder), out, cp, idle_seconds=None)
    snapshot = spark.read.parquet(out).select(*S.ALERT_RECORD_COLUMNS)
    alert_summary(snapshot).show()
    return snapshot


def _topic_partitions(spark: SparkSession, folder: str) -> int:
    return tables.sensor_messages(spark, folder).select("topic_partition").distinct().count()


def stream_alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's alert episodes, kept up to date by the stream."""
    out, cp = _paths(spark, "alert-episodes")
    known = _topic_partitions(spark, folder)
    alert_jobs.alert_episodes(tables.message_stream(spark, folder), out, cp, partitions=known)
    return alert_jobs.read_alert_episodes(spark, out, partitions=known)


def device_names(spark: SparkSession, folder: str) -> DataFrame:
    """sensor_id, sensor_name and location_name by each sensor's current registration."""
    places = tables.locations(spark, folder).select("location_id", "location_name")
    return current_registrations(tables.sensors(spark, folder)).join(places, "location_id", "left").select(
        "sensor_id", "sensor_name", "location_name")


def stream_alert_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts to send to people: at most one per sensor and alert type an hour."""
    out, cp = _paths(spark, "alert-notifications")
    alert_jobs.alert_notifications(tables.message_stream(spark, folder), device_names(spark, folder), out, cp,
                                   partitions=_topic_partitions(spark, folder))
    return alert_jobs.read_notifications(spark, out)


def stream_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """The reading fact as loaded from the stream, each reading once and placed where its sensor was."""
    out, cp = _paths(spark, "stream-warehouse")
    warehouse_jobs.load_facts(tables.message_stream(spark, folder), tables.sensors(spark, folder), out, cp,
                              partitions=_topic_partitions(spark, folder))
    return warehouse_jobs.read_facts(spark, out)


# ------------------------------------------------------------------ SQL
# DuckDB statements over the tables (registered as views under their names)
# that state what the jobs above return; tests compare the two.


TIMED_EPISODES_SQL = "WITH " + DECODED_CTE + "," + FLAGS_CTE + """,
punctual AS (SELECT * FROM classified WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
             AND epoch_us(broker_time) - epoch_us(event_time) <= 600000000),
stepped AS (
  SELECT *, CASE WHEN anomaly_flag = lag(anomaly_flag) OVER w AND event_time - lag(event_time) OVER w <= INTERVAL 1 HOUR
                 THEN 0 ELSE 1 END AS step
  FROM punctual WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time, msg_offset)),
numbered AS (SELECT *, sum(step) OVER (PARTITION BY sensor_id ORDER BY event_time, msg_offset) AS run FROM stepped)
SELECT sensor_id, arg_min(msg_offset, (event_time, msg_offset)) AS first_offset,
  min(event_time) AS start_time, max(event_time) AS end_time, CAST(count(*) AS BIGINT) AS readings,
  max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS max_temperature,
  min(CASE WHEN NOT isnan(humidity) THEN humidity END) AS min_humidity,
  epoch_us((SELECT min(t) FROM (SELECT max(broker_time) AS t FROM sensor_messages GROUP BY topic_partition)))
    - epoch_us(max(event_time)) > 4200000000 AS closed
FROM numbered WHERE anomaly_flag = 'ALERT' GROUP BY sensor_id, run"""

# Each step of the recursion takes every pair's next alert after the pause.
SENT_ALERTS_SQL = "WITH RECURSIVE " + DECODED_CTE + "," + FLAGS_CTE + """,
alerts AS MATERIALIZED (
  SELECT sensor_id, alert_type, broker_time, msg_offset, """ + MESSAGE_FIRST_SQL + """ AS alert_message,
    row_number() OVER (PARTITION BY sensor_id, alert_type ORDER BY broker_time, msg_offset) AS place
  FROM classified WHERE anomaly_flag = 'ALERT' AND sensor_id IS NOT NULL),
sent AS (
  SELECT sensor_id, alert_type, broker_time, place, CAST(0 AS BIGINT) AS suppressed FROM alerts WHERE place = 1
  UNION ALL
  SELECT s.sensor_id, s.alert_type, min(a.broker_time), min(a.place), min(a.place) - s.place - 1
  FROM sent s JOIN alerts a ON a.sensor_id = s.sensor_id AND a.alert_type = s.alert_type
    AND a.broker_time >= s.broker_time + INTERVAL 1 HOUR
  GROUP BY s.sensor_id, s.alert_type, s.place),
current AS (
  SELECT * FROM sensors QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY creation_date DESC NULLS LAST,
    status DESC NULLS LAST, sensor_name DESC NULLS LAST, sensor_type DESC NULLS LAST, model DESC NULLS LAST,
    location_id DESC NULLS LAST) = 1)
SELECT a.msg_offset, a.broker_time, a.sensor_id, a.alert_type, a.alert_message, s.suppressed, c.sensor_name, l.location_name
FROM sent s JOIN alerts a USING (sensor_id, alert_type, place) LEFT JOIN current c ON c.sensor_id = a.sensor_id
LEFT JOIN locations l ON l.location_id = c.location_id"""

STREAMED_FACTS_SQL = "WITH " + DECODED_CTE + "," + FLAGS_CTE + ", deduplicated AS (" + REDELIVERY_DEDUP_SQL + """),
periods AS (
  SELECT *, lead(creation_date) OVER (PARTITION BY sensor_id ORDER BY creation_date NULLS FIRST) AS holds_until
  FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, creation_date ORDER BY status DESC NULLS LAST,
      sensor_name DESC NULLS LAST, sensor_type DESC NULLS LAST, model DESC NULLS LAST,
      location_id DESC NULLS LAST) AS rn FROM sensors) WHERE rn = 1),
ranged AS (
  SELECT *, CAST(temperature < 0 OR temperature > 40 AS INTEGER) AS temp_anomaly, CAST(humidity < 10 OR humidity > 90 AS INTEGER) AS humidity_anomaly
  FROM classified WHERE msg_offset IN (SELECT msg_offset FROM deduplicated) AND sensor_id IS NOT NULL AND event_time IS NOT NULL
    AND temperature IS NOT NULL AND NOT isnan(temperature) AND humidity IS NOT NULL AND NOT isnan(humidity))
SELECT r.msg_offset AS reading_id, r.sensor_id, CAST(strftime(event_time, '%Y%m%d') AS INTEGER) AS date_id,
  TRY_CAST(p.location_id AS INTEGER) AS location_id, temperature, humidity, temp_anomaly, humidity_anomaly,
  CASE WHEN temp_anomaly + humidity_anomaly > 0 THEN 'Anomaly' ELSE 'Normal' END AS anomaly_flag,
  CAST(100 - 50 * (temp_anomaly + humidity_anomaly) AS INTEGER) AS data_quality_score
FROM ranged r LEFT JOIN periods p ON p.sensor_id = r.sensor_id AND (p.creation_date IS NULL OR r.event_time >= p.creation_date)
  AND (p.holds_until IS NULL OR r.event_time < p.holds_until)"""
