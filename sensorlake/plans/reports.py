"""Report jobs over broker records: statistics, trends, data quality,
lateness, sketches and redelivery handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.text_casts import parse_time
from sensorlake.operators import alerts as A
from sensorlake.operators import decode as D
from sensorlake.operators import fleet as FL
from sensorlake.operators import quality as Q
from sensorlake.operators import reports as RP
from sensorlake.operators.warehouse import current_registrations
from sensorlake.plans.alerting import DECODED_CTE, FLAGS_CTE, STRICT_TIME_SQL, records
from sensorlake.plans.curation import CURATED_CTE, hourly_resample
from sensorlake.sources import tables


def timed(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records with broker_time and the strictly parsed event_time."""
    msgs = tables.sensor_messages(spark, folder).select("msg_offset", "broker_time", "payload")
    dec = D.decode_readings(msgs, keep=["msg_offset", "broker_time"])
    return dec.select("*", parse_time(F.col("timestamp")).alias("event_time"))


def hourly_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    return RP.hourly_sensor_stats(timed(spark, folder))


def daily_alert_trend(spark: SparkSession, folder: str) -> DataFrame:
    return RP.daily_alert_trend(records(spark, folder).select("event_time", "alert_type"))


def alert_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return RP.alert_type_pivot(records(spark, folder).select("sensor_id", "alert_type"))


def top_alerting_sensors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return RP.top_alerting_sensors(records(spark, folder).select("sensor_id", "anomaly_flag"), k)


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return RP.alert_episodes(records(spark, folder, keep=["msg_offset"]))


def sensor_health_report(spark: SparkSession, folder: str) -> DataFrame:
    return RP.sensor_health_report(timed(spark, folder), tables.sensors(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return RP.late_arrival_report(timed(spark, folder))


def approx_distinct_sensors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return RP.approx_distinct_sensors_per_day(timed(spark, folder))


def approx_temperature_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return RP.approx_temperature_percentiles(timed(spark, folder))


def broker_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return RP.broker_lag_percentiles(timed(spark, folder))


def frequent_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return RP.frequent_sensors(timed(spark, folder))


def _decoded_with_payload(spark: SparkSession, folder: str) -> DataFrame:
    msgs = tables.sensor_messages(spark, folder).select("msg_offset", "payload")
    return D.decode_readings(msgs, keep=["msg_offset", "payload"], with_object_flag=True)


def payload_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.payload_validation_report(_decoded_with_payload(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Split records into usable readings and a quarantine in one pass and
    return the quarantine. Both sides are written as partitions of one
    table (``side=readings`` and ``side=quarantine``), so the records are
    read and decoded once."""
    from sensorlake.session import work_dir
    root = work_dir(spark, "quarantine")
    split = Q.split_table(_decoded_with_payload(spark, folder))
    split.write.partitionBy("side").parquet(root)
    _, quarantine = Q.read_split(spark, root, split.schema)
    return quarantine


def sensor_silences(spark: SparkSession, folder: str, min_gap_seconds: int = 3600) -> DataFrame:
    """Silences of more than ``min_gap_seconds`` in each sensor's device time."""
    return RP.sensor_silences(timed(spark, folder), min_gap_seconds)


def sensor_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily means per sensor against their trailing 7-day baseline."""
    return RP.sensor_drift_report(timed(spark, folder))


def daily_issue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each payload issue per broker day."""
    msgs = tables.sensor_messages(spark, folder).select("msg_offset", "broker_time", "payload")
    dec = D.decode_readings(msgs, keep=["msg_offset", "broker_time", "payload"], with_object_flag=True)
    return RP.daily_issue_trend(dec)


def dedup_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    return Q.drop_redeliveries(tables.sensor_messages(spark, folder))


def firmware_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Incomplete records and alerts per firmware version, to find a faulty release."""
    keep = ["msg_offset", "broker_time"]
    dec = D.decode_readings(tables.sensor_messages(spark, folder).select(*keep, "payload"), keep=keep, more=["fw"])
    timed_records = dec.select("*", parse_time(F.col("timestamp")).alias("event_time"))
    return FL.firmware_quality(A.alert_status(A.threshold_flags(timed_records)))


def sensor_floors(spark: SparkSession, folder: str) -> DataFrame:
    """sensor_id, building and floor by each sensor's current registration; sensors without a floor have no row."""
    floors = tables.locations(spark, folder).where("building IS NOT NULL AND floor IS NOT NULL").select("location_id", "building", "floor")
    return current_registrations(tables.sensors(spark, folder)).join(floors, "location_id").select("sensor_id", "building", "floor")


def compare_floor_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's distance from the others on its floor, to tell faulty devices from hot rooms."""
    return FL.floor_peer_gaps(hourly_resample(spark, folder), sensor_floors(spark, folder))


def floor_alert_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """When the most sensors of a floor were in alert at once, to tell trouble in the building from faulty devices."""
    return FL.floor_alert_peaks(records(spark, folder, keep=["msg_offset"]), sensor_floors(spark, folder))


def audit_device_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Devices to correct in the registry, or to visit."""
    dec = D.decode_readings(tables.sensor_messages(spark, folder).select("broker_time", "payload"), keep=["broker_time"])
    return FL.registry_findings(dec, current_registrations(tables.sensors(spark, folder)))


# ------------------------------------------------------------------ SQL
# DuckDB statements over the tables (registered as views under their names)
# that state what the jobs above return; tests compare the two.


TIMED_CTE = DECODED_CTE + """,
timed AS (SELECT *, """ + STRICT_TIME_SQL.format(x='"timestamp"') + """ AS event_time,
  epoch_us(broker_time) - epoch_us(""" + STRICT_TIME_SQL.format(x='"timestamp"') + """) AS lag_us
  FROM decoded)"""


def _finite(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


HOURLY_SENSOR_STATS_SQL = "WITH " + TIMED_CTE + f"""
SELECT sensor_id, date_trunc('hour', event_time) AS window_start,
  date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS BIGINT) AS records,
  avg({_finite('temperature')}) AS avg_temperature, min({_finite('temperature')}) AS min_temperature,
  max({_finite('temperature')}) AS max_temperature, avg({_finite('humidity')}) AS avg_humidity,
  min({_finite('humidity')}) AS min_humidity, max({_finite('humidity')}) AS max_humidity
FROM timed WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY sensor_id, date_trunc('hour', event_time)"""

DAILY_ALERT_TREND_SQL = "WITH " + DECODED_CTE + "," + FLAGS_CTE + """
SELECT event_date, alert_type, records, records / sum(records) OVER (PARTITION BY event_date) AS share
FROM (SELECT CAST(event_time AS DATE) AS event_date, alert_type, CAST(count(*) AS BIGINT) AS records
      FROM classified GROUP BY ALL)"""

ALERT_TYPE_PIVOT_SQL = "WITH " + DECODED_CTE + "," + FLAGS_CTE + """
SELECT sensor_id,
  CAST(count(*) FILTER (WHERE alert_type = 'NORMAL') AS BIGINT) AS normal,
  CAST(count(*) FILTER (WHERE alert_type = 'HIGH_TEMP') AS BIGINT) AS high_temp,
  CAST(count(*) FILTER (WHERE alert_type = 'LOW_TEMP') AS BIGINT) AS low_temp,
  CAST(count(*) FILTER (WHERE alert_type = 'HIGH_HUMIDITY') AS BIGINT) AS high_humidity,
  CAST(count(*) FILTER (WHERE alert_type = 'LOW_HUMIDITY') AS BIGINT) AS low_humidity,
  CAST(count(*) AS BIGINT) AS total
FROM classified GROUP BY sensor_id"""

TOP_ALERTING_SENSORS_SQL = "WITH " + DECODED_CTE + "," + FLAGS_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, sensor_id, alerts, records, alerts / records AS alert_rate
FROM (SELECT *, row_number() OVER (ORDER BY alerts DESC, sensor_id) AS rank
      FROM (SELECT sensor_id, CAST(count(*) FILTER (WHERE anomaly_flag = 'ALERT') AS BIGINT) AS alerts,
                   CAST(count(*) AS BIGINT) AS records
            FROM classified WHERE sensor_id IS NOT NULL GROUP BY sensor_id))
WHERE rank <= 10"""

ALERT_EPISODES_SQL = "WITH " + DECODED_CTE + "," + FLAGS_CTE + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, msg_offset)
          - row_number() OVER (PARTITION BY sensor_id, anomaly_flag ORDER BY event_time, msg_offset) AS run
  FROM classified WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT sensor_id, arg_min(msg_offset, (event_time, msg_offset)) AS first_offset,
  min(event_time) AS start_time, max(event_time) AS end_time, CAST(count(*) AS BIGINT) AS readings,
  max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS max_temperature,
  min(CASE WHEN NOT isnan(humidity) THEN humidity END) AS min_humidity
FROM ordered WHERE anomaly_flag = 'ALERT' GROUP BY sensor_id, run"""

SENSOR_HEALTH_SQL = "WITH " + TIMED_CTE + """
SELECT sensor_id, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature) OR humidity IS NULL OR isnan(humidity)
                        OR event_time IS NULL) AS BIGINT) AS incomplete,
  CAST(count(*) FILTER (WHERE lag_us > 600000000) AS BIGINT) AS late,
  min(broker_time) AS first_seen, max(broker_time) AS last_seen,
  CAST(trunc(max(lag_us) / 1000000.0) AS BIGINT) AS max_lag_seconds,
  sensor_id IN (SELECT sensor_id FROM sensors) AS registered
FROM timed WHERE sensor_id IS NOT NULL GROUP BY sensor_id"""

LATE_ARRIVALS_SQL = "WITH " + TIMED_CTE + """
SELECT CAST(broker_time AS DATE) AS broker_date, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE event_time IS NULL) AS BIGINT) AS untimed,
  CAST(count(*) FILTER (WHERE lag_us <= 600000000) AS BIGINT) AS on_time,
  CAST(count(*) FILTER (WHERE lag_us > 600000000 AND lag_us <= 86400000000) AS BIGINT) AS late,
  CAST(count(*) FILTER (WHERE lag_us > 86400000000) AS BIGINT) AS very_late,
  CAST(trunc(max(lag_us) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM timed GROUP BY CAST(broker_time AS DATE)"""

_LANDING_TIME = STRICT_TIME_SQL.format(x='trim("timestamp")')

PAYLOAD_ISSUES_SQL = "WITH " + DECODED_CTE + f""",
issues AS (
  SELECT payload IS NULL AS null_payload, payload IS NOT NULL AND NOT is_object AS not_object,
    is_object AND sensor_id IS NULL AS no_sensor_id, is_object AND temperature IS NULL AS no_temperature,
    is_object AND humidity IS NULL AS no_humidity, is_object AND "timestamp" IS NULL AS no_timestamp,
    is_object AND (COALESCE(isnan(temperature), false) OR COALESCE(isnan(humidity), false)) AS nan_measure,
    is_object AND "timestamp" IS NOT NULL AND {_LANDING_TIME} IS NULL AS bad_time
  FROM decoded
),
counted AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE null_payload) AS null_payload,
    count(*) FILTER (WHERE not_object) AS not_object, count(*) FILTER (WHERE no_sensor_id) AS no_sensor_id,
    count(*) FILTER (WHERE no_temperature) AS no_temperature, count(*) FILTER (WHERE no_humidity) AS no_humidity,
    count(*) FILTER (WHERE no_timestamp) AS no_timestamp, count(*) FILTER (WHERE nan_measure) AS nan_measure,
    count(*) FILTER (WHERE bad_time) AS bad_time,
    count(*) FILTER (WHERE NOT (null_payload OR not_object OR no_sensor_id OR no_temperature OR no_humidity
                                OR no_timestamp OR nan_measure OR bad_time)) AS valid
  FROM issues
)
SELECT issue, CAST(records AS BIGINT) AS records, CASE WHEN total > 0 THEN records / total ELSE 0.0 END AS share
FROM (UNPIVOT counted ON null_payload, not_object, no_sensor_id, no_temperature, no_humidity, no_timestamp,
      nan_measure, bad_time, valid INTO NAME issue VALUE records)"""

QUARANTINE_SQL = "WITH " + DECODED_CTE + f"""
SELECT msg_offset, payload, reason FROM (
  SELECT msg_offset, payload,
    CASE WHEN payload IS NULL THEN 'null_payload' WHEN NOT is_object THEN 'not_object'
         WHEN sensor_id IS NULL THEN 'no_sensor_id'
         WHEN temperature IS NULL OR isnan(temperature) THEN 'no_temperature'
         WHEN humidity IS NULL OR isnan(humidity) THEN 'no_humidity'
         WHEN {_LANDING_TIME} IS NULL THEN 'bad_time' END AS reason
  FROM decoded) WHERE reason IS NOT NULL"""

REDELIVERY_DEDUP_SQL = """
SELECT msg_offset, topic_partition, broker_time, payload FROM (
  SELECT *, lag(broker_time) OVER (PARTITION BY payload ORDER BY broker_time, msg_offset) AS prev
  FROM sensor_messages WHERE payload IS NOT NULL)
WHERE prev IS NULL OR epoch_us(broker_time) - epoch_us(prev) > 600000000
UNION ALL
SELECT msg_offset, topic_partition, broker_time, payload FROM sensor_messages WHERE payload IS NULL"""

FREQUENT_SENSORS_SQL = "WITH " + DECODED_CTE + """
SELECT sensor_id, records, records / sum(records) OVER () AS share FROM (
  SELECT sensor_id, CAST(count(*) AS BIGINT) AS records FROM decoded WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
QUALIFY records >= 0.01 * sum(records) OVER ()"""

SENSOR_SILENCES_SQL = "WITH " + TIMED_CTE + """
SELECT sensor_id, silent_from, heard_again, msg_offset,
  CAST(trunc((epoch_us(heard_again) - epoch_us(silent_from)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM (SELECT sensor_id, msg_offset, event_time AS heard_again,
        lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time, msg_offset) AS silent_from
      FROM timed WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL)
WHERE epoch_us(heard_again) - epoch_us(silent_from) > 3600000000"""

DAILY_ISSUE_TREND_SQL = "WITH " + DECODED_CTE + f""",
issues AS (
  SELECT CAST(broker_time AS DATE) AS broker_date,
    payload IS NULL AS null_payload, payload IS NOT NULL AND NOT is_object AS not_object,
    is_object AND sensor_id IS NULL AS no_sensor_id, is_object AND temperature IS NULL AS no_temperature,
    is_object AND humidity IS NULL AS no_humidity, is_object AND "timestamp" IS NULL AS no_timestamp,
    is_object AND (COALESCE(isnan(temperature), false) OR COALESCE(isnan(humidity), false)) AS nan_measure,
    is_object AND "timestamp" IS NOT NULL AND {_LANDING_TIME} IS NULL AS bad_time
  FROM decoded
),
counted AS (
  SELECT broker_date, count(*) AS total, count(*) FILTER (WHERE null_payload) AS null_payload,
    count(*) FILTER (WHERE not_object) AS not_object, count(*) FILTER (WHERE no_sensor_id) AS no_sensor_id,
    count(*) FILTER (WHERE no_temperature) AS no_temperature, count(*) FILTER (WHERE no_humidity) AS no_humidity,
    count(*) FILTER (WHERE no_timestamp) AS no_timestamp, count(*) FILTER (WHERE nan_measure) AS nan_measure,
    count(*) FILTER (WHERE bad_time) AS bad_time,
    count(*) FILTER (WHERE NOT (null_payload OR not_object OR no_sensor_id OR no_temperature OR no_humidity
                                OR no_timestamp OR nan_measure OR bad_time)) AS valid
  FROM issues GROUP BY broker_date
)
SELECT broker_date, issue, CAST(records AS BIGINT) AS records, records / total AS share
FROM (UNPIVOT counted ON null_payload, not_object, no_sensor_id, no_temperature, no_humidity, no_timestamp,
      nan_measure, bad_time, valid INTO NAME issue VALUE records)"""

SENSOR_DRIFT_SQL = "WITH " + TIMED_CTE + """,
daily AS (
  SELECT sensor_id, CAST(event_time AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS records,
    sum(CASE WHEN NOT isnan(temperature) THEN temperature END) AS t_sum,
    count(CASE WHEN NOT isnan(temperature) THEN temperature END) AS t_n,
    sum(CASE WHEN NOT isnan(humidity) THEN humidity END) AS h_sum,
    count(CASE WHEN NOT isnan(humidity) THEN humidity END) AS h_n
  FROM timed WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
),
based AS (
  SELECT *, t_sum / t_n AS avg_temperature, h_sum / h_n AS avg_humidity,
    sum(t_sum) OVER w / sum(t_n) OVER w AS baseline_temperature,
    sum(h_sum) OVER w / sum(h_n) OVER w AS baseline_humidity
  FROM daily
  WINDOW w AS (PARTITION BY sensor_id ORDER BY CAST(event_date - DATE '1970-01-01' AS BIGINT)
               RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT sensor_id, event_date, records, avg_temperature, baseline_temperature, avg_humidity, baseline_humidity,
  avg_temperature - baseline_temperature AS temperature_drift, avg_humidity - baseline_humidity AS humidity_drift
FROM based"""


FIRMWARE_QUALITY_SQL = "WITH " + DECODED_CTE + "," + FLAGS_CTE + """,
named AS (SELECT *, CASE WHEN is_object AND json_type(decode(payload), '$.fw') = 'VARCHAR'
                         THEN json_extract_string(decode(payload), '$.fw') END AS fw
          FROM classified WHERE sensor_id IS NOT NULL),
carried AS (SELECT *, last_value(fw IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY broker_time, msg_offset
                                                        ROWS UNBOUNDED PRECEDING) AS firmware FROM named)
SELECT firmware, CAST(count(DISTINCT sensor_id) AS BIGINT) AS sensors, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature) OR humidity IS NULL OR isnan(humidity)
                        OR event_time IS NULL) AS BIGINT) AS incomplete,
  CAST(count(*) FILTER (WHERE anomaly_flag = 'ALERT') AS BIGINT) AS alerts
FROM carried GROUP BY firmware"""

FLOOR_PEER_GAPS_SQL = "WITH " + CURATED_CTE + """,
current AS (
  SELECT * FROM sensors QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY creation_date DESC NULLS LAST,
    status DESC NULLS LAST, sensor_name DESC NULLS LAST, sensor_type DESC NULLS LAST, model DESC NULLS LAST,
    location_id DESC NULLS LAST) = 1),
hourly AS (
  SELECT c.sensor_id, l.building, l.floor, date_trunc('hour', "timestamp") AS hour, avg(temperature) AS t, avg(humidity) AS h
  FROM curated c JOIN current r ON r.sensor_id = c.sensor_id JOIN locations l ON l.location_id = r.location_id
  WHERE l.building IS NOT NULL AND l.floor IS NOT NULL GROUP BY ALL),
gaps AS (
  SELECT a.sensor_id, a.building, a.floor, a.hour, any_value(a.t) - median(b.t) AS t, any_value(a.h) - median(b.h) AS h
  FROM hourly a JOIN hourly b ON a.building = b.building AND a.floor = b.floor AND a.hour = b.hour AND a.sensor_id <> b.sensor_id
  GROUP BY ALL HAVING count(*) >= 2)
SELECT sensor_id, building, floor, CAST(count(*) AS BIGINT) AS hours, avg(t) AS temperature_gap, avg(h) AS humidity_gap
FROM gaps GROUP BY ALL"""

CURRENT_CTE = """
current AS (
  SELECT * FROM sensors QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY creation_date DESC NULLS LAST,
    status DESC NULLS LAST, sensor_name DESC NULLS LAST, sensor_type DESC NULLS LAST, model DESC NULLS LAST,
    location_id DESC NULLS LAST) = 1)"""

REGISTRY_FINDINGS_SQL = "WITH " + DECODED_CTE + "," + CURRENT_CTE + """,
seen AS (SELECT sensor_id, max(broker_time) AS last_seen FROM decoded WHERE sensor_id IS NOT NULL GROUP BY sensor_id),
devices AS (
  SELECT COALESCE(c.sensor_id, s.sensor_id) AS sensor_id, c.sensor_id IS NOT NULL AS registered, c.status, s.last_seen,
    COALESCE(s.last_seen >= (SELECT max(broker_time) FROM sensor_messages) - INTERVAL 24 HOUR, false) AS live
  FROM current c FULL JOIN seen s ON c.sensor_id = s.sensor_id)
SELECT * FROM (
  SELECT CAST(sensor_id AS BIGINT) AS sensor_id, CASE WHEN NOT registered THEN 'unregistered'
    WHEN live AND lower(trim(status)) IN ('inactive', 'retired') THEN 'should_be_silent'
    WHEN NOT live AND lower(trim(status)) = 'active' THEN 'silent' END AS finding, status, last_seen FROM devices)
WHERE finding IS NOT NULL"""

# The most sensors are in alert at once when an alert begins, or at midnight.
FLOOR_ALERT_PEAKS_SQL = "WITH " + DECODED_CTE + "," + FLAGS_CTE + "," + CURRENT_CTE + """,
followed AS (
  SELECT *, lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time, msg_offset) AS next
  FROM classified WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL),
alerts AS (
  SELECT f.sensor_id, l.building, l.floor, event_time AS a, least(COALESCE(next, event_time + INTERVAL 1 HOUR), event_time + INTERVAL 1 HOUR) AS b
  FROM followed f JOIN current c ON c.sensor_id = f.sensor_id JOIN locations l ON l.location_id = c.location_id
  WHERE anomaly_flag = 'ALERT' AND l.building IS NOT NULL AND l.floor IS NOT NULL),
pieces AS (
  SELECT sensor_id, building, floor, a, b, CAST(a AS DATE) AS d FROM alerts WHERE b > a
  UNION ALL SELECT sensor_id, building, floor, CAST(b AS DATE), b, CAST(b AS DATE) FROM alerts WHERE b > CAST(b AS DATE) AND CAST(b AS DATE) > CAST(a AS DATE)),
moments AS (
  SELECT m.building, m.floor, m.d, m.a, count(DISTINCT p.sensor_id) AS n FROM (SELECT DISTINCT building, floor, d, a FROM pieces) m
  JOIN pieces p ON p.building = m.building AND p.floor = m.floor AND p.d = m.d AND p.a <= m.a AND p.b > m.a GROUP BY ALL)
SELECT building, floor, d AS event_date, any_value(s.sensors) AS sensors, max(n) AS peak_sensors, arg_min(a, (-n, a)) AS peak_time
FROM moments JOIN (SELECT building, floor, d, count(DISTINCT sensor_id) AS sensors FROM pieces GROUP BY ALL) s USING (building, floor, d)
GROUP BY building, floor, d"""
