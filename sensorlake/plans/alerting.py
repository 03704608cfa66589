"""Alert jobs over broker records: decode, flag, classify, message, report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import alerts as A
from sensorlake.operators import decode as D
from sensorlake.sources import tables


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """sensor_messages decoded, with msg_offset."""
    return D.decode_readings(tables.sensor_messages(spark, folder).select("msg_offset", "payload"))


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    return decoded(spark, folder)


def encode_readings(spark: SparkSession, folder: str) -> DataFrame:
    return D.encode_readings(decoded(spark, folder))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return D.fill_defaults(decoded(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return D.drop_incomplete(decoded(spark, folder))


def threshold_flags(spark: SparkSession, folder: str, limits: dict | None = None) -> DataFrame:
    return A.threshold_flags(decoded(spark, folder), limits).select(
        "msg_offset", "temperature", "humidity", *A.FLAGS)


def classify_alert_type(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_type(A.threshold_flags(decoded(spark, folder))).select("msg_offset", "alert_type")


def alert_status(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_status(A.threshold_flags(decoded(spark, folder))).select("msg_offset", "anomaly_flag")


def alert_message_all(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_message_all(A.threshold_flags(decoded(spark, folder))).select("msg_offset", "alert_message")


def alert_message_first(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_message_first(A.threshold_flags(decoded(spark, folder))).select("msg_offset", "alert_message")


def stamp_times(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    return A.stamp_times(decoded(spark, folder), now).select("msg_offset", "event_time", "ingestion_time")


def records(spark: SparkSession, folder: str, message: str = "all", now: dt.datetime | None = None,
            keep: list[str] | None = None) -> DataFrame:
    """Alert records of every broker record, with ``keep`` columns in front."""
    keep = keep or []
    msgs = tables.sensor_messages(spark, folder).select(*set(keep) | {"payload"})
    dec = D.decode_readings(msgs, keep=keep)
    return A.alert_records(dec, message=message, now=now, keep=keep)


def alert_records(spark: SparkSession, folder: str, message: str = "all",
                  now: dt.datetime | None = None) -> DataFrame:
    return records(spark, folder, message, now)


def filter_alerts(spark: SparkSession, folder: str, status: str = "ALERT") -> DataFrame:
    """Which readings breached a limit, and why."""
    return A.filter_status(records(spark, folder, "all"), status)


def alert_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_log_lines(records(spark, folder, "first", keep=["msg_offset"]), keep=["msg_offset"])


def alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_summary(records(spark, folder).select("anomaly_flag"))


# ------------------------------------------------------------------ SQL
# DuckDB statements over the tables (registered as views under their names)
# that state what the jobs above return; tests compare the two.

DECODED_CTE = """
decoded AS (
  SELECT msg_offset, topic_partition, broker_time, payload,
    o IS NOT NULL AS is_object,
    CASE WHEN json_type(o, '$.sensor_id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(o, '$.sensor_id') AS INTEGER) END AS sensor_id,
    CASE WHEN json_type(o, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(o, '$.temperature') AS DOUBLE) END AS temperature,
    CASE WHEN json_type(o, '$.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(o, '$.humidity') AS DOUBLE) END AS humidity,
    CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR'
         THEN json_extract_string(o, '$.timestamp') END AS "timestamp"
  FROM (SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS o
        FROM (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS js
              FROM (SELECT *, TRY(decode(payload)) AS txt FROM sensor_messages)))
)"""

STRICT_TIME_SQL = """CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  THEN TRY_STRPTIME({x}, '%Y-%m-%d %H:%M:%S') END"""

FLAGS_CTE = """
flagged AS (
  SELECT *,
    CASE WHEN temperature > 40 AND NOT isnan(temperature) THEN 1 ELSE 0 END AS temp_high,
    CASE WHEN temperature < 0 AND NOT isnan(temperature) THEN 1 ELSE 0 END AS temp_low,
    CASE WHEN humidity > 90 AND NOT isnan(humidity) THEN 1 ELSE 0 END AS hum_high,
    CASE WHEN humidity < 10 AND NOT isnan(humidity) THEN 1 ELSE 0 END AS hum_low
  FROM decoded
),
classified AS (
  SELECT *,
    CASE WHEN temp_high = 1 THEN 'HIGH_TEMP' WHEN temp_low = 1 THEN 'LOW_TEMP'
         WHEN hum_high = 1 THEN 'HIGH_HUMIDITY' WHEN hum_low = 1 THEN 'LOW_HUMIDITY'
         ELSE 'NORMAL' END AS alert_type,
    CASE WHEN temp_high + temp_low + hum_high + hum_low > 0 THEN 'ALERT' ELSE 'OK' END AS anomaly_flag,
    """ + STRICT_TIME_SQL.format(x='"timestamp"') + """ AS event_time
  FROM flagged
)"""

MESSAGE_FIRST_SQL = """CASE alert_type WHEN 'HIGH_TEMP' THEN '⚠️ Temperature > 40°C'
  WHEN 'LOW_TEMP' THEN '⚠️ Temperature < 0°C' WHEN 'HIGH_HUMIDITY' THEN '⚠️ Humidity > 90%'
  WHEN 'LOW_HUMIDITY' THEN '⚠️ Humidity < 10%' ELSE '✅ Normal' END"""

MESSAGE_ALL_SQL = """CASE WHEN anomaly_flag = 'ALERT' THEN
  (CASE WHEN temp_high = 1 THEN '⚠️ Temperature > 40°C' ELSE '' END) || ' | ' ||
  (CASE WHEN temp_low = 1 THEN '⚠️ Temperature < 0°C' ELSE '' END) || ' | ' ||
  (CASE WHEN hum_high = 1 THEN '⚠️ Humidity > 90%' ELSE '' END) || ' | ' ||
  (CASE WHEN hum_low = 1 THEN '⚠️ Humidity < 10%' ELSE '' END)
  ELSE '✅ Normal' END"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


DECODED_READINGS_SQL = _with(DECODED_CTE) + """
SELECT msg_offset, sensor_id, temperature, humidity, "timestamp" FROM decoded"""

READINGS_WITH_DEFAULTS_SQL = _with(DECODED_CTE) + """
SELECT msg_offset, COALESCE(sensor_id, 0) AS sensor_id, COALESCE(temperature, 0.0) AS temperature,
  COALESCE(humidity, 0.0) AS humidity, COALESCE("timestamp", '') AS "timestamp" FROM decoded"""

COMPLETE_READINGS_SQL = _with(DECODED_CTE) + """
SELECT msg_offset, sensor_id, temperature, humidity, "timestamp" FROM decoded
WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
  AND humidity IS NOT NULL AND NOT isnan(temperature) AND NOT isnan(humidity)"""

LIMIT_FLAGS_SQL = _with(DECODED_CTE, FLAGS_CTE) + """
SELECT msg_offset, temperature, humidity, temp_high, temp_low, hum_high, hum_low FROM classified"""

ALERT_TYPES_SQL = _with(DECODED_CTE, FLAGS_CTE) + """
SELECT msg_offset, alert_type FROM classified"""

ALERT_STATUS_SQL = _with(DECODED_CTE, FLAGS_CTE) + """
SELECT msg_offset, anomaly_flag FROM classified"""

ALL_SLOT_MESSAGES_SQL = _with(DECODED_CTE, FLAGS_CTE) + f"""
SELECT msg_offset, {MESSAGE_ALL_SQL} AS alert_message FROM classified"""

FIRST_BREACH_MESSAGES_SQL = _with(DECODED_CTE, FLAGS_CTE) + f"""
SELECT msg_offset, {MESSAGE_FIRST_SQL} AS alert_message FROM classified"""

NUMBER_TEXT_SQL = "COALESCE(CASE WHEN isnan({x}) THEN 'NaN' ELSE CAST({x} AS VARCHAR) END, 'null')"

ALERT_LOG_LINES_SQL = _with(DECODED_CTE, FLAGS_CTE) + f"""
SELECT msg_offset,
  (CASE WHEN anomaly_flag = 'ALERT' THEN '🔴' ELSE '🟢' END) || ' ' ||
  COALESCE(strftime(event_time, '%Y-%m-%d %H:%M:%S'), 'null') ||
  ' | Sensor ' || COALESCE(CAST(sensor_id AS VARCHAR), 'null') ||
  ' | Temp: ' || {NUMBER_TEXT_SQL.format(x='temperature')} || '°C' ||
  ' | Humidity: ' || {NUMBER_TEXT_SQL.format(x='humidity')} || '%' ||
  ' | Status: ' || anomaly_flag || ' | ' || {MESSAGE_FIRST_SQL} AS line
FROM classified"""

ALERT_COUNTS_SQL = _with(DECODED_CTE, FLAGS_CTE) + """
SELECT CAST(count(*) AS BIGINT) AS total_records,
  CAST(count(*) FILTER (WHERE anomaly_flag = 'ALERT') AS BIGINT) AS alert_records,
  CAST(count(*) FILTER (WHERE anomaly_flag = 'OK') AS BIGINT) AS ok_records
FROM classified"""

# The alert records of ALERT status without ingestion_time, which is a
# processing time and not stated by SQL.
BREACH_RECORDS_SQL = _with(DECODED_CTE, FLAGS_CTE) + f"""
SELECT event_time, sensor_id, temperature, humidity, temp_high, temp_low, hum_high, hum_low, anomaly_flag,
  alert_type, {MESSAGE_ALL_SQL} AS alert_message
FROM classified WHERE anomaly_flag = 'ALERT'"""
