"""Declared schemas. Nothing in the package infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Broker record as the stream and batch jobs read it.
SENSOR_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

# One landing-zone CSV line, every field still text.
LANDED_READINGS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("humidity", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# Decoded reading; the device time stays text.
READING = T.StructType([
    T.StructField("sensor_id", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

# JSON layout used to decode payloads. Measures and device time are read as
# VARIANT, which keeps the JSON type: a quoted number is not a measure, and
# only a JSON string is time text.
PAYLOAD_JSON = "sensor_id: INT, temperature: VARIANT, humidity: VARIANT, timestamp: VARIANT"

# Landing CSV file layout (header row, fields in this order).
LANDING_CSV = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("humidity", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

ALERT_RECORD_COLUMNS = [
    "event_time", "sensor_id", "temperature", "humidity",
    "temp_high", "temp_low", "hum_high", "hum_low",
    "anomaly_flag", "alert_type", "alert_message", "ingestion_time",
]

CURATED_COLUMNS = [
    "timestamp", "sensor_id", "temperature", "humidity", "anomaly_flag", "data_quality_score",
]

# The curated table as a stream writes it, one folder per date.
CURATED_BY_DATE = ("timestamp TIMESTAMP, sensor_id INT, temperature DOUBLE, humidity DOUBLE, "
                   "anomaly_flag STRING, data_quality_score INT, date_id INT")

FACT_COLUMNS = [
    "reading_id", "sensor_id", "date_id", "location_id", "temperature", "humidity",
    "temp_anomaly", "humidity_anomaly", "anomaly_flag", "data_quality_score", "ingestion_time",
]

FACT_SNAPSHOT_COLUMNS = [
    "reading_id", "sensor_id", "date_id", "temperature", "humidity",
    "anomaly_flag", "data_quality_score", "ingestion_time",
]

# Curated order: the sort key of the export, the surrogate key and the
# first-per-day choice. Equal rows on all four are identical rows.
CURATED_ORDER = ["timestamp", "sensor_id", "temperature", "humidity"]

# Warehouse DDL column limits, in Unicode code points.
DIM_SENSOR_LIMITS = {"sensor_name": 50, "sensor_type": 50, "model": 50, "status": 20}
DIM_LOCATION_LIMITS = {"location_name": 100, "building": 50, "room": 50}

DIM_SENSOR_COLUMNS = ["sensor_id", "sensor_name", "sensor_type", "model", "status", "creation_date"]
DIM_LOCATION_COLUMNS = ["location_id", "location_name", "building", "floor", "room"]
DIM_DATE_COLUMNS = ["date_id", "date_value", "year", "month", "day", "day_name", "hour"]

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1
