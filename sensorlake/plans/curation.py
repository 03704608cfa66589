"""Batch jobs over landed CSV lines: casting, curation and curated-table reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.text_casts import parse_time, text_to_time
from sensorlake.operators import curate as C
from sensorlake.operators import decode as D
from sensorlake.operators import warehouse as W
from sensorlake.operators.sequence import dense_positions, lagged_values
from sensorlake.operators.series import hourly_series, without_spikes
from sensorlake.session import work_dir
from sensorlake.sources import tables


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.landed_readings(spark, folder)


def curated(spark: SparkSession, folder: str, keep_flags: bool = False) -> DataFrame:
    """Curated readings of all landed lines (unordered)."""
    return C.curated_readings(lines(spark, folder).select("sensor_id", "temperature", "humidity", "timestamp"),
                              keep_flags)


def cast_readings(spark: SparkSession, folder: str) -> DataFrame:
    return C.cast_readings(lines(spark, folder))


def range_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return C.range_anomalies(C.complete(C.cast_readings(lines(spark, folder), keep=[])))


def anomaly_label(spark: SparkSession, folder: str) -> DataFrame:
    return C.anomaly_label(range_anomalies(spark, folder)).drop("temp_anomaly", "humidity_anomaly")


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    return C.quality_score(range_anomalies(spark, folder)).drop("temp_anomaly", "humidity_anomaly")


def curated_readings(spark: SparkSession, folder: str) -> DataFrame:
    return curated(spark, folder)


def sort_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return C.sort_by_time(curated(spark, folder))


def load_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines loaded, lines curated and distinct files, in one scan."""
    raw = lines(spark, folder)
    cast = C.cast_readings(raw)
    ok = (F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull()
          & F.col("temperature").isNotNull() & F.col("humidity").isNotNull())
    return cast.agg(
        F.count(F.lit(1)).cast("bigint").alias("loaded_rows"),
        F.count_if(ok).cast("bigint").alias("curated_rows"),
        F.count_distinct("source_file").cast("bigint").alias("files"),
    )


def union_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded broker readings and cast landed lines, aligned by name."""
    msgs = D.decode_readings(tables.sensor_messages(spark, folder).select("msg_offset", "payload"))
    broker = msgs.select("msg_offset", text_to_time(F.col("timestamp")).alias("timestamp"),
                         "sensor_id", "temperature", "humidity")
    landed = C.cast_readings(lines(spark, folder))
    out = C.union_readings(broker, landed)
    return out.select("msg_offset", "source_file", "timestamp", "sensor_id", "temperature", "humidity")


def first_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return W.first_per_day(curated(spark, folder))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return W.dim_date(curated(spark, folder))


def assign_reading_id(spark: SparkSession, folder: str) -> DataFrame:
    return W.assign_reading_id(curated(spark, folder))


def daily_sensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and day: counts, means, extremes, anomalies, mean quality."""
    c = curated(spark, folder)
    return c.groupBy("sensor_id", C.date_id_column().alias("date_id")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.min("humidity").alias("min_humidity"),
        F.max("humidity").alias("max_humidity"),
        F.count_if(F.col("anomaly_flag") == "Anomaly").alias("anomalies"),
        F.avg("data_quality_score").alias("avg_quality"),
    )


def dashboard_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily headline figures: volume, active sensors, means, anomaly rate."""
    c = curated(spark, folder)
    return c.groupBy(C.date_id_column().alias("date_id")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("sensor_id").alias("active_sensors"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        (F.count_if(F.col("anomaly_flag") == "Anomaly") / F.count(F.lit(1))).alias("anomaly_rate"),
        F.count_if(F.col("data_quality_score") == 0).alias("double_breaches"),
    )


def hourly_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and clock hour with readings: count and means."""
    c = curated(spark, folder)
    return c.groupBy("sensor_id", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
    )


def prepare_forecast_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's readings as a regular hourly series, without spikes and short gaps, for forecasting models."""
    return hourly_series(without_spikes(curated(spark, folder)))


def training_features(spark: SparkSession, folder: str, min_quality: int | None = None) -> DataFrame:
    """Curated rows with hour, calendar features and a 0/1 label."""
    c = curated(spark, folder)
    if min_quality is not None:
        c = c.where(F.col("data_quality_score") >= F.lit(min_quality))
    return c.select(
        "*",
        F.hour("timestamp").alias("hour"),
        F.dayofmonth("timestamp").alias("day_of_month"),
        (F.weekday("timestamp") + 1).alias("day_of_week"),
        F.when(F.col("anomaly_flag") == "Anomaly", 1).otherwise(0).alias("label"),
    )


def lag_features(spark: SparkSession, folder: str, lags: int = 3) -> DataFrame:
    """Each curated reading with its sensor's previous ``lags`` readings.

    Positions come from a range sort on (sensor_id, timestamp, temperature,
    humidity), which splits a hot sensor over many partitions; lags are
    taken within blocks of positions rather than in a per-sensor window.
    """
    c = curated(spark, folder).select("timestamp", "sensor_id", "temperature", "humidity")
    pos = dense_positions(c, ["sensor_id", "timestamp", "temperature", "humidity"], name="_pos")
    out = lagged_values(pos, "_pos", "sensor_id", ["temperature", "humidity"], lags)
    names = [f"temp_lag_{k}" for k in range(1, lags + 1)] + [f"hum_lag_{k}" for k in range(1, lags + 1)]
    renamed = out.select(
        "timestamp", "sensor_id", "temperature", "humidity",
        *[F.col(f"temperature_lag_{k}").alias(f"temp_lag_{k}") for k in range(1, lags + 1)],
        *[F.col(f"humidity_lag_{k}").alias(f"hum_lag_{k}") for k in range(1, lags + 1)],
    )
    return renamed.select("timestamp", "sensor_id", "temperature", "humidity", *names)


def remove_replayed_files(spark: SparkSession, folder: str, cleaned: str | None = None) -> DataFrame:
    """Landing files that were landed again under another name. The lines of all
    other files are written to ``cleaned`` (default: a new work folder)."""
    landed = lines(spark, folder)
    replays = C.replayed_files(landed)
    (landed.join(replays.select("source_file"), "source_file", "left_anti").select(*landed.columns)
     .write.parquet(cleaned or work_dir(spark, "cleaned-landing")))
    return replays


def reconcile_landing(spark: SparkSession, folder: str, differences: str | None = None) -> DataFrame:
    """Whether the landing zone holds each complete broker reading as often as the
    topic does, per device day. Readings that differ are written with both counts
    to ``differences`` (default: a new work folder)."""
    msgs = D.drop_incomplete(D.decode_readings(tables.sensor_messages(spark, folder).select("payload")))
    broker = msgs.withColumn("timestamp", parse_time(F.col("timestamp"))).where(F.col("timestamp").isNotNull())
    copies = C.count_copies(broker, curated(spark, folder))
    (copies.where(F.col("broker_copies") != F.col("landed_copies"))
     .write.parquet(differences or work_dir(spark, "landing-differences")))
    return C.reconcile_days(copies)


# ------------------------------------------------------------------ SQL
# DuckDB statements over the tables (registered as views under their names)
# that state what the jobs above return; tests compare the two.

NUMBER_PATTERN_SQL = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _strict_time(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_STRPTIME({x}, '%Y-%m-%d %H:%M:%S') END")


def _finite_double(x: str) -> str:
    t = f"trim({x})"
    return (f"CASE WHEN regexp_full_match({t}, {NUMBER_PATTERN_SQL}) AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _whole_int(x: str) -> str:
    t = f"trim({x})"
    d = f"TRY_CAST({t} AS DOUBLE)"
    return (f"CASE WHEN regexp_full_match({t}, {NUMBER_PATTERN_SQL}) AND {d} = floor({d}) "
            f"AND {d} BETWEEN -2147483648 AND 2147483647 THEN CAST({d} AS INTEGER) END")


CURATED_CTE = f"""
cast_lines AS (
  SELECT source_file, {_strict_time('trim("timestamp")')} AS "timestamp",
    {_whole_int('sensor_id')} AS sensor_id,
    {_finite_double('temperature')} AS temperature,
    {_finite_double('humidity')} AS humidity
  FROM landed_readings
),
ranged AS (
  SELECT "timestamp", sensor_id, temperature, humidity,
    CASE WHEN temperature < 0 OR temperature > 40 THEN 1 ELSE 0 END AS temp_anomaly,
    CASE WHEN humidity < 10 OR humidity > 90 THEN 1 ELSE 0 END AS humidity_anomaly
  FROM cast_lines
  WHERE "timestamp" IS NOT NULL AND sensor_id IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
),
curated AS (
  SELECT *, CASE WHEN temp_anomaly = 1 OR humidity_anomaly = 1 THEN 'Anomaly' ELSE 'Normal' END AS anomaly_flag,
    CAST(100 - 50 * (temp_anomaly + humidity_anomaly) AS INTEGER) AS data_quality_score,
    CAST(year("timestamp") * 10000 + month("timestamp") * 100 + day("timestamp") AS INTEGER) AS date_id
  FROM ranged
)"""

CURATED_SELECT = 'SELECT "timestamp", sensor_id, temperature, humidity, anomaly_flag, data_quality_score'

CAST_LINES_SQL = "WITH " + CURATED_CTE + """
SELECT source_file, "timestamp", sensor_id, temperature, humidity FROM cast_lines"""

RANGE_FLAGS_SQL = "WITH " + CURATED_CTE + """
SELECT "timestamp", sensor_id, temperature, humidity, temp_anomaly, humidity_anomaly FROM curated"""

ANOMALY_LABELS_SQL = "WITH " + CURATED_CTE + """
SELECT "timestamp", sensor_id, temperature, humidity, anomaly_flag FROM curated"""

QUALITY_SCORES_SQL = "WITH " + CURATED_CTE + """
SELECT "timestamp", sensor_id, temperature, humidity, data_quality_score FROM curated"""

CURATED_READINGS_SQL = "WITH " + CURATED_CTE + "\n" + CURATED_SELECT + " FROM curated"

TIME_ORDERED_CURATED_SQL = CURATED_READINGS_SQL + ' ORDER BY "timestamp", sensor_id, temperature, humidity'

LOAD_COUNTS_SQL = "WITH " + CURATED_CTE + """
SELECT CAST(count(*) AS BIGINT) AS loaded_rows,
  CAST(count(*) FILTER (WHERE "timestamp" IS NOT NULL AND sensor_id IS NOT NULL
                         AND temperature IS NOT NULL AND humidity IS NOT NULL) AS BIGINT) AS curated_rows,
  CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM cast_lines"""

FIRST_READING_PER_DAY_SQL = "WITH " + CURATED_CTE + """
SELECT date_id, "timestamp", sensor_id, temperature, humidity, anomaly_flag, data_quality_score
FROM (SELECT *, row_number() OVER (PARTITION BY date_id ORDER BY "timestamp", sensor_id, temperature, humidity) AS rn
      FROM curated) WHERE rn = 1"""

DATE_DIMENSION_SQL = "WITH " + CURATED_CTE + """
SELECT date_id, CAST(first AS DATE) AS date_value, CAST(year(first) AS INTEGER) AS year,
  CAST(month(first) AS INTEGER) AS month, CAST(day(first) AS INTEGER) AS day, dayname(first) AS day_name,
  CAST(hour(first) AS INTEGER) AS hour
FROM (SELECT date_id, min("timestamp") AS first FROM curated GROUP BY date_id)"""

READING_IDS_SQL = "WITH " + CURATED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY "timestamp", sensor_id, temperature, humidity) AS BIGINT) AS reading_id,
  "timestamp", sensor_id, temperature, humidity, anomaly_flag, data_quality_score FROM curated"""

DAILY_SENSOR_SUMMARY_SQL = "WITH " + CURATED_CTE + """
SELECT sensor_id, date_id, CAST(count(*) AS BIGINT) AS readings,
  avg(temperature) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
  avg(humidity) AS avg_humidity, min(humidity) AS min_humidity, max(humidity) AS max_humidity,
  CAST(count(*) FILTER (WHERE anomaly_flag = 'Anomaly') AS BIGINT) AS anomalies,
  avg(data_quality_score) AS avg_quality
FROM curated GROUP BY sensor_id, date_id"""

DAILY_KPIS_SQL = "WITH " + CURATED_CTE + """
SELECT date_id, CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT sensor_id) AS BIGINT) AS active_sensors,
  avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
  count(*) FILTER (WHERE anomaly_flag = 'Anomaly') / count(*) AS anomaly_rate,
  CAST(count(*) FILTER (WHERE data_quality_score = 0) AS BIGINT) AS double_breaches
FROM curated GROUP BY date_id"""

HOURLY_MEANS_SQL = "WITH " + CURATED_CTE + """
SELECT sensor_id, date_trunc('hour', "timestamp") AS hour_start, CAST(count(*) AS BIGINT) AS readings,
  avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
FROM curated GROUP BY sensor_id, date_trunc('hour', "timestamp")"""

FORECAST_SERIES_SQL = "WITH " + CURATED_CTE + """,
near AS (
  SELECT *, list(temperature) OVER w AS ts, list(humidity) OVER w AS hs
  FROM (SELECT DISTINCT "timestamp", sensor_id, temperature, humidity FROM curated)
  WINDOW w AS (PARTITION BY sensor_id ORDER BY "timestamp", temperature, humidity ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
medians AS (SELECT *, list_median(ts) AS tm, list_median(hs) AS hm FROM near),
usual AS (
  SELECT sensor_id, date_trunc('hour', "timestamp") AS hour,
    avg(CASE WHEN abs(temperature - tm) <= 4.4478::DOUBLE * list_median(list_transform(ts, lambda x: abs(x - tm))) THEN temperature END) AS t,
    avg(CASE WHEN abs(humidity - hm) <= 4.4478::DOUBLE * list_median(list_transform(hs, lambda x: abs(x - hm))) THEN humidity END) AS h
  FROM medians GROUP BY ALL),
hours AS (SELECT sensor_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM usual GROUP BY sensor_id),
nearest AS (
  SELECT s.sensor_id, s.hour, t, h, last_value(CASE WHEN t IS NOT NULL THEN {'at': s.hour, 'v': t} END IGNORE NULLS) OVER b AS t0,
    first_value(CASE WHEN t IS NOT NULL THEN {'at': s.hour, 'v': t} END IGNORE NULLS) OVER a AS t1,
    last_value(CASE WHEN h IS NOT NULL THEN {'at': s.hour, 'v': h} END IGNORE NULLS) OVER b AS h0,
    first_value(CASE WHEN h IS NOT NULL THEN {'at': s.hour, 'v': h} END IGNORE NULLS) OVER a AS h1
  FROM hours s LEFT JOIN usual u ON u.sensor_id = s.sensor_id AND u.hour = s.hour
  WINDOW b AS (PARTITION BY s.sensor_id ORDER BY s.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         a AS (PARTITION BY s.sensor_id ORDER BY s.hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
lines AS (
  SELECT sensor_id, hour, t, h,
    CASE WHEN t1.at - t0.at <= INTERVAL 24 HOUR THEN t0.v + (t1.v - t0.v) * date_diff('hour', t0.at, hour) / date_diff('hour', t0.at, t1.at) END AS tl,
    CASE WHEN h1.at - h0.at <= INTERVAL 24 HOUR THEN h0.v + (h1.v - h0.v) * date_diff('hour', h0.at, hour) / date_diff('hour', h0.at, h1.at) END AS hl
  FROM nearest)
SELECT sensor_id, hour AS hour_start, COALESCE(t, tl) AS temperature, COALESCE(h, hl) AS humidity,
  t IS NULL AND tl IS NOT NULL AS temperature_filled, h IS NULL AND hl IS NOT NULL AS humidity_filled
FROM lines WHERE COALESCE(t, tl, h, hl) IS NOT NULL"""

TRAINING_FEATURES_SQL = "WITH " + CURATED_CTE + """
SELECT "timestamp", sensor_id, temperature, humidity, anomaly_flag, data_quality_score,
  CAST(hour("timestamp") AS INTEGER) AS hour, CAST(day("timestamp") AS INTEGER) AS day_of_month,
  CAST(isodow("timestamp") AS INTEGER) AS day_of_week,
  CASE WHEN anomaly_flag = 'Anomaly' THEN 1 ELSE 0 END AS label
FROM curated"""

LAG_FEATURES_SQL = "WITH " + CURATED_CTE + """
SELECT "timestamp", sensor_id, temperature, humidity,
  lag(temperature, 1) OVER w AS temp_lag_1, lag(temperature, 2) OVER w AS temp_lag_2,
  lag(temperature, 3) OVER w AS temp_lag_3, lag(humidity, 1) OVER w AS hum_lag_1,
  lag(humidity, 2) OVER w AS hum_lag_2, lag(humidity, 3) OVER w AS hum_lag_3
FROM curated WINDOW w AS (PARTITION BY sensor_id ORDER BY "timestamp", temperature, humidity)"""

REPLAYED_FILES_SQL = """
WITH bags AS (
  SELECT source_file, count(*) AS lines, list_sort(list(
    {'a': sensor_id, 'b': temperature, 'c': humidity, 'd': "timestamp"})) AS bag
  FROM landed_readings GROUP BY source_file
)
SELECT * FROM (SELECT source_file, min(source_file) OVER (PARTITION BY bag) AS original_file, lines FROM bags)
WHERE source_file <> original_file"""


def _reconciled_days_sql() -> str:
    from sensorlake.plans.alerting import DECODED_CTE
    return "WITH " + CURATED_CTE + "," + DECODED_CTE + f""",
broker AS (
  SELECT t, sensor_id, temperature, humidity, count(*) AS n
  FROM (SELECT *, {_strict_time('"timestamp"')} AS t FROM decoded)
  WHERE t IS NOT NULL AND sensor_id IS NOT NULL AND NOT isnan(temperature) AND NOT isnan(humidity) GROUP BY ALL
),
landed AS (SELECT "timestamp" AS t, sensor_id, temperature, humidity, count(*) AS n FROM curated GROUP BY ALL),
copies AS (
  SELECT CAST(t AS DATE) AS event_date, coalesce(broker.n, 0) AS b, coalesce(landed.n, 0) AS l
  FROM broker FULL JOIN landed USING (t, sensor_id, temperature, humidity)
)
SELECT event_date, sum(b) AS broker_readings, sum(l) AS landed_readings, sum(least(b, l)) AS matched,
  sum(greatest(b - l, 0)) AS missing, sum(greatest(l - b, 0)) AS surplus
FROM copies GROUP BY event_date"""


RECONCILED_DAYS_SQL = _reconciled_days_sql()


def _union_readings_sql() -> str:
    from sensorlake.plans.alerting import DECODED_CTE
    return "WITH " + CURATED_CTE + "," + DECODED_CTE + f"""
SELECT msg_offset, CAST(NULL AS VARCHAR) AS source_file, {_strict_time('trim("timestamp")')} AS "timestamp",
  sensor_id, temperature, humidity FROM decoded
UNION ALL
SELECT CAST(NULL AS BIGINT), source_file, "timestamp", sensor_id, temperature, humidity FROM cast_lines"""


UNION_READINGS_SQL = _union_readings_sql()
