"""Model jobs: training, held-out evaluation, forecasts, stream scoring,
outlier flags and publishing readings back to the topic."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import rules as R
from sensorlake.functions.text_casts import TIME_FORMAT, parse_time
from sensorlake.ml import models as M
from sensorlake.operators import alerts as A
from sensorlake.operators import curate as C
from sensorlake.operators import decode as D
from sensorlake.operators.percentiles import exact_percentiles
from sensorlake.plans import curation
from sensorlake.plans.alerting import DECODED_CTE, FLAGS_CTE
from sensorlake.session import work_dir
from sensorlake.sources import tables
from sensorlake.sources.kafka import kafka_sink
from sensorlake.streaming.control import drain

log = logging.getLogger(__name__)

LAG_FEATURES = [f"temp_lag_{k}" for k in (1, 2, 3)] + [f"hum_lag_{k}" for k in (1, 2, 3)]


def fit_anomaly_classifier(spark: SparkSession, folder: str, model_path: str | None = None,
                           algo: str = "random_forest") -> DataFrame:
    """Train on curated rows before the held-out week, save the model, log
    held-out accuracy, and return the held-out predictions."""
    feats = curation.training_features(spark, folder).checkpoint(eager=True)
    train, held = M.time_split(feats)
    model = M.fit_anomaly_classifier(train, algo)
    model.write().overwrite().save(model_path or work_dir(spark, "anomaly-classifier"))
    scored = M.classify(model, held.select("timestamp", "sensor_id", "temperature", "humidity",
                                           "anomaly_flag"))
    scored = scored.checkpoint(eager=True)
    log.info("held-out accuracy: %s", M.accuracy(scored).first().asDict())
    return scored.select("timestamp", "sensor_id", "temperature", "humidity", "anomaly_flag",
                         "prediction", "probability")


def regression_rows(spark: SparkSession, folder: str) -> DataFrame:
    """lag_features rows with hour, day_of_month and day_of_week."""
    return M.add_time_features(curation.lag_features(spark, folder))


def fit_reading_regressor(spark: SparkSession, folder: str, model_path: str | None = None,
                          target: str = "temperature") -> DataFrame:
    """Train the regressor of ``target`` (temperature or humidity) before the
    held-out week, save it, log held-out RMSE beside the per-sensor-mean baseline,
    and return the held-out predictions."""
    rows = regression_rows(spark, folder).checkpoint(eager=True)
    train, held = M.time_split(rows)
    reg = M.SensorRegressor.fit(train, M.TIME_FEATURES + LAG_FEATURES, target)
    reg.save(model_path or work_dir(spark, f"{target}-regressor"))
    pred = reg.predict(held.select("timestamp", "sensor_id", target, *M.TIME_FEATURES, *LAG_FEATURES))
    pred = pred.select("timestamp", "sensor_id", target, "prediction").checkpoint(eager=True)
    rmse = pred.agg(F.sqrt(F.avg(F.pow(F.col(target) - F.col("prediction"), 2)))).first()[0]
    log.info("held-out RMSE %s; per-sensor mean baseline %s", rmse, M.baseline_rmse(train, held, target))
    return pred


def compare_models(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train every planned model before the held-out week, save them all, and compare each one's
    error there with that of a constant guess: the share of wrong labels, or the root mean
    squared error. The guess is the commonest label, or the sensor's mean."""
    root = model_path or work_dir(spark, "compared-models")
    labelled = C.anomaly_label(C.range_anomalies(regression_rows(spark, folder))).withColumn(
        "label", (F.col("anomaly_flag") == R.LABEL_ANOMALY).cast("int"))
    # Both parts are saved, or every pass over one would look for the latest date in all rows again.
    train, held = (part.checkpoint() for part in M.time_split(labelled.checkpoint()))
    commonest = R.LABEL_ANOMALY if (train.agg(F.avg("label")).first()[0] or 0) > 0.5 else R.LABEL_NORMAL
    results = []
    for algo in ("random_forest", "logistic_regression", "boosted_trees"):
        model = M.fit_anomaly_classifier(train, algo)
        model.write().overwrite().save(f"{root}/anomaly_flag-{algo}")
        wrong = (F.col("prediction") != F.col("anomaly_flag")).cast("double")
        guessed_wrong = (F.col("anomaly_flag") != commonest).cast("double")
        scored = M.classify(model, held.select("sensor_id", "temperature", "humidity", "anomaly_flag"))
        results.append(("anomaly_flag", algo, *scored.agg(F.count(F.lit(1)), F.avg(wrong), F.avg(guessed_wrong)).first()))
    for target in ("temperature", "humidity"):
        model = M.SensorRegressor.fit(train, M.TIME_FEATURES + LAG_FEATURES, target)
        model.save(f"{root}/{target}-linear_regression")
        squared = F.pow(F.col(target) - F.col("prediction"), 2)
        rows, error = model.predict(held.select("sensor_id", target, *M.TIME_FEATURES, *LAG_FEATURES)).agg(
            F.count(F.lit(1)), F.sqrt(F.avg(squared))).first()
        results.append((target, "linear_regression", rows, error, M.baseline_rmse(train, held, target)))
    return spark.createDataFrame(results, "target string, algorithm string, held_out_rows bigint, error double, baseline_error double")


def forecast_readings(spark: SparkSession, folder: str, horizon: int = 24) -> DataFrame:
    """Next ``horizon`` hourly mean temperatures per sensor from an AR(1) fit."""
    return M.ar1_forecast(curation.hourly_resample(spark, folder), horizon)


def backtest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Median error of the temperature forecast for past days, by hour of the day, beside those of two
    simple guesses."""
    forecasts = M.past_forecasts(curation.hourly_resample(spark, folder))
    methods = ["autoregression", "same_hour", "last_value"]
    errors = forecasts.select(F.hour("hour_start").alias("hour"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("method"), F.abs(F.col(m) - F.col("actual")).alias("error")) for m in methods]))).select(
        F.struct("method", "hour").alias("of"), "error").checkpoint()
    counts = errors.groupBy("of").agg(F.count(F.lit(1))).collect()
    medians = exact_percentiles(errors, "of", "error", [0.5], bins=64)
    return spark.createDataFrame([(*of, n, *medians[of]) for of, n in counts], "method string, hour int, forecasts bigint, median_error double")


def train_scoring_models(spark: SparkSession, folder: str, root: str) -> None:
    """Fit both scoring models on all curated rows and save them under ``root``."""
    feats = curation.training_features(spark, folder).checkpoint(eager=True)
    M.fit_anomaly_classifier(feats).write().overwrite().save(f"{root}/classifier")
    M.SensorRegressor.fit(feats, M.TIME_FEATURES).save(f"{root}/regressor")


def score_records(records: DataFrame, classifier: PipelineModel, regressor: M.SensorRegressor) -> DataFrame:
    """Score decoded records that have a sensor, numeric measures and a
    parsed time; works on batch and streaming DataFrames."""
    dec = D.decode_readings(records, keep=["msg_offset"])
    ok = dec.select("msg_offset", "sensor_id", "temperature", "humidity",
                    parse_time(F.col("timestamp")).alias("event_time")).where(
        F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
        & F.col("temperature").isNotNull() & ~F.isnan("temperature")
        & F.col("humidity").isNotNull() & ~F.isnan("humidity"))
    classified = M.classify(classifier, ok).withColumnRenamed("prediction", "anomaly_flag_pred")
    timed = M.add_time_features(classified, "event_time")
    predicted = regressor.predict(timed, "predicted_temperature")
    return predicted.select("msg_offset", "event_time", "sensor_id", "temperature", "humidity",
                            "anomaly_flag_pred", "predicted_temperature")


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the models, load them once, score the record stream
    into an output folder (checkpointed), and return the scored rows."""
    root = work_dir(spark, "scoring")
    train_scoring_models(spark, folder, f"{root}/models")
    classifier = PipelineModel.load(f"{root}/models/classifier")
    regressor = M.SensorRegressor.load(spark, f"{root}/models/regressor")
    scored = score_records(tables.message_stream(spark, folder), classifier, regressor)
    w = scored.writeStream.format("parquet").option("path", f"{root}/out").outputMode("append")
    drain(w, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def flag_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """+1/-1 per decoded record with numeric measures, against bounds learned
    from curated Normal readings."""
    normal = curation.curated(spark, folder).where(F.col("anomaly_flag") == "Normal")
    bounds = M.outlier_bounds(normal)
    dec = D.decode_readings(tables.sensor_messages(spark, folder).select("msg_offset", "payload"))
    ok = dec.where(F.col("temperature").isNotNull() & ~F.isnan("temperature")
                   & F.col("humidity").isNotNull() & ~F.isnan("humidity"))
    return M.flag_outliers(ok, bounds, keep=["msg_offset"])


def flag_joint_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose temperature and humidity don't fit together for their sensor, beside whether
    they break an alert limit."""
    normal = curation.curated(spark, folder).where(F.col("anomaly_flag") == R.LABEL_NORMAL)
    dec = D.decode_readings(tables.sensor_messages(spark, folder).select("msg_offset", "payload"))
    number = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    measured = dec.where(F.col("sensor_id").isNotNull() & number("temperature") & number("humidity"))
    flagged = A.alert_status(A.threshold_flags(measured)).select("msg_offset", "sensor_id", "temperature", "humidity", "anomaly_flag")
    return M.joint_outliers(flagged, normal).select("msg_offset", "sensor_id", "temperature", "humidity", "distance", "inlier", "anomaly_flag")


def publish_readings(spark: SparkSession, folder: str, servers: str | None = None,
                     topic: str = "sensor_stream") -> DataFrame:
    """Curated readings as unkeyed JSON payloads; published to ``topic`` when
    ``servers`` is given. Returns the payloads."""
    cur = curation.curated(spark, folder)
    text = cur.select("sensor_id", "temperature", "humidity",
                      F.date_format("timestamp", TIME_FORMAT).alias("timestamp"))
    values = D.encode_readings(text, keep=[])
    if servers:
        kafka_sink(values, servers, topic)
    return values


# ------------------------------------------------------------------ SQL
# DuckDB statements over the tables (registered as views under their names)
# that state what the jobs above return; tests compare the two.


AR1_FORECAST_SQL = "WITH " + curation.CURATED_CTE + """,
hourly AS (SELECT sensor_id, date_trunc('hour', "timestamp") AS h, avg(temperature) AS x FROM curated GROUP BY ALL),
pairs AS (SELECT a.sensor_id, a.x, b.x AS x_prev FROM hourly a JOIN hourly b
          ON a.sensor_id = b.sensor_id AND a.h = b.h + INTERVAL 1 HOUR),
fit AS (SELECT sensor_id, regr_intercept(x, x_prev) AS intercept, regr_slope(x, x_prev) AS slope
        FROM pairs GROUP BY sensor_id HAVING count(*) >= 3 AND count(DISTINCT x_prev) >= 2),
last AS (SELECT sensor_id, arg_max(x, h) AS x, max(h) AS h FROM hourly GROUP BY sensor_id),
steps AS (
  SELECT f.sensor_id, 1 AS step, l.h + INTERVAL 1 HOUR AS hour_start, f.intercept + f.slope * l.x AS forecast,
    f.intercept, f.slope FROM fit f JOIN last l USING (sensor_id)
  UNION ALL
  SELECT sensor_id, step + 1, hour_start + INTERVAL 1 HOUR, intercept + slope * forecast, intercept, slope
  FROM steps WHERE step < 24
)
SELECT sensor_id, CAST(step AS INTEGER) AS step, hour_start, forecast, intercept, slope FROM steps"""

# Recursive CTEs are evaluated iteratively in DuckDB.
AR1_FORECAST_SQL = AR1_FORECAST_SQL.replace("WITH ", "WITH RECURSIVE ", 1)

OUTLIER_FLAGS_SQL = "WITH " + curation.CURATED_CTE + "," + DECODED_CTE + """,
bounds AS (SELECT quantile_cont(temperature, 0.01) AS t_lo, quantile_cont(temperature, 0.99) AS t_hi,
                  quantile_cont(humidity, 0.01) AS h_lo, quantile_cont(humidity, 0.99) AS h_hi
           FROM curated WHERE anomaly_flag = 'Normal')
SELECT msg_offset, temperature, humidity,
  CASE WHEN temperature BETWEEN t_lo AND t_hi AND humidity BETWEEN h_lo AND h_hi THEN 1 ELSE -1 END AS inlier
FROM decoded, bounds
WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND humidity IS NOT NULL AND NOT isnan(humidity)"""


JOINT_OUTLIERS_SQL = "WITH " + curation.CURATED_CTE + "," + DECODED_CTE + "," + FLAGS_CTE + """,
fitted AS (
  SELECT sensor_id, count(*) AS n, avg(temperature) AS t, avg(humidity) AS h, var_samp(temperature) AS tt,
    var_samp(humidity) AS hh, covar_samp(temperature, humidity) AS th
  FROM curated WHERE anomaly_flag = 'Normal' GROUP BY sensor_id),
measured AS (
  SELECT c.msg_offset, c.sensor_id, c.temperature, c.humidity, c.anomaly_flag,
    CASE WHEN n >= 30 AND tt * hh - th * th > 1e-9 * tt * hh THEN
      ((temperature - t) ** 2 * hh - 2 * (temperature - t) * (humidity - h) * th + (humidity - h) ** 2 * tt)
      / (tt * hh - th * th) END AS distance
  FROM classified c LEFT JOIN fitted f ON f.sensor_id = c.sensor_id
  WHERE c.sensor_id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
    AND humidity IS NOT NULL AND NOT isnan(humidity))
SELECT *, CASE WHEN distance > 13.8 THEN -1 WHEN distance IS NOT NULL THEN 1 END AS inlier FROM measured"""

PAST_FORECAST_ERRORS_SQL = "WITH " + curation.CURATED_CTE + """,
hourly AS (SELECT sensor_id, date_trunc('hour', "timestamp") AS h, avg(temperature) AS x FROM curated GROUP BY ALL),
pairs AS (SELECT a.sensor_id, a.h, a.x, b.x AS x_prev FROM hourly a JOIN hourly b
          ON a.sensor_id = b.sensor_id AND a.h = b.h + INTERVAL 1 HOUR),
days AS (SELECT DISTINCT CAST(h AS DATE) AS d FROM hourly),
fit AS (SELECT d, sensor_id, regr_intercept(x, x_prev) AS a, regr_slope(x, x_prev) AS b
        FROM days JOIN pairs ON h < d GROUP BY d, sensor_id HAVING count(*) >= 3 AND count(DISTINCT x_prev) >= 2),
last AS (SELECT d, sensor_id, arg_max(x, h) AS x, max(h) AS h FROM days JOIN hourly ON h < d GROUP BY d, sensor_id),
same AS (SELECT d, sensor_id, hour(h) AS hour, avg(x) AS x FROM days JOIN hourly ON h < d GROUP BY ALL),
steps AS (SELECT o.sensor_id, o.h, o.x AS actual, f.a, f.b, l.x AS last_value, s.x AS same_hour, date_diff('hour', l.h, o.h) AS k
  FROM hourly o JOIN fit f ON f.sensor_id = o.sensor_id AND f.d = CAST(o.h AS DATE)
  JOIN last l ON l.sensor_id = o.sensor_id AND l.d = f.d JOIN same s ON s.sensor_id = o.sensor_id AND s.d = f.d AND s.hour = hour(o.h)),
errors AS (
  SELECT hour(h) AS hour, unnest(['autoregression', 'same_hour', 'last_value']) AS method, unnest([
    abs(CASE WHEN b = 1 THEN last_value + k * a ELSE a * (1 - b ** k) / (1 - b) + b ** k * last_value END - actual),
    abs(same_hour - actual), abs(last_value - actual)]) AS error FROM steps WHERE k <= 24)
SELECT method, CAST(hour AS INTEGER) AS hour, count(*) AS forecasts, median(error) AS median_error FROM errors GROUP BY method, hour"""
