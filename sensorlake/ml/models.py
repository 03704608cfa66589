"""Model training, evaluation and scoring."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake import rules as R
from sensorlake.operators.percentiles import exact_percentiles
from sensorlake.session import checkpoint_root

SEED = 42
CLASSIFIER_FEATURES = ["sensor_id", "temperature", "humidity"]
TIME_FEATURES = ["hour", "day_of_month", "day_of_week"]


def time_split(df: DataFrame, holdout_days: int = 6, ts: str = "timestamp") -> tuple[DataFrame, DataFrame]:
    """(train, held out): rows dated before the latest date minus
    ``holdout_days`` train; later rows are held out. The cut is a scalar
    subquery, so no row reaches the driver."""
    latest = df.agg(F.max(F.to_date(ts))).scalar()
    cut = F.date_sub(latest, holdout_days)
    day = F.to_date(ts)
    return df.where(day < cut), df.where(day >= cut)


def add_time_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.select("*", F.hour(ts).alias("hour"), F.dayofmonth(ts).alias("day_of_month"),
                     (F.weekday(ts) + 1).alias("day_of_week"))


# ------------------------------------------------------------- classifier


def fit_anomaly_classifier(train: DataFrame, algo: str = "random_forest", num_trees: int = 20,
                           max_depth: int = 8) -> PipelineModel:
    """Predict the 0/1 ``label`` from sensor, temperature and humidity with a
    ``random_forest``, ``boosted_trees`` or ``logistic_regression``. The quality
    score is left out: it encodes the label. The tree settings don't concern the
    logistic regression, which can only split the measures once, along a line."""
    columns = {"labelCol": "label", "featuresCol": "features"}
    if algo == "random_forest":
        classifier = RandomForestClassifier(**columns, numTrees=num_trees, maxDepth=max_depth, maxBins=256, seed=SEED)
    elif algo == "boosted_trees":
        classifier = GBTClassifier(**columns, maxIter=num_trees, maxDepth=max_depth, maxBins=256, seed=SEED)
    elif algo == "logistic_regression":
        classifier = LogisticRegression(**columns)
    else:
        raise ValueError("algo must be 'random_forest', 'boosted_trees' or 'logistic_regression'")
    if train.isEmpty():
        raise ValueError("there are no readings to learn from")
    assembler = VectorAssembler(inputCols=CLASSIFIER_FEATURES, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, classifier]).fit(train)


def classify(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``probability`` (of Anomaly) and ``prediction`` ('Anomaly' when
    the probability exceeds 0.5, else 'Normal')."""
    scored = model.transform(df)
    p = vector_to_array("probability")[1]
    return scored.select(*df.columns, p.alias("probability")).select(
        "*", F.when(F.col("probability") > 0.5, R.LABEL_ANOMALY).otherwise(R.LABEL_NORMAL).alias("prediction"))


def accuracy(scored: DataFrame, truth: str = "anomaly_flag", predicted: str = "prediction") -> DataFrame:
    return scored.agg(F.avg((F.col(truth) == F.col(predicted)).cast("double")).alias("accuracy"),
                      F.count(F.lit(1)).alias("rows"))


# -------------------------------------------------------------- regressor


def fences(rows: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Per column the range outside which values count as extreme: 1.5 times the distance
    of the quartiles beyond them. Columns without values have no limits."""
    quartiles = rows.agg(*[F.percentile_approx(c, [0.25, 0.75], 10_000).alias(c) for c in columns]).first()
    return {c: (q[0] - 1.5 * (q[1] - q[0]), q[1] + 1.5 * (q[1] - q[0])) if q else (float("-inf"), float("inf"))
            for c, q in ((c, quartiles[c]) for c in columns)}


def _clipped(column: str, limits: tuple[float, float]) -> Column:
    low, high = limits
    return F.when(F.col(column) < low, low).when(F.col(column) > high, high).otherwise(F.col(column).cast("double"))


class SensorRegressor:
    """Ridge regression of one measure (``target``) with a weight per sensor beside those of
    the features. The hour also counts as a place in the daily cycle.

    A few absurd readings would drag a least-squares fit along, so the target and the features
    are held within their fences. Sensor weights are not columns of the fit: each follows from
    the sums over the sensor's rows, which takes them out of the normal equations. What is left
    to solve has one row per feature, for any number of sensors. A sensor with few readings, or
    none, stays near the mean of all.
    """

    def __init__(self, target: str, features: list[str], limits: dict[str, tuple[float, float]], scales: list[tuple[float, float]],
                 mean: float, weights: list[float], sensors: DataFrame):
        self.target, self.features, self.limits, self.scales = target, features, limits, scales
        self.mean, self.weights, self.sensors = mean, weights, sensors

    @staticmethod
    def _terms(features: list[str], limits: dict[str, tuple[float, float]]) -> list[Column]:
        angle = F.col("hour") * (2 * math.pi / 24)
        return [_clipped(c, limits[c]) for c in features] + ([F.sin(angle), F.cos(angle)] if "hour" in features else [])

    def _scaled(self) -> list[Column]:
        """The terms with mean 0 and deviation 1 over the training rows; unknown ones are 0."""
        return [F.coalesce((t - m) / d, F.lit(0.0)) for t, (m, d) in zip(self._terms(self.features, self.limits), self.scales)]

    @classmethod
    def fit(cls, train: DataFrame, features: list[str], target: str = "temperature", ridge: float = 1.0,
            sensor_ridge: float = 5.0) -> SensorRegressor:
        """``sensor_ridge`` is how many readings at the overall mean each sensor starts with."""
        train = train.select("sensor_id", target, *features).where(F.col(target).isNotNull()).persist()
        try:
            limits = fences(train, [target, *features])
            terms = cls._terms(features, limits)
            found = train.agg(F.avg(_clipped(target, limits[target])), *[F.avg(t) for t in terms], *[F.stddev_pop(t) for t in terms]).first()
            if found[0] is None:
                raise ValueError("there are no readings to learn from")
            scales = [(m or 0.0, d or 1.0) for m, d in zip(found[1:], found[1 + len(terms):])]
            model = cls(target, features, limits, scales, found[0], [], train)
            names = [f"x{k}" for k in range(len(terms))] + ["y"]
            rows = train.select("sensor_id", *[t.alias(n) for t, n in zip([*model._scaled(), _clipped(target, limits[target]) - model.mean], names)])
            pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]

            def products(table: DataFrame, each) -> np.ndarray:
                sums = table.agg(*[F.sum(each(names[i], names[j])) for i, j in pairs]).first()
                out = np.zeros((len(names), len(names)))
                for (i, j), value in zip(pairs, sums):
                    out[i, j] = out[j, i] = value
                return out

            checkpoint_root(train.sparkSession)
            sums = rows.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in names]).checkpoint()
            held = F.col("n") + sensor_ridge
            normal = products(rows, lambda a, b: F.col(a) * F.col(b)) - products(sums, lambda a, b: F.col(a) * F.col(b) / held)
            # A term that never varies has nothing to say, and no equation of its own.
            model.weights = np.linalg.lstsq(normal[:-1, :-1] + ridge * np.eye(len(terms)), normal[:-1, -1], rcond=None)[0].tolist()
            explained = sum((F.col(n) * w for n, w in zip(names, model.weights)), F.lit(0.0))
            model.sensors = sums.select("sensor_id", ((F.col("y") - explained) / held).alias("sensor_weight")).checkpoint()
            return model
        finally:
            train.unpersist()

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        value = sum((x * w for x, w in zip(self._scaled(), self.weights)), F.lit(self.mean)) + F.coalesce("sensor_weight", F.lit(0.0))
        return df.join(self.sensors, "sensor_id", "left").select(*df.columns, value.alias(out))

    def save(self, path: str) -> None:
        self.sensors.write.mode("overwrite").parquet(f"{path}/sensors")
        rest = json.dumps([self.target, self.features, self.limits, self.scales, self.mean, self.weights])
        self.sensors.sparkSession.createDataFrame([(rest,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SensorRegressor:
        return cls(*json.loads(spark.read.text(f"{path}/weights").first()[0]), spark.read.parquet(f"{path}/sensors"))


def baseline_rmse(train: DataFrame, test: DataFrame, target: str = "temperature") -> float | None:
    """RMSE of predicting each sensor's mean of the training rows (the
    overall training mean for sensors absent from training)."""
    means = train.groupBy("sensor_id").agg(F.avg(target).alias("_m"))
    overall = train.agg(F.avg(target)).scalar()
    j = test.join(means, "sensor_id", "left").select(target, F.coalesce("_m", overall).alias("_p"))
    return j.agg(F.sqrt(F.avg(F.pow(F.col(target) - F.col("_p"), 2)))).first()[0]


# ---------------------------------------------------------------- forecast


def ar1_forecast(hourly: DataFrame, horizon: int = 24, min_pairs: int = 3) -> DataFrame:
    """Per sensor, an AR(1) fit x[h] = a + b x[h-1] by ordinary least squares
    over consecutive-hour pairs, then ``horizon`` recursive steps from the
    last observed hour. Sensors need ``min_pairs`` pairs with at least two
    distinct x[h-1] values.

    Pairs come from a self-join on (sensor_id, hour), whose keys are unique;
    the fit uses the built-in ``regr_slope``/``regr_intercept`` aggregates,
    which merge partial sums across partitions.
    """
    cur = hourly.select("sensor_id", "hour_start", F.col("avg_temperature").alias("x"))
    prev = cur.select("sensor_id", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
                      F.col("x").alias("x_prev"))
    pairs = cur.join(prev, ["sensor_id", "hour_start"])
    fit = pairs.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("x_prev").alias("distinct_prev"),
        F.regr_intercept("x", "x_prev").alias("intercept"), F.regr_slope("x", "x_prev").alias("slope"))
    fit = fit.where((F.col("pairs") >= min_pairs) & (F.col("distinct_prev") >= 2))
    last = cur.groupBy("sensor_id").agg(F.max(F.struct("hour_start", "x")).alias("_l"))
    base = fit.join(last, "sensor_id").select(
        "sensor_id", "intercept", "slope", F.col("_l")["hour_start"].alias("last_hour"),
        F.col("_l")["x"].alias("last_x"))
    steps = base.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    value = F.aggregate(F.sequence(F.lit(1), F.col("step")), F.col("last_x"),
                        lambda acc, _: F.col("intercept") + F.col("slope") * acc)
    return steps.select(
        "sensor_id", F.col("step").cast("int").alias("step"),
        (F.col("last_hour") + F.make_dt_interval(hours=F.col("step"))).alias("hour_start"),
        value.alias("forecast"), "intercept", "slope")


def past_forecasts(hourly: DataFrame, horizon: int = 24, min_pairs: int = 3) -> DataFrame:
    """What each hour's mean temperature would have been forecast as from the hours before its date.

    Returns sensor_id, hour_start, ``actual`` and the forecasts ``autoregression`` (as
    :func:`ar1_forecast` gives it), ``same_hour`` (the mean at that hour of the day) and
    ``last_value``, for hours that have all three. The fits of all dates come from one running
    aggregate over a sensor's hours, of which there are few.
    """
    hours = hourly.select("sensor_id", "hour_start", F.col("avg_temperature").alias("actual"), F.hour("hour_start").alias("hour"),
                          F.unix_date(F.to_date("hour_start")).alias("day"))
    in_order = Window.partitionBy("sensor_id").orderBy("hour_start")
    follows = F.lag("hour_start").over(in_order) == F.col("hour_start") - F.expr("INTERVAL 1 HOUR")
    hours = hours.select("*", F.when(follows, F.lag("actual").over(in_order)).alias("previous"))
    before = lambda *key: Window.partitionBy(*key).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    known = before("sensor_id")
    fit = F.when((F.count("previous").over(known) >= min_pairs) & (F.min("previous").over(known) < F.max("previous").over(known)), F.struct(
        F.regr_intercept("actual", "previous").over(known).alias("intercept"), F.regr_slope("actual", "previous").over(known).alias("slope")))
    fitted = hours.select("sensor_id", "hour_start", "actual", fit.alias("fit"), F.max(F.struct("hour_start", "actual")).over(known).alias("last"),
                          F.avg("actual").over(before("sensor_id", "hour")).alias("same_hour"))
    steps = ((F.unix_seconds("hour_start") - F.unix_seconds("last.hour_start")) / 3600).cast("int")
    value = F.aggregate(F.sequence(F.lit(1), steps), F.col("last.actual"), lambda x, _: F.col("fit.intercept") + F.col("fit.slope") * x)
    return fitted.select("sensor_id", "hour_start", "actual", F.when(steps.between(1, horizon), value).alias("autoregression"), "same_hour",
                         F.col("last.actual").alias("last_value")).dropna()


# ---------------------------------------------------------------- outliers


def outlier_bounds(baseline: DataFrame, low: float = 0.01, high: float = 0.99) -> DataFrame:
    """One row of exact percentile bounds (linear interpolation between closest
    ranks) for temperature and humidity; nulls without a baseline."""
    measures = baseline.select(F.explode(F.create_map(F.lit("t"), "temperature", F.lit("h"), "humidity")).alias("measure", "value"))
    bounds = exact_percentiles(measures, "measure", "value", [low, high])
    none = [None, None]
    return baseline.sparkSession.createDataFrame([(*bounds.get("t", none), *bounds.get("h", none))],
                                                 "t_lo double, t_hi double, h_lo double, h_hi double")


def flag_outliers(readings: DataFrame, bounds: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``inlier`` = 1 when both measures lie within their bounds, else -1.
    The one-row bounds are read as scalar subqueries."""
    keep = keep or []
    t_lo, t_hi, h_lo, h_hi = (bounds.select(c).scalar() for c in ("t_lo", "t_hi", "h_lo", "h_hi"))
    inside = F.col("temperature").between(t_lo, t_hi) & F.col("humidity").between(h_lo, h_hi)
    return readings.select(*keep, "temperature", "humidity",
                           F.when(inside, 1).otherwise(-1).alias("inlier"))



def joint_outliers(readings: DataFrame, baseline: DataFrame, least_readings: int = 30, limit: float = 13.8) -> DataFrame:
    """Add ``distance``, how far temperature and humidity together lie from the sensor's baseline
    (squared Mahalanobis distance), and ``inlier``: -1 above the limit, else 1.

    Both are null where the baseline has too few readings, or all of them lie on one line. The
    baseline shrinks to one row per sensor, from sums that add up across partitions.
    """
    t, h = F.col("temperature"), F.col("humidity")
    fitted = baseline.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("_n"), F.avg(t).alias("_t"), F.avg(h).alias("_h"),
                                               F.var_samp(t).alias("_tt"), F.var_samp(h).alias("_hh"), F.covar_samp(t, h).alias("_th"))
    spread = F.col("_tt") * F.col("_hh")
    area = spread - F.col("_th") * F.col("_th")
    dt, dh = t - F.col("_t"), h - F.col("_h")
    distance = (dt * dt * F.col("_hh") - 2 * dt * dh * F.col("_th") + dh * dh * F.col("_tt")) / area
    usable = (F.col("_n") >= least_readings) & (area > 1e-9 * spread)
    return (readings.join(fitted, "sensor_id", "left").select(*readings.columns, F.when(usable, distance).alias("distance"))
            .select("*", F.when(F.col("distance") > limit, -1).when(F.col("distance").isNotNull(), 1).alias("inlier")))
