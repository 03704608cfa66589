"""Queries without a SQL statement: sketches against exact answers, models
against their quality bars, streams against the batch jobs."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import alerts as A
from sensorlake.plans import alerting, modeling, reports, streams
from tests.compare import assert_same_bag
from tests.conftest import data_dir


def test_breach_records_match_sql(spark, sf001, duck001):
    assert_same_bag(alerting.filter_alerts(spark, sf001).drop("ingestion_time"), duck001,
                    alerting.BREACH_RECORDS_SQL)


def test_stamp_times_one_processing_time(spark, sf001):
    t = alerting.stamp_times(spark, sf001)
    assert t.select("ingestion_time").distinct().count() == 1


def _rank_bounds(values, q):
    v = sorted(values)
    n = len(v)
    lo = min(max(math.ceil((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return v[lo - 1], v[hi - 1]


def test_approx_percentiles_within_rank_error(spark, sf001):
    got = {r.sensor_id: r for r in reports.approx_temperature_percentiles(spark, sf001).collect()}
    dec = reports.timed(spark, sf001).where("sensor_id is not null and temperature is not null and not isnan(temperature)")
    pdf = dec.select("sensor_id", "temperature").toPandas()
    for sid, grp in pdf.groupby("sensor_id"):
        r = got[sid]
        assert r.readings == len(grp)
        vals = grp["temperature"].tolist()
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = _rank_bounds(vals, q)
            assert lo <= v <= hi and v in set(vals), (sid, q)


def test_broker_lag_percentiles_within_rank_error(spark, sf001):
    got = {r.broker_date: r for r in reports.broker_lag_percentiles(spark, sf001).collect()}
    t = reports.timed(spark, sf001).where("event_time is not null").select(
        F.to_date("broker_time").alias("d"),
        ((F.unix_micros("broker_time") - F.unix_micros("event_time")) / 1e6).alias("lag")).toPandas()
    for d, grp in t.groupby("d"):
        r = got[d]
        assert r.records == len(grp)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = _rank_bounds(grp["lag"].tolist(), q)
            assert lo - 1e-6 <= v <= hi + 1e-6, (d, q)


def test_approx_distinct_sensors(spark, sf001):
    got = reports.approx_distinct_sensors_per_day(spark, sf001).toPandas()
    exact = (reports.timed(spark, sf001).where("sensor_id is not null and event_time is not null")
             .groupBy(F.to_date("event_time").alias("event_date"))
             .agg(F.count_distinct("sensor_id").alias("exact"), F.count(F.lit(1)).alias("n")).toPandas())
    m = got.merge(exact, on="event_date")
    assert len(m) == len(got) == len(exact)
    assert (m["records"] == m["n"]).all()
    err = (m["distinct_sensors"] - m["exact"]).abs() / m["exact"]
    assert (err <= 0.15).all() and (err <= 0.05).mean() >= 0.95


def test_frequent_sensors_threshold(spark, sf001):
    got = {r.sensor_id: r.records for r in reports.frequent_sensors(spark, sf001).collect()}
    counts = reports.timed(spark, sf001).where("sensor_id is not null").groupBy("sensor_id").count().toPandas()
    n = counts["count"].sum()
    for sid, c in zip(counts["sensor_id"], counts["count"]):
        if c >= 0.01 * n:
            assert sid in got and abs(got[sid] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert sid not in got


def test_classifier_quality_bar(spark, sf001):
    out = modeling.fit_anomaly_classifier(spark, sf001).toPandas()
    assert (out["prediction"] == out["anomaly_flag"]).mean() >= 0.98
    assert ((out["probability"] > 0.5) == (out["prediction"] == "Anomaly")).all()
    assert out["probability"].between(0, 1).all()


@pytest.mark.parametrize("size, target", [("sf0.001", "temperature"), ("sf0.001", "humidity"),
                                          ("sf0.01", "temperature")])
def test_regressor_is_no_worse_than_sensor_means(spark, size, target):
    from sensorlake.ml.models import baseline_rmse, time_split
    folder = data_dir(size)
    out = modeling.fit_reading_regressor(spark, folder, target=target).toPandas()
    rmse = math.sqrt(((out[target] - out["prediction"]) ** 2).mean())
    train, held = time_split(modeling.regression_rows(spark, folder))
    assert rmse <= baseline_rmse(train, held, target) + 1e-9


@pytest.mark.parametrize("algo", ["random_forest", "boosted_trees", "logistic_regression"])
def test_each_classifier_learns_a_limit(spark, algo):
    from sensorlake.ml.models import classify, fit_anomaly_classifier
    # Made-up readings, anomalous above 40 degrees.
    rows = spark.range(400).selectExpr("int(id % 5) AS sensor_id", "double(id % 80) AS temperature", "50D AS humidity",
                                       "int(id % 80 > 40) AS label")
    model = fit_anomaly_classifier(rows, algo, num_trees=5, max_depth=3)
    wrong = classify(model, rows).where("(prediction = 'Anomaly') != (label = 1)")
    assert wrong.count() <= 10


def test_regressor_follows_its_features(spark, tmp_path):
    from sensorlake.ml.models import SensorRegressor
    # Made-up readings that follow the hour of the day.
    rows = spark.range(20 * 24).selectExpr(
        "timestamp_seconds(1772323200 + id * 3600) AS timestamp", "1 AS sensor_id",
        "id % 24 AS hour", "20D + id % 24 AS temperature")
    reg = SensorRegressor.fit(rows, ["hour"], ridge=0.0)
    assert all(abs(r.temperature - r.prediction) < 1e-6 for r in reg.predict(rows).collect())
    reg.save(str(tmp_path))
    assert SensorRegressor.load(spark, str(tmp_path)).predict(rows).collect() == reg.predict(rows).collect()


def test_regressor_equals_a_plain_ridge_regression(spark):
    """Sensor weights taken out of the equations are those of a fit with a column per sensor.
    One made-up reading is absurd and changes little."""
    import numpy as np
    from sensorlake.ml.models import SensorRegressor
    rng = np.random.default_rng(3)
    sensor, x = rng.integers(0, 6, 400), rng.normal(size=400)
    y = sensor * 2.0 + 3 * x + rng.normal(size=400) * 0.1
    rows = [(int(s), float(a), float(b)) for s, a, b in zip(sensor, x, y)]
    fit = lambda rows: SensorRegressor.fit(spark.createDataFrame(rows, "sensor_id int, x double, temperature double"), ["x"], ridge=2.0)
    model = fit(rows)
    (mean, deviation), = model.scales
    low, high = model.limits["x"]
    columns = np.column_stack([(np.clip(x, low, high) - mean) / deviation, sensor[:, None] == np.arange(6)])
    target = np.clip(y, *model.limits["temperature"])
    plain = np.linalg.solve(columns.T @ columns + np.diag([2.0] + [5.0] * 6), columns.T @ (target - target.mean()))
    weights = {r.sensor_id: r.sensor_weight for r in model.sensors.collect()}
    assert np.allclose([*model.weights, *(weights[k] for k in range(6))], plain)
    assert np.allclose(fit([*rows, (0, 0.0, 99_999.0)]).weights, model.weights, atol=0.1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_compared_models_meet_their_bars(spark, scale):
    from tests.conftest import data_dir
    found = {(r.target, r.algorithm): r for r in modeling.compare_models(spark, data_dir(scale)).collect()}
    assert len(found) == 5 and len({r.held_out_rows for r in found.values()}) == 1
    assert min(r.error for (target, _), r in found.items() if target == "anomaly_flag") <= 0.02
    assert all(found[t, "linear_regression"].error <= found[t, "linear_regression"].baseline_error for t in ("temperature", "humidity"))


def test_models_need_readings(spark):
    from sensorlake.ml.models import SensorRegressor, fit_anomaly_classifier
    none = spark.createDataFrame([], "sensor_id int, temperature double, humidity double, label int, hour int")
    for fit in (fit_anomaly_classifier, lambda rows: SensorRegressor.fit(rows, ["hour"])):
        with pytest.raises(ValueError, match="no readings"):
            fit(none)


def test_forecast_recursion(spark, sf001):
    f = modeling.forecast_readings(spark, sf001).toPandas().sort_values(["sensor_id", "step"])
    for _, g in f.groupby("sensor_id"):
        v = g["forecast"].tolist()
        a, b = g["intercept"].iloc[0], g["slope"].iloc[0]
        assert len(v) == 24
        for k in range(1, 24):
            assert math.isclose(v[k], a + b * v[k - 1], rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def alerts_first(spark, sf0001):
    return alerting.records(spark, sf0001, "first", keep=["msg_offset"])


def test_stream_jobs_equal_batch(spark, sf0001, alerts_first):
    dec = alerting.decoded(spark, sf0001)
    landed = streams.land_raw_stream(spark, sf0001)
    assert landed.count() == dec.count()
    feed = streams.alert_feed(spark, sf0001)
    lines = A.alert_log_lines(A.filter_status(alerts_first))
    assert feed.exceptAll(lines).isEmpty() and lines.exceptAll(feed).isEmpty()
    counts = {r.alert_type: r.records for r in streams.stream_alert_counts(spark, sf0001).collect()}
    want = {r.alert_type: r["count"] for r in alerts_first.groupBy("alert_type").count().collect()}
    assert counts == want
    stats = streams.running_stats(spark, sf0001).toPandas().sort_values("sensor_id").reset_index(drop=True)
    whole = dec.where("sensor_id is not null").groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("records"), *reports.RP.measure_stats("avg_max_min"))
    want = whole.select(*stats.columns).toPandas().sort_values("sensor_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(stats, want, check_dtype=False, rtol=1e-9)


def test_stream_curation_and_state_equal_batch(spark, sf0001, alerts_first):
    cur = streams.stream_curated_readings(spark, sf0001)
    dec = alerting.decoded(spark, sf0001)
    from sensorlake.functions.text_casts import parse_time
    from sensorlake.operators import curate as C
    ok = dec.select(parse_time(F.col("timestamp")).alias("timestamp"), "sensor_id", "temperature", "humidity").where(
        "timestamp is not null and sensor_id is not null and temperature is not null and not isnan(temperature)"
        " and humidity is not null and not isnan(humidity)")
    want = C.curate(ok)
    assert cur.exceptAll(want).isEmpty() and want.exceptAll(cur).isEmpty()
    state = streams.sensor_current_state(spark, sf0001)
    valid = alerts_first.where("sensor_id is not null and event_time is not null")
    best = valid.groupBy("sensor_id").agg(F.max(F.struct("event_time", "msg_offset")).alias("b"))
    got = {r.sensor_id: (r.event_time, r.msg_offset) for r in state.collect()}
    assert got == {r.sensor_id: (r.b.event_time, r.b.msg_offset) for r in best.collect()}
