"""Limit rules, labels and scores on hand-built readings, boundaries included."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.operators import alerts as A
from sensorlake.operators import curate as C
from sensorlake.operators.decode import fill_defaults

NAN = float("nan")

# temperature, humidity, flags, type, status, label, score (None: curation drops it)
CASES = [
    (45.5, 55.0, "1000", "HIGH_TEMP", "ALERT", "Anomaly", 50),
    (25.0, 50.0, "0000", "NORMAL", "OK", "Normal", 100),
    (40.98, 0.0, "1001", "HIGH_TEMP", "ALERT", "Anomaly", 0),
    (-4.84, 38.13, "0100", "LOW_TEMP", "ALERT", "Anomaly", 50),
    (25.41, 93.34, "0010", "HIGH_HUMIDITY", "ALERT", "Anomaly", 50),
    (29.01, 5.62, "0001", "LOW_HUMIDITY", "ALERT", "Anomaly", 50),
    (40.0, 90.0, "0000", "NORMAL", "OK", "Normal", 100),
    (0.0, 10.0, "0000", "NORMAL", "OK", "Normal", 100),
    (40.01, 90.01, "1010", "HIGH_TEMP", "ALERT", "Anomaly", 0),
    (-0.01, 9.99, "0101", "LOW_TEMP", "ALERT", "Anomaly", 0),
    (-1.0, 95.0, "0110", "LOW_TEMP", "ALERT", "Anomaly", 0),
    (None, 95.0, "0010", "HIGH_HUMIDITY", "ALERT", None, None),
    (25.0, None, "0000", "NORMAL", "OK", None, None),
    (NAN, 50.0, "0000", "NORMAL", "OK", None, None),
]


@pytest.fixture(scope="module")
def readings(spark):
    rows = [(i, 7, t, h, "2024-02-29 10:00:00") for i, (t, h, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, "i int, sensor_id int, temperature double, humidity double, timestamp string")


def test_alert_columns(readings):
    out = {r.i: r for r in A.alert_records(readings, keep=["i"]).collect()}
    for i, (_, _, flags, typ, status, *_rest) in enumerate(CASES):
        r = out[i]
        assert f"{r.temp_high}{r.temp_low}{r.hum_high}{r.hum_low}" == flags, i
        assert (r.alert_type, r.anomaly_flag) == (typ, status), i
        assert (status == "OK") == (typ == "NORMAL")


def test_messages(spark):
    df = spark.createDataFrame([(40.98, 0.0), (25.0, 50.0)], "temperature double, humidity double")
    flagged = A.threshold_flags(df)
    all_ = [r.alert_message for r in A.alert_message_all(flagged).collect()]
    tidy = [r.alert_message for r in A.alert_message_all(flagged, keep_empty=False).collect()]
    first = [r.alert_message for r in A.alert_message_first(flagged).collect()]
    assert all_ == ["⚠️ Temperature > 40°C |  |  | ⚠️ Humidity < 10%", "✅ Normal"]
    assert tidy == ["⚠️ Temperature > 40°C | ⚠️ Humidity < 10%", "✅ Normal"]
    assert first == ["⚠️ Temperature > 40°C", "✅ Normal"]
    assert all_[0].startswith("⚠️")


def test_log_line(spark):
    df = spark.createDataFrame([(3, 40.0, NAN, "2024-02-29 10:00:00"), (None, None, 5.0, "bad")],
                               "sensor_id int, temperature double, humidity double, timestamp string")
    lines = [r.line for r in A.alert_log_lines(A.alert_records(df, message="first")).collect()]
    assert lines[0] == ("🟢 2024-02-29 10:00:00 | Sensor 3 | Temp: 40.0°C | Humidity: NaN% | "
                        "Status: OK | ✅ Normal")
    assert lines[1] == ("🔴 null | Sensor null | Temp: null°C | Humidity: 5.0% | Status: ALERT | "
                        "⚠️ Humidity < 10%")


def test_curation_labels_and_scores(readings):
    cur = {(r.temperature, r.humidity): r for r in C.curate(readings.drop("i").withColumn(
        "timestamp", readings["timestamp"].cast("timestamp"))).collect()}
    for t, h, _, _, _, label, score in CASES:
        if label is None:
            assert all(not (k[0] == t and k[1] == h) for k in cur) or t is None or (
                isinstance(t, float) and math.isnan(t))
            continue
        r = cur[(t, h)]
        assert (r.anomaly_flag, r.data_quality_score) == (label, score)
        assert (score < 100) == (label == "Anomaly")


def test_defaults_raise_low_humidity(spark):
    df = spark.createDataFrame([(None, 25.0, None, None)],
                               "sensor_id int, temperature double, humidity double, timestamp string")
    r = A.alert_records(fill_defaults(df), message="first").first()
    assert (r.sensor_id, r.humidity, r.alert_type, r.event_time) == (0, 0.0, "LOW_HUMIDITY", None)


def test_alert_summary_on_empty(spark):
    empty = spark.createDataFrame([], "anomaly_flag string")
    assert tuple(A.alert_summary(empty).first()) == (0, 0, 0)


def test_custom_limits(spark):
    df = spark.createDataFrame([(35.0, 50.0)], "temperature double, humidity double")
    assert A.threshold_flags(df, {"temp_high": 30.0}).first().temp_high == 1


measures = st.one_of(st.sampled_from([0.0, 40.0, 10.0, 90.0, -0.01, 40.01, 9.99, 90.01]),
                     st.floats(min_value=-300, max_value=1000, allow_nan=False))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(measures, measures), min_size=1, max_size=30))
def test_alert_label_and_score_coincide(spark, pairs):
    df = spark.createDataFrame([(i, t, h, "2026-03-05 10:00:00") for i, (t, h) in enumerate(pairs)],
                               "sensor_id int, temperature double, humidity double, timestamp string")
    status = {r.sensor_id: r.anomaly_flag for r in A.alert_records(df).collect()}
    cur = C.curate(df.withColumn("timestamp", F.col("timestamp").cast("timestamp")))
    rows = cur.collect()
    assert len(rows) == len(pairs)
    for r in rows:
        alert = status[r.sensor_id] == "ALERT"
        assert alert == (r.anomaly_flag == "Anomaly") == (r.data_quality_score < 100)
