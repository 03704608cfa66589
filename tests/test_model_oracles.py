"""Forecast and outlier jobs against DuckDB statements; published payloads
decode back to the curated readings."""

import pytest
from pyspark.sql import functions as F

from sensorlake.ml import models
from sensorlake.operators.decode import decode_readings
from sensorlake.plans import curation, modeling
from tests.compare import assert_same_bag

CASES = [
    (modeling.flag_joint_outliers, modeling.JOINT_OUTLIERS_SQL),
    (modeling.forecast_readings, modeling.AR1_FORECAST_SQL),
    (modeling.backtest_forecasts, modeling.PAST_FORECAST_ERRORS_SQL),
    (modeling.flag_outliers, modeling.OUTLIER_FLAGS_SQL),
    (curation.union_readings, curation.UNION_READINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_same_bag(job(spark, sf001), duck001, sql)


def test_published_payloads_decode_to_curated(spark, sf001):
    values = modeling.publish_readings(spark, sf001)
    back = decode_readings(values.select(F.col("value").alias("payload")), keep=[])
    cur = curation.curated(spark, sf001).select(
        "sensor_id", "temperature", "humidity", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"))
    assert back.exceptAll(cur).isEmpty() and cur.exceptAll(back).isEmpty()


def test_compared_models_learn_from_saved_rows(spark, sf0001, monkeypatch, capsys):
    """A fit passes over its rows many times, so they must not be split by date each time."""
    class Seen(Exception):
        pass

    def fit(train, algo):
        train.explain()
        raise Seen

    monkeypatch.setattr(models, "fit_anomaly_classifier", fit)
    with pytest.raises(Seen):
        modeling.compare_models(spark, sf0001)
    plan = capsys.readouterr().out
    assert "Scan ExistingRDD" in plan and "ubquery" not in plan and "Filter" not in plan
