"""Curation jobs against their DuckDB statements over the same tables."""

import pytest

from sensorlake.plans import curation as P
from tests.compare import assert_same_bag

CASES = [
    (P.cast_readings, P.CAST_LINES_SQL, False),
    (P.range_anomalies, P.RANGE_FLAGS_SQL, False),
    (P.anomaly_label, P.ANOMALY_LABELS_SQL, False),
    (P.quality_score, P.QUALITY_SCORES_SQL, False),
    (P.curated_readings, P.CURATED_READINGS_SQL, False),
    (P.sort_by_time, P.TIME_ORDERED_CURATED_SQL, True),
    (P.load_count, P.LOAD_COUNTS_SQL, False),
    (P.first_per_day, P.FIRST_READING_PER_DAY_SQL, False),
    (P.build_dim_date, P.DATE_DIMENSION_SQL, False),
    (P.assign_reading_id, P.READING_IDS_SQL, False),
    (P.daily_sensor_summary, P.DAILY_SENSOR_SUMMARY_SQL, False),
    (P.dashboard_daily_kpis, P.DAILY_KPIS_SQL, False),
    (P.hourly_resample, P.HOURLY_MEANS_SQL, False),
    (P.prepare_forecast_series, P.FORECAST_SERIES_SQL, False),
    (P.training_features, P.TRAINING_FEATURES_SQL, False),
    (P.lag_features, P.LAG_FEATURES_SQL, False),
    (P.remove_replayed_files, P.REPLAYED_FILES_SQL, False),
    (P.reconcile_landing, P.RECONCILED_DAYS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[j.__name__ for j, _, _ in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql, ordered):
    assert_same_bag(job(spark, sf001), duck001, sql, ordered=ordered)
