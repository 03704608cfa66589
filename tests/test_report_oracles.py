"""Report jobs against their DuckDB statements over the same tables."""

import pytest

from sensorlake.plans import reports as P
from tests.compare import assert_same_bag

CASES = [
    (P.hourly_sensor_stats, P.HOURLY_SENSOR_STATS_SQL),
    (P.daily_alert_trend, P.DAILY_ALERT_TREND_SQL),
    (P.alert_type_pivot, P.ALERT_TYPE_PIVOT_SQL),
    (P.top_alerting_sensors, P.TOP_ALERTING_SENSORS_SQL),
    (P.alert_episodes, P.ALERT_EPISODES_SQL),
    (P.sensor_health_report, P.SENSOR_HEALTH_SQL),
    (P.late_arrival_report, P.LATE_ARRIVALS_SQL),
    (P.payload_validation_report, P.PAYLOAD_ISSUES_SQL),
    (P.quarantine_bad_messages, P.QUARANTINE_SQL),
    (P.dedup_redelivered_messages, P.REDELIVERY_DEDUP_SQL),
    (P.frequent_sensors, P.FREQUENT_SENSORS_SQL),
    (P.sensor_silences, P.SENSOR_SILENCES_SQL),
    (P.daily_issue_trend, P.DAILY_ISSUE_TREND_SQL),
    (P.sensor_drift_report, P.SENSOR_DRIFT_SQL),
    (P.firmware_quality_report, P.FIRMWARE_QUALITY_SQL),
    (P.compare_floor_peers, P.FLOOR_PEER_GAPS_SQL),
    (P.audit_device_registry, P.REGISTRY_FINDINGS_SQL),
    (P.floor_alert_peaks, P.FLOOR_ALERT_PEAKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_same_bag(job(spark, sf001), duck001, sql)


def test_medians_of_others_on_small_floors(spark):
    """Made-up floors of 1 to 7 sensors, with ties."""
    from statistics import median
    from sensorlake.operators.fleet import floor_peer_gaps
    values = {(f, s): float((s * 7 + f) % 4) for f in range(1, 8) for s in range(f)}
    hourly = spark.createDataFrame([(f * 10 + s, 1, v, -v) for (f, s), v in values.items()],
                                   "sensor_id int, hour_start int, avg_temperature double, avg_humidity double")
    floors = spark.createDataFrame([(f * 10 + s, "b", f) for f, s in values], "sensor_id int, building string, floor int")
    want = {f * 10 + s: v - median(w for (g, r), w in values.items() if g == f and r != s) for (f, s), v in values.items() if f > 2}
    assert {r.sensor_id: r.temperature_gap for r in floor_peer_gaps(hourly, floors).collect()} == want
