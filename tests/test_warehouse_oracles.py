"""Warehouse jobs against their DuckDB statements over the same tables."""

import pytest

from sensorlake.plans import warehouse as P
from tests.compare import assert_same_bag

CASES = [
    (P.load_dim_sensor, P.DIM_SENSOR_SQL),
    (P.load_dim_location, P.DIM_LOCATION_SQL),
    (P.constraint_violations, P.CONSTRAINT_VIOLATIONS_SQL),
    (P.fk_orphans, P.FK_ORPHANS_SQL),
    (P.star_join, P.STAR_ROWS_SQL),
    (P.locate_readings_in_time, P.LOCATED_READINGS_SQL),
    (P.anomaly_rate_by_location, P.ANOMALY_RATE_BY_LOCATION_SQL),
    (P.anomaly_rate_by_sensor_model, P.ANOMALY_RATE_BY_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_same_bag(job(spark, sf001), duck001, sql)
