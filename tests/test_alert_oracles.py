"""Alert jobs against their DuckDB statements over the same tables."""

import pytest

from sensorlake.plans import alerting as P
from tests.compare import assert_same_bag

CASES = [
    (P.decode_readings, P.DECODED_READINGS_SQL),
    (P.fill_defaults, P.READINGS_WITH_DEFAULTS_SQL),
    (P.drop_incomplete, P.COMPLETE_READINGS_SQL),
    (P.threshold_flags, P.LIMIT_FLAGS_SQL),
    (P.classify_alert_type, P.ALERT_TYPES_SQL),
    (P.alert_status, P.ALERT_STATUS_SQL),
    (P.alert_message_all, P.ALL_SLOT_MESSAGES_SQL),
    (P.alert_message_first, P.FIRST_BREACH_MESSAGES_SQL),
    (P.alert_log_lines, P.ALERT_LOG_LINES_SQL),
    (P.alert_summary, P.ALERT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_same_bag(job(spark, sf001), duck001, sql)
