"""The warehouse load from the stream: equal to its SQL, however the records are cut into
micro-batches, with partitions that lag behind, and after restarts."""

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import warehouse as W
from sensorlake.plans import streams as P
from sensorlake.streaming import warehouse_jobs as J
from tests.compare import assert_same_bag
from tests.test_alert_jobs import duck_over, made_up_batches, run_stream


def test_matches_sql(spark, sf001, duck001):
    assert_same_bag(P.stream_warehouse_load(spark, sf001).drop("ingestion_time"), duck001, P.STREAMED_FACTS_SQL)


@pytest.mark.parametrize("batches,restart_after", [(4, [1])])
def test_batches_and_restarts_change_nothing(spark, tmp_path, batches, restart_after):
    parts = [rows for rows in made_up_batches(5, batches) if rows]
    # Made-up copies of earlier records, which another partition brings later, and records that make no fact.
    again = [(10_000 + offset, 1, at, payload) for offset, partition, at, payload in parts[0] if partition == 1]
    parts[1] = sorted(parts[1] + again[::3] + [(20_000, 2, parts[1][0][2], None), (20_001, 2, parts[1][0][2], b"[]")], key=lambda r: r[2])
    folder = tmp_path / "tables"
    folder.mkdir()
    every = spark.createDataFrame([r for rows in parts for r in rows], "msg_offset long, topic_partition int, broker_time timestamp, payload binary")
    every.write.parquet(str(folder / "all"))
    sensors = spark.createDataFrame([(1, "one", "", "", "", None, 1)] * 2, "sensor_id long, sensor_name string, sensor_type string, model string, "
                                    "status string, creation_date timestamp, location_id long")
    run_stream(spark, tmp_path, parts, lambda s, out, cp: J.load_facts(s, sensors, out, cp, partitions=3), restart_after)
    out, con = str(tmp_path / "out"), duck_over(folder)
    facts = J.read_facts(spark, out)
    assert_same_bag(facts.drop("ingestion_time"), con, P.STREAMED_FACTS_SQL)
    rejected = J.read_quarantine(spark, out)
    assert {(r.msg_offset, r.reason) for r in rejected.where("msg_offset >= 20000").collect()} == {(20_000, "null_payload"), (20_001, "not_object")}
    kept = con.execute("SELECT count(*) FROM (" + P.REDELIVERY_DEDUP_SQL + ")").fetchone()[0]
    assert facts.count() + rejected.count() == kept < every.count()
    readings = every.where(F.col("msg_offset").isin([r.reading_id for r in facts.select("reading_id").collect()])).select(
        F.to_timestamp(F.get_json_object(F.col("payload").cast("string"), "$.timestamp")).alias("timestamp"))
    assert sorted(J.read_dim_date(spark, out).collect()) == sorted(W.dim_date(readings).collect())
