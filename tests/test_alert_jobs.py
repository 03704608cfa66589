"""Alert episodes and notifications from the stream: equal to plain versions, however the
records are cut into micro-batches, with partitions that lag behind, and after restarts."""

import contextlib
import datetime as dt
import io
import os
import random

import pytest

from sensorlake import schemas as S
from sensorlake.operators import episodes
from sensorlake.plans import streams as P
from sensorlake.sources.tables import message_stream
from sensorlake.streaming import alert_jobs as J
from tests.compare import assert_same_bag

START = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("job,sql", [(P.stream_alert_episodes, P.TIMED_EPISODES_SQL), (P.stream_alert_notifications, P.SENT_ALERTS_SQL)],
                         ids=["episodes", "notifications"])
def test_jobs_match_sql(spark, sf001, duck001, job, sql):
    assert_same_bag(job(spark, sf001), duck001, sql)


def made_up_batches(seed: int, batches: int) -> list[list[tuple]]:
    """Made-up readings of few sensors, many out of order. Partition 1 lags behind, and partition 2 comes late."""
    rng, out, offset = random.Random(seed), [[] for _ in range(batches + 2)], 0
    for k in range(900):
        now = START + dt.timedelta(seconds=k * 40 + rng.randint(0, 30))
        partition = rng.randint(0, 2)
        event = now - dt.timedelta(seconds=rng.choice([0, 5, 60, 400, 599, 600, 700, -30]))
        reading = '{"sensor_id": %d, "temperature": %s, "humidity": 50, "timestamp": "%s"}' % (
            rng.choice([1, 1, 1, 2, 3]), rng.choice([20, 45, 45, 45, -3, "NaN"]), event.strftime("%Y-%m-%d %H:%M:%S"))
        offset += 1
        out[k * batches // 900 + partition].append((offset, partition, now, reading.encode()))
    return out


def run_stream(spark, folder, batches, job, restart_after):
    """Feed one file per micro-batch; every restart continues from the checkpoint."""
    source = folder / "in"
    for k, rows in enumerate(batches):
        part = folder / f"part{k}"
        spark.createDataFrame(rows, S.SENSOR_MESSAGES).coalesce(1).write.parquet(str(part))
        source.mkdir(exist_ok=True)
        target = source / f"{k:03}.parquet"
        next(part.glob("part-*.parquet")).rename(target)
        os.utime(target, (1_000_000 + k, 1_000_000 + k))
        if k in restart_after or k == len(batches) - 1:
            job(spark.readStream.schema(S.SENSOR_MESSAGES).option("maxFilesPerTrigger", 1).parquet(str(source)), str(folder / "out"), str(folder / "cp"))


@pytest.mark.parametrize("seed,batches,restart_after", [(1, 1, []), (2, 6, [2, 3])])
def test_batches_and_restarts_change_nothing(spark, tmp_path, seed, batches, restart_after):
    parts = [rows for rows in made_up_batches(seed, batches) if rows]
    folder = tmp_path / "tables"
    folder.mkdir()
    spark.createDataFrame([r for rows in parts for r in rows], S.SENSOR_MESSAGES).write.parquet(str(folder / "all"))
    con = duck_over(folder)
    names = spark.createDataFrame([(1, "one", "hall")], "sensor_id long, sensor_name string, location_name string")
    (tmp_path / "e").mkdir()
    run_stream(spark, tmp_path / "e", parts, lambda s, out, cp: J.alert_episodes(s, out, cp, partitions=3), restart_after)
    assert_same_bag(J.read_alert_episodes(spark, str(tmp_path / "e/out"), partitions=3), con, P.TIMED_EPISODES_SQL)
    (tmp_path / "n").mkdir()
    run_stream(spark, tmp_path / "n", parts, lambda s, out, cp: J.alert_notifications(s, names, out, cp, partitions=3), restart_after)
    assert_same_bag(J.read_notifications(spark, str(tmp_path / "n/out")), con, P.SENT_ALERTS_SQL)
    held = spark.read.parquet(str(tmp_path / "e/out/records"))
    assert held.groupBy("batch").count().agg({"count": "min"}).first()[0] < 200  # the state follows what is open


def plan_of(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_alerts_are_decoded_once_per_batch(spark, sf0001, tmp_path, monkeypatch):
    """What follows starts from alerts that are saved, not from a cache that several steps fill at once."""
    plans, throttle = [], J.throttle
    monkeypatch.setattr(J, "throttle", lambda events, *rest: plans.append(plan_of(events)) or throttle(events, *rest))
    names = spark.createDataFrame([(1, "one", "hall")], "sensor_id long, sensor_name string, location_name string")
    J.alert_notifications(message_stream(spark, sf0001), names, str(tmp_path / "out"), str(tmp_path / "cp"))
    assert plans and not any("InMemory" in p or "payload" in p for p in plans)


def duck_over(folder):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW sensor_messages AS SELECT * FROM read_parquet('{folder}/all/*.parquet')")
    con.execute("CREATE TABLE sensors AS SELECT 1::BIGINT AS sensor_id, 'one' AS sensor_name, '' AS sensor_type, '' AS model, '' AS status, "
                "NULL::TIMESTAMP AS creation_date, 1::BIGINT AS location_id")
    con.execute("CREATE TABLE locations AS SELECT 1::BIGINT AS location_id, 'hall' AS location_name")
    return con


def test_more_records_take_more_tasks(spark, monkeypatch):
    """Each task sorts about as many records however many there are, so its memory stays the same."""
    records = spark.range(3000).selectExpr(
        "CAST(id % 50 AS INT) AS sensor_id", "timestamp_seconds(id * 60) AS event_time", "id AS msg_offset",
        "id % 7 < 5 AS is_alert", "45D AS temperature", "50D AS humidity")
    none = spark.createDataFrame([], episodes.EPISODE)
    whole = episodes.episodes_so_far(records, none, None)
    monkeypatch.setattr(episodes, "TASK_RECORDS", 100)
    spread = episodes.episodes_so_far(records, none, None)
    assert spread.rdd.getNumPartitions() >= 3000 // 100
    key = lambda r: (r.sensor_id, r.first_offset)
    assert sorted(spread.collect(), key=key) == sorted(whole.collect(), key=key)
