"""Streaming jobs on hand-built record files (made up for the tests):
stream equals batch, restarts neither lose nor repeat records, state carries
across micro-batches, and late records are handled as documented."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas as S
from sensorlake.operators import alerts as A
from sensorlake.operators import decode as D
from sensorlake.operators import quality as Q
from sensorlake.session import work_dir
from sensorlake.streaming import jobs

T0 = dt.datetime(2026, 3, 5, 10, 0, 0)


def payload(sensor, t, h, ts):
    return json.dumps({"sensor_id": sensor, "temperature": t, "humidity": h, "timestamp": ts}).encode()


def write_batch(spark, folder, name, rows):
    df = spark.createDataFrame(rows, S.SENSOR_MESSAGES)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def stream_of(spark, folder):
    return (spark.readStream.schema(S.SENSOR_MESSAGES).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", "1").parquet(folder))


def rows_at(start_offset, n, base_time, sensor=1, late_seconds=0):
    out = []
    for i in range(n):
        bt = base_time + dt.timedelta(seconds=30 * i)
        et = bt - dt.timedelta(seconds=late_seconds)
        t = 45.0 if i % 3 == 0 else 20.0 + i % 7
        out.append((start_offset + i, 0, bt, payload(sensor, t, 50.0, et.strftime("%Y-%m-%d %H:%M:%S"))))
    return out


@pytest.fixture()
def src(spark):
    return work_dir(spark, "src")


def test_alert_stream_equals_batch_and_survives_restart(spark, src):
    first, second = rows_at(0, 40, T0), rows_at(40, 40, T0 + dt.timedelta(hours=1))
    second.append((80, 0, T0, b'{"sensor_id": 2, "temperature": null, "humidity": 95, "timestamp": " x "}'))
    second.append((81, 0, T0, None))
    write_batch(spark, src, "b1", first)
    out, cp = work_dir(spark, "alerts"), work_dir(spark, "cp")
    jobs.alert_stream(stream_of(spark, src), out, cp, console=False)
    write_batch(spark, src, "b2", second)
    jobs.alert_stream(stream_of(spark, src), out, cp, console=False)
    from sensorlake.plans.streams import ALERT_RECORD_SCHEMA, _read_csv
    got = _read_csv(spark, out, ALERT_RECORD_SCHEMA).drop("ingestion_time")
    batch = spark.createDataFrame(first + second, S.SENSOR_MESSAGES)
    want = A.alert_records(D.decode_readings(batch, keep=[])).drop("ingestion_time")
    assert got.count() == 82
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_landing_resumes_without_duplicates(spark, src):
    write_batch(spark, src, "b1", rows_at(0, 25, T0))
    out, cp = work_dir(spark, "land"), work_dir(spark, "cp")
    jobs.land_stream(stream_of(spark, src), out, cp)
    jobs.land_stream(stream_of(spark, src), out, cp)
    write_batch(spark, src, "b2", rows_at(25, 25, T0))
    jobs.land_stream(stream_of(spark, src), out, cp)
    landed = spark.read.schema(S.READING).option("header", True).csv(out)
    assert landed.count() == 50


def test_fan_out_outputs_agree(spark, src):
    rows = rows_at(0, 30, T0)
    write_batch(spark, src, "b1", rows)
    out, cp = work_dir(spark, "fan"), work_dir(spark, "cp")
    jobs.fan_out(stream_of(spark, src), f"{out}/csv", f"{out}/log", cp, console=False)
    lines = spark.read.text(f"{out}/log").select(F.col("value").alias("line"))
    batch = spark.createDataFrame(rows, S.SENSOR_MESSAGES)
    want = A.alert_log_lines(A.filter_status(A.alert_records(D.decode_readings(batch, keep=[]), message="first")))
    assert lines.exceptAll(want).isEmpty() and want.exceptAll(lines).isEmpty()
    assert spark.read.option("header", True).csv(f"{out}/csv").count() == 30


def test_running_stats_state_across_batches(spark, src):
    a, b = rows_at(0, 20, T0), rows_at(20, 20, T0 + dt.timedelta(hours=2), sensor=2)
    write_batch(spark, src, "b1", a)
    write_batch(spark, src, "b2", b)
    out, cp = work_dir(spark, "stats"), work_dir(spark, "cp")
    jobs.running_stats(stream_of(spark, src), out, cp)
    got = {r.sensor_id: r for r in jobs.running_stats_table(out).read(spark).collect()}
    assert got[1].records == 20 and got[2].records == 20
    assert got[1].max_temperature == 45.0


def test_late_record_dropped_by_windows_but_kept_by_alerts(spark, src):
    # Spark drops a record against the watermark the previous micro-batch
    # closed with, so the day-old record arrives two batches after the
    # watermark has moved past its window.
    write_batch(spark, src, "b1", rows_at(0, 20, T0))
    write_batch(spark, src, "b2", rows_at(20, 10, T0 + dt.timedelta(minutes=30)))
    late = rows_at(30, 1, T0 + dt.timedelta(hours=1), sensor=1, late_seconds=86400)
    write_batch(spark, src, "b3", late)
    out, cp = work_dir(spark, "win"), work_dir(spark, "cp")
    jobs.windowed_sensor_stats(stream_of(spark, src), out, cp)
    windows = spark.read.parquet(out)
    day_before = T0 - dt.timedelta(days=1)
    assert windows.where(F.col("window_start") < F.lit(day_before + dt.timedelta(hours=2))).count() == 0
    aout, acp = work_dir(spark, "alerts"), work_dir(spark, "cp")
    jobs.alert_stream(stream_of(spark, src), aout, acp, console=False)
    assert spark.read.option("header", True).csv(aout).count() == 31


def test_stream_dedup_matches_batch_across_batches(spark, src):
    p = payload(1, 20.0, 50.0, "2026-03-05 10:00:00")
    rows1 = [(0, 0, T0, p), (1, 0, T0 + dt.timedelta(seconds=5), p), (2, 0, T0, b""),
             (3, 0, T0 + dt.timedelta(seconds=1), b""), (4, 0, T0, None), (5, 0, T0, None)]
    rows2 = [(6, 0, T0 + dt.timedelta(seconds=500), p), (7, 0, T0 + dt.timedelta(seconds=1200), p),
             (8, 0, T0 + dt.timedelta(seconds=1700), p), (9, 0, T0 + dt.timedelta(seconds=2400), p)]
    write_batch(spark, src, "b1", rows1)
    write_batch(spark, src, "b2", rows2)
    out, cp = work_dir(spark, "dedup"), work_dir(spark, "cp")
    jobs.dedup_stream(stream_of(spark, src), out, cp)
    got = sorted(r.msg_offset for r in jobs.read_deduplicated(spark, out).collect())
    batch = Q.drop_redeliveries(spark.createDataFrame(rows1 + rows2, S.SENSOR_MESSAGES))
    want = sorted(r.msg_offset for r in batch.collect())
    assert got == want == [0, 2, 4, 5, 7, 9]


def test_stream_dedup_over_lagging_partition_null_batch_and_restart(spark, src):
    p, hour = payload(1, 20.0, 50.0, "2026-03-05 10:00:00"), dt.timedelta(hours=1)
    batches = [[(0, 0, T0 + 2 * hour, p), (1, 1, T0 - hour, b"x")],
               [(2, 0, T0 + 2 * hour, None)],
               [(3, 1, T0, p), (4, 0, T0 + 2 * hour + dt.timedelta(seconds=9), p)],
               [(5, 1, T0 + dt.timedelta(seconds=600), p), (6, 1, T0 + 2 * hour, None)]]
    out, cp = work_dir(spark, "dedup"), work_dir(spark, "cp")
    for i, rows in enumerate(batches):
        write_batch(spark, src, f"b{i}", rows)
        if i != 1:  # two batches in one of the runs
            jobs.dedup_stream(stream_of(spark, src), out, cp)
    got = sorted(r.msg_offset for r in jobs.read_deduplicated(spark, out).collect())
    every = spark.createDataFrame([r for rows in batches for r in rows], S.SENSOR_MESSAGES)
    assert got == sorted(r.msg_offset for r in Q.drop_redeliveries(every).collect()) == [0, 1, 2, 3, 6]


def test_stream_dedup_takes_older_copies_of_a_lagging_partition(spark, src):
    """Partition 1 brings older copies of records that partition 0 brought in an earlier batch."""
    p, at = payload(1, 20.0, 50.0, "2026-03-05 10:00:00"), lambda s: T0 + dt.timedelta(seconds=s)
    batches = [[(0, 0, at(300), p), (1, 0, at(300), b"x"), (2, 0, at(2000), None)],
               [(3, 1, at(0), p), (4, 1, at(100), b"y")],
               [(5, 1, at(800), p), (6, 1, at(901), b"x"), (7, 0, at(2100), b"y")],
               [(8, 1, at(3000), b"z"), (9, 0, at(3000), b"z")]]
    out, cp = work_dir(spark, "dedup"), work_dir(spark, "cp")
    for i, rows in enumerate(batches):
        write_batch(spark, src, f"b{i}", rows)
        jobs.dedup_stream(stream_of(spark, src), out, cp, partitions=2)
        so_far = spark.createDataFrame([r for part in batches[:i + 1] for r in part], S.SENSOR_MESSAGES)
        want = sorted(r.msg_offset for r in Q.drop_redeliveries(so_far).collect())
        assert sorted(r.msg_offset for r in jobs.read_deduplicated(spark, out).collect()) == want
    assert want == [1, 2, 3, 4, 6, 7, 8]
    assert spark.read.parquet(f"{out}/held/batch=3").count() == 2  # the state follows what isn't settled


def test_current_state_ignores_older_records(spark, src):
    new = [(0, 0, T0, payload(1, 30.0, 50.0, "2026-03-05 10:00:00"))]
    old = [(1, 0, T0 + dt.timedelta(minutes=1), payload(1, 99.0, 50.0, "2026-03-04 10:00:00"))]
    write_batch(spark, src, "b1", new)
    write_batch(spark, src, "b2", old)
    out, cp = work_dir(spark, "state"), work_dir(spark, "cp")
    jobs.current_state(stream_of(spark, src), out, cp)
    jobs.current_state(stream_of(spark, src), out, cp)
    r = jobs.read_current_state(spark, out).collect()
    assert [(x.sensor_id, x.msg_offset, x.temperature) for x in r] == [(1, 0, 30.0)]


def test_alert_loop_snapshot_keeps_rows_across_restart(spark, src):
    write_batch(spark, src, "b1", rows_at(0, 10, T0))
    out, cp = work_dir(spark, "loop"), work_dir(spark, "cp")
    jobs.alert_loop(stream_of(spark, src), out, cp, idle_seconds=None, console=False)
    write_batch(spark, src, "b2", rows_at(10, 5, T0) + [(15, 0, T0, b"[]")])
    jobs.alert_loop(stream_of(spark, src), out, cp, idle_seconds=None, console=False)
    snap = spark.read.parquet(out)
    assert snap.count() == 16
    odd = snap.where("sensor_id = 0").first()
    assert (odd.temperature, odd.humidity, odd.alert_type) == (0.0, 0.0, "LOW_HUMIDITY")


def test_running_stats_resume_without_double_counting(spark, src):
    write_batch(spark, src, "b1", rows_at(0, 10, T0))
    out, cp = work_dir(spark, "stats"), work_dir(spark, "cp")
    jobs.running_stats(stream_of(spark, src), out, cp)
    jobs.running_stats(stream_of(spark, src), out, cp)
    write_batch(spark, src, "b2", rows_at(10, 10, T0))
    jobs.running_stats(stream_of(spark, src), out, cp)
    got = jobs.running_stats_table(out).read(spark).collect()
    assert [(r.sensor_id, r.records) for r in got] == [(1, 20)]


def test_keyed_table_holds_one_row_per_key_and_rewrites_touched_buckets(spark, tmp_path):
    from sensorlake.streaming.keyed import KeyedTable
    table = KeyedTable(str(tmp_path), "k INT, n BIGINT, v STRING", "k", ["n"], buckets=4)
    assert table.read(spark).isEmpty()
    rows = lambda keys, n: spark.createDataFrame([(k, n, f"{k}-{n}") for k in keys], "k int, n bigint, v string")
    table.merge(rows(range(100), 5), 0)
    for batch in range(1, 9):
        table.merge(rows([7], batch), batch)
    table.merge(rows([7], 1), 8)  # a replayed batch starts from the one before it
    found = {r.k: r.v for r in table.read(spark).collect()}
    assert found == {k: f"{k}-5" for k in range(100)} | {7: "7-7"}
    assert len(list(tmp_path.glob("rows/*/bucket=*"))) <= 5 and len(list(tmp_path.glob("versions/batch=*"))) == 2
