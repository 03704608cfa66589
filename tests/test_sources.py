"""CSV landing folders, the orphan policies of the refresh, and seed rows."""

import datetime as dt

import pytest

from sensorlake import schemas as S
from sensorlake.operators import warehouse as W
from sensorlake.plans import warehouse as PW
from sensorlake.session import work_dir
from sensorlake.sources import files

# Landing lines made up for the tests.
LINES = [("1", "25.4", "50", "2024-02-29 10:00:00"), ("4", "45", "95", "2024-02-29 11:00:00")]


def test_csv_scan_reads_by_header_name_and_falls_back(spark):
    root = work_dir(spark, "landing")
    spark.createDataFrame(LINES, S.LANDING_CSV).write.option("header", True).csv(f"{root}/ok")
    good = files.csv_scan(spark, f"{root}/ok", S.LANDING_CSV)
    assert sorted(tuple(r) for r in good.drop("source_file").collect()) == sorted(LINES)
    swapped = spark.createDataFrame(LINES, S.LANDING_CSV).select("temperature", "sensor_id", "humidity", "timestamp")
    swapped.write.option("header", True).csv(f"{root}/swapped")
    both = files.csv_scan(spark, f"{root}/{{ok,swapped}}", S.LANDING_CSV).drop("source_file")
    assert sorted(tuple(r) for r in both.collect()) == sorted(LINES * 2)
    good.drop("humidity", "source_file").write.option("header", True).csv(f"{root}/short")
    with pytest.raises(ValueError, match="no header"):
        files.csv_scan(spark, f"{root}/short", S.LANDING_CSV)
    fallback = files.csv_scan(spark, f"{root}/missing", S.LANDING_CSV, fallback=f"{root}/ok")
    assert fallback.count() == 2


def test_orphan_policies(spark):
    landed = spark.createDataFrame([("f", *r) for r in LINES], S.LANDED_READINGS)
    dim = W.seed_dim_sensor(spark, now=dt.datetime(2026, 1, 1))
    wh = PW.Warehouse(spark, work_dir(spark, "wh"), "wh_orphans")
    wh.create()
    kept = PW.refresh_warehouse(spark, wh, landed, dim_sensor=dim, on_orphan="keep")
    assert kept.count() == 2
    quarantined = PW.refresh_warehouse(spark, wh, landed, dim_sensor=dim, on_orphan="quarantine")
    assert [r.sensor_id for r in quarantined.collect()] == [1]
    assert [r.sensor_id for r in wh.read("fact_orphans").collect()] == [4]
    with pytest.raises(PW.OrphanFactsError):
        PW.refresh_warehouse(spark, wh, landed, dim_sensor=dim, on_orphan="fail")


def test_seed_rows(spark):
    assert W.seed_dim_sensor(spark).count() == 3
    assert [r.room for r in W.seed_dim_location(spark).orderBy("location_id").collect()] == ["301", "201", "101"]


def test_refresh_from_landing_folder(spark, sf0001):
    root = work_dir(spark, "landing")
    spark.createDataFrame(LINES, S.LANDING_CSV).write.option("header", True).csv(f"{root}/parts")
    fact = PW.batch_etl_refresh(spark, sf0001, landing=f"{root}/parts")
    assert sorted(r.reading_id for r in fact.collect()) == [1, 2]


def test_csv_round_trip_keeps_text(spark):
    # Odd device time texts, made up for the test.
    rows = [(1, 25.4, float("nan"), "line\nbreak"), (2, None, 1.5, ' "quoted", and  blanks  '),
            (3, 1e-7, -0.0, "")]
    df = spark.createDataFrame(rows, S.READING)
    out = work_dir(spark, "csv")
    files.csv_export(df, out)
    back = files.csv_read_back(spark, out, S.READING).orderBy("sensor_id").collect()
    assert back[0].timestamp == "line\nbreak" and back[0].humidity != back[0].humidity
    assert back[1].timestamp == ' "quoted", and  blanks  ' and back[1].temperature is None
    assert back[2].temperature == 1e-7 and back[2].timestamp in ("", None)
