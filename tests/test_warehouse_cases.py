"""Curation and warehouse cases on hand-built landing lines (made up for the tests)."""

import datetime as dt

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from sensorlake import schemas as S
from sensorlake.operators import curate as C
from sensorlake.operators import warehouse as W
from sensorlake.operators.sequence import lagged_values
from sensorlake.plans import warehouse as PW
from sensorlake.session import work_dir

LINES = [
    ("a.csv", "3.0", " 25.410 ", "50", "2024-02-29 23:59:59"),
    ("a.csv", "1", "NA", "50", "2024-02-29 10:00:00"),
    ("a.csv", "1", "25,4", "50", "2024-02-29 10:00:00"),
    ("a.csv", "1", "inf", "50", "2024-02-29 10:00:00"),
    ("a.csv", "1", "nan", "50", "2024-02-29 10:00:00"),
    ("a.csv", "1", "1e1", "50", "2024-02-29 07:15:00"),
    ("a.csv", "1", "1e1", "50", "2024-02-29 07:15:00"),
    ("b.csv", "4", "45", "95", "2024-03-01 00:00:00"),
    ("b.csv", "3.5", "20", "50", "2024-03-01 00:00:00"),
    ("b.csv", "2", "20", "50", "2024-13-01 00:00:00"),
    ("b.csv", "2", "20", "50", "2024-03-01T00:00:00"),
    ("b.csv", "2", "20", "50", "2024-03-01"),
    ("b.csv", None, "20", "50", "2024-03-01 00:00:00"),
]


def lines(spark):
    return spark.createDataFrame(LINES, S.LANDED_READINGS)


def test_listing_loaded_files_takes_many_tasks(spark):
    """One file lists them, but what finds them must not run in one task."""
    def task(batches):
        for _ in batches:
            yield pa.record_batch([pa.array([f"task {TaskContext.get().partitionId()}"])], ["source_file"])

    wh = PW.open_warehouse(spark)
    cur = C.curated_readings(lines(spark), keep_flags=True).withColumn("reading_id", F.lit(1))
    wh.commit(W.fact_readings(cur), W.dim_date(cur), spark.range(0, 4, 1, 4).mapInArrow(task, "source_file string"), 1, is_full=True)
    assert {r.source_file for r in wh.manifest().collect()} == {None, *(f"task {k}" for k in range(4))}


def test_casts(spark):
    cast = C.cast_readings(lines(spark)).collect()
    assert len(cast) == len(LINES)
    assert (cast[0].sensor_id, cast[0].temperature) == (3, 25.41)
    assert [r.temperature for r in cast[1:5]] == [None, None, None, None]
    assert cast[5].temperature == 10.0
    assert cast[8].sensor_id is None
    assert [r.timestamp for r in cast[9:12]] == [None, None, None]


def test_curated_keeps_repeats(spark):
    cur = C.curated_readings(lines(spark)).collect()
    assert len(cur) == 4
    numbered = W.assign_reading_id(C.curated_readings(lines(spark)))
    ids = sorted(r.reading_id for r in numbered.collect())
    assert ids == [1, 2, 3, 4]
    twins = numbered.where("temperature = 10.0").collect()
    assert len(twins) == 2 and twins[0].reading_id != twins[1].reading_id


def test_dim_date_hour_of_earliest(spark):
    d = W.dim_date(C.curated_readings(lines(spark))).where("date_id = 20240229").first()
    assert (d.date_value, d.day_name, d.hour) == (dt.date(2024, 2, 29), "Thursday", 7)


def test_orphans_and_star_join(spark):
    cur = C.curated_readings(lines(spark), keep_flags=True)
    fact = W.fact_readings(W.assign_reading_id(cur))
    sensors = spark.createDataFrame([(1, "S1", "Temperature", "DHT22", "Active", None, 1),
                                     (3, "S3", "Mixed", "X", "Active", None, 1)],
                                    "sensor_id bigint, sensor_name string, sensor_type string, model string, "
                                    "status string, creation_date timestamp, location_id bigint")
    dim_s, _ = W.split_dim_sensor(sensors)
    dim_d = W.dim_date(cur)
    locs = spark.createDataFrame([(1, "A / Level 1 / Room 1", "A", 1, "1")], S.DIM_LOCATION_COLUMNS)
    dim_l, _ = W.split_dim_location(locs)
    orphans = W.fk_orphans(fact, {"sensor_id": dim_s, "date_id": dim_d, "location_id": dim_l}).collect()
    assert [(r.fk, r.key_value, r.fact_rows) for r in orphans] == [("sensor_id", 4, 1)]
    star = W.star_join(fact, dim_s, dim_d, dim_l)
    assert star.count() == fact.count()
    assert star.where("sensor_id = 4").first().sensor_name is None


def test_limits_quarantine(spark):
    sensors = spark.createDataFrame(
        [(1, "x" * 51, "Mixed", None, "Active", None, None),
         (2, "ok", "Mixed", None, "Active", dt.datetime(2026, 1, 1), 5),
         (2, "ok", "Mixed", None, "Retired", dt.datetime(2026, 2, 1), 6),
         (2**40, "big", "Mixed", None, "Active", None, None)],
        "sensor_id bigint, sensor_name string, sensor_type string, model string, status string, "
        "creation_date timestamp, location_id bigint")
    dim, quarantine = W.split_dim_sensor(sensors)
    assert [(r.sensor_id, r.status) for r in dim.collect()] == [(2, "Retired")]
    assert sorted(r.broken_limit for r in quarantine.collect()) == ["key_out_of_range", "too_long:sensor_name"]
    v = W.constraint_violations("sensors", sensors, "sensor_id", S.DIM_SENSOR_LIMITS).collect()
    assert sorted((r.rule, r.key_value, r.offending_rows) for r in v) == [
        ("duplicate_key", 2, 2), ("key_out_of_range", 2**40, 1), ("too_long:sensor_name", 1, 1)]


def test_refresh_twice_gives_equal_tables(spark):
    now = dt.datetime(2026, 3, 1, 12, 0, 0)
    wh = PW.Warehouse(spark, work_dir(spark, "wh"), "wh_t")
    wh.create()
    first = PW.refresh_warehouse(spark, wh, lines(spark), now=now).orderBy("reading_id").collect()
    days1 = wh.read("dim_date").orderBy("date_id").collect()
    second = PW.refresh_warehouse(spark, wh, lines(spark), now=now).orderBy("reading_id").collect()
    assert first == second and days1 == wh.read("dim_date").orderBy("date_id").collect()
    exported = spark.read.schema("timestamp timestamp, sensor_id int, temperature double, humidity double, "
                                 "anomaly_flag string, data_quality_score int").option("header", True).csv(
        wh.path("curated_readings_csv"))
    assert exported.count() == 4


def test_incremental_equals_full(spark):
    wh = PW.Warehouse(spark, work_dir(spark, "wh"), "wh_i")
    df = lines(spark)
    PW.incremental_load(spark, wh, df.where(F.col("source_file") == "a.csv"))
    PW.incremental_load(spark, wh, df)
    assert PW.incremental_load(spark, wh, df) is None
    fact = wh.read("fact_sensor_readings")
    full = W.fact_readings(W.assign_reading_id(C.curated_readings(df, keep_flags=True)))
    cols = [c for c in S.FACT_COLUMNS if c not in ("reading_id", "ingestion_time")]
    assert fact.select(cols).exceptAll(full.select(cols)).isEmpty()
    assert full.select(cols).exceptAll(fact.select(cols)).isEmpty()
    assert fact.select("reading_id").distinct().count() == fact.count()
    hours = {r.date_id: r.hour for r in wh.read("dim_date").collect()}
    assert hours[20240229] == 7


def test_empty_landing_gives_empty_tables(spark):
    wh = PW.Warehouse(spark, work_dir(spark, "wh"), "wh_e")
    wh.create()
    none = lines(spark).where("sensor_id = '2'")  # no line of this sensor survives curation
    assert PW.refresh_warehouse(spark, wh, none).columns == S.FACT_COLUMNS
    assert wh.read("fact_sensor_readings").isEmpty() and wh.read("dim_date").isEmpty()
    assert PW.incremental_load(spark, wh, none) is None  # the refresh has loaded these files
    fresh = PW.open_warehouse(spark, work_dir(spark, "wh"))
    assert fresh.read("fact_sensor_readings").isEmpty()
    assert PW.incremental_load(spark, fresh, none) == 1 and fresh.read("fact_sensor_readings").isEmpty()


def test_failed_run_leaves_no_trace(spark):
    wh = PW.Warehouse(spark, work_dir(spark, "wh"), "wh_f")
    a = lines(spark).where("source_file = 'a.csv'")
    assert PW.incremental_load(spark, wh, a) == 1
    # What a run leaves that stops before its manifest.
    fact = wh.path("fact_sensor_readings")
    spark.read.parquet(f"{fact}/run=1").write.partitionBy("date_id").parquet(f"{fact}/run=2")
    assert wh.read("fact_sensor_readings").count() == 3
    assert PW.incremental_load(spark, wh, lines(spark)) == 2
    assert wh.read("fact_sensor_readings").count() == 4
    assert wh.read("dim_date").count() == 2


def test_runs_in_turn_equal_single_runs(spark):
    """Both ways, a later file brings an earlier reading of a day that is already loaded."""
    late = spark.createDataFrame([("c.csv", "7", "20", "50", "2024-03-01 00:00:00"), ("c.csv", "7", "20", "50", "2024-02-29 01:00:00"),
                                  ("d.csv", "no number", "20", "50", "2024-03-01 00:00:00")], S.LANDED_READINGS)
    landed = lines(spark).unionByName(late)
    turns = landed.select("source_file", F.ascii("source_file").alias("turn")).distinct()
    at_once, singly = (PW.open_warehouse(spark, work_dir(spark, "wh")) for _ in range(2))
    # What a run leaves that stops before its manifest.
    PW.incremental_load(spark, singly, landed.where("source_file = 'a.csv'"))
    spark.read.parquet(f"{singly.path('fact_sensor_readings')}/run=1").write.partitionBy("date_id").parquet(
        f"{at_once.path('fact_sensor_readings')}/run=2")
    assert PW.load_in_turn(spark, at_once, landed, turns) == [1, 2, 3, 4]
    for name in "bcd":
        PW.incremental_load(spark, singly, landed.where(F.col("source_file") == f"{name}.csv"))
    for table in ("fact_sensor_readings", "dim_date"):
        got, want = (sorted(map(str, wh.read(table).drop("ingestion_time").collect())) for wh in (at_once, singly))
        assert got == want
    assert sorted(map(str, at_once.manifest().collect())) == sorted(map(str, singly.manifest().collect()))
    by_run = spark.read.parquet(at_once.path("dim_date")).where("date_id = 20240229").orderBy("run")
    assert [r.hour for r in by_run.collect()] == [7, 7, 1, 1]
    assert PW.load_in_turn(spark, at_once, landed, turns) == []


def test_full_and_incremental_loads_share_one_warehouse(spark):
    wh = PW.open_warehouse(spark, work_dir(spark, "wh"))
    a = lines(spark).where("source_file = 'a.csv'")
    PW.refresh_warehouse(spark, wh, a)
    assert PW.incremental_load(spark, wh, a) is None
    assert PW.incremental_load(spark, PW.open_warehouse(spark, wh.root), lines(spark)) == 2
    assert sorted(r.reading_id for r in wh.read("fact_sensor_readings").collect()) == [1, 2, 3, 4]
    in_catalog = spark.table(f"{wh.database}.fact_sensor_readings"), spark.table(f"{wh.database}.dim_date")
    assert [t.count() for t in in_catalog] == [4, 2]
    PW.refresh_warehouse(spark, wh, a)
    assert wh.read("fact_sensor_readings").count() == spark.table(f"{wh.database}.fact_sensor_readings").count() == 3


def test_built_warehouse_reports_its_tables(spark, sf0001):
    root = work_dir(spark, "wh")
    first, again = ({r.table_name: r for r in PW.build_warehouse(spark, sf0001, root).collect()} for _ in range(2))
    assert first == again and len(first) == 4
    fact = first["fact_sensor_readings"]
    assert fact.loaded_rows + fact.rejected_rows == spark.read.parquet(f"{sf0001}/landed_readings.parquet").count()
    assert first["dim_date"].unmatched_facts == 0 < first["dim_sensor"].unmatched_facts
    wh = PW.open_warehouse(spark, root)
    assert PW.incremental_load(spark, wh, spark.read.parquet(f"{sf0001}/landed_readings.parquet")) is None


def test_lags_cross_blocks(spark):
    rows = spark.range(1, 21).selectExpr("id as p", "id div 8 as g", "id * 10 as v")
    for r in lagged_values(rows, "p", "g", ["v"], 2, block=3).collect():
        assert (r.v_lag_1, r.v_lag_2) == tuple(
            (r.p - k) * 10 if r.p > k and (r.p - k) // 8 == r.g else None for k in (1, 2))


def test_replayed_files_need_equal_bags(spark):
    one, other = ("1", None, "5", "t"), ("1", "", "5", "t")
    bags = {"b": [one, other], "a": [other, one], "c": [one, one], "d": [one, one, other], "e": [one, other]}
    landed = spark.createDataFrame([(f, *r) for f, rows in bags.items() for r in rows], S.LANDED_READINGS)
    assert sorted(map(tuple, C.replayed_files(landed).collect())) == [("b", "a", 2), ("e", "a", 2)]


def test_weekly_runs_equal_full_refresh(spark, sf0001):
    cols = [c for c in S.FACT_COLUMNS if c not in ("reading_id", "ingestion_time")]
    inc = PW.incremental_warehouse_load(spark, sf0001)
    full = PW.batch_etl_refresh(spark, sf0001)
    assert inc.select(cols).exceptAll(full.select(cols)).isEmpty()
    assert full.select(cols).exceptAll(inc.select(cols)).isEmpty()
    assert inc.select("reading_id").distinct().count() == inc.count()



@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**6, 10**6), st.floats(-1e6, 1e6, allow_nan=False),
                          st.sampled_from(["{}", " {} ", "{}0", "{:e}", "{:.10f}"])), min_size=1, max_size=20))
def test_decimal_text_casts_back(spark, rows):
    lines, expected = [], []
    for i, (ident, value, form) in enumerate(rows):
        if form == "{}0":
            text = repr(value) + "0" if "e" not in repr(value) else repr(value)
        else:
            text = form.format(value)
        lines.append((str(i), f"{ident}.0", text, text, "2024-02-29 10:00:00"))
        expected.append((ident, float(text)))
    cast = C.cast_readings(spark.createDataFrame(lines, S.LANDED_READINGS)).collect()
    for (ident, value), r in zip(expected, sorted(cast, key=lambda x: int(x.source_file))):
        assert r.sensor_id == ident
        assert r.temperature == value and r.humidity == value
