"""Warehouse jobs: full refresh, dimension loads, checks, star join, exports
and the incremental load.

The warehouse is a folder of Parquet tables registered in a Spark database.
Full and incremental loads share its tables. Each load is a numbered run, which
writes its facts and its version of dim_date and commits by writing its manifest
last, so a run that fails before its manifest leaves no visible change. Readers
see the last full load and the runs after it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas as S
from sensorlake.functions.text_casts import text_to_time
from sensorlake.operators import curate as C
from sensorlake.operators import warehouse as W
from sensorlake.operators.sequence import dense_positions
from sensorlake.plans import curation
from sensorlake.session import work_dir
from sensorlake.sources import files, tables

DATABASE = "sensor_dw"

# Warehouse DDL: column types and limits as the dimensions declare them.
DDL = {
    "dim_sensor": "sensor_id INT, sensor_name VARCHAR(50), sensor_type VARCHAR(50), model VARCHAR(50), "
                  "status VARCHAR(20), creation_date TIMESTAMP",
    "dim_date": "date_id INT, date_value DATE, year INT, month INT, day INT, day_name VARCHAR(20), hour INT",
    "dim_location": "location_id INT, location_name VARCHAR(100), building VARCHAR(50), floor INT, "
                    "room VARCHAR(50)",
    "fact_sensor_readings": "reading_id BIGINT, sensor_id INT, location_id INT, temperature DOUBLE, "
                            "humidity DOUBLE, temp_anomaly INT, humidity_anomaly INT, "
                            "anomaly_flag VARCHAR(20), data_quality_score INT, ingestion_time TIMESTAMP, "
                            "date_id INT",
}

#: Tables kept as one folder per run, with their partition columns.
RUN_TABLES = {"dim_date": "run", "fact_sensor_readings": "run, date_id"}

#: Files loaded by each run, the highest reading_id given up to then, and whether
#: the run replaced all earlier ones. A row without a file stands for the run itself.
MANIFEST = "source_file STRING, max_reading_id BIGINT, is_full BOOLEAN, run INT"


def stored_schema(name: str) -> str:
    """The columns of a warehouse table as its Parquet files hold them."""
    return re.sub(r"VARCHAR\(\d+\)", "STRING", DDL[name]) + (", run INT" if name in RUN_TABLES else "")


class Warehouse:
    """Paths and catalog entries of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str, database: str = DATABASE):
        self.spark, self.root, self.database = spark, root.rstrip("/"), database

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self) -> None:
        """Create the database and its four tables if absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_database'")
        for name, cols in DDL.items():
            table, cols, part = ((f"{name}_runs", f"{cols}, run INT", f" PARTITIONED BY ({RUN_TABLES[name]})")
                                 if name in RUN_TABLES else (name, cols, ""))
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.database}.{table} ({cols}) USING parquet"
                           f"{part} LOCATION '{self.path(name)}'")
        self._publish()

    def _publish(self) -> None:
        """Let the catalog's dim_date and fact show the committed runs."""
        for name in RUN_TABLES:
            table = f"{self.database}.{name}"
            if self.spark.catalog.tableExists(f"{table}_runs"):
                first, last = self.visible_runs(name)
                if last:
                    self.spark.sql(f"MSCK REPAIR TABLE {table}_runs")
                columns = ", ".join(c.split()[0] for c in DDL[name].split(", "))
                self.spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {columns} FROM {table}_runs "
                               f"WHERE run BETWEEN {first} AND {last}")

    def manifest(self) -> DataFrame:
        """The manifests of the last full load and the runs after it."""
        runs = files.read_if_present(self.spark, self.path("manifest"), MANIFEST)
        full = runs.agg(F.max(F.when(F.col("is_full"), F.col("run")))).first()[0] or 0
        return runs.where(F.col("run") >= full)

    def visible_runs(self, name: str) -> tuple[int, int]:
        """First and last run whose rows belong to a table; dim_date is whole in each run."""
        first, last = self.manifest().agg(F.min("run"), F.max("run")).first()
        return (last if name == "dim_date" else first) or 0, last or 0

    def commit(self, fact: DataFrame, days: DataFrame, source_files: DataFrame, top: int, is_full: bool) -> int:
        """Write a run and make it visible; returns its number. ``top`` is the highest reading_id."""
        run = self.visible_runs("dim_date")[1] + 1
        fact.write.mode("overwrite").partitionBy("date_id").parquet(f"{self.path('fact_sensor_readings')}/run={run}")
        self._finish_run(run, days, source_files, top, is_full)
        self._publish()
        return run

    def commit_in_turn(self, fact: DataFrame, runs: list[tuple[int, DataFrame, DataFrame, int]]) -> None:
        """Write the facts of several runs (column ``run``) at once, then make the runs visible one
        after the other: number, dim_date, source files and highest reading_id of each."""
        path = self.path("fact_sensor_readings")
        for run, *_ in runs:  # a run that failed may have left facts under this number
            fact.drop("run").limit(0).write.mode("overwrite").partitionBy("date_id").parquet(f"{path}/run={run}")
        fact.write.mode("append").partitionBy("run", "date_id").parquet(path)
        for run, days, source_files, top in runs:
            self._finish_run(run, days, source_files, top, is_full=False)
        self._publish()

    def _finish_run(self, run: int, days: DataFrame, source_files: DataFrame, top: int, is_full: bool) -> None:
        """Write a run's dim_date and, last, the manifest that makes it count."""
        days.write.mode("overwrite").parquet(f"{self.path('dim_date')}/run={run}")
        itself = self.spark.createDataFrame([(None,)], "source_file STRING")
        (source_files.select("source_file").unionByName(itself)
         .select("source_file", F.lit(top).cast("bigint").alias("max_reading_id"), F.lit(is_full).alias("is_full"))
         .repartition(1).write.mode("overwrite").parquet(f"{self.path('manifest')}/run={run}"))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the rows of a table that is not kept by run."""
        df.write.mode("overwrite").parquet(self.path(name))
        if self.spark.catalog.tableExists(f"{self.database}.{name}"):
            self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        if name not in DDL:
            return self.spark.read.parquet(self.path(name))
        rows = files.read_if_present(self.spark, self.path(name), stored_schema(name))
        return rows.where(F.col("run").between(*self.visible_runs(name))).drop("run") if name in RUN_TABLES else rows


def open_warehouse(spark: SparkSession, location: str | None = None) -> Warehouse:
    """The warehouse at ``location``, created if absent; by default a new one in the work folder."""
    root = location or work_dir(spark, "warehouse")
    wh = Warehouse(spark, root, f"{DATABASE}_{hashlib.sha256(root.encode()).hexdigest()[:12]}")
    wh.create()
    return wh


class OrphanFactsError(RuntimeError):
    """Raised by a refresh with ``on_orphan='fail'`` when facts name unknown sensors."""


def refresh_warehouse(spark: SparkSession, wh: Warehouse, landed: DataFrame,
                      now: dt.datetime | None = None, dim_sensor: DataFrame | None = None,
                      on_orphan: str = "keep") -> DataFrame:
    """Full refresh from landed lines: curated export, dim_date and the fact.

    The lines are curated, sorted and numbered once; all outputs come from that
    result. The curated table is written first, in time order, so it exists even
    if a later load fails. A rerun replaces what readers see, never appends; later
    incremental loads skip the files of ``landed``. Returns the fact as loaded.

    With ``dim_sensor`` given, facts whose sensor it lacks are kept
    (``on_orphan='keep'``, reported by ``fk_orphans``), moved to a
    ``fact_orphans`` table (``'quarantine'``), or stop the load before the
    fact is written (``'fail'``).
    """
    if on_orphan not in ("keep", "quarantine", "fail"):
        raise ValueError("on_orphan must be 'keep', 'quarantine' or 'fail'")
    now = now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    cur = C.curated_readings(landed.select("sensor_id", "temperature", "humidity", "timestamp"),
                             keep_flags=True)
    numbered = dense_positions(cur, S.CURATED_ORDER, name="reading_id")
    files.csv_export(numbered.select(*S.CURATED_COLUMNS), wh.path("curated_readings_csv"))
    fact = W.fact_readings(numbered, now=now)
    if dim_sensor is not None and on_orphan != "keep":
        fact, orphans = W.split_orphans(fact, dim_sensor)
        if on_orphan == "fail":
            if not orphans.isEmpty():
                raise OrphanFactsError("facts name sensors missing from dim_sensor; see fk_orphans")
        else:
            wh.overwrite("fact_orphans", orphans)
    wh.commit(fact, W.dim_date(numbered), landed.select("source_file").distinct(), _highest_id(numbered), is_full=True)
    return wh.read("fact_sensor_readings").select(*S.FACT_COLUMNS)


def _highest_id(numbered: DataFrame, otherwise: int = 0) -> int:
    return numbered.agg(F.max("reading_id")).first()[0] or otherwise


def landed_lines(spark: SparkSession, folder: str, landing: str | None = None,
                 fallback: str | None = None) -> DataFrame:
    """Landed lines: the ``landed_readings`` table of ``folder``, or, with
    ``landing``, the headered CSV parts of a landing folder read by header
    name (the fallback file when the folder holds none), tagged with their
    file name."""
    if landing is None:
        return tables.landed_readings(spark, folder)
    parts = files.csv_scan(spark, landing, S.LANDING_CSV, fallback=fallback)
    return parts.select("source_file", *S.LANDING_CSV.fieldNames())


def batch_etl_refresh(spark: SparkSession, folder: str, landing: str | None = None,
                      fallback: str | None = None, location: str | None = None) -> DataFrame:
    """Clean all landed lines, rebuild dim_date and the fact, export the
    curated file and the fact snapshot; returns the loaded fact."""
    wh = open_warehouse(spark, location)
    fact = refresh_warehouse(spark, wh, landed_lines(spark, folder, landing, fallback))
    dim_s, _ = W.split_dim_sensor(tables.sensors(spark, folder))
    wh.overwrite("fk_orphans", W.fk_orphans(fact, {"sensor_id": dim_s}))
    files.csv_export(fact.select(*S.FACT_SNAPSHOT_COLUMNS), wh.path("fact_snapshot_csv"))
    return fact


def build_fact_readings(spark: SparkSession, folder: str, number: bool = True) -> DataFrame:
    """The reading fact with location_id from each sensor's current registration.

    Numbering sorts all rows; counts over the fact do without (``number=False``
    leaves reading_id null)."""
    regs = W.current_registrations(tables.sensors(spark, folder))
    locs = regs.select(F.col("sensor_id"), F.col("location_id").try_cast("int").alias("location_id"))
    cur = curation.curated(spark, folder, keep_flags=True)
    numbered = (dense_positions(cur, S.CURATED_ORDER, name="reading_id") if number
                else cur.withColumn("reading_id", F.lit(None).cast("bigint")))
    return W.fact_readings(numbered, sensor_locations=locs).select(*S.FACT_COLUMNS)


def load_dim_sensor(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Create the warehouse if absent and load dim_sensor; rejected
    registrations go to a quarantine table with the broken limit."""
    wh = open_warehouse(spark, location)
    dim, quarantine = W.split_dim_sensor(tables.sensors(spark, folder))
    wh.overwrite("dim_sensor", dim)
    wh.overwrite("dim_sensor_quarantine", quarantine)
    return wh.read("dim_sensor").select(*S.DIM_SENSOR_COLUMNS)


def load_dim_location(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Load dim_location; rows breaking a limit go to a quarantine table."""
    wh = open_warehouse(spark, location)
    dim, quarantine = W.split_dim_location(tables.locations(spark, folder))
    wh.overwrite("dim_location", dim)
    wh.overwrite("dim_location_quarantine", quarantine)
    return wh.read("dim_location").select(*S.DIM_LOCATION_COLUMNS)


def build_warehouse(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Load all three dimensions and the fact into one warehouse, and report per
    table how many rows were loaded, rejected, and lacking for the fact's keys."""
    wh = open_warehouse(spark, location)
    dims = {"dim_sensor": load_dim_sensor(spark, folder, wh.root), "dim_location": load_dim_location(spark, folder, wh.root)}
    landed = tables.landed_readings(spark, folder)
    numbered = build_fact_readings(spark, folder)
    wh.commit(numbered, curation.build_dim_date(spark, folder), landed.select("source_file").distinct(),
              _highest_id(numbered), is_full=True)
    fact, dims["dim_date"] = wh.read("fact_sensor_readings"), wh.read("dim_date")
    keys = {"sensor_id": "dim_sensor", "location_id": "dim_location", "date_id": "dim_date"}
    orphans = W.fk_orphans(fact, {key: dims[name] for key, name in keys.items()})
    lacking = {keys[r.fk]: r.n for r in orphans.groupBy("fk").agg(F.sum("fact_rows").alias("n")).collect()}
    rejected = {name: wh.read(f"{name}_quarantine").count() for name in ("dim_sensor", "dim_location")}
    facts = fact.count()
    report = [(name, dim.count(), rejected.get(name, 0), lacking.get(name, 0)) for name, dim in dims.items()]
    return spark.createDataFrame([*report, ("fact_sensor_readings", facts, landed.count() - facts, 0)],
                                 "table_name string, loaded_rows bigint, rejected_rows bigint, unmatched_facts bigint")


def locate_readings_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each curated reading with its sensor's status and place at that time, so that
    moved devices keep their history."""
    readings = curation.assign_reading_id(spark, folder).select(
        "reading_id", "timestamp", "sensor_id", "temperature", "humidity")
    return W.locate_in_time(readings, tables.sensors(spark, folder), tables.locations(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    s = W.constraint_violations("sensors", tables.sensors(spark, folder), "sensor_id", S.DIM_SENSOR_LIMITS)
    loc = W.constraint_violations("locations", tables.locations(spark, folder), "location_id",
                                  S.DIM_LOCATION_LIMITS)
    return s.unionByName(loc)


def _star_inputs(spark: SparkSession, folder: str, number: bool = False):
    fact = build_fact_readings(spark, folder, number)
    dim_s, _ = W.split_dim_sensor(tables.sensors(spark, folder))
    dim_l, _ = W.split_dim_location(tables.locations(spark, folder))
    dim_d = W.dim_date(curation.curated(spark, folder))
    return fact, dim_s, dim_d, dim_l


def fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    fact, dim_s, dim_d, dim_l = _star_inputs(spark, folder)
    return W.fk_orphans(fact, {"sensor_id": dim_s, "date_id": dim_d, "location_id": dim_l})


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    return W.star_join(*_star_inputs(spark, folder, number=True))


def anomaly_rate_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, anomalies and rate by building and floor, with building and
    grand totals. The fact is counted per location first, so the rollup
    runs over one row per location rather than per reading."""
    fact, _, _, dim_l = _star_inputs(spark, folder)
    per_loc = fact.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("anomaly_flag") == "Anomaly").alias("anomalies"))
    placed = per_loc.join(dim_l.select("location_id", "building", "floor"), "location_id", "left")
    rolled = placed.rollup("building", "floor").agg(
        F.sum("readings").alias("readings"), F.sum("anomalies").alias("anomalies"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "floor").when(F.col("_gid") == 1, "building").otherwise("all")
    return rolled.select(
        level.alias("level"), "building", F.col("floor").cast("int").alias("floor"),
        F.col("readings").cast("bigint").alias("readings"),
        F.col("anomalies").cast("bigint").alias("anomalies"),
        (F.col("anomalies") / F.col("readings")).alias("anomaly_rate"))


def anomaly_rate_by_sensor_model(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly rates per (sensor_type, model); the fact is aggregated per
    sensor before it meets dim_sensor."""
    fact, dim_s, _, _ = _star_inputs(spark, folder)
    per_sensor = fact.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("anomaly_flag") == "Anomaly").alias("anomalies"),
        F.sum("data_quality_score").alias("quality_sum"))
    joined = per_sensor.join(dim_s.select("sensor_id", "sensor_type", "model"), "sensor_id", "left")
    g = joined.groupBy("sensor_type", "model").agg(
        F.count_distinct("sensor_id").alias("sensors"),
        F.sum("readings").alias("readings"),
        F.sum("anomalies").alias("anomalies"),
        F.sum("quality_sum").alias("quality_sum"))
    return g.select("sensor_type", "model", F.col("sensors").cast("bigint"),
                    F.col("readings").cast("bigint"), F.col("anomalies").cast("bigint"),
                    (F.col("anomalies") / F.col("readings")).alias("anomaly_rate"),
                    (F.col("quality_sum") / F.col("readings")).alias("avg_quality"))


SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()), T.StructField("sensor_id", T.IntegerType()),
    T.StructField("date_id", T.IntegerType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()), T.StructField("anomaly_flag", T.StringType()),
    T.StructField("data_quality_score", T.IntegerType()), T.StructField("ingestion_time", T.TimestampType()),
])


def fact_snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse, read the fact back and export the eight-column
    snapshot as headered UTF-8 CSV; returns the export as read back.

    The fact's files hold one day each and ids rise with time, so its parallel
    read already goes by ranges of reading_id."""
    wh = open_warehouse(spark)
    snap = refresh_warehouse(spark, wh, tables.landed_readings(spark, folder)).select(*S.FACT_SNAPSHOT_COLUMNS)
    out = wh.path("fact_snapshot_csv")
    files.csv_export(snap, out)
    return files.csv_read_back(spark, out, SNAPSHOT_SCHEMA)


# ---------------------------------------------------------------- incremental


def incremental_load(spark: SparkSession, wh: Warehouse, landed: DataFrame,
                     now: dt.datetime | None = None) -> int | None:
    """Load the landing files of ``landed`` that the warehouse has not loaded yet, as one run.
    Returns the run's number, or None when there was nothing new."""
    runs = load_in_turn(spark, wh, landed, landed.select("source_file", F.lit(0).alias("turn")).distinct(), now)
    return runs[0] if runs else None


def load_in_turn(spark: SparkSession, wh: Warehouse, landed: DataFrame, turns: DataFrame,
                 now: dt.datetime | None = None) -> list[int]:
    """Load the landing files that the warehouse has not loaded yet, as one run for each ``turn``.

    ``turns`` gives the turn of each source_file; files without one are left out. The lines are
    read, curated and written once for all runs. Each run adds its facts and merges its days into
    dim_date. A run that fails part-way leaves the warehouse as it was, and the runs before it
    stand; the next load takes its number and overwrites what it left. One load may run at a
    time. Returns the numbers of the runs.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    loaded = wh.manifest()
    base, last = loaded.agg(F.coalesce(F.max("max_reading_id"), F.lit(0)), F.coalesce(F.max("run"), F.lit(0))).first()
    new_files = turns.where(F.col("turn").isNotNull()).join(loaded.select("source_file").distinct(), "source_file", "left_anti").persist()
    try:
        run_of = {r[0]: last + k for k, r in enumerate(new_files.select("turn").distinct().orderBy("turn").collect(), 1)}
        if not run_of:
            return []
        numbers = spark.createDataFrame([*run_of.items()], T.StructType([new_files.schema["turn"], T.StructField("run", T.IntegerType())]))
        files_of_run = new_files.join(F.broadcast(numbers), "turn").select("source_file", "run")
        cur = C.curated_readings(landed.join(files_of_run, "source_file").select("sensor_id", "temperature", "humidity", "timestamp", "run"),
                                 keep_flags=True, keep=["run"])
        numbered = dense_positions(cur, ["run", *S.CURATED_ORDER], name="reading_id").withColumn(
            "reading_id", F.col("reading_id") + F.lit(base))
        # A day's first reading in each run is all that dim_date needs.
        firsts = numbered.groupBy("run", F.to_date("timestamp")).agg(F.min("timestamp").alias("timestamp"), F.max("reading_id").alias("top")).checkpoint()
        tops = dict(firsts.groupBy("run").agg(F.max("top")).collect())
        old_days, runs = wh.read("dim_date"), []
        for run in run_of.values():
            base = tops.get(run, base)
            runs.append((run, _merge_days(old_days, W.dim_date(firsts.where(F.col("run") <= run))), files_of_run.where(F.col("run") == run), base))
        wh.commit_in_turn(W.fact_readings(numbered, now=now, keep=["run"]), runs)
        return [*run_of.values()]
    finally:
        new_files.unpersist()


def _merge_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert day rows by date_id; the earlier hour wins, since the hour is
    that of the day's earliest reading."""
    both = old.unionByName(new)
    best = both.groupBy("date_id").agg(F.min(F.struct("hour", *[c for c in S.DIM_DATE_COLUMNS if c != "hour"]))
                                       .alias("_r"))
    return best.select(*[F.col("_r")[c].alias(c) if c != "date_id" else F.col("date_id")
                         for c in S.DIM_DATE_COLUMNS])


def incremental_warehouse_load(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Load the landing files week by week in the order they arrived (a
    file's arrival is the newest device time it holds; files without any come
    last), then run once more over every file, which must add nothing; returns
    the committed fact."""
    wh = open_warehouse(spark, location)
    landed = tables.landed_readings(spark, folder)
    week = F.date_trunc("week", F.max(text_to_time(F.col("timestamp"))))
    arrivals = landed.groupBy("source_file").agg(F.coalesce(week, F.lit(dt.date.max).cast("timestamp")).alias("turn"))
    load_in_turn(spark, wh, landed, arrivals)
    incremental_load(spark, wh, landed)
    return wh.read("fact_sensor_readings").select(*S.FACT_COLUMNS)


# ------------------------------------------------------------------ SQL
# DuckDB statements over the tables (registered as views under their names)
# that state what the jobs above return; tests compare the two.


CURRENT_REGISTRATION_CTE = """
current_reg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY
      creation_date DESC NULLS LAST, status DESC NULLS LAST, sensor_name DESC NULLS LAST,
      sensor_type DESC NULLS LAST, model DESC NULLS LAST, location_id DESC NULLS LAST) AS rn
    FROM sensors) WHERE rn = 1
),
dim_sensor AS (
  SELECT CAST(sensor_id AS INTEGER) AS sensor_id, sensor_name, sensor_type, model, status, creation_date
  FROM current_reg
  WHERE sensor_id BETWEEN -2147483648 AND 2147483647 AND COALESCE(length(sensor_name), 0) <= 50
    AND COALESCE(length(sensor_type), 0) <= 50 AND COALESCE(length(model), 0) <= 50
    AND COALESCE(length(status), 0) <= 20
),
dim_location AS (
  SELECT CAST(location_id AS INTEGER) AS location_id, location_name, building, CAST(floor AS INTEGER) AS floor, room
  FROM locations
  WHERE location_id BETWEEN -2147483648 AND 2147483647 AND COALESCE(length(location_name), 0) <= 100
    AND COALESCE(length(building), 0) <= 50 AND COALESCE(length(room), 0) <= 50
    AND location_id IN (SELECT location_id FROM locations GROUP BY location_id HAVING count(*) = 1)
)"""

FACT_CTE = curation.CURATED_CTE + "," + CURRENT_REGISTRATION_CTE + """,
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY c."timestamp", c.sensor_id, c.temperature, c.humidity) AS BIGINT)
           AS reading_id,
    c.sensor_id, c.date_id, TRY_CAST(r.location_id AS INTEGER) AS location_id, c.temperature, c.humidity,
    c.temp_anomaly, c.humidity_anomaly, c.anomaly_flag, c.data_quality_score
  FROM curated c LEFT JOIN current_reg r ON c.sensor_id = r.sensor_id
),
dim_date AS (SELECT DISTINCT date_id, CAST("timestamp" AS DATE) AS date_value FROM curated),
dim_date_full AS (
  SELECT date_id, CAST(first AS DATE) AS date_value, dayname(first) AS day_name
  FROM (SELECT date_id, min("timestamp") AS first FROM curated GROUP BY date_id)
)"""

DIM_SENSOR_SQL = "WITH " + CURRENT_REGISTRATION_CTE + """
SELECT sensor_id, sensor_name, sensor_type, model, status, creation_date FROM dim_sensor"""

DIM_LOCATION_SQL = "WITH " + CURRENT_REGISTRATION_CTE + """
SELECT location_id, location_name, building, floor, room FROM dim_location"""


def _violations(table: str, key: str, limits: dict[str, int]) -> str:
    long_parts = " UNION ALL ".join(
        f"SELECT 'too_long:{c}' AS rule, CAST({key} AS BIGINT) AS key_value FROM {table} WHERE length({c}) > {n}"
        for c, n in limits.items())
    return f"""
SELECT '{table}' AS table_name, rule, CASE WHEN rule = 'null_key' THEN NULL ELSE key_value END AS key_value,
  CAST(count(*) AS BIGINT) AS offending_rows FROM (
  SELECT 'null_key' AS rule, NULL::BIGINT AS key_value FROM {table} WHERE {key} IS NULL
  UNION ALL SELECT 'key_out_of_range', CAST({key} AS BIGINT) FROM {table}
    WHERE {key} NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL {long_parts}) GROUP BY ALL
UNION ALL
SELECT '{table}', 'duplicate_key', CAST({key} AS BIGINT), CAST(count(*) AS BIGINT) FROM {table}
WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""


CONSTRAINT_VIOLATIONS_SQL = (
    _violations("sensors", "sensor_id", S.DIM_SENSOR_LIMITS) + "\nUNION ALL"
    + _violations("locations", "location_id", S.DIM_LOCATION_LIMITS))

FK_ORPHANS_SQL = "WITH " + FACT_CTE + """
SELECT 'sensor_id' AS fk, CAST(sensor_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS fact_rows FROM fact
WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM dim_sensor) GROUP BY sensor_id
UNION ALL
SELECT 'date_id', CAST(date_id AS BIGINT), CAST(count(*) AS BIGINT) FROM fact
WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date) GROUP BY date_id
UNION ALL
SELECT 'location_id', CAST(location_id AS BIGINT), CAST(count(*) AS BIGINT) FROM fact
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dim_location) GROUP BY location_id"""

LOCATED_READINGS_SQL = "WITH " + curation.CURATED_CTE + """,
periods AS (
  SELECT *, lead(creation_date) OVER (PARTITION BY sensor_id ORDER BY creation_date NULLS FIRST) AS holds_until
  FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, creation_date ORDER BY status DESC NULLS LAST,
      sensor_name DESC NULLS LAST, sensor_type DESC NULLS LAST, model DESC NULLS LAST,
      location_id DESC NULLS LAST) AS rn FROM sensors) WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY c."timestamp", c.sensor_id, c.temperature, c.humidity) AS reading_id,
  c."timestamp", c.sensor_id, c.temperature, c.humidity, p.sensor_id IS NOT NULL AS registered, p.status,
  p.location_id, l.location_name, l.building, l.floor, l.room
FROM curated c LEFT JOIN periods p ON c.sensor_id = p.sensor_id
  AND (p.creation_date IS NULL OR c."timestamp" >= p.creation_date)
  AND (p.holds_until IS NULL OR c."timestamp" < p.holds_until)
LEFT JOIN locations l ON p.location_id = l.location_id"""

STAR_ROWS_CTE = FACT_CTE + """,
star AS (
  SELECT f.reading_id, f.sensor_id, f.date_id, f.location_id, f.temperature, f.humidity, f.anomaly_flag,
    f.data_quality_score, s.sensor_name, s.sensor_type, s.model, s.status, d.date_value, d.day_name,
    l.location_name, l.building, l.floor, l.room
  FROM fact f LEFT JOIN dim_sensor s ON f.sensor_id = s.sensor_id
  LEFT JOIN dim_date_full d ON f.date_id = d.date_id
  LEFT JOIN dim_location l ON f.location_id = l.location_id
)"""

STAR_ROWS_SQL = "WITH " + STAR_ROWS_CTE + "\nSELECT * FROM star"

ANOMALY_RATE_BY_LOCATION_SQL = "WITH " + STAR_ROWS_CTE + """
SELECT CASE grouping(building, floor) WHEN 0 THEN 'floor' WHEN 1 THEN 'building' ELSE 'all' END AS level,
  building, floor, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE anomaly_flag = 'Anomaly') AS BIGINT) AS anomalies,
  count(*) FILTER (WHERE anomaly_flag = 'Anomaly') / count(*) AS anomaly_rate
FROM star GROUP BY ROLLUP (building, floor)"""

ANOMALY_RATE_BY_MODEL_SQL = "WITH " + STAR_ROWS_CTE + """
SELECT sensor_type, model, CAST(count(DISTINCT sensor_id) AS BIGINT) AS sensors, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE anomaly_flag = 'Anomaly') AS BIGINT) AS anomalies,
  count(*) FILTER (WHERE anomaly_flag = 'Anomaly') / count(*) AS anomaly_rate,
  avg(data_quality_score) AS avg_quality
FROM star GROUP BY sensor_type, model"""
