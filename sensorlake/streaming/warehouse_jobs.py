"""Loading the record stream straight into the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.text_casts import parse_time
from sensorlake.operators import curate as C
from sensorlake.operators import decode as D
from sensorlake.operators import warehouse as W
from sensorlake.operators.quality import quarantine_reason
from sensorlake.streaming.jobs import dedup_stream
from sensorlake.streaming.state import BatchTables

FACT = ("reading_id BIGINT, sensor_id INT, date_id INT, location_id INT, temperature DOUBLE, humidity DOUBLE, temp_anomaly INT, "
        "humidity_anomaly INT, anomaly_flag STRING, data_quality_score INT, ingestion_time TIMESTAMP")
QUARANTINE = "msg_offset BIGINT, payload BINARY, reason STRING"
#: The first reading of each date, once among settled records and once among the others.
DAYS = "timestamp TIMESTAMP, settled BOOLEAN"


def load_facts(records: DataFrame, sensors: DataFrame, path: str, checkpoint: str, partitions: int | None = None,
               timeout: float | None = None) -> StreamingQuery:
    """Load each record once, as a fact or into the quarantine, and keep the date dimension up to date.

    :func:`read_facts`, :func:`read_dim_date` and :func:`read_quarantine` read the tables. A
    fact's reading_id is its record's offset, and its place that of the sensor's registration at
    the device's time. Redeliveries are dropped as :func:`dedup_stream` does: a record that an
    older copy could still replace stands in tables that every batch replaces.
    """
    def write(tables: BatchTables, kept: DataFrame, settled: Column) -> list[str]:
        now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        keep = ["msg_offset", "broker_time", "payload"]
        decoded = D.decode_readings(kept.select(keep), keep=keep, with_object_flag=True)
        numbers = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("temperature", "humidity")]
        at = parse_time(F.col("timestamp"))
        usable = F.col("sensor_id").isNotNull() & at.isNotNull() & numbers[0] & numbers[1]
        rows = decoded.select(*keep, "sensor_id", "temperature", "humidity", at.alias("timestamp"), settled.alias("settled"),
                              F.when(~F.coalesce(usable, F.lit(False)), F.coalesce(quarantine_reason(decoded), F.lit("bad_time"))).alias("reason")).persist()
        try:
            readings = rows.where("reason IS NULL").withColumnRenamed("msg_offset", "reading_id")
            curated = C.curate(readings, keep_flags=True, keep=["reading_id", "settled"])
            placed = W.registered_in_time(curated, sensors).withColumn("place", F.expr("try_cast(location_id AS INT)")).drop("location_id")
            facts = W.fact_readings(placed, now=now, keep=["settled", "place"]).withColumn("location_id", F.col("place"))
            rejected = rows.where("reason IS NOT NULL")
            for name, table, schema in (("facts", facts, FACT), ("quarantine", rejected, QUARANTINE)):
                columns = [c.split()[0] for c in schema.split(", ")]
                tables.write(name, table.where("settled").select(columns))
                tables.write(f"next_{name}", table.where("NOT settled").select(columns))
            first = readings.select("timestamp", "settled").unionByName(tables.last("days", DAYS).where("settled"))
            tables.write("days", first.groupBy(F.to_date("timestamp"), "settled").agg(F.min("timestamp").alias("timestamp")).select("timestamp", "settled"))
        finally:
            rows.unpersist()
        return ["next_facts", "next_quarantine", "days"]

    return dedup_stream(records, path, checkpoint, partitions=partitions, timeout=timeout, write_kept=write)


def _so_far(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    tables = BatchTables(spark, path)
    return tables.all(name, schema).unionByName(tables.last(f"next_{name}", schema))


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return _so_far(spark, path, "facts", FACT)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Records that make no fact, each with the reason."""
    return _so_far(spark, path, "quarantine", QUARANTINE)


def read_dim_date(spark: SparkSession, path: str) -> DataFrame:
    return W.dim_date(BatchTables(spark, path).last("days", DAYS))
