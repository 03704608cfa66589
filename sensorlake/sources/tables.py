"""Parquet tables of the platform, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas as S
from sensorlake.session import ensure_utc

TABLES = ("sensor_messages", "landed_readings", "sensors", "locations")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan
    because callers select and filter on the returned DataFrame."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_messages")


def landed_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_readings")


def sensors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensors")


def locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "locations")


def message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Broker records as a stream, read from the table's Parquet files.

    This stands in for the broker topic where no Kafka connector is
    available; ``sources.kafka.kafka_source`` gives the same columns. The table
    may be one file or a folder of part files.
    """
    ensure_utc(spark)
    # A stream source takes a single file only where the path is a pattern.
    return (spark.readStream.schema(S.SENSOR_MESSAGES)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(f"{folder.rstrip('/')}/sensor_messages.parque[t]"))
