"""Micro-batch writers keyed by batch id, for ``foreachBatch``.

A retried micro-batch calls the writer again with the same batch id; every
writer overwrites only the folder of that id, so the retry leaves exactly
one copy. Folders of other batches are never touched, so a restart keeps
earlier output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources.files import CSV_WRITE_OPTIONS


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_csv_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(batch_path(root, batch_id))


def write_text_batch(lines: DataFrame, root: str, batch_id: int) -> None:
    lines.write.mode("overwrite").text(batch_path(root, batch_id))


def write_parquet_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote earlier in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def print_batch(df: DataFrame, batch_id: int, line: Callable[[str], None] = print) -> None:
    """Print every record of a micro-batch, one line each, from the tasks: the lines go to the
    executors' consoles in parallel. ``line`` takes each line there."""
    def show(rows: Iterator[Row]) -> None:
        for row in rows:
            line(f"batch {batch_id} | " + " | ".join("" if v is None else str(v) for v in row))

    df.foreachPartition(show)


def latest_per_key(spark: SparkSession, root: str, key: str, schema_cols: list[str]) -> DataFrame:
    """Merge-on-read view of an upsert log: per key, the row of the highest
    batch id. Each batch folder holds the updated rows of that batch."""
    log = spark.read.parquet(root)
    best = log.groupBy(key).agg(F.max_by(F.struct(*[c for c in schema_cols if c != key]), "batch_id")
                                .alias("_r"))
    return best.select(key, *[F.col("_r")[c].alias(c) for c in schema_cols if c != key])
