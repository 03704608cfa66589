"""Tables that a stream job carries from one micro-batch to the next.

Every micro-batch writes its tables to folders of its own and starts from those of the
newest one before it, so a replayed batch starts from the same state and overwrites only
its own outputs. A batch counts once its clock is written, which comes last.

The clock has the greatest broker time of each topic partition. Broker times only rise
within a partition, so no record can arrive any more that is older than the slowest
partition's clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources.files import read_if_present
from sensorlake.streaming.sinks import delete_folder

#: Broker times are microseconds, so that no time zone of the driver matters.
CLOCK = "topic_partition INT, broker_time BIGINT"


class BatchTables:
    """``batch_id`` is the micro-batch at work, or None to read what the last one left."""

    def __init__(self, spark: SparkSession, root: str, batch_id: int | None = None):
        self.spark, self.root, self.batch_id = spark, root.rstrip("/"), batch_id
        clocks = read_if_present(spark, f"{self.root}/clock", f"{CLOCK}, batch BIGINT")
        if batch_id is not None:
            clocks = clocks.where(F.col("batch") < batch_id)
        self.before = clocks.agg(F.max("batch")).first()[0]
        self.clock = clocks.where(F.col("batch") == F.lit(self.before)).drop("batch")

    def _folder(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id}"

    def last(self, name: str, schema: str) -> DataFrame:
        """The table as the batch before this one left it."""
        if self.before is None:
            return self.spark.createDataFrame([], schema)
        return read_if_present(self.spark, self._folder(name, self.before), schema)

    def all(self, name: str, schema: str) -> DataFrame:
        """The rows that all batches up to the last one have added."""
        rows = read_if_present(self.spark, f"{self.root}/{name}", f"{schema}, batch BIGINT")
        return rows.where(F.col("batch") <= F.lit(self.before)).drop("batch")

    def write(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self._folder(name, self.batch_id))

    def advance(self, batch: DataFrame) -> None:
        """Take the broker times of a batch into account."""
        rows = (self.clock.union(batch.select("topic_partition", F.unix_micros("broker_time"))).groupBy("topic_partition")
                .agg(F.max("broker_time")).collect())
        self.clock = self.spark.createDataFrame([tuple(r) for r in rows], CLOCK)

    def slowest(self, partitions: int | None = None) -> int | None:
        """The clock of the slowest partition; null until ``partitions`` have been heard of."""
        heard, slowest = self.clock.agg(F.count(F.lit(1)), F.min("broker_time")).first()
        return slowest if heard >= (partitions or 0) else None

    def settled_before(self, partitions: int | None, longest_lag_seconds: int) -> int | None:
        """The clock of the slowest partition, or that of the fastest less the longest lag to wait for."""
        fastest = self.clock.agg(F.max("broker_time")).first()[0]
        if fastest is None:
            return None
        waited_for = fastest - longest_lag_seconds * 1_000_000
        return max(self.slowest(partitions) or waited_for, waited_for)

    def commit(self, written: list[int], replaced: list[str]) -> None:
        """Let this batch count, and delete the ``replaced`` tables of batches that this run has
        ``written`` and that no replay can need: the one before this is committed by now."""
        self.write("clock", self.clock.coalesce(1))
        for done in [b for b in written if b < self.before]:
            for name in [*replaced, "clock"]:
                delete_folder(self.spark, self._folder(name, done))
            written.remove(done)
        written.append(self.batch_id)
