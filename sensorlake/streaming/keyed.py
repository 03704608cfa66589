"""Tables with one row per key that a stream keeps up to date.

Keys are dealt to hash buckets, and every bucket has a version: the micro-batch that wrote
it last. A batch rewrites only the buckets that its keys fall in, then lists the versions
of all buckets, which makes it count. So the table's size and the cost of reading it follow
the number of keys, not that of batches. A replayed batch starts from the same versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources.files import read_if_present
from sensorlake.streaming.sinks import delete_folder

VERSIONS = "bucket INT, version BIGINT"


class KeyedTable:
    """``order`` names columns: of rows with the same key, the one with the greatest values stays.

    ``buckets`` can't change once the table has rows. Take so many that a bucket fits a task.
    """

    def __init__(self, root: str, schema: str, key: str, order: list[str], buckets: int = 16):
        self.root, self.schema, self.key, self.order, self.buckets = root.rstrip("/"), schema, key, order, buckets
        self.columns = [c.split()[0] for c in schema.split(", ")]
        self._rows: list[str] = []  # folders that this run wrote
        self._listings: list[str] = []

    def _versions(self, spark: SparkSession, before: int | None = None) -> dict[int, int]:
        listed = read_if_present(spark, f"{self.root}/versions", f"{VERSIONS}, batch BIGINT")
        if before is not None:
            listed = listed.where(F.col("batch") < before)
        newest = listed.agg(F.max("batch")).first()[0]
        return {r["bucket"]: r["version"] for r in listed.where(F.col("batch") == F.lit(newest)).collect()}

    def _read(self, spark: SparkSession, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*(self._folder(b, v) for b, v in versions.items()))

    def _folder(self, bucket: int, version: int) -> str:
        return f"{self.root}/rows/version={version}/bucket={bucket}"

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self._versions(spark)).select(self.columns)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the rows of a micro-batch."""
        spark, bucket = rows.sparkSession, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        versions = self._versions(spark, batch_id)
        rows = rows.select(self.columns).persist()
        try:
            touched = [r[0] for r in rows.select(bucket).distinct().collect()]
            both = rows.unionByName(self._read(spark, {b: versions[b] for b in touched if b in versions}).select(self.columns))
            rest = [c for c in self.columns if c != self.key and c not in self.order]
            best = both.groupBy(self.key).agg(F.max(F.struct(*self.order, *rest)).alias("r")).select(self.key, "r.*")
            (best.select(*self.columns, bucket.alias("bucket")).repartition("bucket").write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{self.root}/rows/version={batch_id}"))
        finally:
            rows.unpersist()
        listed = versions | dict.fromkeys(touched, batch_id)
        listing = f"{self.root}/versions/batch={batch_id}"
        spark.createDataFrame([*listed.items()], VERSIONS).coalesce(1).write.mode("overwrite").parquet(listing)
        # A replay of this batch needs what the one before it left; older folders of this run can go.
        needed = {self._folder(b, v) for b, v in [*versions.items(), *listed.items()]}
        self._rows += [self._folder(b, batch_id) for b in touched]
        self._listings = [x for x in self._listings if x != listing] + [listing]
        for folder in [f for f in self._rows if f not in needed] + self._listings[:-2]:
            delete_folder(spark, folder)
        self._rows, self._listings = [f for f in self._rows if f in needed], self._listings[-2:]
