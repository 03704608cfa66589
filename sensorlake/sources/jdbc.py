"""JDBC reads and full reloads for a relational warehouse.

The Parquet warehouse in ``sensorlake.plans.warehouse`` is the default
target; these helpers serve deployments that keep the star schema in a
database. Callers pass the JDBC URL and their own connection properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """Read a table, in ``partitions`` parallel key ranges when a numeric
    ``partition_column`` and its bounds are given."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def jdbc_reload(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Replace all rows of ``table`` with ``df``: truncate, then batched inserts.

    ``truncate`` keeps the table definition (keys, types). A table that other
    tables reference by foreign key cannot be truncated; reload those
    children first or use a database-side procedure.
    """
    props = {**(properties or {}), "truncate": "true", "batchsize": str(batch_size)}
    df.write.jdbc(url, table, mode="overwrite", properties=props)
