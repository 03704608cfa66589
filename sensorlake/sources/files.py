"""CSV files at the edges of the batch jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.text_casts import TIME_FORMAT

# CSV writer options: second-resolution times, and no trimming of outer
# blanks, which would alter alert messages.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "timestampFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "escapeQuotes": "true",
}

# Reader options matching the writer. ``multiLine`` keeps quoted fields
# with line breaks whole; parallelism comes from the many part files a
# landing or alert folder holds.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "enforceSchema": "false",
    "timestampFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet rows under ``path``, or none where the path does not exist.
    Any other error is raised: a storage fault must not look like an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _column_orders(spark: SparkSession, path: str, names: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by the column order that their headers name."""
    text = ", ".join(f"_{i} STRING" for i in range(len(names)))
    fields = F.array(*[F.col(f"_{i}") for i in range(len(names))])
    is_header = F.array_sort(fields) == F.array(*[F.lit(n) for n in sorted(names)])
    rows = spark.read.schema(text).option("header", "false").csv(path)
    orders: dict[tuple[str, ...], list[str]] = {}
    for file, header in (rows.groupBy(F.col("_metadata.file_path").alias("file"))
                         .agg(F.max(F.when(is_header, fields))).collect()):
        if header is None:
            raise ValueError(f"{file} has no header with the columns {', '.join(names)}")
        orders.setdefault(tuple(header), []).append(file)
    return orders


def csv_scan(spark: SparkSession, path: str, schema: T.StructType,
             fallback: str | None = None) -> DataFrame:
    """Read every headered CSV part under ``path`` by header name.

    Parts may order their columns differently: parts of one order are read
    together with the schema in that order. A part whose header lacks a column
    raises an error. If ``path`` is missing or holds no rows and ``fallback`` is
    given, the fallback file is read instead. The driver holds one name per file,
    as Spark's own file listing does.
    """
    try:
        orders = _column_orders(spark, path, schema.fieldNames())
    except AnalysisException as e:
        if fallback is None or e.getCondition() != "PATH_NOT_FOUND":
            raise
        orders = {}
    if not orders and fallback is not None:
        return csv_scan(spark, fallback, schema)
    parts = [spark.read.schema(T.StructType([schema[name] for name in order])).options(**CSV_READ_OPTIONS)
             .csv(files).select(*schema.fieldNames(), F.col("_metadata.file_path").alias("source_file"))
             for order, files in orders.items()]
    if not parts:
        return spark.createDataFrame([], T.StructType([*schema, T.StructField("source_file", T.StringType())]))
    return reduce(DataFrame.unionByName, parts)


def csv_export(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headered UTF-8 CSV parts, written in parallel."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def csv_read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
