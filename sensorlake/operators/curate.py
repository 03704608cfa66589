"""Curation of landed CSV lines into the curated reading table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import rules as R
from sensorlake.functions.text_casts import text_to_double, text_to_int, text_to_time


def cast_readings(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Coerce the text fields to timestamp, int, double, double; what does not
    cast becomes null. One row per line; nothing is dropped."""
    keep = keep if keep is not None else [c for c in ("source_file",) if c in lines.columns]
    return lines.select(
        *keep,
        text_to_time(F.col("timestamp")).alias("timestamp"),
        text_to_int(F.col("sensor_id")).alias("sensor_id"),
        text_to_double(F.col("temperature")).alias("temperature"),
        text_to_double(F.col("humidity")).alias("humidity"),
    )


def complete(readings: DataFrame) -> DataFrame:
    """Keep rows whose four cast fields are non-null (casts never yield NaN)."""
    return readings.where(F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull()
                          & F.col("temperature").isNotNull() & F.col("humidity").isNotNull())


def _outside(c: str, bounds: tuple[float, float]) -> Column:
    lo, hi = bounds
    return F.when((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi)), 1).otherwise(0)


def range_anomaly_columns(temperature: tuple[float, float] = R.TEMPERATURE_RANGE,
                          humidity: tuple[float, float] = R.HUMIDITY_RANGE) -> list[Column]:
    return [_outside("temperature", temperature).alias("temp_anomaly"),
            _outside("humidity", humidity).alias("humidity_anomaly")]


def range_anomalies(readings: DataFrame, temperature: tuple[float, float] = R.TEMPERATURE_RANGE,
                    humidity: tuple[float, float] = R.HUMIDITY_RANGE) -> DataFrame:
    """Add 0/1 ``temp_anomaly`` and ``humidity_anomaly``; bounds are normal."""
    return readings.select("*", *range_anomaly_columns(temperature, humidity))


def anomaly_label_column() -> Column:
    return (F.when((F.col("temp_anomaly") == 1) | (F.col("humidity_anomaly") == 1), R.LABEL_ANOMALY)
            .otherwise(R.LABEL_NORMAL).alias("anomaly_flag"))


def quality_score_column() -> Column:
    return (F.lit(100) - F.lit(50) * (F.col("temp_anomaly") + F.col("humidity_anomaly"))).cast("int") \
        .alias("data_quality_score")


def anomaly_label(flagged: DataFrame) -> DataFrame:
    """Add ``anomaly_flag``: ``Anomaly`` if either range flag is set, else ``Normal``."""
    return flagged.select("*", anomaly_label_column())


def quality_score(flagged: DataFrame) -> DataFrame:
    """Add ``data_quality_score``: 100 minus 50 per range flag."""
    return flagged.select("*", quality_score_column())


def curate(readings: DataFrame, keep_flags: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Complete cast readings to curated rows (label and score), with the
    two range flags too when ``keep_flags``, and the columns ``keep``."""
    flagged = range_anomalies(complete(readings))
    extra = ["temp_anomaly", "humidity_anomaly"] if keep_flags else []
    return flagged.select(*(keep or []), "timestamp", "sensor_id", "temperature", "humidity", *extra,
                          anomaly_label_column(), quality_score_column())


def curated_readings(lines: DataFrame, keep_flags: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Landed text lines to the six-column curated table (unordered).

    A narrow projection and filter: no shuffle. Use ``sort_by_time`` where the
    written order matters.
    """
    return curate(cast_readings(lines, keep=keep or []), keep_flags, keep)


def sort_by_time(curated: DataFrame) -> DataFrame:
    """Global ascending order on (timestamp, sensor_id, temperature, humidity).

    A range-partitioned external sort; no single-task step.
    """
    return curated.orderBy("timestamp", "sensor_id", "temperature", "humidity")


def union_readings(*frames: DataFrame) -> DataFrame:
    """Bag union aligned by column name; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def date_id_column(ts: str = "timestamp") -> Column:
    """yyyymmdd of a timestamp as an integer."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def replayed_files(lines: DataFrame) -> DataFrame:
    """Files that hold the same bag of lines as a file whose name comes first:
    source_file, original_file and the number of lines.

    A bag is known by its size and two 64-bit hashes summed over its lines, so
    files are compared in any line order and no file is gathered in one task.
    """
    fields = [c for f in ("sensor_id", "temperature", "humidity", "timestamp") for c in (F.col(f), F.col(f).isNull())]
    bag = ["lines", "_sum1", "_sum2"]
    files = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), *[
        F.sum(F.xxhash64(F.lit(salt), *fields).cast("decimal(38,0)")).alias(f"_sum{salt}") for salt in (1, 2)])
    originals = files.groupBy(*bag).agg(F.min("source_file").alias("original_file"))
    return (files.join(originals, bag).where(F.col("source_file") > F.col("original_file"))
            .select("source_file", "original_file", "lines"))


def count_copies(broker: DataFrame, landed: DataFrame) -> DataFrame:
    """Each distinct reading with its copies on either side (``broker_copies``, ``landed_copies``)."""
    reading = ["timestamp", "sensor_id", "temperature", "humidity"]
    sides = broker.select(*reading, F.lit(1).alias("_b"), F.lit(0).alias("_l")).unionByName(
        landed.select(*reading, F.lit(0).alias("_b"), F.lit(1).alias("_l")))
    return sides.groupBy(*reading).agg(F.sum("_b").alias("broker_copies"), F.sum("_l").alias("landed_copies"))


def reconcile_days(copies: DataFrame) -> DataFrame:
    """Per date, readings on both sides and how many copies match, are missing or are surplus."""
    b, l = F.col("broker_copies"), F.col("landed_copies")
    return copies.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.sum(b).alias("broker_readings"), F.sum(l).alias("landed_readings"), F.sum(F.least(b, l)).alias("matched"),
        F.sum(F.greatest(b - l, F.lit(0))).alias("missing"), F.sum(F.greatest(l - b, F.lit(0))).alias("surplus"))
