"""Payload validation, quarantine and redelivery detection for broker records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.text_casts import text_to_time

# Payload issues in report order.
ISSUES = ["null_payload", "not_object", "no_sensor_id", "no_temperature", "no_humidity",
          "no_timestamp", "nan_measure", "bad_time", "valid"]

# Quarantine checks in the order they are applied; the first failure is the reason.
QUARANTINE_CHECKS = ["null_payload", "not_object", "no_sensor_id", "no_temperature",
                     "no_humidity", "bad_time"]


def issue_columns(decoded: DataFrame) -> list[Column]:
    """Boolean issue columns over records decoded with ``with_object_flag``
    and carrying ``payload``."""
    obj = F.col("is_object")
    nan_measure = F.isnan("temperature") | F.isnan("humidity")
    issues = {
        "null_payload": F.col("payload").isNull(),
        "not_object": F.col("payload").isNotNull() & ~obj,
        "no_sensor_id": obj & F.col("sensor_id").isNull(),
        "no_temperature": obj & F.col("temperature").isNull(),
        "no_humidity": obj & F.col("humidity").isNull(),
        "no_timestamp": obj & F.col("timestamp").isNull(),
        "nan_measure": obj & F.coalesce(nan_measure, F.lit(False)),
        "bad_time": obj & F.col("timestamp").isNotNull() & text_to_time(F.col("timestamp")).isNull(),
    }
    any_issue = reduce(lambda a, b: a | b, issues.values())
    issues["valid"] = ~any_issue
    return [c.alias(name) for name, c in issues.items()]


def payload_validation_report(decoded: DataFrame) -> DataFrame:
    """One row per issue with its record count and share of all records.

    Bad-time uses the landing cast (trimmed, strict format). All counts come
    from one aggregation, then ``stack`` turns them into rows.
    """
    flagged = decoded.select(*issue_columns(decoded))
    counts = flagged.agg(F.count(F.lit(1)).alias("_total"),
                         *[F.count_if(F.col(i)).alias(i) for i in ISSUES])
    stacked = counts.select(
        "_total",
        F.expr("stack({n}, {pairs}) as (issue, records)".format(
            n=len(ISSUES), pairs=", ".join(f"'{i}', `{i}`" for i in ISSUES))))
    return stacked.select("issue", F.col("records").cast("bigint"),
                          F.when(F.col("_total") > 0, F.col("records") / F.col("_total"))
                          .otherwise(F.lit(0.0)).alias("share"))


def quarantine_reason(decoded: DataFrame) -> Column:
    """The first failing check of a record, or null when it is usable."""
    obj = F.col("is_object")
    checks = [
        ("null_payload", F.col("payload").isNull()),
        ("not_object", ~obj),
        ("no_sensor_id", F.col("sensor_id").isNull()),
        ("no_temperature", F.col("temperature").isNull() | F.isnan("temperature")),
        ("no_humidity", F.col("humidity").isNull() | F.isnan("humidity")),
        ("bad_time", text_to_time(F.col("timestamp")).isNull()),
    ]
    chain = None
    for name, cond in checks:
        chain = F.when(cond, name) if chain is None else chain.when(cond, name)
    return chain.alias("reason")


def split_quarantine(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable readings with parsed ``event_time``, quarantine with reason).

    Every record lands in exactly one side.
    """
    tagged = decoded.select("*", quarantine_reason(decoded))
    usable = tagged.where(F.col("reason").isNull()).select(
        "msg_offset", "sensor_id", "temperature", "humidity", "timestamp",
        text_to_time(F.col("timestamp")).alias("event_time"))
    quarantine = tagged.where(F.col("reason").isNotNull()).select("msg_offset", "payload", "reason")
    return usable, quarantine


def split_table(decoded: DataFrame) -> DataFrame:
    """Both sides of the quarantine split as one table with a ``side``
    column (``readings`` or ``quarantine``), for a single-pass write.
    Usable rows carry the decoded and timed reading; quarantined rows carry
    the original payload and the reason."""
    tagged = decoded.select("*", quarantine_reason(decoded))
    usable = F.col("reason").isNull()
    return tagged.select(
        "msg_offset",
        F.when(usable, "readings").otherwise("quarantine").alias("side"),
        *[F.when(usable, F.col(c)).alias(c) for c in ("sensor_id", "temperature", "humidity", "timestamp")],
        F.when(usable, text_to_time(F.col("timestamp"))).alias("event_time"),
        F.when(~usable, F.col("payload")).alias("payload"),
        "reason",
    )


def read_split(spark, root: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine) read back from a table that ``split_table`` gave with ``schema``."""
    t = spark.read.schema(schema).parquet(root)
    readings = t.where(F.col("side") == "readings").select(
        "msg_offset", "sensor_id", "temperature", "humidity", "timestamp", "event_time")
    quarantine = t.where(F.col("side") == "quarantine").select("msg_offset", "payload", "reason")
    return readings, quarantine


def payload_digest(payload: Column) -> Column:
    """32-byte SHA-256 digest of the payload bytes: a narrow, fixed-size key
    for grouping identical payloads (distinct device payloads do not collide
    in practice), so shuffles and state carry the digest, not the bytes."""
    return F.unhex(F.sha2(payload, 256))


def redelivery_flags(messages: DataFrame, window_seconds: int = 600,
                     known: DataFrame | None = None) -> DataFrame:
    """Records with a non-null payload, all columns kept, plus ``_digest`` and
    ``is_redelivery``: the previous record with the same payload bytes (by
    broker_time, then msg_offset) is at most ``window_seconds`` earlier.

    Records are grouped by (payload digest, time bucket of
    ``window_seconds``), so a payload repeated all over the topic (a
    heartbeat, an empty object) is split across buckets rather than piled
    into one task. Only the previous bucket can hold a predecessor within
    the window, so each bucket's first record is checked against the last
    broker time of the bucket before it, from a one-row-per-bucket aggregate
    of digests. The records cross one shuffle; the aggregate and its join
    carry only digests and times.

    ``known`` (``_digest``, ``broker_time``, ``msg_offset``) holds records seen
    before these, as a stream keeps between micro-batches. They count as
    predecessors and are not returned.
    """
    w_us = window_seconds * 1_000_000
    cols = messages.columns
    keyed = messages.where(F.col("payload").isNotNull()).select(
        *cols, payload_digest(F.col("payload")).alias("_digest"), F.lit(False).alias("_is_known"))
    if known is not None:
        keyed = keyed.unionByName(known.select("_digest", "broker_time", "msg_offset", F.lit(True).alias("_is_known")),
                                  allowMissingColumns=True)
    keyed = keyed.select("*", F.floor(F.unix_micros("broker_time") / F.lit(w_us)).alias("_bucket"))
    order = Window.partitionBy("_digest", "_bucket").orderBy("broker_time", "msg_offset")
    with_prev = keyed.select("*", F.lag("broker_time").over(order).alias("_prev")).where(~F.col("_is_known"))
    last = (keyed.groupBy("_digest", "_bucket").agg(F.max("broker_time").alias("_last"))
            .select("_digest", (F.col("_bucket") + 1).alias("_bucket"), "_last"))
    joined = with_prev.join(last, ["_digest", "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_last"))
    gap = F.unix_micros("broker_time") - F.unix_micros(prev)
    return joined.select(*cols, "_digest", (prev.isNotNull() & (gap <= F.lit(w_us))).alias("is_redelivery"))


def drop_redeliveries(messages: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Records that are not redeliveries, unchanged; null payloads are kept."""
    cols = messages.columns
    kept = redelivery_flags(messages, window_seconds).where(~F.col("is_redelivery")).select(*cols)
    return kept.unionByName(messages.where(F.col("payload").isNull()))
