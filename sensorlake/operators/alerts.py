"""Threshold alerts over decoded readings.

All columns are derived from ``sensorlake.rules.RULES``. Comparisons are
strict and a null or NaN measure breaches nothing, so undecodable records
become ``OK``/``NORMAL`` rows rather than being dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import rules as R
from sensorlake.functions import render
from sensorlake.functions.text_casts import parse_time

FLAGS = [r.flag for r in R.RULES]


def _breach(rule: R.Rule, limit: float) -> Column:
    c = F.col(rule.column)
    cmp = c > F.lit(limit) if rule.op == ">" else c < F.lit(limit)
    return F.coalesce(cmp & ~F.isnan(c), F.lit(False))


def flag_columns(limits: dict[str, float] | None = None) -> list[Column]:
    """The four 0/1 flag columns."""
    lim = R.limits(limits)
    return [F.when(_breach(r, lim[r.flag]), 1).otherwise(0).alias(r.flag) for r in R.RULES]


def threshold_flags(readings: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Add ``temp_high``, ``temp_low``, ``hum_high`` and ``hum_low`` (0/1)."""
    return readings.select("*", *flag_columns(limits))


def alert_type_column() -> Column:
    """First breached rule's type in priority order, else ``NORMAL``."""
    chain = None
    for r in R.RULES:
        cond = F.col(r.flag) == 1
        chain = F.when(cond, r.alert_type) if chain is None else chain.when(cond, r.alert_type)
    return chain.otherwise(R.NORMAL_TYPE).alias("alert_type")


def alert_type(flagged: DataFrame) -> DataFrame:
    """Add ``alert_type`` to a DataFrame holding the four flags."""
    return flagged.select("*", alert_type_column())


def alert_status_column() -> Column:
    """``ALERT`` if any flag is set, else ``OK``."""
    return (F.when(F.greatest(*[F.col(f) for f in FLAGS]) == 1, R.STATUS_ALERT)
            .otherwise(R.STATUS_OK).alias("anomaly_flag"))


def alert_status(flagged: DataFrame) -> DataFrame:
    """Add ``anomaly_flag`` (``ALERT``/``OK``) to a DataFrame holding the flags."""
    return flagged.select("*", alert_status_column())


def message_all_column(keep_empty: bool = True) -> Column:
    """All four slots joined by `` | ``; empty slots kept unless ``keep_empty`` is False.

    ``concat_ws`` skips nulls only, so empty text keeps a slot and null drops it.
    """
    empty = F.lit("") if keep_empty else F.lit(None).cast("string")
    slots = [F.when(F.col(r.flag) == 1, F.lit(r.message)).otherwise(empty) for r in R.RULES]
    any_flag = F.greatest(*[F.col(f) for f in FLAGS]) == 1
    return (F.when(any_flag, F.concat_ws(R.MESSAGE_SEPARATOR, *slots))
            .otherwise(R.NORMAL_MESSAGE).alias("alert_message"))


def message_first_column() -> Column:
    """Message of the highest-priority breach only, else the normal text."""
    chain = None
    for r in R.RULES:
        cond = F.col(r.flag) == 1
        chain = F.when(cond, r.message) if chain is None else chain.when(cond, r.message)
    return chain.otherwise(R.NORMAL_MESSAGE).alias("alert_message")


def alert_message_all(flagged: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Add the stream job's four-slot ``alert_message``."""
    return flagged.select("*", message_all_column(keep_empty))


def alert_message_first(flagged: DataFrame) -> DataFrame:
    """Add the alert loop's first-breach ``alert_message``."""
    return flagged.select("*", message_first_column())


def ingestion_time_column(now: dt.datetime | None = None) -> Column:
    """Processing time: one value per query or micro-batch, or ``now`` if given."""
    return (F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()).alias("ingestion_time")


def stamp_times(readings: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Add parsed ``event_time`` (strict device format, UTC) and ``ingestion_time``."""
    return readings.select("*", parse_time(F.col("timestamp")).alias("event_time"),
                           ingestion_time_column(now))


def alert_records(readings: DataFrame, limits: dict[str, float] | None = None,
                  message: str = "all", now: dt.datetime | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """Compose flags, type, status, message and times into the alert record.

    ``readings`` holds decoded fields. Output is the twelve alert columns,
    preceded by any ``keep`` columns (for example ``msg_offset``). The plan is
    a single projection: no shuffle, no Python.
    """
    if message not in ("all", "first"):
        raise ValueError("message must be 'all' or 'first'")
    keep = keep or []
    flagged = readings.select(*keep, "sensor_id", "temperature", "humidity", "timestamp",
                              *flag_columns(limits))
    msg = message_all_column() if message == "all" else message_first_column()
    return flagged.select(
        *keep,
        parse_time(F.col("timestamp")).alias("event_time"),
        "sensor_id", "temperature", "humidity", *FLAGS,
        alert_status_column(), alert_type_column(), msg,
        ingestion_time_column(now),
    )


def filter_status(records: DataFrame, status: str = R.STATUS_ALERT) -> DataFrame:
    """Keep alert records of one status (``ALERT`` by default)."""
    return records.where(F.col("anomaly_flag") == F.lit(status))


def log_line_column() -> Column:
    """One readable line per alert record, without counters or clocks."""
    icon = F.when(F.col("anomaly_flag") == R.STATUS_ALERT, R.ICON_ALERT).otherwise(R.ICON_OK)
    return F.concat(
        icon, F.lit(" "), render.time_text(F.col("event_time")),
        F.lit(" | Sensor "), render.any_text(F.col("sensor_id")),
        F.lit(" | Temp: "), render.number_text(F.col("temperature")), F.lit("°C"),
        F.lit(" | Humidity: "), render.number_text(F.col("humidity")), F.lit("%"),
        F.lit(" | Status: "), render.any_text(F.col("anomaly_flag")),
        F.lit(" | "), render.any_text(F.col("alert_message")),
    ).alias("line")


def alert_log_lines(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Render alert records (message form 'first') as log lines."""
    return records.select(*(keep or []), log_line_column())


def alert_summary(records: DataFrame) -> DataFrame:
    """Total, ALERT and OK counts in one pass; zeros on empty input."""
    return records.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_records"),
        F.count_if(F.col("anomaly_flag") == R.STATUS_ALERT).cast("bigint").alias("alert_records"),
        F.count_if(F.col("anomaly_flag") == R.STATUS_OK).cast("bigint").alias("ok_records"),
    )

