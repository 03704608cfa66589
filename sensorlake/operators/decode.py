"""Broker record decoding and the reading-level cleanups that follow it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.payload import encode_payload, json_number, payload_elements, reading_row, time_text

READING_FIELDS = ["sensor_id", "temperature", "humidity", "timestamp"]


def decode_readings(messages: DataFrame, keep: list[str] | None = None,
                    payload: str = "payload", with_object_flag: bool = False,
                    more: Sequence[str] = ()) -> DataFrame:
    """Decode each record's JSON payload into the four reading fields.

    One row per input row; nothing is dropped. ``keep`` names input columns
    to carry through in front of the decoded fields (default ``msg_offset``
    when present). ``with_object_flag`` adds ``is_object``, true when the
    payload is a valid UTF-8 JSON object. ``more`` names further payload keys,
    whose values are taken where they are JSON strings. Works on batch and streaming
    DataFrames alike; the payload is parsed once per record.
    """
    if keep is None:
        keep = [c for c in ("msg_offset",) if c in messages.columns]
    extra = ["is_object"] if with_object_flag else []
    parsed = messages.select(*keep, payload_elements(F.col(payload), more).alias("_elements"))
    rows = parsed.select(*keep, F.inline(reading_row(F.col("_elements"), more)))
    return rows.select(*keep, "sensor_id",
                       json_number(F.col("raw_temperature")).alias("temperature"),
                       json_number(F.col("raw_humidity")).alias("humidity"),
                       time_text(F.col("raw_time")).alias("timestamp"), *extra,
                       *(time_text(F.col(f"raw_{key}")).alias(key) for key in more))


def encode_readings(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Render readings as UTF-8 JSON payloads in a binary ``value`` column.

    The inverse of ``decode_readings``: null fields are left out, NaN is kept.
    """
    keep = keep if keep is not None else [c for c in ("msg_offset",) if c in readings.columns]
    value = encode_payload(*(F.col(c) for c in READING_FIELDS))
    return readings.select(*keep, value.alias("value"))


def fill_defaults(readings: DataFrame) -> DataFrame:
    """Replace missing fields with the alert loop's defaults.

    A null id becomes 0, a null measure 0.0 and a null time the empty text.
    ``coalesce`` is used rather than ``na.fill`` so that NaN stays NaN.
    """
    defaults = {"sensor_id": F.lit(0), "temperature": F.lit(0.0),
                "humidity": F.lit(0.0), "timestamp": F.lit("")}
    return readings.select(*[
        F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else F.col(c)
        for c in readings.columns
    ])


def drop_incomplete(readings: DataFrame) -> DataFrame:
    """Keep rows whose four fields are present and whose measures are numbers."""
    complete = (F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull()
                & F.col("temperature").isNotNull() & ~F.isnan("temperature")
                & F.col("humidity").isNotNull() & ~F.isnan("humidity"))
    return readings.where(complete)
