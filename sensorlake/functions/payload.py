"""Expressions that decode and encode reading payloads.

A payload is UTF-8 JSON bytes. Decoding is strict about JSON types: the id
must be an integer literal within 32 bits, the measures JSON numbers (bare
``NaN`` is accepted and kept), and the device time a JSON string kept
verbatim. Anything else yields null for that field only; a payload that is
not a valid UTF-8 JSON object yields four nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.schemas import PAYLOAD_JSON


def payload_text(payload: Column) -> Column:
    """The payload as text, or null when it is null or not valid UTF-8."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def payload_elements(payload: Column, more: Sequence[str] = ()) -> Column:
    """Parse the payload once, as the first of two elements of a JSON array.
    ``more`` names further keys to read beside the reading's own.

    ``from_json`` ignores what follows a root object; inside an array, trailing
    text is a syntax error and gives null, and a second value or a stray bracket
    changes the number of elements, which :func:`reading_row` checks.
    """
    wrapped = F.concat(F.lit("["), payload_text(payload), F.lit(",{}]"))
    fields = ", ".join([PAYLOAD_JSON, *(f"`{key}`: VARIANT" for key in more)])
    return F.from_json(wrapped, f"ARRAY<STRUCT<{fields}>>", {"allowSingleQuotes": "false"})


def json_number(value: Column) -> Column:
    """The variant as a double, only when the JSON value is a number (or bare ``NaN``)."""
    return F.when(~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), F.try_variant_get(value, "$", "double"))


def time_text(raw_time: Column) -> Column:
    """The device time text, only when the JSON value is a string."""
    return F.when(F.schema_of_variant(raw_time) == F.lit("STRING"),
                  F.variant_get(raw_time, "$", "string"))


def reading_row(elements: Column, more: Sequence[str] = ()) -> Column:
    """A one-element array holding the fields of a parsed payload (a column
    holding ``payload_elements``), and ``is_object``: whether it was one valid
    JSON object. The measures and the time are still variants.

    Exploding this array with ``inline`` yields exactly one row per record.
    The ``Generate`` node it creates is a barrier: Catalyst cannot push later
    filters below it, so the JSON text is parsed once per record instead of
    once per field and once more per predicate.
    """
    reading = F.when(F.size(elements) == 2, F.get(elements, F.lit(0)))
    return F.array(F.struct(
        reading["sensor_id"].alias("sensor_id"),
        reading["temperature"].alias("raw_temperature"),
        reading["humidity"].alias("raw_humidity"),
        reading["timestamp"].alias("raw_time"),
        reading.isNotNull().alias("is_object"),
        *(reading[key].alias(f"raw_{key}") for key in more),
    ))


def encode_payload(sensor_id: Column, temperature: Column, humidity: Column,
                   timestamp: Column) -> Column:
    """Render the four fields as UTF-8 JSON bytes; null fields are omitted.

    ``to_json`` quotes NaN as ``"NaN"``; a measure must be a JSON number, so
    the quotes are removed again and NaN is written as the bare token that
    JSON readers with non-numeric numbers enabled (Spark's among them) read
    back as NaN. Inside the escaped time text a ``":"`` sequence cannot occur,
    so the replacement only touches the two measure fields.
    """
    body = F.to_json(F.struct(
        sensor_id.alias("sensor_id"),
        temperature.alias("temperature"),
        humidity.alias("humidity"),
        timestamp.alias("timestamp"),
    ), {"ignoreNullFields": "true"})
    body = F.regexp_replace(body, r'"(temperature|humidity)":"NaN"', '"$1":NaN')
    return F.encode(body, "UTF-8")
