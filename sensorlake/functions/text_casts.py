"""Strict casts of text fields, as landed CSV lines and device times need.

Spark's own casts accept ``NaN``, ``inf``, trailing type suffixes and other
forms that the landing format treats as dirt, so each cast first checks the
text against a plain decimal pattern and then uses a ``try_`` cast, which
returns null instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.schemas import INT32_MAX, INT32_MIN

# Device and landing time format: zone-less text read as UTC.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A finite decimal number, plain or with an exponent; no blanks inside.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_time(text: Column) -> Column:
    """Timestamp from text matching ``yyyy-MM-dd HH:mm:ss`` exactly, else null.

    Impossible dates (month 13, 30 February) and any other layout give null.
    """
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT))


def text_to_double(text: Column) -> Column:
    """Finite double from trimmed decimal text, else null."""
    t = F.trim(text)
    d = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def text_to_int(text: Column) -> Column:
    """32-bit integer from trimmed decimal text with a whole value, else null.

    ``3.0`` gives 3; ``3.5``, ``3e10`` and anything out of range give null.
    """
    t = F.trim(text)
    d = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    # Without an exponent the digits decide, since a double may round a fraction away.
    plain = t.rlike(r"[eE]") | t.rlike(r"^[^.]*(\.0*)?$")
    whole = plain & (d == F.floor(d)) & d.between(INT32_MIN, INT32_MAX)
    return F.when(whole, d.cast("int"))


def text_to_time(text: Column) -> Column:
    """Timestamp from trimmed text in the device format, else null."""
    return parse_time(F.trim(text))
