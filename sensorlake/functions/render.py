"""Text rendering of values for log lines and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.text_casts import TIME_FORMAT


def number_text(c: Column) -> Column:
    """A double as its shortest round-trip decimal (``40.0``, ``25.41``);
    ``NaN`` for NaN and ``null`` for null."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def time_text(c: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``, or ``null``."""
    return F.coalesce(F.date_format(c, TIME_FORMAT), F.lit("null"))


def any_text(c: Column) -> Column:
    """Any value as text, ``null`` for null."""
    return F.coalesce(c.cast("string"), F.lit("null"))
