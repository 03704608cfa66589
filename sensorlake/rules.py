"""Alert limits and their texts, declared once for batch and streaming jobs.

Every alert column (flags, type, status, messages) is derived from ``RULES``.
The order of the list is the priority order used when a reading breaches more
than one limit.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    flag: str          # 0/1 output column
    column: str        # measure the rule reads
    op: str            # ">" or "<", always strict
    limit: float       # default limit
    alert_type: str    # name reported by classify_alert_type
    message: str       # text reported in alert messages


# Limit rules in priority order: flag, measure, comparison, default limit, type, message.
# The warning sign is U+26A0 U+FE0F and the degree sign U+00B0.
RULES: tuple[Rule, ...] = (
    Rule("temp_high", "temperature", ">", 40.0, "HIGH_TEMP", "⚠️ Temperature > 40°C"),
    Rule("temp_low", "temperature", "<", 0.0, "LOW_TEMP", "⚠️ Temperature < 0°C"),
    Rule("hum_high", "humidity", ">", 90.0, "HIGH_HUMIDITY", "⚠️ Humidity > 90%"),
    Rule("hum_low", "humidity", "<", 10.0, "LOW_HUMIDITY", "⚠️ Humidity < 10%"),
)

# Type and message of a reading that breaches nothing (the tick is U+2705).
NORMAL_TYPE = "NORMAL"
NORMAL_MESSAGE = "✅ Normal"

# Stream status vocabulary.
STATUS_ALERT = "ALERT"
STATUS_OK = "OK"

# Batch (curation) vocabulary and the normal ranges, bounds inclusive.
LABEL_ANOMALY = "Anomaly"
LABEL_NORMAL = "Normal"
TEMPERATURE_RANGE = (0.0, 40.0)
HUMIDITY_RANGE = (10.0, 90.0)

# Log line icons: red circle for ALERT, green circle for OK.
ICON_ALERT = "\U0001f534"
ICON_OK = "\U0001f7e2"

# Separator between the four message slots of the stream job's message.
MESSAGE_SEPARATOR = " | "

# Records whose device time trails broker time by more than this are late.
LATE_AFTER_SECONDS = 600
VERY_LATE_AFTER_SECONDS = 86400


def limits(overrides: dict[str, float] | None = None) -> dict[str, float]:
    """Return the limit per flag, with caller overrides applied."""
    out = {r.flag: r.limit for r in RULES}
    for k, v in (overrides or {}).items():
        if k not in out:
            raise KeyError(f"unknown limit {k!r}; known: {sorted(out)}")
        out[k] = float(v)
    return out
