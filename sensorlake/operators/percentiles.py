"""Exact percentiles of large groups, without one task that holds all distinct values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_percentiles(rows: DataFrame, group: str, value: str, shares: list[float], bins: int = 256) -> dict[object, list[float]]:
    """For each value of ``group``, the percentiles of ``value`` at ``shares`` (0 to 1), linear
    between closest ranks. Rows with a null in either column, or NaN, don't count.

    Each pass counts values in equal bins of the range that holds a sought rank, and the next
    one looks only into that bin, until it holds a single value. Counts add up within tasks, and
    the driver gets ``bins`` rows for each rank, so this is for few groups of any size.
    """
    found: dict[tuple, float] = {}
    rows = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value)).select(group, value).persist()
    try:
        totals = {r[0]: r for r in rows.groupBy(group).agg(F.count(F.lit(1)), F.min(value), F.max(value)).collect()}
        places = {(g, share): share * (n - 1) for g, n, _, _ in totals.values() for share in shares}
        # Ranks still sought, each with the range it lies in and how many values lie before that.
        sought = {(g, rank): (*totals[g][2:], 0) for (g, _), place in places.items() for rank in (math.floor(place), math.ceil(place))}
        while True:
            found |= {key: low for key, (low, high, _) in sought.items() if low == high}
            sought = {key: span for key, span in sought.items() if key not in found}
            if not sought:
                break
            ranges = sorted({(g, low, high) for (g, _), (low, high, _) in sought.items()})
            spans = rows.sparkSession.createDataFrame(ranges, rows.select(group, F.col(value).cast("double").alias("_low"),
                                                                          F.col(value).cast("double").alias("_high")).schema)
            inside = rows.join(F.broadcast(spans), group).where(F.col(value).between(F.col("_low"), F.col("_high")))
            step = F.floor((F.col(value) - F.col("_low")) / (F.col("_high") - F.col("_low")) * bins)
            counted = inside.groupBy(group, "_low", F.least(step, F.lit(bins - 1)).alias("_bin")).agg(
                F.count(F.lit(1)), F.min(value), F.max(value)).collect()
            bins_of: dict[tuple, list] = {}
            for g, low, number, n, least, greatest in sorted(counted, key=lambda r: r[2]):
                bins_of.setdefault((g, low), []).append((n, least, greatest))
            for (g, rank), (low, _, before) in sought.items():
                for n, least, greatest in bins_of[g, low]:
                    if rank < before + n:
                        sought[g, rank] = (least, greatest, before)
                        break
                    before += n
    finally:
        rows.unpersist()

    def between(g: object, place: float) -> float:
        low, high = found[g, math.floor(place)], found[g, math.ceil(place)]
        return low + (high - low) * (place - math.floor(place))

    return {g: [between(g, places[g, share]) for share in shares] for g in totals}
