"""Hourly series: spikes next to the edges of blocks, on readings made up for the test."""

import datetime as dt

from sensorlake.operators.series import without_spikes


def test_blocks_change_nothing(spark):
    start = dt.datetime(2026, 3, 2)
    rows = [(s, start + dt.timedelta(minutes=7 * k), 99.0 if k % 9 == s else 20.0 + k % 4, 50.0 + k % 3) for s in (1, 2, 3) for k in range(23)]
    readings = spark.createDataFrame(rows + rows[:5], "sensor_id int, timestamp timestamp, temperature double, humidity double")
    whole, cut = (sorted(map(tuple, without_spikes(readings, block=b).collect()), key=repr) for b in (1000, 7))
    assert whole == cut and len(whole) == 69
    assert all((t is None) == (spiked == 99.0) for (*_, t, _), (*_, spiked, _) in zip(whole, sorted(rows, key=lambda r: repr(r[:2]))))
