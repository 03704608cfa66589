"""Streaming jobs that turn alerts into what people act on: episodes and notifications.

Both give the same result however the records are cut into micro-batches, also if a topic
partition lags behind. ``partitions`` is the number of partitions of the topic: until all
have been heard of, any record could still arrive. Without it, those heard of count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake import rules as R
from sensorlake.operators import alerts as A
from sensorlake.operators import decode as D
from sensorlake.operators.episodes import EPISODE, episodes_so_far
from sensorlake.operators.throttle import throttle
from sensorlake.session import checkpoint_root
from sensorlake.streaming.control import drain
from sensorlake.streaming.state import BatchTables

ORDERED = "sensor_id INT, event_time TIMESTAMP, msg_offset BIGINT, is_alert BOOLEAN, temperature DOUBLE, humidity DOUBLE"
ALERTS = "sensor_id INT, alert_type STRING, broker_time TIMESTAMP, msg_offset BIGINT, alert_message STRING"
LAST_SENT = "sensor_id INT, alert_type STRING, time BIGINT, id BIGINT, held BIGINT"
NOTIFICATION = ("msg_offset BIGINT, broker_time TIMESTAMP, sensor_id INT, alert_type STRING, alert_message STRING, "
                "suppressed BIGINT, sensor_name STRING, location_name STRING")


def _alerts(records: DataFrame, message: str = "all") -> DataFrame:
    keep = ["msg_offset", "broker_time"]
    return A.alert_records(D.decode_readings(records, keep=keep), message=message, keep=keep)


def alert_episodes(records: DataFrame, path: str, checkpoint: str, timeout_seconds: int = 3600,
                   lateness_seconds: int = R.LATE_AFTER_SECONDS, partitions: int | None = None,
                   timeout: float | None = None) -> StreamingQuery:
    """Keep a table of each sensor's alert episodes up to date; :func:`read_alert_episodes` reads it.

    Records that reach the broker more than ``lateness_seconds`` after their device time are
    left out. Between batches the job holds the records that a later one can still precede,
    and what each open episode adds up to before them.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        tables = BatchTables(batch.sparkSession, path, batch_id)
        checkpoint_root(batch.sparkSession)
        tables.advance(batch)
        slowest = tables.slowest(partitions)
        settled_before = slowest and slowest - lateness_seconds * 1_000_000
        late = F.unix_micros("broker_time") - F.unix_micros("event_time") > lateness_seconds * 1_000_000
        number = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
        fresh = _alerts(batch).where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull() & ~late).select(
            "sensor_id", "event_time", "msg_offset", (F.col("anomaly_flag") == R.STATUS_ALERT).alias("is_alert"),
            number("temperature"), number("humidity"))
        held = fresh.unionByName(tables.last("records", ORDERED)).persist()
        try:
            found = episodes_so_far(held, tables.last("carried", EPISODE), settled_before, timeout_seconds).checkpoint()
            columns = [c.split()[0] for c in EPISODE.split(", ")]
            tables.write("settled", found.where("NOT is_open").select(columns))
            tables.write("open", found.where("is_open").select(columns))
            tables.write("carried", found.where("carried IS NOT NULL").select("carried.*"))
            tables.write("records", held.where(F.coalesce(F.unix_micros("event_time") >= F.lit(settled_before).cast("long"), F.lit(True))))
            tables.commit(written, ["open", "carried", "records"])
        finally:
            held.unpersist()

    return drain(records.writeStream.foreachBatch(write), checkpoint, timeout)


def read_alert_episodes(spark: SparkSession, path: str, timeout_seconds: int = 3600,
                        lateness_seconds: int = R.LATE_AFTER_SECONDS, partitions: int | None = None) -> DataFrame:
    """All episodes so far. ``closed`` tells those that no record can extend any more, because
    every partition is further on than the timeout and the lateness allow."""
    tables = BatchTables(spark, path)
    closed = (F.lit(tables.slowest(partitions)).cast("long") - F.unix_micros("end_time")
              > (timeout_seconds + lateness_seconds) * 1_000_000)
    return tables.all("settled", EPISODE).unionByName(tables.last("open", EPISODE)).select("*", F.coalesce(closed, F.lit(False)).alias("closed"))


def alert_notifications(records: DataFrame, names: DataFrame, path: str, checkpoint: str, pause_seconds: int = 3600,
                        partitions: int | None = None, timeout: float | None = None) -> StreamingQuery:
    """Append the alerts to send: per sensor and alert type, one and then none until
    ``pause_seconds`` have passed; :func:`read_notifications` reads them.

    ``names`` gives sensor_name and location_name of each sensor_id. An alert is settled once
    no partition can bring an older one. Later ones are held, and what they would send stands
    in a table of its own, which every batch replaces.
    """
    written: list[int] = []
    key = ["sensor_id", "alert_type"]

    def write(batch: DataFrame, batch_id: int) -> None:
        tables = BatchTables(batch.sparkSession, path, batch_id)
        checkpoint_root(batch.sparkSession)
        tables.advance(batch)
        settled = F.coalesce(F.unix_micros("broker_time") < F.lit(tables.slowest(partitions)).cast("long"), F.lit(False))
        columns = [c.split()[0] for c in ALERTS.split(", ")]
        fresh = A.filter_status(_alerts(batch, "first")).where(F.col("sensor_id").isNotNull()).select(*columns)
        # Several steps start from the alerts; none of them may decode the records again.
        alerts = fresh.unionByName(tables.last("pending", ALERTS)).checkpoint()
        last = tables.last("last", LAST_SENT)
        events = alerts.select(*key, F.unix_micros("broker_time").alias("time"), F.col("msg_offset").alias("id"))
        chosen = throttle(events, last, key, pause_seconds).select(F.col("id").alias("msg_offset"), F.col("held").alias("suppressed"), "place")
        sent = alerts.join(chosen, "msg_offset").join(names, "sensor_id", "left").checkpoint()
        notification = [c.split()[0] for c in NOTIFICATION.split(", ")]
        tables.write("sent", sent.where(settled).select(notification))
        tables.write("next", sent.where(~settled).select(notification))
        tables.write("pending", alerts.where(~settled))
        newest = sent.where(settled).select(*key, F.unix_micros("broker_time").alias("time"), F.col("msg_offset").alias("id"), "place").unionByName(
            last.select(*key, "time", "id", (-F.col("held")).alias("place"))).groupBy(*key).agg(F.max(F.struct("time", "id", "place")).alias("r"))
        counts = alerts.where(settled).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        tables.write("last", newest.join(counts, key, "left").select(
            *key, "r.time", "r.id", (F.coalesce("n", F.lit(0)) - F.col("r.place")).alias("held")))
        tables.commit(written, ["next", "pending", "last"])

    return drain(records.writeStream.foreachBatch(write), checkpoint, timeout)


def read_notifications(spark: SparkSession, path: str) -> DataFrame:
    """All notifications so far, with those that will follow if no older alert arrives."""
    tables = BatchTables(spark, path)
    return tables.all("sent", NOTIFICATION).unionByName(tables.last("next", NOTIFICATION))
