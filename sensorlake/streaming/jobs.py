"""Streaming jobs. Each takes a streaming DataFrame of broker records
(msg_offset, topic_partition, broker_time, payload) plus output and
checkpoint paths, and returns the finished or running query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas as S
from sensorlake.functions.text_casts import parse_time
from sensorlake.operators import alerts as A
from sensorlake.operators import curate as C
from sensorlake.operators import decode as D
from sensorlake.operators import reports as RP
from sensorlake.operators.quality import redelivery_flags
from sensorlake.sources.files import CSV_WRITE_OPTIONS
from sensorlake.streaming import sinks
from sensorlake.streaming.control import drain, run_until_idle
from sensorlake.streaming.keyed import KeyedTable
from sensorlake.streaming.state import BatchTables


def land_stream(records: DataFrame, path: str, checkpoint: str, timeout: float | None = None) -> StreamingQuery:
    """Decode every record and append it, unfiltered, as headered CSV parts.

    The file sink's commit log and the checkpoint make the landing exactly
    once: a restart resumes after the last committed batch."""
    rows = D.decode_readings(records, keep=[])
    w = rows.writeStream.format("csv").options(**CSV_WRITE_OPTIONS).option("path", path).outputMode("append")
    return drain(w, checkpoint, timeout)


def alert_stream(records: DataFrame, path: str, checkpoint: str, console: bool = True,
                 message: str = "all", timeout: float | None = None) -> StreamingQuery:
    """Alert records of every record to the console and a CSV alert folder,
    from one query and one checkpoint."""
    alerts = A.alert_records(D.decode_readings(records, keep=[]), message=message)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sinks.write_csv_batch(batch, path, batch_id)
            if console:
                sinks.print_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return drain(alerts.writeStream.foreachBatch(write), checkpoint, timeout)


def fan_out(records: DataFrame, csv_path: str, log_path: str, checkpoint: str,
            console: bool = True, timeout: float | None = None) -> StreamingQuery:
    """One read of the stream, one checkpoint, three outputs: console, the
    CSV alert folder and the text alert log of breaches. Each batch is
    persisted once and written to every output under its batch id."""
    dec = D.decode_readings(records, keep=[])
    flagged = A.threshold_flags(dec)
    both = flagged.select(
        parse_time(F.col("timestamp")).alias("event_time"), "sensor_id", "temperature", "humidity",
        *A.FLAGS, A.alert_status_column(), A.alert_type_column(), A.message_all_column(),
        A.message_first_column().alias("first_message"), A.ingestion_time_column())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sinks.write_csv_batch(batch.select(*S.ALERT_RECORD_COLUMNS), csv_path, batch_id)
            lines = A.filter_status(batch).select(
                *[c for c in S.ALERT_RECORD_COLUMNS if c != "alert_message"],
                F.col("first_message").alias("alert_message")).select(A.log_line_column())
            sinks.write_text_batch(lines, log_path, batch_id)
            if console:
                sinks.print_batch(batch.select(*S.ALERT_RECORD_COLUMNS), batch_id)
        finally:
            batch.unpersist()

    return drain(both.writeStream.foreachBatch(write), checkpoint, timeout)


def alert_feed(records: DataFrame, path: str, checkpoint: str, timeout: float | None = None) -> StreamingQuery:
    """Append the log line of every ALERT record to a text alert log."""
    alerts = A.filter_status(A.alert_records(D.decode_readings(records, keep=[]), message="first"))
    lines = alerts.select(A.log_line_column().alias("value"))
    w = lines.writeStream.format("text").option("path", path).outputMode("append")
    return drain(w, checkpoint, timeout)


def running_stats_table(path: str) -> KeyedTable:
    """A sensor's row with more records is the newer one."""
    measures = ", ".join(f"{s}_{m} DOUBLE" for m in ("temperature", "humidity") for s in ("avg", "max", "min"))
    return KeyedTable(path, f"sensor_id INT, records BIGINT, {measures}", "sensor_id", ["records"])


def running_stats(records: DataFrame, path: str, checkpoint: str, timeout: float | None = None) -> StreamingQuery:
    """Per-sensor running count, mean, max and min of both measures over the
    whole stream. State lives in the checkpoint; each micro-batch upserts the
    updated sensors' rows into a keyed table (``running_stats_table``)."""
    table = running_stats_table(path)
    dec = D.decode_readings(records, keep=[]).where(F.col("sensor_id").isNotNull())
    stats = dec.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("records"),
                                         *RP.measure_stats("avg_max_min"))

    return drain(stats.writeStream.outputMode("update").foreachBatch(table.merge), checkpoint, timeout)


def stream_alert_counts(records: DataFrame, path: str, checkpoint: str,
                        timeout: float | None = None) -> StreamingQuery:
    """Running count of alert records per alert type, published per batch."""
    alerts = A.alert_records(D.decode_readings(records, keep=[]))
    counts = alerts.groupBy("alert_type").agg(F.count(F.lit(1)).alias("records"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_parquet_batch(batch, path, batch_id)

    return drain(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, timeout)


def windowed_sensor_stats(records: DataFrame, path: str, checkpoint: str, window: str = "1 hour",
                          watermark: str = "10 minutes", timeout: float | None = None) -> StreamingQuery:
    """Per-sensor statistics in tumbling event-time windows, appended once
    the watermark closes each window; records later than the watermark are
    dropped. State holds only open windows."""
    dec = D.decode_readings(records, keep=[])
    timed = dec.select("*", parse_time(F.col("timestamp")).alias("event_time")).where(
        F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    agg = (timed.withWatermark("event_time", watermark)
           .groupBy("sensor_id", F.window("event_time", window).alias("w"))
           .agg(F.count(F.lit(1)).alias("records"), *RP.measure_stats()))
    out = agg.select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "records", "avg_temperature", "min_temperature", "max_temperature",
                     "avg_humidity", "min_humidity", "max_humidity")
    w = out.writeStream.format("parquet").option("path", path).outputMode("append")
    return drain(w, checkpoint, timeout)


def curated_stream(records: DataFrame, path: str, checkpoint: str, timeout: float | None = None) -> StreamingQuery:
    """Curate records continuously into the six-column curated table,
    partitioned by date."""
    dec = D.decode_readings(records, keep=[])
    cast = dec.select(parse_time(F.col("timestamp")).alias("timestamp"), "sensor_id", "temperature", "humidity")
    ok = cast.where(F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull()
                    & F.col("temperature").isNotNull() & ~F.isnan("temperature")
                    & F.col("humidity").isNotNull() & ~F.isnan("humidity"))
    cur = C.curate(ok).select(*S.CURATED_COLUMNS, C.date_id_column().alias("date_id"))
    w = (cur.writeStream.format("parquet").option("path", path).partitionBy("date_id")
         .outputMode("append"))
    return drain(w, checkpoint, timeout)


def current_state_table(path: str) -> KeyedTable:
    return KeyedTable(path, "sensor_id INT, event_time TIMESTAMP, msg_offset BIGINT, temperature DOUBLE, humidity DOUBLE, "
                            "anomaly_flag STRING, alert_type STRING", "sensor_id", ["event_time", "msg_offset"])


def current_state(records: DataFrame, path: str, checkpoint: str, timeout: float | None = None) -> StreamingQuery:
    """Upsert each sensor's latest reading by device time (ties to the greater
    offset) into a keyed table (``current_state_table``). Late records never
    overwrite newer ones, and a replayed batch changes nothing."""
    alerts = A.alert_records(D.decode_readings(records, keep=["msg_offset"]), keep=["msg_offset"])
    valid = alerts.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    return drain(valid.writeStream.foreachBatch(current_state_table(path).merge), checkpoint, timeout)


def read_current_state(spark, path: str) -> DataFrame:
    return current_state_table(path).read(spark)


MESSAGE = "msg_offset BIGINT, topic_partition INT, broker_time TIMESTAMP, payload BINARY"
#: A record that later ones may repeat.
SEEN = "_digest BINARY, broker_time TIMESTAMP, msg_offset BIGINT"


def dedup_stream(records: DataFrame, path: str, checkpoint: str, window_seconds: int = 600, partitions: int | None = None,
                 longest_lag_seconds: int = 86_400, timeout: float | None = None,
                 write_kept: Callable[[BatchTables, DataFrame, Column], list[str]] | None = None) -> StreamingQuery:
    """Drop redeliveries: a record repeating a payload seen at most ``window_seconds`` of broker
    time earlier; null payloads pass. :func:`read_deduplicated` reads the records that are left.

    A record is settled once no topic partition can bring an older copy of it, and is then
    appended if it stays. Later ones are held, and those that would stay stand in a table of
    their own, which every batch replaces. So the result is that of the batch operator
    (``quality.redelivery_flags``) however the records are cut into batches. A partition that is
    more than ``longest_lag_seconds`` behind the fastest one is not waited for, or a silent one
    would hold the records for ever. ``partitions`` is the number of partitions of the topic.

    A job that makes other tables of the records gives ``write_kept``. It takes the batch's
    tables, the records that stay and the condition that they are settled, and returns the names
    of the tables that every batch replaces.
    """
    written: list[int] = []
    columns = [c.split()[0] for c in MESSAGE.split(", ")]
    write_kept = write_kept or _write_records

    def write(batch: DataFrame, batch_id: int) -> None:
        tables = BatchTables(batch.sparkSession, path, batch_id)
        tables.advance(batch)
        waited_for = tables.settled_before(partitions, longest_lag_seconds)
        settled = F.coalesce(F.unix_micros("broker_time") < F.lit(waited_for).cast("long"), F.lit(False))
        held = batch.select(columns).unionByName(tables.last("held", MESSAGE))
        known = tables.last("seen", SEEN)
        flagged = redelivery_flags(held, window_seconds, known).persist()
        try:
            kept = flagged.where(~F.col("is_redelivery")).select(columns).unionByName(held.where(F.col("payload").isNull()))
            replaced = write_kept(tables, kept, settled)
            tables.write("held", held.where(~settled))
            repeatable = F.unix_micros("broker_time") >= F.lit(waited_for).cast("long") - window_seconds * 1_000_000
            tables.write("seen", known.unionByName(flagged.where(settled).select(known.columns)).where(repeatable))
            tables.commit(written, [*replaced, "held", "seen"])
        finally:
            flagged.unpersist()

    return drain(records.writeStream.foreachBatch(write), checkpoint, timeout)


def _write_records(tables: BatchTables, kept: DataFrame, settled: Column) -> list[str]:
    tables.write("kept", kept.where(settled))
    tables.write("next", kept.where(~settled))
    return ["next"]


def read_deduplicated(spark: SparkSession, path: str) -> DataFrame:
    """All records so far that repeat no earlier one."""
    tables = BatchTables(spark, path)
    return tables.all("kept", MESSAGE).unionByName(tables.last("next", MESSAGE))


def alert_loop(records: DataFrame, path: str, checkpoint: str, idle_seconds: float | None = 60.0,
               console: bool = True, timeout: float | None = None) -> StreamingQuery:
    """The alert loop: defaults for absent fields, first-breach messages,
    one log line per record, and a snapshot of all records so far after
    every micro-batch (one folder per batch id, kept across restarts).
    With ``idle_seconds`` it runs until that long without new records;
    with ``None`` it drains the backlog and stops."""
    filled = D.fill_defaults(D.decode_readings(records, keep=[]))
    alerts = A.alert_records(filled, message="first")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sinks.write_parquet_batch(batch, path, batch_id)
            if console:
                sinks.print_batch(A.alert_log_lines(batch), batch_id)
        finally:
            batch.unpersist()

    w = alerts.writeStream.foreachBatch(write)
    if idle_seconds is None:
        return drain(w, checkpoint, timeout)
    return run_until_idle(w, checkpoint, idle_seconds)
