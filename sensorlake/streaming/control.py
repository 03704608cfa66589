"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

import time

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def drain(writer: DataStreamWriter, checkpoint: str, timeout: float | None = None) -> StreamingQuery:
    """Process the whole backlog and stop cleanly (``availableNow``).

    Offsets are kept in ``checkpoint``: running again with the same
    checkpoint resumes after the last committed micro-batch, so nothing is
    lost or processed twice.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finished = q.awaitTermination(timeout) if timeout is not None else q.awaitTermination()
    if finished is False:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q


def run_until_idle(writer: DataStreamWriter, checkpoint: str, idle_seconds: float = 60.0,
                   poll_seconds: float = 1.0, processing_time: str = "1 second",
                   max_seconds: float | None = None) -> StreamingQuery:
    """Run continuously and stop after ``idle_seconds`` without new records
    (or after ``max_seconds``), as an alert loop that waits for traffic."""
    q = (writer.option("checkpointLocation", checkpoint)
         .trigger(processingTime=processing_time).start())
    start = last_input = time.monotonic()
    try:
        while q.isActive:
            time.sleep(poll_seconds)
            p = q.lastProgress
            # A batch reports progress only at its end; until then it counts as activity.
            working = q.status["isTriggerActive"] and q.status["isDataAvailable"]
            if working or (p and p.get("numInputRows", 0) > 0):
                last_input = time.monotonic()
            now = time.monotonic()
            if now - last_input >= idle_seconds or (max_seconds and now - start >= max_seconds):
                break
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q
