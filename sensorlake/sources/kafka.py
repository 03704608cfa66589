"""Kafka source and sink for broker records.

The Spark Kafka connector must be on the classpath
(``spark-sql-kafka-0-10``). The source yields the broker's ``value`` bytes,
which ``decode_readings`` reads as the payload; the sink publishes a binary
``value`` column with no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_source(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to one topic as a stream with the platform's record columns.

    The stream fails, rather than go on, where the broker no longer has the next offset."""
    r = (spark.readStream.format("kafka")
         .option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic)
         .option("startingOffsets", start))
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = r.load()
    return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("topic_partition"),
                      F.col("timestamp").alias("broker_time"), F.col("value").alias("payload"))


def kafka_sink(values: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch of ``value`` payloads to ``topic``, unkeyed."""
    (values.select(F.lit(None).cast("binary").alias("key"), "value")
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def kafka_stream_sink(values: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish a stream of ``value`` payloads to ``topic``, unkeyed."""
    return (values.select(F.lit(None).cast("binary").alias("key"), "value")
            .writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
