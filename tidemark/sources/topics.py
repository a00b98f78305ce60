"""Topic transports: every decoder takes frames of (kafka_partition, kafka_offset, kafka_ts, value).

Decoding is kept apart from transport, so the same jobs run on a Kafka
topic, on recorded topic dumps in Parquet, or on files landing in a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_kafka_frame(raw: DataFrame) -> DataFrame:
    """Kafka source rows to topic records (the message key is ignored)."""
    return raw.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka(spark: SparkSession, servers: str, topic: str, stream: bool = True, **options: str) -> DataFrame:
    """A topic as records, streaming or batch; needs the Spark Kafka connector on the classpath."""
    reader = spark.readStream if stream else spark.read
    raw = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in options.items():
        raw = raw.option(k, v)
    return from_kafka_frame(raw.load())


def write_kafka(messages: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish a ``value`` column to a topic (stream when ``messages`` is streaming)."""
    out = messages.select(F.col("value").cast("string").alias("value"))
    if messages.isStreaming:
        return (
            out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start()
        )
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
