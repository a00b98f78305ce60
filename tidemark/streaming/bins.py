"""Publish five-second trade bins once complete, with an idle flush, over a stream.

Per micro-batch: the batch's bins are merged into the small table of open
(unpublished) bins; every open bin older than the bin of the last-arrived
record is complete and published; when a heartbeat shows the feed idle for
more than ``idle`` seconds, the remaining open bins are published too. A
late record lands in an already published bin and is published at once as
an amendment; readers sum the published parts of each bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType

from tidemark.functions.timebins import floor_ts
from tidemark.operators.bins import binned_totals
from tidemark.streaming.sinks import VersionedTable, read_append, write_batch

BIN_SCHEMA = StructType(
    [StructField("ts_bin", TimestampType()), StructField("ts_last", TimestampType()), StructField("total_size", DoubleType())]
)
LAST_SCHEMA = StructType(
    [
        StructField("kafka_ts", TimestampType()),
        StructField("kafka_partition", LongType()),
        StructField("kafka_offset", LongType()),
        StructField("ts", TimestampType()),
    ]
)


class BinPublisher:
    def __init__(self, spark: SparkSession, folder: str, width: float = 5.0, idle: float = 5.0):
        self.spark = spark
        self.width = width
        self.idle = idle
        self.open = VersionedTable(spark, f"{folder}/open", BIN_SCHEMA)
        self.last = VersionedTable(spark, f"{folder}/last", LAST_SCHEMA)
        self.out = f"{folder}/published"

    def apply(self, trades: DataFrame, beats: DataFrame, batch_id: int) -> None:
        key = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
        newest = trades.select("kafka_ts", F.col("kafka_partition").cast("long"), "kafka_offset", "ts")
        last = (
            self.last.version(before=batch_id).unionByName(newest)
            .agg(F.max_by(F.struct(*LAST_SCHEMA.fieldNames()), key).alias("r"))
            .select("r.*")
            .filter(F.col("kafka_ts").isNotNull())
        )
        merged = (
            self.open.version(before=batch_id)
            .unionByName(binned_totals(trades, self.width).select(*BIN_SCHEMA.fieldNames()))
            .groupBy("ts_bin")
            .agg(F.max("ts_last").alias("ts_last"), F.sum("total_size").alias("total_size"))
        )
        beat = beats.agg(F.max("beat_ts").alias("_beat"))
        marks = last.select(floor_ts("ts", self.width).alias("_last_bin"), "kafka_ts")
        ctx = beat.join(marks, F.lit(True), "left")
        idle = F.col("_beat").isNotNull() & (
            F.col("kafka_ts").isNull()
            | (F.unix_micros("_beat") - F.unix_micros("kafka_ts") > F.lit(int(self.idle * 1_000_000)))
        )
        flagged = merged.crossJoin(F.broadcast(ctx)).withColumn(
            "_done", F.coalesce(F.col("ts_bin") < F.col("_last_bin"), F.lit(False)) | F.coalesce(idle, F.lit(False))
        ).persist()
        write_batch(flagged.filter("_done").select(*BIN_SCHEMA.fieldNames()), self.out, batch_id)
        self.open.write(flagged.filter(~F.col("_done")).select(*BIN_SCHEMA.fieldNames()), batch_id)
        self.last.write(last, batch_id)
        flagged.unpersist()

    def published(self) -> DataFrame:
        """Published bins with each bin's parts (first publication and amendments) summed."""
        parts = read_append(self.spark, self.out, BIN_SCHEMA)
        return parts.groupBy("ts_bin").agg(F.max("ts_last").alias("ts_last"), F.sum("total_size").alias("total_size"))
