"""Topic ingest: decode, validate, quarantine and append to month-partitioned history.

One streaming query per topic takes each record once, however late it or its
replay arrives, decodes it with the batch decoder, and in ``foreachBatch``
writes good rows to the history, sorted by key and time inside each month
partition, and bad rows to the quarantine.
Fan-out variants add a second output from the same read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql.types import StructField, StructType, TimestampType

from tidemark.schemas import INGESTED_BOOK, INGESTED_TRADE
from tidemark.sources import wire as W
from tidemark.streaming.sinks import BATCH, read_append, read_versions, write_batch


@dataclass
class IngestPaths:
    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def derived(self) -> str:
        return f"{self.root}/derived"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


# Widest run of offsets stored as one range; ranges never cross a multiple of it.
RANGE = 100_000
SEEN = (
    StructType().add("kafka_partition", INGESTED_TRADE["kafka_partition"].dataType)
    .add("block", "long").add("first", "long").add("last", "long")
)


def offset_ranges(keys: DataFrame) -> DataFrame:
    """Distinct topic keys as runs of successive offsets: ``kafka_partition, block, first, last``."""
    blocks = keys.select("kafka_partition", "kafka_offset", F.expr(f"kafka_offset div {RANGE}").alias("block"))
    place = F.row_number().over(Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset"))
    return (
        blocks.withColumn("run", F.col("kafka_offset") - place)
        .groupBy("kafka_partition", "block", "run")
        .agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"))
        .drop("run")
    )


def unseen_records(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Records of a micro-batch that no earlier batch held, each once.

    The keys of all batches are kept in ``path`` as ranges of offsets, so
    records that come in order leave one range per block and batch, and late
    ones a range of their own. Only ranges within the batch's own offsets are
    compared. A retried batch gives the same rows again.
    """
    once = batch.dropDuplicates(W.TOPIC_KEY)
    low, high = once.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
    if low is None:
        return once
    earlier = read_versions(batch.sparkSession, path, SEEN).filter(
        (F.col(BATCH) < batch_id) & (F.col("last") >= low) & (F.col("first") <= high)
    )
    record, seen = once.alias("record"), earlier.alias("seen")
    fresh = record.join(
        seen,
        (F.col("record.kafka_partition") == F.col("seen.kafka_partition"))
        & (F.expr(f"record.kafka_offset div {RANGE}") == F.col("seen.block"))
        & F.col("record.kafka_offset").between(F.col("seen.first"), F.col("seen.last")),
        "left_anti",
    )
    write_batch(offset_ranges(fresh), path, batch_id)
    return fresh


def _ingest(
    records: DataFrame,
    paths: IngestPaths,
    decode: Callable[[DataFrame], DataFrame],
    output: list[str],
    sort_by: list[str],
    extra: Callable[[DataFrame, int], None] | None,
    trigger: dict,
) -> StreamingQuery:
    def handle(records: DataFrame, batch_id: int) -> None:
        batch = decode(unseen_records(records, paths.seen, batch_id)).persist()
        try:
            good = batch.filter(F.col("reason").isNull())
            write_batch(good.select(*output), paths.history, batch_id, ["yyyymm"], sort_by)
            write_batch(W.rejected(batch), paths.quarantine, batch_id)
            if extra is not None:
                extra(good, batch_id)
        finally:
            batch.unpersist()

    return (
        records.writeStream.foreachBatch(handle)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_trade_ingest(records: DataFrame, paths: IngestPaths, extra=None, trigger: dict | None = None) -> StreamingQuery:
    """Trade topic -> history partitioned by yyyymm (sorted by symbol, ts) and quarantine."""
    return _ingest(records, paths, W.decode_trades, W.TRADE_OUTPUT + ["kafka_ts"], ["symbol", "ts"], extra,
                   trigger or {"availableNow": True})


def start_book_ingest(records: DataFrame, paths: IngestPaths, extra=None, trigger: dict | None = None) -> StreamingQuery:
    """Book topic -> history partitioned by yyyymm (sorted by symbol, exchange, ts) and quarantine."""
    return _ingest(records, paths, W.decode_books, W.BOOK_OUTPUT + ["kafka_ts"], ["symbol", "exchange", "ts"], extra,
                   trigger or {"availableNow": True})


def read_trade_history(spark: SparkSession, paths: IngestPaths, keep_arrival: bool = False) -> DataFrame:
    """The ingested trade history (all committed batches)."""
    df = read_append(spark, paths.history, _with_arrival(INGESTED_TRADE))
    return df.select(*W.TRADE_OUTPUT, *(["kafka_ts"] if keep_arrival else []))


def read_book_history(spark: SparkSession, paths: IngestPaths, keep_arrival: bool = False) -> DataFrame:
    """The ingested book history (all committed batches)."""
    df = read_append(spark, paths.history, _with_arrival(INGESTED_BOOK))
    return df.select(*W.BOOK_OUTPUT, *(["kafka_ts"] if keep_arrival else []))


def _with_arrival(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("kafka_ts", TimestampType())])


QUARANTINE = StructType(
    [
        StructField("kafka_partition", INGESTED_TRADE["kafka_partition"].dataType),
        StructField("kafka_offset", INGESTED_TRADE["kafka_offset"].dataType),
        StructField("kafka_ts", TimestampType()),
        StructField("value", INGESTED_TRADE["symbol"].dataType),
        StructField("reason", INGESTED_TRADE["symbol"].dataType),
    ]
)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Every rejected record the ingest wrote."""
    return read_append(spark, paths.quarantine, QUARANTINE)
