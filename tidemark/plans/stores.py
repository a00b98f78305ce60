"""Jobs that lay tables out as partitioned stores and maintain them there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timebins import yyyymm
from tidemark.plans import defaults as D
from tidemark.schemas import BOOK_SNAPS, TRADE_TICKS
from tidemark.session import run_folder
from tidemark.sources import wire as W
from tidemark.sources.tables import read_table
from tidemark.storage import history as H
from tidemark.storage import versions as V
from tidemark.streaming.sinks import run_until_drained

TRADE_COLUMNS = TRADE_TICKS.fieldNames()


def book_retention_purge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored books into an hourly store, then expire books older than one hour before as_of (twice)."""
    folder = run_folder(spark, "book_retention_purge")
    store = f"{folder}/books"
    H.append_hourly(read_table(spark, sf_dir, "book_snaps"), store)
    for _ in range(2):
        H.purge_expired(spark, store, BOOK_SNAPS, D.AS_OF, dt.timedelta(hours=1), f"{folder}/_staging")
    return H.read_hourly(spark, store, BOOK_SNAPS).select(*BOOK_SNAPS.fieldNames())


def _symbol_folder(spark: SparkSession, sf_dir: str, path: str) -> None:
    read_table(spark, sf_dir, "trade_ticks").write.mode("overwrite").partitionBy("symbol").parquet(path)


def symbol_partition_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """History partitioned by symbol; a batch of live trades replaces only its symbols' partitions."""
    folder = run_folder(spark, "symbol_partition_replace")
    path = f"{folder}/trades"
    _symbol_folder(spark, sf_dir, path)
    batch = (
        W.good_trades(read_table(spark, sf_dir, "trade_wire"))
        .filter(F.col("symbol").isin(D.WATCHED_SYMBOLS))
        .select(*TRADE_COLUMNS)
    )
    for _ in range(2):
        H.replace_partitions(batch, path, "symbol")
    return H.read_partitioned(spark, path, TRADE_COLUMNS)


def growing_history_scan(spark: SparkSession, sf_dir: str, symbol: str = D.FOCUS_SYMBOL) -> DataFrame:
    """Trades arrive as files in a symbol-partitioned folder; one symbol's partition is followed."""
    folder = run_folder(spark, "growing_history_scan")
    path = f"{folder}/trades"
    ticks = read_table(spark, sf_dir, "trade_ticks")
    halves = ticks.randomSplit([0.5, 0.5], seed=7)
    out, ckpt = f"{folder}/out", f"{folder}/_checkpoint"
    for part in halves:
        part.write.mode("append").partitionBy("symbol").parquet(path)
        q = (
            H.follow_partition(spark, path, "symbol", symbol, TRADE_TICKS)
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", ckpt)
            .trigger(availableNow=True)
            .start()
        )
        run_until_drained(q)
    return spark.read.schema(TRADE_TICKS).parquet(out).select(*TRADE_COLUMNS)


def history_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored history after adding the topic's missing trades and keeping each trade once."""
    store = f"{run_folder(spark, 'history_backfill')}/trades"
    V.write_next(read_table(spark, sf_dir, "trade_ticks"), store)
    stored = V.read_newest(spark, store, TRADE_TICKS).select(*TRADE_COLUMNS)
    V.write_next(V.repaired(stored, W.good_trades(read_table(spark, sf_dir, "trade_wire"))), store)
    return V.read_newest(spark, store, TRADE_TICKS).select(*TRADE_COLUMNS)


def history_compaction(spark: SparkSession, sf_dir: str, batches: int = 16) -> DataFrame:
    """A history in many small files, as ``batches`` micro-batches leave it, merged into few sorted ones."""
    store = f"{run_folder(spark, 'history_compaction')}/trades"
    arrived = read_table(spark, sf_dir, "trade_ticks").withColumn(V.MONTH, yyyymm("ts")).repartition(batches)
    arrived.write.partitionBy(V.MONTH).parquet(f"{store}/version=0")
    V.compact(spark, store, TRADE_TICKS)
    return V.read_newest(spark, store, TRADE_TICKS)
