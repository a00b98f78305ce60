"""Streaming book jobs: one-second books, last-arrival sampling, derived side rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.books import side_from_map
from tidemark.functions.timebins import second_bin

ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]


def second_book_partials(books: DataFrame) -> DataFrame:
    """Per (exchange, symbol, second) the book with the greatest (ts_ns, arrival) in this input."""
    key = F.struct("ts_ns", *ARRIVAL)
    return (
        books.withColumn("ts_bin", second_bin("ts"))
        .groupBy("exchange", "symbol", "ts_bin")
        .agg(F.max_by(F.struct("ts", "bids", "asks"), key).alias("book"), F.max(key).alias("key"))
    )


def merge_second_books(partials: DataFrame) -> DataFrame:
    """Merge one-second book partials of any split into one book per second."""
    merged = partials.groupBy("exchange", "symbol", "ts_bin").agg(F.max_by("book", "key").alias("book"))
    return merged.select("exchange", "symbol", "ts_bin", "book.ts", "book.bids", "book.asks")


def sampled_stream(books: DataFrame, retention: str = "24 hours") -> DataFrame:
    """Last-arrived book per (exchange, symbol, UTC second) as a streaming aggregation.

    The state holds one row per key and second; the watermark on event time
    drops seconds older than ``retention`` behind the newest book, which
    bounds it (86,400 seconds per key per day).
    """
    key = F.struct(*[F.col(c) for c in ARRIVAL])
    sides = ["bids", "asks"] if "bids" in books.columns else ["bid_map", "ask_map"]
    picked = (
        books.withWatermark("ts", retention)
        .groupBy("exchange", "symbol", F.window("ts", "1 second").alias("w"))
        .agg(F.max_by(F.struct("ts", *sides), key).alias("b"))
    )
    if sides[0] == "bids":
        bids, asks = F.col("b.bids"), F.col("b.asks")
    else:
        bids, asks = side_from_map(F.col("b.bid_map"), True), side_from_map(F.col("b.ask_map"), False)
    return picked.select(
        "exchange", "symbol", F.col("w.start").alias("ts_bin"), F.col("b.ts").alias("ts"), bids.alias("bids"), asks.alias("asks")
    )
