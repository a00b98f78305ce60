"""Streaming as-of join of trades to book quotes per symbol.

Each micro-batch does two things. Its trades get the latest quote of all books so
far, and its books correct stored trades: a book replaces a trade's quote if it is
at or before the trade and newer than that quote. The latest quote over all books
is the latest of those over each part of them, so the result never depends on the
order in which trades and books arrive.

Quotes and joined trades are stored by the hour of their time. A batch reads the
hours from its own earliest record on, and for what came before only the last quote
of each symbol and hour. Both joins split a busy symbol by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.asof import asof_join
from tidemark.streaming.sinks import BATCH, read_versions, write_batch

KEY = ["kafka_partition", "kafka_offset"]
# The first four fields put quotes in order; no two books share all of them.
QUOTE = (
    StructType().add("quote_ts", "timestamp").add("kafka_ts", "timestamp").add("kafka_partition", "integer").add("kafka_offset", "long")
    .add("quote_exchange", "string").add("bid", "double").add("ask", "double").add("bid_size", "double").add("ask_size", "double")
)
QUOTES = StructType().add("symbol", "string").add("ts", "timestamp").add("quote", QUOTE).add("hour", "integer")
TRADES = (
    StructType().add("kafka_partition", "integer").add("kafka_offset", "long").add("symbol", "string").add("ts", "timestamp")
    .add("exchange", "string").add("price", "double").add("size", "double").add("quote", QUOTE).add("hour", "integer")
)


def _hour(ts: str) -> Column:
    return F.floor(F.unix_seconds(ts) / 3600).cast("int")


def book_quotes(books: DataFrame) -> DataFrame:
    """``symbol``, ``ts`` and ``quote``, the best level of both sides of decoded books."""
    best = [F.get(side, 0)[part].alias(name) for name, side, part in (
        ("bid", "bids", "price"), ("ask", "asks", "price"), ("bid_size", "bids", "size"), ("ask_size", "asks", "size"),
    )]
    quote = F.struct(F.col("ts").alias("quote_ts"), "kafka_ts", *KEY, F.col("exchange").alias("quote_exchange"), *best)
    return books.select("symbol", "ts", quote.cast(QUOTE).alias("quote"), _hour("ts").alias("hour"))


def _latest(left: DataFrame, quotes: DataFrame) -> DataFrame:
    """``left`` with ``found``, the latest of ``quotes`` at or before each row."""
    order = ["quote.kafka_ts", "quote.kafka_partition", "quote.kafka_offset"]
    flat = quotes.select("symbol", "ts", "quote", *(F.col(c).alias(f"order_{i}") for i, c in enumerate(order)))
    return asof_join(left, flat, ["symbol"], F.struct("quote"), "ts", [f"order_{i}" for i in range(3)], name="found").withColumn(
        "found", F.col("found.quote")
    )


class QuotedTrades:
    """Stored trades with their latest quote, kept right while trades and books come in any order."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.quotes, self.last_quotes, self.joined = f"{root}/quotes", f"{root}/last_quotes", f"{root}/joined"

    def _stored(self, path: str, schema: StructType, before: int, hours: Column) -> DataFrame:
        return read_versions(self.spark, path, schema).filter((F.col(BATCH) < before) & hours)

    def trades(self, before: int = 2**62, hours: Column | None = None) -> DataFrame:
        """Every trade once, with the quote that the newest batch before ``before`` gave it."""
        stored = self._stored(self.joined, TRADES, before, F.lit(True) if hours is None else hours)
        row = F.struct(*(f.name for f in TRADES.fields if f.name not in KEY))
        return stored.groupBy(*KEY).agg(F.max_by(row, BATCH).alias("row")).select(*KEY, "row.*")

    def apply(self, trades: DataFrame, books: DataFrame, batch_id: int) -> None:
        """Store a batch of decoded trades and books. A retried batch replaces its first attempt."""
        quotes = book_quotes(books).persist()
        trades = trades.withColumn("hour", _hour("ts")).persist()
        write_batch(quotes, self.quotes, batch_id, ["hour"])
        last = quotes.groupBy("symbol", "hour").agg(F.max("quote").alias("quote"))
        write_batch(last.select("symbol", F.col("quote.quote_ts").alias("ts"), "quote", "hour"), self.last_quotes, batch_id, ["hour"])
        first_trade, first_book = trades.agg(F.min("hour")).first()[0], quotes.agg(F.min("hour")).first()[0]
        changed = None
        if first_trade is not None:
            recent = self._stored(self.quotes, QUOTES, batch_id + 1, F.col("hour") >= first_trade)
            older = self._stored(self.last_quotes, QUOTES, batch_id + 1, F.col("hour") < first_trade)
            older = older.groupBy("symbol").agg(F.max("quote").alias("quote")).select("symbol", F.col("quote.quote_ts").alias("ts"), "quote")
            known = recent.select("symbol", "ts", "quote").unionByName(older)
            own = trades.select(*(f.name for f in TRADES.fields if f.name != "quote"))
            changed = _latest(own, known).withColumnRenamed("found", "quote")
        if first_book is not None:
            stored = _latest(self.trades(batch_id, F.col("hour") >= first_book), quotes)
            newer = F.coalesce(F.col("found") > F.col("quote"), F.col("found").isNotNull())
            corrected = stored.filter(newer).withColumn("quote", F.col("found")).drop("found")
            changed = corrected if changed is None else changed.unionByName(corrected)
        if changed is not None:
            write_batch(changed.select(*TRADES.fieldNames()), self.joined, batch_id, ["hour"])
        quotes.unpersist()
        trades.unpersist()

    def result(self) -> DataFrame:
        """Trades with their quote, mid price and spread."""
        mid, spread = (F.col("quote.bid") + F.col("quote.ask")) / F.lit(2.0), F.col("quote.ask") - F.col("quote.bid")
        return self.trades().select(
            *KEY, "symbol", "ts", "exchange", "price", "size",
            *(F.col(f"quote.{c}").alias(c) for c in ("quote_ts", "quote_exchange", "bid", "ask", "bid_size", "ask_size")),
            mid.alias("mid"), spread.alias("spread"), (F.try_divide(spread, mid) * F.lit(10_000.0)).alias("spread_bps"),
        )
