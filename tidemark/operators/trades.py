"""Aggregates, filters and top-k reports over stored trades."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timebins import time_window
from tidemark.operators.positions import ns_bucket, positions, top_n_per_key

HISTORY_ORDER = ("ts_ns", "trade_id", "kafka_offset")
TRADE_COLUMNS = ["symbol", "ts", "ts_ns", "exchange", "side", "size", "price", "trade_id", "kafka_offset"]


def _asc(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc() for c in order]


def _desc(order: Sequence[str]) -> list[Column]:
    return [F.col(c).desc() for c in order]


def tick_counts(trades: DataFrame) -> DataFrame:
    """Row count per (symbol, exchange)."""
    return trades.groupBy("symbol", "exchange").agg(F.count(F.lit(1)).alias("num_ticks"))


def sell_counts_by_exchange(trades: DataFrame, symbol: str) -> DataFrame:
    """Sell trades of one symbol per venue."""
    return (
        trades.filter((F.col("symbol") == F.lit(symbol)) & (F.col("side") == F.lit("sell")))
        .groupBy("exchange")
        .agg(F.count(F.lit(1)).alias("num_sells"))
    )


def volume_by_exchange_side(trades: DataFrame) -> DataFrame:
    """Summed size per (exchange, side)."""
    return trades.groupBy("exchange", "side").agg(F.sum("size").alias("volume"))


def trade_extremes(trades: DataFrame) -> DataFrame:
    """One row: earliest time, largest size and price (NULLs on empty input)."""
    return trades.agg(
        F.min("ts").alias("first_ts"),
        F.max("size").alias("max_size"),
        F.max("price").alias("max_price"),
    )


def trade_rollup(trades: DataFrame) -> DataFrame:
    """Averages at every level of (symbol, exchange), with subtotals and a total."""
    dollars = F.col("price") * F.col("size")
    out = trades.rollup("symbol", "exchange").agg(
        F.avg("size").alias("avg_size"),
        F.avg("price").alias("avg_price"),
        F.avg(dollars).alias("avg_dollars"),
        F.grouping_id().alias("_gid"),
    )
    depth = (F.lit(2) - F.bit_count(F.col("_gid"))).cast("int")
    return out.select("symbol", "exchange", depth.alias("depth"), "avg_size", "avg_price", "avg_dollars")


def recent_avg_price(trades: DataFrame, symbol: str, n: int = 100, side: str = "sell") -> DataFrame:
    """Volume-weighted price of the last ``n`` trades of one symbol and side."""
    taken = (
        trades.filter((F.col("symbol") == F.lit(symbol)) & (F.col("side") == F.lit(side)))
        .orderBy(*_desc(HISTORY_ORDER))
        .limit(int(n))
    )
    return taken.agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.try_divide(F.sum(F.col("price") * F.col("size")), F.sum("size")).alias("average"),
    )


def latest_ticks(trades: DataFrame, symbols: Sequence[str], n: int = 10_000) -> DataFrame:
    """Newest ``n`` trades across ``symbols``, returned oldest first with ``pos``."""
    taken = trades.filter(F.col("symbol").isin(list(symbols))).orderBy(*_desc(HISTORY_ORDER)).limit(int(n))
    w = Window.orderBy(*_asc(HISTORY_ORDER))
    return taken.withColumn("pos", (F.row_number().over(w) - 1).cast("long"))


def last_trades_per_symbol(trades: DataFrame, n: int = 5_000) -> DataFrame:
    """The last ``n`` trades of every symbol; ``rank`` 1 is the newest."""
    return top_n_per_key(trades, ["symbol"], _desc(HISTORY_ORDER), n).withColumn("rank", F.col("rank").cast("int"))


def last_trade_per_symbol(trades: DataFrame) -> DataFrame:
    """Most recent trade of each symbol, with ``pos`` in symbol order."""
    cols = [c for c in trades.columns]
    last = trades.groupBy("symbol").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols if c != "symbol"]), F.struct(*[F.col(c) for c in HISTORY_ORDER])).alias("r")
    )
    flat = last.select("symbol", "r.*")
    w = Window.orderBy(F.col("symbol").asc())
    return flat.withColumn("pos", (F.row_number().over(w) - 1).cast("long"))


def distinct_symbols(trades: DataFrame) -> DataFrame:
    """Distinct symbols with their position in code-point order."""
    w = Window.orderBy(F.col("symbol").asc())
    return trades.select("symbol").distinct().withColumn("pos", (F.row_number().over(w) - 1).cast("long"))


def trade_row_numbers(trades: DataFrame, bucket_ns: int = 60_000_000_000) -> DataFrame:
    """0-based position of every trade within its symbol in trade order."""
    return positions(trades, ["symbol"], _asc(HISTORY_ORDER), ns_bucket("ts_ns", bucket_ns))


def symbol_highlight_flags(trades: DataFrame, highlight: str) -> DataFrame:
    """Adds ``flagged``: the symbol equals ``highlight`` exactly."""
    return trades.withColumn("flagged", F.coalesce(F.col("symbol") == F.lit(highlight), F.lit(False)))


def trade_filter(trades: DataFrame, symbol_text: str, exchanges: Sequence[str], lo: float, hi: float) -> DataFrame:
    """User filter: upper-cased symbol, a venue set and an inclusive price range."""
    return trades.filter(
        (F.col("symbol") == F.lit(symbol_text.upper()))
        & F.col("exchange").isin(list(exchanges))
        & F.col("price").between(F.lit(float(lo)), F.lit(float(hi)))
    )


def trailing_trades(trades: DataFrame, symbol_text: str, as_of: dt.datetime, minutes: float = 60) -> DataFrame:
    """One symbol's trades in ``[as_of - minutes, as_of]``, numbered in trade order."""
    lo = as_of - dt.timedelta(minutes=minutes)
    rows = time_window(trades, lo, as_of).filter(F.col("symbol") == F.lit(symbol_text.upper()))
    return positions(rows, [], _asc(HISTORY_ORDER), ns_bucket("ts_ns"))


def unique_lookup(right: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key``; the job fails if the key repeats, so a join never multiplies rows."""
    grouped = right.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in columns]
    )
    checked = grouped.withColumn(
        "_ok",
        F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit(f"repeated {key}: "), F.col(key).cast("string")))),
    )
    return checked.filter(F.col("_ok").isNull()).select(key, *columns)


def trade_instrument_lookup(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Left lookup of instrument status and tick text by exact product id."""
    lookup = unique_lookup(instruments, "product_id", ["status", "quote_increment"])
    return trades.join(lookup, trades["symbol"] == lookup["product_id"], "left").drop("product_id")


# DuckDB references over the stored trades, one per job.
TICK_COUNTS_SQL = "SELECT symbol, exchange, count(*)::BIGINT AS num_ticks FROM trade_ticks GROUP BY ALL"

SELL_COUNTS_BY_EXCHANGE_SQL = """
SELECT exchange, count(*)::BIGINT AS num_sells FROM trade_ticks
WHERE symbol = 'KOZEL-USD' AND side = 'sell' GROUP BY exchange
"""

VOLUME_BY_EXCHANGE_SIDE_SQL = "SELECT exchange, side, sum(size) AS volume FROM trade_ticks GROUP BY ALL"

TRADE_EXTREMES_SQL = "SELECT min(ts) AS first_ts, max(size) AS max_size, max(price) AS max_price FROM trade_ticks"

TRADE_ROLLUP_SQL = """
SELECT symbol, exchange, (2 - grouping(symbol) - grouping(exchange))::INT AS depth,
       avg(size) AS avg_size, avg(price) AS avg_price, avg(price * size) AS avg_dollars
FROM trade_ticks GROUP BY ROLLUP (symbol, exchange)
"""

RECENT_AVG_PRICE_SQL = """
WITH t AS (SELECT * FROM trade_ticks WHERE symbol = 'KOZEL-USD' AND side = 'sell'
           ORDER BY ts_ns DESC, trade_id DESC, kafka_offset DESC LIMIT 100)
SELECT count(*)::BIGINT AS num_rows,
       CASE WHEN sum(size) = 0 THEN NULL ELSE sum(price * size) / sum(size) END AS average FROM t
"""

LATEST_TICKS_SQL = """
WITH t AS (SELECT * FROM trade_ticks WHERE symbol IN ('KOZEL-USD', 'RUPAX-USD')
           ORDER BY ts_ns DESC, trade_id DESC, kafka_offset DESC LIMIT 10000)
SELECT *, (row_number() OVER (ORDER BY ts_ns, trade_id, kafka_offset) - 1)::BIGINT AS pos FROM t
"""

LAST_TRADES_PER_SYMBOL_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts_ns DESC, trade_id DESC, kafka_offset DESC)::INT AS rank
  FROM trade_ticks) WHERE rank <= 5000
"""

LAST_TRADE_PER_SYMBOL_SQL = """
WITH l AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts_ns DESC, trade_id DESC, kafka_offset DESC) AS r
  FROM trade_ticks) WHERE r = 1)
SELECT symbol, ts, ts_ns, exchange, side, size, price, trade_id, kafka_offset,
       (row_number() OVER (ORDER BY symbol) - 1)::BIGINT AS pos FROM l
"""

TRADE_ROW_NUMBERS_SQL = """
SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY ts_ns, trade_id, kafka_offset) - 1)::BIGINT AS pos
FROM trade_ticks
"""

SYMBOL_HIGHLIGHT_FLAGS_SQL = "SELECT *, coalesce(symbol = 'KOZEL-USD', false) AS flagged FROM trade_ticks"

DISTINCT_SYMBOLS_SQL = """
SELECT symbol, (row_number() OVER (ORDER BY symbol) - 1)::BIGINT AS pos FROM (SELECT DISTINCT symbol FROM trade_ticks)
"""

TRADE_FILTER_SQL = """
SELECT * FROM trade_ticks
WHERE symbol = upper('kozel-usd') AND exchange IN ('NORVEX', 'KALDERA') AND price BETWEEN 61000 AND 61500
"""

TRAILING_HOUR_TRADES_SQL = """
SELECT *, (row_number() OVER (ORDER BY ts_ns, trade_id, kafka_offset) - 1)::BIGINT AS pos FROM trade_ticks
WHERE symbol = upper('kozel-usd')
  AND ts >= TIMESTAMPTZ '2026-04-01 02:00:00+00' AND ts <= TIMESTAMPTZ '2026-04-01 03:00:00+00'
"""

TRADE_INSTRUMENT_LOOKUP_SQL = """
SELECT t.*, i.status, i.quote_increment FROM trade_ticks t LEFT JOIN instruments i ON t.symbol = i.product_id
"""
