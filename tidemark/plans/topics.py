"""Jobs over the trade and book topics read in batch, and over reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bins as BN
from tidemark.operators import books as B
from tidemark.operators import stitch as ST
from tidemark.operators.asof import asof_join
from tidemark.operators.lateness import ARRIVAL
from tidemark.operators.lateness import watermark_losses as late_records
from tidemark.plans import defaults as D
from tidemark.sources import wire as W
from tidemark.sources.csv_lines import csv_fields, infer_types
from tidemark.sources.catalog import instrument_table as build_instruments
from tidemark.sources.tables import read_table
from tidemark.schemas import CHAIN_TXS


def good_trades(spark: SparkSession, root: str, keep_arrival: bool = True) -> DataFrame:
    """Distinct good trades of the trade topic."""
    return W.good_trades(read_table(spark, root, "trade_wire"), keep_arrival)


def good_books(spark: SparkSession, root: str, keep_arrival: bool = True) -> DataFrame:
    """Distinct good books of the book topic, sides sorted."""
    return W.good_books(read_table(spark, root, "book_wire"), keep_arrival)


def trade_wire_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Trade-topic records the ingest rejects, with the reason."""
    return W.trade_quarantine(read_table(spark, root, "trade_wire"))


def book_wire_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Book-topic records the ingest rejects, with the reason."""
    return W.book_quarantine(read_table(spark, root, "book_wire"))


def binned_totals(spark: SparkSession, root: str) -> DataFrame:
    """Last trade time and total size per five-second bin of the trade topic."""
    return BN.binned_totals(good_trades(spark, root, False))


def published_bins(spark: SparkSession, root: str, as_of=D.AS_OF) -> DataFrame:
    """Five-second bins that are complete at as_of."""
    return BN.published_bins(good_trades(spark, root), as_of)


def book_sampler(spark: SparkSession, root: str, keys=("exchange", "symbol"), cyclic: bool = False) -> DataFrame:
    """Last-arrived book per key and second of the book topic (sides sorted after sampling)."""
    books = W.good_books(read_table(spark, root, "book_wire"), keep_arrival=True, sort_sides=False, replays=True)
    return B.sample_books(books, keys, cyclic)


def depth_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Best five levels per side of every sampled book, bid levels negative."""
    return B.depth_ladder(book_sampler(spark, root))


def liquidity_table(spark: SparkSession, root: str) -> DataFrame:
    """Wide liquidity row per sampled book: fills, slippage, spread and round-trip cost."""
    return B.liquidity_table(book_sampler(spark, root))


def liquidity_series(spark: SparkSession, root: str, symbol: str = D.FOCUS_SYMBOL) -> DataFrame:
    """Long-form slippage series of one symbol's last 100 liquidity rows."""
    newest = B.newest_books(book_sampler(spark, root), symbol, 100)
    return B.liquidity_series(B.liquidity_table(newest), symbol, 100)


def trade_history_stitch(spark: SparkSession, root: str, as_of=D.AS_OF) -> DataFrame:
    """Last hour of stored history plus the live ring, meeting at the ring's earliest trade."""
    ring = ST.live_ring(good_trades(spark, root), D.RING_SIZE)
    return ST.stitch(read_table(spark, root, "trade_ticks"), ring, as_of, 60)


def instrument_table(spark: SparkSession, root: str) -> DataFrame:
    """Instruments from the product list: base, quote, tick size and type."""
    return build_instruments(read_table(spark, root, "instruments"))


def chain_tx_scan(spark: SparkSession, root: str) -> DataFrame:
    """Blockchain transactions read with the declared fifteen-column schema."""
    return spark.read.schema(CHAIN_TXS).parquet(f"{root.rstrip('/')}/chain_txs.parquet")


# A user query over the persisted history, with bound parameters.
HISTORY_SQL = """
SELECT t.symbol,
       count(*)                          AS num_trades,
       sum(t.size)                       AS volume,
       try_divide(sum(t.price * t.size), sum(t.size)) AS vwap,
       max(b.num_books)                  AS num_books
FROM trade_ticks t
LEFT JOIN (SELECT symbol, count(*) AS num_books FROM book_snaps GROUP BY symbol) b
  ON t.symbol = b.symbol
WHERE t.ts >= :since AND t.ts < :until
GROUP BY t.symbol
"""


def history_sql_query(spark: SparkSession, root: str, text: str = HISTORY_SQL, args: dict | None = None) -> DataFrame:
    """Run SQL text with named parameters over the trade and book history views."""
    read_table(spark, root, "trade_ticks").createOrReplaceTempView("trade_ticks")
    read_table(spark, root, "book_snaps").createOrReplaceTempView("book_snaps")
    params = args if args is not None else {"since": D.AS_OF.replace(hour=0), "until": D.AS_OF}
    return spark.sql(text, args=params)


def book_list_form(spark: SparkSession, root: str) -> DataFrame:
    """Books sent as lists of levels, one row per side with price and quantity arrays."""
    return W.list_form_sides(read_table(spark, root, "book_lists"))


CSV_TRADE = {
    "symbol": "string", "ts": "timestamp", "exchange": "string", "side": "string",
    "size": "double", "price": "double", "trade_id": "bigint", "note": "string",
}


def trade_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Trades of ad-hoc CSV exports: types inferred from the values, then brought to those of a trade."""
    texts = [name for name, kind in CSV_TRADE.items() if kind == "string"]
    rows = infer_types(csv_fields(read_table(spark, root, "trade_csv")), text=texts)
    return rows.select(*[F.col(name).try_cast(kind).alias(name) for name, kind in CSV_TRADE.items()])


def trade_book_asof(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the live as-of join: good trades with the latest good book of their symbol."""
    return trade_books_asof(good_trades(spark, root, keep_arrival=False), good_books(spark, root))


def trade_books_asof(trades: DataFrame, books: DataFrame) -> DataFrame:
    """Decoded trades with the latest decoded book of their symbol at or before them."""
    quote = F.struct(
        F.col("ts").alias("quote_ts"), F.col("exchange").alias("quote_exchange"),
        F.get("bids", 0)["price"].alias("bid"), F.get("asks", 0)["price"].alias("ask"),
        F.get("bids", 0)["size"].alias("bid_size"), F.get("asks", 0)["size"].alias("ask_size"),
    )
    j = asof_join(trades, books, ["symbol"], quote, "ts", ["kafka_ts", "kafka_partition", "kafka_offset"])
    mid = (F.col("q.bid") + F.col("q.ask")) / F.lit(2.0)
    spread = F.col("q.ask") - F.col("q.bid")
    return j.select(
        "kafka_partition", "kafka_offset", "symbol", "ts", "exchange", "price", "size",
        "q.quote_ts", "q.quote_exchange", "q.bid", "q.ask", "q.bid_size", "q.ask_size",
        mid.alias("mid"), spread.alias("spread"), (F.try_divide(spread, mid) * F.lit(10_000.0)).alias("spread_bps"),
    )


def watermark_losses(spark: SparkSession, root: str, delays: tuple[int, ...] = (10, 60, 300, 900)) -> DataFrame:
    """Records of both topics that a stream would drop as too late at different watermark delays."""
    columns = ["exchange", "ts", *ARRIVAL]
    trades = W.good_trades(read_table(spark, root, "trade_wire"), keep_arrival=True).select(F.lit("trades").alias("topic"), *columns)
    books = W.good_books(read_table(spark, root, "book_wire"), keep_arrival=True, sort_sides=False)
    return late_records(trades.unionByName(books.select(F.lit("orderbooks").alias("topic"), *columns)), delays)


def book_sampler_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Last-arrived book per symbol and second, venues pooled."""
    return book_sampler(spark, root, keys=("symbol",))


def book_sampler_cyclic(spark: SparkSession, root: str) -> DataFrame:
    """Last-arrived book per venue, symbol and second of the UTC day."""
    return book_sampler(spark, root, cyclic=True)


# DuckDB reference: good trades with the latest good book of their symbol at or before them.
TRADE_BOOK_ASOF_SQL_TEMPLATE = """
WITH t AS ({good}),
b AS ({good_books}),
u AS (
  SELECT symbol, ts, 1 AS kind, kafka_ts, kafka_partition, kafka_offset, exchange, price, size, NULL AS q FROM t
  UNION ALL
  SELECT symbol, ts, 0 AS kind, kafka_ts, kafka_partition, kafka_offset, exchange, NULL, NULL,
         {{'quote_ts': ts, 'quote_exchange': exchange, 'bid': bids[1].price, 'ask': asks[1].price,
          'bid_size': bids[1].size, 'ask_size': asks[1].size}} AS q FROM b),
m AS (
  SELECT *, last_value(q IGNORE NULLS) OVER (
    PARTITION BY symbol ORDER BY ts, kind, kafka_ts, kafka_partition, kafka_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS qq
  FROM u)
SELECT kafka_partition, kafka_offset, symbol, ts, exchange, price, size,
       qq.quote_ts AS quote_ts, qq.quote_exchange AS quote_exchange, qq.bid AS bid, qq.ask AS ask,
       qq.bid_size AS bid_size, qq.ask_size AS ask_size,
       (qq.bid + qq.ask) / 2 AS mid, qq.ask - qq.bid AS spread,
       CASE WHEN (qq.bid + qq.ask) / 2 = 0 THEN NULL ELSE (qq.ask - qq.bid) / ((qq.bid + qq.ask) / 2) * 10000 END AS spread_bps
FROM m WHERE kind = 1
"""


# DuckDB reference for the default history query and its default parameters.
HISTORY_DEFAULT_SQL = """
SELECT t.symbol, count(*)::BIGINT AS num_trades, sum(t.size) AS volume,
       CASE WHEN sum(t.size) = 0 THEN NULL ELSE sum(t.price * t.size) / sum(t.size) END AS vwap,
       max(b.num_books)::BIGINT AS num_books
FROM trade_ticks t
LEFT JOIN (SELECT symbol, count(*) AS num_books FROM book_snaps GROUP BY symbol) b ON t.symbol = b.symbol
WHERE t.ts >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND t.ts < TIMESTAMPTZ '2026-04-01 03:00:00+00'
GROUP BY t.symbol
"""
