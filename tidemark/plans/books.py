"""Jobs over stored order books (``book_snaps``) and trades joined to quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import books as B
from tidemark.operators import markets as M
from tidemark.operators.asof import asof_join
from tidemark.plans import defaults as D
from tidemark.sources.tables import read_table


def _snaps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_snaps")


def book_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Per venue, symbol and second, the stored book with the latest event time."""
    return B.book_seconds(_snaps(spark, root))


def book_levels(spark: SparkSession, root: str, max_levels: int = 5) -> DataFrame:
    """First levels of each side of every stored book as price and size arrays."""
    return B.book_levels(_snaps(spark, root), max_levels)


def top_of_book(spark: SparkSession, root: str) -> DataFrame:
    """Best bid and ask with sizes, mid, spread and spread in bps for every stored book."""
    return B.top_of_book(_snaps(spark, root))


def cumulative_depth(spark: SparkSession, root: str) -> DataFrame:
    """Running size and notional down each side of every stored book."""
    return B.cumulative_depth(_snaps(spark, root))


def fill_price_notional(spark: SparkSession, root: str) -> DataFrame:
    """Notional-weighted fill price per book, side and quote amount, with slippage."""
    return B.fill_price_notional(_snaps(spark, root))


def slippage_curve(spark: SparkSession, root: str) -> DataFrame:
    """Slippage per book and side for nine order sizes over the best 200 levels."""
    return B.slippage_curve(_snaps(spark, root))


def fill_price_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Average price for selling 1 to 20 base units into the best five bids."""
    return B.fill_price_quantity(_snaps(spark, root))


def side_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per stored book, one per side, with parallel price and qty arrays."""
    return B.stored_side_arrays(_snaps(spark, root))


def current_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Newest side per symbol over all venues, one numbered row per level."""
    return B.current_ladder(B.stored_side_arrays(_snaps(spark, root)))


def recent_slippage(spark: SparkSession, root: str, symbol: str = D.FOCUS_SYMBOL) -> DataFrame:
    """Last 30 slippage-curve rows per side for one symbol at 100k."""
    return B.recent_slippage(B.slippage_curve(_snaps(spark, root)), symbol, 100_000.0, 30)


def book_depth_cap(spark: SparkSession, root: str, n: int = 2_000) -> DataFrame:
    """Every stored book with each side cut to its best N levels, sorted numerically."""
    return B.book_depth_cap(_snaps(spark, root), n)


def recent_book_bins(spark: SparkSession, root: str, symbol: str = D.FOCUS_SYMBOL, exchange: str = D.FOCUS_VENUE, as_of=None) -> DataFrame:
    """Counts, newest time and sides per five-second bin over one book's last 20 seconds."""
    return B.recent_book_bins(_snaps(spark, root), symbol, exchange, as_of)


def consolidated_quotes(spark: SparkSession, root: str, max_age: str = "60 seconds") -> DataFrame:
    """Best bid and ask of each symbol over all venues, second by second."""
    return M.consolidated_quotes(_snaps(spark, root), max_age)


def trade_cost_report(spark: SparkSession, root: str, horizon: str = "60 seconds") -> DataFrame:
    """Effective, impact and realized trading cost per symbol and venue."""
    return M.trade_costs(read_table(spark, root, "trade_ticks"), _snaps(spark, root), horizon)


QUOTE_FIELDS = ["quote_ts", "quote_exchange", "bid", "ask", "bid_size", "ask_size", "mid", "spread", "spread_bps"]


def trade_quote_asof(spark: SparkSession, root: str) -> DataFrame:
    """Every stored trade with the latest quote of its symbol at or before it (any venue)."""
    trades = read_table(spark, root, "trade_ticks")
    quotes = B.top_of_book(_snaps(spark, root))
    value = F.struct(
        F.col("ts").alias("quote_ts"), F.col("exchange").alias("quote_exchange"),
        "bid", "ask", "bid_size", "ask_size", "mid", "spread", "spread_bps",
    )
    # Quotes at the same instant from several venues: the greatest venue name wins, repeatably.
    joined = asof_join(trades, quotes, ["symbol"], value, ts="ts", right_tiebreak=["exchange"])
    return joined.select(*trades.columns, *[F.col(f"q.{c}").alias(c) for c in QUOTE_FIELDS])


# DuckDB reference: each stored trade with the latest quote of its symbol at or before it
# (quotes at one instant: the greatest venue name).
TRADE_QUOTE_ASOF_SQL = """
WITH q AS (""" + B.TOP_OF_BOOK_SQL + """),
u AS (
  SELECT symbol, ts, 1 AS kind, NULL AS venue, row_number() OVER () AS rid, t.* EXCLUDE (symbol, ts), NULL AS quote FROM trade_ticks t
  UNION ALL BY NAME
  SELECT symbol, ts, 0 AS kind, exchange AS venue, NULL AS rid,
         {'quote_ts': ts, 'quote_exchange': exchange, 'bid': bid, 'ask': ask, 'bid_size': bid_size, 'ask_size': ask_size,
          'mid': mid, 'spread': spread, 'spread_bps': spread_bps} AS quote
  FROM q),
m AS (
  SELECT *, last_value(quote IGNORE NULLS) OVER (
    PARTITION BY symbol ORDER BY ts, kind, venue ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS qq
  FROM u)
SELECT symbol, ts, ts_ns, exchange, side, size, price, trade_id, kafka_offset,
       qq.quote_ts AS quote_ts, qq.quote_exchange AS quote_exchange, qq.bid AS bid, qq.ask AS ask,
       qq.bid_size AS bid_size, qq.ask_size AS ask_size, qq.mid AS mid, qq.spread AS spread, qq.spread_bps AS spread_bps
FROM m WHERE kind = 1
"""
