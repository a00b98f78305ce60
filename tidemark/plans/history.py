"""Jobs over the stored trade history (``trade_ticks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import candles as C
from tidemark.operators import markets as M
from tidemark.operators import trades as T
from tidemark.plans import defaults as D
from tidemark.sources.tables import read_table


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_ticks")


def candles(spark: SparkSession, root: str, freq: str = "5 minutes") -> DataFrame:
    """OHLCV candles per symbol and interval with VWAP, return and Parkinson figure."""
    return C.candles(_ticks(spark, root), freq)


def latest_candles(spark: SparkSession, root: str, symbols=None, n_rows: int = 100) -> DataFrame:
    """Newest N five-minute candles of the listed symbols, oldest first."""
    return C.latest_candles(C.candles(_ticks(spark, root), "5 minutes"), symbols or D.WATCHED_SYMBOLS, n_rows)


def candles_1min_merged(spark: SparkSession, root: str) -> DataFrame:
    """Mergeable one-minute candles with first and last trade times."""
    return C.minute_candles(_ticks(spark, root))


def candle_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close return of each five-minute candle."""
    return C.candle_returns(C.candles(_ticks(spark, root), "5 minutes"))


def tick_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of stored trades per symbol and venue."""
    return T.tick_counts(_ticks(spark, root))


def sell_counts_by_exchange(spark: SparkSession, root: str, symbol: str = D.FOCUS_SYMBOL) -> DataFrame:
    """Number of sell trades of one symbol on each venue."""
    return T.sell_counts_by_exchange(_ticks(spark, root), symbol)


def volume_by_exchange_side(spark: SparkSession, root: str) -> DataFrame:
    """Total traded size per venue and trade side ('' is its own side)."""
    return T.volume_by_exchange_side(_ticks(spark, root))


def trade_extremes(spark: SparkSession, root: str) -> DataFrame:
    """One row: earliest trade time, largest size and largest price."""
    return T.trade_extremes(_ticks(spark, root))


def trade_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Average size, price and dollar value per (symbol, venue), per symbol and overall."""
    return T.trade_rollup(_ticks(spark, root))


def recent_avg_price(spark: SparkSession, root: str, symbol: str = D.FOCUS_SYMBOL, n: int = 100) -> DataFrame:
    """Volume-weighted price of one symbol's last 100 sell trades."""
    return T.recent_avg_price(_ticks(spark, root), symbol, n)


def latest_ticks(spark: SparkSession, root: str, symbols=None, n: int = 10_000) -> DataFrame:
    """Newest 10,000 trades across the watched symbols, oldest first."""
    return T.latest_ticks(_ticks(spark, root), symbols or D.WATCHED_SYMBOLS, n)


def last_trades_per_symbol(spark: SparkSession, root: str, n: int = D.RING_SIZE) -> DataFrame:
    """The last 5,000 trades of every symbol, ranked from the newest."""
    return T.last_trades_per_symbol(_ticks(spark, root), n)


def last_trade_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The most recent trade of each symbol, in symbol order."""
    return T.last_trade_per_symbol(_ticks(spark, root))


def trade_row_numbers(spark: SparkSession, root: str) -> DataFrame:
    """0-based position of every trade within its symbol in trade order."""
    return T.trade_row_numbers(_ticks(spark, root))


def symbol_highlight_flags(spark: SparkSession, root: str, highlight: str = D.FOCUS_SYMBOL) -> DataFrame:
    """Every trade, flagged when it belongs to the highlighted symbol."""
    return T.symbol_highlight_flags(_ticks(spark, root), highlight)


def distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct symbols of the trade history."""
    return T.distinct_symbols(_ticks(spark, root))


def trade_filter(spark: SparkSession, root: str, symbol_text: str = D.FILTER_SYMBOL_TEXT, exchanges=None,
                 lo: float = D.FILTER_PRICE[0], hi: float = D.FILTER_PRICE[1]) -> DataFrame:
    """Trades of a user-typed symbol (upper-cased) on chosen venues within a price range."""
    return T.trade_filter(_ticks(spark, root), symbol_text, exchanges or D.FILTER_VENUES, lo, hi)


def trailing_hour_trades(spark: SparkSession, root: str, symbol_text: str = D.FILTER_SYMBOL_TEXT, as_of=D.AS_OF) -> DataFrame:
    """One symbol's trades of the hour before as_of, numbered in trade order."""
    return T.trailing_trades(_ticks(spark, root), symbol_text, as_of, 60)


def trade_instrument_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each trade with its instrument status and tick text; fails on a repeated product."""
    return T.trade_instrument_lookup(_ticks(spark, root), read_table(spark, root, "instruments"))


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of five-minute returns for every pair of symbols."""
    return M.return_correlations(_ticks(spark, root))
