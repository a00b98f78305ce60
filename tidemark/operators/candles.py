"""OHLCV candles: direct candles, mergeable minute partials and returns.

Candles are one hash-partitioned aggregation on ``(symbol, bin)``: Spark
computes partial aggregates before the shuffle, so only one row per symbol,
bin and input partition crosses the network. Open and close are taken with
``min_by`` / ``max_by`` on the full trade order, never on arrival.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timebins import floor_ts, parse_interval_seconds

# Trade order inside stored history: event time, then trade id, then offset.
HISTORY_ORDER = ("ts_ns", "trade_id", "kafka_offset")
# Trade order of decoded topic records.
TOPIC_ORDER = ("ts_ns", "kafka_partition", "kafka_offset")

FOUR_LN2 = 4.0 * math.log(2.0)

CANDLE_COLUMNS = [
    "symbol", "candle_st", "openp", "highp", "lowp", "closep", "vwap", "ret_o2c",
    "volume", "volume_buys", "volume_sells", "num_ticks", "vola_pk_bps",
]
MINUTE_COLUMNS = [
    "symbol", "ts_bin", "openp", "highp", "lowp", "closep", "vwap",
    "volume", "volume_buys", "volume_sells", "ts_first", "ts_last",
]


def _order_key(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def parkinson_bps(high: Column, low: Column) -> Column:
    """``ln(high/low)^2 / (4 ln 2) * 1e4``: the Parkinson variance, no square root.

    NULL when low <= 0 or either input is NULL.
    """
    ratio = F.try_divide(high, low)
    return F.when((low > 0) & (high > 0), F.pow(F.log(ratio), 2) / F.lit(FOUR_LN2) * F.lit(10_000.0))


def candles(trades: DataFrame, freq: str | float = "5 minutes", order: Sequence[str] = HISTORY_ORDER) -> DataFrame:
    """Candles per symbol and interval; exchanges pooled, empty intervals absent.

    ``volume_sells`` counts every side other than ``'buy'`` (NULL and ``''``
    included), so buys plus sells equal the volume.
    """
    width = parse_interval_seconds(freq)
    key = _order_key(order)
    agg = (
        trades.withColumn("candle_st", floor_ts("ts", width))
        .groupBy("symbol", "candle_st")
        .agg(
            F.min_by("price", key).alias("openp"),
            F.max("price").alias("highp"),
            F.min("price").alias("lowp"),
            F.max_by("price", key).alias("closep"),
            F.sum(F.col("price") * F.col("size")).alias("_notional"),
            F.sum("size").alias("volume"),
            F.sum(F.when(F.col("side") == "buy", F.col("size")).otherwise(F.lit(0.0))).alias("volume_buys"),
            F.sum(F.when(F.col("side") == "buy", F.lit(0.0)).otherwise(F.col("size"))).alias("volume_sells"),
            F.count(F.lit(1)).alias("num_ticks"),
        )
    )
    return agg.select(
        "symbol",
        "candle_st",
        "openp",
        "highp",
        "lowp",
        "closep",
        F.try_divide(F.col("_notional"), F.col("volume")).alias("vwap"),
        (F.try_divide(F.col("closep"), F.col("openp")) - F.lit(1.0)).alias("ret_o2c"),
        "volume",
        "volume_buys",
        "volume_sells",
        F.col("num_ticks").cast("long").alias("num_ticks"),
        parkinson_bps(F.col("highp"), F.col("lowp")).alias("vola_pk_bps"),
    )


def candle_returns(candle_rows: DataFrame) -> DataFrame:
    """Close-to-close return against the same symbol's previous candle row."""
    w = Window.partitionBy("symbol").orderBy("candle_st")
    prev = F.lag("closep").over(w)
    return candle_rows.select(
        "symbol",
        "candle_st",
        "closep",
        prev.alias("prev_closep"),
    ).withColumn("ret_c2c", F.try_divide(F.col("closep"), F.col("prev_closep")) - F.lit(1.0))


def latest_candles(candle_rows: DataFrame, symbols: Sequence[str], n_rows: int = 100) -> DataFrame:
    """Top ``|n_rows|`` candles by (candle_st desc, symbol asc), returned reversed.

    ``pos`` 0 is the last row taken: time ascends and, within one bin, symbols
    descend. The limit is a top-k (``TakeOrderedAndProject``), not a sort of
    the whole table.
    """
    n = abs(int(n_rows))
    taken = (
        candle_rows.filter(F.col("symbol").isin(list(symbols)))
        .orderBy(F.col("candle_st").desc(), F.col("symbol").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("candle_st").asc(), F.col("symbol").desc())
    return taken.withColumn("pos", (F.row_number().over(w) - 1).cast("long"))


def candle_partials(
    trades: DataFrame,
    order: Sequence[str] = HISTORY_ORDER,
    width: float = 60.0,
    sells: str = "sell",
    bin_name: str = "ts_bin",
) -> DataFrame:
    """Mergeable partial candles per (symbol, bin) of ``width`` seconds.

    Each partial keeps the order keys of its first and last trade so that any
    split of the input merges back to the same candle: open from the least
    first key, close from the greatest last key, vwap from summed notional and
    volume. ``sells`` is ``'sell'`` (side equal to 'sell') or ``'not_buy'``
    (every side other than 'buy', NULL included).
    """
    key = _order_key(order)
    is_buy = F.col("side") == "buy"
    sell_size = (
        F.when(F.col("side") == "sell", F.col("size")).otherwise(F.lit(0.0))
        if sells == "sell"
        else F.when(is_buy, F.lit(0.0)).otherwise(F.col("size"))
    )
    return (
        trades.withColumn(bin_name, floor_ts("ts", width))
        .groupBy("symbol", bin_name)
        .agg(
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
            F.min_by("price", key).alias("openp"),
            F.max_by("price", key).alias("closep"),
            F.max("price").alias("highp"),
            F.min("price").alias("lowp"),
            F.sum(F.col("price") * F.col("size")).alias("notional"),
            F.sum("size").alias("volume"),
            F.sum(F.when(is_buy, F.col("size")).otherwise(F.lit(0.0))).alias("volume_buys"),
            F.sum(sell_size).alias("volume_sells"),
            F.count(F.lit(1)).alias("num_ticks"),
            F.min("ts").alias("ts_first"),
            F.max("ts").alias("ts_last"),
        )
    )


def merge_candle_partials(partials: DataFrame, bin_name: str = "ts_bin") -> DataFrame:
    """Merge partial candles (from any split of the trades) into one row per (symbol, bin)."""
    return partials.groupBy("symbol", bin_name).agg(
        F.min_by("openp", "first_key").alias("openp"),
        F.max("highp").alias("highp"),
        F.min("lowp").alias("lowp"),
        F.max_by("closep", "last_key").alias("closep"),
        F.sum("notional").alias("notional"),
        F.sum("volume").alias("volume"),
        F.sum("volume_buys").alias("volume_buys"),
        F.sum("volume_sells").alias("volume_sells"),
        F.sum("num_ticks").alias("num_ticks"),
        F.min("ts_first").alias("ts_first"),
        F.max("ts_last").alias("ts_last"),
    )


def finish_minute(merged: DataFrame) -> DataFrame:
    """Stored minute-candle shape: OHLC, vwap, volumes, first and last trade time."""
    return merged.select(
        "symbol",
        "ts_bin",
        "openp",
        "highp",
        "lowp",
        "closep",
        F.try_divide(F.col("notional"), F.col("volume")).alias("vwap"),
        "volume",
        "volume_buys",
        "volume_sells",
        "ts_first",
        "ts_last",
    )


def finish_candles(merged: DataFrame, bin_name: str = "candle_st") -> DataFrame:
    """Report candle shape from merged partials: adds return, tick count and Parkinson figure."""
    return merged.select(
        "symbol",
        F.col(bin_name).alias("candle_st"),
        "openp",
        "highp",
        "lowp",
        "closep",
        F.try_divide(F.col("notional"), F.col("volume")).alias("vwap"),
        (F.try_divide(F.col("closep"), F.col("openp")) - F.lit(1.0)).alias("ret_o2c"),
        "volume",
        "volume_buys",
        "volume_sells",
        F.col("num_ticks").cast("long").alias("num_ticks"),
        parkinson_bps(F.col("highp"), F.col("lowp")).alias("vola_pk_bps"),
    )


def minute_candles(trades: DataFrame, order: Sequence[str] = HISTORY_ORDER) -> DataFrame:
    """One-minute mergeable candles computed directly (partials of one split)."""
    return finish_minute(candle_partials(trades, order, 60.0, "sell"))


# DuckDB reference for five-minute candles over the stored trades.
CANDLES_5MIN_SQL = """
SELECT symbol,
       to_timestamp((epoch_us(ts) - (epoch_us(ts) % 300000000)) / 1000000.0) AS candle_st,
       arg_min(price, (ts_ns, trade_id, kafka_offset)) AS openp,
       max(price) AS highp,
       min(price) AS lowp,
       arg_max(price, (ts_ns, trade_id, kafka_offset)) AS closep,
       CASE WHEN sum(size) = 0 THEN NULL ELSE sum(price * size) / sum(size) END AS vwap,
       CASE WHEN arg_min(price, (ts_ns, trade_id, kafka_offset)) = 0 THEN NULL
            ELSE arg_max(price, (ts_ns, trade_id, kafka_offset)) / arg_min(price, (ts_ns, trade_id, kafka_offset)) - 1 END AS ret_o2c,
       sum(size) AS volume,
       sum(CASE WHEN side = 'buy' THEN size ELSE 0.0 END) AS volume_buys,
       sum(CASE WHEN side = 'buy' THEN 0.0 ELSE size END) AS volume_sells,
       count(*)::BIGINT AS num_ticks,
       CASE WHEN min(price) > 0 AND max(price) > 0
            THEN pow(ln(max(price) / min(price)), 2) / (4 * ln(2)) * 10000 END AS vola_pk_bps
FROM trade_ticks
GROUP BY symbol, candle_st
"""

# DuckDB reference for the mergeable one-minute candles.
CANDLES_1MIN_SQL = """
SELECT symbol,
       date_trunc('minute', ts) AS ts_bin,
       arg_min(price, (ts_ns, trade_id, kafka_offset)) AS openp,
       max(price) AS highp,
       min(price) AS lowp,
       arg_max(price, (ts_ns, trade_id, kafka_offset)) AS closep,
       CASE WHEN sum(size) = 0 THEN NULL ELSE sum(price * size) / sum(size) END AS vwap,
       sum(size) AS volume,
       sum(CASE WHEN side = 'buy' THEN size ELSE 0.0 END) AS volume_buys,
       sum(CASE WHEN side = 'sell' THEN size ELSE 0.0 END) AS volume_sells,
       min(ts) AS ts_first,
       max(ts) AS ts_last
FROM trade_ticks
GROUP BY symbol, ts_bin
"""

# DuckDB reference for close-to-close returns of five-minute candles.
CANDLE_RETURNS_SQL = """
WITH c AS (
  SELECT symbol,
         to_timestamp((epoch_us(ts) - (epoch_us(ts) % 300000000)) / 1000000.0) AS candle_st,
         arg_max(price, (ts_ns, trade_id, kafka_offset)) AS closep
  FROM trade_ticks GROUP BY ALL)
SELECT symbol, candle_st, closep, prev_closep,
       CASE WHEN prev_closep = 0 THEN NULL ELSE closep / prev_closep - 1 END AS ret_c2c
FROM (SELECT *, lag(closep) OVER (PARTITION BY symbol ORDER BY candle_st) AS prev_closep FROM c)
"""

# DuckDB reference for the newest 100 five-minute candles of two symbols, oldest first.
LATEST_CANDLES_SQL = """
WITH c AS (""" + CANDLES_5MIN_SQL + """),
taken AS (SELECT * FROM c WHERE symbol IN ('KOZEL-USD', 'RUPAX-USD')
          ORDER BY candle_st DESC, symbol ASC LIMIT 100)
SELECT *, (row_number() OVER (ORDER BY candle_st ASC, symbol DESC) - 1)::BIGINT AS pos FROM taken
"""
