"""Views across venues and products: consolidated quotes, trading costs, correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.books import best_level, bps, numeric_levels
from tidemark.functions.timebins import floor_ts, parse_interval_seconds, second_bin
from tidemark.operators.asof import asof_join
from tidemark.operators.candles import CANDLES_5MIN_SQL, candles
from tidemark.session import materialize


def _best_prices(books: DataFrame) -> DataFrame:
    """Highest bid and lowest ask price of every stored book; NULL for a side without prices."""
    return books.select(
        "symbol", "exchange", "ts",
        best_level(numeric_levels("bid"), bid=True)["price"].alias("bid"),
        best_level(numeric_levels("ask"), bid=False)["price"].alias("ask"),
    )


def consolidated_quotes(books: DataFrame, max_age: str | float = "60 seconds") -> DataFrame:
    """Best bid and ask of each symbol over all venues, for every second with one of its books.

    A venue takes part with its newest book before the second's end unless
    that is older than ``max_age`` (one second or more). Each venue keeps one
    row per second with books, which then stands for the following seconds
    until a newer one or its age ends it.
    """
    age = parse_interval_seconds(max_age)
    if age < 1:
        raise ValueError("max_age must be at least one second")
    instants = (
        _best_prices(books).filter(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
        .groupBy("symbol", "exchange", "ts").agg(F.max("bid").alias("bid"), F.min("ask").alias("ask"))
    )
    newest = (
        instants.groupBy("symbol", "exchange", second_bin("ts").alias("since"))
        .agg(F.max_by(F.struct("ts", "bid", "ask"), "ts").alias("book"))
    )
    # Windows end with the hour, so a busy symbol is split; a book that reaches into the next hour is
    # outranked there by newer ones below.
    within = Window.partitionBy("symbol", "exchange", floor_ts("since", 3600)).orderBy("since")
    second = F.expr("INTERVAL 1 SECOND")
    expiry = second_bin(F.timestamp_micros(F.unix_micros("book.ts") + F.lit(int((age - 1) * 1_000_000))))
    until = F.least(expiry, F.lead("since").over(within) - second)
    standing = newest.withColumn("until", until).select(
        "symbol", "exchange", "since", "book", F.explode(F.sequence("since", "until", second)).alias("ts_bin")
    )
    venues = standing.groupBy("symbol", "ts_bin", "exchange").agg(
        F.max_by("book", "since").alias("book"), F.max(F.col("since") == F.col("ts_bin")).alias("fresh")
    )

    def best(price: Column) -> Column:
        return F.min(F.when(price.isNotNull(), F.struct(price.alias("price"), F.col("exchange"))))

    quotes = venues.groupBy("symbol", "ts_bin").agg(
        best(-F.col("book.bid")).alias("b"), best(F.col("book.ask")).alias("a"),
        F.count(F.lit(1)).alias("num_venues"), F.max("fresh").alias("fresh"),
    ).filter("fresh")
    bid, ask = -F.col("b.price"), F.col("a.price")
    return quotes.select(
        "symbol", "ts_bin", bid.alias("bid"), F.col("b.exchange").alias("bid_exchange"),
        ask.alias("ask"), F.col("a.exchange").alias("ask_exchange"), "num_venues",
        bps(ask - bid, (bid + ask) / F.lit(2.0)).alias("spread_bps"), (bid > ask).alias("crossed"),
    )


def trade_costs(trades: DataFrame, books: DataFrame, horizon: str | float = "60 seconds") -> DataFrame:
    """Effective, impact and realized cost in basis points per symbol and venue, weighted by notional.

    The effective cost is a trade's distance from the mid price at its time.
    The part that the mid has moved by ``horizon`` later is its impact, the
    rest is what the liquidity provider realized.
    """
    prices = _best_prices(books).withColumn("mid", (F.col("bid") + F.col("ask")) / F.lit(2.0))
    mids = materialize(prices.filter("mid IS NOT NULL").groupBy("symbol", "ts").agg(F.max("mid").alias("mid")))
    taken = trades.filter(F.col("side").isin("buy", "sell")).select(
        "symbol", "exchange", "ts", "price", (F.col("price") * F.col("size")).alias("notional"),
        F.when(F.col("side") == "buy", 1).otherwise(-1).alias("sign"),
    )
    value = F.struct("mid")
    quoted = asof_join(taken, mids, ["symbol"], value, name="now")
    wait = F.lit(int(parse_interval_seconds(horizon) * 1_000_000))
    later = asof_join(
        quoted.withColumn("ts", F.timestamp_micros(F.unix_micros("ts") + wait)), mids, ["symbol"], value, name="then"
    )
    now, then = F.col("now.mid"), F.col("then.mid")
    weight = F.when(now.isNotNull(), F.col("notional"))

    def average(change: Column) -> Column:
        return F.try_divide(F.sum(weight * F.col("sign") * bps(change, now)), F.sum(weight))

    return later.groupBy("symbol", "exchange").agg(
        F.count(F.lit(1)).alias("num_trades"),
        F.count(now).alias("num_quoted"),
        F.coalesce(F.sum(weight), F.lit(0.0)).alias("notional"),
        average(F.col("price") - now).alias("effective_bps"),
        average(then - now).alias("impact_bps"),
        average(F.col("price") - then).alias("realized_bps"),
    )


def return_correlations(trades: DataFrame, freq: str = "5 minutes") -> DataFrame:
    """Correlation of candle returns for every pair of symbols with two or more common candles.

    A return needs the candle right before; a close of 0 is a missing price.
    The pairs are of products, whose number does not grow with the trades, and
    are counted together before the shuffle.
    """
    width = int(parse_interval_seconds(freq) * 1_000_000)
    closes = candles(trades, freq).filter("closep <> 0").select("symbol", "candle_st", "closep")
    before = Window.partitionBy("symbol").orderBy("candle_st")
    returns = materialize(
        closes.withColumn("gap", F.unix_micros("candle_st") - F.unix_micros(F.lag("candle_st").over(before)))
        .withColumn("ret", F.col("closep") / F.lag("closep").over(before) - F.lit(1.0))
        .filter(F.col("gap") == width).select("symbol", "candle_st", "ret")
    )
    a = returns.select(F.col("symbol").alias("symbol_a"), "candle_st", F.col("ret").alias("ra"))
    b = returns.select(F.col("symbol").alias("symbol_b"), "candle_st", F.col("ret").alias("rb"))
    varied = (F.min("ra") < F.max("ra")) & (F.min("rb") < F.max("rb"))
    correlation = F.try_divide(F.covar_pop("ra", "rb"), F.stddev_pop("ra") * F.stddev_pop("rb"))
    return (
        a.join(b, "candle_st").filter("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
        .agg(F.count(F.lit(1)).alias("num_obs"), F.when(varied, correlation).alias("correlation"))
        .filter("num_obs >= 2")
    )


# DuckDB reference: highest bid and lowest ask price of every stored book.
BEST_PRICES_SQL = """
SELECT symbol, exchange, ts,
       list_max(list_transform(bid, lambda x: TRY_CAST(x.price AS DOUBLE))) AS bid,
       list_min(list_transform(ask, lambda x: TRY_CAST(x.price AS DOUBLE))) AS ask
FROM book_snaps
"""

# DuckDB reference: every venue's newest book of the last minute, for each second with a book.
CONSOLIDATED_QUOTES_SQL = """
WITH p AS (""" + BEST_PRICES_SQL + """),
g AS (SELECT DISTINCT symbol, date_trunc('second', ts) AS ts_bin FROM p),
v AS (
  SELECT g.symbol, g.ts_bin, p.exchange, p.bid, p.ask
  FROM g JOIN p ON p.symbol = g.symbol AND p.ts < g.ts_bin + INTERVAL 1 SECOND AND p.ts >= g.ts_bin - INTERVAL 59 SECOND
  QUALIFY rank() OVER (PARTITION BY g.symbol, g.ts_bin, p.exchange ORDER BY p.ts DESC) = 1),
q AS (
  SELECT symbol, ts_bin, max(bid) AS bid,
         first(exchange ORDER BY bid DESC, exchange) FILTER (bid IS NOT NULL) AS bid_exchange,
         min(ask) AS ask, first(exchange ORDER BY ask, exchange) FILTER (ask IS NOT NULL) AS ask_exchange,
         count(DISTINCT exchange) AS num_venues
  FROM v GROUP BY symbol, ts_bin)
SELECT *, (ask - bid) / ((bid + ask) / 2) * 10000 AS spread_bps, bid > ask AS crossed FROM q
"""

# DuckDB reference: costs against the mid at the trade and one minute later.
TRADE_COSTS_SQL = """
WITH m AS (SELECT symbol, ts, max((bid + ask) / 2) AS mid FROM (""" + BEST_PRICES_SQL + """)
           WHERE bid + ask IS NOT NULL GROUP BY symbol, ts),
t AS (SELECT *, ts + INTERVAL 60 SECOND AS later, CASE side WHEN 'buy' THEN 1 ELSE -1 END AS d
      FROM trade_ticks WHERE side IN ('buy', 'sell')),
n AS (SELECT t.*, m.mid AS m FROM t ASOF LEFT JOIN m ON t.symbol = m.symbol AND t.ts >= m.ts),
h AS (SELECT n.*, m.mid AS h, CASE WHEN n.m IS NOT NULL THEN price * size END AS w
      FROM n ASOF LEFT JOIN m ON n.symbol = m.symbol AND n.later >= m.ts)
SELECT symbol, exchange, count(*) AS num_trades, count(m) AS num_quoted, coalesce(sum(w), 0) AS notional,
       sum(w * d * (price - m) / m * 10000) / nullif(sum(w), 0) AS effective_bps,
       sum(w * d * (h - m) / m * 10000) / nullif(sum(w), 0) AS impact_bps,
       sum(w * d * (price - h) / m * 10000) / nullif(sum(w), 0) AS realized_bps
FROM h GROUP BY symbol, exchange
"""

# DuckDB reference: correlation of five-minute returns of two symbols.
RETURN_CORRELATIONS_SQL = """
WITH c AS (""" + CANDLES_5MIN_SQL + """),
r AS (SELECT a.symbol, a.candle_st, a.closep / b.closep - 1 AS ret
      FROM c a JOIN c b ON a.symbol = b.symbol AND b.candle_st = a.candle_st - INTERVAL 5 MINUTE
      WHERE a.closep <> 0 AND b.closep <> 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS num_obs,
       CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
FROM r a JOIN r b ON a.candle_st = b.candle_st AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 2
"""
