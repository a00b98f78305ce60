"""Order-book analytics over stored and decoded books.

Stored books (``bid`` / ``ask`` as ``(price text, size)`` levels in no
particular order) are parsed once into numeric sides sorted best first;
every metric after that is a native array expression on that row, so these
jobs are narrow (no shuffle) unless they sample or pick a latest book.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

from tidemark.functions.books import (
    best_level,
    best_price,
    best_size,
    bps,
    cap_levels,
    fill_prices,
    numeric_levels,
    parse_stored_side,
    side_from_map,
    slippage_bps,
)
from tidemark.functions.timebins import floor_ts, second_bin, second_of_day

LIQUIDITY_TARGETS = {"1k": 1_000.0, "10k": 10_000.0, "100k": 100_000.0, "250k": 250_000.0}
SLIPPAGE_TARGETS = [10_000.0, 100_000.0, 150_000.0, 250_000.0, 500_000.0, 750_000.0, 1_000_000.0, 2_000_000.0, 3_000_000.0]
BASE_QUANTITIES = [1.0, 2.0, 3.0, 5.0, 20.0]
LEVELS_TYPE = ArrayType(StructType([StructField("price", DoubleType()), StructField("size", DoubleType())]))


def with_sorted_sides(books: DataFrame, bid: str = "bid", ask: str = "ask") -> DataFrame:
    """Add ``bids`` (price descending) and ``asks`` (ascending) parsed from stored sides."""
    return books.withColumn("bids", parse_stored_side(bid, True)).withColumn("asks", parse_stored_side(ask, False))


def book_levels(books: DataFrame, max_levels: int = 5) -> DataFrame:
    """First ``max_levels`` levels per side as parallel price and size arrays."""
    s = with_sorted_sides(books)
    b = cap_levels("bids", max_levels)
    a = cap_levels("asks", max_levels)
    return s.select(
        "exchange",
        "symbol",
        "ts",
        F.transform(b, lambda x: x["price"]).alias("bid_prices"),
        F.transform(b, lambda x: x["size"]).alias("bid_sizes"),
        F.transform(a, lambda x: x["price"]).alias("ask_prices"),
        F.transform(a, lambda x: x["size"]).alias("ask_sizes"),
    )


def quote_columns(bids: Column, asks: Column) -> list[Column]:
    """Top-of-book columns from sorted sides: bid, ask, sizes, mid, spread, spread_bps."""
    bid = best_price(bids)
    ask = best_price(asks)
    mid = (bid + ask) / F.lit(2.0)
    spread = ask - bid
    return [
        bid.alias("bid"),
        ask.alias("ask"),
        best_size(bids).alias("bid_size"),
        best_size(asks).alias("ask_size"),
        mid.alias("mid"),
        spread.alias("spread"),
        bps(spread, mid).alias("spread_bps"),
    ]


def top_quote_columns(best_bid: Column, best_ask: Column) -> list[Column]:
    """Quote columns from the best bid and ask level structs."""
    bid, ask = best_bid["price"], best_ask["price"]
    mid = (bid + ask) / F.lit(2.0)
    spread = ask - bid
    return [
        bid.alias("bid"),
        ask.alias("ask"),
        best_bid["size"].alias("bid_size"),
        best_ask["size"].alias("ask_size"),
        mid.alias("mid"),
        spread.alias("spread"),
        bps(spread, mid).alias("spread_bps"),
    ]


def top_of_book(books: DataFrame) -> DataFrame:
    """Best bid and ask with sizes, mid, spread and spread in bps for every book.

    Only the best level is needed, so each side is scanned once (no sort).
    """
    s = books.select(
        "exchange", "symbol", "ts",
        best_level(numeric_levels("bid"), True).alias("_b"),
        best_level(numeric_levels("ask"), False).alias("_a"),
    )
    return s.select("exchange", "symbol", "ts", *top_quote_columns(F.col("_b"), F.col("_a")))


def side_arrays(sorted_books: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Two rows per book, one per side, with parallel price and qty arrays best first."""
    sides = F.array(
        F.struct(F.lit("bid").alias("side"), F.col("bids").alias("levels")),
        F.struct(F.lit("ask").alias("side"), F.col("asks").alias("levels")),
    )
    return (
        sorted_books.select(*keep, "ts", "exchange", "symbol", F.inline(sides))
        .select(
            *keep,
            "ts",
            "exchange",
            "symbol",
            "side",
            F.transform("levels", lambda x: x["price"]).alias("price"),
            F.transform("levels", lambda x: x["size"]).alias("qty"),
        )
    )


def stored_side_arrays(books: DataFrame) -> DataFrame:
    """Side rows of stored books (sides parsed and sorted first)."""
    return side_arrays(with_sorted_sides(books))


def current_ladder(side_rows: DataFrame) -> DataFrame:
    """Newest side per (symbol, side) over all venues, one row per level, numbered.

    Venues publishing at the same instant are resolved by the greatest venue
    name, so the pick is repeatable.
    """
    latest = side_rows.groupBy("symbol", "side").agg(
        F.max_by(F.struct("ts", "exchange", "price", "qty"), F.struct("ts", "exchange")).alias("r")
    )
    rows = latest.select(
        F.col("r.ts").alias("ts"),
        F.col("r.exchange").alias("exchange"),
        "symbol",
        "side",
        F.posexplode(F.arrays_zip(F.col("r.price").alias("price"), F.col("r.qty").alias("qty"))).alias("i", "l"),
    ).select(
        "ts", "exchange", "symbol", "side",
        (F.col("i") + 1).cast("int").alias("level"),
        F.col("l.price").alias("price"),
        F.col("l.qty").alias("qty"),
    )
    w = Window.orderBy(F.col("ts").asc(), F.col("symbol").asc(), F.col("price").desc(), F.col("side").asc())
    return rows.withColumn("pos", (F.row_number().over(w) - 1).cast("long"))


def book_depth_cap(books: DataFrame, n: int = 2_000) -> DataFrame:
    """Stored books with numerically sorted sides cut to the best ``n`` levels."""
    s = with_sorted_sides(books)
    return s.select("exchange", "symbol", "ts", cap_levels("bids", n).alias("bids"), cap_levels("asks", n).alias("asks"))


def book_seconds(books: DataFrame) -> DataFrame:
    """Per venue, symbol and UTC second, the stored book with the latest event time."""
    return (
        books.withColumn("ts_bin", second_bin("ts"))
        .groupBy("exchange", "symbol", "ts_bin")
        .agg(F.max_by(F.struct("ts", "bid", "ask"), F.col("ts")).alias("r"))
        .select("exchange", "symbol", "ts_bin", "r.ts", "r.bid", "r.ask")
    )


def sample_books(
    books: DataFrame,
    keys: Sequence[str] = ("exchange", "symbol"),
    cyclic: bool = False,
    arrival: Sequence[str] = ("kafka_ts", "kafka_partition", "kafka_offset"),
) -> DataFrame:
    """Last-arrived book per key and second (or second of the UTC day when ``cyclic``).

    Books may carry sorted sides (``bids``, ``asks``) or unsorted side maps
    (``bid_map``, ``ask_map``); maps are sorted only for the chosen books.
    """
    keys = list(keys)
    arrival_key = F.struct(*[F.col(c) for c in arrival])
    carried = [c for c in ("exchange", "symbol") if c not in keys]
    sides = ["bids", "asks"] if "bids" in books.columns else ["bid_map", "ask_map"]
    slot = second_of_day("ts") if cyclic else second_bin("ts")
    picked = (
        books.withColumn("_slot", slot)
        .groupBy(*keys, "_slot")
        .agg(F.max_by(F.struct(*carried, "ts", *sides), arrival_key).alias("r"))
    )
    if sides[0] == "bids":
        bids, asks = F.col("r.bids"), F.col("r.asks")
    else:
        bids, asks = side_from_map(F.col("r.bid_map"), True), side_from_map(F.col("r.ask_map"), False)
    out = picked.select(
        *keys,
        *[F.col(f"r.{c}").alias(c) for c in carried],
        (second_bin(F.col("r.ts")) if cyclic else F.col("_slot")).alias("ts_bin"),
        F.col("r.ts").alias("ts"),
        bids.alias("bids"),
        asks.alias("asks"),
    )
    return out.select("exchange", "symbol", "ts_bin", "ts", "bids", "asks")


def depth_ladder(sampled: DataFrame, depth: int = 5) -> DataFrame:
    """One row per level of the best ``depth`` levels per side; bid levels negative."""
    tagged = F.concat(
        F.transform(
            cap_levels("bids", depth),
            lambda x, i: F.struct(F.lit("bid").alias("side"), (-(i + 1)).cast("int").alias("level"), x["price"].alias("price"), x["size"].alias("size")),
        ),
        F.transform(
            cap_levels("asks", depth),
            lambda x, i: F.struct(F.lit("ask").alias("side"), (i + 1).cast("int").alias("level"), x["price"].alias("price"), x["size"].alias("size")),
        ),
    )
    return sampled.select("ts", "ts_bin", "exchange", "symbol", F.inline(tagged))


def _with_fills(sorted_books: DataFrame, keep: Sequence[str], bids: Column, asks: Column,
                targets: Sequence[float], weight: str) -> DataFrame:
    """Project each side's fills once (one fold per side), so later columns only read fields."""
    return sorted_books.select(
        *keep,
        best_price(bids).alias("_bb"),
        best_price(asks).alias("_ba"),
        fill_prices(bids, targets, weight).alias("_bf"),
        fill_prices(asks, targets, weight).alias("_af"),
    )


def _fill_rows(targets: Sequence[float], bid_sign: float = 1.0) -> Column:
    """One struct per side and target from the projected fills."""
    rows = []
    for side, best, fills, sign in (("bid", "_bb", "_bf", bid_sign), ("ask", "_ba", "_af", 1.0)):
        for i, q in enumerate(targets):
            rows.append(
                F.struct(
                    F.lit(side).alias("side"),
                    F.lit(float(q) * sign).alias("target"),
                    F.col(best).alias("best_price"),
                    F.col(f"{fills}.f{i}").alias("fill_price"),
                )
            )
    return F.array(*rows)


def fill_price_notional(books: DataFrame, targets: Sequence[float] = tuple(LIQUIDITY_TARGETS.values())) -> DataFrame:
    """Notional-weighted fill price per book, side and quote amount, with slippage."""
    s = _with_fills(with_sorted_sides(books), ["exchange", "symbol", "ts"], F.col("bids"), F.col("asks"), targets, "notional")
    return s.select("exchange", "symbol", "ts", F.inline(_fill_rows(targets))).withColumn(
        "slippage_bps", slippage_bps(F.col("fill_price"), F.col("best_price"))
    )


def slippage_curve(books: DataFrame, targets: Sequence[float] = SLIPPAGE_TARGETS, max_levels: int = 200) -> DataFrame:
    """Rows per book, side and fillable target over the best ``max_levels`` levels."""
    s = _with_fills(
        with_sorted_sides(books), ["ts", "exchange", "symbol"],
        cap_levels("bids", max_levels), cap_levels("asks", max_levels), targets, "notional",
    )
    return (
        s.select("ts", second_bin("ts").alias("ts_bin"), "exchange", "symbol", F.inline(_fill_rows(targets, -1.0)))
        .filter(F.col("fill_price").isNotNull())
        .select(
            "ts", "ts_bin", "exchange", "symbol", "side",
            F.col("target").alias("order_size"),
            "best_price",
            "fill_price",
            slippage_bps(F.col("fill_price"), F.col("best_price")).alias("slippage"),
        )
    )


def fill_price_quantity(books: DataFrame, quantities: Sequence[float] = BASE_QUANTITIES, depth: int = 5) -> DataFrame:
    """Average price for selling base quantities into the best ``depth`` bid levels."""
    s = with_sorted_sides(books).select(
        "exchange", "symbol", "ts",
        best_price("bids").alias("best_bid"),
        best_size("bids").alias("best_bid_size"),
        fill_prices(cap_levels("bids", depth), quantities, "quantity").alias("_f"),
    )
    rows = F.array(*[F.struct(F.lit(float(q)).alias("base_qty"), F.col(f"_f.f{i}").alias("fill_price")) for i, q in enumerate(quantities)])
    return s.select("exchange", "symbol", "ts", "best_bid", "best_bid_size", F.inline(rows))


LIQUIDITY_COLUMNS = (
    ["ts_bin", "exchange", "symbol", "best_bid", "best_ask", "mid"]
    + [f"bid_{x}" for x in LIQUIDITY_TARGETS]
    + [f"bid_slippage_{x}" for x in LIQUIDITY_TARGETS]
    + [f"ask_{x}" for x in LIQUIDITY_TARGETS]
    + [f"ask_slippage_{x}" for x in LIQUIDITY_TARGETS]
    + ["spread_bps"]
    + [f"spread_{x}_bps" for x in LIQUIDITY_TARGETS]
)


def liquidity_table(sampled: DataFrame) -> DataFrame:
    """Wide row per sampled book: best prices, fills, slippage, spread, round-trip cost."""
    names = list(LIQUIDITY_TARGETS)
    qs = list(LIQUIDITY_TARGETS.values())
    step = sampled.select(
        "ts_bin", "exchange", "symbol",
        best_price("bids").alias("best_bid"),
        best_price("asks").alias("best_ask"),
        fill_prices("bids", qs, "notional").alias("_bf"),
        fill_prices("asks", qs, "notional").alias("_af"),
    ).withColumn("mid", (F.col("best_bid") + F.col("best_ask")) / F.lit(2.0))
    cols: list[Column] = [F.col(c) for c in ("ts_bin", "exchange", "symbol", "best_bid", "best_ask", "mid")]
    cols += [F.col(f"_bf.f{i}").alias(f"bid_{x}") for i, x in enumerate(names)]
    cols += [slippage_bps(F.col(f"_bf.f{i}"), F.col("best_bid")).alias(f"bid_slippage_{x}") for i, x in enumerate(names)]
    cols += [F.col(f"_af.f{i}").alias(f"ask_{x}") for i, x in enumerate(names)]
    cols += [slippage_bps(F.col(f"_af.f{i}"), F.col("best_ask")).alias(f"ask_slippage_{x}") for i, x in enumerate(names)]
    cols += [bps(F.col("best_ask") - F.col("best_bid"), F.col("mid")).alias("spread_bps")]
    cols += [bps(F.col(f"_af.f{i}") - F.col(f"_bf.f{i}"), F.col("mid")).alias(f"spread_{x}_bps") for i, x in enumerate(names)]
    return step.select(*cols)


def newest_books(sampled: DataFrame, symbol: str, n: int) -> DataFrame:
    """The last ``n`` sampled books of one symbol, chosen before anything is computed on them."""
    return sampled.filter(F.col("symbol") == F.lit(symbol)).orderBy(F.col("ts_bin").desc(), F.col("exchange").desc()).limit(int(n))


def liquidity_series(liquidity: DataFrame, symbol: str, n: int = 100, metrics: Sequence[str] = ("bid_slippage_100k", "ask_slippage_100k")) -> DataFrame:
    """Long form of one symbol's last ``n`` liquidity rows, one row per metric."""
    taken = (
        liquidity.filter(F.col("symbol") == F.lit(symbol))
        .orderBy(F.col("ts_bin").desc(), F.col("exchange").desc())
        .limit(int(n))
    )
    return taken.unpivot(["ts_bin", "exchange", "symbol"], list(metrics), "variable", "value")


def recent_slippage(curve: DataFrame, symbol: str, size: float = 100_000.0, n: int = 30) -> DataFrame:
    """Last ``n`` slippage-curve rows per side for one symbol and order size."""
    rows = curve.filter((F.col("symbol") == F.lit(symbol)) & (F.abs(F.col("order_size")) == F.lit(float(size))))
    w = Window.partitionBy("side").orderBy(F.col("ts_bin").desc(), F.col("ts").desc(), F.col("exchange").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def recent_book_bins(books: DataFrame, symbol: str, exchange: str, as_of: dt.datetime | None = None, seconds: float = 20, width: float = 5) -> DataFrame:
    """Counts, newest time and newest sides per bin over the last ``seconds`` of one book.

    Without ``as_of`` the end is the newest book of that symbol and venue,
    attached as a one-row scalar join so the plan needs no collect.
    """
    rows = books.filter((F.col("symbol") == F.lit(symbol)) & (F.col("exchange") == F.lit(exchange)))
    if as_of is None:
        end = rows.agg(F.max("ts").alias("_end"))
        rows = rows.crossJoin(F.broadcast(end))
    else:
        rows = rows.withColumn("_end", F.lit(as_of).cast("timestamp"))
    rows = rows.filter(
        (F.col("ts") >= F.col("_end") - F.expr(f"make_dt_interval(0, 0, 0, {float(seconds)})")) & (F.col("ts") <= F.col("_end"))
    )
    return (
        rows.withColumn("ts_bin", floor_ts("ts", width))
        .groupBy("ts_bin")
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.max("ts").alias("max_ts"),
            F.max_by(F.struct("bid", "ask"), F.col("ts")).alias("r"),
        )
        .select("ts_bin", "cnt", "max_ts", "r.bid", "r.ask")
    )


_DEPTH_SCHEMA = StructType(
    [
        StructField("exchange", StringType()),
        StructField("symbol", StringType()),
        StructField("ts", TimestampType()),
        StructField("side", StringType()),
        StructField("level", IntegerType()),
        StructField("price", DoubleType()),
        StructField("size", DoubleType()),
        StructField("cum_size", DoubleType()),
        StructField("cum_notional", DoubleType()),
    ]
)


def _running_depth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode sorted sides and add running sums per book side, vectorized."""
    for batch in batches:
        for side in ("bid", "ask"):
            prices = batch.column(f"{side}_p")
            sizes = batch.column(f"{side}_s")
            if len(prices) == 0:
                continue
            parent = pc.list_parent_indices(prices).to_numpy()
            if len(parent) == 0:
                continue
            p = pc.list_flatten(prices).to_numpy(zero_copy_only=False)
            s = pc.list_flatten(sizes).to_numpy(zero_copy_only=False)
            offsets = prices.offsets.to_numpy()[:-1]
            frame = pd.DataFrame({"g": parent, "s": s, "n": p * s})
            cums = frame.groupby("g", sort=False)[["s", "n"]].cumsum()
            level = (np.arange(len(parent)) - (offsets[parent] - offsets[0]) + 1).astype("int32")
            idx = pa.array(parent)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("exchange").take(idx),
                    batch.column("symbol").take(idx),
                    batch.column("ts").take(idx),
                    pa.array(np.full(len(parent), side, dtype=object), pa.string()),
                    pa.array(level, pa.int32()),
                    pa.array(p, pa.float64()),
                    pa.array(s, pa.float64()),
                    pa.array(cums["s"].to_numpy(), pa.float64()),
                    pa.array(cums["n"].to_numpy(), pa.float64()),
                ],
                names=_DEPTH_SCHEMA.fieldNames(),
            )


def cumulative_depth(books: DataFrame) -> DataFrame:
    """Running size and notional down each side of every book, level by level.

    Sides are parsed and sorted natively; the running sums are a vectorized
    Arrow step inside each task, so no level row is shuffled.
    """
    s = with_sorted_sides(books).select(
        "exchange", "symbol", "ts",
        F.transform("bids", lambda x: x["price"]).alias("bid_p"),
        F.transform("bids", lambda x: x["size"]).alias("bid_s"),
        F.transform("asks", lambda x: x["price"]).alias("ask_p"),
        F.transform("asks", lambda x: x["size"]).alias("ask_s"),
    )
    return s.mapInArrow(_running_depth, _DEPTH_SCHEMA)


# Worker-side functions travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# DuckDB reference for top of book over the stored books.
TOP_OF_BOOK_SQL = """
WITH s AS (
  SELECT exchange, symbol, ts,
         list_sort(list_filter(list_transform(bid, lambda x: {'price': TRY_CAST(x.price AS DOUBLE), 'size': x.size}),
                               lambda x: x.price IS NOT NULL AND NOT isnan(x.price)), 'DESC') AS bids,
         list_sort(list_filter(list_transform(ask, lambda x: {'price': TRY_CAST(x.price AS DOUBLE), 'size': x.size}),
                               lambda x: x.price IS NOT NULL AND NOT isnan(x.price)), 'ASC') AS asks
  FROM book_snaps)
SELECT exchange, symbol, ts, bids[1].price AS bid, asks[1].price AS ask,
       bids[1].size AS bid_size, asks[1].size AS ask_size,
       (bids[1].price + asks[1].price) / 2 AS mid, asks[1].price - bids[1].price AS spread,
       CASE WHEN (bids[1].price + asks[1].price) / 2 = 0 THEN NULL
            ELSE (asks[1].price - bids[1].price) / ((bids[1].price + asks[1].price) / 2) * 10000 END AS spread_bps
FROM s
"""

# DuckDB reference for the first five levels per side as arrays.
BOOK_LEVELS_SQL = """
WITH s AS (
  SELECT exchange, symbol, ts,
         list_sort(list_filter(list_transform(bid, lambda x: {'price': TRY_CAST(x.price AS DOUBLE), 'size': x.size}),
                               lambda x: x.price IS NOT NULL AND NOT isnan(x.price)), 'DESC')[1:5] AS b,
         list_sort(list_filter(list_transform(ask, lambda x: {'price': TRY_CAST(x.price AS DOUBLE), 'size': x.size}),
                               lambda x: x.price IS NOT NULL AND NOT isnan(x.price)), 'ASC')[1:5] AS a
  FROM book_snaps)
SELECT exchange, symbol, ts, list_transform(b, lambda x: x.price) AS bid_prices, list_transform(b, lambda x: x.size) AS bid_sizes,
       list_transform(a, lambda x: x.price) AS ask_prices, list_transform(a, lambda x: x.size) AS ask_sizes
FROM s
"""


def latest_books(books: DataFrame, as_of: dt.datetime, seconds: float = 15.0) -> DataFrame:
    """Per venue and symbol, the newest book of the last ``seconds`` before ``as_of``."""
    recent = books.filter(F.col("ts") >= F.lit(as_of - dt.timedelta(seconds=seconds)))
    key = F.struct("ts_ns", "kafka_ts", "kafka_partition", "kafka_offset")
    picked = recent.groupBy("exchange", "symbol").agg(F.max_by(F.struct("ts_ns", "ts", "bids", "asks"), key).alias("b"))
    return picked.select(
        "exchange",
        "symbol",
        F.col("b.ts_ns").alias("ts_latest"),
        (F.unix_micros(second_bin(F.col("b.ts"))) * F.lit(1000)).alias("ts_1sec"),
        F.col("b.bids").alias("bids"),
        F.col("b.asks").alias("asks"),
    )


# DuckDB reference pieces: numeric sides of stored books, best level first.
_SORTED_SIDES_SQL = """
SELECT exchange, symbol, ts,
       list_sort(list_filter(list_transform(bid, lambda x: {'price': TRY_CAST(x.price AS DOUBLE), 'size': x.size}),
                             lambda x: x.price IS NOT NULL AND NOT isnan(x.price)), 'DESC') AS bids,
       list_sort(list_filter(list_transform(ask, lambda x: {'price': TRY_CAST(x.price AS DOUBLE), 'size': x.size}),
                             lambda x: x.price IS NOT NULL AND NOT isnan(x.price)), 'ASC') AS asks
FROM book_snaps
"""

_SIDES_SQL = """
SELECT exchange, symbol, ts, 'bid' AS side, bids AS lv FROM (""" + _SORTED_SIDES_SQL + """)
UNION ALL
SELECT exchange, symbol, ts, 'ask' AS side, asks AS lv FROM (""" + _SORTED_SIDES_SQL + """)
"""

# DuckDB reference: two side rows per stored book with parallel arrays.
SIDE_ARRAYS_SQL = """
SELECT ts, exchange, symbol, side, list_transform(lv, lambda x: x.price) AS price, list_transform(lv, lambda x: x.size) AS qty
FROM (""" + _SIDES_SQL + """)
"""

# DuckDB reference: the best 2,000 levels per side.
BOOK_DEPTH_CAP_SQL = """
SELECT exchange, symbol, ts, bids[1:2000] AS bids, asks[1:2000] AS asks FROM (""" + _SORTED_SIDES_SQL + """)
"""

# DuckDB reference: running size and notional per level.
CUMULATIVE_DEPTH_SQL = """
SELECT exchange, symbol, ts, side, level::INT AS level, lv.price AS price, lv.size AS size,
       sum(lv.size) OVER w AS cum_size, sum(lv.price * lv.size) OVER w AS cum_notional
FROM (SELECT exchange, symbol, ts, side, unnest(lv) AS lv, generate_subscripts(lv, 1) AS level, row_number() OVER () AS book
      FROM (""" + _SIDES_SQL + """))
WINDOW w AS (PARTITION BY book ORDER BY level ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _fill_sql(levels: str, targets: list[float], weight: str) -> str:
    w = "y.price * y.size" if weight == "notional" else "y.size"
    values = ", ".join(f"({float(q)!r})" for q in targets)
    return f"""
WITH sides AS (SELECT exchange, symbol, ts, side, {levels} AS lv FROM ({_SIDES_SQL})),
cum AS (SELECT *, list_transform(lv, lambda x, i: list_sum(list_transform(lv[1:i], lambda y: {w}))) AS c FROM sides),
t AS (SELECT * FROM cum, (VALUES {values}) q(target))
SELECT exchange, symbol, ts, side, target, lv[1].price AS best_price,
       CASE WHEN coalesce(c[-1], 0) >= target
            THEN list_sum(list_transform(lv, lambda x, i: x.price * (least(c[i], target) - least(coalesce(c[i - 1], 0), target)))) / target
       END AS fill_price
FROM t
"""


# DuckDB reference: notional-weighted fills for 1k, 10k, 100k and 250k with slippage.
FILL_PRICE_NOTIONAL_SQL = """
SELECT *, (fill_price / best_price - 1) * 10000 AS slippage_bps FROM (""" + _fill_sql("lv", list(LIQUIDITY_TARGETS.values()), "notional") + """)
"""

# DuckDB reference: the slippage curve over the best 200 levels, fillable sizes only.
SLIPPAGE_CURVE_SQL = """
SELECT ts, to_timestamp(0) + to_microseconds(epoch_us(ts) - epoch_us(ts) % 1000000) AS ts_bin, exchange, symbol, side,
       CASE WHEN side = 'bid' THEN -target ELSE target END AS order_size, best_price, fill_price,
       (fill_price / best_price - 1) * 10000 AS slippage
FROM (""" + _fill_sql("lv[1:200]", SLIPPAGE_TARGETS, "notional") + """) WHERE fill_price IS NOT NULL
"""

# DuckDB reference: selling base quantities into the best five bids.
FILL_PRICE_QUANTITY_SQL = """
SELECT exchange, symbol, ts, best_price AS best_bid, best_bid_size, target AS base_qty, fill_price FROM (
  SELECT f.*, s.bids[1].size AS best_bid_size
  FROM (""" + _fill_sql("lv[1:5]", BASE_QUANTITIES, "quantity") + """) f
  JOIN (SELECT DISTINCT exchange, symbol, ts, bids FROM (""" + _SORTED_SIDES_SQL + """)) s USING (exchange, symbol, ts)
  WHERE f.side = 'bid')
"""


# DuckDB reference: last-arrived good book per venue, symbol and second ({good} is the good-books query).
SAMPLED_BOOKS_SQL_TEMPLATE = """
WITH g AS ({good}),
p AS (
  SELECT exchange, symbol, to_timestamp(0) + to_microseconds(epoch_us(ts) - epoch_us(ts) % 1000000) AS ts_bin,
         arg_max({{'ts': ts, 'bids': bids, 'asks': asks}}, (kafka_ts, kafka_partition, kafka_offset)) AS r
  FROM g GROUP BY ALL)
SELECT exchange, symbol, ts_bin, r.ts AS ts, r.bids AS bids, r.asks AS asks FROM p
"""

# DuckDB reference: the depth ladder of sampled books, bid levels negative.
DEPTH_LADDER_SQL_TEMPLATE = """
WITH s AS ({sampled}),
l AS (
  SELECT ts, ts_bin, exchange, symbol, 'bid' AS side, bids[1:5] AS lv, -1 AS sign FROM s
  UNION ALL
  SELECT ts, ts_bin, exchange, symbol, 'ask' AS side, asks[1:5] AS lv, 1 AS sign FROM s)
SELECT ts, ts_bin, exchange, symbol, side, (sign * generate_subscripts(lv, 1))::INT AS level,
       unnest(lv).price AS price, unnest(lv).size AS size
FROM l
"""

# DuckDB reference: the wide liquidity table of sampled books.
LIQUIDITY_SQL_TEMPLATE = """
WITH s AS ({sampled}),
c AS (
  SELECT *,
         list_transform(bids, lambda x, i: list_sum(list_transform(bids[1:i], lambda y: y.price * y.size))) AS cb,
         list_transform(asks, lambda x, i: list_sum(list_transform(asks[1:i], lambda y: y.price * y.size))) AS ca
  FROM s),
f AS (
  SELECT ts_bin, exchange, symbol, bids[1].price AS best_bid, asks[1].price AS best_ask,
         (bids[1].price + asks[1].price) / 2 AS mid,
         {fills}
  FROM c)
SELECT ts_bin, exchange, symbol, best_bid, best_ask, mid,
       {cols}
FROM f
"""


def liquidity_sql(good_books_sql: str) -> str:
    """DuckDB reference for the liquidity table over sampled good books."""
    fills = []
    for side, lv, cum in (("bid", "bids", "cb"), ("ask", "asks", "ca")):
        for x, q in LIQUIDITY_TARGETS.items():
            fills.append(
                f"CASE WHEN coalesce({cum}[-1], 0) >= {q!r} THEN list_sum(list_transform({lv}, lambda x, i: x.price * "
                f"(least({cum}[i], {q!r}) - least(coalesce({cum}[i - 1], 0), {q!r})))) / {q!r} END AS {side}_{x}"
            )
    cols = (
        [f"bid_{x}" for x in LIQUIDITY_TARGETS]
        + [f"(bid_{x} / best_bid - 1) * 10000 AS bid_slippage_{x}" for x in LIQUIDITY_TARGETS]
        + [f"ask_{x}" for x in LIQUIDITY_TARGETS]
        + [f"(ask_{x} / best_ask - 1) * 10000 AS ask_slippage_{x}" for x in LIQUIDITY_TARGETS]
        + ["CASE WHEN mid = 0 THEN NULL ELSE (best_ask - best_bid) / mid * 10000 END AS spread_bps"]
        + [f"CASE WHEN mid = 0 THEN NULL ELSE (ask_{x} - bid_{x}) / mid * 10000 END AS spread_{x}_bps" for x in LIQUIDITY_TARGETS]
    )
    sampled = SAMPLED_BOOKS_SQL_TEMPLATE.format(good=good_books_sql)
    return LIQUIDITY_SQL_TEMPLATE.format(sampled=sampled, fills=",\n         ".join(fills), cols=",\n       ".join(cols))


# DuckDB reference: one-second books with the latest event time (ties: latest arrival).
SECOND_BOOKS_SQL_TEMPLATE = """
WITH g AS ({good})
SELECT exchange, symbol, ts_bin, r.ts AS ts, r.bids AS bids, r.asks AS asks FROM (
  SELECT exchange, symbol, to_timestamp(0) + to_microseconds(epoch_us(ts) - epoch_us(ts) % 1000000) AS ts_bin,
         arg_max({{'ts': ts, 'bids': bids, 'asks': asks}}, (ts_ns, kafka_ts, kafka_partition, kafka_offset)) AS r
  FROM g GROUP BY ALL)
"""

# DuckDB reference: newest book per venue and symbol of the 15 seconds before 03:00.
LATEST_BOOK_SQL_TEMPLATE = """
WITH g AS ({good})
SELECT exchange, symbol, r.ts_ns AS ts_latest, (epoch_us(r.ts) - epoch_us(r.ts) % 1000000) * 1000 AS ts_1sec,
       r.bids AS bids, r.asks AS asks FROM (
  SELECT exchange, symbol, arg_max({{'ts_ns': ts_ns, 'ts': ts, 'bids': bids, 'asks': asks}}, (ts_ns, kafka_ts, kafka_partition, kafka_offset)) AS r
  FROM g WHERE ts >= TIMESTAMPTZ '2026-04-01 02:59:45+00' GROUP BY ALL)
"""

# DuckDB reference: two side rows per good book record, keyed by topic coordinates.
RECORD_SIDE_ARRAYS_SQL_TEMPLATE = """
WITH g AS ({good})
SELECT kafka_partition, kafka_offset, ts, exchange, symbol, 'bid' AS side,
       list_transform(bids, lambda x: x.price) AS price, list_transform(bids, lambda x: x.size) AS qty FROM g
UNION ALL
SELECT kafka_partition, kafka_offset, ts, exchange, symbol, 'ask' AS side,
       list_transform(asks, lambda x: x.price) AS price, list_transform(asks, lambda x: x.size) AS qty FROM g
"""

# DuckDB reference: last-arrived book per symbol and second, venues pooled.
SAMPLED_BY_SYMBOL_SQL_TEMPLATE = """
WITH g AS ({good})
SELECT r.exchange AS exchange, symbol, ts_bin, r.ts AS ts, r.bids AS bids, r.asks AS asks FROM (
  SELECT symbol, to_timestamp(0) + to_microseconds(epoch_us(ts) - epoch_us(ts) % 1000000) AS ts_bin,
         arg_max({{'exchange': exchange, 'ts': ts, 'bids': bids, 'asks': asks}}, (kafka_ts, kafka_partition, kafka_offset)) AS r
  FROM g GROUP BY ALL)
"""

# DuckDB reference: last-arrived book per venue, symbol and UTC second of the day.
SAMPLED_CYCLIC_SQL_TEMPLATE = """
WITH g AS ({good})
SELECT exchange, symbol, to_timestamp(0) + to_microseconds(epoch_us(r.ts) - epoch_us(r.ts) % 1000000) AS ts_bin,
       r.ts AS ts, r.bids AS bids, r.asks AS asks FROM (
  SELECT exchange, symbol, (epoch_us(ts) // 1000000) % 86400 AS sod,
         arg_max({{'ts': ts, 'bids': bids, 'asks': asks}}, (kafka_ts, kafka_partition, kafka_offset)) AS r
  FROM g GROUP BY ALL)
"""


# DuckDB reference: per venue, symbol and second, the stored book with the latest event time.
BOOK_SECONDS_SQL = """
SELECT exchange, symbol, ts_bin, r.ts AS ts, r.bid AS bid, r.ask AS ask FROM (
  SELECT exchange, symbol, to_timestamp(0) + to_microseconds(epoch_us(ts) - epoch_us(ts) % 1000000) AS ts_bin,
         arg_max({'ts': ts, 'bid': bid, 'ask': ask}, ts) AS r
  FROM book_snaps GROUP BY ALL)
"""

# DuckDB reference: five-second bins of one book over the 20 seconds up to its newest snapshot.
RECENT_BOOK_BINS_SQL = """
WITH r AS (SELECT * FROM book_snaps WHERE symbol = 'KOZEL-USD' AND exchange = 'NORVEX'),
e AS (SELECT max(ts) AS e FROM r),
w AS (SELECT r.* FROM r, e WHERE r.ts >= e.e - INTERVAL 20 SECOND AND r.ts <= e.e),
b AS (SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) - epoch_us(ts) % 5000000) AS ts_bin,
             count(*)::BIGINT AS cnt, max(ts) AS max_ts, arg_max({'bid': bid, 'ask': ask}, ts) AS s
      FROM w GROUP BY 1)
SELECT ts_bin, cnt, max_ts, s.bid AS bid, s.ask AS ask FROM b
"""

# DuckDB reference: the newest side per symbol over all venues, one row per level, numbered.
CURRENT_LADDER_SQL = """
WITH s AS (""" + SIDE_ARRAYS_SQL + """),
l AS (SELECT symbol, side, arg_max({'ts': ts, 'exchange': exchange, 'price': price, 'qty': qty}, (ts, exchange)) AS r FROM s GROUP BY ALL),
x AS (SELECT r.ts AS ts, r.exchange AS exchange, symbol, side, unnest(r.price) AS price, unnest(r.qty) AS qty,
             unnest(generate_series(1, len(r.price))) AS level FROM l)
SELECT ts, exchange, symbol, side, level::INT AS level, price, qty,
       (row_number() OVER (ORDER BY ts, symbol, price DESC, side) - 1)::BIGINT AS pos
FROM x
"""

# DuckDB reference: the last 30 slippage-curve rows per side of one symbol at 100k.
RECENT_SLIPPAGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY side ORDER BY ts_bin DESC, ts DESC, exchange DESC) AS rn
  FROM (""" + SLIPPAGE_CURVE_SQL + """) WHERE symbol = 'KOZEL-USD' AND abs(order_size) = 100000)
WHERE rn <= 30
"""


def liquidity_series_sql(good_books_sql: str) -> str:
    """DuckDB reference: long form of one symbol's last 100 liquidity rows."""
    return (
        "WITH l AS (" + liquidity_sql(good_books_sql) + "),\n"
        "t AS (SELECT * FROM l WHERE symbol = 'KOZEL-USD' ORDER BY ts_bin DESC, exchange DESC LIMIT 100)\n"
        "SELECT ts_bin, exchange, symbol, 'bid_slippage_100k' AS variable, bid_slippage_100k AS value FROM t\n"
        "UNION ALL SELECT ts_bin, exchange, symbol, 'ask_slippage_100k', ask_slippage_100k FROM t"
    )
