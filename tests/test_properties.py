"""Properties on generated rows: merges of any split, monotone slippage, as-of keeps rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_frames_equal
from tidemark.functions.books import fill_prices
from tidemark.operators import candles as C
from tidemark.operators.asof import asof_join
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.schemas import TRADE_TICKS as _TICKS

TRADE_TICKS = StructType(list(_TICKS.fields))

T0 = dt.datetime(2026, 4, 1, 0, 0, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

trade_rows = st.lists(
    st.tuples(
        st.integers(0, 600),  # second
        st.sampled_from([0.0, 1.0, 2.5, 100.0, 99.75]),  # price
        st.sampled_from([0.0, 0.5, 1.0, 4.0]),  # size
        st.sampled_from(["buy", "sell", "", None]),
        st.integers(0, 3),  # trade id (repeats on purpose)
        st.integers(0, 2),  # split label
    ),
    min_size=1,
    max_size=40,
)


def _frame(spark, rows, with_label: bool = False):
    out = []
    for i, (sec, price, size, side, tid, label) in enumerate(rows):
        ts = T0 + dt.timedelta(seconds=sec)
        out.append(("S", ts, sec * 1_000_000_000, "V", side, size, price, tid, i) + ((label,) if with_label else ()))
    schema = StructType(list(TRADE_TICKS.fields) + [StructField("lab", IntegerType())]) if with_label else TRADE_TICKS
    return spark.createDataFrame(out, schema)


@SETTINGS
@given(rows=trade_rows)
def test_minute_partials_merge_for_any_split(spark, rows):
    t = _frame(spark, rows, with_label=True)
    parts = None
    for lab in range(3):
        p = C.candle_partials(t.filter(F.col("lab") == lab), C.HISTORY_ORDER, 60.0, "sell")
        parts = p if parts is None else parts.unionByName(p)
    merged = C.finish_minute(C.merge_candle_partials(parts))
    assert_frames_equal(merged, C.minute_candles(t.drop("lab")))


@SETTINGS
@given(rows=trade_rows)
def test_candle_bounds(spark, rows):
    for c in C.candles(_frame(spark, rows), "5 minutes").collect():
        assert c.lowp <= c.openp <= c.highp and c.lowp <= c.closep <= c.highp
        assert abs(c.volume_buys + c.volume_sells - c.volume) < 1e-9


levels = st.lists(st.tuples(st.integers(1, 400), st.integers(1, 50)), min_size=1, max_size=30, unique_by=lambda x: x[0])


@SETTINGS
@given(lv=levels)
def test_slippage_never_falls_with_size(spark, lv):
    asks = sorted((p / 4.0, float(s)) for p, s in lv)
    total = sum(p * s for p, s in asks)
    targets = sorted({total * f for f in (0.01, 0.1, 0.3, 0.6, 1.0)})
    df = spark.createDataFrame([(asks,)], "a array<struct<price:double,size:double>>")
    f = df.select(fill_prices("a", targets, "notional").alias("f")).first().f
    fills = [getattr(f, f"f{i}") for i in range(len(targets))]
    assert all(x is not None for x in fills)
    assert all(b >= a - 1e-9 for a, b in zip(fills, fills[1:]))
    assert fills[0] >= asks[0][0] - 1e-9


@SETTINGS
@given(
    trades=st.lists(st.tuples(st.sampled_from("AB"), st.integers(0, 500)), min_size=1, max_size=30),
    quotes=st.lists(st.tuples(st.sampled_from("AB"), st.integers(0, 500), st.integers(0, 5)), max_size=30),
)
def test_asof_keeps_every_trade_and_matches_brute_force(spark, trades, quotes):
    tdf = spark.createDataFrame([(s, T0 + dt.timedelta(seconds=x), i) for i, (s, x) in enumerate(trades)], "symbol string, ts timestamp, id int")
    qdf = spark.createDataFrame(
        [(s, T0 + dt.timedelta(seconds=x), k, j) for j, (s, x, k) in enumerate(quotes)],
        "symbol string, ts timestamp, k int, j int",
    )
    got = {r.id: r.q for r in asof_join(tdf, qdf, ["symbol"], F.struct("ts", "k", "j"), "ts", ["k", "j"], 60).collect()}
    assert len(got) == len(trades)
    for i, (s, x) in enumerate(trades):
        cands = [(qx, k, j) for j, (qs, qx, k) in enumerate(quotes) if qs == s and qx <= x]
        best = max(cands) if cands else None
        assert (None if got[i] is None else got[i].j) == (None if best is None else best[2])


def test_repartitioning_changes_nothing(spark, sf001):
    from tidemark.sources.tables import read_table

    t = read_table(spark, sf001, "trade_ticks")
    assert_frames_equal(C.candles(t.repartition(7, "exchange")), C.candles(t.coalesce(1)))
