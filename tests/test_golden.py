"""Golden values and edge cases on small hand-built rows."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tests import feed_model as M
from tidemark.functions.books import fill_prices
from tidemark.operators import books as B
from tidemark.operators import candles as C
from tidemark.operators import feed as FD
from tidemark.operators import stitch as ST
from tidemark.operators.asof import asof_join
from tidemark.schemas import BOOK_SNAPS, FEED_MSGS, TOPIC, TRADE_TICKS
from tidemark.sources import wire as W
from tidemark.sources.feed import parse_feed

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 4, 1, 2, 0, 0, tzinfo=UTC)

# A made-up bid side worth 5,000 at 50, 20,000 at 40 and 80,000 at 20.
THREE_BIDS = [("50", 100.0), ("40", 500.0), ("20", 4000.0)]


def _book(spark, bid, ask, ts=T0, exchange="NORVEX", symbol="KOZEL-USD"):
    ns = int(ts.timestamp() * 1_000_000) * 1000
    return spark.createDataFrame([(exchange, symbol, ts, ns, bid, ask)], BOOK_SNAPS)


def test_three_level_bid_fills(spark):
    targets = [4_000.0, 10_000.0, 100_000.0, 105_001.0]
    rows = B.fill_price_notional(_book(spark, THREE_BIDS, []), targets).filter("side = 'bid'").orderBy("target").collect()
    # Prices weighted by the amount spent: half at 50 and half at 40; then 5 % at 50, 20 % at 40, 75 % at 20.
    assert [r.fill_price for r in rows] == [pytest.approx(50.0), pytest.approx(45.0), pytest.approx(25.5), None]


def test_two_level_book_notional_and_quantity(spark):
    asks = [("100", 5.0), ("125", 8.0)]
    rows = {r.target: r for r in B.fill_price_notional(_book(spark, [], asks), [1000.0, 1500.0, 1501.0]).filter("side = 'ask'").collect()}
    assert rows[1000.0].fill_price == pytest.approx(112.5)
    assert rows[1000.0].slippage_bps == pytest.approx(1250.0)
    assert rows[1500.0].fill_price == pytest.approx(116.666667, abs=1e-6)
    assert rows[1501.0].fill_price is None
    side = spark.createDataFrame([([(100.0, 5.0), (125.0, 8.0)],)], "l array<struct<price:double,size:double>>")
    q = side.select(fill_prices("l", [5.0, 10.0, 20.0], "quantity").alias("f")).first().f
    assert (q.f0, q.f1, q.f2) == (100.0, 112.5, None)


def test_bid_side_empty_gives_null_quote_and_numeric_sort(spark):
    book = _book(spark, [], [("100", 1.0), ("9.5", 2.0), ("10", 3.0), ("abc", 4.0)])
    r = B.top_of_book(book).first()
    assert r.bid is None and r.bid_size is None and r.mid is None and r.spread_bps is None
    assert r.ask == 9.5 and r.ask_size == 2.0
    lv = B.book_levels(book).first()
    assert lv.ask_prices == [9.5, 10.0, 100.0] and lv.bid_prices == []


def test_crossed_book_is_kept(spark):
    r = B.top_of_book(_book(spark, [("101", 1.0)], [("100", 1.0)])).first()
    assert r.spread == -1.0 and r.spread_bps < 0


def test_slippage_curve_drops_unfillable_and_negates_bids(spark):
    curve = B.slippage_curve(_book(spark, THREE_BIDS, [("43", 10_000.0)])).collect()
    bids = sorted((r.order_size, r.slippage) for r in curve if r.side == "bid")
    assert [o for o, _ in bids] == [-100_000.0, -10_000.0]
    asks = [r for r in curve if r.side == "ask"]
    assert {r.order_size for r in asks} == {10_000.0, 100_000.0, 150_000.0, 250_000.0}
    assert all(r.slippage == pytest.approx(0.0) for r in asks)


def _trades(spark, rows):
    out = []
    for i, (second, price, size, side, trade_id, offset) in enumerate(rows):
        ts = T0 + dt.timedelta(seconds=second)
        out.append(("KOZEL-USD", ts, int(ts.timestamp() * 1e6) * 1000, "NORVEX", side, size, price, trade_id, offset))
    return spark.createDataFrame(out, TRADE_TICKS)


def test_one_candle_golden(spark):
    t = _trades(spark, [(1, 100.0, 1.0, "buy", 1, 1), (2, 110.0, 2.0, "sell", 2, 2), (3, 90.0, 1.0, "unknown", 3, 3), (4, 105.0, 4.0, "buy", 4, 4)])
    c = C.candles(t, "5 minutes").first()
    assert (c.openp, c.highp, c.lowp, c.closep) == (100.0, 110.0, 90.0, 105.0)
    assert c.vwap == pytest.approx(103.75) and c.ret_o2c == pytest.approx(0.05)
    assert (c.volume, c.volume_buys, c.volume_sells, c.num_ticks) == (8.0, 5.0, 3.0, 4)
    assert c.vola_pk_bps == pytest.approx(145.238735, abs=1e-6)
    m = C.minute_candles(t).first()
    assert m.volume_sells == 2.0


def test_candle_ties_zero_size_and_zero_price(spark):
    # equal times: trade_id then kafka_offset decide; a zero price and zero sizes give NULL ratios
    t = _trades(spark, [(0, 5.0, 0.0, "", 7, 1), (0, 0.0, 0.0, "buy", 7, 2), (0, 9.0, 0.0, "sell", 3, 9)])
    c = C.candles(t, "1 minute").first()
    assert c.openp == 9.0 and c.closep == 0.0
    assert c.vwap is None and c.vola_pk_bps is None
    assert c.ret_o2c == pytest.approx(-1.0)


def test_trade_on_bin_edge_starts_the_next_bin(spark):
    t = _trades(spark, [(299, 1.0, 1.0, "buy", 1, 1), (300, 2.0, 1.0, "buy", 2, 2)])
    starts = sorted(r.candle_st for r in C.candles(t, "5 minutes").collect())
    assert len(starts) == 2 and (starts[1] - starts[0]).total_seconds() == 300


def test_asof_edges_with_empty_buckets(spark):
    trades = spark.createDataFrame(
        [("A", T0 + dt.timedelta(seconds=s), i) for i, s in enumerate([0, 10, 130, 400])] + [("B", T0, 9)],
        "symbol string, ts timestamp, id int",
    )
    quotes = spark.createDataFrame(
        [("A", T0 + dt.timedelta(seconds=s), q, k) for s, q, k in [(10, 1.0, 0), (10, 2.0, 1), (20, 3.0, 0), (390, 4.0, 0)]],
        "symbol string, ts timestamp, q double, k int",
    )
    j = asof_join(trades, quotes, ["symbol"], F.struct("ts", "q"), "ts", ["k"], bucket_seconds=60)
    got = {r.id: (r.q.q if r.q is not None else None) for r in j.collect()}
    # 0: no earlier quote; 10: same instant, tie-break k; 130: seeded across an empty bucket; B: no quotes
    assert got == {0: None, 1: 2.0, 2: 3.0, 3: 4.0, 9: None}


def test_stitch_seam_and_empty_live(spark):
    as_of = T0 + dt.timedelta(hours=1)
    hist = _trades(spark, [(0, 1.0, 1.0, "buy", 1, 1), (1800, 2.0, 1.0, "buy", 2, 2), (3000, 3.0, 1.0, "buy", 3, 3)])
    live = _trades(spark, [(1800, 9.0, 1.0, "sell", 8, 8)]).withColumn("kafka_ts", F.col("ts")).withColumn(
        "kafka_partition", F.lit(0)
    )
    rows = ST.stitch(hist, ST.live_ring(live, 10), as_of).collect()
    assert sorted((r.price, r.is_db) for r in rows) == [(1.0, 1), (9.0, 0)]
    empty = live.limit(0)
    rows = ST.stitch(hist, ST.live_ring(empty, 10), as_of).collect()
    assert sorted(r.price for r in rows) == [1.0, 2.0, 3.0]


def _wire(spark, values):
    return spark.createDataFrame([(0, i, T0, v) for i, v in enumerate(values)], TOPIC)


def test_trade_decode_rules(spark):
    base = {"exchange": "NORVEX", "symbol": "KOZEL-USD", "side": "buy", "price": 1.5, "ts": 1775008800000000999, "receipt_ts": 1, "size": 2}
    values = [
        json.dumps({**base, "trade_id": "42"}),
        json.dumps({**base, "trade_id": 43}),
        json.dumps({**base, "trade_id": "T-1"}),
        json.dumps({k: v for k, v in base.items() if k != "side"}),
        json.dumps({**base, "price": "1.5"}),
        json.dumps({**base, "ts": 1.5}),
        json.dumps({**base, "type": None}),
        json.dumps({**base, "exchange": 7}),
        json.dumps(base)[:30],
        "",
        "\x00\x01junk",
    ]
    d = {r.kafka_offset: r for r in W.decode_trades(_wire(spark, values)).collect()}
    assert [d[i].reason for i in range(len(values))] == [None, None, None, None, "bad_field", "bad_field", None, "bad_field", "malformed", "malformed", "malformed"]
    assert (d[0].trade_id, d[1].trade_id, d[2].trade_id) == (42, 43, None)
    assert d[3].side is None and d[0].size == 2.0
    assert d[0].ts_ns == 1775008800000000999
    assert d[0].ts.replace(tzinfo=None) == dt.datetime(2026, 4, 1, 2, 0, 0, 0)
    assert d[0].yyyymm == 202604


def test_book_decode_rules(spark):
    base = {"exchange": "NORVEX", "symbol": "KOZEL-USD", "ts": 1775008800000000000, "receipt_ts": 1}
    values = [
        json.dumps({**base, "bid": {"9.9999": 1, "10.0001": 2, "10": 3}, "ask": {}}),
        json.dumps({**base, "bid": None, "ask": {}}),
        json.dumps({**base, "ask": {}}),
        json.dumps({**base, "bid": {"x": 1}, "ask": {}}),
        json.dumps({**base, "bid": {"1": "2"}, "ask": {}}),
        json.dumps({**base, "bid": {}, "ask": {}})[:-3],
    ]
    d = {r.kafka_offset: r for r in W.decode_books(_wire(spark, values)).collect()}
    assert [d[i].reason for i in range(len(values))] == [None, "bad_field", "bad_field", "bad_field", "bad_field", "malformed"]
    assert [lv.price for lv in d[0].bids] == [10.0001, 10.0, 9.9999] and d[0].asks == []


def _feed(spark, messages):
    rows = [(i, T0 + dt.timedelta(milliseconds=300 * i), 1, src, v) for i, (src, v) in enumerate(messages)]
    return spark.createDataFrame(rows, FEED_MSGS), [
        {"recv_id": r[0], "receipt_ts": r[1], "source": r[3], "value": r[4]} for r in rows
    ]


def test_l2_edge_cases_match_the_model(spark):
    # made-up feed messages for one product
    p = "ZED-USD"
    msgs = [
        ("ws", json.dumps({"type": "l2update", "product_id": p, "changes": [["buy", "5", "1"]]})),
        ("ws", json.dumps({"type": "snapshot", "product_id": p, "bids": [["10", "1"], ["9.5", "2"]], "asks": [["11", "1"]]})),
        ("ws", json.dumps({"type": "l2update", "product_id": p, "changes": [["buy", "8", "0"], ["sell", "12", "-1"]]})),
        ("ws", json.dumps({"type": "l2update", "product_id": p, "changes": [["buy", "10.50", "3"], ["buy", "10.5", "4"]]})),
        ("ws", json.dumps({"type": "l2update", "product_id": p, "changes": [["buy", "10", "0"]]})),
        ("ws", json.dumps({"type": "snapshot", "product_id": p, "bids": [["7", "1"]], "asks": []})),
        ("ws", '{"type":"l2update","product_id":"ZED-USD","chan'),
        ("ws", json.dumps({"type": "l2update", "product_id": p, "changes": [["sell", "8", "2"]]})),
    ]
    df, rows = _feed(spark, msgs)
    got = {
        (r.product_id, int(r.ts_bin.replace(tzinfo=UTC).timestamp() * 1_000_000), r.side, r.level, r.price, r.size)
        for r in FD.l2_book_rebuild(parse_feed(df)).collect()
    }
    assert got == M.l2_books(rows)
    assert len(got) > 0


def test_l3_edge_cases_match_the_model(spark):
    # made-up full-channel messages: fills, unknown orders, a repeated sequence, a gap and a fresh REST book
    p = "ZED-USD"
    rest = f"rest:/products/{p}/book?level=3"
    msgs = [
        (rest, json.dumps({"sequence": 10, "bids": [["10", "1.5", "a"]], "asks": [["11", "2", "b"]]})),
        ("ws", json.dumps({"type": "open", "product_id": p, "sequence": 11, "order_id": "c", "side": "buy", "price": "9", "remaining_size": "1"})),
        ("ws", json.dumps({"type": "match", "product_id": p, "sequence": 12, "maker_order_id": "a", "taker_order_id": "x", "size": "0.5", "price": "10", "side": "buy"})),
        ("ws", json.dumps({"type": "match", "product_id": p, "sequence": 12, "maker_order_id": "a", "taker_order_id": "x", "size": "0.5", "price": "10", "side": "buy"})),
        ("ws", json.dumps({"type": "change", "product_id": p, "sequence": 13, "order_id": "b", "new_size": "1", "price": "11"})),
        ("ws", json.dumps({"type": "change", "product_id": p, "sequence": 14, "order_id": "zz", "new_size": "1", "price": "11"})),
        ("ws", json.dumps({"type": "done", "product_id": p, "sequence": 15, "order_id": "c"})),
        ("ws", json.dumps({"type": "match", "product_id": p, "sequence": 16, "maker_order_id": "a", "taker_order_id": "y", "size": "1", "price": "10", "side": "buy"})),
    ]
    df, rows = _feed(spark, msgs)
    got = {(r.product_id, r.order_id, r.side, r.price, r.size) for r in FD.l3_book_rebuild(FD.with_sequence_status(parse_feed(df))).collect()}
    assert got == M.l3_orders(rows) == {(p, "b", "ask", 11.0, 1.0), (p, "c", "bid", 9.0, 1.0)}
    gap = msgs + [("ws", json.dumps({"type": "open", "product_id": p, "sequence": 30, "order_id": "d", "side": "buy", "price": "8", "remaining_size": "1"}))]
    df, rows = _feed(spark, gap)
    got = {(r.product_id, r.order_id) for r in FD.l3_book_rebuild(FD.with_sequence_status(parse_feed(df))).collect()}
    assert got == set() == {(a, b) for a, b, *_ in M.l3_orders(rows)}


def test_parkinson_formula():
    assert C.FOUR_LN2 == pytest.approx(4 * math.log(2))


def test_liquidity_series_keeps_null_metrics(spark):
    liq = spark.createDataFrame(
        [(T0, "NORVEX", "KOZEL-USD", None, 1.5), (T0, "OSTRAVA", "KOZEL-USD", 2.0, None), (T0, "NORVEX", "OTHER", 9.0, 9.0)],
        "ts_bin timestamp, exchange string, symbol string, bid_slippage_100k double, ask_slippage_100k double",
    )
    rows = B.liquidity_series(liq, "KOZEL-USD", 100).collect()
    assert len(rows) == 4
    assert sorted((r.exchange, r.variable, r.value) for r in rows if r.value is None) == [
        ("NORVEX", "bid_slippage_100k", None), ("OSTRAVA", "ask_slippage_100k", None)
    ]


def test_instrument_lookup_fails_on_repeated_product(spark):
    from tidemark.operators.trades import trade_instrument_lookup
    from tidemark.schemas import INSTRUMENTS

    trades = _trades(spark, [(0, 1.0, 1.0, "buy", 1, 1)])
    inst = spark.createDataFrame(
        [("KOZEL-USD", "KOZEL", "USD", "0.01", "1", "online", "x", T0), ("KOZEL-USD", "KOZEL", "USD", "0.1", "1", "online", "y", T0)],
        INSTRUMENTS,
    )
    with pytest.raises(Exception, match="repeated product_id"):
        trade_instrument_lookup(trades, inst).collect()
    ok = trade_instrument_lookup(trades, inst.limit(1)).collect()
    assert len(ok) == 1 and ok[0].status == "online"


def test_feed_trade_times_are_exact(spark):
    # made-up execution messages: one with a time, one without (falls back to receipt time)
    p = "ZED-USD"
    rest = f"rest:/products/{p}/book?level=3"
    msgs = [
        (rest, json.dumps({"sequence": 1, "bids": [], "asks": []})),
        ("ws", json.dumps({"type": "match", "product_id": p, "sequence": 2, "trade_id": 5, "maker_order_id": "m", "taker_order_id": "t",
                           "side": "buy", "size": "0.10000000", "price": "101.50", "time": "2026-04-01T02:00:01.123456Z"})),
        ("ws", json.dumps({"type": "match", "product_id": p, "sequence": 3, "trade_id": 6, "maker_order_id": "m", "taker_order_id": "t",
                           "side": "sell", "size": "1", "price": "101", "time": ""})),
    ]
    df, rows = _feed(spark, msgs)
    got = {r.trade_id: r for r in FD.feed_trades(FD.with_sequence_status(parse_feed(df)), "NORVEX").collect()}
    assert got[5].ts.replace(tzinfo=None) == dt.datetime(2026, 4, 1, 2, 0, 1, 123456)
    assert got[5].side == "sell" and got[5].size == 0.1 and got[5].price == 101.5
    assert got[6].ts.replace(tzinfo=None) == rows[2]["receipt_ts"].replace(tzinfo=None)
    assert got[6].side == "buy"


def test_sequence_check_types_and_untyped_messages(spark):
    # made-up sequenced messages, one without a type field
    p = "ZED-USD"
    msgs = [
        (f"rest:/products/{p}/book?level=3", json.dumps({"sequence": 5, "bids": [], "asks": []})),
        ("ws", json.dumps({"product_id": p, "sequence": 6})),
        ("ws", json.dumps({"type": "open", "product_id": p, "sequence": 6})),
        ("ws", json.dumps({"type": "open", "product_id": p, "sequence": 9})),
        ("ws", json.dumps({"type": "open", "product_id": p, "sequence": 10})),
    ]
    df, _rows = _feed(spark, msgs)
    got = [(r.type, r.status) for r in FD.sequence_check(parse_feed(df)).orderBy("recv_id").collect()]
    assert got == [(None, "snapshot"), (None, "ok"), ("open", "stale"), ("open", "gap"), ("open", "before_snapshot")]
