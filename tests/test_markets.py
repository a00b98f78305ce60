"""Cross-venue views, list-form books, CSV exports and rewritten histories, on rows made up here and on the tables."""

import csv
import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tidemark.operators import markets as M
from tidemark.plans import books, history, stores, topics
from tidemark.schemas import BOOK_LISTS, BOOK_SNAPS, TRADE_CSV, TRADE_TICKS
from tidemark.sources import wire as W
from tidemark.sources.csv_lines import csv_fields, infer_types
from tidemark.storage import versions as V

UTC = dt.timezone.utc
START = dt.datetime(2026, 4, 1, 0, 59, 58, tzinfo=UTC)

CASES = {
    "consolidated_quotes": (books.consolidated_quotes, M.CONSOLIDATED_QUOTES_SQL),
    "trade_cost_report": (books.trade_cost_report, M.TRADE_COSTS_SQL),
    "return_correlations": (history.return_correlations, M.RETURN_CORRELATIONS_SQL),
    "history_backfill": (stores.history_backfill, V.REPAIR_SQL_TEMPLATE.format(good=W.GOOD_TRADES_SQL)),
    "history_compaction": (stores.history_compaction, V.COMPACTION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck(sf001), sql)


def _after(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def _book(exchange: str, seconds: float, bid: str | None, ask: str | None, symbol: str = "AA-USD") -> tuple:
    side = lambda price: [(price, 1.0)] if price else []
    return exchange, symbol, _after(seconds), 0, side(bid), side(ask)


def _trade(seconds: float, side: str, price: float, size: float = 1.0, symbol: str = "AA-USD") -> tuple:
    return symbol, _after(seconds), int(_after(seconds).timestamp()) * 10**9, "X", side, size, price, 1, 1


def test_quotes_across_venues_and_the_hour(spark):
    rows = [
        _book("X", 0, "10", "12"), _book("Y", 0.5, "11", "11.5"), _book("Y", 0.5, "11", "11.5"),
        # In the next hour: X has aged out after 60 seconds, Y by half a second not yet.
        _book("Z", 60.2, "11", None),
        _book("Z", 200, "no number", None),
    ]
    got = {r.ts_bin.astimezone(UTC): r for r in M.consolidated_quotes(spark.createDataFrame(rows, BOOK_SNAPS)).collect()}
    assert set(got) == {_after(0), _after(60), _after(200)}
    first, later, last = got[_after(0)], got[_after(60)], got[_after(200)]
    assert (first.bid, first.bid_exchange, first.ask, first.ask_exchange, first.num_venues) == (11, "Y", 11.5, "Y", 2)
    assert math.isclose(first.spread_bps, 0.5 / 11.25 * 10_000) and first.crossed is False
    assert (later.bid, later.bid_exchange, later.ask, later.num_venues) == (11, "Z", None, 1)
    assert (last.bid, last.ask, last.num_venues, last.crossed) == (None, None, 1, None)


def test_costs_split_into_impact_and_realized(spark):
    quotes = spark.createDataFrame([_book("X", 0, "99", "101"), _book("Y", 30, "101", "103")], BOOK_SNAPS)
    trades = [_trade(-5, "buy", 100.0), _trade(1, "buy", 101.0, 2.0), _trade(1, "", 500.0), _trade(1, "buy", 7.0, symbol="BB-USD")]
    got = {r.symbol: r for r in M.trade_costs(spark.createDataFrame(trades, TRADE_TICKS), quotes).collect()}
    a, b = got["AA-USD"], got["BB-USD"]
    assert (a.num_trades, a.num_quoted, a.notional) == (2, 1, 202.0)
    # Mid 100 at the trade, 102 a minute later.
    assert [round(x, 6) for x in (a.effective_bps, a.impact_bps, a.realized_bps)] == [100, 200, -100]
    assert (b.num_trades, b.num_quoted, b.notional, b.effective_bps) == (1, 0, 0, None)


def test_correlation_needs_neighbouring_candles_and_change(spark):
    prices = {"AA": [1, 2, 2, 6], "BB": [1, 3, 3, 15], "CC": [5, 5, 5, 5], "DD": [1, 0, 2, 4]}
    rows = [_trade(300 * i, "buy", float(p), symbol=s) for s, ps in prices.items() for i, p in enumerate(ps)]
    got = {(r.symbol_a, r.symbol_b): r for r in M.return_correlations(spark.createDataFrame(rows, TRADE_TICKS)).collect()}
    assert set(got) == {("AA", "BB"), ("AA", "CC"), ("BB", "CC")}
    # Returns 1, 0, 2 and 2, 0, 4.
    assert got["AA", "BB"].num_obs == 3 and math.isclose(got["AA", "BB"].correlation, 1.0)
    assert got["AA", "CC"].correlation is None


def _sides(value: str | None) -> list[tuple]:
    """The rows that a list-form message gives, by Python's JSON reader."""
    try:
        m = json.loads(value)
        sides = [[(float(x["price"]), float(x["qty"])) for x in m[name]] for name in ("bids", "asks")]
        return [(m["symbol"], s, [p for p, _ in x], [q for _, q in x]) for s, x in zip(("bid", "ask"), sides)]
    except (TypeError, ValueError, KeyError):
        return []


def test_list_form_books(spark, sf001):
    lists = spark.read.parquet(f"{sf001}/book_lists.parquet")
    want = [row for r in lists.collect() for row in _sides(r.value)]
    got = [(r.symbol, r.side, r.price, r.qty) for r in topics.book_list_form(spark, sf001).collect()]
    assert sorted(got) == sorted(want) and got


def test_list_form_rejects_odd_messages(spark):
    # Made-up messages, most of them broken on purpose.
    good = '{"symbol":"A","bids":[{"price":"2","qty":1},{"price":3.5,"qty":"1e-2"}],"asks":[]}'
    bad = [
        None, "", "[]", good + "x", good.replace('"A"', "7"), good.replace("[]", "null"), good.replace("[]", "[1]"),
        good.replace("[]", "[null]"), good.replace("[]", '[{"price":1}]'), good.replace("3.5", "true"), good.replace('"2"', '"two"'),
    ]
    rows = spark.createDataFrame([(i, START, v) for i, v in enumerate([good, *bad])], BOOK_LISTS)
    got = [(r.side, r.price, r.qty) for r in W.list_form_sides(rows).collect()]
    assert got == [("bid", [2.0, 3.5], [1.0, 0.01]), ("ask", [], [])]


def test_csv_export_equals_pythons_reader(spark, sf001):
    lines = [r.line for r in spark.read.parquet(f"{sf001}/trade_csv.parquet").orderBy("line_id").collect()]
    names, *rows = csv.reader(x for x in lines if x)
    rows = [(r + [""])[: len(names)] for r in rows if r != names]
    texts = [names.index(c) for c in ("symbol", "exchange", "side", "note")]
    got = topics.trade_csv_scan(spark, sf001)
    assert dict(got.dtypes)["ts"] == "timestamp" and got.filter("ts IS NULL OR price IS NULL").isEmpty()
    key = lambda row: tuple(x or "" for x in row)
    assert sorted(key((r.symbol, r.exchange, r.side, r.note)) for r in got.collect()) == sorted(key(r[i] for i in texts) for r in rows)
    assert math.isclose(got.agg(F.sum("price")).first()[0], sum(float(r[names.index("price")]) for r in rows))


def test_csv_types_come_from_the_values(spark):
    lines = ["id,n,x,at,code,none", "", '1,"a ""b"", c",1,2026-04-01T00:00:00Z,007,', "2, d ,2.5,2026-04-01T00:00:00.5Z,8", "id,n,x,at,code,none", '3,"",,,9,']
    fields = csv_fields(spark.createDataFrame(list(enumerate(lines)), TRADE_CSV))
    typed = infer_types(fields, text=["code"])
    assert dict(typed.dtypes) == {"id": "bigint", "n": "string", "x": "double", "at": "timestamp", "code": "string", "none": "string"}
    rows = typed.orderBy("id").collect()
    assert [r.n for r in rows] == ['a "b", c', " d ", None] and rows[0].code == "007"
    assert csv_fields(spark.createDataFrame([], TRADE_CSV)).columns == []


def test_repair_keeps_every_trade_once(spark):
    stored = spark.createDataFrame([_trade(1, "buy", 5.0), _trade(1, "buy", 5.0), _trade(2, "", 6.0)], TRADE_TICKS)
    arrived = spark.createDataFrame([_trade(2, None, 6.0), _trade(3, "sell", 7.0)], TRADE_TICKS).withColumn("kafka_offset", F.lit(0).cast("bigint"))
    once = V.repaired(stored, arrived)
    want = [(5.0, "buy", 1), (6.0, "", 1), (7.0, "sell", 0)]
    for rows in (once, V.repaired(once, arrived)):
        assert sorted((r.price, r.side, r.kafka_offset) for r in rows.collect()) == want


def test_unfinished_rewrite_is_not_read_and_files_get_fewer(spark, tmp_path):
    store = f"{tmp_path}/trades"
    trades = spark.createDataFrame([_trade(i, "buy", float(i), symbol=f"S{i % 7}") for i in range(200)], TRADE_TICKS)
    trades.withColumn("yyyymm", F.lit(202604)).repartition(8).write.partitionBy("yyyymm").parquet(f"{store}/version=0")
    before = V.read_newest(spark, store, TRADE_TICKS)
    V.compact(spark, store, TRADE_TICKS)
    # A later version whose write was cut off has rows but no success marker.
    trades.limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/version=2")
    after = V.read_newest(spark, store, TRADE_TICKS)
    assert len(after.inputFiles()) < len(before.inputFiles())
    assert sorted(after.collect()) == sorted(before.collect())
    for path in after.inputFiles():
        order = [(r.symbol, r.ts) for r in spark.read.parquet(path).collect()]
        assert order == sorted(order)
