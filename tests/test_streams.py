"""Streaming jobs equal their batch definitions across file splits and a restart."""

import pytest

from tests.compare import assert_frames_equal
from tests.landing import drop_files, link_tables
from tidemark.operators import books as B
from tidemark.operators import candles as C
from tidemark.operators import stitch as ST
from tidemark.plans import live, topics
from tidemark.sources import wire as W
from tidemark.streaming import books as SB

PARTS = 4


def _run_with_restart(spark, job, src_root, name, order_by, tmp_path):
    landing = str(tmp_path / "landing")
    folder = str(tmp_path / "run")
    link_tables(src_root, landing, ["trade_ticks", "instruments"])
    drop_files(src_root, name, landing, PARTS, order_by, first=2)
    job(spark, landing, folder=folder, max_files=1)
    drop_files(src_root, name, landing, PARTS, order_by, start=2)
    return job(spark, landing, folder=folder, max_files=1)


def _good_trades(spark, root):
    return topics.good_trades(spark, root, keep_arrival=False)


def _good_books(spark, root):
    return W.good_books(topics.read_table(spark, root, "book_wire"))


TRADE_CASES = {
    "trade_stream_ingest": (live.trade_stream_ingest, lambda s, r: _good_trades(s, r)),
    "trade_candle_fanout": (
        live.trade_candle_fanout,
        lambda s, r: C.finish_minute(C.candle_partials(_good_trades(s, r), C.TOPIC_ORDER, 60.0, "sell")),
    ),
    "live_candles_stream": (live.live_candles_stream, lambda s, r: C.candles(_good_trades(s, r), "1 minute", C.TOPIC_ORDER)),
}

BOOK_CASES = {
    "book_stream_ingest": (live.book_stream_ingest, lambda s, r: _good_books(s, r)),
    "book_second_fanout": (live.book_second_fanout, lambda s, r: SB.merge_second_books(SB.second_book_partials(topics.good_books(s, r)))),
    "live_book_sampler": (live.live_book_sampler, lambda s, r: topics.book_sampler(s, r)),
    "live_liquidity_table": (live.live_liquidity_table, lambda s, r: topics.liquidity_table(s, r)),
    "live_side_arrays": (
        live.live_side_arrays,
        lambda s, r: B.side_arrays(topics.good_books(s, r), keep=("kafka_partition", "kafka_offset")),
    ),
}


@pytest.mark.parametrize("name", sorted(TRADE_CASES))
def test_trade_stream_equals_batch(spark, sf001, tmp_path, name):
    job, batch = TRADE_CASES[name]
    got = _run_with_restart(spark, job, sf001, "trade_wire", "kafka_ts", tmp_path)
    assert_frames_equal(got, batch(spark, sf001))


@pytest.mark.parametrize("name", sorted(BOOK_CASES))
def test_book_stream_equals_batch(spark, sf001, tmp_path, name):
    job, batch = BOOK_CASES[name]
    got = _run_with_restart(spark, job, sf001, "book_wire", "kafka_ts", tmp_path)
    assert_frames_equal(got, batch(spark, sf001))


def test_quarantine_and_history_partition_the_topic(spark, sf001):
    wire = topics.read_table(spark, sf001, "trade_wire")
    good = {(r.kafka_partition, r.kafka_offset) for r in _good_trades(spark, sf001).collect()}
    bad = {(r.kafka_partition, r.kafka_offset) for r in topics.trade_wire_quarantine(spark, sf001).collect()}
    allk = {(r.kafka_partition, r.kafka_offset) for r in wire.select(*W.TOPIC_KEY).distinct().collect()}
    assert not good & bad
    assert good | bad == allk


def test_ring_keeps_last_arrivals_and_logs_changes(spark, sf001, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "run")
    drop_files(sf001, "trade_wire", landing, PARTS, "kafka_ts", first=2)
    live.ring_change_feed(spark, landing, folder=folder, max_files=1, n=20)
    drop_files(sf001, "trade_wire", landing, PARTS, "kafka_ts", start=2)
    changes = live.ring_change_feed(spark, landing, folder=folder, max_files=1, n=20)
    ring = live.live_trade_ring(spark, landing, folder=folder, max_files=1, n=20)
    want = ST.live_ring(topics.good_trades(spark, sf001), 20).select(*ring.columns)
    assert_frames_equal(ring, want)
    key = ["kafka_partition", "kafka_offset"]
    added = changes.filter("change = 'added'").select(*key)
    removed = changes.filter("change = 'removed'").select(*key)
    assert added.count() == topics.good_trades(spark, sf001).count()
    assert added.exceptAll(removed).orderBy(*key).collect() == ring.select(*key).orderBy(*key).collect()
    assert removed.count() > 0


def test_live_stitch_equals_batch_stitch(spark, sf001, tmp_path):
    got = _run_with_restart(spark, live.live_trade_stitch, sf001, "trade_wire", "kafka_ts", tmp_path)
    assert_frames_equal(got, topics.trade_history_stitch(spark, sf001))


def test_live_tick_counts_count_the_stitched_rows(spark, sf001, tmp_path):
    got = _run_with_restart(spark, live.live_tick_counts, sf001, "trade_wire", "kafka_ts", tmp_path)
    want = topics.trade_history_stitch(spark, sf001).groupBy("symbol", "exchange").count().withColumnRenamed("count", "num_ticks")
    assert_frames_equal(got, want)


def test_refreshed_recent_ticks_are_the_newest_of_one_symbol(spark, sf001, tmp_path):
    got = _run_with_restart(spark, live.refreshed_recent_ticks, sf001, "trade_wire", "kafka_ts", tmp_path)
    good = topics.good_trades(spark, sf001).filter("symbol = 'KOZEL-USD'")
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    taken = good.orderBy(F.desc("ts_ns"), F.desc("kafka_partition"), F.desc("kafka_offset")).limit(1000)
    w = Window.orderBy("ts_ns", "kafka_partition", "kafka_offset")
    want = taken.withColumn("pos", (F.row_number().over(w) - 1).cast("long")).select(*got.columns)
    assert_frames_equal(got, want)


def test_published_bins_stream_equals_binned_totals(spark, sf001, tmp_path):
    got = _run_with_restart(spark, live.live_published_bins, sf001, "trade_wire", "kafka_ts", tmp_path)
    assert_frames_equal(got, topics.binned_totals(spark, sf001))


def test_published_bins_hold_back_the_last_bin_until_idle(spark, sf001, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "run")
    drop_files(sf001, "trade_wire", landing, 1, "kafka_ts")
    held = live.live_published_bins(spark, landing, folder=folder, max_files=1, final=False)
    every = topics.binned_totals(spark, sf001)
    assert held.count() < every.count()
    assert_frames_equal(live.live_published_bins(spark, landing, folder=folder, max_files=1), every)


def test_asof_stream_equals_batch_asof(spark, sf001, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "run")
    drop_files(sf001, "trade_wire", landing, 2, "kafka_ts", first=1)
    drop_files(sf001, "book_wire", landing, 2, "kafka_ts", first=1)
    live.live_asof_stream(spark, landing, folder=folder, max_files=1)
    drop_files(sf001, "trade_wire", landing, 2, "kafka_ts", start=1)
    drop_files(sf001, "book_wire", landing, 2, "kafka_ts", start=1)
    got = live.live_asof_stream(spark, landing, folder=folder, max_files=1)
    assert_frames_equal(got, topics.trade_book_asof(spark, sf001))


def test_refreshed_ticks_keep_refreshing_while_idle(spark, sf001, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "run")
    drop_files(sf001, "trade_wire", landing, 1, "kafka_ts")
    out = live.refreshed_recent_ticks(spark, landing, folder=folder, live_seconds=6)
    versions = [p.name for p in (tmp_path / "run" / "recent").iterdir() if p.name.startswith("batch_id=")]
    assert len(versions) >= 3
    assert out.count() == min(1000, topics.good_trades(spark, sf001).filter("symbol = 'KOZEL-USD'").count())
