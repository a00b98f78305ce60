"""Store-backed jobs: retention purge, partition replacement and the growing-folder scan."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import stores as jobs
from tidemark.plans import defaults as D
from tidemark.schemas import TRADE_TICKS
from tidemark.sources import wire as W
from tidemark.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_purge_keeps_exactly_the_young_books(spark, sf001):
    got = jobs.book_retention_purge(spark, sf001)
    cutoff = D.AS_OF - dt.timedelta(hours=1)
    want = read_table(spark, sf001, "book_snaps").filter(F.col("ts") > F.lit(cutoff))
    assert got.count() == want.count()
    assert _rows(got.select("exchange", "symbol", "ts", "ts_ns")) == _rows(want.select("exchange", "symbol", "ts", "ts_ns"))


def test_partition_replace_touches_only_batch_symbols(spark, sf001):
    got = jobs.symbol_partition_replace(spark, sf001)
    ticks = read_table(spark, sf001, "trade_ticks")
    batch = W.good_trades(read_table(spark, sf001, "trade_wire")).filter(F.col("symbol").isin(D.WATCHED_SYMBOLS))
    in_batch = [r.symbol for r in batch.select("symbol").distinct().collect()]
    want = ticks.filter(~F.col("symbol").isin(in_batch)).unionByName(batch.select(*TRADE_TICKS.fieldNames()))
    assert _rows(got) == _rows(want)


def test_growing_scan_reads_one_symbol(spark, sf001):
    got = jobs.growing_history_scan(spark, sf001)
    want = read_table(spark, sf001, "trade_ticks").filter(F.col("symbol") == D.FOCUS_SYMBOL)
    assert _rows(got) == _rows(want)
