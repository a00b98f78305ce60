"""Physical plan checks: native book analytics, partitioned windows, pushdown and pruning."""

import re

from pyspark.sql import functions as F

import pytest

from tidemark.plans import books, history, topics

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [books.top_of_book, books.fill_price_notional, books.slippage_curve, books.book_levels,
     books.fill_price_quantity, topics.liquidity_table, topics.depth_ladder, books.trade_quote_asof],
)
def test_book_analytics_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_asof_join_has_no_nested_loop_or_cartesian(spark, sf001):
    plan = _plan(books.trade_quote_asof(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [books.trade_quote_asof, history.trade_row_numbers, history.last_trades_per_symbol])
def test_windows_over_trades_are_partitioned(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(spec.strip() for spec in windows), windows


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _formatted(history.trade_filter(spark, sf001))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    for part in ("EqualTo(symbol,KOZEL-USD)", "In(exchange, [KALDERA,NORVEX])", "GreaterThanOrEqual(price,61000.0)", "LessThanOrEqual(price,61500.0)"):
        assert part in pushed
    candles = _formatted(history.candles(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", candles).group(1)
    assert "exchange" not in schema and "kafka_offset" in schema


def test_candles_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(history.candles(spark, sf001))
    assert plan.count("partial_") >= 1 and plan.count("Exchange") == 1


def test_time_window_prunes_month_partitions(spark, tmp_path):
    import datetime as dt

    from tidemark.functions.timebins import time_window

    utc = dt.timezone.utc
    rows = [(dt.datetime(2026, m, 15, tzinfo=utc), 1.0) for m in (1, 2, 3, 4)]
    df = spark.createDataFrame(rows, "ts timestamp, size double").withColumn("yyyymm", (F.year("ts") * 100 + F.month("ts")).cast("int"))
    path = str(tmp_path / "hist")
    df.write.partitionBy("yyyymm").parquet(path)
    hist = spark.read.parquet(path)
    picked = time_window(hist, dt.datetime(2026, 3, 1, tzinfo=utc), dt.datetime(2026, 4, 30, tzinfo=utc))
    assert picked.count() == 2
    assert re.search(r"PartitionFilters: \[yyyymm#\d+ IN \(202603,202604\)\]", _formatted(picked))


def test_user_function_helpers(spark):
    import pandas as pd

    from tidemark.functions.user import per_key, per_key_pair, vectorized

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "k string, v double")
    double = vectorized(lambda s: s * 2, "double")
    assert sorted(r[0] for r in df.select(double("v")).collect()) == [2.0, 6.0, 10.0]
    means = per_key(df, ["k"], lambda p: pd.DataFrame({"k": [p.k.iloc[0]], "m": [p.v.mean()]}), "k string, m double")
    assert sorted(map(tuple, means.collect())) == [("a", 2.0), ("b", 5.0)]
    pairs = per_key_pair(df, df, ["k"], lambda l, r: pd.DataFrame({"n": [len(l) * len(r)]}), "n long")
    assert sorted(r.n for r in pairs.collect()) == [1, 4]


def test_per_key_top_n_limits_before_the_shuffle(spark, sf001):
    plan = _formatted(history.last_trades_per_symbol(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2, plan
    assert "Partial" in plan[plan.index("WindowGroupLimit"):]
