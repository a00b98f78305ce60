"""History-plus-live trade table meeting at the earliest live trade."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timebins import time_window
from tidemark.operators.positions import top_n_per_key

STITCH_COLUMNS = ["symbol", "ts", "exchange", "side", "size", "price", "trade_id", "is_db"]
ARRIVAL = ("kafka_ts", "kafka_partition", "kafka_offset")


def live_ring(live: DataFrame, n: int = 5_000) -> DataFrame:
    """Per symbol, the ``n`` records that arrived last (arrival order, not event time)."""
    return top_n_per_key(live, ["symbol"], [F.col(c).desc() for c in ARRIVAL], n, "_arrival_rank").drop("_arrival_rank")


def stitch(history: DataFrame, ring: DataFrame, as_of: dt.datetime, minutes: float = 60) -> DataFrame:
    """History rows in ``[as_of - minutes, cutoff)`` (is_db 1) plus the ring (is_db 0).

    ``cutoff`` is the least ts of the ring, attached as a one-row broadcast
    table; with an empty ring the history is kept from ``as_of - minutes`` on.
    """
    lo = as_of - dt.timedelta(minutes=minutes)
    cutoff = ring.agg(F.min("ts").alias("_cutoff"))
    hist = (
        time_window(history, lo)
        .crossJoin(F.broadcast(cutoff))
        .filter(F.col("_cutoff").isNull() | (F.col("ts") < F.col("_cutoff")))
        .select(*STITCH_COLUMNS[:-1], F.lit(1).cast("long").alias("is_db"))
    )
    live = ring.select(*STITCH_COLUMNS[:-1], F.lit(0).cast("long").alias("is_db"))
    return hist.unionByName(live)


# DuckDB reference: trailing hour of history before the ring's earliest trade, plus the ring.
STITCH_SQL_TEMPLATE = """
WITH g AS ({good}),
ring AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM g) WHERE rn <= 5000),
cut AS (SELECT min(ts) AS c FROM ring)
SELECT symbol, ts, exchange, side, size, price, trade_id, 1::BIGINT AS is_db
FROM trade_ticks, cut
WHERE ts >= TIMESTAMPTZ '2026-04-01 02:00:00+00' AND (c IS NULL OR ts < c)
UNION ALL
SELECT symbol, ts, exchange, side, size, price, trade_id, 0::BIGINT AS is_db FROM ring
"""
