"""Keyed ring of the last N arrivals per symbol, its change feed, and views on it.

Each micro-batch keeps at most N new records per symbol (a WindowGroupLimit
that runs before the shuffle, so a hot symbol sends at most N rows per
input partition), merges them with the previous ring version and keeps the
newest N per symbol again. Records that enter are logged as 'added',
records pushed out as 'removed'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tidemark.functions.timebins import time_window
from tidemark.operators import stitch as ST
from tidemark.operators.positions import top_n_per_key
from tidemark.schemas import INGESTED_TRADE
from tidemark.sources import wire as W
from tidemark.streaming.sinks import VersionedTable, read_append, write_batch

RING_COLUMNS = [
    "symbol", "ts", "ts_ns", "exchange", "side", "size", "price", "trade_id",
    "kafka_partition", "kafka_offset", "kafka_ts",
]
RING_SCHEMA = StructType(
    [INGESTED_TRADE[c] for c in RING_COLUMNS if c != "kafka_ts"][:10]
    + [StructField("kafka_ts", TimestampType())]
)
CHANGE_SCHEMA = StructType(list(RING_SCHEMA.fields) + [StructField("change", StringType())])
ARRIVAL = ("kafka_ts", "kafka_partition", "kafka_offset")


def _arrival_desc() -> list:
    return [F.col(c).desc() for c in ARRIVAL]


class TradeRing:
    """Ring state, change log and derived tables of one run folder."""

    def __init__(self, spark: SparkSession, folder: str, n: int = 5_000):
        self.spark = spark
        self.folder = folder
        self.n = n
        self.state = VersionedTable(spark, f"{folder}/ring", RING_SCHEMA)
        self.changes_path = f"{folder}/changes"

    def apply(self, good: DataFrame, batch_id: int) -> DataFrame:
        """Fold one batch of good trades into the ring; returns the new ring version."""
        new = top_n_per_key(good.select(*RING_COLUMNS), ["symbol"], _arrival_desc(), self.n, "_r").drop("_r")
        prev = self.state.version(before=batch_id)
        merged = top_n_per_key(prev.unionByName(new), ["symbol"], _arrival_desc(), self.n, "_r").drop("_r")
        merged = merged.persist()
        self.state.write(merged, batch_id)
        ring = self.state.version()
        key = W.TOPIC_KEY
        added = good.select(*RING_COLUMNS).withColumn("change", F.lit("added"))
        gone = prev.unionByName(good.select(*RING_COLUMNS)).join(ring.select(*key), key, "left_anti")
        removed = gone.withColumn("change", F.lit("removed"))
        write_batch(added.unionByName(removed), self.changes_path, batch_id)
        merged.unpersist()
        return ring

    def ring(self) -> DataFrame:
        return self.state.version()

    def changes(self) -> DataFrame:
        return read_append(self.spark, self.changes_path, CHANGE_SCHEMA)


def stitched(history_window: DataFrame, ring: DataFrame) -> DataFrame:
    """Backfilled history before the ring's least ts, plus the ring (is_db 0)."""
    cutoff = ring.agg(F.min("ts").alias("_cutoff"))
    hist = (
        history_window.crossJoin(F.broadcast(cutoff))
        .filter(F.col("_cutoff").isNull() | (F.col("ts") < F.col("_cutoff")))
        .select(*ST.STITCH_COLUMNS[:-1], F.lit(1).cast("long").alias("is_db"))
    )
    live = ring.select(*ST.STITCH_COLUMNS[:-1], F.lit(0).cast("long").alias("is_db"))
    return hist.unionByName(live)


def backfill(history: DataFrame, as_of: dt.datetime, minutes: float = 60) -> DataFrame:
    """History rows of the trailing window, read once when the stream starts."""
    return time_window(history, as_of - dt.timedelta(minutes=minutes))


# DuckDB reference: the final ring, the last 5,000 arrivals per symbol of the good trades.
RING_SQL_TEMPLATE = """
WITH g AS ({good})
SELECT symbol, ts, ts_ns, exchange, side, size, price, trade_id, kafka_partition, kafka_offset, kafka_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM g) WHERE rn <= 5000
"""

# DuckDB reference: tick counts of the stitched table.
STITCH_COUNTS_SQL_TEMPLATE = """
SELECT symbol, exchange, count(*)::BIGINT AS num_ticks FROM ({stitch}) GROUP BY ALL
"""

# DuckDB reference: the trade snapshot frozen at 02:40 arrival time.
FREEZE_SQL_TEMPLATE = """
SELECT symbol, ts, ts_ns, exchange, side, size, price, trade_id, kafka_partition, kafka_offset
FROM ({good}) WHERE kafka_ts <= TIMESTAMPTZ '2026-04-01 02:40:00+00'
"""

# DuckDB reference: one-minute report candles over the good trades in topic order.
LIVE_CANDLES_SQL_TEMPLATE = """
WITH g AS ({good})
SELECT symbol,
       date_trunc('minute', ts) AS candle_st,
       arg_min(price, (ts_ns, kafka_partition, kafka_offset)) AS openp,
       max(price) AS highp,
       min(price) AS lowp,
       arg_max(price, (ts_ns, kafka_partition, kafka_offset)) AS closep,
       CASE WHEN sum(size) = 0 THEN NULL ELSE sum(price * size) / sum(size) END AS vwap,
       CASE WHEN arg_min(price, (ts_ns, kafka_partition, kafka_offset)) = 0 THEN NULL
            ELSE arg_max(price, (ts_ns, kafka_partition, kafka_offset)) / arg_min(price, (ts_ns, kafka_partition, kafka_offset)) - 1 END AS ret_o2c,
       sum(size) AS volume,
       sum(CASE WHEN side = 'buy' THEN size ELSE 0.0 END) AS volume_buys,
       sum(CASE WHEN side = 'buy' THEN 0.0 ELSE size END) AS volume_sells,
       count(*)::BIGINT AS num_ticks,
       CASE WHEN min(price) > 0 AND max(price) > 0
            THEN pow(ln(max(price) / min(price)), 2) / (4 * ln(2)) * 10000 END AS vola_pk_bps
FROM g GROUP BY ALL
"""

# DuckDB reference: mergeable one-minute candles over the good trades in topic order.
MINUTE_CANDLES_SQL_TEMPLATE = """
WITH g AS ({good})
SELECT symbol,
       date_trunc('minute', ts) AS ts_bin,
       arg_min(price, (ts_ns, kafka_partition, kafka_offset)) AS openp,
       max(price) AS highp,
       min(price) AS lowp,
       arg_max(price, (ts_ns, kafka_partition, kafka_offset)) AS closep,
       CASE WHEN sum(size) = 0 THEN NULL ELSE sum(price * size) / sum(size) END AS vwap,
       sum(size) AS volume,
       sum(CASE WHEN side = 'buy' THEN size ELSE 0.0 END) AS volume_buys,
       sum(CASE WHEN side = 'sell' THEN size ELSE 0.0 END) AS volume_sells,
       min(ts) AS ts_first,
       max(ts) AS ts_last
FROM g GROUP BY ALL
"""

# DuckDB reference: one symbol's 1,000 newest good trades, oldest first.
RECENT_TICKS_SQL_TEMPLATE = """
WITH g AS ({good}),
t AS (SELECT * FROM g WHERE symbol = 'KOZEL-USD' ORDER BY ts_ns DESC, kafka_partition DESC, kafka_offset DESC LIMIT 1000)
SELECT symbol, ts, exchange, side, size, price, trade_id, kafka_partition, kafka_offset,
       (row_number() OVER (ORDER BY ts_ns, kafka_partition, kafka_offset) - 1)::BIGINT AS pos
FROM t
"""

# DuckDB reference: every good record 'added', and 'removed' for those not in the final ring.
CHANGE_FEED_SQL_TEMPLATE = """
WITH g AS ({good}),
c AS (SELECT symbol, ts, ts_ns, exchange, side, size, price, trade_id, kafka_partition, kafka_offset, kafka_ts FROM g),
r AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM c) WHERE rn <= 5000)
SELECT *, 'added' AS change FROM c
UNION ALL
SELECT *, 'removed' AS change FROM c WHERE (kafka_partition, kafka_offset) NOT IN (SELECT (kafka_partition, kafka_offset) FROM r)
"""

# DuckDB reference: latest trade per symbol of the stitched table (live first, else history).
LAST_TRADE_SQL_TEMPLATE = """
WITH g AS ({good}),
ring AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM g) WHERE rn <= 5000),
cut AS (SELECT min(ts) AS c FROM ring),
hist AS (SELECT t.* FROM trade_ticks t, cut WHERE t.ts >= TIMESTAMPTZ '2026-04-01 02:00:00+00' AND (c IS NULL OR t.ts < c)),
live_last AS (SELECT symbol, arg_max({{'ts': ts, 'exchange': exchange, 'side': side, 'size': size, 'price': price, 'trade_id': trade_id}},
                                     (kafka_ts, kafka_partition, kafka_offset)) AS r, 0::BIGINT AS is_db
              FROM ring GROUP BY symbol),
hist_last AS (SELECT symbol, arg_max({{'ts': ts, 'exchange': exchange, 'side': side, 'size': size, 'price': price, 'trade_id': trade_id}},
                                     (ts, trade_id)) AS r, 1::BIGINT AS is_db
              FROM hist WHERE symbol NOT IN (SELECT symbol FROM live_last) GROUP BY symbol),
b AS (SELECT * FROM live_last UNION ALL SELECT * FROM hist_last)
SELECT symbol, r.ts AS ts, r.exchange AS exchange, r.side AS side, r.size AS size, r.price AS price, r.trade_id AS trade_id,
       is_db, (row_number() OVER (ORDER BY symbol) - 1)::BIGINT AS pos
FROM b
"""
