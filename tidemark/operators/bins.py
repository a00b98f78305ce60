"""Five-second trade bins and publish-when-complete."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timebins import floor_ts

ARRIVAL = ("kafka_ts", "kafka_partition", "kafka_offset")


def binned_totals(trades: DataFrame, width: float = 5.0) -> DataFrame:
    """Last trade time and total size per bin, all symbols and venues pooled."""
    return (
        trades.withColumn("ts_bin", floor_ts("ts", width))
        .groupBy("ts_bin")
        .agg(F.max("ts").alias("ts_last"), F.sum("size").alias("total_size"))
    )


def published_bins(trades: DataFrame, as_of: dt.datetime, width: float = 5.0, idle_seconds: float = 5.0) -> DataFrame:
    """Bins that are complete at ``as_of``.

    A bin is complete when a newer bin has arrived (``ts_bin < last_bin``,
    ``last_bin`` being the bin of the last record to arrive) or the feed has
    been idle: ``last_bin < as_of - idle_seconds``.
    """
    arrived = trades.filter(F.col("kafka_ts") <= F.lit(as_of))
    last = arrived.agg(
        F.max_by(F.col("ts"), F.struct(*[F.col(c) for c in ARRIVAL])).alias("_last_ts")
    ).select(floor_ts("_last_ts", width).alias("last_bin"))
    bins = binned_totals(arrived, width)
    limit = as_of - dt.timedelta(seconds=idle_seconds)
    return (
        bins.crossJoin(F.broadcast(last))
        .filter((F.col("ts_bin") < F.col("last_bin")) | (F.col("last_bin") < F.lit(limit)))
        .select("ts_bin", "ts_last", "total_size", "last_bin", F.lit(as_of).cast("timestamp").alias("as_of"))
    )


# DuckDB reference: five-second bins over the good trades of the topic.
BINNED_TOTALS_SQL_TEMPLATE = """
WITH g AS ({good})
SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) - epoch_us(ts) % 5000000) AS ts_bin,
       max(ts) AS ts_last, sum(size) AS total_size
FROM g GROUP BY 1
"""

# DuckDB reference: bins complete at 03:00 ({good} is the good-trades query).
PUBLISHED_BINS_SQL_TEMPLATE = """
WITH g AS (SELECT * FROM ({good}) WHERE kafka_ts <= TIMESTAMPTZ '2026-04-01 03:00:00+00'),
b AS (SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) - epoch_us(ts) % 5000000) AS ts_bin,
             max(ts) AS ts_last, sum(size) AS total_size FROM g GROUP BY 1),
l AS (SELECT to_timestamp(0) + to_microseconds(epoch_us(t) - epoch_us(t) % 5000000) AS last_bin
      FROM (SELECT arg_max(ts, (kafka_ts, kafka_partition, kafka_offset)) AS t FROM g))
SELECT ts_bin, ts_last, total_size, last_bin, TIMESTAMPTZ '2026-04-01 03:00:00+00' AS as_of
FROM b, l
WHERE ts_bin < last_bin OR last_bin < TIMESTAMPTZ '2026-04-01 02:59:55+00'
"""
