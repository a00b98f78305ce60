"""How late topic records arrive, and what a watermark would cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.positions import running

ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]


def watermark_losses(records: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Records of each ``topic`` and ``exchange`` that a stream would drop at each watermark delay in seconds.

    A record is as late as its ``ts`` lies behind the greatest one that arrived
    before it, whatever its venue. That running maximum is split by arrival time,
    so a topic is never ordered in one task.
    """
    timed = records.select("topic", "exchange", *ARRIVAL, F.unix_micros("ts").alias("at"))
    ahead = running(timed, ["topic"], ARRIVAL, F.col("at"), F.floor(F.unix_seconds("kafka_ts") / 10), "max", False, "ahead")
    late = ahead.withColumn("late", F.greatest(F.col("ahead") - F.col("at"), F.lit(0)))
    lost = F.array(*(F.struct(
        F.lit(int(delay)).cast("bigint").alias("delay_s"), F.count_if(F.col("late") > int(delay) * 1_000_000).alias("num_lost")
    ) for delay in delays))
    counted = late.groupBy("topic", "exchange").agg(F.count(F.lit(1)).alias("num_records"), lost.alias("lost"), (F.max("late") / 1e6).alias("max_lateness_s"))
    return counted.select("*", F.inline("lost")).select(
        "topic", "exchange", "delay_s", "num_records", "num_lost", (F.col("num_lost") / F.col("num_records")).alias("share_lost"), "max_lateness_s"
    )


# DuckDB reference over the good trades and books of both topics.
WATERMARK_LOSSES_SQL_TEMPLATE = """
WITH r AS (
  SELECT 'trades' AS topic, exchange, ts, kafka_ts, kafka_partition, kafka_offset FROM ({good})
  UNION ALL SELECT 'orderbooks', exchange, ts, kafka_ts, kafka_partition, kafka_offset FROM ({good_books})),
l AS (SELECT *, greatest(coalesce(max(epoch_us(ts)) OVER (
        PARTITION BY topic ORDER BY kafka_ts, kafka_partition, kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
      ) - epoch_us(ts), 0), 0) AS late FROM r)
SELECT topic, exchange, delay_s::BIGINT AS delay_s, count(*) AS num_records, count(*) FILTER (late > delay_s * 1000000) AS num_lost,
       count(*) FILTER (late > delay_s * 1000000) / count(*) AS share_lost, max(late) / 1e6 AS max_lateness_s
FROM l CROSS JOIN (SELECT unnest([10, 60, 300, 900]) AS delay_s) GROUP BY ALL
"""
