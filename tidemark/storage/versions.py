"""A trade history that is rewritten as a whole: repair and compaction.

Every rewrite goes to a new ``version=<n>`` folder. Readers take the newest
version whose write finished, so they see the history as it was before or
after, and a run stopped midway leaves the version before it in force. Older
versions are kept; remove them once no reader needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.functions.timebins import ts_from_ns, yyyymm
from tidemark.storage.history import finished, partitions

MONTH = "yyyymm"
TRADE = ["symbol", "exchange", "ts_ns", "side", "size", "price", "trade_id"]


def newest_version(spark: SparkSession, store: str) -> int | None:
    """Number of the newest version whose write finished."""
    found = [int(v) for v in partitions(spark, store, "version") if finished(spark, f"{store}/version={v}")]
    return max(found, default=None)


def read_newest(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """All rows of the history in force, with their month."""
    full = StructType([*schema.fields, StructField(MONTH, IntegerType())])
    return spark.read.schema(full).parquet(f"{store}/version={newest_version(spark, store)}")


def write_next(rows: DataFrame, store: str) -> None:
    """Write ``rows`` as the next version: partitioned by month, few files, each sorted by symbol and time.

    Ranges of (month, symbol, time) go to one task each, so a busy month or
    symbol is split; adaptive execution joins small ranges into files of its
    advisory size.
    """
    newest = newest_version(rows.sparkSession, store)
    order = [MONTH, "symbol", "ts"]
    dealt = rows.withColumn(MONTH, yyyymm("ts")).repartitionByRange(*order).sortWithinPartitions(*order)
    target = f"{store}/version={0 if newest is None else newest + 1}"
    dealt.write.mode("overwrite").partitionBy(MONTH).parquet(target)


def compact(spark: SparkSession, store: str, schema: StructType) -> None:
    """Rewrite the history into fewer, larger, sorted files; no row changes."""
    write_next(read_newest(spark, store, schema).drop(MONTH), store)


def repaired(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Stored trades plus those that only ``arrived`` holds, each distinct trade once.

    Missing fields of arrived trades get the store's defaults first (``''`` and
    0). A trade keeps its least stored offset, or its least topic offset if it
    was not stored.
    """
    defaults = {"side": F.coalesce("side", F.lit("")), "trade_id": F.coalesce("trade_id", F.lit(0))}
    old = stored.select(*TRADE, F.col("kafka_offset").alias("old"), F.lit(None).cast("bigint").alias("new"))
    new = arrived.withColumns(defaults).select(*TRADE, F.lit(None).cast("bigint").alias("old"), F.col("kafka_offset").alias("new"))
    once = old.unionByName(new).groupBy(*TRADE).agg(F.coalesce(F.min("old"), F.min("new")).alias("kafka_offset"))
    return once.withColumn("ts", ts_from_ns("ts_ns")).select(*stored.columns)


# DuckDB reference: the history after the repair ({good} is the good-trades query).
REPAIR_SQL_TEMPLATE = """
WITH u AS (
  SELECT symbol, exchange, ts_ns, side, size, price, trade_id, kafka_offset AS old, NULL AS new FROM trade_ticks
  UNION ALL
  SELECT symbol, exchange, ts_ns, coalesce(side, ''), size, price, coalesce(trade_id, 0), NULL, kafka_offset FROM ({good}))
SELECT symbol, to_timestamp(0) + to_microseconds(ts_ns // 1000) AS ts, ts_ns, exchange, side, size, price, trade_id,
       coalesce(min(old), min(new)) AS kafka_offset
FROM u GROUP BY symbol, exchange, ts_ns, side, size, price, trade_id
"""

# DuckDB reference: the compacted history holds the stored rows and their month.
COMPACTION_SQL = "SELECT *, CAST(year(ts) * 100 + month(ts) AS INTEGER) AS yyyymm FROM trade_ticks"
