"""Partitioned Parquet history: write layouts and the jobs that maintain them.

Only Spark writes change the folders here: a partition is replaced with a
dynamic partition overwrite, and an expired partition is overwritten with
the rows it keeps (none, when all expired). Nothing is deleted by path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.timebins import second_of_day, utc_date

HOUR = "hour"
CUTOFF = "cutoff"
DONE = "_REPLACED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{column}="):
            out.append(name.split("=", 1)[1])
    return sorted(out)


def hour_key(ts_col: str = "ts"):
    """Hour partition value ``yyyyMMddHH`` (UTC) of an instant."""
    day = utc_date(ts_col)
    hour = F.floor(second_of_day(ts_col) / 3600)
    return (F.year(day) * 1_000_000 + F.month(day) * 10_000 + F.day(day) * 100 + hour).cast("string")


def append_hourly(books: DataFrame, path: str, sort_by: Sequence[str] = ("symbol", "exchange", "ts")) -> None:
    """Append books to a store partitioned by UTC hour, sorted within each partition."""
    out = books.withColumn(HOUR, hour_key("ts"))
    out.sortWithinPartitions(HOUR, *sort_by).write.mode("append").partitionBy(HOUR).parquet(path)


def read_hourly(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an hourly store without its partition column."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).drop(HOUR)


def _marked(spark: SparkSession, folder: str, name: str) -> bool:
    fs, p = _fs(spark, f"{folder}/{name}")
    return fs.exists(p)


def finished(spark: SparkSession, folder: str) -> bool:
    """Whether the Spark write into ``folder`` was completed."""
    return _marked(spark, folder, "_SUCCESS")


def _replace_hour(spark: SparkSession, stage: str, part: str, schema: StructType) -> None:
    spark.read.schema(schema).parquet(stage).write.mode("overwrite").parquet(part)
    fs, done = _fs(spark, f"{stage}/{DONE}")
    fs.create(done, True).close()


def purge_expired(spark: SparkSession, path: str, schema: StructType, as_of: dt.datetime, ttl: dt.timedelta,
                  staging: str) -> list[str]:
    """Remove rows with ``ts + ttl <= as_of`` from an hourly store; returns the rewritten hours.

    Hours that end at or before the cutoff are overwritten with no rows; the
    hour holding the cutoff is rewritten with its younger rows. These are first
    staged in ``staging``; a run that finds a staged hour whose rewrite never
    finished completes it, so pass the same folder every time. Hours without
    expired rows are not touched, so a second run with the same ``as_of`` does
    nothing.
    """
    cutoff = as_of - ttl
    for earlier in partitions(spark, staging, CUTOFF):
        folder = f"{staging}/{CUTOFF}={earlier}"
        for hour in partitions(spark, folder, HOUR):
            if _marked(spark, f"{folder}/{HOUR}={hour}", "_SUCCESS") and not _marked(spark, f"{folder}/{HOUR}={hour}", DONE):
                _replace_hour(spark, f"{folder}/{HOUR}={hour}", f"{path}/{HOUR}={hour}", schema)
    rewritten = []
    for hour in partitions(spark, path, HOUR):
        start = dt.datetime.strptime(hour, "%Y%m%d%H").replace(tzinfo=dt.timezone.utc)
        if start > cutoff:
            continue
        part = f"{path}/{HOUR}={hour}"
        rows = spark.read.schema(schema).parquet(part)
        expired = rows.filter(F.col("ts") <= F.lit(cutoff)).limit(1).count()
        if not expired:
            continue
        kept = rows.filter(F.col("ts") > F.lit(cutoff))
        stage = f"{staging}/{CUTOFF}={cutoff:%Y%m%d%H%M%S%f}/{HOUR}={hour}"
        kept.write.mode("overwrite").parquet(stage)
        _replace_hour(spark, stage, part, schema)
        rewritten.append(hour)
    return rewritten


def replace_partitions(batch: DataFrame, path: str, column: str) -> None:
    """Replace exactly the ``column`` partitions present in ``batch``; others stay as they are."""
    (
        batch.sortWithinPartitions(column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a partitioned folder with columns in the given order."""
    return spark.read.parquet(path).select(*columns)


def freeze(history: DataFrame, cutoff: dt.datetime, path: str, arrival: str = "kafka_ts") -> DataFrame:
    """Write the rows that had arrived by ``cutoff`` as a static table and read it back."""
    snap = history.filter(F.col(arrival) <= F.lit(cutoff)).drop(arrival)
    snap.write.mode("overwrite").parquet(path)
    return history.sparkSession.read.parquet(path)


def follow_partition(spark: SparkSession, path: str, column: str, value: str, schema: StructType,
                     max_files: int | None = None) -> DataFrame:
    """Stream one ``column=value`` partition of a growing folder; other partitions are never listed."""
    data_schema = StructType([f for f in schema.fields if f.name != column])
    reader = spark.readStream.schema(data_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    stream = reader.parquet(f"{path}/{column}={_escape(value)}")
    return stream.withColumn(column, F.lit(value)).select(*schema.fieldNames())


def _escape(value: str) -> str:
    """Escape a partition value the way Spark names partition folders."""
    specials = set('"#%\'*/:=?\\\x7f{[]^')
    return "".join(f"%{ord(c):02X}" if c in specials or ord(c) < 0x20 else c for c in value)


# DuckDB reference: stored books younger than one hour before 03:00.
RETENTION_SQL = "SELECT * FROM book_snaps WHERE ts > TIMESTAMPTZ '2026-04-01 02:00:00+00'"

# DuckDB reference: one symbol's trades followed from the growing folder.
FOLLOW_SQL = "SELECT * FROM trade_ticks WHERE symbol = 'KOZEL-USD'"

# DuckDB reference: the symbol folder after replacing the batch's symbols ({good} is the good-trades query).
REPLACE_SQL_TEMPLATE = """
WITH g AS ({good}),
b AS (SELECT symbol, ts, ts_ns, exchange, side, size, price, trade_id, kafka_offset FROM g
      WHERE symbol IN ('KOZEL-USD', 'RUPAX-USD'))
SELECT * FROM trade_ticks WHERE symbol NOT IN (SELECT DISTINCT symbol FROM b)
UNION ALL SELECT * FROM b
"""
