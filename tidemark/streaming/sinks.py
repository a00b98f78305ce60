"""Idempotent micro-batch sinks and the readers that resolve them.

``foreachBatch`` is at-least-once: after a failure a batch runs again. Each
batch therefore writes its rows under ``batch_id=<n>`` with dynamic partition
overwrite, so a rerun replaces exactly what the first attempt wrote. Readers
either take every version (append tables) or the newest version per key
(upsert tables).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Write one micro-batch under its batch id, replacing a previous attempt.

    With ``sort_by`` every file is sorted by those columns inside its
    partition. Rows are not reshuffled for it, so a large month or a hot key
    is still written by all tasks in parallel.
    """
    out = df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
    parts = [*partition_by, BATCH]
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_versions(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Every row written to a batch sink, with its ``batch_id``.

    With a ``schema`` (partition columns included) an empty or missing sink
    reads as an empty table instead of failing.
    """
    if schema is None:
        return spark.read.parquet(path)
    full = StructType([f for f in schema.fields if f.name != BATCH] + [StructField(BATCH, LongType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def read_append(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """An append sink's rows without the batch id."""
    return read_versions(spark, path, schema).drop(BATCH)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """An upsert table: per key, the rows of the newest batch that wrote the key."""
    v = read_versions(spark, path, schema)
    w = Window.partitionBy(*keys)
    return v.withColumn("_newest", F.max(BATCH).over(w)).filter(F.col(BATCH) == F.col("_newest")).drop("_newest", BATCH)


def run_until_drained(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    err = query.exception()
    if err is not None:
        raise err


class VersionedTable:
    """A small state table kept as one full version per micro-batch.

    Batch ``n`` reads the newest version written by an earlier batch and
    writes version ``n``; a retried batch rewrites its own version, so the
    state is exactly-once without a state store. Fit for bounded state
    (rings, open bins), not for growing tables.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            committed = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if st.isDirectory() and name.startswith(f"{BATCH}=") and fs.exists(committed):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def version(self, before: int | None = None) -> DataFrame:
        """The newest committed version (or the newest older than batch ``before``); empty if none.

        A version counts once its write committed (Spark's ``_SUCCESS``
        marker), so a batch interrupted mid-write is never read.
        """
        vs = [v for v in self._versions() if before is None or v < before]
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{BATCH}={vs[-1]}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/{BATCH}={int(batch_id)}")
