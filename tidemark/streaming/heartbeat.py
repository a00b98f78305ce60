"""Heartbeats: tiny files carrying the wall-clock time, so idle streams still make progress.

A watermark or an idle check advances only when rows arrive. A heartbeat
file dropped into its own folder (by a scheduler every second, or by the
job when its input is drained) gives the query a row with the current time.
Heartbeat rows are consumed inside the query and never written out.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

HEARTBEAT = StructType([StructField("beat_ts", TimestampType())])


def beat(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> None:
    """Drop one heartbeat file carrying ``at`` (default: now, UTC)."""
    when = at or dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(when,)], HEARTBEAT).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/beat-{uuid.uuid4().hex}"
    )


def heartbeat_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Heartbeat files of a folder as a stream of ``beat_ts`` rows."""
    return spark.readStream.schema(HEARTBEAT).option("recursiveFileLookup", "true").parquet(folder)
