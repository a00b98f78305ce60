"""As-of join: attach to each left row the latest right row at or before it.

Spark has no as-of join, so it is a union plus a window. To keep a hot key
from landing in one task, rows are partitioned by ``(key, time bucket)``;
each bucket is seeded with the last right row of any earlier bucket, found
on the small per-bucket table of last right rows. Right rows are carried as
one struct so fields of different right rows never mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timebins import floor_ts


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    right_value: Column,
    ts: str = "ts",
    right_tiebreak: Sequence[str] = (),
    bucket_seconds: float = 60.0,
    name: str = "q",
) -> DataFrame:
    """Left rows with ``name``: the right struct with the greatest ``ts`` <= left ``ts``.

    ``right_value`` is a struct expression over ``right``; among right rows
    with equal ``ts`` the greatest ``right_tiebreak`` wins (any one without
    it). Every left row is kept; without a match ``name`` is NULL.
    """
    by = list(by)
    order_key = F.struct(F.col(ts), *[F.col(c) for c in right_tiebreak]) if right_tiebreak else F.struct(F.col(ts))
    r = right.select(*by, F.col(ts).alias("_t"), order_key.alias("_k"), right_value.alias("_v"))
    r = r.withColumn("_b", floor_ts("_t", bucket_seconds))
    lcols = left.columns
    l = left.withColumn("_t", F.col(ts)).withColumn("_b", floor_ts("_t", bucket_seconds))

    # Last right row of each (key, bucket), then the latest one strictly before each bucket.
    last_in_bucket = r.groupBy(*by, "_b").agg(F.max_by("_v", "_k").alias("_lv"))
    left_buckets = l.select(*by, "_b").distinct().withColumn("_lv", F.lit(None).cast(last_in_bucket.schema["_lv"].dataType))
    grid = last_in_bucket.unionByName(left_buckets)
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    seeds = (
        grid.groupBy(*by, "_b").agg(F.max("_lv").alias("_lv"))
        .select(*by, "_b", F.last("_lv", ignorenulls=True).over(before).alias("_seed"))
    )

    # Inside a bucket: right rows sort before left rows at the same time.
    tagged_r = r.select(*by, "_b", "_t", F.lit(0).alias("_kind"), "_k", "_v")
    left_struct = F.struct(*[F.col(c) for c in lcols]).alias("_row")
    tagged_l = l.select(*by, "_b", "_t", F.lit(1).alias("_kind"), F.lit(None).cast(r.schema["_k"].dataType).alias("_k"),
                        F.lit(None).cast(r.schema["_v"].dataType).alias("_v"), left_struct)
    tagged_r = tagged_r.withColumn("_row", F.lit(None).cast(tagged_l.schema["_row"].dataType))
    both = tagged_r.unionByName(tagged_l)
    upto = Window.partitionBy(*by, "_b").orderBy("_t", "_kind", "_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = both.withColumn("_in", F.last("_v", ignorenulls=True).over(upto)).filter(F.col("_kind") == 1)
    joined = matched.join(seeds, [*by, "_b"], "left")
    return joined.select("_row.*", F.coalesce(F.col("_in"), F.col("_seed")).alias(name))
