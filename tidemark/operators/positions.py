"""Row positions and per-key top-N without funnelling a key into one task.

A window ``partitionBy(symbol)`` puts every row of a hot symbol into one
task. ``positions`` instead numbers rows inside (key, time bucket) groups and
adds the count of all earlier buckets of the key, computed on the small
per-bucket count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NS_PER_MINUTE = 60_000_000_000
SPREAD = 32


def ns_bucket(ns_col: str = "ts_ns", width_ns: int = NS_PER_MINUTE) -> Column:
    """Monotone bucket of an epoch-ns column (non-decreasing in the column)."""
    return F.floor(F.col(ns_col) / F.lit(float(width_ns))).cast("long")


def positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    name: str = "pos",
) -> DataFrame:
    """Add a 0-based position per ``keys`` in ``order``.

    ``bucket`` must never decrease along ``order`` within a key, for example a
    time bucket of the first order column.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (
        b.join(offsets, [*keys, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(inner) - 1).cast("long"))
        .drop("_bucket", "_offset")
    )


def top_n_per_key(df: DataFrame, keys: Sequence[str], order_desc: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows per key in ``order_desc``; ``rank`` counts from 1.

    A key's rows are first spread over ``SPREAD`` groups that keep ``n`` rows
    each, so no task gets a whole hot key, whatever the session's settings.
    """
    groups = df.withColumn("_group", F.pmod(F.xxhash64(*[c for c, t in df.dtypes if not t.startswith("map")]), F.lit(SPREAD)))
    inner = Window.partitionBy(*keys, "_group").orderBy(*order_desc)
    first = groups.withColumn(rank, F.row_number().over(inner)).filter(F.col(rank) <= n).drop("_group", rank)
    w = Window.partitionBy(*keys).orderBy(*order_desc)
    return first.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    bucket: Column,
    how: str = "sum",
    inclusive: bool = True,
    name: str = "running",
) -> DataFrame:
    """Running sum or max of ``value`` per ``keys`` in ``order``, split by ``bucket``.

    Equivalent to ``agg(value).over(partitionBy(keys).orderBy(order))`` but
    each (key, bucket) is its own window partition; the part from earlier
    buckets comes from a small per-bucket table. ``bucket`` must never
    decrease along ``order``. With ``inclusive`` false the current row is left out.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    keys = list(keys)
    b = df.withColumn("_bucket", bucket).withColumn("_val", value)
    per = b.groupBy(*keys, "_bucket").agg(agg("_val").alias("_v"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(*keys, "_bucket", agg("_v").over(before).alias("_off"))
    end = Window.currentRow if inclusive else -1
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    joined = b.join(offsets, [*keys, "_bucket"]).withColumn("_in", agg("_val").over(inner))
    if how == "sum":
        total = F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    else:
        total = F.greatest(F.col("_off"), F.col("_in"))
    return joined.withColumn(name, total).drop("_bucket", "_val", "_off", "_in")
