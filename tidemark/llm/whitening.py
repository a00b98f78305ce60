"""Whitened principal components of embeddings, fitted on distinct vectors.

Entries are put on an integer grid, so that equal vectors are equal exactly.
Each distinct vector is kept once with the number of its copies. Sums and the
centred products behind the covariance are added up task by task, every vector
weighing one or as much as it has copies; only the covariance matrix reaches the
driver. Each distinct vector is whitened once and then joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

SCALE, ORIGIN = 64, 1_000_000
COMPONENTS = 16
# Grid values are held within this distance of the origin, so that sums fit a long.
FARTHEST = 2.0**40
# A vector with more than this share of all rows counts as hot; there are fewer than 1 / HOT of them.
HOT = 1 / 256
MEASURES = (
    "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def on_grid(vector: Column, scale: int = SCALE, origin: int = ORIGIN) -> Column:
    """Entries as whole numbers ``floor(scale * entry) + origin``; NULL for a vector with a missing or non-finite entry."""

    def finite(entry: Column) -> Column:
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) != float("inf"))

    def whole(entry: Column) -> Column:
        return F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), F.floor(entry * scale))).cast("bigint") + origin

    vector = vector.cast("array<double>")
    return F.when(F.forall(vector, finite) & (F.size(vector) > 0), F.transform(vector, whole))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _added_up(rows: DataFrame, column: str, dims: int, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part(vectors, weights)``, an array whose shape does not depend on the number of rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                one = part(_matrix(batch.column(0), dims), batch.column(1).to_numpy(zero_copy_only=False))
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    parts = rows.select(column, "weight").mapInArrow(partial, f"at bigint, value {kind}")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")
    return found["value"].to_numpy()


def centred_products(rows: DataFrame, column: str, whole: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Weighted sum of the outer products of ``column`` less its mean ``whole + rest``.

    The whole part is taken off first, which loses no digits of whole numbers.
    """

    def part(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = (vectors - whole) - rest
        return centred.T @ (centred * weights[:, None])

    return _added_up(rows, column, len(rest), part, "double").reshape(len(rest), -1)


def whiten(rows: DataFrame, components: int = COMPONENTS, weigh_copies: bool = False,
           scale: int = SCALE, origin: int = ORIGIN) -> DataFrame:
    """Whitened coordinates of every vector of ``rows`` (``vec_id``, ``embedding``), one row per component.

    Vectors become whole numbers x by ``on_grid``. The fit covers each distinct
    x once, or as often as it occurs with ``weigh_copies``: n vectors with sums S
    and the covariance V about their mean, divided by n. Returned are ``vec_id``,
    ``component`` (from 1, by falling eigenvalue e of V), ``n``, ``deviation``
    (the exact sum of (n*x-S)^2 over the dimensions), ``whitened`` (x less the mean
    on the component's unit eigenvector, over the root of e), ``explained`` (e over
    the trace of V) and ``identity_error`` (how far the covariance of the whitened
    vectors is from the identity at most).

    Left out are vectors that are NULL or empty or hold a NULL or non-finite
    entry, and those of another length than most distinct ones have (of equally
    common lengths the greatest counts). A component along which the vectors do not
    differ has NULL as ``whitened``; if none differ at all, ``explained`` is NULL
    too. Repeated and missing ids are kept as they are, other columns are ignored.
    """
    placed = rows.select("vec_id", on_grid(F.col("embedding"), scale, origin).alias("x")).filter("x IS NOT NULL")
    distinct = materialize(placed.groupBy("x").agg(F.count(F.lit(1)).alias("copies")))
    distinct = distinct.withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("bigint"))
    lengths = distinct.groupBy(F.size("x").alias("dims")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("copies").alias("rows"), F.sum("weight").alias("weight")
    )
    main = lengths.orderBy(F.desc("n"), F.desc("dims")).first()
    if main is None:
        ids = dict(rows.dtypes)["vec_id"]
        return rows.sparkSession.createDataFrame([], f"vec_id {ids}, {MEASURES}")
    dims, n = main["dims"], int(main["weight"])
    fitted = distinct.filter(F.size("x") == dims)

    # Sums are taken from the origin, where the numbers are small; the mean is a whole part and a fraction.
    sums = _added_up(fitted, "x", dims, lambda x, w: ((x - origin) * w[:, None]).sum(axis=0), "bigint")
    whole, left = np.divmod(sums.astype(np.int64), n)
    whole, rest = whole + origin, left / n
    covariance = centred_products(fitted, "x", whole, rest) / n
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    values, vectors, trace = np.maximum(values[order], 0.0), vectors[:, order], float(np.trace(covariance))
    real = values > dims * np.finfo(float).eps * trace
    axes = vectors[:, real] / np.sqrt(values[real])
    left_squares = sum(int(s) ** 2 for s in left)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _matrix(batch.column("x"), dims) - whole
                # Python's own numbers take over where a long could overflow.
                widest = int(np.abs(near).max())
                exact = np.int64 if dims * widest * max(widest, n) < 2**62 else object
                squares = (near.astype(exact) ** 2).sum(axis=1).tolist()
                crossed = (near.astype(exact) @ left.astype(exact)).tolist()
                deviation = [str(n * n * a - 2 * n * b + left_squares) for a, b in zip(squares, crossed)]
                points = (near - rest) @ axes
                starts = np.arange(len(points) + 1, dtype=np.int32) * points.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("x"), batch.column("copies"), batch.column("weight"), pa.array(deviation, pa.string()),
                     pa.ListArray.from_arrays(starts, points.ravel())],
                    names=["x", "copies", "weight", "deviation", "point"],
                )

    schema = "x array<bigint>, copies bigint, weight bigint, deviation string, point array<double>"
    points = materialize(fitted.mapInArrow(project, schema))
    found = int(real.sum())
    error = 0.0
    if found:
        covered = centred_products(points, "point", np.zeros(found), np.zeros(found)) / n
        error = float(np.abs(covered - np.eye(found)).max())

    # Rows of the few hot vectors are not shuffled; every other vector has a small share of all rows.
    hot = F.col("copies") > F.lit(main["rows"] * HOT)
    frequent = F.broadcast(points.filter(hot).select("x", "deviation", "point"))
    others = placed.join(frequent.select("x"), "x", "left_anti")
    joined = placed.join(frequent, "x").unionByName(others.join(points.filter(~hot).select("x", "deviation", "point"), "x"))
    # Components without variance come last and have no coordinate in ``point``.
    numbered = F.explode(F.sequence(F.lit(1), F.lit(len(values))))
    explained = F.array(*(F.lit(float(v / trace) if trace > 0 else None).cast("double") for v in values))
    return joined.select("vec_id", "deviation", "point", numbered.alias("component")).select(
        "vec_id", "component", F.lit(n).cast("bigint").alias("n"), F.col("deviation").try_cast("decimal(38,0)").alias("deviation"),
        F.get("point", F.col("component") - 1).alias("whitened"), F.get(explained, F.col("component") - 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
