"""Order-book side expressions: parse, sort, cap, best level and fill prices.

A side is ``array<struct<price: double, size: double>>`` with the best level
first (bids by price descending, asks ascending). Everything here is a native
higher-order expression, so book analytics never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_stored_side(levels: Column | str, descending: bool) -> Column:
    """Stored levels ``(price text, size)`` to numeric levels sorted best first.

    Levels whose price text is not a number are left out; nothing is merged.
    """
    parsed = F.transform(
        _c(levels),
        lambda lv: F.struct(lv["price"].try_cast("double").alias("price"), lv["size"].alias("size")),
    )
    kept = F.filter(parsed, lambda lv: lv["price"].isNotNull() & ~F.isnan(lv["price"]))
    return F.sort_array(kept, asc=not descending)


def numeric_levels(levels: Column | str) -> Column:
    """Stored levels with numeric prices, unsorted; non-numeric prices left out."""
    parsed = F.transform(
        _c(levels),
        lambda lv: F.struct(lv["price"].try_cast("double").alias("price"), lv["size"].alias("size")),
    )
    return F.filter(parsed, lambda lv: lv["price"].isNotNull() & ~F.isnan(lv["price"]))


def best_level(levels: Column | str, bid: bool) -> Column:
    """Best level of an unsorted numeric side in one linear pass (highest bid, lowest ask).

    Equal prices resolve exactly as sorting the side would: the larger size
    first for bids, the smaller for asks.
    """
    return F.array_max(_c(levels)) if bid else F.array_min(_c(levels))


def side_from_map(m: Column | str, descending: bool) -> Column:
    """A topic side ``map<price text, size>`` to numeric levels sorted best first."""
    entries = F.transform(
        F.map_entries(_c(m)),
        lambda e: F.struct(e["key"].try_cast("double").alias("price"), e["value"].alias("size")),
    )
    return F.sort_array(entries, asc=not descending)


def side_to_map_text(levels: Column | str) -> Column:
    """Numeric levels to a ``map<price text, size>`` for publishing as JSON."""
    return F.map_from_entries(
        F.transform(_c(levels), lambda lv: F.struct(lv["price"].cast("string"), lv["size"]))
    )


def cap_levels(levels: Column | str, n: int) -> Column:
    """The best ``n`` levels of a sorted side (all when it has fewer)."""
    return F.slice(_c(levels), 1, int(n))


def best_price(levels: Column | str) -> Column:
    """Level-1 price of a sorted side (NULL when empty)."""
    return F.get(_c(levels), 0)["price"]


def best_size(levels: Column | str) -> Column:
    """Level-1 size of a sorted side (NULL when empty)."""
    return F.get(_c(levels), 0)["size"]


def fill_prices(levels: Column | str, targets: Sequence[float], weight: str = "notional") -> Column:
    """Average fill price for each target amount, in one pass over the side.

    With weights ``w_i`` (``price * size`` for ``notional``, ``size`` for
    ``quantity``), running total ``C_i`` and target ``Q``::

        fill(Q) = sum_i price_i * (min(C_i, Q) - min(C_(i-1), Q)) / Q   when Q <= C_last

    and NULL otherwise. Returns a struct with fields ``f0, f1, ...`` in target order.
    """
    if weight not in ("notional", "quantity"):
        raise ValueError("weight must be 'notional' or 'quantity'")
    qs = [float(q) for q in targets]
    names = [f"f{i}" for i in range(len(qs))]
    init = F.struct(F.lit(0.0).alias("cum"), *[F.lit(0.0).alias(n) for n in names])

    def step(acc: Column, lv: Column) -> Column:
        w = lv["price"] * lv["size"] if weight == "notional" else lv["size"]
        cum = acc["cum"] + w
        parts = [
            (acc[n] + lv["price"] * (F.least(cum, F.lit(q)) - F.least(acc["cum"], F.lit(q)))).alias(n)
            for n, q in zip(names, qs)
        ]
        return F.struct(cum.alias("cum"), *parts)

    def finish(acc: Column) -> Column:
        return F.struct(
            *[F.when(acc["cum"] >= F.lit(q), acc[n] / F.lit(q)).alias(n) for n, q in zip(names, qs)]
        )

    return F.aggregate(_c(levels), init, step, finish)


def bps(num: Column, den: Column) -> Column:
    """``num / den * 10,000``, NULL on a NULL input or a zero divisor."""
    return F.try_divide(num, den) * F.lit(10_000.0)


def slippage_bps(fill: Column, best: Column) -> Column:
    """``(fill / best - 1) * 10,000``, NULL when best is NULL or zero."""
    return (F.try_divide(fill, best) - F.lit(1.0)) * F.lit(10_000.0)
