"""Keyed state per product for the venue feed as a stream.

An order-by-order book is inherently sequential per product, so the streaming
form keeps the product's state (last sequence, resting orders) in the
state store and applies each micro-batch's messages in recv_id order inside
``applyInPandasWithState``. Messages are decoded on the JVM side first;
the Python step only walks the already typed rows of one product.

A batch may hold messages older than those applied before. Its rows are then
marked ``late``, and the reader takes that product from the batch rebuild.
"""

from __future__ import annotations

import sys
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _dec(x) -> Decimal | None:
    if x is None:
        return None
    try:
        d = Decimal(str(x))
    except (InvalidOperation, ValueError):
        return None
    return d if d.is_finite() else None


NEWEST = StructField("newest", LongType())
LATE = StructField("late", BooleanType())


def _arrival(pdf: pd.DataFrame, newest: int | None) -> tuple[bool, int]:
    """Whether a batch reaches back behind the newest message applied before, and the newest one now."""
    low, high = int(pdf["recv_id"].min()), int(pdf["recv_id"].max())
    return newest is not None and low < newest, high if newest is None else max(high, newest)


# ---------------------------------------------------------------- sequence check

SEQ_STATE = StructType([StructField("last", LongType()), StructField("has_last", BooleanType()), NEWEST])
SEQ_OUT = StructType(
    [
        StructField("recv_id", LongType()),
        StructField("product_id", StringType()),
        StructField("type", StringType()),
        StructField("sequence", LongType()),
        StructField("status", StringType()),
        StructField("value", StringType()),
        StructField("receipt_ts", TimestampType()),
        LATE,
    ]
)


def classify(last: int | None, is_rest: bool, seq: int) -> tuple[str, int | None]:
    """One step of the sequence rule: (status, new last)."""
    if is_rest:
        return "snapshot", seq
    if last is None:
        return "before_snapshot", None
    if seq <= last:
        return "stale", last
    if seq > last + 1:
        return "gap", None
    return "ok", seq


def _sequence_step(key, pdfs, state):
    pdf = pd.concat(list(pdfs), ignore_index=True).sort_values("recv_id", kind="stable")
    last = newest = None
    if state.exists:
        last_v, has, newest = state.get
        last = int(last_v) if has else None
    late, newest = _arrival(pdf, newest)
    statuses = []
    for is_rest, seq in zip(pdf["is_rest"].tolist(), pdf["sequence"].tolist()):
        status, last = classify(last, bool(is_rest), int(seq))
        statuses.append(status)
    state.update((last if last is not None else 0, last is not None, newest))
    out = pd.DataFrame(
        {
            "recv_id": pdf["recv_id"].astype("int64"),
            "product_id": pdf["product_id"],
            "type": [None if r else t for r, t in zip(pdf["is_rest"], pdf["type_text"])],
            "sequence": pdf["sequence"].astype("int64"),
            "status": statuses,
            "value": pdf["value"],
            "receipt_ts": pdf["receipt_ts"],
            "late": late,
        }
    )
    yield out


def sequence_stream(parsed: DataFrame) -> DataFrame:
    """Streaming sequence check per product; carries the message text for later steps."""
    checked = parsed.filter(
        (F.col("kind") != "malformed")
        & F.col("product_id").isNotNull()
        & F.col("sequence").isNotNull()
        & ((F.col("kind") == "rest_book") | (F.col("source") == "ws"))
    ).select(
        "recv_id", "product_id", "kind", (F.col("kind") == "rest_book").alias("is_rest"), "sequence", "value", "receipt_ts",
        F.try_variant_get(F.col("_f")["type"], "$", "string").alias("type_text"),
    )
    return checked.groupBy("product_id").applyInPandasWithState(
        _sequence_step, SEQ_OUT, SEQ_STATE, "append", GroupStateTimeout.NoTimeout
    )


PUBLISH_OUT = StructType(
    [StructField("product_id", StringType()), StructField("recv_id", LongType()), StructField("value", StringType()), LATE]
)


# ---------------------------------------------------------------- level-3 books

L3_STATE = StructType(
    [
        StructField("last", LongType()),
        StructField("has_last", BooleanType()),
        StructField("ids", ArrayType(StringType())),
        StructField("sides", ArrayType(StringType())),
        StructField("prices", ArrayType(StringType())),
        StructField("sizes", ArrayType(StringType())),
        NEWEST,
    ]
)
L3_OUT = StructType(
    [
        StructField("product_id", StringType()),
        StructField("order_id", StringType()),
        StructField("side", StringType()),
        StructField("price", DoubleType()),
        StructField("size", DoubleType()),
        LATE,
    ]
)


def _l3_step(key, pdfs, state):
    product = key[0]
    pdf = pd.concat(list(pdfs), ignore_index=True).sort_values("recv_id", kind="stable")
    last = newest = None
    orders: dict = {}
    if state.exists:
        last_v, has, ids, sides, prices, sizes, newest = state.get
        last = int(last_v) if has else None
        orders = {i: [sd, Decimal(p), Decimal(s)] for i, sd, p, s in zip(ids, sides, prices, sizes)}
    late, newest = _arrival(pdf, newest)
    for r in pdf.to_dict("records"):
        status, last = classify(last, r["kind"] == "rest_book", int(r["sequence"]))
        kind = r["kind"]
        if status == "snapshot":
            orders = {}
            for side, levels in (("bid", r["bids"]), ("ask", r["asks"])):
                for lv in levels if levels is not None else []:
                    if len(lv) > 2 and lv[2] is not None:
                        p, s = _dec(lv[0]), _dec(lv[1])
                        if p is not None and s is not None:
                            orders[lv[2]] = ["bid" if side == "bid" else "ask", p, s]
        elif status == "gap":
            orders = {}
        elif status == "ok":
            oid = r["order_id"]
            if kind == "open" and oid is not None:
                p, s = _dec(r["price"]), _dec(r["remaining_size"])
                orders[oid] = ["bid" if r["side"] == "buy" else "ask", p, s]
            elif kind == "match":
                maker = r["maker_order_id"]
                o = orders.get(maker)
                s = _dec(r["size"])
                if o is not None and s is not None:
                    o[2] = o[2] - s
                    if o[2] <= 0:
                        del orders[maker]
            elif kind == "change":
                if oid in orders and r["price"] is not None:
                    ns = _dec(r["new_size"])
                    if ns is not None:
                        orders[oid][2] = ns
            elif kind == "done":
                if r["price"] is not None and oid in orders:
                    del orders[oid]
    ids = list(orders)
    state.update(
        (
            last if last is not None else 0,
            last is not None,
            ids,
            [orders[i][0] for i in ids],
            [str(orders[i][1]) for i in ids],
            [str(orders[i][2]) for i in ids],
            newest,
        )
    )
    # A row without order id marks the product, so an emptied book replaces the previous one.
    rows = [(product, None, None, None, None)]
    rows += [(product, i, orders[i][0], float(orders[i][1]), float(orders[i][2])) for i in ids]
    yield pd.DataFrame(rows, columns=L3_OUT.fieldNames()[:-1]).assign(late=late)


def l3_stream(parsed: DataFrame) -> DataFrame:
    """Streaming order-by-order books per product; emits the product's resting orders per batch."""
    g = F.col("_f")
    triples = "array<array<string>>"

    def t(name: str):
        return F.try_variant_get(g[name], "$", "string").alias(name)

    checked = parsed.filter(
        (F.col("kind") != "malformed")
        & F.col("product_id").isNotNull()
        & F.col("sequence").isNotNull()
        & ((F.col("kind") == "rest_book") | (F.col("source") == "ws"))
    ).select(
        "product_id", "recv_id", "kind", "sequence",
        F.try_variant_get(g["bids"], "$", triples).alias("bids"),
        F.try_variant_get(g["asks"], "$", triples).alias("asks"),
        t("order_id"), t("maker_order_id"), t("side"), t("price"), t("size"), t("remaining_size"), t("new_size"),
    )
    return checked.groupBy("product_id").applyInPandasWithState(
        _l3_step, L3_OUT, L3_STATE, "append", GroupStateTimeout.NoTimeout
    )


# Worker-side functions travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
