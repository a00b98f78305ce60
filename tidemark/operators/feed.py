"""Venue feed jobs: sequence check, trades, quotes, and L2 / L3 book rebuilds.

The feed handler of a venue applies messages one at a time. Here the same
rules run over the recorded feed as DataFrame plans:

* running state (sequence numbers, snapshot epochs) is a running sum or max
  split into (product, recv_id bucket) windows, so a busy product never
  lands in one task;
* a price level is an event valid from its message until the next event of
  that level (``lead``), so a book at any emission point is the set of
  events valid there, produced by exploding each event over the emission
  ranks it covers -- output-sized, with no join of all pairs;
* an order-by-order book folds the few events of each order id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timebins import floor_ts, ns_from_ts, second_bin
from tidemark.operators.positions import positions, running
from tidemark.session import materialize
from tidemark.sources.feed import FEED_PARSED_SQL, decimal_text, iso_time, parse_feed, text
from tidemark.sources.wire import trade_message

RECV_BUCKET = 100_000
MAX_LEVELS = 2_000


def _recv_bucket(width: int = RECV_BUCKET) -> Column:
    return F.floor(F.col("recv_id") / F.lit(width)).cast("long")


# ---------------------------------------------------------------- sequence check


def with_sequence_status(parsed: DataFrame, reuse: bool = False) -> DataFrame:
    """Checked rows (REST books and sequenced WebSocket messages) with ``status`` and ``epoch``.

    Per product in recv_id order: a REST book sets ``last`` ('snapshot'); a
    message is 'before_snapshot' while ``last`` is unset, 'stale' when its
    sequence is <= last, 'gap' when it jumps past last + 1 (``last`` is then
    unset until the next REST book), else 'ok'. Between REST books ``last``
    equals the running maximum of earlier sequences until the first gap.
    """
    is_rest = F.col("kind") == "rest_book"
    checked = parsed.filter(
        (F.col("kind") != "malformed")
        & F.col("product_id").isNotNull()
        & F.col("sequence").isNotNull()
        & (is_rest | (F.col("source") == "ws"))
    ).withColumn("is_rest", is_rest)
    with_epoch = running(
        checked, ["product_id"], ["recv_id"], F.col("is_rest").cast("long"), _recv_bucket(), "sum", True, "epoch"
    )
    with_last = running(
        with_epoch, ["product_id", "epoch"], ["recv_id"], F.col("sequence"), _recv_bucket(), "max", False, "last"
    )
    raw = (
        F.when(F.col("is_rest"), F.lit("snapshot"))
        .when(F.col("epoch") == 0, F.lit("before_snapshot"))
        .when(F.col("sequence") <= F.col("last"), F.lit("stale"))
        .when(F.col("sequence") > F.col("last") + 1, F.lit("gap"))
        .otherwise(F.lit("ok"))
    )
    staged = with_last.withColumn("_raw", raw)
    gaps = (
        staged.filter(F.col("_raw") == "gap")
        .groupBy("product_id", "epoch")
        .agg(F.min("recv_id").alias("_first_gap"))
    )
    out = staged.join(gaps, ["product_id", "epoch"], "left")
    status = F.when(
        ~F.col("is_rest") & F.col("_first_gap").isNotNull() & (F.col("recv_id") > F.col("_first_gap")),
        F.lit("before_snapshot"),
    ).otherwise(F.col("_raw"))
    out = out.withColumn("status", status).drop("_raw", "_first_gap", "last")
    return materialize(out) if reuse else out


def sequence_check(parsed: DataFrame) -> DataFrame:
    """Sequence statuses in output shape: recv_id, product_id, type, sequence, status."""
    s = with_sequence_status(parsed)
    return s.select(
        "recv_id",
        "product_id",
        F.when(~F.col("is_rest"), text(F.col("_f")["type"])).alias("type"),
        "sequence",
        "status",
    )


# ---------------------------------------------------------------- trades and quotes


def event_time(g: Column) -> Column:
    t = iso_time(g["time"])
    return F.when(t.isNull() | (F.unix_micros(t) == 0), F.col("receipt_ts")).otherwise(t)


def feed_trades(statuses: DataFrame, venue: str) -> DataFrame:
    """Executions with status 'ok' as trades; the maker side is flipped to the taker side."""
    g = F.col("_f")
    m = statuses.filter(F.col("kind").isin("match", "last_match") & (F.col("status") == "ok"))
    return m.select(
        "recv_id",
        F.lit(venue).alias("exchange"),
        F.col("product_id").alias("symbol"),
        F.when(text(g["side"]) == "buy", F.lit("sell")).otherwise(F.lit("buy")).alias("side"),
        text(g["size"]).try_cast("double").alias("size"),
        text(g["price"]).try_cast("double").alias("price"),
        text(g["trade_id"]).try_cast("bigint").alias("trade_id"),
        event_time(g).alias("ts"),
        text(g["maker_order_id"]).alias("maker_order_id"),
        text(g["taker_order_id"]).alias("taker_order_id"),
        "receipt_ts",
    )


def ticker_quotes(parsed: DataFrame) -> DataFrame:
    """WebSocket ticker messages as quotes; receipt time when the message has none."""
    g = F.col("_f")
    t = parsed.filter((F.col("kind") == "ticker") & (F.col("source") == "ws"))
    return t.select(
        "recv_id",
        F.col("product_id").alias("symbol"),
        text(g["best_bid"]).try_cast("double").alias("best_bid"),
        text(g["best_ask"]).try_cast("double").alias("best_ask"),
        F.coalesce(iso_time(g["time"]), F.col("receipt_ts")).alias("ts"),
        "sequence",
    )


def trade_publish_messages(trades: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Feed trades as trade-topic JSON messages keyed by their source message, with the columns of ``keep``."""
    value = trade_message(
        F.col("exchange"), F.col("symbol"), F.col("side"), F.col("price"), F.col("size"),
        ns_from_ts("ts"), ns_from_ts("receipt_ts"), F.col("trade_id"),
    )
    return trades.select("recv_id", value.alias("value"), *keep)


def trade_order_type(statuses: DataFrame, trades: DataFrame) -> DataFrame:
    """Taker order type from the latest 'received' before the trade with no 'done' in between.

    A trade without a taker order has none; such trades take no part in the ordering by order.
    """
    g = F.col("_f")
    ok = statuses.filter(F.col("status") == "ok")
    markers = ok.filter(F.col("kind").isin("received", "done")).select(
        text(g["order_id"]).alias("order_id"),
        "recv_id",
        F.struct(F.col("kind").alias("kind"), text(g["order_type"]).alias("order_type")).alias("marker"),
        F.lit(None).cast("bigint").alias("trade_id"),
        F.lit(False).alias("is_trade"),
    )
    tr = trades.filter(F.col("taker_order_id").isNotNull()).select(
        F.col("taker_order_id").alias("order_id"),
        "recv_id",
        F.lit(None).cast(markers.schema["marker"].dataType).alias("marker"),
        "trade_id",
        F.lit(True).alias("is_trade"),
    )
    w = Window.partitionBy("order_id").orderBy("recv_id").rowsBetween(Window.unboundedPreceding, -1)
    both = markers.filter(F.col("order_id").isNotNull()).unionByName(tr).withColumn("_prev", F.last("marker", ignorenulls=True).over(w))
    typed = both.filter("is_trade").select(
        "recv_id",
        "trade_id",
        F.col("order_id").alias("taker_order_id"),
        F.when(F.col("_prev.kind") == "received", F.col("_prev.order_type")).alias("order_type"),
    )
    without = trades.filter(F.col("taker_order_id").isNull())
    return typed.unionByName(without.select("recv_id", "trade_id", "taker_order_id", F.lit(None).cast("string").alias("order_type")))


# ---------------------------------------------------------------- level-2 books


PAIRS = "array<array<string>>"


def l2_changes(parsed: DataFrame) -> DataFrame:
    """Snapshot and l2update messages with their typed levels and no message text."""
    g = F.col("_f")
    return parsed.filter(
        (F.col("source") == "ws") & F.col("kind").isin("snapshot", "l2update") & F.col("product_id").isNotNull()
    ).select(
        "product_id", "recv_id", "kind", "receipt_ts",
        F.coalesce(iso_time(g["time"]), F.col("receipt_ts")).alias("event_ts"),
        *(F.try_variant_get(g[name], "$", PAIRS).alias(name) for name in ("bids", "asks", "changes")),
    )


def with_snapshot_epoch(changes: DataFrame) -> DataFrame:
    """Level-two messages with their snapshot ``epoch`` (0 before the first)."""
    return running(
        changes, ["product_id"], ["recv_id"], (F.col("kind") == "snapshot").cast("long"), _recv_bucket(), "sum", True, "epoch"
    )


def l2_level_events(msgs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Level events of messages from the first snapshot on: side, decimal price, size."""

    def snap_side(field: str, side: str) -> Column:
        return F.transform(
            F.coalesce(F.col(field), F.array().cast(PAIRS)),
            lambda x, i: F.struct(
                F.lit(side).alias("side"),
                F.get(x, 0).try_cast("decimal(38,18)").alias("price"),
                F.get(x, 1).try_cast("decimal(38,18)").alias("size"),
                i.alias("idx"),
                F.lit(False).alias("removal"),
            ),
        )

    upd = F.transform(
        F.coalesce(F.col("changes"), F.array().cast(PAIRS)),
        lambda x, i: F.struct(
            F.when(F.get(x, 0) == "buy", F.lit("bid")).when(F.get(x, 0) == "sell", F.lit("ask")).alias("side"),
            F.get(x, 1).try_cast("decimal(38,18)").alias("price"),
            F.get(x, 2).try_cast("decimal(38,18)").alias("size"),
            i.alias("idx"),
            (F.get(x, 2).try_cast("decimal(38,18)") == 0).alias("removal"),
        ),
    )
    levels = F.when(F.col("kind") == "snapshot", F.concat(snap_side("bids", "bid"), snap_side("asks", "ask"))).otherwise(upd)
    ev = msgs.filter(F.col("epoch") > 0).select("product_id", "epoch", "recv_id", "kind", *keep, F.inline(levels))
    return ev.filter(
        F.col("side").isNotNull() & F.col("price").isNotNull() & F.col("size").isNotNull()
        & ((F.col("kind") == "snapshot") | (F.col("size") >= 0))
    )


def with_unit_rank(msgs: DataFrame, unit: Column, unit_name: str) -> DataFrame:
    """Messages with their emission unit (a second or a message) and its rank ``k`` per product, written out once."""
    staged = msgs.withColumn(unit_name, unit)
    units = staged.select("product_id", unit_name).distinct()
    ranked = positions(units, ["product_id"], [F.col(unit_name)], _unit_bucket(unit_name), "k")
    return materialize(staged.join(ranked, ["product_id", unit_name]))


def level_spans(staged: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """``product_id, side, price, size`` with the ranks from ``k`` to before ``end`` at which the level stands.

    A level set by a message stands until the next event of that level, or to
    the next snapshot. ``opening`` gives more level events that the messages
    follow, in the columns of ``l2_level_events`` with ``k``.
    """
    max_k = staged.groupBy("product_id").agg((F.max("k") + 1).alias("_end_all"))
    snap_k = staged.filter(F.col("kind") == "snapshot").groupBy("product_id", "epoch").agg(F.min("k").alias("_k"))
    epoch_end = snap_k.select("product_id", (F.col("epoch") - 1).alias("epoch"), F.col("_k").alias("_end_epoch"))
    events = l2_level_events(staged, ("k",))
    if opening is not None:
        events = events.unionByName(opening)
    lw = Window.partitionBy("product_id", "epoch", "side", "price").orderBy("recv_id", "idx")
    events = events.withColumn("_next_k", F.lead("k").over(lw))
    events = events.join(epoch_end, ["product_id", "epoch"], "left").join(max_k, ["product_id"])
    end = F.coalesce(F.col("_next_k"), F.col("_end_epoch"), F.col("_end_all"))
    return events.filter(~F.col("removal") & (end > F.col("k"))).select("product_id", "side", "price", "size", "k", end.alias("end"))


def visible_levels(spans: DataFrame, staged: DataFrame, unit_name: str) -> DataFrame:
    """Levels standing at each emission unit: ``product_id, <unit_name>, side, price, size``."""
    spread = spans.select("product_id", "side", "price", "size", F.explode(F.sequence(F.col("k"), F.col("end") - 1)).alias("k"))
    return spread.join(staged.select("product_id", unit_name, "k").distinct(), ["product_id", "k"]).drop("k")


def _unit_bucket(unit_name: str) -> Column:
    c = F.col(unit_name)
    if unit_name == "recv_id":
        return F.floor(c / F.lit(RECV_BUCKET)).cast("long")
    return floor_ts(c, 3600)


def _rank_levels(levels: DataFrame, unit_name: str, max_levels: int) -> DataFrame:
    w = Window.partitionBy("product_id", unit_name, "side").orderBy(
        F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price"))
    )
    return levels.withColumn("level", F.row_number().over(w).cast("int")).filter(F.col("level") <= max_levels)


def second_books(levels: DataFrame, max_levels: int = MAX_LEVELS) -> DataFrame:
    """The best levels of each product and second, numbered from the best."""
    return _rank_levels(levels, "ts_bin", max_levels).select(
        "product_id", "ts_bin", "side", "level",
        F.col("price").cast("double").alias("price"),
        F.col("size").cast("double").alias("size"),
    )


def l2_book_rebuild(parsed: DataFrame, max_levels: int = MAX_LEVELS) -> DataFrame:
    """Book after the last snapshot or update of every product and receipt second."""
    staged = with_unit_rank(with_snapshot_epoch(l2_changes(parsed)), second_bin("receipt_ts"), "ts_bin")
    return second_books(visible_levels(level_spans(staged), staged, "ts_bin"), max_levels)


def book_messages(levels: DataFrame, heads: DataFrame, venue: str, max_levels: int = MAX_LEVELS) -> DataFrame:
    """``recv_id, product_id, value``: a book-topic message for each row of ``heads``, with the levels that stand there."""
    ranked = _rank_levels(levels, "recv_id", max_levels)
    books = ranked.groupBy("product_id", "recv_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("side") == "bid", F.struct("level", "price", "size")))).alias("_b"),
        F.array_sort(F.collect_list(F.when(F.col("side") == "ask", F.struct("level", "price", "size")))).alias("_a"),
    )
    joined = heads.select("recv_id", "product_id", "event_ts", "receipt_ts").join(books, ["product_id", "recv_id"], "left")

    def side_map(c: str) -> Column:
        arr = F.coalesce(F.col(c), F.array().cast("array<struct<level:int,price:decimal(38,18),size:decimal(38,18)>>"))
        return F.map_from_entries(
            F.transform(arr, lambda x: F.struct(_price_text(x["price"]), x["size"].cast("double")))
        )

    value = F.to_json(
        F.struct(
            F.lit(venue).alias("exchange"),
            F.col("product_id").alias("symbol"),
            ns_from_ts("event_ts").alias("ts"),
            ns_from_ts("receipt_ts").alias("receipt_ts"),
            side_map("_b").alias("bid"),
            side_map("_a").alias("ask"),
        )
    )
    return joined.select("recv_id", "product_id", value.alias("value"))


def book_publish_messages(parsed: DataFrame, venue: str, max_levels: int = MAX_LEVELS) -> DataFrame:
    """The rebuilt book after every level-two message, as a book-topic JSON message."""
    msgs = with_snapshot_epoch(l2_changes(parsed)).filter(F.col("epoch") > 0)
    staged = with_unit_rank(msgs, F.col("recv_id"), "recv_id")
    return book_messages(visible_levels(level_spans(staged), staged, "recv_id"), staged, venue, max_levels).drop("product_id")


def _price_text(d: Column) -> Column:
    """Decimal price as plain text without trailing zeros (``10.50`` -> ``10.5``)."""
    s = d.cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")


# ---------------------------------------------------------------- level-3 books


def l3_book_rebuild(statuses: DataFrame) -> DataFrame:
    """Orders resting at the end of the feed, per product.

    Only the product's last REST epoch matters (a REST book replaces all
    orders); a gap in it empties the book. Each order's events are folded in
    message order: add (REST entry or open), match (lower the maker, remove
    at <= 0), change with a price (set size), done with a price (remove).
    """
    g = F.col("_f")
    # Per product: its last REST epoch, and whether a gap emptied that epoch.
    epochs = statuses.groupBy("product_id", "epoch").agg(F.max((F.col("status") == "gap").cast("int")).alias("_gap"))
    final_epoch = epochs.groupBy("product_id").agg(
        F.max("epoch").alias("_last_epoch"), F.max_by("_gap", "epoch").alias("_last_gap")
    )
    cur = (
        statuses.join(final_epoch, "product_id")
        .filter((F.col("epoch") == F.col("_last_epoch")) & (F.col("epoch") > 0) & (F.col("_last_gap") == 0))
    )
    triples = "array<array<string>>"
    dec = "decimal(38,18)"

    def ev(order_id: Column, op_name: str, side: Column, price: Column, size: Column, idx: Column) -> Column:
        return F.struct(
            order_id.alias("order_id"), F.lit(op_name).alias("op"), side.alias("side"),
            price.cast(dec).alias("price"), size.cast(dec).alias("size"), idx.cast("int").alias("idx"),
        )

    def rest_side(field: str, side: str) -> Column:
        arr = F.coalesce(F.try_variant_get(g[field], "$", triples), F.array().cast(triples))
        return F.transform(
            arr,
            lambda x, i: ev(F.get(x, 2), "add", F.lit(side), F.get(x, 0).try_cast(dec), F.get(x, 1).try_cast(dec), i),
        )

    ok = F.col("status") == "ok"
    kind = F.col("kind")
    has_price = text(g["price"]).isNotNull()
    taker_side = F.when(text(g["side"]) == "buy", F.lit("bid")).otherwise(F.lit("ask"))
    none = F.lit(None).cast(dec)
    events_of_row = (
        F.when(kind == "rest_book", F.concat(rest_side("bids", "bid"), rest_side("asks", "ask")))
        .when(ok & (kind == "open"), F.array(ev(text(g["order_id"]), "add", taker_side, decimal_text(g["price"]), decimal_text(g["remaining_size"]), F.lit(0))))
        .when(ok & (kind == "match"), F.array(ev(text(g["maker_order_id"]), "match", taker_side, none, decimal_text(g["size"]), F.lit(0))))
        .when(ok & (kind == "change") & has_price, F.array(ev(text(g["order_id"]), "change", taker_side, none, decimal_text(g["new_size"]), F.lit(0))))
        .when(ok & (kind == "done") & has_price, F.array(ev(text(g["order_id"]), "done", taker_side, none, none, F.lit(0))))
    )
    events = cur.select("product_id", "recv_id", F.inline(F.coalesce(events_of_row, F.array().cast(
        "array<struct<order_id:string,op:string,side:string,price:decimal(38,18),size:decimal(38,18),idx:int>>"
    )))).filter(F.col("order_id").isNotNull())

    per_order = events.groupBy("product_id", "order_id").agg(
        F.array_sort(F.collect_list(F.struct("recv_id", "idx", "op", "side", "price", "size"))).alias("ev")
    )
    init = F.struct(
        F.lit(False).alias("present"),
        F.lit(None).cast("string").alias("side"),
        F.lit(None).cast("decimal(38,18)").alias("price"),
        F.lit(None).cast("decimal(38,18)").alias("size"),
    )

    def step(acc: Column, e: Column) -> Column:
        add = e["op"] == "add"
        match = acc["present"] & (e["op"] == "match")
        change = acc["present"] & (e["op"] == "change")
        done = acc["present"] & (e["op"] == "done")
        matched = (acc["size"] - e["size"]).cast("decimal(38,18)")
        present = (
            F.when(add, F.lit(True))
            .when(match, matched > 0)
            .when(done, F.lit(False))
            .otherwise(acc["present"])
        )
        return F.struct(
            present.alias("present"),
            F.when(add, e["side"]).otherwise(acc["side"]).alias("side"),
            F.when(add, e["price"]).otherwise(acc["price"]).alias("price"),
            F.when(add, e["size"]).when(match, matched).when(change, e["size"]).otherwise(acc["size"])
            .cast("decimal(38,18)").alias("size"),
        )

    final = per_order.select("product_id", "order_id", F.aggregate("ev", init, step).alias("s"))
    return final.filter(F.col("s.present")).select(
        "product_id", "order_id",
        F.col("s.side").alias("side"),
        F.col("s.price").cast("double").alias("price"),
        F.col("s.size").cast("double").alias("size"),
    )


def l3_level_totals(orders: DataFrame) -> DataFrame:
    """Total size and order count per (product, side, price)."""
    return orders.groupBy("product_id", "side", "price").agg(
        F.sum("size").alias("total_size"), F.count(F.lit(1)).alias("num_orders")
    )


# DuckDB reference: per-product sequence statuses with their messages.
SEQUENCE_STATUS_SQL = """
WITH c AS (SELECT * FROM (""" + FEED_PARSED_SQL + """)
           WHERE j IS NOT NULL AND product_id IS NOT NULL AND sequence IS NOT NULL AND (is_rest OR source = 'ws')),
e AS (SELECT *, sum(is_rest::INT) OVER (PARTITION BY product_id ORDER BY recv_id ROWS UNBOUNDED PRECEDING) AS epoch FROM c),
l AS (SELECT *, max(sequence) OVER (PARTITION BY product_id, epoch ORDER BY recv_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_seq FROM e),
r AS (SELECT *, CASE WHEN is_rest THEN 'snapshot' WHEN epoch = 0 THEN 'before_snapshot'
                     WHEN sequence <= last_seq THEN 'stale' WHEN sequence > last_seq + 1 THEN 'gap' ELSE 'ok' END AS raw
      FROM l),
g AS (SELECT *, min(CASE WHEN raw = 'gap' THEN recv_id END) OVER (PARTITION BY product_id, epoch) AS first_gap FROM r)
SELECT *, CASE WHEN NOT is_rest AND first_gap IS NOT NULL AND recv_id > first_gap THEN 'before_snapshot' ELSE raw END AS status
FROM g
"""

SEQUENCE_CHECK_SQL = """
SELECT recv_id, product_id, CASE WHEN is_rest THEN NULL ELSE type END AS type, sequence, status
FROM (""" + SEQUENCE_STATUS_SQL + """)
"""

# DuckDB reference: 'ok' executions as taker-side trades.
FEED_TRADES_SQL = """
SELECT recv_id, 'NORVEX' AS exchange, product_id AS symbol,
       CASE WHEN json_extract_string(j, '$.side') = 'buy' THEN 'sell' ELSE 'buy' END AS side,
       TRY_CAST(json_extract_string(j, '$.size') AS DOUBLE) AS size,
       TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) AS price,
       TRY_CAST(json_extract_string(j, '$.trade_id') AS BIGINT) AS trade_id,
       CASE WHEN t IS NULL OR epoch_us(t) = 0 THEN receipt_ts ELSE t END AS ts,
       json_extract_string(j, '$.maker_order_id') AS maker_order_id,
       json_extract_string(j, '$.taker_order_id') AS taker_order_id
FROM (SELECT *, TRY_CAST(nullif(json_extract_string(j, '$.time'), '') AS TIMESTAMPTZ) AS t FROM (""" + SEQUENCE_STATUS_SQL + """))
WHERE status = 'ok' AND type IN ('match', 'last_match')
"""

# DuckDB reference: the taker's order type from its latest 'received' with no 'done' in between.
TRADE_ORDER_TYPE_SQL = """
WITH s AS (""" + SEQUENCE_STATUS_SQL + """),
tr AS (SELECT recv_id, TRY_CAST(json_extract_string(j, '$.trade_id') AS BIGINT) AS trade_id,
              json_extract_string(j, '$.taker_order_id') AS oid FROM s
       WHERE status = 'ok' AND type IN ('match', 'last_match')),
mk AS (SELECT recv_id, json_extract_string(j, '$.order_id') AS oid, type AS kind,
              json_extract_string(j, '$.order_type') AS order_type FROM s
       WHERE status = 'ok' AND type IN ('received', 'done')),
u AS (SELECT recv_id, oid, NULL AS trade_id, kind, order_type, false AS is_trade FROM mk
      UNION ALL SELECT recv_id, oid, trade_id, NULL, NULL, true FROM tr),
w AS (SELECT *, last_value(CASE WHEN NOT is_trade THEN {'kind': kind, 'order_type': order_type} END IGNORE NULLS)
                  OVER (PARTITION BY oid ORDER BY recv_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM u)
SELECT recv_id, trade_id::BIGINT AS trade_id, oid AS taker_order_id,
       CASE WHEN prev.kind = 'received' THEN prev.order_type END AS order_type
FROM w WHERE is_trade
"""


# DuckDB reference: orders resting at the end, folding each order's events of the last REST epoch.
L3_ORDERS_SQL = """
WITH s AS (""" + SEQUENCE_STATUS_SQL + """),
ep AS (SELECT product_id, epoch, max((status = 'gap')::INT) AS gap FROM s GROUP BY ALL),
fin AS (SELECT product_id, max(epoch) AS le, arg_max(gap, epoch) AS lg FROM ep GROUP BY product_id),
cur AS (SELECT s.* FROM s JOIN fin USING (product_id) WHERE epoch = le AND epoch > 0 AND lg = 0),
rest AS (
  SELECT product_id, recv_id, side, lv[3] AS order_id, 'add' AS op,
         TRY_CAST(lv[1] AS DECIMAL(38,18)) AS price, TRY_CAST(lv[2] AS DECIMAL(38,18)) AS size, idx
  FROM (
    SELECT product_id, recv_id, 'bid' AS side, unnest(CAST(json_extract(j, '$.bids') AS VARCHAR[][])) AS lv,
           unnest(generate_series(1, len(CAST(json_extract(j, '$.bids') AS VARCHAR[][])))) AS idx
    FROM cur WHERE is_rest
    UNION ALL
    SELECT product_id, recv_id, 'ask' AS side, unnest(CAST(json_extract(j, '$.asks') AS VARCHAR[][])) AS lv,
           100000000 + unnest(generate_series(1, len(CAST(json_extract(j, '$.asks') AS VARCHAR[][])))) AS idx
    FROM cur WHERE is_rest)),
ok AS (SELECT * FROM cur WHERE status = 'ok'),
msg AS (
  SELECT product_id, recv_id, CASE WHEN json_extract_string(j, '$.side') = 'buy' THEN 'bid' ELSE 'ask' END AS side,
         CASE type WHEN 'match' THEN json_extract_string(j, '$.maker_order_id') ELSE json_extract_string(j, '$.order_id') END AS order_id,
         CASE type WHEN 'open' THEN 'add' ELSE type END AS op,
         TRY_CAST(json_extract_string(j, '$.price') AS DECIMAL(38,18)) AS price,
         TRY_CAST(CASE type WHEN 'open' THEN json_extract_string(j, '$.remaining_size')
                            WHEN 'match' THEN json_extract_string(j, '$.size')
                            WHEN 'change' THEN json_extract_string(j, '$.new_size') END AS DECIMAL(38,18)) AS size,
         0 AS idx
  FROM ok
  WHERE type IN ('open', 'match') OR (type IN ('change', 'done') AND json_extract_string(j, '$.price') IS NOT NULL)),
ev AS (SELECT * FROM rest UNION ALL SELECT * FROM msg),
per AS (
  SELECT product_id, order_id,
         list({'op': op, 'side': side, 'price': price, 'size': size} ORDER BY recv_id, idx) AS evs
  FROM ev WHERE order_id IS NOT NULL GROUP BY ALL),
folded AS (
  SELECT product_id, order_id, list_reduce(evs, lambda acc, e:
    CASE WHEN e.op = 'add' THEN {'present': true, 'side': e.side, 'price': e.price, 'size': e.size}
         WHEN acc.present AND e.op = 'match' THEN {'present': acc.size - e.size > 0, 'side': acc.side, 'price': acc.price, 'size': acc.size - e.size}
         WHEN acc.present AND e.op = 'change' THEN {'present': true, 'side': acc.side, 'price': acc.price, 'size': e.size}
         WHEN acc.present AND e.op = 'done' THEN {'present': false, 'side': acc.side, 'price': acc.price, 'size': acc.size}
         ELSE acc END,
    {'present': false, 'side': NULL::VARCHAR, 'price': NULL::DECIMAL(38,18), 'size': NULL::DECIMAL(38,18)}) AS st
  FROM per)
SELECT product_id, order_id, st.side AS side, CAST(st.price AS DOUBLE) AS price, CAST(st.size AS DOUBLE) AS size
FROM folded WHERE st.present
"""

# DuckDB reference: resting orders collapsed to price levels.
L3_LEVELS_SQL = """
SELECT product_id, side, price, sum(size) AS total_size, count(*)::BIGINT AS num_orders FROM (""" + L3_ORDERS_SQL + """) GROUP BY ALL
"""


# DuckDB reference: L2 book after the last level-two message of each receipt second,
# as the latest event of every level at or before that message within its snapshot epoch.
L2_BOOKS_SQL = """
WITH p AS (""" + FEED_PARSED_SQL + """),
m AS (SELECT * FROM p WHERE j IS NOT NULL AND source = 'ws' AND type IN ('snapshot', 'l2update') AND product_id IS NOT NULL),
e AS (SELECT *, sum((type = 'snapshot')::INT) OVER (PARTITION BY product_id ORDER BY recv_id ROWS UNBOUNDED PRECEDING) AS epoch FROM m),
em AS (SELECT product_id, date_trunc('second', receipt_ts) AS ts_bin, max(recv_id) AS r FROM e GROUP BY ALL),
emx AS (SELECT em.*, e.epoch FROM em JOIN e ON e.product_id = em.product_id AND e.recv_id = em.r),
raw AS (
  SELECT product_id, epoch, recv_id, 'bid' AS side, false AS is_update,
         unnest(CAST(json_extract(j, '$.bids') AS VARCHAR[][])) AS l,
         unnest(generate_series(1, len(CAST(json_extract(j, '$.bids') AS VARCHAR[][])))) AS idx
  FROM e WHERE type = 'snapshot' AND epoch > 0
  UNION ALL
  SELECT product_id, epoch, recv_id, 'ask', false,
         unnest(CAST(json_extract(j, '$.asks') AS VARCHAR[][])),
         100000000 + unnest(generate_series(1, len(CAST(json_extract(j, '$.asks') AS VARCHAR[][]))))
  FROM e WHERE type = 'snapshot' AND epoch > 0
  UNION ALL
  SELECT product_id, epoch, recv_id, NULL, true,
         unnest(CAST(json_extract(j, '$.changes') AS VARCHAR[][])),
         unnest(generate_series(1, len(CAST(json_extract(j, '$.changes') AS VARCHAR[][]))))
  FROM e WHERE type = 'l2update' AND epoch > 0),
lv AS (
  SELECT product_id, epoch, recv_id, idx,
         CASE WHEN NOT is_update THEN side WHEN l[1] = 'buy' THEN 'bid' WHEN l[1] = 'sell' THEN 'ask' END AS side,
         TRY_CAST(CASE WHEN is_update THEN l[2] ELSE l[1] END AS DECIMAL(38,18)) AS price,
         TRY_CAST(CASE WHEN is_update THEN l[3] ELSE l[2] END AS DECIMAL(38,18)) AS size,
         is_update
  FROM raw),
ok AS (SELECT * FROM lv WHERE side IS NOT NULL AND price IS NOT NULL AND size IS NOT NULL AND (NOT is_update OR size >= 0)),
vis AS (
  SELECT x.product_id, x.ts_bin, o.side, o.price,
         arg_max({'size': o.size, 'gone': o.is_update AND o.size = 0}, (o.recv_id, o.idx)) AS last
  FROM emx x JOIN ok o ON o.product_id = x.product_id AND o.epoch = x.epoch AND o.recv_id <= x.r
  GROUP BY ALL)
SELECT * FROM (
  SELECT product_id, ts_bin, side,
         row_number() OVER (PARTITION BY product_id, ts_bin, side
                            ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END)::INT AS level,
         CAST(price AS DOUBLE) AS price, CAST(last.size AS DOUBLE) AS size
  FROM vis WHERE NOT last.gone)
WHERE level <= 2000
"""
