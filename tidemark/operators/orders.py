"""What became of each order of the venue feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.feed import SEQUENCE_STATUS_SQL, event_time
from tidemark.sources.feed import text


def order_lifecycles(statuses: DataFrame, trades: DataFrame) -> DataFrame:
    """One row per order received: how much of it filled, at what average price, how it ended and how long it lived.

    ``statuses`` are the checked feed messages, ``trades`` the feed trades made
    from them. All messages of an order meet in one grouping by product and order
    id, so no join is needed. An order without a 'done' message still rests, or
    its end was lost in a gap; its outcome is NULL.
    """
    g = F.col("_f")
    messages = statuses.filter((F.col("status") == "ok") & F.col("kind").isin("received", "done"))
    placed = F.struct("recv_id", text(g["side"]).alias("side"), text(g["order_type"]).alias("order_type"), event_time(g).alias("ts"))
    ended = F.struct("recv_id", text(g["reason"]).alias("outcome"), event_time(g).alias("ts"))
    marks = messages.select(
        "product_id", text(g["order_id"]).alias("order_id"),
        F.when(F.col("kind") == "received", placed).alias("placed"), F.when(F.col("kind") == "done", ended).alias("ended"),
    )
    # An order that trades with itself has one fill.
    sides = F.explode(F.array_distinct(F.array("maker_order_id", "taker_order_id"))).alias("order_id")
    fills = trades.select(F.col("symbol").alias("product_id"), sides, "price", "size", F.lit(1).alias("fill"))
    events = marks.unionByName(fills, allowMissingColumns=True)
    orders = events.filter("product_id IS NOT NULL AND order_id IS NOT NULL").groupBy("product_id", "order_id").agg(
        F.min("placed").alias("placed"), F.min("ended").alias("ended"), F.count("fill").alias("num_fills"),
        F.coalesce(F.sum("size"), F.lit(0.0)).alias("filled_size"), F.sum(F.col("price") * F.col("size")).alias("paid"),
    )
    lifetime = (F.unix_micros("ended.ts") - F.unix_micros("placed.ts")) / F.lit(1e6)
    return orders.filter("placed IS NOT NULL").select(
        "product_id", "order_id", "placed.side", "placed.order_type", F.col("placed.ts").alias("placed_ts"), "num_fills", "filled_size",
        F.try_divide("paid", "filled_size").alias("avg_price"), "ended.outcome", F.col("ended.ts").alias("ended_ts"), lifetime.alias("lifetime_s"),
    )


# DuckDB reference: orders joined to their fills and their first end.
ORDER_LIFECYCLES_SQL = """
WITH m AS (
  SELECT *, json_extract_string(j, '$.order_id') AS order_id,
         CASE WHEN t IS NULL OR epoch_us(t) = 0 THEN receipt_ts ELSE t END AS at
  FROM (SELECT *, TRY_CAST(nullif(json_extract_string(j, '$.time'), '') AS TIMESTAMPTZ) AS t FROM (""" + SEQUENCE_STATUS_SQL + """))
  WHERE status = 'ok'),
placed AS (SELECT * FROM m WHERE type = 'received' AND order_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY product_id, order_id ORDER BY recv_id) = 1),
ended AS (SELECT * FROM m WHERE type = 'done' QUALIFY row_number() OVER (PARTITION BY product_id, order_id ORDER BY recv_id) = 1),
tr AS (SELECT recv_id, product_id, TRY_CAST(json_extract_string(j, '$.size') AS DOUBLE) AS size,
              TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) AS price,
              json_extract_string(j, '$.maker_order_id') AS maker, json_extract_string(j, '$.taker_order_id') AS taker
       FROM m WHERE type IN ('match', 'last_match')),
fills AS (SELECT product_id, order_id, count(*) AS n, coalesce(sum(size), 0) AS size, sum(price * size) AS paid
          FROM (SELECT product_id, maker AS order_id, price, size FROM tr
                UNION ALL SELECT product_id, taker, price, size FROM tr WHERE taker IS DISTINCT FROM maker) GROUP BY ALL)
SELECT p.product_id, p.order_id, json_extract_string(p.j, '$.side') AS side, json_extract_string(p.j, '$.order_type') AS order_type,
       p.at AS placed_ts, coalesce(f.n, 0)::BIGINT AS num_fills, coalesce(f.size, 0)::DOUBLE AS filled_size,
       CASE WHEN f.size <> 0 THEN f.paid / f.size END AS avg_price, json_extract_string(e.j, '$.reason') AS outcome,
       e.at AS ended_ts, (epoch_us(e.at) - epoch_us(p.at)) / 1e6 AS lifetime_s
FROM placed p LEFT JOIN fills f USING (product_id, order_id) LEFT JOIN ended e USING (product_id, order_id)
"""
