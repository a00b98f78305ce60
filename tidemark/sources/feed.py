"""Parse recorded venue feed messages (WebSocket channels and REST books).

Each message is parsed once into a struct of VARIANT fields; the jobs read
typed values from it. ``kind`` routes a message: ``'malformed'`` when the
text is not a JSON object, ``'rest_book'`` for REST book responses, else the
message ``type`` (``'untyped'`` without one).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.once import with_once
from tidemark.sources.wire import is_json_integer, only_object

FEED_FIELDS = [
    "type", "product_id", "sequence", "time", "side", "size", "price", "trade_id",
    "maker_order_id", "taker_order_id", "order_id", "order_type", "reason", "remaining_size",
    "new_size", "best_bid", "best_ask", "bids", "asks", "changes",
]

# Message kinds the feed handler acts on or deliberately ignores; others are logged as unknown.
HANDLED_KINDS = [
    "ticker", "match", "last_match", "snapshot", "l2update", "open", "done", "change",
    "received", "activate", "subscriptions", "rest_book",
]


def text(v: Column) -> Column:
    """A variant value as text (numbers spelled as in the message)."""
    return F.try_variant_get(v, "$", "string")


def decimal_text(v: Column) -> Column:
    """A decimal given as JSON text (or number), exact, as decimal(38,18)."""
    return text(v).try_cast("decimal(38,18)")


def iso_time(v: Column) -> Column:
    """ISO-8601 text to a UTC instant (microseconds); NULL when absent, empty or not a time."""
    t = text(v)
    return F.when(F.length(t) > 0, t.try_cast("timestamp"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse feed messages once; adds ``_f``, ``kind``, ``product_id`` and ``sequence``."""
    spec = ", ".join(f"`{n}`: variant" for n in FEED_FIELDS)
    f = only_object(F.col("value"), spec)
    rest = F.col("source").startswith("rest:")
    rest_product = F.regexp_extract(F.col("source"), r"/products/([^/?]+)", 1)
    parsed = with_once(feed, "_f", f)
    g = F.col("_f")
    kind = (
        F.when(g.isNull(), F.lit("malformed"))
        .when(rest, F.lit("rest_book"))
        .otherwise(F.coalesce(text(g["type"]), F.lit("untyped")))
    )
    product = F.when(g.isNull(), F.lit(None).cast("string")).when(
        rest, F.when(rest_product != "", rest_product)
    ).otherwise(text(g["product_id"]))
    sequence = F.when(is_json_integer(g["sequence"]), F.try_variant_get(g["sequence"], "$", "bigint"))
    return parsed.withColumn("kind", kind).withColumn("product_id", product).withColumn("sequence", sequence)


def message_router(feed: DataFrame) -> DataFrame:
    """Kind, product, sequence and handled flag of every message."""
    p = parse_feed(feed)
    return p.select(
        "recv_id", "receipt_ts", "kind", "product_id", "sequence",
        F.col("kind").isin(HANDLED_KINDS).alias("handled"),
    )


# DuckDB reference: feed messages parsed as JSON objects, with product and integer sequence.
FEED_PARSED_SQL = """
WITH p AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM feed_msgs),
q AS (SELECT *, CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN jv END AS j FROM p)
SELECT recv_id, receipt_ts, source, j,
       starts_with(source, 'rest:') AS is_rest,
       CASE WHEN j IS NULL THEN NULL
            WHEN starts_with(source, 'rest:') THEN nullif(regexp_extract(source, '/products/([^/?]+)', 1), '')
            ELSE json_extract_string(j, '$.product_id') END AS product_id,
       CASE WHEN coalesce(json_type(j, '$.sequence') IN ('BIGINT', 'UBIGINT'), false)
            THEN CAST(json_extract(j, '$.sequence') AS BIGINT) END AS sequence,
       json_extract_string(j, '$.type') AS type
FROM q
"""

# DuckDB reference: every message routed by kind.
MESSAGE_ROUTER_SQL = """
SELECT recv_id, receipt_ts,
       CASE WHEN j IS NULL THEN 'malformed' WHEN is_rest THEN 'rest_book' ELSE coalesce(type, 'untyped') END AS kind,
       product_id, sequence,
       (CASE WHEN j IS NULL THEN 'malformed' WHEN is_rest THEN 'rest_book' ELSE coalesce(type, 'untyped') END)
         IN ('ticker', 'match', 'last_match', 'snapshot', 'l2update', 'open', 'done', 'change', 'received',
             'activate', 'subscriptions', 'rest_book') AS handled
FROM (""" + FEED_PARSED_SQL + """)
"""

# DuckDB reference: ticker messages as quotes.
TICKER_QUOTES_SQL = """
SELECT recv_id, product_id AS symbol,
       TRY_CAST(json_extract_string(j, '$.best_bid') AS DOUBLE) AS best_bid,
       TRY_CAST(json_extract_string(j, '$.best_ask') AS DOUBLE) AS best_ask,
       coalesce(TRY_CAST(nullif(json_extract_string(j, '$.time'), '') AS TIMESTAMPTZ), receipt_ts) AS ts,
       sequence
FROM (""" + FEED_PARSED_SQL + """) WHERE j IS NOT NULL AND source = 'ws' AND type = 'ticker'
"""
