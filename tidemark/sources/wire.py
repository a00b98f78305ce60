"""Decode and validate topic messages (trades and book snapshots).

Messages are parsed once with ``try_parse_json`` into a VARIANT, which keeps
the JSON type of every field, so the rules can tell a quoted number from a
bare one. Each decoder returns the decoded columns plus ``reason``: NULL for a
good message, ``'malformed'`` when the text is not a JSON object, else
``'bad_field'``. The same expressions run on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.books import side_from_map
from tidemark.functions.once import with_once
from tidemark.functions.timebins import ts_from_ns, yyyymm

TRADE_FIELDS = ["exchange", "symbol", "side", "price", "size", "ts", "trade_id"]
BOOK_FIELDS = ["exchange", "symbol", "ts", "bid", "ask"]

TRADE_OUTPUT = [
    "symbol", "ts", "ts_ns", "exchange", "side", "size", "price", "trade_id",
    "kafka_partition", "kafka_offset", "yyyymm",
]
BOOK_OUTPUT = [
    "exchange", "symbol", "ts", "ts_ns", "bids", "asks", "kafka_partition", "kafka_offset", "yyyymm",
]
TOPIC_KEY = ["kafka_partition", "kafka_offset"]


def _vtype(v: Column) -> Column:
    """JSON type name of a variant value (NULL for a missing field)."""
    return F.schema_of_variant(v)


def is_json_string(v: Column) -> Column:
    """The variant holds a JSON string."""
    return F.coalesce(_vtype(v) == F.lit("STRING"), F.lit(False))


def is_json_integer(v: Column) -> Column:
    """The variant holds a JSON integer."""
    return F.coalesce(_vtype(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))


def is_json_number(v: Column) -> Column:
    """The variant holds a JSON number (integer, decimal or float)."""
    t = _vtype(v)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False))


def only_object(value: Column, fields: str) -> Column:
    """The named fields of a JSON object; NULL if the text is anything but one object.

    The parser stops at the object's end. Inside brackets, whatever follows it
    makes the text invalid or the list longer. Of a repeated key the last counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))), "$", f"array<struct<{fields}>>")
    return F.when(F.size(listed) == 1, F.get(listed, 0))


def _fields(value: Column, names: list[str]) -> Column:
    """Top-level fields of a message as variants, which keep their JSON types."""
    return only_object(value, ", ".join(f"`{n}`: variant" for n in names))


def decode_trades(wire: DataFrame) -> DataFrame:
    """Trade topic records to typed trades plus a ``reason`` for rejects."""
    f = with_once(wire, "_f", _fields(F.col("value"), TRADE_FIELDS))
    g = F.col("_f")
    good_fields = (
        is_json_string(g["exchange"])
        & is_json_string(g["symbol"])
        & is_json_number(g["price"])
        & is_json_number(g["size"])
        & is_json_integer(g["ts"])
    )
    ts_ns = F.try_variant_get(g["ts"], "$", "bigint")
    tid = F.try_variant_get(g["trade_id"], "$", "string")
    out = f.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        "value",
        F.when(g.isNull(), F.lit("malformed")).when(~good_fields, F.lit("bad_field")).alias("reason"),
        F.try_variant_get(g["symbol"], "$", "string").alias("symbol"),
        F.try_variant_get(g["exchange"], "$", "string").alias("exchange"),
        F.try_variant_get(g["side"], "$", "string").alias("side"),
        F.try_variant_get(g["size"], "$", "double").alias("size"),
        F.try_variant_get(g["price"], "$", "double").alias("price"),
        tid.try_cast("bigint").alias("trade_id"),
        ts_ns.alias("ts_ns"),
    )
    return out.withColumn("ts", ts_from_ns("ts_ns")).withColumn("yyyymm", yyyymm("ts"))


BOOK_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
BOOK_MESSAGE = (
    "struct<exchange: variant, symbol: variant, ts: variant, "
    "bid: map<string,double>, ask: map<string,double>, _corrupt: string>"
)


def _side_ok(m: Column) -> Column:
    """A side read strictly as ``map<price text, number>`` is good when every key reads as a number.

    The typed JSON reader leaves a side NULL when it is missing, null, not an
    object, or holds a value that is not a JSON number; a quoted ``"NaN"`` or
    ``"Infinity"`` is the one text it lets through, so non-finite sizes are
    rejected here too.
    """
    levels_ok = F.forall(
        F.map_entries(m),
        lambda e: e["key"].try_cast("double").isNotNull() & ~F.isnan(e["value"]) & (F.abs(e["value"]) < F.lit(float("inf"))),
    )
    return m.isNotNull() & F.coalesce(levels_ok, F.lit(False))


def decode_books(wire: DataFrame, sort_sides: bool = True) -> DataFrame:
    """Book topic records to typed snapshots with numerically sorted sides.

    One typed JSON read per message: scalar fields arrive as VARIANT (so their
    JSON type can be checked), sides as strict numeric maps. Only records the
    reader flags as corrupt are parsed again, to tell text that is not a JSON
    object ('malformed') from an object with a bad field. With ``sort_sides``
    false the sides stay unsorted maps ``bid_map`` / ``ask_map``, for jobs that
    keep only a few books and sort those.
    """
    f = with_once(wire, "_f", F.from_json(F.col("value"), BOOK_MESSAGE, BOOK_OPTIONS))
    g = F.col("_f")
    corrupt = g.isNull() | g["_corrupt"].isNotNull()
    is_object = _fields(F.col("value"), ["ts"]).isNotNull()
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col("value"), F.lit("]"))) == 1, F.lit(False))
    good_fields = (
        is_json_string(g["exchange"])
        & is_json_string(g["symbol"])
        & is_json_integer(g["ts"])
        & _side_ok(g["bid"])
        & _side_ok(g["ask"])
    )
    reason = (
        F.when(corrupt, F.when(is_object, F.lit("bad_field")).otherwise(F.lit("malformed")))
        .when(~alone, F.lit("malformed"))
        .when(~good_fields, F.lit("bad_field"))
    )
    out = f.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        "value",
        reason.alias("reason"),
        F.try_variant_get(g["exchange"], "$", "string").alias("exchange"),
        F.try_variant_get(g["symbol"], "$", "string").alias("symbol"),
        F.try_variant_get(g["ts"], "$", "bigint").alias("ts_ns"),
        g["bid"].alias("_bid"),
        g["ask"].alias("_ask"),
    )
    out = out.withColumn("ts", ts_from_ns("ts_ns")).withColumn("yyyymm", yyyymm("ts"))
    if not sort_sides:
        return out.withColumnRenamed("_bid", "bid_map").withColumnRenamed("_ask", "ask_map")
    return (
        out.withColumn("bids", F.when(F.col("reason").isNull(), side_from_map("_bid", True)))
        .withColumn("asks", F.when(F.col("reason").isNull(), side_from_map("_ask", False)))
        .drop("_bid", "_ask")
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """Each topic record once: replays share partition, offset, time and value."""
    return df.dropDuplicates(TOPIC_KEY)


def good_trades(wire: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Distinct good trades of the topic (batch form of the trade ingest)."""
    d = decode_trades(distinct_records(wire)).filter(F.col("reason").isNull())
    return d.select(*TRADE_OUTPUT, *(["kafka_ts"] if keep_arrival else []))


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejected records with their reason, columns as the quarantine keeps them."""
    return decoded.filter(F.col("reason").isNotNull()).select("kafka_partition", "kafka_offset", "kafka_ts", "value", "reason")


def trade_quarantine(wire: DataFrame) -> DataFrame:
    """Distinct trade records that fail decoding, with the reason."""
    return rejected(decode_trades(distinct_records(wire)))


def good_books(wire: DataFrame, keep_arrival: bool = False, sort_sides: bool = True, replays: bool = False) -> DataFrame:
    """Distinct good book snapshots (batch form of the book ingest).

    With ``replays`` repeated records stay, which spares a shuffle of the raw
    messages where only the last-arrived book counts.
    """
    d = decode_books(wire if replays else distinct_records(wire), sort_sides).filter(F.col("reason").isNull())
    cols = BOOK_OUTPUT if sort_sides else [c for c in BOOK_OUTPUT if c not in ("bids", "asks")] + ["bid_map", "ask_map"]
    return d.select(*cols, *(["kafka_ts"] if keep_arrival else []))


def book_quarantine(wire: DataFrame) -> DataFrame:
    """Distinct book records that fail decoding, with the reason."""
    return rejected(decode_books(distinct_records(wire)))


NUMBER = r"^-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def list_form_sides(messages: DataFrame) -> DataFrame:
    """Books sent as lists of ``{price, qty}`` to one row per side with parallel arrays, in message order.

    Numbers may be quoted. A message with a missing side or an unreadable
    price or quantity gives no row; an empty side gives empty arrays.
    """
    levels = "array<struct<price: string, qty: string>>"
    parsed = with_once(messages, "_m", only_object(F.col("value"), f"symbol: variant, bids: {levels}, asks: {levels}"))

    def readable(side: Column) -> Column:
        return F.coalesce(F.forall(side, lambda x: F.coalesce(x["price"].rlike(NUMBER) & x["qty"].rlike(NUMBER), F.lit(False))), F.lit(False))

    def row(side: str, values: Column) -> Column:
        price = F.transform(values, lambda x: x["price"].try_cast("double")).alias("price")
        qty = F.transform(values, lambda x: x["qty"].try_cast("double")).alias("qty")
        return F.struct(F.lit(side).alias("side"), price, qty)

    m = F.col("_m")
    good = parsed.filter(is_json_string(m["symbol"]) & readable(m["bids"]) & readable(m["asks"]))
    return good.select(
        "ts", F.try_variant_get(m["symbol"], "$", "string").alias("symbol"),
        F.inline(F.array(row("bid", m["bids"]), row("ask", m["asks"]))),
    )


def trade_message(
    exchange: Column, symbol: Column, side: Column, price: Column, size: Column,
    ts_ns: Column, receipt_ns: Column, trade_id: Column,
) -> Column:
    """Trade-topic JSON text: numbers bare, times as epoch-ns integers, trade_id as text."""
    return F.to_json(
        F.struct(
            exchange.alias("exchange"),
            symbol.alias("symbol"),
            side.alias("side"),
            price.alias("price"),
            size.alias("size"),
            ts_ns.alias("ts"),
            receipt_ns.alias("receipt_ts"),
            trade_id.cast("string").alias("trade_id"),
        )
    )


# DuckDB reference: each distinct trade record, classified by the same typing rules.
TRADE_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM trade_wire),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM d),
c AS (SELECT *, CASE WHEN jv IS NULL THEN NULL WHEN json_type(jv) = 'OBJECT' THEN jv END AS j FROM v),
t AS (
  SELECT *,
         CASE WHEN j IS NULL THEN 'malformed'
              WHEN coalesce(json_type(j, '$.exchange') = 'VARCHAR', false)
               AND coalesce(json_type(j, '$.symbol') = 'VARCHAR', false)
               AND coalesce(json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)
               AND coalesce(json_type(j, '$.size') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)
               AND coalesce(json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT'), false) THEN NULL
              ELSE 'bad_field' END AS reason
  FROM c)
SELECT * EXCLUDE (jv) FROM t
"""

# DuckDB reference: the good trades of the topic, as the ingest appends them.
GOOD_TRADES_SQL = """
WITH r AS (""" + TRADE_RECORDS_SQL + """)
SELECT json_extract_string(j, '$.symbol') AS symbol,
       to_timestamp(0) + to_microseconds(CAST(json_extract(j, '$.ts') AS BIGINT) // 1000) AS ts,
       CAST(json_extract(j, '$.ts') AS BIGINT) AS ts_ns,
       json_extract_string(j, '$.exchange') AS exchange,
       json_extract_string(j, '$.side') AS side,
       CAST(json_extract(j, '$.size') AS DOUBLE) AS size,
       CAST(json_extract(j, '$.price') AS DOUBLE) AS price,
       TRY_CAST(json_extract_string(j, '$.trade_id') AS BIGINT) AS trade_id,
       kafka_partition, kafka_offset,
       CAST(year(to_timestamp(0) + to_microseconds(CAST(json_extract(j, '$.ts') AS BIGINT) // 1000)) * 100
          + month(to_timestamp(0) + to_microseconds(CAST(json_extract(j, '$.ts') AS BIGINT) // 1000)) AS INTEGER) AS yyyymm,
       kafka_ts
FROM r WHERE reason IS NULL
"""

# DuckDB reference: rejected trade records with their reason.
TRADE_QUARANTINE_SQL = """
SELECT kafka_partition, kafka_offset, kafka_ts, value, reason FROM (""" + TRADE_RECORDS_SQL + """) WHERE reason IS NOT NULL
"""

# DuckDB reference: the ingested trade history (good trades without arrival time).
TRADE_INGEST_SQL = """
SELECT * EXCLUDE (kafka_ts) FROM (""" + GOOD_TRADES_SQL + """)
"""


# DuckDB reference: each distinct book record, classified, with numerically sorted sides when good.
BOOK_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM book_wire),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM d),
c AS (SELECT *, CASE WHEN jv IS NULL THEN NULL WHEN json_type(jv) = 'OBJECT' THEN jv END AS j FROM v),
s AS (
  SELECT *,
         CASE WHEN coalesce(json_type(j, '$.bid') = 'OBJECT', false) THEN json_extract(j, '$.bid') END AS b,
         CASE WHEN coalesce(json_type(j, '$.ask') = 'OBJECT', false) THEN json_extract(j, '$.ask') END AS a
  FROM c),
k AS (
  SELECT *,
         b IS NOT NULL AND coalesce(list_bool_and(list_transform(json_keys(b), lambda x:
             TRY_CAST(x AS DOUBLE) IS NOT NULL AND json_type(b, '$."' || x || '"') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))), true) AS bid_ok,
         a IS NOT NULL AND coalesce(list_bool_and(list_transform(json_keys(a), lambda x:
             TRY_CAST(x AS DOUBLE) IS NOT NULL AND json_type(a, '$."' || x || '"') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))), true) AS ask_ok
  FROM s),
t AS (
  SELECT *,
         CASE WHEN j IS NULL THEN 'malformed'
              WHEN coalesce(json_type(j, '$.exchange') = 'VARCHAR', false)
               AND coalesce(json_type(j, '$.symbol') = 'VARCHAR', false)
               AND coalesce(json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT'), false)
               AND bid_ok AND ask_ok THEN NULL
              ELSE 'bad_field' END AS reason
  FROM k)
SELECT * EXCLUDE (jv) FROM t
"""

# DuckDB reference: the good books of the topic, as the book ingest appends them.
GOOD_BOOKS_SQL = """
WITH r AS (""" + BOOK_RECORDS_SQL + """)
SELECT json_extract_string(j, '$.exchange') AS exchange,
       json_extract_string(j, '$.symbol') AS symbol,
       to_timestamp(0) + to_microseconds(CAST(json_extract(j, '$.ts') AS BIGINT) // 1000) AS ts,
       CAST(json_extract(j, '$.ts') AS BIGINT) AS ts_ns,
       list_sort(list_transform(json_keys(b), lambda x: {'price': CAST(x AS DOUBLE), 'size': CAST(json_extract(b, '$."' || x || '"') AS DOUBLE)}), 'DESC') AS bids,
       list_sort(list_transform(json_keys(a), lambda x: {'price': CAST(x AS DOUBLE), 'size': CAST(json_extract(a, '$."' || x || '"') AS DOUBLE)}), 'ASC') AS asks,
       kafka_partition, kafka_offset,
       CAST(year(to_timestamp(0) + to_microseconds(CAST(json_extract(j, '$.ts') AS BIGINT) // 1000)) * 100
          + month(to_timestamp(0) + to_microseconds(CAST(json_extract(j, '$.ts') AS BIGINT) // 1000)) AS INTEGER) AS yyyymm,
       kafka_ts
FROM r WHERE reason IS NULL
"""

# DuckDB reference: rejected book records with their reason.
BOOK_QUARANTINE_SQL = """
SELECT kafka_partition, kafka_offset, kafka_ts, value, reason FROM (""" + BOOK_RECORDS_SQL + """) WHERE reason IS NOT NULL
"""

# DuckDB reference: the ingested book history.
BOOK_INGEST_SQL = """
SELECT * EXCLUDE (kafka_ts) FROM (""" + GOOD_BOOKS_SQL + """)
"""
