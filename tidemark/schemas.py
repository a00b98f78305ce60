"""Declared schemas of every stored table and topic message."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORED_LEVEL = _s(("price", StringType()), ("size", DoubleType()))
LEVEL = _s(("price", DoubleType()), ("size", DoubleType()))
LEVELS = ArrayType(LEVEL, True)

TRADE_TICKS = _s(
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("ts_ns", LongType()),
    ("exchange", StringType()),
    ("side", StringType()),
    ("size", DoubleType()),
    ("price", DoubleType()),
    ("trade_id", LongType()),
    ("kafka_offset", LongType()),
)

TOPIC = _s(
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("kafka_ts", TimestampType()),
    ("value", StringType()),
)
TRADE_WIRE = TOPIC
BOOK_WIRE = TOPIC

BOOK_SNAPS = _s(
    ("exchange", StringType()),
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("ts_ns", LongType()),
    ("bid", ArrayType(STORED_LEVEL, True)),
    ("ask", ArrayType(STORED_LEVEL, True)),
)

FEED_MSGS = _s(
    ("recv_id", LongType()),
    ("receipt_ts", TimestampType()),
    ("conn_id", IntegerType()),
    ("source", StringType()),
    ("value", StringType()),
)

INSTRUMENTS = _s(
    ("product_id", StringType()),
    ("base_currency", StringType()),
    ("quote_currency", StringType()),
    ("quote_increment", StringType()),
    ("base_min_size", StringType()),
    ("status", StringType()),
    ("display_name", StringType()),
    ("listed_at", TimestampType()),
)

# Blockchain transactions: fifteen declared columns.
CHAIN_TXS = _s(
    ("hash", StringType()),
    ("version", LongType()),
    ("size", LongType()),
    ("block_hash", StringType()),
    ("block_number", LongType()),
    ("index", LongType()),
    ("virtual_size", LongType()),
    ("lock_time", LongType()),
    ("input_count", LongType()),
    ("output_count", LongType()),
    ("is_coinbase", BooleanType()),
    ("output_value", DoubleType()),
    ("last_modified", TimestampType()),
    ("fee", DoubleType()),
    ("input_value", DoubleType()),
)

# Order books of a producer that sends each side as a list of levels.
BOOK_LISTS = _s(("msg_id", LongType()), ("ts", TimestampType()), ("value", StringType()))

# Lines of ad-hoc CSV exports.
TRADE_CSV = _s(("line_id", LongType()), ("line", StringType()))

# Decoded trade topic message, with its topic coordinates and month key.
INGESTED_TRADE = _s(
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("ts_ns", LongType()),
    ("exchange", StringType()),
    ("side", StringType()),
    ("size", DoubleType()),
    ("price", DoubleType()),
    ("trade_id", LongType()),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("yyyymm", IntegerType()),
)

INGESTED_BOOK = _s(
    ("exchange", StringType()),
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("ts_ns", LongType()),
    ("bids", LEVELS),
    ("asks", LEVELS),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("yyyymm", IntegerType()),
)

TABLES = {
    "trade_ticks": TRADE_TICKS,
    "trade_wire": TRADE_WIRE,
    "book_wire": BOOK_WIRE,
    "book_snaps": BOOK_SNAPS,
    "feed_msgs": FEED_MSGS,
    "instruments": INSTRUMENTS,
    "chain_txs": CHAIN_TXS,
    "book_lists": BOOK_LISTS,
    "trade_csv": TRADE_CSV,
}
