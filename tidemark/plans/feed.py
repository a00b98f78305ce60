"""Jobs over the recorded venue feed (``feed_msgs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import feed as FD
from tidemark.operators import orders as OR
from tidemark.plans import defaults as D
from tidemark.sources.feed import message_router, parse_feed
from tidemark.sources.tables import read_table


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return parse_feed(read_table(spark, root, "feed_msgs"))


def feed_message_router(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded venue message routed by kind, product and sequence."""
    return message_router(read_table(spark, root, "feed_msgs"))


def feed_sequence_check(spark: SparkSession, root: str) -> DataFrame:
    """Per-product sequence status of every sequenced message and REST book."""
    return FD.sequence_check(_parsed(spark, root))


def _trades(spark: SparkSession, root: str, venue: str) -> DataFrame:
    return FD.feed_trades(FD.with_sequence_status(_parsed(spark, root)), venue)


def feed_trades(spark: SparkSession, root: str, venue: str = D.FEED_VENUE) -> DataFrame:
    """Executions with status 'ok' as taker-side trades."""
    return _trades(spark, root, venue).drop("receipt_ts")


def feed_ticker_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Ticker messages as best bid and ask quotes."""
    return FD.ticker_quotes(_parsed(spark, root))


def l2_book_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Price-level book of each product at the end of every receipt second with changes."""
    return FD.l2_book_rebuild(_parsed(spark, root))


def l3_book_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Orders resting at the end of the feed, per product."""
    return FD.l3_book_rebuild(FD.with_sequence_status(_parsed(spark, root), reuse=True))


def l3_level_totals(spark: SparkSession, root: str) -> DataFrame:
    """Resting orders collapsed to price levels with total size and order count."""
    return FD.l3_level_totals(l3_book_rebuild(spark, root))


def trade_order_type(spark: SparkSession, root: str, venue: str = D.FEED_VENUE) -> DataFrame:
    """Each feed trade with its taker's order type."""
    statuses = FD.with_sequence_status(_parsed(spark, root), reuse=True)
    return FD.trade_order_type(statuses, FD.feed_trades(statuses, venue))


def order_lifecycles(spark: SparkSession, root: str, venue: str = D.FEED_VENUE) -> DataFrame:
    """Every order of the feed from placement to its end, with its fills."""
    statuses = FD.with_sequence_status(_parsed(spark, root), reuse=True)
    return OR.order_lifecycles(statuses, FD.feed_trades(statuses, venue))


def feed_trade_messages(spark: SparkSession, root: str, venue: str = D.FEED_VENUE) -> DataFrame:
    """Feed trades as trade-topic JSON messages (batch form)."""
    return FD.trade_publish_messages(_trades(spark, root, venue))


def feed_book_messages(spark: SparkSession, root: str, venue: str = D.FEED_VENUE) -> DataFrame:
    """The rebuilt book after every level-two message as book-topic JSON (batch form)."""
    return FD.book_publish_messages(_parsed(spark, root), venue)
