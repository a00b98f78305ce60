"""Price-level books of the venue feed as a stream, right in whatever order messages come.

A book is stored as its levels, not as one value per product. Messages are kept
by the ten minutes in which they were received, with the levels that stood at the
end of each such interval. A micro-batch starts from the levels stored before its
earliest message, reads the messages from there on and writes the books that its
own messages can have changed. So a late message costs the intervals since then,
never the whole feed, and all tasks share the levels and seconds of a busy product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StringType, StructType

from tidemark.functions.timebins import second_bin
from tidemark.operators import feed as FD
from tidemark.storage.history import partitions
from tidemark.streaming.sinks import BATCH, read_latest, read_versions, write_batch

INTERVAL = 600
# Stored levels come before every message of the feed.
BEFORE_ALL = -(2**62)

PAIRS = ArrayType(ArrayType(StringType()))
MESSAGES = (
    StructType().add("product_id", "string").add("recv_id", "long").add("kind", "string").add("receipt_ts", "timestamp")
    .add("event_ts", "timestamp").add("bids", PAIRS).add("asks", PAIRS).add("changes", PAIRS).add("interval", "long")
)
# A row without side marks a product whose book has started, as it may hold no level.
LEVELS = (
    StructType().add("product_id", "string").add("side", "string").add("price", DecimalType(38, 18)).add("size", DecimalType(38, 18))
)
BOOKS = (
    StructType().add("product_id", "string").add("ts_bin", "timestamp").add("side", "string").add("level", "integer")
    .add("price", "double").add("size", "double")
)
PUBLISHED = StructType().add("recv_id", "long").add("product_id", "string").add("value", "string")


class LevelBooks:
    """Stored level-two messages, the levels at the end of each interval, and the books made from them.

    With a ``venue`` there is a book-topic message after every level-two
    message, otherwise the book of every second that had one.
    """

    def __init__(self, spark: SparkSession, root: str, venue: str | None = None, interval: int = INTERVAL):
        self.spark, self.venue, self.interval = spark, venue, interval
        self.messages, self.levels, self.books = f"{root}/messages", f"{root}/levels", f"{root}/books"

    def _opening(self, first: int, batch_id: int) -> DataFrame:
        """The levels at the end of the last interval before ``first``, as batches before ``batch_id`` left them."""
        for interval in sorted((int(i) for i in partitions(self.spark, self.levels, "interval")), reverse=True):
            if interval < first:
                folder = f"{self.levels}/interval={interval}"
                written = [int(b) for b in partitions(self.spark, folder, BATCH) if int(b) < batch_id]
                if written:
                    return self.spark.read.schema(LEVELS).parquet(f"{folder}/{BATCH}={max(written)}")
        return self.spark.createDataFrame([], LEVELS)

    def _closing(self, staged: DataFrame, spans: DataFrame, first: int) -> DataFrame:
        """The levels at the end of every interval from ``first`` on, for all products started by then."""
        intervals = sorted(int(i) for i in partitions(self.spark, self.messages, "interval") if int(i) >= first)
        last = staged.groupBy("product_id", "interval").agg(
            F.max("k").alias("k"), F.min(F.when(F.col("kind") == "snapshot", F.col("k"))).alias("started")
        )
        reached = last.groupBy("product_id").agg(F.collect_list(F.struct("interval", "k")).alias("reached"), F.min("started").alias("started"))

        def stop(interval: Column) -> Column:
            before = F.filter("reached", lambda r: r["interval"] <= interval)
            return F.struct(interval.alias("interval"), F.array_max(before)["k"].alias("k"))

        stops = reached.select("product_id", F.filter(
            F.transform(F.array(*[F.lit(i).cast("long") for i in intervals]), stop), lambda s: s["k"] >= F.col("started")
        ).alias("stops"))
        standing = spans.join(stops, "product_id").select(
            "product_id", "side", "price", "size",
            F.explode(F.filter("stops", lambda s: (s["k"] >= F.col("k")) & (s["k"] < F.col("end")))["interval"]).alias("interval"),
        )
        started = stops.select("product_id", F.explode("stops.interval").alias("interval"))
        return standing.unionByName(started, allowMissingColumns=True)

    def apply(self, parsed: DataFrame, batch_id: int) -> None:
        """Store a batch of parsed feed messages and renew the books they change. A retried batch replaces its first attempt."""
        interval = F.floor(F.unix_seconds("receipt_ts") / self.interval).cast("long")
        write_batch(FD.l2_changes(parsed).withColumn("interval", interval), self.messages, batch_id, ["interval"])
        stored = read_versions(self.spark, self.messages, MESSAGES)
        unit_name = "recv_id" if self.venue else "ts_bin"
        unit = F.col("recv_id") if self.venue else second_bin("receipt_ts")
        own = stored.filter(F.col(BATCH) == batch_id).groupBy("product_id").agg(
            F.min(unit).alias("from_unit"), F.min("interval").alias("interval"), F.min(F.unix_seconds("receipt_ts")).alias("since")
        ).persist()
        first, since = own.agg(F.min("interval"), F.min("since")).first()
        if first is None:
            own.unpersist()
            return
        # All seconds before the batch's earliest message count as one unit, which gets no book.
        earlier = F.lit(BEFORE_ALL) if self.venue else F.timestamp_seconds(F.lit(since - 1))
        unit = F.when(F.unix_seconds("receipt_ts") >= since, unit).otherwise(earlier)
        opening = self._opening(first, batch_id)
        markers = opening.filter("side IS NULL").select(
            "product_id", F.lit(BEFORE_ALL).alias("recv_id"), F.lit("snapshot").alias("kind"), F.lit(first - 1).cast("long").alias("interval"),
        )
        recent = stored.filter((F.col("interval") >= first) & (F.col(BATCH) <= batch_id)).drop(BATCH)
        msgs = FD.with_snapshot_epoch(recent.unionByName(markers, allowMissingColumns=True))
        staged = FD.with_unit_rank(msgs.withColumn("message", F.col("recv_id")), unit, unit_name)
        spans = FD.level_spans(staged.withColumn("recv_id", F.col("message")), opening.filter("side IS NOT NULL").select(
            "product_id", F.lit(1).cast("long").alias("epoch"), F.lit(BEFORE_ALL).alias("recv_id"), F.lit("snapshot").alias("kind"),
            F.lit(0).cast("long").alias("k"), "side", "price", "size", F.lit(0).alias("idx"), F.lit(False).alias("removal"),
        )).persist()
        write_batch(self._closing(staged, spans, first), self.levels, batch_id, ["interval"])

        changed = staged.join(own.select("product_id", "from_unit"), "product_id").filter(F.col(unit_name) >= F.col("from_unit"))
        levels = FD.visible_levels(spans, changed, unit_name)
        if self.venue:
            out = FD.book_messages(levels, changed.filter("epoch > 0"), self.venue)
        else:
            # A row of level 0 marks every second, so that an emptied book replaces an earlier one.
            marks = changed.select("product_id", "ts_bin", F.lit(0).alias("level")).distinct()
            out = FD.second_books(levels).unionByName(marks, allowMissingColumns=True)
        write_batch(out, self.books, batch_id)
        spans.unpersist()
        own.unpersist()

    def result(self) -> DataFrame:
        """The newest book of every second, or the newest message after every level-two message."""
        if self.venue:
            return read_latest(self.spark, self.books, ["recv_id"], PUBLISHED).select("recv_id", "value")
        return read_latest(self.spark, self.books, ["product_id", "ts_bin"], BOOKS).filter("level > 0")
