"""Streaming jobs run over the recorded topics until every record is consumed.

Each job starts a Structured Streaming query on the table folder (new files
are picked up as they appear), runs it with ``availableNow`` into sinks under
a fresh run folder below ``spark.checkpoint.dir``, and returns the resolved
result table. A rerun on the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidemark.operators import books as B
from tidemark.operators import candles as C
from tidemark.operators import feed as FD
from tidemark.plans import defaults as D
from tidemark.schemas import INGESTED_TRADE
from tidemark.session import run_folder
from tidemark.sources import wire as W
from tidemark.sources.feed import parse_feed
from tidemark.sources.tables import landed_table, read_table, stream_table
from tidemark.storage.history import freeze
from tidemark.streaming import books as SB
from tidemark.streaming import feed_state as FS
from tidemark.streaming import ring as R
from tidemark.streaming.asof import QuotedTrades
from tidemark.streaming.bins import BinPublisher
from tidemark.streaming.heartbeat import beat, heartbeat_stream
from tidemark.streaming.ingest import (
    IngestPaths,
    read_book_history,
    read_trade_history,
    start_book_ingest,
    start_trade_ingest,
    unseen_records,
)
from tidemark.streaming.level_books import LevelBooks
from tidemark.streaming.sinks import VersionedTable, read_append, read_latest, run_until_drained, write_batch


def _paths(spark: SparkSession, job: str, folder: str | None = None) -> IngestPaths:
    """Sinks and checkpoint of one run; pass ``folder`` again to resume that run."""
    return IngestPaths(folder or run_folder(spark, job))


def _src(spark: SparkSession, root: str, name: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, root, name, max_files)


def trade_stream_ingest(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Trade topic stream -> month-partitioned trade history (good records once)."""
    paths = _paths(spark, "trade_stream_ingest", folder)
    run_until_drained(start_trade_ingest(_src(spark, root, "trade_wire", max_files), paths))
    return read_trade_history(spark, paths)


def book_stream_ingest(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Book topic stream -> month-partitioned book history with sorted sides."""
    paths = _paths(spark, "book_stream_ingest", folder)
    run_until_drained(start_book_ingest(_src(spark, root, "book_wire", max_files), paths))
    return read_book_history(spark, paths)


def trade_candle_fanout(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """One read of the trade topic -> raw history plus per-batch minute partials, merged on read."""
    paths = _paths(spark, "trade_candle_fanout", folder)

    def partials(good: DataFrame, batch_id: int) -> None:
        write_batch(C.candle_partials(good, C.TOPIC_ORDER, 60.0, "sell"), paths.derived, batch_id)

    run_until_drained(start_trade_ingest(_src(spark, root, "trade_wire", max_files), paths, partials))
    return C.finish_minute(C.merge_candle_partials(read_append(spark, paths.derived)))


def live_candles_stream(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """One-minute report candles over the trade stream; late trades amend their minute."""
    paths = _paths(spark, "live_candles_stream", folder)

    def partials(good: DataFrame, batch_id: int) -> None:
        write_batch(C.candle_partials(good, C.TOPIC_ORDER, 60.0, "not_buy", "candle_st"), paths.derived, batch_id)

    run_until_drained(start_trade_ingest(_src(spark, root, "trade_wire", max_files), paths, partials))
    return C.finish_candles(C.merge_candle_partials(read_append(spark, paths.derived), "candle_st"))


def book_second_fanout(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """One read of the book topic -> raw history plus one-second books (latest event time)."""
    paths = _paths(spark, "book_second_fanout", folder)

    def partials(good: DataFrame, batch_id: int) -> None:
        write_batch(SB.second_book_partials(good), paths.derived, batch_id)

    run_until_drained(start_book_ingest(_src(spark, root, "book_wire", max_files), paths, partials))
    return SB.merge_second_books(read_append(spark, paths.derived))


def _book_upserts(spark: SparkSession, job: str, root: str, shape, folder=None, max_files=None) -> tuple[IngestPaths, DataFrame]:
    """Run the sampler as a streaming aggregation and upsert its updated rows by key.

    Replayed records are exact copies, so they cannot change which book
    arrived last; the sampler therefore needs no separate dedupe state.
    """
    paths = _paths(spark, job, folder)
    decoded = W.decode_books(_src(spark, root, "book_wire", max_files), sort_sides=False)
    good = decoded.filter(F.col("reason").isNull()).select(
        "exchange", "symbol", "ts", "bid_map", "ask_map", "kafka_partition", "kafka_offset", "kafka_ts"
    )
    sampled = shape(SB.sampled_stream(good))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, paths.derived, batch_id)

    q = (
        sampled.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(q)
    return paths, read_latest(spark, paths.derived, ["exchange", "symbol", "ts_bin"])


def live_book_sampler(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Last-arrived book per venue, symbol and second from the book stream, bounded state."""
    _, out = _book_upserts(spark, "live_book_sampler", root, lambda s: s, folder, max_files)
    return out.select("exchange", "symbol", "ts_bin", "ts", "bids", "asks")


def live_liquidity_table(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Liquidity table of the sampled book stream, kept as a table keyed by venue, symbol, second."""
    _, out = _book_upserts(spark, "live_liquidity_table", root, B.liquidity_table, folder, max_files)
    return out.select(*B.LIQUIDITY_COLUMNS)


def live_side_arrays(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Derived stream: two side rows per arriving book."""
    paths = _paths(spark, "live_side_arrays", folder)

    def derive(records: DataFrame, batch_id: int) -> None:
        decoded = W.decode_books(unseen_records(records, paths.seen, batch_id))
        rows = B.side_arrays(decoded.filter(F.col("reason").isNull()), keep=("kafka_partition", "kafka_offset"))
        write_batch(rows, paths.derived, batch_id)

    source = _src(spark, root, "book_wire", max_files)
    run_until_drained(
        source.writeStream.foreachBatch(derive).option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start()
    )
    return read_append(spark, paths.derived)


# ---------------------------------------------------------------- trade ring and stitched table


def _ring_run(spark: SparkSession, root: str, job: str, folder, max_files, on_ring=None, n: int = D.RING_SIZE):
    paths = _paths(spark, job, folder)
    ring = R.TradeRing(spark, f"{paths.root}/state", n)

    def step(good: DataFrame, batch_id: int) -> None:
        current = ring.apply(good.select(*R.RING_COLUMNS), batch_id)
        if on_ring is not None:
            on_ring(current, batch_id)

    run_until_drained(start_trade_ingest(_src(spark, root, "trade_wire", max_files), paths, step))
    return paths, ring


def live_trade_ring(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None,
                    n: int = D.RING_SIZE) -> DataFrame:
    """The last 5,000 arrivals per symbol of the trade stream (arrival order, not event time)."""
    _, ring = _ring_run(spark, root, "live_trade_ring", folder, max_files, n=n)
    return ring.ring()


def ring_change_feed(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None,
                     n: int = D.RING_SIZE) -> DataFrame:
    """Every record added to and evicted from the trade ring, tagged."""
    _, ring = _ring_run(spark, root, "ring_change_feed", folder, max_files, n=n)
    return ring.changes()


def _backfill_once(spark: SparkSession, root: str, paths: IngestPaths, as_of) -> DataFrame:
    """Write the trailing hour of stored history once per run folder, then read it back."""
    target = f"{paths.root}/backfill"
    table = VersionedTable(spark, target, read_table(spark, root, "trade_ticks").schema)
    if not table._versions():
        table.write(R.backfill(read_table(spark, root, "trade_ticks"), as_of), 0)
    return table.version()


def _stitch_run(spark, root, job, folder, max_files, on_stitched=None, as_of=D.AS_OF):
    paths = _paths(spark, job, folder)
    hist = _backfill_once(spark, root, paths, as_of)

    def after(ring_now: DataFrame, batch_id: int) -> None:
        if on_stitched is not None:
            on_stitched(R.stitched(hist, ring_now), ring_now, batch_id)

    _, ring = _ring_run(spark, root, job, paths.root, max_files, after)
    return hist, ring


def live_trade_stitch(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """History backfilled once plus the live ring, meeting at the ring's earliest trade."""
    hist, ring = _stitch_run(spark, root, "live_trade_stitch", folder, max_files)
    return R.stitched(hist, ring.ring())


def live_tick_counts(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Tick counts per symbol and venue of the stitched table, refreshed per batch (evictions lower them)."""
    paths = _paths(spark, "live_tick_counts", folder)
    counts = VersionedTable(
        spark, f"{paths.root}/counts",
        StructType([StructField("symbol", StringType()), StructField("exchange", StringType()), StructField("num_ticks", LongType())]),
    )

    def on_stitched(table: DataFrame, _ring: DataFrame, batch_id: int) -> None:
        counts.write(table.groupBy("symbol", "exchange").agg(F.count(F.lit(1)).alias("num_ticks")), batch_id)

    _stitch_run(spark, root, "live_tick_counts", paths.root, max_files, on_stitched)
    return counts.version()


def last_trade_of_stitch(table: DataFrame, ring: DataFrame) -> DataFrame:
    """Per symbol: the last-arrived live row, else the history row last in (ts, trade_id)."""
    live_last = ring.groupBy("symbol").agg(
        F.max_by(F.struct("ts", "exchange", "side", "size", "price", "trade_id"),
                 F.struct("kafka_ts", "kafka_partition", "kafka_offset")).alias("r")
    ).select("symbol", "r.*", F.lit(0).cast("long").alias("is_db"))
    hist_last = (
        table.filter(F.col("is_db") == 1)
        .groupBy("symbol")
        .agg(F.max_by(F.struct("ts", "exchange", "side", "size", "price", "trade_id"), F.struct("ts", "trade_id")).alias("r"))
        .join(live_last.select("symbol"), "symbol", "left_anti")
        .select("symbol", "r.*", F.lit(1).cast("long").alias("is_db"))
    )
    both = live_last.unionByName(hist_last)
    return both.withColumn("pos", (F.row_number().over(Window.orderBy("symbol")) - 1).cast("long"))


def live_last_trade(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Latest trade per symbol of the stitched table: live when it has one, else history."""
    hist, ring = _stitch_run(spark, root, "live_last_trade", folder, max_files)
    r = ring.ring()
    return last_trade_of_stitch(R.stitched(hist, r), r)


def refreshed_recent_ticks(
    spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None,
    symbol: str = D.FOCUS_SYMBOL, n: int = 1_000, live_seconds: float | None = None,
) -> DataFrame:
    """One symbol's newest 1,000 trades, replaced every micro-batch.

    A replay runs until the recording is consumed. With ``live_seconds`` the
    query runs on a one-second trigger for that long, unioned with a rate
    source so that the table is still replaced every second while no trade
    arrives.
    """
    paths = _paths(spark, "refreshed_recent_ticks", folder)
    cols = ["symbol", "ts", "exchange", "side", "size", "price", "trade_id", "kafka_partition", "kafka_offset", "ts_ns"]
    table = VersionedTable(spark, f"{paths.root}/recent", StructType([INGESTED_TRADE[c] for c in cols]))
    order = [F.col(c).desc() for c in ("ts_ns", "kafka_partition", "kafka_offset")]

    source = _src(spark, root, "trade_wire", max_files)
    records = source.withColumn("_tick", F.lit(False))
    if live_seconds:
        ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load().select(F.lit(True).alias("_tick"))
        records = records.unionByName(ticks, allowMissingColumns=True)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        prev = table.version(before=batch_id)
        arrived = batch.filter(~F.col("_tick")).select(*source.columns)
        decoded = W.decode_trades(unseen_records(arrived, paths.seen, batch_id))
        new = decoded.filter(F.col("reason").isNull() & (F.col("symbol") == F.lit(symbol))).select(*cols)
        table.write(prev.unionByName(new).orderBy(*order).limit(n), batch_id)

    writer = records.writeStream.foreachBatch(refresh).option("checkpointLocation", paths.checkpoint)
    if live_seconds:
        q = writer.trigger(processingTime="1 second").start()
        q.awaitTermination(live_seconds)
        q.stop()
    else:
        run_until_drained(writer.trigger(availableNow=True).start())

    w = Window.orderBy(*[F.col(c).asc() for c in ("ts_ns", "kafka_partition", "kafka_offset")])
    return table.version().withColumn("pos", (F.row_number().over(w) - 1).cast("long")).select(*cols[:-1], "pos")


# ---------------------------------------------------------------- venue feed as a stream


def _feed_query(spark, root, job, folder, max_files, state_rows, schema, rebuild, finish=lambda rows: rows, newest_by=()):
    """Run a keyed-state feed job and return what it wrote, whatever order the messages came in.

    ``state_rows`` maps the parsed feed stream to rows of the state function,
    ``finish`` a micro-batch of those to rows of ``schema``. With ``newest_by``
    the last batch that wrote these keys counts. State can only move forward,
    so a product that got older messages after newer ones is noted, and
    ``rebuild``, the batch form, makes its rows from the landed feed on read.
    """
    paths = _paths(spark, job, folder)
    late_path = f"{paths.root}/late"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.filter("late").select("product_id").distinct(), late_path, batch_id)
            write_batch(finish(batch).drop("late"), paths.derived, batch_id)
        finally:
            batch.unpersist()

    stream = state_rows(parse_feed(_src(spark, root, "feed_msgs", max_files)))
    run_until_drained(
        stream.writeStream.foreachBatch(handle).option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start()
    )
    rows = read_latest(spark, paths.derived, newest_by, schema) if newest_by else read_append(spark, paths.derived, schema)
    late = read_append(spark, late_path, StructType([schema["product_id"]])).distinct()
    if late.isEmpty():
        return rows
    landed = parse_feed(landed_table(spark, root, "feed_msgs")).join(late, "product_id", "left_semi")
    return rows.join(late, "product_id", "left_anti").unionByName(rebuild(landed), allowMissingColumns=True)


def live_sequence_check(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-product sequence check of the feed stream; last sequence kept in the state store."""

    checked = _feed_query(
        spark, root, "live_sequence_check", folder, max_files, FS.sequence_stream, FS.SEQ_OUT, FD.sequence_check,
        lambda rows: rows.drop("value", "receipt_ts"),
    )
    return checked.select("recv_id", "product_id", "type", "sequence", "status")


def _level_books(spark, root, job, folder, max_files, venue=None) -> DataFrame:
    paths = _paths(spark, job, folder)
    books = LevelBooks(spark, paths.derived, venue)
    query = parse_feed(_src(spark, root, "feed_msgs", max_files)).writeStream.foreachBatch(books.apply)
    run_until_drained(query.option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    return books.result()


def live_l2_rebuild_stream(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Price-level books of the feed stream, kept level by level; each second's book."""

    return _level_books(spark, root, "live_l2_rebuild_stream", folder, max_files)


def live_l3_rebuild_stream(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Order-by-order books per product maintained in the state store; resting orders at the end."""

    orders = _feed_query(
        spark, root, "live_l3_rebuild_stream", folder, max_files, FS.l3_stream, FS.L3_OUT,
        lambda parsed: FD.l3_book_rebuild(FD.with_sequence_status(parsed, reuse=True)), newest_by=["product_id"],
    )
    return orders.filter(F.col("order_id").isNotNull()).drop("late")


def feed_trade_publish(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None,
                       venue: str = D.FEED_VENUE) -> DataFrame:
    """Feed executions (status 'ok') as trade-topic messages written to a folder sink."""

    def messages(statuses: DataFrame) -> DataFrame:
        return FD.trade_publish_messages(FD.feed_trades(statuses, venue), [F.col("symbol").alias("product_id")])

    published = _feed_query(
        spark, root, "feed_trade_publish", folder, max_files, FS.sequence_stream, FS.PUBLISH_OUT,
        lambda parsed: messages(FD.with_sequence_status(parsed)),
        lambda rows: messages(parse_feed(rows.withColumn("source", F.lit("ws")).drop("product_id"))),
    )
    return published.select("recv_id", "value")


def feed_book_publish(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None,
                      venue: str = D.FEED_VENUE) -> DataFrame:
    """The rebuilt L2 book after every level-two message, as book-topic messages in a folder sink."""

    return _level_books(spark, root, "feed_book_publish", folder, max_files, venue)


# ---------------------------------------------------------------- publishing and freezing


LATEST_BOOK_SCHEMA = StructType(
    [
        StructField("exchange", StringType()),
        StructField("symbol", StringType()),
        StructField("ts_latest", LongType()),
        StructField("ts_1sec", LongType()),
        StructField("bids", B.LEVELS_TYPE),
        StructField("asks", B.LEVELS_TYPE),
    ]
)


def latest_book_publish(spark: SparkSession, root: str, folder: str | None = None, as_of=D.AS_OF) -> DataFrame:
    """Newest book per venue and symbol of the last 15 seconds, published as JSON messages."""
    out = f"{folder or run_folder(spark, 'latest_book_publish')}/messages"
    rows = B.latest_books(topics_good_books(spark, root), as_of)
    rows.select(F.to_json(F.struct(*rows.columns)).alias("value")).write.mode("overwrite").text(out)
    return spark.read.text(out).select(F.from_json("value", LATEST_BOOK_SCHEMA).alias("m")).select("m.*")


def topics_good_books(spark: SparkSession, root: str) -> DataFrame:
    """Distinct good books of the book topic with their arrival time."""
    return W.good_books(read_table(spark, root, "book_wire"), keep_arrival=True)


def history_snapshot_freeze(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None,
                            cutoff=D.FREEZE_CUTOFF) -> DataFrame:
    """Ingest the trade stream, then freeze what had arrived by ``cutoff`` as a static table."""

    paths = _paths(spark, "history_snapshot_freeze", folder)
    run_until_drained(start_trade_ingest(_src(spark, root, "trade_wire", max_files), paths))
    history = read_trade_history(spark, paths, keep_arrival=True).drop("yyyymm")
    return freeze(history, cutoff, f"{paths.root}/snapshot")


# ---------------------------------------------------------------- complete bins and the streaming as-of join


def _drain_then_beat(spark: SparkSession, start, beats_folder: str, final: bool = True) -> None:
    """Consume all input; when it is ``final``, give the query a heartbeat so idle state is flushed.

    The heartbeat carries the wall clock. For a live feed that is the feed's
    own clock; for a replay it declares the recording finished, so only the
    run that consumes the last file should send it.
    """

    run_until_drained(start())
    if final:
        beat(spark, beats_folder)
        run_until_drained(start())


def live_published_bins(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None,
                        final: bool = True) -> DataFrame:
    """Five-second bins of the trade stream, published only when complete; idle feeds flush."""

    paths = _paths(spark, "live_published_bins", folder)
    publisher = BinPublisher(spark, f"{paths.root}/bins")
    beats_folder = f"{paths.root}/beats"
    spark.createDataFrame([], "beat_ts timestamp").write.mode("ignore").parquet(f"{beats_folder}/init")

    def start():
        source = _src(spark, root, "trade_wire", max_files)
        records = source.unionByName(heartbeat_stream(spark, beats_folder).select("beat_ts"), allowMissingColumns=True)

        def handle(batch: DataFrame, batch_id: int) -> None:
            arrived = batch.filter(F.col("beat_ts").isNull()).select(*source.columns)
            decoded = W.decode_trades(unseen_records(arrived, paths.seen, batch_id))
            good = decoded.filter(F.col("reason").isNull()).select("kafka_ts", "kafka_partition", "kafka_offset", "ts", "size").persist()
            publisher.apply(good, batch.filter(F.col("beat_ts").isNotNull()).select("beat_ts"), batch_id)
            good.unpersist()

        return (
            records.writeStream.foreachBatch(handle)
            .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start()
        )

    _drain_then_beat(spark, start, beats_folder, final)
    return publisher.published()


def live_asof_stream(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Trade stream joined as-of to the book stream per symbol; late books correct the trades already joined."""

    paths = _paths(spark, "live_asof_stream", folder)
    table = QuotedTrades(spark, paths.derived)
    topics = [_src(spark, root, name, max_files).withColumn("topic", F.lit(name)) for name in ("trade_wire", "book_wire")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        trades, books = (
            decode(unseen_records(batch.filter(F.col("topic") == name).drop("topic"), f"{paths.seen}/{name}", batch_id)).filter("reason IS NULL")
            for name, decode in (("trade_wire", W.decode_trades), ("book_wire", W.decode_books))
        )
        table.apply(trades, books, batch_id)
        batch.unpersist()

    query = (
        topics[0].unionByName(topics[1]).writeStream.foreachBatch(handle)
        .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start()
    )
    run_until_drained(query)
    return table.result()
