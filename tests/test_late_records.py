"""Streams keep late records, read folder tables, and do not depend on the session's time zone."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_frames_equal
from tests.landing import link_tables
from tidemark.plans import live, topics
from tidemark.sources import wire as W
from tidemark.storage import history as H
from tidemark.streaming.ingest import RANGE, SEEN, unseen_records
from tidemark.streaming.sinks import read_versions


def _replayed(src: str, name: str, dest: str) -> None:
    """Newest third first, then the middle, then the oldest third moved two hours back, each with a replay of the first."""
    table = pq.read_table(f"{src}/{name}.parquet").sort_by([("kafka_ts", "descending")])
    third = table.num_rows // 3
    parts = [table.slice(0, third), table.slice(third, third), table.slice(2 * third)]
    at = table.schema.get_field_index("kafka_ts")
    moved = pa.array([t - dt.timedelta(hours=2) for t in parts[2]["kafka_ts"].to_pylist()], table.schema.field(at).type)
    parts[2] = parts[2].set_column(at, table.schema.field(at), moved)
    for i, part in enumerate(parts):
        pq.write_table(pa.concat_tables([part, parts[0].slice(0, 50)]), f"{dest}/{name}-{i}.parquet")


def test_no_late_trade_is_lost(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    link_tables(sf001, landing, ["trade_ticks"])
    _replayed(sf001, "trade_wire", landing)
    want = topics.good_trades(spark, sf001, keep_arrival=False)
    got = live.trade_stream_ingest(spark, landing, folder=str(tmp_path / "run"), max_files=1)
    assert_frames_equal(got, want)


@pytest.mark.parametrize("job, table", [(live.trade_stream_ingest, "trade_wire"), (live.live_side_arrays, "book_wire")])
def test_folder_table_streams_like_a_file(spark, sf001, tmp_path, job, table):
    spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert_frames_equal(job(spark, str(tmp_path)), job(spark, sf001))


def test_asof_stream_keeps_trades_that_come_last(spark, sf001, tmp_path):
    landing = str(tmp_path)
    link_tables(sf001, landing, ["book_wire"])
    _replayed(sf001, "trade_wire", landing)
    got = live.live_asof_stream(spark, landing, folder=str(tmp_path / "run"), max_files=1)
    assert got.count() == topics.good_trades(spark, sf001).count()


def test_late_books_correct_joined_trades(spark, sf001, tmp_path):
    """All trades come first, then the books, the newest of them first and with a restart in between."""
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "run")
    link_tables(sf001, landing, ["trade_wire"])
    books = pq.read_table(f"{sf001}/book_wire.parquet").sort_by([("kafka_ts", "descending")])
    quarter = books.num_rows // 4
    for i in range(2):
        pq.write_table(books.slice(i * quarter, quarter), f"{landing}/book_wire-{i}.parquet")
    first = live.live_asof_stream(spark, landing, folder=folder, max_files=1)
    assert first.count() == topics.good_trades(spark, sf001).count()
    for i in range(2, 4):
        pq.write_table(books.slice(i * quarter, quarter if i < 3 else None), f"{landing}/book_wire-{i}.parquet")
    assert_frames_equal(live.live_asof_stream(spark, landing, folder=folder, max_files=1), topics.trade_book_asof(spark, sf001))


def test_months_and_hours_are_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("SELECT timestamp_seconds(1775001600) AS ts")  # 2026-04-01 00:00 UTC
    try:
        for name in ("America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert tuple(times.select(W.yyyymm("ts"), H.hour_key("ts")).first()) == (202604, "2026040100")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


# Messages made up for this test.
TRADE = '{"exchange":"E","symbol":"S","side":"buy","price":1.5,"size":2,"ts":1,"trade_id":"7"}'
BOOK = '{"exchange":"E","symbol":"S","ts":1,"bid":{"1":2.0},"ask":{}}'


@pytest.mark.parametrize("decode, message", [(W.decode_trades, TRADE), (W.decode_books, BOOK)])
def test_only_one_whole_object_is_a_message(spark, decode, message):
    texts = [message, f" {message} ", f"{message} x", f"{message}{message}", f"{message},{message}", message.replace('"', "'"),
             message.replace(":1,", ":NaN,"), "[]", ""]
    frame = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "kafka_partition int, kafka_offset long, value string")
    rows = decode(frame.withColumn("kafka_ts", F.lit(dt.datetime(2026, 4, 1)))).orderBy("kafka_offset").collect()
    assert [r.reason for r in rows] == [None, None] + ["malformed"] * 7


@pytest.mark.parametrize("decode, message", [(W.decode_trades, TRADE), (W.decode_books, BOOK)])
def test_a_repeated_key_is_no_fault(spark, decode, message):
    twice = message.replace("{", '{"note":1,"note":2,"symbol":"first",', 1)
    frame = spark.createDataFrame([(0, 1, twice)], "kafka_partition int, kafka_offset long, value string")
    row = decode(frame.withColumn("kafka_ts", F.lit(dt.datetime(2026, 4, 1)))).first()
    assert row.reason is None and row.symbol == "S"


def test_streams_read_repeated_keys(spark, tmp_path):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    rows = [(0, i, dt.datetime(2026, 4, 1), text) for i, text in enumerate([TRADE, TRADE.replace("{", '{"note":1,"note":2,', 1)])]
    wire = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    wire.write.parquet(str(tmp_path / "trade_wire.parquet"))
    assert live.trade_stream_ingest(spark, str(tmp_path), folder=str(tmp_path / "run")).count() == 2


def test_taken_records_are_remembered_as_few_ranges(spark, tmp_path):
    path = str(tmp_path / "seen")

    def taken(offsets, batch_id):
        records = offsets.selectExpr("CAST(id % 2 AS INT) AS kafka_partition", "id div 2 AS kafka_offset")
        return unseen_records(records, path, batch_id).count()

    assert taken(spark.range(1_000_000), 0) == 1_000_000
    assert read_versions(spark, path, SEEN).count() == 2 * 500_000 // RANGE
    late = spark.range(1_000_010, 1_000_020)
    assert taken(late.union(late), 1) == 10
    # A replay over old, late and still unknown offsets gives only the unknown ones, also when the batch is tried again.
    assert [taken(spark.range(999_990, 1_000_030), 2) for _ in range(2)] == [20, 20]
    assert taken(spark.range(1_000_030), 3) == 0
