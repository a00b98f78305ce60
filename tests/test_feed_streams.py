"""Feed streams equal the batch feed jobs across file splits and a restart, in order or not."""

import datetime as dt
import json

import pytest

from tests.compare import assert_frames_equal
from tests.landing import drop_files
from tidemark.operators import feed as FD
from tidemark.plans import feed, live
from tidemark.sources.feed import parse_feed
from tidemark.streaming.level_books import LevelBooks

PARTS = 3


def _run(spark, job, src, tmp_path, swapped=False):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "run")
    first = {"start": 1} if swapped else {"first": 1}
    drop_files(src, "feed_msgs", landing, PARTS, "recv_id", **first)
    job(spark, landing, folder=folder, max_files=1)
    rest = {"first": 1} if swapped else {"start": 1}
    drop_files(src, "feed_msgs", landing, PARTS, "recv_id", **rest)
    return job(spark, landing, folder=folder, max_files=1)


CASES = {
    "live_sequence_check": (live.live_sequence_check, feed.feed_sequence_check),
    "live_l2_rebuild_stream": (live.live_l2_rebuild_stream, feed.l2_book_rebuild),
    "live_l3_rebuild_stream": (live.live_l3_rebuild_stream, feed.l3_book_rebuild),
    "feed_trade_publish": (live.feed_trade_publish, feed.feed_trade_messages),
}


@pytest.mark.parametrize("swapped", [False, True])
@pytest.mark.parametrize("name", sorted(CASES))
def test_feed_stream_equals_batch(spark, sf001, tmp_path, name, swapped):
    stream_job, batch_job = CASES[name]
    got = _run(spark, stream_job, sf001, tmp_path, swapped)
    want = batch_job(spark, sf001)
    if name == "feed_trade_publish":
        g = {r.recv_id: json.loads(r.value) for r in got.collect()}
        w = {r.recv_id: json.loads(r.value) for r in want.collect()}
        assert g == w
    else:
        assert_frames_equal(got, want)


def _content(value: str) -> tuple:
    m = json.loads(value)
    return (
        m["exchange"], m["symbol"], m["ts"], m["receipt_ts"],
        tuple((float(k), v) for k, v in m["bid"].items()),
        tuple((float(k), v) for k, v in m["ask"].items()),
    )


@pytest.mark.parametrize("swapped", [False, True])
def test_book_publish_stream_equals_batch(spark, sf001, tmp_path, swapped):
    got = {r.recv_id: _content(r.value) for r in _run(spark, live.feed_book_publish, sf001, tmp_path, swapped).collect()}
    want = {r.recv_id: _content(r.value) for r in feed.feed_book_messages(spark, sf001).collect()}
    assert got == want
    for content in got.values():
        bids = [p for p, _ in content[4]]
        asks = [p for p, _ in content[5]]
        assert bids == sorted(bids, reverse=True) and asks == sorted(asks)


# Made-up level-two messages of two products, in three ten-minute intervals: (recv_id, minute, product, message).
LEVEL_MESSAGES = [
    (1, 0, "AA-USD", {"type": "l2update", "changes": [["buy", "9", "1"]]}),
    (2, 1, "AA-USD", {"type": "snapshot", "bids": [["10", "1"], ["9.5", "2"]], "asks": [["11", "3"]]}),
    (3, 2, "BB-USD", {"type": "snapshot", "bids": [["5", "1"]], "asks": []}),
    (4, 11, "AA-USD", {"type": "l2update", "changes": [["buy", "10.0", "0"], ["sell", "11.5", "4"]]}),
    (5, 12, "AA-USD", {"type": "l2update", "changes": [["buy", "9.50", "7"], ["sell", "12", "-1"]]}),
    (6, 21, "BB-USD", {"type": "l2update", "changes": [["buy", "5", "0"]]}),
    (7, 22, "AA-USD", {"type": "snapshot", "bids": [], "asks": [["13", "1"]]}),
    (8, 23, "AA-USD", {"type": "l2update", "changes": [["buy", "12", "2"]]}),
]


def _level_feed(spark, messages):
    start = dt.datetime(2026, 4, 1, 2, tzinfo=dt.timezone.utc)
    rows = [
        (i, start + dt.timedelta(minutes=minute), 1, "ws", json.dumps({"product_id": product, **message}))
        for i, minute, product, message in messages
    ]
    return parse_feed(spark.createDataFrame(rows, "recv_id long, receipt_ts timestamp, conn_id int, source string, value string"))


@pytest.mark.parametrize("venue", [None, "NORVEX"])
def test_level_books_take_messages_in_any_order(spark, tmp_path, venue):
    books = LevelBooks(spark, str(tmp_path), venue)
    batches = [[2, 5], [0, 7], [1, 3], [6, 4]]
    for batch, members in enumerate(batches + batches[-1:]):
        # The last batch comes twice, as after a failure.
        books.apply(_level_feed(spark, [LEVEL_MESSAGES[at] for at in members]), min(batch, 3))
    everything = _level_feed(spark, LEVEL_MESSAGES)
    if venue:
        got = {r.recv_id: _content(r.value) for r in books.result().collect()}
        assert got == {r.recv_id: _content(r.value) for r in FD.book_publish_messages(everything, venue).collect()}
        assert sorted(got) == [2, 3, 4, 5, 6, 7, 8]
    else:
        assert_frames_equal(books.result(), FD.l2_book_rebuild(everything))


def test_level_books_read_only_from_the_earliest_new_message_on(spark, tmp_path):
    books = LevelBooks(spark, str(tmp_path))
    books.apply(_level_feed(spark, LEVEL_MESSAGES[:4]), 0)
    # The first interval's messages are made unreadable: its levels at the end are all that later batches need.
    first = min((tmp_path / "messages").glob("interval=*"))
    for part in first.rglob("*.parquet"):
        part.write_bytes(b"unreadable")
    for part in first.rglob(".*.crc"):
        part.write_bytes(b"")
    books.apply(_level_feed(spark, LEVEL_MESSAGES[4:]), 1)
    assert_frames_equal(books.result(), FD.l2_book_rebuild(_level_feed(spark, LEVEL_MESSAGES)))
