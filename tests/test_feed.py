"""Feed jobs against sequential models of the same rules."""

import pandas as pd
import pytest

from tests import feed_model as M
from tidemark.plans import feed

ROOTS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=ROOTS)
def root(request, sf001):
    return sf001.rsplit("/", 1)[0] + "/" + request.param


def test_sequence_check_matches_model(spark, root):
    want = {rid: (p, t, s, st) for rid, (p, t, s, st, _m) in M.sequence_statuses(M.load(root)).items()}
    got = {r.recv_id: (r.product_id, r.type, r.sequence, r.status) for r in feed.feed_sequence_check(spark, root).collect()}
    assert got == want


def test_l2_rebuild_matches_model(spark, root):
    want = M.l2_books(M.load(root))
    got = {
        (r.product_id, int(pd.Timestamp(r.ts_bin).value // 1000), r.side, r.level, r.price, r.size)
        for r in feed.l2_book_rebuild(spark, root).collect()
    }
    assert got == want


def test_l3_rebuild_matches_model(spark, root):
    want = M.l3_orders(M.load(root))
    got = {(r.product_id, r.order_id, r.side, r.price, r.size) for r in feed.l3_book_rebuild(spark, root).collect()}
    assert got == want


def test_l3_level_totals_sum_to_orders(spark, root):
    orders = feed.l3_book_rebuild(spark, root).toPandas()
    levels = feed.l3_level_totals(spark, root).toPandas()
    assert abs(orders["size"].sum() - levels["total_size"].sum()) < 1e-6
    assert levels["num_orders"].sum() == len(orders)


def test_feed_trades_flip_side_and_keep_only_ok_matches(spark, root):
    statuses = M.sequence_statuses(M.load(root))
    ok_matches = {rid for rid, (_p, t, _s, st, _m) in statuses.items() if t in ("match", "last_match") and st == "ok"}
    rows = feed.feed_trades(spark, root).collect()
    assert {r.recv_id for r in rows} == ok_matches
    for r in rows:
        maker = statuses[r.recv_id][4].get("side")
        assert r.side == ("sell" if maker == "buy" else "buy")
        assert r.ts is not None
