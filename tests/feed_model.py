"""Sequential reference models of the venue feed rules, one message at a time."""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

import pandas as pd


def _obj(text):
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _rest_product(source: str):
    if "/products/" not in source:
        return None
    seg = source.split("/products/", 1)[1]
    for stop in "/?":
        seg = seg.split(stop, 1)[0]
    return seg or None


def _dec(x):
    try:
        return Decimal(str(x))
    except (InvalidOperation, ValueError):
        return None


def load(root: str) -> list[dict]:
    df = pd.read_parquet(f"{root}/feed_msgs.parquet").sort_values("recv_id")
    return df.to_dict("records")


def sequence_statuses(rows: list[dict]) -> dict[int, tuple]:
    """recv_id -> (product_id, type, sequence, status, message)."""
    last: dict[str, int | None] = {}
    out = {}
    for r in rows:
        m = _obj(r["value"])
        if m is None:
            continue
        if r["source"].startswith("rest:"):
            product, seq = _rest_product(r["source"]), m.get("sequence")
            if product is None or not _is_int(seq):
                continue
            last[product] = seq
            out[r["recv_id"]] = (product, None, seq, "snapshot", m)
        elif r["source"] == "ws":
            product, seq = m.get("product_id"), m.get("sequence")
            if product is None or not _is_int(seq):
                continue
            product = str(product)
            prev = last.get(product)
            if prev is None:
                status = "before_snapshot"
            elif seq <= prev:
                status = "stale"
            elif seq > prev + 1:
                status = "gap"
                last[product] = None
            else:
                status = "ok"
                last[product] = seq
            t = m.get("type")
            out[r["recv_id"]] = (product, None if t is None else str(t), seq, status, m)
    return out


def l2_books(rows: list[dict], max_levels: int = 2000) -> set[tuple]:
    books: dict[str, dict | None] = {}
    at: dict[tuple, dict] = {}
    for r in rows:
        if r["source"] != "ws":
            continue
        m = _obj(r["value"])
        if m is None or m.get("type") not in ("snapshot", "l2update") or m.get("product_id") is None:
            continue
        p = str(m["product_id"])
        if m["type"] == "snapshot":
            book = {"bid": {}, "ask": {}}
            for field, side in (("bids", "bid"), ("asks", "ask")):
                for lv in m.get(field) or []:
                    price, size = _dec(lv[0]), _dec(lv[1])
                    if price is not None and size is not None:
                        book[side][price] = size
            books[p] = book
        else:
            book = books.get(p)
            if book is not None:
                for ch in m.get("changes") or []:
                    side = {"buy": "bid", "sell": "ask"}.get(ch[0])
                    price, size = _dec(ch[1]), _dec(ch[2])
                    if side is None or price is None or size is None:
                        continue
                    if size > 0:
                        book[side][price] = size
                    elif size == 0:
                        book[side].pop(price, None)
        sec = pd.Timestamp(r["receipt_ts"]).floor("s")
        b = books.get(p)
        at[(p, sec)] = {"bid": dict(b["bid"]), "ask": dict(b["ask"])} if b else {"bid": {}, "ask": {}}
    out = set()
    for (p, sec), b in at.items():
        for side in ("bid", "ask"):
            prices = sorted(b[side], reverse=(side == "bid"))[:max_levels]
            for i, price in enumerate(prices):
                out.add((p, sec.value // 1000, side, i + 1, float(price), float(b[side][price])))
    return out


def l3_orders(rows: list[dict]) -> set[tuple]:
    statuses = sequence_statuses(rows)
    books: dict[str, dict] = {}
    for rid in sorted(statuses):
        product, typ, _seq, status, m = statuses[rid]
        if status == "snapshot":
            orders = {}
            for field, side in (("bids", "bid"), ("asks", "ask")):
                for lv in m.get(field) or []:
                    orders[lv[2]] = [side, _dec(lv[0]), _dec(lv[1])]
            books[product] = orders
        elif status == "gap":
            books[product] = {}
        elif status == "ok":
            orders = books.setdefault(product, {})
            if typ == "open":
                orders[m["order_id"]] = ["bid" if m.get("side") == "buy" else "ask", _dec(m.get("price")), _dec(m.get("remaining_size"))]
            elif typ == "match":
                o = orders.get(m.get("maker_order_id"))
                if o is not None:
                    o[2] = o[2] - _dec(m.get("size"))
                    if o[2] <= 0:
                        del orders[m["maker_order_id"]]
            elif typ == "change":
                if m.get("order_id") in orders and m.get("price") is not None:
                    orders[m["order_id"]][2] = _dec(m.get("new_size"))
            elif typ == "done":
                if m.get("price") is not None and m.get("order_id") in orders:
                    del orders[m["order_id"]]
    return {
        (p, oid, o[0], float(o[1]), float(o[2]))
        for p, orders in books.items()
        for oid, o in orders.items()
    }
