"""Replay a recorded table as files dropped into a landing folder, in arrival order."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def drop_files(src_root: str, name: str, dest: str, parts: int, order_by: str, first: int | None = None, start: int = 0) -> int:
    """Write parts ``start .. first-1`` of ``<name>.parquet`` (split by ``order_by``) into ``dest``."""
    table = pq.read_table(f"{src_root}/{name}.parquet")
    table = table.sort_by([(order_by, "ascending")])
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    stop = parts if first is None else first
    os.makedirs(dest, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{dest}/{name}-{i:04d}.parquet")
    return stop


def link_tables(src_root: str, dest: str, names: list[str]) -> None:
    """Make stored tables visible beside the landing files (read-only links)."""
    os.makedirs(dest, exist_ok=True)
    for name in names:
        target = f"{dest}/{name}.parquet"
        if not os.path.exists(target):
            os.symlink(f"{src_root}/{name}.parquet", target)
