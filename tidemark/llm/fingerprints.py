"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, the phrases into longer phrases, and so on.
Where a phrase ends depends only on a few symbols around that point: repeated
deterministic coin tossing turns neighbouring names into small numbers that
still differ, and a phrase begins at each local minimum. Equal passages are
therefore cut and named alike wherever they stand, except at their edges. A
fingerprint keeps, for each level, the smallest hashed phrase names; two
fingerprints are compared on the coarsest level that has enough phrases.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import U64, mix

LEVELS = 3
SKETCH = 64
# A level is compared when both texts have this many phrases on it.
ENOUGH = 12
_POWERS = np.cumprod(np.full(64, U64(0x9E3779B97F4A7C15)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    new = np.empty(len(values), bool)
    new[0] = True
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return np.flatnonzero(new)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Lengths of the runs that begin at ``starts`` and fill ``total`` places."""
    out = np.empty_like(starts)
    np.subtract(starts[1:], starts[:-1], out=out[:-1])
    out[-1] = total - starts[-1]
    return out


def toss(names: np.ndarray) -> np.ndarray:
    """Small numbers for names, different wherever neighbours differ.

    Each name is replaced by the position of the lowest bit in which it differs
    from its left neighbour, and that bit. Three turns bring 64 bits down to
    eight values or fewer.
    """
    for _ in range(3):
        one = names.dtype.type(1)
        left = np.empty_like(names)
        left[0], left[1:] = ~names[0], names[:-1]
        lowest = names ^ left
        lowest &= ~lowest + one
        # The number of bits below the lowest one is its position; it fits a byte from the first turn on.
        names = np.bitwise_count(lowest - one) * np.uint8(2) + ((names & lowest) != 0)
    return names


def phrases(names: np.ndarray) -> np.ndarray:
    """Names of the phrases that a sequence of names is parsed into."""
    # A run of equal names is one symbol, named by the run's length as well.
    starts = run_starts(names)
    names = mix(names[starts] + (run_lengths(starts, len(names)) - 1).astype(U64) * _POWERS[1])
    if len(names) < 3:
        cut = np.zeros(1, np.int64)
    else:
        small = toss(names)
        falls, rises = small[1:] < small[:-1], small[1:] > small[:-1]
        cut = np.concatenate(([0], np.flatnonzero(falls[:-1] & rises[1:]) + 1))
    place = np.arange(len(names)) - np.repeat(cut, run_lengths(cut, len(names)))
    return mix(np.add.reduceat(names * _POWERS[place & 63], cut))


def fingerprint(text: str) -> str:
    """Per level the smallest phrase names of a text, in hexadecimal; levels are separated by dots."""
    if not text:
        return "." * (LEVELS - 1)
    names = mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(U64) + U64(1))
    out = []
    for _ in range(LEVELS):
        names = phrases(names)
        marks = np.sort((names >> U64(32)).astype(np.uint32))
        out.append(marks[run_starts(marks)][:SKETCH].astype(">u4").tobytes().hex())
    return ".".join(out)


def likeness(a: str, b: str) -> float:
    """Estimated share of common phrases of two fingerprints, 0 to 1."""
    if a == b:
        return 1.0
    best = 0.0
    for x, y in zip(reversed(a.split(".")), reversed(b.split("."))):
        x, y = ({s[i : i + 8] for i in range(0, len(s), 8)} for s in (x, y))
        union = sorted(x | y)[:SKETCH]
        best = sum(name in x and name in y for name in union) / len(union) if union else 0.0
        if min(len(x), len(y)) >= ENOUGH:
            break
    return best


def with_fingerprints(docs: DataFrame, text: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """``docs`` with the ``fingerprint`` of a text column, compared with those of ``others``.

    Every other text column adds ``<name>_fingerprint`` and ``near_<name>``,
    the likeness of the two. NULL counts as an empty text; empty texts are
    alike and unlike all others. Columns of ``docs`` with an added name are
    replaced, all the rest are kept.
    """

    def compare(*columns: pd.Series) -> pd.DataFrame:
        rows = []
        known: dict[str, str] = {}
        for texts in zip(*columns):
            # Versions of a text often come one after the other, so the last row's fingerprints serve again.
            known = {t: known[t] if t in known else fingerprint(t) for t in texts}
            own, *rest = (known[t] for t in texts)
            rows.append((own, *(value for mark in rest for value in (mark, likeness(own, mark)))))
        return pd.DataFrame(rows, columns=names)

    names = ["fingerprint", *(name for other in others for name in (f"{other}_fingerprint", f"near_{other}"))]
    kinds = ["string", *["string", "double"] * len(others)]
    compared = F.pandas_udf(compare, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds)))
    marked = docs.select("*", compared(*[F.coalesce(c, F.lit("")) for c in (text, *others)]).alias("_marks"))
    return marked.withColumns({name: F.col("_marks")[name] for name in names}).drop("_marks")
