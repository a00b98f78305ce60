"""Time bins and time parts as plain column arithmetic (codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000


def floor_ts(ts: Column | str, seconds: int) -> Column:
    """``ts`` floored to a multiple of ``seconds`` counted from 1970-01-01 UTC."""
    width = int(seconds * US_PER_SECOND)
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))


def second_bin(ts: Column | str) -> Column:
    """``ts`` truncated to the UTC second."""
    return floor_ts(ts, 1)


def minute_bin(ts: Column | str) -> Column:
    """``ts`` truncated to the UTC minute."""
    return floor_ts(ts, 60)


def second_of_day(ts: Column | str) -> Column:
    """UTC second of the day, 0..86399."""
    return F.pmod(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts), F.lit(86_400)).cast("int")


def yyyymm(ts: Column | str) -> Column:
    """UTC month key ``year * 100 + month``, whatever the session's time zone."""
    day = utc_date(ts)
    return (F.year(day) * 100 + F.month(day)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant, whatever the session's time zone."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))


def ts_from_ns(ns: Column | str) -> Column:
    """Epoch nanoseconds to a microsecond instant, rounding down (exact, no doubles)."""
    c = F.col(ns) if isinstance(ns, str) else ns
    return F.timestamp_micros(F.floor(c.cast("decimal(20,0)") / F.lit(1000)).cast("long"))


def ns_from_ts(ts: Column | str) -> Column:
    """A microsecond instant as epoch nanoseconds."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c) * F.lit(1000)


def parse_interval_seconds(freq: str | int | float) -> float:
    """Seconds in a width such as ``'5 minute'``, ``'15 minutes'``, ``'1s'`` or 300."""
    if isinstance(freq, (int, float)):
        return float(freq)
    text = freq.strip().lower()
    units = {
        "s": 1, "sec": 1, "second": 1, "seconds": 1,
        "m": 60, "min": 60, "minute": 60, "minutes": 60,
        "h": 3600, "hour": 3600, "hours": 3600,
        "d": 86400, "day": 86400, "days": 86400,
    }
    num = ""
    i = 0
    while i < len(text) and (text[i].isdigit() or text[i] == "."):
        num += text[i]
        i += 1
    unit = text[i:].strip()
    if not num or unit not in units:
        raise ValueError(f"unsupported interval {freq!r}")
    return float(num) * units[unit]


def month_keys_between(lo, hi) -> list[int]:
    """``yyyymm`` values of every UTC month from ``lo`` to ``hi`` inclusive."""
    y, m = lo.year, lo.month
    out = []
    while (y, m) <= (hi.year, hi.month):
        out.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def time_window(df, lo, hi=None, ts: str = "ts", month: str = "yyyymm"):
    """Rows with ``lo <= ts`` (and ``ts <= hi``), pruning month partitions when the table has them.

    Spark cannot derive the month partition from a ``ts`` predicate, so the
    month keys of the window are added as a partition filter.
    """
    cond = F.col(ts) >= F.lit(lo)
    if hi is not None:
        cond = cond & (F.col(ts) <= F.lit(hi))
    if month in df.columns:
        if hi is not None:
            cond = cond & F.col(month).isin(month_keys_between(lo, hi))
        else:
            cond = cond & (F.col(month) >= F.lit(lo.year * 100 + lo.month))
    return df.filter(cond)
