"""Default parameters of the named jobs."""

import datetime as dt

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 4, 1, 3, 0, 0, tzinfo=UTC)
FREEZE_CUTOFF = dt.datetime(2026, 4, 1, 2, 40, 0, tzinfo=UTC)
WATCHED_SYMBOLS = ["KOZEL-USD", "RUPAX-USD"]
FOCUS_SYMBOL = "KOZEL-USD"
FOCUS_VENUE = "NORVEX"
FEED_VENUE = "NORVEX"
FILTER_SYMBOL_TEXT = "kozel-usd"
FILTER_VENUES = ["NORVEX", "KALDERA"]
FILTER_PRICE = (61000.0, 61500.0)
RING_SIZE = 5_000
