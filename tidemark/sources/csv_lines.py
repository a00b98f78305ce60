"""CSV exports that arrive as a table of lines: names from the header, types from the values."""

from __future__ import annotations

import csv
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?$"
HAS_ZONE = r"(Z|[+-]\d\d:?\d\d)$"


def _instant(text: Column) -> Column:
    """The instant that an ISO-8601 time names; UTC if it names no zone."""
    zoned = F.when(text.rlike(HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIME), zoned.try_cast("timestamp"))


# Types to try, narrowest first.
READERS = {
    "bigint": lambda text: text.try_cast("bigint"),
    "double": lambda text: text.try_cast("double"),
    "timestamp": _instant,
}


def csv_fields(lines: DataFrame, line: str = "line", order: str = "line_id") -> DataFrame:
    """The fields of all data lines as text, named by the header.

    The header is the line with the least ``order``; it may stand again
    wherever another file began. Empty lines and headers give no row; an empty
    or missing field is NULL. Without any line the result has no columns.
    """
    header = lines.filter(F.col(line) != "").agg(F.min_by(line, order)).first()[0]
    names = next(csv.reader([header])) if header else []
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    if not schema:
        return lines.limit(0).select()
    parsed = F.from_csv(F.col(line), F.lit(schema), {"escape": '"', "emptyValue": ""})
    rows = lines.filter((F.col(line) != "") & (F.col(line) != header)).select(parsed.alias("f"))
    return rows.select(*[F.nullif(F.col("f")[name], F.lit("")).alias(name) for name in names])


def infer_types(fields: DataFrame, text: Collection[str] = ()) -> DataFrame:
    """``fields`` with each column in the narrowest type that reads all its values.

    Whole numbers, other numbers and ISO-8601 times are told apart in one pass
    over all rows. Columns named in ``text`` stay text whatever they hold, so
    that codes such as ``007`` survive; so does a column without values.
    """
    open_columns = [c for c in fields.columns if c not in text]
    if not open_columns:
        return fields
    tests = [
        F.count_if(F.col(c).isNotNull() & read(F.col(c)).isNull()).alias(f"{c}:{kind}")
        for c in open_columns for kind, read in READERS.items()
    ]
    misses = fields.agg(*tests, *[F.count(c).alias(f"{c}:values") for c in open_columns]).first().asDict()

    def typed(c: str) -> Column:
        fits = [kind for kind in READERS if misses[f"{c}:values"] and not misses[f"{c}:{kind}"]]
        return READERS[fits[0]](F.col(c)).alias(c) if fits else F.col(c)

    return fields.select(*[typed(c) if c in open_columns else F.col(c) for c in fields.columns])
