"""Evaluate an expensive expression exactly once per row.

Filters are pushed through projections by substituting the projected
expression into the predicate, so a filter on fields of a parsed message
would parse it again for every field it checks. Producing the value from a
one-element generator keeps it a single evaluation: predicates on generator
output stay above the generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` plus column ``name`` = ``value``, computed once per row."""
    keep = [F.col(c) for c in df.columns]
    return df.select(*keep, F.inline(F.array(F.struct(value.alias(name)))))
