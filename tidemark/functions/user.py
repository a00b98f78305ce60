"""User Python functions, kept on the vectorized path.

Built-in expressions cover every job in this package. For code a user
brings, these wrap the Arrow-batched forms: a vectorized column function, a
table function applied per key, and a function of two co-grouped tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def vectorized(fn: Callable[..., pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """A column function over pandas Series (one Arrow batch at a time)."""
    return F.pandas_udf(fn, return_type)


def per_key(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Apply a table function to the rows of each key and merge the results."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def per_key_pair(
    left: DataFrame, right: DataFrame, keys: Sequence[str],
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: StructType | str,
) -> DataFrame:
    """Apply a function to each key's rows of two tables together."""
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(fn, schema)
