"""Splitting a table by a list of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_keys(
    df: DataFrame, key_rows: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(rows of `df` whose key is in `key_rows`, the other rows of `df`).

    With `null_safe`, NULL key values match each other.  Adaptive execution
    sends the keys to all tasks when they turn out small.
    """
    keys = list(keys)
    left, right = df.alias("_d"), key_rows.select(*keys).distinct().alias("_k")
    if null_safe:
        cond = [F.col(f"_d.{k}").eqNullSafe(F.col(f"_k.{k}")) for k in keys]
    else:
        cond = [F.col(f"_d.{k}") == F.col(f"_k.{k}") for k in keys]
    return left.join(right, cond, "left_semi"), left.join(right, cond, "left_anti")
