"""Top-k lists, rank bands and per-group winners with tie-free numbering.

All numbering is `row_number` over a total order: the measure descending with
NULL last, then the label ascending with NULL last, so equal measures never
share a number and the answer is the same on every run.

Global rankings are taken over grouped results (one row per label), never over
raw rows, and top-k cuts are applied with an ordered `limit` first, which Spark
runs as a per-partition top-k followed by a merge of at most k rows per
partition.  The single-partition window that numbers the survivors therefore
sees at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_order(measure: str | Sequence[str], label: str | Sequence[str]) -> list[Column]:
    """Measure(s) descending NULL last, then label(s) ascending NULL last."""
    ms = [measure] if isinstance(measure, str) else list(measure)
    ls = [label] if isinstance(label, str) else list(label)
    return [F.col(m).desc_nulls_last() for m in ms] + [F.col(c).asc_nulls_last() for c in ls]


def top_k(df: DataFrame, measure: str, label: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by `measure` desc then `label`, numbered 1..k in `rank_col`."""
    order = rank_order(measure, label)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_band(df: DataFrame, measure: str, label: str, lo: int, hi: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked lo..hi inclusive by `measure` desc then `label`."""
    ranked = top_k(df, measure, label, hi, rank_col)
    return ranked.where(F.col(rank_col) >= lo)


def rank_all(df: DataFrame, measure: str, label: str, rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n by `measure` desc then `label`.

    Meant for grouped results whose row count is bounded by a label domain
    (states, makes, colours), which does not grow with the data.
    """
    order = rank_order(measure, label)
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(
    df: DataFrame, group: str | Sequence[str], measure: str, label: str, k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """The first k rows of every group by `measure` desc then `label`.

    Spark turns the `row_number() <= k` filter into a group limit applied on
    both sides of the shuffle.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*rank_order(measure, label))
    name = rank_col or "_pos"
    out = df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def number_within_group(
    df: DataFrame, group: str | Sequence[str], measure: str, label: str, rank_col: str = "position"
) -> DataFrame:
    """Number the rows of every group 1..n by `measure` desc then `label`."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*rank_order(measure, label))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))
