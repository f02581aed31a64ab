"""Repeatable de-duplication: keep the least row of every key.

Keeping "any" row per key would make answers change from run to run when
copies of a key disagree.  Here the kept row is the least one when the non-key
columns are compared in a fixed order, ascending, NULL last, text by code point
(Spark compares strings by their UTF-8 bytes, which orders them by code point).
The choice is therefore the same on every run, for every input order and
partitioning.

`least_row_per_key` numbers the rows of each key in that order and keeps
number 1.  Spark turns the `row_number() = 1` filter into a group limit that
runs on both sides of the shuffle: each task first keeps one row per key of
what it read, so exact repeats and hot keys (the placeholder crash holds a
tenth of all persons) collapse map-side and each task sends at most one row
per key across the network.

`least_rows_flagged` computes several filtered de-duplications from one shuffle,
which brings all rows of a key together for a single sort.  Where a key may
have very many copies, remove these first: `dropDuplicates` reads the input once
and moves all rows, `without_frequent_copies` reads it several times and moves few.

`order_struct` builds the (NULL flag, value) struct whose `min` is the least
row; streaming jobs keep it as per-key state, where windows are not available.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_least_rank"
#: A key with more than this share of the rows is frequent.  So at most 1 / FREQUENT keys are.
FREQUENT = 0.001


def order_struct(order: Sequence[str], carry: Sequence[str]) -> Column:
    fields: list[Column] = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    for j, c in enumerate(carry):
        fields.append(F.col(c).alias(f"_c{j}"))
    return F.struct(*fields)


def least_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct `keys` (NULLs group together): the least by `order`.

    `order` defaults to every other column of `df`, in `df`'s column order.
    Columns not in `order` ride along with the kept row and break remaining
    ties in column order.  Output columns keep `df`'s order.
    """
    keys = list(keys)
    order = [c for c in df.columns if c not in keys] if order is None else list(order)
    carry = [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order + carry])
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def without_frequent_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`df` without the exact copies of rows whose key is frequent; other copies stay.

    Copies of such a key would all meet in one task.  Removing copies combines
    them before they are moved, but moves every row that it looks at, so it
    looks at the frequent keys only.  These are found first, in a pass over the
    key columns; they are few, however many rows there are.
    """
    key = F.xxhash64(*keys)
    frequent = key.isin(df.select(key.alias("key")).freqItems(["key"], FREQUENT).first()[0])
    return df.where(~frequent).unionByName(df.where(frequent).dropDuplicates())


def least_rows_flagged(
    df: DataFrame,
    keys: Sequence[str],
    variants: dict[str, Column],
    order: Sequence[str] | None = None,
    per_key_min: dict[str, Column] | None = None,
) -> DataFrame:
    """Several filtered de-duplications of `df` from one shuffle and one sort.

    For every named variant (a row filter applied before choosing) the least
    row of each key among the rows passing the filter is marked with a boolean
    column `_in_<name>`; `_in_all` marks the least row with no filter.  The
    result holds every row kept by at least one variant, so a variant is
    `where("_in_<name>")`.  `per_key_min` adds, per named expression, its
    minimum over the key's rows (NULLs skipped) as a column.

    The rows of each key are numbered once in `order`; a variant's row is the
    lowest number among the rows passing its filter, so exact copies make no
    difference.
    """
    keys = list(keys)
    order = [c for c in df.columns if c not in keys] if order is None else list(order)
    carry = [c for c in df.columns if c not in keys and c not in order]
    ordered = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order + carry])
    whole_key = Window.partitionBy(*keys)
    numbered = df.withColumn(_RANK, F.row_number().over(ordered))
    lowest = {f"_m_{name}": F.min(F.when(pred, F.col(_RANK))).over(whole_key) for name, pred in variants.items()}
    extra = {name: F.min(e).over(whole_key) for name, e in (per_key_min or {}).items()}
    marked = numbered.withColumns({**lowest, **extra})
    flags = [(F.col(_RANK) == 1).alias("_in_all")] + [
        F.coalesce(F.col(_RANK) == F.col(f"_m_{name}"), F.lit(False)).alias(f"_in_{name}") for name in variants
    ]
    out = marked.select(*df.columns, *extra, *flags)
    keep = F.col("_in_all")
    for name in variants:
        keep = keep | F.col(f"_in_{name}")
    return out.where(keep)


def first_per_key_by(
    df: DataFrame, keys: Sequence[str], first: Sequence[Column], order: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the least by the `first` expressions, then by `order`.

    Used where a specific column decides first (the lowest person number, the
    latest load time) and the remaining columns break ties.
    """
    keys = list(keys)
    tmp = [f"_f{i}" for i in range(len(first))]
    staged = df.select(*df.columns, *[e.alias(n) for e, n in zip(first, tmp)])
    rest = [c for c in df.columns if c not in keys] if order is None else list(order)
    kept = least_row_per_key(staged, keys, order=tmp + [c for c in rest if c not in tmp])
    return kept.select(*df.columns)
