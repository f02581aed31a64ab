"""Splitting by keys returns every row exactly once."""

from __future__ import annotations

import pytest

from crashlens.operators import joins


@pytest.mark.parametrize("null_safe", [False, True])
def test_split_by_keys_partitions_rows(spark, null_safe):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, None, "c"), (3, 1, "d"), (None, None, "e")],
                               "k1 int, k2 int, v string")
    keys = spark.createDataFrame([(1, 2), (2, None), (None, None), (9, 9)], "k1 int, k2 int")
    hit, miss = joins.split_by_keys(df, keys, ["k1", "k2"], null_safe=null_safe)
    want_hit = {"b", "c", "e"} if null_safe else {"b"}
    assert {r.v for r in hit.collect()} == want_hit
    assert {r.v for r in miss.collect()} == {"a", "b", "c", "d", "e"} - want_hit
