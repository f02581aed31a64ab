"""Core operators against plain-Python versions on small random tables with NULLs and repeats."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.operators.dedup import first_per_key_by, least_row_per_key
from crashlens.operators.ranking import rank_band, top_k, top_per_group
from pyspark.sql import functions as F

SCHEMA = "k1 int, k2 int, s string, n int"

keys = st.one_of(st.none(), st.integers(0, 3))
texts = st.one_of(st.none(), st.sampled_from(["", " ", "a", "A", "b", "é", "NA", "a "]))
nums = st.one_of(st.none(), st.integers(-2, 2))
rows = st.lists(st.tuples(keys, keys, texts, nums), min_size=0, max_size=40)


def null_last(v):
    return (v is None, v if v is not None else 0)


def sort_key(values):
    out = []
    for v in values:
        out.extend(null_last(v))
    return tuple(out)


def brute_least(data, nkeys):
    best = {}
    for r in data:
        k, rest = r[:nkeys], r[nkeys:]
        if k not in best or sort_key(rest) < sort_key(best[k][nkeys:]):
            best[k] = r
    return sorted(best.values(), key=sort_key)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_least_row_per_key_matches_python(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted((tuple(r) for r in least_row_per_key(df, ["k1", "k2"]).collect()), key=sort_key)
    assert got == brute_least(data, 2)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_first_by_expression_then_rest(spark, data):
    # Greatest n first (NULL last), then the least remaining columns.
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted((tuple(r) for r in first_per_key_by(df, ["k1"], [-F.col("n")], order=["k2", "s"]).collect()),
                 key=sort_key)
    best = {}
    for r in data:
        key = (null_last(-r[3] if r[3] is not None else None), null_last(r[1]), null_last(r[2]))
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    assert got == sorted((v[1] for v in best.values()), key=sort_key)


counts = st.lists(st.tuples(st.one_of(st.none(), st.text("abAB", max_size=2)), st.one_of(st.none(), st.integers(0, 4))),
                  max_size=25, unique_by=lambda t: t[0])


def brute_rank(data):
    return sorted(data, key=lambda t: (t[1] is None, -(t[1] or 0), t[0] is None, t[0] or ""))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(counts, st.integers(1, 6), st.integers(0, 4))
def test_top_k_and_band_match_python(spark, data, k, lo):
    df = spark.createDataFrame(data, "label string, m int")
    ranked = [(label, m, i + 1) for i, (label, m) in enumerate(brute_rank(data))]
    assert sorted(top_k(df, "m", "label", k).collect(), key=lambda r: r[2]) == [tuple(r) for r in ranked[:k]]
    hi = lo + k
    band = sorted(rank_band(df, "m", "label", lo, hi).collect(), key=lambda r: r[2])
    assert [tuple(r) for r in band] == [r for r in ranked if lo <= r[2] <= hi]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.text("xy", max_size=2), st.integers(0, 3)),
                max_size=30, unique_by=lambda t: (t[0], t[1])))
def test_top_per_group_matches_python(spark, data):
    df = spark.createDataFrame(data, "g string, label string, m int")

    def order(t):
        return (t[0] is None, t[0] or "")

    got = sorted((tuple(r) for r in top_per_group(df, "g", "m", "label", 1).collect()), key=order)
    want = {}
    for g, label, m in data:
        cand = (-m, label)
        if g not in want or cand < want[g][0]:
            want[g] = (cand, (g, label, m))
    assert got == sorted((v[1] for v in want.values()), key=order)
