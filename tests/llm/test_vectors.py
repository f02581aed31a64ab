"""Vector operators against brute force, with null, zero, non-finite and repeated vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import neighbours, vector_links

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    out = [(i, [float(x) for x in np.float32(centres[i % 60] + rng.normal(size=16) * 0.13 * (i % 4))], i % 2) for i in range(1500)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    return out + [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, out[0][1], None)]


def _unit(rows):
    x = np.array([r[1] for r in rows], dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@pytest.mark.parametrize(("cell", "centres"), [(4096, 2048), (100, 2048), (100, 1)], ids=["labels", "cells", "parts of labels"])
def test_links_equal_all_pairs(spark, rows, monkeypatch, cell, centres):
    monkeypatch.setattr(vector_links, "CELL", cell)
    monkeypatch.setattr(vector_links, "CENTRES", centres)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    good = rows[:1500]
    x, labels, ids = _unit(good), np.array([r[2] for r in good]), np.array([r[0] for r in good])
    near = (x @ x.T >= vector_links.COSINE) & (labels[:, None] == labels[None])
    np.fill_diagonal(near, False)
    group = ids.copy()
    while True:
        lower = np.minimum(group, np.where(near, group[None], 1 << 40).min(axis=1))
        if (lower == group).all():
            break
        group = lower
    assert near.any() and all(got[i] == (near[i].sum(), group[i], group[i] == i) for i in ids)
    assert all(got[i] == (0, i, True) for i in (2000, 2001, 2002, 2003, 2004, 3000))


def test_a_label_for_each_vector_gives_no_links(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("label", F.col("vec_id"))
    assert vector_links.linked_vectors(df).where("n_links = 0 AND kept").count() == len(rows)


def test_search_recall(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in neighbours.nearest(df, df.where("vec_id % 50 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    good = [*rows[:1500], rows[-1]]
    x, ids = _unit(good), np.array([r[0] for r in good])
    hits = 0
    for q in np.flatnonzero(ids % 50 == 0):
        like = np.round(x @ x[q], 11)
        like[q] = -9
        hits += len({int(ids[i]) for i in np.lexsort((ids, -like))[:5]} & {v for _, v in got[ids[q]]})
    assert len(got) == (ids % 50 == 0).sum() and hits / (5 * len(got)) >= 0.9


def test_clustered_vectors_are_found_in_a_small_part_of_the_table(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(200, 16))
    x = np.float32(centres[np.arange(4000) % 200] + rng.normal(size=(4000, 16)) * 0.1)
    df = spark.createDataFrame([(i, [float(c) for c in v], 0) for i, v in enumerate(x)], SCHEMA)
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), 5).collect()}
    x = x / np.linalg.norm(x, axis=1, keepdims=True).astype(np.float64)
    like = x[::20] @ x.T
    like[np.arange(200), np.arange(0, 4000, 20)] = -9
    want = {(20 * q, int(v)) for q, row in enumerate(np.argsort(-like, axis=1)[:, :5]) for v in row}
    assert len(got) == 1000 and len(got & want) >= 900
    forest = neighbours.Forest(x)
    leaves = forest.leaves(x) + np.arange(neighbours.TREES) * neighbours.LEAVES
    held = np.bincount(leaves.ravel(), minlength=neighbours.TREES * neighbours.LEAVES)
    visits = forest.visits(x[::20], held, 5, forest.search_share(x, held, 5))
    compared = np.stack([row[leaves].any(axis=1) for row in visits])
    assert compared.mean() < 0.15


def test_small_tables_give_all_neighbours(spark, rows):
    for n in (4, 50):
        df = spark.createDataFrame(rows[:n], SCHEMA)
        got = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest(df, df, 5).collect()}
        like = np.round(_unit(rows[:n]) @ _unit(rows[:n]).T, 11)
        np.fill_diagonal(like, -9)
        assert got == {(q, i + 1): v for q in range(n) for i, v in enumerate(np.argsort(-like[q], kind="stable")[: min(5, n - 1)])}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest(none, none, 5).count() == 0
    assert vector_links.linked_vectors(none).count() == 0
    assert vector_links.linked_vectors(none.withColumn("id", F.lit(1))).count() == 0
