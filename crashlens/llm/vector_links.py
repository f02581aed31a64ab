"""Near-duplicate vectors by cover trees: all pairs with a cosine of COSINE or more, exactly.

On unit vectors a cosine is a distance, so the triangle inequality holds.  The
vectors of a label are one cell, or, in the few largest labels, are sorted into
cells around some of them, at most about CENTRES in all.  Two cells meet
only if their centres are no farther apart than both covering radii and the
distance looked for, and a vector goes to another cell only if that cell could
hold a partner.  Where two cells meet, each is a tree of nested balls whose
radii shrink from level to level; both trees are walked down together, and
pairs of balls that are too far apart are left out by the same bound.

Equal vectors are compared once.  A task gives counts of links and enough links
to keep its groups connected, not all pairs.  Vectors without any structure are
all about equally far apart; then no cells can be left out, and the work grows
with the square of a label's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.components import components
from crashlens.llm.tables import Scratch, read
from crashlens.llm.vectors import matrix, unit, usable

COSINE = 0.98
#: Vectors in a cell, about; a cell with more is divided.
CELL = 4096
#: Vectors that all executors are sent as centres of cells, about; in larger tables cells are larger instead.
CENTRES = 2048
#: Vectors in a ball that is not divided further, and balls that one is divided into.
LEAF, SPLIT = 128, 16

#: Bounds leave room for rounding; pairs are decided by their cosine alone.
_REACH = float(np.sqrt(2 - 2 * COSINE)) + 1e-6
#: Rows that a comparison gives: links a, b, and numbers n of links of vector a.
FOUND = "a long, b long, n long"


class Ball:
    """A node of a cover tree over rows `at`: its centre, its covering radius, and the balls inside."""

    def __init__(self, rows: np.ndarray, at: np.ndarray):
        self.at, self.inside = at, []
        self.centre = rows[at[0]]
        apart = np.sqrt(((rows[at] - self.centre) ** 2).sum(axis=1))
        self.radius = float(apart.max())
        if len(at) <= LEAF or self.radius == 0:
            return
        # New centres, each the row farthest from those before, until they cover all rows within half the radius.
        nearest, owner = apart, np.zeros(len(at), dtype=np.int64)
        for k in range(1, SPLIT):
            far = int(nearest.argmax())
            if nearest[far] <= self.radius / 2:
                break
            new = np.sqrt(((rows[at] - rows[at[far]]) ** 2).sum(axis=1))
            owner[new < nearest] = k
            nearest = np.minimum(nearest, new)
        self.inside = [Ball(rows, at[owner == k]) for k in np.unique(owner)]


def _connect(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few links with the same connected groups as all links in `near`, which has a row for each a and a column for each b."""
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    near, a, b = near[np.ix_(rows, columns)], a[rows], b[columns]
    most = np.iinfo(np.int64).max
    left, right = a.copy(), np.full(len(b), most)
    while True:
        new_right = np.minimum(right, np.where(near, left[:, None], most).min(axis=0))
        new_left = np.minimum(left, np.where(near, new_right[None, :], most).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return np.append(a, b), np.append(left, right)
        left, right = new_left, new_right


def walk(one: Ball, two: Ball, same: bool, rows: tuple, ids: tuple, copies: tuple, counts: tuple, links: list) -> None:
    """Count the links between two balls and collect connecting ones; `same` if both are one ball of one tree."""
    stack = [(one, two, same)]
    while stack:
        x, y, same = stack.pop()
        if not same and np.sqrt(((x.centre - y.centre) ** 2).sum()) > x.radius + y.radius + _REACH:
            continue
        if same and x.inside:
            stack += [(p, q, p is q) for i, p in enumerate(x.inside) for q in x.inside[i:]]
        elif x.inside and (x.radius >= y.radius or not y.inside):
            stack += [(p, y, False) for p in x.inside]
        elif y.inside:
            stack += [(x, q, False) for q in y.inside]
        else:
            near = rows[0][x.at] @ rows[1][y.at].T >= COSINE
            if same:
                np.fill_diagonal(near, False)
            if near.any():
                counts[0][x.at] += near @ copies[1][y.at]
                if not same:
                    counts[1][y.at] += copies[0][x.at] @ near
                links.append(_connect(near, ids[0][x.at], ids[1][y.at]))


def _compare(pair: pa.Table) -> pa.Table:
    """Links between the two cells of a group, or within the one cell there is."""
    cell = pair["cell"].to_numpy()
    sides = [pair.filter(pa.array(cell == c)) for c in np.unique(cell)]
    rows = [unit(matrix(s["v"])) for s in sides]
    ids, copies = [s["id"].to_numpy() for s in sides], [s["copies"].to_numpy() for s in sides]
    counts, links = [np.zeros(len(x), np.int64) for x in ids], [(np.zeros(0, np.int64),) * 2]
    own = pair["one"][0].as_py() == pair["two"][0].as_py()
    if own or len(sides) == 2:
        trees = [Ball(r, np.arange(len(r))) for r in rows]
        a, b = (0, 0) if own else (0, 1)
        pick = lambda x: (x[a], x[b])
        walk(trees[a], trees[b], own, pick(rows), pick(ids), pick(copies), pick(counts), links)
    a, b = (np.concatenate(x) for x in zip(*links, strict=True))
    ids, counts = np.concatenate(ids), np.concatenate(counts)
    some = counts > 0
    none = pa.nulls(int(some.sum()), pa.int64()), pa.nulls(len(a), pa.int64())
    columns = (pa.array(ids[some]), pa.array(a)), (none[0], pa.array(b)), (pa.array(counts[some]), none[1])
    return pa.table([pa.concat_arrays(x) for x in columns], names=["a", "b", "n"])


def _found_in_labels(distinct: DataFrame) -> DataFrame:
    """Links within labels of `size` vectors that need no centres: parts of a label meet each other, two at a time."""
    parts = F.ceil(F.col("size") / (2 * CELL))
    meetings = distinct.withColumn("cell", F.pmod("id", parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    meetings = meetings.select("label", "id", "v", "copies", "cell", F.least("cell", "other").alias("one"), F.greatest("cell", "other").alias("two"))
    return meetings.groupBy("label", "one", "two").applyInArrow(_compare, FOUND)


def _found_by_cells(distinct: DataFrame, size: int, scratch: Scratch) -> DataFrame:
    """Links within large labels, whose vectors are sorted into cells of about `size` around centres."""
    spark = distinct.sparkSession
    # Centres are picked by a hash, one for `size` vectors of a label, and one at least.
    first = distinct.groupBy("label").agg(F.min_by("id", F.xxhash64("id")).alias("id"))
    picked = distinct.where(F.pmod(F.xxhash64("id"), F.lit(size)) == 0).select("label", "id").union(first).distinct()
    centres = sorted((str(r["label"]), r["id"], r["v"]) for r in distinct.join(F.broadcast(picked), ["label", "id"]).collect())
    groups: dict[str, list[int]] = {}
    for i, (name, _, _) in enumerate(centres):
        groups.setdefault(name, []).append(i)
    at = unit(np.array([c[2] for c in centres], dtype=np.float64))
    shared = spark.sparkContext.broadcast((groups, at))
    kind = distinct.schema["v"].dataType.simpleString()

    def place(batches):
        groups, at = shared.value
        for batch in batches:
            v, names = unit(matrix(batch.column("v"))), np.array(batch.column("label").to_pylist(), dtype=object)
            cell, apart = np.zeros(len(v), np.int32), np.zeros(len(v))
            for name in set(names):
                own, here = np.flatnonzero(names == name), np.array(groups[name])
                away = np.sqrt(np.maximum(0, 2 - 2 * v[own] @ at[here].T))
                cell[own], apart[own] = here[away.argmin(axis=1)], away.min(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "v", "copies", "label")), pa.array(cell), pa.array(apart)],
                ["id", "v", "copies", "label", "cell", "apart"],
            )

    texts = distinct.select("id", "v", "copies", F.col("label").cast("string").alias("label"))
    placed = scratch.save(texts.mapInArrow(place, f"id long, v {kind}, copies long, label string, cell int, apart double"), "placed")
    sizes = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).collect()
    parts, radius = np.zeros(len(at), int), np.zeros(len(at))
    for c, n, r in sizes:
        parts[c], radius[c] = -(-n // (2 * CELL)), r + 1e-6

    def meet(batches):
        groups, at = shared.value
        start = np.cumsum(parts) - parts  # parts of cells are numbered through
        for batch in batches:
            v, cell, names = unit(matrix(batch.column("v"))), batch.column("cell").to_numpy(), batch.column("label").to_pylist()
            out = []
            for i in range(len(v)):
                c, others = cell[i], np.array(groups[names[i]])
                others = others[parts[others] > 0]
                between = np.sqrt(((at[others] - at[c]) ** 2).sum(axis=1)) <= radius[others] + radius[c] + _REACH
                within = np.sqrt(((at[others] - v[i]) ** 2).sum(axis=1)) <= radius[others] + _REACH
                own = start[c] + batch.column("id")[i].as_py() % parts[c]
                out += [(i, own, min(own, p), max(own, p)) for o in others[(between & within) | (others == c)] for p in range(start[o], start[o] + parts[o])]
            out = np.array(out, dtype=np.int64).reshape(-1, 4)
            taken = [batch.column(x).take(pa.array(out[:, 0])) for x in ("id", "v", "copies")]
            yield pa.RecordBatch.from_arrays([*taken, *(pa.array(out[:, k]) for k in (1, 2, 3))], ["id", "v", "copies", "cell", "one", "two"])

    meetings = placed.mapInArrow(meet, f"id long, v {kind}, copies long, cell long, one long, two long")
    return scratch.save(meetings.groupBy("one", "two").applyInArrow(_compare, FOUND), "found-by-cells")


def linked_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: the key, `n_links`, `component_id` (the least key reachable by links) and `kept`.

    Only vectors with the same label are compared.  A vector that is null,
    zero or not finite, or that has no label, has no links.
    """
    scratch = Scratch(vectors.sparkSession, "vector-links")
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"), F.col(label).alias("label"))
    good = rows.where(usable(F.col("v")) & F.col("label").isNotNull())
    distinct = scratch.save(good.groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")
    most = max(CELL, -(-distinct.count() // CENTRES))
    sizes = scratch.save(distinct.groupBy("label").agg(F.count("*").alias("size")).where("size > 1"), "sizes")
    found = scratch.save(_found_in_labels(distinct.join(sizes.where(F.col("size") <= most), "label")), "found")
    large = sizes.where(F.col("size") > most).select("label")  # fewer than CENTRES
    if not large.isEmpty():
        found = found.unionByName(_found_by_cells(distinct.join(F.broadcast(large), "label"), most, scratch))
    counts = found.where("n is not null").groupBy("a").agg(F.sum("n").alias("n"))
    groups_ = components(found.where("b is not null").select("a", "b"), scratch)
    known = (
        distinct.join(counts, distinct["id"] == counts["a"], "left")
        .join(groups_, distinct["id"] == groups_["node"], "left")
        .select("label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    result = rows.join(known, ["label", "v"], "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of the embeddings table."""
    return linked_vectors(read(spark, folder, "embeddings"))
