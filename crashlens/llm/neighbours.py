"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves a sample of the vectors by random directions, again and
again.  All vectors are then sorted into the leaves of every tree.  A query
visits leaves of all trees in the order of one shared priority queue: the
leaf whose farthest wrong turn is nearest comes first.  How far it goes on is
found on the sample: until RECALL of the neighbours that sampled vectors have
among themselves would be met.  Clustered vectors need a small part of the
table for that.  For vectors without any structure no index can leave out much,
and a query stops when the leaves it has visited hold SEARCH times as many
vectors as the table, counted for each tree.  In a small table, where these can
be few different vectors, it visits all leaves of one tree instead, and so every
vector once.  Candidates are ranked by their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlens.llm.tables import Scratch, read
from crashlens.llm.vectors import matrix, unit, usable

TREES, DEPTH = 10, 6
LEAVES = 1 << DEPTH
SEARCH = 1.0
#: Share of neighbours within the sample that a search must meet, and sampled vectors whose neighbours are looked at.
RECALL, PROBES = 0.97, 500
#: Up to so many vectors, or so many for each neighbour asked for, a query visits all.
FEW, FEW_EACH = 2_000, 100
#: Different vectors that a query meets at least, for each neighbour asked for.
LEAST_EACH = 4
#: Vectors that the trees are fitted on at most, about.
SAMPLE = 10_000
#: Vectors and queries that one task compares at most, about; larger leaves are divided.
BLOCK = 16_384


class Forest:
    """Directions and cuts of the inner nodes of TREES full binary trees, each node i with children 2i+1 and 2i+2."""

    def __init__(self, sample: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(TREES, LEAVES - 1, sample.shape[1]))
        self.cuts = np.zeros((TREES, LEAVES - 1))
        for tree in range(TREES):
            at = np.zeros(len(sample), dtype=np.int64)
            for node in range(LEAVES - 1):
                here = np.flatnonzero(at == node)
                along = sample[here] @ self.directions[tree, node]
                self.cuts[tree, node] = np.median(along) if len(here) else 0
                at[here] = 2 * node + 1 + (along > self.cuts[tree, node])

    def wrong_turns(self, rows: np.ndarray) -> np.ndarray:
        """For each row, tree and leaf, the farthest distance by which the leaf's path leaves the row's own; 0 for its leaf."""
        out = np.zeros((len(rows), TREES, LEAVES))
        for tree in range(TREES):
            beyond = rows @ self.directions[tree].T - self.cuts[tree]
            far = np.zeros((len(rows), 1))
            for level in range(DEPTH):
                side = beyond[:, (1 << level) - 1 : (2 << level) - 1]
                turns = np.stack([np.maximum(side, 0), np.maximum(-side, 0)], axis=2)
                turns[:, :, 1] = np.where(side > 0, 0, np.maximum(-side, 1e-300))
                far = np.maximum(far[:, :, None], turns).reshape(len(rows), -1)
            out[:, tree] = far
        return out

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in every tree."""
        return self.wrong_turns(rows).argmin(axis=2)

    def visited_before(self, rows: np.ndarray, share: np.ndarray) -> np.ndarray:
        """For each row and leaf of all trees, the share of the table in the leaves that the queue puts before it."""
        turns = self.wrong_turns(rows).reshape(len(rows), -1)
        order = np.argsort(turns, axis=1, kind="stable")
        out = np.zeros(turns.shape)
        np.put_along_axis(out, order, np.cumsum(share[order], axis=1) - share[order], axis=1)
        return out

    def search_share(self, sample: np.ndarray, held: np.ndarray, k: int) -> float:
        """How much of the table, counted for each tree, a query for k vectors visits; `held` has the number of vectors in each leaf."""
        count = held[:LEAVES].sum()
        probes = np.arange(0, len(sample), -(-len(sample) // PROBES))
        like = sample[probes] @ sample.T
        like[np.arange(len(probes)), probes] = -np.inf
        near = np.argsort(-like, axis=1, kind="stable")[:, : min(k, len(sample) - 1)]
        if not near.size:
            return SEARCH
        before = self.visited_before(sample[probes], held / count)
        leaves = self.leaves(sample) + np.arange(TREES) * LEAVES
        met = np.take_along_axis(before, leaves[near].reshape(len(probes), -1), axis=1).reshape(*near.shape, TREES).min(axis=2)
        enough = np.nextafter(np.quantile(met, RECALL, method="higher"), np.inf)
        return float(min(max(enough, TREES * LEAST_EACH * k / count), SEARCH))

    def visits(self, rows: np.ndarray, held: np.ndarray, k: int, search: float) -> np.ndarray:
        """Which leaves each query for k vectors visits, (rows, TREES * LEAVES), up to the share `search` of the table."""
        count = held[:LEAVES].sum()
        if count <= max(FEW, FEW_EACH * k):
            return np.tile(np.arange(TREES * LEAVES) < LEAVES, (len(rows), 1))
        return self.visited_before(rows, held / count) < search


def nearest(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest vectors found for each query: `query_id`, `rank`, `vec_id`, `score` (cosine).

    A query does not find the row with its own key.  Equal scores are ranked
    by key.  Null, zero and non-finite vectors take no part.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "neighbours")
    rows = vectors.where(usable(F.col(vector))).select(F.col(key).alias("id"), F.col(vector).alias("v"))
    asked = queries.where(usable(F.col(vector))).select(F.col(key).alias("id"), F.col(vector).alias("v"))
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    count = rows.count()
    dice = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = sorted(tuple(r) for r in rows.where(dice < min(1.0, SAMPLE / max(count, 1))).collect())
    if not sample:
        return empty
    sample = unit(np.array([r[1] for r in sample], dtype=np.float64))
    forest = spark.sparkContext.broadcast(Forest(sample))

    def index(batches):
        for batch in batches:
            leaves = forest.value.leaves(unit(matrix(batch.column("v")))) + np.arange(TREES) * LEAVES
            lists = pa.FixedSizeListArray.from_arrays(pa.array(leaves.reshape(-1).astype(np.int32)), TREES)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists.cast(pa.list_(pa.int32()))], ["id", "v", "leaves"])

    kind = rows.schema["v"].dataType.simpleString()
    indexed = scratch.save(rows.mapInArrow(index, f"id long, v {kind}, leaves array<int>"), "indexed")
    held = np.zeros(TREES * LEAVES)
    for leaf, n in indexed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        held[leaf] = n
    search = forest.value.search_share(sample, held, k)

    def visit(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                row, leaf = np.nonzero(forest.value.visits(unit(matrix(part.column("v"))), held, k, search))
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(row)) for c in part.columns), pa.array(leaf.astype(np.int32))], ["id", "v", "leaf"]
                )

    visits = scratch.save(asked.mapInArrow(visit, f"id long, v {kind}, leaf int"), "visits")
    asking = np.zeros(TREES * LEAVES)
    for leaf, n in visits.groupBy("leaf").count().collect():
        asking[leaf] = n
    # Large leaves are cut into blocks of vectors and blocks of queries, and each block meets each.
    table = spark.createDataFrame([(i, int(-(-held[i] // BLOCK)) or 1, int(-(-asking[i] // BLOCK)) or 1) for i in range(len(held))], "leaf int, r int, q int")
    table = F.broadcast(table)
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = indexed.select("id", "v", F.explode("leaves").alias("leaf")).join(table, "leaf").withColumn("rows", block("r")).withColumn("asked", every("q"))
    right = visits.join(table, "leaf").withColumn("asked", block("q")).withColumn("rows", every("r"))

    def compare(found: pa.Table, asked_: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if found.num_rows and asked_.num_rows:
            ids, own = found["id"].to_numpy(), asked_["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, a, b = ids[order], unit(matrix(found["v"]))[order], unit(matrix(asked_["v"]))
            for i in range(0, len(own), 256):
                # Equal vectors must tie although a matrix product can round them differently.
                like = np.round(b[i : i + 256] @ a.T, 12)
                like[ids[None, :] == own[i : i + 256, None]] = -np.inf
                best = np.argsort(-like, axis=1, kind="stable")[:, :k]
                q = np.repeat(np.arange(i, min(len(own), i + 256)), best.shape[1])
                r = best.reshape(-1)
                keep = ids[r] != own[q]
                q, r = q[keep], r[keep]
                out.append((own[q], ids[r], (a[r] * b[q]).sum(axis=1)))
        return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], names=["query_id", "vec_id", "score"])

    keys = ["leaf", "rows", "asked"]
    found = (
        left.select("id", "v", *keys).groupBy(*keys).cogroup(right.select("id", "v", *keys).groupBy(*keys))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
    )
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)
