"""Near-duplicate texts by consistent weighted sampling.

A text is its set of five-word shingles, each weighted by how often the text
has it and by how rare it is in the corpus.  Improved consistent weighted
sampling turns that into SAMPLES fingerprints, two of which agree with the
probability of the texts' weighted Jaccard similarity.  Texts that agree on
all fingerprints of a band are compared, and links are verified by the exact
weighted Jaccard similarity of the whole texts.

Steps, each a Spark job over all texts:

1. Count in how many texts each shingle occurs.  Only shingles in more than
   COMMON of the texts weigh less than full, and at most (shingles per text) /
   COMMON shingles can do so, whatever the size of the corpus.
2. Sample every text and keep one row per distinct text.
3. Sort the band keys over all partitions, so that a key held by very many
   texts spreads over tasks; within windows of a key, the best agreeing
   partners are chosen as candidates, about one per text and band.
4. Verify candidates on the whole texts, and label connected texts.
5. Where texts of different classes still share a band key, let all rows of
   the key meet, block by block, and compare every likely pair whose classes
   are still apart on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.components import components
from crashlens.llm.memory import giving_back
from crashlens.llm.tables import Scratch, read, with_keys
from crashlens.llm.words import KEY_BITS, counted_shingles, mix, slices, text_bytes

SIMILARITY = 0.8
#: Share of the texts from which on a shingle counts as common and loses weight.
COMMON = 0.05
#: Counters for shingles; those that share one are counted together, which adds about (shingles per text) / CELLS.
CELLS = 1 << 17
DRAWS, BANDS = 4, 16  # each band has one fingerprint of each draw
SAMPLES = DRAWS * BANDS
#: Candidates agree on this share of fingerprints; 0.8 less 3.6 standard deviations of the estimate.
LIKELY = 0.62
#: Rows of one band key that are compared with each other; windows of a key are linked by their first rows.
WINDOW = 2048
#: Texts, and bytes of text, in one block of a key; each block of a key meets each.
BLOCK, BLOCK_BYTES = 1024, 1 << 23

_FULL_WEIGHT = 2.0


def _texts(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    raw, offsets = text_bytes(batch.column(column))
    for i, j in slices(offsets):
        yield i, j, raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]


def common_shingles(texts: DataFrame) -> np.ndarray:
    """Weight by counter: from 1 for a shingle that all texts have to 2 for one that few have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, rows = np.zeros(CELLS, dtype=np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, _, raw, offsets in _texts(batch, "text"):
                _, shingle, _ = counted_shingles(raw, offsets)
                cells += np.bincount((shingle & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(cells[used], rows))], ["cell", "n"]
        )

    counts = texts.select("text").mapInArrow(giving_back(count), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    spark = texts.sparkSession
    scratch = Scratch(spark, "shingle-counts")
    counts = scratch.save(counts, "counts")
    rows = counts.where("cell = -1").agg(F.sum("n")).first()[0] or 0
    spread = (counts.where("cell >= 0").agg(F.sum("n")).first()[0] or 0) / CELLS  # what other shingles add to a counter
    weights = np.full(CELLS, _FULL_WEIGHT)
    for cell, n in counts.where((F.col("cell") >= 0) & (F.col("n") > COMMON * rows + spread)).collect():
        weights[cell] = 1 + np.log(min(1, (n - spread) / rows)) / np.log(COMMON)
    scratch.drop("counts")
    return weights


def _weighted(raw: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text, shingle, times = counted_shingles(raw, offsets)
    return text, shingle, (1 + np.log(times)) * weights[(shingle & np.uint64(CELLS - 1)).astype(np.int64)]


def _uniform(bits: np.ndarray, at: int) -> np.ndarray:
    part = (bits >> np.uint64(at)) & np.uint64((1 << 20) - 1)
    return (part.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-20)


def samples(n: int, text: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Fingerprints of n texts, (n, DRAWS, BANDS) of 32 bits; all zero for a text without words.

    In each draw a shingle falls into one of BANDS bins, and a bin keeps the
    sample of its own shingles; an empty bin takes that of the next one.
    """
    best = np.full((n, DRAWS, BANDS), np.iinfo(np.uint64).max, dtype=np.uint64)
    log_weight = np.log(weight).astype(np.float32)
    for draw in range(DRAWS):
        one = mix(shingle + np.uint64((draw * 2 + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        two = mix(one + np.uint64(0xD1B54A32D192ED03))
        r = -np.log(_uniform(one, 0) * _uniform(one, 20))
        c = -np.log(_uniform(one, 40) * _uniform(two, 0))
        beta = _uniform(two, 20)
        step = np.floor(log_weight / r + beta)
        a = c * np.exp(-r * (step - beta + 1))
        print_ = mix(shingle * np.uint64(31) + step.astype(np.int64).astype(np.uint64)) >> np.uint64(32)
        packed = (a.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | print_
        bin_ = (two >> np.uint64(60)).astype(np.int64)
        np.minimum.at(best.reshape(-1), (text * DRAWS + draw) * BANDS + bin_, packed)
    empty = best == np.iinfo(np.uint64).max
    filled = best.copy()
    for shift in range(1, BANDS):
        filled = np.where(empty, np.roll(best, -shift, axis=2), filled)
        empty = filled == np.iinfo(np.uint64).max
        if not empty.any():
            break
    return np.where(empty, np.uint64(0), filled & np.uint64(0xFFFFFFFF))


def _sample_texts(texts: DataFrame, weights) -> DataFrame:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, raw, offsets in _texts(batch, "text"):
                prints = samples(j - i, *_weighted(raw, offsets, weights.value))
                keys = np.zeros((j - i, BANDS), dtype=np.uint64)
                for draw in range(DRAWS):
                    keys = mix(keys * np.uint64(3) + prints[:, draw, :] + np.uint64(1))
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                some = pa.array((prints != 0).any(axis=(1, 2)))
                short = prints.astype(np.uint16).reshape(j - i, SAMPLES)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(i, j - i),
                        batch.column("same").slice(i, j - i),
                        some,
                        pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1)), BANDS).cast(pa.list_(pa.int64())),
                        pa.array([x.tobytes() for x in short], pa.binary()),
                    ],
                    ["id", "same", "some", "bands", "prints"],
                )

    return texts.mapInArrow(giving_back(sample), "id long, same binary, some boolean, bands array<long>, prints binary")


def _partners(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of one key: links of the best spanning tree of likely pairs, and each row's best partner."""
    n = len(prints)
    best = np.full(n, -1.0)
    near = np.zeros(n, dtype=np.int64)
    top, top_at = np.full(n, -1.0), np.zeros(n, dtype=np.int64)
    out = np.zeros(n, dtype=bool)
    a, b, at = [], [], 0
    for _ in range(n - 1):
        out[at] = True
        like = np.count_nonzero(prints == prints[at], axis=1) / SAMPLES
        like[at] = -1
        better = like > top
        top[better], top_at[better] = like[better], at
        closer = ~out & (like > best)
        best[closer], near[closer] = like[closer], at
        at = int(np.argmax(np.where(out, -2, best)))
        if best[at] >= LIKELY:
            a.append(near[at])
            b.append(at)
    more = np.flatnonzero(top >= LIKELY)
    return np.append(np.array(a, int), more), np.append(np.array(b, int), top_at[more])


def _candidates(keys: DataFrame) -> DataFrame:
    """Candidate links from rows (key, prints, id) sorted by key; `head` marks the first row of each window."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, prints = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, SAMPLES), np.uint16)

        def pairs(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal key, ids, prints
            edge = np.flatnonzero(np.diff(key)) + 1
            starts, ends = np.append(0, edge), np.append(edge, len(key))
            if not last:  # the last key may go on in the next batch
                whole = ends[-1] - starts[-1] >= WINDOW
                starts, ends = (starts, ends) if whole else (starts[:-1], ends[:-1])
            sizes = ends - starts
            two = starts[sizes == 2]
            two = two[np.count_nonzero(prints[two] == prints[two + 1], axis=1) >= LIKELY * SAMPLES]
            a, b = [ids[two]], [ids[two + 1]]
            for s, e in zip(starts[sizes > 2], ends[sizes > 2], strict=True):
                for lo in range(s, e, WINDOW):
                    x, y = _partners(prints[lo : min(e, lo + WINDOW)])
                    a.append(ids[lo + x])
                    b.append(ids[lo + y])
            # Further windows of a key may be in this call, or in others if it is the first or last key.
            open_ = (sizes > WINDOW) | np.isin(starts, (0, starts[-1] if len(starts) else 0))
            heads = np.concatenate([np.arange(s, e, WINDOW) for s, e in zip(starts[open_], ends[open_], strict=True)] or [[]])
            heads = heads.astype(np.int64)
            a, b = np.concatenate(a), np.concatenate(b)
            none = pa.nulls(len(a), pa.int64()), pa.nulls(len(heads), pa.int64())
            columns = (none[0], pa.array(key[heads])), (pa.array(a), pa.array(ids[heads])), (pa.array(b), none[1])
            cut = ends[-1] if len(ends) else 0
            key, ids, prints = key[cut:], ids[cut:], prints[cut:]
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(x) for x in columns], ["key", "a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.append(key, batch.column("key").to_numpy())
            ids = np.append(ids, batch.column("id").to_numpy())
            got = np.frombuffer(b"".join(batch.column("prints").to_pylist()), np.uint16).reshape(-1, SAMPLES)
            prints = np.concatenate([prints, got])
            yield from pairs(last=False)
        if len(key):
            yield from pairs(last=True)

    return keys.mapInArrow(giving_back(windows), "key long, a long, b long")


def _verified(pairs: DataFrame, weights) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_b, offsets_b = text_bytes(batch.column("text_b"))
            for i, j, raw, offsets in _texts(batch, "text_a"):
                sides = [
                    _weighted(raw, offsets, weights.value),
                    _weighted(raw_b[offsets_b[i] : offsets_b[j]], offsets_b[i : j + 1] - offsets_b[i], weights.value),
                ]
                pair = np.concatenate([x[0] for x in sides])
                key = (pair.astype(np.uint64) << np.uint64(KEY_BITS)) | np.concatenate([x[1] for x in sides])
                weight = np.concatenate([x[2] for x in sides])
                order = np.argsort(key, kind="stable")
                key, pair, weight = key[order], pair[order], weight[order]
                both = np.flatnonzero(key[1:] == key[:-1])
                common = np.bincount(pair[both], np.minimum(weight[both], weight[both + 1]), minlength=j - i)
                total = np.bincount(pair, weight, minlength=j - i)
                like = common / np.maximum(total - common, 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a").slice(i, j - i), batch.column("b").slice(i, j - i), pa.array(like)],
                    ["a", "b", "similarity"],
                )

    return pairs.mapInArrow(giving_back(verify), "a long, b long, similarity double").where(F.col("similarity") >= SIMILARITY)


def _blocks(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Rows by (key, i, j), in which blocks i and j of a key meet; `blocks` has the number of blocks `n` of each key."""
    other = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    dealt = rows.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("id"), F.col("n")).cast("int")).withColumn("other", other)
    dealt = dealt.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("n", "other")
    return dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")


class _Meeting:
    """The rows of one (key, i, j)."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.ids, self.classes, self.block = (rows[x].to_numpy().copy() for x in ("id", "class", "block"))
        self.prints = np.frombuffer(b"".join(rows["prints"].to_pylist()), np.uint16).reshape(-1, SAMPLES)
        bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        self.earlier = bands[:, : int(np.argmax(bands[0] == rows["key"][0].as_py()))]
        self.across = rows["i"][0] != rows["j"][0]

    def partners(self, at: int) -> np.ndarray:
        """Later rows of other classes that are likely similar to row `at` and share no earlier key with it."""
        rest = np.flatnonzero(self.classes[at + 1 :] != self.classes[at]) + at + 1
        if self.across:
            rest = rest[self.block[rest] != self.block[at]]
        rest = rest[np.count_nonzero(self.prints[rest] == self.prints[at], axis=1) >= LIKELY * SAMPLES]
        return rest[~(self.earlier[rest] == self.earlier[at]).any(axis=1)]


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[_Meeting]:
    """Whole meetings, from rows sorted by (key, i, j)."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*rest, batch])
        new = np.any([np.diff(rows[x].to_numpy()) != 0 for x in ("key", "i", "j")], axis=0)
        edges = [0, *(np.flatnonzero(new) + 1)]
        for start, end in zip(edges, edges[1:], strict=False):
            yield _Meeting(rows.slice(start, end - start))
        rest = rows.slice(edges[-1]).to_batches()  # the last one may go on in the next batch
    if rest:
        yield _Meeting(pa.Table.from_batches(rest))


def _with_partners(meetings: DataFrame) -> DataFrame:
    """The rows (key, id) that have a likely partner of another class."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meeting in _meetings(batches):
            some = np.zeros(len(meeting.ids), dtype=bool)
            for at in range(len(some) - 1):
                partners = meeting.partners(at)
                some[partners] = True
                some[at] |= len(partners) > 0
            if some.any():
                ids = meeting.ids[some]
                key = np.full(len(ids), meeting.rows["key"][0].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids)], ["key", "id"])

    return meetings.mapInArrow(giving_back(find), "key long, id long").distinct()


def _joined_classes(meetings: DataFrame, weights) -> DataFrame:
    """Links (a, b) between classes with similar texts; pairs whose classes are linked already are not compared."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meeting in _meetings(batches):
            parts = [
                (text + i, shingle, weight)
                for i, _, raw, offsets in _texts(pa.record_batch([meeting.rows["text"].combine_chunks()], ["text"]), "text")
                for text, shingle, weight in [_weighted(raw, offsets, weights.value)]
            ]
            text, shingle, weight = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(text, kind="stable")
            text, weight = text[order], weight[order]
            names, shingle = np.unique(shingle[order], return_inverse=True)
            n, classes = len(meeting.ids), meeting.classes
            edges = np.searchsorted(text, np.arange(n + 1))
            total = np.bincount(text, weight, minlength=n)
            own = np.zeros(len(names))
            a, b = [], []
            for at in range(n - 1):
                partners = meeting.partners(at)
                if not len(partners):
                    continue
                mine = slice(edges[at], edges[at + 1])
                own[shingle[mine]] = weight[mine]
                common = np.array([np.minimum(own[shingle[s:e]], weight[s:e]).sum() for s, e in zip(edges[partners], edges[partners + 1], strict=True)])
                own[shingle[mine]] = 0
                like = common / np.maximum(total[at] + total[partners] - common, 1e-9)
                for other in partners[like >= SIMILARITY]:
                    if classes[other] != classes[at]:
                        a.append(classes[at])
                        b.append(classes[other])
                        classes[classes == classes[other]] = classes[at]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return meetings.mapInArrow(giving_back(compare), "a long, b long")


def _settled(keys: DataFrame, distinct: DataFrame, classes: DataFrame, texts: DataFrame, weights, scratch: Scratch) -> DataFrame:
    """`classes` (id, class), joined where texts that share a key (key, id) are similar but still in different classes."""
    count = F.ceil(F.count("*") / BLOCK).cast("int").alias("n")
    # The only pair of a key with two texts has been compared.
    apart = keys.join(classes, "id").groupBy("key").agg(count, F.count("*").alias("texts"), F.min("class").alias("a"), F.max("class").alias("b"))
    apart = scratch.save(apart.where("texts > 2 and a <> b").select("key", "n"), "apart")
    rows = distinct.select("id", "prints", "bands").join(classes, "id")
    likely = scratch.save(_with_partners(_blocks(keys.join(apart.select("key"), "key", "left_semi").join(rows, "id"), apart)), "likely")
    ids = scratch.save(likely.select("id").distinct(), "likely-ids")
    whole = scratch.save(with_keys(texts.where("id is not null").select("id", "text"), ids, "id", "left_semi"), "likely-texts")
    size = F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_BYTES)
    blocks = likely.join(whole.select("id", F.octet_length("text").alias("size")), "id").groupBy("key").agg(F.ceil(size).cast("int").alias("n"))
    links = scratch.save(_joined_classes(_blocks(likely.join(rows, "id").join(whole, "id"), blocks), weights), "class-links")
    joined = components(links, Scratch(scratch.spark, "near-duplicate-classes")).select(F.col("node").alias("class"), "component")
    return classes.join(joined, "class", "left").select("id", F.coalesce("component", "class").alias("class"))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Classes of texts linked by a weighted Jaccard similarity of SIMILARITY or more.

    Returns one row per input row: the id, `class_id` (the least id of its
    class) and `kept` (whether the row is the one that stands for its class).
    Equal texts are one class without being compared.  Null texts, and null
    ids, are classes of their own; empty texts equal each other, and texts
    without words equal only exact copies.  Other columns are not read.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.lower(text_column).alias("text"), F.unhex(F.md5(text_column)).alias("same")
    )
    weights = spark.sparkContext.broadcast(common_shingles(texts))
    sampled = scratch.save(_sample_texts(texts, weights), "samples")
    distinct = sampled.where("same is not null and id is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.first("some").alias("some"), F.first("bands").alias("bands"), F.first("prints").alias("prints")
    )
    distinct = scratch.save(distinct, "distinct")
    keys = distinct.where("some").select(F.explode("bands").alias("key"), "id")
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    shared_keys = scratch.save(keys.join(shared, "key", "left_semi"), "keys")
    keys = shared_keys.join(distinct.select("id", "prints"), "id")  # fingerprints move only for shared keys
    spread = keys.repartitionByRange(F.col("key"), F.col("prints"), F.col("id")).sortWithinPartitions("key", "prints", "id")
    found = scratch.save(_candidates(spread), "candidates")
    heads = found.where("b is null").select("key", "a").distinct()
    first = heads.groupBy("key").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = (
        found.where("b is not null")
        .select("a", "b")
        .unionByName(heads.join(first, "key").select("a", "b"))
        .where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    links = scratch.save(links, "links")
    linked = scratch.save(links.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "linked")
    whole = with_keys(texts.where("id is not null").select("id", "text"), linked, "id", "left_semi")
    pairs = links.join(whole.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        whole.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    verified = scratch.save(_verified(pairs, weights), "verified")
    linked_ids = components(verified.select("a", "b"), scratch).select(F.col("node").alias("id"), "component")
    classes = distinct.select("id").join(linked_ids, "id", "left").select("id", F.coalesce("component", "id").alias("class"))
    classes = _settled(shared_keys, distinct, scratch.save(classes, "classes"), texts, weights, scratch)
    members = distinct.select("same", "id").join(classes, "id").select("same", "class")
    own = sampled.select("id", "same").join(members, "same", "left")
    class_id = F.coalesce("class", "id")
    result = own.select(F.col("id").alias(id_column), class_id.alias("class_id"), F.coalesce(F.col("id") == class_id, F.lit(True)).alias("kept"))
    return result


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the documents table."""
    return near_duplicate_classes(read(spark, folder, "documents"))
