"""Repeated runs, conversation repair and divergence rules against brute force, on small made-up rows."""

from __future__ import annotations

import heapq
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.llm import conversations, divergence, periodic_runs

# Made up for the test: nulls, empty and long texts, repeated rows, odd white space.
ODD = [None, "", " \n\t", "a", "x" * 100_000, "la " * 50_000, "one two one two", "a b " * 4, "a b " * 3, "same", "same"]


def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(periodic_runs.LEAST_WORDS, periodic_runs.LEAST_PERIODS * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_equal_brute_force(spark):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(600):
        words = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randrange(40))]
        at, period = rng.randrange(len(words) + 1), rng.randint(1, 6)
        texts.append(" ".join(words[:at] + (words[at : at + period] * 5) + words[at:]))
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("runs", F.lit(0))
    got = rows.select("id", periodic_runs.repeated_runs(F.col("text")).alias("r")).collect()
    assert len(got) == len(texts)
    for row in got:
        words = (texts[row.id] or "").replace(" ", "_").split()
        want = brute_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(x) for x in row.r.runs] == want
        gone = {i for start, length, q in want for i in range(start + q, start + length)}
        assert row.r.collapsed.replace(" ", "_") == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert rows.limit(0).select(periodic_runs.repeated_runs(F.col("text"))).collect() == []


def brute_edits(codes):
    """Dijkstra's search over (cost, edits so far, turn, state)."""
    heap, seen = [(0, "", 0, 0)], set()
    while heap:
        cost, edits, i, state = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(codes) and state in (0, 3):
            return edits, cost
        new = 3 if state == 2 else 2
        heapq.heappush(heap, (cost + 5, edits + "I", i, new))
        if i < len(codes):
            fault, role = codes[i] >> 2, (codes[i] & 3) + 1
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, state))
            if fault < 2:
                heapq.heappush(heap, (cost + 5 * fault + 1, edits + "R", i + 1, new))
                if (state, role) in ((0, 1), (0, 2), (1, 2), (3, 2), (2, 3)):
                    heapq.heappush(heap, (cost + 5 * fault, edits + "K", i + 1, role))


def test_edits_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(3000):
        codes = [rng.choice((0, 1, 2, 1, 2, 3)) + 4 * rng.choice((0, 0, 0, 1, 2, 3)) for _ in range(rng.randrange(14))]
        edits, cost = conversations.cheapest_edits(codes)
        assert ("".join(x[0] for x in edits), cost) == brute_edits(codes)


TURNS = "conv_id long, turn long, role string, text string"


def test_long_conversations_go_over_partitions(spark):
    """Parts of a conversation give the same edits as the whole."""
    rng = random.Random(3)
    rows = [(conv, i, rng.choice(("user", "assistant")), f"Turn {rng.randrange(400)}" + rng.choice((".", ".", "?", ""))) for conv, n in ((1, 5), (2, 900), (3, 700), (4, 3)) for i in range(n)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        repaired = conversations.repair_conversations(spark.createDataFrame(rows, TURNS))
        turns, got = repaired.turns.orderBy("conv_id", "part", "step").collect(), repaired.conversations.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len({x.part for x in turns if x.conv_id == 2}) > 2
    for row in got:
        seen, codes, faults = set(), [], Counter()
        for _, _, role, text in (x for x in rows if x[0] == row.conv_id):
            fault = 2 if (role, text) in seen else 0 if text[-1] in ".?" else 1
            seen.add((role, text))
            faults[fault] += 1
            codes.append("sua".index(role[0]) + 4 * fault)
        assert (row.audit, row.cost) == brute_edits(codes)
        assert (row.gaps, row.blank, row.duplicate, row.truncated) == (0, 0, faults[2], faults[1])
        assert row.illegal == sum(a & 3 == b & 3 for a, b in zip(codes, codes[1:]))
        assert [x.role for x in turns if x.conv_id == row.conv_id] == ["user", "assistant"] * (len(row.audit.replace("D", "")) // 2)


def test_odd_conversations(spark):
    rows = [(1, None, None, None), (1, None, None, None), (2, 3, "system", "Be kind."), (3, 1, "user", "Hi."), (3, 4, "assistant", "Hello!"), (3, 4, "assistant", "Hello!")]
    df = spark.createDataFrame(rows, TURNS).withColumns({"at": F.lit("x"), "part": F.lit(1)})
    got = {x.conv_id: (x.gaps, x.blank, x.duplicate, x.illegal, x.cost, x.audit) for x in conversations.repair_conversations(df).conversations.collect()}
    assert got == {1: (0, 2, 0, 1, 4, "DD"), 2: (0, 0, 0, 0, 2, "D"), 3: (2, 0, 1, 1, 2, "KKD")}
    assert conversations.repair_conversations(df.limit(0)).conversations.collect() == []


def brute_distance(p, q):
    p, q = [x / sum(p) for x in p], [x / sum(q) for x in q]
    part = lambda x, m: x * math.log2(x / m) if x else 0
    return math.sqrt(sum(part(x, (x + y) / 2) + part(y, (x + y) / 2) for x, y in zip(p, q)) / 2)


def test_distance(spark):
    rng = random.Random(4)
    rows = [([float(rng.randrange(5)) for _ in range(4)] + [1.0], [float(rng.randrange(3)) for _ in range(4)] + [1.0]) for _ in range(50)]
    rows += [([1.0, 0.0], [0.0, 3.0]), ([1.0, 2.0], [2.0, 4.0])]
    df = spark.createDataFrame([(*x, brute_distance(*x)) for x in rows], "p array<double>, q array<double>, want double")
    for row in df.withColumn("got", divergence.jensen_shannon(F.col("p"), F.col("q"))).collect():
        assert row.got == pytest.approx(row.want, abs=1e-7)
    zeros = spark.createDataFrame([([0.0], [1.0])], "p array<double>, q array<double>")
    assert zeros.select(divergence.jensen_shannon(F.col("p"), F.col("q"))).first()[0] is None


def brute_measures(text):
    text = text or ""
    words = [x.decode() for x in text.encode().split()]
    passages = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if passages[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated)


def test_divergence_rules(spark):
    rng = random.Random(5)
    little, long = "the of and to in is that it for was".split(), [f"word{i}" for i in range(3000)]
    sentence = lambda n: " ".join(rng.choice(little if rng.random() < 0.5 else long) for _ in range(n)) + "."
    texts = [sentence(rng.randrange(20, 200)) for _ in range(200)] + [*ODD, "a # b\nx\na # b\n \n" * 3]
    lists, signs = " ".join(long[:80]), " ".join(f"{w}$$$$$$$$" for w in long[:80])
    rows = [(i, "en" if i % 9 else None, t) for i, t in enumerate([*texts, lists, signs])]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns({"words": F.lit(1), "like": F.lit("x")})
    got = {x.doc_id: x for x in divergence.judge(df).collect()}
    assert len(got) == len(rows)
    for doc, _, text in rows:
        want = brute_measures(text)
        assert tuple(got[doc][x] for x in divergence.BASE) == want
        assert got[doc].base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
    assert all(got[i].kept for i in range(200)) and not got[len(rows) - 2].kept and not got[len(rows) - 1].kept
    for none in (df.limit(0), df.withColumn("lang", F.lit(None).cast("string"))):  # nothing to compare with
        assert all(x.kept != x.base_failed for x in divergence.judge(none).collect())
