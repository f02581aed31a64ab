"""Repair of conversations whose turns are missing, repeated, cut short or in the wrong role.

A sound conversation may begin with a system turn and then alternates between
user and assistant, ending with the assistant.  The cheapest edits that make a
conversation sound are found by dynamic programming over its turns, from the
last to the first: a vector holds the cost still to come for each state (what
the kept turns before end with).  Less their smallest entry, few different vectors
exist, so they are numbered, and a table gives for every vector and every block of
BLOCK turns the vector before the block.  Turns are then processed a block at a
time.  To read off the edits, the blocks are gone through forwards: each is
expanded backwards from the vector after it, so that among equally cheap edits
the first in alphabetical order is taken at every turn.

Turns are sorted over all partitions, so one conversation may be longer than
any task.  The parts of such a conversation are linked through their effect on
every vector, a few numbers a part.
"""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import Scratch

DELETE, INSERT, TRUNCATED, REROLE = 2, 5, 5, 1
BLOCK = 4
INITIALS = "sua"
#: States: nothing kept yet, then a system, user or assistant turn kept last.  The role that a new or changed turn takes in each.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
#: Cost to end a conversation in each state.
END = (0, 2 * INSERT, INSERT, 0)
#: A turn's code: its initial's place in INITIALS (3: another) plus 4 times its first fault.
SOUND, CUT_SHORT, DUPLICATE, BLANK = range(4)
FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": CUT_SHORT}
#: Kinds of turns that differ in cost: four initials, four of truncated turns, those to delete, and none at all.
GONE, NONE, KINDS = 8, 9, 10

_PART_BITS = 33  # below them in an order number is the place in a partition
_KEPT = "array<struct<step:int,at:long,edit:string,role:string>>"
_EDITED = pa.struct(
    [("audit", pa.string())] + [(x, pa.int64()) for x in ("cost", "illegal", *FAULTS)]
    + [("kept", pa.list_(pa.struct([("step", pa.int32()), ("at", pa.int64()), ("edit", pa.string()), ("role", pa.string())])))]
)


def _kind(code: int) -> int:
    return GONE if code >> 2 >= DUPLICATE else code


def _costs(after: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """The cost to come in each state before a turn, from those after it."""
    if kind == NONE:
        return after
    costs = [DELETE + x for x in after]
    if kind != GONE:
        extra, role = TRUNCATED * (kind >> 2), (kind & 3) + 1
        for state in range(4):
            costs[state] = min(costs[state], extra + REROLE + after[NEXT[state]])
            if (state, role) in LEGAL:
                costs[state] = min(costs[state], extra + after[role])
    for state in (USER, ASSISTANT, USER, START, SYSTEM):
        costs[state] = min(costs[state], INSERT + costs[NEXT[state]])
    return tuple(costs)


class _Tables(NamedTuple):
    vectors: list[tuple[int, ...]]
    before: np.ndarray  # by vector and kind
    blocks: np.ndarray  # by vector and block


@cache
def _tables() -> _Tables:
    """All vectors that can occur, the end's first, and the steps between them."""
    vectors, numbers, steps = [END], {END: 0}, []
    for vector in vectors:
        row = []
        for kind in range(KINDS):
            costs = _costs(vector, kind)
            costs = tuple(x - min(costs) for x in costs)
            if costs not in numbers:
                numbers[costs] = len(vectors)
                vectors.append(costs)
            row.append(numbers[costs])
        steps.append(row)
    before = blocks = np.array(steps, dtype=np.int16)
    for _ in range(BLOCK - 1):  # a turn in front of all shorter blocks
        blocks = before[blocks].transpose(0, 2, 1).reshape(len(vectors), -1)
    return _Tables(vectors, before, blocks)


def _blocks(codes: list[int]) -> tuple[list[int], list[int]]:
    """The kinds of turns, filled up in front to whole blocks, and the numbers of the blocks."""
    kinds = [NONE] * (-len(codes) % BLOCK) + [_kind(c) for c in codes]
    numbers = np.array(kinds, int).reshape(-1, BLOCK) @ KINDS ** np.arange(BLOCK)[::-1]
    return kinds, numbers.tolist()


def effect(codes: list[int]) -> list[int]:
    """For every vector after these turns, the one before them."""
    lanes = np.arange(len(_tables().vectors))
    for block in reversed(_blocks(codes)[1]):
        lanes = _tables().blocks[lanes, block]
    return lanes.tolist()


def cheapest_edits(codes: list[int], after: int = 0, state: int = START, last: bool = True) -> tuple[list[tuple[str, int, int]], int]:
    """The cheapest edits (their initial: Keep, Rerole, Delete, Insert; the turn; the state after it), and their cost.

    `after` is the number of the vector after the turns; after the `last` turn of a conversation missing ones are added.
    """
    vectors, before, blocks = _tables()
    kinds, numbers = _blocks(codes)
    known = [after]
    for block in reversed(numbers):
        known.append(int(blocks[known[-1], block]))
    edits, cost, turn = [], 0, 0
    for i in range(0, len(kinds), BLOCK):
        known.pop()
        inside = [known[-1]]
        for kind in reversed(kinds[i + 1 : i + BLOCK]):
            inside.append(int(before[inside[-1], kind]))
        for kind in kinds[i : i + BLOCK]:
            to_come = vectors[inside.pop()]
            if kind == NONE:
                continue
            costs = _costs(to_come, kind)
            extra, role = TRUNCATED * (kind >> 2), (kind & 3) + 1
            while costs[state] != DELETE + to_come[state] and costs[state] == INSERT + costs[NEXT[state]]:
                cost, state = cost + INSERT, NEXT[state]
                edits.append(("I", turn, state))
            if costs[state] == DELETE + to_come[state]:
                cost += DELETE
                edits.append(("D", turn, state))
            elif (state, role) in LEGAL and costs[state] == extra + to_come[role]:
                cost, state = cost + extra, role
                edits.append(("K", turn, state))
            else:
                cost, state = cost + extra + REROLE, NEXT[state]
                edits.append(("R", turn, state))
            turn += 1
    while last and END[state]:
        cost, state = cost + INSERT, NEXT[state]
        edits.append(("I", turn, state))
    return edits, cost


class Repaired(NamedTuple):
    """`turns`: conv_id, part, step (both give the order), edit, role, text.  `conversations`: conv_id, gaps, blank,
    duplicate, truncated, illegal, cost, audit."""

    turns: DataFrame
    conversations: DataFrame


def _sorted_turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns with a number `at` in their order; turns of one number are ordered by role, then text."""
    rows = turns.select(F.col(key).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    spread = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64)))
    return spread.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id())


def _coded_parts(rows: DataFrame) -> DataFrame:
    """conv_id, part, and the numbers and codes of the turns of this conversation in this part of the order."""
    text, role = F.col("text"), F.col("role")
    firsts = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    initial = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)
    filled = F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    slim = rows.select("conv_id", "at", initial.alias("initial"), filled.alias("filled"), text.rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended"))
    fault = F.when(~F.col("filled"), BLANK).when(F.col("is_first").isNull(), DUPLICATE).when(~F.col("ended"), CUT_SHORT).otherwise(SOUND)
    coded = slim.join(firsts, "at", "left").select(
        "conv_id", F.shiftright("at", _PART_BITS).alias("part"), F.struct("at", (F.col("initial") + 4 * fault).alias("code")).alias("turn")
    )
    return coded.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("turn")).alias("turns"))


def _codes(turns: pa.Array) -> list[list[int]]:
    return [[x["code"] for x in some] for some in turns.to_pylist()]


def _borders(parts: DataFrame) -> list[tuple]:
    """For conversations that go over several parts: conv_id, part, the vector after it, the state and the initial before it,
    and whether it is the last.  At most two conversations of a part go on in another, so these are few rows."""

    @F.arrow_udf("array<int>")
    def effects(turns: pa.Array) -> pa.Array:
        return pa.array([effect(x) for x in _codes(turns)], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def exits(turns: pa.Array, after: pa.Array, last: pa.Array) -> pa.Array:
        known = zip(_codes(turns), after.to_pylist(), last.to_pylist(), strict=True)
        states = [[cheapest_edits(x, v, s, end)[0][-1][2] for s in range(4)] for x, v, end in known]
        return pa.array(states, pa.list_(pa.int32()))

    ends = parts.groupBy("part").agg(F.min("conv_id").alias("a"), F.max("conv_id").alias("b")).collect()
    seen = Counter(x for row in ends for x in {row.a, row.b})
    split = [x for x, n in seen.items() if n > 1]
    if not split:
        return []
    some = parts.where(F.col("conv_id").isin(split))
    initial = F.element_at("turns", -1)["code"].bitwiseAND(3)
    rows = sorted(some.select("conv_id", "part", effects("turns").alias("effect"), initial.alias("initial")).collect())
    after, vector, next_ = {}, 0, None
    for row in reversed(rows):
        last = row.conv_id != next_
        vector = 0 if last else vector
        after[row.conv_id, row.part] = vector, last
        vector, next_ = row.effect[vector], row.conv_id
    schema = "conv_id " + parts.schema["conv_id"].dataType.simpleString() + ", part long, after int, last boolean"
    known = F.broadcast(parts.sparkSession.createDataFrame([(*k, *v) for k, v in after.items()], schema))
    left = {(r.conv_id, r.part): r.exits for r in some.join(known, ["conv_id", "part"]).select("conv_id", "part", exits("turns", "after", "last").alias("exits")).collect()}
    out, state, before = [], START, None
    for row in rows:
        if before is None or before.conv_id != row.conv_id:
            before, state = None, START
        vector, last = after[row.conv_id, row.part]
        out.append((row.conv_id, row.part, vector, last, state, before and before.initial))
        state, before = left[row.conv_id, row.part][state], row
    return out


def _edit_parts(parts: DataFrame) -> DataFrame:
    """For each part of a conversation: its edits and turns that stay, cost, and counts of faults."""
    schema = "conv_id " + parts.schema["conv_id"].dataType.simpleString() + ", part long, after int, last boolean, state int, initial int"
    borders = F.broadcast(parts.sparkSession.createDataFrame(_borders(parts), schema))

    @F.arrow_udf("audit string, cost long, illegal long, blank long, duplicate long, truncated long, kept " + _KEPT)
    def edit(turns: pa.Array, after: pa.Array, last: pa.Array, state: pa.Array, initial: pa.Array) -> pa.Array:
        out = []
        for own, *border in zip(*(x.to_pylist() for x in (turns, after, last, state, initial)), strict=True):
            vector, end, first, before = border
            codes = [x["code"] for x in own]
            edits, cost = cheapest_edits(codes, vector or 0, first or START, end is not False)
            initials = [x & 3 for x in codes] if before is None else [before, *(x & 3 for x in codes)]
            faults = [x >> 2 for x in codes]
            # New turns get numbers of their own, which no turn has.
            kept = [
                {"step": step, "at": own[turn]["at"] if kind != "I" else -1 - own[0]["at"] - step, "edit": kind, "role": None if kind == "K" else ROLE_NAMES[now]}
                for step, (kind, turn, now) in enumerate(edits) if kind != "D"
            ]
            illegal = sum((a + 1, b + 1) not in LEGAL for a, b in pairwise(initials))
            counts = {name: faults.count(fault) for name, fault in FAULTS.items()}
            out.append({"audit": "".join(x[0] for x in edits), "cost": cost, "illegal": illegal, **counts, "kept": kept})
        return pa.array(out, _EDITED)

    return parts.join(borders, ["conv_id", "part"], "left").select(
        "conv_id", "part", edit("turns", "after", "last", "state", "initial").alias("edited")
    ).select("conv_id", "part", "edited.*")


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repaired:
    """Repair every conversation at the least cost; `key` is not null.

    Keeping a turn is free, giving it the role user or assistant costs REROLE, deleting it DELETE and adding an empty
    turn INSERT.  Blank turns and those with the role and text of an earlier one are deleted; a truncated turn, which
    doesn't end in a full stop, exclamation or question mark, costs TRUNCATED if it stays.  Each turn counts under the
    first of these faults.  Turns are taken by number, null first, those of one number by role and text; a null text is
    blank, and a null role fits nowhere.  `gaps` counts the missing turn numbers.  `audit` has the initials of the edits in order; of
    equally cheap ones it is the first in alphabetical order.  An empty table gives empty ones, other columns are left out.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    rows = scratch.save(_sorted_turns(turns, key, turn, role, text), "turns")
    edited = scratch.save(_edit_parts(scratch.save(_coded_parts(rows), "parts")), "edited")
    kept = edited.select("conv_id", "part", F.explode("kept").alias("kept")).select("conv_id", "part", "kept.*")
    texts = rows.select("at", F.col("role").alias("old_role"), "text")
    repaired = kept.join(texts, "at", "left").select(
        "conv_id", "part", "step", "edit", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    numbers = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    sums = [F.sum(x).alias(x) for x in (*FAULTS, "illegal", "cost")]
    audits = F.transform(F.array_sort(F.collect_list(F.struct("part", "audit"))), lambda x: x["audit"])
    whole = edited.groupBy("conv_id").agg(*sums, F.array_join(audits, "").alias("audit"))
    gaps = numbers.withColumn("gaps", F.coalesce("gaps", F.lit(0)).cast("long"))
    return Repaired(repaired, gaps.join(whole, "conv_id"))
