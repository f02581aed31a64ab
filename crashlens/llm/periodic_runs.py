"""Passages that repeat the same words over and over, found with an enhanced suffix array.

A run is a stretch of words in which words a period apart are identical, as
long as that holds, with its smallest period.  Generated and scraped texts have
them ("thank you thank you thank you ..."), and they teach a model to loop.

The suffixes of all texts of a slice are sorted together; a mark of its own at
the end of each text keeps texts apart.  A square (the same words twice in a
row) whose next word breaks the repetition joins two suffixes that agree on
exactly one period of words, so they fall into different children of the LCP
interval of that depth.  For every interval, the suffixes of the smaller child
look up whether the place one depth before or after them is in the other child;
so no suffix is looked at more often than the logarithm of their number.  Squares are rotated
to the left as far as the words allow, and those that arrive at the same
stretch are one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.llm.words import slices

#: Shortest run that is reported, in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4


class Runs(NamedTuple):
    """Runs by start, then period; `start` counts words from 0."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _block_ranks(symbols: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of the blocks of 1, 2, 4, ... symbols that start at each place, until all differ, and the places in
    suffix order.  Only places whose blocks are not unique yet are sorted again."""
    order = np.argsort(symbols, kind="stable")
    slots, sorted_ = np.arange(len(order)), symbols[order]
    rank = np.zeros(len(order), dtype=np.int32)
    levels: list[np.ndarray] = []
    while True:
        new = np.ones(len(slots) + 1, dtype=bool)
        new[1:-1] = sorted_[1:] != sorted_[:-1]
        first = np.flatnonzero(new[:-1])
        rank = rank.copy()
        rank[order[slots]] = np.repeat(slots[first], np.diff(np.append(first, len(slots))))
        levels.append(rank)
        slots = slots[~(new[:-1] & new[1:])]
        if not len(slots):
            return levels, order
        places = order[slots]
        sorted_ = rank[places].astype(np.int64) * len(order) + rank[places + (1 << (len(levels) - 1))]
        again = np.argsort(sorted_, kind="stable")
        order[slots], sorted_ = places[again], sorted_[again]


def _children(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The LCP intervals as pairs of children that meet between two slots: where they meet, where the first begins,
    and where the second ends.  Children of equal depth are joined from the left."""
    inner = lcp > 0
    near = inner.copy()
    near[1:] |= inner[:-1]
    near[:-1] |= inner[1:]
    meets = np.flatnonzero(near)
    begins, ends = [0] * len(meets), [0] * len(meets)
    open_, depths = [], lcp[meets].tolist()
    for i, depth in enumerate(depths):
        while open_ and depths[open_[-1]] >= depth:
            ends[open_.pop()] = i
        begins[i] = open_[-1] if open_ else i
        open_.append(i)
    keep = inner[meets]
    return meets[keep], meets[np.array(begins, int)[keep]], meets[np.array(ends, int)[keep]]


def _agree(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols agree from places a and b on, or before them."""
    n = np.zeros(len(a), dtype=np.int64)
    for k in reversed(range(len(levels))):
        x, y = (a - n - (1 << k), b - n - (1 << k)) if back else (a + n, b + n)
        same = levels[k][np.maximum(x, 0)] == levels[k][np.maximum(y, 0)]
        n += (same & (x >= 0)).astype(np.int64) << k
    return n


def find_runs(symbols: np.ndarray) -> Runs:
    """All runs of two periods or more.  The last symbol must occur nowhere else."""
    levels, order = _block_ranks(symbols)
    at = levels[-1]  # the slot of each place
    lcp = np.zeros(len(order) + 1, dtype=np.int64)
    shared = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    lcp[shared] = _agree(levels, order[shared - 1], order[shared])
    meet, begin, end = _children(lcp)
    left = meet - begin <= end - meet
    low, size = np.where(left, begin, meet), np.where(left, meet - begin, end - meet)
    which = np.repeat(np.arange(len(meet)), size)
    place = order[np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + low[which]]
    depth = lcp[meet][which]
    other = np.where(left, meet, begin)[which], np.where(left, end, meet)[which]
    starts, periods = [], []
    for step in (0, 1):  # the smaller child has the square's first half, or its second
        partner = place - depth if step else place + depth
        slot = at[np.clip(partner, 0, len(order) - 1)]
        square = (partner >= 0) & (partner < len(order)) & (slot >= other[0]) & (slot < other[1])
        starts.append((partner if step else place)[square])
        periods.append(depth[square])
    start, period = np.concatenate(starts), np.concatenate(periods)
    stop = start + 2 * period
    start = start - _agree(levels, start, start + period, back=True)
    by = np.lexsort((period, stop, start))
    start, stop, period = start[by], stop[by], period[by]
    # The smallest period of a stretch comes first; its multiples make the same stretch.
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, stop, period = start[new], stop[new], period[new]
    by = np.lexsort((period, start))
    return Runs(start[by], (stop - start)[by], period[by])


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, separated by ASCII white space, and the offsets between texts."""
    split = pc.ascii_split_whitespace(texts)
    offsets, words = split.offsets.to_numpy(), split.values
    some = pc.greater(pc.binary_length(words), 0)
    before = np.append(0, np.cumsum(some.to_numpy(zero_copy_only=False)))
    return words.filter(some), before[offsets]


def _collapse(texts: pa.Array) -> tuple[Runs, np.ndarray, pa.Array]:
    """The long runs of some texts, the offsets between texts, and the texts without the repeats."""
    words, offsets = _words(texts)
    counts = np.diff(offsets)
    codes = words.dictionary_encode()
    text = np.repeat(np.arange(len(counts)), counts)
    symbols = np.empty(len(words) + len(counts), dtype=np.int64)
    place = np.arange(len(words)) + text  # each text is followed by a mark
    symbols[place] = text * max(len(codes.dictionary), 1) + codes.indices.to_numpy()
    marks = offsets[1:] + np.arange(len(counts))
    symbols[marks] = len(counts) * max(len(codes.dictionary), 1) + np.arange(len(counts))
    runs = find_runs(symbols)
    long = runs.length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs.period)
    start, length, period = (x[long] for x in runs)
    of = np.searchsorted(marks, start)
    start = start - of
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    before = np.append(0, np.cumsum(kept))
    lists = pa.ListArray.from_arrays(pa.array(before[offsets], pa.int32()), words.filter(pa.array(kept)))
    return Runs(start - offsets[of], length, period), np.searchsorted(of, np.arange(len(counts) + 1)), pc.binary_join(lists, " ")


def _runs_of(texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("")
    sizes = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)))
    parts = []
    for i, j in slices(sizes):
        runs, offsets, collapsed = _collapse(texts.slice(i, j - i))
        values = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in runs], Runs._fields)
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
        parts.append(pa.StructArray.from_arrays([lists, collapsed], ["runs", "collapsed"]))
    return pa.concat_arrays(parts)


def repeated_runs(text: Column) -> Column:
    """The runs of a text and the text without them, as a struct.

    `runs` lists the runs of at least LEAST_WORDS words and LEAST_PERIODS
    periods by start, then period; words are separated by ASCII white space.
    `collapsed` has the text's words, joined by single spaces, but of each run
    only the first period.  A null text, like an empty one, has no runs and
    collapses to an empty text.  Long texts take about 150 bytes a word while they are worked on.
    """

    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_runs_of, (batch for batch in batches if len(batch)))

    return runs(text)
