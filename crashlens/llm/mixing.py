"""Mixing sources to target weights by a temperature.

A source's share of all text, in UTF-8 bytes, raised to an exponent between 0
and 1 and normalised, is its weight: 1 keeps the corpus as it is, 0 gives all
sources the same.  Bytes stand for tokens: they need no vocabulary and, unlike
words, also measure text written without spaces.  The exponent is found by
bisection, so that the weights reach a target entropy or so that no source is
repeated more than a limit allows.
The weights are realised in blocks: each block of a source is a permutation of
its documents, and the last block is cut off where the source's budget of
bytes ends.  The largest source is shown once, so no document is left out.

Everything is DataFrame work: sizes and cut-offs are found on partial
sums over hash ranges, so a source that holds a third of all rows never meets
in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlens.llm.tables import BROADCAST_ROWS, Scratch, read

#: How often the most repeated source may be shown.
REPEATS = 2.0
#: Ranges of the permutation in which sizes are summed before the exact cut-off is looked for.
RANGES = 1024
#: Exponents tried at once, and how often the interval between two of them is divided again.
STEPS, ROUNDS = 32, 5
SEED = 11

_HASHES = 1 << 62


def size_of(text: Column) -> Column:
    """UTF-8 bytes of a text, one at least, so that empty texts also have a place in the mix."""
    return F.greatest(F.coalesce(F.octet_length(text), F.lit(0)), F.lit(1)).cast("long")


def source_name(source: Column) -> Column:
    """A null source counts as a source of its own."""
    return F.coalesce(source.cast("string"), F.lit(""))


def place(key: Column, block: Column | None = None) -> Column:
    """Where a document stands in a block's permutation of its source, from 0 to 1."""
    return F.pmod(F.xxhash64(key, F.lit(SEED) if block is None else block + SEED), F.lit(_HASHES)) / F.lit(float(_HASHES))


def mixing_exponent(sources: DataFrame, repeats: float | None = REPEATS, entropy: float | None = None) -> float:
    """The exponent for a table of sources (`size`), by bisection in steps of STEPS parts.

    With `entropy` (from 0 to 1, of the most that so many sources can have):
    the largest exponent whose weights reach it.  Otherwise the smallest one
    that repeats no source more than `repeats` times as often as the largest.
    """
    total = sources.agg(F.sum("size").alias("t"), F.max("size").alias("m"), F.count("*").alias("n")).first()
    if total["n"] < 2:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        share = F.col("size") / F.lit(float(total["t"]))
        if entropy is None:
            most = [F.max(F.pow(F.lit(float(total["m"])) / F.col("size"), F.lit(1 - x))) for x in tried]
            fits = [v <= repeats for v in sources.agg(*most).first()]
            first = fits.index(True) if True in fits else STEPS
            low, high = tried[max(first - 1, 0)], tried[first]
        else:
            parts = [F.sum(F.pow(share, F.lit(x))) for x in tried]
            logs = [F.sum(F.pow(share, F.lit(x)) * F.ln(share) * x) for x in tried]
            got = sources.agg(*parts, *logs).first()
            have = [math.log(got[i]) - got[STEPS + 1 + i] / got[i] for i in range(STEPS + 1)]
            reached = [x >= entropy * math.log(total["n"]) - 1e-12 for x in have]
            last = max((i for i, x in enumerate(reached) if x), default=0)
            low, high = tried[last], tried[min(last + 1, STEPS)]
    return high if entropy is None else low


def source_budgets(slim: DataFrame, scratch: Scratch, repeats: float | None = REPEATS, entropy: float | None = None) -> DataFrame:
    """For rows (key, source, size): each source's size, weight, times shown, whole blocks and last cut-off.

    A document is shown in all `blocks` whole blocks, and once more if its place
    in the block after them is at most `cut`.
    """
    ranges = scratch.save(
        slim.withColumn("place", place(F.col("key")))
        .groupBy("source", F.floor(F.col("place") * RANGES).alias("range"))
        .agg(F.sum("size").alias("size")),
        "ranges",
    )
    sources = scratch.save(ranges.groupBy("source").agg(F.sum("size").alias("size")), "sources")
    exponent = mixing_exponent(sources, repeats, entropy)
    most = sources.agg(F.max("size")).first()[0] or 1
    whole = sources.agg(F.sum(F.pow(F.col("size") / F.lit(float(most)), F.lit(exponent)))).first()[0] or 1.0
    shown = F.pow(F.lit(float(most)) / F.col("size"), F.lit(1 - exponent))
    budgets = sources.select(
        "source",
        "size",
        (F.pow(F.col("size") / F.lit(float(most)), F.lit(exponent)) / F.lit(float(whole))).alias("weight"),
        shown.alias("shown"),
        F.floor(shown + 1e-9).alias("blocks"),
    ).withColumn("rest", F.greatest((F.col("shown") - F.col("blocks")) * F.col("size"), F.lit(0.0)))
    # The range in which the last block's budget ends, then the document in that range.
    order = Window.partitionBy("source").orderBy("range")
    ends = (
        ranges.withColumn("before", F.sum("size").over(order) - F.col("size"))
        .withColumnRenamed("size", "in_range")
        .join(budgets.select("source", "rest"), "source")
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("in_range") >= F.col("rest")))
        .select("source", "range", "before", "rest")
    )
    ends = scratch.save(ends, "ends")
    inside = (
        slim.withColumn("place", place(F.col("key")))
        .withColumn("range", F.floor(F.col("place") * RANGES))
        .join(ends if ends.count() > BROADCAST_ROWS else F.broadcast(ends), ["source", "range"])
    )
    within = Window.partitionBy("source").orderBy("place", "key")
    cuts = (
        inside.withColumn("filled", F.col("before") + F.sum("size").over(within) - F.col("size"))
        .where(F.col("filled") + F.col("size") / 2 <= F.col("rest"))
        .groupBy("source")
        .agg(F.max("place").alias("in_place"))
    )
    cuts = ends.join(cuts, "source", "left").select("source", F.coalesce("in_place", F.col("range") / RANGES).alias("cut"))
    return scratch.save(budgets.join(cuts, "source", "left").withColumn("cut", F.coalesce("cut", F.lit(-1.0))).drop("rest"), "budgets")


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    repeats: float | None = REPEATS,
    entropy: float | None = None,
) -> DataFrame:
    """Every showing of every document: the columns of `docs` and `mix_block` (0 for the first showing), `mix_order`.

    Sorted by `mix_order`, the rows run through all sources side by side in
    their target proportions, each block in a new permutation.  Null sources
    are one source.  Documents with a null key stand at the same place.
    Columns of `docs` with the two new names are replaced.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "mixing")
    slim = docs.select(F.col(key).alias("key"), source_name(F.col(source)).alias("source"), size_of(F.col(text)).alias("size"))
    slim = scratch.save(slim, "sizes")
    budgets = source_budgets(slim, scratch, repeats, entropy)
    budgets = budgets.select(F.struct("source", "shown", "blocks", "cut").alias("_mix"))
    same = source_name(docs[source]) == budgets["_mix.source"]
    # Texts stay where they are while the table of sources is small; beyond that both sides are shuffled.
    joined = docs.join(budgets if budgets.count() > BROADCAST_ROWS else F.broadcast(budgets), same)
    more = (place(F.col(key)) <= F.col("_mix.cut")).cast("int")
    blocks = F.sequence(F.lit(0), (F.col("_mix.blocks") + more - 1).cast("int"))
    shown = joined.withColumn("mix_block", F.explode(blocks))
    # The cut block takes the permutation by which it was cut, the whole ones take others.
    last = F.col("mix_block") == F.col("_mix.blocks")
    at = F.when(last, place(F.col(key))).otherwise(place(F.col(key), F.col("mix_block") + 1))
    return shown.withColumn("mix_order", (F.col("mix_block") + at) / F.col("_mix.shown")).drop("_mix")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mixing schedule of the documents table: doc_id, source, mix_block, mix_order."""
    return mix_sources(read(spark, folder, "documents")).select("doc_id", "source", "mix_block", "mix_order")
