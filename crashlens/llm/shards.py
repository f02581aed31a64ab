"""Sharding by longest processing time: the largest group goes first, each to the least loaded shard.

Groups are the copies of a text, which must stay together.  There can be as
many groups as documents, so only large ones are scheduled one by one: those
that hold at least one part in UNITS of all bytes, of which there are at most
UNITS.  The others are bundled by a hash into UNITS bundles of less than about
that size.  So the driver never sees more than 2 * UNITS sizes.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlens.llm.tables import Scratch, read

SHARDS = 40
UNITS = 40_960
#: Bytes that a document takes besides its text.
ROW_BYTES = 16
#: Parts of each shard that are numbered side by side.
PARTS = 1024


def least_loaded(sizes: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """Give each unit a shard, the largest first, each to the shard with the fewest bytes so far."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heap[0]
        placed[unit] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, `size`, `text_crc32`, `shard` and `slot` (0, 1, ... in each shard).

    Sizes are the text's UTF-8 bytes and ROW_BYTES; a null text counts as an
    empty one and shares its group.  Shards hold nearly the same bytes, unless
    one group is larger than a shard's part.  With fewer groups than shards,
    some stay empty.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "shards")
    whole = F.coalesce(F.col(text), F.lit(""))
    slim = scratch.save(
        docs.select(
            F.col(key).alias("key"),
            (F.octet_length(whole) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(whole).alias("text_crc32"),
            F.md5(whole).alias("group"),
        ),
        "sizes",
    )
    groups = scratch.save(slim.groupBy("group").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("group"), F.lit(UNITS)).cast("string")
    unit = F.when(F.col("size") * UNITS >= total, F.col("group")).otherwise(bundle)
    sizes = groups.groupBy(unit.alias("unit")).agg(F.sum("size").alias("size")).collect()
    placed = least_loaded([(r["unit"], r["size"]) for r in sizes], shards)
    table = F.broadcast(spark.createDataFrame(list(placed.items()), "unit string, shard int"))
    own = table.select(F.col("unit").alias("group"), F.col("shard").alias("own"))
    shared = table.select(F.col("unit").alias("bundle"), F.col("shard").alias("shared"))
    sharded = (
        slim.withColumn("bundle", bundle)
        .join(own, "group", "left")
        .join(shared, "bundle", "left")
        .withColumn("shard", F.coalesce("own", "shared"))
        .withColumn("part", F.pmod(F.xxhash64("key"), F.lit(PARTS)))
        .select("key", "size", "text_crc32", "shard", "part")
    )
    counts = sharded.groupBy("shard", "part").count()
    before = scratch.save(
        counts.select("shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("before")),
        "parts",
    )
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "text_crc32")) - 1
    slots = sharded.withColumn("number", number).join(F.broadcast(before), ["shard", "part"])  # at most shards * PARTS rows
    return slots.select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("before") + F.col("number")).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of nearly equal bytes for the documents table; `grown_shard` is null, as a further shard moves everything."""
    return assign_shards(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
