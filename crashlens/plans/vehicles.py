"""Vehicles across crashes: repeats, the groups of crashes they link, gaps filled from other records, and who hits whom.

`vin_crash_components` finds connected components of the crash graph (two
crashes are linked when kept units of both carry the same well-formed VIN)
without ever listing crash pairs: the graph is kept bipartite (VIN to crash)
and labels are propagated along it, each round being two grouped minimums and
two joins, until no label changes.  Every round's labels are written as a
table in a scratch folder under the cluster's checkpoint folder, so the plan
does not grow with the rounds and a lost executor costs at most one round.
Both sides of every join grow with the crashes, so all are shuffled and none
is broadcast, which would send it through the driver in each round.
"""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.predicates import not_placeholder, well_formed_vin
from crashlens.plans import sql_text as q
from crashlens.plans.reports import dedup_units
from crashlens.schema import BODY_STYLE_PLACEHOLDERS
from crashlens.sources.sink import delete_own_folder, output_path, publish, scratch_folder, write_table
from crashlens.sources.tables import Extract

#: Labels that stand for an unknown make or body style.
GAP_LABELS = ("NA", "NOT REPORTED", "UNKNOWN")
#: What a vehicle keeps from crash to crash, so that one record can complete another.
LASTING = ("VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_MOD_YEAR")


def vin_links(units: DataFrame) -> DataFrame:
    """Distinct (VIN, CRASH_ID) pairs of kept units with a well-formed VIN."""
    return dedup_units(units).where(well_formed_vin("VIN")).select("VIN", "CRASH_ID").distinct()


def repeat_vins(units: DataFrame) -> DataFrame:
    """Well-formed VINs of kept units in two or more crashes: VIN, crash_count, unit_count."""
    kept = dedup_units(units).where(well_formed_vin("VIN"))
    per_vin = kept.groupBy("VIN").agg(
        F.count_distinct("CRASH_ID").alias("crash_count"), F.count(F.lit(1)).alias("unit_count")
    )
    return per_vin.where(F.col("crash_count") >= 2)


def shared_vin_links(links: DataFrame) -> DataFrame:
    """The (VIN, CRASH_ID) pairs whose VIN is in two or more crashes; no other can link anything."""
    shared = links.groupBy("VIN").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("VIN")
    return links.join(shared.hint("merge"), "VIN", "left_semi")


def next_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """One round: every crash takes the least label among the crashes it shares a VIN with; `_changed` tells whether it is new."""
    vin_min = edges.join(labels.hint("merge"), "CRASH_ID").groupBy("VIN").agg(F.min("label").alias("vlabel"))
    proposed = edges.join(vin_min.hint("merge"), "VIN").groupBy("CRASH_ID").agg(F.min("vlabel").alias("new_label"))
    return labels.join(proposed.hint("merge"), "CRASH_ID", "left").select(
        "CRASH_ID",
        F.least("label", F.coalesce("new_label", "label")).alias("label"),
        F.coalesce(F.col("new_label") < F.col("label"), F.lit(False)).alias("_changed"),
    )


def component_sizes(labels: DataFrame) -> DataFrame:
    """CRASH_ID, component_id, component_size of the crashes in groups of two or more."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes.hint("merge"), "label").select(
        "CRASH_ID", F.col("label").alias("component_id"), F.col("component_size").cast("bigint")
    ).where(F.col("component_size") >= 2)


def vin_crash_components(units: DataFrame) -> DataFrame:
    """CRASH_ID, component_id (smallest crash id of its group), component_size,
    for every crash in a group of two or more linked crashes."""
    spark = units.sparkSession
    scratch = scratch_folder(spark, "vin-components")

    def save(df: DataFrame, name: str) -> DataFrame:
        # A written table cuts the lineage; it is computed once, unlike an
        # eager checkpoint, which runs its plan again to write the files.
        path = f"{scratch}/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    edges = save(shared_vin_links(vin_links(units)), "edges")
    # Start: every crash labelled with itself.
    labels = save(edges.select("CRASH_ID").distinct().withColumn("label", F.col("CRASH_ID")), "labels-0")
    previous = f"{scratch}/labels-0"
    for step in count(1):
        nxt = save(next_labels(edges, labels), f"labels-{step}")
        labels = nxt.drop("_changed")
        delete_own_folder(spark, previous)  # the round before is no longer read
        previous = f"{scratch}/labels-{step}"
        if nxt.where("_changed").limit(1).count() == 0:
            break
    return component_sizes(labels)


# --------------------------------------------------------------------------
# Gaps


def known(column: str) -> Column:
    """The column holds a value, not a gap."""
    return F.col(column).isNotNull() if column == "VEH_MOD_YEAR" else not_placeholder(column, GAP_LABELS)


def vehicle_gaps(units: DataFrame) -> DataFrame:
    """Gaps that a vehicle's other rows fill without doubt: VIN, column_name, value, row_count.

    Rows with the same well-formed VIN are one vehicle.  A column's gaps take
    its known value if all known values of the vehicle are equal.
    """
    measures = []
    for c in LASTING:
        value = F.when(known(c), F.col(c))
        measures += [F.min(value).alias(f"least_{c}"), F.max(value).alias(f"most_{c}"), F.count_if(~known(c)).alias(f"gaps_{c}")]
    vehicles = units.where(well_formed_vin("VIN")).groupBy("VIN").agg(*measures)
    columns = F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col(f"least_{c}") == F.col(f"most_{c}"), F.col(f"least_{c}")).cast("string").alias("value"),
            F.col(f"gaps_{c}").alias("row_count"),
        )
        for c in LASTING
    ]))
    return vehicles.select("VIN", columns).where("value IS NOT NULL AND row_count > 0")


def with_gaps_filled(units: DataFrame, gaps: DataFrame) -> DataFrame:
    """All rows of `units` with the gaps listed in `gaps` filled, other values unchanged.

    Rows without a well-formed VIN, most of which share a few junk values, stay out of the join.
    """
    fills = gaps.groupBy("VIN").agg(*[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"_new_{c}") for c in LASTING])
    of_vehicles = units.where(well_formed_vin("VIN")).join(fills, "VIN", "left").withColumns({
        c: F.when(known(c), F.col(c)).otherwise(F.coalesce(F.col(f"_new_{c}").cast(units.schema[c].dataType), F.col(c))) for c in LASTING
    })
    return of_vehicles.select(*units.columns).unionByName(units.where(~well_formed_vin("VIN")))


def fill_vehicle_gaps(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the units table with gaps filled to `folder`, readable as an extract; return what was filled."""
    x = Extract(spark, root)
    gaps = publish(vehicle_gaps(x.units), "fill_vehicle_gaps", source=x.tag)
    write_table(with_gaps_filled(x.units, gaps), os.path.join(folder, "units.parquet"))
    return gaps


def fill_vehicle_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return fill_vehicle_gaps(spark, root, output_path(spark, "completed_tables", Extract.source_tag(root)))


# --------------------------------------------------------------------------
# Collisions of two


def collision_partner_casualties(units: DataFrame) -> DataFrame:
    """Casualties by the body styles of both vehicles, over crashes of exactly two kept units with known styles.

    Columns body_style, other_body_style, unit_count, casualties, other_casualties, casualties_per_unit.  A
    crash's two units are the least and the greatest by unit number, so a crash with thousands of units is
    reduced to two and a count before it is shuffled.
    """
    hurt = (F.coalesce("TOT_INJRY_CNT", F.lit(0)) + F.coalesce("DEATH_CNT", F.lit(0))).cast("long")
    unit = F.struct("UNIT_NBR", F.col("VEH_BODY_STYL_ID").alias("style"), hurt.alias("hurt"))
    pairs = dedup_units(units).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n"), F.min(unit).alias("a"), F.max(unit).alias("b"))
    pairs = pairs.where(
        (F.col("n") == 2) & not_placeholder("a.style", BODY_STYLE_PLACEHOLDERS) & not_placeholder("b.style", BODY_STYLE_PLACEHOLDERS)
    )

    def seen_from(x: str, y: str) -> Column:
        return F.struct(
            F.col(f"{x}.style").alias("body_style"), F.col(f"{y}.style").alias("other_body_style"),
            F.col(f"{x}.hurt").alias("hurt"), F.col(f"{y}.hurt").alias("other_hurt"),
        )

    sides = pairs.select(F.inline(F.array(seen_from("a", "b"), seen_from("b", "a"))))
    return sides.groupBy("body_style", "other_body_style").agg(
        F.count(F.lit(1)).alias("unit_count"), F.sum("hurt").alias("casualties"), F.sum("other_hurt").alias("other_casualties"),
    ).withColumn("casualties_per_unit", F.col("casualties") / F.col("unit_count"))


def collision_partner_casualties_job(spark: SparkSession, root: str) -> DataFrame:
    return collision_partner_casualties(Extract(spark, root).units)


REPEAT_VINS_SQL = (
    f"SELECT VIN, count(DISTINCT CRASH_ID) AS crash_count, count(*) AS unit_count FROM {q.dedup('units')} "
    "WHERE regexp_full_match(VIN, '[A-HJ-NPR-Z0-9]{17}') GROUP BY VIN HAVING count(DISTINCT CRASH_ID) >= 2"
)
VIN_CRASH_COMPONENTS_SQL = (
    "WITH RECURSIVE e AS (SELECT DISTINCT VIN, CRASH_ID FROM " + q.dedup("units") + " "
    "WHERE regexp_full_match(VIN, '[A-HJ-NPR-Z0-9]{17}')), "
    "c AS (SELECT a.CRASH_ID AS src, b.CRASH_ID AS dst FROM e a JOIN e b ON a.VIN = b.VIN), "
    "r(src, dst) AS (SELECT src, dst FROM c UNION SELECT r.src, c.dst FROM r JOIN c ON r.dst = c.src) "
    "SELECT src AS CRASH_ID, min(dst) AS component_id, count(DISTINCT dst) AS component_size FROM r "
    "GROUP BY src HAVING count(DISTINCT dst) >= 2"
)
_GAP_SQL = {c: f"coalesce({c} IN {GAP_LABELS}, true)" if c != "VEH_MOD_YEAR" else f"{c} IS NULL" for c in LASTING}
FILL_VEHICLE_GAPS_SQL = " UNION ALL ".join(
    f"SELECT VIN, '{c}' AS column_name, CAST(min({c}) FILTER (WHERE NOT {gap}) AS VARCHAR) AS value, "
    f"count(*) FILTER (WHERE {gap}) AS row_count FROM units WHERE regexp_full_match(VIN, '[A-HJ-NPR-Z0-9]{{17}}') "
    f"GROUP BY VIN HAVING count(DISTINCT {c}) FILTER (WHERE NOT {gap}) = 1 AND count(*) FILTER (WHERE {gap}) > 0"
    for c, gap in _GAP_SQL.items()
)
COLLISION_PARTNER_CASUALTIES_SQL = (
    f"WITH k AS (SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID AS s, coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0) AS n FROM {q.dedup('units')}), "
    "two AS (SELECT CRASH_ID FROM k GROUP BY CRASH_ID HAVING count(*) = 2 "
    f"AND count(*) FILTER (WHERE s NOT IN {BODY_STYLE_PLACEHOLDERS}) = 2) "
    "SELECT a.s AS body_style, b.s AS other_body_style, count(*) AS unit_count, CAST(sum(a.n) AS BIGINT) AS casualties, "
    "CAST(sum(b.n) AS BIGINT) AS other_casualties, sum(a.n) / count(*) AS casualties_per_unit "
    "FROM k a JOIN k b ON a.CRASH_ID = b.CRASH_ID AND a.UNIT_NBR IS DISTINCT FROM b.UNIT_NBR "
    "WHERE a.CRASH_ID IN (FROM two) GROUP BY ALL"
)
