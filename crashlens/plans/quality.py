"""Data-quality jobs over the crash extract.

All of them are single passes of grouped aggregation: no per-row Python and no
driver-side loops over data.  Hot keys (the placeholder crash, NULL and
placeholder values) are reduced map-side by partial aggregation before any
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.predicates import is_blank, mentions
from crashlens.plans import sql_text as q
from crashlens.plans.kept import KeptRows
from crashlens.schema import CRASH_TABLES, PERSON_KEY, PROFILE_PLACEHOLDERS, UNIT_KEY

LATE_AFTER_HOURS = 168


# --------------------------------------------------------------------------
# Column profile


def _as_text(field: T.StructField):
    """A text form of a value, one-to-one, used to count distinct values of any type."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(c).cast("string")
    return c.cast("string")


def column_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: row_count, null_count, placeholder_count, distinct_count.

    Columns are numbered over all tables, and every table is unpivoted to
    (column number, value) pairs in one projection.  One aggregation counts
    each distinct value per column (partial on the map side, so placeholder and
    NULL values collapse early), a second folds those into the four measures.
    """
    columns = [(name, field) for name, df in tables.items() for field in df.schema.fields]
    parts, first = [], 0
    for df in tables.values():
        fields = df.schema.fields
        pairs = [F.struct(F.lit(first + i).alias("column"), _as_text(f).alias("value")) for i, f in enumerate(fields)]
        parts.append(df.select(F.inline(F.array(*pairs))))
        first += len(fields)
    per_value = reduce(DataFrame.unionByName, parts).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    # Columns of an empty table have no values to count; a count of zero makes them appear.
    spark = per_value.sparkSession
    every = spark.range(0, len(columns), 1, 1).select(F.col("id").cast("int").alias("column"), F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    placeholder = F.col("value").isin(list(PROFILE_PLACEHOLDERS)) | is_blank("value")  # no number or time looks like one
    per_column = per_value.unionByName(every).groupBy("column").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(placeholder, F.col("n")).otherwise(0)).alias("placeholder_count"),
        F.count("value").alias("distinct_count"),
    )
    names = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name")) for name, field in columns])
    return per_column.withColumn("names", F.get(names, F.col("column"))).select(
        "names.*", "row_count", "null_count", "placeholder_count", "distinct_count"
    )


# --------------------------------------------------------------------------
# Disagreeing duplicates


def _versions(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    version_cols = [c for c in df.columns if c not in keys and c != "LOAD_TS"]
    per_version = df.groupBy(*keys, *version_cols).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_version.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("version_count")
    )
    out = per_key.where(F.col("version_count") >= 2)
    prsn = F.col("PRSN_NBR") if "PRSN_NBR" in keys else F.lit(None).cast("int")
    return out.select(F.lit(table_name).alias("table_name"), "CRASH_ID", "UNIT_NBR",
                      prsn.alias("PRSN_NBR"), "row_count", "version_count")


def conflicting_duplicates(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit and person keys whose rows disagree beyond LOAD_TS (NULL keys group together)."""
    return _versions(units, list(UNIT_KEY), "units").unionByName(_versions(persons, list(PERSON_KEY), "persons"))


def conflicting_rows(df: DataFrame, keys: list[str], conflicts: DataFrame) -> DataFrame:
    """The raw rows of `df` whose key is listed in `conflicts` (NULL-safe key match)."""
    k = conflicts.select(*keys).alias("k")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in keys]
    return df.alias("r").join(k, cond, "left_semi")


# --------------------------------------------------------------------------
# Orphans


def orphan_flags(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per child table, its rows with a boolean `_orphan` column.

    Parents are reduced to their distinct keys first; the left join to them is
    then 1:1 and a NULL in any compared column never finds a parent.
    """
    units, persons = tables["units"], tables["persons"]
    unit_keys = units.select(*UNIT_KEY).distinct().withColumn("_parent", F.lit(True))
    crash_keys = units.select("CRASH_ID").distinct().withColumn("_parent", F.lit(True))
    person_keys = persons.select(*PERSON_KEY).distinct().withColumn("_parent", F.lit(True))
    plan = {
        "persons": (unit_keys, list(UNIT_KEY)),
        "charges": (person_keys, list(PERSON_KEY)),
        "damages": (crash_keys, ["CRASH_ID"]),
        "endorsements": (unit_keys, list(UNIT_KEY)),
        "restrictions": (unit_keys, list(UNIT_KEY)),
    }
    out = {}
    for name, (parents, keys) in plan.items():
        joined = tables[name].join(parents, keys, "left")
        out[name] = joined.withColumn("_orphan", F.col("_parent").isNull()).drop("_parent")
    return out


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count, orphan_count for the five child tables."""
    parts = [
        df.groupBy().agg(
            F.count(F.lit(1)).alias("row_count"), F.count(F.when(F.col("_orphan"), 1)).alias("orphan_count")
        ).select(F.lit(name).alias("table_name"), "row_count", "orphan_count")
        for name, df in orphan_flags(tables).items()
    ]
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------
# Late arrivals


def late_arrivals(tables: dict[str, DataFrame], hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Rows loaded more than `hours` after their crash's first record, per table.

    The crash's first load time is a grouped minimum over the four tables
    (partial aggregation, so the placeholder crash costs one row per task); it
    is joined back on CRASH_ID, and the per-table counts follow.
    """
    names = ("units", "persons", "charges", "damages")
    stamped = reduce(DataFrame.unionByName, [
        tables[n].select(F.lit(n).alias("table_name"), "CRASH_ID", "LOAD_TS") for n in names
    ])
    # Repeated (table, crash, load time) rows are counted once before any join,
    # so a crash with very many copies sends one row per distinct load time.
    stamps = stamped.groupBy("table_name", "CRASH_ID", "LOAD_TS").agg(F.count(F.lit(1)).alias("n"))
    first = stamps.groupBy("CRASH_ID").agg(F.min("LOAD_TS").alias("first_load"))
    late = stamps.join(first, "CRASH_ID").where(
        F.col("LOAD_TS") > F.col("first_load") + F.make_dt_interval(hours=F.lit(hours))
    )
    counts = late.groupBy("table_name").agg(
        F.sum("n").alias("late_rows"), F.count_distinct("CRASH_ID").alias("late_crashes")
    )
    listed = late.sparkSession.createDataFrame([(n,) for n in names], "table_name string")
    return listed.join(counts, "table_name", "left").select(
        "table_name",
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce("late_crashes", F.lit(0)).cast("bigint").alias("late_crashes"),
    )


# --------------------------------------------------------------------------
# Crash summary


def crash_summary(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per crash present in units or persons.

    Every input is first aggregated per CRASH_ID; the four per-crash tables are
    then joined on CRASH_ID, which they are all partitioned by.
    """
    kept = KeptRows(persons=persons, units=units)
    u = kept.units().groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("unit_count"),
        F.sum("TOT_INJRY_CNT").cast("bigint").alias("injuries"),
        F.sum("DEATH_CNT").cast("bigint").alias("deaths"),
    )
    p = kept.persons().groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("person_count"),
        F.count(F.when(F.col("PRSN_INJRY_SEV_ID") == "KILLED", 1)).alias("killed_count"),
    )
    c = charges.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("charge_count"))
    d = damages.groupBy("CRASH_ID").agg(F.max(mentions("DAMAGED_PROPERTY", "NO DAMAGE")).alias("no_damage_note"))
    both = u.join(p, "CRASH_ID", "full_outer")
    out = both.join(c, "CRASH_ID", "left").join(d, "CRASH_ID", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "CRASH_ID",
        F.coalesce("unit_count", zero).alias("unit_count"),
        F.coalesce("person_count", zero).alias("person_count"),
        F.coalesce("killed_count", zero).alias("killed_count"),
        F.coalesce("injuries", zero).alias("injuries"),
        F.coalesce("deaths", zero).alias("deaths"),
        F.coalesce("charge_count", zero).alias("charge_count"),
        F.coalesce("no_damage_note", F.lit(False)).alias("no_damage_note"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)

_UNIT_VERSION_COLS = [c for c in CRASH_TABLES["units"].names if c not in UNIT_KEY and c != "LOAD_TS"]
_PERSON_VERSION_COLS = [c for c in CRASH_TABLES["persons"].names if c not in PERSON_KEY and c != "LOAD_TS"]
CONFLICTING_DUPLICATES_SQL = (
    "SELECT 'units' AS table_name, CRASH_ID, UNIT_NBR, NULL::INTEGER AS PRSN_NBR, sum(n)::BIGINT AS row_count, "
    f"count(*) AS version_count FROM (SELECT CRASH_ID, UNIT_NBR, {', '.join(_UNIT_VERSION_COLS)}, count(*) AS n "
    f"FROM units GROUP BY CRASH_ID, UNIT_NBR, {', '.join(_UNIT_VERSION_COLS)}) GROUP BY CRASH_ID, UNIT_NBR "
    "HAVING count(*) >= 2 UNION ALL "
    "SELECT 'persons', CRASH_ID, UNIT_NBR, PRSN_NBR, sum(n)::BIGINT, count(*) FROM (SELECT CRASH_ID, UNIT_NBR, "
    f"PRSN_NBR, {', '.join(_PERSON_VERSION_COLS)}, count(*) AS n FROM persons GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR, "
    f"{', '.join(_PERSON_VERSION_COLS)}) GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR HAVING count(*) >= 2"
)
ORPHAN_ROWS_SQL = " UNION ALL ".join([
    "SELECT 'persons' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM units u "
    "WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)) AS orphan_count FROM persons p",
    "SELECT 'charges', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM persons p WHERE p.CRASH_ID = c.CRASH_ID "
    "AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR)) FROM charges c",
    "SELECT 'damages', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = d.CRASH_ID)) "
    "FROM damages d",
    "SELECT 'endorsements', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = e.CRASH_ID "
    "AND u.UNIT_NBR = e.UNIT_NBR)) FROM endorsements e",
    "SELECT 'restrictions', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = r.CRASH_ID "
    "AND u.UNIT_NBR = r.UNIT_NBR)) FROM restrictions r",
])
_STAMPED_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CRASH_ID, LOAD_TS FROM {n}" for n in ("units", "persons", "charges", "damages")
)
LATE_ARRIVALS_SQL = (
    f"WITH s AS ({_STAMPED_SQL}), f AS (SELECT CRASH_ID, min(LOAD_TS) AS first_load FROM s GROUP BY CRASH_ID), "
    "n AS (SELECT * FROM (VALUES ('units'), ('persons'), ('charges'), ('damages')) v(table_name)) "
    "SELECT n.table_name, count(s.CRASH_ID) AS late_rows, count(DISTINCT s.CRASH_ID) AS late_crashes FROM n "
    "LEFT JOIN (SELECT s.* FROM s JOIN f USING (CRASH_ID) WHERE s.LOAD_TS > f.first_load + INTERVAL 168 HOUR) s "
    "ON n.table_name = s.table_name GROUP BY n.table_name"
)
CRASH_SUMMARY_SQL = (
    f"WITH u AS (SELECT CRASH_ID, count(*) AS unit_count, sum(TOT_INJRY_CNT) AS injuries, sum(DEATH_CNT) AS deaths "
    f"FROM {q.dedup('units')} GROUP BY CRASH_ID), "
    f"p AS (SELECT CRASH_ID, count(*) AS person_count, count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed_count "
    f"FROM {q.dedup('persons')} GROUP BY CRASH_ID), "
    "c AS (SELECT CRASH_ID, count(*) AS charge_count FROM charges GROUP BY CRASH_ID), "
    "d AS (SELECT CRASH_ID, bool_or(coalesce(contains(DAMAGED_PROPERTY, 'NO DAMAGE'), false)) AS no_damage_note "
    "FROM damages GROUP BY CRASH_ID), "
    "k AS (SELECT CRASH_ID FROM u UNION SELECT CRASH_ID FROM p) "
    "SELECT k.CRASH_ID, coalesce(unit_count, 0)::BIGINT AS unit_count, coalesce(person_count, 0)::BIGINT AS person_count, "
    "coalesce(killed_count, 0)::BIGINT AS killed_count, coalesce(injuries, 0)::BIGINT AS injuries, "
    "coalesce(deaths, 0)::BIGINT AS deaths, coalesce(charge_count, 0)::BIGINT AS charge_count, "
    "coalesce(no_damage_note, false) AS no_damage_note FROM k LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID) "
    "LEFT JOIN c USING (CRASH_ID) LEFT JOIN d USING (CRASH_ID)"
)


def _profile_sql(table: str, column: str, typ: str) -> str:
    text = typ == "string"
    ph = (
        f"count(*) FILTER (WHERE {column} IN ('NA', 'UNKNOWN', 'Unknown', 'Other', 'NOT REPORTED') "
        f"OR regexp_full_match({column}, ' *'))" if text else "0"
    )
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({column}) AS null_count, ({ph})::BIGINT AS placeholder_count, "
        f"count(DISTINCT {column}) AS distinct_count FROM {table}"
    )


COLUMN_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(n, c, t) for n, spec in CRASH_TABLES.items() for c, t in spec.columns
)
