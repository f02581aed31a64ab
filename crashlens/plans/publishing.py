"""Tables for others to use: persons for public release, and crash tables with one spelling per label."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.predicates import one_spelling
from crashlens.operators.ranking import top_per_group
from crashlens.plans import sql_text as q
from crashlens.plans.kept import KeptRows
from crashlens.schema import ALL_TABLES
from crashlens.sources.sink import output_path, publish, write_table
from crashlens.sources.tables import Extract

#: Persons that must share a released combination of the group columns.
LEAST_GROUP = 5
GROUP = ("age_from", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "zip3")
FACTS = ("PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_ALC_RSLT_ID")
LABELLED = ("persons", "units", "endorsements", "restrictions")


# --------------------------------------------------------------------------
# Public release


def public_person_release(persons: DataFrame) -> DataFrame:
    """Kept persons without keys, with ages in tens and ZIP codes cut to three digits.

    Groups of under LEAST_GROUP persons lose their ZIP digits, and those still
    too small after that are withheld.  Sizes are worked out on the counts of
    the groups, so persons are joined to their group's decision once.
    """
    zip_code = r"\A[0-9]{5}(-[0-9]{4})?\z"
    rows = KeptRows(persons=persons).persons().select(
        (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int").alias("age_from"), "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID",
        F.when(F.col("DRVR_ZIP").rlike(zip_code), F.left("DRVR_ZIP", F.lit(3))).alias("zip3"), *FACTS,
    )
    sizes = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
    shown = sizes.withColumn("shown_zip3", F.when(F.col("n") >= LEAST_GROUP, F.col("zip3")))
    coarse = ["age_from", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "shown_zip3"]
    released = shown.groupBy(*coarse).agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_GROUP)

    def matching(a: str, b: str, columns: list[str]) -> list[Column]:
        return [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns]

    decisions = shown.alias("s").join(released.alias("r"), matching("s", "r", coarse), "left_semi")
    return rows.alias("p").join(decisions.alias("d"), matching("p", "d", list(GROUP))).select(
        *[F.col(f"p.{c}") for c in GROUP[:3]], F.col("d.shown_zip3").alias("zip3"), *[F.col(f"p.{c}") for c in FACTS]
    )


# --------------------------------------------------------------------------
# Labels


def label_columns(table: str) -> list[str]:
    return [c for c, kind in ALL_TABLES[table].columns if kind == "string" and c.endswith("_ID")]


def variant_labels(tables: dict[str, DataFrame]) -> DataFrame:
    """Labels that differ from a commoner one by case or white space only.

    table_name, column_name, label, replaced_by (the spelling on most rows, then the least), row_count.
    """
    counts = reduce(DataFrame.unionByName, [
        df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in label_columns(name)])).alias("x"))
        .where("x.label IS NOT NULL").groupBy("x.column_name", "x.label").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "column_name", "label", "row_count")
        for name, df in tables.items()
    ]).withColumn("spelling", one_spelling("label"))
    group = ["table_name", "column_name", "spelling"]
    best = top_per_group(counts, group, "row_count", "label").select(*group, F.col("label").alias("replaced_by"))
    return counts.join(best, group).where("label <> replaced_by").select("table_name", "column_name", "label", "replaced_by", "row_count")


def with_one_spelling(df: DataFrame, name: str, variants: DataFrame) -> DataFrame:
    """Table `name` with every label in `variants` replaced, rows and other values unchanged."""
    some = variants.where(F.col("table_name") == name)
    out = df
    for row in some.select("column_name").distinct().orderBy("column_name").collect():  # columns, not labels
        c = row.column_name
        new = some.where(F.col("column_name") == c).select(F.col("label").alias(c), F.col("replaced_by").alias("_new"))
        out = out.join(new, c, "left").withColumn(c, F.coalesce("_new", c)).drop("_new")
    return out.select(*df.columns)


def unify_labels(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the labelled tables to `folder` with one spelling per label; return what was replaced.

    `folder` can be read as an extract; unifying it again finds nothing.
    """
    x = Extract(spark, root)
    tables = {name: x.table(name) for name in LABELLED}
    variants = publish(variant_labels(tables), "unify_labels", source=x.tag)
    for name, df in tables.items():
        write_table(with_one_spelling(df, name, variants), os.path.join(folder, f"{name}.parquet"))
    return variants


def public_person_release_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(public_person_release(Extract(spark, root).persons), "public_person_release", source=Extract.source_tag(root))


def unify_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return unify_labels(spark, root, output_path(spark, "unified_tables", Extract.source_tag(root)))


# Reference SQL (DuckDB, tables registered as views under their names)

_COARSE_SQL = "age_from, PRSN_GNDR_ID, PRSN_ETHNICITY_ID"
PUBLIC_PERSON_RELEASE_SQL = (
    "WITH k AS (SELECT CAST(floor(PRSN_AGE / 10) * 10 AS INTEGER) AS age_from, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, "
    "CASE WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}(-[0-9]{4})?') THEN left(DRVR_ZIP, 3) END AS zip3, "
    f"{', '.join(FACTS)} FROM {q.dedup('persons')}), "
    f"a AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY {_COARSE_SQL}, zip3) >= {LEAST_GROUP} THEN zip3 END AS zip3) FROM k) "
    f"SELECT * FROM a QUALIFY count(*) OVER (PARTITION BY {_COARSE_SQL}, zip3) >= {LEAST_GROUP}"
)
_LABELS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS label, count(*) AS row_count FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
    for t in LABELLED for c in label_columns(t)
)
UNIFY_LABELS_SQL = (
    f"WITH l AS ({_LABELS_SQL}), s AS (SELECT *, upper(trim(regexp_replace(label, '[\\s\\p{{Z}}\\x{{0B}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+', ' ', 'g'))) AS spelling FROM l), "
    "b AS (SELECT *, first_value(label) OVER (PARTITION BY table_name, column_name, spelling ORDER BY row_count DESC, label) AS replaced_by FROM s) "
    "SELECT table_name, column_name, label, replaced_by, row_count FROM b WHERE label <> replaced_by"
)
