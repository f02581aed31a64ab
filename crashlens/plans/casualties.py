"""Which units have casualties: common combinations of labels, makes against expectation, and a risk model.

A unit has casualties when its injuries or deaths are above 0.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import sql_text as q
from crashlens.plans.kept import KeptRows
from crashlens.schema import UNIT_KEY, UNITS
from crashlens.sources.sink import delete_own_folder, scratch_folder
from crashlens.sources.tables import Extract

LABELS = [c for c, kind in UNITS.columns if kind == "string" and c.endswith("_ID")]
#: Patterns cover at least 1 in LEAST_SHARE kept units, so each set of columns has at most that many.
LEAST_SHARE = 100
#: Units of crashes first recorded before this time (UTC) are learned from, the others are scored.
LEARN_BEFORE = "2022-07-01T00:00:00Z"
#: Cells that labels are hashed to.
CELLS = 1 << 14


def _count(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def had_casualty() -> Column:
    return (_count("TOT_INJRY_CNT") > 0) | (_count("DEATH_CNT") > 0)


# --------------------------------------------------------------------------
# Patterns


def _longer(matches: DataFrame) -> DataFrame:
    """Each pattern with one more label of its units, from a later column.

    `rest` keeps only the labels in columns after the pattern's last one, so
    units that no longer differ are counted together.
    """
    one = F.filter(F.transform("rest", lambda v, i: F.when(v.isNotNull(), i)), lambda i: i.isNotNull())
    rows = matches.withColumn("at", F.explode(one))
    return rows.select(
        F.transform("pattern", lambda v, i: F.when(i == F.col("at"), F.get("rest", F.col("at"))).otherwise(v)).alias("pattern"),
        F.transform("rest", lambda v, i: F.when(i > F.col("at"), v)).alias("rest"),
        "n", "hurt",
    ).groupBy("pattern", "rest").agg(F.sum("n").alias("n"), F.sum("hurt").alias("hurt"))


def casualty_patterns(units: DataFrame) -> DataFrame:
    """Every combination of labels that at least 1% of the kept units have, with their casualties.

    A combination can be common only if all its parts are, so combinations
    grow by one label at a time from common ones.  Labels, then patterns, that
    are too rare are dropped before the next step; at most LEAST_SHARE per set of
    columns are left, and only those are sent to all tasks.
    """
    spark = units.sparkSession
    scratch = scratch_folder(spark, "patterns")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    some = [F.when(F.col(c) != "NA", F.col(c)) for c in LABELS]
    kept = KeptRows(units=units).units().select(F.array(*some).alias("rest"), had_casualty().cast("long").alias("hurt"))
    kept = save(kept.groupBy("rest").agg(F.count(F.lit(1)).alias("n"), F.sum("hurt").alias("hurt")), "kept")
    total, hurt = kept.agg(F.sum("n"), F.sum("hurt")).first()
    enough = F.col("n") * LEAST_SHARE >= F.lit(total or 0)
    single = kept.select(F.posexplode("rest").alias("at", "label"), "n").where("label IS NOT NULL")
    common = single.groupBy("at", "label").agg(F.sum("n").alias("n")).where(enough).collect()  # LEAST_SHARE a column at most
    of = [[r.label for r in common if r.at == i] for i in range(len(LABELS))]
    known = F.array(*[F.when(F.get("rest", F.lit(i)).isin(of[i]), F.get("rest", F.lit(i))) for i in range(len(LABELS))])
    none = F.array(*[F.lit(None).cast("string")] * len(LABELS))
    matches = kept.select(none.alias("pattern"), known.alias("rest"), "n", "hurt")
    found = spark.createDataFrame([], "pattern array<string>, n long, hurt long")
    for size in range(1, len(LABELS) + 1):
        longer = save(_longer(matches), f"matches{size}")
        frequent = longer.groupBy("pattern").agg(F.sum("n").alias("n"), F.sum("hurt").alias("hurt")).where(enough)
        frequent = save(frequent, f"patterns{size}")
        found = found.unionByName(frequent)
        if frequent.isEmpty():
            break
        matches = longer.join(F.broadcast(frequent.select("pattern")), "pattern", "left_semi")
        if size > 1:
            delete_own_folder(spark, f"{scratch}/matches{size - 1}")  # no longer read
    share = (hurt or 0) / total if total else 0.0
    return found.select(
        *[F.get("pattern", F.lit(i)).alias(c) for i, c in enumerate(LABELS)],
        F.col("n").alias("unit_count"), F.col("hurt").alias("casualty_units"),
        (F.col("hurt") / F.col("n") / F.lit(share or None).cast("double")).alias("lift"),
    )


# --------------------------------------------------------------------------
# Makes


def make_casualty_ratio(units: DataFrame) -> DataFrame:
    """Casualties of each make's units against those of all units of the same body styles and model years.

    Units are counted by make, style and year first; everything after that works on those few rows.
    """
    kept = KeptRows(units=units).units("known_make")
    casualties = (_count("TOT_INJRY_CNT") + _count("DEATH_CNT")).cast("bigint")
    counts = kept.groupBy("VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_MOD_YEAR").agg(
        F.count(F.lit(1)).alias("units"), F.sum(casualties).alias("casualties")
    )
    alike = counts.groupBy("VEH_BODY_STYL_ID", "VEH_MOD_YEAR").agg((F.sum("casualties") / F.sum("units")).alias("mean"))
    a, b = counts.alias("a"), alike.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("VEH_BODY_STYL_ID", "VEH_MOD_YEAR")]
    sums = a.join(b, same).groupBy("VEH_MAKE_ID").agg(
        F.sum("units").alias("unit_count"), F.sum("casualties").alias("casualties"),
        F.sum(F.col("units") * F.col("mean")).alias("expected_casualties"),
    )
    return sums.withColumn("ratio", F.try_divide("casualties", "expected_casualties"))


# --------------------------------------------------------------------------
# Risk


def casualty_risk_model(units: DataFrame) -> DataFrame:
    """CRASH_ID, UNIT_NBR, had_casualty and its predicted probability, for units of crashes recorded from LEARN_BEFORE on.

    A logistic regression on the labels, and the model year as one more, of
    the units of earlier crashes.  Units with equal labels are learned as one
    row with a weight.  It reads labels and outcomes of the former and labels of
    the latter, no counts.  Without earlier crashes every probability is one half.
    """
    spark = units.sparkSession
    folder = scratch_folder(spark, "risk")
    first = units.groupBy("CRASH_ID").agg((F.min("LOAD_TS") < F.lit(LEARN_BEFORE).cast("timestamp")).alias("early"))
    # A label's absence can tell something too, so it is a label of its own.
    labels = [F.coalesce(F.col(c).cast("string"), F.lit("-")).alias(c) for c in (*LABELS, "VEH_MOD_YEAR")]
    kept = KeptRows(units=units).units().select(*UNIT_KEY, had_casualty().alias("had_casualty"), *labels).join(first, "CRASH_ID")
    kept.write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")
    names = [*LABELS, "VEH_MOD_YEAR"]
    rows = kept.where("early").groupBy(*names, "had_casualty").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    sums = {r.had_casualty: r.n for r in rows.groupBy("had_casualty").agg(F.sum("weight").alias("n")).collect()}
    scored = kept.where(~F.col("early"))
    if len(sums) < 2:  # nothing to tell apart: Laplace's rule
        share = (sums.get(True, 0) + 1) / (sum(sums.values()) + 2)
        return scored.select(*UNIT_KEY, "had_casualty", F.lit(share).alias("probability"))
    hasher = FeatureHasher(inputCols=names, outputCol="features", numFeatures=CELLS)
    learner = LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-3, maxIter=50, standardization=False)
    learned = hasher.transform(rows).select("features", "weight", F.col("had_casualty").cast("double").alias("label"))
    model = learner.fit(learned)
    chance = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(hasher.transform(scored)).select(*UNIT_KEY, "had_casualty", chance.alias("probability"))


def casualty_patterns_job(spark: SparkSession, root: str) -> DataFrame:
    return casualty_patterns(Extract(spark, root).units)


def make_casualty_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    return make_casualty_ratio(Extract(spark, root).units)


def casualty_risk_model_job(spark: SparkSession, root: str) -> DataFrame:
    return casualty_risk_model(Extract(spark, root).units)


# Reference SQL (DuckDB, tables registered as views under their names)

_HURT_SQL = "(coalesce(TOT_INJRY_CNT, 0) > 0 OR coalesce(DEATH_CNT, 0) > 0)"
CASUALTY_PATTERNS_SQL = (
    f"WITH k AS (SELECT *, {_HURT_SQL} AS hurt FROM {q.dedup('units')}) "
    f"SELECT {', '.join(LABELS)}, count(*) AS unit_count, count(*) FILTER (WHERE hurt) AS casualty_units, "
    "casualty_units / unit_count / nullif((SELECT avg(hurt::INTEGER) FROM k), 0) AS lift "
    f"FROM k GROUP BY CUBE ({', '.join(LABELS)}) HAVING count(*) * {LEAST_SHARE} >= (SELECT count(*) FROM k) AND "
    + " AND ".join(f"(GROUPING({c}) = 1 OR coalesce({c} <> 'NA', false))" for c in LABELS)
    + f" AND NOT ({' AND '.join(f'GROUPING({c}) = 1' for c in LABELS)})"
)
MAKE_CASUALTY_RATIO_SQL = (
    "WITH k AS (SELECT *, coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0) AS c FROM "
    + q.dedup("units", where="VEH_MAKE_ID <> 'NA'") + "), "
    "e AS (SELECT *, avg(c) OVER (PARTITION BY VEH_BODY_STYL_ID, VEH_MOD_YEAR) AS m FROM k) "
    "SELECT VEH_MAKE_ID, count(*) AS unit_count, sum(c)::BIGINT AS casualties, sum(m) AS expected_casualties, "
    "casualties / nullif(expected_casualties, 0) AS ratio FROM e GROUP BY VEH_MAKE_ID"
)
