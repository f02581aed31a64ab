"""Driver profiles: injury severity by driver age, and outcomes by licence label.

Both start from the de-duplicated tables (least row per key) and are grouped
counts with partial aggregation; the licence labels join to kept units on the
unit key, after the label rows are reduced to distinct (unit, label) pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import mentions
from crashlens.plans import sql_text as q
from crashlens.plans.kept import KeptRows
from crashlens.schema import UNIT_KEY

# Driver age bands, as (label, lowest age, highest age) in years.
AGE_BANDS = (("<21", 0, 20), ("21-34", 21, 34), ("35-49", 35, 49), ("50-64", 50, 64), ("65+", 65, 200))


def age_band(age: Column) -> Column:
    out = F.lit("UNKNOWN")
    for label, lo, hi in reversed(AGE_BANDS):
        out = F.when(age.between(lo, hi), F.lit(label)).otherwise(out)
    return out


def driver_age_severity(persons: DataFrame) -> DataFrame:
    """Kept drivers per (age band, injury severity): age_band, PRSN_INJRY_SEV_ID, person_count.

    Drivers are kept persons whose type mentions DRIVER; ages that are NULL or
    outside every band are UNKNOWN.
    """
    drivers = KeptRows(persons=persons).persons().where(mentions("PRSN_TYPE_ID", "DRIVER"))
    return (
        drivers.groupBy(age_band(F.col("PRSN_AGE")).alias("age_band"), "PRSN_INJRY_SEV_ID")
        .agg(F.count(F.lit(1)).alias("person_count"))
    )


def _some(count: str):
    """Whether a count is above zero; NULL is not."""
    return F.coalesce(F.col(count) > 0, F.lit(False))


def licence_label_outcomes(units: DataFrame, endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per licence endorsement or restriction label: units carrying it and how many had casualties.

    Columns: kind ('endorsement' or 'restriction'), label, unit_count (distinct
    kept units with the label), casualty_units (of those, units whose kept row
    has an injury or a death).
    """
    kept = KeptRows(units=units).units().select(
        *UNIT_KEY, (_some("TOT_INJRY_CNT") | _some("DEATH_CNT")).alias("_hurt")
    )
    labels = reduce(DataFrame.unionByName, [
        endorsements.select(F.lit("endorsement").alias("kind"), *UNIT_KEY, F.col("DRVR_LIC_ENDORS_ID").alias("label")),
        restrictions.select(F.lit("restriction").alias("kind"), *UNIT_KEY, F.col("DRVR_LIC_RESTRIC_ID").alias("label")),
    ]).distinct()
    joined = labels.join(kept, list(UNIT_KEY), "inner")
    return joined.groupBy("kind", "label").agg(
        F.count(F.lit(1)).alias("unit_count"), F.count(F.when(F.col("_hurt"), 1)).alias("casualty_units")
    )


DRIVER_AGE_SEVERITY_SQL = (
    "SELECT CASE " + " ".join(f"WHEN PRSN_AGE BETWEEN {lo} AND {hi} THEN '{label}'" for label, lo, hi in AGE_BANDS)
    + " ELSE 'UNKNOWN' END AS age_band, PRSN_INJRY_SEV_ID, count(*) AS person_count "
    f"FROM {q.dedup('persons')} WHERE contains(PRSN_TYPE_ID, 'DRIVER') GROUP BY 1, 2"
)
LICENCE_LABEL_OUTCOMES_SQL = (
    "WITH l AS (SELECT DISTINCT 'endorsement' AS kind, CRASH_ID, UNIT_NBR, DRVR_LIC_ENDORS_ID AS label FROM endorsements "
    "UNION SELECT DISTINCT 'restriction', CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID FROM restrictions) "
    "SELECT kind, label, count(*) AS unit_count, "
    "count(*) FILTER (WHERE coalesce(TOT_INJRY_CNT > 0, false) OR coalesce(DEATH_CNT > 0, false)) AS casualty_units "
    f"FROM l JOIN {q.dedup('units')} u USING (CRASH_ID, UNIT_NBR) GROUP BY kind, label"
)
