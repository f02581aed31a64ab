"""Row selections, projections, joins and grouped counts over the crash tables.

These are the building blocks the reports use, exposed as jobs of their own:
each takes declared-schema DataFrames and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import equals, mentions, not_placeholder, one_of
from crashlens.operators.ranking import top_k, top_per_group
from crashlens.plans import sql_text as q
from crashlens.plans.reports import dedup_persons, dedup_units
from crashlens.schema import (
    COLOR_PLACEHOLDERS,
    PERSON_KEY,
    STATE_PLACEHOLDERS,
    TWO_WHEELER_STYLES,
    UNIT_KEY,
)


def distinct_crash_count(persons: DataFrame) -> DataFrame:
    """Exact number of distinct CRASH_ID values (a NULL would count as one)."""
    return persons.select("CRASH_ID").distinct().agg(F.count(F.lit(1)).alias("crash_count"))


def persons_per_injury_severity(persons: DataFrame) -> DataFrame:
    return dedup_persons(persons).groupBy("PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("person_count"))


def persons_by_gender_and_severity(persons: DataFrame) -> DataFrame:
    return (
        dedup_persons(persons)
        .groupBy("PRSN_GNDR_ID", "PRSN_INJRY_SEV_ID")
        .agg(F.count(F.lit(1)).alias("person_count"))
    )


def top_color_per_make(units: DataFrame) -> DataFrame:
    """Every make's most common colour among kept units, ties to the smallest colour."""
    counts = (
        dedup_units(units)
        .where(not_placeholder("VEH_COLOR_ID", COLOR_PLACEHOLDERS) & F.col("VEH_MAKE_ID").isNotNull())
        .groupBy("VEH_MAKE_ID", "VEH_COLOR_ID")
        .agg(F.count(F.lit(1)).alias("unit_count"))
    )
    return top_per_group(counts, "VEH_MAKE_ID", "unit_count", "VEH_COLOR_ID", 1)


def top_charges(charges: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent charge texts over all rows, exact text."""
    counts = (
        charges.where(F.col("CHARGE").isNotNull())
        .groupBy("CHARGE")
        .agg(F.count(F.lit(1)).alias("charge_count"))
    )
    return top_k(counts, "charge_count", "CHARGE", n)


def unit_casualties(units: DataFrame) -> DataFrame:
    """Injuries plus deaths of every kept unit; NULL when either is NULL."""
    return dedup_units(units).select(
        *UNIT_KEY, (F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).cast("int").alias("casualties")
    )


def unit_row_ids(units: DataFrame) -> DataFrame:
    """Every units row with a unique 64-bit row_id (partition id in the high bits)."""
    return units.withColumn("row_id", F.monotonically_increasing_id())


def killed_persons(persons: DataFrame) -> DataFrame:
    return persons.where(equals("PRSN_INJRY_SEV_ID", "KILLED"))


def persons_known_state(persons: DataFrame) -> DataFrame:
    return persons.where(not_placeholder("DRVR_LIC_STATE_ID", STATE_PLACEHOLDERS))


def two_wheeler_units(units: DataFrame) -> DataFrame:
    return units.where(one_of("VEH_BODY_STYL_ID", TWO_WHEELER_STYLES))


def drivers_with_zip(persons: DataFrame) -> DataFrame:
    return persons.where(F.col("DRVR_ZIP").isNotNull())


def speed_charges(charges: DataFrame, phrase: str = "SPEED") -> DataFrame:
    return charges.where(mentions("CHARGE", phrase))


def units_slim(units: DataFrame) -> DataFrame:
    return units.select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_BODY_STYL_ID")


def snake_case(df: DataFrame) -> DataFrame:
    """Rename every column to its lower-case form; rows and types unchanged."""
    return df.withColumnsRenamed({c: c.lower() for c in df.columns})


def units_with_damage_notes(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Every kept unit paired with every damages row of its crash (u x n per crash)."""
    kept = dedup_units(units).select(*UNIT_KEY)
    notes = damages.select("CRASH_ID", "DAMAGED_PROPERTY")
    return notes.join(kept, "CRASH_ID").select("CRASH_ID", "UNIT_NBR", "DAMAGED_PROPERTY")


def persons_with_units(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Kept persons with their kept unit's make and body style."""
    p = dedup_persons(persons).select(*PERSON_KEY, "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID")
    u = dedup_units(units).select(*UNIT_KEY, "VEH_MAKE_ID", "VEH_BODY_STYL_ID")
    return p.join(u, list(UNIT_KEY), "inner").select(
        *PERSON_KEY, "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID"
    )


def persons_with_charges(persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Every charge row with its kept person's type."""
    p = dedup_persons(persons).select(*PERSON_KEY, "PRSN_TYPE_ID")
    return charges.select(*PERSON_KEY, "CHARGE").join(p, list(PERSON_KEY), "inner").select(
        *PERSON_KEY, "PRSN_TYPE_ID", "CHARGE"
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeats counted, in the order given."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DISTINCT_CRASH_COUNT_SQL = "SELECT count(*) AS crash_count FROM (SELECT DISTINCT CRASH_ID FROM persons)"
PERSONS_PER_INJURY_SEVERITY_SQL = (
    f"SELECT PRSN_INJRY_SEV_ID, count(*) AS person_count FROM {q.dedup('persons')} GROUP BY PRSN_INJRY_SEV_ID"
)
PERSONS_BY_GENDER_AND_SEVERITY_SQL = (
    f"SELECT PRSN_GNDR_ID, PRSN_INJRY_SEV_ID, count(*) AS person_count FROM {q.dedup('persons')} "
    "GROUP BY PRSN_GNDR_ID, PRSN_INJRY_SEV_ID"
)
TOP_COLOR_PER_MAKE_SQL = (
    "SELECT VEH_MAKE_ID, VEH_COLOR_ID, unit_count FROM (SELECT VEH_MAKE_ID, VEH_COLOR_ID, count(*) AS unit_count, "
    "row_number() OVER (PARTITION BY VEH_MAKE_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST) AS pos "
    f"FROM {q.dedup('units')} WHERE VEH_COLOR_ID <> 'NA' AND VEH_MAKE_ID IS NOT NULL "
    "GROUP BY VEH_MAKE_ID, VEH_COLOR_ID) WHERE pos = 1"
)
TOP_CHARGES_SQL = (
    f"SELECT * FROM (SELECT CHARGE, count(*) AS charge_count, {q.top('count(*)', 'CHARGE')} AS rank "
    "FROM charges WHERE CHARGE IS NOT NULL GROUP BY CHARGE) WHERE rank <= 10"
)
UNIT_CASUALTIES_SQL = (
    f"SELECT CRASH_ID, UNIT_NBR, CAST(TOT_INJRY_CNT + DEATH_CNT AS INTEGER) AS casualties FROM {q.dedup('units')}"
)
KILLED_PERSONS_SQL = "SELECT * FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED'"
PERSONS_KNOWN_STATE_SQL = "SELECT * FROM persons WHERE DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other')"
TWO_WHEELER_UNITS_SQL = "SELECT * FROM units WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')"
DRIVERS_WITH_ZIP_SQL = "SELECT * FROM persons WHERE DRVR_ZIP IS NOT NULL"
SPEED_CHARGES_SQL = "SELECT * FROM charges WHERE contains(CHARGE, 'SPEED')"
UNITS_SLIM_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_BODY_STYL_ID FROM units"
SNAKE_CASE_UNITS_SQL = "SELECT " + ", ".join(
    f"{c} AS {c.lower()}" for c in (
        "CRASH_ID", "UNIT_NBR", "VIN", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_BODY_STYL_ID", "VEH_DMAG_SCL_1_ID",
        "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID", "TOT_INJRY_CNT", "DEATH_CNT", "UNIT_DESC_ID", "VEH_MOD_YEAR",
        "CONTRIB_FACTR_1_ID", "LOAD_TS",
    )
) + " FROM units"
UNITS_WITH_DAMAGE_NOTES_SQL = (
    f"SELECT u.CRASH_ID, u.UNIT_NBR, d.DAMAGED_PROPERTY FROM {q.dedup('units')} u JOIN damages d "
    "ON u.CRASH_ID = d.CRASH_ID"
)
PERSONS_WITH_UNITS_SQL = (
    "SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_TYPE_ID, p.PRSN_INJRY_SEV_ID, u.VEH_MAKE_ID, "
    f"u.VEH_BODY_STYL_ID FROM {q.dedup('persons')} p JOIN {q.dedup('units')} u "
    "ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR"
)
PERSONS_WITH_CHARGES_SQL = (
    f"SELECT c.CRASH_ID, c.UNIT_NBR, c.PRSN_NBR, p.PRSN_TYPE_ID, c.CHARGE FROM charges c JOIN {q.dedup('persons')} p "
    "ON p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR"
)
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("persons", "units", "charges", "damages", "endorsements", "restrictions", "report_requests")
)
