"""Runnable jobs: read an extract folder, compute, and (where a table is the
product) write the result under the output folder.

Each job takes `(spark, root)` where `root` is the extract folder holding one
Parquet dataset per table.  Jobs whose product is a table write it with
`publish` and return the written table; the others return the lazy result.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import basic, reports
from crashlens.plans.driver_profiles import driver_age_severity, licence_label_outcomes
from crashlens.plans.estimates import (
    approx_distinct_crashes,
    approx_distinct_crashes_by_state,
    approx_top_colors,
)
from crashlens.plans.quality import (
    column_quality_profile,
    conflicting_duplicates,
    conflicting_rows,
    crash_summary,
    late_arrivals,
    orphan_flags,
    orphan_rows,
)
from crashlens.plans.vehicles import repeat_vins, vin_crash_components
from crashlens.schema import CRASH_TABLES, PERSON_KEY, UNIT_KEY
from crashlens.sources.csv import csv_roundtrip
from crashlens.sources.csv import TIMESTAMP_FORMAT
from crashlens.sources.sink import output_path, publish, write_table
from crashlens.sources.tables import Extract, load_named_table

_tag = Extract.source_tag


# De-duplicated tables -------------------------------------------------------

def dedup_persons_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(reports.dedup_persons(Extract(spark, root).persons), "dedup_persons", source=_tag(root))


def dedup_units_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(reports.dedup_units(Extract(spark, root).units), "dedup_units", source=_tag(root))


def charge_per_person_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.charge_per_person(Extract(spark, root).charges)


def note_per_crash_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.note_per_crash(Extract(spark, root).damages)


def person_per_unit_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.person_per_unit(Extract(spark, root).persons)


# Sub-queries ----------------------------------------------------------------

def no_damage_crashes_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.no_damage_crashes(Extract(spark, root).damages)


def severely_damaged_units_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.severely_damaged_units(Extract(spark, root).units)


def insured_units_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.insured_units(Extract(spark, root).units)


def severe_insured_units_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.severe_insured_units(Extract(spark, root).units)


def speeding_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return reports.speeding_drivers(x.persons, x.charges)


def licensed_persons_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.licensed_persons(Extract(spark, root).persons)


def top_colors_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_colors(Extract(spark, root).units)


def top_states_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_states(Extract(spark, root).persons)


def state_person_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_person_ranking(Extract(spark, root).persons)


def units_in_top_colors_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.units_in_top_colors(Extract(spark, root).units)


def speeding_match_factors_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return reports.speeding_match_factors(x.units, x.persons, x.charges)


def casualties_by_make_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.casualties_by_make(Extract(spark, root).units)


def ethnicity_counts_by_body_style_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return reports.ethnicity_counts_by_body_style(x.units, x.persons)


# Reports ----------------------------------------------------------------------

def male_fatality_crashes_job(spark: SparkSession, root: str) -> DataFrame:
    result = reports.male_fatality_crashes(Extract(spark, root).persons)
    return publish(result, "male_fatality_crashes", source=_tag(root))


def two_wheeler_count_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(reports.two_wheeler_count(Extract(spark, root).units), "two_wheeler_count", source=_tag(root))


def top_female_state_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(reports.top_female_state(Extract(spark, root).persons), "top_female_state", source=_tag(root))


def casualty_makes_band_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(reports.casualty_makes_band(Extract(spark, root).units), "casualty_makes_band", source=_tag(root))


def top_ethnicity_by_body_style_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    result = reports.top_ethnicity_by_body_style(x.units, x.persons)
    return publish(result, "top_ethnicity_by_body_style", source=_tag(root))


def top_alcohol_zips_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(reports.top_alcohol_zips(Extract(spark, root).persons), "top_alcohol_zips", source=_tag(root))


def insured_severe_no_damage_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return publish(reports.insured_severe_no_damage(x.units, x.damages), "insured_severe_no_damage", source=_tag(root))


def top_speeding_makes_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return publish(reports.top_speeding_makes(x.units, x.persons, x.charges), "top_speeding_makes", source=_tag(root))


# Selections, projections, joins and counts --------------------------------------

def distinct_crash_count_job(spark: SparkSession, root: str) -> DataFrame:
    return basic.distinct_crash_count(Extract(spark, root).persons)


def persons_per_injury_severity_job(spark: SparkSession, root: str) -> DataFrame:
    return basic.persons_per_injury_severity(Extract(spark, root).persons)


def persons_by_gender_and_severity_job(spark: SparkSession, root: str) -> DataFrame:
    return basic.persons_by_gender_and_severity(Extract(spark, root).persons)


def top_color_per_make_job(spark: SparkSession, root: str) -> DataFrame:
    return basic.top_color_per_make(Extract(spark, root).units)


def top_charges_job(spark: SparkSession, root: str) -> DataFrame:
    return basic.top_charges(Extract(spark, root).charges)


def unit_casualties_job(spark: SparkSession, root: str) -> DataFrame:
    return basic.unit_casualties(Extract(spark, root).units)


def unit_row_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return basic.unit_row_ids(Extract(spark, root).units)


def killed_persons_job(spark: SparkSession, root: str) -> DataFrame:
    return basic.killed_persons(Extract(spark, root).persons)


def persons_known_state_job(spark: SparkSession, root: str) -> DataFrame:
    return basic.persons_known_state(Extract(spark, root).persons)


def two_wheeler_units_job(spark: SparkSession, root: str) -> DataFrame:
    return basic.two_wheeler_units(Extract(spark, root).units)


def drivers_with_zip_job(spark: SparkSession, root: str) -> DataFrame:
    return basic.drivers_with_zip(Extract(spark, root).persons)


def speed_charges_job(spark: SparkSession, root: str) -> DataFrame:
    return basic.speed_charges(Extract(spark, root).charges)


def units_slim_job(spark: SparkSession, root: str) -> DataFrame:
    return basic.units_slim(Extract(spark, root).units)


def snake_case_units_job(spark: SparkSession, root: str) -> DataFrame:
    return basic.snake_case(Extract(spark, root).units)


def units_with_damage_notes_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return basic.units_with_damage_notes(x.units, x.damages)


def persons_with_units_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return basic.persons_with_units(x.persons, x.units)


def persons_with_charges_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return basic.persons_with_charges(x.persons, x.charges)


def table_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    names = ("persons", "units", "charges", "damages", "endorsements", "restrictions", "report_requests")
    return basic.table_row_counts({n: x.table(n) for n in names})


def load_named_table_job(spark: SparkSession, root: str, name: str = "units") -> DataFrame:
    return load_named_table(spark, root, name)


# Files -------------------------------------------------------------------------

def csv_roundtrip_units_job(spark: SparkSession, root: str) -> DataFrame:
    """Write units as headed CSV under the output folder and read them back."""
    x = Extract(spark, root)
    return csv_roundtrip(x.units, output_path(spark, "units_csv", x.tag, f"run-{uuid.uuid4().hex}"), "units")


# Data quality ---------------------------------------------------------------------

def _crash_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    x = Extract(spark, root)
    return {n: x.table(n) for n in CRASH_TABLES}


def column_quality_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return column_quality_profile(_crash_tables(spark, root))


def conflicting_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """List disagreeing keys, and write their raw rows to review tables."""
    x = Extract(spark, root)
    listed = publish(conflicting_duplicates(x.units, x.persons), "conflicting_duplicates", source=x.tag)
    for name, keys in (("units", UNIT_KEY), ("persons", PERSON_KEY)):
        mine = listed.where(listed.table_name == name)
        review = output_path(spark, "conflicting_rows", x.tag, name)
        write_table(conflicting_rows(x.table(name), list(keys), mine), review)
    return listed


def orphan_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Count orphan rows per child table, and write them to a quarantine table."""
    tables = _crash_tables(spark, root)
    flagged = orphan_flags(tables)
    rows = [
        df.where("_orphan").select(
            F.lit(name).alias("table_name"),
            F.col("CRASH_ID"),
            (F.col("UNIT_NBR") if "UNIT_NBR" in df.columns else F.lit(None)).cast("int").alias("UNIT_NBR"),
            (F.col("PRSN_NBR") if "PRSN_NBR" in df.columns else F.lit(None)).cast("int").alias("PRSN_NBR"),
            F.to_json(F.struct(*[c for c in df.columns if c != "_orphan"]), {"timestampFormat": TIMESTAMP_FORMAT}).alias("row"),
        )
        for name, df in flagged.items()
    ]
    path = output_path(spark, "orphan_rows_quarantine", _tag(root))
    write_table(reduce(DataFrame.unionByName, rows), path)
    # The joins ran for the quarantine table; the orphans are counted there.
    orphans = spark.read.parquet(path).groupBy("table_name").agg(F.count(F.lit(1)).alias("orphan_count"))
    counts = reduce(DataFrame.unionByName, [
        tables[name].groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in flagged
    ])
    return counts.join(orphans, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("orphan_count", F.lit(0)).cast("bigint").alias("orphan_count")
    )


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(_crash_tables(spark, root))


def crash_summary_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return crash_summary(x.units, x.persons, x.charges, x.damages)


def repeat_vins_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_vins(Extract(spark, root).units)


def vin_crash_components_job(spark: SparkSession, root: str) -> DataFrame:
    return vin_crash_components(Extract(spark, root).units)


# Estimates ---------------------------------------------------------------------------

def approx_distinct_crashes_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_crashes(Extract(spark, root).persons)


def approx_distinct_crashes_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_crashes_by_state(Extract(spark, root).persons)


def approx_top_colors_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_colors(Extract(spark, root).units)


# Driver profiles ------------------------------------------------------------------------

def driver_age_severity_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_age_severity(Extract(spark, root).persons)


def licence_label_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extract(spark, root)
    return licence_label_outcomes(x.units, x.endorsements, x.restrictions)
