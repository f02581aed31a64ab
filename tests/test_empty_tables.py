"""Jobs on an extract whose tables have no rows, and small answers that are easy to get wrong."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens.functions.predicates import is_blank, well_formed_vin
from crashlens.plans import ingest, jobs
from crashlens.plans.driver_profiles import licence_label_outcomes
from crashlens.schema import CRASH_TABLES
from crashlens.sources.csv import read_csv_inferred, write_csv
from crashlens.sources.tables import read_table
from crashlens.streaming import jobs as streams


@pytest.fixture(scope="module")
def empty(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in CRASH_TABLES:
        read_table(spark, sf_small, name).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_empty_tables_give_their_rows(spark, empty):
    rows = ingest.ingest_crash_extract_job(spark, empty).collect()
    assert sorted(r[0] for r in rows) == sorted(CRASH_TABLES) and all(r[1:] == (0, 0, 0) for r in rows)
    profile = jobs.column_quality_profile_job(spark, empty).collect()
    assert len(profile) == sum(len(t.names) for t in CRASH_TABLES.values()) and all(r[2:] == (0, 0, 0, 0) for r in profile)
    assert streams.stream_ingest_units_job(spark, empty).count() == 0
    assert {tuple(r)[1:] for r in jobs.orphan_rows_job(spark, empty).collect()} == {(0, 0)}


def test_line_breaks_end_no_pattern(spark):
    vin = "1HGCM82633A004352"
    df = spark.createDataFrame([(vin,), (vin + "\n",), ("  ",), ("  \n",)], "v string")
    assert [tuple(r) for r in df.select(well_formed_vin("v"), is_blank("v")).collect()] == [
        (True, False), (False, False), (False, True), (False, False)]


def test_one_missing_count_hides_no_casualty(spark, sf_small):
    units = read_table(spark, sf_small, "units").limit(1).withColumns(
        {"CRASH_ID": F.lit(1).cast("long"), "UNIT_NBR": F.lit(1), "TOT_INJRY_CNT": F.lit(None).cast("int"), "DEATH_CNT": F.lit(1)})
    labels = spark.createDataFrame([(1, 1, "A")], "CRASH_ID long, UNIT_NBR int, DRVR_LIC_ENDORS_ID string")
    none = spark.createDataFrame([], "CRASH_ID long, UNIT_NBR int, DRVR_LIC_RESTRIC_ID string")
    assert [tuple(r) for r in licence_label_outcomes(units, labels, none).collect()] == [("endorsement", "A", 1, 1)]


def test_inferred_csv_keeps_quotes_and_line_breaks(spark):
    df = spark.createDataFrame([(1, 'a "b", c'), (2, "two\nlines"), (3, "x")], "n int, t string")
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv(df, path)
    assert sorted(map(tuple, read_csv_inferred(spark, path).collect())) == sorted(map(tuple, df.collect()))


def test_row_ids_are_unique_and_rows_unchanged(spark, sf_small):
    units = read_table(spark, sf_small, "units")
    got = jobs.unit_row_ids_job(spark, sf_small)
    extra = [c for c in got.columns if c not in units.columns]
    assert len(extra) == 1 and got.select(*extra).distinct().count() == units.count() == got.count()
