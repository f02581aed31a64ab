"""Ingest checks every table's columns before writing, and quarantines rows without keys."""

from __future__ import annotations

import os
import tempfile

import pytest

from crashlens.plans.ingest import clean_table, ingest_crash_extract
from crashlens.schema import CRASH_TABLES
from crashlens.sources.sink import path_exists
from tests.conftest import bag


def copy_extract(spark, src: str, drop: dict[str, str] | None = None) -> str:
    """A copy of the six crash tables of `src`, optionally without one column per table."""
    root = tempfile.mkdtemp(prefix="extract-")
    for name in CRASH_TABLES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if drop and name in drop:
            df = df.drop(drop[name])
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_missing_column_fails_before_anything_is_written(spark, sf_small):
    root = copy_extract(spark, sf_small, drop={"restrictions": "DRVR_LIC_RESTRIC_ID"})
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "out")
    with pytest.raises(ValueError, match="DRVR_LIC_RESTRIC_ID"):
        ingest_crash_extract(spark, root, out=out)
    assert not path_exists(spark, out)


def test_clean_rows_are_written_unchanged(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "out")
    summary = {r.table_name: r for r in ingest_crash_extract(spark, odd, out=out).collect()}
    persons = spark.read.parquet(os.path.join(odd, "persons.parquet"))
    keep = persons.where("CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL")
    assert bag(clean_table(spark, out, "persons").collect()) == bag(keep.collect())
    row = summary["persons"]
    assert row.rows_read == persons.count() == row.rows_written + row.rows_quarantined
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.where("table_name = 'persons'").count() == row.rows_quarantined
