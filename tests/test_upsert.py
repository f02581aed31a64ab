"""Upserts: the result does not depend on batch boundaries or replays, and matches a one-shot pick."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from crashlens.functions.predicates import utc_date
from crashlens.plans.upsert import UpsertTable, latest_per_key
from crashlens.schema import UNITS
from crashlens.sources.tables import read_table
from tests.conftest import bag


def test_batches_replays_and_restarts_give_the_one_shot_answer(spark, sf_small):
    units = read_table(spark, sf_small, "units")
    want = bag(latest_per_key(units.where("CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL"), ["CRASH_ID", "UNIT_NBR"]).collect())
    target = UpsertTable(spark, tempfile.mkdtemp(prefix="upsert-"), UNITS)
    day = utc_date("LOAD_TS")
    early = units.where(day < F.lit("2022-01-01").cast("date"))
    late = units.where(day >= F.lit("2022-01-01").cast("date"))
    first = bag(target.merge(early).collect())
    # Replaying an already merged period changes nothing.
    assert bag(target.merge(early).collect()) == first
    # After a stop, the whole input again: only the unmerged days are folded in.
    assert bag(target.merge(units).collect()) == want
    assert bag(target.merge(late).collect()) == want
    assert target.merged_days().count() == units.select(day.alias("d")).distinct().count()


def test_days_in_parts_and_stops_lose_nothing(spark, sf_small):
    units = read_table(spark, sf_small, "units")
    want = bag(latest_per_key(units.where("CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL"), ["CRASH_ID", "UNIT_NBR"]).collect())
    folder = tempfile.mkdtemp(prefix="upsert-")
    morning = F.hour("LOAD_TS") < 12
    UpsertTable(spark, folder, UNITS).merge(units.where(~morning))
    # What merges leave behind that stopped after the snapshot, and while writing progress.
    units.limit(3).write.parquet(f"{folder}/snapshots/v=1")
    units.limit(0).select(F.lit(1).alias("x")).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/progress/v=1")
    again = UpsertTable(spark, folder, UNITS)
    assert again.last_version() == 0
    assert bag(again.merge(units.where(morning)).collect()) == want
