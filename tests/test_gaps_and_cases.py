"""Gaps filled from other records, collisions of two, the reports without one crash, and cases found in streams."""

from __future__ import annotations

import re
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from crashlens.plans import batch, influence, vehicles
from crashlens.plans.kept import KeptRows, WithoutCrash
from crashlens.schema import CHARGES, PERSONS
from crashlens.sources.tables import read_table
from crashlens.streaming import jobs as streams
from tests.conftest import assert_same_rows, bag
from tests.test_streams import add_files, staged_copy


def test_completed_units_equal_plain_python_and_have_no_more_to_fill(spark, odd):
    folder = tempfile.mkdtemp(prefix="completed-")
    filled = vehicles.fill_vehicle_gaps(spark, odd, folder).collect()
    assert filled
    rows = [r.asDict() for r in read_table(spark, odd, "units").collect()]

    def gap(column, value):
        return value is None or (column != "VEH_MOD_YEAR" and value in ("NA", "NOT REPORTED", "UNKNOWN"))

    known = defaultdict(set)
    is_vin = re.compile("[0-9A-HJ-NPR-Z]{17}").fullmatch
    for row in rows:
        for c in vehicles.LASTING:
            if is_vin(row["VIN"] or "") and not gap(c, row[c]):
                known[row["VIN"], c].add(row[c])
    count = Counter()
    for row in rows:
        for c in vehicles.LASTING:
            values = known.get((row["VIN"], c), ())
            if gap(c, row[c]) and len(values) == 1:
                row[c] = next(iter(values))
                count[row["VIN"], c, str(row[c])] += 1
    assert {(r.VIN, r.column_name, r.value): r.row_count for r in filled} == count
    assert bag(read_table(spark, folder, "units").collect()) == bag(r.values() for r in rows)
    assert vehicles.fill_vehicle_gaps(spark, folder, tempfile.mkdtemp(prefix="completed-")).collect() == []


def test_collisions_look_the_same_from_both_sides(spark, odd):
    rows = vehicles.collision_partner_casualties(read_table(spark, odd, "units")).collect()
    seen = {(r.body_style, r.other_body_style): (r.unit_count, r.casualties, r.other_casualties) for r in rows}
    assert rows and all(seen[b, a] == (n, theirs, ours) for (a, b), (n, ours, theirs) in seen.items())


def test_leaving_a_crash_out_late_equals_leaving_it_out_first(spark, odd):
    tables = {n: read_table(spark, odd, n) for n in ("persons", "units", "charges", "damages")}
    sizes = Counter(r[0] for r in tables["persons"].select("CRASH_ID").collect())
    crash = influence.largest_crash(tables["persons"])
    assert crash == min(sizes, key=lambda c: (-sizes[c], c))
    first = KeptRows(**{n: df.where(F.col("CRASH_ID") != crash) for n, df in tables.items()})
    got = batch.all_report_rows(WithoutCrash(KeptRows(**tables), crash))
    assert bag(got.collect()) == bag(batch.all_report_rows(first).collect())


def test_cases_appear_once_both_facts_are_known_and_survive_a_restart(spark, odd):
    live = {n: tempfile.mkdtemp(prefix=f"stream-{n}-") for n in ("persons", "charges")}
    parts = {n: staged_copy(spark, read_table(spark, odd, n), 2) for n in live}
    out = tempfile.mkdtemp(prefix="stream-out-")

    def run():
        persons, charges = (
            spark.readStream.schema(t.struct).option("maxFilesPerTrigger", 1).parquet(live[t.name]) for t in (PERSONS, CHARGES)
        )
        return streams.fatal_speeding_cases_stream(spark, persons, charges, out)

    add_files(parts["charges"], live["charges"], ["p2"])  # the later charges come first
    assert run().collect() == []
    add_files(parts["persons"], live["persons"], ["p1"])
    some = {r.CRASH_ID for r in run().collect()}
    add_files(parts["charges"], live["charges"], ["p1"])
    add_files(parts["persons"], live["persons"], ["p2"])
    got = run()
    assert some and some < {r.CRASH_ID for r in got.collect()}
    assert_same_rows(got, streams.STREAM_FATAL_SPEEDING_CASES_SQL, odd)
    for name in live:  # every row once more
        for part in ("p1", "p2"):
            add_files(staged_copy(spark, read_table(spark, odd, name), 2), live[name], [part])
    assert_same_rows(run(), streams.STREAM_FATAL_SPEEDING_CASES_SQL, odd)


def test_empty_tables(spark, odd):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in ("persons", "units", "charges", "damages"):
        read_table(spark, odd, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    for job in (vehicles.fill_vehicle_gaps_job, vehicles.collision_partner_casualties_job,
                influence.reports_without_largest_crash_job, streams.stream_fatal_speeding_cases_job):
        assert job(spark, folder).collect() == []
