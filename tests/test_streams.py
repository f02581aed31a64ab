"""Streaming jobs: restarts neither lose nor double-count rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from crashlens.functions.predicates import utc_date
from crashlens.operators.dedup import first_per_key_by
from crashlens.plans.reports import male_fatality_crashes
from crashlens.schema import PERSONS, UNITS
from crashlens.sources.tables import read_table
from crashlens.streaming import jobs as streams
from tests.conftest import bag


def staged_copy(spark, df, n_parts: int) -> str:
    """A folder to stream from, holding `df` split into files by load time."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    ordered = df.withColumn("_part", F.ntile(n_parts).over(Window.orderBy("LOAD_TS")))
    for i in range(1, n_parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"p{i}"))
    return folder


def add_files(src: str, dst: str, names):
    for n in names:
        for f in os.listdir(os.path.join(src, n)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, n, f), os.path.join(dst, f"{n}-{f}"))


def test_ingest_and_daily_totals_survive_a_restart(spark, sf_small):
    units = read_table(spark, sf_small, "units")
    src = staged_copy(spark, units, 3)
    live = tempfile.mkdtemp(prefix="stream-live-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    stream = lambda: spark.readStream.schema(UNITS.struct).option("maxFilesPerTrigger", 1).parquet(live)
    add_files(src, live, ["p1"])
    streams.ingest_units_stream(spark, stream(), f"{out}/ingest")
    streams.daily_casualties_stream(spark, stream(), f"{out}/daily")
    add_files(src, live, ["p2", "p3"])
    table = streams.ingest_units_stream(spark, stream(), f"{out}/ingest")
    daily = streams.daily_casualties_stream(spark, stream(), f"{out}/daily")
    accepted = units.where("CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL").withColumn("LOAD_DATE", utc_date("LOAD_TS"))
    assert bag(table.collect()) == bag(accepted.collect())
    want = units.groupBy(utc_date("LOAD_TS").alias("load_date")).agg(
        F.count(F.lit(1)).alias("unit_rows"),
        F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0)).cast("bigint").alias("injuries"),
        F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("bigint").alias("deaths"),
    )
    assert bag(daily.collect()) == bag(want.collect())


def test_first_versions_and_live_count_over_several_batches(spark, sf_small):
    persons = read_table(spark, sf_small, "persons")
    src = staged_copy(spark, persons, 3)
    live = tempfile.mkdtemp(prefix="stream-live-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    add_files(src, live, ["p1", "p2", "p3"])
    stream = lambda: spark.readStream.schema(PERSONS.struct).option("maxFilesPerTrigger", 1).parquet(live)
    firsts = streams.dedup_persons_stream(spark, stream(), f"{out}/firsts")
    count = streams.male_fatality_count_stream(spark, stream(), f"{out}/count")
    keys = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
    assert firsts.count() == persons.select(*keys).distinct().count()
    # Files arrive in load-time order, so the first version is the earliest one.
    rest = [c for c in PERSONS.names if c not in keys and c != "LOAD_TS"]
    earliest = first_per_key_by(persons, keys, [F.unix_micros("LOAD_TS")], order=rest)
    assert bag(firsts.collect()) == bag(earliest.collect())
    assert count.collect() == male_fatality_crashes(persons).collect()


def test_live_count_follows_amended_rows(spark):
    # Made-up persons; of a key's rows the one with the lowest type counts.
    key = "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, PRSN_TYPE_ID string, PRSN_INJRY_SEV_ID string, PRSN_GNDR_ID string"
    batches = [
        [(1, 1, 1, "DRIVER", "KILLED", "MALE"), (2, None, 1, "DRIVER", "KILLED", "MALE"), (3, 1, 1, "DRIVER", None, "MALE"), (4, 1, 1, None, "KILLED", "MALE")],
        [(1, 1, 1, "CYCLIST", "KILLED", "FEMALE"), (3, 1, 1, "PASSENGER", "KILLED", "MALE"), (4, 1, 1, None, "KILLED", "MALE")],
        [(1, 1, 1, "BYSTANDER", "KILLED", "MALE"), (2, None, 1, "CYCLIST", "KILLED", None), (5, 1, 1, "DRIVER", "KILLED", "MALE"), (6, 1, 1, "DRIVER", "KILLED", "MALE")],
    ]
    live, out = tempfile.mkdtemp(prefix="stream-live-"), tempfile.mkdtemp(prefix="stream-out-")
    counts = []
    for rows in batches:
        spark.createDataFrame(rows, key).coalesce(1).write.mode("append").parquet(live)
        persons = spark.readStream.schema(PERSONS.struct).parquet(live)
        counts.append(streams.male_fatality_count_stream(spark, persons, out).first()[0])
    assert counts == [3, 2, 4]


def test_live_count_moves_only_the_columns_it_needs(spark, sf_small):
    state = streams.killed_male_state(read_table(spark, sf_small, "persons"))
    plan = state._jdf.queryExecution().executedPlan().toString()
    assert "PRSN_GNDR_ID" in plan and "PRSN_ETHNICITY_ID" not in plan and "LOAD_TS" not in plan


def test_report_refresh_over_batches_and_restart_equals_batch_reports(spark, sf_small):
    from crashlens.plans.batch import all_report_rows
    from crashlens.plans.kept import KeptRows
    from crashlens.schema import spec

    names = ("persons", "units", "charges", "damages")
    tables = {n: read_table(spark, sf_small, n) for n in names}
    live = {n: tempfile.mkdtemp(prefix=f"stream-{n}-") for n in names}
    srcs = {n: staged_copy(spark, tables[n], 2) for n in names}
    out = tempfile.mkdtemp(prefix="stream-out-")

    def streams_now():
        return {
            n: spark.readStream.schema(spec(n).struct).option("maxFilesPerTrigger", 1).parquet(live[n])
            for n in names
        }

    for n in names:
        add_files(srcs[n], live[n], ["p1"])
    streams.report_refresh_streams(spark, streams_now(), out)
    for n in names:
        add_files(srcs[n], live[n], ["p2"])
    got = streams.report_refresh_streams(spark, streams_now(), out)
    want = all_report_rows(KeptRows(**tables)).select(
        F.col("report_id").alias("position"), "report_id", "rank", "group_key", "item", "value"
    )
    assert bag(got.collect()) == bag(want.collect())


def test_a_batch_about_one_crash_rewrites_only_its_range(spark, sf_small):
    persons = read_table(spark, sf_small, "persons")
    folder = tempfile.mkdtemp(prefix="kept-state-")
    state = streams._KeptState(spark, folder, "persons")

    def files(batch_id: int) -> dict[str, int]:
        top = f"{folder}/batch={batch_id}"
        parts = [n for n in os.listdir(top) if n.startswith("crash_range=")]
        return {n: sum(f.endswith(".parquet") for f in os.listdir(f"{top}/{n}")) for n in parts}

    before = state.update(0, persons).count()
    crash = persons.agg(F.max("CRASH_ID")).first()[0]
    after = state.update(1, persons.where(F.col("CRASH_ID") == crash)).count()
    assert before == after
    assert len(files(0)) > 1
    assert list(files(1)) == [f"crash_range={crash // streams.RANGE}"]
    assert sum(files(1).values()) <= streams.SPREAD


def test_kept_state_updated_per_batch_equals_one_pass(spark, odd):
    from crashlens.plans.kept import flag_person_rows
    from crashlens.streaming.jobs import _KeptState

    persons = read_table(spark, odd, "persons")
    state = _KeptState(spark, tempfile.mkdtemp(prefix="kept-state-"), "persons")
    day = utc_date("LOAD_TS")
    cuts = [F.lit(d).cast("date") for d in ("2021-06-01", "2022-01-01", "2022-07-01")]
    parts = [
        persons.where(day < cuts[0]),
        persons.where((day >= cuts[0]) & (day < cuts[1])),
        persons.where((day >= cuts[1]) & (day < cuts[2])),
        persons.where(day >= cuts[2]),
    ]
    current = None
    for batch_id, rows in enumerate(parts):
        current = state.update(batch_id, rows)
    # A replay of the last batch rewrites the same version.
    current = state.update(len(parts) - 1, parts[-1])
    assert bag(current.collect()) == bag(flag_person_rows(persons).collect())


def test_first_persons_and_units_are_moved_and_sorted_once(spark, sf_small):
    for name in ("persons", "units"):
        state = streams._KeptState(spark, tempfile.mkdtemp(prefix="kept-state-"), name)
        plan = state._begin(read_table(spark, sf_small, name))._jdf.queryExecution().executedPlan().toString()
        copies = 1  # the exchange of frequent keys' rows, whose copies are removed
        assert plan.count("Exchange rangepartitioning(crash_range") == 1 and plan.count("Exchange") == 1 + copies
        assert plan.count("Sort [crash_range") == 1


def test_large_batches_and_large_ranges_are_shared_by_tasks(spark):
    # Made-up charges of one crash, each of another person.
    charges = spark.range(20_000).select(
        F.lit(1).cast("long").alias("CRASH_ID"), F.lit(1).alias("UNIT_NBR"), F.col("id").cast("int").alias("PRSN_NBR"),
        F.sha2(F.col("id").cast("string"), 256).alias("CHARGE"), F.lit("").alias("CITATION_NBR"), F.lit(None).cast("timestamp").alias("LOAD_TS"),
    )
    batch = charges.coalesce(1).select(F.struct("*").alias("charges"), F.lit(None).cast("struct<n:int>").alias("notes"))
    out = tempfile.mkdtemp(prefix="ranges-")
    small = {"spark.sql.files.maxPartitionBytes": "100k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        tables = streams.written_batch(batch, f"{out}/batch")
        assert tables["charges"].rdd.getNumPartitions() > 4 and tables["notes"].count() == 0
        kept = streams._KeptState(spark, f"{out}/kept", "charges").update(0, tables["charges"])
        files = [f for f in os.listdir(f"{out}/kept/batch=0/crash_range=0") if f.endswith(".parquet")]
        assert len(files) > 4 and bag(kept.collect()) == bag(charges.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
