"""Streaming jobs over the crash tables.

Every job keeps its progress in a checkpoint folder under the output folder,
so a restart after a stop resumes where the last committed batch ended.  Sinks
are either Spark's file sink (exactly-once through its commit log) or
`foreachBatch` writers whose output for a batch depends only on the batch id
and the state, so a replayed batch rewrites the same thing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.predicates import equals, mentions, utc_date, utc_hour_start
from crashlens.operators.dedup import least_row_per_key, order_struct, without_frequent_copies
from crashlens.plans.batch import all_report_rows
from crashlens.operators.joins import split_by_keys
from crashlens.plans.kept import REPORT_PERSONS, REPORT_UNITS, FlaggedKeptRows, columns_to, flag_person_rows, flag_unit_rows, known_ethnicity
from crashlens.schema import CHARGES, DAMAGES, PERSON_KEY, PERSONS, UNITS, spec
from crashlens.sources.sink import delete_own_folder, list_children, output_path, path_exists, scratch_folder, write_table
from crashlens.sources.tables import Extract
from crashlens.streaming.sources import read_stream, run_to_end


#: Tasks that write one load date of a batch at most.
SPREAD = 4
#: Crash numbers in one range of a kept table.
RANGE = 100_000


def _folder(spark: SparkSession, job: str, root: str) -> str:
    return output_path(spark, "streams", job, Extract.source_tag(root))


# --------------------------------------------------------------------------
# Ingest units into a table partitioned by load date


def ingest_units_stream(spark: SparkSession, units: DataFrame, folder: str) -> DataFrame:
    """Append accepted units rows, with LOAD_DATE, to `folder/table`; rows with a
    NULL key go to `folder/quarantine`.  Both are file sinks, exactly once."""
    bad = F.col("CRASH_ID").isNull() | F.col("UNIT_NBR").isNull()
    dated = units.withColumn("LOAD_DATE", utc_date("LOAD_TS"))
    run_to_end(
        # Few files per day: a day's rows meet in SPREAD tasks at most.
        dated.where(~bad).repartition(F.col("LOAD_DATE"), F.pmod(F.xxhash64("CRASH_ID", "UNIT_NBR"), F.lit(SPREAD))).writeStream.format("parquet").partitionBy("LOAD_DATE")
        .option("path", f"{folder}/table").outputMode("append"),
        f"{folder}/checkpoints/table",
    )
    run_to_end(
        dated.where(bad).writeStream.format("parquet").option("path", f"{folder}/quarantine").outputMode("append"),
        f"{folder}/checkpoints/quarantine",
    )
    schema = T.StructType([*UNITS.struct.fields, T.StructField("LOAD_DATE", T.DateType())])
    return spark.read.schema(schema).parquet(f"{folder}/table")


def stream_ingest_units_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_units_stream(spark, read_stream(spark, root, "units"), _folder(spark, "ingest_units", root))


# --------------------------------------------------------------------------
# Daily unit totals and hourly charge counts


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, path)

    return write


def daily_casualties_stream(spark: SparkSession, units: DataFrame, folder: str) -> DataFrame:
    """Rows, injuries and deaths per UTC load date, over every row received.

    The running totals are Spark streaming state (one row per date, so small
    and bounded by the time span); after each batch the whole table of totals
    is rewritten, which a replayed batch repeats identically.
    """
    totals = units.groupBy(utc_date("LOAD_TS").alias("load_date")).agg(
        F.count(F.lit(1)).alias("unit_rows"),
        F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0)).cast("bigint").alias("injuries"),
        F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("bigint").alias("deaths"),
    )
    out = f"{folder}/table"
    run_to_end(totals.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out)),
               f"{folder}/checkpoint")
    return spark.read.parquet(out)


def stream_daily_casualties_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_casualties_stream(spark, read_stream(spark, root, "units"), _folder(spark, "daily_casualties", root))


def hourly_speed_charges_stream(spark: SparkSession, charges: DataFrame, folder: str) -> DataFrame:
    """All charges and speed-related charges per UTC clock hour of LOAD_TS."""
    counts = charges.groupBy(utc_hour_start("LOAD_TS").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("charge_rows"),
        F.count(F.when(mentions("CHARGE", "SPEED"), 1)).alias("speed_rows"),
    )
    out = f"{folder}/table"
    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out)),
               f"{folder}/checkpoint")
    return spark.read.parquet(out)


def stream_hourly_speed_charges_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_speed_charges_stream(
        spark, read_stream(spark, root, "charges"), _folder(spark, "hourly_speed_charges", root)
    )


# --------------------------------------------------------------------------
# First version of every person


def dedup_persons_stream(spark: SparkSession, persons: DataFrame, folder: str) -> DataFrame:
    """Write each person key once, as first received, to `folder/table`.

    Spark streaming state keeps, per key, the least row by (LOAD_TS, then the
    other columns) and the first and last micro-batch times the key was seen
    (`current_timestamp()` is fixed for a batch and kept on replay).  In update
    mode a batch yields the keys it touched; those first seen in this batch are
    new, and their least row in this batch is the version written.  Later rows
    of a key never rewrite it.  Each batch writes `table/batch_id=<id>`,
    replacing what a replay of the batch wrote, so rows are written once.
    """
    order = ["LOAD_TS"] + [c for c in PERSONS.names if c not in PERSON_KEY and c != "LOAD_TS"]
    stamped = persons.withColumn("_seen", F.current_timestamp())
    state = stamped.groupBy(*PERSON_KEY).agg(
        F.min(order_struct(order, [])).alias("_first"),
        F.min("_seen").alias("_first_seen"),
        F.max("_seen").alias("_last_seen"),
    )
    table = f"{folder}/table"
    times = f"{folder}/batch_times"
    columns = {c: F.col(f"_first._v{i}").alias(c) for i, c in enumerate(order)}

    def write(batch: DataFrame, batch_id: int) -> None:
        # Every key a batch touches carries that batch's time as last seen.
        this_time = batch.agg(F.max("_last_seen")).first()[0]
        if this_time is None:
            return
        new = batch.where(F.col("_first_seen") == F.col("_last_seen"))
        rows = new.select(*[F.col(c) if c in PERSON_KEY else columns[c] for c in PERSONS.names])
        # Batch times have millisecond resolution: keys already written by an
        # earlier batch with the same time are not new.
        if path_exists(spark, times):
            twins = [
                r.batch_id
                for r in spark.read.parquet(times)
                .where((F.col("batch_time") == F.lit(this_time)) & (F.col("batch_id") < batch_id))
                .select("batch_id").collect()
            ]
            if twins:
                earlier = spark.read.schema(PERSONS.struct).parquet(*[f"{table}/batch_id={b}" for b in twins])
                same_key = [F.col(f"r.{k}").eqNullSafe(F.col(f"e.{k}")) for k in PERSON_KEY]
                rows = rows.alias("r").join(earlier.alias("e"), same_key, "left_anti")
        write_table(rows, f"{table}/batch_id={batch_id}")
        spark.createDataFrame([(batch_id, this_time)], "batch_id bigint, batch_time timestamp").write.mode(
            "overwrite"
        ).parquet(f"{times}/batch={batch_id}")

    run_to_end(state.writeStream.outputMode("update").foreachBatch(write), f"{folder}/checkpoint")
    if not path_exists(spark, table):
        return spark.createDataFrame([], PERSONS.struct)
    return spark.read.schema(PERSONS.struct).parquet(table).select(*PERSONS.names)


def stream_dedup_persons_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup_persons_stream(spark, read_stream(spark, root, "persons"), _folder(spark, "dedup_persons", root))


# --------------------------------------------------------------------------
# Killed-male crash count kept current


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers in the names of sub-folders that begin with `prefix`, in order."""
    return sorted(int(n.removeprefix(prefix)) for n in list_children(spark, folder) if n.startswith(prefix))


def _latest_version_before(spark: SparkSession, folder: str, batch_id: int) -> str | None:
    earlier = [v for v in _numbers(spark, folder, "batch=") if v < batch_id]
    return f"{folder}/batch={earlier[-1]}" if earlier else None


#: What decides which row of a person is kept, up to the last column that the count needs (see `columns_to`).
KILLED_MALE_ORDER = [c for c in columns_to(PERSONS, "PRSN_GNDR_ID") if c not in PERSON_KEY]


def killed_male_state(persons: DataFrame) -> DataFrame:
    """Per person key, the first columns of its least row, and whether any of its rows is a killed male."""
    killed_male = F.coalesce(equals("PRSN_INJRY_SEV_ID", "KILLED") & equals("PRSN_GNDR_ID", "MALE"), F.lit(False))
    return persons.groupBy(*PERSON_KEY).agg(F.min(order_struct(KILLED_MALE_ORDER, [])).alias("_kept"), F.max(killed_male).alias("_any"))


def male_fatality_count_stream(spark: SparkSession, persons: DataFrame, folder: str) -> DataFrame:
    """Count of crashes with a killed male among kept persons, after every batch.

    The least row of every person key is Spark streaming state (a grouped
    minimum over the ordering struct), so an amended row replaces the kept one
    only when it sorts lower.  In update mode each batch yields just the keys it
    touched, with their kept row.  A small versioned table holds the keys whose
    kept row is a killed male.  Only keys with a killed male among all their rows
    can be in it or enter it, so of the touched keys these alone are merged with
    the previous version.  Each batch writes the next version
    (`killed_males/batch=N`, so a replayed batch rewrites the same version) and
    the one-row count of their crashes.  Of the versions a run writes, the last
    two stay.
    """
    written: list[int] = []
    gender_i = KILLED_MALE_ORDER.index("PRSN_GNDR_ID")
    injury_i = KILLED_MALE_ORDER.index("PRSN_INJRY_SEV_ID")
    flags = f"{folder}/killed_males"
    out = f"{folder}/table"
    key_schema = "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int"

    def write(batch: DataFrame, batch_id: int) -> None:
        killed_male = equals(f"_kept._v{injury_i}", "KILLED") & equals(f"_kept._v{gender_i}", "MALE")
        touched = batch.where("_any").select(*PERSON_KEY, F.coalesce(killed_male, F.lit(False)).alias("_km"), F.lit(True).alias("_new"))
        previous = _latest_version_before(spark, flags, batch_id)
        before = spark.read.schema(key_schema).parquet(previous) if previous else spark.createDataFrame([], key_schema)
        both = before.select("*", F.lit(True).alias("_km"), F.lit(False).alias("_new")).unionByName(touched)
        now = both.groupBy(*PERSON_KEY).agg(F.max_by("_km", "_new").alias("_km"))
        write_table(now.where("_km").select(*PERSON_KEY), f"{flags}/batch={batch_id}")
        current = spark.read.schema(key_schema).parquet(f"{flags}/batch={batch_id}")
        count = current.select("CRASH_ID").distinct().agg(F.count(F.lit(1)).alias("crash_count"))
        write_table(count.coalesce(1), out)
        written.append(batch_id)
        if len(written) > 2:
            delete_own_folder(spark, f"{flags}/batch={written.pop(0)}")

    run_to_end(killed_male_state(persons).writeStream.outputMode("update").foreachBatch(write), f"{folder}/checkpoint")
    return spark.read.parquet(out)


def stream_male_fatality_count_job(spark: SparkSession, root: str) -> DataFrame:
    return male_fatality_count_stream(
        spark, read_stream(spark, root, "persons"), _folder(spark, "male_fatality_count", root)
    )


# --------------------------------------------------------------------------
# All eight reports kept current


#: The tables that the reports read, each with the columns that decide about them.
REFRESH_TABLES = {
    "persons": REPORT_PERSONS, "units": REPORT_UNITS, "charges": columns_to(CHARGES, "CHARGE"), "damages": columns_to(DAMAGES, "DAMAGED_PROPERTY"),
}


def _crash_range() -> Column:
    return F.coalesce(F.floor(F.col("CRASH_ID") / RANGE), F.lit(-1)).cast("long")


class _RangedState:
    """A table with one row or more per key in ranges of CRASH_ID, each versioned by batch id.

    A batch rewrites only the ranges it touched.  In these it recomputes only
    the keys it touched, from their earlier rows and the new rows.  New
    versions are written at `batch=<id>/crash_range=<n>` (a replay rewrites the
    same ones), and versions this process wrote that no replay can need any
    more are deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.schema = schema
        self.versions = self._listed()
        self.written: dict[int, list[int]] = {}

    def _listed(self) -> dict[int, list[int]]:
        """The batches that wrote each range."""
        versions: dict[int, list[int]] = {}
        for batch in _numbers(self.spark, self.folder, "batch="):
            for part in _numbers(self.spark, f"{self.folder}/batch={batch}", "crash_range="):
                versions.setdefault(part, []).append(batch)
        return versions

    def _path(self, part: int, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}/crash_range={part}"

    def _read(self, newest: dict[int, int]) -> DataFrame | None:
        paths = [self._path(part, batch) for part, batch in newest.items()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else None

    def _rebuild(self, earlier: DataFrame | None, rows: DataFrame) -> DataFrame:
        """The table's rows for the touched keys from their earlier rows and the new rows."""
        raise NotImplementedError

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        """`rows` with their `crash_range`, moved so that few tasks write each range.

        Small ranges share a task; one that holds much of the table, as the
        placeholder crash's does, is split by size.
        """
        return rows.withColumn("crash_range", _crash_range()).hint("rebalance", "crash_range")

    def _begin(self, rows: DataFrame) -> DataFrame:
        """What `_in_ranges` gives for new rows in ranges that have no earlier rows."""
        return self._in_ranges(self._rebuild(None, rows))

    def update(self, batch_id: int, rows: DataFrame) -> DataFrame | None:
        """Merge a batch's rows; returns the whole table, or None while it has no rows."""
        newest = {
            part: max(b for b in batches if b < batch_id) for part, batches in self.versions.items() if min(batches) < batch_id
        }
        touched = [r[0] for r in rows.select(_crash_range()).distinct().collect()]
        if not touched:
            return self._read(newest)
        before = self._read({part: newest[part] for part in touched if part in newest})
        if before is None:
            nxt = self._begin(rows)
        else:
            old_touched, untouched = split_by_keys(before, rows, self.keys, null_safe=True)
            nxt = self._in_ranges(untouched.unionByName(self._rebuild(old_touched, rows)))
        write_table(nxt, f"{self.folder}/batch={batch_id}", ["crash_range"])
        for part in touched:
            newest[part] = batch_id
            self.versions[part] = sorted({*self.versions.get(part, []), batch_id})
            self.written[part] = sorted({*self.written.get(part, []), batch_id})
            # Keep this version and the one it was built from (a replay of this
            # batch reads that one); older versions written here are not needed.
            for old in self.written[part][:-2]:
                delete_own_folder(self.spark, self._path(part, old))
                self.versions[part].remove(old)
            self.written[part] = self.written[part][-2:]
        return self._read(newest)


    def changed(self, batch_id: int) -> DataFrame | None:
        """The ranges that a batch touched, as it left them; None if it touched none."""
        return self._read({part: batch_id for part, batches in self.versions.items() if batch_id in batches})


class _KeptState(_RangedState):
    """Kept rows of one crash table, with its first columns or all of them (see `columns_to`)."""

    def __init__(self, spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None):
        self.name = name
        self.names = list(columns or spec(name).names)
        super().__init__(spark, folder, spec(name).key, _empty_kept(spark, name, self.names).schema)

    def _rebuild(self, earlier: DataFrame | None, rows: DataFrame) -> DataFrame:
        """Kept rows of the touched keys from their earlier kept rows and the new rows."""
        rows = rows.select(*self.names)
        if self.name in ("persons", "units"):
            rows = without_frequent_copies(rows, self.keys)
        if self.name == "persons":
            new = rows.select(*self.names, F.when(known_ethnicity(), F.col("PRSN_ETHNICITY_ID")).alias("_eth_in"))
            if earlier is not None:
                new = earlier.select(*self.names, F.col("_eth").alias("_eth_in")).unionByName(new)
            return flag_person_rows(new, eth_candidate=F.col("_eth_in"))
        both = rows if earlier is None else earlier.select(*self.names).unionByName(rows)
        if self.name == "units":
            return flag_unit_rows(both)
        return least_row_per_key(both, self.keys)

    def _begin(self, rows: DataFrame) -> DataFrame:
        """Persons and units are moved once: a task that has all rows of the keys in a part of a range can write it too."""
        if self.name not in ("persons", "units"):
            return super()._begin(rows)
        new = without_frequent_copies(rows.select(*self.names), self.keys).withColumn("crash_range", _crash_range())
        flag = flag_person_rows if self.name == "persons" else flag_unit_rows
        return flag(new.repartitionByRange("crash_range", *self.keys), groups=["crash_range"])


def _empty_kept(spark: SparkSession, name: str, columns: Sequence[str]) -> DataFrame:
    empty = spark.createDataFrame([], spec(name).struct).select(*columns)
    if name == "persons":
        return flag_person_rows(empty)
    if name == "units":
        return flag_unit_rows(empty)
    return empty


def written_batch(batch: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write a batch of merged table streams to `path`; return each table's rows, read from there.

    A table's readers open its own columns only and share large files, whereas
    a batch held in memory keeps whole rows of all tables in the input's partitions.
    """
    batch.write.parquet(path)
    saved = batch.sparkSession.read.schema(batch.schema).parquet(path)
    return {name: saved.where(F.col(name).isNotNull()).select(f"{name}.*") for name in batch.columns}


def report_refresh_streams(spark: SparkSession, streams: dict[str, DataFrame], folder: str) -> DataFrame:
    """Keep the eight reports current while the four crash tables arrive as streams.

    The table streams are merged into one (each row wrapped in a struct column
    named after its table, the others NULL), so a micro-batch covers arrivals
    of all tables.  Per batch, each table's kept rows are updated for the keys
    the batch touched only (see `_KeptState`), and the eight reports are
    recomputed from the kept rows and written to `folder/reports`.
    """
    reports_path = f"{folder}/reports"
    structs = {n: T.StructType([f for f in spec(n).struct if f.name in columns]) for n, columns in REFRESH_TABLES.items()}
    states = {n: _KeptState(spark, f"{folder}/kept/{n}", n, columns) for n, columns in REFRESH_TABLES.items()}

    def publish_reports(kept_tables: dict[str, DataFrame]) -> None:
        kept = FlaggedKeptRows(*(kept_tables[n] for n in REFRESH_TABLES))
        rows = all_report_rows(kept).select(
            F.col("report_id").alias("position"), "report_id", "rank", "group_key", "item", "value"
        )
        write_table(rows, reports_path)

    def envelope(name: str) -> DataFrame:
        cols = [
            (F.struct(*structs[n].names) if n == name else F.lit(None).cast(structs[n])).alias(n)
            for n in REFRESH_TABLES
        ]
        return streams[name].select(*cols)

    merged = reduce(DataFrame.unionByName, [envelope(n) for n in REFRESH_TABLES])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        kept_tables = {}
        scratch = scratch_folder(spark, "report-refresh")
        for name, rows in written_batch(batch, scratch).items():  # each table reads its rows several times
            current = states[name].update(batch_id, rows)
            kept_tables[name] = current if current is not None else _empty_kept(spark, name, REFRESH_TABLES[name])
        delete_own_folder(spark, scratch)
        publish_reports(kept_tables)

    run_to_end(merged.writeStream.foreachBatch(refresh), f"{folder}/checkpoint")
    if not path_exists(spark, reports_path):  # no batch at all: publish the reports of empty tables
        publish_reports({n: _empty_kept(spark, n, columns) for n, columns in REFRESH_TABLES.items()})
    return spark.read.parquet(reports_path)


def stream_report_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    streams = {n: read_stream(spark, root, n) for n in REFRESH_TABLES}
    return report_refresh_streams(spark, streams, _folder(spark, "report_refresh", root))


# --------------------------------------------------------------------------
# Crashes with a killed person and a speeding charge


class _PersonFacts(_RangedState):
    """Per person, when they were first on record as killed and as charged with speeding; null if never."""

    SCHEMA = T.StructType([*[f for f in PERSONS.struct if f.name in PERSON_KEY],
                           T.StructField("killed_at", T.TimestampType()), T.StructField("speeding_at", T.TimestampType())])

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, PERSON_KEY, self.SCHEMA)

    def _rebuild(self, earlier: DataFrame | None, rows: DataFrame) -> DataFrame:
        both = rows if earlier is None else earlier.unionByName(rows)
        return both.groupBy(*PERSON_KEY).agg(F.min("killed_at").alias("killed_at"), F.min("speeding_at").alias("speeding_at"))


def fatal_speeding_cases(facts: DataFrame) -> DataFrame:
    """Crashes with both facts on record: CRASH_ID, killed_count, speeding_count, known_at."""
    crashes = facts.groupBy("CRASH_ID").agg(
        F.count("killed_at").alias("killed_count"), F.count("speeding_at").alias("speeding_count"),
        F.min("killed_at").alias("killed_at"), F.min("speeding_at").alias("speeding_at"),
    )
    return crashes.where("killed_count > 0 AND speeding_count > 0").select(
        "CRASH_ID", "killed_count", "speeding_count", F.greatest("killed_at", "speeding_at").alias("known_at")
    )


def fatal_speeding_cases_stream(spark: SparkSession, persons: DataFrame, charges: DataFrame, folder: str) -> DataFrame:
    """Keep a table of crashes with a killed person and a speeding charge, in whatever order the records arrive.

    Only rows that state one of the facts leave the scan.  Each batch updates
    the facts of the persons it names and replaces the cases in the ranges of
    crashes it touched.  Facts are never withdrawn, so a case once written stays
    and only grows; repeated rows and replayed batches change nothing.
    """
    facts = _PersonFacts(spark, f"{folder}/facts")
    table = f"{folder}/table"
    never = F.lit(None).cast("timestamp")
    killed = persons.where(equals("PRSN_INJRY_SEV_ID", "KILLED")).select(*PERSON_KEY, F.col("LOAD_TS").alias("killed_at"), never.alias("speeding_at"))
    speeding = charges.where(mentions("CHARGE", "SPEED")).select(*PERSON_KEY, never.alias("killed_at"), F.col("LOAD_TS").alias("speeding_at"))

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read for its ranges, its keys and its facts
        facts.update(batch_id, batch)
        batch.unpersist()
        touched = facts.changed(batch_id)
        if touched is not None:
            cases = fatal_speeding_cases(touched).withColumn("crash_range", _crash_range())
            cases.repartition("crash_range").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("crash_range").parquet(table)

    run_to_end(killed.unionByName(speeding).writeStream.foreachBatch(record), f"{folder}/checkpoint")
    schema = fatal_speeding_cases(spark.createDataFrame([], facts.schema)).schema
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.names)


def stream_fatal_speeding_cases_job(spark: SparkSession, root: str) -> DataFrame:
    return fatal_speeding_cases_stream(
        spark, read_stream(spark, root, "persons"), read_stream(spark, root, "charges"), _folder(spark, "fatal_speeding_cases", root)
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)

STREAM_INGEST_UNITS_SQL = (
    "SELECT *, CAST(timezone('UTC', LOAD_TS) AS DATE) AS LOAD_DATE FROM units "
    "WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL"
)
STREAM_DAILY_CASUALTIES_SQL = (
    "SELECT CAST(timezone('UTC', LOAD_TS) AS DATE) AS load_date, count(*) AS unit_rows, "
    "coalesce(sum(TOT_INJRY_CNT), 0)::BIGINT AS injuries, coalesce(sum(DEATH_CNT), 0)::BIGINT AS deaths "
    "FROM units GROUP BY 1"
)
STREAM_HOURLY_SPEED_CHARGES_SQL = (
    "SELECT timezone('UTC', date_trunc('hour', timezone('UTC', LOAD_TS))) AS hour_start, count(*) AS charge_rows, "
    "count(*) FILTER (WHERE contains(CHARGE, 'SPEED')) AS speed_rows FROM charges GROUP BY 1"
)
_FIRST_ORDER = ", ".join(
    ["LOAD_TS ASC NULLS LAST"]
    + [f"{c} ASC NULLS LAST" for c in PERSONS.names if c not in PERSON_KEY and c != "LOAD_TS"]
)
STREAM_DEDUP_PERSONS_SQL = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR "
    f"ORDER BY {_FIRST_ORDER}) AS _rn FROM persons) WHERE _rn = 1"
)
STREAM_FATAL_SPEEDING_CASES_SQL = (
    "WITH k AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, min(LOAD_TS) AS t FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY ALL), "
    "s AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, min(LOAD_TS) AS t FROM charges WHERE contains(CHARGE, 'SPEED') GROUP BY ALL) "
    "SELECT CRASH_ID, killed_count, speeding_count, greatest(k.t, s.t) AS known_at "
    "FROM (SELECT CRASH_ID, count(*) AS killed_count, min(t) AS t FROM k GROUP BY ALL) k "
    "JOIN (SELECT CRASH_ID, count(*) AS speeding_count, min(t) AS t FROM s GROUP BY ALL) s USING (CRASH_ID)"
)
