"""Keep a current table in which every key holds its latest version.

Rows arrive in batches by UTC load day.  A merge keeps, per key, the row with
the greatest LOAD_TS, ties going to the least row by the other columns; that
rule is associative and idempotent, so the result does not depend on how rows
are split into batches, on their order, or on a batch being merged twice.

Layout under the target folder:

* `snapshots/v=N/`: the merged table after merge N.
* `quarantine/v=N/`: rows of merge N with a NULL key column.
* `progress/v=N/`: one row per load day seen so far with the merge that first
  held it.  It is written last and marks merge N as complete.

`merge` folds all arriving rows into the latest snapshot in one pass, also rows
of days that were merged before: a day can arrive in parts, and merging a row
twice changes nothing.  Only keys present in the new rows are re-decided; the
rest of the snapshot is carried over.  Nothing complete is ever overwritten, so
after a stop at any point the next merge starts from the last complete one.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.predicates import utc_date
from crashlens.operators.dedup import first_per_key_by
from crashlens.operators.joins import split_by_keys
from crashlens.schema import PERSONS, UNITS, TableSpec
from crashlens.sources.sink import list_children, output_path, path_exists
from crashlens.sources.tables import Extract

PROGRESS = "batch_date date, version int"


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row with the greatest LOAD_TS (NULL last), then the least row."""
    rest = [c for c in df.columns if c not in keys and c != "LOAD_TS"]
    return first_per_key_by(df, keys, [-F.unix_micros("LOAD_TS")], order=rest)


class UpsertTable:
    """A keyed table kept current by merging daily batches."""

    def __init__(self, spark: SparkSession, folder: str, table: TableSpec):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.table = table
        self.keys = list(table.key)

    def _path(self, *parts: str) -> str:
        return os.path.join(self.folder, *parts)

    def last_version(self) -> int | None:
        """The number of the last complete merge."""
        names = list_children(self.spark, self._path("progress"))
        done = [int(n[2:]) for n in names if n.startswith("v=") and path_exists(self.spark, self._path("progress", n, "_SUCCESS"))]
        return max(done, default=None)

    def merged_days(self) -> DataFrame:
        """batch_date, version of every day merged so far (one row per day)."""
        last = self.last_version()
        if last is None:
            return self.spark.createDataFrame([], PROGRESS)
        return self.spark.read.schema(PROGRESS).parquet(self._path("progress", f"v={last}"))

    def current(self) -> DataFrame:
        """The target table as of the last complete merge."""
        last = self.last_version()
        if last is None:
            return self.spark.createDataFrame([], self.table.struct)
        return self.spark.read.schema(self.table.struct).parquet(self._path("snapshots", f"v={last}"))

    def merge(self, rows: DataFrame) -> DataFrame:
        """Merge `rows` into the table; return the current table."""
        last = self.last_version()
        version = 0 if last is None else last + 1
        rows = rows.select(*self.table.names)
        bad = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in self.keys])
        rows.where(bad).write.mode("overwrite").parquet(self._path("quarantine", f"v={version}"))
        fresh = rows.where(~bad)
        if last is None:
            merged = latest_per_key(fresh, self.keys)
        else:
            # Only keys present in the new rows can change.
            touched, untouched = split_by_keys(self.current(), fresh, self.keys)
            merged = untouched.unionByName(latest_per_key(touched.unionByName(fresh), self.keys))
        merged.write.mode("overwrite").parquet(self._path("snapshots", f"v={version}"))
        days = rows.select(utc_date("LOAD_TS").alias("batch_date"), F.lit(version).alias("version")).distinct()
        days = self.merged_days().unionByName(days).groupBy("batch_date").agg(F.min("version").alias("version"))
        days.write.mode("overwrite").parquet(self._path("progress", f"v={version}"))
        return self.current()


def upsert_latest(spark: SparkSession, rows: DataFrame, table: TableSpec, folder: str) -> DataFrame:
    """Merge `rows` as daily batches into the table at `folder`; return the current table."""
    return UpsertTable(spark, folder, table).merge(rows)


def upsert_latest_units_job(spark: SparkSession, root: str) -> DataFrame:
    folder = output_path(spark, "upsert", "units", Extract.source_tag(root))
    return upsert_latest(spark, Extract(spark, root).units, UNITS, folder)


def upsert_latest_persons_job(spark: SparkSession, root: str) -> DataFrame:
    folder = output_path(spark, "upsert", "persons", Extract.source_tag(root))
    return upsert_latest(spark, Extract(spark, root).persons, PERSONS, folder)


def _latest_sql(table: TableSpec) -> str:
    keys = list(table.key)
    rest = [c for c in table.names if c not in keys and c != "LOAD_TS"]
    order = ", ".join(["LOAD_TS DESC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in rest])
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) "
        f"AS _rn FROM {table.name} WHERE {not_null}) WHERE _rn = 1"
    )


UPSERT_LATEST_UNITS_SQL = _latest_sql(UNITS)
UPSERT_LATEST_PERSONS_SQL = _latest_sql(PERSONS)
