"""What was known when: versions of units, restated death counts, and the time of each crash.

Records are amended and resubmitted for months.  At any moment a key is
described by its latest row so far; of rows that arrive at once, the least one
counts.  `described` gives these rows in order of time, and the jobs here look
for changes between them, so no snapshot of a past month is ever built.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.predicates import equals, utc_date
from crashlens.operators.dedup import least_row_per_key
from crashlens.plans import sql_text as q
from crashlens.plans.kept import KeptRows
from crashlens.schema import PERSON_KEY, UNIT_KEY, UNITS
from crashlens.sources.sink import publish
from crashlens.sources.tables import Extract

STAMPED = ("persons", "units", "charges", "damages")
HOURS = 7 * 24


def described(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that describe each key from their LOAD_TS on: the least of those that arrive at once.

    Copies are dropped before the shuffle, so a key with very many of them stays cheap.
    """
    return least_row_per_key(df, [*keys, "LOAD_TS"])


def in_time(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("LOAD_TS")


def unit_history(units: DataFrame) -> DataFrame:
    """Every version of each unit with the span of time in which it was current.

    A version starts when any column but LOAD_TS changes.  Rows without a full
    unit key are left out, as in the table of current units.
    """
    columns = [c for c in UNITS.names if c != "LOAD_TS"]
    known = units.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())
    state = F.struct(*[c for c in columns if c not in UNIT_KEY])
    rows = described(known, UNIT_KEY).withColumn("_before", F.lag(state).over(in_time(UNIT_KEY)))
    starts = rows.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    return starts.select(
        *columns,
        F.row_number().over(in_time(UNIT_KEY)).alias("version"),
        F.col("LOAD_TS").alias("valid_from"),
        F.lead("LOAD_TS").over(in_time(UNIT_KEY)).alias("valid_to"),
    )


def first_records(tables: dict[str, DataFrame]) -> DataFrame:
    """CRASH_ID and first_load, its earliest LOAD_TS over persons, units, charges and damages."""
    stamps = reduce(DataFrame.unionByName, [tables[name].select("CRASH_ID", "LOAD_TS") for name in STAMPED])
    return stamps.groupBy("CRASH_ID").agg(F.min("LOAD_TS").alias("first_load"))


def _month(time: str) -> Column:
    return F.trunc(utc_date(time), "month")


def killed_count_restatements(tables: dict[str, DataFrame]) -> DataFrame:
    """Per crash month and later month: persons known as killed at its end, where that number changed.

    Each person adds 1 when a row first describes them as killed and takes it
    away again when an amendment says otherwise.
    """
    killed = F.coalesce(equals("PRSN_INJRY_SEV_ID", "KILLED"), F.lit(False)).cast("int")
    rows = described(tables["persons"], PERSON_KEY).select(*PERSON_KEY, "LOAD_TS", killed.alias("killed"))
    turn = F.col("killed") - F.lag("killed", 1, 0).over(in_time(PERSON_KEY))
    turns = rows.select("CRASH_ID", _month("LOAD_TS").alias("known_month"), turn.alias("turn")).where("turn <> 0")
    # One row per crash and month goes into the join, however many persons a crash has.
    per_crash = turns.groupBy("CRASH_ID", "known_month").agg(F.sum("turn").alias("turn"))
    dated = per_crash.join(first_records(tables), "CRASH_ID")
    changes = dated.groupBy(_month("first_load").alias("crash_month"), "known_month").agg(F.sum("turn").alias("change"))
    so_far = Window.partitionBy("crash_month").orderBy("known_month")
    return changes.where("change <> 0").select(
        "crash_month", "known_month", F.sum("change").over(so_far).alias("killed_count"), "change"
    )


def crash_severity_by_hour(tables: dict[str, DataFrame]) -> DataFrame:
    """Killed and injured persons, and crashes with any, by UTC weekday (1 Monday) and hour of the crash's first record.

    All 168 hours of the week are listed.
    """
    killed, injured = equals("PRSN_INJRY_SEV_ID", "KILLED"), F.col("TOT_INJRY_CNT") > 0
    per_crash = KeptRows(persons=tables["persons"]).persons().groupBy("CRASH_ID").agg(
        F.count_if(killed).alias("killed"), F.count_if(injured).alias("injured")
    )
    severe = per_crash.where("killed + injured > 0").withColumn("severe", F.lit(1)).join(first_records(tables), "CRASH_ID")
    hours = F.floor(F.unix_micros("first_load") / 3_600_000_000) + 3 * 24  # the first day of 1970 was a Thursday
    sums = severe.groupBy(F.pmod(hours, F.lit(HOURS)).alias("id")).agg(*[F.sum(c).alias(c) for c in ("killed", "injured", "severe")])
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return tables["persons"].sparkSession.range(HOURS).join(sums, "id", "left").select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour"),
        number("killed").alias("killed_count"),
        number("injured").alias("injured_count"),
        number("severe").alias("severe_crashes"),
    )


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    x = Extract(spark, root)
    return {name: x.table(name) for name in STAMPED}


def unit_history_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(unit_history(Extract(spark, root).units), "unit_history", source=Extract.source_tag(root))


def killed_count_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    return killed_count_restatements(_tables(spark, root))


def crash_severity_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return crash_severity_by_hour(_tables(spark, root))


# Reference SQL (DuckDB, tables registered as views under their names)

_FIRST_SQL = (
    "(SELECT CRASH_ID, min(LOAD_TS) AS first_load FROM ("
    + " UNION ALL ".join(f"SELECT CRASH_ID, LOAD_TS FROM {t}" for t in STAMPED)
    + ") GROUP BY CRASH_ID)"
)
_VALUES = [c for c in UNITS.names if c not in UNIT_KEY and c != "LOAD_TS"]
_AT_ONCE_SQL = q.dedup("units", keys=(*UNIT_KEY, "LOAD_TS"))
UNIT_HISTORY_SQL = (
    "WITH s AS (SELECT *, row_number() OVER w AS n, "
    + ", ".join(f"lag({c}) OVER w AS b_{c}" for c in _VALUES)
    + f" FROM {_AT_ONCE_SQL} WINDOW w AS (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS)) "
    f"SELECT {', '.join(c for c in UNITS.names if c != 'LOAD_TS')}, "
    "CAST(row_number() OVER w AS INTEGER) AS version, LOAD_TS AS valid_from, lead(LOAD_TS) OVER w AS valid_to FROM s WHERE n = 1 OR "
    + " OR ".join(f"{c} IS DISTINCT FROM b_{c}" for c in _VALUES)
    + " WINDOW w AS (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS)"
)
# As each month's end would have shown it: the latest rows up to then, counted anew for every month.
KILLED_COUNT_RESTATEMENTS_SQL = (
    "WITH m AS (SELECT DISTINCT date_trunc('month', LOAD_TS)::DATE AS known_month FROM persons), "
    f"f AS (SELECT CRASH_ID, date_trunc('month', first_load)::DATE AS crash_month FROM {_FIRST_SQL}), "
    f"a AS {q.dedup('persons', keys=(*PERSON_KEY, 'LOAD_TS'))}, "
    "k AS (SELECT crash_month, known_month, count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS n FROM ("
    "SELECT m.known_month, a.CRASH_ID, a.PRSN_INJRY_SEV_ID FROM m JOIN a ON date_trunc('month', a.LOAD_TS)::DATE <= m.known_month "
    "QUALIFY row_number() OVER (PARTITION BY m.known_month, a.CRASH_ID, a.UNIT_NBR, a.PRSN_NBR ORDER BY a.LOAD_TS DESC) = 1) "
    "JOIN f USING (CRASH_ID) GROUP BY ALL), "
    "c AS (SELECT *, n - coalesce(lag(n) OVER (PARTITION BY crash_month ORDER BY known_month), 0) AS change FROM k) "
    "SELECT crash_month, known_month, n AS killed_count, change FROM c WHERE change <> 0"
)
CRASH_SEVERITY_BY_HOUR_SQL = (
    "WITH p AS (SELECT CRASH_ID, count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS k, "
    f"count(*) FILTER (WHERE TOT_INJRY_CNT > 0) AS i FROM {q.dedup('persons')} GROUP BY CRASH_ID), "
    f"h AS (SELECT isodow(first_load) AS weekday, hour(first_load) AS hour, sum(k) AS k, sum(i) AS i, count(*) AS n FROM p JOIN {_FIRST_SQL} "
    "USING (CRASH_ID) WHERE k + i > 0 GROUP BY ALL), "
    "g AS (SELECT w.range + 1 AS weekday, h.range AS hour FROM range(7) w, range(24) h) "
    "SELECT g.weekday::INTEGER AS weekday, g.hour::INTEGER AS hour, coalesce(k, 0)::BIGINT AS killed_count, "
    "coalesce(i, 0)::BIGINT AS injured_count, coalesce(n, 0)::BIGINT AS severe_crashes FROM g LEFT JOIN h USING (weekday, hour)"
)
