"""How much the published reports owe to one crash.

A mistaken crash id can gather records that have nothing to do with each other,
and sway totals and rankings.  The reports are run with and without the crash
that has the most person records; what differs is listed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.batch import REPORT_ROWS_SQL, all_report_rows, shared_kept_rows
from crashlens.plans.kept import KeptRows, WithoutCrash
from crashlens.sources.sink import publish
from crashlens.sources.tables import Extract

#: The report whose rows are crashes rather than groups; equal ones are counted.
CRASH_LIST = 7


def largest_crash(persons: DataFrame) -> int | None:
    """The crash with the most rows of `persons`, the lowest id among equals; None without rows."""
    sizes = persons.where("CRASH_ID IS NOT NULL").groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n"))
    first = sizes.orderBy(F.desc("n"), "CRASH_ID").first()
    return first and first.CRASH_ID


def reports_without_crash(kept: KeptRows, crash_id: int) -> DataFrame:
    """Report rows that change, appear or vanish when `crash_id` is left out.

    Columns report_id, group_key, item, rank_all, value_all, rank_without,
    value_without, left_out.  Both runs' rows meet in one aggregation, which
    treats nulls as equal and needs no join.
    """
    runs = all_report_rows(kept).withColumn("whole", F.lit(True)).unionByName(
        all_report_rows(WithoutCrash(kept, crash_id)).withColumn("whole", F.lit(False))
    )

    def of_run(run: Column, name: str) -> list[Column]:
        rows = F.count_if(run)
        value = F.when(F.col("report_id") != CRASH_LIST, F.max(F.when(run, F.col("value")))).when(rows > 0, rows)
        return [F.max(F.when(run, F.col("rank"))).alias(f"rank_{name}"), value.alias(f"value_{name}"), (rows > 0).alias(f"in_{name}")]

    paired = runs.groupBy("report_id", "group_key", "item").agg(*of_run(F.col("whole"), "all"), *of_run(~F.col("whole"), "without"))
    same = [F.col(f"{c}_all").eqNullSafe(F.col(f"{c}_without")) for c in ("in", "rank", "value")]
    return paired.where(~(same[0] & same[1] & same[2])).select(
        "report_id", "group_key", "item", "rank_all", "value_all", "rank_without", "value_without", F.lit(crash_id).cast("long").alias("left_out")
    )


def reports_without_largest_crash(extract: Extract) -> DataFrame:
    """Run the reports with and without the largest crash from one de-duplication of each table; write and return what differs."""
    crash_id = largest_crash(extract.persons)
    kept = shared_kept_rows(extract)
    changes = reports_without_crash(kept, crash_id or 0)
    if crash_id is None:  # no persons, so no crash to leave out
        changes = changes.limit(0)
    written = publish(changes, "reports_without_largest_crash", source=extract.tag)
    kept.release()
    return written


def reports_without_largest_crash_job(spark: SparkSession, root: str) -> DataFrame:
    return reports_without_largest_crash(Extract(spark, root))


# Reference SQL (DuckDB, tables registered as views under their names)

_REPORTED = ("persons", "units", "charges", "damages")
_REST_SQL = re.sub(rf"\b(FROM|JOIN) ({'|'.join(_REPORTED)})\b", r"\1 rest_\2", REPORT_ROWS_SQL)


def _run_sql(rows: str) -> str:
    return (
        f"SELECT report_id, group_key, item, max(rank) AS rank, CASE WHEN report_id = {CRASH_LIST} THEN count(*) ELSE max(value) END AS value "
        f"FROM ({rows}) GROUP BY report_id, group_key, item"
    )


REPORTS_WITHOUT_LARGEST_CRASH_SQL = (
    "WITH big AS (SELECT CRASH_ID FROM persons GROUP BY CRASH_ID ORDER BY count(*) DESC, CRASH_ID LIMIT 1), "
    + ", ".join(f"rest_{t} AS (SELECT * FROM {t} WHERE CRASH_ID <> (FROM big))" for t in _REPORTED)
    + f", a AS ({_run_sql(REPORT_ROWS_SQL)}), b AS ({_run_sql(_REST_SQL)}) "
    "SELECT coalesce(a.report_id, b.report_id) AS report_id, coalesce(a.group_key, b.group_key) AS group_key, coalesce(a.item, b.item) AS item, "
    "a.rank AS rank_all, a.value AS value_all, b.rank AS rank_without, b.value AS value_without, big.CRASH_ID AS left_out "
    "FROM a FULL JOIN b ON a.report_id = b.report_id AND a.group_key IS NOT DISTINCT FROM b.group_key AND a.item IS NOT DISTINCT FROM b.item, big "
    "WHERE a.report_id IS NULL OR b.report_id IS NULL OR a.rank IS DISTINCT FROM b.rank OR a.value IS DISTINCT FROM b.value"
)
