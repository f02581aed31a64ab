"""Ingest a raw crash extract into clean, typed tables.

Each table is bound to its declared columns by name (all tables are checked
before anything is written), values that do not parse become NULL, rows whose
key columns are NULL go to a quarantine table tagged with their table name, and
every other row is written unchanged to the clean table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schema import CRASH_TABLES
from crashlens.sources.csv import TIMESTAMP_FORMAT
from crashlens.sources.sink import output_path, write_table
from crashlens.sources.tables import Extract, bind_declared, table_path


def quarantine_condition(name: str):
    """True for rows of table `name` that miss a key column."""
    t = CRASH_TABLES[name]
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in t.required])


def ingest_crash_extract(spark: SparkSession, root: str, fmt: str = "parquet",
                         out: str | None = None) -> DataFrame:
    """Write six clean typed tables and a quarantine table; return per-table counts.

    Each input table is scanned once: its rows are written to
    `out/tables/<table>`, split by a `_status` partition (`clean` or
    `quarantine`), so the clean table is `out/tables/<table>/_status=clean`.
    The quarantined rows of all tables are then gathered into `out/quarantine`
    (table_name, CRASH_ID, UNIT_NBR, PRSN_NBR and the whole row as JSON).
    `out` defaults to `ingest/<extract>` under the output folder; a rerun replaces it.
    """
    out = out or output_path(spark, "ingest", Extract.source_tag(root))
    bound = {}
    for name in CRASH_TABLES:
        if fmt == "csv":
            from crashlens.sources.csv import read_csv_strings

            src = read_csv_strings(spark, table_path(root, name, "csv"))
        else:
            src = spark.read.format(fmt).load(table_path(root, name, fmt))
        bound[name] = bind_declared(src, name)  # raises, naming the column, before any write
    quarantined = []
    counts = []
    for name, df in bound.items():
        status = F.when(quarantine_condition(name), F.lit("quarantine")).otherwise(F.lit("clean"))
        marked = df.withColumn("_status", status)
        write_table(marked, f"{out}/tables/{name}", partition_by=["_status"])
        written = spark.read.schema(marked.schema).parquet(f"{out}/tables/{name}")
        counts.append(
            written.groupBy().agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count(F.when(F.col("_status") == "clean", 1)).alias("rows_written"),
                F.count(F.when(F.col("_status") == "quarantine", 1)).alias("rows_quarantined"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_written", "rows_quarantined")
        )
        bad = written.where(F.col("_status") == "quarantine").drop("_status")
        quarantined.append(
            bad.select(
                F.lit(name).alias("table_name"),
                *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                  for c, t in (("CRASH_ID", "bigint"), ("UNIT_NBR", "int"), ("PRSN_NBR", "int"))],
                F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"timestampFormat": TIMESTAMP_FORMAT}).alias("row"),
            )
        )
    write_table(reduce(DataFrame.unionByName, quarantined), f"{out}/quarantine")
    summary_path = f"{out}/summary"
    write_table(reduce(DataFrame.unionByName, counts).coalesce(1), summary_path)
    return spark.read.parquet(summary_path)


def clean_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A clean table written by `ingest_crash_extract` into `out`."""
    return spark.read.parquet(f"{out}/tables/{name}/_status=clean")


def ingest_crash_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_crash_extract(spark, root)


INGEST_CRASH_EXTRACT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_read, "
    f"count(*) FILTER (WHERE NOT ({' OR '.join(c + ' IS NULL' for c in t.required)})) AS rows_written, "
    f"count(*) FILTER (WHERE {' OR '.join(c + ' IS NULL' for c in t.required)}) AS rows_quarantined FROM {n}"
    for n, t in CRASH_TABLES.items()
)
