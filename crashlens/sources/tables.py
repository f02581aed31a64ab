"""Reading crash tables with their declared schema, bound by column name.

An extract is a folder holding one dataset per table, named `<table>.parquet`
(or `<table>.csv` for CSV extracts).  Columns are matched by name, so files may
carry extra columns in any order; a missing declared column is an error naming
it, raised while only the file footers or headers have been looked at.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schema import ALL_TABLES, TableSpec, spec


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table `name` inside the extract folder `root`."""
    return os.path.join(root, f"{name}.{fmt}")


def bind_declared(df: DataFrame, table: TableSpec | str) -> DataFrame:
    """Select the declared columns of `table` from `df` by name, in declared order.

    Columns already of the declared type pass through untouched (so scans keep
    their pushed filters and pruned columns); others are converted with
    `try_cast`, which turns unparseable values into NULL instead of failing.
    """
    t = spec(table) if isinstance(table, str) else table
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in t.names if c not in have]
    if missing:
        raise ValueError(f"table {t.name!r} is missing declared column(s): {', '.join(missing)}")
    cols: list[Column] = []
    for field in t.struct.fields:
        if have[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table `name` of the extract at `root` with its declared schema."""
    t = spec(name)
    if fmt == "csv":
        from crashlens.sources.csv import read_csv_declared

        return read_csv_declared(spark, table_path(root, name, "csv"), t)
    raw = spark.read.format(fmt).load(table_path(root, name, fmt))
    return bind_declared(raw, t)


def load_named_table(spark: SparkSession, root: str, name: str = "units", fmt: str = "parquet") -> DataFrame:
    """Load one crash table by name; the name is checked before any data is read."""
    if name not in ALL_TABLES or name == "report_requests":
        spec(name)  # raises for empty or unknown names
        raise ValueError(f"{name!r} is not one of the six crash tables")
    return read_table(spark, root, name, fmt)


class Extract:
    """The tables of one crash extract, each read at most once per instance.

    Reports built from the same `Extract` share scan nodes, so Spark can reuse
    identical exchanges inside one plan.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    @staticmethod
    def source_tag(root: str) -> str:
        """A short stable name for an extract folder, for per-source output folders."""
        import hashlib

        norm = root.rstrip("/") if "://" in root else os.path.abspath(root).rstrip("/")
        return f"{os.path.basename(norm)}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"

    @property
    def tag(self) -> str:
        """Short stable name of this extract's folder, used to keep outputs apart."""
        return self.source_tag(self.root)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._cache[name]

    @property
    def persons(self) -> DataFrame:
        return self.table("persons")

    @property
    def units(self) -> DataFrame:
        return self.table("units")

    @property
    def charges(self) -> DataFrame:
        return self.table("charges")

    @property
    def damages(self) -> DataFrame:
        return self.table("damages")

    @property
    def endorsements(self) -> DataFrame:
        return self.table("endorsements")

    @property
    def restrictions(self) -> DataFrame:
        return self.table("restrictions")

    @property
    def report_requests(self) -> DataFrame:
        return self.table("report_requests")
