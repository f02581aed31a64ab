"""CSV sources and sink for crash tables.

* `read_csv_inferred`: headed CSV, every column's type inferred from its values.
* `read_csv_headerless`: untrimmed strings `_c0.._cN`, as a control line is read.
* `write_csv` / `read_csv_declared`: a lossless pair.  NULL is written as an
  unquoted empty field and the empty string as `""`; spaces at either end,
  commas, doubled quotes, line breaks and non-ASCII text survive; timestamps
  keep microseconds and their UTC offset.  Reading binds columns by header name
  and converts to the declared types.

A field in quotes may hold line breaks; a task that starts in the middle of a
file could not tell them from the ends of records.  Headed files are therefore
searched first, by many tasks: where every line is a record, many tasks share a
file, else each file is read whole by one.  `line_breaks` says it beforehand.
`write_csv` starts a new file after so many rows, so that either way is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schema import TableSpec, spec
from crashlens.sources.tables import bind_declared

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Read-side marker for NULL.  Unquoted empty fields become it inside the
# parser; a quoted empty field stays the empty string.
_NULL_MARK = "\u0000\u0001null"
#: Rows in one written file at most.
FILE_ROWS = 250_000
# A field in quotes from its start to its end, quotes inside it doubled.
_QUOTED_FIELD = r'(?<=^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|\r?$)'


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Some line of the CSV at `path` is not one record on its own.

    Such a line has a quote besides those of whole quoted fields, a carriage
    return before its end, or nothing but spaces.
    """
    line = F.col("value")
    text = spark.read.text(path, lineSep="\n").select(line)
    odd_quote = line.contains('"') & F.regexp_replace(line, _QUOTED_FIELD, "").contains('"')
    early_return = line.contains("\r") & line.rlike(r"(?s)\r.")
    blank = (line < "!") & line.rlike(r"^\s+$") & (line != "\r")  # few lines start with a space, so few are matched
    return bool(text.agg(F.bool_or(odd_quote | early_return | blank)).first()[0])


def _whole_files(spark: SparkSession, path: str, line_breaks: bool | None) -> bool:
    return has_line_breaks(spark, path) if line_breaks is None else line_breaks


def read_csv_inferred(spark: SparkSession, path: str, line_breaks: bool | None = None) -> DataFrame:
    """Headed CSV with every column's type inferred from its values."""
    return spark.read.options(header=True, inferSchema=True, escape='"', multiLine=_whole_files(spark, path, line_breaks)).csv(path)


def read_csv_headerless(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV as untrimmed strings; an empty field is NULL."""
    return spark.read.csv(path)


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write `df` as headed CSV files under `path`.

    An existing folder is an error unless `replace` is set, in which case its
    contents are replaced.
    """
    (
        df.write.mode("overwrite" if replace else "errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("maxRecordsPerFile", FILE_ROWS)
        .csv(path)
    )


def read_csv_strings(spark: SparkSession, path: str, line_breaks: bool | None = None) -> DataFrame:
    """Headed CSV written by `write_csv`, every column as text."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", _whole_files(spark, path, line_breaks))
        .option("nullValue", _NULL_MARK)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_csv_declared(spark: SparkSession, path: str, table: TableSpec | str, line_breaks: bool | None = None) -> DataFrame:
    """Headed CSV bound to the declared columns of `table` by header name."""
    t = spec(table) if isinstance(table, str) else table
    return bind_declared(read_csv_strings(spark, path, line_breaks), t)


def csv_roundtrip(df: DataFrame, path: str, table: TableSpec | str) -> DataFrame:
    """Write `df` as headed CSV at `path` and read it back with the declared schema."""
    write_csv(df, path)
    return read_csv_declared(df.sparkSession, path, table)
