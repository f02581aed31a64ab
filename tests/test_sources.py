"""Reading tables by name, CSV round trips and the errors users should see."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens.schema import UNITS
from crashlens.sources.csv import (
    csv_roundtrip,
    read_csv_declared,
    read_csv_headerless,
    read_csv_inferred,
    write_csv,
)
from crashlens.sources.tables import bind_declared, load_named_table, read_table
from tests.conftest import bag


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="crashlens-io-")


@pytest.mark.parametrize("name", ["", " ", "Units", "people", None])
def test_bad_table_names_fail_before_reading(spark, name):
    with pytest.raises(ValueError):
        load_named_table(spark, "/nonexistent-folder", name)


def test_load_named_table_keeps_every_row(spark, odd):
    got = load_named_table(spark, odd, "units")
    assert got.columns == UNITS.names
    assert got.count() == spark.read.parquet(os.path.join(odd, "units.parquet")).count()


def test_missing_declared_column_is_named(spark, odd):
    units = spark.read.parquet(os.path.join(odd, "units.parquet")).drop("VIN")
    with pytest.raises(ValueError, match="VIN"):
        bind_declared(units, "units")


def test_extra_and_reordered_columns_bind_by_name(spark, odd):
    units = read_table(spark, odd, "units")
    shuffled = units.select(F.lit("x").alias("EXTRA"), *reversed(units.columns))
    assert bag(bind_declared(shuffled, "units").collect()) == bag(units.collect())


def test_unparseable_values_become_null(spark):
    # Made-up CSV text with an 'NA' in a numeric column and a zero-padded ZIP.
    path = os.path.join(fresh_dir(), "p.csv")
    with open(path, "w") as f:
        f.write("CRASH_ID,UNIT_NBR,VIN,VEH_MAKE_ID,VEH_COLOR_ID,VEH_BODY_STYL_ID,VEH_DMAG_SCL_1_ID,"
                "VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID,TOT_INJRY_CNT,DEATH_CNT,UNIT_DESC_ID,VEH_MOD_YEAR,"
                "CONTRIB_FACTR_1_ID,LOAD_TS\n")
        f.write("1,1,01234,A,B,C,D,E,F,NA,2,G,1999,H,2021-01-01T00:00:00.000001Z\n")
    row = read_csv_declared(spark, path, "units").first()
    assert row.TOT_INJRY_CNT is None and row.DEATH_CNT == 2 and row.VIN == "01234"
    assert row.LOAD_TS.microsecond == 1


def test_csv_roundtrip_is_lossless_on_odd_text(spark):
    # Made-up values that CSV writers commonly mangle.
    texts = [None, "", " ", "  padded  ", 'say "hi", then\nleave', "Ünïcödé\r\nline", "null", "\\N", "\u00a0"]
    rows = [(i, i, t) + (None,) * 11 + (None,) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, UNITS.struct).withColumn(
        "LOAD_TS", F.lit("2022-03-04 05:06:07.123456").cast("timestamp")
    )
    back = csv_roundtrip(df, os.path.join(fresh_dir(), "u"), "units")
    assert bag(back.collect()) == bag(df.collect())


def test_inferred_scan_turns_zip_like_text_into_numbers(spark):
    path = os.path.join(fresh_dir(), "z")
    write_csv(spark.createDataFrame([("01234",), ("75001",)], "DRVR_ZIP string").coalesce(1), path)
    inferred = read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["DRVR_ZIP"] == "int"
    assert sorted(r[0] for r in inferred.collect()) == [1234, 75001]


def test_tasks_share_a_csv_file_without_line_breaks(spark):
    path = os.path.join(fresh_dir(), "long")
    write_csv(spark.range(20_000).coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        shared, whole = (read_csv_inferred(spark, path, line_breaks=x) for x in (False, True))
        assert shared.rdd.getNumPartitions() > 1 and whole.rdd.getNumPartitions() == 1
        assert shared.agg(F.sum("id"), F.count("id")).first() == whole.agg(F.sum("id"), F.count("id")).first() == (199_990_000, 20_000)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_csv_file_is_shared_unless_a_field_holds_a_line_break(spark):
    # Made-up texts: quotes and commas alone leave every line a record.
    plain = spark.range(5_000).select("id", F.lit('say "hi", then leave').alias("t"), F.lit("").alias("e"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        for text, breaks in ((',"', False), ('"', False), ('""x', False), ('x\ny', True), (',"\n",', True), ("x\ry", True)):
            df = plain.withColumn("t", F.when(F.col("id") == 4_000, text).otherwise(F.col("t")))
            path = os.path.join(fresh_dir(), "t")
            write_csv(df.coalesce(1), path)
            back = read_csv_inferred(spark, path)
            assert (back.rdd.getNumPartitions() == 1) == breaks
            assert bag(back.select("id", "t").collect()) == bag(df.select(F.col("id").cast("int"), "t").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_headerless_scan_keeps_spaces(spark):
    path = os.path.join(fresh_dir(), "c.csv")
    with open(path, "w") as f:
        f.write("x, y,z ,\n")
    assert tuple(read_csv_headerless(spark, path).first()) == ("x", " y", "z ", None)
