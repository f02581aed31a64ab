"""Column helpers: UTC calendar dates and hours do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlens.functions.predicates import strip_space, utc_date, utc_hour_start, well_formed_vin


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Kolkata"])
def test_utc_date_and_hour_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 23:30 UTC on 2022-03-01 is already 2 March in Kolkata and still 1 March in Chicago.
        micros = int(dt.datetime(2022, 3, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        df = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("ts"))
        row = df.select(utc_date("ts").alias("d"), F.unix_micros(utc_hour_start("ts")).alias("h")).first()
        assert row.d == dt.date(2022, 3, 1)
        assert row.h == int(dt.datetime(2022, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_strip_space_removes_unicode_white_space(spark):
    df = spark.createDataFrame([("\u00a05 ",), (" 1\t",), ("\u3000\uff18",), (None,)], "t string")
    assert [r[0] for r in df.select(strip_space("t")).collect()] == ["5", "1", "\uff18", None]


def test_vin_shape(spark):
    # Made-up identification numbers: one well formed, others with I/O/Q, wrong length or lower case.
    vins = ["1HGCM82633A004352", "1HGCM82633A00435I", "1HGCM82633A00435", "1hgcm82633a004352", None, ""]
    df = spark.createDataFrame([(v,) for v in vins], "v string")
    assert [r[0] for r in df.select(well_formed_vin("v")).collect()] == [True, False, False, False, False, False]
