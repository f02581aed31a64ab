"""Laws of the least-row de-duplication: deterministic, idempotent, order-free."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.operators.dedup import least_row_per_key, least_rows_flagged, without_frequent_copies
from crashlens.schema import PERSON_KEY, PERSONS, UNIT_KEY
from crashlens.sources.tables import read_table
from tests.conftest import bag


def test_output_rows_are_input_rows_one_per_key(spark, odd):
    units = read_table(spark, odd, "units")
    kept = least_row_per_key(units, UNIT_KEY)
    assert kept.count() == units.select(*UNIT_KEY).distinct().count()
    assert kept.exceptAll(units).count() == 0


def test_idempotent(spark, odd):
    persons = read_table(spark, odd, "persons")
    once = least_row_per_key(persons, PERSON_KEY)
    twice = least_row_per_key(once, PERSON_KEY)
    assert bag(once.collect()) == bag(twice.collect())


def test_independent_of_order_partitioning_and_exact_repeats(spark, odd):
    persons = read_table(spark, odd, "persons")
    base = bag(least_row_per_key(persons, PERSON_KEY).collect())
    shuffled = persons.unionAll(persons).orderBy(F.rand(7)).repartition(13)
    assert bag(least_row_per_key(shuffled, PERSON_KEY).collect()) == base


def test_null_sorts_last_and_text_by_code_point(spark):
    # Made-up rows: the same key with a NULL, an upper-case and a lower-case value.
    df = spark.createDataFrame(
        [(1, None, 1), (1, "b", 2), (1, "B", 3), (2, None, 4), (2, None, 1)], "k int, s string, n int"
    )
    got = sorted(tuple(r) for r in least_row_per_key(df, ["k"]).collect())
    assert got == [(1, "B", 3), (2, None, 1)]


def test_null_keys_group_together(spark):
    df = spark.createDataFrame([(None, "x"), (None, "a"), (1, "z")], "k int, s string")
    assert sorted(least_row_per_key(df, ["k"]).collect(), key=str) == sorted(
        [(None, "a"), (1, "z")], key=str
    )


def test_shared_variants_equal_separate_dedups(spark, odd):
    persons = read_table(spark, odd, "persons")
    pred = F.col("DRVR_ZIP").isNotNull()
    flagged = least_rows_flagged(persons.unionAll(persons), PERSON_KEY, {"zip": pred})
    for name, filt in (("all", None), ("zip", pred)):
        want = least_row_per_key(persons if filt is None else persons.where(filt), PERSON_KEY)
        got = flagged.where(f"_in_{name}").select(*PERSONS.names)
        assert bag(got.collect()) == bag(want.collect())


def test_shared_variants_move_rows_once(spark, odd):
    persons = read_table(spark, odd, "persons")
    flagged = least_rows_flagged(persons, PERSON_KEY, {"zip": F.col("DRVR_ZIP").isNotNull()})
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_only_frequent_keys_lose_their_copies(spark):
    # Made-up rows: a null key with many copies and one other row, and 5,000 keys with two copies each.
    often = spark.range(3_000).select(F.lit(None).cast("long").alias("k"), F.when(F.col("id") == 7, "a").alias("s"))
    twice = spark.range(10_000).select((F.col("id") % 5_000).alias("k"), F.lit("b").alias("s"))
    left = without_frequent_copies(often.unionByName(twice), ["k"])
    assert sorted(left.where("k IS NULL").collect(), key=str) == sorted([(None, None), (None, "a")], key=str)
    assert left.where("k IS NOT NULL").distinct().count() == 5_000
    assert left.count() > 9_000
    assert without_frequent_copies(twice.limit(0), ["k"]).count() == 0
