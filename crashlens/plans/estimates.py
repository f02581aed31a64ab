"""Estimated counts with a stated error.

Distinct-crash estimates use Spark's HyperLogLog++ sketch
(`approx_count_distinct`) with a 1% relative standard deviation, so the 5%
bound holds with a wide margin; sketches merge map-side, and repeated rows do
not raise them.  Colour counts are taken over the de-duplicated units, which
the population requires anyway; after that step the counts per colour are a
partial aggregation over a small label domain, so they are computed exactly
and reported as estimates with zero error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import not_placeholder
from crashlens.operators.ranking import top_k
from crashlens.plans.kept import KeptRows
from crashlens.plans.reports import color_counts_from
from crashlens.schema import STATE_PLACEHOLDERS

RELATIVE_SD = 0.01


def approx_distinct_crashes(persons: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    return persons.agg(F.approx_count_distinct("CRASH_ID", rsd).cast("double").alias("estimated_crashes"))


def approx_distinct_crashes_by_state(persons: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    return (
        persons.where(not_placeholder("DRVR_LIC_STATE_ID", STATE_PLACEHOLDERS))
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.approx_count_distinct("CRASH_ID", rsd).cast("double").alias("estimated_crashes"))
    )


def approx_top_colors(units: DataFrame, n: int = 10) -> DataFrame:
    counts = color_counts_from(KeptRows(units=units)).select(
        "VEH_COLOR_ID", F.col("unit_count").cast("double").alias("estimated_count")
    )
    return top_k(counts, "estimated_count", "VEH_COLOR_ID", n)
