"""Report requests: parse them, run the reports they name, publish the results.

A request is a raw comma-separated list of report numbers.  `report_batch`
validates every request first, lists rejected ones with the offending token,
then answers the valid ones from a single de-duplication of each input table
(`SharedKeptRows`), so each table is read and shuffled once for all requests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.predicates import strip_space
from crashlens.plans import reports
from crashlens.plans.kept import KeptRows, SharedKeptRows
from crashlens.sources.sink import publish, shared_dir
from crashlens.sources.tables import Extract

# Report numbers and names, in the order they are listed and published.
REPORT_NAMES = {
    1: "male_fatality_crashes",
    2: "two_wheeler_count",
    3: "top_female_state",
    4: "casualty_makes_band",
    5: "top_ethnicity_by_body_style",
    6: "top_alcohol_zips",
    7: "insured_severe_no_damage",
    8: "top_speeding_makes",
}

REPORT_BUILDERS: dict[int, Callable[[KeptRows], DataFrame]] = {
    1: reports.male_fatality_crashes_from,
    2: reports.two_wheeler_count_from,
    3: reports.top_female_state_from,
    4: reports.casualty_makes_band_from,
    5: reports.top_ethnicity_by_body_style_from,
    6: reports.top_alcohol_zips_from,
    7: reports.insured_severe_no_damage_from,
    8: reports.top_speeding_makes_from,
}

_VALID_TOKENS = [str(i) for i in REPORT_NAMES]


def split_request_tokens(requests: DataFrame) -> DataFrame:
    """One row per comma-separated token of every request.

    Tokens keep their spaces (an empty token is NULL), positions count from 1,
    and report_id is the number when the token, stripped of white space at both
    ends, is exactly one of '1' to '8'.  NULL or empty lists give no rows.
    """
    listed = requests.where(F.col("REQUESTED").isNotNull() & (F.length("REQUESTED") > 0))
    exploded = listed.select(
        "REQUEST_ID", F.posexplode(F.split(F.col("REQUESTED"), ",", -1)).alias("pos", "raw")
    )
    stripped = strip_space(F.col("raw"))
    return exploded.select(
        "REQUEST_ID",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.when(F.length("raw") > 0, F.col("raw")).alias("token"),
        F.when(stripped.isin(_VALID_TOKENS), stripped.cast("int")).alias("report_id"),
    )


def request_checks(requests: DataFrame) -> DataFrame:
    """Every request with its verdict: REQUEST_ID, REQUESTED, valid, offending token."""
    tokens = split_request_tokens(requests)
    bad = (
        tokens.where(F.col("report_id").isNull())
        .groupBy("REQUEST_ID")
        .agg(F.min_by(F.coalesce(F.col("token"), F.lit("")), F.col("position")).alias("offending_token"))
    )
    checked = requests.select("REQUEST_ID", "REQUESTED").join(bad, "REQUEST_ID", "left")
    empty = F.col("REQUESTED").isNull() | (F.length("REQUESTED") == 0)
    return checked.select(
        "REQUEST_ID",
        "REQUESTED",
        (~empty & F.col("offending_token").isNull()).alias("valid"),
        F.when(empty, F.lit("")).otherwise(F.col("offending_token")).alias("offending_token"),
    )


def report_rows(report_id: int, df: DataFrame) -> DataFrame:
    """One report's result in the common shape: report_id, rank, group_key, item, value."""
    rid = F.lit(report_id).cast("int").alias("report_id")
    none_s = F.lit(None).cast("string")
    none_i = F.lit(None).cast("int")
    none_l = F.lit(None).cast("bigint")
    shapes = {
        1: (none_i, none_s, none_s, F.col("crash_count")),
        2: (none_i, none_s, none_s, F.col("unit_count")),
        3: (F.col("rank"), none_s, F.col("DRVR_LIC_STATE_ID"), F.col("person_count")),
        4: (F.col("rank"), none_s, F.col("VEH_MAKE_ID"), F.col("casualties")),
        5: (none_i, F.col("VEH_BODY_STYL_ID"), F.col("PRSN_ETHNICITY_ID"), F.col("unit_count")),
        6: (F.col("rank"), none_s, F.col("DRVR_ZIP"), F.col("person_count")),
        7: (none_i, none_s, F.col("CRASH_ID").cast("string"), none_l),
        8: (F.col("rank"), none_s, F.col("VEH_MAKE_ID"), F.col("match_count")),
    }
    rank, group_key, item, value = shapes[report_id]
    return df.select(
        rid,
        rank.cast("int").alias("rank"),
        group_key.alias("group_key"),
        item.alias("item"),
        value.cast("bigint").alias("value"),
    )


def all_report_rows(kept: KeptRows, report_ids=tuple(REPORT_NAMES)) -> DataFrame:
    """The chosen reports' rows, unioned in the common shape."""
    parts = [report_rows(i, REPORT_BUILDERS[i](kept)) for i in report_ids]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shared_kept_rows(extract: Extract) -> SharedKeptRows:
    return SharedKeptRows(extract.persons, extract.units, extract.charges, extract.damages,
                          folder=shared_dir(extract.spark))


def report_batch(spark: SparkSession, extract: Extract) -> DataFrame:
    """Answer every valid request: REQUEST_ID, position, report_id, rank, group_key, item, value.

    Writes the verdicts (`report_requests_checked`) before any report runs,
    then the result table (`report_batch`), and returns the written result.
    """
    checks = publish(request_checks(extract.report_requests), "report_requests_checked", spark, extract.tag)
    valid = checks.where("valid").select("REQUEST_ID")
    wanted = split_request_tokens(extract.report_requests).join(valid, "REQUEST_ID", "left_semi").select(
        "REQUEST_ID", "position", "report_id"
    )
    # One row per requested report id (at most eight): which reports run, and
    # how many (request, position) pairs ask for them.
    counts = wanted.groupBy("report_id").agg(F.count(F.lit(1)).alias("n")).collect()
    per_report = {r.report_id: r.n for r in counts}
    ids = sorted(per_report)
    if not ids:
        empty = wanted.select(
            "REQUEST_ID", "position", "report_id",
            F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("group_key"),
            F.lit(None).cast("string").alias("item"), F.lit(None).cast("bigint").alias("value"),
        ).limit(0)
        return publish(empty, "report_batch", spark, extract.tag)
    kept = shared_kept_rows(extract)
    rows = all_report_rows(kept, ids)
    result = wanted.join(rows, "report_id").select("REQUEST_ID", "position", "report_id", "rank", "group_key", "item", "value")
    written = publish(result, "report_batch", spark, extract.tag)
    kept.release()
    return written


def publish_report_tables(spark: SparkSession, extract: Extract) -> DataFrame:
    """Run the eight reports, write each as its own table (replacing earlier
    output) and return report_id, report_name, row_count of what was written."""
    kept = shared_kept_rows(extract)
    summary = []
    for rid, name in REPORT_NAMES.items():
        written = publish(REPORT_BUILDERS[rid](kept), name, spark, extract.tag)
        summary.append((rid, name, written.count()))
    kept.release()
    return spark.createDataFrame(summary, "report_id int, report_name string, row_count bigint")


def report_batch_job(spark: SparkSession, root: str) -> DataFrame:
    return report_batch(spark, Extract(spark, root))


def publish_report_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_report_tables(spark, Extract(spark, root))


def split_request_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return split_request_tokens(Extract(spark, root).report_requests)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)

_STRIP = r"regexp_replace(tok, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')"
SPLIT_REQUEST_TOKENS_SQL = (
    "SELECT REQUEST_ID, CAST(i AS INTEGER) AS position, CASE WHEN length(tok) > 0 THEN tok END AS token, "
    f"CASE WHEN {_STRIP} IN ('1','2','3','4','5','6','7','8') THEN CAST({_STRIP} AS INTEGER) END AS report_id "
    "FROM (SELECT REQUEST_ID, i, parts[i] AS tok FROM (SELECT REQUEST_ID, parts, "
    "unnest(generate_series(1, len(parts))) AS i FROM (SELECT REQUEST_ID, string_split(REQUESTED, ',') AS parts "
    "FROM report_requests WHERE REQUESTED IS NOT NULL AND length(REQUESTED) > 0)))"
)
REPORT_ROWS_SQL = " UNION ALL ".join([
    f"SELECT 1 AS report_id, NULL::INTEGER AS rank, NULL::VARCHAR AS group_key, NULL::VARCHAR AS item, "
    f"CAST(crash_count AS BIGINT) AS value FROM ({reports.MALE_FATALITY_CRASHES_SQL})",
    f"SELECT 2, NULL, NULL, NULL, unit_count FROM ({reports.TWO_WHEELER_COUNT_SQL})",
    f"SELECT 3, rank, NULL, DRVR_LIC_STATE_ID, person_count FROM ({reports.TOP_FEMALE_STATE_SQL})",
    f"SELECT 4, rank, NULL, VEH_MAKE_ID, casualties FROM ({reports.CASUALTY_MAKES_BAND_SQL})",
    f"SELECT 5, NULL, VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, unit_count FROM ({reports.TOP_ETHNICITY_BY_BODY_STYLE_SQL})",
    f"SELECT 6, rank, NULL, DRVR_ZIP, person_count FROM ({reports.TOP_ALCOHOL_ZIPS_SQL})",
    f"SELECT 7, NULL, NULL, CAST(CRASH_ID AS VARCHAR), NULL FROM ({reports.INSURED_SEVERE_NO_DAMAGE_SQL})",
    f"SELECT 8, rank, NULL, VEH_MAKE_ID, match_count FROM ({reports.TOP_SPEEDING_MAKES_SQL})",
])
REPORT_BATCH_SQL = (
    f"WITH t AS ({SPLIT_REQUEST_TOKENS_SQL}), "
    "v AS (SELECT REQUEST_ID FROM t GROUP BY REQUEST_ID HAVING count(*) = count(report_id)), "
    f"r AS ({REPORT_ROWS_SQL}) "
    "SELECT t.REQUEST_ID, t.position, t.report_id, r.rank, r.group_key, r.item, r.value "
    "FROM t JOIN v ON t.REQUEST_ID = v.REQUEST_ID JOIN r ON t.report_id = r.report_id"
)
PUBLISH_REPORT_TABLES_SQL = " UNION ALL ".join(
    f"SELECT {i}::INTEGER AS report_id, '{n}' AS report_name, count(*)::BIGINT AS row_count "
    f"FROM ({getattr(reports, n.upper() + '_SQL')})"
    for i, n in REPORT_NAMES.items()
)
