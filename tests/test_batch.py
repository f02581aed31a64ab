"""Report requests: token splitting, validation and the batch result."""

from __future__ import annotations

from crashlens.plans.batch import request_checks, split_request_tokens


def requests(spark, items):
    return spark.createDataFrame(
        [(i, r) for i, r in enumerate(items, start=1)], "REQUEST_ID bigint, REQUESTED string"
    )


def test_tokens_are_untrimmed_and_empty_is_null(spark):
    # Made-up request texts covering spaces, empty tokens and odd separators.
    df = requests(spark, ["1, 2 ,,x", "", None, "1;2", "\u00a05", "１", "08", " "])
    got = sorted(tuple(r) for r in split_request_tokens(df).collect())
    assert got == [
        (1, 1, "1", 1), (1, 2, " 2 ", 2), (1, 3, None, None), (1, 4, "x", None),
        (4, 1, "1;2", None),
        (5, 1, "\u00a05", 5),
        (6, 1, "１", None),
        (7, 1, "08", None),
        (8, 1, " ", None),
    ]


def test_requests_are_checked_before_running(spark):
    df = requests(spark, ["2,1,2", "3,9", "", None, "1,,2"])
    got = {r.REQUEST_ID: (r.valid, r.offending_token) for r in request_checks(df).collect()}
    assert got == {1: (True, None), 2: (False, "9"), 3: (False, ""), 4: (False, ""), 5: (False, "")}


def test_publishing_twice_replaces_the_tables(spark, sf_small):
    from crashlens.plans.batch import REPORT_NAMES, publish_report_tables
    from crashlens.sources.sink import output_path
    from crashlens.sources.tables import Extract

    x = Extract(spark, sf_small)
    first = sorted(tuple(r) for r in publish_report_tables(spark, x).collect())
    second = sorted(tuple(r) for r in publish_report_tables(spark, x).collect())
    assert first == second and [r[0] for r in first] == list(REPORT_NAMES)
    for rid, name, rows in second:
        assert spark.read.parquet(output_path(spark, name, x.tag)).count() == rows


def test_batch_lists_rejected_requests_before_answering(spark, sf_small):
    from crashlens.plans.batch import report_batch
    from crashlens.sources.sink import output_path
    from crashlens.sources.tables import Extract

    x = Extract(spark, sf_small)
    result = report_batch(spark, x)
    checks = spark.read.parquet(output_path(spark, "report_requests_checked", x.tag))
    rejected = {r.REQUEST_ID for r in checks.where("NOT valid").collect()}
    answered = {r.REQUEST_ID for r in result.select("REQUEST_ID").distinct().collect()}
    assert rejected and not (rejected & answered)
    assert all(r.offending_token is not None for r in checks.where("NOT valid").collect())


def python_tokens(request_id, text):
    """Plain-Python version of the token rules, for comparison."""
    if text is None or text == "":
        return []
    out = []
    for i, tok in enumerate(text.split(","), start=1):
        stripped = tok.strip()
        rid = int(stripped) if stripped in {"1", "2", "3", "4", "5", "6", "7", "8"} else None
        out.append((request_id, i, tok if tok != "" else None, rid))
    return out


def test_tokens_match_python_on_random_requests(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Made-up request texts from digits, separators and several kinds of space.
    alphabet = st.sampled_from(list("0123456789,; x") + ["\u00a0", "\t", "\u3000", "\uff11"])
    texts = st.one_of(st.none(), st.text(alphabet, max_size=12))

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(texts, max_size=8))
    def check(items):
        df = requests(spark, items)
        got = sorted((tuple(r) for r in split_request_tokens(df).collect()), key=str)
        want = sorted((t for i, text in enumerate(items, start=1) for t in python_tokens(i, text)), key=str)
        assert got == want

    check()


def test_shared_rows_hold_the_reports_columns_of_the_least_rows(spark, odd):
    from crashlens.plans import kept
    from crashlens.plans.batch import shared_kept_rows
    from crashlens.sources.tables import Extract
    from tests.conftest import bag

    x = Extract(spark, odd)
    shared, alone = shared_kept_rows(x), kept.KeptRows(x.persons, x.units, x.charges, x.damages)
    for variant in (None, *kept.person_filters()):
        rows = shared.persons(variant)
        assert rows.columns[-1] == "DRVR_ZIP" and bag(rows.collect()) == bag(alone.persons(variant).select(*rows.columns).collect())
    for variant in (None, *kept.unit_filters()):
        rows = shared.units(variant)
        assert rows.columns[-1] == "DEATH_CNT" and bag(rows.collect()) == bag(alone.units(variant).select(*rows.columns).collect())
    shared.release()
