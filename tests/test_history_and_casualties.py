"""What the newer jobs promise about their results, beyond the rows of one extract."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crashlens.plans import casualties, history, publishing
from crashlens.plans.upsert import latest_per_key
from crashlens.schema import PERSON_KEY, UNIT_KEY, UNITS
from crashlens.sources.tables import read_table
from tests.conftest import bag


def test_open_versions_are_the_current_units(spark, odd):
    units = read_table(spark, odd, "units")
    columns = [c for c in UNITS.names if c != "LOAD_TS"]
    versions = history.unit_history(units)
    assert bag(versions.where("valid_to IS NULL").select(*columns).collect()) == bag(latest_per_key(units, list(UNIT_KEY)).select(*columns).collect())


def units_of(spark, rows):
    """Made-up units: crash, unit, colour, month of 2021 in which the row arrived; other columns null."""
    place = {c: i for i, c in enumerate(UNITS.names)}
    out = []
    for crash, unit, color, month in rows:
        row = [None] * len(UNITS.names)
        row[0], row[1], row[place["VEH_COLOR_ID"]], row[place["LOAD_TS"]] = crash, unit, color, dt.datetime(2021, month, 1)
        out.append(tuple(row))
    return spark.createDataFrame(out, UNITS.struct)


def test_versions_end_with_a_change_and_can_return(spark):
    rows = [(1, 1, "RED", 1), (1, 1, "RED", 2), (1, 1, None, 3), (1, 1, "RED", 4), (1, 1, "BLU", 4), (1, 1, "BLU", 5), (1, 2, None, 2)]
    got = history.unit_history(units_of(spark, rows)).orderBy("UNIT_NBR", "version").collect()
    assert [(r.UNIT_NBR, r.VEH_COLOR_ID, r.version, r.valid_from.month, r.valid_to and r.valid_to.month) for r in got] == [
        (1, "RED", 1, 1, 3), (1, None, 2, 3, 4), (1, "BLU", 3, 4, None), (2, None, 1, 2, None)]


def test_changes_add_up_to_the_latest_count(spark, odd):
    tables = {name: read_table(spark, odd, name) for name in history.STAMPED}
    got = defaultdict(int)
    for row in history.killed_count_restatements(tables).collect():
        got[row.crash_month] += row.change
    latest = latest_per_key(tables["persons"], list(PERSON_KEY)).where("PRSN_INJRY_SEV_ID = 'KILLED'")
    month = F.trunc(F.to_date("first_load"), "month")
    want = latest.join(history.first_records(tables), "CRASH_ID").groupBy(month).count().collect()
    assert {k: v for k, v in got.items() if v} == {r[0]: r[1] for r in want}


def test_hours_do_not_depend_on_the_time_zone(spark, sf_small):
    tables = {name: read_table(spark, sf_small, name) for name in history.STAMPED}
    want = bag(history.crash_severity_by_hour(tables).collect())
    assert len(want) == 168
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert bag(history.crash_severity_by_hour(tables).collect()) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_patterns_equal_brute_force(spark, sf_small):
    units = read_table(spark, sf_small, "units")
    kept = [r for r in casualties.KeptRows(units=units).units().collect()]
    counts, hurt = Counter(), Counter()
    for row in kept:
        items = [(c, row[c]) for c in casualties.LABELS if row[c] not in (None, "NA")]
        for n in range(1, len(items) + 1):
            for some in itertools.combinations(items, n):
                counts[some] += 1
                hurt[some] += (row.TOT_INJRY_CNT or 0) > 0 or (row.DEATH_CNT or 0) > 0
    want = {k: (n, hurt[k]) for k, n in counts.items() if 100 * n >= len(kept)}
    got = casualties.casualty_patterns(units).collect()
    found = {tuple((c, r[c]) for c in casualties.LABELS if r[c] is not None): (r.unit_count, r.casualty_units) for r in got}
    assert found == want and len(got) == len(want)
    for pattern, (n, _) in found.items():  # every part is listed too
        assert len(pattern) == 1 or all(found[pattern[:i] + pattern[i + 1 :]][0] >= n for i in range(len(pattern)))


def test_expected_casualties_have_the_same_total(spark, odd):
    rows = casualties.make_casualty_ratio(read_table(spark, odd, "units")).collect()
    assert sum(r.casualties for r in rows) == pytest.approx(sum(r.expected_casualties for r in rows))


def log_loss(pairs):
    return -sum(math.log(p if hurt else 1 - p) for hurt, p in pairs) / len(pairs)


def test_risk_is_close_to_the_better_of_two_rules(spark, sf_mid):
    units = read_table(spark, sf_mid, "units")
    got = {(r.CRASH_ID, r.UNIT_NBR): r for r in casualties.casualty_risk_model(units).collect()}
    first = {r[0]: r[1] for r in units.groupBy("CRASH_ID").agg(F.min("LOAD_TS")).collect()}
    kept = casualties.KeptRows(units=units).units().withColumn("hurt", casualties.had_casualty()).collect()
    early = [r for r in kept if first[r.CRASH_ID] < dt.datetime(2022, 7, 1)]
    later = [r for r in kept if first[r.CRASH_ID] >= dt.datetime(2022, 7, 1)]
    assert set(got) == {(r.CRASH_ID, r.UNIT_NBR) for r in later}
    share = sum(r.hurt for r in early) / len(early)
    by_level = defaultdict(list)
    for r in early:
        by_level[r.VEH_DMAG_SCL_1_ID].append(r.hurt)
    level = {k: sum(v) / len(v) for k, v in by_level.items() if len(v) >= 100}
    rules = log_loss([(r.hurt, share) for r in later]), log_loss([(r.hurt, level.get(r.VEH_DMAG_SCL_1_ID, share)) for r in later])
    assert log_loss([(r.had_casualty, r.probability) for r in got.values()]) <= min(rules) + 0.01
    # The scored units' own counts change nothing but their outcome.
    late = F.col("CRASH_ID").isin([k[0] for k in list(got)[:50]])
    other = casualties.casualty_risk_model(units.where(late)).collect()
    assert {r.probability for r in other} == {0.5}


def test_released_groups_have_five_persons(spark, odd):
    rows = publishing.public_person_release(read_table(spark, odd, "persons")).collect()
    assert rows and min(Counter(tuple(r)[:4] for r in rows).values()) >= publishing.LEAST_GROUP


def test_unified_tables_have_no_variants(spark, odd):
    folder = tempfile.mkdtemp(prefix="unified-")
    replaced = publishing.unify_labels(spark, odd, folder).collect()
    assert replaced
    assert publishing.unify_labels(spark, folder, tempfile.mkdtemp(prefix="unified-")).collect() == []
    new = {(r.table_name, r.column_name, r.label): r.replaced_by for r in replaced}
    for name in publishing.LABELLED:
        before, after = (read_table(spark, root, name) for root in (odd, folder))
        want = Counter(tuple(new.get((name, c, v), v) for c, v in r.asDict().items()) for r in before.collect())
        assert Counter(map(tuple, after.collect())) == want


def test_empty_tables(spark, sf_small):
    tables = {name: read_table(spark, sf_small, name).limit(0) for name in history.STAMPED}
    units = tables["units"]
    for got in (history.unit_history(units), history.killed_count_restatements(tables), casualties.casualty_patterns(units),
                casualties.casualty_risk_model(units), casualties.make_casualty_ratio(units), publishing.public_person_release(tables["persons"])):
        assert got.collect() == []
    assert sum(r.killed_count + r.injured_count for r in history.crash_severity_by_hour(tables).collect()) == 0
