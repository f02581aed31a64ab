"""Crash linkage against a brute-force union-find, and estimates within their bounds."""

from __future__ import annotations

import re

from crashlens.plans import estimates, vehicles
from crashlens.plans.basic import distinct_crash_count
from crashlens.plans.reports import top_colors
from crashlens.schema import UNITS
from crashlens.sources.tables import read_table


def brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_vin = {}
    for vin, crash in pairs:
        by_vin.setdefault(vin, []).append(crash)
        find(crash)
    for crashes in by_vin.values():
        for c in crashes[1:]:
            a, b = find(crashes[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}


def test_components_match_union_find(spark, odd):
    units = read_table(spark, odd, "units")
    pairs = [tuple(r) for r in vehicles.vin_links(units).collect()]
    assert all(re.fullmatch(r"[A-HJ-NPR-Z0-9]{17}", v) for v, _ in pairs)
    want = brute_components(pairs)
    got = {r.CRASH_ID: (r.component_id, r.component_size) for r in vehicles.vin_crash_components(units).collect()}
    assert got == want


def test_chain_of_shared_vins_links_transitively(spark):
    # Made-up units: crash 1 and 2 share VIN A, 2 and 3 share B, 4 stands alone.
    a, b, c = "1HGCM82633A004352", "JH4KA8260MC000000", "5YJSA1E26HF000001"
    rows = [(1, 1, a), (2, 1, a), (2, 2, b), (3, 1, b), (4, 1, c), (5, 1, "UNKNOWN"), (6, 1, "UNKNOWN")]
    df = spark.createDataFrame([(k, u, v) + (None,) * 12 for k, u, v in rows], UNITS.struct)
    got = sorted(tuple(r) for r in vehicles.vin_crash_components(df).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_distinct_estimate_within_five_percent_and_ignores_repeats(spark, sf_mid):
    persons = read_table(spark, sf_mid, "persons")
    exact = distinct_crash_count(persons).first()[0]
    for df in (persons, persons.unionAll(persons)):
        est = estimates.approx_distinct_crashes(df).first()[0]
        assert abs(est - exact) <= 0.05 * exact


def test_state_estimates_cover_exactly_the_states(spark, sf_mid):
    persons = read_table(spark, sf_mid, "persons")
    got = {r[0]: r[1] for r in estimates.approx_distinct_crashes_by_state(persons).collect()}
    exact = {
        r[0]: r[1]
        for r in persons.where("DRVR_LIC_STATE_ID IS NOT NULL AND DRVR_LIC_STATE_ID NOT IN ('NA','Unknown','Other')")
        .selectExpr("DRVR_LIC_STATE_ID", "CRASH_ID").distinct().groupBy("DRVR_LIC_STATE_ID").count().collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_color_estimates_within_bounds(spark, odd):
    units = read_table(spark, odd, "units")
    exact = {r.VEH_COLOR_ID: r.unit_count for r in top_colors(units, 1000).collect()}
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = {r.VEH_COLOR_ID: r.estimated_count for r in estimates.approx_top_colors(units).collect()}
    assert len(got) <= 10
    for color, est in got.items():
        assert abs(est - exact[color]) <= 0.02 * exact[color]
        assert exact[color] >= 0.98 * tenth
    assert all(c in got for c, n in exact.items() if n > 1.02 * tenth)


def test_no_join_of_the_crash_graph_is_broadcast(spark):
    edges = spark.createDataFrame([("A", 1), ("A", 2), ("B", 2), ("B", 3), ("C", 4)], "VIN string, CRASH_ID bigint")
    shared = vehicles.shared_vin_links(edges)
    labels = edges.select("CRASH_ID", edges.CRASH_ID.alias("label")).distinct()
    first = vehicles.next_labels(edges, labels)
    sizes = vehicles.component_sizes(first.drop("_changed"))
    for df in (shared, first, sizes):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(map(tuple, first.collect())) == [(1, 1, False), (2, 1, True), (3, 2, True), (4, 4, False)]
