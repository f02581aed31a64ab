"""The eight reports on hand-written tables whose answers were worked out by hand."""

from __future__ import annotations

import pytest

from crashlens.plans import reports
from tests import golden


@pytest.fixture(scope="module")
def t(spark):
    return golden.tables(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_male_fatality_counts_a_crash_once(t):
    # Two killed males in crash 1 count once; crash 2 is the other.
    assert rows(reports.male_fatality_crashes(t["persons"])) == [(2,)]


def test_two_wheelers_count_units_not_charges(t):
    # Unit (2,2) has no charge and counts; unit (3,1) keeps its V4 row, an UNKNOWN body style.
    assert rows(reports.two_wheeler_count(t["units"])) == [(3,)]


def test_top_female_state_can_be_a_placeholder(t):
    assert rows(reports.top_female_state(t["persons"])) == [("Unknown", 3, 1)]


def test_casualty_band_ties_and_null_totals(t):
    # ECHO ties DELTA at the cut and wins on the label; FOXTROT's NULL deaths make its total NULL, ranked last.
    assert rows(reports.casualty_makes_band(t["units"])) == [("ECHO", 1, 5), ("FOXTROT", None, 6)]


def test_top_ethnicity_counts_units_through_one_person(t):
    assert rows(reports.top_ethnicity_by_body_style(t["units"], t["persons"])) == [
        ("CAR", "E1", 2), ("MOTORCYCLE", "E1", 1), ("POLICE MOTORCYCLE", "E1", 1), ("VAN", "NA", 1)
    ]


def test_top_alcohol_zips_keep_leading_zero(t):
    assert rows(reports.top_alcohol_zips(t["persons"])) == [("01234", 2, 1), ("75001", 1, 2)]


def test_insured_severe_no_damage_repeats_crash_per_unit(t):
    assert rows(reports.insured_severe_no_damage(t["units"], t["damages"])) == [(1,), (1,)]


def test_top_colors_and_states_count_everyone(t):
    assert rows(reports.top_colors(t["units"])) == [("BLUE", 2, 2), ("GREEN", 1, 3), ("RED", 6, 1)]
    assert rows(reports.top_states(t["persons"])) == [("S1", 5, 1), ("S2", 3, 2)]


def test_top_speeding_makes_multiply_per_unit(t):
    # Unit (1,1) counts 2 states x 1 speeding driver x 2 licensed persons = 4 times.
    got = reports.top_speeding_makes(t["units"], t["persons"], t["charges"]).collect()
    assert sorted((r[2], r[0], r[1]) for r in got) == [(1, "ALPHA", 4), (2, "BRAVO", 2), (3, "NA", 1), (4, None, 1)]


def test_match_factors_sum_to_report_counts(t):
    factors = reports.speeding_match_factors(t["units"], t["persons"], t["charges"])
    per_make = {}
    for r in factors.collect():
        assert r.match_count == r.state_matches * r.speeding_matches * r.licensed_matches > 0
        per_make[r.VEH_MAKE_ID] = per_make.get(r.VEH_MAKE_ID, 0) + r.match_count
    assert per_make == {"ALPHA": 4, "BRAVO": 2, "NA": 1, None: 1}


def test_empty_tables_give_zero_or_no_rows(spark, t):
    empty = {k: v.limit(0) for k, v in t.items()}
    assert rows(reports.male_fatality_crashes(empty["persons"])) == [(0,)]
    assert rows(reports.two_wheeler_count(empty["units"])) == [(0,)]
    assert rows(reports.top_female_state(empty["persons"])) == []
    assert rows(reports.casualty_makes_band(empty["units"])) == []
    assert rows(reports.top_ethnicity_by_body_style(empty["units"], empty["persons"])) == []
    assert rows(reports.top_alcohol_zips(empty["persons"])) == []
    assert rows(reports.insured_severe_no_damage(empty["units"], empty["damages"])) == []
    assert rows(reports.top_speeding_makes(empty["units"], empty["persons"], empty["charges"])) == []
