"""Plan shape: reports stay in the JVM, never form a cartesian product, and push filters to the scan."""

from __future__ import annotations

import pytest

from crashlens.plans import reports
from crashlens.schema import CHARGES, PERSONS, UNITS
from crashlens.sources.tables import Extract

REPORTS = {
    "male_fatality_crashes": lambda x: reports.male_fatality_crashes(x.persons),
    "two_wheeler_count": lambda x: reports.two_wheeler_count(x.units),
    "top_female_state": lambda x: reports.top_female_state(x.persons),
    "casualty_makes_band": lambda x: reports.casualty_makes_band(x.units),
    "top_ethnicity_by_body_style": lambda x: reports.top_ethnicity_by_body_style(x.units, x.persons),
    "top_alcohol_zips": lambda x: reports.top_alcohol_zips(x.persons),
    "insured_severe_no_damage": lambda x: reports.insured_severe_no_damage(x.units, x.damages),
    "top_speeding_makes": lambda x: reports.top_speeding_makes(x.units, x.persons, x.charges),
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_plans_have_no_python_and_no_cartesian(spark, sf_small, name):
    text = plan_text(REPORTS[name](Extract(spark, sf_small)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_pre_dedup_filter_reaches_the_scan(spark, sf_small):
    text = plan_text(reports.top_alcohol_zips(Extract(spark, sf_small).persons))
    assert "IsNotNull(DRVR_ZIP)" in text


def test_persons_are_numbers_before_they_meet_their_charges(spark, sf_small):
    x = Extract(spark, sf_small)
    factors = reports.speeding_match_factors(x.units, x.persons, x.charges)
    plan = factors._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(plan) if "Join LeftOuter" in line and "PRSN_NBR" in line)
    assert " AS _driver" in plan[join + 1]


def test_speeding_factors_with_missing_person_numbers(spark):
    def table(spec, *rows):
        return spark.createDataFrame([tuple(r.get(c) for c in spec.names) for r in rows], spec.struct)

    # Made-up rows: a speeding driver, a passenger without a number who has a charge, one who adds to no factor.
    unit = {"CRASH_ID": 1, "UNIT_NBR": 1}
    known = {"DRVR_LIC_STATE_ID": "Texas", "DRVR_LIC_CLS_ID": "CLASS C"}
    persons = table(PERSONS, unit | known | {"PRSN_NBR": 1, "PRSN_TYPE_ID": "DRIVER"}, unit | known | {"PRSN_TYPE_ID": "DRIVER"}, unit | {"PRSN_NBR": 3})
    charges = table(CHARGES, unit | {"PRSN_NBR": 1, "CHARGE": "SPEEDING"}, unit | {"CHARGE": "SPEEDING"})
    units = table(UNITS, unit | {"VIN": "V", "VEH_MAKE_ID": "FORD", "VEH_COLOR_ID": "RED"})
    assert [tuple(r) for r in reports.speeding_match_factors(units, persons, charges).collect()] == [(1, 1, "FORD", 2, 1, 2, 4)]
