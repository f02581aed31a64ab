"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from crashlens.plans import (
    basic, batch, casualties, driver_profiles, history, influence, ingest, jobs, publishing, quality, reports, upsert, vehicles,
)
from crashlens.streaming import jobs as streams
from tests.conftest import assert_same_rows

CASES = [
    ("dedup_persons", jobs.dedup_persons_job, reports.DEDUP_PERSONS_SQL),
    ("dedup_units", jobs.dedup_units_job, reports.DEDUP_UNITS_SQL),
    ("charge_per_person", jobs.charge_per_person_job, reports.CHARGE_PER_PERSON_SQL),
    ("note_per_crash", jobs.note_per_crash_job, reports.NOTE_PER_CRASH_SQL),
    ("person_per_unit", jobs.person_per_unit_job, reports.PERSON_PER_UNIT_SQL),
    ("no_damage_crashes", jobs.no_damage_crashes_job, reports.NO_DAMAGE_CRASHES_SQL),
    ("severely_damaged_units", jobs.severely_damaged_units_job, reports.SEVERELY_DAMAGED_UNITS_SQL),
    ("insured_units", jobs.insured_units_job, reports.INSURED_UNITS_SQL),
    ("severe_insured_units", jobs.severe_insured_units_job, reports.SEVERE_INSURED_UNITS_SQL),
    ("speeding_drivers", jobs.speeding_drivers_job, reports.SPEEDING_DRIVERS_SQL),
    ("licensed_persons", jobs.licensed_persons_job, reports.LICENSED_PERSONS_SQL),
    ("top_colors", jobs.top_colors_job, reports.TOP_COLORS_SQL),
    ("top_states", jobs.top_states_job, reports.TOP_STATES_SQL),
    ("state_person_ranking", jobs.state_person_ranking_job, reports.STATE_PERSON_RANKING_SQL),
    ("units_in_top_colors", jobs.units_in_top_colors_job, reports.UNITS_IN_TOP_COLORS_SQL),
    ("speeding_match_factors", jobs.speeding_match_factors_job, reports.SPEEDING_MATCH_FACTORS_SQL),
    ("casualties_by_make", jobs.casualties_by_make_job, reports.CASUALTIES_BY_MAKE_SQL),
    ("ethnicity_counts_by_body_style", jobs.ethnicity_counts_by_body_style_job,
     reports.ETHNICITY_COUNTS_BY_BODY_STYLE_SQL),
    ("male_fatality_crashes", jobs.male_fatality_crashes_job, reports.MALE_FATALITY_CRASHES_SQL),
    ("two_wheeler_count", jobs.two_wheeler_count_job, reports.TWO_WHEELER_COUNT_SQL),
    ("top_female_state", jobs.top_female_state_job, reports.TOP_FEMALE_STATE_SQL),
    ("casualty_makes_band", jobs.casualty_makes_band_job, reports.CASUALTY_MAKES_BAND_SQL),
    ("top_ethnicity_by_body_style", jobs.top_ethnicity_by_body_style_job, reports.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    ("top_alcohol_zips", jobs.top_alcohol_zips_job, reports.TOP_ALCOHOL_ZIPS_SQL),
    ("insured_severe_no_damage", jobs.insured_severe_no_damage_job, reports.INSURED_SEVERE_NO_DAMAGE_SQL),
    ("top_speeding_makes", jobs.top_speeding_makes_job, reports.TOP_SPEEDING_MAKES_SQL),
    ("distinct_crash_count", jobs.distinct_crash_count_job, basic.DISTINCT_CRASH_COUNT_SQL),
    ("persons_per_injury_severity", jobs.persons_per_injury_severity_job, basic.PERSONS_PER_INJURY_SEVERITY_SQL),
    ("persons_by_gender_and_severity", jobs.persons_by_gender_and_severity_job,
     basic.PERSONS_BY_GENDER_AND_SEVERITY_SQL),
    ("top_color_per_make", jobs.top_color_per_make_job, basic.TOP_COLOR_PER_MAKE_SQL),
    ("top_charges", jobs.top_charges_job, basic.TOP_CHARGES_SQL),
    ("unit_casualties", jobs.unit_casualties_job, basic.UNIT_CASUALTIES_SQL),
    ("killed_persons", jobs.killed_persons_job, basic.KILLED_PERSONS_SQL),
    ("persons_known_state", jobs.persons_known_state_job, basic.PERSONS_KNOWN_STATE_SQL),
    ("two_wheeler_units", jobs.two_wheeler_units_job, basic.TWO_WHEELER_UNITS_SQL),
    ("drivers_with_zip", jobs.drivers_with_zip_job, basic.DRIVERS_WITH_ZIP_SQL),
    ("speed_charges", jobs.speed_charges_job, basic.SPEED_CHARGES_SQL),
    ("units_slim", jobs.units_slim_job, basic.UNITS_SLIM_SQL),
    ("snake_case_units", jobs.snake_case_units_job, basic.SNAKE_CASE_UNITS_SQL),
    ("units_with_damage_notes", jobs.units_with_damage_notes_job, basic.UNITS_WITH_DAMAGE_NOTES_SQL),
    ("persons_with_units", jobs.persons_with_units_job, basic.PERSONS_WITH_UNITS_SQL),
    ("persons_with_charges", jobs.persons_with_charges_job, basic.PERSONS_WITH_CHARGES_SQL),
    ("table_row_counts", jobs.table_row_counts_job, basic.TABLE_ROW_COUNTS_SQL),
    ("load_named_table", jobs.load_named_table_job, "SELECT * FROM units"),
    ("split_request_tokens", batch.split_request_tokens_job, batch.SPLIT_REQUEST_TOKENS_SQL),
    ("report_batch", batch.report_batch_job, batch.REPORT_BATCH_SQL),
    ("publish_report_tables", batch.publish_report_tables_job, batch.PUBLISH_REPORT_TABLES_SQL),
    ("ingest_crash_extract", ingest.ingest_crash_extract_job, ingest.INGEST_CRASH_EXTRACT_SQL),
    ("csv_roundtrip_units", jobs.csv_roundtrip_units_job, "SELECT * FROM units"),
    ("column_quality_profile", jobs.column_quality_profile_job, quality.COLUMN_QUALITY_PROFILE_SQL),
    ("conflicting_duplicates", jobs.conflicting_duplicates_job, quality.CONFLICTING_DUPLICATES_SQL),
    ("orphan_rows", jobs.orphan_rows_job, quality.ORPHAN_ROWS_SQL),
    ("late_arrivals", jobs.late_arrivals_job, quality.LATE_ARRIVALS_SQL),
    ("crash_summary", jobs.crash_summary_job, quality.CRASH_SUMMARY_SQL),
    ("repeat_vins", jobs.repeat_vins_job, vehicles.REPEAT_VINS_SQL),
    ("vin_crash_components", jobs.vin_crash_components_job, vehicles.VIN_CRASH_COMPONENTS_SQL),
    ("upsert_latest_units", upsert.upsert_latest_units_job, upsert.UPSERT_LATEST_UNITS_SQL),
    ("upsert_latest_persons", upsert.upsert_latest_persons_job, upsert.UPSERT_LATEST_PERSONS_SQL),
    ("stream_ingest_units", streams.stream_ingest_units_job, streams.STREAM_INGEST_UNITS_SQL),
    ("stream_daily_casualties", streams.stream_daily_casualties_job, streams.STREAM_DAILY_CASUALTIES_SQL),
    ("stream_hourly_speed_charges", streams.stream_hourly_speed_charges_job,
     streams.STREAM_HOURLY_SPEED_CHARGES_SQL),
    ("stream_dedup_persons", streams.stream_dedup_persons_job, streams.STREAM_DEDUP_PERSONS_SQL),
    ("stream_male_fatality_count", streams.stream_male_fatality_count_job, reports.MALE_FATALITY_CRASHES_SQL),
    ("stream_report_refresh", streams.stream_report_refresh_job,
     "SELECT report_id AS position, report_id, rank, group_key, item, value FROM (" + batch.REPORT_ROWS_SQL + ")"),
    ("driver_age_severity", jobs.driver_age_severity_job, driver_profiles.DRIVER_AGE_SEVERITY_SQL),
    ("unit_history", history.unit_history_job, history.UNIT_HISTORY_SQL),
    ("killed_count_restatements", history.killed_count_restatements_job, history.KILLED_COUNT_RESTATEMENTS_SQL),
    ("crash_severity_by_hour", history.crash_severity_by_hour_job, history.CRASH_SEVERITY_BY_HOUR_SQL),
    ("casualty_patterns", casualties.casualty_patterns_job, casualties.CASUALTY_PATTERNS_SQL),
    ("make_casualty_ratio", casualties.make_casualty_ratio_job, casualties.MAKE_CASUALTY_RATIO_SQL),
    ("public_person_release", publishing.public_person_release_job, publishing.PUBLIC_PERSON_RELEASE_SQL),
    ("unify_labels", publishing.unify_labels_job, publishing.UNIFY_LABELS_SQL),
    ("fill_vehicle_gaps", vehicles.fill_vehicle_gaps_job, vehicles.FILL_VEHICLE_GAPS_SQL),
    ("collision_partner_casualties", vehicles.collision_partner_casualties_job, vehicles.COLLISION_PARTNER_CASUALTIES_SQL),
    ("reports_without_largest_crash", influence.reports_without_largest_crash_job, influence.REPORTS_WITHOUT_LARGEST_CRASH_SQL),
    ("stream_fatal_speeding_cases", streams.stream_fatal_speeding_cases_job, streams.STREAM_FATAL_SPEEDING_CASES_SQL),
    ("licence_label_outcomes", jobs.licence_label_outcomes_job, driver_profiles.LICENCE_LABEL_OUTCOMES_SQL),
]

# Jobs slow enough to run on the smallest folder only.
SLOW = {"stream_dedup_persons", "stream_report_refresh", "upsert_latest_units", "upsert_latest_persons",
        "ingest_crash_extract", "stream_ingest_units"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, sf_small, name, job, sql):
    folder = sf_small if name in SLOW else odd
    assert_same_rows(job(spark, folder), sql, folder)
