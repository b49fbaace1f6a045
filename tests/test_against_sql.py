"""Every analysis with a reference SQL statement agrees with it, computed by DuckDB."""

import pytest

from cohortlens import jobs, steps
from cohortlens.plans import coding, cohort, deaths, extracts, figures, hospital, outcomes, population, quality
from tests.conftest import data_dir, duck
from tests.util import bag

CASES = {
    "deaths_geocoded": (jobs.deaths_geocoded, deaths.DEATHS_GEOCODED_SQL),
    "postcode_linkage_rate": (jobs.postcode_linkage_rate, deaths.POSTCODE_LINKAGE_RATE_SQL),
    "death_coverage_cells": (jobs.death_coverage_cells, deaths.DEATH_COVERAGE_CELLS_SQL),
    "death_coverage_overall": (jobs.death_coverage_overall, deaths.DEATH_COVERAGE_OVERALL_SQL),
    "death_coverage_by_year": (jobs.death_coverage_by_year, deaths.DEATH_COVERAGE_BY_YEAR_SQL),
    "death_coverage_by_sex_year_band": (jobs.death_coverage_by_sex_year_band, deaths.DEATH_COVERAGE_BY_SEX_YEAR_BAND_SQL),
    "death_coverage_by_sex_band": (jobs.death_coverage_by_sex_band, deaths.DEATH_COVERAGE_BY_SEX_BAND_SQL),
    "death_coverage_by_sex": (jobs.death_coverage_by_sex, deaths.DEATH_COVERAGE_BY_SEX_SQL),
    "death_coverage_summary": (jobs.death_coverage_summary, deaths.DEATH_COVERAGE_SUMMARY_SQL),
    "death_coverage_by_month": (jobs.death_coverage_by_month, deaths.DEATH_COVERAGE_BY_MONTH_SQL),
    "death_coverage_by_sex_year": (jobs.death_coverage_by_sex_year, deaths.DEATH_COVERAGE_BY_SEX_YEAR_SQL),
    "death_coverage_by_region": (jobs.death_coverage_by_region, deaths.DEATH_COVERAGE_BY_REGION_SQL),
    "death_coverage_by_rurality": (jobs.death_coverage_by_rurality, deaths.DEATH_COVERAGE_BY_RURALITY_SQL),
    "death_postcode_unmatched": (jobs.death_postcode_unmatched, deaths.DEATH_POSTCODE_UNMATCHED_SQL),
    "postcode_key_collisions": (jobs.postcode_key_collisions, deaths.POSTCODE_KEY_COLLISIONS_SQL),
    "mortality_extract": (jobs.mortality_extract, extracts.MORTALITY_EXTRACT_SQL),
    "mortality_extract_by_registration": (jobs.mortality_extract_by_registration, extracts.MORTALITY_EXTRACT_BY_REGISTRATION_SQL),
    "death_date_parse_failures": (jobs.death_date_parse_failures, quality.DEATH_DATE_PARSE_FAILURES_SQL),
    "death_duplicate_registrations": (jobs.death_duplicate_registrations, quality.DEATH_DUPLICATE_REGISTRATIONS_SQL),
    "hospital_contacts": (jobs.hospital_contacts, hospital.HOSPITAL_CONTACTS_SQL),
    "patient_year_age": (jobs.patient_year_age, hospital.PATIENT_YEAR_AGE_SQL),
    "patients_by_type": (jobs.patients_by_type, hospital.PATIENTS_BY_TYPE_SQL),
    "patients_by_year_type": (jobs.patients_by_year_type, hospital.PATIENTS_BY_YEAR_TYPE_SQL),
    "hospital_cohort_link": (jobs.hospital_cohort_link, hospital.HOSPITAL_COHORT_LINK_SQL),
    "hospital_coverage": (jobs.hospital_coverage, hospital.HOSPITAL_COVERAGE_SQL),
    "hospital_coverage_by_age": (jobs.hospital_coverage_by_age, hospital.HOSPITAL_COVERAGE_BY_AGE_SQL),
    "hospital_coverage_by_year": (jobs.hospital_coverage_by_year, hospital.HOSPITAL_COVERAGE_BY_YEAR_SQL),
    "episode_duplicate_rate": (jobs.episode_duplicate_rate, quality.EPISODE_DUPLICATE_RATE_SQL),
    "hospital_dob_sentinel_rate": (jobs.hospital_dob_sentinel_rate, quality.HOSPITAL_DOB_SENTINEL_RATE_SQL),
    "episode_coding_unified": (jobs.episode_coding_unified, coding.EPISODE_CODING_UNIFIED_SQL),
    "coding_missingness": (jobs.coding_missingness, coding.CODING_MISSINGNESS_SQL),
    "coding_validity": (jobs.coding_validity, coding.CODING_VALIDITY_SQL),
    "sample_flow": (jobs.sample_flow, cohort.SAMPLE_FLOW_SQL),
    "linked_cohort": (jobs.linked_cohort, cohort.LINKED_COHORT_SQL),
    "linkage_by_priority": (jobs.linkage_by_priority, cohort.LINKAGE_BY_PRIORITY_SQL),
    "linkage_by_match_key": (jobs.linkage_by_match_key, cohort.LINKAGE_BY_MATCH_KEY_SQL),
    "cohort_definitions": (jobs.cohort_definitions, cohort.COHORT_DEFINITIONS_SQL),
    "census_duplicate_keys": (jobs.census_duplicate_keys, quality.CENSUS_DUPLICATE_KEYS_SQL),
    "linkage_duplicate_persons": (jobs.linkage_duplicate_persons, quality.LINKAGE_DUPLICATE_PERSONS_SQL),
    "midyear_population": (jobs.midyear_population, population.MIDYEAR_POPULATION_SQL),
    "cohort_size_by_year": (jobs.cohort_size_by_year, population.COHORT_SIZE_BY_YEAR_SQL),
    "population_vs_estimates": (jobs.population_vs_estimates, population.POPULATION_VS_ESTIMATES_SQL),
    "population_join_audit": (jobs.population_join_audit, population.POPULATION_JOIN_AUDIT_SQL),
    "population_coverage_by_sex": (jobs.population_coverage_by_sex, population.POPULATION_COVERAGE_BY_SEX_SQL),
    "population_coverage_by_year": (jobs.population_coverage_by_year, population.POPULATION_COVERAGE_BY_YEAR_SQL),
    "population_coverage_by_band_sex": (jobs.population_coverage_by_band_sex, population.POPULATION_COVERAGE_BY_BAND_SEX_SQL),
    "population_coverage_by_band": (jobs.population_coverage_by_band, population.POPULATION_COVERAGE_BY_BAND_SQL),
    "population_estimates_check": (jobs.population_estimates_check, population.POPULATION_ESTIMATES_CHECK_SQL),
    "figure_series": (jobs.figure_series, figures.FIGURE_SERIES_SQL),
    "join_audit": (jobs.join_audit, quality.JOIN_AUDIT_SQL),
    "death_registration_delay": (jobs.death_registration_delay, quality.DEATH_REGISTRATION_DELAY_SQL),
    "census_deaths_registered": (jobs.census_deaths_registered, quality.CENSUS_DEATHS_REGISTERED_SQL),
    "episode_admission_outside_year": (jobs.episode_admission_outside_year, quality.EPISODE_ADMISSION_OUTSIDE_YEAR_SQL),
    "linkage_by_method": (jobs.linkage_by_method, cohort.LINKAGE_BY_METHOD_SQL),
    "cohort_survival": (jobs.cohort_survival, outcomes.COHORT_SURVIVAL_SQL),
    "hospital_admission_chains": (jobs.hospital_admission_chains, outcomes.HOSPITAL_ADMISSION_CHAINS_SQL),
    "hospital_mortality": (jobs.hospital_mortality, outcomes.HOSPITAL_MORTALITY_SQL),
    "table_scan": (steps.table_scan, steps.TABLE_SCAN_SQL),
    "table_family_scan": (steps.table_family_scan, steps.TABLE_FAMILY_SCAN_SQL),
    "csv_scan": (steps.csv_scan, steps.CSV_SCAN_SQL),
    "csv_sink": (steps.csv_sink, steps.CSV_SINK_SQL),
    "project_rename": (steps.project_rename, steps.PROJECT_RENAME_SQL),
    "derive_columns": (steps.derive_columns, steps.DERIVE_COLUMNS_SQL),
    "filter_rows": (steps.filter_rows, steps.FILTER_ROWS_SQL),
    "date_window": (steps.date_window, steps.DATE_WINDOW_SQL),
    "drop_null_keys": (steps.drop_null_keys, steps.DROP_NULL_KEYS_SQL),
    "alive_at": (steps.alive_at, steps.ALIVE_AT_SQL),
    "exclude_partial_period": (steps.exclude_partial_period, steps.EXCLUDE_PARTIAL_PERIOD_SQL),
    "missing_code_flag": (steps.missing_code_flag, steps.MISSING_CODE_FLAG_SQL),
    "link_events": (steps.link_events, steps.LINK_EVENTS_SQL),
    "distinct_rows": (steps.distinct_rows, steps.DISTINCT_ROWS_SQL),
    "sort_rows": (steps.sort_rows, population.MIDYEAR_POPULATION_SQL),
    "preview_rows": (steps.preview_rows, steps.PREVIEW_ROWS_SQL),
    "union_ragged": (steps.union_ragged, steps.UNION_RAGGED_SQL),
    "normalise_key": (steps.normalise_key, steps.NORMALISE_KEY_SQL),
    "parse_dates": (steps.parse_dates, steps.PARSE_DATES_SQL),
    "anchor_date": (steps.anchor_date_step, steps.ANCHOR_DATE_STEP_SQL),
    "age_in_days": (steps.age_in_days, hospital.HOSPITAL_CONTACTS_SQL),
    "death_coverage_report": (jobs.death_coverage_report, deaths.DEATH_COVERAGE_SUMMARY_SQL),
    "hospital_coverage_report": (jobs.hospital_coverage_report, hospital.HOSPITAL_COVERAGE_SQL),
    "sample_flow_report": (jobs.sample_flow_report, cohort.SAMPLE_FLOW_SQL),
    "population_coverage_report": (jobs.population_coverage_report, population.POPULATION_COVERAGE_BY_BAND_SQL),
    "coding_quality_report": (jobs.coding_quality_report, coding.CODING_MISSINGNESS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    job, sql = CASES[name]
    df = job(spark, tables)
    got = df.collect()
    res = duck(tables).execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert bag(got) == bag(res.fetchall())
