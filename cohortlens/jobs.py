"""One entry point per analysis: ``name(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the six inputs as ``<table>.parquet``
(census_persons, death_registrations, postcode_directory, person_linkage,
hospital_episodes, population_estimates), or a :class:`CohortTables` that
also names catalog tables. Each function builds its plan from those tables and returns it lazily; nothing is collected. Functions
marked as writing put their tables under the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import SparkSession

from cohortlens import __version__
from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.operators.cohort import cohort_definitions as _cohort_definitions
from cohortlens.operators.cohort import population_cohort
from cohortlens.operators.linkage import join_audit as _join_audit
from cohortlens.plans import case_controls, coding, cohort, deaths, disclosure, extracts, figures, follow_up, hospital, intervals, outcomes, population, quality, reports, response, unlinked, upkeep
from cohortlens.session import run_folder
from cohortlens.sources.sinks import completed_outputs, mark_committed, read_current, read_published, replace_table, versioned_name
from cohortlens.sources.tables import SCHEMAS, CohortTables, files_fingerprint
from cohortlens.streaming.coverage import run_coding_missingness_stream, run_death_coverage_stream
from cohortlens.streaming.register import current_register, run_death_register_stream

CFG: StudyConfig = DEFAULT


def _t(spark: SparkSession, tables_dir: str | CohortTables) -> CohortTables:
    return tables_dir if isinstance(tables_dir, CohortTables) else CohortTables(spark, tables_dir)


# --- deaths --------------------------------------------------------------


def deaths_geocoded(spark, tables_dir):
    """Deaths from census day to 30 December 2021 with the postcode directory's geography and a matched-postcode flag."""
    t = _t(spark, tables_dir)
    return deaths.deaths_geocoded(t.deaths(), t.postcodes(), CFG)


def postcode_linkage_rate(spark, tables_dir):
    """Per year of death: deaths in the window, those whose postcode matched the directory, and the share."""
    return deaths.postcode_linkage_rate(deaths_geocoded(spark, tables_dir))


def _england_linked(spark, tables_dir):
    t = _t(spark, tables_dir)
    return deaths.england_deaths_linked(deaths_geocoded(spark, tables_dir), t.census(), CFG)


def death_coverage_cells(spark, tables_dir):
    """Base cube of English deaths by age, sex, year and month, with how many were found in the cohort."""
    return deaths.death_coverage_cells(_england_linked(spark, tables_dir))


def death_coverage_overall(spark, tables_dir):
    """Share of English deaths found in the cohort, over all years and sex codes."""
    return deaths.death_coverage_overall(death_coverage_cells(spark, tables_dir))


def death_coverage_by_year(spark, tables_dir):
    """Share of English deaths found in the cohort, per year of death (the flagship result)."""
    return deaths.death_coverage_by_year(death_coverage_cells(spark, tables_dir))


def death_coverage_by_sex_year_band(spark, tables_dir):
    """Death coverage per sex code, year of death and ten-year age band."""
    return deaths.death_coverage_by_sex_year_band(death_coverage_cells(spark, tables_dir), CFG)


def death_coverage_by_sex_band(spark, tables_dir):
    """Death coverage per sex and age band over all years, male and female codes only."""
    return deaths.death_coverage_by_sex_band(death_coverage_cells(spark, tables_dir), CFG)


def death_coverage_by_sex(spark, tables_dir):
    """Death coverage per sex over all years and ages, male and female codes only."""
    return deaths.death_coverage_by_sex(death_coverage_cells(spark, tables_dir), CFG)


def death_coverage_summary(spark, tables_dir):
    """Overall, by-sex, by-year and by-sex-and-band death coverage in one table, 'All' on each margin."""
    return deaths.death_coverage_summary(death_coverage_cells(spark, tables_dir), CFG)


def death_coverage_by_age_band_year(spark, tables_dir):
    """Death coverage per year and ten-year age band, 'All' on each margin."""
    return deaths.death_coverage_by_age_band_year(death_coverage_cells(spark, tables_dir), CFG)


def death_coverage_gaps(spark, tables_dir):
    """Per year, English deaths by the step at which their link to the cohort fails."""
    return follow_up.death_coverage_gaps(deaths_geocoded(spark, tables_dir), _t(spark, tables_dir).census(), CFG)


def death_coverage_by_month(spark, tables_dir):
    """Monthly series of death coverage, one row per year and month of death."""
    return deaths.death_coverage_by_month(death_coverage_cells(spark, tables_dir))


def death_coverage_by_sex_year(spark, tables_dir):
    """Death coverage per sex code and year of death, all sex codes kept."""
    return deaths.death_coverage_by_sex_year(death_coverage_cells(spark, tables_dir))


def death_coverage_by_region(spark, tables_dir):
    """Death coverage per region of the death's postcode."""
    return deaths.death_coverage_by_area(_england_linked(spark, tables_dir), "rgn")


def death_coverage_by_rurality(spark, tables_dir):
    """Death coverage per rural-urban class of the death's postcode."""
    return deaths.death_coverage_by_area(_england_linked(spark, tables_dir), "ru11ind")


def death_postcode_unmatched(spark, tables_dir):
    """Cleaned death postcodes in the window that match no directory postcode, with their deaths."""
    return deaths.death_postcode_unmatched(deaths_geocoded(spark, tables_dir))


def postcode_key_collisions(spark, tables_dir):
    """Directory postcodes that coincide once spaces are removed (they would repeat deaths)."""
    return deaths.postcode_key_collisions(_t(spark, tables_dir).postcodes())


# --- extracts and death data quality --------------------------------------


def _version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d")


def _extract(spark, tables_dir, date_column: str, name: str, version: str | None):
    t = _t(spark, tables_dir)
    table, _ = extracts.save_mortality_extract(
        t.deaths(), name, version or _version(), CFG.extract_start, CFG.extract_end, date_column, location=run_folder(spark, "tables")
    )
    return read_current(spark, table)


def mortality_extract(spark, tables_dir, version: str | None = None):
    """Writes table ``deaths_2011_2022_<version>`` (today's date by default) and its quarantine, returns the extract."""
    return _extract(spark, tables_dir, "DOD", "deaths_2011_2022", version)


def mortality_extract_by_registration(spark, tables_dir, version: str | None = None):
    """Writes table ``deaths_registered_2011_2022_<version>`` (today's date by default) and its quarantine, returns the extract."""
    return _extract(spark, tables_dir, "DOR", "deaths_registered_2011_2022", version)


def death_date_parse_failures(spark, tables_dir):
    """Registrations whose date of death is missing or not a real yyyyMMdd date, unchanged; written as a quarantine table."""
    failures = quality.death_date_parse_failures(_t(spark, tables_dir).deaths())
    return _outputs(spark, "death_dates").put("quarantine", lambda: failures)


def death_link_candidates(spark, tables_dir):
    """Census persons whose number is one typing error away from that of a death the census doesn't know."""
    t = _t(spark, tables_dir)
    return unlinked.death_link_candidates(t.deaths(), t.census())


def probabilistic_death_links(spark, tables_dir, least: float = 0.9):
    """Likely census persons for deaths without a usable number, by date of death, sex, age and region.

    Writes the compared records and table ``agreement``: how often each point agrees among links and other pairs.
    """
    t = _t(spark, tables_dir)
    out = _outputs(spark, "death_links")
    registrations = out.put("deaths", lambda: unlinked.death_points(unlinked.unlinked_deaths(t.deaths(), t.census()), t.postcodes(), CFG))
    persons = out.put("persons", lambda: unlinked.person_points(unlinked.unlinked_persons(t.census(), t.deaths()), CFG))
    counts = unlinked.agreement_counts(registrations, persons)
    fitted = unlinked.fit_mixture(counts) if counts else unlinked.NO_PAIRS
    out.put("agreement", lambda: unlinked.agreement_rates(spark, fitted))
    return unlinked.likely_pairs(registrations, persons, counts, fitted, least)


def death_duplicate_registrations(spark, tables_dir):
    """Patient numbers registered dead more than once, with their number of distinct death dates."""
    return quality.death_duplicate_registrations(_t(spark, tables_dir).deaths())


def death_registration_delay(spark, tables_dir):
    """Per year of death: registration delays, late registrations and unreadable registration dates."""
    return quality.death_registration_delay(_t(spark, tables_dir).deaths(), CFG)


def census_deaths_registered(spark, tables_dir):
    """Per year of death in the census file: linked deaths whose number has a registration."""
    t = _t(spark, tables_dir)
    return quality.census_deaths_registered(t.census(), t.deaths())


# --- hospital -------------------------------------------------------------


def hospital_contacts(spark, tables_dir):
    """Distinct contacts (number, birth date, year, type) with age in days; saved as table ``hes_contacts``, replacing it."""
    name = "hes_contacts"
    hospital.save_hospital_contacts(_t(spark, tables_dir).episodes(), name, os.path.join(run_folder(spark, "tables"), name), CFG)
    return read_current(spark, name).select(*hospital.CONTACT_KEYS, "age")


def patient_year_age(spark, tables_dir):
    """Youngest age in whole years per patient number, hospital year and type."""
    return hospital.patient_year_age_from_episodes(_t(spark, tables_dir).episodes(), CFG)


def _studied_episodes(spark, tables_dir):
    return _t(spark, tables_dir).episodes().where(hospital.in_table_family(CFG))


def patients_by_type(spark, tables_dir):
    """Distinct identified patients per hospital type over all years."""
    return hospital.patients_by_type(_studied_episodes(spark, tables_dir))


def patients_by_year_type(spark, tables_dir):
    """Distinct identified patients per hospital year and type."""
    return hospital.patients_by_year_type(_studied_episodes(spark, tables_dir))


def patients_by_type_approx(spark, tables_dir):
    """HyperLogLog estimate of distinct identified patients per type (within 5%)."""
    return hospital.patients_by_type_approx(_t(spark, tables_dir).episodes(), CFG)


def patients_by_year_type_approx(spark, tables_dir):
    """HyperLogLog estimate of distinct identified patients per year and type (within 5%)."""
    return hospital.patients_by_year_type_approx(_t(spark, tables_dir).episodes(), CFG)


def hospital_cohort_link(spark, tables_dir):
    """Identified patient-year rows flagged 1 when the number is in the non-Welsh cohort, else 0."""
    return hospital.hospital_cohort_link(patient_year_age(spark, tables_dir), _t(spark, tables_dir).census(), CFG)


def _coverage_by(spark, tables_dir, keys):
    t = _t(spark, tables_dir)
    flagged = hospital.flag_patients(hospital.identified_patients(t.episodes(), keys, CFG), t.census(), CFG)
    return hospital.coverage_of_patients(flagged, keys)


def hospital_coverage(spark, tables_dir):
    """Share of distinct identified patients found in the non-Welsh cohort, per hospital type."""
    return _coverage_by(spark, tables_dir, ["type"])


def hospital_coverage_by_year(spark, tables_dir):
    """Share of distinct identified patients found in the non-Welsh cohort, per year and type."""
    return _coverage_by(spark, tables_dir, ["year", "type"])


def hospital_coverage_by_age(spark, tables_dir):
    """Hospital patient coverage per type, split into ages up to 10 and over 10."""
    link = hospital.hospital_cohort_link(patient_year_age(spark, tables_dir), _t(spark, tables_dir).census(), CFG, distinct_cohort=True)
    return hospital.hospital_coverage_by_age(link, CFG)


def patient_sketches(spark, tables_dir):
    """Approximate distinct patients per type over every span of years, from one stored sketch per year and type."""
    folder = run_folder(spark, os.path.join("patient_sketches", uuid.uuid4().hex))
    upkeep.save_patient_sketches(_t(spark, tables_dir).episodes(), folder, CFG.years, CFG)
    return upkeep.patients_over_spans(upkeep.read_patient_sketches(spark, folder), CFG)


def episode_duplicate_rate(spark, tables_dir):
    """Exact duplicate episode rows per hospital year and type."""
    return quality.episode_duplicate_rate(_t(spark, tables_dir).episodes())


def episode_admission_outside_year(spark, tables_dir):
    """Episodes admitted before or after their table's financial year, per year and type."""
    return quality.episode_admission_outside_year(_t(spark, tables_dir).episodes(), CFG)


def hospital_dob_sentinel_rate(spark, tables_dir):
    """Episodes whose birth date is the missing-value sentinel or unusable, per year and type."""
    return quality.hospital_dob_sentinel_rate(_t(spark, tables_dir).episodes(), CFG)


# --- coding quality ---------------------------------------------------------


def episode_coding_unified(spark, tables_dir):
    """Admitted and outpatient episodes with diagnosis and procedure status under one name each."""
    return coding.episode_coding_unified(_t(spark, tables_dir).episodes(), CFG)


def coding_missingness(spark, tables_dir):
    """Missing diagnosis and procedure status counts and rates for every year 2011-2021 and type."""
    return coding.coding_missingness(episode_coding_unified(spark, tables_dir), CFG)


def coding_validity(spark, tables_dir):
    """Share of validly coded diagnoses and procedures per type, pooled over the years."""
    return coding.coding_validity(coding_missingness(spark, tables_dir))


# --- cohort construction ------------------------------------------------------


def sample_flow(spark, tables_dir):
    """Inclusion funnel of the census cohort by country."""
    return cohort.sample_flow(_t(spark, tables_dir).census(), CFG)


def linked_cohort(spark, tables_dir):
    """Census persons passing all four inclusion criteria, with parsed dates, country and linkage rows."""
    t = _t(spark, tables_dir)
    return cohort.linked_cohort(t.census(), t.linkage(), CFG)


def linkage_by_priority(spark, tables_dir):
    """Linked English cohort rows per linkage priority, sorted, NULL last."""
    t = _t(spark, tables_dir)
    return cohort.linkage_by_priority(cohort.members_with_linkage(t.census(), t.linkage(), ["priority"], cfg=CFG))


def linkage_by_match_key(spark, tables_dir):
    """Linked English cohort rows per match key."""
    t = _t(spark, tables_dir)
    return cohort.linkage_by_match_key(cohort.members_with_linkage(t.census(), t.linkage(), ["key_seq"], cfg=CFG))


def linkage_by_method(spark, tables_dir):
    """Linked English cohort rows per matching method, with match-score figures."""
    t = _t(spark, tables_dir)
    return cohort.linkage_by_method(t.census(), t.linkage(), CFG)


def cohort_definitions(spark, tables_dir):
    """Each census person's membership of the death, hospital and population cohorts."""
    return _cohort_definitions(_t(spark, tables_dir).census(), CFG)


def cohort_analysis_file(spark, tables_dir, version: str | None = None):
    """One row per cohort member with follow-up, death and hospital contacts; saved as table ``cohort_analysis_<version>``."""
    t = _t(spark, tables_dir)
    name = versioned_name("cohort_analysis", version or _version())
    return read_current(spark, replace_table(follow_up.cohort_analysis_file(t.census(), t.episodes(), CFG), name, os.path.join(run_folder(spark, "tables"), name)))


def cohort_mortality_rates(spark, tables_dir):
    """Deaths, days at risk and death rates of the cohort per year, sex and age band."""
    return follow_up.cohort_mortality_rates(_t(spark, tables_dir).census(), CFG)


def cohort_survival(spark, tables_dir):
    """Survival curves of the cohort from census day on, by sex and age band, with 95% bounds."""
    return outcomes.cohort_survival(_t(spark, tables_dir).census(), CFG)


def hospital_admission_chains(spark, tables_dir):
    """Admissions of one patient less than 30 days apart, joined into chains."""
    return outcomes.hospital_admission_chains(_t(spark, tables_dir).episodes(), CFG)


def hospital_mortality(spark, tables_dir):
    """Hospital contacts and deaths within 30 days of the last one, per type and calendar year."""
    t = _t(spark, tables_dir)
    return outcomes.hospital_mortality(t.episodes(), t.deaths(), CFG)


def cohort_case_controls(spark, tables_dir, seed: int = 1):
    """Every death in the cohort with up to five people alike who outlived it; writes how many cases have how many."""
    out = _outputs(spark, "case_controls")
    matched = out.put("matched", lambda: case_controls.cohort_case_controls(_t(spark, tables_dir).census(), seed, cfg=CFG))
    out.put("cases_by_controls", lambda: case_controls.cases_by_controls(matched))
    return matched


def linkage_weights(spark, tables_dir):
    """Weights that let linked respondents stand for all; writes them, and linked and unlinked respondents per category."""
    people = response.respondents(_t(spark, tables_dir).census(), CFG)
    out = _outputs(spark, "linkage_weights")
    chances = out.put("chances", lambda: response.with_chances(spark, response.link_counts(people)))
    out.put("linked_by_category", lambda: response.linked_by_category(chances))
    return out.put("weights", lambda: response.linkage_weights(people, chances))


def linkage_conflict_report(spark, tables_dir):
    """Linked records that contradict each other, per check; writes the compared values, conflicts apart, for review."""
    t = _t(spark, tables_dir)
    out = _outputs(spark, "linkage_conflicts")
    return follow_up.linkage_conflicts(out.put("compared_links", lambda: follow_up.compared_links(t.census(), t.deaths(), t.episodes(), CFG), ["conflict"]))


def census_duplicate_keys(spark, tables_dir):
    """Repeated values of the census link keys, which would inflate joined counts."""
    return quality.census_duplicate_keys(_t(spark, tables_dir).census())


def linkage_duplicate_persons(spark, tables_dir):
    """Persons with more than one linkage row, and whether they are in the census."""
    t = _t(spark, tables_dir)
    return quality.linkage_duplicate_persons(t.linkage(), t.census())


# --- population -------------------------------------------------------------


def midyear_population(spark, tables_dir):
    """Cohort members alive on 30 June of 2011-2021, by age at that date, sex and country."""
    t = _t(spark, tables_dir)
    return population.midyear_population(cohort.members_with_linkage(t.census(), t.linkage(), [], cfg=CFG), CFG)


def cohort_size_by_year(spark, tables_dir):
    """Total cohort members alive at each mid-year."""
    return population.cohort_size_by_year(midyear_population(spark, tables_dir))


def population_vs_estimates(spark, tables_dir):
    """Mid-year cohort counts, top-coded at 90 and before 2021, beside the matching estimate."""
    return population.population_vs_estimates(midyear_population(spark, tables_dir), _t(spark, tables_dir).estimates(), CFG)


def population_join_audit(spark, tables_dir):
    """Rows before and after the estimates join, and joined rows without an estimate."""
    return population.population_join_audit(midyear_population(spark, tables_dir), _t(spark, tables_dir).estimates(), CFG)


def population_coverage_by_sex(spark, tables_dir):
    """Cohort as a percentage of England's estimated population, per year and sex."""
    return population.population_coverage_by_sex(population_vs_estimates(spark, tables_dir))


def population_coverage_by_year(spark, tables_dir):
    """Cohort as a percentage of England's estimated population, per year."""
    return population.population_coverage_by_year(population_vs_estimates(spark, tables_dir))


def population_coverage_by_country_year(spark, tables_dir):
    """Cohort as a percentage of each country's estimated population, per year."""
    return population.population_coverage_by_country_year(population_vs_estimates(spark, tables_dir))


def cohort_population_weights(spark, tables_dir):
    """Weight per member that makes the cohort add up to the first mid-year's estimates.

    Writes table ``estimates_without_members``: estimate cells that no member stands for.
    """
    t = _t(spark, tables_dir)
    _outputs(spark, "population_weights").put("estimates_without_members", lambda: follow_up.estimates_without_members(t.census(), t.estimates(), CFG))
    return follow_up.cohort_population_weights(t.census(), t.estimates(), CFG)


def population_coverage_by_band_sex(spark, tables_dir):
    """Cohort percentage per year, age band and sex, with each year and sex also as band 'All'."""
    return population.population_coverage_by_band_sex(population_vs_estimates(spark, tables_dir), CFG)


def population_coverage_by_band(spark, tables_dir):
    """Cohort percentage per year and age band, with each year also as band 'All'."""
    return population.population_coverage_by_band(population_vs_estimates(spark, tables_dir), CFG)


def population_estimates_check(spark, tables_dir):
    """Estimate cells that repeat or lack a figure."""
    return population.population_estimates_check(_t(spark, tables_dir).estimates())


# --- cross-cutting --------------------------------------------------------------


def figure_series(spark, tables_dir):
    """Data behind the seven report charts, as percentages with one-decimal labels."""
    deaths_plotted = figures.death_figures(death_coverage_cells(spark, tables_dir), CFG)
    return figures.figure_series(deaths_plotted, figures.population_figures(population_vs_estimates(spark, tables_dir), CFG))


def coverage_intervals(spark, tables_dir):
    """95% intervals of yearly death and hospital coverage and of their changes from year to year."""
    t = _t(spark, tables_dir)
    patients = hospital.flag_patients(hospital.identified_patients(t.episodes(), ["year", "type"], CFG), t.census(), CFG)
    yearly = intervals.death_years(_england_linked(spark, tables_dir)).unionByName(intervals.patient_years(patients))
    classes = _outputs(spark, "coverage_intervals").put("classes", lambda: intervals.alike(yearly))
    return intervals.coverage_intervals(classes)


def join_audit(spark, tables_dir):
    """Row counts around the four left joins of the analyses, one row per join."""
    t = _t(spark, tables_dir)
    england = deaths_geocoded(spark, tables_dir).where(f"ctry = '{CFG.england_code}'")
    patients = patient_year_age(spark, tables_dir).where("newnhsno_hes IS NOT NULL")
    return (
        _join_audit(deaths.deaths_in_window(t.deaths(), CFG), "pcd", deaths.directory_keys(t.postcodes()), "dir_pcd", "postcode")
        .unionByName(_join_audit(england, "nhsno", t.census(), "nhsno_deaths", "death_cohort"))
        .unionByName(_join_audit(patients, "newnhsno_hes", hospital.hospital_cohort(t.census(), CFG), "cohort_nhsno", "hospital_cohort"))
        .unionByName(_join_audit(population_cohort(t.census(), CFG), "census_person_id", t.linkage(), "census_person_id", "linkage"))
    )


# --- reports -----------------------------------------------------------------


def _code_fingerprint() -> str:
    """Hash of the package's source files: any change to the code changes it."""
    root = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha1(__version__.encode())
    for folder, _, files in sorted(os.walk(root)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(folder, f), "rb") as fh:
                    h.update(f.encode() + fh.read())
    return h.hexdigest()[:12]


def _outputs(spark, name: str) -> reports.Outputs:
    """A fresh output folder for one call of a report."""
    return reports.Outputs(spark, run_folder(spark, os.path.join("reports", name, uuid.uuid4().hex)), resume=False)


def death_coverage_report(spark, tables_dir):
    """Writes the death-coverage tables (match rate, cells, summary, months, years, figures 1-3); returns the summary."""
    return reports.death_coverage_report(_t(spark, tables_dir), _outputs(spark, "death_coverage"), CFG)


def hospital_coverage_report(spark, tables_dir):
    """Saves the contacts, reads them for patient counts, a preview and coverage by type and age; returns coverage by type."""
    contacts = hospital_contacts(spark, tables_dir)
    return reports.hospital_coverage_report(_t(spark, tables_dir), _outputs(spark, "hospital_coverage"), CFG, contacts)


def sample_flow_report(spark, tables_dir):
    """Writes the funnel and linked-cohort counts by priority and match key; returns the funnel."""
    return reports.sample_flow_report(_t(spark, tables_dir), _outputs(spark, "sample_flow"), CFG)


def population_coverage_report(spark, tables_dir):
    """Writes the mid-year, estimates, audit and coverage tables and figures 4-7; returns coverage by band."""
    return reports.population_coverage_report(_t(spark, tables_dir), _outputs(spark, "population_coverage"), CFG)


def coding_quality_report(spark, tables_dir):
    """Writes missing-coding rates and pooled valid rates; returns the missing-coding table."""
    return reports.coding_quality_report(_t(spark, tables_dir), _outputs(spark, "coding_quality"), CFG)


def hospital_yearly_tables_report(spark, tables_dir):
    """Patients, coverage and missing coding per year and type, from one catalog table per hospital type and year.

    The tables' names follow ``yearly`` of :class:`CohortTables`; writes contacts, coverage by type and by age, and missing coding.
    """
    return reports.hospital_yearly_tables_report(_t(spark, tables_dir), _outputs(spark, "hospital_yearly_tables"), CFG)


def release_disclosure_check(spark, tables_dir):
    """Counts of the published death coverage, with those hidden that would reveal a few people.

    Writes both files with the hidden counts and the coverage that rests on them left blank.
    """
    cells = death_coverage_cells(spark, tables_dir)
    out = _outputs(spark, "disclosure")
    counts = out.put("counts", lambda: disclosure.published_counts(deaths.death_coverage_summary(cells, CFG), deaths.death_coverage_by_month(cells), CFG))
    checked = disclosure.release_disclosure_check(counts, cfg=CFG)
    for file in ("summary", "month"):
        out.put(f"death_coverage_{file}", lambda file=file: disclosure.with_blanks(checked, file))
    return checked


# The published result files and the analysis that each one holds.
RELEASE_FILES = {
    "deaths_coverage.csv": death_coverage_cells,
    "coverage_summary_df.csv": death_coverage_summary,
    "deaths_coverage_by_year_month.csv": death_coverage_by_month,
    "overall_coverage_hosp.csv": hospital_coverage,
    "overall_coverage_hosp_11.csv": hospital_coverage_by_age,
    "flow_chart.csv": sample_flow,
    "n_linkage_type.csv": linkage_by_priority,
    "n_linkage_type_matchkey.csv": linkage_by_match_key,
    "census_pop.csv": midyear_population,
    "coverage_by_year.csv": population_coverage_by_band,
    "hos_diag_missing.csv": coding_missingness,
}


def results_release(spark, tables_dir, folder: str | None = None):
    """Writes the published CSV result files to ``folder``, reads each back to compare it, and returns their row counts."""
    results = {file: lambda job=job: job(spark, tables_dir) for file, job in RELEASE_FILES.items()}
    return reports.results_release(results, folder or run_folder(spark, os.path.join("releases", uuid.uuid4().hex)), _outputs(spark, "release"))


def cohort_profile_run(spark, tables_dir, run: str | None = None, estimates_csv: str | None = None):
    """Runs every analysis; a stopped run resumes while inputs, code and settings are unchanged, a finished one starts afresh.

    ``run`` names the run's folder, which then refuses other inputs. Every
    finished run keeps its own numbered folder, so its tables stay readable.
    """
    t = _t(spark, tables_dir)
    inputs = [path for name in SCHEMAS for path in t.files(name, CFG)] + ([estimates_csv] if estimates_csv else [])
    key = f"{estimates_csv}|{files_fingerprint(spark, inputs)}|{_code_fingerprint()}|{CFG.fingerprint()}"
    tag = f"cohort_profile-{hashlib.sha1(key.encode()).hexdigest()[:12]}"
    base = run_folder(spark, os.path.join("runs", run or tag))
    known = completed_outputs(spark, f"{base}/_inputs")
    if known and tag not in known:
        raise ValueError(f"run {run!r} was made from other inputs, code or settings; choose another name")
    mark_committed(spark, f"{base}/_inputs", tag)
    attempt = str(len(completed_outputs(spark, f"{base}/_finished")))
    manifest = reports.cohort_profile_run(t, reports.Outputs(spark, f"{base}/{attempt}"), CFG, estimates_csv=estimates_csv)
    mark_committed(spark, f"{base}/_finished", attempt)
    return manifest


def source_profile_run(spark, tables_dir, run: str | None = None):
    """Runs every analysis where the sources lie (see :class:`CohortTables`) and returns the profile's main figures.

    Resumes a stopped run like :func:`cohort_profile_run`, whose tables it writes.
    """
    manifest = cohort_profile_run(spark, tables_dir, run)
    return reports.headline_figures(spark, {r.output: r.path for r in manifest.select("output", "path").collect()}, CFG)


# --- streams ----------------------------------------------------------------


def _stream_folder(spark, name: str) -> str:
    return run_folder(spark, os.path.join("streams", name, uuid.uuid4().hex))


def _stream_source(t: CohortTables, table: str) -> tuple[str, str | None]:
    """Folder to stream for one input table, and the file name to look for where the table is a single file."""
    files = t.read(table).inputFiles()
    folder, name = os.path.split(files[0])
    return folder, name if len(files) == 1 else None


def death_coverage_stream(spark, tables_dir):
    """Death coverage by year kept current as registrations arrive (here streamed to the end of the file)."""
    t = _t(spark, tables_dir)
    work = _stream_folder(spark, "death_coverage")
    source, glob = _stream_source(_t(spark, tables_dir), "death_registrations")
    q = run_death_coverage_stream(spark, source, t.postcodes(), t.census(), work, CFG, glob=glob)
    q.awaitTermination()
    return read_published(spark, os.path.join(work, "result"))


def coding_missingness_stream(spark, tables_dir):
    """Missing-coding rates per year and type kept current as episodes arrive (here streamed to the end of the file)."""
    work = _stream_folder(spark, "coding_missingness")
    source, glob = _stream_source(_t(spark, tables_dir), "hospital_episodes")
    q = run_coding_missingness_stream(spark, source, work, CFG, glob=glob)
    q.awaitTermination()
    return read_published(spark, os.path.join(work, "result"))


def death_register_stream(spark, tables_dir):
    """One row per deceased person from registrations and later corrections (here streamed to the end of the file)."""
    work = _stream_folder(spark, "death_register")
    source, glob = _stream_source(_t(spark, tables_dir), "death_registrations")
    run_death_register_stream(spark, source, work, glob=glob).awaitTermination()
    return current_register(spark, work)
