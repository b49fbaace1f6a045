"""Whole analyses that write their tables, and a resumable run of the full cohort profile.

A report writes each of its tables as Parquet under an output folder and
hands results on through the written tables, not through cached memory:
a written table cuts the lineage, survives the loss of executors, and is
the file a reader of the report gets. After a table's write commits, a
marker is recorded under ``<folder>/_state``; with ``resume=True`` a table
with a marker is reused as is, so a run stopped half-way picks up where it
left off (a table written but not yet marked is simply written again).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.plans import coding, cohort, deaths, extracts, figures, hospital, population
from cohortlens.sources.sinks import completed_outputs, mark_committed, write_csv, write_parquet
from cohortlens.sources.tables import ESTIMATES_SCHEMA, CohortTables, read_csv_table


@dataclass
class Outputs:
    """Writes named tables under ``root``; with ``resume`` a committed table is not written again."""

    spark: SparkSession
    root: str
    resume: bool = True
    written: dict[str, str] = field(default_factory=dict)
    reused: set[str] = field(default_factory=set)
    _done: set[str] | None = None

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def put(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """Write ``build()`` as table ``name`` unless already complete; return the table as read back."""
        p = self.path(name)
        state = os.path.join(self.root, "_state")
        if self.resume and self._done is None:
            self._done = completed_outputs(self.spark, state)
        if self.resume and name in self._done:
            self.reused.add(name)
        else:
            write_parquet(build(), p, partition_by)
            if self.resume:
                mark_committed(self.spark, state, name)
        self.written[name] = p
        return self.spark.read.parquet(p)


def death_coverage_report(tables: CohortTables, out: Outputs, cfg: StudyConfig = DEFAULT, deaths_df: DataFrame | None = None) -> DataFrame:
    """Geocode deaths, report postcode matching, link to the cohort and write the coverage tables.

    Returns the coverage summary. ``deaths_df`` replaces the raw
    registrations, e.g. by a saved mortality extract.
    """
    d = deaths_df if deaths_df is not None else tables.deaths()
    geo = deaths.deaths_geocoded(d, tables.postcodes(), cfg)
    out.put("postcode_linkage_rate", lambda: deaths.postcode_linkage_rate(geo))
    cells = out.put("death_coverage_cells", lambda: deaths.death_coverage_cells(deaths.england_deaths_linked(geo, tables.census(), cfg)))
    summary = out.put("death_coverage_summary", lambda: deaths.death_coverage_summary(cells, cfg))
    out.put("death_coverage_by_month", lambda: deaths.death_coverage_by_month(cells))
    out.put("death_coverage_by_year", lambda: deaths.death_coverage_by_year(cells))
    out.put("death_figures", lambda: figures.death_figures(cells, cfg))
    return summary


def write_contacts(tables: CohortTables, out: Outputs, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return out.put("hospital_contacts", lambda: hospital.hospital_contacts(tables.contact_episodes(cfg), cfg), ["year"])


def coded_episodes(tables: CohortTables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Admitted and outpatient episodes with diagnosis and procedure status, from whichever layout the tables have."""
    return coding.episode_coding_unified(tables.episodes(), cfg) if tables.yearly is None else tables.yearly_codes(cfg)


def hospital_coverage_report(tables: CohortTables, out: Outputs, cfg: StudyConfig = DEFAULT, contacts: DataFrame | None = None) -> DataFrame:
    """Youngest ages, patient counts, cohort link and coverage by type and age split.

    ``contacts`` is the saved contacts extract; without it the contacts are written
    first. Ages and linked rows are written once and then read by the rest.
    """
    saved = contacts if contacts is not None else write_contacts(tables, out, cfg)
    pya = out.put("patient_year_age", lambda: hospital.patient_year_age(saved, cfg))
    out.put("patients_by_type", lambda: hospital.patients_by_type(pya))
    out.put(
        "patient_year_age_preview",
        lambda: pya.orderBy("year", "type", F.col("newnhsno_hes").asc_nulls_last()).limit(100),
    )
    link = out.put("hospital_cohort_link", lambda: hospital.hospital_cohort_link(pya, tables.census(), cfg, distinct_cohort=True))
    coverage = out.put("hospital_coverage", lambda: hospital.hospital_coverage(link))
    out.put("hospital_coverage_by_age", lambda: hospital.hospital_coverage_by_age(link, cfg))
    return coverage


def sample_flow_report(tables: CohortTables, out: Outputs, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Funnel by country, then English linked-cohort counts by priority (sorted) and match key."""
    flow = out.put("sample_flow", lambda: cohort.sample_flow(tables.census(), cfg))
    linked = out.put("linkage_counts", lambda: cohort.linkage_counts(tables.census(), tables.linkage(), cfg))
    out.put("linkage_by_priority", lambda: cohort.linkage_by_priority(linked))
    out.put("linkage_by_match_key", lambda: cohort.linkage_by_match_key(linked))
    return flow


def read_estimates_csv(spark: SparkSession, path: str, row_names: bool = False) -> DataFrame:
    """Population estimates from a headed CSV with the declared schema.

    Columns are found by name, so row numbers written by R are ignored with or
    without ``row_names``; ``NA`` is NULL in every column.
    """
    return read_csv_table(spark, path, ESTIMATES_SCHEMA, null_text="NA")


def population_coverage_report(
    tables: CohortTables, out: Outputs, cfg: StudyConfig = DEFAULT, estimates_csv: str | None = None, row_names: bool = False
) -> DataFrame:
    """Mid-year cohort against estimates: join checks and coverage by year, sex and band.

    Estimates come from the tables folder, or from a headed CSV with the
    declared estimates schema when ``estimates_csv`` is given.
    """
    spark = out.spark
    est = read_estimates_csv(spark, estimates_csv, row_names) if estimates_csv else tables.estimates()
    members = cohort.members_with_linkage(tables.census(), tables.linkage(), [], cfg=cfg)
    midyear = out.put(
        "midyear_population",
        lambda: population.midyear_population(members, cfg).orderBy(
            "year", F.col("country").asc_nulls_last(), F.col("sex").asc_nulls_last(), F.col("age").asc_nulls_last()
        ),
    )
    out.put("cohort_size_by_year", lambda: population.cohort_size_by_year(midyear))
    pve = out.put("population_vs_estimates", lambda: population.population_vs_estimates(midyear, est, cfg))
    out.put("population_join_audit", lambda: population.population_join_audit(midyear, est, cfg))
    out.put("population_coverage_by_sex", lambda: population.population_coverage_by_sex(pve))
    out.put("population_coverage_by_year", lambda: population.population_coverage_by_year(pve))
    out.put("population_coverage_by_band_sex", lambda: population.population_coverage_by_band_sex(pve, cfg))
    by_band = out.put("population_coverage_by_band", lambda: population.population_coverage_by_band(pve, cfg))
    out.put("population_figures", lambda: figures.population_figures(pve, cfg))
    return by_band


def coding_quality_report(tables: CohortTables, out: Outputs, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Missing-coding table per year and type, written, plus pooled valid rates per type."""
    miss = out.put("coding_missingness", lambda: coding.coding_missingness(coded_episodes(tables, cfg), cfg))
    out.put("coding_validity", lambda: coding.coding_validity(miss))
    return miss


def hospital_yearly_tables_report(tables: CohortTables, out: Outputs, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Hospital coverage and coding quality per year and type, from one catalog table per type and year.

    Returns a row for every table: its episodes, distinct identified patients,
    those in the cohort, and the missing-coding rates (NULL for emergency data).
    """
    episodes = tables.contact_episodes(cfg)
    hospital_coverage_report(tables, out, cfg, out.put("hospital_contacts", lambda: hospital.hospital_contacts(episodes, cfg), ["year"]))
    link = out.spark.read.parquet(out.written["hospital_cohort_link"])
    missing = out.put("coding_missingness", lambda: coding.coding_missingness(tables.yearly_codes(cfg), cfg))
    every = [(y, t) for y in cfg.years for t in cfg.hospital_types if t != cfg.emergency_type or y <= cfg.emergency_last_year]
    keys = ["year", "type"]

    def rows() -> DataFrame:
        return (
            out.spark.createDataFrame(every, "year int, type string")
            .join(episodes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), keys, "left")
            .join(hospital.hospital_coverage_by_year(link), keys, "left")
            .join(missing.drop("n"), keys, "left")
            .select(*keys, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "hosp_in_census", "hosp")), "coverage", "missing_rate_diag", "missing_rate_op")
        )

    return out.put("hospital_yearly_tables", rows)


def results_release(results: Mapping[str, Callable[[], DataFrame]], folder: str, out: Outputs) -> DataFrame:
    """Write each result as a headed CSV under ``folder``, replacing it whole, and return ``file`` and ``n_rows``.

    Each result is computed once and kept in ``out``; its CSV is read back by
    column name and must hold the same rows. Sorted results keep their order.
    """
    counts = []
    for file, build in results.items():
        result = build()
        write_parquet(result, out.path(file))
        kept = out.spark.read.parquet(out.path(file))
        back = read_csv_table(out.spark, write_csv(kept, os.path.join(folder, file)), kept.schema)
        n = back.count()
        if n != kept.count() or not back.exceptAll(kept).isEmpty():
            raise ValueError(f"{file} does not read back as it was written")
        counts.append((file, n))
    return out.spark.createDataFrame(counts, "file string, n_rows bigint")


def cohort_profile_run(
    tables: CohortTables,
    out: Outputs,
    cfg: StudyConfig = DEFAULT,
    extract_version: str = "current",
    estimates_csv: str | None = None,
) -> DataFrame:
    """Every analysis of the cohort profile in dependency order, extracts first.

    The mortality extract feeds the death analysis and the contacts extract
    the hospital analysis, so each report reads the saved extract. Returns one row per
    written table: its name, path, row count and whether a previous run had
    already completed it.
    """
    spark = out.spark
    extract = out.put(
        f"deaths_2011_2022_{extract_version}",
        lambda: extracts.mortality_extract(tables.deaths(), cfg.extract_start, cfg.extract_end, "DOD"),
    )
    out.put(
        f"deaths_2011_2022_{extract_version}_quarantine",
        lambda: tables.deaths().where(extracts.parse_compact_date("DOD").isNull()),
    )
    contacts = write_contacts(tables, out, cfg)
    death_coverage_report(tables, out, cfg, deaths_df=extract)
    hospital_coverage_report(tables, out, cfg, contacts)
    sample_flow_report(tables, out, cfg)
    population_coverage_report(tables, out, cfg, estimates_csv)
    coding_quality_report(tables, out, cfg)
    parts = [
        spark.read.parquet(path).agg(
            F.lit(name).alias("output"),
            F.lit(path).alias("path"),
            F.count(F.lit(1)).alias("rows"),
            F.lit(name in out.reused).alias("reused"),
        )
        for name, path in out.written.items()
    ]
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return manifest


def headline_figures(spark: SparkSession, written: Mapping[str, str], cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The profile's main results, ``figure`` and ``value``, read from the tables of a finished run.

    A figure whose table lacks its row is NULL; the cohort's size is 0 without rows.
    """
    def rows(table: str, figure: Column, value: str, where: str = "true") -> DataFrame:
        return spark.read.parquet(written[table]).where(where).select(figure.alias("figure"), F.col(value).cast("double").alias("value"))

    found = [
        rows("death_coverage_summary", F.lit("death_coverage"), "coverage", " AND ".join(f"{c} = '{cfg.margin_label}'" for c in ("sex_label", "age_grp", "year"))),
        rows("hospital_coverage", F.concat(F.lit("hospital_coverage_"), "type"), "coverage"),
        spark.read.parquet(written["sample_flow"]).agg(F.coalesce(F.sum("n_linked"), F.lit(0)).cast("double").alias("value")).select(F.lit("cohort_size").alias("figure"), "value"),
        rows("population_coverage_by_year", F.concat(F.lit("population_coverage_"), F.col("year").cast("string")), "coverage"),
        rows("coding_validity", F.concat(F.lit("valid_diag_"), "type"), "valid_rate_diag"),
        rows("coding_validity", F.concat(F.lit("valid_proc_"), "type"), "valid_rate_proc"),
    ]
    figures_found = found[0]
    for part in found[1:]:
        figures_found = figures_found.unionByName(part)
    names = ["death_coverage", *(f"hospital_coverage_{t}" for t in cfg.hospital_types), "cohort_size"]
    names += [f"population_coverage_{y}" for y in (cfg.first_year, cfg.estimates_before_year - 1)]
    names += [f"valid_{what}_{t}" for what in ("diag", "proc") for t in cfg.coded_types]
    return spark.createDataFrame([(n,) for n in names], "figure string").join(figures_found, "figure", "left")
