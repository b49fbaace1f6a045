"""Yearly updates, stored sketches and coverage intervals."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.plans import intervals, upkeep
from cohortlens.plans.hospital import hospital_contacts
from cohortlens.sources.sinks import published
from cohortlens.sources.tables import CohortTables
from tests.conftest import data_dir


def contacts(spark, folder):
    return {tuple(r) for r in spark.read.parquet(*published(spark, folder).values()).select("newnhsno_hes", "dob_hes", "year", "type").collect()}


def test_a_delivery_replaces_its_own_year_only(spark, tmp_path):
    episodes = CohortTables(spark, data_dir("odd")).episodes()
    folder, years = str(tmp_path / "contacts"), [2019, 2020, 2021]
    first, second = (episodes.where(c) for c in ("epikey % 5 <> 0", "epikey % 7 <> 0 AND year = 2021"))
    upkeep.update_contacts(first, folder, years)
    before, files = contacts(spark, folder), published(spark, folder)
    rows = upkeep.update_contacts(second, folder, [2021]).collect()
    after = contacts(spark, folder)
    keys = ["newnhsno_hes", "dob_hes", "year", "type"]
    assert after == {c for c in before if c[2] < 2021} | {tuple(r) for r in hospital_contacts(second).select(*keys).collect()}
    assert {y: p for y, p in published(spark, folder).items() if y != "2021"} == {y: p for y, p in files.items() if y != "2021"}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for c in before | after:
        for i, counted in enumerate((c in before, c in before - after, c in after - before, c in after)):
            want[c[2], c[3]][i] += counted
    assert {(r.year, r.type): list(r)[2:] for r in rows} == want
    assert all(r.n_removed == r.n_added == 0 for r in upkeep.update_contacts(second, folder, [2021]).collect())


def test_an_update_that_stopped_leaves_the_old_year(spark, tmp_path):
    episodes = CohortTables(spark, data_dir("sf0.001")).episodes()
    folder = str(tmp_path / "contacts")
    upkeep.update_contacts(episodes, folder, [2021])
    before = contacts(spark, folder)
    broken = episodes.withColumn("dob_hes", F.when(F.col("epikey") % 50 == 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("dob_hes")))
    with pytest.raises(Exception, match="stopped"):
        upkeep.update_contacts(broken, folder, [2021])
    assert contacts(spark, folder) == before


def test_sketches_count_patients_over_any_span(spark, tmp_path):
    episodes = CohortTables(spark, data_dir("sf0.01")).episodes()
    folder = str(tmp_path / "sketches")
    for years in ([2015], list(range(2011, 2015)), list(range(2016, 2022)), [2015]):  # the last one again
        upkeep.save_patient_sketches(episodes, folder, years)
    rows = {(r.type, r.first_year, r.last_year): r.n_approx for r in upkeep.patients_over_spans(upkeep.read_patient_sketches(spark, folder)).collect()}
    seen = defaultdict(set)
    for r in episodes.where("newnhsno_hes IS NOT NULL AND NOT (type = 'ae' AND year > 2019)").select("type", "year", "newnhsno_hes").distinct().collect():
        seen[r.type, r.year].add(r.newnhsno_hes)
        seen["All", r.year].add(r.newnhsno_hes)
    spans = [(t, a, b) for t, end in (("apc", 2021), ("op", 2021), ("ae", 2019), ("All", 2021)) for a in range(2011, end + 1) for b in range(a, end + 1)]
    assert rows.keys() == set(spans)
    for t, a, b in spans:
        exact = len(set().union(*(seen[t, y] for y in range(a, b + 1))))
        assert abs(rows[t, a, b] - exact) <= 0.05 * exact
    for r in jobs.patient_sketches(spark, data_dir("sf0.01")).collect():
        assert abs(r.n_approx - rows[r.type, r.first_year, r.last_year]) <= 0.05 * r.n_approx


def test_intervals_are_as_wide_as_theory_says(spark):
    tables = data_dir("sf0.01")
    rows = {(r.analysis, r.year, r.type): r for r in jobs.coverage_intervals(spark, tables).collect()}
    plain = {("deaths", r.dodyr, None): (r.deaths, r.coverage) for r in jobs.death_coverage_by_year(spark, tables).collect()}
    plain |= {("hospital", r.year, r.type): (r.hosp, r.coverage) for r in jobs.hospital_coverage_by_year(spark, tables).collect()}
    assert rows.keys() == plain.keys()
    for key, (n, coverage) in plain.items():
        r, before = rows[key], rows.get((key[0], key[1] and key[1] - 1, key[2]))
        assert math.isclose(r.coverage, coverage) and r.low <= r.coverage <= r.high
        assert (r.change is None) == (before is None) and (before is None or math.isclose(r.change, coverage - before.coverage, abs_tol=1e-12))
        if n >= 50:
            reach = 1.96 * math.sqrt(coverage * (1 - coverage) / n)
            allowed = max(0.4 * reach, 2 / n)
            assert abs(r.low - max(0, coverage - reach)) <= allowed and abs(r.high - min(1, coverage + reach)) <= allowed


def test_one_person_with_most_rows_widens_the_interval(spark):
    people = [("a", 1000, 1000)] + [(f"p{i}", 1, i % 2) for i in range(1000)]
    yearly = spark.createDataFrame([("deaths", 2015, None, *p) for p in people], "analysis string, year int, type string, person string, n int, found int")
    (r,) = intervals.coverage_intervals(intervals.alike(yearly)).collect()
    assert abs(r.low - 0.5) < 0.05 and r.high > 0.85 and r.change is None
