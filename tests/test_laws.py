"""Laws the results must obey whatever the data, checked on the odd and sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from tests.conftest import data_dir
from tests.util import bag, by_key

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_death_rollups_sum_to_overall(spark, scale):
    d = data_dir(scale)
    o = jobs.death_coverage_overall(spark, d).collect()[0]
    for job in (jobs.death_coverage_by_year, jobs.death_coverage_by_month, jobs.death_coverage_by_sex_year,
                jobs.death_coverage_by_region, jobs.death_coverage_by_rurality):
        t = job(spark, d).agg(F.sum("deaths").alias("d"), F.sum("deaths_in_census").alias("c")).collect()[0]
        assert (t.d, t.c) == (o.deaths, o.deaths_in_census), job.__name__
    rows = jobs.death_coverage_by_year(spark, d).collect()
    assert all(r.deaths_in_census <= r.deaths for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_unmatched_postcodes_add_up(spark, scale):
    d = data_dir(scale)
    unmatched = jobs.death_postcode_unmatched(spark, d).agg(F.sum("n")).collect()[0][0] or 0
    rate = jobs.postcode_linkage_rate(spark, d).agg(F.sum("n"), F.sum("linked")).collect()[0]
    assert unmatched == rate[0] - rate[1]


@pytest.mark.parametrize("scale", SCALES)
def test_funnel_never_grows(spark, scale):
    for r in jobs.sample_flow(spark, data_dir(scale)).collect():
        assert r.n_census >= r.n_real_resp >= r.n_real_resp_ur >= r.n_linked


@pytest.mark.parametrize("scale", SCALES)
def test_cohort_never_grows(spark, scale):
    sizes = [r.n for r in jobs.cohort_size_by_year(spark, data_dir(scale)).orderBy("year").collect()]
    assert sizes == sorted(sizes, reverse=True)


@pytest.mark.parametrize("scale", SCALES)
def test_hospital_counts_agree(spark, scale):
    d = data_dir(scale)
    cov = by_key(jobs.hospital_coverage(spark, d), "type")
    n = by_key(jobs.patients_by_type(spark, d), "type")
    assert {k: v["hosp"] for k, v in cov.items()} == {k: v["n"] for k, v in n.items()}
    assert all(v["hosp_in_census"] <= v["hosp"] for v in cov.values())
    by_year = by_key(jobs.hospital_coverage_by_year(spark, d), "year", "type")
    n_year = by_key(jobs.patients_by_year_type(spark, d), "year", "type")
    assert {k: v["hosp"] for k, v in by_year.items()} == {k: v["n"] for k, v in n_year.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_coding_rates_are_fractions(spark, scale):
    for r in jobs.coding_missingness(spark, data_dir(scale)).collect():
        for rate in (r.missing_rate_diag, r.missing_rate_op):
            assert rate is None or 0.0 <= rate <= 1.0


@pytest.mark.parametrize("scale", SCALES)
def test_join_audit_laws(spark, scale):
    for r in jobs.join_audit(spark, data_dir(scale)).collect():
        assert r.rows_after >= r.rows_before >= r.n_unmatched


def test_join_audit_counts_match_the_joins(spark):
    d = data_dir("odd")
    a = by_key(jobs.join_audit(spark, d), "join_name")
    assert a["linkage"]["rows_after"] == jobs.linked_cohort(spark, d).count()
    assert a["postcode"]["rows_after"] == jobs.deaths_geocoded(spark, d).count()
    assert a["hospital_cohort"]["rows_after"] == jobs.hospital_cohort_link(spark, d).count()


@pytest.mark.parametrize("scale", SCALES)
def test_cohort_definitions_nest(spark, scale):
    for r in jobs.cohort_definitions(spark, data_dir(scale)).collect():
        assert r.in_hospital_cohort <= r.in_death_cohort and r.in_population_cohort <= r.in_death_cohort


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("odd")
    base = bag(jobs.death_coverage_summary(spark, d).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert bag(jobs.death_coverage_summary(spark, d).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_patient_counts_within_five_percent(spark, scale):
    d = data_dir(scale)
    exact = by_key(jobs.patients_by_year_type(spark, d), "year", "type")
    for k, r in by_key(jobs.patients_by_year_type_approx(spark, d), "year", "type").items():
        assert abs(r["n_approx"] - exact[k]["n"]) <= 0.05 * exact[k]["n"]
    exact_t = by_key(jobs.patients_by_type(spark, d), "type")
    for k, r in by_key(jobs.patients_by_type_approx(spark, d), "type").items():
        assert abs(r["n_approx"] - exact_t[k]["n"]) <= 0.05 * exact_t[k]["n"]


@pytest.mark.parametrize("scale", SCALES)
def test_duplicate_rate_by_key_equals_whole_row_comparison(spark, scale):
    from cohortlens.plans.quality import episode_duplicate_rate
    from cohortlens.sources.tables import CohortTables

    ep = CohortTables(spark, data_dir(scale)).episodes()
    assert bag(episode_duplicate_rate(ep).collect()) == bag(episode_duplicate_rate(ep, row_key=None).collect())


def test_weighted_members_equal_row_level_linked_cohort(spark, tmp_path):
    from cohortlens.plans import cohort as cohort_plans
    from cohortlens.plans import population
    from cohortlens.sources.tables import CohortTables
    from tests.tables import write_tables

    t = CohortTables(spark, data_dir("odd"))
    census = [r.asDict() for r in t.census().collect()]
    linkage = [r.asDict() for r in t.linkage().collect()]
    # One made-up person gets a third of all linkage rows, with mixed priorities and methods.
    hot = next(r["census_person_id"] for r in census if r["present_in_census"] == 1 and r["cen_pr_flag"] == 1
               and r["uresindpuk11_census"] == 1 and r["present_in_cenmortlink"] == 1 and r["region_code_census"] != "W92000004"
               and r["region_code_census"] is not None)
    extra = [{"census_person_id": hot, "key_seq": 1 + i % 12, "priority": [1, 2, None][i % 3],
              "matching_method": ["deterministic", "Probabilistic ", None][i % 3], "prob_score": [None, 0.7, 0.9][i % 3]}
             for i in range(len(linkage) // 2)]
    folder = write_tables(spark, str(tmp_path / "hot"), {"census_persons": census, "person_linkage": linkage + extra})
    h = CohortTables(spark, folder)
    rows = cohort_plans.linked_cohort(h.census(), h.linkage())
    for attr, fn in (("priority", cohort_plans.linkage_by_priority), ("key_seq", cohort_plans.linkage_by_match_key)):
        weighted = cohort_plans.members_with_linkage(h.census(), h.linkage(), [attr])
        assert bag(fn(weighted).collect()) == bag(fn(rows).collect())
    weighted = cohort_plans.members_with_linkage(h.census(), h.linkage(), [])
    assert bag(population.midyear_population(weighted).collect()) == bag(population.midyear_population(rows).collect())
    eng = rows.where("country = 'England'").withColumn("m", cohort_plans.normalised_method())
    brute = {r.m: (r.n, r.k) for r in eng.groupBy("m").agg(F.count(F.lit(1)).alias("n"), F.count("prob_score").alias("k")).collect()}
    got = {r.matching_method: (r.n, r.n_scored) for r in cohort_plans.linkage_by_method(h.census(), h.linkage()).collect()}
    assert got == brute
