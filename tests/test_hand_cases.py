"""Hand-sized inputs whose results were worked out by hand from the analysis rules.

All persons, numbers and postcodes here are made up for the test.
"""

import datetime as dt

import pytest

from cohortlens import jobs
from cohortlens.plans import coding
from tests.tables import csv_rows, write_tables
from tests.util import by_key

CENSUS = """
census_person_id,present_in_census,present_in_cenmortlink,uresindpuk11_census,cen_pr_flag,region_code_census,sex_census,dob_census,dod_deaths,nhsno_deaths,final_nhs_number
P1,1,1,1,1,E12000001,1,1931-07-15,2015-06-30,N1,N1
P2,1,1,1,1,E12000001,2,1915-01-01,,,N2
P3,1,1,1,0,E12000002,2,1950-01-01,2011-03-27,N3,
P4,1,1,0,1,E12000002,1,1980-01-01,2015-02-01,N4,N4
P5,1,,1,1,W92000004,2,1990-01-01,,,N5
P6,1,1,1,1,W92000004,1,2001-06-01,,,N6
P7,1,1,1,1,,2,1970-01-01,,,N7
P8,0,1,1,1,E12000001,1,1960-01-01,,,N8
"""
CENSUS_INTS = ("present_in_census", "present_in_cenmortlink", "uresindpuk11_census", "cen_pr_flag")

DEATHS = """
NHSNO,DOD,DOR,dodyr,dodmt,ageinyrs,sex,pcdr
N1,20150630,20150701,2015,6,83,1,AA1  1AA
N3,20110327,20110401,2011,3,61,2,AA11AA
N4,20150201,20150210,2015,2,35,1,AA1 1AA
X1,20160101,20160110,2016,1,90,3,AA1 1AA
X2,20150101,20150110,2015,1,70,2,WW1 1WW
X3,20150101,20150110,2015,1,70,2,ZZ9 9ZZ
X4,20211231,20220110,2021,12,70,2,AA1 1AA
X5,20110326,20110410,2011,3,70,2,AA1 1AA
X6,20120230,20120310,2012,2,70,2,AA1 1AA
"""

POSTCODES = """
pcd,ctry,rgn,pcds,pcd2
AA1 1AA,E92000001,E12000001,AA1 1AA,AA1  1AA
WW1 1WW,W92000004,W99999999,WW1 1WW,WW1  1WW
"""

LINKAGE = """
census_person_id,key_seq,priority
P1,3,1
P6,4,2
"""

EPISODES = """
epikey,year,type,newnhsno_hes,dob_hes,diag_4_01,operstat
1,2011,apc,N1,1931-07-15 00:00:00,I10X,1
2,2011,apc,N1,1799-12-31 00:00:00,R69X,8
3,2011,apc,,1980-01-01 00:00:00,,
4,2011,apc,N6,2001-06-01 00:00:00,I10X,8
5,2012,apc,N6,2001-06-01 00:00:00,I10X,8
6,2011,op,N2,1799-12-31 00:00:00,I10X,1
7,2011,op,X7,,I10X,8
"""

ESTIMATES = """
age,sex,year,country,population
80,1,2011,England,2
90,2,2011,England,2
0,1,2011,England,100
90,2,2012,England,2
"""


def tables(extra_census: str = "") -> dict:
    return {
        "census_persons": csv_rows(CENSUS + extra_census, ints=CENSUS_INTS),
        "death_registrations": csv_rows(DEATHS, ints=("dodyr", "dodmt", "ageinyrs", "sex")),
        "postcode_directory": csv_rows(POSTCODES),
        "person_linkage": csv_rows(LINKAGE, ints=("key_seq", "priority")),
        "hospital_episodes": csv_rows(EPISODES, ints=("epikey", "year", "operstat")),
        "population_estimates": csv_rows(ESTIMATES, ints=("age", "sex", "year", "population")),
    }


@pytest.fixture(scope="module")
def hand(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("hand")), tables())


@pytest.fixture(scope="module")
def hand_repeated(spark, tmp_path_factory):
    # P1 appears twice, as a repeated census key would.
    repeat = "P1,1,1,1,1,E12000001,1,1931-07-15,2015-06-30,N1,N1\n"
    return write_tables(spark, str(tmp_path_factory.mktemp("hand_repeated")), tables(repeat))


def test_death_window_and_bad_dates(spark, hand):
    rows = jobs.deaths_geocoded(spark, hand).collect()
    assert sorted(r.nhsno for r in rows) == ["N1", "N3", "N4", "X1", "X2", "X3"]


def test_postcode_linkage_rate(spark, hand):
    got = by_key(jobs.postcode_linkage_rate(spark, hand), "dodyr")
    assert {y: (r["linked"], r["n"]) for y, r in got.items()} == {2011: (1, 1), 2015: (3, 4), 2016: (1, 1)}


def test_cells_keep_null_numerator(spark, hand):
    cells = by_key(jobs.death_coverage_cells(spark, hand), "ageinyrs")
    assert cells[83]["deaths_in_census"] == 1
    assert cells[61]["deaths_in_census"] == 1
    assert cells[35]["deaths_in_census"] == 0
    assert cells[90]["deaths_in_census"] is None and cells[90]["coverage"] is None
    assert cells[83]["dodym"] == dt.date(2015, 6, 1)


def test_overall_year_and_sex(spark, hand):
    o = jobs.death_coverage_overall(spark, hand).collect()[0]
    assert (o.deaths_in_census, o.deaths) == (2, 4)
    y = by_key(jobs.death_coverage_by_year(spark, hand), "dodyr")
    assert {k: (v["deaths_in_census"], v["deaths"]) for k, v in y.items()} == {2011: (1, 1), 2015: (1, 2), 2016: (0, 1)}
    s = by_key(jobs.death_coverage_by_sex(spark, hand), "sex_label")
    assert {k: (v["deaths_in_census"], v["deaths"]) for k, v in s.items()} == {"Male": (1, 2), "Female": (1, 1)}


def test_summary_margins(spark, hand):
    s = by_key(jobs.death_coverage_summary(spark, hand), "sex_label", "age_grp", "year")
    assert (s[("All", "All", "All")]["deaths"], s[("All", "All", "All")]["deaths_in_census"]) == (4, 2)
    assert s[("All", "All", "2016")]["deaths"] == 1
    assert s[("Male", "All", "All")]["deaths"] == 2
    assert s[("Female", "60-69", "All")]["deaths"] == 1
    assert not any(k[0] is None for k in s)


def test_repeated_census_key_counts_death_again(spark, hand_repeated):
    o = jobs.death_coverage_overall(spark, hand_repeated).collect()[0]
    assert (o.deaths_in_census, o.deaths) == (3, 5)
    h = by_key(jobs.hospital_coverage(spark, hand_repeated), "type")
    assert {k: (v["hosp_in_census"], v["hosp"]) for k, v in h.items()} == {"apc": (1, 2), "op": (1, 2)}


def test_patient_year_age(spark, hand):
    got = {(r.year, r.newnhsno_hes, r.type): r.age for r in jobs.patient_year_age(spark, hand).collect()}
    assert got[(2011, "N1", "apc")] == 80
    assert got[(2011, "N2", "op")] == 212
    assert got[(2011, "N6", "apc")] == 10 and got[(2012, "N6", "apc")] == 11
    assert got[(2011, "X7", "op")] is None
    assert got[(2011, None, "apc")] == 32


def test_hospital_coverage(spark, hand):
    h = by_key(jobs.hospital_coverage(spark, hand), "type")
    assert {k: (v["hosp_in_census"], v["hosp"]) for k, v in h.items()} == {"apc": (1, 2), "op": (1, 2)}
    a = by_key(jobs.hospital_coverage_by_age(spark, hand), "type", "age_11")
    assert {k: (v["hosp_in_census"], v["hosp"]) for k, v in a.items()} == {
        ("apc", 0): (0, 1),
        ("apc", 1): (1, 2),
        ("op", 1): (1, 1),
        ("op", None): (0, 1),
    }


def test_sample_flow(spark, hand):
    f = by_key(jobs.sample_flow(spark, hand), "country")
    stages = ("n_census", "n_real_resp", "n_real_resp_ur", "n_linked")
    assert {k: tuple(v[s] for s in stages) for k, v in f.items()} == {
        "England": (4, 4, 3, 2),
        "Wales": (2, 1, 1, 1),
        None: (1, 1, 1, 1),
    }


def test_linkage_by_priority(spark, hand):
    rows = [(r.priority, r.n) for r in jobs.linkage_by_priority(spark, hand).collect()]
    assert rows == [(1, 1), (None, 1)]


def test_midyear_totals(spark, hand):
    sizes = {r.year: r.n for r in jobs.cohort_size_by_year(spark, hand).collect()}
    assert sizes == {**{y: 4 for y in range(2011, 2015)}, **{y: 3 for y in range(2015, 2022)}}
    mid = jobs.midyear_population(spark, hand).where("year = 2011 AND sex = '1' AND country = 'England'").collect()
    assert [r.age for r in mid] == [80]


def test_population_coverage_by_year(spark, hand):
    got = {r.year: r.coverage for r in jobs.population_coverage_by_year(spark, hand).collect()}
    assert got[2011] == pytest.approx(50.0)
    assert all(got[y] is None for y in range(2012, 2021))


def test_coding_rates(spark, hand):
    miss = jobs.coding_missingness(spark, hand)
    assert miss.count() == 22
    empty = by_key(miss, "year", "type")[(2015, "apc")]
    assert empty["n"] == 0 and empty["n_missing_diag"] is None and empty["missing_rate_diag"] is None
    # With 22 groups most are empty, so the strict pooled rates are NULL.
    v = by_key(coding.coding_validity(miss), "type")
    assert v["apc"]["valid_rate_diag"] is None
    present = by_key(coding.coding_validity(miss.where("n > 0")), "type")
    assert present["apc"]["valid_rate_diag"] == pytest.approx(0.6)
    assert present["apc"]["valid_rate_proc"] == pytest.approx(0.8)
    assert present["op"]["valid_rate_diag"] == pytest.approx(1.0)
    assert present["op"]["valid_rate_proc"] == pytest.approx(0.5)
