"""Deaths without a usable number against plain comparisons of all pairs."""

import datetime as dt
import math
from collections import Counter

import pytest

from cohortlens import jobs
from cohortlens.plans import unlinked
from cohortlens.sources.tables import CohortTables
from tests.conftest import data_dir
from tests.tables import write_tables
from tests.util import bag


def day(text, form):
    try:
        return dt.datetime.strptime(text, form).date() if text and len(text) == (8 if form == "%Y%m%d" else 10) else None
    except ValueError:
        return None


def number(text):
    return (text or "").strip(" ").upper() or None


def all_pairs(tables):
    deaths, census = {tuple(r): r for r in tables.deaths().collect()}.values(), tables.census().collect()
    known, registered = {number(r.nhsno_deaths) for r in census} - {None}, {number(r.NHSNO) for r in deaths} - {None}
    regions = {}
    for r in tables.postcodes().collect():
        regions.setdefault(r.pcd.replace(" ", ""), set()).add("W92000004" if r.rgn == "W99999999" else r.rgn)
    persons = []
    for c in census:
        died, born = day(c.dod_deaths, "%Y-%m-%d"), day(c.dob_census, "%Y-%m-%d")
        if died and number(c.nhsno_deaths) not in registered:
            sex = int(c.sex_census) if (c.sex_census or "").strip().isdigit() else None
            persons.append((c.census_person_id, died, sex, (died - born).days // 365 if born else None, c.region_code_census))
    for d in deaths:
        died = day(d.DOD, "%Y%m%d")
        if not died or number(d.NHSNO) in known:
            continue
        places = regions.get((d.pcdr or "").replace(" ", "")) if d.pcdr is not None else None
        for person, other, sex, age, region in persons:
            if died.year == other.year:
                points = [
                    died == other, None if None in (d.sex, sex) else d.sex == sex,
                    None if None in (d.ageinyrs, age) else abs(d.ageinyrs - age) <= 1, None if not places or region is None else region in places,
                ]
                yield d, person, sum((p is not None) << i for i, p in enumerate(points)), sum((p is True) << i for i, p in enumerate(points))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_links_match_a_comparison_of_all_pairs(spark, scale):
    tables = CohortTables(spark, data_dir(scale))
    pairs = list(all_pairs(tables))
    want = Counter((known, agreed) for *_, known, agreed in pairs)
    deaths = unlinked.death_points(unlinked.unlinked_deaths(tables.deaths(), tables.census()), tables.postcodes())
    persons = unlinked.person_points(unlinked.unlinked_persons(tables.census(), tables.deaths()))
    assert unlinked.agreement_counts(deaths, persons) == want
    fitted = unlinked.fit_mixture(want)
    got = jobs.probabilistic_death_links(spark, data_dir(scale)).collect()
    likely = [(*d, person, p) for d, person, known, agreed in pairs if (p := fitted.probability(known, agreed)) >= 0.9]
    assert bag(got) == bag(likely)


def test_mixture_finds_the_rates_that_made_the_pairs():
    true = unlinked.Mixture(0.01, (0.9, 0.98, 0.95, 0.8), (0.003, 0.5, 0.06, 0.12))
    counts = {(15, agreed): round(sum(true.parts(15, agreed)) * 10**9) for agreed in range(16)}
    fitted = unlinked.fit_mixture(counts)
    for a, b in zip((fitted.share, *fitted.links, *fitted.others), (true.share, *true.links, *true.others)):
        assert math.isclose(a, b, rel_tol=1e-3)


def test_one_typing_error_is_found(spark, tmp_path):
    # Made-up numbers.
    typed = {"00AC1": "wrong", "00A1": "missing", "00AB11": "extra", "0A0B1": "swapped", "00ba1 ": "swapped"}
    deaths = [{"NHSNO": n, "DOD": "20150101", "DOR": "20150102"} for n in (*typed, "0A1", "11AB0", "00AB1", None, "")]
    census = [{"census_person_id": "1", "final_nhs_number": "00ab1 ", "dod_deaths": "2015-01-01"}, {"census_person_id": "2", "nhsno_deaths": "00AB1"}, {"census_person_id": "3"}]
    rows = jobs.death_link_candidates(spark, write_tables(spark, str(tmp_path), {"death_registrations": deaths, "census_persons": census})).collect()
    assert {r.death_number: r.error for r in rows} == {number(n): error for n, error in typed.items()}
    assert {(r.census_person_id, r.same_date) for r in rows} == {("1", True), ("2", None)}
