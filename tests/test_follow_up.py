"""Follow-up of the cohort compared with plain loops over the same small tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from cohortlens import jobs
from cohortlens.operators.cohort import population_cohort
from cohortlens.plans import follow_up
from cohortlens.sources.tables import CohortTables
from tests.conftest import data_dir

FIRST, LAST = dt.date(2011, 3, 27), dt.date(2021, 12, 30)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return data_dir(request.param)


def iso(text):
    try:
        return dt.datetime.strptime((text or "")[:10], "%Y-%m-%d").date()
    except ValueError:
        return None


def followed(spark, tables):
    rows = population_cohort(CohortTables(spark, tables).census()).collect()
    return [(r, min(r.dod or LAST, LAST), int(r.dod is not None and r.dod <= LAST)) for r in rows if r.dod is None or r.dod >= FIRST]


def test_rates_count_every_day_at_risk(spark, tables):
    days, deaths = Counter(), Counter()
    for r, end, died in followed(spark, tables)[:150]:
        day = FIRST
        while day <= end:
            age = (day - r.dob).days // 365 if r.dob else -1
            band = None if age < 0 else "90+" if age >= 90 else f"{age // 10 * 10}-{age // 10 * 10 + 9}"
            days[day.year, r.sex, band] += 1
            deaths[day.year, r.sex, band] += died and day == end
            day += dt.timedelta(days=1)
    ids = [r.census_person_id for r, _, _ in followed(spark, tables)[:150]]
    census = CohortTables(spark, tables).census()
    got = {(r.year, r.sex, r.age_grp): (r.person_days, r.deaths) for r in follow_up.cohort_mortality_rates(census.where(census.census_person_id.isin(ids))).collect()}
    assert got == {k: (n, deaths[k]) for k, n in days.items()}


def test_analysis_file_counts_contacts_in_follow_up(spark, tables):
    episodes = {r.epikey: r for r in CohortTables(spark, tables).episodes().collect()}
    held = defaultdict(list)
    for e in episodes.values():
        if e.newnhsno_hes is not None and 2011 <= e.year <= 2021 and (e.type in ("apc", "op") or (e.type == "ae" and e.year < 2020)):
            held[e.newnhsno_hes].append((iso(e.admidate_hes), e.type))
    want = {}
    for r, end, died in followed(spark, tables):
        mine = [(d, t) for d, t in held.get(r.final_nhs_number, []) if d and FIRST <= d <= end]
        n = Counter(t for _, t in mine)
        want[r.census_person_id] = (end, died, n["apc"], n["op"], n["ae"], min((d for d, _ in mine), default=None))
    first, second = (jobs.cohort_analysis_file(spark, tables, version="test") for _ in range(2))
    for df in (first, second):
        assert {r.census_person_id: tuple(r)[4:] for r in df.collect()} == want


def test_weights_add_up_to_the_estimates(spark, tables):
    estimates = {(r.age, r.sex, r.country): r.population for r in CohortTables(spark, tables).estimates().where("year = 2011").collect()}
    sums = defaultdict(float)
    rows = jobs.cohort_population_weights(spark, tables).collect()
    for r in rows:
        cell = (r.age, r.sex, r.country)
        assert (r.weight is None) == (None in cell or estimates.get(cell) is None)
        sums[cell] += r.weight or 0
    assert rows and all(abs(s - (estimates.get(c) or 0)) < 1e-6 * max(1, s) for c, s in sums.items() if None not in c)


def test_gaps_cover_every_english_death(spark, tables):
    census = defaultdict(list)
    for r in CohortTables(spark, tables).census().where("nhsno_deaths IS NOT NULL").collect():
        flags = (r.present_in_census, r.present_in_cenmortlink, r.uresindpuk11_census)
        census[r.nhsno_deaths].append(next((i for i, f in enumerate(flags) if f != 1), 3))
    forms = {n.strip(" ").upper() for n in census}
    want = Counter()
    for r in jobs.deaths_geocoded(spark, tables).where("ctry = 'E92000001'").collect():
        if r.nhsno is None:
            reason = "no_number"
        elif r.nhsno not in census:
            reason = "number_form" if r.nhsno.strip(" ").upper() in forms else "not_in_file"
        else:
            reason = ("not_counted", "not_in_mortality_link", "not_resident", "in_cohort")[max(census[r.nhsno])]
        want[r.dodyr, reason] += 1
    assert {(r.dodyr, r.reason): r.n for r in jobs.death_coverage_gaps(spark, tables).collect()} == want


def test_conflicts_match_all_pairs(spark, tables):
    t = CohortTables(spark, tables)
    deaths, episodes = {tuple(r): r for r in t.deaths().collect()}.values(), {r.epikey: r for r in t.episodes().collect()}.values()
    by_number = [defaultdict(list), defaultdict(list)]
    for r in deaths:
        day = dt.datetime.strptime(r.DOD, "%Y%m%d").date() if valid(r.DOD) else None
        by_number[0][r.NHSNO].append((day, r.sex if r.sex is not None and r.sex < 3 else None))
    for r in episodes:
        born = iso(r.dob_hes)
        by_number[1][r.newnhsno_hes].append((None if born == dt.date(1799, 12, 31) else born, iso(r.admidate_hes)))
    pairs, conflicts = Counter(), Counter()

    def compare(check, a, b, differ):
        if a is not None and b is not None:
            pairs[check] += 1
            conflicts[check] += differ(a, b)

    for c in t.census().collect():
        sex = int(c.sex_census) if (c.sex_census or "").strip().isdigit() and int(c.sex_census) < 3 else None
        for day, other in by_number[0][c.nhsno_deaths] if c.nhsno_deaths is not None else []:
            compare("death_date", iso(c.dod_deaths), day, lambda a, b: a != b)
            compare("death_sex", sex, other, lambda a, b: a != b)
        for born, seen in by_number[1][c.final_nhs_number] if c.final_nhs_number is not None else []:
            compare("birth_date", iso(c.dob_census), born, lambda a, b: a != b)
            compare("contact_after_death", iso(c.dod_deaths), seen, lambda a, b: b > a)
    got = {r.check_name: (r.n_pairs, r.n_conflicts) for r in jobs.linkage_conflict_report(spark, tables).collect()}
    assert got == {k: (pairs[k], conflicts[k]) for k in follow_up.LINK_CHECKS}


def valid(text):
    try:
        return len(text or "") == 8 and text.isdigit() and bool(dt.datetime.strptime(text, "%Y%m%d"))
    except ValueError:
        return False


def test_margins_agree_with_the_plain_tables(spark, tables):
    rows = {(r.year, r.age_grp): (r.deaths, r.deaths_in_census) for r in jobs.death_coverage_by_age_band_year(spark, tables).collect()}
    for r in jobs.death_coverage_by_year(spark, tables).collect():
        assert rows[None if r.dodyr is None else str(r.dodyr), "All"] == (r.deaths, r.deaths_in_census)
    total = jobs.death_coverage_overall(spark, tables).first()
    assert rows["All", "All"] == (total.deaths, total.deaths_in_census)
    england = {r.year: tuple(r)[2:] for r in jobs.population_coverage_by_country_year(spark, tables).where("country = 'England'").collect()}
    assert england == {r.year: tuple(r)[1:] for r in jobs.population_coverage_by_year(spark, tables).collect()}


def test_overall_rows_remain_without_deaths(spark, tables):
    none = jobs.death_coverage_cells(spark, tables).limit(0)
    for df in (jobs.deaths.death_coverage_summary(none), jobs.deaths.death_coverage_by_age_band_year(none)):
        assert [(r.deaths, r.deaths_in_census, r.coverage) for r in df.collect()] == [(0, 0, None)]
