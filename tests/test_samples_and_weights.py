"""Matched controls and linkage weights against the rules that define them."""

from collections import Counter, defaultdict

import pytest

from cohortlens import jobs
from cohortlens.plans import response
from cohortlens.sources.tables import CohortTables
from tests.conftest import data_dir
from tests.test_follow_up import followed
from tests.util import bag


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_controls_are_alike_and_outlive_their_case(spark, scale):
    tables = data_dir(scale)
    people = {r.census_person_id: (r, end, died) for r, end, died in followed(spark, tables)}
    groups = defaultdict(list)
    for i, (r, end, died) in people.items():
        key = (r.sex, r.dob and r.dob.year, r.region_code_census)
        if None not in key:
            groups[key].append(i)
    rows = jobs.cohort_case_controls(spark, tables).collect()
    drawn = defaultdict(list)
    for r in rows:
        assert r.dod == people[r.case_id][1]
        drawn[r.case_id].append(r.control_id)
    assert drawn.keys() == {i for i, (_, _, died) in people.items() if died}
    picked = Counter()
    for case, controls in drawn.items():
        r, dod, _ = people[case]
        able = {i for i in groups.get((r.sex, r.dob and r.dob.year, r.region_code_census), []) if not people[i][2] or people[i][1] > dod}
        if able:
            assert len(controls) == len(set(controls)) == min(5, len(able)) and set(controls) <= able
            # Whoever comes first, draws fall into both halves of the people alike.
            if len(able) % 2 == 0:
                picked.update(c < sorted(able)[len(able) // 2] for c in controls)
        else:
            assert controls == [None]
    assert abs(picked[True] - picked[False]) <= 5 * picked.total() ** 0.5
    assert bag(jobs.cohort_case_controls(spark, tables).collect()) == bag(rows) != bag(jobs.cohort_case_controls(spark, tables, seed=2).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weights_meet_the_links_of_every_category(spark, scale):
    people = response.respondents(CohortTables(spark, data_dir(scale)).census())
    chances = response.with_chances(spark, response.link_counts(people)).collect()
    for term in response.TERMS:
        gap = defaultdict(float)
        for r in chances:
            gap[r[term]] += r.n * r.probability - r.linked
        assert all(abs(g) < 1e-5 for g in gap.values())
    rows = jobs.linkage_weights(spark, data_dir(scale)).collect()
    assert {r.census_person_id for r in rows} == {r.census_person_id for r in people.where("linked").collect()}
    assert all(abs(r.weight * r.probability - 1) < 1e-12 for r in rows)


def test_chances_reach_their_limits():
    cells = [(("a", "x"), 10, 10), (("a", "y"), 20, 20), (("b", "x"), 10, 4), (("b", "y"), 10, 0), ((None, "x"), 5, 0)]
    want = [1, 1, 0.4, 0, 0]
    assert all(abs(p - w) < 1e-6 for p, w in zip(response.fit_chances(cells), want))
