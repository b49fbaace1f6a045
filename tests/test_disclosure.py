"""Hidden counts can't be worked out from the shown ones, and none is hidden without need."""

import itertools

import numpy as np
import pytest

from cohortlens import jobs
from cohortlens.plans import disclosure
from tests.conftest import data_dir


def determined(counts, shown):
    """Cells with one possible value, given the published sums as equations: a plain rank test."""
    rows = {r for r, _ in counts}
    cells = [*counts, *((None, m) for m in disclosure.MEASURES)]
    at = {c: i for i, c in enumerate(cells)}
    equations = []

    def add(total, parts, m):
        line = np.zeros(len(cells))
        line[at[total, m]] = 1
        for p in parts:
            line[at[p, m]] -= 1
        equations.append(line)

    whole = ("summary", "All", "All", "All", None)
    for m in disclosure.MEASURES:
        years = [r for r in rows if r[0] == "summary" and r[3] != "All"]
        sexes = [r for r in rows if r[1] != "All" and r[2] == "All"]
        add(whole, years, m)
        add(whole, [*sexes, None], m)
        for y in years:
            add(y, [r for r in rows if r[0] == "month" and r[3] == y[3]], m)
        for s in sexes:
            add(s, [r for r in rows if r[1] == s[1] and r[2] != "All"], m)
    for r in [*rows, None]:
        line = np.zeros(len(cells))
        line[at[r, "deaths"]], line[at[r, "in_census"]], line[at[r, "missed"]] = 1, -1, -1
        equations.append(line)
    unknown = [c for c in cells if c not in shown]
    _, s, v = np.linalg.svd(np.array(equations)[:, [at[c] for c in unknown]])
    free = v[(s > 1e-9).sum():]
    return {c for i, c in enumerate(unknown) if np.abs(free[:, i]).max(initial=0) < 1e-7}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_small_counts_stay_hidden_and_nothing_else_needlessly(spark, scale):
    rows = jobs.release_disclosure_check(spark, data_dir(scale)).collect()
    counts = {((r.file, r.sex_label, r.age_grp, r.year, r.dodmt), r.measure): r.n for r in disclosure.published_counts(jobs.death_coverage_summary(spark, data_dir(scale)), jobs.death_coverage_by_month(spark, data_dir(scale))).collect()}
    checked = {((r.file, r.sex_label, r.age_grp, r.year, r.dodmt), r.measure): r for r in rows}
    assert checked.keys() == counts.keys()
    shown = {c for c, r in checked.items() if r.n is not None}
    assert all(checked[c].n == counts[c] and not checked[c].small for c in shown)
    assert all(r.small == (0 < counts[c] < 10) for c, r in checked.items())
    whole, sexes = ("summary", "All", "All", "All", None), [("summary", s, "All", "All", None) for s in ("Male", "Female")]
    neither = {(None, m): counts[whole, m] - sum(counts.get((s, m), 0) for s in sexes) for m in disclosure.MEASURES}
    small = {c for c, n in (counts | neither).items() if 0 < n < 10}
    assert small and not small & determined(counts, shown)
    for c in itertools.islice((c for c in counts if c not in shown and c not in small), 0, None, 9):
        assert small & determined(counts, shown | {c})
