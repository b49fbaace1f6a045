"""Physical-plan checks: no Python in the hot path, single scans, pruning and pushdown."""

import contextlib
import io

from cohortlens import jobs
from tests.conftest import data_dir
from tests.tables import write_tables


def plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def count_scans(text: str, table: str) -> int:
    return text.count(f"{table}.parquet")


def test_no_python_udf_anywhere(spark):
    import inspect

    d = data_dir("sf0.001")
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) != ["spark", "tables_dir"]:
            continue
        if name.endswith(("_report", "_run", "_stream")) or "extract" in name or name == "hospital_contacts":
            continue
        p = plan(fn(spark, d))
        assert "EvalPython" not in p and "PythonUDF" not in p, name


def test_funnel_and_snapshots_scan_census_once(spark):
    d = data_dir("sf0.001")
    assert count_scans(plan(jobs.sample_flow(spark, d)), "census_persons") == 1
    assert count_scans(plan(jobs.midyear_population(spark, d)), "census_persons") == 1
    assert "BroadcastNestedLoopJoin" not in plan(jobs.midyear_population(spark, d))
    assert "CartesianProduct" not in plan(jobs.midyear_population(spark, d))


def test_coding_reads_episodes_once(spark):
    assert count_scans(plan(jobs.coding_missingness(spark, data_dir("sf0.001"))), "hospital_episodes") == 1


def test_death_scan_prunes_and_pushes_window(spark):
    p = plan(jobs.death_coverage_by_year(spark, data_dir("sf0.001")))
    scan = [ln for ln in p.splitlines() if "death_registrations.parquet" in ln][0]
    assert "PushedFilters" in scan and "GreaterThanOrEqual(DOD,20110327)" in scan
    assert "DOR" not in scan.split("ReadSchema")[1]


def test_figures_read_each_source_once(spark):
    p = plan(jobs.figure_series(spark, data_dir("sf0.001")))
    assert count_scans(p, "death_registrations") == count_scans(p, "person_linkage") == count_scans(p, "population_estimates") == 1


def test_hospital_mortality_puts_only_the_dead_in_order(spark, tmp_path):
    text = plan(jobs.hospital_mortality(spark, write_tables(spark, str(tmp_path), {})))
    assert "Inner" in text and "LeftOuter" not in text and "Window" not in text
