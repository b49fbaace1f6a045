"""Inputs named in the catalog, published CSV files, and the death register kept from a stream."""

import pytest

from cohortlens import jobs
from cohortlens.functions import parse_compact_date
from cohortlens.plans import reports
from cohortlens.sources.sinks import replace_table
from cohortlens.sources.tables import CohortTables
from cohortlens.streaming.register import current_register, run_death_register_stream
from tests.conftest import data_dir
from tests.test_streaming import arrive, split_into
from tests.util import bag


def test_catalog_tables_replace_those_of_the_folder(spark, tmp_path):
    folder = CohortTables(spark, data_dir("odd"))
    census = folder.census()
    replace_table(census.select(*reversed(census.columns)), "research_census", str(tmp_path / "census"))
    tables = CohortTables(spark, data_dir("odd"), {"census_persons": "research_census"})
    assert bag(jobs.sample_flow(spark, tables).collect()) == bag(jobs.sample_flow(spark, data_dir("odd")).collect())
    with pytest.raises(Exception, match="no_such_table"):
        CohortTables(spark, names={"census_persons": "no_such_table"}).census()


def test_released_files_are_replaced_whole(spark, tmp_path):
    # Made-up text that CSV files often confuse.
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "NA"), (3, "NA"), (4, "a,b\nc")], "id int, words string")
    for rows in (texts, texts.where("id > 2"), texts.where("false")):
        out = reports.Outputs(spark, str(tmp_path / "kept"), resume=False)
        got = reports.results_release({"texts.csv": lambda rows=rows: rows}, str(tmp_path / "release"), out)
        assert [tuple(r) for r in got.collect()] == [("texts.csv", rows.count())]


def test_death_register_survives_a_restart(spark, tmp_path):
    deaths = CohortTables(spark, data_dir("odd")).deaths()
    source, work = tmp_path / "source", str(tmp_path / "work")
    source.mkdir()
    for name, staged in zip("cab", split_into(spark, deaths, str(tmp_path / "stage"), 3)):
        arrive(staged, str(source), f"{name}.parquet")
        run_death_register_stream(spark, str(source), work, files_per_batch=1).awaitTermination()
    last, nameless, bad = {}, set(), 0
    for r in deaths.withColumns({"died": parse_compact_date("DOD"), "registered": parse_compact_date("DOR")}).collect():
        number = (r.NHSNO or "").strip(" ").upper()
        if r.died is None:
            bad += 1
        elif number:
            last[number] = max(last.get(number, ("", "")), (str(r.registered or ""), str(r.died)))
        else:
            nameless.add((r.died, r.registered, r.ageinyrs, r.sex, r.pcdr))
    rows = current_register(spark, work).collect()
    assert {r.nhsno: (str(r.dor or ""), str(r.dod)) for r in rows if r.nhsno} == last
    assert len(rows) == len(last) + len(nameless) and {tuple(r)[1:] for r in rows if not r.nhsno} == nameless
    assert spark.read.parquet(f"{work}/quarantine").count() == bad > 0
