"""Written outputs: versioned extracts, replaced tables, CSV round trips and resumed runs."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlens import jobs, steps
from cohortlens.plans import extracts, reports
from cohortlens.sources.sinks import write_csv
from cohortlens.sources.tables import ESTIMATES_SCHEMA, CohortTables, read_csv_table
from tests.conftest import data_dir
from tests.tables import write_tables
from tests.util import bag


def test_extract_is_versioned_and_replaced(spark, tmp_path):
    t = CohortTables(spark, data_dir("odd"))
    args = ("deaths_2011_2022", "v1", dt.date(2011, 1, 1), dt.date(2022, 12, 31))
    table, quarantine = extracts.save_mortality_extract(t.deaths(), *args, location=str(tmp_path))
    assert table == "deaths_2011_2022_v1"
    first = spark.table(table).count()
    extracts.save_mortality_extract(t.deaths(), *args, location=str(tmp_path))
    assert spark.table(table).count() == first
    bad = spark.table(quarantine).count()
    inside = t.deaths().where(extracts.parse_compact_date("DOD").isNotNull()).count()
    assert bad + inside == t.deaths().count()
    assert bag(spark.table(table).collect()) == bag(
        extracts.mortality_extract(t.deaths(), dt.date(2011, 1, 1), dt.date(2022, 12, 31)).collect()
    )


def test_csv_round_trip(spark, tmp_path):
    est = CohortTables(spark, data_dir("odd")).estimates()
    path = str(tmp_path / "estimates_csv")
    write_csv(est, path)
    back = read_csv_table(spark, path, ESTIMATES_SCHEMA)
    assert bag(back.collect()) == bag(est.collect())


def test_reports_write_what_the_queries_return(spark, tmp_path):
    d = data_dir("odd")
    out = reports.Outputs(spark, str(tmp_path / "deaths"), resume=False)
    summary = reports.death_coverage_report(CohortTables(spark, d), out)
    assert bag(summary.collect()) == bag(jobs.death_coverage_summary(spark, d).collect())
    for name, job in [
        ("death_coverage_cells", jobs.death_coverage_cells),
        ("death_coverage_by_month", jobs.death_coverage_by_month),
        ("postcode_linkage_rate", jobs.postcode_linkage_rate),
    ]:
        assert bag(spark.read.parquet(out.written[name]).collect()) == bag(job(spark, d).collect()), name
    figs = spark.read.parquet(out.written["death_figures"])
    assert bag(figs.collect()) == bag(jobs.figure_series(spark, d).where(F.col("figure") <= 3).collect())


def test_population_report_and_figures(spark, tmp_path):
    d = data_dir("odd")
    out = reports.Outputs(spark, str(tmp_path / "population"), resume=False)
    by_band = reports.population_coverage_report(CohortTables(spark, d), out)
    assert bag(by_band.collect()) == bag(jobs.population_coverage_by_band(spark, d).collect())
    figs = spark.read.parquet(out.written["population_figures"])
    assert bag(figs.collect()) == bag(jobs.figure_series(spark, d).where(F.col("figure") >= 4).collect())
    mid = spark.read.parquet(out.written["midyear_population"])
    assert bag(mid.collect()) == bag(jobs.midyear_population(spark, d).collect())


def test_profile_run_resumes(spark, tmp_path):
    d = data_dir("sf0.001")
    root = str(tmp_path / "profile")
    first = reports.cohort_profile_run(CohortTables(spark, d), reports.Outputs(spark, root, resume=True))
    assert first.where("reused").count() == 0
    again = reports.cohort_profile_run(CohortTables(spark, d), reports.Outputs(spark, root, resume=True))
    rows = again.collect()
    assert all(r.reused for r in rows)
    assert {r.output: r.rows for r in rows} == {r.output: r.rows for r in first.collect()}


def test_csv_written_by_r_drops_row_names(spark, tmp_path):
    from pyspark.sql import types as T

    # A file in the layout R's write.csv produces: a quoted, unnamed row-number column first.
    path = tmp_path / "estimates.csv"
    path.write_text('"","age","sex","year","country","population"\n"1",0,1,2011,"England",41\n"2",90,2,2011,"Wales",NA\n')
    schema = T.StructType([T.StructField("row", T.StringType())] + ESTIMATES_SCHEMA.fields)
    df = read_csv_table(spark, str(path), schema, row_name_column="row")
    assert df.columns == ["age", "sex", "year", "country", "population"]
    assert sorted(map(tuple, df.collect())) == [(0, 1, 2011, "England", 41), (90, 2, 2011, "Wales", None)]


def test_replace_table_drops_then_recreates(spark, tmp_path):
    from cohortlens.sources.sinks import replace_table

    replace_table(spark.range(5), "replaced_example", path=str(tmp_path / "t"))
    replace_table(spark.range(3), "replaced_example", path=str(tmp_path / "t"))
    assert spark.table("replaced_example").count() == 3


def test_command_line_lists_every_analysis(capsys):
    from cohortlens.__main__ import main

    assert main(["list"]) == 0
    names = {ln.split()[0] for ln in capsys.readouterr().out.splitlines()}
    assert {"death_coverage_by_year", "cohort_profile_run", "hospital_coverage", "midyear_population"} <= names


def test_population_report_reads_estimates_from_r_style_csv(spark, tmp_path):
    import csv

    d = data_dir("odd")
    est = CohortTables(spark, d).estimates().collect()
    path = tmp_path / "pop_estimates.csv"
    with open(path, "w", newline="") as f:
        w = csv.writer(f, quoting=csv.QUOTE_NONNUMERIC)
        w.writerow(["", "age", "sex", "year", "country", "population"])
        for i, r in enumerate(est, 1):
            w.writerow([str(i), r.age, r.sex, r.year, r.country, "NA" if r.population is None else r.population])
    out = reports.Outputs(spark, str(tmp_path / "out"), resume=False)
    by_band = reports.population_coverage_report(CohortTables(spark, d), out, estimates_csv=str(path), row_names=True)
    assert bag(by_band.collect()) == bag(jobs.population_coverage_by_band(spark, d).collect())


def test_sizing_conf_bounds():
    from cohortlens.session import sizing_conf

    big = sizing_conf(100 * 1024**4, 5000)
    assert int(big["spark.sql.shuffle.partitions"]) == 40960
    small = sizing_conf(6 * 1024**2, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    huge = sizing_conf(10 * 1024**5, 10)
    assert int(huge["spark.sql.shuffle.partitions"]) * 256 * 1024**2 >= 1024**5


def test_command_line_writes_a_query_as_csv(spark, tmp_path):
    from cohortlens.__main__ import main

    out = str(tmp_path / "by_year")
    assert main(["query", "death_coverage_by_year", "--tables", data_dir("odd"), "--out", out, "--csv"]) == 0
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("dodyr", T.IntegerType()), T.StructField("deaths", T.LongType()),
         T.StructField("deaths_in_census", T.LongType()), T.StructField("coverage", T.DoubleType())]
    )
    back = read_csv_table(spark, out, schema)
    assert bag(back.collect()) == bag(jobs.death_coverage_by_year(spark, data_dir("odd")).collect())


def test_csv_keeps_awkward_text_and_column_names(spark, tmp_path):
    from pyspark.sql import types as T

    # Made-up text that CSV files often damage.
    texts = ["two\nlines", "carriage\r\nreturn", 'say "hi", twice', "back\\slash\\", '\\"', "", "NA", None, "  spaces  ", ",", "plain"]
    df = spark.createDataFrame([(i, t, None if i % 2 else i / 3) for i, t in enumerate(texts)], "id int, words string, share double")
    write_csv(df, str(tmp_path / "texts"))
    other_order = T.StructType([df.schema["share"], df.schema["words"], df.schema["id"]])
    back = read_csv_table(spark, str(tmp_path / "texts"), other_order).select("id", "words", "share")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_csv_with_missing_columns_or_wrong_numbers_is_refused(spark, tmp_path):
    import pytest

    path = tmp_path / "estimates.csv"
    path.write_text("sex,age,country,year\n1,20,England,2011\n")
    with pytest.raises(ValueError, match="population"):
        read_csv_table(spark, str(path), ESTIMATES_SCHEMA)
    path.write_text("sex,age,country,year,population\n1,20,England,2011,many\n")
    with pytest.raises(Exception, match="population"):
        read_csv_table(spark, str(path), ESTIMATES_SCHEMA).collect()


def test_calls_keep_each_others_results(spark):
    first = jobs.hospital_contacts(spark, data_dir("odd"))
    before = first.count()
    other = jobs.hospital_contacts(spark, data_dir("sf0.001")).count()
    assert other != before == first.count()


def test_finished_runs_start_afresh_and_see_new_inputs(spark, tmp_path):
    import shutil
    import uuid

    import pytest

    tables = tmp_path / "tables"
    shutil.copytree(data_dir("odd"), tables, copy_function=shutil.copyfile)
    name = f"named-{uuid.uuid4().hex}"
    first = jobs.cohort_profile_run(spark, str(tables), run=name)
    assert first.where("reused").count() == 0
    assert jobs.cohort_profile_run(spark, str(tables), run=name).where("reused").count() == 0
    shutil.copyfile(f"{data_dir('sf0.001')}/census_persons.parquet", tables / "census_persons.parquet")
    with pytest.raises(ValueError, match="other inputs"):
        jobs.cohort_profile_run(spark, str(tables), run=name)
    rows = {r.output: r for r in jobs.cohort_profile_run(spark, str(tables)).collect()}
    flow = spark.read.parquet(rows["sample_flow"].path)
    assert bag(flow.collect()) == bag(jobs.sample_flow(spark, str(tables)).collect()) and not rows["sample_flow"].reused


def test_parsed_dates_can_be_saved_beside_their_text(spark, tmp_path):
    registrations = [{"NHSNO": "A1", "DOD": "20150228", "DOR": "20150230"}]
    tables = write_tables(spark, str(tmp_path / "tables"), {"death_registrations": registrations})
    steps.parse_dates(spark, tables).write.parquet(str(tmp_path / "dates"))
    saved = spark.read.parquet(str(tmp_path / "dates")).first()
    assert tuple(saved) == ("A1", "20150228", dt.date(2015, 2, 28), "20150230", None)
