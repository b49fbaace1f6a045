"""Streams end equal to the batch analysis, and a restart neither drops nor repeats rows."""

import os

from cohortlens import jobs
from cohortlens.sources.sinks import read_published
from cohortlens.sources.tables import CohortTables
from cohortlens.streaming.coverage import run_coding_missingness_stream, run_death_coverage_stream
from tests.conftest import data_dir
from tests.util import bag


def split_into(spark, df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files, each in its own staging folder."""
    staged = []
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        p = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(p)
        staged.append(p)
    return staged


def arrive(staged: str, source: str, name: str) -> None:
    """Move the data file of a staging folder into the stream's source folder."""
    f = [x for x in os.listdir(staged) if x.endswith(".parquet")][0]
    os.replace(os.path.join(staged, f), os.path.join(source, name))


def test_death_stream_restart(spark, tmp_path):
    d = data_dir("odd")
    t = CohortTables(spark, d)
    source, work = tmp_path / "source", tmp_path / "work"
    source.mkdir()
    staged = split_into(spark, t.deaths(), str(tmp_path / "stage"), 3)
    arrive(staged[0], str(source), "a.parquet")
    arrive(staged[1], str(source), "b.parquet")
    run_death_coverage_stream(spark, str(source), t.postcodes(), t.census(), str(work), files_per_batch=1).awaitTermination()
    partial = read_published(spark, str(work / "result")).count()
    assert partial > 0
    # Stopped; more registrations arrive; the same checkpoint resumes.
    arrive(staged[2], str(source), "c.parquet")
    run_death_coverage_stream(spark, str(source), t.postcodes(), t.census(), str(work), files_per_batch=1).awaitTermination()
    final = read_published(spark, str(work / "result"))
    assert bag(final.collect()) == bag(jobs.death_coverage_by_year(spark, d).collect())


def test_coding_stream_restart(spark, tmp_path):
    d = data_dir("odd")
    t = CohortTables(spark, d)
    source, work = tmp_path / "source", tmp_path / "work"
    source.mkdir()
    staged = split_into(spark, t.episodes(), str(tmp_path / "stage"), 2)
    arrive(staged[0], str(source), "a.parquet")
    run_coding_missingness_stream(spark, str(source), str(work)).awaitTermination()
    first = read_published(spark, str(work / "result"))
    assert first.count() == 22
    arrive(staged[1], str(source), "b.parquet")
    run_coding_missingness_stream(spark, str(source), str(work)).awaitTermination()
    final = read_published(spark, str(work / "result"))
    assert bag(final.collect()) == bag(jobs.coding_missingness(spark, d).collect())


def test_stream_jobs_read_single_files_and_part_folders(spark, tmp_path):
    # The test tables are single files; tables written by Spark are folders of part files.
    from tests.tables import write_tables

    d = data_dir("odd")
    t = CohortTables(spark, d)
    folder = write_tables(
        spark,
        str(tmp_path / "folders"),
        {n: [r.asDict() for r in t.read(n).collect()] for n in ("census_persons", "death_registrations", "postcode_directory", "hospital_episodes")},
    )
    for tables in (d, folder):
        assert bag(jobs.death_coverage_stream(spark, tables).collect()) == bag(jobs.death_coverage_by_year(spark, tables).collect())
        assert bag(jobs.coding_missingness_stream(spark, tables).collect()) == bag(jobs.coding_missingness(spark, tables).collect())


def test_death_stream_reads_weights_bucketed(spark, tmp_path):
    import contextlib
    import io

    t = CohortTables(spark, data_dir("odd"))
    source = tmp_path / "source"
    source.mkdir()
    staged = split_into(spark, t.deaths(), str(tmp_path / "stage"), 1)
    arrive(staged[0], str(source), "a.parquet")
    q = run_death_coverage_stream(spark, str(source), t.postcodes(), t.census(), str(tmp_path / "work"))
    q.awaitTermination()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        q.explain()
    lines = buf.getvalue().splitlines()
    at = [i for i, ln in enumerate(lines) if "census_death_weights" in ln and "FileScan" in ln]
    assert at
    # Between the weights scan and its join there is no hash exchange: the weights are
    # broadcast (small tables) or read bucketed, never shuffled per micro-batch.
    i = at[0] - 1
    while "Join" not in lines[i]:
        assert "Exchange hashpartitioning" not in lines[i]
        i -= 1
