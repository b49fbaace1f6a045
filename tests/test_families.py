"""Per-type, per-year tables (with column names that change by era) read back as one table."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import coding, hospital
from cohortlens.sources.tables import CohortTables, read_table_family
from tests.conftest import data_dir
from tests.util import bag

YEARS = range(2011, 2022)


@pytest.fixture(scope="module")
def family(spark, tmp_path_factory):
    """Split the odd episodes into one table per type and year, with era-specific coding tables."""
    root = str(tmp_path_factory.mktemp("family"))
    ep = CohortTables(spark, data_dir("odd")).episodes()
    for y in YEARS:
        for t in ("apc", "op", "ae"):
            part = ep.where((F.col("year") == y) & (F.col("type") == t))
            if y < 2020:
                part.select("epikey", "newnhsno_hes", "dob_hes").write.parquet(os.path.join(root, f"{t}_hes_{y}_std"))
                part.select("epikey", "diag_4_01", "operstat").write.parquet(os.path.join(root, f"{t}_hes_{y}_extra_std"))
            else:
                part.select("epikey", "newnhsno_hes", "dob_hes", "diag_4_01_hes", "operstat_hes").write.parquet(
                    os.path.join(root, f"{t}_hes_{y}_std")
                )
    return root


def test_contacts_from_family_equal_single_table(spark, family):
    fam = read_table_family(
        spark,
        lambda t, y: os.path.join(family, f"{t}_hes_{y}_std"),
        YEARS,
        ("apc", "op", "ae"),
        ["newnhsno_hes", "dob_hes"],
        present=lambda t, y: t != "ae" or y < 2020,
    )
    single = hospital.hospital_contacts(CohortTables(spark, data_dir("odd")).episodes())
    assert bag(hospital.hospital_contacts(fam).collect()) == bag(single.collect())


def test_coding_from_drifting_family(spark, family):
    def locate(t, y):
        return os.path.join(family, f"{t}_hes_{y}_std" if y >= 2020 else f"{t}_hes_{y}_extra_std")

    def names(t, y):
        if y >= 2020:
            return {"epikey": "epikey", "diag": "diag_4_01_hes", "operstat": "operstat_hes"}
        return {"epikey": "epikey", "diag": "diag_4_01", "operstat": "operstat"}

    unified = read_table_family(spark, locate, YEARS, ("apc", "op"), names)
    single = coding.episode_coding_unified(CohortTables(spark, data_dir("odd")).episodes())
    assert bag(unified.select("epikey", "year", "type", "diag", "operstat").collect()) == bag(single.collect())
    assert bag(coding.coding_missingness(unified).collect()) == bag(coding.coding_missingness(single).collect())
