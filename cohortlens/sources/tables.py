"""Declared schemas and readers for the six cohort input tables.

Nothing is inferred: each table is read with a declared ``StructType`` so a
plan fails early on a missing column, and the Parquet scan only reads the
columns a plan asks for (Catalyst prunes the rest).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import DEFAULT, StudyConfig

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CENSUS_SCHEMA = _schema(
    ("census_person_id", S),
    ("present_in_census", I),
    ("present_in_cenmortlink", I),
    ("uresindpuk11_census", I),
    ("cen_pr_flag", I),
    ("region_code_census", S),
    ("sex_census", S),
    ("age_census", I),
    ("dob_census", S),
    ("dod_deaths", S),
    ("dodyr_deaths", I),
    ("nhsno_deaths", S),
    ("final_nhs_number", S),
    ("newnhsno_hes", S),
    ("hes_nhsno", S),
)

DEATHS_SCHEMA = _schema(
    ("NHSNO", S),
    ("DOD", S),
    ("DOR", S),
    ("dodyr", I),
    ("dodmt", I),
    ("ageinyrs", I),
    ("sex", I),
    ("pcdr", S),
)

POSTCODES_SCHEMA = _schema(
    ("pcd", S),
    ("ctry", S),
    ("ru11ind", S),
    ("rgn", S),
    ("pcds", S),
    ("pcd2", S),
)

LINKAGE_SCHEMA = _schema(
    ("census_person_id", S),
    ("key_seq", I),
    ("priority", I),
    ("matching_method", S),
    ("prob_score", D),
)

EPISODES_SCHEMA = _schema(
    ("epikey", L),
    ("year", I),
    ("type", S),
    ("newnhsno_hes", S),
    ("dob_hes", S),
    ("admidate_hes", S),
    ("diag_4_01", S),
    ("operstat", I),
    ("diag_4_01_hes", S),
    ("operstat_hes", I),
)

ESTIMATES_SCHEMA = _schema(
    ("age", I),
    ("sex", I),
    ("year", I),
    ("country", S),
    ("population", L),
)

SCHEMAS: dict[str, T.StructType] = {
    "census_persons": CENSUS_SCHEMA,
    "death_registrations": DEATHS_SCHEMA,
    "postcode_directory": POSTCODES_SCHEMA,
    "person_linkage": LINKAGE_SCHEMA,
    "hospital_episodes": EPISODES_SCHEMA,
    "population_estimates": ESTIMATES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one cohort table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


# Stands for an empty unquoted field while reading, to tell it from quoted empty text.
NO_VALUE = "\x00"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, row_name_column: str | None = None, null_text: str | None = None) -> DataFrame:
    """Read a headed CSV by column name with a declared schema.

    The file's columns may stand in any order and others are ignored, such as
    the unnamed row numbers that R writes; a missing column or a value that
    does not fit its type is an error. Empty fields are NULL, quoted
    empty text is not. ``NA`` is NULL in columns other than text; for text give
    ``null_text="NA"`` where the file means it so. A ``schema`` that declares
    the row numbers names them in ``row_name_column``.
    """
    raw = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', nullValue=NO_VALUE, emptyValue="", mode="FAILFAST")
    fields = [f for f in schema.fields if f.name != row_name_column]
    missing = [f.name for f in fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")

    def typed(f: T.StructField):
        text = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            return (F.nullif(text, F.lit(null_text)) if null_text is not None else text).alias(f.name)
        given = F.nullif(text, F.lit("NA"))
        value = given.try_cast(f.dataType)
        wrong = F.raise_error(F.concat(F.lit(f"column {f.name} of {path} holds "), given))
        return F.when(given.isNotNull() & value.isNull(), wrong.cast(f.dataType)).otherwise(value).alias(f.name)

    return raw.select(*map(typed, fields))


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Changes when a file under ``paths`` is added, removed or written again; file contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    seen = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{seen[0]}-{seen[1]}"


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Size of all files under ``paths``; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return files.agg(F.sum("length")).first()[0] or 0


def read_table_family(
    spark: SparkSession,
    locate: Callable[[str, int], str],
    years: Iterable[int],
    types: Iterable[str],
    columns: list[str] | Callable[[str, int], dict[str, str]],
    present: Callable[[str, int], bool] = lambda t, y: True,
    catalog: bool = False,
) -> DataFrame:
    """Stack a family of per-type, per-year tables into one tagged DataFrame.

    ``locate(type, year)`` gives the path of one Parquet table, or with
    ``catalog`` its name there; a table that is not found is an error. ``present``
    says whether that table exists (emergency data, for instance, stops in
    2019). ``columns`` is either the list of columns every table has, or,
    when names drift between eras, a function giving for one table a map
    from the common output name to that table's own column name. Each table
    contributes those columns plus literal ``year`` and ``type`` columns,
    and the union is one plan: later filters on ``year`` or ``type`` prune
    whole tables before they are read.
    """
    def pick(t: str, y: int) -> list:
        names = columns(t, y) if callable(columns) else {c: c for c in columns}
        return [F.col(src).alias(out) for out, src in names.items()]

    parts = [
        (spark.table if catalog else spark.read.parquet)(locate(t, y)).select(*pick(t, y)).withColumns({"year": F.lit(y).cast("int"), "type": F.lit(t)})
        for y in years
        for t in types
        if present(t, y)
    ]
    if not parts:
        raise ValueError("the table family is empty")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class CohortTables:
    """The six inputs of the cohort profile, read from one folder or from the catalog.

    ``names`` maps inputs to catalog tables; inputs without a name there are read
    from ``tables_dir``. Columns are found by name in any order. Hospital episodes may
    instead lie in one catalog table per type and year: ``yearly`` and ``yearly_coding``
    are then the patterns of their names, the latter for the older years' tables of diagnoses and procedures.
    """

    spark: SparkSession
    tables_dir: str | None = None
    names: Mapping[str, str] | None = None
    yearly: str | None = None
    yearly_coding: str = "{type}_hes_{year}_extra_std"

    def read(self, name: str) -> DataFrame:
        if name in (self.names or {}):
            return self.spark.table(self.names[name]).select(*(F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields))
        return read_table(self.spark, self.tables_dir, name)

    def contact_episodes(self, cfg: StudyConfig = DEFAULT) -> DataFrame:
        """Patient number and birth date of every episode, with ``year`` and ``type``."""
        if self.yearly is None:
            return self.episodes()
        return read_table_family(
            self.spark, lambda t, y: self.yearly.format(type=t, year=y), cfg.years, cfg.hospital_types, ["newnhsno_hes", "dob_hes"],
            lambda t, y: t != cfg.emergency_type or y <= cfg.emergency_last_year, catalog=True,
        )

    def yearly_codes(self, cfg: StudyConfig = DEFAULT) -> DataFrame:
        """Diagnosis and procedure status from the yearly tables, whichever table and column names a year has."""

        def new(year: int) -> bool:
            return year >= cfg.coding_era_start

        return read_table_family(
            self.spark, lambda t, y: (self.yearly if new(y) else self.yearly_coding).format(type=t, year=y), cfg.years, cfg.coded_types,
            lambda t, y: {"diag": "diag_4_01_hes", "operstat": "operstat_hes"} if new(y) else {"diag": "diag_4_01", "operstat": "operstat"}, catalog=True,
        )

    def files(self, name: str, cfg: StudyConfig = DEFAULT) -> list[str]:
        """Where an input lies; a catalog table that doesn't exist is an error."""
        if name == "hospital_episodes" and self.yearly is not None:
            return sorted({*self.contact_episodes(cfg).inputFiles(), *self.yearly_codes(cfg).inputFiles()})
        return self.read(name).inputFiles() if name in (self.names or {}) else [table_path(self.tables_dir, name)]

    def census(self) -> DataFrame:
        return self.read("census_persons")

    def deaths(self) -> DataFrame:
        return self.read("death_registrations")

    def postcodes(self) -> DataFrame:
        return self.read("postcode_directory")

    def linkage(self) -> DataFrame:
        return self.read("person_linkage")

    def episodes(self) -> DataFrame:
        return self.read("hospital_episodes")

    def estimates(self) -> DataFrame:
        return self.read("population_estimates")
