"""Extracts of death registrations for a date range, saved as versioned tables.

Registrations are filtered on a chosen date column (date of occurrence or of
registration) read as ``yyyyMMdd``; rows whose date cannot be read are left
out of the extract and kept in a quarantine table beside it, so every input
row ends up in exactly one of the two or outside the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import parse_compact_date
from cohortlens.sources.sinks import save_snapshot, versioned_name


def mortality_extract(deaths: DataFrame, start: dt.date, end: dt.date, date_column: str = "DOD") -> DataFrame:
    """Registrations whose ``date_column`` lies in ``[start, end]``, all columns unchanged."""
    text = F.col(date_column)
    # Implied by the date range for any valid yyyyMMdd text; lets the scan prune by statistics.
    text_range = (text >= F.lit(start.strftime("%Y%m%d"))) & (text <= F.lit(end.strftime("%Y%m%d")))
    return deaths.where(text_range & parse_compact_date(text).between(F.lit(start), F.lit(end)))


def save_mortality_extract(
    deaths: DataFrame,
    name: str,
    version: str,
    start: dt.date,
    end: dt.date,
    date_column: str = "DOD",
    location: str | None = None,
) -> tuple[str, str]:
    """Save the extract as ``<name>_<version>`` and its quarantine as ``<name>_<version>_quarantine``.

    The quarantine holds the registrations whose ``date_column`` is missing
    or unreadable. Saving the same version again replaces both tables whole.
    Returns the two table names.
    """
    table = versioned_name(name, version)
    quarantine = f"{table}_quarantine"
    base = location.rstrip("/") + "/" if location else None
    save_snapshot(mortality_extract(deaths, start, end, date_column), name, version, path=base and base + table)
    bad = deaths.where(parse_compact_date(date_column).isNull())
    save_snapshot(bad, table, "quarantine", path=base and base + quarantine)
    return table, quarantine


# Reference SQL (DuckDB over the raw tables).

def _extract_sql(column: str) -> str:
    return f"""
SELECT * FROM death_registrations
WHERE regexp_full_match({column}, '[0-9]{{8}}')
  AND CAST(try_strptime({column}, '%Y%m%d') AS DATE) BETWEEN DATE '2011-01-01' AND DATE '2022-12-31'"""


MORTALITY_EXTRACT_SQL = _extract_sql("DOD")
MORTALITY_EXTRACT_BY_REGISTRATION_SQL = _extract_sql("DOR")
