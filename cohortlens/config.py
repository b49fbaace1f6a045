"""Study parameters: dates, codes, bands and eras used by the analyses.

Every analysis takes a :class:`StudyConfig`; the defaults describe the 2011
census cohort profile. Change a field to rerun an analysis for another
window or coding convention without touching the plans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class StudyConfig:
    # Census day; deaths are counted from here (inclusive).
    death_window_start: dt.date = dt.date(2011, 3, 27)
    # End of the death window (exclusive): 31 December 2021 is left out.
    death_window_end: dt.date = dt.date(2021, 12, 31)
    # Country code of England in the postcode directory.
    england_code: str = "E92000001"
    # Region code of Wales in the census file.
    wales_region: str = "W92000004"
    # Inclusive bounds of the mortality extracts.
    extract_start: dt.date = dt.date(2011, 1, 1)
    extract_end: dt.date = dt.date(2022, 12, 31)
    # Years whose mid-year cohort is counted, and the mid-year day.
    first_year: int = 2011
    last_year: int = 2021
    midyear_month: int = 6
    midyear_day: int = 30
    # Hospital tables: financial years; emergency data stops before 2020.
    hospital_types: tuple[str, ...] = ("apc", "op", "ae")
    emergency_type: str = "ae"
    emergency_last_year: int = 2019
    # Hospital age is taken at the end of the financial year: 31 March of year + 1.
    age_anchor_month: int = 3
    age_anchor_day: int = 31
    # From this year the coding columns carry the _hes suffix.
    coding_era_start: int = 2020
    coded_types: tuple[str, ...] = ("apc", "op")
    # Diagnosis text meaning "not known", and procedure status counted as missing.
    unknown_diagnosis: str = "R69X"
    missing_procedure_status: int = 1
    # Birth date written for a missing value in hospital data.
    dob_sentinel: str = "1799-12-31"
    # Age is whole 365-day years (it turns over before the birthday).
    days_per_year: int = 365
    # Hospital coverage split: over this age versus up to it.
    hospital_age_split: int = 10
    # Population comparison: ages top-coded here; estimates end before this year.
    age_cap: int = 90
    estimates_before_year: int = 2021
    # Ten-year age bands, the last open-ended.
    band_width: int = 10
    band_top: int = 90
    # Death sex codes kept for the by-sex tables (codes below this value).
    sex_code_limit: int = 3
    # A registration this many days or more after the death counts as late.
    late_registration_days: int = 183
    # Label used for a margin in stacked summary tables.
    margin_label: str = "All"

    @property
    def years(self) -> list[int]:
        return list(range(self.first_year, self.last_year + 1))

    def fingerprint(self) -> str:
        """Short stable hash of every parameter, to tell runs with different settings apart."""
        import hashlib

        return hashlib.sha1(repr(self).encode()).hexdigest()[:10]


DEFAULT = StudyConfig()
