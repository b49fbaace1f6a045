"""Scalar column transforms used by the cohort analyses.

Each function maps Columns to a Column made of Spark built-ins, so it stays
inside whole-stage code generation and works with ANSI mode on: parsing and
division use the ``try_`` forms, which give NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: ColumnOrName) -> Column:
    """Remove every space character (U+0020); case, tabs and other characters stay."""
    return F.replace(_c(c), F.lit(" "), F.lit(""))


def _without_digits(text: Column) -> Column:
    return F.translate(text, "0123456789", "")


def parse_compact_date(c: ColumnOrName) -> Column:
    """Read ``yyyyMMdd`` text as a date; anything but eight digits with a real month and day gives NULL."""
    text = _c(c)
    dashed = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when((F.length(text) == 8) & (_without_digits(text) == ""), dashed.try_cast("date"))


def parse_iso_date(c: ColumnOrName) -> Column:
    """Read ``yyyy-MM-dd`` text as a date; anything else gives NULL."""
    text = _c(c)
    # A cast also reads other forms, so the form is checked first, which costs less than a pattern.
    dashed = (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-") & (_without_digits(text) == "--")
    return F.when((F.length(text) == 10) & dashed, text.try_cast("date"))


def parse_iso_date_prefix(c: ColumnOrName) -> Column:
    """Read the first 10 characters as ``yyyy-MM-dd`` (drops a time-of-day tail)."""
    return parse_iso_date(F.substring(_c(c), 1, 10))


# Years a date can hold; outside them a date built from parts is NULL instead of an error.
MIN_YEAR, MAX_YEAR = 1, 9999


def anchor_date(year: ColumnOrName, month: int, day: int, year_offset: int = 0) -> Column:
    """The date ``day``/``month`` of ``year + year_offset``; NULL for a NULL or impossible year."""
    y = _c(year) + F.lit(year_offset)
    return F.when(y.between(MIN_YEAR, MAX_YEAR), F.make_date(y, F.lit(month), F.lit(day)))


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """First day of a month; NULL when either part is NULL, the month is not 1 to 12 or the year impossible."""
    y, m = _c(year), _c(month)
    return F.when(m.between(1, 12) & y.between(MIN_YEAR, MAX_YEAR), F.make_date(y, m, F.lit(1)))


def in_window(c: ColumnOrName, start, end) -> Column:
    """True for ``start <= c < end`` (the end is excluded); NULL for a NULL value."""
    x = _c(c)
    return (x >= F.lit(start)) & (x < F.lit(end))


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Whole days from ``start`` to ``end``."""
    return F.datediff(_c(end), _c(start))


def whole_years(days: ColumnOrName, days_per_year: int = 365) -> Column:
    """Days divided by a fixed year length, rounded down (a bigint)."""
    return F.floor(_c(days) / F.lit(days_per_year))


def age_band(age: ColumnOrName, width: int = 10, top: int = 90) -> Column:
    """Left-closed bands ``0-9``, ``10-19``, ..., and ``<top>+``; negative or NULL age gives NULL."""
    a = _c(age)
    low = F.floor(a / F.lit(width)) * F.lit(width)
    return (
        F.when(a < 0, F.lit(None).cast("string"))
        .when(a >= top, F.lit(f"{top}+"))
        .otherwise(F.concat(low.cast("string"), F.lit("-"), (low + F.lit(width - 1)).cast("string")))
    )


def capped(c: ColumnOrName, cap: int) -> Column:
    """Values above ``cap`` become ``cap``; NULL stays NULL."""
    x = _c(c)
    return F.when(x > cap, F.lit(cap).cast("long")).otherwise(x)


def all_equal_one(*flags: ColumnOrName) -> Column:
    """1 when every flag equals 1, else 0; a NULL flag fails."""
    cond = F.lit(True)
    for f in flags:
        cond = cond & F.coalesce(_c(f) == 1, F.lit(False))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def country_from_region(region: ColumnOrName, wales_code: str) -> Column:
    """``Wales`` for the Welsh region code, ``England`` for any other region, NULL for NULL."""
    r = _c(region)
    return F.when(r == wales_code, F.lit("Wales")).when(r.isNotNull(), F.lit("England"))


def sex_label(sex: ColumnOrName) -> Column:
    """``Male`` for code 1, ``Female`` for any other code, NULL for NULL."""
    s = _c(sex)
    return F.when(s == 1, F.lit("Male")).when(s.isNotNull(), F.lit("Female"))


def nullable_flag(cond: Column) -> Column:
    """1 when true, 0 when false, NULL when the condition is NULL."""
    return cond.cast("int")


def is_missing_code(c: ColumnOrName, missing_codes: tuple[str, ...]) -> Column:
    """1 when a code is NULL or one of the "not known" codes (exact text), else 0."""
    x = _c(c)
    return F.when(x.isNull() | x.isin(*missing_codes), F.lit(1)).otherwise(F.lit(0))


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def percentage(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den * 100``; NULL when either is NULL or ``den`` is 0."""
    return ratio(num, den) * F.lit(100.0)


def round_half_even(c: ColumnOrName, digits: int = 1) -> Column:
    """Round to ``digits`` decimals, ties to even."""
    return F.bround(_c(c), digits)
