"""Which counts to leave out of the published death coverage, so that none reveals a few people.

Counts of a few people are hidden, but totals would give them back: months sum to
years, years to the whole period, age bands to their sex, and deaths found and missed to
all deaths. Further counts are hidden until nothing can be worked out, and
no more than that: each would give a small count away if it were shown.

The published files have some hundred rows whatever the size of the data, so the choice is
made on their counts alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig

MEASURES = ("deaths", "in_census", "missed")
ROW = ["sex_label", "age_grp", "year", "dodmt"]
# Arithmetic modulo a large prime is exact enough to tell whether a number is zero.
PRIME = (1 << 61) - 1

Cell = tuple
Change = dict[Cell, int]


def _together(cells: Iterable[tuple[int, Cell]]) -> list[Change]:
    """The two ways in which the rows of a sum can change together: by people found and by people missed."""
    cells = list(cells)
    return [{(row, m): sign % PRIME for sign, row in cells for m in ("deaths", part)} for part in MEASURES[1:]]


def possible_changes(rows: Iterable[Cell], cfg: StudyConfig = DEFAULT) -> list[Change]:
    """Changes of the counts that keep all sums right; every other such change is a sum of these.

    ``rows`` are the files' rows as (file, sex, age group, year, month). Deaths of
    neither sex have no row; they are the cell ``None``.
    """
    rows, margin = set(rows), cfg.margin_label
    whole = ("summary", margin, margin, margin, None)
    changes = []
    for row in rows:
        file, sex, band, year, _ = row
        if file == "month":
            changes += _together([(1, row), (1, ("summary", margin, margin, year, None)), (1, whole), (1, None)])
        elif sex != margin and band != margin:
            changes += _together([(1, row), (1, ("summary", sex, margin, margin, None)), (-1, None)])
    return changes


def _without(changes: list[Change], cell: Cell) -> list[Change]:
    """The changes that are still possible once ``cell`` is known."""
    moving = sorted((c for c in changes if cell in c), key=len)
    if not moving:
        return changes
    first, left = moving[0], [c for c in changes if cell not in c]
    inverse = pow(first[cell], -1, PRIME)
    for change in moving[1:]:
        factor = change[cell] * inverse % PRIME
        mixed = {k: (change.get(k, 0) - factor * first.get(k, 0)) % PRIME for k in change.keys() | first.keys()}
        left.append({k: v for k, v in mixed.items() if v})
    return left


def hidden_counts(counts: dict[Cell, int], fewest: int = 10, cfg: StudyConfig = DEFAULT) -> set[Cell]:
    """The cells, each a row and a measure, to hide: all from 1 to below ``fewest``, and those that would reveal one.

    Everything starts hidden. Each count is then shown, widest groups and large
    counts first, unless that leaves a protected one with a single possible value.
    """
    margin = cfg.margin_label
    whole, sexes = ("summary", margin, margin, margin, None), [r for r in {r for r, _ in counts} if r[1] != margin and r[2] == margin]
    rest = {(None, m): counts.get((whole, m), 0) - sum(counts[r, m] for r in sexes) for m in MEASURES}
    protected = {cell for cell, n in (counts | rest).items() if 0 < n < fewest}
    changes = possible_changes({row for row, _ in counts}, cfg)
    # A group without parts in the files can change by itself.
    free = {row for row, _ in counts} - {row for c in changes for row, _ in c}
    changes += [c for row in free for c in _together([(1, row)])]
    hidden = set(counts)

    def width(cell: Cell) -> tuple:
        (file, sex, band, year, _), measure = cell
        return file == "month", (sex != margin) + (band != margin) + (year != margin), MEASURES.index(measure), -counts[cell], str(cell)

    for cell in sorted(counts.keys() - protected, key=width):
        shown = _without(changes, cell)
        if protected <= {k for c in shown for k in c}:
            changes = shown
            hidden.remove(cell)
    return hidden


def published_counts(summary: DataFrame, by_month: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row per file, row and measure with its count ``n``."""
    all_ = F.lit(cfg.margin_label)
    files = summary.select(F.lit("summary").alias("file"), "sex_label", "age_grp", "year", F.lit(None).cast("int").alias("dodmt"), "deaths", "deaths_in_census").unionByName(
        by_month.select(F.lit("month").alias("file"), all_.alias("sex_label"), all_.alias("age_grp"), F.col("dodyr").cast("string").alias("year"), "dodmt", "deaths", "deaths_in_census")
    )
    found = F.col("deaths_in_census")
    values = F.array(*(F.struct(F.lit(m).alias("measure"), n.alias("n")) for m, n in zip(MEASURES, (F.col("deaths"), found, F.col("deaths") - found))))
    return files.select("file", *ROW, F.inline(values))


def release_disclosure_check(counts: DataFrame, fewest: int = 10, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """:func:`published_counts` with ``small`` (1 if it must be protected) and ``n`` NULL where it has to be hidden."""
    rows = [((r.file, r.sex_label, r.age_grp, r.year, r.dodmt), r.measure, r.n) for r in counts.collect()]
    hidden = hidden_counts({(row, measure): n for row, measure, n in rows}, fewest, cfg)
    checked = [(*row, measure, int(0 < n < fewest), None if (row, measure) in hidden else n) for row, measure, n in rows]
    return counts.sparkSession.createDataFrame(checked, "file string, sex_label string, age_grp string, year string, dodmt int, measure string, small int, n bigint")


def with_blanks(checked: DataFrame, file: str) -> DataFrame:
    """One file to publish: hidden counts are NULL, and so is each coverage that rests on one."""
    wide = checked.where(F.col("file") == file).groupBy(*ROW).agg(*(F.max(F.when(F.col("measure") == m, F.col("n"))).alias(m) for m in MEASURES))
    return wide.withColumn("coverage", F.try_divide("in_census", "deaths"))
