"""Finding credentials in texts, and telling live ones from examples that everyone copies.

Patterns find candidates. How many owners and repositories hold the same value, over
the whole corpus, then says what it is: sample keys of manuals stand in the
texts of many owners, a live credential in those of one. That also makes it safe to
report long random-looking values that no name gives away. Values leave their row as
hashes only. Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .saving import saved


@dataclass(frozen=True)
class Kind:
    """A pattern whose ``group`` is a secret value if it has ``shortest`` characters or more."""

    name: str
    pattern: str
    group: int
    shortest: int


# In order of rank where spans start together. A run of one class that is too short
# holds no longer one, so patterns of a single run ask for the length themselves.
KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Kind("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    Kind("hex", "[0-9a-f]{16,}", 0, 16),
    Kind("bare", "[A-Za-z0-9+/_=-]{20,}", 0, 20),
)
BARE = len(KINDS) - 1


def _matches(rank: int, text: Column, between: Column) -> Column:
    """A kind's matches: the characters since the one before, its own length, and a hash of its value if that is a secret."""
    kind = KINDS[rank]

    def match(gap: Column, whole: Column) -> Column:
        value = F.regexp_extract(whole, kind.pattern, kind.group) if kind.group else whole
        secret = F.length(value) >= kind.shortest
        if rank == BARE:
            secret &= value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
        return F.struct(F.length(gap).alias("gap"), F.length(whole).alias("length"), F.when(secret, F.xxhash64(value)).alias("value"))

    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    each = F.zip_with(F.slice(between, 1, F.size(between) - 1), found, match)
    return F.when(F.size(between) > 1, F.transform(each, lambda m, i: F.struct(F.lit(rank).alias("kind"), i.alias("i"), m["gap"].alias("gap"), m["length"].alias("length"), m["value"].alias("value"))))


def scanned(docs: DataFrame, text: str, **columns: Column) -> DataFrame:
    """One narrow row per row of ``docs``: a number of its own as ``row``, ``columns``, and the ``matches`` of all kinds."""
    split = docs.select(*(c.alias(name) for name, c in columns.items()), F.col(text).alias("text"), *(F.split(text, kind.pattern, -1).alias(f"between{rank}") for rank, kind in enumerate(KINDS)))
    matches = F.array(*(_matches(rank, F.col("text"), F.col(f"between{rank}")) for rank in range(len(KINDS))))
    return saved(split.select(F.monotonically_increasing_id().alias("row"), *columns, F.flatten(F.array_compact(matches)).alias("matches")))


def placed(rows: DataFrame) -> DataFrame:
    """One row per secret value found: ``row``, ``owner``, ``repository``, ``kind`` (its rank), ``start``, ``end`` and ``value``.

    Bare values within another span are left out.
    """
    each = rows.select("row", "owner", "repository", F.inline("matches")).repartition("row")
    before = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    spans = each.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before)).where("value IS NOT NULL").withColumn("start", F.col("end") - F.col("length"))
    up_to = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    reach = F.max(F.when(F.col("kind") != BARE, F.col("end"))).over(up_to)
    outside = (F.col("kind") != BARE) | F.coalesce(F.col("end") > reach, F.lit(True))
    return spans.withColumn("outside", outside).where("outside").select("row", "owner", "repository", "kind", "start", "end", "value")


def ownership(found: DataFrame) -> DataFrame:
    """Distinct ``owners`` and ``repositories`` that hold each ``value``; unknown owners count as one."""
    held = found.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("held"))
    return held.groupBy("value").agg(F.count("*").alias("owners"), F.sum("held").alias("repositories"))


def secrets(docs: DataFrame, common: int = 3, owner: str = "source", repository: str = "doc_id", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``secrets``, one row per row of ``docs``.

    ``secrets`` lists by place the ``start`` and ``end`` (characters from 0, end
    exclusive) and ``kind`` of each span, with the number of ``owners`` and
    ``repositories`` that hold its value, and ``example``: whether ``common`` owners or more do.

    Kinds are ``assign``, a value given to a name such as ``token``; ``access``, access
    keys of a cloud; ``hex``, long hexadecimal numbers; and ``bare``, other long values
    of capitals, small letters and digits. Bare values are listed only if they
    are no examples.

    Null texts hold none. Repeated rows get equal lists and add no owners.
    """
    rows = scanned(docs, text, doc_id=F.col(doc_id), owner=F.col(owner), repository=F.col(repository))
    found = saved(placed(rows))
    judged = found.join(ownership(found), "value").withColumn("example", F.col("owners") >= common).where((F.col("kind") != BARE) | ~F.col("example"))
    span = F.struct("start", "kind", "end", "owners", "repositories", "example")
    lists = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    named = F.transform("spans", lambda s: s.withField("kind", names[s["kind"]]))
    return rows.join(lists, "row", "left").select("doc_id", F.coalesce(named, F.array()).alias("secrets"))
