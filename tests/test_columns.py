"""Column functions and roll-up sums on small made-up values."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.functions import age_band, anchor_date, capped, month_start, parse_compact_date, parse_iso_date_prefix, ratio, strip_spaces
from cohortlens.operators.aggregates import lenient_sum, strict_sum
from cohortlens.operators.cohort import alive_years


def one(spark, col, schema, values):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], schema).select(col).collect()]


def test_parse_compact_date(spark):
    got = one(spark, parse_compact_date("s"), "s string", ["20110315", "20120230", "00000000", "unknown", "", None, "2011031"])
    assert got == [dt.date(2011, 3, 15), None, None, None, None, None, None]


def test_signed_and_overlong_years_are_no_dates(spark):
    assert one(spark, parse_compact_date("s"), "s string", ["-20110327", "+120110327", "20110327\n"]) == [None] * 3
    assert one(spark, parse_iso_date_prefix("s"), "s string", ["-201-03-27", "+2011-03-2", "2011-03-2 ", "2011-03-2T", "20111-03-2", "2011-3-027", "2011--0327"]) == [None] * 7


def test_parse_iso_prefix(spark):
    got = one(spark, parse_iso_date_prefix("s"), "s string", ["1799-12-31 00:00:00", "1990-01-00 00:00:00", None])
    assert got == [dt.date(1799, 12, 31), None, None]


def test_age_band(spark):
    got = one(spark, age_band("a"), "a int", [0, 9, 10, 89, 90, 105, -1, None])
    assert got == ["0-9", "0-9", "10-19", "80-89", "90+", "90+", None, None]


def test_strip_spaces_keeps_case_and_tabs(spark):
    assert one(spark, strip_spaces("s"), "s string", ["ab 1 c", "a\tb ", None]) == ["ab1c", "a\tb", None]


def test_capped_keeps_null(spark):
    assert one(spark, capped("a", 90), "a long", [95, 90, 3, None]) == [90, 90, 3, None]


def test_month_start(spark):
    df = spark.createDataFrame([(2011, 3), (2011, 13), (None, 3), (2011, None)], "y int, m int")
    assert [r[0] for r in df.select(month_start("y", "m")).collect()] == [dt.date(2011, 3, 1), None, None, None]


def test_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(1, 0), (1, 4), (None, 2)], "a long, b long")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, 0.25, None]


def test_sums(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None), ("c", 2)], "k string, x long")
    got = {r.k: (r.l, r.s) for r in df.groupBy("k").agg(lenient_sum("x").alias("l"), strict_sum("x").alias("s")).collect()}
    assert got == {"a": (1, None), "b": (0, None), "c": (2, 2)}


def test_alive_years(spark):
    df = spark.createDataFrame(
        [(None,), (dt.date(2015, 6, 30),), (dt.date(2015, 7, 1),), (dt.date(2010, 1, 1),), (dt.date(2011, 6, 30),)], "d date"
    )
    got = [r[0] for r in df.select(alive_years(F.col("d"))).collect()]
    assert got == [list(range(2011, 2022)), list(range(2011, 2015)), list(range(2011, 2016)), [], []]


def test_alive_years_agree_with_alive_on_each_midyear(spark):
    from cohortlens.operators.cohort import alive_on

    dates = [None] + [dt.date(2010, 12, 31) + dt.timedelta(days=k * 37) for k in range(0, 130)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    expected = df.select(
        "d", F.array(*[F.when(alive_on(F.col("d"), F.make_date(F.lit(y), F.lit(6), F.lit(30))), F.lit(y)) for y in range(2011, 2022)]).alias("a")
    ).select("d", F.filter("a", lambda x: x.isNotNull()).alias("a"))
    got = df.select("d", alive_years(F.col("d")).alias("a"))
    assert sorted(map(tuple, expected.collect()), key=repr) == sorted(map(tuple, got.collect()), key=repr)


def test_impossible_years_give_null_not_errors(spark):
    df = spark.createDataFrame([(2011, 3), (99999, 3), (-4, 1), (0, 5)], "y int, m int")
    got = [tuple(r) for r in df.select(month_start("y", "m"), anchor_date("y", 3, 31, year_offset=1)).collect()]
    assert got[0] == (dt.date(2011, 3, 1), dt.date(2012, 3, 31))
    assert got[1] == (None, None) and got[2] == (None, None)
