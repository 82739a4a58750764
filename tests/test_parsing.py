"""Hand-checked cases for sheet date and number parsing."""

import datetime as dt

from plantlens.functions.parsing import parse_date, parse_number


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr("s")).collect()]


def test_dates_accept_day_first_with_any_separator(spark):
    got = _one(spark, parse_date, ["8.1.2015.", "08/01/2015", "8,1,2015", "08.01.2015"])
    assert got == [dt.date(2015, 1, 8)] * 4


def test_dates_reject_impossible_short_and_marked(spark):
    got = _one(spark, parse_date, ["31.02.2015", "8.1.15", "8.1.2015(2)", "TOTAL", " 8.1.2015", None])
    assert got == [None] * 6


def test_numbers_trim_dots_and_read_commas(spark):
    got = _one(spark, lambda c: parse_number(c), ["7,5", "7.5.", ",5", "1e3", " 16 ", "-2.5"])
    assert got == [7.5, 7.5, 5.0, 1000.0, 16.0, -2.5]


def test_numbers_junk_is_null_or_zero(spark):
    junk = ["1.234,5", "<0,1", "1d", "n/a", "-", "  ", "#VALUE!"]
    assert _one(spark, lambda c: parse_number(c, "null"), junk) == [None] * len(junk)
    assert _one(spark, lambda c: parse_number(c, "zero"), junk + [None]) == [0.0] * len(junk) + [None]
