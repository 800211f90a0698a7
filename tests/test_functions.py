"""Column helpers: calendar boundaries, truncating division, names, integer dates, percentages."""

import datetime

import pytest
from pyspark.sql import functions as F

from strata.functions import (full_name, full_name_blanks, int_avg, int_div, month_diff, percent_text,
                              year_diff, yyyymmdd_to_date)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def d(text):
    return F.lit(text).cast("date")


def test_month_and_year_boundaries(spark):
    assert one(spark, month_diff(d("2020-01-31"), d("2020-02-01"))) == 1
    assert one(spark, month_diff(d("2020-02-01"), d("2020-01-31"))) == -1
    assert one(spark, year_diff(d("2019-12-31"), d("2020-01-01"))) == 1
    assert one(spark, month_diff(d("2020-01-31"), F.lit(None).cast("date"))) is None


def test_int_div_truncates_toward_zero_and_guards_zero(spark):
    assert one(spark, int_div(F.lit(7), F.lit(2))) == 3
    assert one(spark, int_div(F.lit(-7), F.lit(2))) == -3
    assert one(spark, int_div(F.lit(7), F.lit(0))) is None


def test_int_avg_skips_nulls_and_truncates(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (-10,)], "x int")
    assert df.agg(int_avg("x").alias("a")).first()["a"] == -2  # -7 / 3 -> -2
    empty = spark.createDataFrame([(None,)], "x int")
    assert empty.agg(int_avg("x").alias("a")).first()["a"] is None


def test_names(spark):
    assert one(spark, full_name(F.lit("Ann"), F.lit(None).cast("string"))) is None
    assert one(spark, full_name_blanks(F.lit("Ann"), F.lit(None).cast("string"))) == "Ann "
    assert one(spark, full_name_blanks(F.lit(None).cast("string"), F.lit(None).cast("string"))) == " "


@pytest.mark.parametrize("value, expected", [
    (20210131, datetime.date(2021, 1, 31)), (18991231, datetime.date(1899, 12, 31)),
    (20991231, datetime.date(2099, 12, 31)), (20211301, None), (20210230, None), (0, None),
    (-20210101, None), (2021, None), (202101011, None), (None, None)])
def test_yyyymmdd_to_date(spark, value, expected):
    assert one(spark, yyyymmdd_to_date(F.lit(value).cast("int"))) == expected


@pytest.mark.parametrize("part, whole, text", [
    (55, 200, "27.5%"), (307, 10000, "3.07%"), (5, 5, "100%"), (0, 9, "0%"), (1, 3, "33.33%"),
    (2, 3, "66.67%"), (12345, 100000, "12.35%"), (-1, 8, "-12.5%"), (1, 0, None), (None, 5, None),
    (1, 20000, "0.01%"), (1, 20001, "0%")])
def test_percent_text_exact_half_away_rounding(spark, part, whole, text):
    assert one(spark, percent_text(F.lit(part).cast("bigint"), F.lit(whole).cast("bigint"))) == text
