"""Column helpers against brute-force Python versions over many generated values."""

import datetime
import random
from fractions import Fraction

from pyspark.sql import functions as F

from strata.functions import month_diff, percent_text, yyyymmdd_to_date


def expected_percent(part, whole):
    if part is None or whole is None or whole == 0:
        return None
    exact = Fraction(100 * part, whole)
    hundredths = int(abs(exact) * 100 + Fraction(1, 2))  # half away from zero
    sign = "-" if exact < 0 and hundredths else ""
    text = f"{hundredths // 100}.{hundredths % 100:02d}".rstrip("0").rstrip(".")
    return f"{sign}{text}%"


def test_percent_text_matches_exact_fractions(spark):
    rng = random.Random(11)
    cases = [(rng.randint(-10**9, 10**12), rng.randint(1, 10**12)) for _ in range(3000)]
    cases += [(k, 8 * 10**j) for k in range(-20, 21) for j in range(4)] + [(1, 0), (None, 4), (3, None)]
    df = spark.createDataFrame(cases, "a bigint, b bigint")
    got = df.select("a", "b", percent_text("a", "b").alias("p")).collect()
    for r in got:
        assert r["p"] == expected_percent(r["a"], r["b"]), (r["a"], r["b"])


def expected_date(v):
    if v is None or v <= 0 or len(str(v)) != 8:
        return None
    s = str(v)
    try:
        return datetime.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


def test_int_dates_match_python_calendar(spark):
    rng = random.Random(5)
    values = [rng.randint(18000101, 21001399) for _ in range(3000)]
    values += [0, -1, 2021, 20240229, 20230229, 19000229, 20000229, 99991231, 10000101, None]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    for r in df.select("v", yyyymmdd_to_date("v").alias("d")).collect():
        assert r["d"] == expected_date(r["v"]), r["v"]


def test_month_diff_counts_boundaries(spark):
    rng = random.Random(9)
    base = datetime.date(1990, 1, 1)
    pairs = [(base + datetime.timedelta(days=rng.randint(0, 20000)),
              base + datetime.timedelta(days=rng.randint(0, 20000))) for _ in range(2000)]
    df = spark.createDataFrame(pairs, "a date, b date")
    for r in df.select("a", "b", month_diff("a", "b").alias("m")).collect():
        assert r["m"] == (r["b"].year * 12 + r["b"].month) - (r["a"].year * 12 + r["a"].month)
    assert df.where(F.col("a").isNull()).count() == 0
