"""Similar customers against all pairs of them, groups of long chains, and the accuracy of the forecast."""

import datetime
import random

import pytest

from strata import jobs
from strata.operators.groups import linked_groups
from strata.plans.duplicates import likely_duplicate_customers
from strata.plans.forecast import sales_forecast
from tests.conftest import data_root

PEOPLE = "customer_id bigint, birth_date date, first_name string, last_name string"


def near(a: str, b: str) -> bool:
    """At most one character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    return a == b or any(a[:i] == b[:i] and b[i + 1:] in (a[i:], a[i + 1:]) and len(b) - len(a) < 2 for i in range(len(b)))


def components(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if group[b] < group[a] and linked(a, b):
                    group[a], changed = group[b], True
    return group


def test_duplicates_equal_comparison_of_all_pairs(spark):
    pick, day = random.Random(4), datetime.date(1980, 1, 1)
    # short made-up names over few letters, so that many are near each other
    rows = [(pick.randrange(90), pick.choice([day, day, datetime.date(1990, 2, 2), None]),
             "".join(pick.choice("abÉ😀") for _ in range(pick.randrange(1, 6))), pick.choice(["Roe", "roe", "Poe", "Doer", "", None]))
            for _ in range(110)]
    rows += rows[:9]
    full = [(i, d, f"{f} {s}".lower()) for i, d, f, s in rows if d and f and s]
    of = {i: [(d, n) for j, d, n in full if i == j] for i, _, _ in full}
    group = components(sorted(of), lambda a, b: any(d == e and near(n, m) for d, n in of[a] for e, m in of[b]))
    sizes = {g: [*group.values()].count(g) for g in group.values()}
    got = likely_duplicate_customers(spark.createDataFrame(rows, PEOPLE)).collect()
    assert sorted(map(tuple, got)) == sorted((i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1)
    assert likely_duplicate_customers(spark.createDataFrame([], PEOPLE)).count() == 0


def test_groups_follow_long_chains_and_wide_stars(spark):
    order = random.Random(2).sample(range(300), 300)
    chain = [*zip(order, order[1:])]
    star = [(1000, i) for i in range(1001, 1400)]
    got = linked_groups(spark.createDataFrame(chain + star + star[:5] + [(5000, 5000)], "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(300)] + [(i, 1000) for i in range(1000, 1400)]


@pytest.mark.parametrize("first_month", [datetime.date(2023, 7, 1), datetime.date(2022, 7, 1)])
@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_last_year(spark, dataset, first_month):
    sales = jobs.silver_sales(spark, f"{data_root()}/{dataset}")
    rows = sales_forecast(sales, first_month).collect()
    monthly, products = {}, set()
    for r in sales.select("sls_prd_key", "sls_order_dt", "sls_sales").where("sls_order_dt >= '1900-01-01'").collect():
        key = r.sls_prd_key, r.sls_order_dt.replace(day=1)
        monthly[key] = monthly.get(key, 0) + (r.sls_sales or 0)
        if r.sls_order_dt < first_month:
            products.add(r.sls_prd_key)
    months = [datetime.date(first_month.year + m // 12, m % 12 + 1, 1) for m in range(6, 18)]
    assert sorted((r.product_number, r.sales_month) for r in rows) == sorted((p, m) for p in products for m in months)
    assert all(0 <= r.forecast_sales < float("inf") for r in rows)
    ours = repeated = 0
    for p, month, expected in rows:
        actual = monthly.get((p, month), 0)
        ours += (expected - actual) ** 2
        repeated += (monthly.get((p, month.replace(year=month.year - 1)), 0) - actual) ** 2
    assert ours <= 0.8 * repeated


def test_forecast_of_short_histories(spark):
    day = datetime.date
    schema = "sls_prd_key string, sls_order_dt date, sls_sales int"
    rows = [("new", day(2023, 6, 30), 120), ("old", day(2001, 1, 1), 50), ("odd", day(2023, 6, 1), None),
            ("none", None, 7), ("later", day(2023, 7, 1), 9), ("early", day(1899, 12, 31), 9)]
    got = sales_forecast(spark.createDataFrame(rows, schema)).collect()
    totals = {p: sum(r.forecast_sales for r in got if r.product_number == p) for p in {r.product_number for r in got}}
    assert totals == {"new": 120, "old": 0, "odd": 0} and len(got) == 36
    assert sales_forecast(spark.createDataFrame([], schema)).count() == 0
