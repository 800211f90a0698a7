"""Cleansing operators and keys on small rows built here, including odd rows."""

import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import cleanse
from strata.operators.keys import dense_key, next_within, position_within
from strata.plans import silver

D = datetime.date


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_keep_latest_prefers_latest_date_and_drops_null_keys(spark):
    rows = [(1, "a", D(2020, 1, 1)), (1, "b", D(2021, 1, 1)), (1, "c", None),
            (2, "x", None), (None, "n", D(2022, 1, 1)), (3, "p", D(2020, 1, 1)), (3, "p", D(2020, 1, 1))]
    df = spark.createDataFrame(rows, "k long, v string, d date")
    out = {r["k"]: (r["v"], r["d"]) for r in cleanse.keep_latest(df, ["k"], "d").collect()}
    assert out == {1: ("b", D(2021, 1, 1)), 2: ("x", None), 3: ("p", D(2020, 1, 1))}


def test_keep_latest_takes_one_whole_row_on_ties(spark):
    df = spark.createDataFrame([(1, "a", "z", D(2020, 1, 1)), (1, "b", "y", D(2020, 1, 1))],
                               "k long, v string, w string, d date")
    (row,) = cleanse.keep_latest(df, ["k"], "d").collect()
    assert (row["v"], row["w"]) in {("a", "z"), ("b", "y")}


def test_decoders_ignore_case_and_blanks(spark):
    df = spark.createDataFrame([(" m",), ("S ",), ("d",), ("",), (None,)], "c string")
    out = [r["c"] for r in cleanse.decode_column(df, "c", silver.MARITAL_STATUS).collect()]
    assert out == ["Married", "Single", "n/a", "n/a", "n/a"]


def test_country_label(spark):
    vals = [" de", "USA ", "us", "", "   ", None, " France ", "United Kingdom"]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    out = [r[0] for r in df.select(silver.country_label("c")).collect()]
    assert out == ["Germany", "United States", "United States", "n/a", "n/a", "n/a", "France", "United Kingdom"]


def test_products_split_key_and_rebuild_intervals(spark):
    rows = [(1, "CA-TN-RS-01-L", "Tent", None, "r ", D(2020, 1, 1), D(2019, 1, 1)),
            (2, "CA-TN-RS-01-L", "Tent", 5, None, D(2021, 6, 1), None),
            (3, "XY-ZZ-RS-01-L", "Other", -3, "t", D(2020, 1, 1), None)]
    raw = spark.createDataFrame(rows, "prd_id long, prd_key string, prd_nm string, prd_cost int, "
                                      "prd_line string, prd_start_dt date, prd_end_dt date")
    out = {r["prd_id"]: r for r in silver.clean_products(raw).collect()}
    assert (out[1]["cat_id"], out[1]["prd_key"], out[1]["prd_cost"]) == ("CA_TN", "RS-01-L", 0)
    assert out[1]["prd_end_dt"] == D(2021, 5, 31) and out[2]["prd_end_dt"] is None
    # the interval is rebuilt per full key: a same suffix under another prefix is its own product
    assert out[3]["prd_end_dt"] is None and out[3]["prd_cost"] == -3
    assert (out[1]["prd_line"], out[2]["prd_line"], out[3]["prd_line"]) == ("Road", "n/a", "Touring")


def test_sales_repair_rules(spark):
    rows = [  # s, q, p -> repaired s, p
        (100, 2, 50, 100, 50), (None, 2, 50, 100, 50), (-5, 2, 50, 100, 50), (90, 2, 50, 100, 50),
        (100, 2, None, 100, 50), (100, 2, -50, 100, 50), (0, 2, 0, 0, 0), (7, 0, None, 7, None),
        (None, 2, None, None, None), (-7, 2, -3, 6, -3)]
    raw = spark.createDataFrame(
        [("SO1", "P", 1, 20200101, 20200105, 20200110, s, q, p) for s, q, p, _, _ in rows],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
    out = [(r["sls_sales"], r["sls_price"]) for r in silver.clean_sales(raw).collect()]
    assert out == [(s2, p2) for _, _, _, s2, p2 in rows]


def test_erp_customers(spark):
    rows = [("NAS123", D(1990, 1, 1), " female"), ("nas9", D(2030, 1, 1), "M"), ("CK7", None, "U"),
            ("NASA", D(2025, 1, 1), None)]
    raw = spark.createDataFrame(rows, "cid string, bdate date, gen string")
    out = [(r["cid"], r["bdate"], r["gen"]) for r in silver.clean_erp_customers(raw, "2025-01-01").collect()]
    assert out == [("123", D(1990, 1, 1), "Female"), ("9", None, "Male"), ("CK7", None, "n/a"),
                   ("A", D(2025, 1, 1), "n/a")]


def test_dense_key_equals_row_number_with_skew_and_nulls(spark):
    # a third of the rows share one leading value; NULLs sort first
    data = [(7, i) for i in range(300)] + [(i, i) for i in range(600)] + [(None, i) for i in range(50)]
    df = spark.createDataFrame(data, "a int, b int").repartition(5)
    expected = df.withColumn("k", F.row_number().over(Window.orderBy(
        F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())).cast("bigint"))
    expected_desc = df.withColumn("k", F.row_number().over(Window.orderBy(
        F.col("a").desc_nulls_last(), F.col("b").desc_nulls_last())).cast("bigint"))
    for buckets in (6, None):
        got = dense_key(df, ["a", "b"], "k", buckets=buckets)
        assert rows_of(got) == rows_of(expected)
        desc = dense_key(df, ["a", "b"], "k", buckets=buckets, descending=True)
        assert rows_of(desc) == rows_of(expected_desc)


def test_position_within_matches_partitioned_row_number(spark):
    data = [(1, i) for i in range(200)] + [(k, k * 3) for k in range(2, 60)] + [(2, 1), (3, None)]
    df = spark.createDataFrame(data, "g int, v int")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = df.withColumn("pos", F.row_number().over(w))
    for buckets in (4, None):
        got = position_within(df, ["g"], ["v"], "pos", buckets=buckets, descending=True)
        assert rows_of(got) == rows_of(expected)
    # rows with a NULL key are dropped
    with_null = df.unionByName(spark.createDataFrame([(None, 1), (None, 2)], "g int, v int"))
    for buckets in (4, None):
        got = position_within(with_null, ["g"], ["v"], "pos", buckets=buckets)
        assert got.count() == df.count() and got.where("g IS NULL").count() == 0


def expected_next(rows):
    """Brute force: for each (g, v, payload), the payload of the next row of its group by v."""
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    out = []
    for members in groups.values():
        members.sort(key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0))
        for i, r in enumerate(members):
            out.append((*r, members[i + 1][2] if i + 1 < len(members) else None))
    return sorted(out, key=repr)


def test_next_within_bucketed_matches_brute_force(spark):
    # a third of the rows in one group, a NULL group, NULL order values and single-row groups
    data = [(5, i, f"hot{i}") for i in range(400)] + [(k, k, f"s{k}") for k in range(1, 700) if k != 5]
    data += [(None, i, f"n{i}") for i in range(30)] + [(9, None, "null-v"), (None, None, "null-both")]
    df = spark.createDataFrame(data, "g int, v int, p string").repartition(7)
    for buckets in (2, 6, 13):
        got = next_within(df, ["g"], ["v"], "p", "nxt", buckets=buckets)
        assert rows_of(got) == expected_next(data)
    plain = next_within(df, ["g"], ["v"], "p", "nxt")
    assert rows_of(plain) == expected_next(data)


def test_rebuild_interval_equals_a_window_per_key(spark):
    data = [("K", i, D(2020, 1, 1) + datetime.timedelta(days=3 * i)) for i in range(300)]
    data += [(f"P{i}", 1000 + i, D(2021, 1, 1)) for i in range(200)] + [(None, 5000, D(2022, 1, 1))]
    df = spark.createDataFrame(data, "prd_key string, prd_id int, prd_start_dt date")
    following = F.lead("prd_start_dt").over(Window.partitionBy("prd_key").orderBy("prd_start_dt", "prd_id"))
    window = df.withColumn("prd_end_dt", F.date_sub(following, 1))
    bucketed = cleanse.rebuild_interval(df, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id"])
    assert rows_of(window) == rows_of(bucketed)
    ends = {r["prd_id"]: r["prd_end_dt"] for r in bucketed.collect()}
    assert ends[0] == D(2020, 1, 3) and ends[299] is None and ends[1000] is None
