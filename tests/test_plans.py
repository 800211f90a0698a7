"""Plan shapes that matter at scale, and the shuffle-join path used for lookups too big to broadcast."""

from contextlib import contextmanager

from pyspark.sql import functions as F

from strata import jobs
from strata.operators import checks
from strata.operators.keys import dense_key
from strata.plans import reports
from strata.plans.duplicates import similar_names
from strata.plans.storage import lookup_join
from strata.plans.warehouse import warehouse
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.select("k", "v", "sk").collect()), key=repr)


def test_lookup_join_shuffle_path_equals_broadcast_path(spark):
    # a hot key (a third of the rows), NULL keys and keys without a match
    fact = spark.createDataFrame([(1, i) for i in range(300)] + [(None, i) for i in range(100)]
                                 + [(k % 50, k) for k in range(500)] + [(999, 1)], "k long, v long")
    lookup = spark.createDataFrame([(k, k * 10) for k in range(50)] + [(7, 71)], "key long, sk long")
    small, large = lookup_join(fact, lookup, "k", "key"), lookup_join(fact, lookup, "k", "key")
    small.collect()
    assert "BroadcastHashJoin" in plan_text(small)
    expected = sorted_rows(small)
    with no_broadcast(spark):
        large.collect()
        assert "BroadcastHashJoin" not in plan_text(large)
        assert sorted_rows(large) == expected
    # key 7 has two lookup rows, so each of its fact rows appears twice
    assert large.count() == fact.count() + fact.where("k = 7").count()
    assert large.where(F.col("k").isNull() & F.col("sk").isNotNull()).count() == 0


def test_lookup_join_shuffles_no_helper_columns(spark):
    fact, lookup = spark.range(100).select(F.col("id").alias("k")), spark.range(9).select(F.col("id").alias("key"))
    plan = lookup_join(fact, lookup.withColumn("sk", F.lit(1)), "k", "key")._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" in plan and not [line for line in plan.splitlines() if "Project" in line and "xxhash64" in line]


def test_dense_key_never_uses_a_single_partition(spark):
    df = spark.range(5000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b"))
    keyed = dense_key(df, ["a", "b"], "k", buckets=8)
    text = keyed._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in text
    assert keyed.agg(F.min("k"), F.max("k"), F.countDistinct("k")).first() == (1, 5000, 5000)


def test_gold_queries_prune_columns_and_push_filters(spark):
    data = f"{data_root()}/sf0.001"
    df = jobs.sales_by_year(spark, data)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_key:bigint,order_date:date,sales_amount:int,quantity:int>" in text
    assert "PushedFilters: [IsNotNull(order_date)]" in text
    lookup = jobs.order_lines_lookup(spark, data, "SO40001")
    assert "EqualTo(sls_ord_num,SO40001)" in lookup._jdf.queryExecution().executedPlan().toString()


def test_missing_reference_shuffle_path_keeps_null_keys(spark):
    df = spark.createDataFrame([(None, 1)] * 50 + [(1, 2), (2, 3), (5, 4)], "k long, v long")
    ref = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long")
    small, large = checks.missing_reference(df, "k", ref, "k"), checks.missing_reference(df, "k", ref, "k")
    expected = sorted_rows_kv(small)
    with no_broadcast(spark):
        assert sorted_rows_kv(large) == expected
    assert large.count() == 51


def sorted_rows_kv(df):
    return sorted((tuple(r) for r in df.select("k", "v").collect()), key=repr)


def test_order_lines_are_shuffled_by_customer_at_every_size(spark):
    assert "SortMergeJoin" in plan_text(warehouse(spark, f"{data_root()}/sf0.001").keyed_sales)


def few_order_lines(spark):
    """Order lines, some without a customer or product, and the attributes of both dimensions."""
    fact = spark.sql("""SELECT * FROM VALUES (1L, 1L, 'A', 3), (1L, 2L, 'A', 4), (1L, NULL, 'B', 5), (NULL, 1L, 'C', 6), (NULL, 1L, 'C', 7)
        AS t(customer_key, product_key, order_number, sales_amount)""").withColumns(
        {"quantity": F.lit(1), "order_date": F.lit("2024-05-01").cast("date")})
    return fact, spark.range(1, 3).selectExpr(
        "id AS customer_key", "id AS product_key", "'n' AS customer_number", "'f' AS first_name", "'l' AS last_name",
        "DATE'1990-01-01' AS birth_date", "'p' AS product_name", "'c' AS category", "'s' AS subcategory", "1 AS cost")


def test_product_report_shuffles_each_distinct_count_by_itself(spark):
    report = reports.report_product(*few_order_lines(spark))
    assert "Expand" not in plan_text(report)
    assert {tuple(r) for r in report.select("product_key", "product_name", "total_orders", "total_customers", "total_sales")
            .collect()} == {(1, "p", 2, 1, 16), (2, "p", 1, 1, 4), (None, None, 1, 1, 5)}


def test_customer_report_shuffles_each_distinct_count_by_itself(spark):
    report = reports.report_customers(*few_order_lines(spark))
    assert "Expand" not in plan_text(report)
    assert {tuple(r) for r in report.select("customer_key", "customer_number", "total_orders", "total_products", "total_sales")
            .collect()} == {(1, "n", 2, 2, 12), (None, None, 1, 1, 13)}


def test_few_unknown_keys_leave_the_rows_where_they_are(spark):
    many = spark.range(3_000_000).withColumnRenamed("id", "k")  # too many for a broadcast
    found = checks.missing_reference(spark.range(2_999_990, 3_000_002).withColumnRenamed("id", "k"), "k", many, "k")
    assert sorted(r.k for r in found.collect()) == [3_000_000, 3_000_001]
    assert "hashpartitioning" not in plan_text(found)


def test_forms_of_names_are_shuffled_once(spark):
    names = spark.createDataFrame([(1, "1990-01-01", "ann lee"), (2, "1990-01-01", "anne lee")],
                                  "customer_id long, birth_date string, name string")
    links = similar_names(names)
    with no_broadcast(spark):
        assert links._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r.a, r.b) for r in links.collect()} == {(2, 1)}


def test_lines_are_shuffled_before_they_are_grouped_by_customer(spark):
    yearly = jobs.sales_by_category_year(spark, f"{data_root()}/sf0.001")
    assert "REPARTITION_BY_COL" in yearly._jdf.queryExecution().executedPlan().toString()
