"""What sells at which profit, who comes back, what is bought together, and where sales change on their way to gold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import month_diff
from strata.operators.cleanse import int_to_date, repaired_sales

# Order dates outside these bounds are invalid.
FIRST_DATE, LAST_DATE = "1900-01-01", "2051-01-01"


def version_intervals(products: DataFrame) -> DataFrame:
    """Cost of each product version with its first day and the first day of the next version.

    Of versions that start on one day the one with the highest id counts. A product has few versions, so a
    window over them stays small."""
    versions = products.groupBy("prd_key", "prd_start_dt").agg(F.max_by("prd_cost", "prd_id").alias("cost"))
    following = F.lead("prd_start_dt").over(Window.partitionBy("prd_key").orderBy("prd_start_dt"))
    return versions.withColumn("next_start_dt", following)


def gross_profit_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales, cost and gross profit per product number. Each order line is costed with the product version
    in force on its order date; lines before the first version, and those without an amount or a quantity, have
    no cost and count in ``total_sales`` only.

    Lines are summed per product and day first, so a best seller reaches the join as one row per day."""
    costed = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = sales.where(F.col("sls_order_dt").isNotNull()).groupBy("sls_prd_key", "sls_order_dt").agg(
        F.sum("sls_sales").alias("sales"),
        F.sum(F.when(costed, F.col("sls_sales"))).alias("costed_sales"),
        F.sum(F.when(costed, F.col("sls_quantity"))).alias("costed_quantity"))
    v = version_intervals(products)
    in_force = (daily["sls_prd_key"] == v["prd_key"]) & (v["prd_start_dt"] <= daily["sls_order_dt"]) \
        & (v["next_start_dt"].isNull() | (daily["sls_order_dt"] < v["next_start_dt"]))
    yearly = daily.join(v, in_force, "left").groupBy(
        F.col("sls_prd_key").alias("product_number"), F.year("sls_order_dt").alias("order_year")).agg(
        F.sum("sales").alias("total_sales"),
        F.sum(F.when(F.col("prd_start_dt").isNotNull(), F.col("costed_sales"))).alias("costed_sales"),
        F.sum(F.col("costed_quantity") * F.col("cost")).alias("total_cost"))
    return yearly.withColumn("gross_profit", F.col("costed_sales") - F.col("total_cost"))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with the orders of both and of each, and the lift: how many times
    more often they meet than if orders picked products by chance.

    The lines of an order meet by its number, so no pair is formed that no order holds, and pairs are counted before
    they are shuffled. An order of any size is joined in parts if it fills a task."""
    lines = sales.select("sls_ord_num", "sls_prd_key").distinct()
    a = lines.select("sls_ord_num", F.col("sls_prd_key").alias("product_a"))
    b = lines.select("sls_ord_num", F.col("sls_prd_key").alias("product_b"))
    pairs = a.join(b, "sls_ord_num").where("product_a < product_b") \
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = lines.groupBy("sls_prd_key").agg(F.count("*").alias("orders"))
    all_orders = sales.select(F.count_distinct("sls_ord_num")).scalar()
    return pairs.join(orders.select(F.col("sls_prd_key").alias("product_a"), F.col("orders").alias("orders_a")), "product_a") \
        .join(orders.select(F.col("sls_prd_key").alias("product_b"), F.col("orders").alias("orders_b")), "product_b") \
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * all_orders
                 / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many order again in each later month, and for how much.

    Sales are summed per customer and month before anything else, and only those rows are followed."""
    monthly = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").between(FIRST_DATE, LAST_DATE)) \
        .groupBy("customer_key", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales_amount").alias("sales"))
    first = F.min("month").over(Window.partitionBy("customer_key"))
    cohorts = monthly.withColumn("cohort_month", first) \
        .groupBy("cohort_month", month_diff("cohort_month", "month").alias("months_since")) \
        .agg(F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", "total_sales",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def sales_reconciliation(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Sales per order year as delivered and as in gold, and what each cause adds on the way; NULL amounts count as 0.

    A line is cleansed in place, so its delivered and its cleansed amount stand in one row, and both sides are summed
    before they meet."""
    def total(amount, when=None):
        return F.sum(F.coalesce(amount if when is None else F.when(when, amount), F.lit(0)).cast("bigint"))

    delivered, cleansed = F.coalesce("delivered", F.lit(0)), F.coalesce("cleansed", F.lit(0))
    change = cleansed - delivered
    lines = int_to_date(raw, ["sls_order_dt"]).select(
        F.year("sls_order_dt").alias("order_year"), F.col("sls_sales").cast("bigint").alias("delivered"),
        repaired_sales("sls_sales", "sls_quantity", "sls_price").cast("bigint").alias("cleansed"))
    causes = lines.groupBy("order_year").agg(
        total(delivered).alias("delivered_sales"),
        total(change, F.col("delivered").isNull()).alias("filled_missing"),
        total(change, F.col("delivered") <= 0).alias("replaced_invalid"),
        total(change, F.col("delivered") > 0).alias("corrected_mismatch"),
        total(cleansed).alias("cleansed_sales"))
    amount, no_key = F.col("sales_amount"), F.col("product_key").isNull() | F.col("customer_key").isNull()
    gold = fact.groupBy(F.year("order_date").alias("gold_year")).agg(
        total(amount).alias("gold_sales"), total(amount, no_key).alias("unmatched_sales"))
    return causes.join(gold, F.col("order_year").eqNullSafe(F.col("gold_year"))).select(
        "order_year", "delivered_sales", "filled_missing", "replaced_invalid", "corrected_mismatch",
        (F.col("gold_sales") - F.col("cleansed_sales")).alias("added_by_joins"), "gold_sales", "unmatched_sales")
