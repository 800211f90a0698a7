"""Customer and product reports: one row per customer / product with totals, KPIs and segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.functions.compat import full_name_blanks, int_div, month_diff, year_diff
from strata.sources.schemas import GOLD, conform


def age_group(age):
    return (F.when(age < 20, "Under 20").when(age.between(20, 29), "20-29")
            .when(age.between(30, 39), "30-39").when(age.between(40, 49), "40-49")
            .otherwise("50 and Above"))


def totals_by_key(fact: DataFrame, key: str, distinct: dict[str, str], *totals: Column) -> DataFrame:
    """The ``totals`` of the dated fact rows per surrogate ``key``, and for each name in ``distinct`` the number of distinct
    values of its column. Keys begin with 1; rows without a key are summed under 0.

    Each column is counted by itself, so that only the key and that column are shuffled. Counting them together would copy
    every row once per column, with room for all the totals.
    """
    dated = fact.where(F.col("order_date").isNotNull()).withColumn(key, F.coalesce(key, F.lit(0)))
    per_key = dated.groupBy(key).agg(*totals)
    for name, col in distinct.items():
        per_key = per_key.join(dated.groupBy(key).agg(F.countDistinct(col).alias(name)), key)
    return per_key


def report_customers(fact: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer_key of the dated fact rows (unmatched rows form one NULL-key group).

    The fact is aggregated per customer_key first (partial aggregation map-side), and only then
    joined to the dimension, so the join sees one row per customer instead of one per order line.
    """
    as_of = F.lit(as_of).cast("date")
    per_key = totals_by_key(fact, "customer_key", {"total_orders": "order_number", "total_products": "product_key"},
                            F.sum("sales_amount").alias("total_sales"),
                            F.sum("quantity").alias("total_quantity"),
                            F.min("order_date").alias("first_order_date"),
                            F.max("order_date").alias("last_order_date"))
    dim = customers.select("customer_key", "customer_number", "first_name", "last_name", "birth_date")
    df = per_key.join(dim, "customer_key", "left")
    age = year_diff(F.col("birth_date"), as_of)
    lifespan = month_diff("first_order_date", "last_order_date")
    df = df.withColumns({
        "customer_key": F.nullif("customer_key", F.lit(0)),
        "customer_name": full_name_blanks("first_name", "last_name"),
        "age": age,
        "age_group": age_group(age),
        "lifespan": lifespan,
        "recency": month_diff(F.col("last_order_date"), as_of),
    })
    df = df.withColumns({
        "customer_segment": F.when((F.col("lifespan") >= 12) & (F.col("total_sales") > 5000), "VIP")
                             .when(F.col("lifespan") >= 12, "Regular").otherwise("New"),
        "avg_order_value": F.when(F.col("total_sales") == 0, F.lit(0).cast("bigint"))
                            .otherwise(int_div("total_sales", "total_orders")),
        "avg_monthly_spend": F.when(F.col("lifespan") == 0, F.col("total_sales"))
                              .otherwise(int_div("total_sales", "lifespan")),
    })
    return conform(df, GOLD["report_customers"])


def age_group_summary(report: DataFrame) -> DataFrame:
    return (report.groupBy("age_group")
            .agg(F.count("customer_key").alias("total_customers"),
                 F.sum("total_sales").alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_last(), "age_group"))


def product_segment(total_sales):
    return (F.when(total_sales > 50000, "High-Performer")
            .when(total_sales >= 10000, "Mid-Range").otherwise("Low-Performer"))


def report_product(fact: DataFrame, products: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per product_key of the dated fact rows, aggregated before the dimension join."""
    as_of = F.lit(as_of).cast("date")
    unit_price = F.when(F.col("quantity") != 0,
                        F.col("sales_amount").cast("double") / F.col("quantity"))
    per_key = totals_by_key(fact, "product_key", {"total_orders": "order_number", "total_customers": "customer_key"},
                            F.min("order_date").alias("first_sale_date"),
                            F.max("order_date").alias("last_sale_date"),
                            F.sum("sales_amount").alias("total_sales"),
                            F.sum("quantity").alias("total_quantity"),
                            F.avg(unit_price).alias("_avg_price"))
    dim = products.select("product_key", "product_name", "category", "subcategory", "cost")
    df = per_key.join(dim, "product_key", "left")
    df = df.withColumns({
        "product_key": F.nullif("product_key", F.lit(0)),
        "lifespan": month_diff("first_sale_date", "last_sale_date"),
        "recency_in_months": month_diff(F.col("last_sale_date"), as_of),
        "avg_selling_price": F.round(F.col("_avg_price"), 1),
        "product_segment": product_segment(F.col("total_sales")),
    })
    df = df.withColumns({
        "avg_order_revenue": F.when(F.col("total_orders") == 0, F.lit(0).cast("bigint"))
                              .otherwise(int_div("total_sales", "total_orders")),
        "avg_monthly_revenue": F.when(F.col("lifespan") == 0, F.lit(0).cast("bigint"))
                                .otherwise(int_div("total_sales", "lifespan")),
    })
    return conform(df, GOLD["report_product"])
