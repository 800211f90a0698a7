"""Exploration of the gold layer: dimensions, measures, magnitudes and rankings.

Measures are aggregated on the fact by surrogate key first (combined map-side), and only the
aggregated rows are joined to a dimension, so no join ever carries one row per order line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.functions.compat import full_name, int_avg, month_diff, year_diff


def order_date_range(fact: DataFrame) -> DataFrame:
    """First and last order date and the span between them in month and year boundaries."""
    r = fact.agg(F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"))
    return r.select("first_order_date", "last_order_date",
                    month_diff("first_order_date", "last_order_date").alias("order_range_month"),
                    year_diff("first_order_date", "last_order_date").alias("order_range_year"))


def birth_date_extremes(customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    as_of = F.lit(as_of).cast("date")
    r = customers.agg(F.min("birth_date").alias("oldest_customer"),
                      F.max("birth_date").alias("youngest_customer"))
    return r.select("oldest_customer", year_diff("oldest_customer", as_of).alias("oldest_age"),
                    "youngest_customer", year_diff("youngest_customer", as_of).alias("youngest_age"))


def customers_born_on_extreme(customers: DataFrame, latest: bool) -> DataFrame:
    """Every customer born on the latest (or earliest) known birth date, ties included.

    The extreme is one row, so broadcasting it is bounded."""
    agg = F.max if latest else F.min
    extreme = customers.agg(agg("birth_date").alias("birth_date"))
    hits = customers.join(F.broadcast(extreme), "birth_date")
    return hits.select("customer_key", full_name("first_name", "last_name").alias("customer_name"),
                       "birth_date").orderBy("customer_key")


def key_measures(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The seven headline measures as name/value rows: one pass over the fact, one count per dim."""
    f = fact.agg(
        F.sum("sales_amount").alias("Total Sales"),
        int_avg("price").alias("Average Price"),
        F.countDistinct("order_number").alias("Total Orders"),
        F.countDistinct("customer_key").alias("Total customers who Placed Order"),
        F.sum("quantity").alias("Total Quantities Sold"))
    names = ["Total Sales", "Average Price", "Total Orders", "Total customers who Placed Order",
             "Total Quantities Sold"]
    stacked = f.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("measure_name"), F.col(f"`{n}`").cast("bigint").alias("measure_value"))
        for n in names])))
    p = products.agg(F.count(F.lit(1)).alias("measure_value")) \
        .select(F.lit("Total Products").alias("measure_name"), "measure_value")
    c = customers.agg(F.count(F.lit(1)).alias("measure_value")) \
        .select(F.lit("Total Customers").alias("measure_name"), "measure_value")
    order = ["Total Sales", "Average Price", "Total Orders", "Total Products", "Total Customers",
             "Total customers who Placed Order", "Total Quantities Sold"]
    pos = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("measure_name"))
    return stacked.unionByName(p).unionByName(c).orderBy(pos).select("measure_name", "measure_value")


def count_by(df: DataFrame, col: str, counted: str, out: str) -> DataFrame:
    """Rows per distinct value of ``col`` (NULL its own group) counting non-NULL ``counted``."""
    return (df.groupBy(col).agg(F.count(counted).alias(out))
            .orderBy(F.col(out).asc(), F.col(col).asc_nulls_first()))


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    return (products.groupBy("category").agg(int_avg("cost").alias("avg_cost"))
            .orderBy(F.col("avg_cost").asc_nulls_first(), F.col("category").asc_nulls_first()))


def _sales_per_product(fact: DataFrame, measure: Column, out: str) -> DataFrame:
    return fact.groupBy("product_key").agg(measure.alias(out))


def _sales_per_customer(fact: DataFrame, measure: Column, out: str) -> DataFrame:
    return fact.groupBy("customer_key").agg(measure.alias(out))


def total_by_product_attr(fact: DataFrame, products: DataFrame, attr: str, out: str) -> DataFrame:
    """Sum of sales_amount per product attribute; fact rows without a product form the NULL group."""
    per_key = _sales_per_product(fact, F.sum("sales_amount"), "_s")
    dim = products.select("product_key", attr)
    return per_key.join(dim, "product_key", "left").groupBy(attr).agg(F.sum("_s").alias(out))


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    return (total_by_product_attr(fact, products, "category", "total_revenue")
            .orderBy(F.col("total_revenue").asc_nulls_first(), F.col("category").asc_nulls_first()))


def revenue_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_key = _sales_per_customer(fact, F.sum("sales_amount"), "total_revenue")
    dim = customers.select("customer_key", "first_name", "last_name")
    return (per_key.join(dim, "customer_key", "left")
            .select("customer_key", "first_name", "last_name", "total_revenue")
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()))


def revenue_by_customer_name(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_key = _sales_per_customer(fact, F.sum("sales_amount"), "_s")
    dim = customers.select("customer_key", full_name("first_name", "last_name").alias("customer_name"))
    return (per_key.join(dim, "customer_key", "left").groupBy("customer_name")
            .agg(F.sum("_s").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_name").asc_nulls_first()))


def items_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_key = _sales_per_customer(fact, F.sum("quantity"), "_q")
    dim = customers.select("customer_key", "country")
    return (per_key.join(dim, "customer_key", "left").groupBy("country")
            .agg(F.sum("_q").alias("total_quantity"))
            .orderBy(F.col("total_quantity").desc_nulls_last(), F.col("country").asc_nulls_first()))


def top_n(groups: DataFrame, order: list[Column], n: int, rank_col: str, cols: list[str]) -> DataFrame:
    """First ``n`` groups in ``order`` numbered 1..n. The limit is taken first (a bounded top-k
    per partition, then merged), so the numbering window sees at most ``n`` rows."""
    head = groups.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).alias(rank_col), *cols).orderBy(rank_col)


def product_revenue_ranking(fact: DataFrame, products: DataFrame, n: int, highest: bool) -> DataFrame:
    groups = total_by_product_attr(fact, products, "product_name", "total_revenue")
    rev = F.col("total_revenue").desc_nulls_last() if highest else F.col("total_revenue").asc_nulls_first()
    return top_n(groups, [rev, F.col("product_name").asc_nulls_first()], n, "rank_products",
                 ["product_name", "total_revenue"])


def top_customers_by_revenue(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    groups = revenue_by_customer(fact, customers)
    order = [F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()]
    return top_n(groups, order, n, "customer_rank",
                 ["customer_key", "first_name", "last_name", "total_revenue"])


def fewest_order_customers(fact: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    per_key = _sales_per_customer(fact, F.countDistinct("order_number"), "total_orders")
    dim = customers.select("customer_key", "first_name", "last_name")
    groups = per_key.join(dim, "customer_key", "left")
    order = [F.col("total_orders").asc(), F.col("customer_key").asc_nulls_first()]
    return top_n(groups, order, n, "customer_rank",
                 ["customer_key", "first_name", "last_name", "total_orders"])


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])
