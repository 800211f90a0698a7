"""Advanced analytics on the gold layer: change over time, cumulative measures, year-over-year
performance, part-to-whole and segmentation.

Time series are first reduced to one row per period on the fact (combined map-side); windows then
run over the periods only (a few hundred rows), never over order lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.compat import int_avg, int_div, month_diff, percent_text

MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def _period_measures():
    return [F.sum("sales_amount").alias("total_sales"),
            F.countDistinct("customer_key").alias("total_customers"),
            F.sum("quantity").alias("total_quantity")]


def sales_by_year(fact: DataFrame) -> DataFrame:
    return (_dated(fact).groupBy(F.year("order_date").alias("sales_year"))
            .agg(*_period_measures()).orderBy("sales_year"))


def sales_by_year_month(fact: DataFrame) -> DataFrame:
    return (_dated(fact)
            .groupBy(F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month"))
            .agg(*_period_measures()).orderBy("sales_year", "sales_month"))


def sales_by_month(fact: DataFrame) -> DataFrame:
    return (_dated(fact).groupBy(F.trunc("order_date", "MM").alias("sales_month"))
            .agg(*_period_measures()).orderBy("sales_month"))


def month_label(d: Column) -> Column:
    """'yyyy-Mon' with an English month abbreviation, independent of the session locale."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"),
                    F.element_at(names, F.month(d)))


def sales_by_month_label(fact: DataFrame) -> DataFrame:
    """Monthly measures keyed by a text label and ordered as text ('2021-Apr' before '2021-Jan')."""
    return (_dated(fact).groupBy(month_label(F.col("order_date")).alias("sales_month"))
            .agg(*_period_measures()).orderBy("sales_month"))


def approx_sales_by_year(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Yearly sums with a HyperLogLog++ estimate of distinct customers (mergeable sketches, so no
    exact distinct set is ever shuffled)."""
    return (_dated(fact).groupBy(F.year("order_date").alias("sales_year"))
            .agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
                 F.approx_count_distinct("customer_key", rsd).alias("approx_customers"))
            .orderBy("sales_year"))


def _monthly(fact: DataFrame) -> DataFrame:
    return (_dated(fact).groupBy(F.trunc("order_date", "MM").alias("order_date"))
            .agg(F.sum("sales_amount").alias("total_sales"), int_avg("price").alias("sales_avg")))


def monthly_running_totals(fact: DataFrame) -> DataFrame:
    """Running total of monthly sales and running (truncated) average of the monthly average price.
    The window runs over one row per month."""
    w = Window.orderBy("order_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    m = _monthly(fact)
    return (m.select("order_date", "total_sales", "sales_avg",
                     F.sum("total_sales").over(w).alias("running_total_sales"),
                     int_div(F.sum("sales_avg").over(w), F.count("sales_avg").over(w)).alias("running_avg"))
            .orderBy("order_date"))


def running_total_by_year(fact: DataFrame) -> DataFrame:
    w = (Window.partitionBy(F.year("order_date")).orderBy("order_date")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    m = _monthly(fact)
    return (m.select("order_date", "total_sales", F.sum("total_sales").over(w).alias("running_total_sales"))
            .orderBy("order_date"))


def product_yearly_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product name and year: sales against the product's average year and its previous year."""
    per_key = (_dated(fact).groupBy("product_key", F.year("order_date").alias("year_of_sales"))
               .agg(F.sum("sales_amount").alias("_s")))
    named = per_key.join(products.select("product_key", "product_name"), "product_key", "left")
    yearly = named.groupBy("product_name", "year_of_sales").agg(F.sum("_s").alias("current_sales"))
    per_product = Window.partitionBy("product_name")
    by_year = per_product.orderBy("year_of_sales")
    df = yearly.withColumns({
        "avg_sales": int_div(F.sum("current_sales").over(per_product),
                             F.count(F.lit(1)).over(per_product)),
        "previous_year_sales": F.lag("current_sales").over(by_year),
    })
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    df = df.withColumns({
        "diff_avg": diff_avg,
        "avg_change": F.when(diff_avg > 0, "Above Avg").when(diff_avg < 0, "Below Avg").otherwise("Avg"),
        "diff_py": F.col("current_sales") - F.coalesce(F.col("previous_year_sales"), F.lit(0)),
        "py_change": F.when(F.col("current_sales") > F.col("previous_year_sales"), "Increased")
                      .when(F.col("current_sales") < F.col("previous_year_sales"), "Decreased")
                      .otherwise("This is First Year"),
    })
    return (df.select("product_name", "year_of_sales", "current_sales", "avg_sales", "diff_avg",
                      "avg_change", "previous_year_sales", "diff_py", "py_change")
            .orderBy(F.col("product_name").asc_nulls_first(), "year_of_sales"))


def category_share_of_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales and its share of all sales. The grand total is a window over the
    category rows only."""
    per_key = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("_s"))
    cats = (per_key.join(products.select("product_key", "category"), "product_key", "left")
            .groupBy("category").agg(F.sum("_s").alias("category_total_sales")))
    total = F.sum("category_total_sales").over(Window.partitionBy(F.lit(1)))
    df = cats.withColumn("total_sales", total)
    return (df.select("category", "category_total_sales", "total_sales",
                      percent_text("category_total_sales", "total_sales").alias("percentage_sales"))
            .orderBy(F.col("category_total_sales").desc_nulls_last(), F.col("category").asc_nulls_first()))


def sales_by_category_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and order year: sales, distinct customers, quantity and the category's share
    of that year's sales. Order lines are first reduced to one row per product, year and customer. Most
    of these groups have one line, so the lines are shuffled first: a task then holds the groups of one
    partition, however large the files are."""
    keys = ["product_key", "order_year", "customer_key"]
    lines = _dated(fact).select(*keys[::2], F.year("order_date").alias("order_year"), "sales_amount", "quantity")
    per_key = (lines.repartition(*keys).groupBy(*keys)
               .agg(F.sum("sales_amount").alias("_s"), F.sum("quantity").alias("_q")))
    cats = (per_key.join(products.select("product_key", "category"), "product_key", "left")
            .groupBy("category", "order_year")
            .agg(F.sum("_s").alias("total_sales"), F.countDistinct("customer_key").alias("total_customers"),
                 F.sum("_q").alias("total_quantity")))
    df = cats.withColumn("year_total_sales", F.sum("total_sales").over(Window.partitionBy("order_year")))
    return (df.select("category", "order_year", "total_sales", "total_customers", "total_quantity",
                      "year_total_sales",
                      percent_text("total_sales", "year_total_sales").alias("percentage_of_year"))
            .orderBy("order_year", F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first()))


def cost_class(cost: Column) -> Column:
    return (F.when(cost.between(0, 800), "Low Price").when((cost > 800) & (cost <= 1400), "Medium Price")
            .otherwise("High Price"))


def product_price_classes(products: DataFrame) -> DataFrame:
    """Each current product with its cost class and the class size. Class sizes are a grouped count
    (three rows at most) broadcast back, instead of a window holding a whole class in one task."""
    classified = products.select("product_id", "product_name", "cost",
                                 cost_class(F.col("cost")).alias("cost_category"))
    sizes = classified.groupBy("cost_category").agg(F.count(F.lit(1)).alias("category_count"))
    return (classified.join(F.broadcast(sizes), "cost_category")
            .select("product_id", "product_name", "cost", "cost_category", "category_count"))


def price_class_counts(classes: DataFrame) -> DataFrame:
    return (classes.groupBy("cost_category").agg(F.count(F.lit(1)).alias("category_count"))
            .orderBy(F.col("category_count").desc(), "cost_category"))


def cost_range(cost: Column) -> Column:
    return (F.when(cost < 100, "Below 100").when(cost.between(100, 500), "100-500")
            .when((cost > 500) & (cost <= 1000), "500-1000").otherwise("Above 1000"))


def product_cost_ranges(products: DataFrame) -> DataFrame:
    return (products.groupBy(cost_range(F.col("cost")).alias("cost_range"))
            .agg(F.count("product_key").alias("total_products"))
            .orderBy(F.col("total_products").desc(), "cost_range"))


def customer_spending_segments(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Spending, lifespan (month boundaries) and VIP/Regular/New segment per customer_key."""
    per_key = (fact.groupBy("customer_key")
               .agg(F.sum("sales_amount").alias("total_spending"),
                    F.min("order_date").alias("_first"), F.max("order_date").alias("_last")))
    df = per_key.join(customers.select("customer_key", "first_name", "last_name"), "customer_key", "left")
    lifespan = month_diff("_first", "_last")
    seg = (F.when((lifespan >= 12) & (F.col("total_spending") > 5000), "VIP")
           .when((lifespan >= 12) & (F.col("total_spending") <= 5000), "Regular").otherwise("New"))
    return (df.select("customer_key", "first_name", "last_name", "total_spending",
                      lifespan.alias("lifespan"), seg.alias("cust_segment"))
            .orderBy(F.col("customer_key").asc_nulls_first()))


def customer_segment_counts(segments: DataFrame) -> DataFrame:
    return (segments.groupBy("cust_segment").agg(F.count("customer_key").alias("total_customers"))
            .orderBy(F.col("total_customers").asc(), "cust_segment"))
