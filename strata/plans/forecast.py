"""Expected sales of the next months from the sales history."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import month_diff
from strata.plans.behaviour import FIRST_DATE

YEARS = 3  # of history from which the course of a year is taken
MAX_GROWTH = 2.0  # per year, up or down; more than that is a gap in the history rather than growth


def sales_forecast(sales: DataFrame, first_month: datetime.date = datetime.date(2023, 7, 1)) -> DataFrame:
    """Monthly sales of every product for the twelve months from ``first_month`` on, from order lines before it.

    A single product sells too unevenly for a seasonal pattern or a trend of its own. So its sales of the last twelve
    months set the level, and all products together give the growth from year to year and each month's share of a year.
    A product without sales in the last twelve months is expected to sell nothing. Order lines without a valid date do not
    count, and missing amounts count as 0.
    """
    start = F.lit(first_month)
    back = month_diff(F.trunc("sls_order_dt", "month"), start)  # 1 is the month before the first one
    monthly = sales.where((F.col("sls_order_dt") >= FIRST_DATE) & (F.col("sls_order_dt") < start)) \
        .groupBy(F.col("sls_prd_key").alias("product_number"), back.alias("back")) \
        .agg(F.sum(F.coalesce("sls_sales", F.lit(0))).cast("double").alias("sales"))
    products = monthly.groupBy("product_number").agg(
        F.sum(F.when(F.col("back") <= 12, F.greatest("sales", F.lit(0.0))).otherwise(0.0)).alias("last_year"))

    # At most YEARS * 12 rows from here on: the sales of all products by year back and month ahead.
    totals = monthly.where(F.col("back") <= 12 * YEARS).groupBy("back").agg(F.greatest(F.sum("sales"), F.lit(0.0)).alias("sales")) \
        .withColumns({"year": F.floor((F.col("back") - 1) / 12), "ahead": F.pmod(-F.col("back"), F.lit(12))})
    years = totals.groupBy("year").agg(F.sum("sales").alias("year_sales"), F.count("*").alias("months")) \
        .where("year_sales > 0 and (months = 12 or year = 0)")  # a year that the history covers in part has no course
    course = totals.join(years, "year").groupBy("ahead").agg(F.sum(F.col("sales") / F.col("year_sales")).alias("share"))
    summed = years.agg(
        F.count("*").alias("n"), F.coalesce(
            F.max(F.when(F.col("year") == 0, F.col("year_sales"))) / F.max(F.when(F.col("year") == 1, F.col("year_sales"))),
            F.lit(1.0)).alias("growth")).first()
    growth = min(max(summed.growth, 1 / MAX_GROWTH), MAX_GROWTH)

    months = products.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(11))))
    share = F.coalesce(F.col("share"), F.lit(0.0)) / max(summed.n, 1)
    return months.join(F.broadcast(course), "ahead", "left").select(
        "product_number", F.add_months(start, F.col("ahead")).alias("sales_month"),
        (F.col("last_year") * growth * share).alias("forecast_sales"))
