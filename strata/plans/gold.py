"""Gold layer: the star schema (customer and product dimensions, sales fact).

Dimension keys are dense 1..N surrogate keys numbered in sorted ranges (no single-task
window) over a total order, so they are deterministic and stable within a load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import dense_key
from strata.plans.storage import cache_for_reuse, lookup_join, stage_table
from strata.sources.schemas import GOLD, conform


def integrated_gender(crm_gender, erp_gender):
    """CRM gender unless it is 'n/a', else the ERP gender, else 'n/a'."""
    return (F.when(crm_gender != "n/a", crm_gender)
            .otherwise(F.coalesce(erp_gender, F.lit("n/a"))))


def enriched_customers(customers: DataFrame, erp_customers: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """CRM customers left-joined to ERP birth data and locations by customer number, before keys.

    Several ERP matches give one row per combination (reported by the fan-out check)."""
    c = customers.alias("c")
    e = erp_customers.select("cid", "bdate", "gen").alias("e")
    loc = locations.select("cid", "cntry").alias("l")
    joined = (c.join(e, F.col("e.cid") == F.col("c.cst_key"), "left")
               .join(loc, F.col("l.cid") == F.col("c.cst_key"), "left"))
    return joined.select(
        F.col("c.cst_id").alias("customer_id"),
        F.col("c.cst_key").alias("customer_number"),
        F.col("c.cst_firstname").alias("first_name"),
        F.col("c.cst_lastname").alias("last_name"),
        F.col("l.cntry").alias("country"),
        F.col("c.cst_marital_status").alias("marital_status"),
        integrated_gender(F.col("c.cst_gndr"), F.col("e.gen")).alias("gender"),
        F.col("e.bdate").alias("birth_date"),
        F.col("c.cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, erp_customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension with ``customer_key`` 1..N in customer_id order (materialised)."""
    rows = cache_for_reuse(enriched_customers(customers, erp_customers, locations))
    order = ["customer_id", "customer_number", "first_name", "last_name", "country",
             "marital_status", "gender", "birth_date", "create_date"]
    dim = stage_table(conform(dense_key(rows, order, "customer_key"), GOLD["dim_customers"]), "dim_customers")
    rows.unpersist()
    return dim


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (rebuilt end date NULL) with their category, before keys."""
    cats = categories.select("id", "cat", "subcat", "maintenance")
    p = products.where(F.col("prd_end_dt").isNull())
    joined = p.join(cats, p["cat_id"] == cats["id"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension with ``product_key`` 1..N in (start_date, product_number) order."""
    rows = cache_for_reuse(current_products(products, categories))
    order = ["start_date", "product_number", "product_id", "product_name", "category_id",
             "category", "subcategory", "maintenance", "cost", "product_line"]
    dim = stage_table(conform(dense_key(rows, order, "product_key"), GOLD["dim_products"]), "dim_products")
    rows.unpersist()
    return dim


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleansed order lines with product and customer surrogate keys looked up by natural key.

    The lines are shuffled by customer at every size, so the lines of a customer are stored together. Later sums and
    distinct counts per customer then combine most rows before they are shuffled."""
    prod = products.select(F.col("product_number").alias("_pn"), "product_key")
    cust = customers.select(F.col("customer_id").alias("_cid"), "customer_key").hint("merge")
    df = lookup_join(sales, prod, "sls_prd_key", "_pn")
    df = lookup_join(df, cust, "sls_cust_id", "_cid")
    return df.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
