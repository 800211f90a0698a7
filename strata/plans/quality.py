"""The warehouse's data-quality rules, raw -> silver -> gold, and the job that runs them all.

Each rule is a function of a :class:`~strata.plans.warehouse.Warehouse` returning its violating
rows; ``run_quality_checks`` counts them, stores the violating rows of every rule and appends one
summary row per rule and run.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators import checks
from strata.operators.cleanse import decoded, repaired_price, repaired_sales
from strata.plans import gold
from strata.plans.loads import META, append_rows, create_namespaces
from strata.plans.silver import ERP_GENDER, PRODUCT_LINE, country_label
from strata.plans.warehouse import Warehouse

# Business bounds of the integer order, ship and due dates.
DATE_LOW, DATE_HIGH = 19000101, 20510101
DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
DATE_PAIRS = [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt"), ("sls_ship_dt", "sls_due_dt")]
MEASURES = ("sls_sales", "sls_quantity", "sls_price")
# Declared maximum length of the silver text columns.
TEXT_LIMIT = 50
# Order number shown by the order-line lookup when none is given.
DEFAULT_ORDER_NUMBER = "SO72656"

UNTRIMMED_COLUMNS = {
    "crm_cust_info": ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_nm", "prd_line"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}
CODED_COLUMNS = {
    "crm_cust_info": ["cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["maintenance"],
}


def duplicate_customer_ids(w: Warehouse) -> DataFrame:
    return checks.duplicate_keys(w.raw["crm_cust_info"], "cst_id")


def untrimmed_text(w: Warehouse) -> DataFrame:
    tables = [(t, w.raw[t], cols) for t, cols in UNTRIMMED_COLUMNS.items()]
    return checks.count_per_column(tables, checks.blank_padded)


def domain_profile(w: Warehouse) -> DataFrame:
    parts = [checks.domain_profile(layer, t, frames[t], cols)
             for layer, frames in (("bronze", w.raw), ("silver", w.silver))
             for t, cols in CODED_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts).orderBy(
        "layer", "table_name", "column_name", F.col("value").asc_nulls_first())


def duplicate_product_ids(w: Warehouse) -> DataFrame:
    return checks.duplicate_keys(w.raw["crm_prd_info"], "prd_id")


def bad_product_cost(w: Warehouse) -> DataFrame:
    p = w.raw["crm_prd_info"]
    return p.where(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).select("prd_id", "prd_key", "prd_cost")


def product_dates_out_of_order(w: Warehouse) -> DataFrame:
    p = w.raw["crm_prd_info"]
    return (p.where(F.col("prd_end_dt") < F.col("prd_start_dt"))
            .select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt"))


def order_lines(w: Warehouse, order_number: str = DEFAULT_ORDER_NUMBER) -> DataFrame:
    """All raw lines of one order (a pushed-down equality filter on the scan)."""
    return w.raw["crm_sales_details"].where(F.col("sls_ord_num") == F.lit(order_number))


def multi_line_orders(w: Warehouse) -> DataFrame:
    counts = w.raw["crm_sales_details"].groupBy("sls_ord_num").agg(F.count(F.lit(1)).alias("line_count"))
    return counts.where(F.col("line_count") > 1).orderBy("sls_ord_num")


def multi_line_order_count(w: Warehouse) -> DataFrame:
    return multi_line_orders(w).agg(F.count(F.lit(1)).alias("orders"))


def unknown_sales_products(w: Warehouse) -> DataFrame:
    s = w.raw["crm_sales_details"]
    return checks.missing_reference(s, "sls_prd_key", w.silver_products, "prd_key") \
        .select("sls_ord_num", "sls_prd_key")


def unknown_sales_customers(w: Warehouse) -> DataFrame:
    s = w.raw["crm_sales_details"].where(F.col("sls_cust_id").isNotNull())
    return checks.missing_reference(s, "sls_cust_id", w.silver_customers, "cst_id") \
        .select("sls_ord_num", "sls_cust_id")


def invalid_int_dates(w: Warehouse) -> DataFrame:
    return checks.invalid_int_dates(w.raw["crm_sales_details"], ["sls_ord_num", "sls_prd_key"],
                                    DATES, DATE_LOW, DATE_HIGH)


def date_order(w: Warehouse) -> DataFrame:
    s = w.raw["crm_sales_details"]
    return s.where(checks.out_of_order(DATE_PAIRS)).select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def old_and_new_measures() -> list[Column]:
    return [F.col("sls_sales").alias("old_sls_sales"), F.col("sls_quantity"), F.col("sls_price").alias("old_sls_price"),
            repaired_sales(*MEASURES).alias("sls_sales"), repaired_price(*MEASURES).alias("sls_price")]


def sales_price_balance(w: Warehouse) -> DataFrame:
    bad = w.raw["crm_sales_details"].where(checks.unbalanced_measures(*MEASURES))
    return (bad.select(*old_and_new_measures())
            .orderBy(*[F.col(c).asc_nulls_first() for c in ("old_sls_sales", "sls_quantity", "old_sls_price")]))


def duplicate_location_ids(w: Warehouse) -> DataFrame:
    return checks.duplicate_keys(w.raw["erp_loc_a101"], "cid", null_group=False)


def null_location_ids(w: Warehouse) -> DataFrame:
    return w.raw["erp_loc_a101"].where(F.col("cid").isNull()).select("cid", "cntry")


def country_mapping(w: Warehouse) -> DataFrame:
    raw = w.raw["erp_loc_a101"].select(F.col("cntry").alias("old_cntry")).distinct()
    return raw.select("old_cntry", country_label("old_cntry").alias("cntry")) \
        .orderBy(F.col("old_cntry").asc_nulls_first())


def unmatched_location_ids(w: Warehouse) -> DataFrame:
    loc = w.raw["erp_loc_a101"].where(F.col("cid").isNotNull()) \
        .withColumn("_id", F.translate(F.col("cid"), "-", ""))
    return checks.missing_reference(loc, "_id", w.raw["crm_cust_info"], "cst_key").select("cid", "cntry")


def erp_gender_mapping(w: Warehouse) -> DataFrame:
    raw = w.raw["erp_cust_az12"].select(F.col("gen").alias("old_gen")).distinct()
    return raw.select("old_gen", decoded("old_gen", ERP_GENDER).alias("gen")) \
        .orderBy(F.col("old_gen").asc_nulls_first())


def product_line_mapping(w: Warehouse) -> DataFrame:
    raw = w.raw["crm_prd_info"].select(F.col("prd_line").alias("old_prd_line")).distinct()
    return raw.select("old_prd_line", decoded("old_prd_line", PRODUCT_LINE).alias("prd_line")) \
        .orderBy(F.col("old_prd_line").asc_nulls_first())


def join_fan_out(w: Warehouse) -> DataFrame:
    rows = gold.enriched_customers(w.silver_customers, w.silver["erp_cust_az12"], w.silver["erp_loc_a101"])
    return checks.fan_out(rows, "customer_id")


def gender_integration_matrix(w: Warehouse) -> DataFrame:
    c = w.silver_customers.select("cst_key", F.col("cst_gndr").alias("crm_gender"))
    e = w.silver["erp_cust_az12"].select("cid", F.col("gen").alias("erp_gender"))
    joined = c.join(e, c["cst_key"] == e["cid"], "left")
    return (joined.select("crm_gender", "erp_gender",
                          gold.integrated_gender(F.col("crm_gender"), F.col("erp_gender")).alias("gender"))
            .distinct().orderBy(F.col("crm_gender").asc_nulls_first(), F.col("erp_gender").asc_nulls_first()))


def orphan_fact_customers(w: Warehouse) -> DataFrame:
    return checks.orphans(w.fact_sales, "customer_key", w.dim_customers) \
        .select("order_number", "order_date", "sales_amount")


def orphan_fact_products(w: Warehouse) -> DataFrame:
    return checks.orphans(w.fact_sales, "product_key", w.dim_products) \
        .select("order_number", "order_date", "sales_amount")


def text_too_long(w: Warehouse) -> DataFrame:
    tables = [(t, df, [f.name for f in df.schema.fields
                       if f.dataType.typeName() == "string" and not f.name.startswith("dwh_")])
              for t, df in w.silver.items()]
    tables = [t for t in tables if t[2]]
    return checks.count_per_column(tables, lambda c: F.length(F.col(c)) > TEXT_LIMIT, keep_zero=False)


def remaining_bad_prices(w: Warehouse) -> DataFrame:
    s = w.silver["crm_sales_details"]
    return (s.where(F.col("sls_price").isNull() | (F.col("sls_price") <= 0))
            .select("sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price"))


# Rules run by run_quality_checks, in report order.
RULES: dict[str, Callable[[Warehouse], DataFrame]] = {
    "dq_duplicate_customer_ids": duplicate_customer_ids,
    "dq_duplicate_product_ids": duplicate_product_ids,
    "dq_bad_product_cost": bad_product_cost,
    "dq_product_dates_out_of_order": product_dates_out_of_order,
    "dq_unknown_sales_products": unknown_sales_products,
    "dq_unknown_sales_customers": unknown_sales_customers,
    "dq_invalid_int_dates": invalid_int_dates,
    "dq_date_order": date_order,
    "dq_sales_price_balance": sales_price_balance,
    "dq_duplicate_location_ids": duplicate_location_ids,
    "dq_null_location_ids": null_location_ids,
    "dq_unmatched_location_ids": unmatched_location_ids,
    "dq_join_fan_out": join_fan_out,
    "dq_orphan_fact_customers": orphan_fact_customers,
    "dq_orphan_fact_products": orphan_fact_products,
    "dq_remaining_bad_prices": remaining_bad_prices,
}


def broken_line_rules(w: Warehouse) -> DataFrame:
    """What the rules on single order lines find, raw and cleansed, in one pass over the lines."""
    lines = checks.mark_unknown(w.raw["crm_sales_details"], "sls_prd_key", w.silver_products, "prd_key", "unknown_product")
    lines = checks.mark_unknown(lines, "sls_cust_id", w.silver_customers, "cst_id", "unknown_customer")
    price = repaired_price(*MEASURES)
    ids = ["sls_ord_num", "sls_prd_key"]
    return checks.broken_rules(lines, [
        ("dq_unknown_sales_products", F.col("unknown_product"), ids),
        ("dq_unknown_sales_customers", F.col("sls_cust_id").isNotNull() & F.col("unknown_customer"),
         ["sls_ord_num", "sls_cust_id"]),
        *[("dq_invalid_int_dates", checks.invalid_int_date(c, DATE_LOW, DATE_HIGH),
           [*ids, F.lit(c).alias("column_name"), F.col(c).alias("value")]) for c in DATES],
        ("dq_date_order", checks.out_of_order(DATE_PAIRS), [*ids, *DATES]),
        ("dq_sales_price_balance", checks.unbalanced_measures(*MEASURES), old_and_new_measures()),
        ("dq_remaining_bad_prices", price.isNull() | (price <= 0),
         [*ids, repaired_sales(*MEASURES).alias("sls_sales"), "sls_quantity", price.alias("sls_price")])])


def broken_fact_rules(w: Warehouse) -> DataFrame:
    """Fact rows without a customer or product, in one pass over the fact."""
    fact = checks.mark_unknown(w.fact_sales, "customer_key", w.dim_customers, "customer_key", "unknown_customer")
    fact = checks.mark_unknown(fact, "product_key", w.dim_products, "product_key", "unknown_product")
    columns = ["order_number", "order_date", "sales_amount"]
    return checks.broken_rules(fact, [("dq_orphan_fact_customers", F.col("unknown_customer"), columns),
                                      ("dq_orphan_fact_products", F.col("unknown_product"), columns)])


# Rules that share a pass over a large table.
ROW_RULES = ("dq_unknown_sales_products", "dq_unknown_sales_customers", "dq_invalid_int_dates", "dq_date_order",
             "dq_sales_price_balance", "dq_remaining_bad_prices", "dq_orphan_fact_customers", "dq_orphan_fact_products")


def run_quality_checks(w: Warehouse, root: str, run_id: str) -> DataFrame:
    """Evaluate every rule in one write job: the violating rows of all rules (as JSON text, tagged
    with rule and run) are appended to ``meta.dq_violations``; counts are read back from what was
    written and appended to ``meta.dq_summary``. Returns rule, violations and passed."""
    spark = w.spark
    create_namespaces(spark)
    tagged = [fn(w).select(F.lit(rule).alias("rule"), F.to_json(F.struct("*")).alias("row"))
              for rule, fn in RULES.items() if rule not in ROW_RULES]
    violations = reduce(DataFrame.unionByName, [*tagged, broken_line_rules(w), broken_fact_rules(w)]).withColumn("run_id", F.lit(run_id))
    append_rows(violations, f"{META}.dq_violations", root)
    counts = (spark.table(f"{META}.dq_violations").where(F.col("run_id") == run_id)
              .groupBy("rule").agg(F.count(F.lit(1)).alias("n")))
    rules = spark.createDataFrame([(r, i) for i, r in enumerate(RULES)], "rule string, pos int")
    summary = (rules.join(F.broadcast(counts), "rule", "left")
               .select("rule", F.coalesce("n", F.lit(0)).cast("bigint").alias("violations"), "pos")
               .withColumn("passed", F.col("violations") == 0))
    stored = summary.select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("checked_at"),
                            "rule", "violations", "passed")
    append_rows(stored, f"{META}.dq_summary", root)
    return (spark.table(f"{META}.dq_summary").where(F.col("run_id") == run_id)
            .join(F.broadcast(rules), "rule").orderBy("pos").select("rule", "violations", "passed"))
