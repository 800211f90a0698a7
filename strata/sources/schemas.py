"""Declared schemas of every warehouse table, by layer.

Raw (bronze) tables keep the types the source systems deliver; silver adds the load timestamp and
converts integer dates; gold holds the star schema and the two reports.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, T = StringType(), IntegerType(), LongType(), DateType(), TimestampType()

RAW = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D)),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", D), ("prd_end_dt", D)),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I), ("sls_price", I)),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

# Source table names in load order: CRM first, then ERP.
RAW_TABLES = list(RAW)

EXTRACT_LINES = _schema(("line_id", L), ("file_name", S), ("line_no", I), ("line", S))

SILVER = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D), ("dwh_create_date", T)),
    "crm_prd_info": _schema(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", D), ("prd_end_dt", D), ("dwh_create_date", T)),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", D),
        ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_sales", I), ("sls_quantity", I), ("sls_price", I),
        ("dwh_create_date", T)),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S), ("dwh_create_date", T)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S), ("dwh_create_date", T)),
    "erp_px_cat_g1v2": _schema(
        ("id", S), ("cat", S), ("subcat", S), ("maintenance", S), ("dwh_create_date", T)),
}

GOLD = {
    "dim_customers": _schema(
        ("customer_key", L), ("customer_id", L), ("customer_number", S), ("first_name", S),
        ("last_name", S), ("country", S), ("marital_status", S), ("gender", S), ("birth_date", D),
        ("create_date", D)),
    "dim_products": _schema(
        ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S),
        ("category_id", S), ("category", S), ("subcategory", S), ("maintenance", S), ("cost", I),
        ("product_line", S), ("start_date", D)),
    "fact_sales": _schema(
        ("order_number", S), ("product_key", L), ("customer_key", L), ("order_date", D),
        ("ship_date", D), ("due_date", D), ("sales_amount", I), ("quantity", I), ("price", I)),
    "report_customers": _schema(
        ("customer_key", L), ("customer_number", S), ("customer_name", S), ("age", I),
        ("age_group", S), ("customer_segment", S), ("last_order_date", D), ("recency", I),
        ("total_orders", L), ("total_sales", L), ("total_quantity", L), ("total_products", L),
        ("lifespan", I), ("avg_order_value", L), ("avg_monthly_spend", L)),
    "report_product": _schema(
        ("product_key", L), ("product_name", S), ("category", S), ("subcategory", S), ("cost", I),
        ("last_sale_date", D), ("recency_in_months", I), ("product_segment", S), ("lifespan", I),
        ("total_orders", L), ("total_sales", L), ("total_quantity", L), ("total_customers", L),
        ("avg_selling_price", DoubleType()), ("avg_order_revenue", L), ("avg_monthly_revenue", L)),
}

AUDIT = _schema(
    ("run_id", S), ("layer", S), ("table_name", S), ("start_time", T), ("end_time", T),
    ("seconds", DoubleType()), ("rows", L), ("status", S), ("error", S))

QUALITY_SUMMARY = _schema(
    ("run_id", S), ("checked_at", T), ("rule", S), ("violations", L), ("passed", BooleanType()))


def conform(df, schema):
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
