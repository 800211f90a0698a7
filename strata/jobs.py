"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables and returns a
DataFrame. Queries on the gold layer share one materialised warehouse per folder (see
:mod:`strata.plans.warehouse`); the load jobs write the bronze/silver/gold tables of the catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.plans import (
    analytics,
    behaviour,
    deliveries,
    duplicates,
    explore,
    forecast,
    loads,
    quality,
    reports,
    versions,
)
from strata.plans.storage import lookup_join, new_run_id
from strata.plans.warehouse import warehouse
from strata.sources import extracts
from strata.sources.raw import read_raw
from strata.streaming.sales_stream import add_sales_to_gold, ingest_sales


# ---------------------------------------------------------------- silver and gold tables

def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed CRM customers: latest row per id, names trimmed, codes decoded."""
    return warehouse(spark, data_dir).silver["crm_cust_info"]


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed CRM product versions with rebuilt validity intervals."""
    return warehouse(spark, data_dir).silver["crm_prd_info"]


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed CRM order lines: real dates, repaired sales and prices."""
    return warehouse(spark, data_dir).silver["crm_sales_details"]


def silver_erp_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed ERP birth data and gender."""
    return warehouse(spark, data_dir).silver["erp_cust_az12"]


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed ERP customer countries."""
    return warehouse(spark, data_dir).silver["erp_loc_a101"]


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP product categories, unchanged."""
    return warehouse(spark, data_dir).silver["erp_px_cat_g1v2"]


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with surrogate keys."""
    return warehouse(spark, data_dir).dim_customers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension (current versions) with surrogate keys."""
    return warehouse(spark, data_dir).dim_products


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact with product and customer surrogate keys."""
    return warehouse(spark, data_dir).fact_sales


# ---------------------------------------------------------------- reports

def report_customers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per customer: age group, segment, recency, totals and averages; stored as a gold table."""
    w = warehouse(spark, data_dir, as_of)
    return loads.store_report(reports.report_customers(w.fact_sales, w.dim_customers, as_of), "report_customers",
                              loads.origin_of(data_dir, as_of))


def age_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and sales per age group of the customer report."""
    return reports.age_group_summary(report_customers(spark, data_dir))


def report_product(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per product: segment, recency, totals and average revenues; stored as a gold table."""
    w = warehouse(spark, data_dir, as_of)
    return loads.store_report(reports.report_product(w.fact_sales, w.dim_products, as_of), "report_product",
                              loads.origin_of(data_dir, as_of))


# ---------------------------------------------------------------- exploration

def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order date and the span in months and years."""
    return explore.order_date_range(warehouse(spark, data_dir).fact_sales)


def birth_date_extremes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Oldest and youngest birth dates with ages at ``as_of``."""
    return explore.birth_date_extremes(warehouse(spark, data_dir, as_of).dim_customers, as_of)


def youngest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers born on the latest birth date."""
    return explore.customers_born_on_extreme(warehouse(spark, data_dir).dim_customers, latest=True)


def oldest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers born on the earliest birth date."""
    return explore.customers_born_on_extreme(warehouse(spark, data_dir).dim_customers, latest=False)


def key_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven headline measures as name/value rows."""
    w = warehouse(spark, data_dir)
    return explore.key_measures(w.fact_sales, w.dim_products, w.dim_customers)


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per country."""
    return explore.count_by(warehouse(spark, data_dir).dim_customers, "country", "customer_id",
                            "customers")


def customers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per integrated gender."""
    return explore.count_by(warehouse(spark, data_dir).dim_customers, "gender", "customer_id",
                            "customers")


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products per category."""
    return explore.count_by(warehouse(spark, data_dir).dim_products, "category", "product_id",
                            "products")


def avg_cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average product cost per category (whole number)."""
    return explore.avg_cost_by_category(warehouse(spark, data_dir).dim_products)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales revenue per product category."""
    w = warehouse(spark, data_dir)
    return explore.revenue_by_category(w.fact_sales, w.dim_products)


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer surrogate key."""
    w = warehouse(spark, data_dir)
    return explore.revenue_by_customer(w.fact_sales, w.dim_customers)


def revenue_by_customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer full name (namesakes merge)."""
    w = warehouse(spark, data_dir)
    return explore.revenue_by_customer_name(w.fact_sales, w.dim_customers)


def items_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold per customer country."""
    w = warehouse(spark, data_dir)
    return explore.items_by_country(w.fact_sales, w.dim_customers)


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five product names with the highest revenue."""
    w = warehouse(spark, data_dir)
    return explore.product_revenue_ranking(w.fact_sales, w.dim_products, 5, highest=True)


def bottom_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five product names with the lowest revenue."""
    w = warehouse(spark, data_dir)
    return explore.product_revenue_ranking(w.fact_sales, w.dim_products, 5, highest=False)


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    w = warehouse(spark, data_dir)
    return explore.top_customers_by_revenue(w.fact_sales, w.dim_customers, 10)


def fewest_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three customers with the fewest orders."""
    w = warehouse(spark, data_dir)
    return explore.fewest_order_customers(w.fact_sales, w.dim_customers, 3)


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct countries of the customer dimension."""
    return explore.distinct_values(warehouse(spark, data_dir).dim_customers, "country")


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories of the product dimension."""
    return explore.distinct_values(warehouse(spark, data_dir).dim_products, "category")


def category_product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (category, subcategory, product name) of current products, sorted."""
    return explore.distinct_values(warehouse(spark, data_dir).dim_products,
                                   "category", "subcategory", "product_name")


# ---------------------------------------------------------------- analytics

def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales, distinct customers and quantity."""
    return analytics.sales_by_year(warehouse(spark, data_dir).fact_sales)


def sales_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly measures with year and month columns."""
    return analytics.sales_by_year_month(warehouse(spark, data_dir).fact_sales)


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly measures keyed by the month's first day."""
    return analytics.sales_by_month(warehouse(spark, data_dir).fact_sales)


def sales_by_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly measures keyed by a 'yyyy-Mon' label, ordered as text."""
    return analytics.sales_by_month_label(warehouse(spark, data_dir).fact_sales)


def approx_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sums with an approximate distinct customer count."""
    return analytics.approx_sales_by_year(warehouse(spark, data_dir).fact_sales)


def monthly_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales with running total and running average price."""
    return analytics.monthly_running_totals(warehouse(spark, data_dir).fact_sales)


def running_total_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales with a running total restarting each year."""
    return analytics.running_total_by_year(warehouse(spark, data_dir).fact_sales)


def product_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly product sales against the product average and previous year."""
    w = warehouse(spark, data_dir)
    return analytics.product_yearly_performance(w.fact_sales, w.dim_products)


def category_share_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of all sales."""
    w = warehouse(spark, data_dir)
    return analytics.category_share_of_sales(w.fact_sales, w.dim_products)


def sales_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales per product category and its share of the year."""
    w = warehouse(spark, data_dir)
    return analytics.sales_by_category_year(w.fact_sales, w.dim_products)


def product_price_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products with cost class and class size (kept as an intermediate table)."""
    return warehouse(spark, data_dir).price_classes


def price_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per cost class."""
    return analytics.price_class_counts(warehouse(spark, data_dir).price_classes)


def product_cost_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per cost range."""
    return analytics.product_cost_ranges(warehouse(spark, data_dir).dim_products)


def customer_spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending, lifespan and segment per customer."""
    w = warehouse(spark, data_dir)
    return analytics.customer_spending_segments(w.fact_sales, w.dim_customers)


def customer_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per spending segment."""
    return analytics.customer_segment_counts(customer_spending_segments(spark, data_dir))


def gross_profit_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales, cost and gross profit per product, costed with the product version in force."""
    w = warehouse(spark, data_dir)
    return behaviour.gross_profit_by_product(w.silver["crm_sales_details"], w.silver_products)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, how often, and their lift over chance."""
    return behaviour.products_bought_together(warehouse(spark, data_dir).raw["crm_sales_details"])


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who order again, by month of first order and months since."""
    return behaviour.customer_cohort_retention(warehouse(spark, data_dir).fact_sales)


def likely_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that probably stand for one person, in groups."""
    return duplicates.likely_duplicate_customers(warehouse(spark, data_dir).dim_customers)


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected monthly sales of each product for twelve months, from the order lines before them."""
    return forecast.sales_forecast(warehouse(spark, data_dir).silver["crm_sales_details"])


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why sales in the fact differ from sales as delivered, per order year and cause."""
    w = warehouse(spark, data_dir)
    return behaviour.sales_reconciliation(w.raw["crm_sales_details"], w.fact_sales)


# ---------------------------------------------------------------- data quality

def dq_duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer ids that repeat or are NULL."""
    return quality.duplicate_customer_ids(warehouse(spark, data_dir))


def dq_untrimmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values padded with blanks, per raw table and column."""
    return quality.untrimmed_text(warehouse(spark, data_dir))


def dq_domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of coded columns, raw and cleansed."""
    return quality.domain_profile(warehouse(spark, data_dir))


def dq_duplicate_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product row ids that repeat or are NULL."""
    return quality.duplicate_product_ids(warehouse(spark, data_dir))


def dq_bad_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product versions with negative or missing cost."""
    return quality.bad_product_cost(warehouse(spark, data_dir))


def dq_product_dates_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product versions ending before they start."""
    return quality.product_dates_out_of_order(warehouse(spark, data_dir))


def order_lines_lookup(spark: SparkSession, data_dir: str,
                       order_number: str = quality.DEFAULT_ORDER_NUMBER) -> DataFrame:
    """All raw lines of one order."""
    return quality.order_lines(warehouse(spark, data_dir), order_number)


def multi_line_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with more than one raw line."""
    return quality.multi_line_orders(warehouse(spark, data_dir))


def multi_line_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders with more than one raw line."""
    return quality.multi_line_order_count(warehouse(spark, data_dir))


def dq_unknown_sales_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines naming an unknown product."""
    return quality.unknown_sales_products(warehouse(spark, data_dir))


def dq_unknown_sales_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines naming an unknown customer."""
    return quality.unknown_sales_customers(warehouse(spark, data_dir))


def dq_invalid_int_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid or out-of-bounds integer dates of raw order lines."""
    return quality.invalid_int_dates(warehouse(spark, data_dir))


def dq_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines with order, ship and due dates out of order."""
    return quality.date_order(warehouse(spark, data_dir))


def dq_sales_price_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines with inconsistent sales, quantity and price, with repaired values."""
    return quality.sales_price_balance(warehouse(spark, data_dir))


def dq_duplicate_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP location ids present more than once."""
    return quality.duplicate_location_ids(warehouse(spark, data_dir))


def dq_null_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP location rows without a customer id."""
    return quality.null_location_ids(warehouse(spark, data_dir))


def country_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw country values and what they are cleansed to."""
    return quality.country_mapping(warehouse(spark, data_dir))


def dq_unmatched_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP location rows matching no CRM customer."""
    return quality.unmatched_location_ids(warehouse(spark, data_dir))


def erp_gender_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ERP gender values and what they are cleansed to."""
    return quality.erp_gender_mapping(warehouse(spark, data_dir))


def dq_product_line_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product-line codes and their labels."""
    return quality.product_line_mapping(warehouse(spark, data_dir))


def dq_join_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers duplicated by the ERP enrichment joins."""
    return quality.join_fan_out(warehouse(spark, data_dir))


def gender_integration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM gender x ERP gender -> integrated gender combinations."""
    return quality.gender_integration_matrix(warehouse(spark, data_dir))


def dq_orphan_fact_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows without a customer in the dimension."""
    return quality.orphan_fact_customers(warehouse(spark, data_dir))


def dq_orphan_fact_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows without a product in the dimension."""
    return quality.orphan_fact_products(warehouse(spark, data_dir))


def dq_text_too_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed text values longer than the declared limit, per table and column."""
    return quality.text_too_long(warehouse(spark, data_dir))


def dq_remaining_bad_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed order lines whose price is still missing, zero or negative."""
    return quality.remaining_bad_prices(warehouse(spark, data_dir))


def customer_version_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CRM customer row with its recency position among the rows of its id."""
    return versions.customer_version_flags(warehouse(spark, data_dir).raw["crm_cust_info"])


def run_quality_checks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All quality rules in one job; violating rows and a summary per rule are stored."""
    return quality.run_quality_checks(warehouse(spark, data_dir), loads.warehouse_root(spark, root),
                                      new_run_id())


# ---------------------------------------------------------------- loads and catalog

def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed CSV extracts into the bronze tables; counts per file."""
    return loads.load_bronze(spark, data_dir)


def load_bronze_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the bronze tables from landed CSV files under a folder; counts per file."""
    return loads.load_bronze_files(spark, landing_dir)


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV lines the bronze load rejects."""
    return extracts.rejected_lines(extracts.data_lines(read_raw(spark, data_dir, "extract_lines")))


def ingest_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines parsed from the landed sales extracts."""
    return extracts.sales_lines(read_raw(spark, data_dir, "extract_lines"))


def load_silver(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleanse the raw tables into the silver tables; rows read and written per table."""
    return loads.load_silver(spark, data_dir, as_of)


def load_gold(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store the star schema built from the silver tables; row count per table."""
    return loads.load_gold(spark, data_dir, as_of)


def warehouse_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Full refresh raw -> silver -> gold -> reports; row count per table written."""
    return loads.warehouse_refresh(spark, data_dir, as_of)


def landing_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Landed extracts -> bronze -> silver -> gold -> reports, each from the stored layer below; row count per table."""
    return loads.landing_refresh(spark, data_dir, as_of)


def append_delivery(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load the warehouse of a folder, then bring its landed extracts in as a later delivery; gold row counts before
    and after. A standing warehouse takes further deliveries with :func:`strata.plans.deliveries.apply_delivery`."""
    loads.load_gold(spark, data_dir, as_of)
    return deliveries.apply_delivery(spark, data_dir, read_raw(spark, data_dir, "extract_lines"), as_of)


def init_warehouse(spark: SparkSession, data_dir: str, confirm: bool = False) -> DataFrame:
    """Create the warehouse namespaces (dropping them first only when confirmed)."""
    return loads.init_warehouse(spark, confirm)


def load_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run and layer: start, end, layer seconds, tables, rows written, failures, status."""
    loads.ensure_loaded(spark, data_dir)
    return loads.load_audit_summary(spark.table(f"{loads.META}.load_audit"))


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables of the warehouse namespaces after the loads."""
    loads.ensure_loaded(spark, data_dir)
    return loads.catalog_tables(spark)


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of every warehouse table after the loads."""
    loads.ensure_loaded(spark, data_dir)
    return loads.catalog_columns(spark)


def table_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows of each gold table after the loads."""
    loads.ensure_loaded(spark, data_dir)
    return loads.table_peek(spark)


# ---------------------------------------------------------------- streaming

def sales_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the raw order lines into the silver order-line folder (resumable, exactly-once)."""
    # A glob, so the source may be one Parquet file or a folder of them.
    source = f"{data_dir.rstrip('/')}/crm_sales_details.parquet*"
    return ingest_sales(spark, source, loads.warehouse_root(spark, root), loads.origin_of(data_dir))


def sales_stream_to_gold(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the raw order lines through silver into the stored fact; its rows with the natural keys they point to."""
    root = loads.warehouse_root(spark, root)
    loads.load_dimensions(spark, data_dir, root=root)
    source = f"{data_dir.rstrip('/')}/crm_sales_details.parquet*"
    fact = add_sales_to_gold(spark, source, root, loads.origin_of(data_dir))
    products = spark.table("gold.dim_products").select(F.col("product_key").alias("known_product"), "product_number")
    customers = spark.table("gold.dim_customers").select(F.col("customer_key").alias("known_customer"), "customer_id")
    named = lookup_join(lookup_join(fact, products, "product_key", "known_product"), customers, "customer_key", "known_customer")
    return named.select("order_number", "product_number", "customer_id", "order_date", "ship_date", "due_date",
                        "sales_amount", "quantity", "price")
