"""Silver layer: one cleanser per raw table, each a DataFrame -> DataFrame plan.

Cleansers never drop columns silently; each returns exactly the silver schema of its table,
stamped with the load time ``dwh_create_date`` (the same for every row of a load).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.operators import cleanse
from strata.sources.schemas import RAW, SILVER, conform

# Code -> label maps of the coded columns (codes are matched trimmed and upper-cased).
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _stamp(df: DataFrame, load_time) -> DataFrame:
    ts = F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")
    return df.withColumn("dwh_create_date", ts)


def clean_customers(raw: DataFrame, load_time=None) -> DataFrame:
    """Latest row per customer id, names trimmed, marital status and gender decoded."""
    df = cleanse.keep_latest(raw, ["cst_id"], "cst_create_date")
    df = cleanse.trim_columns(df, ["cst_firstname", "cst_lastname"])
    df = cleanse.decode_column(df, "cst_marital_status", MARITAL_STATUS)
    df = cleanse.decode_column(df, "cst_gndr", CRM_GENDER)
    return conform(_stamp(df, load_time), SILVER["crm_cust_info"])


def clean_products(raw: DataFrame, load_time=None) -> DataFrame:
    """Category id split off the compound key, cost defaulted to 0, product line decoded and the
    validity intervals rebuilt from the start dates of the versions of each full key."""
    df = cleanse.rebuild_interval(raw, ["prd_key"], "prd_start_dt", "prd_end_dt",
                                  tie_cols=["prd_id"])
    df = cleanse.split_key(df, "prd_key", 5, "cat_id", 7)
    df = cleanse.fill_null(df, "prd_cost", 0)
    df = cleanse.decode_column(df, "prd_line", PRODUCT_LINE)
    return conform(_stamp(df, load_time), SILVER["crm_prd_info"])


def clean_sales(raw: DataFrame, load_time=None) -> DataFrame:
    """Integer dates to dates, sales and price repaired. Row-local: no shuffle at all."""
    df = cleanse.int_to_date(raw, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    df = cleanse.repair_measures(df, "sls_sales", "sls_quantity", "sls_price")
    return conform(_stamp(df, load_time), SILVER["crm_sales_details"])


def clean_erp_customers(raw: DataFrame, as_of=DEFAULT_AS_OF, load_time=None) -> DataFrame:
    """'NAS' id prefix stripped, future birth dates nulled, gender normalised."""
    df = cleanse.strip_prefix(raw, "cid", "NAS")
    df = cleanse.null_after(df, "bdate", as_of)
    df = cleanse.decode_column(df, "gen", ERP_GENDER)
    return conform(_stamp(df, load_time), SILVER["erp_cust_az12"])


def clean_locations(raw: DataFrame, load_time=None) -> DataFrame:
    """Id separators removed, country codes expanded, empty countries 'n/a'."""
    df = cleanse.remove_chars(raw, "cid", "-")
    df = df.withColumn("cntry", country_label("cntry"))
    return conform(_stamp(df, load_time), SILVER["erp_loc_a101"])


def with_clean_id(raw: DataFrame, table: str) -> DataFrame:
    """Rows of an ERP table with ``clean_id``, their id (the first column) as the silver table holds it."""
    df = raw.withColumn("clean_id", F.col(RAW[table].fieldNames()[0]))
    if table == "erp_cust_az12":
        return cleanse.strip_prefix(df, "clean_id", "NAS")
    return cleanse.remove_chars(df, "clean_id", "-") if table == "erp_loc_a101" else df


def country_label(col: str):
    """Cleansed country: known codes expanded, blank or NULL -> 'n/a', other text trimmed."""
    v = F.trim(F.col(col))
    expr = F.when(v.isNull() | (v == ""), "n/a")
    for code, name in COUNTRY.items():
        expr = expr.when(F.upper(v) == code, name)
    return expr.otherwise(v)


def clean_categories(raw: DataFrame, load_time=None) -> DataFrame:
    """Categories are delivered clean; loaded unchanged."""
    return conform(_stamp(raw, load_time), SILVER["erp_px_cat_g1v2"])


def build_silver(raw: dict[str, DataFrame], as_of=DEFAULT_AS_OF, load_time=None) -> dict[str, DataFrame]:
    """The silver tables of all raw tables given, keyed by their source table name."""
    clean = {
        "crm_cust_info": lambda df: clean_customers(df, load_time),
        "crm_prd_info": lambda df: clean_products(df, load_time),
        "crm_sales_details": lambda df: clean_sales(df, load_time),
        "erp_cust_az12": lambda df: clean_erp_customers(df, as_of, load_time),
        "erp_loc_a101": lambda df: clean_locations(df, load_time),
        "erp_px_cat_g1v2": lambda df: clean_categories(df, load_time),
    }
    return {table: step(raw[table]) for table, step in clean.items() if table in raw}
