"""Later deliveries: the warehouse equals a full load of all rows, keys last, and neither repeats nor failures count twice."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import deliveries, loads
from strata.plans.warehouse import Warehouse
from strata.sources.raw import read_all_raw, read_raw
from strata.streaming.sales_stream import add_sales_to_gold
from tests.conftest import data_root

GOLD = ["dim_customers", "dim_products", "fact_sales"]
ERP_ID = {"erp_cust_az12": lambda v: v[3:] if v[:3].upper() == "NAS" else v, "erp_loc_a101": lambda v: v.replace("-", ""),
          "erp_px_cat_g1v2": lambda v: v}


@pytest.fixture(scope="module")
def small():
    return f"{data_root()}/sf0.001"


def made_up_lines(spark, data_dir):
    """A further delivery made up for this test: known customers and products change, and old order lines find their customer."""
    raw = read_all_raw(spark, data_dir)
    customer = raw["crm_cust_info"].where("cst_id is not null").orderBy("cst_id").first()
    product = raw["crm_prd_info"].orderBy("prd_id").first()
    lost = raw["crm_sales_details"].join(raw["crm_cust_info"], F.col("sls_cust_id") == F.col("cst_id"), "left_anti") \
        .where("sls_cust_id is not null").first()
    lost_id = lost.sls_cust_id if lost else 987654321
    files = {
        "cust_info.csv": [f"{customer.cst_id},{customer.cst_key},New,Name,S,F,2030-01-01", f"{lost_id},CK{lost_id:012d},Found,Late,M,M,2030-01-01"],
        "prd_info.csv": [f"900001,{product.prd_key},Newer version,77,R,2031-01-01,", "900002,ZZ-ZZ-NEW-1,New product,5,M,2020-01-01,", "x,broken"],
        "sales_details.csv": [f"SO-NEW,NEW-1,{lost_id},20240101,20240102,20240103,10,2,5"],
        "LOC_A101.csv": [f"{customer.cst_key[:2]}-{customer.cst_key[2:]},DE"] * 2,
    }
    rows = [(f"landing/drop_999/{name}", i, line) for name, lines in files.items() for i, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def gold_content(customers, products, fact):
    """Rows of the three tables with natural keys in place of surrogate keys."""
    named = fact.join(customers.select("customer_key", "customer_id", "country"), "customer_key", "left") \
        .join(products.select("product_key", "product_number", "category_id"), "product_key", "left")
    return [Counter(map(tuple, df.drop("customer_key", "product_key", "order_year").collect())) for df in (customers, products, named)]


def keys_of(spark):
    return {(r.customer_id, r.customer_key) for r in spark.table("gold.dim_customers").collect()}, \
        {(r.category_id, r.product_number, r.product_key) for r in spark.table("gold.dim_products").collect()}


def test_keys_given_before_are_sorted_without_other_columns(spark, small, monkeypatch):
    sorted_columns, position_within = [], deliveries.position_within

    def noted(df, *args):
        sorted_columns.append(df.columns)
        return position_within(df, *args)

    monkeypatch.setattr(deliveries, "position_within", noted)
    jobs.append_delivery(spark, small)
    assert ["customer_id", "customer_key"] in sorted_columns
    assert ["category_id", "product_number", "product_key"] in sorted_columns


def test_landing_refresh_stores_every_layer_from_the_one_below(spark, small, scratch):
    lines = read_raw(spark, small, "extract_lines")
    last = lines.agg(F.max("line_id")).first()[0]
    newer = spark.createDataFrame([(last + 1, "landing/drop_9/PX_CAT_G1V2.csv", 1, "header"),
                                   (last + 2, "landing/drop_9/PX_CAT_G1V2.csv", 2, "AC_BC,Changed,Racks,Yes")], lines.schema)
    lines.unionByName(newer).write.parquet(f"{scratch}/landed/extract_lines.parquet")
    rows = jobs.landing_refresh(spark, f"{scratch}/landed").collect()
    assert len(rows) == 17 and rows == jobs.landing_refresh(spark, f"{scratch}/landed").collect()
    for row in rows:
        assert spark.table(f"{row.layer}.{row.table_name}").count() == row.row_count
    assert [r.cat for r in spark.table("silver.erp_px_cat_g1v2").where("id = 'AC_BC'").collect()] == ["Changed"]
    expected = Warehouse.from_silver(spark, loads.stored_silver(spark))
    assert spark.table("gold.fact_sales").count() == expected.fact_sales.count()


def test_stored_tables_of_one_load_stay_together(spark, small):
    other = f"{data_root()}/odd"
    jobs.table_peek(spark, small).collect()
    customers = spark.table("gold.report_customers").count()
    assert jobs.report_customers(spark, other).count() != customers
    jobs.table_peek(spark, small).collect()
    assert spark.table("gold.report_customers").count() == customers
    jobs.sales_stream_ingest(spark, small)
    sink = spark.table("silver.crm_sales_details").inputFiles()
    jobs.load_gold(spark, small).collect()
    assert spark.table("silver.crm_sales_details").inputFiles() == sink  # the gold load used the streamed rows


def test_streamed_lines_reach_gold_once_over_several_runs(spark, small, scratch):
    loads.load_dimensions(spark, small)
    raw, root = read_raw(spark, small, "crm_sales_details"), loads.warehouse_root(spark)
    landing = f"{scratch}/arriving"
    for part in range(2):
        raw.where(F.pmod(F.hash("sls_ord_num"), F.lit(2)) == part).write.mode("append").parquet(landing)
        fact = add_sales_to_gold(spark.newSession() if part else spark, landing, root)
    expected = jobs.fact_sales(spark, small)
    assert fact.count() == expected.count() == add_sales_to_gold(spark, landing, root).count()
    assert fact.groupBy("order_date").sum("sales_amount").exceptAll(expected.groupBy("order_date").sum("sales_amount")).isEmpty()
