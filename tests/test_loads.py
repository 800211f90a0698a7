"""Batch loads: tables written, re-runs give the same tables, audit rows, quarantine, catalog."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.functions import percent_text
from strata.plans import loads
from strata.plans.silver import clean_sales
from strata.streaming.sales_stream import ingest_sales
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small():
    return f"{data_root()}/sf0.001"


def table_rows(spark, name, drop=("dwh_create_date",)):
    df = spark.table(name)
    df = df.drop(*[c for c in drop if c in df.columns])
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_init_warehouse_creates_three_namespaces(spark):
    got = [r["namespace"] for r in jobs.init_warehouse(spark, "unused").collect()]
    assert got == ["bronze", "silver", "gold"]


def test_load_silver_counts_and_rerun_gives_same_tables(spark, small):
    first = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in jobs.load_silver(spark, small).collect()}
    raw_customers = spark.read.parquet(f"{small}/crm_cust_info.parquet")
    distinct_ids = raw_customers.where("cst_id is not null").select("cst_id").distinct().count()
    assert first["crm_cust_info"] == (raw_customers.count(), distinct_ids)
    for t, (read, written) in first.items():
        if t != "crm_cust_info":
            assert read == written
    before = table_rows(spark, "silver.crm_sales_details")
    again = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in jobs.load_silver(spark, small).collect()}
    assert again == first
    assert table_rows(spark, "silver.crm_sales_details") == before


def test_order_lines_are_stored_by_date_and_compressed_well(spark, small, tmp_path):
    loads.load_silver(spark, small, root=str(tmp_path))
    files = list(tmp_path.glob("silver/crm_sales_details/run=*/*.parquet"))
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)
    for f in files:
        dates = [d for d in pq.read_table(f)["sls_order_dt"].to_pylist() if d]
        assert dates == sorted(dates)


def test_load_gold_matches_queries_and_partitions_fact(spark, small):
    counts = {r["table_name"]: r["row_count"] for r in jobs.load_gold(spark, small).collect()}
    assert counts["dim_customers"] == jobs.dim_customers(spark, small).count()
    assert counts["fact_sales"] == jobs.fact_sales(spark, small).count()
    assert "order_year" in spark.table("gold.fact_sales").columns
    plan = spark.table("gold.fact_sales").where("order_year = 2021")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan


def test_audit_records_every_step(spark, small):
    jobs.warehouse_refresh(spark, small).collect()
    audit = spark.table("meta.load_audit")
    tables = {r["table_name"] for r in audit.where("status = 'succeeded'").collect()}
    assert {"crm_cust_info", "dim_customers", "fact_sales", "report_customers", "(layer)"} <= tables
    assert audit.where("seconds < 0 or end_time < start_time").count() == 0


def test_failed_step_is_audited_and_raised(spark, scratch):
    audit = loads.Audit(spark, f"{scratch}/warehouse", "failing-run")
    loads.create_namespaces(spark)
    with pytest.raises(ZeroDivisionError):
        with audit.step("silver", "broken"):
            1 / 0
    row = spark.table("meta.load_audit").where("run_id = 'failing-run'").first()
    assert row["status"] == "failed" and "ZeroDivisionError" in row["error"]


def test_appends_at_the_same_time_lose_nothing(spark, scratch):
    def slowly(batches):
        time.sleep(4)
        yield from batches

    loads.create_namespaces(spark)
    slow, fast = spark.range(3).mapInArrow(slowly, "id long"), spark.range(3, 5)
    with ThreadPoolExecutor() as pool:
        first = pool.submit(loads.append_rows, slow, "meta.appended", f"{scratch}/warehouse")
        time.sleep(1)
        loads.append_rows(fast, "meta.appended", f"{scratch}/warehouse")
        first.result()
    assert sorted(r.id for r in spark.table("meta.appended").collect()) == [0, 1, 2, 3, 4]


def test_bronze_load_and_quarantine_agree(spark, small):
    counts = jobs.load_bronze(spark, small).collect()
    rejected = jobs.bronze_quarantine(spark, small)
    assert sum(r["rows_quarantined"] for r in counts) == rejected.count()
    assert spark.table("bronze.quarantine").count() == rejected.count()
    loaded = {r["table_name"]: r["rows_loaded"] for r in counts}
    assert spark.table("bronze.crm_sales_details").count() == loaded["crm_sales_details"]
    assert jobs.ingest_sales_extract(spark, small).count() == loaded["crm_sales_details"]


def test_catalog_lists_every_layer(spark, small):
    tables = {(r["namespace"], r["table_name"]) for r in jobs.catalog_tables(spark, small).collect()}
    for t in ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]:
        assert ("bronze", t) in tables and ("silver", t) in tables
    for t in ["dim_customers", "dim_products", "fact_sales", "report_customers", "report_product"]:
        assert ("gold", t) in tables
    cols = jobs.catalog_columns(spark, small)
    dim = cols.where("namespace = 'gold' and table_name = 'dim_customers'").orderBy("position")
    assert [r["column_name"] for r in dim.collect()][:2] == ["customer_key", "customer_id"]
    assert cols.where(F.col("position") < 1).count() == 0
    peek = jobs.table_peek(spark, small).collect()
    assert {r["table_name"] for r in peek} == {"dim_customers", "dim_products", "fact_sales",
                                                "report_customers", "report_product"}


def test_init_warehouse_drops_only_when_confirmed(spark, small):
    jobs.load_silver(spark, small).collect()
    jobs.init_warehouse(spark, small, confirm=False).collect()
    assert spark.catalog.tableExists("silver.crm_cust_info")
    jobs.init_warehouse(spark, small, confirm=True).collect()
    assert not spark.catalog.tableExists("silver.crm_cust_info")
    assert {d.name for d in spark.catalog.listDatabases()} >= {"bronze", "silver", "gold"}


def test_failed_refresh_is_audited_and_stops_later_layers(spark, small, tmp_path):
    import shutil
    broken = tmp_path / "raw"
    broken.mkdir()
    for t in ["crm_cust_info", "crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]:
        shutil.copy(f"{small}/{t}.parquet", broken / f"{t}.parquet")
    # made-up order lines whose date column holds text, so reading it with the declared type fails
    spark.createDataFrame([("SO1", "P", 1, "not-a-date", 1, 1, 1, 1, 1)],
                          "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt string, "
                          "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int") \
        .write.parquet(str(broken / "crm_sales_details.parquet"))
    jobs.init_warehouse(spark, small, confirm=True).collect()
    with pytest.raises(Exception):
        loads.warehouse_refresh(spark, str(broken))
    failed = spark.table("meta.load_audit").where("status = 'failed'").collect()
    assert any(r["table_name"] == "crm_sales_details" and r["error"] for r in failed)
    assert not spark.catalog.tableExists("gold.fact_sales")


def test_load_audit_summary_per_run_and_layer(spark):
    from datetime import datetime as DT

    from strata.sources.schemas import AUDIT

    def t(minute, second):
        return DT(2025, 1, 1, 10, minute, second)

    # made-up audit rows: run r1 loads two silver tables; run r2 fails on its second gold table
    rows = [
        ("r1", "silver", "a", t(0, 1), t(0, 3), 2.0, 10, "succeeded", None),
        ("r1", "silver", "b", t(0, 1), t(0, 5), 4.0, 5, "succeeded", None),
        ("r1", "silver", "(layer)", t(0, 0), t(0, 6), 6.0, None, "succeeded", None),
        ("r2", "gold", "x", t(1, 0), t(1, 2), 2.0, 7, "succeeded", None),
        ("r2", "gold", "y", t(1, 0), t(1, 4), 4.0, None, "failed", "boom"),
        ("r2", "gold", "(layer)", t(1, 0), t(1, 4), 4.0, None, "failed", "boom"),
        ("r3", "bronze", "z", t(2, 0), t(2, 1), 1.0, 3, "succeeded", None),
    ]
    got = [tuple(r) for r in loads.load_audit_summary(spark.createDataFrame(rows, AUDIT)).collect()]
    assert got == [
        ("r1", "silver", t(0, 0), t(0, 6), 6.0, 2, 15, 0, "succeeded"),
        ("r2", "gold", t(1, 0), t(1, 4), 4.0, 1, 7, 1, "failed"),
        ("r3", "bronze", t(2, 0), t(2, 1), None, 1, 3, 0, "succeeded"),
    ]


def test_load_audit_report_covers_every_layer_of_a_refresh(spark, small):
    report = jobs.load_audit_report(spark, small)
    layers = {r["layer"] for r in report.where("status = 'succeeded'").collect()}
    assert {"bronze", "silver", "gold"} <= layers
    assert report.where("layer_seconds < 0 or ended_at < started_at").count() == 0


def test_second_session_continues_the_stream_beside_its_sink(spark, tmp_path):
    """The checkpoint does not depend on the session's checkpoint folder, so nothing is lost or doubled."""
    raw = spark.read.parquet(f"{data_root()}/sf0.001/crm_sales_details.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=5)
    landing, root = f"{tmp_path}/landing", f"{tmp_path}/warehouse"
    first.write.parquet(f"{landing}/a")
    ingest_sales(spark, f"{landing}/*", root)
    second.write.parquet(f"{landing}/b")
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(f"{tmp_path}/other")
    ingest_sales(spark.newSession(), f"{landing}/*", root)
    spark.sparkContext.setCheckpointDir(before)
    spark.catalog.refreshTable("silver.crm_sales_details")  # written by the other session
    got = spark.table("silver.crm_sales_details").drop("dwh_create_date")
    want = clean_sales(raw).drop("dwh_create_date")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_gold_follows_the_folder_it_is_asked_for(spark, tmp_path):
    small, odd = f"{data_root()}/sf0.001", f"{data_root()}/odd"
    loads.load_silver(spark, small, root=str(tmp_path))
    counts = {r.table_name: r.row_count for r in loads.load_gold(spark, odd, root=str(tmp_path)).collect()}
    assert counts["fact_sales"] == jobs.fact_sales(spark, odd).count()


def test_missing_source_is_audited(spark, tmp_path):
    with pytest.raises(Exception):
        loads.load_silver(spark, f"{tmp_path}/nothing", root=str(tmp_path))
    failed = spark.read.parquet(f"{tmp_path}/meta/load_audit").where("status = 'failed'").collect()
    assert [r.layer for r in failed] == ["silver"] and "nothing" in failed[0].error


def test_percentages_of_huge_totals(spark):
    row = spark.range(1).select(percent_text(F.lit(275 * 10**15), F.lit(10**18)).alias("p")).first()
    assert row.p == "27.5%"
