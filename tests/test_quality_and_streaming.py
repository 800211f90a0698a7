"""Quality run consistency, approximate counts and the resumable order-line stream."""

import shutil
import tempfile

from strata import jobs
from strata.plans.quality import RULES
from strata.streaming.sales_stream import start_sales_stream
from tests.conftest import data_root


def test_run_quality_checks_counts_each_rule(spark):
    data = f"{data_root()}/sf0.001"
    summary = {r["rule"]: (r["violations"], r["passed"]) for r in jobs.run_quality_checks(spark, data).collect()}
    assert list(summary) == list(RULES)
    for rule, (n, passed) in summary.items():
        assert n == getattr(jobs, rule)(spark, data).count()
        assert passed == (n == 0)
    stored = spark.table("meta.dq_violations").groupBy("rule").count().collect()
    assert {r["rule"] for r in stored} <= set(RULES)


def test_approx_customers_within_five_percent(spark):
    data = f"{data_root()}/sf0.01"
    exact = {r["sales_year"]: r for r in jobs.sales_by_year(spark, data).collect()}
    for r in jobs.approx_sales_by_year(spark, data).collect():
        e = exact[r["sales_year"]]
        assert r["total_sales"] == e["total_sales"] and r["total_quantity"] == e["total_quantity"]
        assert abs(r["approx_customers"] - e["total_customers"]) <= 0.05 * e["total_customers"]


def test_stream_resumes_without_loss_or_duplicates(spark):
    data = f"{data_root()}/sf0.001"
    raw = spark.read.parquet(f"{data}/crm_sales_details.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    landing = f"{work}/landing"
    # deliver the rows in three files, the late ones (earliest orders) last
    ordered = raw.orderBy(raw.sls_order_dt.desc_nulls_first(), "sls_ord_num")
    parts = ordered.randomSplit([0.4, 0.3, 0.3], seed=3)
    parts[0].write.parquet(f"{landing}/a")
    sink, ckpt = f"{work}/sink", f"{work}/checkpoint"
    q = start_sales_stream(spark, f"{landing}/*", sink, ckpt, bytes_per_batch=1)
    q.awaitTermination()
    parts[1].write.parquet(f"{landing}/b")
    parts[2].write.parquet(f"{landing}/c")
    # a restart from the same checkpoint picks up only what is new
    q = start_sales_stream(spark, f"{landing}/*", sink, ckpt, bytes_per_batch=1)
    q.awaitTermination()
    q = start_sales_stream(spark, f"{landing}/*", sink, ckpt, bytes_per_batch=1)
    q.awaitTermination()
    got = spark.read.parquet(sink).drop("dwh_create_date")
    expected = jobs.silver_sales(spark, data).drop("dwh_create_date")
    assert got.count() == raw.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    shutil.rmtree(work)
