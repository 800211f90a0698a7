"""Bring later deliveries of extracts into a standing warehouse.

The landed lines of all new files are stored first, in one partition of ``meta.delivered_lines`` that the catalog takes
on at once. That table is both the delivered data and the ledger of applied files. Everything after it follows from stored
tables, so a run that fails can simply be repeated: its files are known by then and never count twice, and the tables that
lag behind are built again.

Surrogate keys outlive every delivery. ``meta.customer_keys`` and ``meta.product_keys`` hold each key ever given, and new
rows get keys above all of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.operators.keys import dense_key, position_within
from strata.plans import gold
from strata.plans.loads import (
    CUSTOMER_KEYS,
    DELIVERED,
    GOLD_TABLES,
    PRODUCT_KEYS,
    SILVER_NAMES,
    Audit,
    create_namespaces,
    newest_rows,
    origin_of,
    raw_or_bronze,
    replace_table,
    stored_from,
    stored_silver,
    warehouse_root,
    write_gold,
    write_silver,
)
from strata.plans.storage import new_run_id, stage_table
from strata.plans.warehouse import Warehouse
from strata.sources import extracts
from strata.sources.schemas import GOLD, RAW_TABLES, conform


def store_new_files(lines: DataFrame, root: str, run_id: str) -> int:
    """Store the lines of files not applied before; returns how many. They count as applied from then on."""
    spark = lines.sparkSession
    folder = f"{root}/{DELIVERED.replace('.', '/')}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {DELIVERED} (file_name string, line_no int, line string, run string) "
              f"USING parquet PARTITIONED BY (run) LOCATION '{folder}'")
    applied = spark.table(DELIVERED).select("file_name").distinct()
    lines.select("file_name", "line_no", "line").join(applied, "file_name", "left_anti").write.parquet(f"{folder}/run={run_id}")
    stored = spark.read.schema("file_name string, line_no int, line string").parquet(f"{folder}/run={run_id}").count()
    if stored:
        spark.sql(f"ALTER TABLE {DELIVERED} ADD PARTITION (run = '{run_id}') LOCATION '{folder}/run={run_id}'")
    return stored


def joined_rows(raw: dict[str, DataFrame], parsed: DataFrame) -> dict[str, DataFrame]:
    """The raw tables with all delivered rows; delivered ERP rows replace earlier ones of the same id."""
    return {t: newest_rows(raw[t].withColumn("file_name", F.lit("")).unionByName(
        extracts.typed_rows(parsed, t, ("file_name",))), t) for t in RAW_TABLES}


def with_lasting_keys(rows: DataFrame, given: DataFrame, ids: Sequence[str], key: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``key`` and ``place``: known rows keep the key that ``given`` holds for their ``ids`` and place among
    rows of equal ids, and others get keys above all given ones, in the order of ``order``."""
    placed = position_within(rows, ids, [c for c in rows.columns if c not in ids], "place")
    keyed = stage_table(placed.join(given, [*ids, "place"], "left"), "keyed")
    last = given.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    new = dense_key(keyed.where(F.col(key).isNull()).drop(key), [*order, *(c for c in rows.columns if c not in order), "place"], key)
    return keyed.where(F.col(key).isNotNull()).unionByName(new.withColumn(key, F.col(key) + last))


def keyed_dimension(rows: DataFrame, name: str, keys: str, ids: Sequence[str], order: Sequence[str],
                    root: str, run_id: str) -> DataFrame:
    """The dimension ``name`` with lasting keys, after storing every key ever given in the table ``keys``."""
    spark, key = rows.sparkSession, GOLD[name].fieldNames()[0]
    columns = [*ids, "place", key]
    given = spark.table(keys) if spark.catalog.tableExists(keys) else \
        position_within(spark.table(f"gold.{name}").select(*ids, key), ids, [key], "place").select(columns)
    keyed = stage_table(with_lasting_keys(rows, given, ids, key, order), name)
    replace_table(given.unionByName(keyed.select(columns)).distinct(), keys, root, run_id)
    return conform(keyed, GOLD[name])


def apply_delivery(spark: SparkSession, data_dir: str | None, lines: DataFrame, as_of=DEFAULT_AS_OF,
                   root: str | None = None) -> DataFrame:
    """Bring the landed ``lines`` (``file_name``, ``line_no``, ``line``) into the warehouse that was loaded from
    ``data_dir``, or without it from the stored bronze tables.

    CRM rows are added to the earlier ones. ERP rows replace those of the same id, also of files with a lower name. Silver
    and gold then equal a full load of all rows, but known customers (by id) and products (by category and number) keep
    their surrogate keys. Files applied before change nothing. Lines that do not fit go to ``bronze.quarantine``.

    Returns ``table_name``, ``rows_before`` and ``rows_after`` per gold table.
    """
    root, run_id = warehouse_root(spark, root), new_run_id()
    create_namespaces(spark)
    before = [spark.table(f"gold.{t}").count() for t in GOLD_TABLES]
    audit = Audit(spark, root, run_id)
    try:
        with audit.step("bronze", "delivered_lines") as rec:
            rec["rows"] = store_new_files(lines, root, run_id)
        delivered = spark.table(DELIVERED)
        runs = sorted(r.run for r in delivered.select("run").distinct().collect())
        origin = f"{origin_of(data_dir, as_of)} with {' '.join(runs)}"
        if runs and not stored_from(spark, [f"gold.{t}" for t in GOLD_TABLES], origin):
            parsed = stage_table(extracts.data_lines(delivered), "delivered")
            with audit.step("bronze", "quarantine") as rec:
                rec["rows"] = replace_table(extracts.rejected_lines(parsed), "bronze.quarantine", root, run_id)
            if not stored_from(spark, SILVER_NAMES, origin):
                write_silver(spark, lambda: joined_rows(raw_or_bronze(spark, data_dir), parsed), as_of, root, run_id,
                             audit, origin)
            w = Warehouse.from_silver(spark, stored_silver(spark), as_of)
            customers = gold.enriched_customers(w.silver_customers, w.silver["erp_cust_az12"], w.silver["erp_loc_a101"])
            products = gold.current_products(w.silver_products, w.silver["erp_px_cat_g1v2"])
            w.dim_customers = keyed_dimension(customers, "dim_customers", CUSTOMER_KEYS, ["customer_id"],
                                              ["customer_id"], root, run_id)
            w.dim_products = keyed_dimension(products, "dim_products", PRODUCT_KEYS, ["category_id", "product_number"],
                                             ["start_date", "product_number"], root, run_id)
            write_gold(spark, w, root, run_id, audit, origin)
    finally:
        audit.flush()
    after = [spark.table(f"gold.{t}").count() for t in GOLD_TABLES]
    return spark.createDataFrame(list(zip(GOLD_TABLES, before, after)), "table_name string, rows_before bigint, rows_after bigint")
