"""Batch loads of the layered warehouse and its catalog.

Tables are external Parquet tables of the session catalog. Every load writes the new data to a
fresh folder ``<root>/<namespace>/<table>/run=<run id>`` and only then points the table at it, so a
failed or interrupted load leaves the previous table intact and a re-run rebuilds from the sources.
Folders of earlier runs are left in place (for rollback); this library never deletes them.
Each step appends an audit row (start, end, seconds, rows, status, error) to ``meta.load_audit``.
"""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.plans import reports, silver
from strata.plans.storage import COMPRESSION, lookup_join, materialize, new_run_id, stage_table
from strata.plans.warehouse import Warehouse
from strata.sources import extracts
from strata.sources.raw import read_all_raw, read_raw
from strata.sources.schemas import AUDIT, GOLD, RAW, RAW_TABLES, SILVER, conform

NAMESPACES = ("bronze", "silver", "gold")
META = "meta"
ORIGIN = "strata.origin"  # table property: where the rows came from
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
REPORT_TABLES = ("report_customers", "report_product")
SILVER_NAMES = [f"silver.{t}" for t in RAW_TABLES]
# What later deliveries brought, and every surrogate key ever given; void once keys are given anew.
DELIVERED, CUSTOMER_KEYS, PRODUCT_KEYS = f"{META}.delivered_lines", f"{META}.customer_keys", f"{META}.product_keys"
GOLD_NAMES = [f"gold.{t}" for t in (*GOLD_TABLES, *REPORT_TABLES)]


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder holding the warehouse tables: ``root`` or the session's warehouse folder."""
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def create_namespaces(spark: SparkSession, confirm_drop: bool = False) -> None:
    if confirm_drop:
        for ns in NAMESPACES:
            spark.sql(f"DROP DATABASE IF EXISTS {ns} CASCADE")
    for ns in (*NAMESPACES, META):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")


def init_warehouse(spark: SparkSession, confirm: bool = False) -> DataFrame:
    """Create the three namespaces; drop existing ones (with their tables) first only if confirmed."""
    create_namespaces(spark, confirm_drop=confirm)
    present = {d.name for d in spark.catalog.listDatabases()}
    rows = [(ns,) for ns in NAMESPACES if ns in present]
    return spark.createDataFrame(rows, "namespace string")


def _ddl(df: DataFrame, partition_by: str | None) -> str:
    cols = [f for f in df.schema.fields if f.name != partition_by]
    if partition_by:
        cols.append(df.schema[partition_by])
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)


def replace_table(df: DataFrame, name: str, root: str, run_id: str,
                  partition_by: str | None = None, origin: str = "") -> int:
    """Write ``df`` to a new folder, then point table ``name`` at it and note the ``origin`` of its rows there;
    returns the rows written (observed during the write itself, no second pass)."""
    spark = df.sparkSession
    ns, table = name.split(".")
    path = f"{root}/{ns}/{table}/run={run_id}"
    seen = Observation(f"rows_{ns}_{table}_{run_id}")
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        cols = [c for c in df.columns if c != partition_by] + [partition_by]
        observed = observed.select(*cols)
    writer = observed.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path, compression=COMPRESSION)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({_ddl(df, partition_by)}) USING parquet{parts} LOCATION '{path}' "
              f"TBLPROPERTIES ('{ORIGIN}' = '{origin}')")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return int(seen.get["rows"])


def append_rows(df: DataFrame, name: str, root: str) -> None:
    """Append to an external table kept at a fixed folder (audit and quality history). Each call writes a folder of its
    own there, so that loads which append at the same time do not touch each other's unfinished files."""
    spark = df.sparkSession
    ns, table = name.split(".")
    path = f"{root}/{ns}/{table}"
    df.write.mode("errorifexists").parquet(f"{path}/part={new_run_id()}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(df, None)}) USING parquet "
              f"OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")


class Audit:
    """Collects one audit row per step and appends them to ``meta.load_audit``."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark, self.root, self.run_id = spark, root, run_id
        self.rows, self.lock = [], Lock()

    @contextmanager
    def step(self, layer: str, table: str | None):
        start, t0 = datetime.now(), time.monotonic()
        record = {"rows": None}
        try:
            yield record
        except Exception as exc:
            self._add(layer, table, start, t0, record["rows"], "failed", f"{type(exc).__name__}: {exc}")
            self.flush()
            raise
        self._add(layer, table, start, t0, record["rows"], "succeeded", None)

    def _add(self, layer, table, start, t0, rows, status, error):
        with self.lock:
            self.rows.append((self.run_id, layer, table, start, datetime.now(),
                              round(time.monotonic() - t0, 3), rows, status, error))

    def flush(self) -> None:
        """Store the rows so far. They are taken out first, as other steps may add more meanwhile."""
        with self.lock:
            rows, self.rows = self.rows, []
            if rows:
                append_rows(self.spark.createDataFrame(rows, AUDIT), f"{META}.load_audit", self.root)


# ---------------------------------------------------------------- bronze

def load_bronze(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Parse the landed extracts into the six bronze tables and the quarantine table; returns
    rows loaded and quarantined per file."""
    root, run_id = warehouse_root(spark, root), new_run_id()
    create_namespaces(spark)
    audit = Audit(spark, root, run_id)
    with audit.step("bronze", "(layer)"):
        parsed = materialize(extracts.data_lines(read_raw(spark, data_dir, "extract_lines")))
        for table in RAW_TABLES:
            with audit.step("bronze", table) as rec:
                rec["rows"] = replace_table(extracts.typed_rows(parsed, table), f"bronze.{table}", root, run_id)
        with audit.step("bronze", "quarantine") as rec:
            rec["rows"] = replace_table(extracts.rejected_lines(parsed), "bronze.quarantine", root, run_id)
    audit.flush()
    return extracts.file_counts(parsed)


def load_bronze_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the six bronze tables from landed CSV files under ``folder`` (any sub-folders); the
    same parsing, typing and quarantine rules as :func:`load_bronze`. Returns counts per file."""
    root, run_id = warehouse_root(spark, root), new_run_id()
    create_namespaces(spark)
    audit = Audit(spark, root, run_id)
    with audit.step("bronze", "(layer)"):
        parsed = materialize(extracts.data_lines(extracts.landed_file_lines(spark, folder)))
        for table in RAW_TABLES:
            with audit.step("bronze", table) as rec:
                rec["rows"] = replace_table(extracts.typed_rows(parsed, table), f"bronze.{table}", root, run_id)
        with audit.step("bronze", "quarantine") as rec:
            rec["rows"] = replace_table(extracts.rejected_file_lines(parsed), "bronze.quarantine", root, run_id)
    audit.flush()
    return extracts.file_counts(parsed)


# ---------------------------------------------------------------- silver

def _in_parallel(tasks: dict, fn) -> dict:
    """Run independent table writes concurrently: Spark schedules jobs of several threads at once,
    so small tables do not wait for each other and the cluster stays busy."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn, name, arg) for name, arg in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def newest_rows(rows: DataFrame, table: str) -> DataFrame:
    """Raw rows of ``table`` out of rows with their ``file_name``: later files replace the rows that earlier ones
    (by code points) hold of the same ERP id, as silver cleanses it. CRM rows and rows without an id all stay."""
    if not table.startswith("erp_"):
        return rows.drop("file_name")
    keyed = silver.with_clean_id(rows, table)
    last = keyed.groupBy(F.col("clean_id").alias("last_id")).agg(F.max("file_name").alias("last_file"))
    newest = F.col("clean_id").isNull() | (F.col("file_name") == F.col("last_file"))
    return lookup_join(keyed, last, "clean_id", "last_id").where(newest).select(*RAW[table].fieldNames())


def raw_or_bronze(spark: SparkSession, data_dir: str | None) -> dict[str, DataFrame]:
    """The raw tables of a folder, or without one the stored bronze tables."""
    if data_dir:
        return read_all_raw(spark, data_dir)
    return {t: conform(spark.table(f"bronze.{t}"), RAW[t]) for t in RAW_TABLES}


def write_silver(spark: SparkSession, read: Callable[[], dict[str, DataFrame]], as_of, root: str, run_id: str,
                 audit: Audit, origin: str) -> list[tuple[str, int, int]]:
    """Write the silver tables of all raw tables that ``read`` returns (a failure to read them is audited too). They
    note the ``origin`` of their rows. Returns (table, rows read, rows written).

    Every task writes its order lines by date: neighbours then share more of their bytes, so the files and later shuffles
    of them are smaller."""
    def write(table, frame):
        if table == "crm_sales_details":
            frame = frame.sortWithinPartitions("sls_order_dt")
        with audit.step("silver", table) as rec:
            rec["rows"] = replace_table(conform(frame, SILVER[table]), f"silver.{table}", root, run_id, origin=origin)
        return table, raw[table].count(), rec["rows"]

    with audit.step("silver", "(layer)"):
        raw = read()
        frames = silver.build_silver(raw, as_of, datetime.now())
        written = _in_parallel(frames, write)
    return [written[t] for t in frames]


def load_silver(spark: SparkSession, data_dir: str | None, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Cleanse the six raw tables into the silver tables; returns rows read and written per table.
    Without ``data_dir`` the stored bronze tables are cleansed."""
    root, run_id = warehouse_root(spark, root), new_run_id()
    create_namespaces(spark)
    audit = Audit(spark, root, run_id)
    counts = write_silver(spark, lambda: raw_or_bronze(spark, data_dir), as_of, root, run_id, audit, origin_of(data_dir, as_of))
    audit.flush()
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint")


def stored_silver(spark: SparkSession) -> dict[str, DataFrame]:
    return {t: conform(spark.table(f"silver.{t}"), SILVER[t]) for t in RAW_TABLES}


def origin_of(data_dir: str | None, as_of=DEFAULT_AS_OF) -> str:
    """The note that tables of one load share: they belong together only if it is equal."""
    return f"{(data_dir or 'bronze').rstrip('/')} as of {as_of}".replace("'", "")


def stored_from(spark: SparkSession, tables: list[str], origin: str) -> bool:
    """Whether all ``tables`` are stored and hold rows of ``origin``."""
    return all(spark.catalog.tableExists(t) and
               spark.sql(f"SHOW TBLPROPERTIES {t} ('{ORIGIN}')").first().value == origin for t in tables)


# ---------------------------------------------------------------- gold

def write_gold(spark: SparkSession, w: Warehouse, root: str, run_id: str, audit: Audit, origin: str,
               with_reports: bool = False) -> list[tuple[str, int]]:
    """Materialise the star schema (and optionally the reports) of ``w``, whose keys are stored here for good.

    The fact is written once, partitioned by order year so that time-bounded queries prune files. Its rows come
    shuffled by customer and are written where they are: every task writes its customers' part of each year."""

    def write(table, df):
        df, part = conform(df, GOLD[table]), None
        if table == "fact_sales":
            df, part = df.withColumn("order_year", F.year("order_date")), "order_year"
        with audit.step("gold", table) as rec:
            rec["rows"] = replace_table(df, f"gold.{table}", root, run_id, part, origin)
        return rec["rows"]

    counts = {}
    with audit.step("gold", "(layer)"):
        dims = _in_parallel({"dim_customers": None, "dim_products": None}, lambda t, _: getattr(w, t))
        counts.update(_in_parallel(dims, write))
        counts["fact_sales"] = write("fact_sales", w.keyed_sales)
        if with_reports:
            fact = spark.table("gold.fact_sales").drop("order_year")
            built = {"report_customers": reports.report_customers(fact, spark.table("gold.dim_customers"), w.as_of),
                     "report_product": reports.report_product(fact, spark.table("gold.dim_products"), w.as_of)}
            counts.update(_in_parallel(built, write))
    order = [*GOLD_TABLES, *(REPORT_TABLES if with_reports else ())]
    return [(t, counts[t]) for t in order]


def forget_deliveries(spark: SparkSession) -> None:
    """Forget applied deliveries and their keys, as a full load is about to give new keys. Their files stay."""
    for table in (DELIVERED, CUSTOMER_KEYS, PRODUCT_KEYS):
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def load_gold(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Build and store dim_customers, dim_products and fact_sales from the stored silver tables
    (loading silver first when it is missing or holds another folder's rows); returns the row count of each."""
    root, run_id = warehouse_root(spark, root), new_run_id()
    create_namespaces(spark)
    audit, origin = Audit(spark, root, run_id), origin_of(data_dir, as_of)
    if not stored_from(spark, SILVER_NAMES, origin):
        write_silver(spark, lambda: read_all_raw(spark, data_dir), as_of, root, run_id, audit, origin)
    forget_deliveries(spark)
    counts = write_gold(spark, Warehouse.from_silver(spark, stored_silver(spark), as_of), root, run_id, audit, origin)
    audit.flush()
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_dimensions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> None:
    """Store the two gold dimensions and the silver tables behind them, unless they hold this folder's rows already.
    Order lines are left to the stream that brings them."""
    tables = [t for t in RAW_TABLES if t != "crm_sales_details"]
    dimensions, origin = ["dim_customers", "dim_products"], origin_of(data_dir, as_of)
    if stored_from(spark, [f"silver.{t}" for t in tables] + [f"gold.{t}" for t in dimensions], origin):
        return
    root, run_id = warehouse_root(spark, root), new_run_id()
    create_namespaces(spark)
    audit = Audit(spark, root, run_id)
    write_silver(spark, lambda: {t: read_raw(spark, data_dir, t) for t in tables}, as_of, root, run_id, audit, origin)
    forget_deliveries(spark)
    w = Warehouse.from_silver(spark, {t: conform(spark.table(f"silver.{t}"), SILVER[t]) for t in tables}, as_of)
    for table in dimensions:
        with audit.step("gold", table) as rec:
            rec["rows"] = replace_table(getattr(w, table), f"gold.{table}", root, run_id, origin=origin)
    audit.flush()


def refresh_from(spark: SparkSession, data_dir: str | None, as_of, root: str, run_id: str, audit: Audit) -> list[tuple]:
    """Silver, gold and reports, strictly in order, from a folder or the stored bronze tables; (layer, table, rows)."""
    origin = origin_of(data_dir, as_of)
    silver_counts = write_silver(spark, lambda: raw_or_bronze(spark, data_dir), as_of, root, run_id, audit, origin)
    forget_deliveries(spark)
    w = Warehouse.from_silver(spark, stored_silver(spark), as_of)
    gold_counts = write_gold(spark, w, root, run_id, audit, origin, with_reports=True)
    return [("silver", t, n) for t, _, n in silver_counts] + [("gold", t, n) for t, n in gold_counts]


def warehouse_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      root: str | None = None) -> DataFrame:
    """Full refresh raw -> silver -> gold -> reports, layers strictly in order; returns the row
    count of every table written. A failure is audited and stops the later layers."""
    root, run_id = warehouse_root(spark, root), new_run_id()
    create_namespaces(spark)
    audit = Audit(spark, root, run_id)
    try:
        rows = refresh_from(spark, data_dir, as_of, root, run_id, audit)
    finally:
        audit.flush()
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def landing_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Carry landed extracts all the way: bronze from their lines, and every later layer from the stored layer below.

    If several files hold rows of one ERP id, only those of the last file are stored. Returns the row count of every
    table written. A failure is audited and stops the later layers; a second run gives the same tables."""
    root, run_id = warehouse_root(spark, root), new_run_id()
    create_namespaces(spark)
    audit = Audit(spark, root, run_id)
    try:
        with audit.step("bronze", "(layer)"):
            parsed = stage_table(extracts.data_lines(read_raw(spark, data_dir, "extract_lines")), "parsed_lines")
            rows = {t: newest_rows(extracts.typed_rows(parsed, t, ("file_name",)), t) for t in RAW_TABLES}

            def write(table, df):
                with audit.step("bronze", table) as rec:
                    rec["rows"] = replace_table(df, f"bronze.{table}", root, run_id)
                return rec["rows"]

            counts = _in_parallel({**rows, "quarantine": extracts.rejected_lines(parsed)}, write)
        later = refresh_from(spark, None, as_of, root, run_id, audit)
    finally:
        audit.flush()
    return spark.createDataFrame([("bronze", t, counts[t]) for t in RAW_TABLES] + later,
                                 "layer string, table_name string, row_count bigint")


def store_report(df: DataFrame, name: str, origin: str, root: str | None = None) -> DataFrame:
    """Store a report as the gold table ``name`` and return the table."""
    spark = df.sparkSession
    create_namespaces(spark)
    replace_table(conform(df, GOLD[name]), f"gold.{name}", warehouse_root(spark, root), new_run_id(), origin=origin)
    return spark.table(f"gold.{name}")


def load_audit_summary(audit: DataFrame) -> DataFrame:
    """One row per load run and layer: when it started and ended, the layer's duration in seconds,
    tables loaded, rows written, failed steps and the layer's status.

    The layer duration is that of the layer's own ``(layer)`` step, which spans all of its tables
    (tables of a layer are written concurrently, so their seconds do not add up). The audit holds a
    handful of rows per run, so both grouped sides stay small.
    """
    is_layer = F.col("table_name") == F.lit("(layer)")
    steps = audit.where(~is_layer | F.col("table_name").isNull()).groupBy("run_id", "layer").agg(
        F.min("start_time").alias("started_at"),
        F.max("end_time").alias("ended_at"),
        F.count(F.when(F.col("status") == "succeeded", 1)).alias("tables_loaded"),
        F.sum("rows").alias("rows_written"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed_steps"))
    layers = audit.where(is_layer).groupBy("run_id", "layer").agg(
        F.max("seconds").alias("layer_seconds"),
        F.min("start_time").alias("_layer_start"),
        F.max("end_time").alias("_layer_end"),
        F.max(F.when(F.col("status") == "failed", 1).otherwise(0)).alias("_layer_failed"))
    joined = layers.join(steps, ["run_id", "layer"], "full")
    failed = (F.coalesce(F.col("_layer_failed"), F.lit(0)) == 1) | (F.coalesce(F.col("failed_steps"), F.lit(0)) > 0)
    return joined.select(
        "run_id", "layer",
        F.least("_layer_start", "started_at").alias("started_at"),
        F.greatest("_layer_end", "ended_at").alias("ended_at"),
        "layer_seconds",
        F.coalesce("tables_loaded", F.lit(0)).cast("bigint").alias("tables_loaded"),
        F.col("rows_written").cast("bigint").alias("rows_written"),
        F.coalesce("failed_steps", F.lit(0)).cast("bigint").alias("failed_steps"),
        F.when(failed, "failed").otherwise("succeeded").alias("status"),
    ).orderBy("started_at", "run_id", "layer")


# ---------------------------------------------------------------- catalog

_LOADED: dict[str, str] = {}  # by session: the folder loaded last


def ensure_loaded(spark: SparkSession, data_dir: str, root: str | None = None) -> None:
    """Run the bronze load and the full refresh unless the stored tables already hold this folder's rows."""
    session = spark.sparkContext.applicationId
    if _LOADED.get(session) == data_dir and all(spark.catalog.tableExists(f"bronze.{t}") for t in RAW_TABLES) \
            and stored_from(spark, SILVER_NAMES + GOLD_NAMES, origin_of(data_dir)):
        return
    load_bronze(spark, data_dir, root).collect()
    warehouse_refresh(spark, data_dir, root=root).collect()
    _LOADED[session] = data_dir


def catalog_tables(spark: SparkSession) -> DataFrame:
    """Tables of the bronze, silver and gold namespaces."""
    rows = [(ns, t.name) for ns in NAMESPACES if spark.catalog.databaseExists(ns)
            for t in spark.catalog.listTables(ns) if not t.isTemporary]
    return spark.createDataFrame(rows, "namespace string, table_name string").orderBy("namespace", "table_name")


def catalog_columns(spark: SparkSession) -> DataFrame:
    """Every column of every warehouse table with its Spark type and 1-based position; columns that only
    name the folders of a partitioned table are left out."""
    rows = []
    for ns in NAMESPACES:
        if not spark.catalog.databaseExists(ns):
            continue
        for t in spark.catalog.listTables(ns):
            if t.isTemporary:
                continue
            folders = {c.name for c in spark.catalog.listColumns(f"{ns}.{t.name}") if c.isPartition}
            fields = [f for f in spark.table(f"{ns}.{t.name}").schema if f.name not in folders]
            for i, f in enumerate(fields, start=1):
                rows.append((ns, t.name, f.name, f.dataType.simpleString(), i))
    return spark.createDataFrame(
        rows, "namespace string, table_name string, column_name string, data_type string, position int"
    ).orderBy("namespace", "table_name", "position")


def table_peek(spark: SparkSession, rows_per_table: int = 2) -> DataFrame:
    """A couple of rows of each gold table, as JSON text, for a quick look."""
    parts = []
    for t in (*GOLD_TABLES, *REPORT_TABLES):
        df = spark.table(f"gold.{t}")
        parts.append(df.limit(rows_per_table).select(
            F.lit(t).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
