"""Cleanse raw order lines arriving as files into the silver order-line table, incrementally.

The cleansing of an order line depends on that line only (dates, sales and price repair), so the
stream is stateless: no watermark or state store is needed and late or out-of-order rows are handled
like any other row. The file sink and the checkpoint together make the output exactly-once: after a
stop (or a lost executor) the query restarts from its checkpoint without losing or doubling rows.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.gold import fact_sales
from strata.plans.loads import ORIGIN
from strata.plans.silver import clean_sales
from strata.plans.storage import COMPRESSION
from strata.sources.schemas import RAW, SILVER


def stream_folders(source: str, root: str) -> tuple[str, str]:
    """Sink and checkpoint folders for a source. The sink is keyed by the source so streams never mix. The
    checkpoint lies beside its sink, whatever checkpoint folder a session names: progress and output only
    make sense together, and the next session must find both."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    folder = f"{root}/silver/crm_sales_details"
    return f"{folder}/stream={tag}", f"{folder}/_progress/{tag}"


def start_sales_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       bytes_per_batch: int = 64 << 30, available_now: bool = True) -> StreamingQuery:
    """Start the stream from the Parquet files under ``source`` (a folder or glob).

    ``available_now`` processes everything present in bounded batches and stops (a scheduled
    incremental job); otherwise the query keeps running and picks up new files as they land."""
    raw = (spark.readStream.schema(RAW["crm_sales_details"])
           .option("maxBytesPerTrigger", bytes_per_batch).parquet(source))
    writer = (clean_sales(raw).writeStream.format("parquet").option("compression", COMPRESSION).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def table_over(spark: SparkSession, name: str, columns: str, sink: str, origin: str) -> DataFrame:
    """Point the table ``name`` at the output of a stream; readers see the files of finished batches only."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} {columns} LOCATION '{sink}' TBLPROPERTIES ('{ORIGIN}' = '{origin}')")
    return spark.table(name)


def ingest_sales(spark: SparkSession, source: str, root: str, origin: str = "") -> DataFrame:
    """Run the stream over everything that has arrived, and return the table ``silver.crm_sales_details``,
    which then holds every row of the source once. The table notes the ``origin`` of its rows, so that a gold load
    of the same origin uses them."""
    sink, checkpoint = stream_folders(source, root)
    run_to_end(start_sales_stream(spark, source, sink, checkpoint))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SILVER["crm_sales_details"])
    return table_over(spark, "silver.crm_sales_details", f"({columns}) USING parquet", sink, origin)


def add_sales_to_gold(spark: SparkSession, source: str, root: str, origin: str = "") -> DataFrame:
    """Carry the order lines that have arrived through silver into the table ``gold.fact_sales``, and return it.

    A second stream follows the first one's output and looks up the surrogate keys of the stored dimensions, so each run
    reads new lines only. Its progress belongs to the dimensions' files: once a load has given new keys, all silver lines
    are keyed again, in a new folder."""
    ingest_sales(spark, source, root, origin)
    products, customers = spark.table("gold.dim_products"), spark.table("gold.dim_customers")
    files = sorted(products.inputFiles() + customers.inputFiles())
    tag = hashlib.sha1("\n".join([source, *files]).encode()).hexdigest()[:12]
    folder = f"{root}/gold/fact_sales"
    lines = spark.readStream.schema(SILVER["crm_sales_details"]).parquet(stream_folders(source, root)[0])
    fact = fact_sales(lines, products, customers).withColumn("order_year", F.year("order_date"))
    run_to_end(fact.writeStream.format("parquet").partitionBy("order_year").trigger(availableNow=True)
               .option("compression", COMPRESSION)
               .option("checkpointLocation", f"{folder}/_progress/{tag}").option("path", f"{folder}/stream={tag}").start())
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fact.schema)
    return table_over(spark, "gold.fact_sales", f"({columns}) USING parquet PARTITIONED BY (order_year)",
                      f"{folder}/stream={tag}", origin)
