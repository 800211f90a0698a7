"""Readers for the raw source tables delivered as Parquet files, one file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import EXTRACT_LINES, RAW, conform


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference) from ``data_dir/<table>.parquet``."""
    schema = EXTRACT_LINES if table == "extract_lines" else RAW[table]
    df = spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
    return conform(df, schema)


def read_all_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All six raw tables keyed by name."""
    return {name: read_raw(spark, data_dir, name) for name in RAW}
