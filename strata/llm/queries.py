"""Text jobs over whole tables: each reads its tables from ``data_dir`` and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    decontamination,
    licences,
    mixing,
    passages,
    phrases,
    pii,
    quality,
    repeats,
    secrets,
    sharding,
    similarity,
)

SHARDS = 24


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text as it lies in its shard."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(documents(spark, data_dir), SHARDS).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    plan = mixing.plan_mix(documents(spark, data_dir).select("doc_id", "text", "source"))
    return plan.select("doc_id", F.col("words").alias("size"), F.col("source_words").alias("source_size"),
                       "target", (F.col("words") * F.size("draws")).alias("taken"), "draws")


def check_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document's text, and whether it is kept."""
    return quality.clean_lines(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", F.array_distinct("rules").alias("failed_rules"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and the benchmark items that they quote."""
    return decontamination.find_leaks(documents(spark, data_dir).select("doc_id", "text"),
                                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of secrets in every document."""
    return secrets.find_secrets(documents(spark, data_dir))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    return pii.find_personal_data(documents(spark, data_dir))


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document among near duplicates."""
    return similarity.similar_texts(documents(spark, data_dir))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return passages.remove_repeated_passages(documents(spark, data_dir).select("doc_id", "text")) \
        .select("doc_id", "removed_lines", "clean_text")


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.find_licences(documents(spark, data_dir))


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most strongly."""
    return phrases.find_collocations(documents(spark, data_dir))


def remove_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses to earlier ones, and the checksum of those that it keeps."""
    return repeats.remove_repeated_windows(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("clean_text", 256).alias("kept_sha256"))
