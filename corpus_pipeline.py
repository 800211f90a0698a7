"""Prepare the documents of a folder for training: clean, deduplicate, decontaminate, mix and shard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, mixing, quality, sharding, similarity
from strata.plans.storage import stage_table

SHARDS = 24


def aside(docs: DataFrame, *used: str) -> DataFrame:
    """Rename the columns that a stage does not use, so that none clashes with those that its operator adds."""
    return docs.toDF(*[c if c in used else f"extra_{i}" for i, c in enumerate(docs.columns)])


def restored(result: DataFrame, docs: DataFrame, *used: str, more: tuple[str, ...] = ()) -> DataFrame:
    """The columns of ``docs`` under their own names again, and ``more`` behind them."""
    own = [c for c in docs.columns if c not in more]
    return result.select(*[c if c in used else f"extra_{docs.columns.index(c)}" for c in own], *more).toDF(*own, *more)


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that failed one; ``n_chars``, if given, follows the text."""
    used = ("text", "n_chars")
    clean = quality.clean_lines(aside(docs, *used)).where("kept").withColumn("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return restored(clean, docs, *used)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least ``doc_id`` of each group of near duplicates; one without an id only if none has one.

    Rows are numbered and stored first, because ids may be missing or stand for several texts.
    """
    used = ("doc_id", "text")
    rows = stage_table(aside(docs, *used).withColumn("row", F.monotonically_increasing_id()), "numbered")
    classes = similarity.similar_texts(rows.select(F.col("row").alias("doc_id"), "text")) \
        .select(F.col("doc_id").alias("row"), "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "row")
    first = rows.select("row", order.alias("order")).join(classes, "row").groupBy("class_id") \
        .agg(F.min("order").alias("order")).select("order.row")
    return restored(rows.join(first, "row", "left_semi"), docs, *used)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no benchmark item; they are told apart by text, as ids may be missing or repeated."""
    same = F.xxhash64("text")
    leaks = decontamination.find_leaks(docs.select(same.alias("doc_id"), "text"),
                                       spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    kept = aside(docs, "text").withColumn("same", same).join(
        leaks.select(F.col("doc_id").alias("same")).distinct(), "same", "left_anti")
    return restored(kept, docs, "text")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    used = ("doc_id", "text", "source")
    return restored(mixing.mixed(mixing.plan_mix(aside(docs, *used))), docs, *used)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its ``shard`` and its ``slot`` there, which replace input columns of these names."""
    return restored(sharding.shuffle_into_shards(aside(docs), SHARDS), docs, more=("shard", "slot"))


STAGES = [
    ("quality rules", keep_clean),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
