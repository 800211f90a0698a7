"""Materialisation and table-writing helpers shared by the load jobs and the query plans."""

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPRESSION = "zstd"  # of stored tables: a quarter smaller than Spark's default
SPREAD = 1000  # rows without a key go to as many places; a short number takes little room in a shuffle


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Uses a reliable checkpoint in the session's shared checkpoint folder, so a lost executor does not
    force a recomputation from the raw tables. The frame is persisted while it is checkpointed, so the
    plan runs once (a bare checkpoint would run it twice). Without a checkpoint folder the frame stays
    persisted (memory, spilling to disk); lost blocks are then recomputed, which is safe because every
    plan here is deterministic.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint_dir(df.sparkSession):
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    cached.count()
    return cached


def stage_table(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back.

    Unlike an RDD checkpoint, the staged table is columnar: later queries read only the columns
    they use and push their filters into the scan. Each call stages into a new folder, so
    concurrent builds never share one. Without a checkpoint folder the frame is materialised in
    memory instead.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if not base:
        return materialize(df)
    path = f"{base.rstrip('/')}/staged/{uuid.uuid4().hex}/{name}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def cache_for_reuse(df: DataFrame) -> DataFrame:
    """Persist an intermediate that the next steps read several times (released by the caller)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def join_on_key(df: DataFrame, other: DataFrame, key: str, other_key: str, how: str) -> DataFrame:
    """Join ``df`` to ``other`` by equality of a key that may be NULL in many rows of ``df``.

    Spark broadcasts ``other`` if its size in bytes allows it. Otherwise both sides are shuffled by the key
    and a small number drawn from its hash; rows without a key, which match nothing, draw it from their first
    column instead and so spread over the tasks. Adaptive execution splits hot keys.
    """
    def spread(col):
        return F.pmod(F.xxhash64(col), F.lit(SPREAD))

    own = F.when(df[key].isNull(), spread(df[df.columns[0]])).otherwise(spread(df[key]))
    same = spread(other[other_key].cast(df.schema[key].dataType))  # in the condition, so that no row carries it
    return df.join(other, (df[key] == other[other_key]) & (own == same), how)


def lookup_join(fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str) -> DataFrame:
    """Add the attributes of ``lookup`` to the rows of ``fact`` by key; NULL where the key has none."""
    return join_on_key(fact, lookup, fact_key, lookup_key, "left").drop(lookup_key)


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
