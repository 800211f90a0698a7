"""Uniform shuffle of a table into shards of exact sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import interval_of
from strata.llm.hypergeometric import running_ends, split_counts
from strata.plans.storage import stage_table

POSITION_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition below them


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0,
                        rows_per_bucket: int = 200_000) -> DataFrame:
    """Deal all ``rows`` to ``shards`` shards whose row counts differ by one at most.

    1. Each partition permutes its own rows, and the permuted table is written once.
    2. A matrix says exactly how many rows each partition sends to each shard. It is drawn from the
       hypergeometric law that a uniform shuffle of all rows would follow.
    3. Each partition cuts its permuted rows by its line of the matrix, and the rows are exchanged.
    4. Each shard permutes what it got, in buckets of about ``rows_per_bucket`` rows, so that a
       shard may be larger than what one task can hold.

    Returns the columns of ``rows`` with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0
    in its shard). Which shard a row gets does not depend on its content: nulls, very long texts
    and repeated rows are dealt like any others, and copies need not meet. An empty table gives an
    empty result. Input columns named ``shard`` or ``slot`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    permuted = rows.select(F.struct(*kept).alias("row"), F.rand(seed).alias("key")) \
        .sortWithinPartitions("key").select("row", F.monotonically_increasing_id().alias("id"))
    permuted = stage_table(permuted, "permuted")
    part = F.shiftright("id", POSITION_BITS)
    place = F.col("id").bitwiseAND((1 << POSITION_BITS) - 1)

    sizes = stage_table(permuted.groupBy(part.alias("part")).agg(F.count("*").alias("n")), "sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    each, more = divmod(total, shards)
    quotas = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                         lambda j: F.lit(each).cast("long") + (j < more).cast("long"))
    root = sizes.agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("parts")) \
        .withColumn("counts", quotas)
    matrix = stage_table(split_counts(root, sizes.count(), seed).select(
        "part", running_ends(F.col("counts")).alias("ends")), "matrix")

    buckets = max(1, -(-total // (shards * rows_per_bucket)))
    dealt = permuted.withColumn("part", part).join(matrix, "part").select(
        "row", "id", interval_of(F.col("ends"), place, shards).alias("shard"),
        F.xxhash64(F.lit(seed), "id").alias("key")).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "bucket").orderBy("key", "id")
    return dealt.withColumn("nth", F.row_number().over(inside) - 1).join(starts, ["shard", "bucket"]) \
        .select("row.*", "shard", (F.col("start") + F.col("nth")).alias("slot"))
