"""Mix sources to target weights by drawing blocks of documents in exact numbers."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import WORD, interval_of
from strata.llm.hypergeometric import running_ends, split_counts
from strata.plans.storage import stage_table

BLOCKS = 1024  # per source; the share a source takes is exact to about half a block


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Add ``nth``, ``weight`` and ``target`` to one row per source (``source``, ``source_words``).

    Sources take the weights in turn, in code point order, null last. Together they get ``share``
    times all words, each at most ``most`` times its own; what a full source leaves is shared by
    weight among the others. So each target is the lesser of its cap and weight times a common
    level, and that level is the largest that any set of full sources asks for.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "nth")
    ranked = sizes.withColumn("nth", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.array(*map(F.lit, weights))[F.pmod("nth", F.lit(len(weights)))].cast("double")) \
        .withColumn("cap", F.col("source_words") * F.lit(float(most)))
    everything = Window.partitionBy()
    full = F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap")
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_words").over(everything) * share - full) / open_weight
    return ranked.withColumn("level", level).withColumn(
        "target", F.least("cap", F.col("weight") * F.max("level").over(everything))) \
        .select("source", "source_words", "nth", "target")


def draw_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    """Blocks of one source (:data:`BLOCKS` rows at most) in the order in which the mix takes them.

    Whole passes come first; a last pass takes each block that still fits below the target. One block of
    that pass then gives way to a larger one if this comes nearer.
    """
    blocks = blocks.sort_values(["key", "block"])
    total, target = int(blocks.source_words.iloc[0]), float(blocks.target.iloc[0])
    passes = int(target // total) if total else 0
    left, last = target - passes * total, []
    for block, words in zip(blocks.block, blocks.words):
        if 0 < words <= left:
            last.append(block)
            left -= words
    size = blocks.set_index("block").words
    rest = blocks.block[~blocks.block.isin(last)]
    gain = size[rest].to_numpy()[:, None] - size[last].to_numpy()
    gain[gain > left] = 0
    if gain.size and gain.max() > 0:
        new, old = np.unravel_index(gain.argmax(), gain.shape)
        last[old] = rest.iloc[new]
    taken = [*blocks.block] * passes + last
    return pd.DataFrame({"nth": blocks.nth.iloc[0], "block": taken, "at": range(len(taken))})


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
             most: float = 2.0, shards: int = 16, seed: int = 0) -> DataFrame:
    """Say for every document how often, and into which output shards, the mix takes it.

    Returns the columns of ``docs`` (``doc_id``, ``text``, ``source`` are needed) with ``words``,
    ``source_words``, ``target`` (words wanted of its source) and ``draws`` (array of shard numbers,
    one per copy taken, often none). Input columns of these names are replaced.

    Documents fall into blocks by hash, up to :data:`BLOCKS` for each source. Exact numbers of blocks
    of each source are split among the shards by a tree of multivariate hypergeometric draws, and
    each shard then takes its own stretch of the source's permuted blocks. All draws depend on the
    seed and the rows alone, so a rerun takes the same. A null text has no words and a null source is
    a source of its own. Documents without words are taken only with whole blocks. Rows with equal id
    and text share a block. An empty table gives an empty plan.
    """
    new = ("words", "source_words", "target", "draws")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new]
    sized = docs.select(
        F.struct(*kept).alias("row"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("words"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(BLOCKS)).alias("block"))
    blocks = stage_table(sized.groupBy("source", "block").agg(F.sum("words").alias("words")), "blocks")
    targets = stage_table(source_targets(
        blocks.groupBy("source").agg(F.sum("words").alias("source_words")), weights, share, most), "targets")

    named = blocks.join(targets, blocks.source.eqNullSafe(targets.source)).select(
        "nth", "block", "words", "source_words", "target",
        F.xxhash64(F.lit(seed), "nth", "block").alias("key"))
    order = stage_table(named.groupBy("nth").applyInPandas(
        draw_blocks, "nth int, block long, at long"), "order")
    quotas = targets.join(order.groupBy("nth").agg(F.count("*").alias("n")), "nth", "left") \
        .select("nth", F.coalesce("n", F.lit(0)).alias("n"))
    shares = stage_table(_stretches(quotas, shards, seed), "shares")
    draws = order.join(shares, "nth").groupBy("nth", "block").agg(
        F.sort_array(F.collect_list(interval_of(F.col("ends"), F.col("at"), shards))).alias("draws"))
    plan = stage_table(targets.join(draws, "nth", "left").select(
        F.col("source").alias("of"), F.col("block").alias("of_block"), "draws"), "plan")

    at = sized.source.eqNullSafe(plan["of"]) & (sized.block == plan.of_block)
    sources = targets.select(F.col("source").alias("named"), "source_words", "target")
    return sized.join(plan, at, "left").join(sources, sized.source.eqNullSafe(F.col("named"))).select(
        "row.*", "words", "source_words", "target",
        F.coalesce("draws", F.array().cast("array<int>")).alias("draws"))


def _stretches(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Where each shard's stretch of a source's blocks ends: (nth, ends), from (nth, n)."""
    n = F.aggregate("counts", F.lit(0).cast("long"), lambda a, q: a + q)
    root = quotas.agg(F.sort_array(F.collect_list(F.struct("nth", "n"))).n.alias("counts")).select(
        "counts", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda j: F.struct(
            j.cast("long").alias("part"),
            (F.floor(n / shards) + (j < n % shards).cast("long")).alias("n"))).alias("parts"))
    dealt = split_counts(root, shards, seed).select("part", F.posexplode("counts").alias("nth", "n"))
    return dealt.groupBy("nth").agg(
        running_ends(F.sort_array(F.collect_list(F.struct("part", "n"))).n).alias("ends"))


def mixed(plan: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document once per draw, with its ``shard``.

    Every partition holds a random part of every shard in random order, so no task gets a whole shard.
    """
    drop = ("words", "source_words", "target", "draws")
    key = F.xxhash64(F.lit(seed), "shard", "doc_id", "text")
    return plan.withColumn("shard", F.explode("draws")).drop(*drop).repartition(key) \
        .sortWithinPartitions("shard", key)
