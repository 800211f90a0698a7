"""Exact random splits of counts: how many items of each kind fall into each of many parts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import bind, uniform


def hypergeometric(u: Column, marked: Column, others: Column, taken: Column) -> Column:
    """How many of ``taken`` items drawn without replacement are ``marked``, by inversion of ``u``.

    The probabilities are summed over 12 standard deviations and 30 counts either side of the mode;
    what lies outside has a probability below the resolution of a double.
    """
    total = marked + others

    def invert(s: Column) -> Column:
        def odds(k: Column) -> Column:  # of k + 1 against k
            return ((s.marked - k) * (s.taken - k).cast("double")
                    / ((k + 1) * (s.others - s.taken + k + 1).cast("double")))

        counts = F.when(s.high > s.low, F.sequence(s.low, s.high - 1)).otherwise(
            F.array().cast("array<bigint>"))
        mass = F.aggregate(
            counts, F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum")),
            lambda a, k: bind(a.p * odds(k), lambda p: F.struct(p.alias("p"), (a["sum"] + p).alias("sum"))),
            lambda a: a["sum"])
        return bind(mass * s.u, lambda goal: F.aggregate(
            counts,
            F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum"), s.low.alias("k")),
            lambda a, k: bind(a.p * odds(k), lambda p: F.struct(
                p.alias("p"), (a["sum"] + p).alias("sum"),
                (a.k + (a["sum"] <= goal).cast("long")).alias("k"))),
            lambda a: a.k))

    mode = F.floor((taken + 1) * (marked + 1).cast("double") / (total + 2))
    spread = F.sqrt(taken * (marked / F.greatest(total, F.lit(1))) * (others / F.greatest(total, F.lit(1))))
    reach = F.ceil(12 * spread) + 30
    return bind(F.struct(
        u.alias("u"), marked.alias("marked"), others.alias("others"), taken.alias("taken"),
        F.greatest(F.lit(0).cast("long"), taken - others, mode - reach).alias("low"),
        F.least(taken, marked, mode + reach).alias("high")), invert)


def multivariate(kinds: Column, taken: Column, *key: Column) -> Column:
    """How many of each kind are among ``taken`` items drawn from ``kinds`` (an array of counts)."""
    total = F.aggregate(kinds, F.lit(0).cast("long"), lambda a, k: a + k)
    start = F.struct(taken.alias("taken"), total.alias("rest"),
                     F.array().cast("array<bigint>").alias("drawn"))

    def step(a: Column, kind: Column) -> Column:
        draw = hypergeometric(uniform(*key, F.size(a.drawn)), kind, a.rest - kind, a.taken)
        return bind(draw, lambda x: F.struct(
            (a.taken - x).alias("taken"), (a.rest - kind).alias("rest"),
            F.concat(a.drawn, F.array(x)).alias("drawn")))

    return F.aggregate(kinds, start, step, lambda a: a.drawn)


def split_counts(root: DataFrame, n_parts: int, seed: int) -> DataFrame:
    """Deal items of several kinds to parts of exact sizes, all arrangements being equally likely.

    ``root`` is one row: ``parts``, an array of (part long, n long) with the size of each of the
    ``n_parts`` parts, and ``counts``, an array with the number of items of each kind; both add up to
    the same total. Returns (part, counts array<bigint>), one row per part. A binary tree halves the
    list of parts again and again; at each node one multivariate hypergeometric draw says what the
    left half gets. Its upper levels have few rows, the lower ones are spread over the cluster. The
    root holds two numbers per part and one per kind, nothing per item.
    """
    depth = math.ceil(math.log2(max(1, n_parts)))
    tree = root.where(F.size("parts") > 0).select("parts", "counts")
    for level in range(depth):
        if level and level % 6 == 0:
            tree = tree.repartition(F.col("parts")[0].part)
        half = F.floor(F.size("parts") / 2).cast("int")
        left = F.slice("parts", F.lit(1), half)
        need = F.aggregate(left, F.lit(0).cast("long"), lambda a, p: a + p.n)
        drawn = F.when(half > 0, multivariate(
            F.col("counts"), need, F.lit(seed), F.col("parts")[0].part, F.size("parts")))
        tree = tree.withColumn("drawn", drawn).select(F.explode(
            F.when(half > 0, F.array(
                F.struct(left.alias("parts"), F.col("drawn").alias("counts")),
                F.struct(F.slice("parts", half + 1, F.size("parts")).alias("parts"),
                         F.zip_with("counts", "drawn", lambda a, b: a - b).alias("counts"))))
            .otherwise(F.array(F.struct("parts", "counts")))).alias("node")).select("node.*")
    return tree.select(F.col("parts")[0].part.alias("part"), "counts")


def running_ends(counts: Column) -> Column:
    """Running sums of an array of counts."""
    return F.aggregate(counts, F.array().cast("array<bigint>"), lambda a, c: F.concat(
        a, F.array(F.coalesce(F.get(a, F.size(a) - 1), F.lit(0).cast("long")) + c)))
