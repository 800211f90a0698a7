"""Groups of things that are linked, directly or through others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.storage import stage_table


def _to_least(pairs: DataFrame) -> DataFrame:
    """Link both ends of each pair (``a``, ``b``) to the least neighbour of ``a``, or to ``a`` if that is less."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return pairs.join(least, "a")


def linked_groups(links: DataFrame) -> DataFrame:
    """Group the ids that ``links`` (``a``, ``b``) join; returns one row (``id``, ``group_id``) per linked id.

    ``group_id`` is the smallest id of the group. Two steps alternate until nothing changes: every id links its larger
    neighbours to its smallest one, then its smaller neighbours. So a chain of n links takes about log n passes, not n.
    An id with very many links is summed before the shuffle and meets a single row in the join. Links of an id to itself
    and repeated links change nothing; ids without a link to another are left out.
    """
    stars, before = stage_table(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("group_id")).union(
                stars.select("b", "b").distinct())
        both = stars.union(stars.select("b", "a"))
        larger = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _to_least(larger)
        stars = stage_table(smaller.select("a", F.col("least").alias("b")).union(
            smaller.where("b != least").select("b", "least")).distinct(), "links")
        before = now
