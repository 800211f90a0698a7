"""Dense surrogate keys, positions and next values within groups, at any size and with hot groups.

``row_number()`` over a whole table moves every row into a single task, and over a group the whole
group. Here the table is sorted by ranges of the sort key and stored once, so a hot group spans many
partitions. A row's place in its partition is then known, and only one row per partition, or per group
and partition, is needed to carry numbers and values from one partition to the next.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.storage import stage_table

_PLACE_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition below them


def _in_ranges(df: DataFrame, cols: Sequence[str], buckets: int | None, descending: bool = False) -> DataFrame:
    """``df`` sorted by ``cols`` over all partitions and stored, with ``_id``, which ascends in that
    order, and ``_part``, the partition of the row."""
    sort = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in cols]
    ranged = df.repartitionByRange(buckets, *sort) if buckets else df.repartitionByRange(*sort)
    rows = ranged.sortWithinPartitions(*sort).withColumn("_id", F.monotonically_increasing_id())
    return stage_table(rows, "in_ranges").withColumn("_part", F.shiftright("_id", _PLACE_BITS))


def dense_key(df: DataFrame, order_cols: Sequence[str], name: str,
              buckets: int | None = None, descending: bool = False) -> DataFrame:
    """Add ``name`` = 1..N in the order of ``order_cols`` (ascending with NULLs first, or with
    ``descending`` the exact reverse: descending with NULLs last).

    The caller makes the order total (for example by listing every column) so the numbering is
    deterministic. ``buckets`` sets the number of ranges; by default Spark chooses it. The input is
    read twice (to sample its ranges, then to sort it), so callers cache an expensive one.
    """
    rows = _in_ranges(df, order_cols, buckets, descending)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage_table(rows.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")), "starts")
    place = F.col("_id").bitwiseAND((1 << _PLACE_BITS) - 1)
    return rows.join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + place + 1) \
        .select(*df.columns, name)


def position_within(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], name: str,
                    buckets: int | None = None, descending: bool = False) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group of non-NULL ``keys``, ordered by ``order_cols``
    (ascending, NULLs first; or with ``descending`` descending, NULLs last); rows with a NULL key
    are dropped.

    A row's position is its distance from the group's first row in the same partition, plus the
    group's rows in earlier partitions.
    """
    rows = _in_ranges(df.dropna(subset=list(keys)), [*keys, *order_cols], buckets, descending)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("_part", *keys).agg(F.min("_id").alias("_first"), F.count("*").alias("_n")) \
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    position = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return rows.join(runs, ["_part", *keys]).withColumn(name, position.cast("int")).select(*df.columns, name)


def next_within(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: str, name: str,
                buckets: int | None = None) -> DataFrame:
    """Add ``name`` = ``value`` of the next row within the group of ``keys`` in the order of
    ``order_cols`` (ascending, NULLs first), NULL for a group's last row: ``lead(value) OVER
    (PARTITION BY keys ORDER BY order_cols)``, NULL keys forming one group as in a window.

    Each partition looks ahead on its own; a group's last row there takes the group's first value in
    the next partition that holds it. Callers make the order total for a deterministic result.
    """
    rows = _in_ranges(df, [*keys, *order_cols], buckets)
    runs = rows.groupBy("_part", *keys).agg(F.max("_id").alias("_last"), F.min_by(value, "_id").alias("_head"))
    after = runs.select("_last", F.lead("_head").over(Window.partitionBy(*keys).orderBy("_part")).alias("_after"))
    ahead = F.lead(value).over(Window.partitionBy("_part", *keys).orderBy("_id"))
    return rows.withColumn(name, ahead).join(after, F.col("_id") == F.col("_last"), "left") \
        .withColumn(name, F.when(F.col("_last").isNull(), F.col(name)).otherwise(F.col("_after"))) \
        .select(*df.columns, name)
