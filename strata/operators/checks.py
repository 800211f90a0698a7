"""Generic data-quality checks. Each returns the violating rows (or counts) as a DataFrame.

Every check is a filter, a grouped count (combined map-side) or an anti join against a key set,
so checks scale with the data and never collect rows to the driver.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans.storage import join_on_key, stage_table


def duplicate_keys(df: DataFrame, key: str, out: str = "row_count", null_group: bool = True) -> DataFrame:
    """Key values with more than one row; with ``null_group`` the NULL key is reported at any size."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    cond = F.col(out) > 1
    if null_group:
        cond = cond | F.col(key).isNull()
    return counts.where(cond).orderBy(F.col(key).asc_nulls_first())


def blank_padded(col: str):
    """True when the value has spaces at either end (NULL is not a violation)."""
    c = F.col(col)
    return c.isNotNull() & (c != F.trim(c))


def count_per_column(tables: Sequence[tuple[str, DataFrame, Sequence[str]]], violates,
                     keep_zero: bool = True) -> DataFrame:
    """One row per (table_name, column_name) with the number of rows where ``violates(col)`` holds.
    Each table is scanned once (one conditional count per column)."""
    parts = []
    for table, df, cols in tables:
        agg = df.agg(*[F.count(F.when(violates(c), 1)).alias(c) for c in cols])
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"`{c}`").cast("bigint").alias("violations")) for c in cols]))))
    out = reduce(DataFrame.unionByName, parts)
    if not keep_zero:
        out = out.where(F.col("violations") > 0)
    return out.orderBy("table_name", "column_name")


def domain_profile(layer: str, table: str, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values per column with row counts; the columns are unpivoted first, so the table is
    scanned once and grouped once."""
    melted = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])))
    return (melted.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                    "column_name", "value", "row_count"))


def unknown_keys(df: DataFrame, col: str, ref: DataFrame, ref_col: str) -> DataFrame:
    """The distinct values of ``col`` that equal no ``ref_col`` of ``ref``, as ``_unknown`` (NULL is left out).

    They are few in most tables and stored, so that Spark knows their size: the rows of ``df`` are then shuffled only
    if there are too many unknown keys for a broadcast."""
    keys = df.select(F.col(col).alias("_unknown")).where(F.col("_unknown").isNotNull()).distinct()
    known = ref.select(F.col(ref_col).cast(df.schema[col].dataType).alias("_unknown"))
    return stage_table(keys.join(known, "_unknown", "left_anti"), "unknown_keys")


def missing_reference(df: DataFrame, col: str, ref: DataFrame, ref_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals no ``ref_col`` of ``ref`` (NULL matches nothing)."""
    return mark_unknown(df, col, ref, ref_col, "_missing").where("_missing").drop("_missing")


def invalid_int_dates(df: DataFrame, id_cols: Sequence[str], date_cols: Sequence[str],
                      low: int, high: int) -> DataFrame:
    """One row per (row, date column) whose integer date is <= 0, not 8 digits or out of bounds."""
    melted = df.select(*id_cols, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in date_cols])))
    return melted.where(invalid_int_date("value", low, high))


def invalid_int_date(col: str, low: int, high: int) -> Column:
    v = F.col(col)
    return v.isNotNull() & ((v <= 0) | (F.length(v.cast("string")) != 8) | (v < low) | (v > high))


def out_of_order(pairs: Sequence[tuple[str, str]]) -> Column:
    """True where any (earlier, later) pair is reversed; comparisons with NULL are not violations."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(a) > F.col(b), F.lit(False)) for a, b in pairs])


def unbalanced_measures(total: str, qty: str, price: str) -> Column:
    """True where a measure is missing or non-positive, or total != quantity * price."""
    s, q, p = F.col(total), F.col(qty), F.col(price)
    return (s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
            | (s != q.cast("bigint") * p.cast("bigint")))


def mark_unknown(df: DataFrame, col: str, ref: DataFrame, ref_col: str, name: str) -> DataFrame:
    """``df`` with ``name``: whether ``col`` equals no ``ref_col`` of ``ref`` (true where it is NULL)."""
    marked = join_on_key(df, unknown_keys(df, col, ref, ref_col), col, "_unknown", "left")
    return marked.withColumn(name, F.col(col).isNull() | F.col("_unknown").isNotNull()).drop("_unknown")


def broken_rules(df: DataFrame, rules: Sequence[tuple[str, Column, Sequence]]) -> DataFrame:
    """Each row once for every (rule, condition, columns) whose condition it meets, in one pass: the rule's name, and
    the columns as JSON text."""
    hits = [F.when(broken, F.struct(F.lit(rule).alias("rule"), F.to_json(F.struct(*columns)).alias("row")))
            for rule, broken, columns in rules]
    return df.select(F.explode(F.array_compact(F.array(*hits))).alias("hit")).select("hit.*")


def orphans(fact: DataFrame, key: str, dim: DataFrame) -> DataFrame:
    """Fact rows whose key is NULL or missing from the dimension."""
    return missing_reference(fact, key, dim, key)


def fan_out(df: DataFrame, key: str, out: str = "row_count") -> DataFrame:
    """Key values present in more than one row (NULL keys excluded)."""
    return duplicate_keys(df.where(F.col(key).isNotNull()), key, out, null_group=False)
