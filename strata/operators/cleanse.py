"""Generic cleansing operators. Each takes and returns a DataFrame and only declares the plan."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.compat import int_div, norm_code, yyyymmdd_to_date
from strata.operators.keys import next_within


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``order_col`` (NULL loses to any value).

    Implemented as a grouped max over a struct (order column first, then every other column as a
    deterministic tie-break), so Spark combines map-side before the shuffle: a key holding a large
    share of the rows is reduced to one row per input partition before it is exchanged.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    latest = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_latest")
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    kept = df.where(present).groupBy(*keys).agg(latest)
    return kept.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}") for c in df.columns])


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove blanks at both ends of the given text columns; NULL stays NULL."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def decoded(col: str, mapping: Mapping[str, str], default: str = "n/a"):
    """Label of a code; codes are compared trimmed and upper-cased, anything unknown -> default."""
    key = norm_code(col)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(key == code.upper(), label) if expr is None
                else expr.when(key == code.upper(), label))
    return F.lit(default) if expr is None else expr.otherwise(default)


def decode_column(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = "n/a",
                  out: str | None = None) -> DataFrame:
    """Replace a code by its label (see :func:`decoded`)."""
    return df.withColumn(out or col, decoded(col, mapping, default))


def split_key(df: DataFrame, col: str, prefix_len: int, prefix_col: str,
              rest_from: int, sep_from: str = "-", sep_to: str = "_") -> DataFrame:
    """Split a compound key: ``prefix_col`` = first ``prefix_len`` characters with the separator
    replaced, ``col`` = the key from character ``rest_from`` on."""
    return df.withColumns({
        prefix_col: F.replace(F.substring(F.col(col), 1, prefix_len), F.lit(sep_from), F.lit(sep_to)),
        col: F.substring(F.col(col), rest_from, 2**31 - 1),
    })


def fill_null(df: DataFrame, col: str, value) -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))


def rebuild_interval(df: DataFrame, keys: Sequence[str], start_col: str, end_col: str,
                     tie_cols: Sequence[str] = ()) -> DataFrame:
    """End of each version = next version's start minus one day within ``keys``; NULL for the last.

    Versions with the same start are ordered by ``tie_cols`` so a recomputation gives the same
    result. The next start comes from :func:`strata.operators.keys.next_within`, which spreads a key
    holding a large share of the rows over many tasks.
    """
    order = [start_col, *tie_cols]
    nxt = next_within(df, keys, order, start_col, "_next_start")
    return nxt.withColumn(end_col, F.date_sub(F.col("_next_start"), 1)).drop("_next_start")


def int_to_date(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: yyyymmdd_to_date(c) for c in cols})


def repaired_sales(sales, qty, price):
    """Sales amount recomputed as quantity * |price| when missing, non-positive or inconsistent; NULL if
    the recomputed amount is out of the int range."""
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    expected = q.cast("bigint") * F.abs(p.cast("bigint"))
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s).try_cast("int")


def repaired_price(sales, qty, price):
    """Price derived as sales / quantity (truncated) when missing or negative; uses the source sales."""
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    return F.when(p.isNull() | (p < 0), int_div(s, q)).otherwise(p).cast("int")


def repair_measures(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    """Repair sales and price together; both rules read the delivered values."""
    return df.withColumns({sales: repaired_sales(sales, qty, price),
                           price: repaired_price(sales, qty, price)})


def strip_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Drop a leading ``prefix`` matched in any letter case."""
    c = F.col(col)
    return df.withColumn(col, F.when(F.upper(F.substring(c, 1, len(prefix))) == prefix.upper(),
                                     F.substring(c, len(prefix) + 1, 2**31 - 1)).otherwise(c))


def null_after(df: DataFrame, col: str, as_of) -> DataFrame:
    """NULL out values later than ``as_of`` (for example birth dates in the future)."""
    return df.withColumn(col, F.when(F.col(col) > F.lit(as_of).cast("date"), None)
                         .otherwise(F.col(col)))


def remove_chars(df: DataFrame, col: str, chars: str) -> DataFrame:
    """Delete every occurrence of each character in ``chars``."""
    return df.withColumn(col, F.translate(F.col(col), chars, ""))
