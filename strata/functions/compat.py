"""Column expressions shared by the warehouse queries.

All helpers build JVM-side expressions (no Python UDFs), so they stay inside whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_diff(start, end) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end`` (2020-01-31 -> 2020-02-01 is 1)."""
    s, e = _col(start), _col(end)
    return ((F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))).cast("int")


def year_diff(start, end) -> Column:
    """Number of year boundaries crossed from ``start`` to ``end`` (calendar-year subtraction)."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def int_div(a, b) -> Column:
    """Integer division truncating toward zero; NULL when the divisor is 0 or NULL."""
    return F.call_function("div", _col(a).cast("bigint"), F.nullif(_col(b).cast("bigint"), F.lit(0)))


def int_avg(c) -> Column:
    """Average of the non-NULL values truncated toward zero (integer average), as an aggregate."""
    c = _col(c)
    return int_div(F.sum(c), F.count(c))


def full_name(first, last) -> Column:
    """'first last'; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def full_name_blanks(first, last) -> Column:
    """'first last' with a NULL part written as the empty string (the separator always stays)."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def norm_code(c) -> Column:
    """Code value with surrounding blanks removed and upper-cased, for case-insensitive decoding."""
    return F.upper(F.trim(_col(c)))


def yyyymmdd_to_date(c) -> Column:
    """Integer yyyymmdd to DATE; NULL for NULL, <= 0, not exactly 8 digits, or not a calendar date."""
    c = _col(c)
    text = c.cast("string")
    return F.when((c > 0) & (F.length(text) == 8), F.try_to_date(text, "yyyyMMdd"))


def percent_text(part, whole) -> Column:
    """100 * part / whole rounded half away from zero to 2 decimals, as text without trailing
    zeros, followed by '%' ('27.5%', '3.07%', '100%'). Computed in exact integer arithmetic
    (hundredths of a percent), so no floating-point rounding can move a value across a boundary."""
    a, b = _col(part).cast("decimal(30,0)"), _col(whole).cast("decimal(30,0)")
    negative = (a < 0) != (b < 0)
    hundredths = F.call_function(
        "div", F.abs(a) * 20000 + F.abs(b), F.nullif(F.abs(b) * 2, F.lit(0)))
    whole_part = F.call_function("div", hundredths, F.lit(100)).cast("string")
    frac = F.lpad((hundredths % 100).cast("string"), 2, "0")
    frac = F.regexp_replace(frac, "0+$", "")
    body = F.when(frac == "", whole_part).otherwise(F.concat(whole_part, F.lit("."), frac))
    sign = F.when(negative & (hundredths != 0), F.lit("-")).otherwise(F.lit(""))
    return F.when(hundredths.isNotNull(), F.concat(sign, body, F.lit("%")))
