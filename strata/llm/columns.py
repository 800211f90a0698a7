"""Column helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but blanks and the ASCII line, tab and page controls.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``table`` has it."""
    taken = {c.lower() for c in table.columns}
    while name in taken:
        name += "_"
    return name


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def uniform(*key: Column) -> Column:
    """A number in [0, 1) that depends only on ``key``, so that a rerun task draws it again."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) * F.lit(2.0 ** -53)


def interval_of(ends: Column, at: Column, n: int) -> Column:
    """Index of the first of ``n`` ascending ``ends`` that lies above ``at``, by binary search."""
    steps = F.array(*[F.lit(1 << k) for k in range(n.bit_length() - 1, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        (low + step <= n) & (F.get(ends, low + step - 1) <= at), low + step).otherwise(low))
