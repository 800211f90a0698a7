"""Version flags of CRM customer rows: each row's recency position among the rows of its id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import position_within
from strata.plans.storage import cache_for_reuse


def customer_version_flags(raw: DataFrame) -> DataFrame:
    """flag_last = 1, 2, ... per cst_id, latest cst_create_date first and NULL dates last.

    Ties on the date are broken by the remaining columns in descending order, which is exactly the
    row the silver cleanser keeps (the greatest (date, other columns) struct), so flag 1 marks it.
    An id holding a large share of the rows is spread over many tasks."""
    cols = raw.columns
    rows = cache_for_reuse(raw.where(F.col("cst_id").isNotNull()))
    order = ["cst_create_date", *[c for c in cols if c not in ("cst_id", "cst_create_date")]]
    ranked = position_within(rows, ["cst_id"], order, "flag_last", descending=True)
    return ranked.select(*cols, "flag_last")
