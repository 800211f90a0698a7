"""A warehouse built from a folder of raw tables: silver frames and materialised gold tables.

Gold is computed once per (session, folder, as_of) and reused by every query on it, so all queries
of a load see the same surrogate keys and none of them repeats the joins of the star schema.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.plans import analytics, gold, silver
from strata.plans.storage import stage_table
from strata.sources.raw import read_all_raw


class Warehouse:
    def __init__(self, spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of

    @classmethod
    def from_silver(cls, spark: SparkSession, silver_frames: dict[str, DataFrame],
                    as_of=DEFAULT_AS_OF) -> "Warehouse":
        """A warehouse whose silver layer is given (for example read back from stored tables)."""
        w = cls(spark, None, as_of)
        w.__dict__["silver"] = silver_frames
        return w

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        return read_all_raw(self.spark, self.data_dir)

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        return silver.build_silver(self.raw, self.as_of)

    @property
    def silver_customers(self) -> DataFrame:
        return self.silver["crm_cust_info"]

    @property
    def silver_products(self) -> DataFrame:
        return self.silver["crm_prd_info"]

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.silver_customers, self.silver["erp_cust_az12"],
                                  self.silver["erp_loc_a101"])

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.silver_products, self.silver["erp_px_cat_g1v2"])

    @property
    def keyed_sales(self) -> DataFrame:
        """The rows of the fact, computed wherever they are read."""
        return gold.fact_sales(self.silver["crm_sales_details"], self.dim_products, self.dim_customers)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return stage_table(self.keyed_sales.withColumn("order_year", F.year("order_date")), "fact_sales",
                           partition_by="order_year").drop("order_year")

    @cached_property
    def price_classes(self) -> DataFrame:
        """Current products classified by cost, kept for the class queries."""
        return stage_table(analytics.product_price_classes(self.dim_products), "price_classes")


_CACHE: dict[tuple, Warehouse] = {}


def warehouse(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> Warehouse:
    """The session's warehouse over ``data_dir``; built on first use, then shared."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), str(as_of))
    if key not in _CACHE:
        _CACHE[key] = Warehouse(spark, data_dir, as_of)
    return _CACHE[key]


def forget(spark: SparkSession | None = None) -> None:
    """Drop cached warehouses (after the raw tables changed)."""
    for key in list(_CACHE):
        if spark is None or key[0] == spark.sparkContext.applicationId:
            del _CACHE[key]
