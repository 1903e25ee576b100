"""Readers for source tables stored in a directory or a catalog database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedwright.sources.schemas import SCHEMAS, get_schema_ddl

CATALOG_PREFIX = "catalog:"


class Sources:
    """Reader for the source tables at a location.

    In a directory, each table is a file or (partitioned) directory named ``<table>.parquet``.
    ``catalog:<database>`` refers to a database in the session's catalog, whose tables may have any format.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.in_catalog = self.location.startswith(CATALOG_PREFIX)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if not self.in_catalog:
            return self.spark.read.schema(get_schema_ddl(name)).parquet(self.path(name))
        cast_exprs = [
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in SCHEMAS[name].items()
        ]
        return self.spark.table(
            f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
        ).selectExpr(*cast_exprs)

    def customers(self) -> DataFrame:
        """Read the customer change history. A customer can have multiple rows."""
        return self.table("cdm_customer")

    def pet_links(self) -> DataFrame:
        """Read the change history of customer-pet links."""
        return self.table("cdm_customer_pet")

    def pets(self) -> DataFrame:
        """Read pets, one row per registration. The same pet can be registered more than once."""
        return self.table("cdm_pet")

    def members(self) -> DataFrame:
        """Read the loyalty membership change history, including accounts and rankings."""
        return self.table("loyalty_member")

    def appointments(self) -> DataFrame:
        """Read the change history of grooming appointments."""
        return self.table("svcs_appointment")

    def work_orders(self) -> DataFrame:
        """Read work orders, one row per pet and visit."""
        return self.table("svcs_work_order")

    def orders(self) -> DataFrame:
        """Read grooming orders, one row per order."""
        return self.table("svcs_order")

    def order_items(self) -> DataFrame:
        """Read work order line items. The same service can be entered more than once."""
        return self.table("svcs_order_item")

    def records(self, record_type: str, join_key: str, *columns: str) -> DataFrame:
        """Read service lookup records of one type, aliasing ``record_id`` to ``join_key``."""
        lookup_df = self.table("svcs_lookup").filter(col("record_type") == record_type)
        return lookup_df.selectExpr(f"record_id AS {join_key}", *columns)

    def sales(self) -> DataFrame:
        """Read the change history of POS line items."""
        return self.table("sales_trans_sku")

    def erasure_requests(self) -> DataFrame:
        """Read data erasure requests. A customer can have multiple requests."""
        return self.table("erasure_request")

    def skus(self) -> DataFrame:
        """Read the SKU master, one row per product. Products can share a SKU number."""
        return self.table("sku_master")

    def sites(self) -> DataFrame:
        """Read the site master, one row per store."""
        return self.table("site_master")
