"""Reading the shop tables with fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordergate import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a fixed schema (no inference, prunable)."""
    return spark.read.schema(schema).parquet(path)


@dataclass
class ShopTables:
    """Lazily read handles on the shop's stored tables and change feeds.

    ``data_dir`` holds one ``<name>.parquet`` per table.  Each property builds a
    fresh scan, so Catalyst prunes columns and pushes filters per query.
    """

    spark: SparkSession
    data_dir: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, table_path(self.data_dir, name), schemas.TABLE_SCHEMAS[name])

    def with_table(self, name: str, df: DataFrame) -> "ShopTables":
        """A copy whose ``name`` table is ``df`` (for chaining job steps)."""
        return ShopTables(self.spark, self.data_dir, {**self.overrides, name: df})

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def order_inserts(self) -> DataFrame:
        return self.table("order_inserts")

    @property
    def line_changes(self) -> DataFrame:
        return self.table("line_changes")

    @property
    def order_changes(self) -> DataFrame:
        return self.table("order_changes")

    @property
    def order_patches(self) -> DataFrame:
        return self.table("order_patches")

    @property
    def order_audit(self) -> DataFrame:
        return self.table("order_audit")
