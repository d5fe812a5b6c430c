"""Date rebase: move the stored orders and sale windows to the present.

The shift is computed once from the stored orders (before any change); the
orders move by it and the sale windows by it plus 410 days (start) and 500
days (end).  Change guards do not run on this rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate import schemas
from ordergate.functions.timefns import clock, interval_seconds, interval_text, start_of_day
from ordergate.operators import rebase as RB
from ordergate.operators.lookups import attach_scalar
from ordergate.operators.rules import require_none
from ordergate.plans.common import clock_value, output_folder, tables
from ordergate.sources import store


def rebase_order_dates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Stored orders with their three dates shifted so the newest order
    falls on midnight of the clock day."""
    t = tables(spark, data_dir)
    shift = RB.compute_shift(t.shop_orders, clock_value(as_of))
    return RB.rebase_order_dates(t.shop_orders, shift)


def rebase_sale_windows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Products with sale windows moved by the order shift plus the offsets."""
    t = tables(spark, data_dir)
    shift = RB.compute_shift(t.shop_orders, clock_value(as_of))
    return RB.rebase_sale_windows(t.products, shift)


def shift_report(orders: DataFrame, as_of) -> DataFrame:
    """One row with the shift in seconds and the console message, computed
    by a single global aggregate; fails when no order has a date."""
    newest = orders.agg(F.max("ordered_at").alias("newest"))
    checked = require_none(newest, F.col("newest").isNull(), "no order has an ordered_at; the date shift is undefined")
    seconds = interval_seconds(start_of_day(clock(as_of)) - F.col("newest"))
    return checked.select(seconds.alias("delta_seconds")).select(
        "delta_seconds",
        F.concat(F.lit("Avançou "), interval_text(F.col("delta_seconds")), F.lit(" dias.")).alias("message"),
    )


def rebase_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The shift a rebase applies: seconds and the console message."""
    return shift_report(tables(spark, data_dir).shop_orders, clock_value(as_of))


def rebase_dataset_dates(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Shift orders and sale windows with one shift, write both tables, and
    report the shift with the number of rows rewritten.

    The shift is computed (and a missing order date raises) before anything
    is written.
    """
    t = tables(spark, data_dir)
    shift = RB.compute_shift(t.shop_orders, clock_value(as_of))
    out = output_folder(spark, "rebase_dataset_dates", out_dir, data_dir=data_dir, as_of=as_of)
    orders = store.write_table(RB.rebase_order_dates(t.shop_orders, shift), f"{out}/shop_orders", schemas.SHOP_ORDERS)
    products = store.write_table(RB.rebase_sale_windows(t.products, shift), f"{out}/products", schemas.PRODUCTS)
    counted = attach_scalar(
        orders.agg(F.count(F.lit(1)).alias("orders_shifted")),
        products.select(F.count(F.lit(1))).scalar(),
        "products_shifted",
    )
    return counted.select(
        F.lit(shift.seconds).cast("decimal(18,6)").alias("delta_seconds"),
        F.lit(shift.message()).alias("message"),
        "orders_shifted",
        "products_shifted",
    )
