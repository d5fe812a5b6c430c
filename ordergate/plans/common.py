"""Pieces shared by the jobs: the batch clock, distinct feeds, output folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.operators.changes import distinct_changes
from ordergate.sources import store
from ordergate.sources.tables import ShopTables

# The clock the batch jobs decide changes by unless a caller passes another:
# the close of the change window the shop's batch covers.
DEFAULT_CLOCK = "2026-07-01 09:30:00"

AUDIT_KEY = ["event_type", "change_id"]


def tables(spark: SparkSession, data_dir: str) -> ShopTables:
    return ShopTables(spark, data_dir)


def clock_value(as_of: str | dt.datetime | None) -> str | dt.datetime:
    return DEFAULT_CLOCK if as_of is None else as_of


def line_feed(t: ShopTables, op: str) -> DataFrame:
    """Distinct line changes of one kind (``insert`` or ``delete``)."""
    return distinct_changes(t.line_changes.where(F.col("op") == op), ["change_id"])


def order_change_feed(t: ShopTables) -> DataFrame:
    return distinct_changes(t.order_changes, ["change_id"])


def patch_feed(t: ShopTables) -> DataFrame:
    return distinct_changes(t.order_patches, ["seq"])


def output_folder(spark: SparkSession, job: str, out_dir: str | None, **arguments) -> str:
    """Where a job writes: ``out_dir`` if given, else a new folder under the
    session's shared checkpoint folder.  A given folder can only be used again
    by the same job with the same ``arguments``."""
    if not out_dir:
        return store.job_folder(spark, job)
    out = out_dir.rstrip("/")
    store.claim_folder(spark, out, job, arguments)
    return out
