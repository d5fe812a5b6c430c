"""Looking up what was known at a point in a history.

A key's history can be long, so no step gathers it whole: rows and versions
meet chunk by chunk of time, and only the last version of each chunk is carried
on to later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, versions: DataFrame, key: str, order: list[str], chunk: str, name: str) -> DataFrame:
    """Attach to each row, as the struct ``name``, the latest version of its
    ``key`` that comes before it; NULL if there is none.

    Both sides have the columns ``key``, ``order`` (what sorts them, time first)
    and ``chunk``, which must rise with ``order``.  A version that sorts equal to
    a row is not yet known to it.  The struct holds the versions' other columns.
    """
    values = F.struct(*[column for column in versions.columns if column not in (key, chunk, *order)])
    known = versions.select(key, chunk, *order, values.alias("__version"))
    both = rows.unionByName(known, allowMissingColumns=True)
    is_version = F.col("__version").isNotNull()
    earlier = Window.partitionBy(key, chunk).orderBy(*order, is_version).rowsBetween(Window.unboundedPreceding, -1)
    within = both.withColumn("__within", F.last("__version", ignorenulls=True).over(earlier)).where(~is_version)

    last = F.max(F.when(is_version, F.struct(*order, "__version")))["__version"]
    chunks = both.groupBy(key, chunk).agg(last.alias("__last"))
    earlier_chunks = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(key, chunk, F.last("__last", ignorenulls=True).over(earlier_chunks).alias("__carried"))
    found = within.join(carried.where(F.col("__carried").isNotNull()), [key, chunk], "left")
    return found.select(*rows.columns, F.coalesce("__within", "__carried").alias(name))


def numbered(rows: DataFrame, key: str, order: str, time: str, chunk_width: int) -> DataFrame:
    """Number each key's rows from 1 in the order of an integer id, as ``number``,
    and attach the ``time`` of the row after it as ``until``."""
    chunked = rows.withColumn("__chunk", F.floor(F.col(order) / chunk_width))
    chunks = chunked.groupBy(key, "__chunk").agg(F.count("*").alias("__rows"), F.min_by(time, order).alias("__first"))
    in_order = Window.partitionBy(key).orderBy("__chunk")
    before = F.sum("__rows").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select(
        key, "__chunk", "__rows", F.coalesce(before, F.lit(0)).alias("__before"), F.lead("__first").over(in_order).alias("__next")
    )
    within = Window.partitionBy(key, "__chunk").orderBy(order)
    placed = chunked.withColumns({"__at": F.row_number().over(within), "__until": F.lead(time).over(within)})
    until = F.when(F.col("__at") == F.col("__rows"), F.col("__next")).otherwise(F.col("__until"))
    number = (F.col("__before") + F.col("__at")).cast("long")
    return placed.join(chunks, [key, "__chunk"]).select(*rows.columns, number.alias("number"), until.alias("until"))
