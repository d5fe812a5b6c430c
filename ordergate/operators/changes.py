"""Change feeds and applying accepted changes to a table snapshot.

A table is an immutable DataFrame; applying changes yields the next snapshot:

* inserts are a union,
* deletes are an anti join on the key,
* updates are an anti join on the old key followed by a union of the new
  images (not a ``coalesce`` per column, which would lose a set-to-NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.operators.lookups import fits_broadcast


def set_columns(df: DataFrame, assignments: dict) -> DataFrame:
    """Assign several columns at once, each keeping the column's current type
    (a NULL literal stays typed, so a union with the stored table still
    lines up)."""
    types = dict(df.dtypes)
    return df.withColumns(
        {name: (expr.cast(types[name]) if name in types else expr) for name, expr in assignments.items()}
    )


def select_by_key(df: DataFrame, key: str, value, columns: list[str]) -> DataFrame:
    """The rows whose ``key`` equals ``value``, projected to ``columns``; the
    filter reaches the Parquet scan as a pushed-down predicate."""
    return df.where(F.col(key) == F.lit(value)).select(*columns)


def conform_table(df: DataFrame, schema, max_lengths: dict[str, int] | None = None, required: list[str] | None = None):
    """Hold rows to a table's declared types and limits.

    Returns ``(conforming, violations)``: rows are cast to ``schema`` by
    name (``DataFrame.to``); a row breaks the table when a ``required``
    column is NULL or a text column is longer than its limit, counted in
    characters.  ``violations`` carries a ``problems`` array per row.
    """
    typed = df.to(schema)
    checks = []
    for c in required or []:
        checks.append(F.when(F.col(c).isNull(), F.lit(f"missing:{c}")))
    for c, limit in (max_lengths or {}).items():
        checks.append(F.when(F.char_length(c) > limit, F.lit(f"too_long:{c}")))
    if not checks:
        return typed, typed.limit(0).withColumn("problems", F.array().cast("array<string>"))
    flagged = typed.withColumn("problems", F.array_compact(F.array(*checks)))
    return (
        flagged.where(F.size("problems") == 0).drop("problems"),
        flagged.where(F.size("problems") > 0),
    )


def distinct_changes(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Count a redelivered change once.

    Rows sharing the change id are copies, so any one of them stands for the
    change.  ``dropDuplicates`` aggregates partially before its shuffle.
    """
    return feed.dropDuplicates(keys)


def apply_inserts(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Add rows to a table (columns matched by name)."""
    return table.unionByName(rows.select(*table.columns))


def _removed_keys(keys: DataFrame) -> DataFrame:
    """The keys a change removes from a table, broadcast when their count is
    proven small: the stored table is then filtered where it lies instead of
    being shuffled by key."""
    return F.broadcast(keys) if fits_broadcast(keys) else keys


def apply_deletes(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Remove every stored row whose key is among ``rows``' keys."""
    return table.join(_removed_keys(rows.select(*keys).dropDuplicates(keys)), on=keys, how="left_anti")


def apply_updates(table: DataFrame, images: DataFrame, key: str, old_key: str = "target_id") -> DataFrame:
    """Replace stored rows by their new images.

    ``images`` holds one new row per ``old_key`` with all of ``table``'s
    columns; the stored row whose ``key`` equals ``old_key`` is dropped and
    the image added with ``key`` kept at the old key.
    """
    replaced = table.join(
        _removed_keys(images.select(F.col(old_key).alias(key)).dropDuplicates([key])), on=key, how="left_anti"
    )
    new_rows = images.withColumn(key, F.col(old_key)).select(*table.columns)
    return replaced.unionByName(new_rows)


def last_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """The row with the greatest ``order_by`` per ``key``.

    Written as an aggregation of ``max(struct(order_by, row))`` so a hot key
    is reduced map-side instead of sorted in one task.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(F.col(order_by).alias("__order"), *[F.col(c) for c in others])
    best = df.groupBy(key).agg(F.max(packed).alias("__best"))
    return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in others])


def key_counts(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """Rows per key value, NULL grouped as one value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def check_primary_key(df: DataFrame, keys: list[str], existing: DataFrame | None = None) -> DataFrame:
    """Rows that would break a primary key on ``keys``.

    One row per key value and problem: ``null_key`` (some key column is NULL),
    ``repeated_key`` (held by two or more rows) and ``existing_key`` (already
    stored in ``existing``).  ``rows`` counts the rows of ``df`` with the key.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    parts = [
        counts.where(any_null).withColumn("problem", F.lit("null_key")),
        counts.where(~any_null & (F.col("rows") >= 2)).withColumn("problem", F.lit("repeated_key")),
    ]
    if existing is not None:
        stored = existing.select(*keys)
        if len(keys) == 1:
            # Only stored keys within the batch's key range can collide; the
            # bounds reach the Parquet scan.
            lo, hi = df.agg(F.min(keys[0]), F.max(keys[0])).first()
            stored = stored.where(F.col(keys[0]).between(F.lit(lo), F.lit(hi))) if lo is not None else stored.limit(0)
        batch_keys = counts.where(~any_null).select(*keys)
        present = F.broadcast(batch_keys) if fits_broadcast(batch_keys) else batch_keys
        stored = stored.join(present, on=keys, how="left_semi").dropDuplicates(keys)
        parts.append(counts.where(~any_null).join(stored, on=keys, how="left_semi").withColumn("problem", F.lit("existing_key")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select(*keys, "problem", "rows")


def split_new_keys(proposed: DataFrame, key: str, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose key is new to ``table``, refused rows with their ``causes``).

    A key that is NULL, repeated among the proposed rows or already stored is
    refused; all rows that share it are."""
    violations = check_primary_key(proposed.select(key), [key], table)
    bad_keys = violations.where(F.col(key).isNotNull()).select(key).dropDuplicates()
    taken = proposed.where(F.col(key).isNotNull()).join(bad_keys, on=key, how="left_anti").select(*proposed.columns)
    causes = violations.groupBy(key).agg(F.array_sort(F.collect_set("problem")).alias("causes"))
    refused = proposed.join(causes, on=proposed[key].eqNullSafe(causes[key]), how="inner").drop(causes[key])
    return taken, refused


def repeated_ids(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """Id values held by two or more rows, with their row count."""
    return key_counts(df.where(F.col(key).isNotNull()), key, name).where(F.col(name) >= 2)
