"""Ordered refusal rules and the decision they give each change.

A rule set is a list of ``Rule(reason, when)``: the first rule whose
condition is TRUE names the reason; FALSE and NULL fall through, and a change
no rule refuses is ``ok``.  Rules are plain Spark columns, so a rule set runs
inside whole-stage codegen with no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"
SALE_ENDED = "sale_ended"
ALREADY_SHIPPED = "already_shipped"
STILL_ON_SALE = "still_on_sale"
PROTECTED_COLUMN = "protected_column"
MISSING_PRODUCT = "missing_product"
MISSING_ORDER = "missing_order"
LATE = "late"

# Reasons that mean the parent row is absent: such a change is set aside
# (quarantined) rather than applied or logged.
MISSING_REASONS = (MISSING_PRODUCT, MISSING_ORDER)


@dataclass(frozen=True)
class Rule:
    """Refuse a change with ``reason`` when ``when`` is TRUE."""

    reason: str
    when: Column


def reason_of(rules: list[Rule], ok: str = OK) -> Column:
    """The first rule that holds, else ``ok``."""
    if not rules:
        return F.lit(ok)
    expr = F.when(rules[0].when, F.lit(rules[0].reason))
    for rule in rules[1:]:
        expr = expr.when(rule.when, F.lit(rule.reason))
    return expr.otherwise(F.lit(ok))


def classify(df: DataFrame, rules: list[Rule], ok: str = OK) -> DataFrame:
    """Add ``reason`` and the non-null boolean ``accepted``."""
    return df.withColumn("reason", reason_of(rules, ok)).withColumn("accepted", F.col("reason") == F.lit(ok))


def fail_on_missing(decisions: DataFrame, on_missing: str = "quarantine") -> DataFrame:
    """With ``on_missing="error"`` a change whose product or order is missing
    fails the job; with ``"quarantine"`` it is only set aside."""
    if on_missing not in ("quarantine", "error"):
        raise ValueError(f"on_missing must be 'quarantine' or 'error', got {on_missing!r}")
    if on_missing == "quarantine":
        return decisions
    return require_none(decisions, F.col("reason").isin(*MISSING_REASONS), "a change refers to a missing product or order")


def split_decisions(decisions: DataFrame, on_reject: str = "block") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split decisions into (applied, logged, quarantined).

    ``applied`` are the changes to store: accepted ones, or with
    ``on_reject="log_only"`` every change with its parents present (refusals
    are logged but still applied).  ``logged`` are all changes that get an
    audit row; ``quarantined`` are changes whose parent is missing, which are
    neither applied nor logged.
    """
    if on_reject not in ("block", "log_only"):
        raise ValueError(f"on_reject must be 'block' or 'log_only', got {on_reject!r}")
    missing = F.col("reason").isin(*MISSING_REASONS)
    logged = decisions.where(~missing)
    applied = decisions.where(F.col("accepted")) if on_reject == "block" else logged
    return applied, logged, decisions.where(missing)


def require_none(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Fail the job if any row meets ``condition``.

    The check sits in a filter, so it is never pruned away like an unused
    column would be.
    """
    return df.where(F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True)))
