"""User-written rule sets: rewrite, check and log rules for one kind of change
on any table, in place of row triggers.

A :class:`RuleSet` bundles what a BEFORE/AFTER trigger pair does, as Spark
columns: assignments that rewrite the proposed row, parent lookups, ordered
refusal rules, and the audit events to log for each outcome.
:func:`apply_rule_set` runs it over a whole batch of changes with one join
per lookup and no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.operators import audit as A
from ordergate.operators import changes as C
from ordergate.operators import lookups
from ordergate.operators import rules as R


@dataclass(frozen=True)
class Lookup:
    """Attach ``columns`` of the ``dim`` row whose ``dim_key`` equals the
    change's ``on`` column, with a ``found`` flag."""

    dim: DataFrame
    on: str
    dim_key: str
    columns: dict[str, str]
    found: str
    broadcast: bool | None = False


@dataclass(frozen=True)
class RuleSet:
    """Rules attached to ``op`` (``insert``, ``update`` or ``delete``) on a
    table keyed by ``keys``.

    * ``rewrite``: assignments applied to each proposed row before checks.
    * ``new_keys``: for inserts, set aside rows whose key is NULL, repeated in
      the batch or already stored.
    * ``stored_rows``: for deletes, fire only for rows that the table holds, and
      judge and log the stored row in place of what the change says about it.
    * ``lookups``: parent rows to attach.
    * ``rules``: refusal rules; the first TRUE one names the reason.
    * ``quarantine``: reasons whose changes are neither applied nor logged.
    * ``events``: reason -> list of audit event types logged for it.
    * ``audit``: columns for the audit row (``change_id``, ``order_id``,
      ``product_id``, ``ordered_at``), defaulting to the change's own.
    * ``messages``: audit event type -> message text; ``{o}`` and ``{p}`` stand
      for the order and product id.
    * ``on_reject``: ``block`` or ``log_only``.
    * ``old_key``: for updates, the change column naming the stored row.
    """

    op: str
    keys: list[str]
    rewrite: dict[str, Column] = field(default_factory=dict)
    new_keys: bool = False
    stored_rows: bool = False
    lookups: list[Lookup] = field(default_factory=list)
    rules: list[R.Rule] = field(default_factory=list)
    quarantine: tuple[str, ...] = R.MISSING_REASONS
    events: dict[str, list[str]] = field(default_factory=dict)
    audit: dict[str, Column] = field(default_factory=dict)
    messages: dict[str, str] | None = None
    on_reject: str = "block"
    old_key: str = "target_id"


@dataclass
class RuleSetResult:
    """What one rule set decided for a batch; ``refused`` are rows set aside for
    their key, with the causes."""

    table: DataFrame
    decisions: DataFrame
    audit: DataFrame
    refused: DataFrame | None = None


def decide(table: DataFrame, changes: DataFrame, rs: RuleSet) -> tuple[DataFrame, DataFrame | None]:
    """(a decision for each change that the rule set fires for, refused rows)."""
    proposed, refused = C.set_columns(changes, rs.rewrite) if rs.rewrite else changes, None
    if rs.new_keys:
        proposed, refused = C.split_new_keys(proposed, rs.keys[0], table)
    if rs.stored_rows:
        key, values = rs.keys[0], [column for column in table.columns if column not in rs.keys]
        own = proposed.drop(*values)
        stored = lookups.lookup(own, table, on=key, dim_key=key, columns={c: c for c in values}, found="stored", broadcast=False)
        proposed = stored.where("stored").drop("stored")
    for lk in rs.lookups:
        proposed = lookups.lookup(
            proposed, lk.dim, on=lk.on, dim_key=lk.dim_key, columns=lk.columns, found=lk.found, broadcast=lk.broadcast
        )
    return R.classify(proposed, rs.rules), refused


def _logged(decisions: DataFrame, rs: RuleSet) -> DataFrame:
    return decisions.where(~F.col("reason").isin(*rs.quarantine)) if rs.quarantine else decisions


def apply_decisions(table: DataFrame, decisions: DataFrame, rs: RuleSet) -> DataFrame:
    """The table after the changes that a rule set let through."""
    applied = decisions.where(F.col("accepted")) if rs.on_reject == "block" else _logged(decisions, rs)
    if rs.op == "insert":
        return C.apply_inserts(table, applied)
    if rs.op == "delete":
        return C.apply_deletes(table, applied, rs.keys)
    last = C.last_per_key(applied.select("change_id", rs.old_key, *table.columns), rs.old_key, "change_id")
    return C.apply_updates(table, last, rs.keys[0], rs.old_key)


def audit_decisions(decisions: DataFrame, rs: RuleSet, logged_at: Column) -> DataFrame:
    """One audit row for each event that a rule set logs."""
    if not rs.events:
        return A.empty_audit(decisions.sparkSession)
    events = [F.when(F.col("reason") == reason, F.array(*map(F.lit, types))) for reason, types in rs.events.items()]
    exploded = _logged(decisions, rs).withColumn("__event", F.explode(F.coalesce(*events, F.array().cast("array<string>"))))
    return A.to_audit(exploded, F.col("__event"), logged_at, messages=rs.messages, **rs.audit)


def apply_rule_set(table: DataFrame, changes: DataFrame, rs: RuleSet, logged_at: Column) -> RuleSetResult:
    """Rewrite, look up, decide, apply and log one batch of changes."""
    if rs.op not in ("insert", "update", "delete"):
        raise ValueError(f"op must be insert, update or delete, got {rs.op!r}")
    decisions, refused = decide(table, changes, rs)
    return RuleSetResult(apply_decisions(table, decisions, rs), decisions, audit_decisions(decisions, rs, logged_at), refused)
