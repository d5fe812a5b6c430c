"""Every query by name, for running one from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordergate.plans import batches, decisions, history, jobs, rebase, replays, reports, rules
from ordergate.streaming import feeds

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "stamp_new_orders": jobs.stamp_new_orders,
    "log_created_lines": jobs.log_created_lines,
    "guard_line_inserts": decisions.guard_line_inserts,
    "guard_line_deletes": decisions.guard_line_deletes,
    "guard_line_deletes_strict": decisions.guard_line_deletes_strict,
    "guard_order_updates": decisions.guard_order_updates,
    "guard_order_updates_strict": decisions.guard_order_updates_strict,
    "rebase_order_dates": rebase.rebase_order_dates,
    "rebase_sale_windows": rebase.rebase_sale_windows,
    "rebase_report": rebase.rebase_report,
    "rebase_dataset_dates": rebase.rebase_dataset_dates,
    "ingest_new_orders": jobs.ingest_new_orders,
    "insert_order_lines": jobs.insert_order_lines,
    "insert_order_lines_log_only": jobs.insert_order_lines_log_only,
    "delete_order_lines": jobs.delete_order_lines,
    "delete_order_lines_strict": jobs.delete_order_lines_strict,
    "delete_order_lines_log_only": jobs.delete_order_lines_log_only,
    "update_orders": jobs.update_orders,
    "update_orders_strict": jobs.update_orders_strict,
    "update_orders_log_only": jobs.update_orders_log_only,
    "apply_change_batch": jobs.apply_change_batch,
    "lines_after_inserts": jobs.lines_after_inserts,
    "lines_after_deletes": jobs.lines_after_deletes,
    "orders_after_updates": jobs.orders_after_updates,
    "new_order_key_violations": reports.new_order_key_violations,
    "line_key_violations": reports.line_key_violations,
    "audit_order_key_collisions": reports.audit_order_key_collisions,
    "audit_retry_duplicates": reports.audit_retry_duplicates,
    "conform_audit": reports.conform_audit,
    "audit_after_append": jobs.audit_after_append,
    "order_update_diffs": decisions.order_update_diffs,
    "enriched_line_changes": decisions.enriched_line_changes,
    "orphan_references": reports.orphan_references,
    "redelivered_changes": reports.redelivered_changes,
    "replay_order_patches": replays.replay_order_patches,
    "replay_order_patches_strict": replays.replay_order_patches_strict,
    "orders_after_patch_replay": replays.orders_after_patch_replay,
    "replay_order_changes": replays.replay_order_changes,
    "late_order_patches": replays.late_order_patches,
    "replay_shop_changes": history.replay_shop_changes,
    "order_version_history": history.order_version_history,
    "monthly_change_batches": batches.monthly_change_batches,
    "retry_quarantined_changes": batches.retry_quarantined_changes,
    "net_batch_changes": batches.net_batch_changes,
    "custom_rule_set": rules.custom_rule_set,
    "custom_rule_set_audit": rules.custom_rule_set_audit,
    "expired_product_lines": decisions.expired_product_lines,
    "removable_lines": decisions.removable_lines,
    "audit_outcome_summary": reports.audit_outcome_summary,
    "rejection_rate_by_product": decisions.rejection_rate_by_product,
    "order_audit_timeline": reports.order_audit_timeline,
    "decision_summary": decisions.decision_summary,
    "stream_new_orders": feeds.stream_new_orders,
    "stream_line_inserts": feeds.stream_line_inserts,
    "stream_line_deletes": feeds.stream_line_deletes,
    "stream_order_updates": feeds.stream_order_updates,
    "stream_order_updates_audit": feeds.stream_order_updates_audit,
    "stream_order_patches": feeds.stream_order_patches,
    "stream_audit_sink": feeds.stream_audit_sink,
    "stream_decision_counts": feeds.stream_decision_counts,
    "order_lifecycle_violations": reports.order_lifecycle_violations,
    "sale_window_violations": reports.sale_window_violations,
    "order_total_mismatches": reports.order_total_mismatches,
}
