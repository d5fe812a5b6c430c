"""Set-based validation, application and auditing of changes to shop order data.

Batches or streams of proposed order inserts, line inserts and deletes, and
order updates are joined to the stored orders and products and judged by
ordered, declarative rules (sale windows, shipment locks, protected columns).
The results are a decision per change, the next table snapshots and an
append-only audit trail.  A date rebase moves a whole data set to the present.
"""

__version__ = "0.1.0"
