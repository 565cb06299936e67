"""carebeam: healthcare-operations analytics on Spark.

Batch and streaming DataFrame jobs over patients, scheduling, billing,
claims, SLA work items, medical records, partner events and a row-level
change feed: daily marts, ledger reconciliation, role-scoped and masked
extracts, change history and audit, patient merging, slot allocation,
retention, event routing, data-quality scans and spatial joins.
"""

__version__ = "0.1.0"
