"""Spark jobs for finance reconciliation and outbound workflow synchronisation.

The package decides which bank transactions, payments and refunds are ready
to be sent to an office-workflow system and why the rest are blocked, pools
payment claims into balanced batches and turns them into receipts, rebuilds
purchase-order installment plans, and produces the outbox, delivery-log and
status tables that go with them.
"""

from .config import DEFAULT_CONFIG, SyncConfig

__all__ = ["DEFAULT_CONFIG", "SyncConfig"]
