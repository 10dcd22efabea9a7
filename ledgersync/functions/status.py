"""Status code sets and their labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# Document status codes and their Chinese labels: A draft, B in review,
# C approved, D re-review.
DOC_STATUS_LABELS = {"A": "暂存", "B": "审核中", "C": "已审核", "D": "重新审核"}

# Bank sync status codes and their labels: 0 pending, 1 synced, 2 failed,
# 3 excluded.
SYNC_STATUS_LABELS = {0: "未同步", 1: "已同步", 2: "同步失败", 3: "已排除"}

APPROVED = "C"
ENABLED = "A"

PENDING, SYNCED, FAILED, EXCLUDED = 0, 1, 2, 3


def _map(labels: dict) -> Column:
    items = []
    for k, v in labels.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def is_active(doc_status="doc_status", forbid_status="forbid_status") -> Column:
    """Approved and enabled, compared exactly (NULL is not active)."""
    return F.coalesce((col_(doc_status) == APPROVED) & (col_(forbid_status) == ENABLED), F.lit(False))


def doc_status_label(c="doc_status") -> Column:
    """Label of a document status; unknown codes pass through, NULL stays NULL."""
    c = col_(c)
    return F.coalesce(F.try_element_at(_map(DOC_STATUS_LABELS), c), c)


def sync_code(c="sync_status") -> Column:
    """Sync status with NULL read as pending."""
    return F.coalesce(col_(c), F.lit(PENDING))


def sync_status_label(c="sync_status") -> Column:
    """Label of a sync status; NULL reads as pending, unknown numbers as their text."""
    s = sync_code(c)
    return F.coalesce(F.try_element_at(_map(SYNC_STATUS_LABELS), s), s.cast("string"))


def is_synced(c="sync_status") -> Column:
    return (sync_code(c) == SYNCED).cast("int")


def legacy_code(status: Column) -> Column:
    """The legacy status column writes 'excluded' as 'failed'."""
    return F.when(status == EXCLUDED, F.lit(FAILED)).otherwise(status)
