"""Recovery of sync statuses from the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.status import EXCLUDED, FAILED, SYNCED
from ..functions.text import has_text
from ..operators.bills import OK, workflow_outcome
from ..operators.outbox import collection_success
from ..sources.store import TableStore
from ..sources.tables import Tables
from .bank_sync import COLLECTION, current_table
from .bill_sync import WORKFLOW


def _delivered(log: DataFrame, channel: str, succeeded) -> DataFrame:
    """Status that the logged attempts of each key call for: 1 if any succeeded, else 2."""
    attempts = log.where(F.col("channel") == channel)
    status = F.when(F.max(succeeded), F.lit(SYNCED)).otherwise(F.lit(FAILED)).cast("int")
    return attempts.groupBy(F.col("bill_no").alias("_key")).agg(status.alias("new_status"))


def status_corrections(bank: DataFrame, pay_bill: DataFrame, log: DataFrame) -> DataFrame:
    """Bank lines and bills whose status does not tell what the log says was delivered.

    Returns kind (bank, payment or refund), id, old_status and new_status. Excluded rows
    stay excluded, and rows without an attempt keep their status. Repeated rows count once.
    """
    lines = bank.select(F.lit("bank").alias("kind"), F.col("txn_id").alias("id"), F.col("bill_no").alias("_key"), "sync_status")
    bills = pay_bill.where(has_text("process_id")).select(
        "kind", F.col("bill_id").alias("id"), F.col("process_id").alias("_key"), "sync_status"
    )
    found = lines.join(_delivered(log, COLLECTION, collection_success()), "_key").unionByName(
        bills.join(_delivered(log, WORKFLOW, workflow_outcome() == OK), "_key")
    )
    wrong = F.col("sync_status").isNull() | ~F.col("sync_status").isin(EXCLUDED) & (F.col("sync_status") != F.col("new_status"))
    return found.where(wrong).select("kind", "id", F.col("sync_status").alias("old_status"), "new_status").distinct()


def run_recover_sync_status(tables: Tables, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Bring statuses in line with the logged deliveries, so that nothing delivered is sent again.

    Reads the input log and what runs of this store have logged. The changed statuses are
    committed for bank lines and bills; a second run finds nothing to correct.
    """
    run_id = run_id or store.new_run_id()
    columns = ["channel", "bill_no", "response", "http_status"]
    log, own = tables.sync_log.select(*columns), store.read_log("sync_log")
    if own is not None:
        log = log.unionByName(own.select(*columns))
    bank, bills = current_table(tables, store, "bank_txn"), current_table(tables, store, "pay_bill")
    found = store.run_step(run_id, "corrections", lambda: status_corrections(bank, bills, log))
    if not store.step_done(run_id, "status"):
        status = F.col("new_status").alias("sync_status")
        lines = found.where("kind = 'bank'").select(F.col("id").alias("txn_id"), status, F.col("new_status").alias("legacy_status"))
        store.append_changes("bank_txn", lines)
        store.append_changes("pay_bill", found.where("kind <> 'bank'").select("kind", F.col("id").alias("bill_id"), status))
        store.mark(run_id, "status")
    return found
