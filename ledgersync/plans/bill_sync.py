"""Scheduled and manual payment/refund sync runs: advance the bill's workflow, log, write status 1 or 2.

Statuses are committed as change sets of the bill table (only the called
bills), never as a rewrite of the whole table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SyncConfig
from ..functions.status import FAILED, SYNCED
from ..operators.bills import (
    MISSING_CODE,
    OK,
    BUSINESS_ERROR,
    manual_bill_actions,
    manual_pay_gate,
    queued_bills,
    scheduled_bill_actions,
    workflow_outcome,
    workflow_url,
)
from ..operators.outbox import sync_log_rows
from ..schemas import TABLES
from ..sources.store import TableStore
from ..sources.tables import Tables
from .bank_sync import append_log, current_table
from .delivery import Transport, deliver_outbox
from .journal import DeliveryJournal

WORKFLOW = "workflow"
#: Statuses of the bills that a scheduled run may call: pending or failed.
QUEUED = "sync_status IS NULL OR sync_status IN (0, 2)"

BILL_COLUMNS = [f.name for f in TABLES["pay_bill"].fields]


def bill_status_changes(outcomes: DataFrame) -> DataFrame:
    """New sync status per called bill: 1 when a call was ok, else 2."""
    best = outcomes.groupBy("kind", "bill_id").agg(F.max(F.col("outcome") == OK).alias("_ok"))
    return best.select(
        "kind", "bill_id", F.when(F.col("_ok"), F.lit(SYNCED)).otherwise(F.lit(FAILED)).cast("int").alias("sync_status")
    )


def workflow_attempts(requests: DataFrame, transport_factory, run_id: str, partitions: int | None) -> DataFrame:
    """Deliver (kind, bill_id, process_id, url) requests; add the outcome and the success the sender logs."""
    keyed = requests.withColumn("_key", F.concat_ws(":", "kind", F.col("bill_id").cast("string"))).withColumn(
        "request", F.col("url")
    )
    sent = deliver_outbox(keyed, transport_factory, key="_key", run_id=run_id, request="request", url="url",
                          partitions=partitions)
    outcome = workflow_outcome()
    return sent.withColumn("outcome", outcome).withColumn(
        "success", outcome.isin(MISSING_CODE, OK, BUSINESS_ERROR)
    ).drop("_key")


def settle_attempts(tables: Tables, store: TableStore, run_id: str, attempts: DataFrame, cfg: SyncConfig) -> None:
    """Write a run's calls to the delivery log and to the statuses of their bills."""
    log_rows = sync_log_rows(attempts.withColumn("bill_no", F.col("process_id")), WORKFLOW, cfg)
    append_log(tables, store, log_rows, run_id, order=["bill_no", "request"])
    if not store.step_done(run_id, "status"):
        store.append_changes("pay_bill", bill_status_changes(attempts.select("kind", "bill_id", "outcome")))
        store.mark(run_id, "status")


def workflow_journal(tables: Tables, store: TableStore, run_id: str, cfg: SyncConfig) -> DeliveryJournal:
    """The journal of workflow calls, with everything settled that earlier runs have called."""
    journal = DeliveryJournal(store, WORKFLOW)
    journal.close_others(run_id, lambda other, sent: settle_attempts(tables, store, other, sent, cfg))
    return journal


def run_scheduled_bill_sync(
    tables: Tables,
    store: TableStore,
    transport_factory: Callable[[], Transport],
    cfg: SyncConfig = DEFAULT_CONFIG,
    start=None,
    run_id: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One run over queued payments and refunds; returns the action taken per queued bill.

    Bills with a blank process id are skipped and keep their status, so the
    next run finds them again; failed bills (status 2) are queued again.
    """
    run_id = run_id or store.new_run_id()
    journal = workflow_journal(tables, store, run_id, cfg)
    bills = current_table(tables, store, "pay_bill", QUEUED)
    actions = store.run_step(run_id, "actions", lambda: scheduled_bill_actions(queued_bills(bills, start), cfg))
    sent = actions.where(F.col("action") == "send").select("kind", "bill_id", "process_id", "url")
    attempts = journal.deliver(
        run_id, sent, "bill_id", lambda part: workflow_attempts(part, transport_factory, run_id, partitions)
    )
    settle_attempts(tables, store, run_id, attempts, cfg)
    journal.close(run_id)
    return actions


def run_manual_bill_sync(
    tables: Tables,
    store: TableStore,
    selection: DataFrame,
    transport_factory: Callable[[], Transport],
    cfg: SyncConfig = DEFAULT_CONFIG,
    run_id: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Manual sync of selected (kind, bill_id): a reason per rejected bill; accepted bills are called once."""
    run_id = run_id or store.new_run_id()
    journal = workflow_journal(tables, store, run_id, cfg)
    bills = current_table(tables, store, "pay_bill")
    gate = store.run_step(run_id, "gate", lambda: manual_pay_gate(bills, selection, cfg))
    sent = gate.where(F.col("reject_reason") == "").select("kind", "bill_id", "process_id", workflow_url(cfg).alias("url"))
    attempts = journal.deliver(
        run_id, sent, "bill_id", lambda part: workflow_attempts(part, transport_factory, run_id, partitions)
    )
    settle_attempts(tables, store, run_id, attempts, cfg)
    journal.close(run_id)
    return manual_bill_actions(gate)
