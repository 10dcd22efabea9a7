"""Scheduled and manual bank sync runs: route, build the outbox, deliver, log, write statuses.

Each run is a sequence of steps whose results are written to the store
before the next step reads them:

``routes`` -> ``outbox`` -> deliveries (the only step with network I/O)
-> delivery-log append -> new statuses of ``bank_txn``.

A run that stops can be resumed with the same run id: committed steps are
read back instead of recomputed, and the delivery journal sends only what it
lacks. Any other run first settles what an interrupted one has sent. It never
re-sends a line, because delivered, failed and excluded lines carry status 1, 2
or 3 in the bank table's newest change set and are no longer candidates. Only
the changed statuses are written, never the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SyncConfig
from ..functions.status import EXCLUDED, FAILED, SYNCED, legacy_code
from ..operators.bank import ROUTE_EXCLUDE, ROUTE_HOLD, ROUTE_SEND, bank_candidates, manual_bank_gate, route_candidates
from ..operators.ids import assign_ids
from ..operators.outbox import RECORD_INPUT, collection_outbox, collection_record, collection_success, sync_log_rows
from ..schemas import TABLES
from ..sources.store import TableStore
from ..sources.tables import Tables
from .delivery import Transport, deliver_outbox
from .journal import DeliveryJournal

SUCCESS, FAILURE, EXCLUDE = "success", "failure", "excluded"

_OUTCOME_CODE = {SUCCESS: SYNCED, FAILURE: FAILED, EXCLUDE: EXCLUDED}
# When one run records several outcomes for a line: excluded, then success, then failure.
_OUTCOME_RANK = {EXCLUDE: 3, SUCCESS: 2, FAILURE: 1}

BANK_COLUMNS = [f.name for f in TABLES["bank_txn"].fields]


def status_changes(outcomes: DataFrame) -> DataFrame:
    """New (sync_status, legacy_status) per line from a run's outcomes.

    ``outcomes`` has (txn_id, outcome) with outcome success, failure or
    excluded: status 1, 2 or 3, and the legacy column the same except that
    3 is written as 2. A line with several outcomes takes excluded first,
    then success, then failure.
    """
    rank = F.create_map(*[x for k, v in _OUTCOME_RANK.items() for x in (F.lit(k), F.lit(v))])
    code = F.create_map(*[x for k, v in _OUTCOME_CODE.items() for x in (F.lit(k), F.lit(v))])
    best = outcomes.groupBy("txn_id").agg(
        F.max(F.struct(rank[F.col("outcome")].alias("r"), code[F.col("outcome")].alias("c"))).alias("_o")
    )
    new = F.col("_o.c")
    return best.select("txn_id", new.cast("int").alias("sync_status"), legacy_code(new).cast("int").alias("legacy_status"))


def apply_status(bank: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every distinct bank line with sync and legacy status after a run's outcomes; others keep theirs."""
    changes = status_changes(outcomes).select(
        "txn_id", F.col("sync_status").alias("_s"), F.col("legacy_status").alias("_l"), F.lit(True).alias("_hit")
    )
    lines = bank.select(*BANK_COLUMNS).distinct().join(changes, "txn_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return lines.select(
        *[
            F.when(hit, F.col("_s")).otherwise(F.col("sync_status")).alias("sync_status") if c == "sync_status"
            else F.when(hit, F.col("_l")).otherwise(F.col("legacy_status")).alias("legacy_status") if c == "legacy_status"
            else F.col(c)
            for c in BANK_COLUMNS
        ]
    )


# Keys of the tables that runs update in place through change sets.
TABLE_KEYS = {
    "bank_txn": ["txn_id"],
    "pay_bill": ["kind", "bill_id"],
    "claim": ["claim_id"],
    "claim_detail": ["detail_id"],
    "purchase_order": ["po_id"],
}


#: Statuses of the bank lines that a scheduled run may send.
PENDING = "sync_status = 0"
COLLECTION = "collection"


def current_table(tables: Tables, store: TableStore, name: str, where: str | None = None) -> DataFrame:
    """The table as of now: the store's latest version (else the input) with committed change sets applied."""
    return store.current(name, tables[name], TABLE_KEYS[name], where)


def append_log(tables: Tables, store: TableStore, rows: DataFrame, run_id: str, order: list[str]) -> None:
    """Append one run's log rows once, partitioned by creation date; earlier rows are never rewritten or read.

    Ids continue above the last ones reserved. The rows are committed with their ids
    first, so a run that stops while it appends adds only the missing ones when it resumes.
    """
    if store.step_done(run_id, "log"):
        return

    def numbered() -> DataFrame:
        base = store.reserve_ids("sync_log", run_id, rows.count(), tables.sync_log.select("log_id"))
        return assign_ids(rows, order, base, out="log_id")

    out = store.run_step(run_id, "log_rows", numbered).select(
        "log_id", "channel", "bill_no", "request", "response", "http_status", "success", "created_at", "synced_at",
        F.lit(run_id).alias("run_id"),
        F.to_date("created_at").alias("created_date"),
        F.lit(f"run-{run_id}").alias("run"),
    )
    stored = store.read_log("sync_log")
    if stored is not None:
        own = stored.where(F.col("run") == f"run-{run_id}").select("log_id")
        out = out.join(own, "log_id", "left_anti")
    store.append("sync_log", out, partition_by=["created_date", "run"])
    store.mark(run_id, "log")


def settle_attempts(tables: Tables, store: TableStore, run_id: str, attempts: DataFrame, cfg: SyncConfig,
                    excluded: DataFrame | None = None) -> None:
    """Write a run's attempts to the delivery log and their outcomes, with those of excluded lines, to the statuses."""
    append_log(tables, store, sync_log_rows(attempts, COLLECTION, cfg), run_id, order=["bill_no"])
    if store.step_done(run_id, "status"):
        return
    outcomes = attempts.select("txn_id", F.when(F.col("success"), F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("outcome"))
    if excluded is not None:
        outcomes = outcomes.unionByName(excluded.select("txn_id", F.lit(EXCLUDE).alias("outcome")))
    store.append_changes("bank_txn", status_changes(outcomes))
    store.mark(run_id, "status")


def collection_journal(tables: Tables, store: TableStore, run_id: str, cfg: SyncConfig) -> DeliveryJournal:
    """The journal of collection records, with everything settled that earlier runs have sent."""
    journal = DeliveryJournal(store, COLLECTION)
    journal.close_others(run_id, lambda other, sent: settle_attempts(tables, store, other, sent, cfg))
    return journal


def route_status_after():
    return (
        F.when(F.col("route") == ROUTE_EXCLUDE, F.lit(EXCLUDED))
        .when(F.col("route") == ROUTE_HOLD, F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def collection_attempts(outbox: DataFrame, transport_factory, run_id: str, partitions: int | None) -> DataFrame:
    sent = deliver_outbox(outbox, transport_factory, key="txn_id", run_id=run_id, request="body", partitions=partitions)
    return sent.withColumn("success", collection_success())


def run_scheduled_bank_sync(
    tables: Tables,
    store: TableStore,
    transport_factory: Callable[[], Transport],
    cfg: SyncConfig = DEFAULT_CONFIG,
    start=None,
    run_id: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One scheduled run; returns (txn_id, bill_no, route, status_after) for every candidate.

    With no usable keyword there are no routes, so nothing is sent or written.
    """
    run_id = run_id or store.new_run_id()
    journal = collection_journal(tables, store, run_id, cfg)
    bank = current_table(tables, store, "bank_txn", PENDING)

    def routes_step():
        cands = bank_candidates(bank, tables.org, tables.claim, tables.claim_line, start, cfg, extra_columns=RECORD_INPUT)
        return route_candidates(cands, tables.memo_filter, cfg)

    routes = store.run_step(run_id, "routes", routes_step)
    outbox = store.run_step(
        run_id, "outbox",
        lambda: collection_outbox(collection_record(routes.where(F.col("route") == ROUTE_SEND), tables.org, cfg), cfg),
    )
    attempts = journal.deliver(
        run_id, outbox, "txn_id", lambda part: collection_attempts(part, transport_factory, run_id, partitions)
    )
    settle_attempts(tables, store, run_id, attempts, cfg, routes.where(F.col("route") == ROUTE_EXCLUDE))
    journal.close(run_id)
    return routes.select("txn_id", "bill_no", "route", route_status_after().alias("status_after"))


def run_manual_bank_sync(
    tables: Tables,
    store: TableStore,
    selection: DataFrame,
    transport_factory: Callable[[], Transport],
    cfg: SyncConfig = DEFAULT_CONFIG,
    run_id: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Manual sync of selected lines: a reason per rejected line; accepted lines are sent, logged, updated."""
    run_id = run_id or store.new_run_id()
    journal = collection_journal(tables, store, run_id, cfg)
    bank = current_table(tables, store, "bank_txn")
    gate = store.run_step(
        run_id, "gate", lambda: manual_bank_gate(bank, tables.org, tables.claim, tables.claim_line, selection, cfg)
    )
    accepted = gate.where(F.col("reject_reason") == "").select("txn_id")

    def outbox_step():
        lines = bank.select(*RECORD_INPUT).distinct().join(accepted, "txn_id", "left_semi")
        return collection_outbox(collection_record(lines, tables.org, cfg), cfg)

    outbox = store.run_step(run_id, "outbox", outbox_step)
    attempts = journal.deliver(
        run_id, outbox, "txn_id", lambda part: collection_attempts(part, transport_factory, run_id, partitions)
    )
    settle_attempts(tables, store, run_id, attempts, cfg)
    journal.close(run_id)
    return gate.select(
        "txn_id",
        "bill_no",
        F.when(F.col("reject_reason") == "", F.lit("send")).otherwise(F.lit("reject")).alias("action"),
        "reject_reason",
    )
