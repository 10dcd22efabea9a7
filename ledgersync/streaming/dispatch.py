"""Incremental bank sync over arriving bank lines.

Each micro-batch takes its new lines plus the lines held by earlier
batches, gives them the statuses that any run has written since, routes those
still pending, delivers the send lines, logs every attempt and records each
decided line with its status (1 delivered, 2 failed, 3 excluded). Held lines are
kept for the next batch. Every step of a batch is committed in the store under
the batch's epoch, so a batch that Spark replays after a restart reads its
committed results and sends only what the delivery journal lacks. Scheduled and
manual runs share that journal and the statuses. Failed bank lines are not retried.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SyncConfig
from ..functions.status import EXCLUDED, FAILED, SYNCED
from ..operators.bank import ROUTE_EXCLUDE, ROUTE_SEND, bank_candidates, route_candidates
from ..operators.outbox import RECORD_INPUT, collection_outbox, collection_record
from ..plans.bank_sync import collection_attempts, collection_journal, settle_attempts
from ..plans.delivery import Transport
from ..schemas import TABLES
from ..sources.store import TableStore
from ..sources.tables import Tables

BANK_COLUMNS = [f.name for f in TABLES["bank_txn"].fields]


def dispatch_batch(tables: Tables, store: TableStore, batch: DataFrame, epoch_id: int,
                   transport_factory: Callable[[], Transport], cfg: SyncConfig, partitions: int | None, stream: str = "") -> None:
    """Route and send one micro-batch; ``stream`` names the checkpoint, since each counts its batches from 0."""
    run_id = f"dispatch{stream}-epoch-{epoch_id}"
    if store.step_done(run_id, "done"):
        return
    lines = batch.select(*BANK_COLUMNS)
    if store.latest("held") is not None:
        lines = lines.unionByName(store.read("held").select(*BANK_COLUMNS))
    journal = collection_journal(tables, store, run_id, cfg)
    pending = store.run_step(run_id, "lines", lambda: store.updated("bank_txn", lines.distinct(), "txn_id"))

    def routes_step():
        cands = bank_candidates(pending, tables.org, tables.claim, tables.claim_line, None, cfg, extra_columns=RECORD_INPUT)
        return route_candidates(cands, tables.memo_filter, cfg)

    routes = store.run_step(run_id, "routes", routes_step)
    outbox = store.run_step(
        run_id, "outbox",
        lambda: collection_outbox(collection_record(routes.where(F.col("route") == ROUTE_SEND), tables.org, cfg), cfg),
    )
    attempts = journal.deliver(
        run_id, outbox, "txn_id", lambda part: collection_attempts(part, transport_factory, run_id, partitions)
    )
    excluded = routes.where(F.col("route") == ROUTE_EXCLUDE)
    # The bank table learns the outcomes, so that no other run sends these lines again.
    settle_attempts(tables, store, run_id, attempts, cfg, excluded)
    sent = attempts.select(
        "txn_id", F.lit(ROUTE_SEND).alias("route"),
        F.when(F.col("success"), F.lit(SYNCED)).otherwise(F.lit(FAILED)).alias("sync_status"),
    )
    decided = sent.unionByName(excluded.select("txn_id", "route", F.lit(EXCLUDED).alias("sync_status")))
    decided = store.append_run("decisions", run_id, decided.withColumn("epoch", F.lit(epoch_id)))
    journal.close(run_id)
    # Lines without a decision wait: held ones, and those not sent because another run had closed this one.
    waiting = routes.select("txn_id").join(decided.select("txn_id"), "txn_id", "left_anti")
    store.write_version("held", pending.join(waiting, "txn_id", "left_semi"))
    store.mark(run_id, "done")


def run_stream_dispatch(
    spark: SparkSession,
    tables: Tables,
    bank_path: str,
    store: TableStore,
    transport_factory: Callable[[], Transport],
    checkpoint: str,
    cfg: SyncConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Process every bank file available now; returns one row per decided line (send or exclude)."""
    reader = spark.readStream.schema(TABLES["bank_txn"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(bank_path)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        dispatch_batch(tables, store, batch, epoch_id, transport_factory, cfg, partitions, f"-{zlib.crc32(checkpoint.encode()):08x}")

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    decisions = store.read_log("decisions")
    if decisions is None:
        return spark.createDataFrame([], "txn_id long, route string")
    return decisions.select("txn_id", "route").distinct()
