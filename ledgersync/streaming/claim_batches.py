"""Streaming claim pooling: emit a receipt as soon as a key's pooled claims balance.

Arriving claims join a pending pool (a re-saved claim replaces its earlier
version). Each micro-batch reconciles the whole pool as one snapshot,
writes a receipt for every complete batch, and removes the released claims
from the pool, through the same tables as the batch run; short, over and invalid batches wait for more claims,
without any time limit. Pool, receipts and released claims are committed
per epoch, so a replayed batch after a restart writes nothing twice.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SyncConfig
from ..functions.status import APPROVED
from ..operators.claims import batch_members, claim_bank_info, keyed_claims, reconcile_batches
from ..plans.reconciliation import receipt_sources, write_receipts
from ..schemas import TABLES
from ..sources.store import TableStore
from ..sources.tables import Tables

CLAIM_COLUMNS = [f.name for f in TABLES["claim"].fields]


def pool_batch(tables: Tables, store: TableStore, batch: DataFrame, epoch_id: int, cfg: SyncConfig, stream: str = "") -> None:
    """Pool one micro-batch; ``stream`` names the checkpoint, since each counts its batches from 0."""
    run_id = f"claims{stream}-epoch-{epoch_id}"
    if store.step_done(run_id, "done"):
        return
    pool = batch.select(*CLAIM_COLUMNS)
    if store.latest("claim_pool") is not None:
        pool = pool.unionByName(store.read("claim_pool").select(*CLAIM_COLUMNS))
    released_before = store.read_log("released")
    if released_before is not None:
        pool = pool.join(released_before.select("claim_id"), "claim_id", "left_anti")
    latest = Window.partitionBy("claim_id").orderBy(F.desc("modified_at"))
    pool = pool.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1).drop("_rn")
    pool = store.run_step(run_id, "pool", lambda: pool)

    links = receipt_sources(tables, store)
    approved = pool.withColumn("doc_status", F.lit(APPROVED))
    members = store.run_step(
        run_id, "members",
        lambda: batch_members(keyed_claims(approved, tables.claim_line), tables.claim_line, links, tables.bank_txn, cfg),
    )
    batches = store.run_step(run_id, "batches", lambda: reconcile_batches(members, cfg))
    info = claim_bank_info(tables.claim_line, tables.account_master, cfg)
    _, lines = write_receipts(store, run_id, members, batches, info, links, cfg)
    released = lines.select("claim_id", "receipt_key", F.lit(epoch_id).alias("epoch"))
    receipts = store.append_run("released", run_id, released)
    store.write_version("claim_pool", pool.join(receipts.select("claim_id"), "claim_id", "left_anti"))
    store.mark(run_id, "done")


def run_stream_claim_batches(
    spark: SparkSession,
    tables: Tables,
    claim_path: str,
    store: TableStore,
    checkpoint: str,
    cfg: SyncConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Pool every claim file available now; returns all receipt lines emitted so far."""
    reader = spark.readStream.schema(TABLES["claim"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        pool_batch(tables, store, batch, epoch_id, cfg, f"-{zlib.crc32(checkpoint.encode()):08x}")

    query = (
        reader.parquet(claim_path).writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    released = store.read_log("released")
    if released is None:
        return spark.createDataFrame([], "claim_id long, receipt_key long, epoch int")
    return released.select("claim_id", "receipt_key", "epoch")
