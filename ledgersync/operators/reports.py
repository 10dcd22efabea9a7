"""Operational reports over bank lines, claims and the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SyncConfig
from ..functions.status import APPROVED, SYNCED, legacy_code, sync_status_label
from ..functions.rows import drop_copies
from ..functions.text import has_text
from ..sizing import bounded_broadcast
from .claims import IN_REVIEW
from .matching import active_keywords, keyword_pairs
from .outbox import collection_success


def status_log_mismatch(bank: DataFrame, sync_log: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines whose stored sync status disagrees with the delivery log or with the legacy column."""
    ok_bills = (
        sync_log.where(F.col("channel") == "collection")
        .select("bill_no", "response")
        .distinct()
        .where(collection_success())
        .select("bill_no", F.lit(True).alias("has_success_log"))
        .distinct()
    )
    lines = drop_copies(bank.select("txn_id", "bill_no", "sync_status", "legacy_status"), cfg.inputs_unique).join(
        ok_bills, "bill_no", "left")
    s, legacy = F.col("sync_status"), F.col("legacy_status")
    has_log = F.coalesce(F.col("has_success_log"), F.lit(False))
    expected_legacy = legacy_code(s)
    issue = (
        F.when((s == SYNCED) & ~has_log, F.lit("synced_without_success_log"))
        .when(has_log & (s.isNull() | (s == 0)), F.lit("success_log_not_synced"))
        .when(~legacy.eqNullSafe(expected_legacy), F.lit("legacy_mismatch"))
    )
    return lines.select("txn_id", "sync_status", "legacy_status", has_log.alias("has_success_log"), issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def bank_claim_coverage(bank: DataFrame, claim: DataFrame, claim_line: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """How much of each cited credited line the in-review or approved claims cover.

    Claims are summed per serial first (each claim once per serial), so a
    line meets one aggregated row however many claims cite it.
    """
    live = claim.where(F.col("doc_status").isin(IN_REVIEW, APPROVED)).select("claim_id", "claimed_amount")
    cites = claim_line.where(has_text("serial_no")).select("serial_no", "claim_id").distinct()
    per_serial = cites.join(live, "claim_id", "inner").groupBy("serial_no").agg(
        F.count(F.lit(1)).alias("n_claims"), F.sum("claimed_amount").alias("claimed_total")
    )
    lines = drop_copies(bank.where((F.col("credit") > 0) & has_text("serial_no")).select("txn_id", "serial_no", "credit"),
                        cfg.inputs_unique)
    out = lines.join(per_serial, "serial_no", "inner")
    total = F.coalesce(F.col("claimed_total"), F.lit(0))
    coverage = (
        F.when(F.abs(total - F.col("credit")) <= F.lit(cfg.tolerance), F.lit("full"))
        .when(total < F.col("credit"), F.lit("partial"))
        .otherwise(F.lit("over"))
    )
    return out.select("txn_id", "credit", "n_claims", F.col("claimed_total").cast("decimal(28,2)").alias("claimed_total"),
                      coverage.alias("coverage"))


def duplicate_serials(bank: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Serials on two or more distinct transactions, with their extent and credit."""
    lines = drop_copies(bank.where(has_text("serial_no")).select("txn_id", "serial_no", "credit"), cfg.inputs_unique)
    return (
        lines.groupBy("serial_no")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("txn_id").alias("min_txn_id"),
            F.max("txn_id").alias("max_txn_id"),
            F.sum("credit").alias("total_credit"),
        )
        .where(F.col("n_lines") >= 2)
    )


def top_unsynced_counterparties(bank: DataFrame, n: int = 20, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """The n counterparties with the most unsynced credited money (a top-k report)."""
    lines = bank.where(
        (F.col("sync_status").isNull() | (F.col("sync_status") == 0)) & (F.col("credit") > 0) & F.col("cp_name").isNotNull()
    ).select("txn_id", "cp_name", "credit").transform(lambda df: drop_copies(df, cfg.inputs_unique))
    groups = lines.groupBy("cp_name").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("credit").alias("total_credit"))
    order = [F.desc("total_credit"), F.asc("cp_name")]
    top = groups.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).orderBy("rank")


def _latency_s():
    return F.expr("timestampdiff(MICROSECOND, created_at, synced_at)") / F.lit(1_000_000.0)


def sync_latency_quantiles(sync_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 delivery latency (seconds) per channel.

    ``percentile_approx`` merges per-partition sketches, so a busy channel
    is summarised without collecting its rows; rank error is 1/accuracy.
    """
    rows = sync_log.select("log_id", "channel", "created_at", "synced_at").distinct()
    q = F.percentile_approx(_latency_s(), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("channel").agg(q.alias("_q")).select(
        "channel",
        F.col("_q")[0].cast("double").alias("p50_s"),
        F.col("_q")[1].cast("double").alias("p90_s"),
        F.col("_q")[2].cast("double").alias("p99_s"),
    )


def approx_distinct_counterparties(bank: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counterparty accounts per org (HyperLogLog++; repeats need no de-duplication)."""
    return bank.groupBy("org_id").agg(
        F.approx_count_distinct("cp_account", rsd).cast("double").alias("approx_accounts")
    )


def keyword_sole_hits(send_lines: DataFrame, memo_filter: DataFrame) -> DataFrame:
    """Per usable keyword: send-routed lines it matches, and those no other keyword matches."""
    keywords = active_keywords(memo_filter)
    pairs = keyword_pairs(send_lines.select("txn_id", "memo"), keywords,
                          "contains(coalesce(l.memo, ''), r.keyword)", F.col("keyword")).select("txn_id", "keyword")
    hits = pairs.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_hits"))
    per_line = pairs.groupBy("txn_id").agg(F.count(F.lit(1)).alias("_k"), F.min("keyword").alias("_kw"))
    sole = per_line.where(F.col("_k") == 1).groupBy(F.col("_kw").alias("keyword")).agg(F.count(F.lit(1)).alias("n_sole"))
    return keywords.join(hits, "keyword", "left").join(sole, "keyword", "left").select(
        "keyword",
        F.coalesce(F.col("n_hits"), F.lit(0)).alias("n_hits"),
        F.coalesce(F.col("n_sole"), F.lit(0)).alias("n_sole"),
    )


def late_arrivals(bank: DataFrame, late_days: int = 7, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per transaction month: lines, lines modified more than late_days after the transaction, longest delay."""
    lines = drop_copies(bank.select("txn_id", "txn_ts", "modified_at"), cfg.inputs_unique)
    delay_us = F.expr("timestampdiff(MICROSECOND, txn_ts, modified_at)")
    return (
        lines.withColumn("_d", delay_us)
        .groupBy(F.date_format("txn_ts", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("_d") > late_days * 86_400_000_000, 1)).alias("n_late"),
            F.floor(F.max("_d") / F.lit(86_400_000_000)).cast("long").alias("max_delay_days"),
        )
    )


def receipt_double_links(receipt_source: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Claims linked as a receipt source more than once."""
    return (
        receipt_source.where(F.col("src_type") == cfg.claim_src_type)
        .groupBy(F.col("src_id").alias("claim_id"))
        .agg(F.count(F.lit(1)).alias("n_links"), F.countDistinct("receipt_id").alias("n_receipts"))
        .where(F.col("n_links") >= 2)
    )


def unmatched_claim_serials(claim_line: DataFrame, bank: DataFrame) -> DataFrame:
    """Claim lines citing a serial that no bank line carries."""
    serials = bank.where(F.col("serial_no").isNotNull()).select("serial_no").distinct()
    return (
        claim_line.where(has_text("serial_no"))
        .select("line_id", "claim_id", "serial_no")
        .join(serials, "serial_no", "left_anti")
        .select("line_id", "claim_id", "serial_no")
    )


def org_sync_summary(bank: DataFrame, org: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines and credit per org code and sync status label."""
    orgs = bounded_broadcast(org.select("org_id", "org_code"), cfg.broadcast_max_rows)
    lines = drop_copies(bank.select("txn_id", "org_id", "sync_status", "credit"), cfg.inputs_unique).join(
        orgs, "org_id", "left")
    return lines.groupBy("org_code", sync_status_label("sync_status").alias("sync_status_label")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("credit").alias("total_credit")
    )


__all__ = [
    "status_log_mismatch", "bank_claim_coverage", "duplicate_serials", "top_unsynced_counterparties",
    "sync_latency_quantiles", "approx_distinct_counterparties", "keyword_sole_hits", "late_arrivals",
    "receipt_double_links", "unmatched_claim_serials", "org_sync_summary",
]


def claim_batch_skew(claim: DataFrame, claim_line: DataFrame, receipt_source: DataFrame, bank: DataFrame,
                     cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Batch keys shared by two or more claims: their share of all keyed claims and their pool state.

    Keys where many claims pool (large customers paying equal amounts) block
    each other: their sums rarely balance. ``share`` is the key's fraction of
    all claims with a key; ``n_pooled`` and ``status`` describe the claims
    currently eligible for pooling (NULL status when none is).
    """
    from .claims import BATCH_KEY, batch_members, keyed_claims, reconcile_batches

    keyed = keyed_claims(claim, claim_line)
    per_key = keyed.groupBy(*BATCH_KEY).agg(
        F.count(F.lit(1)).alias("n_claims"), F.sum("claimed_amount").alias("claimed_total")
    )
    pooled = reconcile_batches(batch_members(keyed, claim_line, receipt_source, bank, cfg), cfg).select(
        *BATCH_KEY, F.col("n_claims").alias("n_pooled"), "status"
    )
    spark = claim.sparkSession
    shares = spark.sql(
        "SELECT k.*, k.n_claims / (SELECT sum(n_claims) FROM {k2}) AS share FROM {k} k",
        k=per_key.where(F.col("n_claims") >= 2),
        k2=per_key,
    )
    return shares.join(pooled, BATCH_KEY, "left").select(
        *BATCH_KEY, "n_claims", F.col("share").cast("double").alias("share"), "claimed_total",
        F.coalesce(F.col("n_pooled"), F.lit(0)).alias("n_pooled"), "status",
    )


def sync_backlog_by_org(bank: DataFrame, org: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per allowed active org and transaction week: lines by sync status and the credit still pending."""
    from .bank import allowed_orgs

    lines = drop_copies(bank.select("txn_id", "org_id", "txn_ts", "sync_status", "credit"), cfg.inputs_unique).join(
        allowed_orgs(org, cfg), "org_id", "inner"
    )
    s = F.coalesce(F.col("sync_status"), F.lit(0))
    return lines.groupBy("org_code", F.to_date(F.date_trunc("week", "txn_ts")).alias("week")).agg(
        F.count(F.when(s == 0, 1)).alias("n_pending"),
        F.count(F.when(s == SYNCED, 1)).alias("n_synced"),
        F.count(F.when(s == 2, 1)).alias("n_failed"),
        F.count(F.when(s == 3, 1)).alias("n_excluded"),
        F.sum(F.when((s == 0) & (F.col("credit") > 0), F.col("credit"))).alias("pending_credit"),
    )
