"""Eligibility audit of bank lines: which gate blocks each line, and why.

Two audit forms exist. ``audit_all_orgs`` covers every line with six 0/1
gates (allowed active org, credit, approval, unclaimed serial, counterparty
not excluded, memo keyword), the automatic and manual verdicts, the last
delivery-log time and one blocking reason. ``audit_allowed_orgs`` keeps only
lines of allowed active orgs and gives separate automatic and manual
reasons. Each gate is computed once per line; the keyword gate is a
broadcast existence join and the claim gate a join to de-duplicated serials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SyncConfig
from ..functions.status import (
    APPROVED,
    EXCLUDED,
    FAILED,
    PENDING,
    SYNCED,
    doc_status_label,
    is_active,
    is_synced,
    sync_code,
    sync_status_label,
)
from ..functions.rows import drop_copies
from ..functions.text import nz
from ..sizing import bounded_broadcast
from .bank import org_allowed, with_claimed_flag
from .matching import LIKE_V2, LIKE_V6, with_keyword_hit


def _i(c) -> F.Column:
    return F.coalesce(c, F.lit(False)).cast("int")


def decode_status(bank: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readable document and sync status labels plus a synced flag, per distinct line."""
    return drop_copies(bank.select(
        "txn_id",
        doc_status_label("doc_status").alias("doc_status_label"),
        F.col("sync_status").alias("sync_status_raw"),
        sync_status_label("sync_status").alias("sync_status_label"),
        is_synced("sync_status").alias("is_synced"),
    ), cfg.inputs_unique)


def last_sync_by_bill(sync_log: DataFrame) -> DataFrame:
    """Newest log time per bill number, any channel and outcome (partial aggregation)."""
    return sync_log.groupBy("bill_no").agg(F.max("synced_at").alias("last_synced_at"))


def latest_sync(bank: DataFrame, sync_log: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct line with the newest delivery-log time of its bill number."""
    lines = drop_copies(bank.select("txn_id", "bill_no"), cfg.inputs_unique)
    return lines.join(last_sync_by_bill(sync_log), "bill_no", "left").select("txn_id", "bill_no", "last_synced_at")


_AUDIT_INPUT = ["txn_id", "bill_no", "txn_ts", "memo", "cp_name", "serial_no", "credit", "debit",
                "org_id", "doc_status", "sync_status"]


def _gates(lines: DataFrame, bank: DataFrame, claim: DataFrame, claim_line: DataFrame, memo_filter: DataFrame,
           mode: str, cfg: SyncConfig) -> DataFrame:
    lines = with_keyword_hit(lines, memo_filter, mode, out="_hit")
    lines = with_claimed_flag(lines, claim, claim_line, bank, out="_claimed")
    s = sync_code("sync_status")
    return (
        lines.withColumn("g1", _i(F.col("_org_ok")))
        .withColumn("g2", _i(F.coalesce(F.col("credit"), F.lit(0)) > 0))
        .withColumn("g3", _i(F.col("doc_status") == APPROVED))
        .withColumn("g4", _i(~F.col("_claimed")))
        .withColumn("g5", _i(~nz("cp_name").isin(list(cfg.excluded_names))))
        .withColumn("g6", _i(F.col("_hit")))
        .withColumn("_s", s)
        .withColumn("doc_status_label", doc_status_label("doc_status"))
        .withColumn("sync_status_raw", F.col("sync_status"))
        .withColumn("sync_status_label", sync_status_label("sync_status"))
        .withColumn("is_synced", is_synced("sync_status"))
    )


def audit_all_orgs(bank: DataFrame, org: DataFrame, memo_filter: DataFrame, claim: DataFrame,
                   claim_line: DataFrame, sync_log: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Audit of every distinct bank line (left join to its org)."""
    orgs = bounded_broadcast(
        org.select(
            "org_id",
            "org_code",
            F.col("doc_status").alias("_o_doc"),
            F.col("forbid_status").alias("_o_forbid"),
            org_allowed(cfg).alias("_org_ok"),
        ),
        cfg.broadcast_max_rows,
    )
    lines = drop_copies(bank.select(*_AUDIT_INPUT), cfg.inputs_unique).join(orgs, "org_id", "left")
    lines = _gates(lines, bank, claim, claim_line, memo_filter, LIKE_V2, cfg)
    lines = lines.join(last_sync_by_bill(sync_log), "bill_no", "left")
    s = F.col("_s")
    code = F.col("org_code")
    auto_ok = (F.col("g1") + F.col("g2") + F.col("g3") + F.col("g4") + F.col("g5") + F.col("g6") == 6) & (s == PENDING)
    manual_ok = (F.col("g1") == 1) & (F.col("g2") == 1) & (F.col("g4") == 1) & (s != SYNCED)
    reason = (
        F.when(code.isNull(), F.lit("org_missing"))
        .when(~code.isin(list(cfg.allowed_org_codes)), F.concat(F.lit("org_not_allowed("), code, F.lit(")")))
        .when(~is_active("_o_doc", "_o_forbid"), F.lit("org_inactive"))
        .when(F.col("g2") == 0, F.lit("no_credit"))
        .when(F.col("g4") == 0, F.lit("claimed"))
        .when(s == SYNCED, F.lit("already_synced"))
        .when(s == FAILED, F.lit("last_failed"))
        .when(s == EXCLUDED, F.lit("excluded"))
        .otherwise(F.lit(""))
    )
    return lines.select(
        "txn_id", "bill_no", "txn_ts", "memo", "cp_name", "serial_no", "credit", "debit",
        "org_code", F.col("org_code").alias("org_name"), "doc_status_label",
        "g1", "g2", "g3", "g4", "g5", "g6",
        "sync_status_raw", "sync_status_label", "is_synced", "last_synced_at",
        auto_ok.cast("int").alias("auto_ok"), manual_ok.cast("int").alias("manual_ok"),
        reason.alias("block_reason"),
    )


def keywords_configured(memo_filter: DataFrame) -> DataFrame:
    """One row with 1 when any active filter row exists (whatever its content), else 0."""
    return memo_filter.agg(F.max(is_active().cast("int")).alias("keywords_configured")).select(
        F.coalesce(F.col("keywords_configured"), F.lit(0)).alias("keywords_configured")
    )


def audit_allowed_orgs(bank: DataFrame, org: DataFrame, memo_filter: DataFrame, claim: DataFrame,
                       claim_line: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Audit of lines of allowed active orgs only, with automatic and manual reasons."""
    orgs = bounded_broadcast(
        org.where(org_allowed(cfg)).select("org_id", "org_code", F.lit(True).alias("_org_ok")),
        cfg.broadcast_max_rows,
    )
    lines = drop_copies(bank.select(*_AUDIT_INPUT), cfg.inputs_unique).join(orgs, "org_id", "inner")
    lines = _gates(lines, bank, claim, claim_line, memo_filter, LIKE_V6, cfg)
    configured = F.broadcast(keywords_configured(memo_filter))
    spark = lines.sparkSession
    lines = spark.sql("SELECT l.*, (SELECT max(keywords_configured) FROM {k}) AS keywords_configured FROM {l} l",
                      l=lines, k=configured)
    s = F.col("_s")
    g = {i: F.col(f"g{i}") == 1 for i in range(1, 7)}
    auto_ok = g[2] & g[3] & g[4] & g[5] & g[6] & (s == PENDING)
    manual_ok = g[2] & g[4] & (s != SYNCED)
    doc = F.col("doc_status")
    auto_reason = (
        F.when(~g[2], F.lit("no_credit"))
        .when(doc.isNotNull() & (doc != APPROVED), F.lit("not_approved"))
        .when(~g[4], F.lit("claimed"))
        .when(~g[5], F.lit("excluded_counterparty"))
        .when(~g[6], F.lit("no_keyword"))
        .when(s == SYNCED, F.lit("already_synced"))
        .when(s == FAILED, F.lit("last_failed"))
        .when(s == EXCLUDED, F.lit("excluded"))
        .otherwise(F.lit(""))
    )
    manual_reason = (
        F.when(~g[2], F.lit("no_credit"))
        .when(~g[4], F.lit("claimed"))
        .when(s == SYNCED, F.lit("already_synced"))
        .otherwise(F.lit(""))
    )
    return lines.select(
        "txn_id", "bill_no", "txn_ts", "org_code", "doc_status_label",
        "g1", "g2", "g3", "g4", "g5", "g6", F.col("keywords_configured").cast("int").alias("keywords_configured"),
        "sync_status_raw", "sync_status_label", "is_synced",
        F.lit(None).cast("timestamp_ntz").alias("last_synced_at"),
        auto_ok.cast("int").alias("auto_ok"), manual_ok.cast("int").alias("manual_ok"),
        auto_reason.alias("auto_reason"), manual_reason.alias("manual_reason"),
    )


def missing_keyword(audit: DataFrame) -> DataFrame:
    """Lines passing every gate but the keyword, not yet synced: candidates for a new keyword."""
    ok = (F.col("g1") == 1) & (F.col("g2") == 1) & (F.col("g3") == 1) & (F.col("g4") == 1) & (F.col("g5") == 1)
    return audit.where(ok & (F.col("g6") == 0) & (F.col("is_synced") == 0)).select("txn_id", "bill_no", "memo", "org_code")


def eligible_not_sent(audit: DataFrame) -> DataFrame:
    """Lines the audit would send automatically that are not synced (NULL status included)."""
    return audit.where((F.col("auto_ok") == 1) & (F.col("is_synced") == 0)).select("txn_id", "bill_no", "sync_status_raw")


def failed_syncs(audit: DataFrame) -> DataFrame:
    """Lines whose last delivery failed, with org and last log time."""
    return audit.where(F.col("sync_status_raw") == FAILED).select("txn_id", "bill_no", "org_code", "last_synced_at")


def block_reason_counts(audit: DataFrame) -> DataFrame:
    """Lines per non-empty blocking reason, largest first."""
    return (
        audit.where(F.col("block_reason") != "")
        .groupBy("block_reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "block_reason")
    )


def keyword_hit_counts(bank: DataFrame, memo_filter: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per active content, the pending approved credited non-excluded lines its LIKE pattern matches.

    Org and claim gates are ignored. Each filter row counts on its own, so a
    content present twice counts every line twice. Only matching
    (keyword, line) pairs are produced; the keyword side is broadcast.
    """
    from .matching import keyword_pairs, like_keywords, literal_anchor

    lines = (
        bank.where(
            (F.col("doc_status") == APPROVED)
            & (F.col("credit") > 0)
            & (F.col("sync_status") == PENDING)
            & ~nz("cp_name").isin(list(cfg.excluded_names))
            & F.col("memo").isNotNull()
        )
        .select("txn_id", "memo")
        .transform(lambda df: drop_copies(df, cfg.inputs_unique))
    )
    kws = like_keywords(memo_filter, allow_empty=True).withColumn("_rx", F.concat(F.lit("(?s)"), F.col("pattern")))
    pairs = keyword_pairs(lines, kws.select("keyword", "_rx"), "l.memo RLIKE r._rx", literal_anchor(F.col("keyword")))
    return pairs.groupBy("keyword").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "keyword")


def audit_recent(audit: DataFrame, n: int = 100) -> DataFrame:
    """The first n audit rows by newest transaction, ties by txn_id, with their position.

    The limit is applied before numbering, so the window only sees n rows.
    """
    order = [F.desc("txn_ts"), F.asc("txn_id")]
    top = audit.orderBy(*order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order))).orderBy("pos")


def route_audit_gaps(routes: DataFrame, audit: DataFrame) -> DataFrame:
    """Lines that the router sends and the audit does not, or the other way round."""
    sent = routes.where(F.col("route") == "send").select("txn_id", F.lit(True).alias("_sent"))
    ok = audit.where(F.col("auto_ok") == 1).select("txn_id", F.lit(True).alias("_ok"))
    both = sent.join(ok, "txn_id", "full_outer")
    return both.where(F.col("_sent").isNull() | F.col("_ok").isNull()).select(
        "txn_id",
        F.coalesce(F.col("_sent"), F.lit(False)).alias("routed_send"),
        F.coalesce(F.col("_ok"), F.lit(False)).cast("int").alias("auto_ok"),
    )
