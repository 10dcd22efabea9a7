"""Open items: received money without a receipt, and claims that cite no known bank line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SyncConfig
from ..functions.rows import drop_copies
from ..functions.status import APPROVED
from ..functions.text import has_text
from ..sizing import bounded_broadcast, partitions_for
from .claims import pushed_claim_ids


def unapplied_cash_aging(bank: DataFrame, org: DataFrame, claim_line: DataFrame, receipt_source: DataFrame,
                         as_of: dt.date, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approved credits that no receipt has taken up, per org, currency and age at ``as_of``.

    A bank line is applied when a claim with a receipt cites its serial number, and
    claimed when any claim does; blank serials match nothing. Lines are summed per
    serial before the join, so a serial that many lines share is one row there.
    """
    days = F.date_diff(F.lit(as_of), F.to_date("txn_ts"))
    bucket = F.when(days <= 30, "0-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("91+")
    received = bank.where((F.col("doc_status") == APPROVED) & (F.col("credit") > 0))
    lines = drop_copies(received.select("txn_id", "serial_no", "org_id", "currency", "txn_ts", "credit"), cfg.inputs_unique)
    per_serial = lines.groupBy(
        F.when(has_text("serial_no"), F.col("serial_no")).alias("serial_no"), "org_id", F.upper("currency").alias("currency"), bucket.alias("bucket")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("credit").alias("credit"))
    pushed = pushed_claim_ids(receipt_source, cfg).withColumn("applied", F.lit(True))
    cited = claim_line.where(has_text("serial_no")).select("claim_id", "serial_no").join(pushed, "claim_id", "left")
    cited = cited.groupBy("serial_no").agg(F.max(F.coalesce("applied", F.lit(False))).alias("applied"))
    orgs = bounded_broadcast(org.select("org_id", "org_code").distinct(), cfg.broadcast_max_rows)
    still_open = per_serial.join(cited, "serial_no", "left").where(~F.coalesce("applied", F.lit(False)))
    return still_open.join(orgs, "org_id", "left").groupBy("org_code", "currency", "bucket").agg(
        F.sum("n").alias("n_lines"),
        F.sum("credit").alias("total_credit"),
        F.sum(F.when(F.col("applied").isNotNull(), F.col("credit")).otherwise(0)).alias("claimed_credit"),
    )


def match_orphan_claims(claim: DataFrame, claim_line: DataFrame, receipt_source: DataFrame, bank: DataFrame,
                        cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """The likely bank line of each open claim that cites no known serial number.

    Candidates have the claim's amount, payer and org, and are not later than the
    claim; the latest one is proposed, on ties the lowest txn_id. Claims and lines
    are put in one order of time per amount, payer and org, so that running totals
    give both answers: a large customer's equal transfers are never paired up. The
    totals run within a day first and then over the days, so that no task sorts all
    lines of such a customer; lines that no claim asks for are left out before.
    """
    parts = partitions_for(bank)
    known = bank.where(has_text("serial_no")).select("serial_no").repartition(parts, "serial_no")
    citing = claim_line.where(has_text("serial_no")).select("claim_id", "serial_no").repartition(parts, "serial_no")
    citing = citing.join(known, "serial_no", "left_semi")
    orphans = claim.select("claim_id", F.col("bank_amount").alias("amount"), "payer_id", "org_id", F.col("created_at").alias("at"))
    orphans = orphans.repartition(parts, "claim_id")
    for settled in (pushed_claim_ids(receipt_source, cfg), citing.select("claim_id")):
        orphans = orphans.join(settled.repartition(parts, "claim_id"), "claim_id", "left_anti")
    orphans = orphans.distinct()
    key = ["amount", "payer_id", "org_id"]
    complete = F.lit(True)
    for column in key:
        complete &= F.col(column).isNotNull()
    found = F.struct("txn_ts", (-F.col("txn_id")).alias("rank"), "serial_no")
    lines = bank.select(
        F.col("credit").alias("amount"), F.col("payer.id").alias("payer_id"), "org_id", F.col("txn_ts").alias("at"), found.alias("line")
    ).dropna(subset=[*key, "at"])
    # The claims' keys are the small side: lines pass by them without being sorted.
    lines = lines.join(orphans.where(complete).select(*key).distinct().hint("shuffle_hash"), key, "left_semi")
    ordered = orphans.where(complete).unionByName(lines, allowMissingColumns=True).withColumn("day", F.unix_date(F.to_date("at")))
    ordered = drop_copies(ordered.repartition(parts, *key, "day"), cfg.inputs_unique)
    in_day = Window.partitionBy(*key, "day").orderBy("at")
    so_far = in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = ordered.select(
        "claim_id", *key, "day", F.count("line").over(so_far).alias("n"), F.max("line").over(so_far).alias("line"),
        F.lead("day").over(in_day).isNull().alias("closes"),
    ).where("claim_id IS NOT NULL OR closes")
    before = Window.partitionBy(*key).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    matched = ordered.select(
        "claim_id",
        (F.col("n") + F.coalesce(F.sum(F.when(F.col("closes"), F.col("n"))).over(before), F.lit(0))).alias("n_candidates"),
        F.greatest("line", F.max("line").over(before)).alias("line"),
    )
    matched = matched.where(F.col("claim_id").isNotNull()).select(
        "claim_id", "n_candidates", (-F.col("line.rank")).alias("txn_id"), F.col("line.serial_no").alias("serial_no")
    )
    without = orphans.where(~complete).select("claim_id", F.lit(0).cast("long").alias("n_candidates"))
    return matched.unionByName(without, allowMissingColumns=True)
