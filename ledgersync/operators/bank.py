"""Bank-line rules of the collection sync: candidates, routing and gates.

A bank statement line may be sent to the workflow system as a collection
record when it is pending, approved, credited, belongs to an allowed and
active settlement org, and its serial number is not already cited by an
approved payment claim. Each candidate is then routed to ``exclude`` (the
counterparty is on the excluded list), ``send`` (its memo carries an
allow-listed keyword) or ``hold``.

Input tables may carry exact repeated rows (overlapping extracts); every
operator drops them after its filters and projection, so the de-duplication
shuffle carries only the columns the result needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SyncConfig
from ..functions.dates import since
from ..functions.rows import drop_copies
from ..functions.status import APPROVED, SYNCED, is_active
from ..functions.text import equals_ignore_case, has_text
from ..sizing import bounded_broadcast
from .matching import LITERAL, active_keywords, with_exists_flag, with_keyword_hit
from .skew import join_on_spread_key

ROUTE_EXCLUDE, ROUTE_SEND, ROUTE_HOLD = "exclude", "send", "hold"


def active_master(org: DataFrame, memo_filter: DataFrame, account_master: DataFrame) -> DataFrame:
    """Active (approved and enabled) rows of every master table, tagged by source."""
    parts = [
        org.where(is_active()).select(
            F.lit("org").alias("source"), F.lit("").alias("kind"), F.col("org_id").alias("id")
        ),
        memo_filter.where(is_active()).select(
            F.lit("memo_filter").alias("source"), F.lit("").alias("kind"), F.col("filter_id").alias("id")
        ),
        account_master.where(is_active()).select(
            F.lit("account_master").alias("source"), F.col("kind"), F.col("id")
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def org_allowed(cfg: SyncConfig = DEFAULT_CONFIG):
    """Org is on the allow-list by code and is approved and enabled."""
    return F.col("org_code").isin(list(cfg.allowed_org_codes)) & is_active()


def allowed_orgs(org: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Allowed, active orgs (org_id, org_code), broadcast after a size check."""
    return bounded_broadcast(org.where(org_allowed(cfg)).select("org_id", "org_code"), cfg.broadcast_max_rows)


def since_date(bank: DataFrame, start=None, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bank lines with txn_ts on or after the start day's midnight (no bound when blank or bad)."""
    return drop_copies(bank.where(since("txn_ts", start)).select("txn_id", "txn_ts"), cfg.inputs_unique)


def excluded_counterparty(bank: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flag lines whose counterparty equals an excluded name, ignoring case, NULL as ''."""
    return drop_copies(bank.select(
        "txn_id", "cp_name", equals_ignore_case("cp_name", cfg.excluded_names).alias("is_excluded")
    ), cfg.inputs_unique)


def allowed_org_join(bank: DataFrame, org: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Left form: every line with its org code and whether that org is allowed and active."""
    orgs = bounded_broadcast(
        org.select("org_id", "org_code", org_allowed(cfg).alias("org_allowed")), cfg.broadcast_max_rows
    )
    lines = drop_copies(bank.select("txn_id", "org_id"), cfg.inputs_unique)
    return lines.join(orgs, "org_id", "left").select(
        "txn_id", "org_id", "org_code", F.coalesce(F.col("org_allowed"), F.lit(False)).alias("org_allowed")
    )


def approved_serials(claim: DataFrame, claim_line: DataFrame) -> DataFrame:
    """Distinct serial numbers cited by lines of approved claims.

    De-duplicated before it meets the bank lines, so a hot serial (blank
    serials are common) joins to one row instead of fanning out.
    """
    approved = claim.where(F.col("doc_status") == APPROVED).select("claim_id")
    return (
        claim_line.where(F.col("serial_no").isNotNull())
        .select("claim_id", "serial_no")
        .join(approved, "claim_id", "left_semi")
        .select("serial_no")
        .distinct()
    )


def with_claimed_flag(lines: DataFrame, claim: DataFrame, claim_line: DataFrame, bank: DataFrame, out: str = "is_claimed",
                      blank_never_claimed: bool = False) -> DataFrame:
    """Add whether the line's serial is cited by an approved claim (exact comparison).

    NULL serials equal nothing. With ``blank_never_claimed`` white-space-only
    serials are unclaimed too (the manual gate's rule); otherwise '' equals ''.
    ``bank`` is the table that the lines come from.
    """
    serials = approved_serials(claim, claim_line).select(F.col("serial_no").alias("_value"), F.lit(True).alias(out))
    joinable = has_text("serial_no") if blank_never_claimed else None
    flagged = join_on_spread_key(lines, serials, "serial_no", "txn_id", bank, "left", joinable)
    return flagged.withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def unclaimed_txns(bank: DataFrame, claim: DataFrame, claim_line: DataFrame,
                   cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct line with whether an approved claim cites its serial."""
    lines = drop_copies(bank.select("txn_id", "serial_no"), cfg.inputs_unique)
    return with_claimed_flag(lines, claim, claim_line, bank).select("txn_id", "serial_no", "is_claimed")


def without_claimed(lines: DataFrame, claim: DataFrame, claim_line: DataFrame, bank: DataFrame) -> DataFrame:
    """Lines whose serial no approved claim cites; NULL serials always pass."""
    serials = approved_serials(claim, claim_line).select(F.col("serial_no").alias("_value"))
    return join_on_spread_key(lines, serials, "serial_no", "txn_id", bank, "left_anti")


CANDIDATE_COLUMNS = ["txn_id", "bill_no", "memo", "cp_name", "org_id", "credit"]


def bank_candidates(bank: DataFrame, org: DataFrame, claim: DataFrame, claim_line: DataFrame,
                    start=None, cfg: SyncConfig = DEFAULT_CONFIG, extra_columns=()) -> DataFrame:
    """Lines the scheduled sync may consider.

    Pending (sync_status = 0; NULL does not qualify), approved, credit > 0,
    allowed active org, on or after the optional start day, and serial not
    cited by an approved claim. The filters reach the Parquet scan.
    """
    cols = list(dict.fromkeys(CANDIDATE_COLUMNS + ["serial_no"] + list(extra_columns)))
    lines = (
        bank.where(
            (F.col("sync_status") == 0)
            & (F.col("doc_status") == APPROVED)
            & (F.col("credit") > 0)
            & since("txn_ts", start)
        )
        .select(*cols)
        .transform(lambda df: drop_copies(df, cfg.inputs_unique))
        .join(allowed_orgs(org, cfg).select("org_id"), "org_id", "left_semi")
    )
    out = [c for c in cols if c != "serial_no"] + (["serial_no"] if "serial_no" in extra_columns else [])
    return without_claimed(lines, claim, claim_line, bank).select(*out)


def route_candidates(candidates: DataFrame, memo_filter: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Route candidates to exclude, send or hold; no rows at all without a usable keyword.

    Exclusion is checked first, ignoring case; then a literal, case-sensitive
    keyword hit sends the line; everything else is held for a later run.
    """
    # An uncorrelated EXISTS: Spark evaluates it once with a one-row limit.
    spark = candidates.sparkSession
    guarded = spark.sql("SELECT c.* FROM {c} c WHERE EXISTS (SELECT 1 FROM {k})", c=candidates,
                        k=active_keywords(memo_filter))
    flagged = with_keyword_hit(guarded, memo_filter, LITERAL, out="_hit")
    route = (
        F.when(equals_ignore_case("cp_name", cfg.excluded_names), F.lit(ROUTE_EXCLUDE))
        .when(F.col("_hit"), F.lit(ROUTE_SEND))
        .otherwise(F.lit(ROUTE_HOLD))
    )
    return flagged.withColumn("route", route).drop("_hit")


def route_bank_txns(bank: DataFrame, org: DataFrame, memo_filter: DataFrame, claim: DataFrame,
                    claim_line: DataFrame, start=None, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """The scheduled bank sync's decision for each candidate: exclude, send or hold."""
    cands = bank_candidates(bank, org, claim, claim_line, start, cfg)
    return route_candidates(cands, memo_filter, cfg).select("txn_id", "bill_no", "route")


def manual_bank_gate(bank: DataFrame, org: DataFrame, claim: DataFrame, claim_line: DataFrame,
                     selection: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """First failing check for each selected line of a manual sync.

    Order: org not allowed or inactive, no credit, serial claimed (blank
    serials never are), already synced. Approval, exclusion and keywords are
    not checked here. Each selected line gets its own reason, so one
    rejection does not stop the rest.
    """
    picked = bounded_broadcast(selection.select("txn_id").distinct(), cfg.broadcast_max_rows)
    lines = (
        bank.select("txn_id", "bill_no", "org_id", "credit", "serial_no", "sync_status")
        .join(picked, "txn_id", "left_semi")
        .transform(lambda df: drop_copies(df, cfg.inputs_unique))
    )
    orgs = allowed_orgs(org, cfg).select("org_id", F.lit(True).alias("_org_ok"))
    lines = lines.join(orgs, "org_id", "left")
    lines = with_claimed_flag(lines, claim, claim_line, bank, out="_claimed", blank_never_claimed=True)
    reason = (
        F.when(F.col("_org_ok").isNull(), F.lit("org_not_allowed"))
        .when(F.col("credit").isNull() | (F.col("credit") <= 0), F.lit("no_credit"))
        .when(F.col("_claimed"), F.lit("claimed"))
        .when(F.coalesce(F.col("sync_status") == SYNCED, F.lit(False)), F.lit("already_synced"))
        .otherwise(F.lit(""))
    )
    return lines.withColumn("reject_reason", reason).drop("_org_ok", "_claimed")


__all__ = [
    "active_master", "active_keywords", "since_date", "excluded_counterparty", "allowed_org_join",
    "approved_serials", "unclaimed_txns", "bank_candidates", "route_candidates", "route_bank_txns",
    "manual_bank_gate", "with_exists_flag",
]
