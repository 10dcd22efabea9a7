"""Claim reconciliation: pool payment claims by batch key and check them against the bank amount.

A payment claim claims all or part of a bank amount. Claims that share a
batch key (bank amount, payer, org, and the account and settle type of the
claim's first line) are pooled; a pool whose claimed amounts add up to the
bank amount within the tolerance becomes one receipt. Every step is a
join or an aggregation over the whole claim tables: the batch sums use
partial (map-side) aggregation, so a hot key with many claims does not
land in one task, and serial lookups join to de-duplicated serials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SyncConfig
from ..functions.dates import ntz_literal
from ..functions.status import APPROVED, is_active
from ..functions.text import has_text, nz, same_text
from ..sizing import bounded_broadcast
from .skew import join_on_spread_key

BATCH_KEY = ["bank_amount", "payer_id", "org_id", "account_id", "settle_type_id"]
IN_REVIEW = "B"

COMPLETE, SHORT, OVER, INVALID = "complete", "short", "over", "invalid"


def first_claim_line(claim_line: DataFrame) -> DataFrame:
    """The line with the lowest line_id of each claim, all columns unchanged.

    ``row_number() = 1`` plans with a per-partition group limit before the
    shuffle, so only one candidate per claim and partition is moved.
    """
    w = Window.partitionBy("claim_id").orderBy("line_id")
    return (
        claim_line.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
        .select("claim_id", "line_id", "serial_no", "account_id", "settle_type_id", "cp_account", "cp_bank", "cp_name")
    )


def keyed_claims(claim: DataFrame, claim_line: DataFrame) -> DataFrame:
    """Claims with a first line and a complete batch key, plus that line's serial."""
    first = first_claim_line(claim_line).select(
        "claim_id", "account_id", "settle_type_id", F.col("serial_no").alias("first_serial")
    )
    return claim.join(first, "claim_id", "inner").dropna(subset=BATCH_KEY)


def claim_batch_keys(claim: DataFrame, claim_line: DataFrame) -> DataFrame:
    """Distinct batch keys with the number of claims (any status) carrying each."""
    return keyed_claims(claim, claim_line).groupBy(*BATCH_KEY).agg(F.count(F.lit(1)).alias("n_claims"))


def pushed_claim_ids(receipt_source: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Claim ids already linked from a receipt under the claim source type."""
    return (
        receipt_source.where(F.col("src_type") == cfg.claim_src_type)
        .select(F.col("src_id").alias("claim_id"))
        .distinct()
    )


def unpushed_claims(claim: DataFrame, receipt_source: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Claims with no receipt link of the claim type (links of other types do not count)."""
    return claim.join(pushed_claim_ids(receipt_source, cfg), "claim_id", "left_anti").select("claim_id", "bill_no")


def claims_after_cutoff(claim_line: DataFrame, bank: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Claims that have a line and none pointing at a bank line dated before the cutoff.

    Lines point at bank lines by exact serial equality (NULL equals nothing).
    The bank side is reduced to distinct early serials first, so shared or
    blank serials never multiply rows, and serials on very many lines are spread.
    """
    early = (
        bank.where((F.col("txn_ts") < ntz_literal(cfg.claim_cutoff)) & F.col("serial_no").isNotNull())
        .select(F.col("serial_no").alias("_value"))
        .distinct()
    )
    cited = claim_line.select("line_id", "claim_id", "serial_no").where(F.col("serial_no").isNotNull())
    early_claims = join_on_spread_key(cited, early, "serial_no", "line_id", claim_line, "left_semi").select("claim_id").distinct()
    return claim_line.select("claim_id").distinct().join(early_claims, "claim_id", "left_anti")


def batch_members(keyed: DataFrame, claim_line: DataFrame, receipt_source: DataFrame, bank: DataFrame,
                  cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keyed claims eligible for pooling: in review or approved, unpushed, after the cutoff, with a serial."""
    members = keyed.where(F.col("doc_status").isin(IN_REVIEW, APPROVED) & has_text("first_serial"))
    members = members.join(pushed_claim_ids(receipt_source, cfg), "claim_id", "left_anti")
    return members.join(claims_after_cutoff(claim_line, bank, cfg), "claim_id", "left_semi")


def batch_status(claimed_sum: Column, bank_amount: Column, n_missing: Column, tolerance) -> Column:
    """complete within the tolerance (inclusive, exact decimals), else short or over; invalid on a NULL claim."""
    return (
        F.when(n_missing > 0, F.lit(INVALID))
        .when(F.abs(claimed_sum - bank_amount) <= F.lit(tolerance), F.lit(COMPLETE))
        .when(claimed_sum < bank_amount, F.lit(SHORT))
        .otherwise(F.lit(OVER))
    )


def reconcile_batches(members: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG, key: tuple[str, ...] = tuple(BATCH_KEY)) -> DataFrame:
    """One row per batch key with members: count, exact decimal sum and status."""
    agg = members.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.sum("claimed_amount").alias("claimed_sum"),
        (F.count(F.lit(1)) - F.count("claimed_amount")).alias("_missing"),
        F.min("claim_id").alias("first_claim_id"),
    )
    return agg.withColumn(
        "status", batch_status(F.col("claimed_sum"), F.col("bank_amount"), F.col("_missing"), cfg.tolerance)
    ).drop("_missing")


def transfers_of_unbalanced_batches(members: DataFrame, batches: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """The transfers that pool under one batch key and so never balance, each judged on its own serial number.

    Splits the members of every batch that is over its bank amount or has a claim
    without an amount. Columns as in ``reconcile_batches``, plus first_serial.
    """
    stuck = batches.where(F.col("status").isin(OVER, INVALID)).select(*BATCH_KEY)
    return reconcile_batches(members.join(stuck, BATCH_KEY, "left_semi"), cfg, (*BATCH_KEY, "first_serial"))


def build_receipts(members: DataFrame, batches: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG,
                   key: tuple[str, ...] = tuple(BATCH_KEY)) -> DataFrame:
    """One receipt per complete batch (keyed by its lowest claim id); one row per member claim."""
    complete = batches.where(F.col("status") == COMPLETE).select(
        *key, F.col("first_claim_id").alias("receipt_key"), F.col("claimed_sum").alias("receipt_amount")
    )
    return members.join(complete, list(key), "inner").select(
        "claim_id",
        "receipt_key",
        F.col("claimed_amount").alias("line_amount"),
        "receipt_amount",
        F.lit(cfg.claim_src_type).alias("src_type"),
        *BATCH_KEY,
    )


def _name_column(cfg: SyncConfig) -> str:
    return "name_en" if cfg.locale == 1033 else "name_zh"


def claim_bank_info(claim_line: DataFrame, account_master: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bank details of each claim from its first line, with the own account's code and local name."""
    accounts = bounded_broadcast(
        account_master.where(F.col("kind") == "account").select(
            F.col("id").alias("account_id"),
            F.col("code").alias("_code"),
            F.col(_name_column(cfg)).alias("_name"),
        ),
        cfg.broadcast_max_rows,
    )
    first = first_claim_line(claim_line)
    return first.join(accounts, "account_id", "left").select(
        "claim_id",
        "settle_type_id",
        "account_id",
        nz("_code").alias("account_code"),
        nz("_name").alias("account_name"),
        nz("cp_account").alias("cp_account"),
        nz("cp_bank").alias("cp_bank"),
        nz("cp_name").alias("cp_name"),
    )


def sync_claim_details(claim_detail: DataFrame, info: DataFrame) -> DataFrame:
    """Copy each claim's bank details onto its allocation rows and flag the rows that change.

    Settle type is copied only when the claim's is > 0; account and the three
    counterparty fields are always copied. Details of claims without a line
    keep their values. Text compares with NULL equal to ''.
    """
    src = info.select(
        "claim_id",
        F.lit(True).alias("_has"),
        F.col("settle_type_id").alias("_settle"),
        F.col("account_id").alias("_acc"),
        F.col("cp_account").alias("_cpa"),
        F.col("cp_bank").alias("_cpb"),
        F.col("cp_name").alias("_cpn"),
    )
    d = claim_detail.join(src, "claim_id", "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    new = {
        "settle_type_id": F.when(has & (F.col("_settle") > 0), F.col("_settle")).otherwise(F.col("settle_type_id")),
        "account_id": F.when(has, F.col("_acc")).otherwise(F.col("account_id")),
        "cp_account": F.when(has, F.col("_cpa")).otherwise(F.col("cp_account")),
        "cp_bank": F.when(has, F.col("_cpb")).otherwise(F.col("cp_bank")),
        "cp_name": F.when(has, F.col("_cpn")).otherwise(F.col("cp_name")),
    }
    changed = None
    for name, value in new.items():
        diff = ~same_text(value, F.col(name))
        changed = diff if changed is None else (changed | diff)
    return d.select(
        "detail_id",
        "claim_id",
        *[v.alias(k) for k, v in new.items()],
        changed.alias("changed"),
    )


def advance_status(claim: DataFrame, failures: DataFrame | None = None) -> DataFrame:
    """Approve each saved claim: C stays, B is audited, anything else is submitted then audited.

    Case does not matter, and an approved claim keeps its status as stored.

    ``failures`` (claim_id, step) names steps that fail; such a claim stops at
    its first failing step, keeps the status reached before it, and reports
    the step with its bill number.
    """
    doc = F.col("doc_status")
    state = F.upper(doc)
    planned = (
        F.when(state == APPROVED, F.array().cast("array<string>"))
        .when(state == IN_REVIEW, F.array(F.lit("audit")))
        .otherwise(F.array(F.lit("submit"), F.lit("audit")))
    )
    c = claim.select("claim_id", "bill_no", "doc_status").withColumn("_planned", planned)
    if failures is None:
        c = c.withColumn("_failed", F.lit(None).cast("array<string>"))
    else:
        f = failures.groupBy("claim_id").agg(F.collect_set("step").alias("_failed"))
        c = c.join(f, "claim_id", "left")
    failing = F.filter("_planned", lambda s: F.coalesce(F.array_contains(F.col("_failed"), s), F.lit(False)))
    c = c.withColumn("_fail_step", F.try_element_at(failing, F.lit(1)))
    idx = F.array_position("_planned", F.col("_fail_step"))
    done = F.when(F.col("_fail_step").isNull(), F.col("_planned")).otherwise(
        F.slice("_planned", 1, (idx - 1).cast("int"))
    )
    new_status = (
        F.when((state == APPROVED) | (F.col("_fail_step") == "submit"), doc)
        .when(F.col("_fail_step").isNull(), F.lit(APPROVED))
        .when(state == IN_REVIEW, doc)
        .otherwise(F.lit(IN_REVIEW))
    )
    error = F.when(F.col("_fail_step").isNotNull(), F.concat_ws(" ", F.col("_fail_step"), F.col("bill_no")))
    return c.select(
        "claim_id",
        F.array_join(done, ",").alias("steps"),
        new_status.alias("new_status"),
        error.alias("error"),
    )


def fill_receipt_bank_info(receipt_lines: DataFrame, info: DataFrame) -> DataFrame:
    """Bank account and counterparty fields of each receipt line, from its source claim.

    When the claim has no bank info, the claim with the lowest id in the same
    receipt whose account is set (> 0) supplies it and ``used_fallback`` is
    true. The account code is given only for a set account.
    """
    fields = ["account_id", "account_code", "cp_account", "cp_bank", "cp_name"]
    own = info.select("claim_id", *[F.col(f).alias(f"_o_{f}") for f in fields], F.lit(True).alias("_o_has"))
    lines = receipt_lines.select("claim_id", "receipt_key").join(own, "claim_id", "left")
    # Fallback per receipt: lowest claim id among its members with a set account.
    member_info = receipt_lines.select("claim_id", "receipt_key").join(info, "claim_id", "inner")
    fallback = (
        member_info.where(F.col("account_id") > 0)
        .groupBy("receipt_key")
        .agg(F.min(F.struct("claim_id", *fields)).alias("_fb"))
    )
    lines = lines.join(fallback, "receipt_key", "left")
    has_own = F.coalesce(F.col("_o_has"), F.lit(False))

    def pick(f: str) -> Column:
        return F.when(has_own, F.col(f"_o_{f}")).otherwise(F.col(f"_fb.{f}"))

    acc = pick("account_id")
    return lines.select(
        "claim_id",
        "receipt_key",
        acc.alias("account_id"),
        F.when(acc.isNull(), F.lit(None).cast("string"))
        .when(acc > 0, nz(pick("account_code")))
        .otherwise(F.lit(""))
        .alias("account_code"),
        pick("cp_account").alias("cp_account"),
        pick("cp_bank").alias("cp_bank"),
        pick("cp_name").alias("cp_name"),
        (~has_own & F.col("_fb").isNotNull()).alias("used_fallback"),
    )


def resolve_inner_account(info: DataFrame, account_master: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Internal account of each claim's own account: match on code, local name or id; lowest active id wins.

    The disjunctive match is split into three broadcast equi-joins and a
    union, so no nested-loop join is needed.
    """
    inner = bounded_broadcast(
        account_master.where((F.col("kind") == "inner_account") & is_active()).select(
            F.col("id").alias("_iid"), F.col("code").alias("_icode"), F.col(_name_column(cfg)).alias("_iname")
        ),
        cfg.broadcast_max_rows,
    )
    want = info.where(F.col("account_id") > 0).select("claim_id", "account_id", "account_code", "account_name")
    by_code = want.join(inner, want.account_code == inner._icode).select("claim_id", "_iid")
    by_name = want.join(inner, want.account_name == inner._iname).select("claim_id", "_iid")
    by_id = want.join(inner, want.account_id == inner._iid).select("claim_id", "_iid")
    best = by_code.unionByName(by_name).unionByName(by_id).groupBy("claim_id").agg(F.min("_iid").alias("_best"))
    out = info.select("claim_id", "account_id").join(best, "claim_id", "left")
    unset = F.col("account_id") <= 0
    return out.select(
        "claim_id",
        "account_id",
        F.when(unset, F.lit(0).cast("long")).otherwise(F.col("_best")).alias("inner_id"),
        F.when(~unset & F.col("_best").isNull(), F.lit("no_inner_account")).alias("error"),
    )


def account_gaps(claim_line: DataFrame, account_master: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per first-line account id: claims using it, whether it is unset, and its hits in the other masters."""
    per_acc = first_claim_line(claim_line).groupBy("account_id").agg(F.count(F.lit(1)).alias("n_claims"))
    am = account_master.select("kind", "id", "linked_account_id")
    by_id = am.where(F.col("kind").isin("account", "cash_account", "entry_account")).groupBy(
        F.col("id").alias("account_id")
    ).agg(
        F.count(F.when(F.col("kind") == "account", 1)).alias("in_account"),
        F.count(F.when(F.col("kind") == "cash_account", 1)).alias("in_cash"),
        F.count(F.when(F.col("kind") == "entry_account", 1)).alias("in_entry"),
    )
    links = (
        am.where(F.col("kind") == "bank_link")
        .select(F.explode(F.array_distinct(F.array("id", "linked_account_id"))).alias("account_id"), "id")
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("in_bank_link"))
    )
    masters = bounded_broadcast(by_id.join(links, "account_id", "full_outer"), cfg.broadcast_max_rows)
    out = per_acc.join(masters, "account_id", "left")
    return out.select(
        "account_id",
        "n_claims",
        (F.col("account_id") <= 0).alias("is_unset"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("in_account", "in_cash", "in_bank_link", "in_entry")],
    )


def account_samples(account_master: DataFrame, n: int = 5) -> DataFrame:
    """The n lowest-id enabled internal accounts and the n lowest-id cash accounts."""
    inner = account_master.where((F.col("kind") == "inner_account") & (F.col("forbid_status") == "A"))
    cash = account_master.where(F.col("kind") == "cash_account")
    w = Window.partitionBy("kind").orderBy("id")
    both = inner.unionByName(cash).select("kind", "id", "code")
    return both.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)
