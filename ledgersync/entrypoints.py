"""Ready-to-run jobs over a folder of input tables: each takes (spark, base_dir) and returns a DataFrame.

These bind the operators to the input layout ``<base_dir>/<table>.parquet``
and to the default configuration, and give every result explicit column
types. Jobs that write (new table versions, logs, receipts) write into a
fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .config import DEFAULT_CONFIG
from .operators import audit as A
from .operators import bank as B
from .operators import bills as P
from .operators import claims as C
from .operators import installments as I
from .operators import matching as M
from .operators import open_items as OI
from .operators import outbox as O
from .operators import reports as R
from .operators import responses as RS
from .operators.ids import assign_ids as _assign_ids
from .operators.ids import max_id
from .operators.release import sequential_batch_release as _sequential_batch_release
from .plans.installment_rebuild import run_replace_installments
from .plans.loading import run_upsert_bank_txn, run_validate_bank_txn
from .plans.reconciliation import (
    run_build_receipts,
    run_claims_to_receipts,
    run_settle_pooled_transfers,
    run_settle_saved_claims,
)
from .plans.recovery import run_recover_sync_status
from .sources import documents as D
from .sources.store import TableStore, shared_folder
from .sources.tables import Tables, scan_table as _scan_table, stream_path
from .streaming.claim_batches import run_stream_claim_batches
from .streaming.monitor import run_delivery_monitor

CFG = DEFAULT_CONFIG


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the named columns in order, cast to the declared types."""
    schema = T.StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, shared_folder(spark, name))


# -- scans, masters, bank sync ------------------------------------------------

def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    pred = (F.col("sync_status") == 0) & (F.col("doc_status") == "C") & (F.col("credit") > 0)
    df = _scan_table(spark, base_dir, "bank_txn", B.CANDIDATE_COLUMNS, predicate=pred)
    return conform(df, "txn_id long, bill_no string, memo string, cp_name string, org_id long, credit decimal(18,2)")


def active_master(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(B.active_master(t.org, t.memo_filter, t.account_master), "source string, kind string, id long")


def since_date(spark, base_dir):
    return conform(B.since_date(_t(spark, base_dir).bank_txn, "2026-03-01 15:00"), "txn_id long, txn_ts timestamp_ntz")


def active_keywords(spark, base_dir):
    return conform(M.active_keywords(_t(spark, base_dir).memo_filter), "keyword string")


def excluded_counterparty(spark, base_dir):
    return conform(B.excluded_counterparty(_t(spark, base_dir).bank_txn, CFG), "txn_id long, cp_name string, is_excluded boolean")


def allowed_org_join(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(B.allowed_org_join(t.bank_txn, t.org, CFG), "txn_id long, org_id long, org_code string, org_allowed boolean")


def unclaimed_txns(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(B.unclaimed_txns(t.bank_txn, t.claim, t.claim_line), "txn_id long, serial_no string, is_claimed boolean")


def keyword_match(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(M.keyword_match(t.bank_txn, t.memo_filter), "txn_id long, mode string, keyword_hit boolean")


def bank_candidates(spark, base_dir):
    t = _t(spark, base_dir)
    df = B.bank_candidates(t.bank_txn, t.org, t.claim, t.claim_line, None, CFG)
    return conform(df, "txn_id long, bill_no string, memo string, cp_name string, org_id long, credit decimal(18,2)")


def route_bank_txns(spark, base_dir):
    t = _t(spark, base_dir)
    df = B.route_bank_txns(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line, None, CFG)
    return conform(df, "txn_id long, bill_no string, route string")


# -- audit --------------------------------------------------------------------

AUDIT_ALL_DDL = (
    "txn_id long, bill_no string, txn_ts timestamp_ntz, memo string, cp_name string, serial_no string, "
    "credit decimal(18,2), debit decimal(18,2), org_code string, org_name string, doc_status_label string, "
    "g1 int, g2 int, g3 int, g4 int, g5 int, g6 int, sync_status_raw int, sync_status_label string, "
    "is_synced int, last_synced_at timestamp_ntz, auto_ok int, manual_ok int, block_reason string"
)
AUDIT_ALLOWED_DDL = (
    "txn_id long, bill_no string, txn_ts timestamp_ntz, org_code string, doc_status_label string, "
    "g1 int, g2 int, g3 int, g4 int, g5 int, g6 int, keywords_configured int, sync_status_raw int, "
    "sync_status_label string, is_synced int, last_synced_at timestamp_ntz, auto_ok int, manual_ok int, "
    "auto_reason string, manual_reason string"
)


def _audit_all(t: Tables) -> DataFrame:
    return A.audit_all_orgs(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line, t.sync_log, CFG)


def _audit_allowed(t: Tables) -> DataFrame:
    return A.audit_allowed_orgs(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line, CFG)


def decode_status(spark, base_dir):
    return conform(
        A.decode_status(_t(spark, base_dir).bank_txn),
        "txn_id long, doc_status_label string, sync_status_raw int, sync_status_label string, is_synced int",
    )


def latest_sync(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(A.latest_sync(t.bank_txn, t.sync_log), "txn_id long, bill_no string, last_synced_at timestamp_ntz")


def audit_all_orgs(spark, base_dir):
    return conform(_audit_all(_t(spark, base_dir)), AUDIT_ALL_DDL)


def audit_allowed_orgs(spark, base_dir):
    return conform(_audit_allowed(_t(spark, base_dir)), AUDIT_ALLOWED_DDL)


def missing_keyword(spark, base_dir):
    return conform(A.missing_keyword(_audit_all(_t(spark, base_dir))), "txn_id long, bill_no string, memo string, org_code string")


def eligible_not_sent(spark, base_dir):
    return conform(A.eligible_not_sent(_audit_all(_t(spark, base_dir))), "txn_id long, bill_no string, sync_status_raw int")


def failed_syncs(spark, base_dir):
    return conform(A.failed_syncs(_audit_all(_t(spark, base_dir))),
                   "txn_id long, bill_no string, org_code string, last_synced_at timestamp_ntz")


def block_reason_counts(spark, base_dir):
    return conform(A.block_reason_counts(_audit_all(_t(spark, base_dir))), "block_reason string, n long")


def keyword_hit_counts(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(A.keyword_hit_counts(t.bank_txn, t.memo_filter, CFG), "keyword string, n long")


def audit_recent(spark, base_dir):
    return conform(A.audit_recent(_audit_allowed(_t(spark, base_dir)), 100), "txn_id long, txn_ts timestamp_ntz, pos int")


def route_audit_gaps(spark, base_dir):
    t = _t(spark, base_dir)
    routes = B.route_bank_txns(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line, None, CFG)
    return conform(A.route_audit_gaps(routes, _audit_allowed(t)), "txn_id long, routed_send boolean, auto_ok int")


# -- outbox and responses -----------------------------------------------------

RECORD_DDL = "txn_id long, " + ", ".join(f"{f} string" for f in O.RECORD_FIELDS)


def send_lines(t: Tables) -> DataFrame:
    """Candidates routed 'send', with the bank columns a collection record needs."""
    cands = B.bank_candidates(t.bank_txn, t.org, t.claim, t.claim_line, None, CFG, extra_columns=O.RECORD_INPUT)
    return B.route_candidates(cands, t.memo_filter, CFG).where(F.col("route") == B.ROUTE_SEND)


def collection_record(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(O.collection_record(send_lines(t), t.org, CFG), RECORD_DDL)


def collection_outbox(spark, base_dir):
    t = _t(spark, base_dir)
    records = O.collection_record(send_lines(t), t.org, CFG)
    return conform(O.collection_outbox(records, CFG), "txn_id long, request string, body string, md5 string")


def classify_collection_response(spark, base_dir):
    return conform(O.classify_collection_response(_t(spark, base_dir).sync_log), "log_id long, bill_no string, success boolean")


def run_summary(spark, base_dir):
    return conform(O.run_summary(_t(spark, base_dir).sync_log), "channel string, succeeded long, failed long")


def classify_workflow_response(spark, base_dir):
    return conform(P.classify_workflow_response(_t(spark, base_dir).sync_log),
                   "log_id long, bill_no string, outcome string, logged_success boolean")


# -- payments and refunds -----------------------------------------------------

def payment_candidates(spark, base_dir):
    return conform(P.payment_candidates(_t(spark, base_dir).pay_bill), "bill_id long, process_id string")


def refund_candidates(spark, base_dir):
    return conform(P.refund_candidates(_t(spark, base_dir).pay_bill), "bill_id long, process_id string")


def workflow_queue(spark, base_dir):
    return conform(P.workflow_queue(_t(spark, base_dir).pay_bill), "kind string, bill_id long, process_id string")


def workflow_outbox(spark, base_dir):
    queue = P.workflow_queue(_t(spark, base_dir).pay_bill)
    return conform(P.workflow_outbox(queue, CFG), "kind string, bill_id long, url string, method string")


def retry_backlog(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(P.retry_backlog(t.pay_bill, t.sync_log),
                   "kind string, bill_id long, process_id string, n_attempts long, last_attempt_at timestamp_ntz")


# -- claims and receipts ------------------------------------------------------

KEY_DDL = "bank_amount decimal(18,2), payer_id long, org_id long, account_id long, settle_type_id long"


def _members(t: Tables) -> DataFrame:
    return C.batch_members(C.keyed_claims(t.claim, t.claim_line), t.claim_line, t.receipt_source, t.bank_txn, CFG)


def _receipt_lines(t: Tables) -> DataFrame:
    members = _members(t)
    return C.build_receipts(members, C.reconcile_batches(members, CFG), CFG)


def first_claim_line(spark, base_dir):
    return conform(
        C.first_claim_line(_t(spark, base_dir).claim_line),
        "claim_id long, line_id long, serial_no string, account_id long, settle_type_id long, cp_account string, "
        "cp_bank string, cp_name string",
    )


def claim_batch_keys(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(C.claim_batch_keys(t.claim, t.claim_line), KEY_DDL + ", n_claims long")


def batch_members(spark, base_dir):
    return conform(_members(_t(spark, base_dir)), "claim_id long, " + KEY_DDL)


def reconcile_batches(spark, base_dir):
    return conform(C.reconcile_batches(_members(_t(spark, base_dir)), CFG),
                   KEY_DDL + ", n_claims long, claimed_sum decimal(28,2), status string")


def unpushed_claims(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(C.unpushed_claims(t.claim, t.receipt_source, CFG), "claim_id long, bill_no string")


def claims_after_cutoff(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(C.claims_after_cutoff(t.claim_line, t.bank_txn, CFG), "claim_id long")


INFO_DDL = ("claim_id long, settle_type_id long, account_id long, account_code string, account_name string, "
            "cp_account string, cp_bank string, cp_name string")


def claim_bank_info(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(C.claim_bank_info(t.claim_line, t.account_master, CFG), INFO_DDL)


def sync_claim_details(spark, base_dir):
    t = _t(spark, base_dir)
    info = C.claim_bank_info(t.claim_line, t.account_master, CFG)
    return conform(
        C.sync_claim_details(t.claim_detail, info),
        "detail_id long, claim_id long, settle_type_id long, account_id long, cp_account string, cp_bank string, "
        "cp_name string, changed boolean",
    )


def advance_status(spark, base_dir):
    return conform(C.advance_status(_t(spark, base_dir).claim), "claim_id long, steps string, new_status string, error string")


def build_receipts(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(
        run_build_receipts(t, _store(spark, "build_receipts")),
        "claim_id long, receipt_key long, line_amount decimal(18,2), receipt_amount decimal(28,2), src_type string",
    )


def settle_saved_claims(spark, base_dir):
    """Receipts for the claims that are not approved yet, with the step that failed, if any."""
    t = _t(spark, base_dir)
    saved = t.claim.where(~F.coalesce(F.col("doc_status") == "C", F.lit(False)))
    return conform(
        run_settle_saved_claims(t, _store(spark, "settle_saved_claims"), saved, t.operation_message),
        "first_claim_id long, n_claims long, amount decimal(28,2), failed_step string, receipt_status string, error string",
    )


def settle_pooled_transfers(spark, base_dir):
    """Transfers of batches that never balance, each settled on its own serial number."""
    t = _t(spark, base_dir)
    return conform(
        run_settle_pooled_transfers(t, _store(spark, "settle_pooled_transfers")),
        "first_claim_id long, serial_no string, bank_amount decimal(18,2), n_claims long, claimed_sum decimal(28,2), status string",
    )


def recover_sync_status(spark, base_dir):
    """Bank lines and bills whose status does not match the logged deliveries."""
    t = _t(spark, base_dir)
    return conform(run_recover_sync_status(t, _store(spark, "recover_sync_status")),
                   "kind string, id long, old_status int, new_status int")


def fill_receipt_bank_info(spark, base_dir):
    t = _t(spark, base_dir)
    info = C.claim_bank_info(t.claim_line, t.account_master, CFG)
    return conform(
        C.fill_receipt_bank_info(_receipt_lines(t), info),
        "claim_id long, receipt_key long, account_id long, account_code string, cp_account string, cp_bank string, "
        "cp_name string, used_fallback boolean",
    )


def assign_ids(spark, base_dir):
    t = _t(spark, base_dir)
    rows = _receipt_lines(t).select("claim_id")
    return conform(_assign_ids(rows, ["claim_id"], max_id(t.receipt_source, "link_id")), "claim_id long, new_id long")


def resolve_inner_account(spark, base_dir):
    t = _t(spark, base_dir)
    info = C.claim_bank_info(t.claim_line, t.account_master, CFG)
    return conform(C.resolve_inner_account(info, t.account_master, CFG),
                   "claim_id long, account_id long, inner_id long, error string")


def account_gaps(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(
        C.account_gaps(t.claim_line, t.account_master, CFG),
        "account_id long, n_claims long, is_unset boolean, in_account long, in_cash long, in_bank_link long, in_entry long",
    )


def account_samples(spark, base_dir):
    return conform(C.account_samples(_t(spark, base_dir).account_master), "kind string, id long, code string, pos int")


def claims_to_receipts(spark, base_dir):
    t = _t(spark, base_dir)
    out = run_claims_to_receipts(t, _store(spark, "claims_to_receipts"), CFG)
    return conform(out, KEY_DDL + ", amount decimal(28,2), n_claims long, first_claim_id long")


def sequential_batch_release(spark, base_dir):
    t = _t(spark, base_dir)
    out = _sequential_batch_release(t.claim, t.claim_line, t.receipt_source, t.bank_txn, CFG)
    return conform(out, "claim_id long, release_no long, trigger_claim_id long")


# -- documents ----------------------------------------------------------------

def nest_documents(spark, base_dir):
    t = _t(spark, base_dir)
    return D.nest_documents(t.claim, t.claim_line, t.claim_detail)


def flatten_documents(spark, base_dir):
    return conform(
        D.flatten_documents(_t(spark, base_dir).purchase_order),
        "po_id long, po_no string, pos int, line_id long, seq int, material_id long, material_name string, "
        "base_unit_id long, price_unit_id long",
    )


# -- reports ------------------------------------------------------------------

def status_log_mismatch(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(R.status_log_mismatch(t.bank_txn, t.sync_log),
                   "txn_id long, sync_status int, legacy_status int, has_success_log boolean, issue string")


def bank_claim_coverage(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(R.bank_claim_coverage(t.bank_txn, t.claim, t.claim_line, CFG),
                   "txn_id long, credit decimal(18,2), n_claims long, claimed_total decimal(28,2), coverage string")


def duplicate_serials(spark, base_dir):
    return conform(R.duplicate_serials(_t(spark, base_dir).bank_txn),
                   "serial_no string, n_lines long, min_txn_id long, max_txn_id long, total_credit decimal(28,2)")


def top_unsynced_counterparties(spark, base_dir):
    return conform(R.top_unsynced_counterparties(_t(spark, base_dir).bank_txn, 20),
                   "cp_name string, n_lines long, total_credit decimal(28,2), rank int")


def sync_latency_quantiles(spark, base_dir):
    return conform(R.sync_latency_quantiles(_t(spark, base_dir).sync_log),
                   "channel string, p50_s double, p90_s double, p99_s double")


def approx_distinct_counterparties(spark, base_dir):
    return conform(R.approx_distinct_counterparties(_t(spark, base_dir).bank_txn), "org_id long, approx_accounts double")


def keyword_sole_hits(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(R.keyword_sole_hits(send_lines(t), t.memo_filter), "keyword string, n_hits long, n_sole long")


def late_arrivals(spark, base_dir):
    return conform(R.late_arrivals(_t(spark, base_dir).bank_txn),
                   "month string, n_lines long, n_late long, max_delay_days long")


def receipt_double_links(spark, base_dir):
    return conform(R.receipt_double_links(_t(spark, base_dir).receipt_source, CFG),
                   "claim_id long, n_links long, n_receipts long")


def unmatched_claim_serials(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(R.unmatched_claim_serials(t.claim_line, t.bank_txn), "line_id long, claim_id long, serial_no string")


def org_sync_summary(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(R.org_sync_summary(t.bank_txn, t.org, CFG),
                   "org_code string, sync_status_label string, n_lines long, total_credit decimal(28,2)")


# -- installments -------------------------------------------------------------

def enrich_plan(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(
        I.enrich_plan(t.purchase_order, t.plan_import),
        "po_id long, seq int, material_id long, material_seq int, line_id long, price_unit_id long, "
        "base_unit_id long, material_desc string, line_matched boolean",
    )


def replace_installments(spark, base_dir):
    t = _t(spark, base_dir)
    out = run_replace_installments(t, _store(spark, "replace_installments"))
    return conform(
        out,
        "po_id long, po_no string, source string, installment_id long, seq int, ratio decimal(23,10), "
        "amount decimal(18,2), is_prepay int, remarks string, material_id long, material_seq int, line_id long, "
        "qty decimal(18,2), base_qty decimal(18,2), price decimal(18,2), price_unit_id long, base_unit_id long, "
        "material_desc string",
    )


def plan_import_check(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(
        I.plan_import_check(t.purchase_order, t.plan_import),
        "po_id long, n_rows long, n_repeats long, ratio_sum decimal(33,10), ratio_ok boolean, order_exists boolean, "
        "n_unmatched long",
    )


# -- loading ------------------------------------------------------------------

def validate_bank_txn(spark, base_dir):
    t = _t(spark, base_dir)
    out = run_validate_bank_txn(t.bank_txn, t.org, _store(spark, "validate_bank_txn"), CFG)
    return conform(out, "txn_id long, reason string")


def upsert_bank_txn(spark, base_dir):
    t = _t(spark, base_dir)
    out = run_upsert_bank_txn(t.bank_txn, _store(spark, "upsert_bank_txn"))
    return conform(out, "txn_id long, bill_no string, sync_status int, modified_at timestamp_ntz")


# -- answers of the remote systems --------------------------------------------

def parse_document_response(spark, base_dir):
    return conform(
        RS.parse_document_response(RS.latest_answers(_t(spark, base_dir).document_response)),
        "doc_id long, step string, ok boolean, id long, number string, message string, retry boolean",
    )


def document_chain_outcome(spark, base_dir):
    return conform(
        RS.document_chain_outcome(RS.parse_document_response(RS.latest_answers(_t(spark, base_dir).document_response))),
        "doc_id long, ok boolean, failed_step string, id long, number string, message string, next_step string, "
        "next_payload string",
    )


def document_failure_causes(spark, base_dir):
    return conform(
        RS.document_failure_causes(_t(spark, base_dir).document_response),
        "step string, cause string, n_documents long, last_at timestamp_ntz",
    )


def error_digest(spark, base_dir):
    operations = _t(spark, base_dir).operation_message
    ids = operations.select(F.col("operation_id").alias("op_id"))
    return conform(RS.error_digest(RS.operation_texts(operations), ids, "operation failed"), "op_id long, message string")


def resolve_request_id(spark, base_dir):
    t = _t(spark, base_dir)
    requests = t.payment_request.select(F.col("pay_request_id").alias("doc_id"), "process_no").distinct()
    return conform(P.resolve_request_id(requests, t.workflow_request), "doc_id long, process_no string, request_id long, error string")


# -- open items ---------------------------------------------------------------

def unapplied_cash_aging(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(
        OI.unapplied_cash_aging(t.bank_txn, t.org, t.claim_line, t.receipt_source, CFG.run_time.date(), CFG),
        "org_code string, currency string, bucket string, n_lines long, total_credit decimal(28,2), claimed_credit decimal(28,2)",
    )


def match_orphan_claims(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(
        OI.match_orphan_claims(t.claim, t.claim_line, t.receipt_source, t.bank_txn, CFG),
        "claim_id long, n_candidates long, txn_id long, serial_no string",
    )


# -- streaming ----------------------------------------------------------------

def stream_delivery_monitor(spark, base_dir):
    store = _store(spark, "stream_delivery_monitor")
    out = run_delivery_monitor(spark, stream_path(base_dir, "sync_log"), store, f"{store.root}/_checkpoint")
    return conform(out, "channel string, hour timestamp_ntz, attempts long, succeeded long")


def stream_claim_batches(spark, base_dir):
    t = _t(spark, base_dir)
    store = _store(spark, "stream_claim_batches")
    out = run_stream_claim_batches(spark, t, stream_path(base_dir, "claim"), store, f"{store.root}/_checkpoint", CFG)
    return conform(out, "claim_id long, receipt_key long, epoch int")


def claim_batch_skew(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(
        R.claim_batch_skew(t.claim, t.claim_line, t.receipt_source, t.bank_txn, CFG),
        KEY_DDL + ", n_claims long, share double, claimed_total decimal(28,2), n_pooled long, status string",
    )


def sync_backlog_by_org(spark, base_dir):
    t = _t(spark, base_dir)
    return conform(
        R.sync_backlog_by_org(t.bank_txn, t.org, CFG),
        "org_code string, week date, n_pending long, n_synced long, n_failed long, n_excluded long, "
        "pending_credit decimal(28,2)",
    )
