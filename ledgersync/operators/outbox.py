"""Collection records for the workflow system, their signed envelopes, and response judgement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SyncConfig
from ..functions.jsontext import has_key, is_json_object, value_text
from ..functions.text import nz, text_of
from ..sizing import bounded_broadcast
from .bills import OK, workflow_outcome

# Columns of a bank line that a collection record needs.
RECORD_INPUT = [
    "txn_id", "bill_no", "txn_ts", "posting_date", "memo", "cp_name", "cp_account", "cp_bank",
    "account_no", "account_name", "currency", "serial_no", "credit", "debit", "org_id", "payer",
]

# The 24 fields of a collection record, in the order the workflow system reads them.
RECORD_FIELDS = [
    "frzt", "zh", "zhmc", "jysj", "jffsezq", "dffsesr", "bz", "dfhm", "dfzh", "dfkhjg", "jzrq", "zy",
    "remark", "jylsh", "wrkje", "rkzt", "wwcwhdbs", "wwcwhdsj", "sybm", "symc", "zh01", "zhmc02",
    "zhmc01", "khdasfcz",
]


def collection_record(lines: DataFrame, org: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Project bank lines (with RECORD_INPUT columns) to the 24 string fields of a collection record.

    NULL becomes ''; text is not trimmed; money is plain text with two places.
    """
    orgs = bounded_broadcast(org.select("org_id", "org_name", "org_code"), cfg.broadcast_max_rows)
    as_of = cfg.run_time.strftime("%Y-%m-%d %H:%M:%S")
    category = F.lit("")
    for code, cat in reversed(cfg.org_categories):
        category = F.when(F.col("org_code") == code, F.lit(cat)).otherwise(category)
    zero = F.lit("0")
    fields = {
        "frzt": nz("org_name"),
        "zh": nz("account_no"),
        "zhmc": nz("account_name"),
        "jysj": nz(F.date_format("txn_ts", "yyyy-MM-dd HH:mm:ss")),
        "jffsezq": text_of(F.col("debit").cast("decimal(18,2)")),
        "dffsesr": text_of(F.col("credit").cast("decimal(18,2)")),
        "bz": nz("currency"),
        "dfhm": nz("cp_name"),
        "dfzh": nz("cp_account"),
        "dfkhjg": nz("cp_bank"),
        "jzrq": nz(F.date_format("posting_date", "yyyy-MM-dd")),
        "zy": nz("memo"),
        "remark": nz("memo"),
        "jylsh": nz("serial_no"),
        "wrkje": zero,
        "rkzt": zero,
        "wwcwhdbs": zero,
        "wwcwhdsj": F.lit(as_of),
        "sybm": nz(F.col("payer.code")),
        "symc": nz(F.col("payer.name")),
        "zh01": F.lit(""),
        "zhmc02": F.lit(""),
        "zhmc01": category,
        "khdasfcz": zero,
    }
    joined = lines.select(*RECORD_INPUT).join(orgs, "org_id", "left")
    return joined.select("txn_id", "bill_no", *[fields[f].alias(f) for f in RECORD_FIELDS])


def signature(cfg: SyncConfig = DEFAULT_CONFIG):
    """Lower-case hex MD5 of system id + password + the run's yyyyMMddHHmmss stamp."""
    stamp = cfg.run_time.strftime("%Y%m%d%H%M%S")
    return F.md5(F.encode(F.lit(cfg.system_id + cfg.password + stamp), "UTF-8"))


def collection_outbox(records: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wrap each record in the signed JSON envelope and form-encode it as field ``datajson``."""
    t = cfg.run_time
    stamp = t.strftime("%Y%m%d%H%M%S")
    operation = F.struct(
        F.lit(t.strftime("%Y-%m-%d")).alias("operationDate"),
        F.lit(cfg.operator).alias("operator"),
        F.lit(t.strftime("%H:%M:%S")).alias("operationTime"),
    )
    detail = F.array(F.struct(F.struct(F.lit("SaveOrUpdate").alias("action")).alias("operate"),
                              F.expr("struct()").alias("data")))
    envelope = F.struct(
        F.array(
            F.struct(
                operation.alias("operationinfo"),
                F.struct(*[F.col(f) for f in RECORD_FIELDS]).alias("mainTable"),
                detail.alias("detail1"),
            )
        ).alias("data"),
        F.struct(
            F.lit(cfg.system_id).alias("systemid"),
            F.lit(stamp).alias("currentDateTime"),
            signature(cfg).alias("Md5"),
        ).alias("header"),
    )
    request = F.to_json(envelope)
    return records.select(
        "txn_id",
        "bill_no",
        request.alias("request"),
        F.concat(F.lit("datajson="), F.url_encode(request)).alias("body"),
        signature(cfg).alias("md5"),
    )


def collection_success(response="response"):
    """Success of a collection delivery judged from its response text.

    A JSON object with key ``code`` succeeds when it is 200 or "success"
    (any case); the code decides alone, even when null. Without ``code``, key
    ``status`` must be 1 or "success". Anything else fails.
    """
    code = value_text(response, "code")
    status = value_text(response, "status")
    by_code = F.coalesce((code == "200") | (F.lower(code) == "success"), F.lit(False))
    by_status = F.coalesce((status == "1") | (F.lower(status) == "success"), F.lit(False))
    return (
        F.when(~is_json_object(response), F.lit(False))
        .when(has_key(response, "code"), by_code)
        .when(has_key(response, "status"), by_status)
        .otherwise(F.lit(False))
    )


def classify_collection_response(sync_log: DataFrame) -> DataFrame:
    """success per distinct collection log row; http status and the stored flag are ignored."""
    rows = sync_log.where(F.col("channel") == "collection").select("log_id", "bill_no", "response").distinct()
    return rows.select("log_id", "bill_no", collection_success().alias("success"))


def attempt_succeeded():
    """Success of a log row by its channel's rule; other channels keep their stored flag."""
    return (
        F.when(F.col("channel") == "collection", collection_success())
        .when(F.col("channel") == "workflow", workflow_outcome() == OK)
        .otherwise(F.coalesce(F.col("success"), F.lit(False)))
    )


def run_summary(sync_log: DataFrame) -> DataFrame:
    """Succeeded and failed distinct attempts per channel."""
    rows = sync_log.select("log_id", "channel", "response", "http_status", "success").distinct()
    ok = attempt_succeeded()
    return rows.groupBy("channel").agg(
        F.count(F.when(ok, 1)).alias("succeeded"),
        F.count(F.when(~ok, 1)).alias("failed"),
    )


def sync_log_rows(attempts: DataFrame, channel: str, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Delivery-log rows of one run's attempts (bill_no, request, response, http_status, success).

    Created and synced times are the run time; ids are assigned by the
    caller (see ``ids.assign_ids``) so they stay unique across runs.
    """
    t = F.lit(cfg.run_time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return attempts.select(
        F.lit(channel).alias("channel"),
        "bill_no",
        "request",
        "response",
        F.col("http_status").cast("int").alias("http_status"),
        F.col("success").cast("boolean").alias("success"),
        t.alias("created_at"),
        t.alias("synced_at"),
    )
