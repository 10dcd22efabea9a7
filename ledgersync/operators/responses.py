"""Responses of the ERP document API (save, submit, approve) and operation message digests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import is_json_object
from ..functions.text import has_text

# Message code meaning "session lost": the call is retried once after a new login.
SESSION_LOST = 1

STEPS = ("save", "submit", "audit")

# Full-width semicolon that joins operation messages.
MESSAGE_SEPARATOR = "；"

# Causes of failures that the API's answer does not name itself.
NO_STATUS = "响应缺少 Result.ResponseStatus。"
NO_ENTITY = "成功但无 SuccessEntitys，无法取得内码。"


def latest_answers(document_response: DataFrame) -> DataFrame:
    """The last answer to each document's step, as (doc_id, step, body, answered_at).

    A call that is repeated after a lost session replaces the first answer.
    """
    last = F.max(F.struct("response_id", F.col("response").alias("body"), F.col("created_at").alias("answered_at")))
    return document_response.groupBy(F.col("doc_key").alias("doc_id"), "step").agg(last.alias("last")).select(
        "doc_id", "step", "last.body", "last.answered_at"
    )


def parse_document_response(responses: DataFrame, *extra: str) -> DataFrame:
    """Success, id, number, message and retry flag of each (doc_id, step, body) response, with ``extra`` columns.

    The status lives at ``Result.ResponseStatus``; without it the call
    failed. A failed call reports its ``Errors`` joined by "; " (an empty
    array reads ``[]``), else ``Message``, else the status JSON. Success
    also needs at least one ``SuccessEntitys`` element, whose first id and
    number are returned. ``MsgCode`` 1 flags one retry.
    """
    # Two parses per body: the status object as raw JSON text, then its fields.
    # Errors stays raw JSON text so that an empty array can still read "[]".
    status = F.when(is_json_object("body"), F.from_json("body", "Result struct<ResponseStatus: string>")["Result"]["ResponseStatus"])
    fields = F.from_json(
        status,
        "IsSuccess string, MsgCode string, Message string, Errors string, "
        "SuccessEntitys array<struct<Id: bigint, Number: string>>",
    )
    is_success = F.lower(fields["IsSuccess"]) == "true"
    msg_code = fields["MsgCode"].try_cast("int")
    errors_raw = fields["Errors"]
    errors_list = F.from_json(errors_raw, "array<string>")
    errors_text = (
        F.when(errors_raw.isNull(), F.lit(None).cast("string"))
        .when(errors_list.isNotNull() & (F.size(errors_list) > 0), F.array_join(errors_list, "; "))
        .otherwise(errors_raw)
    )
    message = fields["Message"]
    entities = fields["SuccessEntitys"]
    first = F.try_element_at(entities, F.lit(1))
    has_entity = F.coalesce(F.size(entities) > 0, F.lit(False))
    ok = status.isNotNull() & F.coalesce(is_success, F.lit(False)) & has_entity
    failure_message = (
        F.when(status.isNull(), F.lit(NO_STATUS))
        .when(~F.coalesce(is_success, F.lit(False)), F.coalesce(errors_text, message, status))
        .otherwise(F.lit(NO_ENTITY))
    )
    return responses.select(
        "doc_id",
        "step",
        ok.alias("ok"),
        F.when(ok, F.coalesce(first["Id"], F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long")).alias("id"),
        F.when(ok, first["Number"]).alias("number"),
        F.when(ok, F.lit(None).cast("string")).otherwise(failure_message).alias("message"),
        F.coalesce(msg_code == SESSION_LOST, F.lit(False)).alias("retry"),
        *extra,
    )


def ids_payload(doc_id):
    """The id payload of the next submit or approve call."""
    return F.to_json(
        F.struct(
            F.lit(0).alias("CreateOrgId"),
            F.array().cast("array<string>").alias("Numbers"),
            doc_id.cast("string").alias("Ids"),
            F.lit(0).alias("SelectedPostId"),
        )
    )


def document_chain_outcome(parsed: DataFrame) -> DataFrame:
    """Fold each document's save, submit and approve results into one outcome.

    The first failure wins. A failure after a successful save keeps the saved
    id and number in the outcome. While steps remain, the next step and its
    id payload are emitted.
    """
    # A step answered twice (a retry) counts as succeeded when any answer succeeded.
    per_doc = parsed.groupBy("doc_id").agg(
        *[F.max(F.when(F.col("step") == s, F.struct("ok", "id", "number", "message"))).alias(s) for s in STEPS]
    )
    save, submit, audit = (F.col(s) for s in STEPS)
    saved = save.isNotNull() & save["ok"]
    failed_step = (
        F.when(save.isNull(), F.lit(None).cast("string"))
        .when(~save["ok"], F.lit("save"))
        .when(submit.isNotNull() & ~submit["ok"], F.lit("submit"))
        .when(submit.isNotNull() & audit.isNotNull() & ~audit["ok"], F.lit("audit"))
    )
    next_step = (
        F.when(failed_step.isNotNull() | save.isNull(), F.lit(None).cast("string"))
        .when(submit.isNull(), F.lit("submit"))
        .when(audit.isNull(), F.lit("audit"))
    )
    saved_id = F.when(saved, save["id"]).otherwise(F.lit(0).cast("long"))
    message = (
        F.when(failed_step == "save", save["message"])
        .when(failed_step == "submit", F.format_string("submit failed: %s (saved as id %s)", submit["message"], saved_id))
        .when(failed_step == "audit", F.format_string("audit failed: %s (saved and submitted as id %s)", audit["message"], saved_id))
    )
    return per_doc.select(
        "doc_id",
        (saved & failed_step.isNull() & next_step.isNull()).alias("ok"),
        failed_step.alias("failed_step"),
        saved_id.alias("id"),
        F.when(saved, save["number"]).alias("number"),
        message.alias("message"),
        next_step.alias("next_step"),
        F.when(next_step.isNotNull(), ids_payload(saved_id)).alias("next_payload"),
    )


def document_failure_causes(document_response: DataFrame) -> DataFrame:
    """Per step and cause, how many documents the cause keeps from approval, and when it last did.

    A document is blocked at its first step whose last answer failed; steps
    without an answer are skipped.
    """
    answers = latest_answers(document_response).where(F.col("step").isin(*STEPS))
    judged = parse_document_response(answers, "answered_at").where(~F.col("ok"))
    order = F.array_position(F.array(*map(F.lit, STEPS)), F.col("step"))
    first = judged.groupBy("doc_id").agg(F.min(F.struct(order.alias("o"), "step", "message", "answered_at")).alias("f"))
    return first.groupBy(F.col("f.step").alias("step"), F.col("f.message").alias("cause")).agg(
        F.count(F.lit(1)).alias("n_documents"), F.max("f.answered_at").alias("last_at")
    )


def operation_texts(operation_message: DataFrame) -> DataFrame:
    """Result and validation messages of operations as (op_id, origin, pos, message) rows."""

    def placed(column: str, origin: str):
        texts = F.coalesce(column, F.array().cast("array<string>"))
        return F.transform(texts, lambda m, i: F.struct(F.lit(origin).alias("origin"), i.alias("pos"), m.alias("message")))

    both = F.concat(placed("results", "result"), placed("validations", "validation"))
    return operation_message.select(F.col("operation_id").alias("op_id"), F.inline(both))


def error_digest(messages: DataFrame, operations: DataFrame, default: str) -> DataFrame:
    """Per operation, its distinct non-blank messages, results before validations, joined by '；'.

    ``messages`` has (op_id, origin 'result' or 'validation', pos, message);
    ``operations`` lists every op_id. An operation without usable messages
    gets ``default``. Messages keep their text; duplicates keep their first
    position.
    """
    usable = messages.where(has_text("message")).select(
        "op_id",
        F.struct(
            F.when(F.col("origin") == "result", 0).otherwise(1).alias("o"),
            F.col("pos"),
            F.col("message"),
        ).alias("e"),
    )
    joined = usable.groupBy("op_id").agg(
        F.array_join(
            F.array_distinct(F.transform(F.sort_array(F.collect_list("e")), lambda e: e["message"])),
            MESSAGE_SEPARATOR,
        ).alias("_text")
    )
    return operations.select("op_id").distinct().join(joined, "op_id", "left").select(
        "op_id", F.coalesce(F.col("_text"), F.lit(default)).alias("message")
    )


#: Text for a failed step whose answer holds no usable message.
STEP_FAILED = {"save": "保存失败", "submit": "提交失败", "audit": "审核失败"}
#: Status of a receipt after the step before the failed one.
STATUS_BEFORE = {"submit": "A", "audit": "B"}


def receipt_steps(operation_message: DataFrame) -> DataFrame:
    """The first failed step of each receipt that has one, and its distinct messages.

    Returns claim_id (the receipt's lowest claim), failed_step and error. The last answer
    to a step counts; steps without an answer have succeeded.
    """
    answer = F.struct("operation_id", "is_success", "results", "validations").alias("a")
    rows = operation_message.where(F.col("step").isin(*STEPS)).select("claim_id", "step", answer)
    last = rows.groupBy("claim_id", "step").agg(F.max_by("a", "a.operation_id").alias("a"))
    order = F.array_position(F.array(*map(F.lit, STEPS)), F.col("step"))
    failed = last.where(~F.col("a.is_success")).groupBy("claim_id").agg(F.min_by(F.struct("step", "a"), order).alias("f"))
    none = F.array().cast("array<string>")
    texts = F.concat(F.coalesce("f.a.results", none), F.coalesce("f.a.validations", none))
    usable = F.array_distinct(F.filter(texts, lambda m: has_text(m)))
    default = F.create_map(*[F.lit(x) for pair in STEP_FAILED.items() for x in pair])[F.col("f.step")]
    return failed.select(
        "claim_id",
        F.col("f.step").alias("failed_step"),
        F.when(F.size(usable) > 0, F.array_join(usable, MESSAGE_SEPARATOR)).otherwise(default).alias("error"),
    )


def reached_status(failed_step: str):
    """Status that a receipt keeps: C, or the one before the failed step; NULL if it was not saved."""
    step = F.col(failed_step)
    before = F.create_map(*[F.lit(x) for pair in STATUS_BEFORE.items() for x in pair])[step]
    return F.when(step.isNull() | (step == ""), F.lit("C")).otherwise(before)
