"""Bill queue, manual bill gate, response judgement and document API parsing on made-up rows."""

import json
import urllib.parse
from decimal import Decimal

from build import Tables
from ledgersync.config import DEFAULT_CONFIG
from ledgersync.operators import outbox as O
from ledgersync.operators import responses as RS


def _line(i, status):
    return {"line_id": i, "bank_status": status, "amount": Decimal("1.00")}


def test_document_responses(spark):
    ok = '{"Result":{"ResponseStatus":{"IsSuccess":true,"SuccessEntitys":[{"Id":42,"Number":"AR1"}]}}}'
    no_entity = '{"Result":{"ResponseStatus":{"IsSuccess":true,"SuccessEntitys":[]}}}'
    errors = '{"Result":{"ResponseStatus":{"IsSuccess":false,"Errors":["a","b"],"Message":"m"}}}'
    empty_errors = '{"Result":{"ResponseStatus":{"IsSuccess":false,"Errors":[],"MsgCode":1}}}'
    message = '{"Result":{"ResponseStatus":{"IsSuccess":false,"Errors":null,"Message":"m"}}}'
    missing = '{"Result":{}}'
    df = spark.createDataFrame([(1, "save", ok), (2, "save", no_entity), (3, "save", errors), (4, "save", empty_errors),
                                (5, "save", message), (6, "save", missing)], "doc_id long, step string, body string")
    got = {r.doc_id: (r.ok, r.id, r.number, r.message, r.retry) for r in RS.parse_document_response(df).collect()}
    assert got[1] == (True, 42, "AR1", None, False)
    assert got[2][0] is False and got[3][3] == "a; b" and got[4][3] == "[]" and got[4][4] is True
    assert got[5][3] == "m" and got[6][0] is False


def test_failure_causes_count_each_document_once_at_its_first_failed_step(spark):
    # Answers made up for the test.
    ok = '{"Result":{"ResponseStatus":{"IsSuccess":true,"SuccessEntitys":[{"Id":1,"Number":"A"}]}}}'
    locked = '{"Result":{"ResponseStatus":{"IsSuccess":false,"Errors":["locked","retry"]}}}'
    lost = '{"Result":{"ResponseStatus":{"IsSuccess":false,"MsgCode":1,"Errors":[]}}}'
    rows = [(1, 1, "save", ok), (2, 1, "submit", locked), (3, 1, "audit", lost), (4, 2, "submit", locked),
            (5, 3, "save", lost), (6, 3, "save", ok), (7, 4, "save", "<html>"), (8, 5, "save", None), (9, 6, "save", lost)]
    df = spark.createDataFrame(rows, "response_id long, doc_key long, step string, response string")
    df = df.selectExpr("*", "timestamp_ntz '2026-01-01' + make_dt_interval(cast(response_id as int)) AS created_at")
    got = {(r.step, r.cause): (r.n_documents, r.last_at.day) for r in RS.document_failure_causes(df).collect()}
    assert got == {("submit", "locked; retry"): (2, 5), ("save", RS.NO_STATUS): (2, 9), ("save", "[]"): (1, 10)}


def test_document_chain_keeps_saved_id_after_a_later_failure(spark):
    ok = '{"Result":{"ResponseStatus":{"IsSuccess":true,"SuccessEntitys":[{"Id":42,"Number":"AR1"}]}}}'
    bad = '{"Result":{"ResponseStatus":{"IsSuccess":false,"Message":"locked"}}}'
    df = spark.createDataFrame([(1, "save", ok), (1, "submit", bad), (2, "save", ok), (3, "save", ok), (3, "submit", ok),
                                (3, "audit", ok)], "doc_id long, step string, body string")
    out = {r.doc_id: r for r in RS.document_chain_outcome(RS.parse_document_response(df)).collect()}
    assert (out[1].ok, out[1].failed_step, out[1].id, out[1].number) == (False, "submit", 42, "AR1")
    assert "locked" in out[1].message
    assert out[2].next_step == "submit" and json.loads(out[2].next_payload)["Ids"] == "42"
    assert out[3].ok is True and out[3].next_step is None


def test_error_digest_orders_results_first_and_drops_blanks(spark):
    msgs = spark.createDataFrame([(1, "validation", 0, "v"), (1, "result", 1, "r2"), (1, "result", 0, "r1"),
                                  (1, "validation", 1, "r1"), (1, "result", 2, " \t")],
                                 "op_id long, origin string, pos int, message string")
    ops = spark.createDataFrame([(1,), (2,)], "op_id long")
    got = {r.op_id: r.message for r in RS.error_digest(msgs, ops, "failed").collect()}
    assert got == {1: "r1；r2；v", 2: "failed"}


def test_collection_envelope_round_trip(spark):
    t = Tables(spark, bank_txn=[{"txn_id": 1, "memo": "PAYMENT & fee 100%", "cp_name": None}], org=[{}])
    rec = O.collection_record(t.bank_txn, t.org)
    out = O.collection_outbox(rec).collect()[0]
    request = json.loads(out.request)
    main = request["data"][0]["mainTable"]
    assert main["zy"] == "PAYMENT & fee 100%" and main["dfhm"] == "" and main["dffsesr"] == "100.00"
    assert main["zhmc01"] == "2" and main["wwcwhdsj"] == "2026-10-01 08:00:00" and len(main) == 24
    assert request["data"][0]["detail1"] == [{"operate": {"action": "SaveOrUpdate"}, "data": {}}]
    cfg = DEFAULT_CONFIG
    import hashlib

    stamp = "20261001080000"
    assert request["header"] == {"systemid": cfg.system_id, "currentDateTime": stamp,
                                 "Md5": hashlib.md5((cfg.system_id + cfg.password + stamp).encode()).hexdigest()}
    form = urllib.parse.parse_qs(out.body, keep_blank_values=True)
    assert json.loads(form["datajson"][0]) == request
