"""Bank sync rules on small made-up lines: candidates, routing, keyword modes, gates, audit."""

from decimal import Decimal

from build import Tables, table
from ledgersync.operators import audit as A
from ledgersync.operators import bank as B
from ledgersync.operators import matching as M
from ledgersync.plans.bank_sync import apply_status


def routes(t, start=None):
    df = B.route_bank_txns(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line, start)
    return {r.txn_id: r.route for r in df.collect()}


def test_null_sync_status_is_no_candidate_but_passes_the_audit(spark):
    t = Tables(spark, bank_txn=[{"txn_id": 1, "sync_status": None}], org=[{}], memo_filter=[{}])
    assert routes(t) == {}
    e1 = A.audit_all_orgs(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line, t.sync_log).collect()
    e2 = A.audit_allowed_orgs(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line).collect()
    assert e1[0].auto_ok == 1 and e2[0].auto_ok == 1


def test_excluded_name_in_other_case_is_excluded_and_written_as_three(spark):
    t = Tables(spark, bank_txn=[{"txn_id": 1, "cp_name": "QUILLMERE pharma holdings", "memo": "nothing"},
                                {"txn_id": 2, "cp_name": " Quillmere Pharma Holdings", "memo": "nothing"}],
               org=[{}], memo_filter=[{}])
    r = routes(t)
    assert r == {1: "exclude", 2: "hold"}
    outcomes = spark.createDataFrame([(1, "excluded")], "txn_id long, outcome string")
    after = {x.txn_id: (x.sync_status, x.legacy_status) for x in apply_status(t.bank_txn, outcomes).collect()}
    assert after == {1: (3, 2), 2: (0, 0)}


def test_only_an_empty_keyword_stops_the_job_and_splits_the_views(spark):
    t = Tables(spark, bank_txn=[{"txn_id": 1, "cp_name": "Quillmere Pharma Holdings"}, {"txn_id": 2}],
               org=[{}], memo_filter=[{"content": ""}])
    assert routes(t) == {}
    e1 = {r.txn_id: r.g6 for r in A.audit_all_orgs(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line, t.sync_log).collect()}
    e2 = {r.txn_id: r.g6 for r in A.audit_allowed_orgs(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line).collect()}
    assert set(e1.values()) == {0} and set(e2.values()) == {1}


def _modes(spark, content, memo):
    t = Tables(spark, bank_txn=[{"txn_id": 1, "memo": memo}], memo_filter=[{"content": content}])
    return {r.mode: r.keyword_hit for r in M.keyword_match(t.bank_txn, t.memo_filter).collect()}


def test_like_metacharacters_and_trimming(spark):
    assert _modes(spark, "a_c", "abc") == {"literal": False, "like_v2": True, "like_v6": True}
    assert _modes(spark, " fee ", "fee") == {"literal": True, "like_v2": False, "like_v6": False}
    assert _modes(spark, "[Q3]", "Q") == {"literal": False, "like_v2": True, "like_v6": True}
    assert _modes(spark, "[^Q]", "Q") == {"literal": False, "like_v2": False, "like_v6": False}
    assert _modes(spark, "10%", "x10y") == {"literal": False, "like_v2": True, "like_v6": True}
    assert _modes(spark, "C:\\ref", "path C:\\ref here") == {"literal": True, "like_v2": True, "like_v6": True}
    assert _modes(spark, "a.c", "abc") == {"literal": False, "like_v2": False, "like_v6": False}
    assert _modes(spark, "\u3000预付款\u3000", "预付款") == {"literal": True, "like_v2": False, "like_v6": False}
    assert _modes(spark, "", "anything")["like_v6"] is True
    assert _modes(spark, "PAY", None) == {"literal": False, "like_v2": False, "like_v6": False}


def test_serial_on_review_claim_blocks_nothing_but_approved_claim_does(spark):
    t = Tables(spark, bank_txn=[{"txn_id": 1, "serial_no": "S-B"}, {"txn_id": 2, "serial_no": "S-C"}],
               org=[{}], memo_filter=[{}],
               claim=[{"claim_id": 10, "doc_status": "B"}, {"claim_id": 11, "doc_status": "C"}],
               claim_line=[{"claim_id": 10, "serial_no": "S-B"}, {"claim_id": 11, "serial_no": "S-C"}])
    assert routes(t) == {1: "send"}


def test_empty_serial_joins_other_empty_serials_except_in_the_manual_gate(spark):
    t = Tables(spark, bank_txn=[{"txn_id": 1, "serial_no": ""}], org=[{}], memo_filter=[{}],
               claim=[{"claim_id": 10}], claim_line=[{"claim_id": 10, "serial_no": ""}])
    assert routes(t) == {}
    sel = spark.createDataFrame([(1,)], "txn_id long")
    gate = B.manual_bank_gate(t.bank_txn, t.org, t.claim, t.claim_line, sel).collect()
    assert gate[0].reject_reason == ""


def test_draft_line_reasons(spark):
    t = Tables(spark, bank_txn=[{"txn_id": 1, "doc_status": "A"}], org=[{}], memo_filter=[{}])
    e1 = A.audit_all_orgs(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line, t.sync_log).collect()[0]
    e2 = A.audit_allowed_orgs(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line).collect()[0]
    assert (e1.manual_ok, e1.auto_ok, e1.block_reason) == (1, 0, "")
    assert e2.auto_reason == "not_approved"


def test_unknown_and_disallowed_orgs(spark):
    t = Tables(spark, bank_txn=[{"txn_id": 1, "org_id": 99}, {"txn_id": 2, "org_id": 2}, {"txn_id": 3, "org_id": 3}],
               org=[{}, {"org_code": "201"}, {"org_code": "104", "forbid_status": "B"}], memo_filter=[{}])
    e1 = {r.txn_id: r.block_reason for r in A.audit_all_orgs(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line, t.sync_log).collect()}
    assert e1 == {1: "org_missing", 2: "org_not_allowed(201)", 3: "org_inactive"}
    e2 = A.audit_allowed_orgs(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line).collect()
    assert e2 == []


def test_start_bound_is_midnight_and_garbage_means_none(spark):
    import datetime as dt

    t = Tables(spark, bank_txn=[{"txn_id": 1, "txn_ts": dt.datetime(2025, 3, 1, 0, 0)},
                                {"txn_id": 2, "txn_ts": dt.datetime(2025, 2, 28, 23, 59, 59)}],
               org=[{}], memo_filter=[{}])
    assert set(routes(t, "2025-03-01 15:00")) == {1}
    assert set(routes(t, "garbage")) == {1, 2}
    assert set(routes(t, "   ")) == {1, 2}


def test_manual_gate_order_and_independence(spark):
    t = Tables(spark, bank_txn=[{"txn_id": 1, "org_id": 9}, {"txn_id": 2, "credit": None}, {"txn_id": 3, "credit": Decimal("-1.00")},
                                {"txn_id": 4, "serial_no": "S9"}, {"txn_id": 5, "sync_status": 1}, {"txn_id": 6, "doc_status": "A"}],
               org=[{}], claim=[{"claim_id": 1}], claim_line=[{"claim_id": 1, "serial_no": "S9"}])
    sel = spark.createDataFrame([(i,) for i in range(1, 7)], "txn_id long")
    got = {r.txn_id: r.reject_reason for r in B.manual_bank_gate(t.bank_txn, t.org, t.claim, t.claim_line, sel).collect()}
    assert got == {1: "org_not_allowed", 2: "no_credit", 3: "no_credit", 4: "claimed", 5: "already_synced", 6: ""}


def test_repeated_rows_count_once(spark):
    t = Tables(spark, bank_txn=[{"txn_id": 1}, {"txn_id": 1}], org=[{}], memo_filter=[{}])
    assert B.route_bank_txns(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line).count() == 1
    assert A.audit_all_orgs(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line, t.sync_log).count() == 1


def test_table_builder_defaults(spark):
    assert table(spark, "org", [{}]).collect()[0].org_code == "102"
