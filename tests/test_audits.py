"""Every gate and reason of both audits, and the reports built on them. All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from build import T0, Tables
from ledgersync.operators import audit as A
from ledgersync.operators import bank as B
from ledgersync.sources.documents import nest_documents

EXCLUDED = "Quillmere Pharma Holdings"

# Changes to a line that passes every gate; reasons of the audit of all orgs, then automatic and manual
# reasons of the audit of allowed orgs (None: not in it).
LINES = [
    ({}, "", "", ""),
    ({"org_id": None}, "org_missing", None, None),
    ({"org_id": 99}, "org_missing", None, None),
    ({"org_id": 2}, "org_not_allowed(201)", None, None),
    ({"org_id": 3}, "org_inactive", None, None),
    ({"credit": None}, "no_credit", "no_credit", "no_credit"),
    ({"credit": Decimal("-1.00"), "sync_status": 1}, "no_credit", "no_credit", "no_credit"),
    ({"doc_status": "B"}, "", "not_approved", ""),
    ({"doc_status": None}, "", "", ""),
    ({"serial_no": "S1"}, "claimed", "claimed", "claimed"),
    ({"cp_name": EXCLUDED}, "", "excluded_counterparty", ""),
    ({"cp_name": EXCLUDED.lower()}, "", "", ""),
    ({"memo": "other"}, "", "no_keyword", ""),
    ({"memo": None}, "", "no_keyword", ""),
    ({"sync_status": 1}, "already_synced", "already_synced", "already_synced"),
    ({"sync_status": 2}, "last_failed", "last_failed", ""),
    ({"sync_status": 3}, "excluded", "excluded", ""),
    ({"sync_status": None}, "", "", ""),
]


@pytest.fixture(scope="module")
def tables(spark):
    bank = [{"txn_id": i, "txn_ts": T0 - dt.timedelta(days=i % 7)} | change for i, (change, *_) in enumerate(LINES)]
    return Tables(
        spark,
        bank_txn=[*bank, bank[0]],
        org=[{"org_id": 1}, {"org_id": 2, "org_code": "201"}, {"org_id": 3, "org_code": "104", "forbid_status": "B"}],
        memo_filter=[{}, {"content": "", "forbid_status": "B"}],
        claim=[{"claim_id": 1}, {"claim_id": 2, "doc_status": "A"}],
        claim_line=[{"line_id": 1, "claim_id": 1, "serial_no": "S1"}, {"line_id": 2, "claim_id": 2, "serial_no": "S2"}],
        sync_log=[{"bill_no": "BT15", "synced_at": T0, "success": False}, {"bill_no": "BT15", "synced_at": T0 - dt.timedelta(days=1)}],
    )


@pytest.fixture(scope="module")
def everything(tables):
    t = tables
    return A.audit_all_orgs(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line, t.sync_log).cache()


@pytest.fixture(scope="module")
def allowed(tables):
    t = tables
    return A.audit_allowed_orgs(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line).cache()


def ids(df):
    return sorted(r.txn_id for r in df.collect())


def test_reasons(everything, allowed):
    assert {r.txn_id: r.block_reason for r in everything.collect()} == {i: line[1] for i, line in enumerate(LINES)}
    got = {r.txn_id: (r.auto_reason, r.manual_reason) for r in allowed.collect()}
    assert got == {i: line[2:] for i, line in enumerate(LINES) if line[2] is not None}


def test_gates_and_verdicts(everything, allowed):
    rows = {r.txn_id: r for r in everything.collect()}
    failed = {i: [g for g in ("g1", "g2", "g3", "g4", "g5", "g6") if r[g] == 0] for i, r in rows.items()}
    expected = {1: ["g1"], 2: ["g1"], 3: ["g1"], 4: ["g1"], 5: ["g2"], 6: ["g2"], 7: ["g3"], 8: ["g3"], 9: ["g4"], 10: ["g5"], 12: ["g6"], 13: ["g6"]}
    assert failed == {i: expected.get(i, []) for i in rows}
    assert {i for i, r in rows.items() if r.auto_ok} == {0, 11, 17}
    assert {i for i, r in rows.items() if r.manual_ok} == {0, 7, 8, 10, 11, 12, 13, 15, 16, 17}
    assert ids(allowed.where("auto_ok = 1")) == [0, 11, 17]
    assert {r.keywords_configured for r in allowed.collect()} == {1}


def test_reports(tables, everything, allowed):
    assert ids(A.missing_keyword(everything)) == [12, 13]
    assert ids(A.eligible_not_sent(everything)) == [0, 11, 17]
    assert [tuple(r) for r in A.failed_syncs(everything).collect()] == [(15, "BT15", "102", T0)]
    counts = [tuple(r) for r in A.block_reason_counts(everything).collect()]
    assert sorted(counts) == [("already_synced", 1), ("claimed", 1), ("excluded", 1), ("last_failed", 1), ("no_credit", 2),
                              ("org_inactive", 1), ("org_missing", 2), ("org_not_allowed(201)", 1)]
    assert [n for _, n in counts] == sorted((n for _, n in counts), reverse=True)
    first = [(r.txn_id, r.pos) for r in A.audit_recent(allowed, 3).collect()]
    assert first == [(0, 1), (7, 2), (14, 3)]
    t = tables
    routes = B.route_bank_txns(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line)
    # A name in other case is excluded by the router only, and a missing status keeps a line from it.
    assert sorted(map(tuple, A.route_audit_gaps(routes, allowed).collect())) == [(11, False, 1), (17, False, 1)]


def test_documents_hold_their_entries_in_order(spark):
    t = Tables(
        spark,
        claim=[{"claim_id": 1}, {"claim_id": 2, "doc_status": None}],
        claim_line=[{"line_id": 9, "claim_id": 1, "serial_no": None}, {"line_id": 4, "claim_id": 1, "serial_no": "S"}],
        claim_detail=[{"detail_id": 7, "claim_id": 1, "amount": None}],
    )
    one, two = sorted(nest_documents(t.claim, t.claim_line, t.claim_detail).collect())
    assert [(x.line_id, x.serial_no) for x in one.lines] == [(4, "S"), (9, None)]
    assert [(x.detail_id, x.amount) for x in one.details] == [(7, None)]
    assert (two.doc_status, two.lines, two.details) == (None, [], [])
