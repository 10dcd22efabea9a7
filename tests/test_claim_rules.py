"""Claim pooling, receipts and document rules on small made-up claims."""

import datetime as dt
from decimal import Decimal

from build import Tables
from ledgersync.operators import claims as C
from ledgersync.operators.release import sequential_batch_release

D = Decimal


def _status(spark, claims, lines=None, bank=None, links=None):
    lines = lines or [{"claim_id": c["claim_id"], "serial_no": f"S{c['claim_id']}"} for c in claims]
    t = Tables(spark, claim=claims, claim_line=lines, bank_txn=bank or [], receipt_source=links or [])
    members = C.batch_members(C.keyed_claims(t.claim, t.claim_line), t.claim_line, t.receipt_source, t.bank_txn)
    return [(r.status, r.n_claims, r.claimed_sum) for r in C.reconcile_batches(members).collect()]


def test_one_cent_tolerance_is_inclusive(spark):
    assert _status(spark, [{"claim_id": 1, "claimed_amount": D("60.00")}, {"claim_id": 2, "claimed_amount": D("39.99")}]) == [
        ("complete", 2, D("99.99"))]
    assert _status(spark, [{"claim_id": 1, "claimed_amount": D("60.00")}, {"claim_id": 2, "claimed_amount": D("39.98")}])[0][0] == "short"


def test_over_and_invalid_batches(spark):
    over = [{"claim_id": i, "claimed_amount": D(a)} for i, a in ((1, "60.00"), (2, "40.00"), (3, "10.00"))]
    assert _status(spark, over)[0][0] == "over"
    assert _status(spark, [{"claim_id": 1}, {"claim_id": 2, "claimed_amount": None}])[0][0] == "invalid"


def test_two_full_claims_of_one_key_pool_in_a_snapshot(spark):
    claims = [{"claim_id": 1}, {"claim_id": 2, "modified_at": dt.datetime(2026, 7, 2)}]
    assert _status(spark, claims)[0][0] == "over"
    t = Tables(spark, claim=claims, claim_line=[{"claim_id": 1, "serial_no": "S1"}, {"claim_id": 2, "serial_no": "S2"}])
    rel = {r.claim_id: (r.release_no, r.trigger_claim_id) for r in
           sequential_batch_release(t.claim, t.claim_line, t.receipt_source, t.bank_txn).collect()}
    assert rel == {1: (1, 1), 2: (2, 2)}


def test_early_bank_line_drops_the_claim(spark):
    claims = [{"claim_id": 1, "claimed_amount": D("60.00")}, {"claim_id": 2, "claimed_amount": D("40.00")}]
    lines = [{"claim_id": 1, "serial_no": "S1"}, {"claim_id": 2, "serial_no": "EARLY"}]
    bank = [{"txn_id": 1, "serial_no": "EARLY", "txn_ts": dt.datetime(2026, 1, 1)},
            {"txn_id": 2, "serial_no": "S1", "txn_ts": dt.datetime(2026, 6, 15)}]
    assert _status(spark, claims, lines, bank) == [("short", 1, D("60.00"))]


def test_links_of_other_types_do_not_push(spark):
    claims = [{"claim_id": 1}]
    assert _status(spark, claims, links=[{"src_type": "OTHER", "src_id": 1}])[0][0] == "complete"
    assert _status(spark, claims, links=[{"src_type": "CLAIM", "src_id": 1}]) == []


def test_blank_first_serial_or_missing_key_is_no_member(spark):
    assert _status(spark, [{"claim_id": 1}], [{"claim_id": 1, "serial_no": " 　"}]) == []
    assert _status(spark, [{"claim_id": 1, "payer_id": None}]) == []


def test_first_line_is_the_lowest_line_id(spark):
    t = Tables(spark, claim_line=[{"line_id": 9, "claim_id": 1, "serial_no": "late"},
                                  {"line_id": 3, "claim_id": 1, "serial_no": "first"}])
    assert [r.serial_no for r in C.first_claim_line(t.claim_line).collect()] == ["first"]


def test_detail_keeps_settle_type_when_first_line_has_none(spark):
    t = Tables(spark, claim_line=[{"claim_id": 1, "settle_type_id": 0, "account_id": 0, "cp_bank": None}],
               claim_detail=[{"claim_id": 1, "settle_type_id": 4, "account_id": 5, "cp_bank": ""}, {"claim_id": 2}],
               account_master=[{"kind": "account", "id": 1}])
    info = C.claim_bank_info(t.claim_line, t.account_master)
    rows = {r.claim_id: r for r in C.sync_claim_details(t.claim_detail, info).collect()}
    assert (rows[1].settle_type_id, rows[1].account_id, rows[1].cp_bank, rows[1].changed) == (4, 0, "", True)
    assert rows[2].changed is False and rows[2].account_id == 1


def test_receipt_line_without_bank_info_uses_the_batch_fallback(spark):
    t = Tables(spark, claim_line=[{"claim_id": 5, "account_id": 0}, {"claim_id": 7, "account_id": 3, "cp_name": "Payer"}],
               account_master=[{"kind": "account", "id": 3, "code": "AC003"}])
    info = C.claim_bank_info(t.claim_line, t.account_master)
    lines = spark.createDataFrame([(4, 5), (5, 5), (7, 5)], "claim_id long, receipt_key long")
    got = {r.claim_id: (r.account_id, r.account_code, r.cp_name, r.used_fallback)
           for r in C.fill_receipt_bank_info(lines, info).collect()}
    assert got == {4: (3, "AC003", "Payer", True), 5: (0, "", "Acme", False), 7: (3, "AC003", "Payer", False)}


def test_inner_account_lowest_active_match_wins(spark):
    t = Tables(spark, claim_line=[{"claim_id": 1, "account_id": 7}, {"claim_id": 2, "account_id": 0}, {"claim_id": 3, "account_id": 8}],
               account_master=[{"kind": "account", "id": 7, "code": "AC7", "name_zh": "账户7"},
                               {"kind": "account", "id": 8, "code": "AC8", "name_zh": "账户8"},
                               {"kind": "inner_account", "id": 30, "code": "AC7", "name_zh": "x"},
                               {"kind": "inner_account", "id": 12, "code": "IN12", "name_zh": "账户7"},
                               {"kind": "inner_account", "id": 5, "code": "AC7", "name_zh": "y", "forbid_status": "B"}])
    info = C.claim_bank_info(t.claim_line, t.account_master)
    got = {r.claim_id: (r.inner_id, r.error) for r in C.resolve_inner_account(info, t.account_master).collect()}
    assert got == {1: (12, None), 2: (0, None), 3: (None, "no_inner_account")}


def test_advance_status_steps_and_failures(spark):
    t = Tables(spark, claim=[{"claim_id": 1, "doc_status": "C"}, {"claim_id": 2, "doc_status": "B"},
                             {"claim_id": 3, "doc_status": "A"}, {"claim_id": 4, "doc_status": "D"}])
    got = {r.claim_id: (r.steps, r.new_status, r.error) for r in C.advance_status(t.claim).collect()}
    assert got == {1: ("", "C", None), 2: ("audit", "C", None), 3: ("submit,audit", "C", None), 4: ("submit,audit", "C", None)}
    fails = spark.createDataFrame([(3, "audit"), (4, "submit")], "claim_id long, step string")
    got = {r.claim_id: (r.steps, r.new_status, r.error) for r in C.advance_status(t.claim, fails).collect()}
    assert got[3] == ("submit", "B", "audit CL3") and got[4] == ("", "D", "submit CL4")


def _brute_release(claims):
    """Direct replay of saves one at a time, for comparison."""
    pools, out, n = {}, {}, 0
    for c in sorted(claims, key=lambda c: (c["modified_at"], c["claim_id"])):
        pool = pools.setdefault(c["key"], [])
        pool.append(c)
        if all(p["amount"] is not None for p in pool) and abs(sum(p["amount"] for p in pool) - c["bank"]) <= D("0.01"):
            n += 1
            for p in pool:
                out[p["claim_id"]] = (n, c["claim_id"])
            pools[c["key"]] = []
    return out


def test_sequential_release_matches_a_direct_replay(spark):
    import random

    rnd = random.Random(7)
    claims, lines = [], []
    for cid in range(1, 301):
        payer = rnd.choice([7, 7, 7] + list(range(8, 40)))
        amount = None if rnd.random() < 0.02 else rnd.choice([D("50.00"), D("50.01"), D("49.99"), D("100.00"), D("25.00")])
        at = dt.datetime(2026, 7, 1) + dt.timedelta(minutes=rnd.randrange(0, 500))
        claims.append({"claim_id": cid, "payer_id": payer, "claimed_amount": amount, "modified_at": at})
        lines.append({"line_id": cid, "claim_id": cid, "serial_no": f"S{cid}"})
    t = Tables(spark, claim=claims, claim_line=lines)
    got = {r.claim_id: (r.release_no, r.trigger_claim_id) for r in
           sequential_batch_release(t.claim, t.claim_line, t.receipt_source, t.bank_txn).collect()}
    expected = _brute_release([{"claim_id": c["claim_id"], "key": c["payer_id"], "amount": c["claimed_amount"],
                                "bank": D("100.00"), "modified_at": c["modified_at"]} for c in claims])
    assert got == expected and len(got) > 20
