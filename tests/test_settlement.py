"""Recovery of statuses and settlement of claims that never balance or fail on the way. All rows are made up."""

from decimal import Decimal

from build import Tables, table
from ledgersync.plans.recovery import run_recover_sync_status
from ledgersync.sources.store import TableStore

OK, BAD = '{"code":200}', "not json"


def test_statuses_follow_the_log(spark, scratch):
    log = [("collection", "BT1", BAD), ("collection", "BT1", OK), ("collection", "BT1", BAD), ("collection", "BT2", BAD),
           ("collection", "BT3", OK), ("collection", "BT4", OK), ("workflow", "BT5", OK), ("workflow", "WF1", OK), ("workflow", "WF2", BAD),
           ("workflow", " ", OK)]
    tables = Tables(
        spark,
        bank_txn=[{"txn_id": 1, "sync_status": 2}, {"txn_id": 2, "sync_status": None}, {"txn_id": 3, "sync_status": 3},
                  {"txn_id": 4, "sync_status": 1}, {"txn_id": 5}, {"txn_id": 1, "sync_status": 2}],
        pay_bill=[{"kind": "payment", "bill_id": 1}, {"kind": "refund", "bill_id": 1}, {"kind": "payment", "bill_id": 2, "process_id": "WF2"},
                  {"kind": "payment", "bill_id": 3, "process_id": " "}],
        sync_log=[{"channel": c, "bill_no": b, "response": r, "http_status": 200} for c, b, r in log],
    )
    store = TableStore(spark, scratch)
    got = sorted(map(tuple, run_recover_sync_status(tables, store).collect()))
    assert got == [("bank", 1, 2, 1), ("bank", 2, None, 2), ("payment", 1, 0, 1), ("payment", 2, 0, 2), ("refund", 1, 0, 1)]
    after = {r.txn_id: (r.sync_status, r.legacy_status) for r in store.current("bank_txn", tables.bank_txn, "txn_id").collect()}
    assert after[1] == (1, 1) and after[2] == (2, 2) and after[3][0] == 3 and after[5][0] == 0
    assert run_recover_sync_status(tables, store).count() == 0


def claims(spark, amounts, serials, **more):
    """Claims on transfers of 100.00 of one customer; amounts and serials by claim id from 1."""
    rows = [{"claim_id": i, "claimed_amount": a and Decimal(a)} for i, a in enumerate(amounts, 1)]
    lines = [{"line_id": i, "claim_id": i, "serial_no": s} for i, s in enumerate(serials, 1)]
    for row, change in zip(rows, more.pop("changes", [{}] * len(rows)), strict=True):
        row.update(change)
    return Tables(spark, claim=rows, claim_line=lines, **more)
