"""Small input tables built in the tests; every row is made up for a test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgersync.schemas import TABLES

T0 = dt.datetime(2026, 7, 1, 9, 30)

DEFAULTS = {
    "bank_txn": dict(
        bill_no=None, txn_ts=T0, posting_date=T0.date(), memo="payment PAYMENT", cp_name="Acme", cp_account="6222",
        cp_bank="Bank", account_no="AC001", account_name="Account 1", currency="CNY", serial_no=None,
        credit=Decimal("100.00"), debit=Decimal("0.00"), org_id=1, payer=None, doc_status="C", sync_status=0,
        legacy_status=0, created_at=T0, modified_at=T0,
    ),
    "org": dict(org_code="102", org_name="Org 102", doc_status="C", forbid_status="A"),
    "memo_filter": dict(content="PAYMENT", doc_status="C", forbid_status="A"),
    "claim": dict(bill_no=None, bank_amount=Decimal("100.00"), claimed_amount=Decimal("100.00"), payer_id=7, org_id=1,
                  doc_status="C", created_at=T0, modified_at=T0),
    "claim_line": dict(serial_no="S1", account_id=1, settle_type_id=1, cp_account="6222", cp_bank="Bank", cp_name="Acme"),
    "claim_detail": dict(settle_type_id=1, account_id=1, cp_account="6222", cp_bank="Bank", cp_name="Acme",
                         amount=Decimal("100.00")),
    "receipt_source": dict(receipt_id=1, src_type="CLAIM", created_at=T0),
    "account_master": dict(code="AC001", name_zh="账户1", name_en="Account 1", doc_status="C", forbid_status="A",
                           linked_account_id=None),
    "sync_log": dict(channel="collection", bill_no="B1", request="{}", response='{"code":200}', http_status=200,
                     success=True, created_at=T0, synced_at=T0),
    "pay_bill": dict(bill_no="PB", bill_date=T0.date(), process_id="WF1", sync_status=0, org_id=1, modified_at=T0,
                     bank_lines=[]),
    "purchase_order": dict(po_no="PO", org_id=1, created_at=T0, lines=[], installments=[]),
    "plan_import": dict(seq=1, ratio=Decimal("100.0000000000"), amount=Decimal("10.00"), is_prepay=0, remarks="r",
                        material_id=1, material_seq=1, qty=Decimal("1.00"), price=Decimal("10.00")),
}

KEYS = {"bank_txn": "txn_id", "org": "org_id", "memo_filter": "filter_id", "claim": "claim_id", "claim_line": "line_id",
        "claim_detail": "detail_id", "receipt_source": "link_id", "account_master": "id", "sync_log": "log_id",
        "pay_bill": "bill_id", "purchase_order": "po_id"}


def table(spark, name: str, rows: list[dict]):
    schema = TABLES[name]
    full = []
    for i, row in enumerate(rows, start=1):
        values = dict(DEFAULTS.get(name, {}))
        if name in KEYS:
            values[KEYS[name]] = i
        if name == "bank_txn":
            values["bill_no"] = f"BT{row.get('txn_id', i)}"
        if name == "claim":
            values["bill_no"] = f"CL{row.get('claim_id', i)}"
        values.update(row)
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


class Tables(dict):
    """Table name -> DataFrame, with empty tables for the names not given."""

    def __init__(self, spark, **given):
        super().__init__()
        self.spark = spark
        for name in TABLES:
            self[name] = table(spark, name, given.get(name, []))

    def __getattr__(self, name):
        return self[name]
