"""Declared schemas of the input tables.

Reads validate the file schema against these before any row is touched, so a
renamed or retyped column fails fast instead of silently producing NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATIO = T.DecimalType(23, 10)
TS = T.TimestampNTZType()


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAYER = _s(("id", T.LongType()), ("code", T.StringType()), ("name", T.StringType()))

BANK_LINE = _s(("line_id", T.LongType()), ("bank_status", T.StringType()), ("amount", MONEY))

PO_LINE = _s(
    ("line_id", T.LongType()),
    ("seq", T.IntegerType()),
    ("material_id", T.LongType()),
    ("material_name", T.StringType()),
    ("base_unit_id", T.LongType()),
    ("price_unit_id", T.LongType()),
)

PO_INSTALLMENT = _s(
    ("installment_id", T.LongType()),
    ("seq", T.IntegerType()),
    ("ratio", RATIO),
    ("amount", MONEY),
    ("is_prepay", T.IntegerType()),
    ("remarks", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "org": _s(
        ("org_id", T.LongType()),
        ("org_code", T.StringType()),
        ("org_name", T.StringType()),
        ("doc_status", T.StringType()),
        ("forbid_status", T.StringType()),
    ),
    "memo_filter": _s(
        ("filter_id", T.LongType()),
        ("content", T.StringType()),
        ("doc_status", T.StringType()),
        ("forbid_status", T.StringType()),
    ),
    "account_master": _s(
        ("kind", T.StringType()),
        ("id", T.LongType()),
        ("code", T.StringType()),
        ("name_zh", T.StringType()),
        ("name_en", T.StringType()),
        ("doc_status", T.StringType()),
        ("forbid_status", T.StringType()),
        ("linked_account_id", T.LongType()),
    ),
    "bank_txn": _s(
        ("txn_id", T.LongType()),
        ("bill_no", T.StringType()),
        ("txn_ts", TS),
        ("posting_date", T.DateType()),
        ("memo", T.StringType()),
        ("cp_name", T.StringType()),
        ("cp_account", T.StringType()),
        ("cp_bank", T.StringType()),
        ("account_no", T.StringType()),
        ("account_name", T.StringType()),
        ("currency", T.StringType()),
        ("serial_no", T.StringType()),
        ("credit", MONEY),
        ("debit", MONEY),
        ("org_id", T.LongType()),
        ("payer", PAYER),
        ("doc_status", T.StringType()),
        ("sync_status", T.IntegerType()),
        ("legacy_status", T.IntegerType()),
        ("created_at", TS),
        ("modified_at", TS),
    ),
    "sync_log": _s(
        ("log_id", T.LongType()),
        ("channel", T.StringType()),
        ("bill_no", T.StringType()),
        ("request", T.StringType()),
        ("response", T.StringType()),
        ("http_status", T.IntegerType()),
        ("success", T.BooleanType()),
        ("created_at", TS),
        ("synced_at", TS),
    ),
    "claim": _s(
        ("claim_id", T.LongType()),
        ("bill_no", T.StringType()),
        ("bank_amount", MONEY),
        ("claimed_amount", MONEY),
        ("payer_id", T.LongType()),
        ("org_id", T.LongType()),
        ("doc_status", T.StringType()),
        ("created_at", TS),
        ("modified_at", TS),
    ),
    "claim_line": _s(
        ("line_id", T.LongType()),
        ("claim_id", T.LongType()),
        ("serial_no", T.StringType()),
        ("account_id", T.LongType()),
        ("settle_type_id", T.LongType()),
        ("cp_account", T.StringType()),
        ("cp_bank", T.StringType()),
        ("cp_name", T.StringType()),
    ),
    "claim_detail": _s(
        ("detail_id", T.LongType()),
        ("claim_id", T.LongType()),
        ("settle_type_id", T.LongType()),
        ("account_id", T.LongType()),
        ("cp_account", T.StringType()),
        ("cp_bank", T.StringType()),
        ("cp_name", T.StringType()),
        ("amount", MONEY),
    ),
    "receipt_source": _s(
        ("link_id", T.LongType()),
        ("receipt_id", T.LongType()),
        ("src_type", T.StringType()),
        ("src_id", T.LongType()),
        ("created_at", TS),
    ),
    "pay_bill": _s(
        ("bill_id", T.LongType()),
        ("kind", T.StringType()),
        ("bill_no", T.StringType()),
        ("bill_date", T.DateType()),
        ("process_id", T.StringType()),
        ("sync_status", T.IntegerType()),
        ("org_id", T.LongType()),
        ("modified_at", TS),
        ("bank_lines", T.ArrayType(BANK_LINE, True)),
    ),
    "purchase_order": _s(
        ("po_id", T.LongType()),
        ("po_no", T.StringType()),
        ("org_id", T.LongType()),
        ("created_at", TS),
        ("lines", T.ArrayType(PO_LINE, True)),
        ("installments", T.ArrayType(PO_INSTALLMENT, True)),
    ),
    "plan_import": _s(
        ("po_id", T.LongType()),
        ("seq", T.IntegerType()),
        ("ratio", RATIO),
        ("amount", MONEY),
        ("is_prepay", T.IntegerType()),
        ("remarks", T.StringType()),
        ("material_id", T.LongType()),
        ("material_seq", T.IntegerType()),
        ("qty", MONEY),
        ("price", MONEY),
    ),
    "operation_message": _s(
        ("operation_id", T.LongType()),
        ("claim_id", T.LongType()),
        ("step", T.StringType()),
        ("is_success", T.BooleanType()),
        ("results", T.ArrayType(T.StringType(), True)),
        ("validations", T.ArrayType(T.StringType(), True)),
        ("created_at", TS),
    ),
    "payment_request": _s(
        ("pay_request_id", T.LongType()),
        ("bill_no", T.StringType()),
        ("process_no", T.StringType()),
        ("org_id", T.LongType()),
        ("created_at", TS),
    ),
    "workflow_request": _s(("request_id", T.LongType()), ("process_no", T.StringType())),
    "document_response": _s(
        ("response_id", T.LongType()),
        ("doc_key", T.LongType()),
        ("step", T.StringType()),
        ("response", T.StringType()),
        ("created_at", TS),
    ),
}


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True)
    return dtype


class SchemaMismatch(ValueError):
    pass


def check_schema(actual: T.StructType, expected: T.StructType, table: str, columns=None) -> None:
    """Raise SchemaMismatch when a wanted column is missing or has another type.

    Nullability is ignored: Parquet writers differ in what they declare.
    Extra columns in the file are allowed.
    """
    have = {f.name: _strip_nullability(f.dataType) for f in actual.fields}
    wanted = expected.fields if columns is None else [expected[c] for c in columns]
    problems = []
    for field in wanted:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
