"""Documents: header rows with ordered entry collections, and back again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_FIELDS = ["line_id", "serial_no", "account_id", "settle_type_id"]
DETAIL_FIELDS = ["detail_id", "account_id", "amount"]


def _collection(entries: DataFrame, key: str, fields: list[str], name: str) -> DataFrame:
    """One row per key with its entries as an array sorted by the first field."""
    return entries.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def nest_documents(claim: DataFrame, claim_line: DataFrame, claim_detail: DataFrame) -> DataFrame:
    """Claims as documents: header fields plus ``lines`` (by line_id) and ``details`` (by detail_id).

    A claim without entries gets an empty array, never NULL. Entry arrays are
    built per claim after a shuffle on claim_id, so their size is bounded by
    one claim's entries.
    """
    lines = _collection(claim_line, "claim_id", LINE_FIELDS, "lines")
    details = _collection(claim_detail, "claim_id", DETAIL_FIELDS, "details")
    docs = claim.select("claim_id", "bill_no", "doc_status").join(lines, "claim_id", "left").join(details, "claim_id", "left")
    line_type = lines.schema["lines"].dataType
    detail_type = details.schema["details"].dataType
    return docs.select(
        "claim_id",
        "bill_no",
        "doc_status",
        F.coalesce(F.col("lines"), F.array().cast(line_type)).alias("lines"),
        F.coalesce(F.col("details"), F.array().cast(detail_type)).alias("details"),
    )


def flatten_documents(purchase_order: DataFrame) -> DataFrame:
    """Order lines as a flat table with the order key and 1-based position; empty arrays give no rows."""
    exploded = purchase_order.select("po_id", "po_no", F.posexplode("lines").alias("_pos", "_line"))
    return exploded.select(
        "po_id",
        "po_no",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        "_line.line_id",
        "_line.seq",
        "_line.material_id",
        "_line.material_name",
        "_line.base_unit_id",
        "_line.price_unit_id",
    )
