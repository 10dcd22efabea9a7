"""Loading raw bank extracts: schema checks, repeated rows, quarantine, and merging by transaction id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SyncConfig
from ..functions.text import is_blank
from ..schemas import TABLES, check_schema
from ..sizing import bounded_broadcast


def quarantine_reason(org_known: str = "_org_known"):
    """First broken rule of a bank line, NULL when it breaks none."""
    credit, debit = F.col("credit"), F.col("debit")
    return (
        F.when(F.col("org_id").isNull(), F.lit("no_org"))
        .when(F.col(org_known).isNull(), F.lit("unknown_org"))
        .when(credit.isNull(), F.lit("no_amount"))
        .when(credit < 0, F.lit("negative_credit"))
        .when((credit > 0) & F.coalesce(debit > 0, F.lit(False)), F.lit("credit_and_debit"))
        .when(is_blank("serial_no"), F.lit("no_serial"))
    )


def validate_bank_txn(bank: DataFrame, org: DataFrame, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct bank lines with a ``reason`` column (NULL for valid lines).

    The schema is checked against the declared bank schema first.
    """
    check_schema(bank.schema, TABLES["bank_txn"], "bank_txn")
    orgs = bounded_broadcast(org.select("org_id", F.lit(True).alias("_org_known")), cfg.broadcast_max_rows)
    lines = bank.select(*[f.name for f in TABLES["bank_txn"].fields]).distinct()
    return lines.join(orgs, "org_id", "left").withColumn("reason", quarantine_reason()).drop("_org_known")


def upsert_bank_txn(current: DataFrame, extract: DataFrame) -> DataFrame:
    """Merge an extract into the current table: per txn_id the row with the latest modified_at.

    ``row_number() = 1`` over the txn_id partition is planned with a group
    limit before the shuffle. Merging the same extract again changes nothing.
    """
    cols = [f.name for f in TABLES["bank_txn"].fields]
    both = current.select(*cols).unionByName(extract.select(*cols))
    w = Window.partitionBy("txn_id").orderBy(F.desc("modified_at"))
    return both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
