"""Loading bank extracts: validate into clean and quarantine tables, merge extracts by transaction id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SyncConfig
from ..operators.quality import upsert_bank_txn, validate_bank_txn
from ..schemas import TABLES
from ..sources.store import TableStore

BANK_COLUMNS = [f.name for f in TABLES["bank_txn"].fields]


def run_validate_bank_txn(bank: DataFrame, org: DataFrame, store: TableStore, cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write valid distinct lines to ``bank_txn_clean`` and broken ones, with a reason, to ``bank_txn_quarantine``.

    The checked lines are written once and both tables are read from that
    write, so the rules run a single time. Returns the quarantine rows.
    """
    checked = store.run_step(store.new_run_id(), "checked", lambda: validate_bank_txn(bank, org, cfg))
    store.write_version("bank_txn_clean", checked.where(F.col("reason").isNull()).select(*BANK_COLUMNS))
    store.write_version("bank_txn_quarantine", checked.where(F.col("reason").isNotNull()))
    return store.read("bank_txn_quarantine")


def run_upsert_bank_txn(extract: DataFrame, store: TableStore, name: str = "bank_txn") -> DataFrame:
    """Merge an extract into the store's current bank table and write the result as a new version."""
    spark = extract.sparkSession
    # The new version holds all changes so far, so later reads don't apply them again over newer rows.
    folded = max(store.change_sets(name), default=0)
    current = store.current(name, spark.createDataFrame([], TABLES["bank_txn"]), "txn_id")
    store.write_version(name, upsert_bank_txn(current, extract.select(*BANK_COLUMNS)), folded_changes=folded)
    return store.read(name)
