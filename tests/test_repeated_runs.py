"""Jobs that run again on one store, and texts at the edge of the rules. All rows are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from build import Tables
from ledgersync.functions.text import like_to_regex
from ledgersync.plans.loading import run_upsert_bank_txn
from ledgersync.sources.store import TableStore


def test_an_empty_append_leaves_the_log_readable(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(1, "a")], "n int, day string")
    store.append("log", rows.limit(0), partition_by=["day"])
    assert store.read_log("log") is None
    store.append("log", rows, partition_by=["day"])
    store.append("log", rows.limit(0), partition_by=["day"])
    assert store.read_log("log").count() == 1


def test_a_repeated_run_adds_its_rows_once(spark, scratch):
    store = TableStore(spark, scratch)
    for run in ("first", "first", "second"):
        store.append_run("receipt", run, spark.createDataFrame([(1,)], "n int"))
    assert store.read_log("receipt").count() == 2


def test_a_newer_extract_wins_over_old_status_changes(spark, scratch):
    store = TableStore(spark, scratch)
    old = Tables(spark, bank_txn=[{"txn_id": 1, "sync_status": 0, "modified_at": datetime(2026, 1, 1)}]).bank_txn
    run_upsert_bank_txn(old, store)
    store.append_changes("bank_txn", spark.createDataFrame([(1, 2)], "txn_id long, sync_status int"))
    assert store.current("bank_txn", old, "txn_id").first().sync_status == 2
    new = Tables(spark, bank_txn=[{"txn_id": 1, "sync_status": 0, "modified_at": datetime(2026, 2, 1)}]).bank_txn
    run_upsert_bank_txn(new, store)
    assert store.current("bank_txn", old, "txn_id").first().sync_status == 0


@pytest.mark.parametrize(
    ("pattern", "text", "hit"),
    [("[z-a]", "m", False), ("[z-ax]", "x", True), ("[^z-a]", "m", True), ("[a-c]", "b", True), ("[a-]", "-", True), ("[&&b]", "&", True), ("[^]", "[^]", True)],
)
def test_character_sets(spark, pattern, text, hit):
    row = spark.createDataFrame([(pattern, text)], "p string, t string").withColumn("rx", like_to_regex("p"))
    assert row.select(F.expr("t RLIKE concat('(?s)', rx)")).first()[0] is hit
