"""Runs that stop half-way, and streams and scheduled runs on one store. All rows and answers are made up."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from build import Tables, table
from ledgersync.plans import journal
from ledgersync.plans.bank_sync import run_scheduled_bank_sync
from ledgersync.sources.store import TableStore
from ledgersync.streaming.dispatch import run_stream_dispatch


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """A store whose run dies before its n-th write."""

    def __init__(self, spark, root, writes):
        super().__init__(spark, root)
        self.left = writes

    def _write(self):
        self.left -= 1
        if self.left < 0:
            raise Stopped

    def run_step(self, run_id, step, build, partition_by=()):
        if not self.step_done(run_id, step):
            self._write()
        return super().run_step(run_id, step, build, partition_by)

    def run_rows(self, name, run_id, df):
        self._write()
        return super().run_rows(name, run_id, df)

    def append(self, name, df, partition_by=None):
        self._write()
        super().append(name, df, partition_by)

    def append_changes(self, name, df):
        self._write()
        return super().append_changes(name, df)

    def make_folder(self, path):
        self._write()
        super().make_folder(path)


def recording(folder):
    """An endpoint that notes each line it is sent, and accepts even ones."""

    def factory():
        class Endpoint:
            def send(self, request, url, key):
                line = int(key.rsplit(":", 1)[1])
                os.makedirs(folder, exist_ok=True)
                open(f"{folder}/{line}-{uuid.uuid4().hex}", "w").close()
                return 200, '{"code":200}' if line % 2 == 0 else "no"

        return Endpoint()

    return factory


def sent_lines(folder):
    return sorted(int(name.split("-")[0]) for name in os.listdir(folder)) if os.path.isdir(folder) else []


def bank_tables(spark, count=6):
    return Tables(spark, bank_txn=[{"txn_id": i} for i in range(1, count + 1)], org=[{}], memo_filter=[{}])


@pytest.mark.parametrize(("writes", "resumes"), [(5, True), (6, False), (8, False), (9, True)])
def test_no_line_is_sent_twice_wherever_a_run_stops(spark, scratch, monkeypatch, writes, resumes):
    monkeypatch.setattr(journal, "PART_ROWS", 3)
    tables, sent = bank_tables(spark), f"{scratch}/sent"
    with pytest.raises(Stopped):
        run_scheduled_bank_sync(tables, StoppingStore(spark, scratch, writes), recording(sent), run_id="first")
        raise Stopped  # Stops after the last write.
    store = TableStore(spark, scratch)
    run_scheduled_bank_sync(tables, store, recording(sent), run_id="first" if resumes else "second")
    assert sent_lines(sent) == [1, 2, 3, 4, 5, 6]
    log = store.read_log("sync_log").collect()
    assert sorted(r.bill_no for r in log) == [f"BT{i}" for i in range(1, 7)]
    assert len({r.log_id for r in log}) == 6
    status = {r.txn_id: r.sync_status for r in store.current("bank_txn", tables.bank_txn, "txn_id").collect()}
    assert status == {i: 2 - (i % 2 == 0) for i in range(1, 7)}


def test_streams_and_scheduled_runs_share_what_was_sent(spark, scratch, tmp_path):
    tables, sent, files = bank_tables(spark), f"{scratch}/sent", f"{tmp_path}/bank"
    store = TableStore(spark, scratch)
    run_scheduled_bank_sync(tables, store, recording(sent))
    table(spark, "bank_txn", [{"txn_id": i} for i in range(4, 10)]).coalesce(1).write.parquet(f"{files}/part0")
    run_stream_dispatch(spark, tables, f"{files}/*", store, recording(sent), f"{scratch}/checkpoint")
    assert sent_lines(sent) == list(range(1, 10))
    run_scheduled_bank_sync(bank_tables(spark, 10), store, recording(sent))
    assert sent_lines(sent) == list(range(1, 11))


def test_pending_lines_are_filtered_at_the_scan_after_changes(spark, scratch):
    store = TableStore(spark, scratch)
    table(spark, "bank_txn", [{"txn_id": i, "sync_status": i % 3} for i in range(1, 10)]).write.parquet(f"{scratch}/input")
    base = spark.read.parquet(f"{scratch}/input")
    store.append_changes("bank_txn", spark.createDataFrame([(3, 1), (6, 1)], "txn_id long, sync_status int"))

    def pending():
        return store.current("bank_txn", base, "txn_id", "sync_status = 0")

    assert [r.txn_id for r in pending().collect()] == [9]
    plan = pending()._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(sync_status,0)" in plan
    store.append_changes("bank_txn", spark.createDataFrame([(3, 0), (2, 0)], "txn_id long, sync_status int"))
    assert sorted((r.txn_id, r.sync_status) for r in pending().collect()) == [(2, 0), (3, 0), (9, 0)]
    every = store.current("bank_txn", base, "txn_id").where(F.col("sync_status") == 0)
    assert sorted(map(str, every.collect())) == sorted(map(str, pending().collect()))
