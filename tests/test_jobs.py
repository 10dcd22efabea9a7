"""Jobs with side effects: scheduled sync runs, reconciliation re-runs and streams that restart."""

import datetime as dt
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from build import Tables, table
from ledgersync import entrypoints as ep
from ledgersync.operators import bank as B
from ledgersync.plans.bank_sync import run_scheduled_bank_sync
from ledgersync.sources.store import TableStore
from ledgersync.streaming.claim_batches import run_stream_claim_batches
from ledgersync.streaming.dispatch import run_stream_dispatch
from ledgersync.streaming.monitor import run_delivery_monitor


def answer_by_parity():
    """A made-up collection endpoint: even txn_id accepted, odd answered with an error page."""

    def factory():
        class Endpoint:
            def send(self, request, url, key):
                txn = int(key.rsplit(":", 1)[1])
                if txn % 5 == 0:
                    raise ConnectionError("made-up network failure")
                return (200, '{"code":200}') if txn % 2 == 0 else (502, "<html>bad gateway</html>")

        return Endpoint()

    return factory


BANK = [{"txn_id": i, "memo": "PAYMENT" if i % 3 else "other", "cp_name": "Quillmere Pharma Holdings" if i == 7 else "Acme"}
        for i in range(1, 13)]


def test_scheduled_sync_writes_statuses_logs_once_and_never_resends(spark, scratch):
    t = Tables(spark, bank_txn=BANK, org=[{}], memo_filter=[{}])
    store = TableStore(spark, scratch)
    first = {r.txn_id: (r.route, r.status_after) for r in run_scheduled_bank_sync(t, store, answer_by_parity()).collect()}
    assert first[7] == ("exclude", 3) and first[3] == ("hold", 0) and first[2] == ("send", None)
    assert store.change_sets("bank_txn") == [1] and store.versions("bank_txn") == []
    after = {r.txn_id: (r.sync_status, r.legacy_status) for r in store.current("bank_txn", t.bank_txn, "txn_id").collect()}
    assert after[2] == (1, 1) and after[1] == (2, 2) and after[5] == (2, 2) and after[7] == (3, 2) and after[3] == (0, 0)
    log = store.read_log("sync_log")
    sent = [i for i, (route, _) in first.items() if route == "send"]
    assert log.count() == len(sent) and log.select("bill_no").distinct().count() == len(sent)
    assert log.where(F.col("bill_no") == "BT5").collect()[0].response is None
    # A second run finds only held lines: nothing is sent again.
    second = {r.txn_id: r.route for r in run_scheduled_bank_sync(t, store, answer_by_parity()).collect()}
    assert set(second.values()) == {"hold"}
    assert store.read_log("sync_log").count() == len(sent)


def test_resumed_run_reads_its_committed_steps(spark, scratch):
    t = Tables(spark, bank_txn=BANK, org=[{}], memo_filter=[{}])
    store = TableStore(spark, scratch)
    run_scheduled_bank_sync(t, store, answer_by_parity(), run_id="r1")
    n_changes, n_log = len(store.change_sets("bank_txn")), store.read_log("sync_log").count()
    run_scheduled_bank_sync(t, store, answer_by_parity(), run_id="r1")
    assert len(store.change_sets("bank_txn")) == n_changes and store.read_log("sync_log").count() == n_log


def _write_files(spark, folder, name, parts, first=0):
    for i, rows in enumerate(parts, start=first):
        table(spark, name, rows).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_stream_dispatch_survives_restart_without_second_delivery(spark, scratch, tmp_path):
    src = str(tmp_path / "bank")
    parts = [BANK[:4], BANK[4:8] + [BANK[1]], BANK[8:]]
    _write_files(spark, src, "bank_txn", parts)
    t = Tables(spark, org=[{}], memo_filter=[{}])
    store = TableStore(spark, scratch)
    ckpt = f"{scratch}/ckpt"
    out = run_stream_dispatch(spark, t, f"{src}/*", store, answer_by_parity(), ckpt, max_files_per_trigger=1)
    whole = Tables(spark, bank_txn=BANK, org=[{}], memo_filter=[{}])
    expected = {r.txn_id: r.route for r in B.route_bank_txns(whole.bank_txn, whole.org, whole.memo_filter,
                                                              whole.claim, whole.claim_line).collect()
                if r.route != "hold"}
    assert {r.txn_id: r.route for r in out.collect()} == expected
    n_log = store.read_log("sync_log").count()
    assert n_log == sum(1 for v in expected.values() if v == "send")
    again = run_stream_dispatch(spark, t, f"{src}/*", store, answer_by_parity(), ckpt, max_files_per_trigger=1)
    assert again.count() == len(expected) and store.read_log("sync_log").count() == n_log
    table(spark, "bank_txn", [{"txn_id": 20}, BANK[1]]).coalesce(1).write.parquet(f"{src}/part9")
    final = {r.txn_id for r in run_stream_dispatch(spark, t, f"{src}/*", store, answer_by_parity(), ckpt).collect()}
    assert final == set(expected) | {20} and store.read_log("sync_log").count() == n_log + 1


def test_delivery_monitor_counts_each_row_once_across_restarts(spark, scratch, tmp_path):
    src = str(tmp_path / "log")
    t0 = dt.datetime(2026, 5, 1, 10, 15)
    rows = [{"log_id": i, "created_at": t0 + dt.timedelta(minutes=20 * i), "response": '{"code":200}' if i % 2 else "x"}
            for i in range(1, 7)]
    _write_files(spark, src, "sync_log", [rows[:3], rows[2:5]])
    store = TableStore(spark, scratch)
    ckpt = f"{scratch}/ckpt"
    run_delivery_monitor(spark, f"{src}/*", store, ckpt, max_files_per_trigger=1)
    _write_files(spark, src, "sync_log", [rows[4:]], first=2)
    out = run_delivery_monitor(spark, f"{src}/*", store, ckpt)
    got = {r.hour.hour: (r.attempts, r.succeeded) for r in out.collect()}
    # Row 3 arrives in two files and counts once; the restart neither loses nor repeats rows.
    assert got == {10: (2, 1), 11: (3, 2), 12: (1, 0)}


def test_streams_read_a_table_stored_as_a_file_or_as_a_folder(spark, tmp_path):
    made_up = [{"log_id": i, "response": '{"code":200}' if i % 2 else "x"} for i in range(1, 8)]
    folder, single = tmp_path / "folder", tmp_path / "single"
    for base, parts in ((folder, 3), (tmp_path / "whole", 1)):
        table(spark, "sync_log", made_up).repartition(parts).write.parquet(f"{base}/sync_log.parquet")
    single.mkdir()
    shutil.copy(next((tmp_path / "whole/sync_log.parquet").glob("part-*")), single / "sync_log.parquet")
    for base in (folder, single):
        assert [(r.attempts, r.succeeded) for r in ep.stream_delivery_monitor(spark, str(base)).collect()] == [(7, 4)]


def test_claim_stream_releases_when_the_pool_balances(spark, scratch, tmp_path):
    src = str(tmp_path / "claims")
    _write_files(spark, src, "claim", [[{"claim_id": 1, "claimed_amount": Decimal("60.00")}],
                                       [{"claim_id": 2, "claimed_amount": Decimal("40.00")}]])
    t = Tables(spark, claim_line=[{"line_id": 1, "claim_id": 1, "serial_no": "S1"}, {"line_id": 2, "claim_id": 2, "serial_no": "S2"}])
    store = TableStore(spark, scratch)
    out = run_stream_claim_batches(spark, t, f"{src}/*", store, f"{scratch}/ckpt", max_files_per_trigger=1)
    got = sorted((r.claim_id, r.receipt_key, r.epoch) for r in out.collect())
    assert got == [(1, 1, 1), (2, 1, 1)]
