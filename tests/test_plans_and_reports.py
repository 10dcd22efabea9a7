"""Installment rebuild, approximate reports and the versioned store."""

import datetime as dt
from ledgersync.operators import reports as R
from ledgersync.sources.store import TableStore


def _po(po_id, lines, plan):
    return {"po_id": po_id, "po_no": f"PO{po_id}", "lines": lines, "installments": plan}


def test_latency_quantiles_are_within_the_allowed_rank_error(spark):
    base = dt.datetime(2026, 1, 1)
    rows = [(i, "collection", base, base + dt.timedelta(milliseconds=(i * 7919) % 10007)) for i in range(5000)]
    log = spark.createDataFrame(rows, "log_id long, channel string, created_at timestamp_ntz, synced_at timestamp_ntz")
    got = R.sync_latency_quantiles(log).collect()[0]
    lat = sorted(((s - c).total_seconds()) for _, _, c, s in rows)
    for q, v in ((0.5, got.p50_s), (0.9, got.p90_s), (0.99, got.p99_s)):
        rank = lat.index(v)
        assert abs(rank - q * len(lat)) <= 0.01 * len(lat)


def test_approx_distinct_accounts_within_five_percent(spark):
    rows = [(i, 1 + i % 3, f"acct-{i % 4000}") for i in range(30000)] + [(40000, None, None)]
    bank = spark.createDataFrame(rows, "txn_id long, org_id long, cp_account string")
    got = {r.org_id: r.approx_accounts for r in R.approx_distinct_counterparties(bank).collect()}
    exact = {o: len({a for i, oo, a in rows if oo == o and a}) for o in (1, 2, 3)}
    for o, n in exact.items():
        assert abs(got[o] - n) <= 0.05 * n
    assert got[None] == 0


def test_store_versions_and_resumable_steps(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.latest("t") is None
    store.write_version("t", spark.range(3))
    store.write_version("t", spark.range(5))
    assert store.versions("t") == [1, 2] and store.read("t").count() == 5
    calls = []

    def build():
        calls.append(1)
        return spark.range(2)

    assert store.run_step("r1", "s", build).count() == 2
    assert store.run_step("r1", "s", build).count() == 2 and len(calls) == 1


def test_change_sets_apply_newest_first_and_compact(spark, scratch):
    store = TableStore(spark, scratch)
    base = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (2, "b", 0), (3, "c", 0)], "k long, name string, s int")
    store.append_changes("t", spark.createDataFrame([(1, 5), (2, 7)], "k long, s int"))
    store.append_changes("t", spark.createDataFrame([(1, 6)], "k long, s int"))
    now = sorted(tuple(r) for r in store.current("t", base, "k").collect())
    assert now == [(1, "a", 6), (2, "b", 7), (2, "b", 7), (3, "c", 0)]
    store.compact("t", base, "k")
    assert store.versions("t") == [1]
    store.append_changes("t", spark.createDataFrame([(3, 9)], "k long, s int"))
    after = sorted(tuple(r) for r in store.current("t", base, "k").collect())
    assert after == [(1, "a", 6), (2, "b", 7), (2, "b", 7), (3, "c", 9)]


def test_cluster_settings_scale_with_the_input():
    from ledgersync.session import cluster_settings

    small = cluster_settings(10 * 1024**2, 8)
    big = cluster_settings(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.speculation"] == "false" and big["spark.sql.adaptive.skewJoin.enabled"] == "true"
