"""Serial numbers that most rows share. All rows are made up."""

import datetime as dt
import re

from pyspark.sql import functions as F

from build import Tables
from ledgersync.operators import bank as B
from ledgersync.operators import claims as C
from ledgersync.operators import open_items as OI
from ledgersync.operators.skew import join_on_spread_key


def test_rows_of_a_hot_value_are_spread_over_tasks(spark):
    serial = F.when(F.col("id") % 10 == 0, F.concat(F.lit("S"), F.col("id"))).when(F.col("id") % 10 < 8, F.lit(""))
    rows = spark.range(20_000).select(F.col("id").alias("txn_id"), serial.alias("serial_no")).repartition(4)
    values = spark.createDataFrame([("",), ("S0",), ("S990",)], "_value string")
    previous = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for name, value in zip(previous, ("-1", "false"), strict=True):
            spark.conf.set(name, value)
        found = join_on_spread_key(rows, values, "serial_no", "txn_id", rows, "left_semi")
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 14_002
        assert max(sizes) < 14_002 / 3
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def test_mostly_blank_serials_keep_the_rules(spark):
    serials = [""] * 300 + [None] * 300 + [f"S{i}" for i in range(20)]
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 8, 1)
    bank = [{"txn_id": i, "serial_no": s, "txn_ts": early if s == "S1" else late} for i, s in enumerate(serials)]
    lines = [{"line_id": i, "claim_id": 1 + i % 3, "serial_no": s} for i, s in enumerate(["", "S1", "S2", *[""] * 300])]
    t = Tables(spark, bank_txn=bank, claim=[{"claim_id": 1}, {"claim_id": 2, "doc_status": "A"}, {"claim_id": 3}], claim_line=lines)
    claimed = {r.txn_id for r in B.unclaimed_txns(t.bank_txn, t.claim, t.claim_line).collect() if r.is_claimed}
    assert claimed == {i for i, s in enumerate(serials) if s in ("", "S2")}
    assert {r.claim_id for r in C.claims_after_cutoff(t.claim_line, t.bank_txn).collect()} == {1, 3}


def test_equal_transfers_of_one_payer_are_ordered_day_by_day(spark):
    noon = dt.datetime(2026, 7, 1, 12)
    bank = [{"txn_id": i, "payer": (7, None, None), "txn_ts": noon + dt.timedelta(hours=12 * (i // 2))} for i in range(1, 41)]
    claims = [{"claim_id": i, "created_at": noon + dt.timedelta(hours=9 * i)} for i in range(-1, 30)]
    t = Tables(spark, bank_txn=bank, claim=claims)
    found = OI.match_orphan_claims(t.claim, t.claim_line, t.receipt_source, t.bank_txn)
    for r in found.collect():
        earlier = [(b["txn_ts"], -b["txn_id"]) for b in bank if b["txn_ts"] <= noon + dt.timedelta(hours=9 * r.claim_id)]
        assert (r.n_candidates, r.txn_id) == (len(earlier), -max(earlier)[1] if earlier else None)
    assert found.count() == len(claims)
    # No task sorts all lines of the payer by time.
    by_time = re.findall(r"windowspecdefinition\(([^()]*), at#", found._jdf.queryExecution().optimizedPlan().toString())
    assert by_time and all("day#" in keys for keys in by_time)
