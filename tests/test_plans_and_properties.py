"""Plan shape and whole-result properties of the core jobs."""

import contextlib
import io
from decimal import Decimal

import pytest

from build import Tables
from ledgersync import entrypoints as E
from ledgersync.operators import audit as A
from ledgersync.operators import bank as B

CORE = ["route_bank_txns", "audit_all_orgs", "audit_allowed_orgs", "keyword_match", "reconcile_batches",
        "build_receipts", "status_log_mismatch", "workflow_queue", "bank_claim_coverage", "claim_batch_keys"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", CORE)
def test_plans_have_no_cartesian_product_and_no_python(spark, data_dir, name):
    plan = plan_of(getattr(E, name)(spark, str(data_dir / "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_candidate_filters_reach_the_parquet_scan(spark, data_dir):
    plan = plan_of(E.route_bank_txns(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(sync_status), IsNotNull(doc_status), IsNotNull(credit), EqualTo(sync_status,0)" in plan
    scan = next(line for line in plan.splitlines() if "ReadSchema" in line and "memo" in line)
    assert "payer" not in scan and "modified_at" not in scan


def test_fact_tables_are_never_windowed_in_one_partition(spark, data_dir):
    # A window without partition columns sees every row in one task; the only one
    # allowed runs over the per-partition row counts of the id assignment.
    from ledgersync.operators.quality import upsert_bank_txn
    from ledgersync.sources.tables import Tables as Inputs

    base = str(data_dir / "sf0.001")
    bank = Inputs(spark, base).bank_txn
    frames = [getattr(E, n)(spark, base) for n in ("first_claim_line", "assign_ids", "sequential_batch_release")]
    for df in frames + [upsert_bank_txn(bank, bank)]:
        plan = plan_of(df)
        windows = [line for line in plan.splitlines() if "windowspecdefinition" in line and "Arguments" in line]
        assert windows
        for line in windows:
            assert ", [], [" not in line or "_pid" in line, line


def test_router_send_equals_audit_auto_ok_without_the_known_differences(spark):
    # Made-up lines; no NULL status, plain keyword, names that differ in more than case.
    rows = [{"txn_id": i, "memo": ["PAYMENT in", "none", "xPAYMENTx"][i % 3], "doc_status": "CBC"[i % 3],
             "sync_status": [0, 0, 1, 2][i % 4], "credit": Decimal(i % 5), "serial_no": f"S{i % 7}",
             "org_id": 1 + i % 3, "cp_name": "Other" if i % 11 else "Quillmere Pharma Holdings"} for i in range(1, 200)]
    t = Tables(spark, bank_txn=rows, org=[{}, {"org_code": "108"}, {"org_code": "201"}], memo_filter=[{}],
               claim=[{"claim_id": 1}], claim_line=[{"claim_id": 1, "serial_no": "S3"}])
    sent = {r.txn_id for r in B.route_bank_txns(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line).collect()
            if r.route == "send"}
    ok = {r.txn_id for r in A.audit_allowed_orgs(t.bank_txn, t.org, t.memo_filter, t.claim, t.claim_line).collect()
          if r.auto_ok == 1}
    assert sent == ok and sent


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    base = str(data_dir / "sf0.001")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {n: sorted(map(tuple, getattr(E, n)(spark, base).collect())) for n in ("route_bank_txns", "reconcile_batches")}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = {n: sorted(map(tuple, getattr(E, n)(spark, base).collect())) for n in ("route_bank_txns", "reconcile_batches")}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert one == many


def test_receipts_hold_each_claim_once_and_balance(spark, data_dir):
    base = str(data_dir / "sf0.01")
    lines = E.build_receipts(spark, base).collect()
    assert len({r.claim_id for r in lines}) == len(lines)
    per_receipt = {}
    for r in lines:
        per_receipt.setdefault(r.receipt_key, []).append(r)
    claims = {r.claim_id: r.bank_amount for r in spark.read.parquet(f"{base}/claim.parquet").collect()}
    for key, members in per_receipt.items():
        total = sum(m.line_amount for m in members)
        assert total == members[0].receipt_amount
        assert abs(total - claims[key]) <= Decimal("0.01")


def test_audit_has_one_row_per_distinct_line(spark, data_dir):
    base = str(data_dir / "odd")
    audit = E.audit_all_orgs(spark, base)
    distinct_lines = spark.read.parquet(f"{base}/bank_txn.parquet").select("txn_id").distinct().count()
    assert audit.count() == audit.select("txn_id").distinct().count() == distinct_lines


def test_unique_inputs_skip_the_copy_shuffle_with_the_same_result(spark, data_dir):
    from ledgersync.config import DEFAULT_CONFIG
    from ledgersync.operators.quality import upsert_bank_txn
    from ledgersync.sources.tables import Tables as Inputs

    t = Inputs(spark, str(data_dir / "odd"))
    unique_bank = upsert_bank_txn(t.bank_txn, t.bank_txn).cache()
    fast = DEFAULT_CONFIG.replace(inputs_unique=True)
    for cfg in (DEFAULT_CONFIG, fast):
        assert cfg.inputs_unique is (cfg is fast)

    def run(cfg):
        audit = A.audit_all_orgs(unique_bank, t.org, t.memo_filter, t.claim, t.claim_line, t.sync_log, cfg)
        return audit, sorted(map(tuple, audit.collect()))

    slow_plan, slow_rows = run(DEFAULT_CONFIG)
    fast_plan, fast_rows = run(fast)
    assert slow_rows == fast_rows
    def aggregates(df):
        return sum(1 for line in plan_of(df).splitlines() if line.startswith("(") and "HashAggregate" in line)

    assert aggregates(fast_plan) < aggregates(slow_plan)
