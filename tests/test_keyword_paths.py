"""The n-gram path for long keyword lists gives the same results as the broadcast path."""

import pytest

from ledgersync.operators import audit as A
from ledgersync.operators import matching as M
from ledgersync.sources.tables import Tables


@pytest.fixture()
def tables(spark, data_dir):
    return Tables(spark, str(data_dir / "odd"))


def _flags(t):
    return sorted(tuple(r) for r in M.keyword_match(t.bank_txn, t.memo_filter).collect())


def _counts(t):
    return sorted(tuple(r) for r in A.keyword_hit_counts(t.bank_txn, t.memo_filter).collect())


def test_gram_path_matches_broadcast_path(spark, tables, monkeypatch):
    broadcast_flags, broadcast_counts = _flags(tables), _counts(tables)
    monkeypatch.setattr(M, "MAX_BROADCAST_KEYWORDS", 3)
    assert _flags(tables) == broadcast_flags
    assert _counts(tables) == broadcast_counts


def test_literal_anchor_is_the_longest_literal_run(spark):
    df = spark.createDataFrame([("INV_",), ("[Q3]",), ("10%",), ("a%bcd_e",), ("",)], "p string")
    got = [r.a for r in df.select(M.literal_anchor(df.p).alias("a")).collect()]
    assert got == ["INV", "", "10", "bcd", ""]
