"""Replay of claim saves one at a time, releasing a receipt whenever a key's pool balances.

The save callback releases a batch as soon as the claims pooled under a key
add up; order therefore matters, and two equal fully claimed transfers
release one after the other. The replay is sequential only within a batch
key: keys are independent, so rows are hash-partitioned by key and sorted
by key and arrival time, and each partition replays all its keys in one
streaming pass over its Arrow batches (a per-group pandas call would cost
more than the replay itself). The replay keeps only a few numbers per key
and emits each claim with its pool segment; a join on (key, segment)
then finds the released claims. Release numbers are assigned across keys
with the distributed id assignment (no global window).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, SyncConfig
from ..functions.text import has_text
from .claims import BATCH_KEY, claims_after_cutoff, keyed_claims, pushed_claim_ids
from .ids import assign_ids

# One output schema for two kinds of rows: every claim with its pool segment
# (trigger columns NULL), and one row per release naming the segment it closes.
_REPLAY = T.StructType(
    [
        T.StructField("_key", T.StringType()),
        T.StructField("_seg", T.LongType()),
        T.StructField("claim_id", T.LongType()),
        T.StructField("trigger_claim_id", T.LongType()),
        T.StructField("trigger_at", T.TimestampNTZType()),
    ]
)


def _replay(tolerance_cents: int):
    """Per-partition replay over rows sorted by (key, modified_at, claim_id).

    Rows of one key are contiguous. The state per key is the pool's sum, a
    missing-amount flag and the segment number (releases so far), so memory
    does not grow with the size of a key: claims are emitted with their
    segment as they stream past, and a release emits only the segment it
    closes.
    """

    def replay(batches):
        key = None
        seg = total = 0
        missing = False
        for pdf in batches:
            keys = pdf["_key"].to_numpy()
            ids = pdf["claim_id"].to_numpy()
            cents = pdf["claimed_cents"]
            has = cents.notna().to_numpy()
            amounts = cents.fillna(0).astype("int64").to_numpy()
            banks = pdf["bank_cents"].to_numpy()
            ats = pdf["modified_at"].to_numpy()
            segs = []
            rel_key, rel_seg, rel_id, rel_at = [], [], [], []
            for i in range(len(pdf)):
                if keys[i] != key:
                    key, seg, total, missing = keys[i], 0, 0, False
                segs.append(seg)
                if has[i]:
                    total += int(amounts[i])
                else:
                    missing = True
                if not missing and abs(total - int(banks[i])) <= tolerance_cents:
                    rel_key.append(key)
                    rel_seg.append(seg)
                    rel_id.append(int(ids[i]))
                    rel_at.append(ats[i])
                    seg, total = seg + 1, 0
            yield pd.DataFrame(
                {
                    "_key": pd.Series(keys, dtype="object"),
                    "_seg": pd.Series(segs, dtype="int64"),
                    "claim_id": pd.Series(ids, dtype="Int64"),
                    "trigger_claim_id": pd.Series([None] * len(pdf), dtype="Int64"),
                    "trigger_at": pd.Series([pd.NaT] * len(pdf), dtype="datetime64[us]"),
                }
            )
            if rel_key:
                yield pd.DataFrame(
                    {
                        "_key": pd.Series(rel_key, dtype="object"),
                        "_seg": pd.Series(rel_seg, dtype="int64"),
                        "claim_id": pd.Series([None] * len(rel_key), dtype="Int64"),
                        "trigger_claim_id": pd.Series(rel_id, dtype="Int64"),
                        "trigger_at": pd.Series(pd.to_datetime(rel_at), dtype="datetime64[us]"),
                    }
                )

    return replay


def sequential_batch_release(claim: DataFrame, claim_line: DataFrame, receipt_source: DataFrame, bank: DataFrame,
                             cfg: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Released claims with their release number (global, in arrival order) and triggering claim.

    Every arriving claim counts as approved. Claims that can never join a
    pool (already pushed, cited bank line before the cutoff, blank first
    serial, incomplete key) are dropped before the replay: their arrival
    does not change any pool. Money is replayed in integer cents, exactly.
    """
    keyed = keyed_claims(claim, claim_line)
    eligible = (
        keyed.where(has_text("first_serial"))
        .join(pushed_claim_ids(receipt_source, cfg), "claim_id", "left_anti")
        .join(claims_after_cutoff(claim_line, bank, cfg), "claim_id", "left_semi")
    )
    arrivals = eligible.select(
        F.xxhash64(*BATCH_KEY).alias("_h"),
        F.to_json(F.struct(*BATCH_KEY)).alias("_key"),
        "claim_id",
        "modified_at",
        (F.col("bank_amount") * 100).cast("long").alias("bank_cents"),
        (F.col("claimed_amount") * 100).cast("long").alias("claimed_cents"),
    )
    tol = int(cfg.tolerance * 100)
    ordered = arrivals.repartition("_h").sortWithinPartitions("_h", "_key", "modified_at", "claim_id")
    replayed = ordered.mapInPandas(_replay(tol), _REPLAY)
    members = replayed.where(F.col("claim_id").isNotNull()).select("_key", "_seg", "claim_id")
    events = replayed.where(F.col("trigger_claim_id").isNotNull()).select("_key", "_seg", "trigger_claim_id", "trigger_at")
    numbered = assign_ids(events, ["trigger_at", "trigger_claim_id"], 0, out="release_no")
    return members.join(numbered, ["_key", "_seg"]).select("claim_id", "release_no", "trigger_claim_id")
