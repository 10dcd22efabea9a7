"""Session settings the jobs are designed for, sized from the input volume."""

from __future__ import annotations

import math

# Target size of one shuffle partition or input split: large enough to keep
# task overhead small, small enough to sort and aggregate without spilling.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Spark settings for a run over ``input_bytes`` of Parquet on ``total_cores`` cores.

    Shuffle partitions follow the data (about 256 MB each, never fewer than
    twice the cores) and AQE coalesces what turns out smaller. Skew-join
    splitting handles hot join keys that are left after the jobs' own
    measures. Log de-duplication keeps its state in RocksDB on local disk.
    Speculation stays off, because a speculative copy of a delivery task
    would call the remote system a second time.
    """
    partitions = max(2 * total_cores, math.ceil(input_bytes / TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.speculation": "false",
    }


def apply_settings(builder, settings: dict[str, str]):
    """Apply settings to a SparkSession builder and return it."""
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
