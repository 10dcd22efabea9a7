"""Size checks that guard every broadcast and bound what a task holds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when the frame has at most max_rows rows; stops reading after max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when the side is proven small.

    Above the bound the frame is returned unhinted, so equi-joins fall back to
    a shuffle join (and AQE may still convert it at run time).
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def is_small(df: DataFrame, max_rows: int) -> bool:
    return row_count_at_most(df, max_rows)


def partitions_for(df: DataFrame, rows: int = 1_000_000) -> int:
    """Shuffle partitions that keep a task at about so many of the frame's rows, however large it is."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(df.count() / rows))
