"""Dropping exact copies of input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame, inputs_unique: bool) -> DataFrame:
    """One row per distinct row, unless the input is known to hold no copies.

    Overlapping extracts repeat whole rows, so distinct() over the projected
    columns is exact; it costs one shuffle of those columns, which a table
    known to be unique (one row per key) does not need.
    """
    return df if inputs_unique else df.distinct()
