"""Joins on keys that very many rows may share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A value held by more than this share of the rows is spread over several tasks.
HOT_SHARE = 0.005
#: Number of join keys that a hot value gets.
SPREAD = 64


def hot_values(source: DataFrame, column: str) -> Column:
    """The values of a column that more than HOT_SHARE of the rows hold, as an array.

    An uncorrelated subquery over the one column: Spark runs it once, with partial
    aggregation. At most 1 / HOT_SHARE values qualify, and the sketch tracks many more.
    """
    found = source.agg(F.expr(f"approx_top_k({column}, {round(1 / HOT_SHARE)}, 10000)").alias("t"), F.count(F.lit(1)).alias("n"))
    frequent = F.filter("t", lambda x: x["item"].isNotNull() & (x["count"] > F.col("n") * HOT_SHARE))
    return found.select(F.transform(frequent, lambda x: x["item"])).scalar()


def join_on_spread_key(rows: DataFrame, values: DataFrame, column: str, row_key: str, source: DataFrame, how: str,
                       joinable: Column | None = None) -> DataFrame:
    """Join rows to ``values`` (distinct, with a column ``_value``) where ``column`` equals it.

    Hot values get one of SPREAD keys by row and stand under each of them in
    ``values``, so no task takes all their rows. Rows that cannot match, because the
    value is NULL or not ``joinable``, are spread by row as well. ``source`` is a table
    whose column is distributed alike and cheap to read.
    """
    hot = hot_values(source, column)
    can_match = F.col(column).isNotNull() if joinable is None else joinable
    is_hot = F.coalesce(F.array_contains(hot, F.col(column)), F.lit(False))
    by_row = F.pmod(F.xxhash64(row_key), F.lit(SPREAD)).cast("int")
    keyed = rows.withColumns({
        "_value": F.when(can_match, F.col(column)),
        "_key": F.when(can_match & ~is_hot, F.lit(0)).otherwise(by_row),
    })
    keys = F.when(F.coalesce(F.array_contains(hot, F.col("_value")), F.lit(False)), F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    spread = values.withColumn("_keys", F.coalesce(keys, F.array(F.lit(0)))).withColumn("_key", F.explode("_keys")).drop("_keys")
    return keyed.join(spread, ["_value", "_key"], how).drop("_value", "_key")
