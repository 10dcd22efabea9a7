"""Unique 64-bit ids for new rows, consecutive in a stated order, without a global window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; where none is set, a folder in the warehouse, which all executors share."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def assign_ids(rows: DataFrame, order_cols: list[str], base, out: str = "new_id") -> DataFrame:
    """Give each row ``base + k``, k being its 1-based position in ``order_cols`` order.

    Rows are range-partitioned by the order, counted per partition, and
    numbered inside each partition plus the partition's offset. Only the
    per-partition counts (one row per partition) are combined in one place,
    so no task ever sees all rows. The partitioned rows are checkpointed
    first, which fixes partition membership for both uses and cuts lineage.
    ``base`` is a number or a one-row, one-column DataFrame.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = (
        rows.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    numbered = ordered.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)))
    if isinstance(base, DataFrame):
        # An uncorrelated scalar subquery: evaluated once, then used as a constant.
        one = base.select(F.col(base.columns[0]).alias("_b"))
        numbered = spark.sql("SELECT n.*, (SELECT max(_b) FROM {b}) AS _base FROM {n} n", n=numbered, b=one)
        base_expr = F.coalesce(F.col("_base"), F.lit(0))
    else:
        base_expr = F.lit(int(base))
    result = numbered.join(F.broadcast(offsets), "_pid").withColumn(
        out, (base_expr + F.col("_off") + F.col("_rn")).cast("long")
    )
    return result.drop("_pid", "_off", "_rn", "_base")


def max_id(df: DataFrame, column: str) -> DataFrame:
    """One-row frame with the largest id in use (0 when none)."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("long").alias("_base"))
