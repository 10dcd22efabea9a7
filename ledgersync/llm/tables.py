"""Table access and durable intermediate results shared by the operations of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.ids import ensure_checkpoint_dir
from ..sources.store import shared_folder


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write df once to the shared checkpoint folder and read it back.

    Later steps then read finished files: a lost executor repeats only its own
    tasks, and steps that need a few columns read only those.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small table through the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
