"""Partitioned, filtered reads of a view in another relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str] | None = None,
    predicate: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read a table or view over JDBC in parallel ranges of a numeric column.

    The column list and predicate are applied on the returned DataFrame;
    Spark pushes both into the remote SELECT. Without a partition column the
    read is a single query, which is only suitable for small views.
    """
    options = {"url": url, "dbtable": table, **(properties or {})}
    reader = spark.read.format("jdbc").options(**options)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    df = reader.load()
    if predicate:
        df = df.where(predicate)
    if columns:
        df = df.select(*columns)
    return df
