"""Typed reads of the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLES, check_schema


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """Path under which a stream reads one input table, be it a single file or a folder of files.

    A stream takes a single file only through a pattern; this one matches the table alone.
    """
    return f"{table_path(base_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read one input table, validating the file schema before any row is read.

    Only the declared columns are returned (in declared order), so column
    pruning reaches the Parquet scan.
    """
    expected = TABLES[name]
    cols = list(columns) if columns is not None else [f.name for f in expected.fields]
    df = spark.read.parquet(table_path(base_dir, name))
    check_schema(df.schema, expected, name, cols)
    return df.select(*cols)


class Tables:
    """The input tables of one data folder, read lazily and validated once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]


def scan_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    columns: Iterable[str],
    predicate: Column | None = None,
    keys: DataFrame | None = None,
    key_column: str | None = None,
) -> DataFrame:
    """Typed scan with a column list, a predicate and an optional key set.

    The schema is checked first; the predicate and projection are pushed to
    the Parquet reader by Catalyst. A key set restricts the rows with a
    semi-join, so it may be as large as the table. Exact repeated rows are
    returned once.
    """
    cols = list(columns)
    df = spark.read.parquet(table_path(base_dir, name))
    check_schema(df.schema, TABLES[name], name)
    if predicate is not None:
        df = df.where(F.coalesce(predicate, F.lit(False)))
    if keys is not None:
        key = key_column or cols[0]
        df = df.join(keys.select(key), key, "left_semi")
    return df.select(*cols).distinct()
