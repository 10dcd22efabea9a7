"""Stages that turn crawled documents into packed training sequences.

Each stage takes the documents that the one before kept, with their columns, and
a folder with the other tables. ``run`` applies all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersync.llm import decontamination, language, packing, personal_data, simhash
from ledgersync.llm.tables import checkpointed, read_table, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents without a recognisable language; fill in a missing language."""
    found = language.language_column(language.fit(docs), F.col("text"))
    known = docs.select("*", found.alias("_found")).where(F.col("_found") != language.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "_found")).drop("_found")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the first by doc_id.

    Rows are told apart by doc_id and text together, so different texts under one id
    are judged by themselves. Of rows with equal id and text one is kept.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    groups = checkpointed(simhash.simhash_groups(docs.select(row.alias("doc_id"), "text"), shingle_words=4, max_bits=4))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id")
    named = docs.withColumn("_row", row)
    kept = named.join(groups.where("_row <> component_id").select("_row"), "_row", "left_anti")
    repeated = checkpointed(groups.where("_row = component_id").groupBy("_row").count().where("count > 1").select("_row"))
    if not repeated.isEmpty():
        once = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.join(repeated, "_row", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; no document is dropped."""
    redacted = docs.withColumn("text", personal_data.redacted(F.col("text")))
    return redacted.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into sequences of 1024 tokens with a steady mixture of sources."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed training sequences of a folder's documents; each stage's result is written once."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
