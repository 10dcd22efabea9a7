"""Streaming count of delivery attempts and successes per channel and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.outbox import attempt_succeeded
from ..schemas import TABLES
from ..sources.store import TableStore


def delivery_counts(log_stream: DataFrame) -> DataFrame:
    """Attempts and successes per (channel, hour); copies of a log row (same log_id) count once.

    De-duplication keeps every seen log_id in the state store, because rows
    may arrive arbitrarily late and none may be dropped; a RocksDB state
    store keeps that state on local disk instead of the JVM heap.
    """
    rows = log_stream.dropDuplicates(["log_id"])
    return (
        rows.withColumn("hour", F.date_trunc("hour", F.col("created_at")).cast("timestamp_ntz"))
        .withColumn("_ok", attempt_succeeded())
        .groupBy("channel", "hour")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("_ok"), 1)).alias("succeeded"))
    )


def run_delivery_monitor(spark: SparkSession, log_dir: str, store: TableStore, checkpoint: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every log file available now and return the final counts.

    ``log_dir`` is the folder the log files arrive in; ``file_glob``
    restricts the source to matching file names. Each micro-batch's complete
    result is committed as a new version of ``delivery_counts``; the
    checkpoint makes a restart resume after the last committed batch
    without losing or double-counting rows.
    """
    reader = spark.readStream.schema(TABLES["sync_log"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = delivery_counts(reader.parquet(log_dir))

    def commit(batch: DataFrame, epoch_id: int) -> None:
        store.write_version("delivery_counts", batch)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read("delivery_counts")
