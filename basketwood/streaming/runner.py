"""Helpers for running streaming jobs on file sources."""

import re
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketwood.storage import files

# Limit the micro-batch size so that progress through a backlog is committed incrementally.
DEFAULT_BATCH_BYTES = 256 << 30


class StreamJob(Protocol):
    """A job that stores all its state under ``folder`` and is idempotent on batch replay."""

    folder: str

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive at a path, oldest first, with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", DEFAULT_BATCH_BYTES)
    # The file source accepts a single file only as a glob, so wrap the last character in brackets.
    return reader.parquet(re.sub(r"(\w)$", r"[\1]", path))


def start(
    stream_df: DataFrame, job: StreamJob, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a job. Trigger every ``interval`` if set, otherwise stop once caught up."""
    writer = stream_df.writeStream.foreachBatch(job.process)
    writer = writer.option("checkpointLocation", f"{job.folder}/progress")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()


def process_available(stream_df: DataFrame, job: StreamJob) -> None:
    """Process all data that has arrived since the job last ran, then return."""
    start(stream_df, job).awaitTermination()


def backfill_in_order(df: DataFrame, period: Column, job: StreamJob) -> None:
    """Stream an existing table through a job one calendar ``period`` at a time, oldest first.

    Use this for jobs that depend on arrival order, which a table's files don't preserve. The table
    is read once and staged by period, then fed one partition at a time to a single running query.
    """
    spark = df.sparkSession
    input_folder = f"{job.folder}/inbox"
    staging_folder = f"{job.folder}/{files.unique_name('waiting')}"
    df.withColumn("period", period).write.partitionBy("period").parquet(staging_folder)
    files.make_folder(spark, input_folder)
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_folder)
    )
    query = start(stream_df, job, interval="0 seconds")
    try:
        for name in files.list_names(spark, staging_folder):
            if name.startswith("period="):
                files.move(
                    spark,
                    f"{staging_folder}/{name}",
                    f"{input_folder}/{files.unique_name('period')}",
                )
                query.processAllAvailable()
    finally:
        query.stop()
