"""Streaming monitor of the landing folder: files and bytes per landing day and triage status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quorum import schemas
from quorum.functions import triage_status
from quorum.sources.folders import batch_attempt_path, finished_batches, mark_finished

COUNTS = schemas.ddl("day date, status string, n_files bigint, n_bytes bigint")


def read_landing_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the rows of a stored landed-files table (a folder, or one file named by a glob)."""
    return spark.readStream.schema(schemas.LANDED_FILES).parquet(path)


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * 1000000)).cast("int"))


def triage_counts(files: DataFrame) -> DataFrame:
    """Files and bytes per UTC landing day and triage status (works on a stream or a table)."""
    return (
        files.select(utc_day(F.col("landed_at")).alias("day"), triage_status(F.col("text")).alias("status"), "size_bytes")
        .groupBy("day", "status")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").cast("long").alias("n_bytes"))
    )


def start_landing_triage(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the counts of all files seen so far under `out_path`.

    The aggregation state lives in the checkpoint with no watermark, so a file
    landing late for its day still counts there.  Each batch writes the whole
    small result (complete mode) to a fresh `batch=<id>/attempt=<id>` folder, and
    readers take the latest finished batch, so nothing is deleted; a restart
    resumes from the state.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = batch_attempt_path(out_path, batch_id)
        if attempt is None:
            return
        batch.write.parquet(f"{attempt}/counts")
        mark_finished(attempt)

    writer = triage_counts(stream).writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_triage_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Counts of the latest finished batch: the totals over every file seen so far."""
    attempts = finished_batches(out_path)
    if not attempts:
        return spark.createDataFrame([], COUNTS)
    latest = max(attempts, key=lambda path: int(path.split("batch=")[1].split("/")[0]))
    return spark.read.schema(COUNTS).parquet(f"{latest}/counts")
