"""Streaming upsert of voting documents into silver ballots and party lines.

Documents arrive in any order, late ones included; a file fetched again replaces
its earlier version.  Each micro-batch keeps the latest fetch per path within
the batch and appends, under `batch=<id>/attempt=<id>`, that version's ballots
(and, when asked, its club lines) tagged with `(source_path, fetched_at)`, plus
a row per version.  A batch replayed after a restart is skipped when a finished
attempt of it exists and written to a fresh attempt folder otherwise; readers
take one finished attempt per batch, so nothing is lost, counted twice or
deleted.  Readers resolve the current version per path: the greatest
`fetched_at`, copies seen in several batches taken from the first batch only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quorum import schemas
from quorum.operators import gold, silver
from quorum.sources.folders import (
    batch_attempt_path,
    finished_batch_attempts,
    latest_finished,
    mark_finished,
    new_folder_name,
)

VERSIONS = schemas.ddl("source_path string, fetched_at timestamp, batch int")
TAGGED_VOTES = schemas.ddl(
    "term int, sitting int, vote_id int, mp_id int, club_at_vote string, vote_raw string, "
    "vote_normalized string, did_vote boolean, source_path string, fetched_at timestamp, batch int"
)


def read_votings_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the rows of a stored votings table (a folder, or one file named by a glob)."""
    return spark.readStream.schema(schemas.VOTINGS).parquet(path)


def _write_batch(out_root: str, with_lines: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = batch_attempt_path(out_root, batch_id)
        if attempt is None:
            return
        docs = silver.latest_documents(batch).withColumn("batch", F.lit(batch_id).cast("int")).persist()
        try:
            docs.select("source_path", "fetched_at", "batch").write.parquet(f"{attempt}/versions")
            silver.votes(docs, "source_path", "fetched_at", "batch").write.parquet(f"{attempt}/ballots")
            if with_lines:
                tagged = silver.votes(docs.where(F.col("kind") == schemas.ELECTRONIC), "source_path", "fetched_at", "batch")
                lines = gold.party_lines(tagged, carry=("source_path", "fetched_at", "batch"))
                lines.write.parquet(f"{attempt}/lines")
            # the attempt's own marker, written last: readers only take finished attempts
            mark_finished(attempt)
        finally:
            docs.unpersist()

    return write


def start_votings_upsert(stream: DataFrame, out_root: str, checkpoint: str, with_lines: bool = False, available_now: bool = True) -> StreamingQuery:
    """Start the upsert of streamed votings into `out_root`, checkpointed at `checkpoint`."""
    writer = stream.writeStream.foreachBatch(_write_batch(out_root, with_lines)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _sources(out_root: str) -> list[str]:
    """Folders holding the current state: the latest finished snapshot, if any, and every
    finished batch attempt after the batches it covers."""
    snapshot = latest_finished(out_root, "snapshot")
    covered = int(snapshot.rsplit("-upto", 1)[1]) if snapshot else -1
    later = [path for batch_id, path in finished_batch_attempts(out_root) if batch_id > covered]
    return ([snapshot] if snapshot else []) + later


def _read_part(spark: SparkSession, out_root: str, part: str, schema) -> DataFrame:
    """One part (versions, ballots or lines) of the snapshot and of every later batch, as a single scan."""
    paths = [f"{folder}/{part}" for folder in _sources(out_root)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def current_versions(spark: SparkSession, out_root: str) -> DataFrame:
    """Per source path, the version that is current: latest fetch, earliest batch that holds it."""
    from pyspark.sql import Window

    versions = _read_part(spark, out_root, "versions", VERSIONS)
    w = Window.partitionBy("source_path").orderBy(F.col("fetched_at").desc(), F.col("batch").asc())
    return versions.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def current_votes(spark: SparkSession, out_root: str) -> DataFrame:
    """Silver ballots of the current version of every streamed document."""
    ballots = _read_part(spark, out_root, "ballots", TAGGED_VOTES)
    current = ballots.join(current_versions(spark, out_root), ["source_path", "fetched_at", "batch"], "left_semi")
    return current.select(*schemas.VOTES.fieldNames())


def current_party_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """Party lines of the current version of every streamed electronic document."""
    tagged = schemas.ddl("source_path string, fetched_at timestamp, batch int")
    fields = list(schemas.PARTY_LINES.fields) + list(tagged.fields)
    from pyspark.sql import types as T

    lines = _read_part(spark, out_root, "lines", T.StructType(fields))
    current = lines.join(current_versions(spark, out_root), ["source_path", "fetched_at", "batch"], "left_semi")
    return current.select(*schemas.PARTY_LINES.fieldNames())


def compact_votings_stream(spark: SparkSession, out_root: str, with_lines: bool = False) -> str | None:
    """Write the current versions, ballots (and lines) as a snapshot covering every finished
    batch so far, so readers stop resolving superseded versions.

    The snapshot is a new folder marked finished last; batches after it are still
    read on top of it.  Nothing is deleted: earlier folders simply stop being
    read, and their removal is left to storage retention.  Returns the snapshot
    folder, or None when no batch has finished.
    """
    attempts = finished_batch_attempts(out_root)
    if not attempts:
        return None
    upto = attempts[-1][0]
    versions = current_versions(spark, out_root)
    ballots = _read_part(spark, out_root, "ballots", TAGGED_VOTES).join(
        versions, ["source_path", "fetched_at", "batch"], "left_semi"
    )
    snapshot = f"{out_root.rstrip('/')}/{new_folder_name('snapshot')}-upto{upto}"
    versions.write.parquet(f"{snapshot}/versions")
    ballots.write.parquet(f"{snapshot}/ballots")
    if with_lines:
        from pyspark.sql import types as T

        fields = list(schemas.PARTY_LINES.fields) + list(VERSIONS.fields)
        lines = _read_part(spark, out_root, "lines", T.StructType(fields)).join(
            versions, ["source_path", "fetched_at", "batch"], "left_semi"
        )
        lines.write.parquet(f"{snapshot}/lines")
    mark_finished(snapshot)
    return snapshot
