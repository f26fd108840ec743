"""Streaming upserts against the batch jobs, with re-fetched files arriving before older ones."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from quorum import schemas
from quorum.operators import gold, silver
from quorum.streaming import votings as sv
from tests import corpus


def test_upsert_across_batches_and_restart(spark, scratch):
    votings, _ = corpus.frames(spark)
    later = dt.datetime(2021, 1, 1)
    # voting 1 fetched again later with one ballot corrected; voting 3 re-fetched with no ballots
    refetch = votings.where(F.col("votingNumber").isin(1, 3)).withColumn("fetched_at", F.lit(later)).withColumn(
        "votes",
        F.when(F.col("votingNumber") == 3, F.array().cast(schemas.VOTINGS["votes"].dataType)).otherwise(
            F.transform("votes", lambda b: b.withField("vote", F.when(b["MP"] == 3, F.lit("YES")).otherwise(b["vote"])))
        ),
    )
    land, out, ckpt = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ckpt"
    # newest versions land first, then the originals, then a copy of the originals;
    # the query is stopped after each landing and restarted on the same checkpoint
    for part in (refetch, votings, votings, None):
        if part is not None:
            part.coalesce(1).write.mode("append").parquet(land)
        stream = spark.readStream.schema(schemas.VOTINGS).parquet(land)
        sv.start_votings_upsert(stream, out, ckpt, with_lines=True).awaitTermination()

    everything = votings.unionByName(refetch).unionByName(votings)
    docs = silver.latest_documents(everything)
    want_votes = sorted(map(tuple, silver.votes(docs).collect()))
    got_votes = sorted(map(tuple, sv.current_votes(spark, out).collect()))
    assert got_votes == want_votes
    assert len(got_votes) == 21 - 5
    want_lines = sorted(map(tuple, gold.party_lines(gold.electronic_ballots_from_docs(docs)).collect()), key=str)
    got_lines = sorted(map(tuple, sv.current_party_lines(spark, out).collect()), key=str)
    assert got_lines == want_lines
    # the plan scans lines once and versions once, however many batches there are
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        sv.current_party_lines(spark, out).explain()
    assert plan.getvalue().count("FileScan parquet") == 2


def test_compaction_keeps_the_current_state(spark, scratch):
    votings, _ = corpus.frames(spark)
    later = dt.datetime(2021, 1, 1)
    land, out, ckpt = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ckpt"

    def run(frame):
        frame.coalesce(1).write.mode("append").parquet(land)
        stream = spark.readStream.schema(schemas.VOTINGS).parquet(land)
        sv.start_votings_upsert(stream, out, ckpt, with_lines=True).awaitTermination()

    def state():
        return sorted(map(tuple, sv.current_votes(spark, out).collect()), key=str), sorted(
            map(tuple, sv.current_party_lines(spark, out).collect()), key=str
        )

    run(votings)
    run(votings.where("votingNumber = 2").withColumn("fetched_at", F.lit(later)).withColumn("votes", F.slice("votes", 1, 3)))
    before = state()
    assert sv.compact_votings_stream(spark, out, with_lines=True) is not None
    assert state() == before
    # a batch after the snapshot still replaces what the snapshot holds
    run(votings.where("votingNumber = 1").withColumn("fetched_at", F.lit(later)).withColumn("votes", F.slice("votes", 1, 2)))
    votes_after, _ = state()
    assert len(votes_after) == len(before[0]) - 4
