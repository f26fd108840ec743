"""Every past state of the party lines, so that a figure published before a correction can be reproduced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quorum import schemas
from quorum.operators import gold, silver

LINE_KEY = [*schemas.VK, "club_at_vote"]


def party_line_history(votings: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Party lines with the period in which each was known: from `known_from` until just before `known_to`, NULL if it still holds.

    The lines known at a time are those of `party_lines` over the documents fetched until then.  A fetch
    that leaves a club's ballots as they were starts no new row.  Rows without a path are left out.

    A document version counts from its fetch to the next one of its path.  It adds its clubs' tallies at the
    first moment and takes them back at the second, and a running sum of these changes gives every state.  Ballots
    are tallied where they are read; only tallies are shuffled.
    """
    fetches = votings.where("source_path is not null").select("source_path", "fetched_at").distinct()
    following = F.lead("fetched_at").over(Window.partitionBy("source_path").orderBy("fetched_at"))
    fetches = fetches.withColumn("replaced_at", following)

    electronic = silver.keyed_documents(votings).where(F.col("kind") == schemas.ELECTRONIC)
    clubs = gold.document_clubs(electronic, "fetched_at")
    # copies of a document have equal tallies, so the greatest is that of any one
    versions = clubs.groupBy("source_path", "fetched_at", *LINE_KEY).agg(*[F.max(c).alias(c) for c in gold.TALLY_COLUMNS])

    moment = F.explode(
        F.array(F.struct(F.col("fetched_at").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("sign")))
    )
    changes = versions.join(fetches, ["source_path", "fetched_at"]).select("*", moment.alias("m")).where("m.at is not null")
    changes = changes.groupBy(*LINE_KEY, F.col("m.at").alias("known_from")).agg(
        *[F.sum(F.col(c) * F.col("m.sign")).alias(c) for c in gold.TALLY_COLUMNS]
    )
    changed = changes.where(" or ".join(f"{c} <> 0" for c in gold.TALLY_COLUMNS))

    by_time = Window.partitionBy(*LINE_KEY).orderBy("known_from")
    states = changed.select(
        *LINE_KEY, "known_from", F.lead("known_from").over(by_time).alias("known_to"), *[F.sum(c).over(by_time).alias(c) for c in gold.TALLY_COLUMNS]
    )
    return gold.with_lines(states.where("total_count > 0"), threshold).select(*schemas.PARTY_LINE_HISTORY.fieldNames())


def party_lines_as_of(history: DataFrame, moment) -> DataFrame:
    """The party lines as they were known at a moment (a datetime or a Column)."""
    at = F.lit(moment)
    known = (F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return history.where(known).drop("known_from", "known_to")
