"""What changed between successive fetches of the same voting document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quorum.operators.silver import if_few


def _options(ballot: Column) -> Column:
    """List votes in an order that doesn't depend on how the map was written."""
    return F.array_sort(F.map_entries(ballot["listVotes"]))


def ballot_corrections(votings: DataFrame) -> DataFrame:
    """One row per member whose ballot differs between a version of a document and the one before it.

    Rows equal in `source_path` and `fetched_at` are one version; the first version of a path has none before it.
    Ballots are matched by member number: those without one are left out, and of several for
    one member the last counts.  `change` is `added`, `removed` or `changed` (in vote, club or list votes, as
    written; NULLs are equal).

    Paths fetched once, nearly all, are dropped where they are read; only documents fetched again are shuffled.
    """
    again = votings.groupBy("source_path").agg(F.min("fetched_at").alias("a"), F.max("fetched_at").alias("b")).where("a < b")
    refetched = votings.select("source_path", "fetched_at", "votes").join(if_few(again.select("source_path")), "source_path", "left_semi")
    versions = refetched.groupBy("source_path", "fetched_at").agg(F.first("votes").alias("votes"))
    by_time = Window.partitionBy("source_path").orderBy("fetched_at")
    pairs = versions.select("*", F.lag("votes").over(by_time).alias("earlier"), F.row_number().over(by_time).alias("n")).where("n > 1")

    listed = lambda votes, side: F.transform(F.coalesce(votes, F.array()), lambda b, i: F.struct(F.lit(side).alias("side"), i.alias("i"), b.alias("b")))
    both = F.explode(F.concat(listed(F.col("votes"), "after"), listed(F.col("earlier"), "before"))).alias("e")
    ballots = pairs.select("source_path", "fetched_at", both).where("e.b.MP is not null")
    last = lambda side: F.max_by(F.when(F.col("e.side") == side, F.col("e.b")), F.when(F.col("e.side") == side, F.col("e.i"))).alias(side)
    matched = ballots.groupBy("source_path", "fetched_at", F.col("e.b.MP").alias("mp")).agg(last("before"), last("after"))

    before, after = F.col("before"), F.col("after")
    same = before["vote"].eqNullSafe(after["vote"]) & before["club"].eqNullSafe(after["club"]) & _options(before).eqNullSafe(_options(after))
    change = F.when(before.isNull(), "added").when(after.isNull(), "removed").when(~same, "changed")
    return matched.select(
        "source_path",
        "fetched_at",
        F.col("mp").try_cast("int").alias("mp_id"),
        change.alias("change"),
        before["vote"].alias("vote_before"),
        after["vote"].alias("vote_after"),
        before["club"].alias("club_before"),
        after["club"].alias("club_after"),
    ).where("change is not null")
