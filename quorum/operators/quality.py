"""Data-quality checks on the landed votings and rosters.

Per-document counts use array functions on each document's ballot array, so
they need no explode and no shuffle beyond the one that picks the latest fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum import schemas
from quorum.functions import count_where, normalize_vote, term_from_path
from quorum.operators.silver import if_few


def ballots_where(votes: Column, labels) -> Column:
    """Number of ballots in a ballot array whose raw vote is one of `labels` (0 for NULL arrays)."""
    return F.coalesce(F.size(F.filter(votes, lambda b: b["vote"].isin(*labels))), F.lit(0)).cast("long")


def ballot_count(votes: Column) -> Column:
    """Length of a ballot array, 0 when it is NULL."""
    return F.coalesce(F.array_size(votes), F.lit(0)).cast("long")


def reconcile_published_totals(docs: DataFrame) -> DataFrame:
    """Votings whose published totals disagree with the counts of their own ballots.

    Documents with a NULL or empty ballot array are skipped; a NULL published value
    counts as a difference.
    """
    v = F.col("votes")
    counted = docs.where(F.array_size(v) > 0).select(
        *schemas.VK,
        "yes",
        ballots_where(v, ["YES"]).alias("counted_yes"),
        "no",
        ballots_where(v, ["NO"]).alias("counted_no"),
        "abstain",
        ballots_where(v, ["ABSTAIN"]).alias("counted_abstain"),
        F.col("notParticipating").alias("not_participating"),
        ballots_where(v, ["ABSENT"]).alias("counted_absent"),
        F.col("totalVoted").alias("total_voted"),
        ballots_where(v, schemas.CAST_LABELS).alias("counted_voted"),
    )
    pairs = [
        ("yes", "counted_yes"),
        ("no", "counted_no"),
        ("abstain", "counted_abstain"),
        ("not_participating", "counted_absent"),
        ("total_voted", "counted_voted"),
    ]
    differs = None
    for published, count in pairs:
        d = ~F.col(published).eqNullSafe(F.col(count))
        differs = d if differs is None else differs | d
    return counted.where(differs)


def voting_turnout(docs: DataFrame) -> DataFrame:
    """Per document: ballots, cast votes, ABSENT and OTHER ballots, and turnout in percent."""
    v = F.col("votes")
    n = ballot_count(v)
    n_voted = ballots_where(v, schemas.CAST_LABELS)
    n_kept = ballots_where(v, schemas.KEPT_LABELS)
    return docs.select(
        *schemas.VK,
        "kind",
        n.alias("n_ballots"),
        n_voted.alias("n_voted"),
        ballots_where(v, ["ABSENT"]).alias("n_absent"),
        (n - n_kept).alias("n_other"),
        (F.try_divide(n_voted.cast("double"), n.cast("double")) * F.lit(100.0)).alias("turnout_pct"),
    )


def sitting_summary(docs: DataFrame) -> DataFrame:
    """Per sitting: votings, electronic votings, first and last day, ballots and mean turnout."""
    v = F.col("votes")
    n = ballot_count(v)
    n_voted = ballots_where(v, schemas.CAST_LABELS)
    rows = docs.select(
        "term",
        "sitting",
        "kind",
        F.substring("date", 1, 10).alias("day"),
        n.alias("n_ballots"),
        (F.try_divide(n_voted.cast("double"), n.cast("double")) * F.lit(100.0)).alias("turnout_pct"),
    )
    return rows.groupBy("term", "sitting").agg(
        F.count(F.lit(1)).alias("n_votings"),
        count_where(F.col("kind") == schemas.ELECTRONIC).alias("n_electronic"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.sum("n_ballots").cast("long").alias("n_ballots"),
        F.avg("turnout_pct").alias("mean_turnout_pct"),
    )


def duplicate_voting_documents(votings: DataFrame) -> DataFrame:
    """Voting paths fetched more than once: rows, distinct fetch times, first and last fetch,
    and whether two fetches carry different ballot arrays (element order matters).

    Paths fetched more than once are found from the path column alone; only their
    rows are then read whole, and their ballot arrays compared by a SHA-256
    fingerprint of the JSON text, so the aggregate shuffles 64 characters per row
    instead of the arrays.
    """
    repeated = votings.groupBy("source_path").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("source_path")
    rows = votings.join(if_few(repeated), "source_path", "left_semi")
    fingerprint = F.sha2(F.coalesce(F.to_json("votes"), F.lit("null")), 256)
    return rows.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("fetched_at").alias("n_versions"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        (F.count_distinct(fingerprint) > 1).alias("ballots_changed"),
    )


def unknown_members(votes: DataFrame, mps: DataFrame) -> DataFrame:
    """Member numbers that cast ballots in a term whose roster does not list them.

    Ballots are first counted per member (partial aggregation), so the anti-join
    with the roster works on one row per member and term.
    """
    per_member = (
        votes.where(F.col("mp_id").isNotNull() & F.col("term").isNotNull())
        .groupBy("term", "mp_id")
        .agg(F.count(F.lit(1)).alias("n_ballots"), F.sort_array(F.collect_set("club_at_vote")).alias("clubs"))
    )
    listed = mps.select("term", "mp_id").where(F.col("mp_id").isNotNull())
    return per_member.join(listed, schemas.MK, "left_anti")


def roster_quality(rosters: DataFrame) -> DataFrame:
    """Per term (from the file path): entries, members, repeated entries and missing or
    mismatching fields."""
    path_term = term_from_path(F.col("source_path"))
    whole_row = F.struct(*[F.col(c) for c in rosters.columns])
    return (
        rosters.select("*", path_term.alias("_path_term"), whole_row.alias("_row"))
        .groupBy(F.col("_path_term").alias("term"))
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.count_distinct("id").alias("n_members"),
            (F.count(F.lit(1)) - F.count_distinct("_row")).alias("n_repeated"),
            count_where(F.col("birthDate").isNull()).alias("n_no_birth_date"),
            count_where(F.col("club").isNull()).alias("n_no_club"),
            count_where(
                F.col("term").isNull() | ~F.col("term").eqNullSafe(F.col("_path_term").cast("long"))
            ).alias("n_term_mismatch"),
        )
    )


def vote_label_profile(docs: DataFrame) -> DataFrame:
    """Per term, voting kind and raw label: ballots, the normalised label and ballots with list votes."""
    ballots = docs.select("term", "kind", F.explode("votes").alias("b"))
    return (
        ballots.groupBy("term", "kind", F.col("b.vote").alias("vote_raw"))
        .agg(
            F.count(F.lit(1)).alias("n_ballots"),
            count_where(F.col("b.listVotes").isNotNull()).alias("n_with_list"),
        )
        .select("term", "kind", "vote_raw", normalize_vote(F.col("vote_raw")).alias("vote_normalized"), "n_ballots", "n_with_list")
    )


def voting_instant(date: Column) -> Column:
    """A `YYYY-MM-DDTHH:MM:SS` text read as a UTC instant; NULL for any other form."""
    well_formed = date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(well_formed, F.try_to_timestamp(F.concat(date, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ssZ")))


def late_documents(docs: DataFrame, max_days: float = 30.0) -> DataFrame:
    """Per term: documents with a readable voting time, those fetched more than `max_days`
    after it, and the greatest delay in days."""
    voted = voting_instant(F.col("date"))
    delay = (F.unix_micros("fetched_at") - F.unix_micros(voted)).cast("double") / F.lit(86400.0e6)
    return (
        docs.where(voted.isNotNull())
        .select("term", delay.alias("delay_days"))
        .groupBy("term")
        .agg(
            F.count(F.lit(1)).alias("n_documents"),
            count_where(F.col("delay_days") > F.lit(max_days)).alias("n_late"),
            F.max("delay_days").alias("max_delay_days"),
        )
    )
