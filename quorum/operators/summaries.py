"""Summaries per club, sitting, day, topic and member, derived from silver and gold frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quorum import schemas
from quorum.functions import count_where
from quorum.operators import gold, silver
from quorum.operators.quality import ballot_count, ballots_where

VK = schemas.VK


def club_cohesion_summary(lines: DataFrame) -> DataFrame:
    """Per term and club: votings, strict lines, ties, silent votings, mean cohesion and strict share."""
    return (
        lines.groupBy("term", "club_at_vote")
        .agg(
            F.count(F.lit(1)).alias("n_votings"),
            count_where(F.col("party_line_strict").isNotNull()).alias("n_strict"),
            count_where(F.col("party_line_simple") == schemas.TIE).alias("n_tie"),
            count_where(F.col("voted_count") == 0).alias("n_silent"),
            F.avg("cohesion_voted").alias("mean_cohesion_voted"),
        )
        .withColumn("strict_share", F.col("n_strict") / F.col("n_votings") * F.lit(100.0))
    )


def topic_summary(lines_with_topic: DataFrame) -> DataFrame:
    """Per term and topic: electronic votings, club lines and mean cohesion (NULL topic a group)."""
    return lines_with_topic.groupBy("term", "topic").agg(
        F.count_distinct(F.struct("sitting", "vote_id")).alias("n_votings"),
        F.count(F.lit(1)).alias("n_club_lines"),
        F.avg("cohesion_voted").alias("mean_cohesion_voted"),
    )


def close_votings(lines: DataFrame, margin: int = 5) -> DataFrame:
    """Electronic votings decided by at most `margin` votes, counted from the club tallies.

    Party lines are already grouped by voting, so summing them per voting is local
    to each partition of the voting key.
    """
    split = (F.col("party_line_simple") == schemas.TIE) | (
        F.col("party_line_strict").isNull() & (F.col("voted_count") > 0)
    )
    per_voting = lines.groupBy(*VK).agg(
        F.sum("yes_count").cast("long").alias("yes_count"),
        F.sum("no_count").cast("long").alias("no_count"),
        count_where(split).alias("n_clubs_split"),
    )
    return per_voting.where(
        ((F.col("yes_count") + F.col("no_count")) > 0) & (F.abs(F.col("yes_count") - F.col("no_count")) <= margin)
    ).select(*VK, "yes_count", "no_count", (F.col("yes_count") - F.col("no_count")).alias("margin"), "n_clubs_split")


def daily_participation(electronic_docs: DataFrame) -> DataFrame:
    """Per term and calendar day: electronic votings held, ballots, cast votes and their share.

    Counted from each document's ballot array; a voting without ballots has no
    ballot rows and so is not a voting held that day.
    """
    v = F.col("votes")
    per_doc = electronic_docs.where(F.col("date").isNotNull() & (F.array_size(v) > 0)).select(
        "term",
        F.substring("date", 1, 10).alias("day"),
        "sitting",
        "vote_id",
        ballot_count(v).alias("n_ballots"),
        ballots_where(v, schemas.CAST_LABELS).alias("n_voted"),
    )
    return (
        per_doc.groupBy("term", "day")
        .agg(
            F.count_distinct(F.struct("sitting", "vote_id")).alias("n_votings"),
            F.sum("n_ballots").cast("long").alias("n_ballots"),
            F.sum("n_voted").cast("long").alias("n_voted"),
        )
        .withColumn("voted_pct", F.col("n_voted") / F.col("n_ballots") * F.lit(100.0))
    )


def club_switchers(votes_with_date: DataFrame, mps: DataFrame) -> DataFrame:
    """Members who voted under more than one club in a term, clubs in order of first use.

    First use of a club is its least (date, sitting, vote_id); the per-club first
    uses are computed by partial aggregation, so only one row per member and club
    is shuffled.
    """
    used = (
        votes_with_date.where(F.col("club_at_vote").isNotNull() & F.col("date").isNotNull())
        .groupBy("term", "mp_id", "club_at_vote")
        .agg(F.min(F.struct("date", "sitting", "vote_id")).alias("first_use"))
    )
    per_member = (
        used.groupBy("term", "mp_id")
        .agg(
            F.count(F.lit(1)).alias("n_clubs"),
            F.sort_array(F.collect_list(F.struct("first_use", "club_at_vote"))).alias("_uses"),
        )
        .where(F.col("n_clubs") >= 2)
        .select("term", "mp_id", "n_clubs", F.transform("_uses", lambda u: u["club_at_vote"]).alias("clubs"))
    )
    end_club = mps.groupBy("term", "mp_id").agg(F.min("club").alias("club_end_of_term"))
    return per_member.join(end_club, schemas.MK, "left")


def club_sizes(mps: DataFrame, votes: DataFrame) -> DataFrame:
    """Per term and club: distinct roster members at the end of the term against distinct voters.

    A NULL club is a club of its own; both sides are aggregated first and meet in
    a null-safe full outer join of two small frames.
    """
    roster = mps.groupBy("term", "club").agg(F.count_distinct("mp_id").alias("n_roster_members"))
    voters = votes.groupBy("term", F.col("club_at_vote").alias("club")).agg(F.count_distinct("mp_id").alias("n_voters"))
    r, v = roster.alias("r"), voters.alias("v")
    joined = r.join(
        v, F.col("r.term").eqNullSafe(F.col("v.term")) & F.col("r.club").eqNullSafe(F.col("v.club")), "full_outer"
    )
    return joined.select(
        F.coalesce("r.term", "v.term").alias("term"),
        F.coalesce("r.club", "v.club").alias("club"),
        F.coalesce("n_roster_members", F.lit(0)).cast("long").alias("n_roster_members"),
        F.coalesce("n_voters", F.lit(0)).cast("long").alias("n_voters"),
    )


def person_careers(mps: DataFrame) -> DataFrame:
    """Per person identity: terms served, first and last term, and clubs at the end of each term."""
    return mps.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.count_distinct("term").alias("n_terms"),
        F.min("term").alias("first_term"),
        F.max("term").alias("last_term"),
        F.sort_array(F.collect_set("term")).alias("terms"),
        F.sort_array(F.collect_set("club")).alias("clubs"),
        F.count(F.lit(1)).alias("n_entries"),
    )


def member_loyalty_change(career: DataFrame) -> DataFrame:
    """For re-elected persons, the change of loyalty to the club's simple line between
    consecutive served terms."""
    rows = career.where(F.col("person_id").isNotNull() & F.col("loyalty_simple_voted_pct").isNotNull())
    pick = Window.partitionBy("person_id", "term").orderBy(F.col("n_votes_total").desc(), F.col("mp_id").asc_nulls_last())
    one_per_term = rows.withColumn("_pick", F.row_number().over(pick)).where("_pick = 1")
    nxt = Window.partitionBy("person_id").orderBy("term")
    paired = one_per_term.select(
        "person_id",
        F.col("term").alias("term_from"),
        F.lead("term").over(nxt).alias("term_to"),
        F.col("loyalty_simple_voted_pct").alias("pct_from"),
        F.lead("loyalty_simple_voted_pct").over(nxt).alias("pct_to"),
    )
    return paired.where(F.col("term_to").isNotNull()).withColumn("change", F.col("pct_to") - F.col("pct_from"))


def top_rebels(owned: DataFrame, k: int = 10) -> DataFrame:
    """Per term, the `k` members who most often voted against their own club's strict line.

    `owned` is ballots with their own club's line (see `gold.with_own_line`); counts
    are aggregated per member before ranking, so a term's ranking sees one row per member.
    """
    compared = F.col("did_vote") & F.col("party_line_strict").isNotNull()
    per_member = owned.groupBy("term", "mp_id").agg(
        count_where(compared & (F.col("vote_normalized") != F.col("party_line_strict"))).alias("n_rebel"),
        count_where(compared).alias("n_compared"),
    )
    rank = Window.partitionBy("term").orderBy(F.col("n_rebel").desc(), F.col("mp_id").asc_nulls_first())
    return (
        per_member.where(F.col("n_rebel") > 0)
        .withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= k)
        .select("term", "rank", "mp_id", "n_rebel", "n_compared")
    )


def absence_streaks(ballots: DataFrame, block_votings: int = 256) -> DataFrame:
    """Per member and term: ballots, ABSENT ballots and the longest run of consecutive ABSENT
    ballots, ordered by sitting and voting (ABSENT first within one voting).

    The ordered sequence of a member is cut into blocks of at most `block_votings`
    consecutive votings, so no window group grows with the length of a term.  Each
    block is summarised (length, leading and trailing ABSENT runs, longest run
    inside, whether it is all ABSENT) with islands: consecutive ABSENT ballots
    share `position - absences so far`.  The block summaries of a member are then
    folded in order, which joins a trailing run to the next block's leading run.
    """
    absent = F.col("vote_normalized") == "ABSENT"
    rows = ballots.where(F.col("mp_id").isNotNull()).select(
        "term",
        "mp_id",
        "sitting",
        "vote_id",
        F.floor(F.col("vote_id") / F.lit(block_votings)).alias("block"),
        absent.alias("is_absent"),
    )
    block_keys = ["term", "mp_id", "sitting", "block"]
    in_block = Window.partitionBy(*block_keys).orderBy(F.col("vote_id").asc_nulls_first(), F.col("is_absent").desc())
    numbered = rows.select(
        "*",
        F.row_number().over(in_block).alias("pos"),
        F.sum(F.col("is_absent").cast("long")).over(in_block.rowsBetween(Window.unboundedPreceding, 0)).alias("abs_so_far"),
    )
    # the island window's keys extend the block's, so it runs in the same partitioning
    islands = numbered.withColumn("island", F.when(F.col("is_absent"), F.col("pos") - F.col("abs_so_far")))
    in_island = Window.partitionBy(*block_keys, "island")
    run = F.when(F.col("is_absent"), F.count(F.lit(1)).over(in_island))
    starts_block = F.min("pos").over(in_island) == 1
    with_runs = islands.select(*block_keys, "pos", "is_absent", run.alias("run"), starts_block.alias("starts_block"))
    blocks = with_runs.groupBy(*block_keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_absent"), 1)).alias("n_absent"),
        F.coalesce(F.max("run"), F.lit(0)).cast("long").alias("inner"),
        F.coalesce(F.max(F.when(F.col("starts_block"), F.col("run"))), F.lit(0)).cast("long").alias("lead"),
        F.max_by(F.coalesce(F.col("run"), F.lit(0)), F.col("pos")).cast("long").alias("tail"),
    ).select(
        "term",
        "mp_id",
        F.struct(
            "sitting", "block", "n", "lead", "tail", "inner", (F.col("n_absent") == F.col("n")).alias("all_absent")
        ).alias("b"),
        "n",
        "n_absent",
    )
    zero = F.struct(F.lit(0).cast("long").alias("best"), F.lit(0).cast("long").alias("run"))

    def step(acc, b):
        best = F.greatest(acc["best"], acc["run"] + b["lead"], b["inner"])
        run = F.when(b["all_absent"], acc["run"] + b["n"]).otherwise(b["tail"])
        return F.struct(best.alias("best"), run.alias("run"))

    per_member = blocks.groupBy("term", "mp_id").agg(
        F.sum("n").cast("long").alias("n_ballots"),
        F.sum("n_absent").cast("long").alias("n_absent"),
        F.sort_array(F.collect_list("b")).alias("bs"),
    )
    folded = F.aggregate("bs", zero, step, lambda acc: F.greatest(acc["best"], acc["run"]))
    return per_member.select("term", "mp_id", "n_ballots", "n_absent", folded.cast("long").alias("longest_absent_run"))


def club_pair_agreement(lines: DataFrame) -> DataFrame:
    """Per term and pair of clubs: votings where both had a strict line, and how often the lines matched.

    The strict lines of a voting (one per club) are gathered per voting, which is
    local to the voting-key partitioning, and paired with array functions.
    """
    strict = lines.where(F.col("party_line_strict").isNotNull() & F.col("club_at_vote").isNotNull())
    per_voting = strict.groupBy(*VK).agg(
        F.collect_list(F.struct(F.col("club_at_vote").alias("club"), F.col("party_line_strict").alias("line"))).alias("ls")
    )
    pairs = per_voting.select(
        "term",
        F.explode(
            F.flatten(
                F.transform(
                    "ls",
                    lambda a: F.transform(
                        F.filter("ls", lambda b: b["club"] > a["club"]), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("p"),
    )
    return (
        pairs.groupBy("term", F.col("p.a.club").alias("club_a"), F.col("p.b.club").alias("club_b"))
        .agg(
            F.count(F.lit(1)).alias("n_both"),
            count_where(F.col("p.a.line") == F.col("p.b.line")).alias("n_same"),
        )
        .withColumn("agreement_pct", F.col("n_same") / F.col("n_both") * F.lit(100.0))
    )


def club_loyalty_summary(career: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Per term and club at the end of the term: members with a career row, their mean loyalty
    to the simple and the strict line (over members with a value), and how many members
    voted with the club's simple line less than `threshold` percent of the time."""
    simple, strict = F.col("loyalty_simple_voted_pct"), F.col("loyalty_strict_voted_pct")
    return career.groupBy("term", "club_end_of_term").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.avg(simple).alias("mean_loyalty_simple_voted_pct"),
        F.avg(strict).alias("mean_loyalty_strict_voted_pct"),
        count_where(simple < F.lit(threshold)).alias("n_below_threshold"),
    )


def decisive_dissent(docs: DataFrame) -> DataFrame:
    """Electronic votings that went another way than if every member had followed their own club.

    `passed` compares the YES ballots with the majority needed, `yes_if_loyal` the ballots there would
    be if each club had voted as one.  Ballots without a club, and of clubs without a plurality, stay as cast;
    votings without a stated majority are left out.  `n_dissenters` counts ballots against the own club's line.
    """
    electronic = docs.where(F.col("kind") == schemas.ELECTRONIC).withColumn("majority_vote", F.col("majorityVotes"))
    carry = ("title", "majority_vote", "source_path")
    lines = gold.party_lines(silver.votes(electronic.where("majority_vote is not null"), *carry), carry=carry)
    line = F.col("party_line_simple")
    led = F.col("club_at_vote").isNotNull() & line.isin(*schemas.CAST_LABELS)
    loyal = F.when(led, F.when(line == "YES", F.col("voted_count")).otherwise(0)).otherwise(F.col("yes_count"))
    against = F.when(led, F.col("voted_count") - F.col("max_votes")).otherwise(0)
    per_voting = lines.groupBy(*schemas.VK, *carry).agg(
        F.sum("yes_count").alias("yes_count"), F.sum(loyal).alias("yes_if_loyal"), F.sum(against).alias("n_dissenters")
    )
    passed = F.col("yes_count") >= F.col("majority_vote")
    return per_voting.where(passed != (F.col("yes_if_loyal") >= F.col("majority_vote"))).select(
        *schemas.VK, "title", "majority_vote", "yes_count", "yes_if_loyal", passed.alias("passed"), "n_dissenters"
    )
