"""Party lines, loyalty facts, cross-club agreement and careers (the gold tables).

All inputs are per-ballot frames of electronic votings carrying the voting key.
Per-voting steps group or join on keys that start with the voting key, so a
frame hash-partitioned on it (see `silver.latest_documents`) needs no further
ballot shuffle.  The roster join is last: rosters are small, so Spark broadcasts
them when its size estimate allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quorum import schemas
from quorum.functions import (
    agrees_all,
    agrees_voted,
    count_where,
    did_vote,
    mean_pct,
    normalize_vote,
    party_line_simple,
    party_line_strict,
    percentage,
)
from quorum.operators import packing, silver

VK = schemas.VK


def electronic_ballots_from_docs(docs: DataFrame, kind: str = schemas.ELECTRONIC) -> DataFrame:
    """Silver ballots of documents whose kind is exactly `kind`, with date, title and topic.

    The header fields travel with each ballot through the explode, so no join with
    the header table is needed; `source_path` travels too, so per-document windows
    reuse the documents' partitioning.
    """
    return silver.votes(docs.where(F.col("kind") == F.lit(kind)), "date", "title", "topic", "source_path")


def document_keys(ballots: DataFrame) -> list[str]:
    """Keys naming a ballot's document: the voting key, and the path when the frame carries it.

    A path names one document and a voting key one current document, so grouping
    on both gives the voting's groups while keeping the documents' partitioning.
    """
    return VK + (["source_path"] if "source_path" in ballots.columns else [])


def electronic_ballots(votes: DataFrame, meta: DataFrame, kind: str = schemas.ELECTRONIC) -> DataFrame:
    """Silver ballots restricted to electronic votings, with their date, title and topic.

    The ballots are hash-partitioned on the voting key before the join: the header
    side is broadcast when Spark finds it small and otherwise shuffled alone to
    match, and every per-voting step downstream (tallies, own and other clubs'
    lines) reuses the same partitioning.
    """
    electronic = meta.where(F.col("kind") == F.lit(kind)).select(*VK, "date", "title", "topic")
    return votes.repartition(*VK).join(electronic, VK, "inner")


TALLY_COLUMNS = [
    "yes_count",
    "no_count",
    "abstain_count",
    "absent_count",
    "present_count",
    "other_count",
    "voted_count",
    "total_count",
]
LINE_COLUMNS = [
    "max_votes",
    "cohesion_voted",
    "cohesion_all",
    "n_max_categories",
    "party_line_simple",
    "party_line_strict",
]


def _tally_aggregates() -> dict:
    """The eight per-club counts, as unaliased aggregate expressions by column name."""
    v = F.col("vote_normalized")
    return {
        "yes_count": count_where(v == "YES"),
        "no_count": count_where(v == "NO"),
        "abstain_count": count_where(v == "ABSTAIN"),
        "absent_count": count_where(v == "ABSENT"),
        "present_count": count_where(v == "PRESENT"),
        "other_count": count_where(v == "OTHER"),
        "voted_count": count_where(F.col("did_vote")),
        "total_count": F.count(F.lit(1)),
    }


def with_lines(tallies: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Add cohesion and the simple and strict line to rows carrying the eight tally columns."""
    yes, no, abstain = F.col("yes_count"), F.col("no_count"), F.col("abstain_count")
    max_votes = F.greatest(yes, no, abstain)
    n_max = (
        (yes == max_votes).cast("int") + (no == max_votes).cast("int") + (abstain == max_votes).cast("int")
    )
    step1 = tallies.select(
        *tallies.columns,
        max_votes.alias("max_votes"),
        percentage(max_votes, F.col("voted_count")).alias("cohesion_voted"),
        percentage(max_votes, F.col("total_count")).alias("cohesion_all"),
        n_max.alias("n_max_categories"),
    )
    simple = party_line_simple(
        yes, no, abstain, F.col("voted_count"), F.col("n_max_categories"), F.col("max_votes")
    )
    step2 = step1.withColumn("party_line_simple", simple)
    return step2.withColumn(
        "party_line_strict", party_line_strict(F.col("party_line_simple"), F.col("cohesion_voted"), threshold)
    )


def club_tallies(ballots: DataFrame, carry=()) -> DataFrame:
    """Per voting and club (NULL a club of its own): six label counts, voters and ballots.

    `carry` names per-voting columns (such as `topic`) kept alongside the key.
    """
    return ballots.groupBy(*VK, *carry, "club_at_vote").agg(*[e.alias(n) for n, e in _tally_aggregates().items()])


def party_lines(ballots: DataFrame, threshold: float = 70.0, carry=()) -> DataFrame:
    """Tallies, cohesion and the simple and strict line of each club in each voting."""
    names = schemas.PARTY_LINES.fieldNames()
    return with_lines(club_tallies(ballots, carry), threshold).select(*names[:3], *carry, *names[3:])


def party_lines_of_tables(votes: DataFrame, meta: DataFrame, kind: str = schemas.ELECTRONIC, threshold: float = 70.0) -> DataFrame:
    """The party lines of `electronic_ballots(votes, meta)`, without shuffling or joining ballots.

    Ballots are tallied first.  The tallies then meet the headers; as its ballots would, they count once for each header of their voting.
    """
    electronic = meta.where(F.col("kind") == F.lit(kind)).select(*VK)
    tallies = club_tallies(votes).join(electronic, VK)
    summed = tallies.groupBy(*VK, "club_at_vote").agg(*[F.sum(c).alias(c) for c in TALLY_COLUMNS])
    return with_lines(summed, threshold).select(*schemas.PARTY_LINES.fieldNames())


def electronic_ballots_of_tables(votes: DataFrame, meta: DataFrame, lines: DataFrame, kind: str = schemas.ELECTRONIC) -> DataFrame:
    """The ballots of `electronic_ballots(votes, meta)` with their own club's line and all strict lines of the voting as `_voting_lines`.

    `lines` are the party lines of these tables.  The ballots of a voting move as one compressed row to its header and lines, and
    are neither sorted nor gathered in a window.
    """
    line = F.struct("club_at_vote", "party_line_simple", "party_line_strict", "cohesion_voted", "cohesion_all")
    strict = F.transform(
        F.filter("_lines", lambda l: l["party_line_strict"].isNotNull()),
        lambda l: F.struct(l["club_at_vote"].alias("club"), l["party_line_strict"].alias("line")),
    )
    of_voting = lines.groupBy(*VK).agg(F.collect_list(line).alias("_lines")).withColumn("_voting_lines", strict)
    votings = meta.where(F.col("kind") == F.lit(kind)).select(*VK, "date", "title", "topic").join(of_voting, VK)
    ballots = votes.select(*VK, "mp_id", "club_at_vote", "vote_normalized", "did_vote")
    rows = packing.packed_runs(ballots, VK).join(votings, VK)
    schema = "mp_id: int, club_at_vote: string, vote_normalized: string, did_vote: boolean"
    rows = rows.select(*votings.columns, F.inline(packing.unpacked(F.col("packed"), schema)))
    own = F.get(F.filter("_lines", lambda l: l["club_at_vote"] == F.col("club_at_vote")), F.lit(0))
    return rows.withColumn("_own", own).select(
        *[c for c in rows.columns if c != "_lines"],
        *[F.col("_own")[c].alias(c) for c in ("party_line_simple", "party_line_strict", "cohesion_voted", "cohesion_all")],
    )


def document_clubs(docs: DataFrame, *extra: str) -> DataFrame:
    """One row per document and club (NULL a club of its own) with the club's `ballots` and tallies.

    The ballots of a document lie in one array, so they are counted there, without a shuffle or sort.
    """
    of_club = lambda club: F.struct(
        club.alias("club_at_vote"), F.filter("votes", lambda b: b["club"].eqNullSafe(club)).alias("ballots")
    )
    clubs = F.transform(F.array_distinct(F.transform("votes", lambda b: b["club"])), of_club)
    rows = docs.select(*VK, "source_path", *extra, F.inline(clubs))
    rows = rows.withColumn("_labels", F.transform("ballots", lambda b: normalize_vote(b["vote"])))
    n = lambda label: (F.size("_labels") - F.size(F.array_remove("_labels", label))).cast("long")
    counts = {f"{label.lower()}_count": n(label) for label in ("YES", "NO", "ABSTAIN", "ABSENT", "PRESENT", "OTHER")}
    counts["voted_count"] = F.size(F.filter("_labels", did_vote)).cast("long")
    counts["total_count"] = F.size("_labels").cast("long")
    return rows.select("*", *[e.alias(c) for c, e in counts.items()]).drop("_labels")


def unpacked(clubs: DataFrame) -> DataFrame:
    """The ballots of `document_clubs` rows, one row each, with the columns of their club."""
    rows = clubs.select(*[c for c in clubs.columns if c != "ballots"], F.explode("ballots").alias("_b"))
    rows = rows.withColumn("vote_normalized", normalize_vote(F.col("_b.vote")))
    return rows.select("*", F.col("_b.MP").try_cast("int").alias("mp_id"), did_vote(F.col("vote_normalized")).alias("did_vote")).drop("_b")


def electronic_ballots_with_lines(docs: DataFrame, threshold: float = 70.0) -> DataFrame:
    """The rows of `with_own_line` for whole documents, with all strict lines of the voting as `_voting_lines`."""
    electronic = docs.where(F.col("kind") == F.lit(schemas.ELECTRONIC))
    clubs = with_lines(document_clubs(electronic, "date", "title", "topic"), threshold)
    line = F.struct(F.col("club_at_vote").alias("club"), F.col("_group_party_line_strict").alias("line"))
    lines = F.collect_list(F.when(F.col("_group_party_line_strict").isNotNull(), line)).over(Window.partitionBy(*VK, "source_path"))
    return unpacked(_own_lines_only(clubs).withColumn("_voting_lines", lines))


def _own_lines_only(lined: DataFrame) -> DataFrame:
    """Hide tallies and lines where the club is NULL, keeping its strict line as `_group_party_line_strict`."""
    no_club = F.col("club_at_vote").isNull()
    return lined.select(
        *[c for c in lined.columns if c not in TALLY_COLUMNS + LINE_COLUMNS],
        *[F.when(~no_club, F.col(c)).alias(c) for c in TALLY_COLUMNS + LINE_COLUMNS],
        F.col("party_line_strict").alias("_group_party_line_strict"),
    )


def with_own_line(ballots: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Give each ballot its own club's tallies and lines, computed over its (voting, club) group.

    A window over the group replaces an aggregate joined back on (voting, club):
    one pass over the ballots, no second read of the documents.  The NULL club
    forms a group for the party-lines table but, as with an equi-join, its ballots
    get no own line.  `_group_party_line_strict` keeps every group's strict line,
    the NULL club's included, for pairing with other clubs.
    """
    w = Window.partitionBy(*document_keys(ballots), "club_at_vote")
    tallied = ballots.select("*", *[e.over(w).alias(n) for n, e in _tally_aggregates().items()])
    return _own_lines_only(with_lines(tallied, threshold))


def member_attributes(mps: DataFrame) -> DataFrame:
    """Roster columns attached to ballots, `club` renamed `club_end_of_term`."""
    return mps.select(
        "term",
        "mp_id",
        "person_id",
        "first_name",
        "last_name",
        "birth_date",
        "district_name",
        "voivodeship",
        "education_level",
        "profession",
        "number_of_votes",
        F.col("club").alias("club_end_of_term"),
    )


def loyalty_facts(ballots: DataFrame, mps: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Each electronic ballot with member, voting and own-club context and four agreement flags.

    The own club's line is that of the ballot's (voting, club) group; a NULL club
    gets none.  A member listed twice in the roster repeats the ballot; an unknown
    member keeps the ballot with NULL member columns.
    """
    lined = ballots if "_voting_lines" in ballots.columns else with_own_line(ballots, threshold)
    facts = lined.join(member_attributes(mps), schemas.MK, "left")
    v = F.col("vote_normalized")
    simple, strict = F.col("party_line_simple"), F.col("party_line_strict")
    return facts.select(
        *[c for c in schemas.LOYALTY_FACTS.fieldNames() if not c.startswith("agrees_")],
        agrees_voted(simple, v).alias("agrees_simple_voted"),
        agrees_all(simple, v).alias("agrees_simple_all"),
        agrees_voted(strict, v).alias("agrees_strict_voted"),
        agrees_all(strict, v).alias("agrees_strict_all"),
    )


def strict_lines(lines: DataFrame) -> DataFrame:
    """Clubs (NULL included) that had a strict line in a voting."""
    return lines.where(F.col("party_line_strict").isNotNull()).select(
        *VK, F.col("club_at_vote").alias("evaluated_club"), F.col("party_line_strict").alias("evaluated_line")
    )


def _with_voting_lines(ballots: DataFrame, threshold: float) -> DataFrame:
    """Ballots with all strict lines of their voting as `_voting_lines`."""
    line = F.struct(F.col("club_at_vote").alias("club"), F.col("_group_party_line_strict").alias("line"))
    lines = F.collect_set(F.when(F.col("_group_party_line_strict").isNotNull(), line))
    return with_own_line(ballots, threshold).withColumn("_voting_lines", lines.over(Window.partitionBy(*document_keys(ballots))))


def mp_vs_all_parties(ballots: DataFrame, mps: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Agreement of each person with every club's strict line, per term, in long form.

    Every ballot is paired with each strict line of its voting, own club and the
    NULL club included.  The lines of a voting are gathered with a window over the
    voting (a handful of clubs), so pairing needs no join; the pairs are counted
    straight away per member number, and only those member-level counts meet the
    roster.  Summing them per person gives the same numbers as giving every ballot
    its person first, because the counts add.
    """
    lined = ballots if "_voting_lines" in ballots.columns else _with_voting_lines(ballots, threshold)
    pairs = lined.select("term", "mp_id", "club_at_vote", "vote_normalized", "did_vote", F.explode("_voting_lines").alias("l"))
    per_member = pairs.groupBy("term", "mp_id", "club_at_vote", F.col("l.club").alias("evaluated_club")).agg(
        count_where(F.col("did_vote") & (F.col("vote_normalized") == F.col("l.line"))).alias("n_agree"),
        count_where(F.col("did_vote")).alias("n_compared"),
        F.count(F.lit(1)).alias("n_votes_total"),
    )
    people = mps.select("term", "mp_id", "person_id")
    per_person = (
        per_member.join(people, schemas.MK, "left")
        .groupBy("person_id", "term", "club_at_vote", "evaluated_club")
        .agg(
            F.sum("n_agree").cast("long").alias("n_agree"),
            F.sum("n_compared").cast("long").alias("n_compared"),
            F.sum("n_votes_total").cast("long").alias("n_votes_total"),
        )
    )
    return per_person.withColumn("agreement_pct", percentage(F.col("n_agree"), F.col("n_compared")))


CAREER_KEYS = [
    "person_id",
    "term",
    "mp_id",
    "first_name",
    "last_name",
    "birth_date",
    "voivodeship",
    "education_level",
    "profession",
    "number_of_votes",
    "club_end_of_term",
]


def mp_career(facts: DataFrame) -> DataFrame:
    """Participation and loyalty per member and term; clubs at vote are pooled."""
    v = F.col("vote_normalized")
    return facts.groupBy(*CAREER_KEYS).agg(
        F.count(F.lit(1)).alias("n_votes_total"),
        count_where(F.col("did_vote")).alias("n_voted"),
        count_where(v == "ABSENT").alias("n_absent"),
        count_where(v == "PRESENT").alias("n_present_no_vote"),
        mean_pct(F.col("agrees_simple_voted")).alias("loyalty_simple_voted_pct"),
        mean_pct(F.col("agrees_simple_all")).alias("loyalty_simple_all_pct"),
        mean_pct(F.col("agrees_strict_voted")).alias("loyalty_strict_voted_pct"),
        mean_pct(F.col("agrees_strict_all")).alias("loyalty_strict_all_pct"),
    )


class Gold:
    """Gold tables of one input, each derived in one pass over the electronic ballots.

    `lined` may hold the ballots with their lines, if these were found from whole documents.
    """

    def __init__(self, ballots: DataFrame, mps: DataFrame, lined: DataFrame | None = None):
        self.ballots = ballots
        self.mps = mps
        self.lined = ballots if lined is None else lined

    @classmethod
    def from_votings(cls, votings: DataFrame, rosters: DataFrame) -> "Gold":
        docs = silver.latest_documents(votings)
        return cls(electronic_ballots_from_docs(docs), silver.mps(rosters), electronic_ballots_with_lines(docs))

    @property
    def party_lines(self) -> DataFrame:
        return party_lines(self.ballots)

    @property
    def loyalty_facts(self) -> DataFrame:
        return loyalty_facts(self.lined, self.mps)

    @property
    def mp_vs_all_parties(self) -> DataFrame:
        return mp_vs_all_parties(self.lined, self.mps)

    @property
    def mp_career(self) -> DataFrame:
        return mp_career(self.loyalty_facts)
