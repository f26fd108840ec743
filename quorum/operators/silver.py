"""Raw documents and roster entries to the four silver tables.

The latest fetch of each file is found from paths and times alone, so voting
documents stay where they are read and their ballots are unpacked there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum import schemas
from quorum.functions import did_vote, list_votes_map, normalize_vote, person_id, term_from_path

FEW = 200_000


def keyed_documents(votings: DataFrame) -> DataFrame:
    """Voting documents with the voting key cast to int under its silver names."""
    return votings.select(
        F.col("term").try_cast("int").alias("term"),
        F.col("sitting").try_cast("int").alias("sitting"),
        F.col("votingNumber").try_cast("int").alias("vote_id"),
        *[c for c in votings.columns if c not in ("term", "sitting", "votingNumber")],
    )


def latest_documents(votings: DataFrame) -> DataFrame:
    """One row per `source_path`: the fetch with the greatest `fetched_at`, whatever its header says.

    A later fetch overwrites the file in the landing folder, and rows equal in path and
    fetch time are copies of one file, so exactly one row survives.  Rows without a path are left out.

    For a table read from Parquet files, superseded rows are found by their place (file and row) from
    paths and times alone and left out where they are read: ballots are neither sorted nor shuffled, and filters on
    documents reach the scan.  Other tables are aggregated by path.
    """
    keyed = keyed_documents(votings).where("source_path is not null")
    place = F.concat_ws(":", "_metadata.file_path", "_metadata.row_index").alias("_place")
    try:
        placed = votings.select("*", place)
    except AnalysisException:  # not read from files
        return _latest_by_aggregate(keyed)
    times = placed.where("source_path is not null").select("source_path", "fetched_at", "_place")
    latest = times.groupBy("source_path").agg(F.max_by("_place", F.struct("fetched_at", "_place")).alias("_latest"))
    superseded = times.join(latest, "source_path").where("_place <> _latest").select("_place")
    return without_places(keyed_documents(placed).where("source_path is not null"), superseded).select(*keyed.columns)


def if_few(keys: DataFrame) -> DataFrame:
    """Keys to join with: up to `FEW` of them go to every executor, so the other side stays where it is; more are joined by a shuffle."""
    return F.broadcast(keys) if keys.limit(FEW + 1).count() <= FEW else keys


def without_places(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Rows whose `_place` is not among `places`.

    The left join tells Spark that the result may be large.  After an anti join it would go by the size of
    the compressed files, and might send all ballots to every executor in a later join.
    """
    return rows.join(if_few(places.withColumn("_old", F.lit(True))), "_place", "left").where("_old is null").drop("_old")


def _latest_by_aggregate(keyed: DataFrame) -> DataFrame:
    """The partial aggregate runs before the shuffle, so copies and older fetches collapse where they are read."""
    rest = [c for c in keyed.columns if c not in ("source_path", "fetched_at")]
    picks = [F.max("fetched_at").alias("fetched_at")] + [F.max_by(c, "fetched_at").alias(c) for c in rest]
    return keyed.groupBy("source_path").agg(*picks).select(*keyed.columns)


def voting_meta(docs: DataFrame) -> DataFrame:
    """Header row of each document, published totals passed through under snake-case names."""
    return docs.select(
        "term",
        "sitting",
        "vote_id",
        F.col("sittingDay").alias("sitting_day"),
        "date",
        "title",
        "topic",
        "description",
        "kind",
        F.col("majorityType").alias("majority_type"),
        F.col("majorityVotes").alias("majority_vote"),
        "yes",
        "no",
        "abstain",
        F.col("notParticipating").alias("not_participating"),
        "present",
        F.col("totalVoted").alias("total_voted"),
    )


def ballots(docs: DataFrame, *extra: str) -> DataFrame:
    """One row per element of `votes` (no rows for a NULL or empty array), with the ballot as `b`."""
    return docs.select(*schemas.VK, *extra, F.explode("votes").alias("b"))


def votes(docs: DataFrame, *extra: str) -> DataFrame:
    """Silver ballots: raw label, normalised label and whether the member voted."""
    normalized = normalize_vote(F.col("b.vote"))
    return ballots(docs, *extra).select(
        *schemas.VK,
        F.col("b.MP").try_cast("int").alias("mp_id"),
        F.col("b.club").alias("club_at_vote"),
        F.col("b.vote").alias("vote_raw"),
        normalized.alias("vote_normalized"),
        did_vote(normalized).alias("did_vote"),
        *extra,
    )


def votes_on_list(docs: DataFrame) -> DataFrame:
    """One row per non-NULL entry of a ballot's `listVotes` map, whatever the voting kind."""
    entries = (
        ballots(docs)
        .where(F.col("b.listVotes").isNotNull())
        .select(
            *schemas.VK,
            F.col("b.MP").try_cast("int").alias("mp_id"),
            F.col("b.club").alias("club_at_vote"),
            F.explode(list_votes_map(F.col("b.listVotes"))).alias("option", "vote_raw"),
        )
    )
    normalized = normalize_vote(F.col("vote_raw"))
    return entries.select(
        *schemas.VK,
        "mp_id",
        "club_at_vote",
        F.when(F.col("option").rlike("^-?[0-9]+$"), F.col("option").try_cast("int")).alias("option_number"),
        "vote_raw",
        normalized.alias("vote_normalized"),
        did_vote(normalized).alias("did_vote"),
    )


def mps(rosters: DataFrame) -> DataFrame:
    """Roster entries with snake-case columns, the term from the file path and a person id.

    Repeated entries stay repeated; the `term` field inside the file is replaced.
    """
    return rosters.select(
        person_id(F.col("firstName"), F.col("lastName"), F.col("birthDate")).alias("person_id"),
        F.col("id").try_cast("int").alias("mp_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("birthDate").alias("birth_date"),
        F.col("birthLocation").alias("birth_location"),
        "club",
        "active",
        F.col("districtName").alias("district_name"),
        F.col("districtNum").alias("district_num"),
        F.col("educationLevel").alias("education_level"),
        F.col("numberOfVotes").alias("number_of_votes"),
        "voivodeship",
        "profession",
        term_from_path(F.col("source_path")).alias("term"),
    )


class Silver:
    """The silver tables of one input, derived lazily and sharing the deduplicated documents."""

    def __init__(self, votings: DataFrame, rosters: DataFrame | None = None):
        self.docs = latest_documents(votings)
        self._rosters = rosters

    @property
    def voting_meta(self) -> DataFrame:
        return voting_meta(self.docs)

    @property
    def votes(self) -> DataFrame:
        return votes(self.docs)

    @property
    def votes_on_list(self) -> DataFrame:
        return votes_on_list(self.docs)

    @property
    def mps(self) -> DataFrame:
        if self._rosters is None:
            raise ValueError("no rosters given")
        return mps(self._rosters)

    def electronic_docs(self, kind: str = schemas.ELECTRONIC) -> DataFrame:
        """Documents whose kind is exactly `kind` (case matters)."""
        return self.docs.where(F.col("kind") == F.lit(kind))

    def electronic_votes(self, kind: str = schemas.ELECTRONIC) -> DataFrame:
        """Silver ballots of electronic votings only: the base of every gold table."""
        return votes(self.electronic_docs(kind))
