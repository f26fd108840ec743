"""Ready-to-run jobs: each takes a session and the folder of input tables and returns a DataFrame.

The input folder holds `votings`, `rosters`, `landed_files` and `listings` as
Parquet (see `quorum.sources.tables`).  Jobs that write tables put them under the
session's checkpoint directory (`spark.checkpoint.dir`), the shared folder a
cluster names for such output, and return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum import sources
from quorum.operators import (
    corrections,
    gold,
    graphs,
    history,
    ingest,
    matrices,
    members,
    positions,
    prediction,
    quality,
    reports,
    restoring,
    silver,
    similarity,
    sketches,
    summaries,
)
from quorum.plans import pipeline, refresh
from quorum.streaming import landing
from quorum.streaming import votings as sv


def output_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables under the session's checkpoint directory."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) so jobs can write their tables")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return silver.latest_documents(sources.votings(spark, root))


def _mps(spark: SparkSession, root: str) -> DataFrame:
    return silver.mps(sources.rosters(spark, root))


def _gold(spark: SparkSession, root: str) -> gold.Gold:
    return gold.Gold.from_votings(sources.votings(spark, root), sources.rosters(spark, root))


def _electronic(spark: SparkSession, root: str) -> DataFrame:
    return gold.electronic_ballots_from_docs(_docs(spark, root))


# Silver tables.


def silver_mps(spark: SparkSession, root: str) -> DataFrame:
    """Roster entries with snake-case columns, term from the file path and a stable person id."""
    return _mps(spark, root)


def silver_voting_meta(spark: SparkSession, root: str) -> DataFrame:
    """One header row per voting document (latest fetch per file)."""
    return silver.voting_meta(_docs(spark, root))


def silver_votes(spark: SparkSession, root: str) -> DataFrame:
    """One row per ballot with raw and normalised label and whether the member voted."""
    return silver.votes(_docs(spark, root))


def silver_votes_on_list(spark: SparkSession, root: str) -> DataFrame:
    """One row per ballot and list option."""
    return silver.votes_on_list(_docs(spark, root))


# Gold tables.


def party_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per electronic voting and club: tallies, cohesion and the simple and strict line."""
    return _gold(spark, root).party_lines


def loyalty_facts(spark: SparkSession, root: str) -> DataFrame:
    """Each electronic ballot with member, voting and own-club context and four agreement flags."""
    return _gold(spark, root).loyalty_facts


def mp_vs_all_parties(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of each person with every club's strict line, per term."""
    return _gold(spark, root).mp_vs_all_parties


def mp_career(spark: SparkSession, root: str) -> DataFrame:
    """Participation and loyalty of each member in each term."""
    return _gold(spark, root).mp_career


# Whole-table jobs.


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Write the four silver tables and return rows written per table and term."""
    return pipeline.build_silver(
        spark, sources.votings(spark, root), sources.rosters(spark, root), output_root(spark, "silver")
    )


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Write silver, then the four gold tables from it; return gold rows written per table and term."""
    out = output_root(spark, "lake")
    pipeline.build_silver(spark, sources.votings(spark, root), sources.rosters(spark, root), f"{out}/silver")
    return pipeline.build_gold(spark, f"{out}/silver", f"{out}/gold")


def raw_files_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Silver and gold tables from landed raw files alone; rows written per table and term."""
    return pipeline.files_to_gold(spark, sources.landed_files(spark, root), output_root(spark, "files"))


def raw_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Silver and gold in one call; rows written per table and term for all eight tables."""
    return pipeline.raw_to_gold(
        spark, sources.votings(spark, root), sources.rosters(spark, root), output_root(spark, "lake")
    )


# Reports.


def attendance(spark: SparkSession, root: str) -> DataFrame:
    """Per member and term: ballots counted and ballots not recorded as absent."""
    return reports.attendance(_gold(spark, root).loyalty_facts)


def lowest_attendance(spark: SparkSession, root: str) -> DataFrame:
    """The twenty member-terms with the fewest attended ballots."""
    return reports.lowest_attendance(attendance(spark, root))


def top_agreement(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest agreement percentages of persons with clubs' strict lines."""
    return reports.top_agreement(_gold(spark, root).mp_vs_all_parties)


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of loyalty facts."""
    return reports.row_count(_gold(spark, root).loyalty_facts)


def preview_party_cohesion(spark: SparkSession, root: str) -> DataFrame:
    """First thirty club lines with their cohesion."""
    return reports.preview_party_cohesion(_gold(spark, root).party_lines)


def preview_voted_facts(spark: SparkSession, root: str) -> DataFrame:
    """First thirty facts of cast ballots with the club's simple line."""
    return reports.preview_voted_facts(_gold(spark, root).loyalty_facts)


def list_vote_results(spark: SparkSession, root: str) -> DataFrame:
    """Per list voting and option: YES, NO and ABSTAIN counts and members taking part."""
    return reports.list_vote_results(_docs(spark, root))


def sql_over_tables(spark: SparkSession, root: str) -> DataFrame:
    """Silver and gold registered as views; runs the club-discipline SQL over them."""
    docs = _docs(spark, root)
    mps = _mps(spark, root)
    g = gold.Gold(gold.electronic_ballots_from_docs(docs), mps)
    tables = {
        "mps": mps,
        "voting_meta": silver.voting_meta(docs),
        "votes": silver.votes(docs),
        "votes_on_list": silver.votes_on_list(docs),
        "party_lines": g.party_lines,
        "loyalty_facts": g.loyalty_facts,
        "mp_vs_all_parties": g.mp_vs_all_parties,
        "mp_career": g.mp_career,
    }
    return reports.sql_over_tables(spark, tables, reports.CLUB_DISCIPLINE_SQL)


# Quality and summaries.


def reconcile_published_totals(spark: SparkSession, root: str) -> DataFrame:
    """Votings whose published totals disagree with their own ballots."""
    return quality.reconcile_published_totals(_docs(spark, root))


def voting_turnout(spark: SparkSession, root: str) -> DataFrame:
    """Per voting: ballots, cast, absent and other ballots and turnout."""
    return quality.voting_turnout(_docs(spark, root))


def sitting_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sitting: votings, kinds, days, ballots and mean turnout."""
    return quality.sitting_summary(_docs(spark, root))


def duplicate_voting_documents(spark: SparkSession, root: str) -> DataFrame:
    """Voting paths fetched more than once and whether the fetches differ."""
    return quality.duplicate_voting_documents(sources.votings(spark, root))


def unknown_members(spark: SparkSession, root: str) -> DataFrame:
    """Ballots cast by member numbers missing from the term's roster."""
    return quality.unknown_members(silver.votes(_docs(spark, root)), _mps(spark, root))


def roster_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per term, counts of roster defects."""
    return quality.roster_quality(sources.rosters(spark, root))


def ballot_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Members whose ballots changed between one fetch of a voting document and the next."""
    return corrections.ballot_corrections(sources.votings(spark, root))


def identify_unlisted_members(spark: SparkSession, root: str) -> DataFrame:
    """Names of voting members whom the rosters lack, and their identities in other terms."""
    return members.identify_unlisted_members(unknown_members(spark, root), sources.landed_files(spark, root), _mps(spark, root))


def vote_label_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per term, voting kind and raw label: ballots and what the label normalises to."""
    return quality.vote_label_profile(_docs(spark, root))


def late_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per term, voting documents fetched more than thirty days after the voting."""
    return quality.late_documents(_docs(spark, root))


def club_cohesion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per term and club, how united the club voted."""
    return summaries.club_cohesion_summary(_gold(spark, root).party_lines)


def topic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per term and topic: electronic votings, club lines and mean cohesion."""
    return summaries.topic_summary(gold.party_lines(_electronic(spark, root), carry=("topic",)))


def close_votings(spark: SparkSession, root: str) -> DataFrame:
    """Electronic votings decided by five votes or fewer."""
    return summaries.close_votings(_gold(spark, root).party_lines)


def daily_participation(spark: SparkSession, root: str) -> DataFrame:
    """Per term and day: electronic votings, ballots and share cast."""
    docs = _docs(spark, root)
    return summaries.daily_participation(docs.where(F.col("kind") == "ELECTRONIC"))


def club_switchers(spark: SparkSession, root: str) -> DataFrame:
    """Members who voted under more than one club in a term."""
    return summaries.club_switchers(silver.votes(_docs(spark, root), "date"), _mps(spark, root))


def club_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per term and club: roster members against distinct voters."""
    return summaries.club_sizes(_mps(spark, root), silver.votes(_docs(spark, root)))


def person_careers(spark: SparkSession, root: str) -> DataFrame:
    """Per person identity: terms, member numbers and clubs."""
    return summaries.person_careers(_mps(spark, root))


def member_loyalty_change(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty change of re-elected persons between consecutive served terms."""
    return summaries.member_loyalty_change(_gold(spark, root).mp_career)


def club_loyalty_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per term and club: members, mean loyalty and members often voting against the club."""
    return summaries.club_loyalty_summary(_gold(spark, root).mp_career)


def decisive_dissent(spark: SparkSession, root: str) -> DataFrame:
    """Electronic votings whose outcome was decided by members voting against their own club's line."""
    return summaries.decisive_dissent(_docs(spark, root))


def member_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON report per person, covering every served term, and return the reports as read back."""
    tables = _gold(spark, root)
    reports_ = members.member_reports(tables.mp_career, tables.mp_vs_all_parties)
    out = output_root(spark, "reports")
    reports_.write.json(out)
    return spark.read.schema(reports_.schema).json(out)


def member_group_report(spark: SparkSession, root: str) -> DataFrame:
    """Turnout and loyalty by members' region, education and profession, against what their clubs explain."""
    return members.member_group_report(_gold(spark, root).loyalty_facts)


def party_line_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the table of all past party lines and return it as read back."""
    out = output_root(spark, "history")
    sources.write_table(history.party_line_history(sources.votings(spark, root)), out, "party_line_history")
    return sources.read_table(spark, out, "party_line_history")


def rollcall_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Write each term's members-by-votings matrix as CSV and return the matrices."""
    docs = _docs(spark, root)
    matrix = matrices.rollcall_matrix(docs).checkpoint()
    matrices.write_matrix_csv(matrix, docs, output_root(spark, "matrix"))
    return matrix


def top_rebels(spark: SparkSession, root: str) -> DataFrame:
    """Per term, the ten members most often against their own club's strict line."""
    return summaries.top_rebels(gold.with_own_line(_electronic(spark, root)))


def absence_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per member and term, the longest run of missed electronic votings."""
    return summaries.absence_streaks(_electronic(spark, root))


def club_pair_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per term and pair of clubs, how often their strict lines coincided."""
    return summaries.club_pair_agreement(_gold(spark, root).party_lines)


# Sketches.


def approx_distinct_voters(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct voters per term and club."""
    return sketches.approx_distinct_voters(silver.votes(_docs(spark, root)))


def approx_cohesion_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of club cohesion per term and club."""
    return sketches.approx_cohesion_quantiles(_gold(spark, root).party_lines)


def approx_top_absentees(spark: SparkSession, root: str) -> DataFrame:
    """Per term, the ten members with the most absent ballots."""
    return sketches.approx_top_absentees(silver.votes(_docs(spark, root)))


# Ingest.


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return ingest.stored_documents(
        sources.votings(spark, root).select("source_path"),
        sources.rosters(spark, root).select("source_path"),
        sources.landed_files(spark, root).select("path"),
    )


def expected_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every roster and voting document the stored listings say should exist."""
    return ingest.expected_documents(sources.listings(spark, root))


def pending_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected documents not yet stored."""
    return ingest.pending_documents(expected_documents(spark, root), _stored(spark, root))


def ingest_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per sitting: listed, stored and pending votings."""
    return ingest.ingest_progress(expected_documents(spark, root), _stored(spark, root))


def triage_documents(spark: SparkSession, root: str) -> DataFrame:
    """Triage status of every landed file."""
    return ingest.triage_documents(sources.landed_files(spark, root))


def extract_votes_payload(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file reduced to its ballot array; other files unchanged."""
    return ingest.extract_votes_payload(sources.landed_files(spark, root))


def parse_landed_votings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted landed voting documents with header key, kind and ballot count; the rest go to a quarantine table."""
    accepted, quarantine = ingest.parse_landed_votings(sources.landed_files(spark, root))
    quarantine.write.parquet(output_root(spark, "quarantine"))
    return accepted


def parse_landed_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Member rows of landed roster files."""
    return ingest.parse_landed_rosters(sources.landed_files(spark, root))


def restore_flattened_votings(spark: SparkSession, root: str) -> DataFrame:
    """Write a whole voting document for each landed file that lost its header; return what each now holds."""
    restored = restoring.restored_votings(sources.landed_files(spark, root), sources.votings(spark, root), sources.listings(spark, root))
    sources.land_raw_documents(restored.select("path", "text"), output_root(spark, "restored"))
    return restored.drop("text")


def merge_landed_votings(spark: SparkSession, root: str) -> DataFrame:
    """Write the votings table with landed documents merged in; return the winning version of each voting."""
    merged = ingest.merged_votings(sources.votings(spark, root), sources.landed_files(spark, root))
    out = output_root(spark, "votings")
    merged.write.parquet(out)
    return ingest.winning_versions(spark.read.schema(merged.schema).parquet(out))


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed voting documents into stored gold tables; rows removed and added per table and term."""
    out = output_root(spark, "lake")
    votings, rosters = sources.votings(spark, root), sources.rosters(spark, root)
    pipeline.build_silver(spark, votings, rosters, f"{out}/silver")
    pipeline.build_gold(spark, f"{out}/silver", f"{out}/gold")
    return refresh.refresh_gold(spark, votings, sources.landed_files(spark, root), rosters, f"{out}/gold")


def land_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    """Store every landed file as one UTF-8 file per document, grouped by term."""
    return sources.land_raw_documents(sources.landed_files(spark, root), output_root(spark, "landing"))


# Member similarity.


def member_pair_agreement(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of members in a term, how often they cast the same vote when both voted."""

    return similarity.member_pair_agreement(_electronic(spark, root))


def member_similarity_topk(spark: SparkSession, root: str) -> DataFrame:
    """For each member, the five members of the same term who voted most like them."""

    return similarity.member_similarity_topk(similarity.member_pair_agreement(_electronic(spark, root)))


def similar_member_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of members of a term whose sets of cast votes are nearly identical."""

    return similarity.similar_member_pairs(_electronic(spark, root))


# Positions and clusters.


def ideal_points(spark: SparkSession, root: str) -> DataFrame:
    """One-dimensional voting position of each member per term."""

    return positions.ideal_points(_electronic(spark, root), _mps(spark, root))


def member_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of members of each term by their voting records."""

    return positions.member_clusters(_electronic(spark, root), _mps(spark, root))


# Graphs.


def cross_term_identity(spark: SparkSession, root: str) -> DataFrame:
    """Member identities across terms, linking roster entries despite surname changes."""

    return graphs.cross_term_identity(_mps(spark, root))


def agreement_communities(spark: SparkSession, root: str) -> DataFrame:
    """Voting blocs: communities of members who agree with one another more than their term does on average."""

    return graphs.agreement_communities(similarity.member_pair_agreement(_electronic(spark, root)))


def ballot_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted ballot of each electronic ballot of term 10, learned from terms 1 to 9."""

    electronic = _docs(spark, root).where(F.col("kind") == "ELECTRONIC")
    return prediction.ballot_prediction(gold.unpacked(gold.document_clubs(electronic)))


# Streaming.


def _single_file_glob(path: str) -> str:
    """A glob matching exactly one stored file, as file stream sources watch folders or globs."""
    return f"{path[:-1]}[{path[-1]}]"


def stream_silver_votes(spark: SparkSession, root: str) -> DataFrame:
    """Stream the votings into silver ballots (upsert per file) and return the current ballots."""

    out = output_root(spark, "stream-votes")
    stream = sv.read_votings_stream(spark, _single_file_glob(f"{root}/votings.parquet"))
    sv.start_votings_upsert(stream, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return sv.current_votes(spark, f"{out}/table")


def stream_party_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream the votings into party lines (re-fetched votings replace theirs) and return them."""

    out = output_root(spark, "stream-lines")
    stream = sv.read_votings_stream(spark, _single_file_glob(f"{root}/votings.parquet"))
    sv.start_votings_upsert(stream, f"{out}/table", f"{out}/checkpoint", with_lines=True).awaitTermination()
    return sv.current_party_lines(spark, f"{out}/table")


def stream_landing_triage(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed files and return files and bytes per landing day and triage status."""

    out = output_root(spark, "stream-landing")
    stream = landing.read_landing_stream(spark, _single_file_glob(f"{root}/landed_files.parquet"))
    landing.start_landing_triage(stream, f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return landing.read_triage_counts(spark, f"{out}/counts")
