"""Declared schemas, keys and label sets.

Every reader declares its schema so that nothing is inferred at run time and an
empty table can still be read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Voting key and member key.
VK = ["term", "sitting", "vote_id"]
MK = ["term", "mp_id"]

# Ballot labels kept as they are by normalisation; anything else becomes OTHER.
KEPT_LABELS = ("YES", "NO", "ABSTAIN", "ABSENT")
# Labels that count as a cast vote.
CAST_LABELS = ("YES", "NO", "ABSTAIN")
OTHER = "OTHER"
TIE = "TIE"
ELECTRONIC = "ELECTRONIC"
ON_LIST = "ON_LIST"

_SIMPLE = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "array<int>": T.ArrayType(T.IntegerType()),
    "array<string>": T.ArrayType(T.StringType()),
}


def ddl(spec: str) -> T.StructType:
    """Build a StructType from a flat `name type, name type` column list."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _SIMPLE[type_name]))
    return T.StructType(fields)


BALLOT = T.StructType(
    [
        T.StructField("MP", T.LongType()),
        T.StructField("club", T.StringType()),
        T.StructField("vote", T.StringType()),
        T.StructField("listVotes", T.MapType(T.StringType(), T.StringType())),
    ]
)

# One voting document as it is stored in the landing folder.
RAW_VOTING = T.StructType(
    [
        T.StructField("term", T.LongType()),
        T.StructField("sitting", T.LongType()),
        T.StructField("votingNumber", T.LongType()),
        T.StructField("sittingDay", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("majorityType", T.StringType()),
        T.StructField("majorityVotes", T.LongType()),
        T.StructField("yes", T.LongType()),
        T.StructField("no", T.LongType()),
        T.StructField("abstain", T.LongType()),
        T.StructField("notParticipating", T.LongType()),
        T.StructField("present", T.LongType()),
        T.StructField("totalVoted", T.LongType()),
        T.StructField("votes", T.ArrayType(BALLOT)),
    ]
)

# The fetched-votings table: a stored document plus where and when it was fetched.
VOTINGS = T.StructType(
    [T.StructField("source_path", T.StringType()), T.StructField("fetched_at", T.TimestampType())]
    + RAW_VOTING.fields
)

# One element of a roster file.
RAW_ROSTER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("birthDate", T.StringType()),
        T.StructField("birthLocation", T.StringType()),
        T.StructField("club", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("districtName", T.StringType()),
        T.StructField("districtNum", T.LongType()),
        T.StructField("educationLevel", T.StringType()),
        T.StructField("numberOfVotes", T.LongType()),
        T.StructField("voivodeship", T.StringType()),
        T.StructField("profession", T.StringType()),
        T.StructField("term", T.LongType()),
    ]
)

ROSTERS = T.StructType([T.StructField("source_path", T.StringType())] + RAW_ROSTER.fields)

LANDED_FILES = ddl("path string, text string, size_bytes bigint, landed_at timestamp")
LISTINGS = ddl("endpoint string, term int, sitting int, payload string, fetched_at timestamp")

# Silver tables.
MPS = ddl(
    "person_id string, mp_id int, first_name string, last_name string, birth_date string, "
    "birth_location string, club string, active boolean, district_name string, district_num bigint, "
    "education_level string, number_of_votes bigint, voivodeship string, profession string, term int"
)
VOTING_META = ddl(
    "term int, sitting int, vote_id int, sitting_day bigint, date string, title string, topic string, "
    "description string, kind string, majority_type string, majority_vote bigint, yes bigint, no bigint, "
    "abstain bigint, not_participating bigint, present bigint, total_voted bigint"
)
VOTES = ddl(
    "term int, sitting int, vote_id int, mp_id int, club_at_vote string, "
    "vote_raw string, vote_normalized string, did_vote boolean"
)
VOTES_ON_LIST = ddl(
    "term int, sitting int, vote_id int, mp_id int, club_at_vote string, option_number int, "
    "vote_raw string, vote_normalized string, did_vote boolean"
)

# Gold tables.
PARTY_LINES = ddl(
    "term int, sitting int, vote_id int, club_at_vote string, yes_count bigint, no_count bigint, "
    "abstain_count bigint, absent_count bigint, present_count bigint, other_count bigint, "
    "voted_count bigint, total_count bigint, max_votes bigint, cohesion_voted double, cohesion_all double, "
    "n_max_categories int, party_line_simple string, party_line_strict string"
)
PARTY_LINE_HISTORY = T.StructType(PARTY_LINES.fields + ddl("known_from timestamp, known_to timestamp").fields)
LOYALTY_FACTS = ddl(
    "term int, sitting int, vote_id int, date string, title string, topic string, person_id string, "
    "mp_id int, first_name string, last_name string, birth_date string, club_at_vote string, "
    "club_end_of_term string, district_name string, voivodeship string, education_level string, "
    "profession string, number_of_votes bigint, vote_normalized string, did_vote boolean, "
    "party_line_simple string, party_line_strict string, cohesion_voted double, cohesion_all double, "
    "agrees_simple_voted boolean, agrees_simple_all boolean, agrees_strict_voted boolean, "
    "agrees_strict_all boolean"
)
MP_VS_ALL_PARTIES = ddl(
    "person_id string, term int, club_at_vote string, evaluated_club string, n_agree bigint, "
    "n_compared bigint, n_votes_total bigint, agreement_pct double"
)
MP_CAREER = ddl(
    "person_id string, term int, mp_id int, first_name string, last_name string, birth_date string, "
    "voivodeship string, education_level string, profession string, number_of_votes bigint, "
    "club_end_of_term string, n_votes_total bigint, n_voted bigint, n_absent bigint, "
    "n_present_no_vote bigint, loyalty_simple_voted_pct double, loyalty_simple_all_pct double, "
    "loyalty_strict_voted_pct double, loyalty_strict_all_pct double"
)

SILVER_TABLES = {"mps": MPS, "voting_meta": VOTING_META, "votes": VOTES, "votes_on_list": VOTES_ON_LIST}
GOLD_TABLES = {
    "party_lines": PARTY_LINES,
    "loyalty_facts": LOYALTY_FACTS,
    "mp_vs_all_parties": MP_VS_ALL_PARTIES,
    "mp_career": MP_CAREER,
}
TABLE_SCHEMAS = {**SILVER_TABLES, **GOLD_TABLES, "party_line_history": PARTY_LINE_HISTORY}

# Result of the whole-table jobs: rows written per table and term.
WRITE_REPORT = ddl("table_name string, term int, n_rows bigint")
