"""Column-level building blocks: names, identity, labels, percentages, paths, JSON checks."""
from quorum.functions.names import normalize_name, person_id
from quorum.functions.paths import file_name, term_from_path
from quorum.functions.votes import (
    agrees_all,
    agrees_voted,
    count_where,
    did_vote,
    list_votes_map,
    mean_pct,
    normalize_vote,
    party_line_simple,
    party_line_strict,
    percentage,
    round2,
)

__all__ = [
    "agrees_all",
    "agrees_voted",
    "count_where",
    "did_vote",
    "file_name",
    "list_votes_map",
    "mean_pct",
    "normalize_name",
    "normalize_vote",
    "party_line_simple",
    "party_line_strict",
    "percentage",
    "person_id",
    "round2",
    "term_from_path",
]
