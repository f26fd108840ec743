"""Silver tables, reports, quality checks and summaries at sf0.01 against their DuckDB SQL."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from quorum.operators import ingest_sql, report_sql, similarity_sql
from quorum.plans import jobs, pipeline_sql
from quorum.streaming import streaming_sql

NAMES = [
    "silver_voting_meta", "silver_votes", "attendance", "row_count", "club_cohesion_summary", "close_votings",
    "voting_turnout", "reconcile_published_totals", "topic_summary", "unknown_members", "roster_quality",
    "list_vote_results", "person_careers", "silver_mps", "silver_votes_on_list", "lowest_attendance",
    "preview_party_cohesion", "preview_voted_facts", "vote_label_profile", "late_documents", "daily_participation",
    "club_switchers", "club_sizes", "top_rebels", "club_pair_agreement", "member_loyalty_change",
    "duplicate_voting_documents", "sitting_summary",
]


def _norm(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp) and v == v.normalize():
        return v.date()
    return round(v, 9) if isinstance(v, float) else v


def _rows(pdf):
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


OTHER = [
    (ingest_sql, "expected_documents"), (ingest_sql, "pending_documents"), (ingest_sql, "ingest_progress"),
    (ingest_sql, "triage_documents"), (ingest_sql, "parse_landed_votings"), (ingest_sql, "parse_landed_rosters"),
    (ingest_sql, "merge_landed_votings"), (ingest_sql, "land_raw_documents"), (pipeline_sql, "build_silver"),
    (pipeline_sql, "build_gold"), (pipeline_sql, "raw_to_gold"), (streaming_sql, "stream_silver_votes"),
    (streaming_sql, "stream_party_lines"), (streaming_sql, "stream_landing_triage"), (similarity_sql, "member_similarity_topk"),
    (similarity_sql, "similar_member_pairs"),
]


@pytest.mark.parametrize("module,name", [(report_sql, n) for n in NAMES] + OTHER)
def test_matches_sql(spark, data_dir, module, name):
    root = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in ("votings", "rosters", "landed_files", "listings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    got = getattr(jobs, name)(spark, root).toPandas()
    want = con.execute(getattr(module, name.upper())).df()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)
