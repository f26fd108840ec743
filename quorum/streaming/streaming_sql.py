"""DuckDB SQL stating what the streaming jobs hold once the whole input has arrived:
the same rows as the batch jobs."""

from quorum.operators.gold_sql import PARTY_LINES
from quorum.operators.ingest_sql import STREAM_LANDING_TRIAGE
from quorum.operators.report_sql import SILVER_VOTES

STREAM_SILVER_VOTES = SILVER_VOTES
STREAM_PARTY_LINES = PARTY_LINES
__all__ = ["STREAM_LANDING_TRIAGE", "STREAM_PARTY_LINES", "STREAM_SILVER_VOTES"]
