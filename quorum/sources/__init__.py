"""Readers and writers: stored input tables, raw JSON files, silver and gold Parquet."""
from quorum.sources.parquet import publish, read_table, read_version, stage_table, table_folders, write_table, written_counts
from quorum.sources.tables import landed_files, listings, read_input, rosters, votings

__all__ = [
    "landed_files",
    "listings",
    "read_input",
    "publish",
    "read_table",
    "read_version",
    "stage_table",
    "table_folders",
    "rosters",
    "votings",
    "write_table",
    "written_counts",
]
