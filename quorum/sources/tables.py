"""Readers for the stored input tables, each with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quorum import schemas

INPUT_SCHEMAS = {
    "votings": schemas.VOTINGS,
    "rosters": schemas.ROSTERS,
    "landed_files": schemas.LANDED_FILES,
    "listings": schemas.LISTINGS,
}


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table stored as `<root>/<name>.parquet` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{root}/{name}.parquet")


def votings(spark: SparkSession, root: str) -> DataFrame:
    """Fetched voting documents: header, nested ballots, source path and fetch time."""
    return read_input(spark, root, "votings")


def rosters(spark: SparkSession, root: str) -> DataFrame:
    """Member roster entries with the file each came from."""
    return read_input(spark, root, "rosters")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Whole raw files of the landing folder: path, text, size and landing time."""
    return read_input(spark, root, "landed_files")


def listings(spark: SparkSession, root: str) -> DataFrame:
    """Stored API listing responses (terms, sittings of a term, votings of a sitting)."""
    return read_input(spark, root, "listings")
