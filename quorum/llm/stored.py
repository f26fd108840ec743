"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_IDS = 500_000


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below `spark.checkpoint.dir`."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{base.rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps start from the files: nothing before them is computed again, also
    when executors are lost.  The files stay as long as the folder does.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sized(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def only_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of `df` whose `key` is in `ids`, a stored table with that one column without repeats.

    Up to `BROADCAST_IDS` ids go to every executor, so `df` stays where it is; more are joined by a shuffle.
    """
    return df.join(_sized(ids), key, "left_semi")


def without_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of `df` whose `key` is not in `ids`; otherwise as `only_ids`."""
    return df.join(_sized(ids), key, "left_anti")
