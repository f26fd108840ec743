"""Voting documents rebuilt from landed files that hold only the ballot array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.functions import did_vote, normalize_vote, parsed
from quorum.functions.documents import is_object

KEY = ["term", "sitting", "vote_id"]
VOTING_FILE = r"term([0-9]+)_proceeding([0-9]+)_vote([0-9]+)\.json$"


def flattened_votings(files: DataFrame) -> DataFrame:
    """Landed files that are a JSON array under a voting's file name: path, the name's numbers and the array's objects."""
    number = lambda group: F.regexp_extract("path", VOTING_FILE, group).try_cast("int")
    arrays = files.where(F.col("path").rlike(VOTING_FILE) & F.btrim("text", F.lit(" \t\n\r")).startswith("["))
    items = F.try_variant_get(parsed(F.col("text")), "$", "array<variant>")
    return arrays.select("path", *[number(i + 1).alias(c) for i, c in enumerate(KEY)], items.alias("items")).where("items is not null").withColumn(
        "items", F.filter("items", is_object)
    )


def listed_titles(listings: DataFrame) -> DataFrame:
    """Title of each voting in the latest listing that gives one; of several the least."""
    items = F.explode(F.try_variant_get(parsed(F.col("payload")), "$", "array<variant>")).alias("item")
    title = F.try_variant_get("item", "$.title", "variant")
    rows = listings.where("endpoint = 'votings'").select("term", "sitting", "fetched_at", items).where(F.schema_of_variant(title) == "STRING")
    named = rows.select(
        "term", "sitting", F.try_variant_get("item", "$.votingNumber", "int").alias("vote_id"), "fetched_at", F.try_variant_get("item", "$.title", "string").alias("title")
    )
    latest = F.min_by("title", F.struct(-F.unix_micros("fetched_at"), "title"))
    return named.groupBy(*KEY).agg(latest.alias("listed_title"))


def restored_votings(files: DataFrame, votings: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per flattened voting file: its header as far as it is known, totals counted anew, and the document as `text`.

    Title, date and kind come from the latest stored document of the voting (`header_source` is `votings`), else the title
    from the stored listings (`listings`), else they are NULL (`none`).  Only headers are joined, never stored ballots.
    """
    header = F.struct("title", "date", "kind")
    known = (
        votings.select(*[F.col(c).try_cast("int").alias(k) for k, c in zip(KEY, ["term", "sitting", "votingNumber"])], "fetched_at", "source_path", header.alias("header"))
        .groupBy(*KEY)
        .agg(F.min_by("header", F.struct(-F.unix_micros("fetched_at"), "source_path")).alias("header"))
    )
    rows = flattened_votings(files).join(known, KEY, "left").join(listed_titles(listings), KEY, "left")

    labels = F.transform("items", lambda item: normalize_vote(F.try_variant_get(item, "$.vote", "string")))
    rows = rows.withColumn("labels", labels)
    n = lambda label: F.size(F.filter("labels", lambda x: x == label)).cast("bigint")
    found = F.when(F.col("header").isNotNull(), "votings").when(F.col("listed_title").isNotNull(), "listings").otherwise("none")
    rows = rows.select(
        "path",
        *KEY,
        found.alias("header_source"),
        F.when(F.col("header").isNotNull(), F.col("header.title")).otherwise(F.col("listed_title")).alias("title"),
        "header.date",
        "header.kind",
        F.size("items").cast("bigint").alias("n_ballots"),
        n("YES").alias("yes"),
        n("NO").alias("no"),
        n("ABSTAIN").alias("abstain"),
        n("ABSENT").alias("not_participating"),
        F.size(F.filter("labels", did_vote)).cast("bigint").alias("total_voted"),
        "items",
    )
    document = F.struct(
        "term", "sitting", F.col("vote_id").alias("votingNumber"), "title", "date", "kind", "yes", "no", "abstain",
        F.col("not_participating").alias("notParticipating"), F.col("total_voted").alias("totalVoted"), F.col("items").alias("votes"),
    )
    return rows.withColumn("text", F.to_json(document)).drop("items")
