"""Roll-call matrices: members by votings, the form in which statistics packages take voting records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quorum.operators import gold
from quorum.schemas import KEPT_LABELS, MK, OTHER, VK


def voting_places(docs: DataFrame) -> DataFrame:
    """Place of each electronic voting that has ballots among those of its term, by sitting and number, from 1."""
    held = docs.where((F.col("kind") == "ELECTRONIC") & (F.size("votes") > 0)).select(*VK).distinct()
    term = Window.partitionBy("term")
    return held.select(*VK, F.row_number().over(term.orderBy("sitting", "vote_id")).alias("place"), F.count(F.lit(1)).over(term).cast("int").alias("n_places"))


def rollcall_matrix(docs: DataFrame) -> DataFrame:
    """One row per member and term, with a label for each electronic voting of the term in order.

    A label is NULL where the member has no ballot and `OTHER` where the member has several that
    differ.  All `votes` of a term are equally long.  Ballots without a member number give no row.
    """
    # labels are compared by number, which Spark aggregates by hash; texts would be sorted
    labels = F.array(*[F.lit(x) for x in (*KEPT_LABELS, OTHER)])
    code = F.array_position(labels, F.col("vote_normalized"))
    label = F.when(F.min(code) == F.max(code), F.element_at(labels, F.min(code).cast("int"))).otherwise(OTHER)
    coded = gold.electronic_ballots_from_docs(docs).where("mp_id is not null").select(*VK, "mp_id", "vote_normalized")
    # spread by voting, which serves the cells and their places
    ballots = coded.repartition(*VK).groupBy(*VK, "mp_id").agg(label.alias("label"))
    members = ballots.join(voting_places(docs), VK).groupBy(*MK).agg(
        F.sort_array(F.collect_list(F.struct("place", "label"))).alias("cells"), F.max("n_places").alias("n_places")
    )
    missing = lambda n: F.array_repeat(F.lit(None).cast("string"), n)
    before = lambda i: F.when(i > 0, F.get("cells", i - 1)["place"]).otherwise(0)
    filled = F.flatten(F.transform("cells", lambda cell, i: F.concat(missing(cell["place"] - before(i) - 1), F.array(cell["label"]))))
    rest = missing(F.col("n_places") - F.element_at("cells", -1)["place"])
    return members.select(*MK, F.concat(filled, rest).alias("votes"))


def write_matrix_csv(matrix: DataFrame, docs: DataFrame, folder: str) -> None:
    """Write the matrix as one CSV file per term, `<folder>/term=<t>/`: a line per member, a column per voting.

    Columns are `mp_id` and `sitting<s>_vote<n>` for each voting; a missing ballot is an empty field.  The lines are put
    together as text, because a table has one set of columns and every term has its own.
    """
    name = F.format_string("sitting%d_vote%d", "sitting", "vote_id")
    names = voting_places(docs).groupBy("term").agg(F.sort_array(F.collect_list(F.struct("place", name.alias("name")))).alias("c"))
    header = names.select("term", F.lit(None).cast("int").alias("mp_id"), F.concat(F.lit("mp_id,"), F.array_join("c.name", ",")).alias("value"))
    lines = matrix.select(*MK, F.concat(F.col("mp_id").cast("string"), F.lit(","), F.array_join("votes", ",", "")).alias("value"))
    # NULL sorts first, which puts the header on top
    ordered = header.unionByName(lines).repartition("term").sortWithinPartitions("term", "mp_id")
    ordered.select("term", "value").write.partitionBy("term").text(folder)
