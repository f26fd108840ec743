"""Predicting a member's ballot from its context.

No feature sees the ballot's own vote: the context is the plurality label of the
other ballots of the member's club in the voting, the labels of the member's
neighbouring ballots and the member's share of absences among their other
ballots of the term.  Contexts are built with windows over the voting and over
the member, and the model is learned with aggregations, so training and scoring
are ordinary Spark jobs over all ballots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABELS = ["YES", "NO", "ABSTAIN", "ABSENT", "OTHER"]
VK = ["term", "sitting", "vote_id"]


CONTEXT = ["plurality", "prev", "next", "absent_tenths"]


def context(ballots: DataFrame) -> DataFrame:
    """Ballots with their categorical context: the plurality label of the other ballots of
    the club in the voting (YES on ties or when there are none), the member's
    previous and next ballot labels within the same block of votings of a sitting
    (NONE at the ends), and the tenth of the member's other ballots of the term
    that were ABSENT.

    Ballots that carry the tallies of their club (`gold.document_clubs`) need no window over the voting."""
    from quorum.operators.gold import document_keys

    club = Window.partitionBy(*document_keys(ballots), "club_at_vote")
    v = F.col("vote_normalized")
    tallied = "yes_count" in ballots.columns
    of_club = {x: F.col(f"{x.lower()}_count") if tallied else F.count(F.when(v == x, 1)).over(club) for x in LABELS}
    others = {x: n - F.when(v == x, 1).otherwise(0) for x, n in of_club.items()}
    kept = [*VK, "mp_id", "vote_normalized"]
    with_counts = ballots.select(*kept, *[c.alias(f"_n_{x}") for x, c in others.items()])
    counts = [F.col(f"_n_{x}") for x in LABELS]
    top = F.greatest(*counts)
    n_top = sum((c == top).cast("int") for c in counts)
    plurality = F.when((top == 0) | (n_top > 1), F.lit("YES"))
    for label, c in zip(LABELS, counts):
        plurality = plurality.when(c == top, F.lit(label))
    # neighbours within a block of at most 256 votings of one sitting, so no window
    # group grows with the length of a term
    block = F.floor(F.col("vote_id") / F.lit(256))
    ordered = Window.partitionBy("term", "mp_id", "sitting", block).orderBy("vote_id")
    per_member = ballots.groupBy("term", "mp_id").agg(
        F.count(F.lit(1)).alias("_m_total"), F.count(F.when(v == "ABSENT", 1)).alias("_m_absent")
    )
    with_counts = with_counts.join(per_member, ["term", "mp_id"], "left")
    absent = (v == "ABSENT").cast("long")
    other_absent = F.col("_m_absent") - absent
    other_total = F.col("_m_total") - F.lit(1)
    absent_share = F.coalesce(F.try_divide(other_absent.cast("double"), other_total.cast("double")), F.lit(0.0))
    return with_counts.select(
        *kept,
        plurality.alias("plurality"),
        F.coalesce(F.lag(v).over(ordered), F.lit("NONE")).alias("prev"),
        F.coalesce(F.lead(v).over(ordered), F.lit("NONE")).alias("next"),
        F.least(F.floor(absent_share * 10), F.lit(9)).cast("int").alias("absent_tenths"),
    )


def fit_context_model(train: DataFrame) -> DataFrame:
    """Learn, per context cell, the most frequent label and its share among training ballots."""
    cells = train.groupBy(*CONTEXT, "vote_normalized").agg(F.count(F.lit(1)).alias("n"))
    best = cells.groupBy(*CONTEXT).agg(
        F.max_by("vote_normalized", F.struct("n", F.col("vote_normalized"))).alias("predicted"),
        (F.max("n") / F.sum("n")).alias("confidence"),
    )
    return best


def ballot_prediction(ballots: DataFrame, test_term: int = 10) -> DataFrame:
    """Train on electronic ballots of terms before `test_term`, predict those of `test_term`.

    The model is a categorical maximum-a-posteriori table over the ballot's
    context (see `context`), learned with one aggregation: the club plurality
    alone is the usual guess, and the member's neighbouring ballots say when a
    member deviates (absences come in runs).  Unseen contexts fall back to the
    plurality label.  Returns per test ballot its key, the prediction and the
    share of training ballots of its context carrying that label.
    """
    data = context(ballots.where(F.col("term").isNotNull()))
    model = fit_context_model(data.where(F.col("term") < test_term))
    test = data.where(F.col("term") == test_term)
    scored = test.join(model, CONTEXT, "left")
    return scored.select(
        *VK,
        "mp_id",
        F.coalesce("predicted", "plurality").alias("predicted"),
        F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
    )
