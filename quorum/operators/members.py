"""Reports on single members: who the unlisted ones are, and what each person did in every term."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quorum.functions import count_where, normalize_name, parsed
from quorum.functions.documents import PROCESSED, triage_status_of

PERSON = ["person_id", "term"]


def named_ballots(files: DataFrame) -> DataFrame:
    """`term`, `mp_id`, `first_name` and `last_name` of every ballot of landed voting files that gives both names."""
    docs = files.where(~F.col("path").endswith("_mps.json")).select("text", parsed(F.col("text")).alias("v"))
    term = F.try_variant_get("v", "$.term", "variant")
    ballots = docs.where(triage_status_of(F.col("v"), F.col("text")) == PROCESSED).select(
        F.when(F.schema_of_variant(term) == "BIGINT", F.try_variant_get(term, "$", "int")).alias("term"),
        F.explode(F.try_variant_get("v", "$.votes", "array<variant>")).alias("b"),
    )
    field = lambda name, kind: F.try_variant_get("b", f"$.{name}", kind)
    return ballots.select(
        "term", field("MP", "int").alias("mp_id"), field("firstName", "string").alias("first_name"), field("lastName", "string").alias("last_name")
    ).dropna()


def identify_unlisted_members(unknown: DataFrame, files: DataFrame, mps: DataFrame) -> DataFrame:
    """Names and likely identities of members (`term`, `mp_id`) whom the roster of their term lacks.

    The name is the pair that stands on most of the member's landed ballots, as written; on ties
    the least last name, then first name.  `n_named` counts these ballots, 0 without a name.  `person_ids`
    lists everyone in rosters of other terms whose normalised names equal that pair, namesakes included.
    """
    unknown = unknown.select("term", "mp_id")
    counted = named_ballots(files).join(unknown, ["term", "mp_id"], "left_semi").groupBy("term", "mp_id", "first_name", "last_name").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("less"), "last_name", "first_name")).alias("name")
    named = counted.groupBy("term", "mp_id").agg(best).select("term", "mp_id", "name.first_name", "name.last_name", (-F.col("name.less")).alias("n_named"))

    pair = [normalize_name(F.col("first_name")).alias("first"), normalize_name(F.col("last_name")).alias("last")]
    listed = mps.where("term is not null").select(F.col("term").alias("other"), "person_id", *pair).distinct()
    linked = named.select("term", "mp_id", *pair).join(listed, ["first", "last"]).where("other <> term")
    people = linked.groupBy("term", "mp_id").agg(F.array_sort(F.collect_set("person_id")).alias("person_ids"))
    return (
        unknown.join(named, ["term", "mp_id"], "left")
        .join(people, ["term", "mp_id"], "left")
        .select(
            "term", "mp_id", "first_name", "last_name", F.coalesce("n_named", F.lit(0)).cast("bigint").alias("n_named"),
            F.coalesce("person_ids", F.array().cast("array<string>")).alias("person_ids"),
        )
    )


def closest_other_clubs(agreement: DataFrame) -> DataFrame:
    """Per person and term, the club they agreed with most of those they never voted under.

    `agreement` has the rows of `mp_vs_all_parties`.  Clubs with nothing to compare don't count; on ties the
    least name wins.
    """
    pooled = agreement.groupBy(*PERSON, F.col("evaluated_club").alias("club")).agg(
        F.sum("n_agree").alias("agree"), F.sum("n_compared").alias("compared")
    )
    own = agreement.select(*PERSON, F.col("club_at_vote").alias("club")).distinct()
    others = pooled.where("compared > 0 and club is not null").join(own, [*PERSON, "club"], "left_anti")
    best = F.min(F.struct((-(F.col("agree") / F.col("compared"))).alias("less"), "club")).alias("best")
    pct = (-F.col("best.less") * 100).alias("closest_pct")
    return others.groupBy(*PERSON).agg(best).select(*PERSON, F.col("best.club").alias("closest_other_club"), pct)


def member_reports(career: DataFrame, agreement: DataFrame) -> DataFrame:
    """One report per person: every served term with participation, loyalty and the closest other club.

    `career` has the rows of `mp_career`; those without a person are left out.  `terms` is ordered by term and member number.
    """
    fields = ["term", "mp_id", "first_name", "last_name", "club", "n_votes_total", "n_voted", "loyalty_simple_voted_pct", "closest_other_club", "closest_pct"]
    rows = career.where("person_id is not null").withColumn("club", F.col("club_end_of_term")).join(closest_other_clubs(agreement), PERSON, "left")
    return rows.groupBy("person_id").agg(
        F.count_distinct("term").alias("n_terms"), F.sort_array(F.collect_list(F.struct(*fields))).alias("terms")
    )


ATTRIBUTES = ["voivodeship", "education_level", "profession"]


def member_group_report(facts: DataFrame) -> DataFrame:
    """Turnout and loyalty by members' region, education and profession, per term and over all terms (`term` NULL).

    `facts` has the rows of `loyalty_facts`.  `loyalty_pct` is how often members who voted kept to their club's simple line;
    `expected_pct` is what it would be if each had been as loyal as their club was in that term, so the
    difference is not owed to the clubs that a group's members belong to.  Both are NULL where nobody had a line to keep to.

    The facts are counted once per member; everything after works on these counts.
    """
    flag = F.col("agrees_simple_voted")
    counted = facts.groupBy("term", "mp_id", "club_at_vote", *ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("ballots"), count_where(F.col("did_vote")).alias("voted"), F.count(flag).alias("flags"), count_where(flag).alias("loyal")
    )
    club = Window.partitionBy("term", "club_at_vote")
    club_share = F.try_divide(F.sum("loyal").over(club), F.sum("flags").over(club))
    rows = counted.select(
        "mp_id", F.col("term").alias("served"), "ballots", "voted", "flags", "loyal", (F.col("flags") * club_share).alias("expected"),
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES])).alias("a"),
    ).select("*", F.explode(F.array_distinct(F.array("served", F.lit(None).cast("int")))).alias("term"))
    share = lambda part, whole: (F.try_divide(F.sum(part), F.sum(whole)) * 100).alias(f"{part}_pct")
    totals = rows.groupBy("a.attribute", "a.value", "term").agg(
        F.count_distinct(F.when(F.col("mp_id").isNotNull(), F.struct("served", "mp_id"))).alias("n_members"),
        F.sum("ballots").alias("n_ballots"),
        share("voted", "ballots"),
        share("loyal", "flags").alias("loyalty_pct"),
        share("expected", "flags"),
    )
    return totals
