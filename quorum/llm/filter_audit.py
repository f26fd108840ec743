"""What each quality filter removes, in every order in which the filters can run.

A text that fails several filters is removed by whichever comes first, so what a filter
appears to do depends on its place.  Documents are first reduced to a mask of the filters
that they fail.  Each distinct mask is then folded once through every order, however many
documents share it, so the cost of the audit itself does not grow with the corpus.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.llm.stored import stored

WORD_GAP = r"[ \t-\r]+"
SYMBOLS = "[#$%&*|]"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at one text alone; null counts as empty.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 3% of the
    characters are A to Z.  D: a character of `#$%&*|`.  Words are parted by ASCII white space.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_GAP), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("bigint") < 50 * F.size(words).cast("bigint"),
        "C": 100 * capitals.cast("bigint") > 3 * F.length(text).cast("bigint"),
        "D": text.rlike(SYMBOLS),
    }


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The filters that each document fails: `part`, `fails` (their letters), `good` and `toxic`.

    `docs` needs `doc_id`, `text` and `lang`; `part` is `lang`, empty for null.  Filter E fails a text
    that equals that of a smaller `doc_id` anywhere in the table; rows that share a `doc_id`
    don't fail one another, and a null `doc_id` is smaller than none and has none below it.
    `labels` (`doc_id`, `quality`, `toxic`) marks documents as good or toxic where any row
    for the `doc_id` has a 1; documents without labels are neither.

    Texts are read once.  What follows moves digests and numbers only: the least `doc_id`
    of each text forms before the shuffle, so many copies cost no more than one.
    """
    text = F.coalesce("text", F.lit(""))
    alone = F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in text_failures(F.col("text")).items()])
    rows = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), alone.alias("alone"), F.sha2(text, 256).alias("digest")))
    firsts = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    flag = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    first = F.col("first") | F.col("doc_id").isNull()
    return (
        rows.join(firsts.withColumn("first", F.lit(True)), ["doc_id", "digest"], "left")
        .join(marks, "doc_id", "left")
        .select("part", F.concat("alone", F.when(first, "").otherwise("E")).alias("fails"), flag("good"), flag("toxic"))
    )


def filter_interactions(failures: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Per part, order and step: what the filter at that step keeps, removes and repeats.

    `failures` needs `part`, `fails` (the letters of the filters that a document fails),
    `good` and `toxic`.  Returns `part`, `filter_order`, `step` (from 1) and counts of the part's
    documents: `kept` after the step, `removed` in it, `redundant` (failing its filter but removed
    earlier), `unique_fails` (failing its filter alone), `good_lost` and `toxic_lost` (removed here
    and so marked), and `shapley`: its filter's removals summed over all orders.  An empty table gives no rows.
    """
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = range(1, len(filters) + 1)
    cells = failures.groupBy("part", "fails", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    kind = f"struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>"
    weight = lambda condition: F.when(condition, F.col("n")).otherwise(0)

    def step_of(order: Column):
        def fold(done: Column, step: Column) -> Column:
            letter, gone = F.substring(order, step, 1), done["gone"]
            fails = F.contains("fails", letter)
            now = fails & ~gone
            counts = F.struct(
                weight(~gone & ~fails), weight(now), weight(fails & gone), weight(F.col("fails") == letter),
                weight(now & F.col("good")), weight(now & F.col("toxic")),
            )
            return F.struct((gone | fails).alias("gone"), F.concat(done["steps"], F.array(counts.cast(kind))).alias("steps"))

        return fold

    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<{kind}>").alias("steps"))
    through = lambda order: F.aggregate(F.lit(list(steps)), start, step_of(order), lambda done: done["steps"])
    weighted = cells.select("part", F.flatten(F.transform(orders, through)).alias("cell"))

    add = lambda a, b: F.struct(*[(a[name] + b[name]).alias(name) for name in COUNTS])
    zeros = F.array_repeat(F.struct(*[F.lit(0).cast("bigint").alias(name) for name in COUNTS]), len(steps) * F.size(orders))
    merged = weighted.groupBy("part").agg(F.collect_list("cell").alias("cells"))
    sums = merged.select("part", F.aggregate("cells", zeros, lambda total, cell: F.zip_with(total, cell, add)).alias("sums"))

    place = lambda i: F.struct(
        F.element_at(orders, (F.floor(i / len(steps)) + 1).cast("int")).alias("filter_order"), (i % len(steps) + 1).alias("step")
    )
    letter = lambda at: F.substring(at["filter_order"], at["step"], 1)
    named = sums.select("part", F.transform("sums", lambda s, i: F.struct(place(i).alias("at"), letter(place(i)).alias("letter"), s.alias("s"))).alias("rows"))
    total = lambda own: F.aggregate("rows", F.lit(0).cast("bigint"), lambda t, r: t + F.when(r["letter"] == own, r["s"]["removed"]).otherwise(0))
    shapley = F.map_from_arrays(F.lit(list(filters)), F.array(*[total(F.lit(own)) for own in filters]))
    rows = named.select("part", shapley.alias("shapley"), F.explode("rows").alias("r"))
    return rows.select("part", "r.at.filter_order", "r.at.step", *[f"r.s.{name}" for name in COUNTS], F.element_at("shapley", F.col("r.letter")).alias("shapley"))
