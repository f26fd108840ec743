"""Column functions on edge cases: labels, rounding, names, identity and paths."""

from pyspark.sql import functions as F

from quorum.functions import did_vote, normalize_name, normalize_vote, percentage, person_id, round2, term_from_path


def one(spark, expr, schema="x string", rows=(("a",),)):
    return spark.createDataFrame(list(rows), schema).select(expr.alias("y")).collect()


def test_vote_labels(spark):
    rows = [("yes",), ("PRESENT",), ("",), (None,), (" NO",), ("ABSENT",), ("ABSTAIN",)]
    df = spark.createDataFrame(rows, "v string").select(normalize_vote(F.col("v")).alias("n"))
    got = [(r.n, r.d) for r in df.select("n", did_vote(F.col("n")).alias("d")).collect()]
    assert got == [("OTHER", False)] * 5 + [("ABSENT", False), ("ABSTAIN", True)]


def test_percentage_rounding(spark):
    rows = [(23, 160), (0, 0), (7, 10), (7001, 10001), (2, 3), (1, 1)]
    got = [r.y for r in spark.createDataFrame(rows, "n long, d long").select(percentage(F.col("n"), F.col("d")).alias("y")).collect()]
    assert got == [14.37, None, 70.0, 70.0, 66.67, 100.0]


def test_round2_uses_exact_binary_value(spark):
    # 1.005 is stored just below the midpoint, 0.125 exactly on it, 2.675 below it
    rows = [(1.005,), (0.125,), (2.675,), (1.015,), (14.375,)]
    got = [r.y for r in spark.createDataFrame(rows, "x double").select(round2(F.col("x")).alias("y")).collect()]
    from decimal import ROUND_HALF_UP, Decimal

    expected = [float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for (x,) in rows]
    assert got == expected


def test_normalize_name(spark):
    rows = [(" Anna  Maria ",), ("ŁUCJA  Zoë",), ("Żółć-Nowak",), ("a\tb",)]
    got = [r.y for r in spark.createDataFrame(rows, "x string").select(normalize_name(F.col("x")).alias("y")).collect()]
    assert got == [" anna maria ", "lucja zo", "zolcnowak", "ab"]


def test_person_id_ignores_case_and_accents(spark):
    rows = [("Łucja", "Żółć-Nowak", "1970-01-02"), ("ŁUCJA", "ŻÓŁĆ-NOWAK", "1970-01-02"), ("Olaf", "Müller", None)]
    df = spark.createDataFrame(rows, "f string, l string, b string")
    got = [r.y for r in df.select(person_id(F.col("f"), F.col("l"), F.col("b")).alias("y")).collect()]
    assert got[0] == got[1]
    assert got[2] == "620ee7db73e32dde01c8f87f5ed02da1e8a4803cd0057635a05571b04bbec689"


def test_term_from_path(spark):
    rows = [("term3/mps/9/term9_mps.json",), ("archive/term2_copy/mps/4/term4_mps.json",), ("x/term=7/a.json",), ("no/number.json",)]
    got = [r.y for r in spark.createDataFrame(rows, "p string").select(term_from_path(F.col("p")).alias("y")).collect()]
    assert got == [9, 4, 7, None]
