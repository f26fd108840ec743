"""Source divergence, filter interactions and repeated passages against plain Python on small made-up tables."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from quorum.llm import corpus_sql, filter_audit, repeats, source_audit, transducer

DOCS = "doc_id bigint, text string, lang string, source string"


def made_up_rows(n=60, seed=7):
    """Invented texts with copies, shared passages, nulls, odd characters and one very long text."""
    rng = random.Random(seed)
    words = ["the", "The", "café", "naïve", "x", "Über", "b2b", "a#b", "stop", "go", "日本", "zz" * 40]
    text = lambda k: "".join(rng.choice(words) + rng.choice([" ", "\n", "  "]) for _ in range(k))
    shared = text(40)
    rows = [(0, None, None, None), (1, "", "en", ""), (2, "123 456", "en", "a"), (3, text(4000), "en", "a")]
    for i in range(4, n):
        body = rng.choice([text(rng.randrange(300)), shared, text(30) + shared + text(30), "ab" * 300, rows[rng.randrange(len(rows))][1]])
        rows.append((i, body, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None])))
    return rows


def expected_divergence(rows, least, top):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]
        groups = [g for g in counts if g[0] == lang]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[u] for u in kept) + len(kept)) for t in kept}
        p = {g: share(counts[g]) for g in groups}
        q = share(sum((counts[g] for g in groups), Counter()))
        away = lambda a, b: (a - b) ** 2 // b
        for g in groups:
            pairs = [(-sum(away(p[g][t], p[h][t]) for t in kept), h[1].encode()) for h in groups if h != g]
            terms = [(-away(p[g][t], q[t]), t.encode()) for t in kept if counts[g][t] and p[g][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, g[1], part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("top, pass_bytes", [(200, 1 << 26), (2, 1)])
def test_source_divergence(spark, top, pass_bytes):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "'x' AS term", "1 AS n", "2 AS place")
    got = [tuple(r) for r in source_audit.source_divergence(docs, 3, top, pass_bytes).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_divergence(rows, 3, top)


def test_source_divergence_of_texts_without_terms(spark):
    docs = spark.createDataFrame([(1, "1 2", "en", "a"), (2, None, "en", None)], DOCS)
    assert sorted(tuple(r) for r in source_audit.source_divergence(docs).collect()) == [("en", "", "pair", "a", 0, 1), ("en", "a", "pair", "", 0, 1)]
    assert source_audit.source_divergence(docs.limit(0)).count() == 0


def test_transducer_gives_ordinals_in_byte_order():
    rng = random.Random(1)
    terms = sorted({"".join(rng.choice("abcé日") for _ in range(rng.randrange(1, 7))).encode() for _ in range(2000)})
    made = transducer.build(terms)
    others = [t + b"q" for t in terms[:50]] + [b"q", b"ab" * 9]
    asked = terms + others
    end = np.cumsum([len(t) for t in asked])
    found = transducer.ordinals(made, np.frombuffer(b"".join(asked), np.uint8), end - [len(t) for t in asked], end)
    known = {t: i for i, t in enumerate(terms)}
    assert found.tolist() == [known.get(t, -1) for t in asked]
    assert np.count_nonzero(made.label) < sum(map(len, terms)) / 3  # ends are shared, not only beginnings


def run_sql(sql, **tables):
    con = duckdb.connect()
    for name, frame in tables.items():
        con.register(name, frame.toPandas())
    return sorted(con.execute(sql).fetchall())


def test_filter_interactions_equal_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    got = filter_audit.filter_interactions(filter_audit.document_failures(docs, labels))
    assert sorted(tuple(r) for r in got.collect()) == run_sql(corpus_sql.FILTER_INTERACTIONS, documents=docs, labels=labels)


def test_filter_interactions_of_odd_rows(spark):
    docs = spark.createDataFrame(made_up_rows(), DOCS)
    labels = spark.createDataFrame([(i, i % 2, None if i % 3 else 1) for i in range(0, 50, 2)], "doc_id bigint, quality int, toxic int")
    clashing = docs.selectExpr("*", "1 AS part", "2 AS digest", "3 AS first", "4 AS alone")
    got = filter_audit.filter_interactions(filter_audit.document_failures(clashing, labels))
    assert sorted(tuple(r) for r in got.collect()) == run_sql(corpus_sql.FILTER_INTERACTIONS, documents=docs, labels=labels)
    assert filter_audit.filter_interactions(filter_audit.document_failures(docs.limit(0), labels)).count() == 0


def test_equal_ids_do_not_fail_one_another(spark):
    docs = spark.createDataFrame([(1, "a", "en", ""), (1, "a", "en", ""), (2, "a", "en", ""), (None, "a", "en", "")], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    fails = [r["fails"] for r in filter_audit.document_failures(docs, labels).collect()]
    assert sorted("E" in f for f in fails) == [False, False, False, True]


def expected_cuts(rows, length):
    texts = [(i, (text or "").encode()) for i, text, *_ in rows]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    for doc_id, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        edges = np.flatnonzero(np.diff(np.append(False, gone)))
        yield doc_id, len(t), list(zip(edges[::2].tolist(), edges[1::2].tolist())), bytes(b for b, g in zip(t, gone) if not g)


@pytest.mark.parametrize("length, gram, group", [(400, 64, 1000), (400, 64, 1), (30, 8, 3), (9, 9, 2)])
def test_repeated_passages(spark, length, gram, group):
    rows = made_up_rows(40)
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS key", "2 AS bytes", "3 AS runs")
    cut = repeats.without_repeated_passages(docs, length, gram, group).collect()
    got = [(r["doc_id"], r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in cut]
    assert sorted(got) == sorted(expected_cuts(rows, length))


def test_repeated_passages_of_null_ids_repeated_rows_and_no_rows(spark):
    text = "".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(20))
    docs = spark.createDataFrame([(None, text, "", ""), (None, text, "", ""), (5, text[::-1], "", "")], DOCS)
    cut = repeats.without_repeated_passages(docs)
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in cut.collect()) == [(0, 0), (0, 0), (5, 640)]
    assert repeats.without_repeated_passages(docs.limit(0)).count() == 0
