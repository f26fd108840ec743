"""Groups of similar texts, with buckets small enough to stay whole and buckets that are split."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from quorum.llm import groups
from quorum.llm.line_dedup import character_sets


@pytest.mark.parametrize("block", [256, 4])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(groups, "BLOCK_TEXTS", block)
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    # Made-up texts: windows over one string, whose neighbours are alike, in three separate stretches.
    texts = {100 * part + i: chr(65 + part) + (letters * 2)[i : i + 30] for part in range(3) for i in range(0, 12, 1 + part)}
    sets = {i: {t[k : k + 3] for k in range(len(t) - 2)} for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for a, b in combinations(texts, 2):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    rows = spark.createDataFrame([(i, t) for i, t in texts.items()] * 2, "id bigint, text string")
    buckets = rows.selectExpr("id", "explode(array(7L, 8L + id % 2)) AS bucket")
    found = groups.similar_groups(buckets, rows, lambda column: character_sets(column, 3), 0.8)
    assert {r.id: r.class_id for r in found.collect()} == {i: r for i, r in root.items() if i != r}


def test_pairs_of_shared_buckets_are_found_in_packs(spark):
    rng = np.random.default_rng(5)
    # one bucket has more ids than a task gathers at a time, the others have one id or a few
    ids = np.append(np.arange(1_500_000), rng.integers(0, 50, 3_000))
    buckets = np.append(np.full(1_500_000, 7), rng.integers(0, 2_000, 3_000) << rng.choice([0, 52], 3_000))
    place = rng.permutation(len(ids))
    packs = [pack for own in np.array_split(place, 40) for pack in groups.packed_buckets(ids[own], buckets[own]).to_pylist()]
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "4")
    try:
        found = groups.in_shared_buckets(spark.createDataFrame(packs, "part int, pairs binary")).toPandas().drop_duplicates()
    finally:
        spark.conf.set(key, before)
    every = pd.DataFrame({"id": ids, "bucket": buckets}).drop_duplicates()
    shared = every[every.groupby("bucket")["id"].transform("size") > 1]
    assert len(found) == len(shared) == len(found.merge(shared))
