"""Ballot prediction must be at least as accurate on term 10 as the club-plurality guess."""

import numpy as np

from quorum.plans import jobs

LABELS = ["YES", "NO", "ABSTAIN", "ABSENT", "OTHER"]


def test_beats_club_plurality(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    predicted = jobs.ballot_prediction(spark, root).toPandas()
    truth = jobs._electronic(spark, root).where("term = 10").select("sitting", "vote_id", "mp_id", "club_at_vote", "vote_normalized").toPandas()
    assert len(predicted) == len(truth)
    assert predicted.predicted.isin(LABELS).all()
    assert predicted.confidence.between(0, 1).all()
    truth["club"] = truth.club_at_vote.fillna("\0")
    groups = truth.groupby(["sitting", "vote_id", "club"]).vote_normalized
    others = np.stack([groups.transform(lambda s, x=x: (s == x).sum()).to_numpy() - (truth.vote_normalized == x).to_numpy() for x in LABELS], axis=1)
    top = others.max(axis=1)
    tied = (others == top[:, None]).sum(axis=1) > 1
    guess = np.where((top == 0) | tied, "YES", np.array(LABELS)[others.argmax(axis=1)])
    baseline = (guess == truth.vote_normalized.to_numpy()).mean()
    merged = predicted.merge(truth.drop_duplicates(["sitting", "vote_id", "mp_id"]), on=["sitting", "vote_id", "mp_id"])
    assert (merged.predicted == merged.vote_normalized).mean() >= baseline
