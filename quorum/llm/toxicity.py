"""Toxicity scores by weak supervision.

Many weak voters look at each text: word lists in several languages, patterns, and words
and word stems that labelled examples tie to toxic texts.  A generative label model
estimates how often each voter is right and how far voters repeat one another, starting
from their record on labelled examples, and turns their votes into probabilities.  A linear classifier over hashed words
and stems learns from those, so that it also knows words that no voter does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.llm.stored import stored
from quorum.llm.words import shingles, slices, slots, spaced, word_reader

FEATURE_BITS = 20
STEMS = (4, 5)
FIT_ROWS = 16_000
MOST_VOTERS = 400

#: Common insults, by language.
INSULTS = {
    "en": "idiot moron stupid loser scum trash worthless pathetic disgusting clown bastard bitch asshole dumbass retard",
    "de": "idiot arschloch dummkopf abschaum vollidiot trottel wichser hurensohn schlampe missgeburt",
    "es": "idiota imbécil estúpido gilipollas cabrón puta mierda basura asqueroso payaso",
    "fr": "idiot imbécile connard salope crétin ordure merde abruti enculé débile",
}

#: Signs of abuse that need no word list; they match the text as written.
PATTERNS = {
    "shouting": r"(?:\b\p{Lu}{3,}\b[\s!]+){4}",
    "exclamation": r"[!?]{3}",
    "masked_word": r"\b\p{L}+[*@#$]+\p{L}+\b",
    "address": r"(?i)\b(?:you|du|tu|tú|vous)\s+(?:are|bist|eres|es|êtes)\s+(?:a|an|ein|eine|un|une|so|such)\b",
}


@dataclass(frozen=True)
class ToxicityModel:
    """A bias and a weight for each slot of a hashed word or stem."""

    bias: float
    weights: np.ndarray


def _features(found, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, slot) pairs of words and stems; only of slots that are `used`, if given."""
    slot = np.concatenate([slots(h, FEATURE_BITS) for h in (found.hashes, *found.stems)])
    owner = np.tile(found.owner, 1 + len(found.stems))
    if used is not None:
        keep = used[slot]
        slot, owner = slot[keep], owner[keep]
    both = np.unique((owner << FEATURE_BITS) | slot)
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


def _blocks(n: int, size: int) -> Iterator[slice]:
    return (slice(lo, lo + size) for lo in range(0, n, size))


def _sums(index: np.ndarray, size: int, weights=None) -> np.ndarray:
    """`np.bincount` in blocks, so that long arrays need no copies; `weights` maps a slice to its weights."""
    total = np.zeros(size)
    for part in _blocks(len(index), 1 << 20):
        total += np.bincount(index[part], weights=None if weights is None else weights(part), minlength=size)
    return total


def label_model(
    row: np.ndarray, voter: np.ndarray, n: int, prior: float, accuracy: np.ndarray, trust: float = 10, rounds: int = 25
) -> np.ndarray:
    """Probability that each of `n` rows is positive; voter `voter[i]` fires for row `row[i]`, rows in order.

    Expectation maximisation over the voters' accuracies: how often a row is positive when the
    voter fires.  A voter that does not fire says nothing, as most know one language or one
    word.  `accuracy` is the first guess and counts as `trust` votes throughout.  In each round, the correlation that voters keep
    when the label is known lowers the say of those that fire together: if they always do, they
    count as one.

    Votes stay pairs of row and voter; only blocks of 1,000 rows are ever spread over all voters.
    """
    odds = lambda p: np.log(p / (1 - p))
    many = len(accuracy)
    edge = np.searchsorted(row, np.arange(0, n + 1000, 1000))

    def spread_out() -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for k, (lo, hi) in enumerate(zip(edge[:-1], edge[1:])):
            own, block = row[lo:hi] - 1000 * k, np.zeros((1000, many))
            block[own, voter[lo:hi]] = 1
            yield slice(lo, hi), own, block

    together = np.zeros((many, many))
    for _, _, block in spread_out():
        together += block.T @ block
    fires, say = np.diag(together).copy(), np.ones(len(row))
    accuracy = guess = np.clip(accuracy, 0.01, 0.99)
    belief = np.full(n, prior)
    for _ in range(rounds):
        weight = odds(accuracy) - odds(prior)
        belief = 1 / (1 + np.exp(-np.clip(odds(prior) + np.bincount(row, weights=say * weight[voter], minlength=n), -30, 30)))
        hits = np.bincount(voter, weights=belief[row], minlength=many)
        accuracy = np.clip((hits + trust * guess) / (fires + trust), 0.01, 0.99)
        # covariance of the votes after each kind's own rate is taken away
        kinds = np.stack([belief, 1 - belief])
        rates = np.stack([hits, fires - hits]) / np.maximum(kinds.sum(axis=1), 1e-9)[:, None]
        shared = np.stack([hits, fires - hits]).T @ rates
        spread = (together - shared - shared.T + rates.T @ (kinds @ kinds.T) @ rates) / n
        scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        related = np.clip(spread / np.outer(scale, scale), 0, 1)
        for part, own, block in spread_out():
            say[part] = 1 / np.maximum((block @ related)[own, voter[part]], 1)
    return belief


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, most_voters: int = MOST_VOTERS) -> ToxicityModel:
    """Fit a model on at most about `fit_rows` documents that `labels` (`doc_id`, `toxic`) covers.

    The sample is drawn by a hash of doc_id.  Of labels that repeat a doc_id, the greatest
    counts; null labels don't, and texts that share their
    least or greatest hash of five words, as most near copies do, count once.  Without labelled examples of both kinds, the insult lists and
    patterns vote alone, with a prior of one text in twenty.  Of the words and stems that examples tie to toxic
    texts, the `most_voters` with the most such texts vote; the classifier learns from all words.
    """
    labels = stored(labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    part = min(1.0, fit_rows / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    text = F.coalesce("text", F.lit(""))
    signs = F.array(*[text.rlike(p).cast("int") for p in PATTERNS.values()])
    rows = docs.join(F.broadcast(sample), "doc_id").select("toxic", signs.alias("signs"), spaced(text).alias("text")).distinct()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_reader(STEMS)
        for batch in batches:
            for at, own in slices(batch.column(2)):
                found = words(own)
                runs = shingles(found, 5)
                last = len(runs.hashes) - 1
                ends = [np.append(runs.hashes, 0)[at].view(np.int64) for at in (runs.first[:-1], np.maximum(runs.first[1:] - 1, 0))] if last >= 0 else [np.zeros(len(own), np.int64)] * 2
                owner, slot = _features(found)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(own) + 1)), pa.int32()), pa.array(slot, pa.int32()))
                columns = [*(c.slice(at, len(own)) for c in batch.columns[:2]), lists, *map(pa.array, ends)]
                yield pa.RecordBatch.from_arrays(columns, ["toxic", "signs", "slots", "least", "greatest"])

    table = rows.mapInArrow(read, "toxic int, signs array<int>, slots array<int>, least bigint, greatest bigint").toArrow()
    once = np.arange(len(table))
    for end in ("least", "greatest"):
        once = once[np.sort(np.unique(table[end].to_numpy()[once], return_index=True)[1])]
    table = table.select(["toxic", "signs", "slots"]).take(pa.array(once))
    n, size = len(table), 1 << FEATURE_BITS
    if not n:
        return ToxicityModel(float(np.log(1 / 19)), np.zeros(size, np.float32))
    toxic = table["toxic"].to_numpy() > 0
    lists = table["slots"].combine_chunks()
    signs = np.array(table["signs"].to_pylist(), dtype=bool).reshape(n, len(PATTERNS))
    del table
    slot = lists.flatten().to_numpy()
    owner = np.repeat(np.arange(n, dtype=np.int32), lists.value_lengths().to_numpy())

    hits = _sums(slot, size, lambda part: toxic[owner[part]])
    total = _sums(slot, size)
    purity = hits / np.maximum(total, 1)
    chosen = np.flatnonzero((hits >= 6) & (purity > 0.9))
    chosen = chosen[np.argsort(-hits[chosen] * purity[chosen], kind="stable")][:most_voters]

    # voters: the insult lists, then the patterns, then the chosen words and stems
    words = word_reader()
    insults = [np.unique(slots(words(pa.array([text])).hashes, FEATURE_BITS)) for text in INSULTS.values()]
    votes = [np.stack(np.nonzero(signs)) + [[0], [len(insults)]]]
    for voter, own in enumerate([*insults, chosen]):
        place = np.full(size, -1, np.int32)
        place[own] = np.arange(len(own)) + len(insults) + len(PATTERNS) if own is chosen else voter
        hit = np.concatenate([part.start + np.flatnonzero(place[slot[part]] >= 0) for part in _blocks(len(slot), 1 << 20)] or [np.zeros(0, int)])
        votes.append(np.stack([owner[hit], place[slot[hit]]]))
    row, voter = np.unique(np.concatenate(votes, axis=1), axis=1)
    many = len(insults) + len(PATTERNS) + len(chosen)

    both = 0 < toxic.sum() < n
    prior = float(np.clip(toxic.mean(), 0.001, 0.5)) if both else 0.05
    known = toxic if both else np.bincount(row[voter < len(insults)], minlength=n) > 0
    accuracy = (np.bincount(voter, weights=known[row], minlength=many) + prior) / (np.bincount(voter, minlength=many) + 1)
    model = _classifier(owner, slot, label_model(row, voter, n, prior, accuracy), size)
    del lists, slot, owner
    pa.default_memory_pool().release_unused()  # the examples' memory would stay with this process otherwise
    return model


def _classifier(owner: np.ndarray, slot: np.ndarray, belief: np.ndarray, size: int, steps: int = 400) -> ToxicityModel:
    """Logistic regression on probabilities, over the slots that tell the two kinds of text apart."""
    n, base = len(belief), belief.mean()
    total = _sums(slot, size)
    surplus = _sums(slot, size, lambda part: belief[owner[part]]) - base * total
    used = (total >= 3) & (np.abs(surplus) > 3.5 * np.sqrt(total * base * (1 - base) + 1e-9))
    keep = used[slot]
    owner, column = owner[keep], np.cumsum(used)[slot[keep]] - 1
    weights, bias = np.zeros(int(used.sum())), float(np.log(np.clip(base, 1e-3, 0.999) / np.clip(1 - base, 1e-3, 0.999)))
    speed, moved = np.zeros_like(weights), 0.0
    often = np.bincount(column, minlength=len(weights)) + 5.0
    for _ in range(steps):
        score = bias + np.bincount(owner, weights=weights[column], minlength=n)
        error = belief - 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        slope = np.bincount(column, weights=error[owner], minlength=len(weights)) - 0.05 * weights
        speed, moved = 0.9 * speed + slope / often, 0.9 * moved + error.mean()
        weights, bias = weights + 0.3 * speed, bias + 0.3 * moved
    out = np.zeros(size, np.float32)
    out[used] = weights
    return ToxicityModel(bias, out)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`doc_id`, `text_id` (a hash that equal texts share) and `score` of every row; only `text` counts.

    The score is the probability from 0 to 1 that the text is toxic; null and empty texts get that of no word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_id"), spaced(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, fitted = word_reader(STEMS), shared.value
        used = fitted.weights != 0
        for batch in batches:
            score = np.empty(len(batch))
            for at, own in slices(batch.column(2)):
                owner, slot = _features(words(own), used)
                score[at : at + len(own)] = fitted.bias + np.bincount(owner, weights=fitted.weights[slot], minlength=len(own))
            score = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(score)], ["doc_id", "text_id", "score"])

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, text_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
