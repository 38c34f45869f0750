"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled texts hold toxic ones too, so they cannot stand for the clean class.
The classifier minimises the non-negative positive-unlabelled risk instead: the
clean part of the loss is the unlabelled loss less what the class prior says
toxic texts add to it, and training steps back whenever that part would fall
below zero, the sign of over-fitting.

Training runs in numpy on bounded samples; scoring covers every text on the
executors.  A score is the model's probability that the text is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline.llm.common import in_sample, whole_text
from leaseline.llm.words import NOT_ALPHANUMERIC, blocks, stem_hashes

#: Most texts that training takes of each kind, about.
MAX_CONFIRMED = 1_500
MAX_UNLABELLED = 6_000
MAX_WORDS = 200
#: Confirmed texts that must have a word for it to count.
LEAST = 3
#: Bytes of the word beginnings that count as features beside whole words.
STEMS = (4, 5, 6, 7, 8)
#: Features tell whether a beginning occurs once, twice, or three times and more in a text.
TIMES = 3
AGAIN = np.uint64(0x9E3779B97F4A7C15)
REPEATS = np.arange(TIMES, dtype=np.uint64) * AGAIN


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of words and word beginnings, the text that each is from, and the number of texts."""
    hashes, counts, stems = stem_hashes(data, bounds, STEMS, NOT_ALPHANUMERIC)
    text = np.repeat(np.arange(len(counts)), counts)
    return np.concatenate([hashes, *[h for _, h in stems]]), np.concatenate([text, *[text[at] for at, _ in stems]]), len(counts)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` has what a word (by its hash, sorted) adds when it occurs once, twice or more often."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        out = []
        for data, bounds in blocks(texts):
            hashes, text, size = _features(data, bounds)
            logit = np.full(size, self.bias)
            if len(self.words):
                at = np.searchsorted(self.words, hashes)
                at[at == len(self.words)] = 0
                hit = self.words[at] == hashes
                found, times = np.unique(text[hit] * len(self.words) + at[hit], return_counts=True)
                add = self.weights[found % len(self.words), np.minimum(times, TIMES) - 1]
                logit += np.bincount(found // len(self.words), add, size)
            out.append(1 / (1 + np.exp(-logit)))
        return np.concatenate(out) if out else np.zeros(0)


def _marks(hashes: np.ndarray) -> np.ndarray:
    """A text's features: each hash, and others for hashes that occur again."""
    distinct, times = np.unique(hashes, return_counts=True)
    return np.concatenate([distinct[times > k] + REPEATS[k] for k in range(TIMES)])


def _mark_sets(vocabulary: np.ndarray | None):
    """The marks of each text, or with a vocabulary the places there of those that it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data, bounds in blocks(batch["text"]):
                hashes, text, size = _features(data, bounds)
                order = np.argsort(text, kind="stable")
                sets = map(_marks, np.split(hashes[order], np.searchsorted(text[order], np.arange(1, size))))
                found += [(x if vocabulary is None else _places(vocabulary, x)).tobytes() for x in sets]
            yield pa.record_batch([pa.array(found, pa.binary())], ["marks"])

    return run


def _places(vocabulary: np.ndarray, marks: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(vocabulary, marks), len(vocabulary) - 1)
    return at[vocabulary[at] == marks].astype(np.int32)


def _sample(texts: DataFrame, text: str, most: int, vocabulary: np.ndarray | None = None) -> list[np.ndarray]:
    """The marks of about ``most`` texts, each kept or left out by a hash, copies once."""
    texts = texts.select(whole_text(text).alias("text")).where("text != ''")
    share = most / max(most, texts.count())
    chosen = texts.where(in_sample(F.col("text"), share)).dropDuplicates(["text"])
    rows = chosen.mapInArrow(_mark_sets(vocabulary), "marks binary").toArrow()["marks"]
    return [np.frombuffer(x.as_py(), np.uint64 if vocabulary is None else np.int32) for x in rows]


def _choose_words(words: np.ndarray, owner: np.ndarray, confirmed: int, texts: int) -> np.ndarray:
    """Positions, among the distinct words, of those that mark confirmed texts.

    One word at a time, by its log-likelihood gain over the unlabelled texts.
    A confirmed text counts half as much for each chosen word that it has, so
    words that merely accompany the chosen ones fall behind.
    """
    size = int(words.max()) + 1
    toxic = owner < confirmed
    among = np.bincount(words[~toxic], minlength=size) + 1.0
    words, owner = words[toxic], owner[toxic]
    often = np.bincount(words, minlength=size) >= LEAST
    need = np.log(max(often.sum(), 2)) + 3
    weight, chosen = np.ones(confirmed), []
    while len(chosen) < MAX_WORDS:
        support = np.bincount(words, weight[owner], minlength=size)
        lift = np.log(np.maximum(support, 1e-9) / weight.sum()) - np.log(among / (texts - confirmed + 1))
        gain = np.where(often, support * lift, 0)
        best = int(gain.argmax())
        if gain[best] < need:
            break
        chosen.append(best)
        often[best] = False
        weight[owner[words == best]] *= 0.5
    return np.array(chosen, dtype=np.int64)


def _train(x: np.ndarray, confirmed: int, prior: float, steps: int = 600, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Weights, the bias last, that minimise the non-negative risk; the first rows are the confirmed ones."""
    x = np.hstack([x, np.ones((len(x), 1))])
    toxic, other = x[:confirmed], x[confirmed:]
    w = np.zeros(x.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p, u = 1 / (1 + np.exp(-toxic @ w)), 1 / (1 + np.exp(-other @ w))
        clean_loss = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        clean = other.T @ u / len(other) - prior * toxic.T @ p / confirmed
        grad = -clean if clean_loss < 0 else prior * toxic.T @ (p - 1) / confirmed + clean
        grad[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def fit_toxicity(confirmed: DataFrame, unlabelled: DataFrame, prior: float, text: str = "text", max_confirmed: int = MAX_CONFIRMED, max_unlabelled: int = MAX_UNLABELLED) -> ToxicityModel:
    """Learn from texts known to be toxic and from texts of unknown kind.

    ``prior`` is the share of toxic texts among the unlabelled ones.  Training
    takes about ``max_confirmed`` and ``max_unlabelled`` texts; repeated and
    empty ones count once and not at all.  Without confirmed or unlabelled
    texts every score is the prior.
    """
    prior = min(max(prior, 1e-4), 0.5)
    known = _sample(confirmed, text, max_confirmed)
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros((0, TIMES)), float(np.log(prior / (1 - prior))))
    if not known:
        return nothing
    distinct, texts = np.unique(np.concatenate(known), return_counts=True)
    distinct = distinct[texts >= LEAST]
    if not len(distinct):
        return nothing
    sets = [_places(distinct, x) for x in known]
    sets += _sample(unlabelled, text, max_unlabelled, distinct)
    if len(sets) == len(known):
        return nothing
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    words = np.concatenate(sets)
    chosen = np.sort(_choose_words(words, owner, len(known), len(sets)))
    if not len(chosen):
        return nothing
    x = np.zeros((len(sets), len(chosen)))
    at = np.minimum(np.searchsorted(chosen, words), len(chosen) - 1)
    hit = chosen[at] == words
    x[owner[hit], at[hit]] = 1
    w = _train(x, len(known), prior)
    hashes, level = distinct[chosen], np.zeros(len(chosen), dtype=np.int64)
    for _ in range(TIMES - 1):  # a feature for a repetition follows from the one before it
        again = np.isin(hashes - AGAIN, distinct)
        hashes, level = np.where(again, hashes - AGAIN, hashes), level + again
    known_words, at = np.unique(hashes, return_inverse=True)
    weights = np.zeros((len(known_words), TIMES))
    np.add.at(weights, (at, level), w[:-1])
    return ToxicityModel(known_words, np.cumsum(weights, axis=1), float(w[-1]))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability that a text is toxic; null and empty texts get that of a text without known words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return score(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on ``docs``, of which ``labels`` marks some as toxic (1) or clean (0).

    Only the toxic marks serve as examples; all other texts are unlabelled.
    The clean marks serve the estimate of the prior alone: the toxic share of the
    labelled texts is taken for that of all, and the examples are taken off it.
    """
    marks = labels.select(F.col(key).alias("marked"), F.col(label).alias("mark")).where("mark IS NOT NULL AND marked IS NOT NULL")
    prior = marks.agg(F.avg((F.col("mark") == 1).cast("double"))).first()[0] or 0.0
    toxic = marks.where("mark = 1").select("marked")
    own = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    confirmed = own.join(toxic, own["id"] == toxic["marked"], "left_semi")
    examples, total = confirmed.count(), own.count()
    prior = (prior * total - examples) / max(total - examples, 1)
    return fit_toxicity(confirmed, own.join(toxic, own["id"] == toxic["marked"], "left_anti"), prior)
