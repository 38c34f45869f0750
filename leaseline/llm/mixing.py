"""Document rates that bring a corpus to target shares of its domains.

A text need not belong to one domain alone: a classifier, fitted on a table of
texts with known domains, gives each document a probability for every domain.
The expected tokens of a domain are the sum over documents of rate x tokens x
probability.  Projected gradient descent on the squared distance between these
totals and the targets finds the rates, none below zero.

The gradient of a document's rate depends on its probabilities and on one
residual for each domain.  So a step is one distributed sum over all documents,
and only sums by domain pass through the driver.  Steps are scaled by how much
the domains' totals react to them, so a few suffice.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline.llm.common import in_sample, save, whole_text
from leaseline.llm.packing import byte_encoding
from leaseline.llm.words import SPACE, blocks

#: Most labelled texts that the classifier is fitted on, about.
MAX_LABELLED = 20_000
MAX_DOMAINS = 100
#: A text counts as at most so many independent observations, which keeps mixed texts between domains.
EVIDENCE = 10


@dataclass(frozen=True)
class DomainModel:
    """Log-probabilities of byte pairs for each domain, and of the domains."""

    domains: list[str]
    pairs: np.ndarray
    prior: np.ndarray

    def posterior(self, texts: pa.Array) -> np.ndarray:
        if not self.domains:
            return np.zeros((len(texts), 0))
        out = [np.zeros((0, len(self.domains)))]
        for data, bounds in blocks(texts):
            pair, text = _byte_pairs(data, bounds)
            n = np.bincount(text, minlength=len(bounds) - 1)
            logit = np.stack([np.bincount(text, row[pair], len(n)) for row in self.pairs], axis=1)
            logit = self.prior + logit * (np.minimum(n, EVIDENCE) / np.maximum(n, 1))[:, None]
            p = np.exp(logit - logit.max(axis=1, keepdims=True))
            out.append(p / p.sum(axis=1, keepdims=True))
        return np.concatenate(out)


@dataclass(frozen=True)
class Mix:
    """A fitted mixture: the classifier, the least and greatest rate allowed, and the steps taken from a rate of 1 for every document.

    ``totals`` are the expected tokens of each domain at the fitted rates; where
    they stay below ``targets``, the limits on rates allow no more.
    """

    model: DomainModel
    least: float
    most: float
    steps: np.ndarray
    totals: dict[str, float]
    targets: dict[str, float]

    def rates(self, posterior: np.ndarray) -> np.ndarray:
        rate = np.ones(len(posterior))
        for step in self.steps:
            rate = np.clip(rate - posterior @ step, self.least, self.most)
        return rate


def _byte_pairs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all neighbouring bytes, and the text that each is from."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    within = text[1:] == text[:-1]
    return (data[:-1].astype(np.int64) << 8 | data[1:])[within], text[1:][within]


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        names, codes = np.unique(np.array(batch["domain"].to_pylist(), dtype=object), return_inverse=True)
        done = 0
        for data, bounds in blocks(batch["text"]):
            pair, text = _byte_pairs(data, bounds)
            code = codes[done + text]
            done += len(bounds) - 1
            for k in np.unique(code):
                totals[names[k]] = totals.get(names[k], 0) + np.bincount(pair[code == k], minlength=1 << 16)
    for name, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["domain", "pair", "n"])


def fit_domains(labelled: DataFrame, text: str = "text", domain: str = "domain", max_labelled: int = MAX_LABELLED, targets: Collection[str] | None = None) -> DomainModel:
    """Fit the classifier on about ``max_labelled`` texts whose domain is known; null domains don't count.

    With ``targets``, all domains outside it are one, named "other", so there
    may be any number of them.  Without any known domain the model has none.
    """
    known = labelled.select(whole_text(text).alias("text"), F.col(domain).cast("string").alias("domain")).where("domain IS NOT NULL")
    if targets is not None:
        rest = "other"
        while rest in targets:
            rest = f"any {rest}"
        known = known.withColumn("domain", F.when(F.col("domain").isin(*targets), F.col("domain")).otherwise(rest))
    most = max(MAX_DOMAINS, len(targets or ()) + 1)
    sizes = {r["domain"]: r["n"] for r in known.groupBy("domain").agg(F.count("*").alias("n")).limit(most + 1).collect()}
    if not sizes:
        return DomainModel([], np.zeros((0, 1 << 16)), np.zeros(0))
    if len(sizes) > most:
        raise ValueError(f"for more than {most} domains, name those that have targets")
    share = min(1.0, max_labelled / sum(sizes.values()))
    sample = known.where(in_sample(F.col("text"), share))
    rows = sample.mapInArrow(_pair_counts, "domain string, pair long, n long").groupBy("domain", "pair").agg(F.sum("n").alias("n")).toArrow()
    domains = sorted(sizes)
    counts = np.full((len(domains), 1 << 16), 0.5)
    counts[np.searchsorted(domains, rows["domain"].to_pylist()) if rows.num_rows else [], rows["pair"].to_numpy()] += rows["n"].to_numpy()
    prior = np.array([sizes[d] for d in domains], dtype=float)
    return DomainModel(domains, np.log(counts / counts.sum(axis=1, keepdims=True)), np.log(prior / prior.sum()))


def domain_posterior(model: DomainModel, text: Column) -> Column:
    """An array with the probability of each of the model's domains; null counts as empty."""

    @F.arrow_udf("array<double>")
    def posterior(texts: pa.Array) -> pa.Array:
        p = model.posterior(texts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(p) + 1, dtype=np.int32) * p.shape[1]), pa.array(p.ravel()))

    return posterior(text)


def _count_words(texts: pa.Array) -> np.ndarray:
    words = [np.zeros(0, np.int64)]
    for data, bounds in blocks(texts):
        inside = ~SPACE[data]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        starts[edges] = inside[edges]
        words.append(np.diff(np.append(0, np.cumsum(starts))[bounds]))
    return np.concatenate(words)


def _measure(model: DomainModel, spec: Broadcast[str] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            if spec is None:
                tokens = _count_words(texts)
            else:
                encoding = byte_encoding(spec.value)
                tokens = np.array([len(encoding.encode(text.as_py())) for text in texts], dtype=np.int64)
            p = model.posterior(texts)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(p) + 1, dtype=np.int32) * p.shape[1]), pa.array(p.ravel()))
            yield pa.record_batch([pa.array(tokens), lists], ["tokens", "posterior"])

    return run


def _expected(mix: Mix):
    """Expected tokens of each domain ``k`` at the mix's present rates, and how much a unit step for domain ``l`` moves them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(mix.model.domains)
        total, free = np.zeros(k), np.zeros((k, k))
        for batch in batches:
            p = batch["posterior"].flatten().to_numpy().reshape(-1, k)
            tokens, rate = batch["tokens"].to_numpy(), mix.rates(p)
            total += (tokens * rate) @ p
            free += (p * (tokens * (((rate > mix.least) & (rate < mix.most)) | (rate == 1)))[:, None]).T @ p
        own = np.where(np.eye(k, dtype=bool), total, 0.0)
        at = np.indices((k, k)).reshape(2, -1)
        yield pa.record_batch([*map(pa.array, at), pa.array(own.ravel()), pa.array(free.ravel())], ["k", "l", "total", "free"])

    return run


def fit_mix(docs: DataFrame, model: DomainModel, weights: dict[str, float], text: str = "text", keep_all: bool = False, tokenizer: str | None = None, most: float = np.inf, most_steps: int = 30, tolerance: float = 1e-4) -> Mix:
    """Rates with which ``docs`` reaches the shares ``weights`` of its domains.

    Weights are taken relative to their sum; a domain without one gets none.
    The target total is that of ``docs``.  With ``keep_all`` it is raised until
    no domain has to shrink, and no rate may fall below 1, so that documents are
    only repeated and none is dropped.  Domains without any tokens can't be met and are left out.
    If the model has no domains, every rate is 1.

    Tokens are those of ``tokenizer``, a tokenizer's JSON file that the driver
    reads.  Without one they are words between blanks, which count texts in
    scripts without blanks for too little.  No document's rate exceeds ``most``,
    1 or more, so that a very scarce domain isn't repeated without end.
    """
    if most < 1:
        raise ValueError("the greatest rate must be at least 1")
    if not model.domains:
        return Mix(model, 1.0, most, np.zeros((0, 0)), {}, {})
    spec = None
    if tokenizer is not None:
        with open(tokenizer, encoding="utf-8") as file:
            spec = docs.sparkSession.sparkContext.broadcast(file.read())
    measured = save(docs.select(whole_text(text).alias("text")).mapInArrow(_measure(model, spec), "tokens long, posterior array<double>"), "posteriors")
    least = 1.0 if keep_all else 0.0
    mix = Mix(model, least, most, np.zeros((0, len(model.domains))), {}, {})

    def totals(mix: Mix) -> tuple[np.ndarray, np.ndarray]:
        rows = measured.mapInArrow(_expected(mix), "k long, l long, total double, free double").groupBy("k", "l").agg(F.sum("total"), F.sum("free")).collect()
        out = np.zeros((2, len(model.domains), len(model.domains)))
        for k, l, total, free in rows:
            out[:, k, l] = total, free
        return out[0].diagonal(), out[1]

    now, free = totals(mix)
    wanted = np.array([max(0.0, weights.get(d, 0.0)) for d in model.domains], dtype=float) * (now > 1e-9)
    if not wanted.sum():
        return Mix(model, least, most, mix.steps, dict(zip(model.domains, now)), dict(zip(model.domains, now)))
    wanted /= wanted.sum()
    whole = max(now.sum(), (now[wanted > 0] / wanted[wanted > 0]).max()) if keep_all else now.sum()
    target = wanted * whole
    last = np.inf
    for _ in range(most_steps):
        off = np.abs(now - target).max()
        if off <= tolerance * whole or off > 0.99 * last:  # met, or as near as rates above zero allow
            break
        last = off
        step = np.linalg.lstsq(free, now - target, rcond=1e-9)[0]
        mix = Mix(model, least, most, np.vstack([mix.steps, step]), {}, {})
        now, free = totals(mix)
    return Mix(model, least, most, mix.steps, dict(zip(model.domains, now)), dict(zip(model.domains, target)))


def document_rate(mix: Mix, text: Column) -> Column:
    """How often a document should appear in the mixed corpus, on average."""

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(mix.rates(mix.model.posterior(texts)), pa.float64())

    return rate(text)


def apply_mix(docs: DataFrame, mix: Mix, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each row as often as its rate says; a hash of ``key`` decides on the fraction."""
    chance = F.pmod(F.xxhash64(F.col(key), F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    rows = docs.select(F.struct("*").alias("row"), F.floor(document_rate(mix, F.col(text)) + chance).cast("int").alias("times"))
    return rows.where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
