"""A probabilistic suffix tree over words, for scoring texts.

The tree holds contexts of one to ``DEPTH`` words.  A context is a candidate if
it makes up at least a set share of the corpus, which bounds the tree whatever
the corpus's size; it is retained if the words after it are distributed
differently enough from those after its suffix.  Next-word counts are
discounted, and the freed probability goes to the suffix's distribution, down
to add-one smoothed word frequencies.  A word is scored in the state of the
longest retained suffix of what precedes it.

Word counts cover the whole corpus and stay in a table.  Only frequent words and
contexts are sent to the tasks; the counts of other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline.llm.common import save, whole_text
from leaseline.llm.words import blocks, word_hashes

DEPTH = 3
#: The least share of all tokens that makes a word frequent.
WORD_SHARE = 1e-6
#: Least uses of a word after a context, and of a context, in a corpus of ``TYPICAL`` tokens (see :func:`least_uses`).
WORD_USES, CONTEXT_USES, TYPICAL = 7, 70, 10_000_000
#: Least divergence, in nats for each use, by which a context must differ from its suffix.
DIVERGENCE = 0.02
DISCOUNT = 0.6
BITS = 20
END = np.uint64(0x5EED)


@dataclass(frozen=True)
class Level:
    """Contexts of one length: what leads to them, their suffixes, and the next words' probabilities (log10)."""

    grams: np.ndarray  # sorted: shorter context << BITS | last word
    suffix: np.ndarray
    uses: np.ndarray
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # sorted: context << BITS | next word
    logp: np.ndarray = field(default_factory=lambda: np.zeros(0))
    backoff: np.ndarray = field(default_factory=lambda: np.zeros(0))


@dataclass(frozen=True)
class SuffixTree:
    words: np.ndarray  # sorted hashes of the frequent words
    rank: np.ndarray  # their places by frequency
    counts: np.ndarray  # by rank
    tokens: int
    distinct: int
    levels: tuple[Level, ...] = ()

    @property
    def base(self) -> np.ndarray:
        return np.log10((self.counts + 1) / (self.tokens + self.distinct + 1))


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of the wanted values in the sorted keys, -1 for missing ones."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the texts' numbers of tokens."""
    hashes, counts = word_hashes(data, bounds)
    return np.insert(hashes, np.cumsum(counts), END), counts + 1


def _states(tree: SuffixTree, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ranks of the tokens (-1: not frequent), and for each level the context before each token (-1: none)."""
    at = _find(tree.words, hashes)
    word = np.where(at >= 0, tree.rank[at], -1)
    end = tree.rank[_find(tree.words, np.array([END]))[0]]
    before = np.append(end, word[:-1])
    first = np.cumsum(counts) - counts
    before[first] = end
    states: list[np.ndarray] = []
    for level in tree.levels:
        if not states:
            state = np.where(before < len(level.uses), before, -1)
        else:
            shorter = np.append(-1, states[-1][:-1])
            shorter[first] = -1
            state = np.full(len(word), -1)
            known = np.flatnonzero((shorter >= 0) & (before >= 0))
            state[known] = _find(level.grams, shorter[known] << BITS | before[known])
        states.append(state)
    return word, states


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def _count(keys_of):
    """Sums of what ``keys_of`` finds in each block, one row for each key and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for data, bounds in blocks(batch["text"]):
                held.append(np.unique(keys_of(*_tokens(data, bounds)), return_counts=True))
                size += len(held[-1][0])
                if size > 4_000_000:
                    held = [_sums(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][0])
                    if size > 3_000_000:
                        yield pa.record_batch([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["key", "n"])
                        held, size = [], 0
        if held:
            keys, n = _sums(*map(np.concatenate, zip(*held)))
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return run


def _probability(tree: SuffixTree, depth: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Probability of each word in its context of ``depth`` words."""
    if not depth:
        return 10 ** tree.base[word]
    level = tree.levels[depth - 1]
    at = _find(level.keys, context << BITS | word)
    out = 10 ** np.where(at >= 0, level.logp[at] if len(level.logp) else 0.0, 0.0)
    missing = at < 0
    out[missing] = 10 ** level.backoff[context[missing]] * _probability(tree, depth - 1, level.suffix[context[missing]], word[missing])
    return out


def _fill(tree: SuffixTree, level: Level, keys: np.ndarray, counts: np.ndarray) -> Level:
    """The level with its next-word probabilities, less the contexts that the divergence test drops."""
    context, word = keys >> BITS, keys & ((1 << BITS) - 1)
    own = (counts - DISCOUNT) / level.uses[context]
    shorter = _probability(tree, len(tree.levels), level.suffix[context], word)
    gain = np.bincount(context, counts / level.uses[context] * np.log(own / shorter), len(level.uses))
    stay = (gain >= DIVERGENCE)[context]
    taken = np.bincount(context[stay], own[stay], len(level.uses))
    freed = np.bincount(context[stay], shorter[stay], len(level.uses))
    backoff = np.log10(np.maximum(1 - taken, 1e-9) / np.maximum(1 - freed, 1e-9))
    return replace(level, keys=keys[stay], logp=np.log10(own[stay]), backoff=backoff)


def least_uses(typical: int, tokens: int) -> float:
    """How often something must occur among ``tokens`` to be learned.

    Grows with the power 2/3 of the corpus, so what the tree holds grows with the
    cube root: ten times as much for a thousand times the text.  It has to fit
    into every executor's memory.
    """
    return max(2.0, typical * (tokens / TYPICAL) ** (2 / 3))


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``key`` (a word's hash) and ``n`` of all words, white space apart and A-Z in lower case, and of the ends of texts."""
    rows = texts.select(whole_text(text).alias("text")).mapInArrow(_count(lambda hashes, counts: hashes), "key long, n long")
    return save(rows.groupBy("key").agg(F.sum("n").alias("n")), "words")


def fit_suffix_tree(texts: DataFrame, words: DataFrame, text: str = "text", depth: int = DEPTH) -> SuffixTree:
    """Learn the tree from all ``texts``, of which ``words`` has the word counts."""
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where((F.col("n") >= WORD_SHARE * tokens) | (F.col("key") == int(END))).toArrow()
    hashes, n = frequent["key"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    if END not in hashes:
        hashes, n = np.append(hashes, END), np.append(n, 0)
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]
    rank = np.empty(len(n), dtype=np.int64)
    rank[np.argsort(-n, kind="stable")] = np.arange(len(n))
    counts = np.sort(n)[::-1]
    tree = SuffixTree(hashes, rank, counts, tokens, distinct)
    end = int(rank[np.flatnonzero(hashes == END)[0]])
    least_word, least_context = least_uses(WORD_USES, tokens), least_uses(CONTEXT_USES, tokens)
    uses = counts[: int((counts >= least_context).sum())]
    level = Level(np.arange(len(uses)), np.zeros(len(uses), np.int64), uses)
    own = texts.select(whole_text(text).alias("text"))
    for d in range(depth):
        if not len(level.uses):
            break
        shared = own.sparkSession.sparkContext.broadcast(replace(tree, levels=(*tree.levels, level)))

        def after_context(hashes: np.ndarray, counts: np.ndarray, shared=shared) -> np.ndarray:
            word, states = _states(shared.value, hashes, counts)
            known = (states[-1] >= 0) & (word >= 0)
            return states[-1][known] << BITS | word[known]

        pairs = own.mapInArrow(_count(after_context), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        found = pairs.where(F.col("n") >= least_word).toArrow().sort_by("key")
        keys, n = found["key"].to_numpy(), found["n"].to_numpy()
        level = _fill(tree, level, keys, n)
        tree = replace(tree, levels=(*tree.levels, level))
        # Longer contexts: frequent pairs, but none that goes on after an end.
        longer = (n >= least_context) & ((keys & ((1 << BITS) - 1)) != end)
        grams = keys[longer]
        last = grams & ((1 << BITS) - 1)
        suffix = last if d == 0 else _find(level.grams, level.suffix[grams >> BITS] << BITS | last)
        level = Level(grams[suffix >= 0], suffix[suffix >= 0], n[longer][suffix >= 0])
    return tree


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        base = tree.base
        for batch in batches:
            parts = []
            for data, bounds in blocks(batch["text"]):
                hashes, counts = _tokens(data, bounds)
                word, states = _states(tree, hashes, counts)
                known = word >= 0
                plain = np.where(known, base[word], 0.0)
                score, open_ = np.zeros(len(word)), np.ones(len(word), dtype=bool)
                for level, state in zip(reversed(tree.levels), reversed(states)):
                    use = np.flatnonzero(open_ & (state >= 0))
                    at = np.where(known[use], _find(level.keys, state[use] << BITS | word[use]), -1)
                    score[use] += np.where(at >= 0, level.logp[at] if len(level.logp) else 0.0, level.backoff[state[use]])
                    open_[use[at >= 0]] = False
                score += np.where(open_, plain, 0.0)
                first = np.cumsum(counts) - counts
                rare = np.add.reduceat((~known).astype(np.int64), first)
                parts.append((counts, counts - rare, np.add.reduceat(plain, first), np.add.reduceat(score, first), rare, hashes[~known].view(np.int64)))
            if parts:
                counts, known, plain, score, rare, hashes = map(np.concatenate, zip(*parts))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare)).astype(np.int32)), pa.array(hashes))
                yield pa.record_batch([batch["id"], pa.array(counts), pa.array(known), pa.array(plain), pa.array(score), lists], ["id", "n_tokens", "n_known", "base_score", "score", "rare"])

    return run


def score_texts(docs: DataFrame, tree: SuffixTree, words: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every text.

    Columns: the id, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    learning), ``base_score`` (by word frequencies alone) and ``score`` (by the
    tree).  All unseen words together have the probability of one more word.
    Null text counts as empty and has its end only; repeated rows are scored each.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tree)
    kind = f"id {id_type}, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    scored = save(rows.mapInArrow(_score(shared), kind).withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    times: Column = F.col("times")
    share = F.log10((F.coalesce("n", F.lit(0)) + 1) / float(tree.tokens + tree.distinct + 1))
    found = rare.join(words, "key", "left").groupBy("row").agg(F.sum(times * share).alias("more"), F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("seen"))
    more, seen = F.coalesce("more", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    return scored.join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + seen).alias("n_known"), (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score")
    )
