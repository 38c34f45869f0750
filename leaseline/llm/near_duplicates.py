"""Similarity join on word shingles, with Bayesian pruning of candidates.

Equal texts are first taken together, so that a text copied a million times is
compared once.  Bands of MinHash values name candidate groups.  Within a group
the values of two texts are compared a few at a time, and the pair is dropped
as soon as the posterior probability of reaching the threshold falls below a
tolerance.  Texts that stay connected are then compared exactly, by their whole
shingle sets.  Large groups are split into blocks, and each pair of blocks is
compared in a task of its own; tasks return counts and spanning edges, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline.llm.common import Forest, connected_components, save, sorted_groups, whole_text
from leaseline.llm.words import blocks, mix, shingles, word_hashes

ROWS, BANDS = 4, 24
BLOCK = 512
#: Least posterior probability at each look; all looks together lose fewer pairs than the bands do.
TOLERANCE = 1e-7
SEEDS = mix(np.arange(1, 2 * ROWS * BANDS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes | None] = []
            for data, bounds in blocks(batch["text"]):
                values, counts = shingles(*word_hashes(data, bounds), width)
                full = counts > 0
                out = np.empty((int(full.sum()), SEEDS.shape[1]), dtype=np.uint32)
                starts = (np.cumsum(counts) - counts)[full]
                values = (values >> np.uint64(32)).astype(np.uint32)
                for k, (a, b) in enumerate(SEEDS.T):
                    if len(starts):
                        x = values * (a | np.uint32(1))
                        x ^= x >> np.uint32(15)
                        out[:, k] = np.minimum.reduceat(x * (b | np.uint32(1)), starts)
                rows = iter(out)
                found += [next(rows).tobytes() if x else None for x in full]
            yield pa.record_batch([batch["id"], batch["key"], pa.array(found, pa.binary())], ["id", "key", "signature"])

    return run


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for k in range(ROWS):
                band = mix(band + values[:, :, k])
            yield pa.record_batch([pa.array(band.view(np.int64).ravel()), batch["key"].take(pa.array(np.repeat(np.arange(batch.num_rows), BANDS)))], ["band", "key"])


def least_matches(threshold: float, tolerance: float, total: int) -> np.ndarray:
    """For each number of compared values, the fewest equal ones with which a pair may still reach the threshold.

    The posterior of the similarity, from a uniform prior, is a beta distribution.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    out = np.zeros(total + 1, dtype=np.int64)
    for n in range(1, total + 1):
        for m in range(out[n - 1], n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= threshold].sum() >= tolerance * density.sum():
                out[n] = m
                break
    return out


def _in_blocks(rows: DataFrame, group: str, size: Column) -> DataFrame:
    """Each row once for each pair of blocks (``p``, ``q``) of its group that it belongs to; ``own`` is its block."""
    rows = rows.withColumn("blocks", F.ceil(size / BLOCK).cast("int")).withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.withColumn("other", other).withColumn("p", F.least("own", "other")).withColumn("q", F.greatest("own", "other"))
    return rows.drop("blocks", "other").repartition(group, "p", "q").sortWithinPartitions(group, "p", "q", "key")


def _pairs(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs to compare: within one block, or between two."""
    if own[0] == own.min() == own.max():
        return np.triu_indices(len(own), 1)
    one, two = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
    return np.repeat(one, len(two)), np.tile(two, len(one))


def _survivors(threshold: float, tolerance: float, step: int = 8):
    least = least_matches(threshold, tolerance, ROWS * BANDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges: list[tuple[bytes, bytes]] = []
        for group in sorted_groups(batches, ["band", "p", "q"]):
            if group.num_rows > 1:
                keys = group["key"].to_pylist()
                values = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(len(keys), -1)
                a, b = _pairs(group["own"].to_numpy())
                same = np.zeros(len(a), dtype=np.int64)
                for k in range(0, values.shape[1], step):
                    same += (values[a, k : k + step] == values[b, k : k + step]).sum(axis=1)
                    stay = same >= least[min(k + step, values.shape[1])]
                    a, b, same = a[stay], b[stay], same[stay]
                forest = Forest(len(keys))
                edges += [(keys[i], keys[j]) for i, j in zip(a.tolist(), b.tolist()) if forest.join(i, j)]
            if len(edges) > 10_000:
                yield pa.record_batch([pa.array(x, pa.binary()) for x in zip(*edges)], ["a", "b"])
                edges = []
        if edges:
            yield pa.record_batch([pa.array(x, pa.binary()) for x in zip(*edges)], ["a", "b"])

    return run


def _shingle_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data, bounds in blocks(batch["text"]):
                values, counts = shingles(*word_hashes(data, bounds), width)
                found += [np.unique(x).tobytes() for x in np.split(values, np.cumsum(counts)[:-1])]
            yield pa.record_batch([batch["component"], batch["size"], batch["key"], batch["copies"], pa.array(found, pa.binary())], ["component", "size", "key", "copies", "shingles"])

    return run


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = max(256, (1 << 22) // len(sets))
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [begin, begin + width])
        part = np.zeros((len(sets), min(width, int(column[hi - 1]) + 1 - begin) if hi > lo else 0), dtype=np.float32)
        part[owner[lo:hi], column[lo:hi] - begin] = 1
        out += part @ part.T
    return out


def _links(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["component", "p", "q"]):
            keys = group["key"].to_pylist()
            once = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
            if len(once) < 2:
                continue
            group, keys = group.take(once), [keys[i] for i in once]
            sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
            own, copies, sizes = group["own"].to_numpy(), group["copies"].to_numpy(), np.array([len(x) for x in sets])
            common = common_counts(sets)
            near = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
            np.fill_diagonal(near, False)
            if own.min() != own.max():
                near &= own[:, None] != own[None, :]
            forest = Forest(len(keys))
            a, b = np.nonzero(np.triu(near))
            spanning = [(i, j) for i, j in zip(a.tolist(), b.tolist()) if forest.join(i, j)]
            linked = np.flatnonzero(near.any(axis=1))
            yield pa.record_batch(
                [
                    pa.array([keys[i] for i in linked] + [keys[i] for i, _ in spanning], pa.binary()),
                    pa.array([None] * len(linked) + [keys[j] for _, j in spanning], pa.binary()),
                    pa.array([*(near @ copies)[linked].tolist(), *[0] * len(spanning)], pa.int64()),
                ],
                ["key", "peer", "links"],
            )

    return run


def _text_key(text: str) -> Column:
    return F.unhex(F.md5(whole_text(text).cast("binary")))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = 0.8, width: int = 5, tolerance: float = TOLERANCE) -> DataFrame:
    """One row for each distinct text: which documents are like it.

    Columns: ``key`` (a digest of the text), ``copies`` (documents with this very
    text), ``first_id`` (the smallest of their ids), ``class_id`` (the smallest
    id of all texts connected by links), ``class_key`` and ``links`` (other
    documents whose shingle sets have a Jaccard similarity of ``threshold`` or
    more, copies included).  Null text counts as empty; empty texts are copies of
    each other and like nothing else.  A text of fewer than ``width`` words has
    one shingle.  Null ids are passed over as ``class_id`` unless a class has no
    other.
    """
    rows = docs.select(F.col(id_col).alias("id"), _text_key(text).alias("key"), whole_text(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    sketched = rows.mapInArrow(_signatures(width), f"id {id_type}, key binary, signature binary")
    texts = save(sketched.groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"), F.max("signature").alias("signature")), "signatures")

    banded = texts.where("signature IS NOT NULL").select("key", "signature").mapInArrow(_bands, "band long, key binary")
    size = F.count("*").alias("size")
    members = [F.bit_xor(F.xxhash64("key", F.lit(seed))).alias(f"members_{seed}") for seed in (1, 2)]
    groups = banded.groupBy("band").agg(size, *members).where("size > 1")
    groups = groups.groupBy("size", "members_1", "members_2").agg(F.min("band").alias("band")).select("band", "size")
    grouped = banded.join(groups, "band").join(texts.select("key", "signature"), "key")
    candidates = _in_blocks(grouped, "band", F.col("size")).select("band", "p", "q", "own", "key", "signature")
    likely = connected_components(candidates.mapInArrow(_survivors(threshold, tolerance), "a binary, b binary"))

    sizes = likely.groupBy("component").agg(size)
    wanted = likely.join(sizes, "component").join(texts.select("key", "copies", "first_id"), F.col("node") == F.col("key")).drop("key")
    sets = rows.join(wanted, (F.col("key") == F.col("node")) & F.col("id").eqNullSafe(F.col("first_id")))
    sets = sets.select("component", "size", "key", "copies", "text").mapInArrow(_shingle_sets(width), "component binary, size long, key binary, copies long, shingles binary")
    verified = _in_blocks(sets, "component", F.col("size")).select("component", "p", "q", "own", "key", "copies", "shingles")
    links = save(verified.mapInArrow(_links(threshold), "key binary, peer binary, links long"), "links")

    classes = connected_components(links.where("peer IS NOT NULL").select(F.col("key").alias("a"), F.col("peer").alias("b")))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    named = classes.join(texts, F.col("node") == F.col("key")).groupBy("component").agg(F.min("first_id").alias("class_id"), F.min_by("key", F.struct(F.col("first_id").isNull(), "first_id", "key")).alias("class_key"))
    linked = classes.join(named, "component").join(counts, F.col("node") == F.col("key")).select("node", "class_id", "class_key", "links")
    own = texts.join(linked, F.col("key") == F.col("node"), "left")
    alone = F.col("node").isNull()
    return own.select(
        "key",
        "copies",
        "first_id",
        F.when(alone, F.col("first_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_key", "key").alias("class_key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )


def near_duplicate_join(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row for each document: its id, ``class_id`` and number of ``links``; see :func:`near_duplicate_classes`."""
    classes = near_duplicate_classes(docs, id_col, text, **options).select(F.col("key").alias("text_key"), "class_id", "links")
    own = docs.select(F.col(id_col), _text_key(text).alias("own_key"))
    return own.join(classes, F.col("own_key") == F.col("text_key")).select(id_col, "class_id", "links")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, all columns, less all but one document of each class."""
    classes = save(near_duplicate_classes(docs, id_col, text, **options).where("key = class_key"), "classes")
    rows = docs.select(F.struct("*").alias("row"), _text_key(text).alias("own_key"), F.col(id_col).alias("own_id"))
    kept = rows.join(classes, (F.col("own_key") == F.col("key")) & F.col("own_id").eqNullSafe(F.col("first_id")))
    repeated = kept.where("copies > 1").dropDuplicates(["own_key"])
    return kept.where("copies = 1").unionByName(repeated).select("row.*")
