"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline.session import new_work_dir


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, cutting its lineage."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(name: str) -> Column:
    """The text column, null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def in_sample(value: Column, share: float) -> Column:
    """Whether a row belongs to a sample of about ``share`` of all rows, by a hash of ``value``; any share above 1e-19 works."""
    return F.lit(True) if share >= 1 else F.xxhash64(value) < int(share * 2**64) - 2**63


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of a partition that is sorted by ``keys``, one table each, in order."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        starts = np.zeros(table.num_rows, dtype=bool)
        for key in keys:
            column = table[key].combine_chunks()
            starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            starts[0] |= not held or held[-1][key][-1] != column[0]
        cuts = [0, *np.flatnonzero(starts), table.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if held and starts[begin]:
                yield pa.concat_tables(held)
                held = []
            if end > begin:
                held.append(table.slice(begin, end - begin))
    if held:
        yield pa.concat_tables(held)


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) of an undirected graph.

    ``edges`` has the columns ``a`` and ``b`` of one ordered type.  Alternates
    large-star and small-star rewiring until no edge changes; each round halves
    path lengths, and only edges are shuffled, never a component as a whole.
    """
    now = save(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = save(small.select("e.*").where("a != b").distinct(), "edges")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.withColumn("component", F.col("node")))


class Forest:
    """Union-find over the positions 0 to n-1."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        """Whether the two were apart until now."""
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j
