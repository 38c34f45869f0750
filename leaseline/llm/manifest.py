"""A manifest that proves which records belong to a data set, as a tree of hashes.

Every record is a leaf.  Within each group of records (a language, say) runs of
neighbouring nodes are hashed into a parent, level by level, until one is left;
the groups' last nodes make a tree of their own, whose last node is the root of
the data set.  On each level the nodes are joined with themselves by the
computed places of their siblings, and the first node of every run gives the
parent.  On the way down each node hands its siblings on, so that a record ends
up with the hashes needed to work out the root from it alone.

Digests of 32 bytes are moved, never records; a level has half the rows of the
one below, so all levels together move about twice as many as there are records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseline.llm.common import save

#: What a record's digest covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(fields: Sequence[str | Column]) -> Column:
    """Hash of a record: each value with its length in bytes, or ``-`` for null."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _hash(*digests: Column) -> Column:
    return F.sha2(F.lower(F.hex(F.concat(*digests))).cast("binary"), 256)


def with_places(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in their group and the group's ``size``.

    Rows are sorted in ranges; only each range's row count is summed up per group,
    so a large group is spread over many tasks.  ``group`` must not be null.
    """
    keys = [group, *order]
    ordered = save(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("row", 33)
    parts = ordered.groupBy(group, part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    within = Window.partitionBy(group)
    before = F.coalesce(F.sum("n").over(within.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("n").over(within).alias("size"))
    return ordered.withColumn("part", part).join(parts, [group, "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _levels(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of trees, their nodes with the siblings' digests to the left and right, and the last nodes.

    ``leaves`` has the columns tree, place, size and digest; others stay on the lowest level.
    """
    levels: list[DataFrame] = []
    nodes = leaves
    left_over = leaves.agg(F.max("size")).first()[0] or 0
    slot, none = F.col("place") % arity, F.lit(b"")
    while left_over > 1:
        level = nodes
        for offset in range(1, arity):
            sibling = F.col("place").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("place") - slot + (slot + offset) % arity
            other = nodes.select("tree", F.col("place").alias("sibling"), F.col("digest").alias(f"digest{offset}"))
            level = level.withColumn("sibling", sibling).join(other, ["tree", "sibling"], "left").drop("sibling")
        others = [(slot + o, F.coalesce(f"digest{o}", none)) for o in range(1, arity)]
        level = level.withColumns({
            "left": F.concat(*[F.when(at >= arity, digest).otherwise(none) for at, digest in others]),
            "right": F.concat(*[F.when(at < arity, digest).otherwise(none) for at, digest in others]),
        }).drop(*[f"digest{o}" for o in range(1, arity)])
        level = save(level, "level")
        levels.append(level)
        parent = F.when(F.col("size") > 1, F.unhex(_hash("digest", "right"))).otherwise(F.col("digest"))
        nodes = level.where(slot == 0).select("tree", F.expr(f"place div {arity}").alias("place"), F.expr(f"(size + {arity - 1}) div {arity}").alias("size"), parent.alias("digest"))
        left_over = -(-left_over // arity)
    return levels, nodes


def _hand_down(levels: list[DataFrame], proofs: DataFrame, arity: int) -> DataFrame:
    """The lowest level's rows with ``proof``: the siblings on their way up, then those of ``proofs`` (tree, proof)."""
    above = proofs.withColumn("above", F.lit(0).cast("long"))
    for level in reversed(levels):
        own = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast("array<struct<left:binary,right:binary>>"))
        joined = level.withColumn("above", F.expr(f"place div {arity}")).join(above, ["tree", "above"])
        rows = joined.withColumn("proof", F.concat(own, "proof")).drop("above", "left", "right")
        above = rows.select("tree", F.col("place").alias("above"), "proof")
    return rows


def build_manifest(records: DataFrame, group: str = "lang", order: Sequence[str] = ("doc_id",), arity: int = 2) -> DataFrame:
    """``records`` with ``subroot`` (the last hash of their group), ``root`` and ``proof``.

    ``records`` holds each record's digest (see :func:`record_digest`) in the
    column ``leaf`` beside its group and order; other columns are kept unless
    their names are taken.  Groups are ordered by their UTF-8 bytes, and null is
    a group of its own that comes first.  Records of equal order are placed by
    their digests, so repeated rows are leaves like others.  Every run of ``arity``
    nodes gets a parent, shorter last runs too; a group of one record is its
    own subroot.  An empty table gives an empty manifest.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    placed = with_places(records.withColumn("tree", name), "tree", [*order, "leaf"])
    levels, roots = _levels(placed.withColumn("digest", F.unhex("leaf")), arity)
    tops = with_places(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", ["name"])
    tops = save(tops, "subroots")
    top_levels, top = _levels(tops, arity)
    root = top.select("tree", F.lower(F.hex("digest")).alias("root"))
    nothing = F.array().cast("array<struct<left:binary,right:binary>>")
    above = _hand_down(top_levels, root.select("tree", nothing.alias("proof")), arity) if top_levels else tops.withColumn("proof", nothing)
    subroots = above.join(root, "tree").select(F.col("name").alias("tree"), "proof", F.lower(F.hex("digest")).alias("subroot"), "root")
    subroots = save(subroots, "subroots")
    proofs = subroots.select("tree", "proof")
    rows = _hand_down(levels, proofs, arity) if levels else placed.join(proofs, "tree")
    return rows.join(subroots.drop("proof"), "tree").select(*records.columns, "subroot", "root", "proof")


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a record's digest and the hashes of its proof lead to."""
    return F.aggregate(proof, leaf, lambda now, step: _text_hash(F.lower(F.hex(step["left"])), now, F.lower(F.hex(step["right"]))))


def _text_hash(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def proof_digest(proof: Column) -> Column:
    """One hash of all hashes of a proof, from the record up and from left to right."""
    steps = F.transform(proof, lambda step: F.lower(F.hex(F.concat(step["left"], step["right"]))))
    return _text_hash(F.array_join(steps, ""))


def verify_received(docs: DataFrame, received: dict[str, str], fields: Sequence[str] = FIELDS, group: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Check received values against the manifest of ``docs``.

    ``received`` names, for fields that were sent, the column that holds what
    arrived.  Returns for each row the id, ``leaf``, ``subroot``, ``root`` and
    ``proof_sha256`` of the original data, ``folded_root``, which follows from
    what arrived, and whether the two roots are equal, in ``verified``.  Nulls,
    repeated rows and empty tables count as in :func:`build_manifest`.
    """
    arrived = record_digest([received.get(field, field) for field in fields])
    records = docs.select(F.col(id_col).alias("id"), F.col(group).alias("group"), record_digest(fields).alias("leaf"), arrived.alias("arrived"))
    rows = build_manifest(records, "group", ["id"])
    rows = rows.select(F.col("id").alias(id_col), "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), root_from(F.col("arrived"), F.col("proof")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
