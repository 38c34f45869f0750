"""The hash-tree manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from leaseline.llm.manifest import build_manifest, proof_digest, root_from, verify_received

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, digest string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_and_siblings(nodes: list[str], arity: int) -> tuple[str, list[list[str]]]:
    siblings: list[list[str]] = [[] for _ in nodes]
    above = list(range(len(nodes)))
    while len(nodes) > 1:
        for own, at in zip(siblings, above):
            first = at - at % arity
            own += [node for i, node in enumerate(nodes[first : first + arity], first) if i != at]
        above = [at // arity for at in above]
        nodes = [digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], siblings


def rows():
    """Languages of one to 21 documents, null among them, with a repeated row and null values."""
    out, n = [], 0
    for lang, count in ((None, 3), ("", 1), ("de", 21), ("é", 2), ("z", 8)):
        for _ in range(count):
            out.append((n, None if n % 5 == 0 else "a", lang, n, None if n % 7 == 0 else f"text é {n}", "x", "y"))
            n += 1
    return [*out, out[10]]


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_matches_a_plain_tree(spark, arity):
    table = rows()
    groups = sorted({r[2] for r in table}, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: sorted((r[0], leaf(*r[:5])) for r in table if r[2] == g) for g in groups}
    trees = {g: root_and_siblings([node for _, node in leaves[g]], arity) for g in groups}
    root, upper = root_and_siblings([trees[g][0] for g in groups], arity)
    expected = sorted(
        (doc, node, trees[g][0], root, digest(*own, *above))
        for g, above in zip(groups, upper)
        for (doc, node), own in zip(leaves[g], trees[g][1])
    )
    records = spark.createDataFrame([(*r, leaf(*r[:5])) for r in table], SCHEMA + ", leaf string").repartition(5)
    built = build_manifest(records, order=["doc_id"], arity=arity)
    got = built.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), root_from(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected and {r[5] for r in got} == {root}


def test_changed_values_fail_the_check(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).withColumn("sent", F.when(F.col("doc_id") == 12, "altered").otherwise(F.col("text")))
    out = verify_received(docs, {"text": "sent"}).collect()
    assert len(out) == 36 and [r.doc_id for r in out if not r.verified] == [12]
    assert verify_received(docs.limit(0), {}).count() == 0
    one = verify_received(docs.where("doc_id = 12"), {}).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == digest()
