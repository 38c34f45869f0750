"""Exact de-duplication by a tree merge of sorted digest runs.

Every task sorts the digests of its documents into a run, in which equal texts
are already one entry.  Runs then meet in rounds: run r goes where run
r - r % 8 is, the eight are merged into one, and so on until one run is left.
Each entry keeps the document that stays and the number of documents behind it.
Digests are dealt into shards first, each with a tree of its own, so that the
last run of a tree stays small however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseline.llm.common import save, sorted_groups, whole_text

FAN_IN = 8
SHARD = 50_000
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: One document of a run: the digest, the normalised text's length, and of the document that stays: characters, id, row; then how many are equal.
ENTRY = np.dtype([("digest", "S32"), ("size", "i8"), ("chars", "i8"), ("id", "i8"), ("row", "i8"), ("copies", "i8")])
RUN = "shard long, run long, entries binary"


def merge_runs(entries: np.ndarray) -> np.ndarray:
    """One sorted run of several that stand one after another; equal digests become one entry.

    The longest original text stays, then the smallest id, then the first row.
    Raises an error if texts of different length share a digest.
    """
    if not len(entries):
        return entries
    entries = entries[np.lexsort((entries["row"], entries["id"], -entries["chars"]))]
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    starts = np.flatnonzero(np.append(True, entries["digest"][1:] != entries["digest"][:-1]))
    if (np.maximum.reduceat(entries["size"], starts) != np.minimum.reduceat(entries["size"], starts)).any():
        raise ValueError("different texts have the same digest")
    out = entries[starts]
    out["copies"] = np.add.reduceat(entries["copies"], starts)
    return out


def _first_runs(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, ENTRY)
        for batch in batches:
            new = np.ones(batch.num_rows, ENTRY)
            new["digest"] = np.frombuffer(b"".join(batch["digest"].to_pylist()), "S32")
            for name in ("size", "chars", "id", "row"):
                new[name] = batch[name].to_numpy()
            held = merge_runs(np.concatenate([held, new]))
        if len(held):
            shard = np.frombuffer(held["digest"].astype("S8").tobytes().ljust(8 * len(held), b"\0"), "<u8") % np.uint64(shards)
            own = np.unique(shard)
            yield pa.record_batch([pa.array(own.astype(np.int64)), pa.array([TaskContext.get().partitionId()] * len(own), pa.int64()), pa.array([held[shard == k].tobytes() for k in own], pa.binary())], ["shard", "run", "entries"])

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["shard", "run"]):
        merged = merge_runs(np.concatenate([np.frombuffer(x, ENTRY) for x in group["entries"].to_pylist()]))
        yield pa.record_batch([group["shard"][:1].combine_chunks(), group["run"][:1].combine_chunks(), pa.array([merged.tobytes()], pa.binary())], ["shard", "run", "entries"])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch["entries"]:
            found = np.frombuffer(run.as_py(), ENTRY)
            found = found[found["copies"] > 1]
            data = found["digest"].astype("S32").tobytes()
            digests = pa.Array.from_buffers(pa.binary(32), len(found), [None, pa.py_buffer(data)]).cast(pa.binary())
            yield pa.record_batch([digests, *(pa.array(found[x].copy()) for x in ("id", "row", "copies"))], ["same", "keep_id", "keep_row", "copies"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: which equal text stays.

    Texts are equal when they are identical without white space (blank, tab,
    line feed, vertical tab, form feed, return).  Of equal texts the one with
    the most characters stays, then the smallest id, then any one row.  Null
    text counts as empty; null ids come last.  Ids are integers.  Columns: the
    id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text).alias("text"))
    plain = own.select("id", F.char_length("text").cast("long").alias("chars"), F.translate("text", WHITE_SPACE, "").alias("text"))
    digests = save(plain.select("id", "chars", F.char_length("text").cast("long").alias("size"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), F.monotonically_increasing_id().alias("row")), "digests")

    total = digests.count()
    shards = total // SHARD + 1
    last = F.coalesce("id", F.lit((1 << 63) - 1)).alias("id")
    runs = save(digests.select("digest", "size", "chars", last, "row").mapInArrow(_first_runs(shards), RUN), "runs")
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        node = F.floor(F.col("run") / FAN_IN).alias("run")
        left = -(-left // FAN_IN)
        runs = runs.select("shard", node, "entries").repartition("shard", "run").sortWithinPartitions("shard", "run").mapInArrow(_merge, RUN)
    groups = save(runs.mapInArrow(_entries, "same binary, keep_id long, keep_row long, copies long"), "groups")

    # At most 1,000 texts can each have a thousandth of all rows, so these few may be broadcast.
    often = F.col("copies") >= total / 1000
    large, small = F.broadcast(groups.where(often)), groups.where(~often)
    same = F.col("digest") == F.col("same")
    rows = digests.join(large, same).unionByName(digests.join(large, same, "left_anti").join(small, same, "left"), allowMissingColumns=True)
    alone = F.col("same").isNull()
    keep_id = F.when(alone, F.col("id")).when(F.col("keep_id") < (1 << 63) - 1, F.col("keep_id"))
    return rows.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
