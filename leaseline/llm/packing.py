"""Packing of tokenised documents into sequences of one length.

Texts are turned into token ids on the executors; longer ones are cut.  Only
the pieces' lengths are then dealt into groups of like size, and each task
packs its group: best fit first, then local search over the bins that are not
full.  A document of an emptying bin moves to another, or one or two documents
are exchanged for one, whenever that raises the sum of squared fills, which
empties the least filled bins.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseline.llm.byte_bpe import SPLIT, ByteBpe
from leaseline.llm.common import save, sorted_groups, whole_text

#: Pieces of one packing task.
GROUP = 20_000


class ByteEncoding:
    """A fast encoder with the ids of a byte-level BPE tokenizer.  Special tokens in a text get their own ids."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        import tiktoken

        self.ranks, self.special = ranks, special
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its regular expressions run out of stack on a million blanks in a row
            return self._encode_any(text)

    def _encode_any(self, text: str) -> np.ndarray:
        plain = ByteBpe(self.ranks)
        parts = re.split(f"({'|'.join(map(re.escape, self.special))})", text) if self.special else [text]
        return np.concatenate([[self.special[p]] if p in self.special else plain.encode(p) for p in parts])


@lru_cache(maxsize=1)
def byte_encoding(spec: str) -> ByteEncoding:
    """The encoding of a tokenizer's JSON text.

    Such vocabularies number tokens by merge rank and write each byte as one
    visible character: itself if it has a visible form, else one from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    model = json.loads(spec)
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if i not in special.values()}
    return ByteEncoding(ranks, special)


def _pieces(spec: Broadcast[str], end: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(spec.value)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for i, text in enumerate(batch["text"]):
                ids = np.append(encoding.encode(text.as_py()), end).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, stop - capacity)
                    rows.append((i, piece, start, stop - start, zlib.crc32(ids[start:stop])))
            if rows:
                i, *others = (np.array(x, dtype=np.int64) for x in zip(*rows))
                yield pa.record_batch([batch["id"].take(pa.array(i)), *map(pa.array, others)], ["id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: the fullest that has room, longest items first."""
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, bins = 0, 0
    out = np.zeros(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = rooms[room].pop()
            if not rooms[room]:
                open_rooms &= ~(1 << room)
        else:
            room, target, bins = capacity, bins, bins + 1
        out[i] = target
        if room > size:
            rooms[room - size].append(target)
            open_rooms |= 1 << (room - size)
    return out


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search that raises the sum of squared fills until no bin empties any more.

    Takes the least filled bin and moves its items to fuller bins, or exchanges
    one or two of them for one shorter item there.  A bin that allows no such
    step is left as it is.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths, minlength=int(bins.max()) + 1).astype(np.int64)
    loose = np.flatnonzero(fill[bins] < capacity)  # items that can take part
    stuck = fill >= capacity
    while not stuck.all():
        source = int(np.where(stuck, capacity + 1, fill).argmin())
        own = loose[bins[loose] == source]
        others = loose[(bins[loose] != source) & (fill[bins[loose]] >= fill[source])]
        if not len(own) or not len(others):
            stuck[source] = True
            continue
        room, size = capacity - fill[bins[others]], lengths[others]
        one = [(int(lengths[i]), (i,)) for i in own]
        two = [(int(lengths[i] + lengths[j]), (i, j)) for k, i in enumerate(own[:30]) for j in own[k + 1 : 30]]
        best, step = 0, None
        for total, items in one + two:
            if len(items) == 1 and room.max() >= total:
                best, step = total, (items, None, int(bins[others[room.argmax()]]))
                break
            gain = np.where((size < total) & (size + room >= total), total - size, 0)
            k = int(gain.argmax())
            if gain[k] > best:
                best, step = int(gain[k]), (items, int(others[k]), int(bins[others[k]]))
        if step is None:
            stuck[source] = True
            continue
        items, back, target = step
        bins[list(items)] = target
        if back is not None:
            bins[back] = source
        fill[source] -= best
        fill[target] += best
        if not fill[source]:
            stuck[source] = True
    return bins


def _pack(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["pack"]):
            lengths = group["length"].to_numpy()
            bins = improve(lengths, best_fit(lengths, capacity), capacity)
            order = np.argsort(bins, kind="stable")
            before = np.cumsum(lengths[order]) - lengths[order]
            starts = np.append(True, np.diff(bins[order]) != 0)
            offset = before - before[starts][np.cumsum(starts) - 1]
            group = group.take(pa.array(order))
            group = group.append_column("sequence_id", pa.array((group["pack"].to_numpy() << 32) + bins[order])).append_column("offset", pa.array(offset))
            yield from group.drop_columns(["pack"]).combine_chunks().to_batches()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text: str = "text", capacity: int = 2048, end: int = 0) -> DataFrame:
    """Deal the tokens of ``docs`` into as few sequences of ``capacity`` tokens as it can.

    ``tokenizer`` is a tokenizer's JSON file, read by the driver; its special
    tokens get their own ids where a text holds them.  ``end`` is
    the id that closes each document.  A document longer than ``capacity`` is
    cut into pieces of that length, of which the first may be shorter.  Returns a
    row for each piece: the id, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` in the sequence.  Null text counts as empty and packs as its end
    token; repeated rows and null ids are packed like others.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    kind = f"id {id_type}, piece long, start long, length long, ids_crc32 long"
    pieces = save(rows.mapInArrow(_pieces(spec, end, capacity), kind), "pieces")
    groups = max(1, round(pieces.count() / GROUP))
    dealt = pieces.withColumn("pack", F.floor(F.rand(7) * groups).cast("long")).repartition(groups, "pack").sortWithinPartitions("pack")
    return dealt.mapInArrow(_pack(capacity), f"{kind}, sequence_id long, offset long").withColumnRenamed("id", id_col)
