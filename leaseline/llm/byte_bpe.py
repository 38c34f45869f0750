"""Byte-level BPE encoding in linear time, and decoding.

A sequence of tokens is what merging by rank makes of a piece of text exactly
if every two neighbours in it, merged on their own, stay the two that they are.
So no merging is needed: from each position the longest token is tried first,
then shorter ones, until one fits its left neighbour; if none does, the search
steps back.  There is one right way to each position, so a position given up
once is never tried again.  Bytes are written as Latin-1 characters, which lets
a string automaton find tokens that break characters apart.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseline.llm.common import whole_text

#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Short pieces of text whose ids a process remembers.
KNOWN = 200_000


class ByteBpe:
    """Encodes and decodes by the ranks of byte strings, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.split = regex.compile(split)
        self.tokens = ahocorasick.Automaton()
        for token in self.ranks:
            self.tokens.add_word(token, token)
        self.tokens.make_automaton()
        self.steps = lru_cache(1 << 16)(self._steps)
        self.shorter = lru_cache(1 << 16)(self._shorter)
        self.fit = lru_cache(1 << 18)(self._fit)
        self.known: dict[str, bytes] = {}

    def _steps(self, token: str) -> list[tuple[float, str, str]]:
        """How merging makes a token: the next merge's rank, the first part and the last part, at each step.

        Of all pairs the one of the lowest rank is merged, the leftmost first.
        Empty if the merges end before the token is whole.
        """
        parts, steps = list(token), []
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == math.inf:
                return []
            steps.append((rank, parts[0], parts[-1]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*steps, (math.inf, token, token)]

    def _fit(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart when their text is merged; without a left one, whether merging ever makes the right one."""
        right_steps = self.steps(right)
        if not left or not right_steps:
            return bool(right_steps)
        left_steps, i, j = self.steps(left), 0, 0
        while True:
            (before, _, last), (after, first, _) = left_steps[i], right_steps[j]
            across = self.ranks.get(last + first, math.inf)
            if across < before and across <= after:
                return False
            if before == after == math.inf:
                return True
            if before <= after:
                i += 1
            else:
                j += 1

    def _shorter(self, token: str) -> str:
        """The longest token that a longer one starts with, or nothing."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), "")

    def _piece(self, piece: str) -> bytes:
        text = piece.encode().decode("latin-1")
        if text in self.ids:
            return self.ids[text]
        longest = [""] * (len(text) + 1)  # the longest token from each position; every byte is one
        for end, token in self.tokens.iter(text):
            longest[end + 1 - len(token)] = token
        fit = self.fit
        found: list[str] = []
        given_up: set[int] = set()
        at, left, token = 0, "", longest[0]
        while at < len(text):
            while token and (at + len(token) in given_up or not fit(left, token)):
                token = self.shorter(token)
            if token:
                found.append(token)
                at += len(token)
                left, token = token, longest[at]
            else:
                given_up.add(at)
                at -= len(left)
                token = self.shorter(found.pop())
                left = found[-1] if found else ""
        return b"".join([self.ids[token] for token in found])

    def encode(self, text: str) -> np.ndarray:
        ids = []
        for piece in self.split.findall(text):
            own = self.known.get(piece)
            if own is None:
                own = self._piece(piece)
                if len(self.known) >= KNOWN:
                    self.known.clear()
                if len(piece) < 64:
                    self.known[piece] = own
            ids.append(own)
        return np.frombuffer(b"".join(ids), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def from_rank_file(content: bytes) -> ByteBpe:
    """The encoding of a rank file's content: a line for each token, its bytes in base64 and its rank."""
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())})


def _digests(ranks: Broadcast[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = from_rank_file(ranks.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encoding.encode(text.as_py())
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoding.decode(ids)).hexdigest()))
            n, encoded, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([batch["id"], pa.array(n, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def _ids(ranks: Broadcast[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = from_rank_file(ranks.value)
        for batch in batches:
            ids = [encoding.encode(text.as_py()) for text in batch["text"]]
            yield pa.record_batch([batch["id"], pa.array(ids, pa.list_(pa.int64()))], ["id", "ids"])

    return run


def _texts(ranks: Broadcast[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = from_rank_file(ranks.value)
        for batch in batches:
            texts = [encoding.decode(np.array(ids.as_py() or [])).decode(errors="replace") for ids in batch["ids"]]
            yield pa.record_batch([batch["id"], pa.array(texts, pa.string())], ["id", "text"])

    return run


def _run(rows: DataFrame, step, rank_file: str, columns: str, id_col: str) -> DataFrame:
    with open(rank_file, "rb") as file:
        ranks = rows.sparkSession.sparkContext.broadcast(file.read())
    return rows.mapInArrow(step(ranks), f"id {rows.schema['id'].dataType.simpleString()}, {columns}").withColumnRenamed("id", id_col)


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The id of each row and its text's token ids, in ``ids``.

    ``rank_file`` is read by the process that calls.  Null text counts as
    empty and has no ids; repeated rows and null ids are encoded like others.
    Characters that Unicode gained lately may be split otherwise than by
    libraries that don't know them yet.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text).alias("text"))
    return _run(rows, _ids, rank_file, "ids array<long>", id_col)


def decode_documents(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The texts of token ids; null ids give an empty text, and bytes that are no character a replacement mark."""
    return _run(encoded.select(F.col(id_col).alias("id"), F.col(ids).alias("ids")), _texts, rank_file, "text string", id_col)


def round_trips(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Digests to check an encoding by, without keeping the ids.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    32-bit integers) and ``decoded_sha256`` (of the bytes decoded from them).
    Rows count as in :func:`encode_documents`.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text).alias("text"))
    return _run(rows, _digests, rank_file, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_col)
