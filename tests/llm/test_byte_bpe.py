"""Byte-level BPE against merging in order of rank, and round trips of texts."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leaseline.llm import byte_bpe

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def merged(ranks: dict[bytes, int], piece: bytes) -> list[int]:
    """Merge the neighbours of the lowest rank until none can be merged."""
    if piece in ranks:
        return [ranks[piece]]
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while True:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not pairs:
            return [ranks[p] for p in parts]
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@pytest.fixture(scope="module")
def encoding():
    with open(RANK_FILE, "rb") as file:
        return byte_bpe.from_rank_file(file.read())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", min_size=2, max_size=6), max_size=25, unique=True), st.text("abc", min_size=1, max_size=40))
def test_any_ranks_give_the_merged_tokens(words, text):
    # Some of these tokens can't be made by merging, and merges can overlap in every way.
    ranks = {bytes([i]): i for i in range(256)} | {word.encode(): 256 + i for i, word in enumerate(words)}
    own = byte_bpe.ByteBpe(ranks)
    assert own.encode(text).tolist() == merged(ranks, text.encode())


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_texts_match_the_plain_library(encoding, text):
    tiktoken = pytest.importorskip("tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: r for r, t in encoding.bytes.items()}, special_tokens={})
    known = "".join(c for c in text if len(c.encode()) < 4)  # others may be newer than a library's character tables
    assert encoding.encode(known).tolist() == plain.encode_ordinary(known)
    assert encoding.decode(encoding.encode(text)) == text.encode()


def test_long_runs_take_linear_time(encoding):
    for text in (" " * 1_000_000 + "a", "ab" * 200_000, "é" * 200_000):
        assert encoding.decode(encoding.encode(text)) == text.encode()


def test_tables_go_there_and_back(spark):
    texts = ["", None, "The cat's  hat\n\n 12 é漢字", "x" * 5000, "same", "same"]
    docs = spark.createDataFrame([(None if i == 3 else i, t, "other") for i, t in enumerate(texts)], "doc_id int, text string, id string")
    encoded = byte_bpe.encode_documents(docs, RANK_FILE)
    back = byte_bpe.decode_documents(encoded, RANK_FILE)
    assert sorted(back.collect(), key=str) == sorted(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect(), key=str)
    checked = byte_bpe.round_trips(docs, RANK_FILE).join(docs.dropDuplicates(["doc_id"]), "doc_id")
    same = F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    assert checked.where(same).count() == 5 and checked.where("n_tokens = 0").count() == 2
    assert byte_bpe.round_trips(docs.limit(0), RANK_FILE).count() == 0
