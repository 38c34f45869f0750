"""Runnable corpus jobs, each on a folder of tables (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline.llm.byte_bpe import round_trips
from leaseline.llm.exact_dedup import exact_duplicates
from leaseline.llm.line_dedup import drop_boilerplate
from leaseline.llm.mixing import document_rate, domain_posterior, fit_domains, fit_mix
from leaseline.llm.near_duplicates import near_duplicate_join
from leaseline.llm.packing import pack_documents
from leaseline.llm.personal_data import KINDS, find_personal_data, spans_text
from leaseline.llm.suffix_tree import fit_suffix_tree, score_texts, word_counts
from leaseline.llm.toxicity import learn_toxicity, toxicity_score
from leaseline.llm.url_reputation import judge_urls

#: Shares of the mixed corpus by language.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
TOXIC = 0.7
#: Rules that decide on a url before its host's reputation does.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts, dealt by a checksum of its key as text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds == fold


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without their sites' boilerplate lines."""
    return drop_boilerplate(read(spark, folder, "documents")).select("doc_id", "source", "text", "lines_dropped")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal text stays."""
    return exact_duplicates(read(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability; a seventh of the documents is held out from learning."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    known = docs.where(~in_fold("doc_id", 7, 2))
    words = word_counts(known)
    tree = fit_suffix_tree(known, words)
    scored = score_texts(docs, tree, words)
    return scored.select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = in_fold("doc_id", 3, 1)
    model = learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return near_duplicate_join(read(spark, folder, "documents"))


def mixture_rates(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's language probabilities and its rate in a corpus with the wanted language shares."""
    docs = read(spark, folder, "documents")
    model = fit_domains(docs, domain="lang", targets=LANGUAGE_SHARES)
    mix = fit_mix(docs, model, LANGUAGE_SHARES, tokenizer=tokenizer or default_tokenizer())
    named = F.map_from_arrays(F.array(*map(F.lit, model.domains)).cast("array<string>"), domain_posterior(model, F.col("text")))
    return docs.select("doc_id", named.alias("domains"), document_rate(mix, F.col("text")).alias("rate"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by rules and by its host's labelled pages.

    ``labels`` marks pages by the same ids as documents; pages of low quality and toxic ones are bad.
    """
    labels = read(spark, folder, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    pages = read(spark, folder, "pages").select("page_id", "url")
    marked = pages.join(labels, pages["page_id"] == labels["doc_id"], "left").select("page_id", "url", "bad")
    return judge_urls(marked, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_share")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of those of known form."""
    found = find_personal_data(read(spark, folder, "documents"))
    count = [F.size(F.filter("known", lambda s: s["rank"] == k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    digest = F.sha2(spans_text(F.col("known")).cast("binary"), 256)
    return found.select("doc_id", *count, digest.alias("base_sha256"), spans_text(F.concat("known", "learned")).alias("spans"))


def packing(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents' tokens in sequences of 2,048; the tokenizer file defaults to one in ``TOKENIZER_DIR``."""
    return pack_documents(read(spark, folder, "documents"), tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_bpe_round_trips(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from these."""
    return round_trips(read(spark, folder, "documents"), rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
