"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it left, and
the folder of the input tables.  ``run`` writes every stage's result to the
shared work folder and reads it back, so a lost executor costs one stage at
most.  Stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline.llm.common import save
from leaseline.llm.jobs import LANGUAGE_SHARES, TOXIC, default_tokenizer, read
from leaseline.llm.line_dedup import drop_boilerplate
from leaseline.llm.mixing import apply_mix, fit_domains, fit_mix
from leaseline.llm.near_duplicates import drop_near_duplicates
from leaseline.llm.packing import pack_documents
from leaseline.llm.toxicity import learn_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity limit."""
    model = learn_toxicity(docs, read(spark, folder, "labels"))
    return docs.where(toxicity_score(model, F.col("text")) < TOXIC)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that much of their site repeats."""
    cleaned = drop_boilerplate(docs).drop("lines_dropped")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, and documents of scarce languages more often."""
    model = fit_domains(docs, domain="lang", targets=LANGUAGE_SHARES)
    mix = fit_mix(docs, model, LANGUAGE_SHARES, keep_all=True, tokenizer=default_tokenizer())
    return apply_mix(docs, mix)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop boilerplate lines", drop_boilerplate_lines),
    ("keep one of near copies", keep_one_of_near_copies),
    ("mix languages", mix_languages),
    ("pack into sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
