"""From raw documents to token ids: filter, deduplicate, mask, mix and encode.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept, and the folder with the tables, and returns
documents with the same columns; the last one returns token ids. Every stage's
result is written as a table before the next one reads it, so a lost executor
costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm import line_quality, mixing, near_copies, personal_data, pieces
from tendero.llm.frames import discard_stored, made, read, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines look bad to a model fitted on the labelled ones."""
    return line_quality.good_documents(docs, read(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-copies."""
    return near_copies.without_near_copies(docs, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    masked = personal_data.mask(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take whole documents, some twice, until every source has its share of words."""
    return mixing.mixed_corpus(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its id and source."""
    return pieces.encode(docs).select(
        "document.doc_id", "document.source", F.size("token_ids").alias("n_tokens"), "token_ids", "restores"
    )


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_of_each),
    ("personal_data", mask_personal_data),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; only the table with the last result is left behind."""
    docs = read(spark, sf_dir, "documents")
    before = len(made)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
        discard_stored(spark, before)
    return docs
