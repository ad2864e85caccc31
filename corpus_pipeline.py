"""From raw documents to packed training sequences.

Four stages: toxic documents go, documents in no known language go, one document
of each group of near copies stays, and the rest is packed into sequences. Every
stage takes the documents that the one before kept and returns them with all
their columns; the last returns the pieces of the packed sequences. Empty input
gives empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import jobs
from tally.llm.language import UNKNOWN, language_of
from tally.llm.simhash import simhash_components
from tally.llm.toxicity import toxicity_score
from tally.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model does not reject; null and empty texts are clean."""
    model = jobs.toxicity_model(docs, jobs.corpus_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(model)(docs["text"]) < jobs.TOXIC_FROM)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text has a language; null texts and texts without a letter go."""
    return docs.where(language_of(jobs.language_profiles(docs))(docs["text"])["lang_pred"] != UNKNOWN)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Rows that repeat a kept doc_id are copies of it, and one stays. Rows without
    a doc_id are in no group and all stay.
    """
    groups = simhash_components(docs, shingle=3, radius=3)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.unionAll(docs.where(F.col("doc_id").isNull()))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 2,048 tokens."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it."""
    docs = jobs.corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
