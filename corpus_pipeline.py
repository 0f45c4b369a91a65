"""Turn raw documents into packed training sequences.

Every stage takes the documents that the one before it kept, as a table that was
written and read again. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingforge.llm import exact_dedup, language, packing, simhash, toxicity
from listingforge.llm.tables import read, stored

#: Chance from which a document counts as toxic.
TOXIC = 0.5
#: Probability that a language needs to count as recognised.
RECOGNISED = 0.5


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, judged by what the
    labelled ones among them show. Documents without words stay."""
    model = toxicity.fit(docs, read(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(docs, model) < TOXIC)


def keep_recognised_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that no language of the corpus
    explains better than all others together."""
    found = language.predicted(docs, language.fit(docs))
    return docs.where((found["lang_pred"] != language.UNDETERMINED) & (found["score"] >= RECOGNISED))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents with the same text."""
    return exact_dedup.without_copies(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose SimHash fingerprints are linked."""
    return simhash.without_near_duplicates(docs, width=3, radius=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return packing.packed_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_recognised_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder; returns the packing."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
