"""From raw documents to packed training sequences.

Every stage takes the documents that the one before kept, from a stored table, and all but the last
return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.llm.language import fit_language_model, held_out, in_languages
from loanlens.llm.near_duplicates import without_near_duplicates
from loanlens.llm.packing import pack_documents
from loanlens.llm.quality import of_good_quality
from loanlens.llm.scratch import stored
from loanlens.sources.tables import read_source


# Languages that the corpus is for.
LANGUAGES = ("de", "en", "es", "fr")


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in ``LANGUAGES``, as learned from the labelled documents.

    Null texts and those without a letter go. Without any labelled document, all stay.
    """
    return in_languages(docs, fit_language_model(docs.where(~held_out())), LANGUAGES)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop very short, repetitive and incompressible documents, null and empty ones included."""
    return of_good_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, and one of repeated rows."""
    return without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences; an empty table gives none."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_languages),
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
