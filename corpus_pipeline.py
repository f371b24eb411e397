"""Turns raw documents into packed training sequences, stage by stage.

Documents without a clear language and toxic ones are dropped, then exact and
near copies, and what is left is packed.  Each stage is written as Parquet in
the session's checkpoint folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import exact_dedup, languages, similar_texts, toxicity
from barlake.llm.files import saved, small
from barlake.llm.queries import TOXIC_FROM, packed
from barlake.sources.tables import read_table

#: Documents whose language is less certain than this are dropped.
CLEAR_LANGUAGE = 0.4


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``; texts aren't shuffled unless these are very many."""
    return docs.join(small(saved(dropped.select("doc_id"), "dropped")), "doc_id", "left_anti")


def clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``docs`` are labelled with; without labels, all of them."""
    model = languages.fit_languages(docs)
    if not model.languages:
        return docs
    found = languages.identify_languages(docs, model)
    unclear = (F.col("lang_pred") == languages.UNDETERMINED) | (F.col("score") < CLEAR_LANGUAGE)
    return without(docs, found.filter(unclear))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the ``labels`` table doesn't call toxic; without labels, all."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels)
    return without(docs, toxicity.score_toxicity(docs, model).filter(F.col("score") >= TOXIC_FROM))


def no_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without(docs, exact_dedup.exact_duplicates(docs).filter("not kept"))


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that share four fifths of their five-word shingles."""
    return without(docs, similar_texts.similar_texts(docs, 0.8).filter("not kept"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in 4,096-token sequences."""
    return packed(docs)


STAGES = [
    ("clear_language", clear_language),
    ("not_toxic", not_toxic),
    ("no_exact_copies", no_exact_copies),
    ("no_near_copies", no_near_copies),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
