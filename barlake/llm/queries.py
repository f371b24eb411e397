"""Reports over landed tables, each ``(spark, tables_root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm import (
    clusters,
    exact_dedup,
    languages,
    mixing,
    packing,
    pieces,
    similar_texts,
    token_counts,
    tokens,
    toxicity,
    vectors,
    warc,
)
from barlake.session import scratch_path
from barlake.sources.tables import read_table

#: End-of-document id of the vocabulary in ``word_bpe_49k.json``.
END_OF_TEXT = 49407
SEQUENCE_TOKENS = 4096
#: Documents with this toxicity score or more count as toxic.
TOXIC_FROM = 0.3


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def warc_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records and read every record back.

    A page whose payload another page with a smaller id has is a revisit.
    """
    return warc.archived_pages(spark, read_table(spark, root, "pages"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all texts equal to its own."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, counted between the separators of flat token files."""
    return token_counts.document_token_counts(read_table(spark, root, "documents"), vocabulary("word_bpe_49k.json"),
                                              END_OF_TEXT)


def compressed_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids to compressed token files and read every document back.

    Documents end with id 2.  ``ids_crc32`` checks the ids as unsigned
    little-endian 32-bit integers.
    """
    docs, path = read_table(spark, root, "documents"), vocabulary("word_bpe_49k.json")
    dictionary = tokens.train_dictionary(docs, path, width=2)
    files = tokens.write_token_files(docs, scratch_path(spark, "tokens"), path, 2, dictionary, width=2)
    return tokens.read_token_files(files, dictionary).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens."""
    return packed(read_table(spark, root, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` tokenised, ended with id 1 and packed into 4,096-token sequences."""
    pieces = packing.token_pieces(docs, vocabulary("word_bpe_49k.json"), 1, SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again.

    ``ids_sha256`` is over the decimal ids joined by commas.
    """
    encoded = pieces.encode_and_decode(read_table(spark, root, "documents"), vocabulary("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding among those of its label, from a cosine of 0.93."""
    return vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"), 0.93)


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Links and class of every document by its five-word shingles, from a similarity of 0.8."""
    return similar_texts.similar_texts(read_table(spark, root, "documents"), 0.8)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document is in ``fold`` of ``folds``, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by a model that a third of them, held out, never taught."""
    docs = read_table(spark, root, "documents")
    held_out = in_fold(3, 1)
    model = languages.fit_languages(docs.filter(~held_out))
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model that a quarter of the labels, held out, never taught."""
    docs = read_table(spark, root, "documents")
    held_out = in_fold(4, 2)
    labels = read_table(spark, root, "labels").filter(~held_out).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document gives to a mix in which sources weigh 1, 2, 3, 1, 2, 3 and so on by name."""
    docs = read_table(spark, root, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))
    return mixing.mix_sources(docs, weights)


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every complete embedding after five rounds with 40 centroids."""
    return clusters.cluster_vectors(read_table(spark, root, "embeddings"))
