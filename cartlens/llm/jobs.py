"""Jobs that apply the text operators to the tables of a data folder.

Each takes (spark, data_dir) and reads ``documents``, ``labels`` or
``embeddings`` there as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartlens.llm import (exact_dedup, filter_audit, language_id, language_model, mixing, near_dedup, pieces, quality, toxicity,
                          vector_codes, vector_dedup)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encode_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding restores its text.

    The model file defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(_table(spark, data_dir, "documents"), model_path)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.predict_languages(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic passages of every document."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, which is the one with the largest id."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"), keep="largest")


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    return vector_dedup.vector_duplicates(_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that a training run of the corpus's size reads, block by block, with sources evened out."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order of application."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every embedding, with the error it makes."""
    return vector_codes.compress_vectors(_table(spark, data_dir, "embeddings"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document under a language model learned from four fifths of them."""
    return language_model.score_texts(_table(spark, data_dir, "documents"))
