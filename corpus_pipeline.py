"""Corpus pipeline: toxicity filtering, near-duplicate and substring deduplication, source mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and ``labels.parquet``.
All stages except the last return only the document columns. Nulls pass through unless a stage documents
otherwise, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import mixing, pieces, queries, simhash, substrings, toxicity
from playledger.session import materialize_scoped

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, scoring each row independently with a model trained on the labels in ``sf_dir``."""
    scored = toxicity.score_toxicity(
        docs.select(DOCUMENT_COLUMNS), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored.filter(F.col("score") < queries.TOXIC_FROM).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of 35 or more words, dropping documents that lose every word."""
    deduplicated = substrings.remove_repeated_passages(
        docs.select(DOCUMENT_COLUMNS), window=35
    )
    is_unchanged = F.col("n_removed") == 0
    updated_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text")),
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length("kept_text")
        ),
    }
    return (
        deduplicated.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
        .withColumns(updated_columns)
        .select(DOCUMENT_COLUMNS)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each appears 0 to 3 times and keeps its original id."""
    docs = docs.select(DOCUMENT_COLUMNS)
    mixed = mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )
    return mixing.explode_copies(mixed).select(DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, verified by decoding. Null text yields no tokens."""
    return pieces.encode(
        docs.select(DOCUMENT_COLUMNS), queries.load_piece_model()
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output to shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_scoped(spark, partial(stage, spark, docs, sf_dir))
    return docs
