"""Queries that run the training-data operators on full tables with production settings.

Each query reads ``<data_dir>/<table>.parquet``. The operators return texts and spans, which the queries
summarize in columns that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import (
    chats,
    extraction,
    mixing,
    pieces,
    quality,
    repetition,
    search,
    simhash,
    substrings,
    toxicity,
)
from playledger.llm.piece_model import PieceModel
from playledger.llm.words import normalize_whitespace
from playledger.sources.filesystem import escape_glob

SOURCE_WEIGHTS = (1, 2, 3)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
GOOD_FROM, TOXIC_FROM = 0.7, 0.5
# Each pair is (number of folds, held-out fold index).
QUALITY_FOLD, TOXICITY_FOLD = (4, 2), (5, 0)
QUERY_EVERY, VECTOR_SCALE, NEAREST = 50, 256, 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table: ``documents``, ``labels``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the production SentencePiece model. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def train_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.FactorizationMachine:
    """Train a toxicity model on the labelled documents, excluding the held-out fold."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(*TOXICITY_FOLD)
    )
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    mixed_df = mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    encoded_df = pieces.encode(
        read_table(spark, data_dir, "documents"), load_piece_model()
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    metrics_df = repetition.apply_repetition_rules(
        read_table(spark, data_dir, "documents")
    )
    return metrics_df.select(
        "doc_id",
        *repetition.METRIC_COLUMNS[:5],
        "base_failed",
        "kept",
        *repetition.METRIC_COLUMNS[5:],
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using token weights learned from pages that mark up their main content."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extraction.extract_main_text(
        pages, extraction.fit_token_weights(pages)
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return per-document word counts and a hash of the remaining text."""
    deduped_df = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(normalize_whitespace(F.col("kept_text")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a k-NN model fitted on labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(*QUALITY_FOLD)
    model = quality.fit_neighbours(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(quality.score_quality(docs, model), held_out, GOOD_FROM)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping any that are a prefix of a longer one."""
    return chats.format_chats(read_table(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantized inner product, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", search.quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return search.top_k_search(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEAREST
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored_df, _is_held_out(*TOXICITY_FOLD), TOXIC_FROM)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
