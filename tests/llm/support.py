"""Shared test data builders and reference implementations for the training-data operators."""

import random
import re
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from playledger.definitions import load_definition

# All texts here are synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Ünï çödé 😀\u00a0漢字\u2028x \x00 y",
    "a  b\n\nc\r\n a b ",
    "x" * 70_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_documents_df(spark, texts, ids=None):
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_extra_columns(df, *col_names):
    """Add the given columns to test for name collisions, plus one column whose name requires quoting."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*col_names, "odd.name `x`")}
    )


def words_in_repeated_windows(texts, window):
    """For each text, return the word positions covered by a window that occurs more than once across all texts."""
    tokenized = [split_words(text) for text in texts]
    windows = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in windows for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in windows
    ]


def get_reference_rows(data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return sorted(connection.sql(load_definition(name)).fetchall())


def held_out_recall_by_label(spark, predictions_df, data_dir, label_col, among="true"):
    """Return the recall for labels 0 and 1 on the held-out documents."""
    labelled_df = predictions_df.filter("held_out").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    recalls = dict(
        labelled_df.filter(among)
        .groupBy(label_col)
        .agg(F.expr(f"avg(int(predicted = {label_col}))"))
        .collect()
    )
    return recalls[0], recalls[1]
