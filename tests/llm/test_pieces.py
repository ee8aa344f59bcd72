"""Tests for encoding and decoding, using the SentencePiece library as the reference."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from playledger.llm import pieces, queries
from playledger.llm.piece_model import PieceModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)

# Protobuf fields that override the model type and whitespace handling when appended to a model file.
AS_UNIGRAM = b"\x12\x02\x18\x01"
TRIMMING_SPACES = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(model_bytes):
    return SentencePieceProcessor(model_proto=model_bytes)


@pytest.fixture(scope="module")
def model():
    return queries.load_piece_model()


def generate_token_concatenations(processor, n_texts, max_pieces):
    """Generate synthetic texts by concatenating random pieces to exercise merges across token boundaries."""
    rng = random.Random(0)
    vocab = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, processor.vocab_size())
    ]
    pools = [
        vocab,
        vocab[:300],
        [piece for piece in vocab if piece.isalpha()],
        [*"  =-aé\r\n\t", "🫠", "\x00"],
    ]
    return [
        "".join(rng.choices(rng.choice(pools), k=rng.randrange(max_pieces)))
        for _ in range(n_texts)
    ]


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, library):
    texts = (
        EDGE_CASE_TEXTS
        + generate_token_concatenations(library, 3000, 60)
        + [" " * n + "a" * n for n in range(150)]
        + [generate_text(0, 1_200_000)]
    )
    encoded_df = pieces.encode(make_documents_df(spark, texts), model)
    columns = pieces.decode(encoded_df, model).toArrow().sort_by("doc_id").to_pydict()
    texts = [text or "" for text in texts]
    assert columns["token_ids"] == library.encode(texts)
    assert columns["n_tokens"] == list(map(len, columns["token_ids"]))
    assert columns["text"] == texts and all(columns["round_trip"])


def test_unigram_segmentation_scores_at_least_as_high_as_sentencepiece(
    spark, model_bytes, library, tmp_path
):
    (path := tmp_path / "unigram.model").write_bytes(model_bytes + AS_UNIGRAM)
    texts = generate_token_concatenations(library, 1500, 40)
    rows = (
        pieces.encode(make_documents_df(spark, texts), PieceModel(str(path)))
        .orderBy("doc_id")
        .collect()
    )
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    for row, ids in zip(rows, expected, strict=True):
        assert row.round_trip and sum(map(library.get_score, row.token_ids)) >= sum(
            map(library.get_score, ids)
        )
    assert [row.token_ids for row in rows] != library.encode(texts)


def test_literal_whitespace_marker_encodes_as_space_and_fails_round_trip(
    spark, model, library
):
    (row,) = pieces.encode(make_documents_df(spark, ["a▁b ▁"]), model).collect()
    assert row.token_ids == library.encode("a▁b ▁") and not row.round_trip


def test_decodes_null_special_and_invalid_token_ids(spark, model, library):
    hello_ids = library.encode("Hello there")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *hello_ids, 2], "Hello there"),
        ([None, -1, 32_000], " ⁇ " * 3),
        ([258], "�"),
    ]
    rows = pieces.decode(
        spark.createDataFrame(cases, "token_ids array<int>, expected string"), model
    ).collect()
    assert [row.text for row in rows] == [row.expected for row in rows]


def test_rejects_model_that_normalizes_text(model_bytes, tmp_path):
    (path := tmp_path / "trimming.model").write_bytes(model_bytes + TRIMMING_SPACES)
    with pytest.raises(ValueError, match="rewrites"):
        PieceModel(str(path))


def test_handles_duplicate_null_rows_column_collisions_and_empty_input(spark, model):
    docs_df = with_extra_columns(
        make_documents_df(spark, [None, None], [None, None]), "token_ids", "n_tokens"
    )
    assert [
        (row.token_ids, row.n_tokens) for row in pieces.encode(docs_df, model).collect()
    ] == [([], 0)] * 2
    assert (
        pieces.decode(
            pieces.encode(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_query_matches_sentencepiece_on_sample_data(spark, data_dir, library):
    result = queries.piece_encoding(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    result = result.toArrow().to_pydict()
    assert result["token_ids"] == library.encode(result["text"]) and all(
        result["round_trip"]
    )
