"""Tests for the corpus pipeline, using synthetic documents with one injected test case per stage."""

import pytest

import corpus_pipeline
from playledger.llm import pieces, queries
from playledger.session import materialize
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_extra_columns

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = {
    doc_id: generate_text(doc_id, 60).replace(" ", "\n", 1) for doc_id in range(80)
}
TOXIC = {
    doc_id: f"{generate_text(doc_id, 60)} you grumpy troll"
    for doc_id in range(100, 120)
}
LONG = generate_text("long", 3000)
PASSAGE = generate_text("passage", 55)
INJECTED_DOCS = {
    200: LONG,
    201: LONG,
    202: f"{LONG} extra",
    203: f"{generate_text(203, 99)} {PASSAGE}",
    204: f"{PASSAGE} {generate_text(204, 99)}",
}


def table(spark, docs):
    return spark.createDataFrame(
        [(doc_id, text, None, None, len(text or "")) for doc_id, text in docs], COLUMNS
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    table(spark, (CLEAN | TOXIC | INJECTED_DOCS).items()).write.parquet(
        f"{base_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{base_dir}/labels.parquet"
    )
    return str(base_dir)


def test_removes_toxic_and_duplicate_content_and_preserves_clean_documents(
    spark, corpus_dir
):
    rows = pieces.decode(
        corpus_pipeline.run(spark, corpus_dir), queries.load_piece_model()
    ).collect()
    expected = CLEAN | {
        200: LONG,
        203: f"{generate_text(203, 99)} ",
        204: generate_text(204, 99),
    }
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(expected.items())
    assert all(row.n_chars == len(row.text) and row.round_trip for row in rows)


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), (16, 6, 14, 16, 16))),
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, stage, n_rows
):
    edge_case_df = table(spark, [*enumerate(EDGE_CASE_TEXTS), (None, LONG)] * 2)
    result_df = materialize(
        stage(
            spark,
            with_extra_columns(
                edge_case_df, "score", "fingerprint", "kept_text", "copies"
            ),
            corpus_dir,
        )
    )
    assert result_df.count() == n_rows
    assert (
        stage is corpus_pipeline.encode_pieces
        or result_df.dtypes == edge_case_df.dtypes
    )
    assert stage(spark, table(spark, []), corpus_dir).collect() == []
