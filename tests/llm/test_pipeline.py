import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    random_words,
    table,
    random_text,
)
from tillhouse.llm.queries import PIECE_MODEL
from tillhouse.llm.word_encoding import resolve_tokenizer_path

# All documents are synthetic test data.
CLEAN_DOCS = {doc_id: random_text(doc_id, 150) for doc_id in range(40)}
LOW_QUALITY_DOCS = {
    doc_id: "### ".join(random_words(doc_id, 100)) for doc_id in range(100, 130)
}
BENCHMARK_QUESTION = random_text("question", 20)
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: f"{CLEAN_DOCS[2]} and more",
    202: f"{random_text('opening', 90)} {random_text(3, 60)} {random_text('closing', 9)}",
    203: f"{random_text('leak', 120)} {BENCHMARK_QUESTION}",
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    labels = {
        "doc_id": [*CLEAN_DOCS, *LOW_QUALITY_DOCS],
        "quality": [1] * len(CLEAN_DOCS) + [0] * len(LOW_QUALITY_DOCS),
    }
    pq.write_table(
        table(texts, n_chars=[len(text) for text in texts.values()]),
        folder / "documents.parquet",
    )
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    pq.write_table(
        table({1: BENCHMARK_QUESTION}, "item_id"), folder / "benchmark.parquet"
    )
    return str(folder)


def test_applies_every_stage_and_preserves_clean_documents(spark, source):
    decode = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    ).decode
    result = {
        doc_id: decode(ids)
        for doc_id, ids, _ in collect_tuples(corpus_pipeline.run(spark, source))
    }
    assert result == CLEAN_DOCS | {
        202: f"{random_text('opening', 90)} {random_text('closing', 9)}"
    }


def test_cli_saves_stage_outputs_and_reuses_them_on_rerun(
    spark, source, tmp_path, capsys
):
    for _ in range(2):
        corpus_pipeline.main(["--source", source, "--output", str(tmp_path)])
    first_path, second_path = capsys.readouterr().out.split()
    assert first_path == second_path and spark.read.parquet(first_path).columns == [
        "doc_id",
        "ids",
        "n_tokens",
    ]
    assert [
        len(pq.read_table(stage_path)) for stage_path in sorted(tmp_path.glob("*/*"))
    ] == [44, 42, 42, 41, 41]


@pytest.mark.parametrize(
    "rows, left",
    [(EDGE_CASE_ROWS + [(9, CLEAN_DOCS[3]), (10, INJECTED_DOCS[202])], 14), ([], 0)],
    ids=["odd", "none"],
)
def test_stages_preserve_input_schema(spark, scratch, source, rows, left):
    docs = input_df = make_documents(
        spark, rows, n_chars=pa.nulls(len(rows), pa.int64())
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, source))
        assert docs.dtypes == input_df.dtypes
    assert docs.filter("n_chars <=> length(text)").count() == left
    assert (
        len(collect_tuples(corpus_pipeline.STAGES[-1][1](spark, docs, source))) == left
    )
