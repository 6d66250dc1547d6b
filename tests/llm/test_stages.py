import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.helpers import collect_tuples
from tests.llm.corpora import table
from tillhouse.llm.stages import run_stages


def make_filter_stage(condition):
    return lambda spark, docs, source: docs.filter(condition)


STAGES = [
    ("even", make_filter_stage("doc_id % 2 = 0")),
    ("late", make_filter_stage("doc_id > 4")),
]


@pytest.fixture
def run(spark, tmp_path):
    pq.write_table(
        table({doc_id: f"text {doc_id}" for doc_id in range(8)}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(table({1: "a question"}, "item_id"), tmp_path / "benchmark.parquet")
    return lambda stages: run_stages(
        spark, stages, str(tmp_path), str(tmp_path / "output"), ["benchmark"]
    )


def test_failed_run_resumes_after_last_completed_stage(spark, run):
    with pytest.raises(SparkRuntimeException):
        run(
            [
                STAGES[0],
                (
                    "late",
                    make_filter_stage("if(doc_id = 6, raise_error('lost'), true)"),
                ),
            ]
        )
    first, second = run(STAGES)
    assert (first.rows, first.reused, second.rows, second.reused) == (4, True, 1, False)
    assert collect_tuples(spark.read.parquet(second.path)) == [(6, "text 6")]
    assert run(STAGES) == [first, second._replace(reused=True)]


def test_source_or_upstream_change_recomputes_stages_and_preserves_old_outputs(
    spark, run, tmp_path
):
    initial_results = run(STAGES)
    changed_results = run([("none", make_filter_stage("false")), STAGES[1]])
    assert [(stage.rows, stage.reused) for stage in changed_results] == [
        (0, False),
        (0, False),
    ]
    pq.write_table(
        table({1: "another, longer question"}, "item_id"),
        tmp_path / "benchmark.parquet",
    )
    assert not any(stage.reused for stage in run(STAGES))
    assert [spark.read.parquet(stage.path).count() for stage in initial_results] == [
        4,
        1,
    ]
