from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from starmart.llm import jobs
from starmart.sources.scratch import materialize
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    make_edge_case_corpus,
    make_random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import local_path, physical_plan, collect_rows, values

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), **make_edge_case_corpus())


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: make_random_text(doc_id, 100) for doc_id in range(30)} | {
        30: "too short",
        31: "again " * 100,
        32: make_random_text(1, 100).upper(),
        33: make_random_text(33, 2_000),
        34: make_random_text(33, 2_000) + " more",
        35: f"{make_random_text(35)} {make_random_text(99, 15)}",
    }
    documents = [
        (doc_id, text, "en", "ab"[doc_id >= 10], len(text))
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=documents, benchmark=[(1, make_random_text(99, 15))]
    )
    results = [jobs.read_table(spark, data_dir, "documents")]
    for stage in STAGES.values():
        results.append(materialize(stage(spark, results[-1], data_dir)))
    raw_df, filtered_df, deduped_df, decontaminated_df, mixed_df, sharded_df = results

    assert all(
        df.schema == raw_df.schema
        for df in (filtered_df, deduped_df, decontaminated_df, mixed_df)
    )
    assert texts.keys() - set(values(filtered_df, "doc_id")) == {30, 31}
    assert texts.keys() - set(values(deduped_df, "doc_id")) == {30, 31, 32, 34}
    redacted_text = f"{make_random_text(35)} …"
    assert set(collect_rows(decontaminated_df)) - set(collect_rows(deduped_df)) == {
        (35, redacted_text, "en", "b", len(redacted_text))
    }
    copy_counts = Counter(values(mixed_df, "doc_id"))
    assert set(collect_rows(mixed_df)) < set(collect_rows(decontaminated_df))
    assert all(copy_counts[doc_id] == 3 for doc_id in range(10))
    assert collect_rows(sharded_df, *raw_df.columns) == collect_rows(mixed_df)
    assert collect_rows(corpus_pipeline.run(spark, data_dir)) == collect_rows(
        sharded_df
    )


def test_deletes_intermediate_output_after_next_stage_is_materialized(
    spark, odd_corpus_dir, monkeypatch
):
    input_files, exists_by_stage = [], []

    def spy_stage(_, docs_df, __):
        input_files.append(local_path(docs_df.inputFiles()[0]))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("watch", spy_stage)] * 4)
    result_df = corpus_pipeline.run(spark, odd_corpus_dir)
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [file.exists() for file in input_files] == [True, False, False, False]
    assert collect_rows(result_df) == collect_rows(
        jobs.read_table(spark, odd_corpus_dir, "documents")
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_duplicates_and_conflicting_columns(
    spark, odd_corpus_dir, name
):
    docs_df = jobs.read_table(spark, odd_corpus_dir, "documents")
    null_id_df = docs_df.selectExpr("bigint(NULL) AS doc_id", "* EXCEPT (doc_id)")
    docs_df = with_conflicting_columns(docs_df.union(docs_df).union(null_id_df))
    result_df = materialize(STAGES[name](spark, docs_df, odd_corpus_dir))
    stage_columns = ["shard", "shard_order"] if name == "sharding" else []
    assert result_df.drop(*stage_columns).dtypes == docs_df.drop(*stage_columns).dtypes
    assert_preserves_conflicting_columns(result_df, *stage_columns)


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_empty_output_for_empty_input(spark, tmp_path, name):
    data_dir = write_corpus(tmp_path)
    assert STAGES[name](
        spark, jobs.read_table(spark, data_dir, "documents"), data_dir
    ).isEmpty()


def test_quality_model_is_not_inlined_in_query_plans(spark, tmp_path, monkeypatch):
    plan_lengths = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plan_lengths.append(len(physical_plan(writer._df)))
        original_write(writer, path)

    documents = [(doc_id, make_random_text(doc_id)) for doc_id in range(3)]
    labels = [(0, 1, 0), (1, 1, 0)]
    data_dir = write_corpus(tmp_path, documents=documents, labels=labels)
    docs_df = jobs.read_table(spark, data_dir, "documents")
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    materialize(STAGES["quality_rules"](spark, docs_df, data_dir))
    assert max(plan_lengths) < 2**16
