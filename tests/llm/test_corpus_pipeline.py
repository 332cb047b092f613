"""Test the pipeline stage by stage on synthetic documents and end to end on the smallest sample."""

import gc

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reeltally.session import configured
from reeltally.sources.scratch import materialize
from tests.helpers import sample_dir
from tests.llm.helpers import documents, edge_case_rows, random_prose, read_sample_rows


def test_each_stage_removes_expected_documents(spark, sample):
    texts = dict(read_sample_rows(sample, "documents", "doc_id", "text"))
    toxic_text = next(
        texts[i]
        for i, label in read_sample_rows(sample, "labels", "doc_id", "toxic")
        if label
    )
    (benchmark_text,) = read_sample_rows(sample, "benchmark", "text")[0]
    clean_text = random_prose(200, seed=1)
    bad_rows = [
        (2, toxic_text),
        (3, clean_text),
        (4, f"{clean_text} and more"),
        (5, f"{random_prose(50, seed=2)} {benchmark_text}"),
    ]
    docs_df = documents(
        spark,
        [
            (1, f"{clean_text}\n"),
            (None, random_prose(20, seed=3)),
            *bad_rows,
            *edge_case_rows(),
        ],
    )
    input_dtypes = docs_df.dtypes

    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, sample))
        removed_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids[name] = sorted(row.doc_id for row in removed_df.collect())
    assert removed_ids == {
        "toxicity": [2],
        "exact_dedup": [3, 10_000, 10_001, 10_005],
        "near_dedup": [4],
        "decontamination": [5],
        "sentencepiece": [],
    }
    assert docs_df.filter("NOT round_trip").isEmpty()


def test_each_stage_handles_empty_input(spark, sample):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), sample).isEmpty()


def test_workers_release_piece_model_before_running_other_tasks(spark, sample):
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    docs_df = documents(spark, [(i, random_prose(20, seed=i)) for i in range(n_tasks)])
    assert (
        corpus_pipeline.encode_pieces(spark, docs_df, sample)
        .filter("round_trip")
        .count()
        == n_tasks
    )

    def count_models(_):
        return sum(type(obj).__name__ == "PieceModel" for obj in gc.get_objects())

    counts_df = spark.range(n_tasks, numPartitions=n_tasks).select(
        F.udf(count_models, "int")("id")
    )
    assert {n_models for (n_models,) in counts_df.collect()} == {0}


@pytest.mark.parametrize("choice, expected", [(None, "false"), ("true", "true")])
def test_vectored_io_is_disabled_unless_set_in_session(spark, sample, choice, expected):
    key = "parquet.hadoop.vectored.io.enabled"
    with configured(spark, {key: choice}):
        if choice is None:
            spark.conf.unset(key)
        corpus_pipeline.remove_contaminated(spark, documents(spark, []), sample)
        assert spark.conf.get(key, None) == expected


def test_run_encodes_most_sample_documents(spark):
    encoded_df = corpus_pipeline.run(spark, sample_dir("sf0.001"))
    n_documents = len(read_sample_rows(sample_dir("sf0.001"), "documents", "doc_id"))
    assert encoded_df.columns == ["doc_id", "ids", "n_pieces", "round_trip"]
    assert 0.7 * n_documents < encoded_df.filter("round_trip").count() < n_documents
