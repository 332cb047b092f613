"""Tests for text readers, versioned tables and scratch storage."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reeltally import settings
from reeltally.models.preference_rank import rank_by_preference
from reeltally.operators.ratings import valid_ratings
from reeltally.session import configured
from reeltally.sources.bucketed import BucketedTable
from reeltally.sources.folders import UnsafeOutputError
from reeltally.sources.scratch import materialize, materialized, shared_root
from reeltally.sources.tables import (
    InvalidInputError,
    append_new,
    read_table,
    create_local_dataframe,
)
from reeltally.sources.text import read_numbered_lines
from reeltally.sources.versioned import VersionedTable
from tests.helpers import assert_same_rows, write_files

SCHEMA = "key bigint, value string"


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    texts = [("é" * (i % 7)) for i in range(400)]
    content = "".join(f"{text}\r\n" for text in texts)
    write_files(
        tmp_path, {"a b+100%.txt": content, "day=1/a.txt": content, "_hidden": "x"}
    )
    (tmp_path / "packed.gz").write_bytes(gzip.compress(content.encode()))
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": 333,
        "spark.sql.files.openCostInBytes": 1,
    }
    with configured(spark, small_splits_conf):
        lines = read_numbered_lines(spark, [str(tmp_path)]).drop("folder")
        assert lines.rdd.getNumPartitions() > 10
        file_names = ["a b+100%.txt", "a.txt", "packed.gz"]
        assert_same_rows(
            lines,
            [(name, *line) for name in file_names for line in enumerate(texts, 1)],
        )


def test_read_table_allows_empty_directory_but_rejects_missing_columns(spark, tmp_path):
    (tmp_path / "ratings.parquet").mkdir()
    assert read_table(spark, str(tmp_path), "ratings").isEmpty()
    spark.range(1).toDF("movie_id").write.parquet(f"{tmp_path}/movies.parquet")
    with pytest.raises(InvalidInputError, match="genres, title"):
        read_table(spark, str(tmp_path), "movies")


def test_versioned_table_applies_changes_and_compacts(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], SCHEMA)
    snapshots = [{}]
    change_sets = [
        ({1: "a", 2: "b"}, []),
        ({2: None, 3: "c"}, [1, 9]),
        ({1: "back", 3: "d"}, [3]),
        ({4: "e"}, [2]),
        ({}, [4]),
    ]
    with configured(spark, {settings.MAX_CHANGE_SETS.key: 2}):
        for upserts, deleted_keys in change_sets:
            deletes_df = create_local_dataframe(
                spark, [(key,) for key in deleted_keys], "key bigint"
            )
            table.upsert(
                create_local_dataframe(spark, list(upserts.items()), SCHEMA), deletes_df
            )
            snapshots.append(
                {k: v for k, v in snapshots[-1].items() if k not in deleted_keys}
                | upserts
            )
    for version, snapshot in enumerate(snapshots):
        assert_same_rows(table.read(before=version), snapshot.items())
    assert [path.parent.name[-1] for path in sorted(tmp_path.glob("*/_FULL"))] == [
        "0",
        "3",
    ]
    assert [version_dir[-1] for version_dir in table.superseded()] == ["0", "1", "2"]
    with pytest.raises(UnsafeOutputError, match="moved on"):
        table.replace(create_local_dataframe(spark, [], SCHEMA), version=0)


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], SCHEMA)
    table.replace(create_local_dataframe(spark, [(1, "a")], SCHEMA))
    # Simulate a partial file left by an interrupted write.
    write_files(tmp_path, {"v00000001/part-0.parquet": "half a file"})
    assert_same_rows(table.read(), [(1, "a")])
    table.upsert(create_local_dataframe(spark, [(2, "b")], SCHEMA))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])


def test_retrying_interrupted_append_creates_no_duplicates(spark, tmp_path):
    rows = [(1, "a"), (2, None), (3, "c")]
    # Simulate a killed job: one task's file is published, another's is still awaiting job commit.
    pending_dir = "batch=0/_temporary/0/task_202401010000_0001_m_000001"
    create_local_dataframe(spark, rows[1:2], SCHEMA).write.parquet(
        f"{tmp_path}/batch=0"
    )
    create_local_dataframe(spark, rows[2:], SCHEMA).write.parquet(
        f"{tmp_path}/{pending_dir}"
    )
    assert_same_rows(
        append_new(create_local_dataframe(spark, rows, SCHEMA), str(tmp_path), "key"),
        rows,
    )


def test_scratch_tables_are_written_under_shared_root(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    root = Path(urlparse(shared_root(spark)).path)
    with materialized(spark, spark.range(3)) as temp_df:
        retained_paths = get_input_paths(materialize(temp_df))
        temp_paths = get_input_paths(temp_df)
    assert all(path.is_relative_to(root) for path in retained_paths + temp_paths)
    assert {path.exists() for path in retained_paths} == {True}
    assert {path.exists() for path in temp_paths} == {False}


def test_local_session_falls_back_to_temp_directory():
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    local_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    assert shared_root(local_session) == shared_root(local_session)
    assert Path(urlparse(shared_root(local_session)).path).is_dir()


def test_scratch_usage_does_not_grow_with_iterations(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "reeltally.sources.scratch.shared_root", lambda _: str(tmp_path)
    )

    def count_retained_tables(iterations):
        existing_tables = set(tmp_path.glob("*/scratch-*"))
        rank_by_preference(valid_ratings(read_table(spark, odd, "ratings")), iterations)
        return len(set(tmp_path.glob("*/scratch-*")) - existing_tables)

    assert count_retained_tables(2) == count_retained_tables(8)


def test_bucketed_table_reads_writes_and_compacts_only_affected_buckets(
    spark, tmp_path
):
    table = BucketedTable(spark, str(tmp_path), ["key"], SCHEMA, ["key"])
    expected_state = dict.fromkeys(range(200), "first")
    table.upsert(create_local_dataframe(spark, list(expected_state.items()), SCHEMA), 0)
    with configured(spark, {settings.MAX_CHANGE_SETS.key: 2}):
        for version in range(1, 7):
            update_df = create_local_dataframe(spark, [(7, str(version))], SCHEMA)
            stored_df = table.matching(update_df, before=version)
            assert_same_rows(stored_df, [(7, expected_state[7])])
            assert len(stored_df.inputFiles()) <= 3
            table.upsert(update_df, version)
            expected_state[7] = str(version)
    assert len(list(tmp_path.glob("v*/bucket=*"))) == settings.STATE_BUCKETS.default + 6
    assert [path[-1] for path in table.superseded()] == ["1", "2"]
    table.upsert(
        create_local_dataframe(spark, [], SCHEMA), 7, removed=spark.range(5).toDF("key")
    )
    assert_same_rows(table.read(), list(expected_state.items())[5:])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=spark_context
    )
    assert shared_root(configured_session) == "hdfs:///work"
