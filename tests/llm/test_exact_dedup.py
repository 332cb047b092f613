"""Test streaming exact deduplication against a pure-Python reference implementation."""

from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reeltally.llm import exact_dedup
from reeltally.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from reeltally.llm.queries import exact_duplicates
from tests.helpers import assert_same_rows
from tests.llm.helpers import assert_query_matches_sql, documents, edge_case_rows

EARLY_ROWS = [(5, "a b"), (6, "ab"), (7, "cd"), (None, "tie")]
LATE_ROWS = [
    (3, "a\tb"),
    (9, " c d "),
    (8, "tie"),
    (1, "a b"),
    (2, "AB"),
    *edge_case_rows(),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append((doc_id, text))
    for group in groups.values():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
    return list(groups.values())


def write_docs(directory, file_name, rows):
    directory.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(list(zip(*rows)), names=["doc_id", "text"]), directory / file_name
    )


def test_state_persists_across_runs_and_hash_collisions_do_not_merge_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "BROADCAST_LOCATORS", 5)
    source_dir = tmp_path / "in put"
    work_dir = tmp_path / "work"
    deduplicator = ExactDeduplicator(
        spark,
        str(source_dir),
        str(work_dir),
        lambda text: F.length(text).cast("string").cast("binary"),
    )
    write_docs(source_dir, "day [1] 100%.parquet", EARLY_ROWS)
    deduplicator.catch_up()
    write_docs(source_dir, "day+2.parquet", LATE_ROWS)
    deduplicator.catch_up()
    for commit_file in (work_dir / "progress/state/commits").glob("*1*"):
        commit_file.unlink()

    expected = [
        (doc_id, group[0][0], len(group), rank == 0)
        for group in brute_force(EARLY_ROWS + LATE_ROWS)
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert_same_rows(
        deduplicator.catch_up().groups().drop("digest", "locator"), expected
    )
    late_df = (
        deduplicator.decisions()
        .filter("doc_id IN (2, 3)")
        .select("doc_id", "first_id", "is_repeat")
    )
    assert_same_rows(late_df, [(2, 5, False), (3, 5, True)])
    assert list((work_dir / "progress/state/state").rglob("*.zip"))


def test_removes_exact_duplicates_and_preserves_schema(spark):
    docs_df = documents(spark, EARLY_ROWS + LATE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [g[0] for g in brute_force(EARLY_ROWS + LATE_ROWS)],
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_sql(spark, sample):
    assert_query_matches_sql(spark, exact_duplicates, sample)
