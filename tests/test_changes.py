"""Tests that merges into stored tables are incremental, idempotent and safe to interrupt."""

import pytest

from reeltally.plans import changes
from reeltally.sources.folders import Folder
from tests.brute_force import group_by_key
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_rows,
    select,
    write_table,
)
from tests.odd_tables import edge_case_tables


def write_partial_change_logs(data_dir, batch_index):
    """Write the edge-case tables with one third of each change log and return the directory."""
    for name, rows in edge_case_tables().items():
        write_table(
            data_dir,
            name,
            rows[batch_index::3] if name in ("rating_feed", "movie_edits") else rows,
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job, quarantine, unsound",
    [
        (
            changes.merge_rating_feed,
            "quarantined_events",
            """SELECT event_id FROM feed_events
               EXCEPT SELECT event_id FROM rate_events
               EXCEPT SELECT event_id FROM withdraw_events""",
        ),
        (
            changes.merge_catalogue_edits,
            "quarantined_edits",
            "SELECT edit_id FROM movie_edits EXCEPT SELECT edit_id FROM sound_edits",
        ),
    ],
    ids=["ratings", "catalogue"],
)
def test_merge_is_order_independent_and_idempotent(
    spark, odd, tmp_path, job, quarantine, unsound
):
    for step, batch_index in enumerate([2, 0, 1, 2]):
        result = job(
            spark,
            write_partial_change_logs(tmp_path / str(step), batch_index),
            f"{tmp_path}/store",
        )
    assert_matches_sql(result, job, odd)
    quarantined = spark.read.parquet(f"{tmp_path}/store/{quarantine}")
    assert_same_rows(quarantined.select(quarantined.columns[0]), select(odd, unsound))
    (last_merge,) = tmp_path.glob("store/current_*/v00000004")
    assert spark.read.parquet(str(last_merge)).isEmpty()


def inject_failure_before_commit(monkeypatch, table):
    original_mark = Folder.mark

    def mark_or_fail(folder, name):
        if f"/{table}/" in folder.path:
            raise RuntimeError("stopped on purpose")
        original_mark(folder, name)

    monkeypatch.setattr(Folder, "mark", mark_or_fail)


def test_failed_merge_leaves_last_committed_version_readable(
    spark, tmp_path, monkeypatch
):
    write_table(tmp_path, "ratings", [(1, 7, "5.0", at())])
    data_dir = write_table(
        tmp_path, "rating_feed", [(1, 1, 7, "rate", "2.0", at(1), at(1))]
    )
    store_dir = f"{tmp_path}/store"
    changes.merge_rating_feed(spark, data_dir, store_dir)

    write_table(tmp_path, "rating_feed", [(2, 1, 7, "withdraw", None, at(2), at(2))])
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        inject_failure_before_commit(patched, "current_ratings")
        changes.merge_rating_feed(spark, data_dir, store_dir)
    assert collect_rows(changes.CurrentRatings(spark, store_dir).read()) == [
        (1, 7, 2.0, at(1), 1)
    ]
    assert collect_rows(changes.merge_rating_feed(spark, data_dir, store_dir)) == []


def test_incremental_refresh_matches_full_refresh(spark, odd, tmp_path, monkeypatch):
    full_dir = f"{tmp_path}/at-once"
    incremental_dir = f"{tmp_path}/stepwise"
    changes.refresh_favourite_counts(spark, odd, full_dir)
    batch_dirs = [write_partial_change_logs(tmp_path / str(i), i) for i in range(3)]
    changes.refresh_favourite_counts(spark, batch_dirs[2], incremental_dir)
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        inject_failure_before_commit(patched, "title_counts")
        changes.refresh_favourite_counts(spark, batch_dirs[1], incremental_dir)
    for data_dir in batch_dirs:
        changed = changes.refresh_favourite_counts(spark, data_dir, incremental_dir)

    assert changed.isEmpty()
    expected, actual = (
        changes.StoredFavourites(spark, path) for path in (full_dir, incremental_dir)
    )
    assert_same_rows(actual.favourites.read(), collect_rows(expected.favourites.read()))
    assert_same_rows(
        actual.title_counts.read(), collect_rows(expected.title_counts.read())
    )


def test_title_validity_periods_have_no_gaps_or_overlaps(
    spark, odd_as_if_huge, tmp_path
):
    changes.feed_titles_as_of(spark, odd_as_if_huge, str(tmp_path))
    history = spark.read.parquet(f"{tmp_path}/title_history")
    rows = collect_rows(history.select("movie_id", "valid_from", "valid_to"))
    assert len(rows) == len(set(rows)) > 50
    for periods in group_by_key(
        (movie, (start, end)) for movie, start, end in rows
    ).values():
        starts, ends = zip(
            *sorted(periods, key=lambda period: period[0] or at(-99_999))
        )
        assert ends == (*starts[1:], None)
