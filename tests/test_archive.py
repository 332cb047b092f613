"""Tests for monthly archive appends with late-arriving data, replays and interrupted writes."""

import pytest

from reeltally.plans.archive import RatingArchive
from reeltally.sources.folders import Folder
from reeltally.sources.tables import SCHEMAS, create_local_dataframe
from tests.helpers import assert_same_rows, at


def test_archive_append_is_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    def fail_rename(*_):
        raise OSError("stopped on purpose")

    def make_ratings_df(*rows):
        return create_local_dataframe(spark, rows, SCHEMAS["ratings"])

    archive = RatingArchive(spark, str(tmp_path))
    archive.add(
        make_ratings_df((1, 1, "4", at()), (1, 2, "3", at(40)), (1, 3, "2", None)),
        from_feed=False,
    )
    february_files = set(tmp_path.glob("archive/*/period=2024-02/*"))
    feed = make_ratings_df(
        (1, 1, "4.0", at()), (1, 1, "5", at(1)), (1, 3, "2", None), (1, 4, "x", at())
    )
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "rename", fail_rename)
        archive.add(feed, from_feed=True)
    assert archive.read().count() == 3

    for _ in range(2):
        archive.add(feed, from_feed=True)
    assert_same_rows(
        archive.read().select("period", "from_feed"),
        [("2024-01", False), ("2024-01", True), ("2024-02", False), ("undated", False)],
    )
    assert set(tmp_path.glob("archive/*/period=2024-02/*")) == february_files
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(quarantine.select("rating_raw", "reason"), [("x", "bad_rating")])
