"""Streaming jobs produce the same final result regardless of batching or interruptions."""

import pytest

from reeltally import settings
from reeltally.session import configured
from reeltally.streaming import charts, events, favourites, report
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    report_text,
    collect_rows,
    write_files,
    write_table,
)

STREAMS = {
    report.stream_favourite_report: report.LiveReport,
    favourites.stream_current_favourites: favourites.CurrentFavourites,
    favourites.stream_session_favourites: favourites.SessionFavourites,
    events.stream_feed_intake: events.FeedIntake,
    events.stream_quick_withdrawals: events.QuickWithdrawals,
    charts.stream_daily_movie_ratings: charts.DailyMovieRatings,
    charts.stream_trending_movies: charts.TrendingMovies,
}


def test_backlog_is_processed_in_bounded_micro_batches(spark, odd, tmp_path):
    job = charts.stream_daily_movie_ratings
    with configured(spark, {settings.BATCH_BYTES.key: 1}):
        assert_matches_sql(job(spark, odd, str(tmp_path)), job, odd)
    assert len(list((tmp_path / "daily").iterdir())) == 3


def test_missing_feed_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="rating_feed"):
        charts.stream_daily_movie_ratings(spark, str(tmp_path))


def test_late_catalogue_file_updates_published_report_titles(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "live"
    write_files(input_dir, {"a.csv": "1,7,5.0\n2,7,4.0\n3,8,1.0\n3,8\n"})
    report.watch_folder(spark, str(input_dir), str(output_dir))
    assert report_text(output_dir / "report") == "3\t\n"

    write_files(input_dir, {"movies.csv": "7,Seven,\n8,Eight,\n", "b.csv": "2,8,4.5\n"})
    report.watch_folder(spark, str(input_dir), str(output_dir))
    assert report_text(output_dir / "report") == "1\tSeven\n2\tEight\n"
    problems = spark.read.parquet(f"{output_dir}/problems").select(
        "file_name", "line_text", "reason"
    )
    assert collect_rows(problems) == [("a.csv", "3,8", "too_few_fields")]


def run_with_feed(spark, data_dir, job, *feed_events):
    rows = [
        (event_id, 1, *event_fields, at(30)) for event_id, *event_fields in feed_events
    ]
    return job(spark, write_table(data_dir, "rating_feed", rows), f"{data_dir}/out")


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = favourites.stream_session_favourites
    initial_events = [(1, 7, "rate", "3.0", at()), (2, 8, "rate", "0", at(hours=1))]
    assert run_with_feed(spark, tmp_path, job, *initial_events).count() == 2
    merged_df = run_with_feed(
        spark, tmp_path, job, (3, 9, "rate", "3.0", at(minutes=30)), initial_events[0]
    )
    assert collect_rows(merged_df) == [(1, at(), at(hours=1), 3, 7, 3.0)]


def test_favourite_falls_back_after_withdrawal_and_ignores_stale_rating(
    spark, tmp_path
):
    job = favourites.stream_current_favourites
    initial_events = [(1, 7, "rate", "5.0", at()), (2, 8, "rate", "3.0", at())]
    assert_same_rows(
        run_with_feed(spark, tmp_path, job, *initial_events), [(1, 7, 5.0, 2)]
    )
    for event in [(3, 7, "withdraw", "5.0", at(2)), (4, 7, "rate", "5.0", at(1))]:
        assert_same_rows(run_with_feed(spark, tmp_path, job, event), [(1, 8, 3.0, 1)])
