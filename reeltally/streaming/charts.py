"""Streaming jobs that maintain daily and weekly aggregates per movie."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.dates import to_micros, utc_date
from reeltally.functions.numbers import LIKE_THRESHOLD
from reeltally.operators.catalogue import with_titles
from reeltally.operators.changes import get_rating_upserts
from reeltally.operators.ordered import top_per_group
from reeltally.sources.scratch import materialized
from reeltally.sources.tables import output_folder, read_table, stream_table
from reeltally.sources.versioned import VersionedTable
from reeltally.streaming.job import (
    StreamJob,
    deduplicate_events,
    deduplicate_within_batches,
)

DAILY_SCHEMA = "movie_id bigint, rated_on date, n_ratings bigint, mean_rating double, n_late bigint"
CHART_ENTRY_SCHEMA = (
    "window_start date, place int, movie_id bigint, title string, n_users bigint"
)

ALLOWED_LATENESS = timedelta(hours=48)
TREND_DAYS = 7
TREND_PLACES = 10


class DailyMovieRatings(StreamJob):
    """Maintains ``daily`` movie aggregates. Ratings over 48 hours late count only in ``n_late``.

    Lateness is computed from the event's own timestamps rather than a watermark, so it does not
    depend on how events are batched.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.daily = VersionedTable(
            spark, f"{folder}/daily", ["movie_id", "rated_on"], DAILY_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_late = F.unix_micros("received_at") - F.unix_micros("rated_at") > to_micros(
            ALLOWED_LATENESS
        )
        return (
            deduplicate_events(get_rating_upserts(stream))
            .groupBy("movie_id", utc_date("rated_at").alias("rated_on"))
            .agg(
                F.count_if(~is_late).alias("n_ratings"),
                F.avg(F.when(~is_late, F.col("rating"))).alias("mean_rating"),
                F.count_if(is_late).alias("n_late"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(self.spark, batch) as daily_updates:
            self.daily.upsert(daily_updates, version=batch_id)

    def result(self) -> DataFrame:
        return self.daily.read()


class TrendingMovies(StreamJob):
    """Maintains a ``chart`` of the most-liked movies for each sliding window of seven UTC days.

    Counts never decrease, so a movie can enter a chart only in a batch that changes its count.
    Ranking the previous chart plus the batch is therefore enough, without re-ranking all movies.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        super().__init__(spark, folder)
        self.movies = movies
        self.chart = VersionedTable(
            spark, f"{folder}/chart", ["window_start", "place"], CHART_ENTRY_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        likes = get_rating_upserts(stream).filter(F.col("rating") >= LIKE_THRESHOLD)
        daily_likes = deduplicate_within_batches(
            likes.select("user_id", "movie_id", utc_date("rated_at").alias("day"))
        )
        return (
            daily_likes.withColumn("age", F.explode(F.lit(list(range(TREND_DAYS)))))
            .select(
                F.date_sub("day", F.col("age")).alias("window_start"),
                "movie_id",
                "user_id",
            )
            .dropDuplicates()
            .groupBy("window_start", "movie_id")
            .agg(F.count("*").alias("n_users"))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        candidates = (
            self.chart.read(before=batch_id)
            .select(*batch.columns)
            .union(batch)
            .groupBy("window_start", "movie_id")
            .agg(F.max("n_users").alias("n_users"))
        )
        rank_order = [F.desc("n_users"), "movie_id"]
        chart = top_per_group(candidates, ["window_start"], rank_order, TREND_PLACES)
        self.chart.replace(with_titles(chart, self.movies), version=batch_id)

    def result(self) -> DataFrame:
        return self.chart.read()


def stream_daily_movie_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the rating count and mean rating per movie and UTC day.

    Ratings received more than 48 hours after their event time are excluded from ``n_ratings`` and
    ``mean_rating``, and counted in ``n_late`` instead.
    """
    job = DailyMovieRatings(spark, output_folder(spark, data_dir, output_dir, "daily"))
    return job.run(stream_table(spark, data_dir, "rating_feed"), every)


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the top ten movies for each sliding window of seven UTC days.

    Movies are ranked by ``n_users``, the number of distinct users who gave them four stars or more
    in the week starting at ``window_start``. Withdrawals are ignored.
    """
    folder = output_folder(spark, data_dir, output_dir, "trending")
    job = TrendingMovies(spark, folder, read_table(spark, data_dir, "movies"))
    return job.run(stream_table(spark, data_dir, "rating_feed"), every)
