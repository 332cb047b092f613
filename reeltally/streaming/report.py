"""Incrementally update the favourites report as catalogue and rating files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.titles import min_non_empty
from reeltally.operators import delivery
from reeltally.operators.favourites import pick_favourites, sum_by_title
from reeltally.operators.ratings import parse_ratings
from reeltally.operators.report import build_report, report_fragments
from reeltally.sources.bucketed import BucketedTable
from reeltally.sources.folders import require_no_overlap
from reeltally.sources.scratch import workspace
from reeltally.sources.tables import append_batch, output_folder, stream_table
from reeltally.sources.text import stream_lines, write_report
from reeltally.streaming.job import StreamJob

PICK_SCHEMA = "user_id string, movie_id string, rating double"
MOVIE_COUNT_SCHEMA = "movie_id string, title string, n_users bigint"


class LiveReport(StreamJob):
    """Publishes ``report`` after each batch of lines and records input issues in ``problems``.

    User counts are stored per movie id along with its current title. Each batch adjusts counts only
    for the users it contains, and a late catalogue line updates the title for all existing
    favourites of that movie at once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        user_key, movie_key = ["user_id"], ["movie_id"]
        self.picks = BucketedTable(
            spark, f"{folder}/picks", user_key, PICK_SCHEMA, user_key
        )
        self.tallies = BucketedTable(
            spark, f"{folder}/tallies", movie_key, MOVIE_COUNT_SCHEMA, movie_key
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        append_batch(
            delivery.find_problem_lines(batch), f"{self.folder}/problems", batch_id
        )
        with workspace(self.spark) as materialize:
            candidates = materialize(
                pick_favourites(parse_ratings(delivery.rating_fields(batch)))
            )
            old_favourites = materialize(
                self.picks.matching(candidates, before=batch_id)
            )
            new_favourites = pick_favourites(old_favourites.unionByName(candidates))
            self.picks.upsert(new_favourites, batch_id)
            deltas = materialize(
                _aggregate_by_movie(
                    delivery.catalogue_fields(batch)
                    .select("movie_id", "title", F.lit(0).alias("n_users"))
                    .union(old_favourites.select("movie_id", F.lit(""), F.lit(-1)))
                    .union(new_favourites.select("movie_id", F.lit(""), F.lit(1)))
                )
            )
            old_counts = self.tallies.matching(deltas, before=batch_id)
            self.tallies.upsert(_aggregate_by_movie(old_counts.union(deltas)), batch_id)
            write_report(
                materialize(report_fragments(self._title_counts())),
                f"{self.folder}/report",
            )

    def result(self) -> DataFrame:
        return build_report(self._title_counts())

    def _title_counts(self) -> DataFrame:
        return sum_by_title(self.tallies.read().filter(F.col("n_users") > 0))


def watch_folder(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Update the report as catalogue and rating files arrive in ``input_dir``."""
    require_no_overlap(spark, output_dir, [input_dir])
    return LiveReport(spark, output_dir).run(stream_lines(spark, input_dir), every)


def stream_favourite_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Republish the favourites report whenever new input lines arrive.

    The final result matches ``favourite_report`` regardless of arrival order.
    """
    job = LiveReport(spark, output_folder(spark, data_dir, output_dir, "live-report"))
    return job.run(stream_table(spark, data_dir, "input_lines"), every)


def _aggregate_by_movie(counts: DataFrame) -> DataFrame:
    title = min_non_empty("title").alias("title")
    n_users = F.sum("n_users").alias("n_users")
    return counts.groupBy("movie_id").agg(title, n_users)
