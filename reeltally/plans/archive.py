"""Archive validated, deduplicated ratings by month and compute cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.dates import utc_date
from reeltally.functions.numbers import parse_rating
from reeltally.operators.joins import lookup_join
from reeltally.operators.ratings import dated_ratings
from reeltally.plans._inputs import read_valid_ratings
from reeltally.sources.folders import Folder
from reeltally.sources.tables import append_new, output_folder, read_batches, read_table

_RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
_ARCHIVE_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp, from_feed boolean, "
    "period string"
)
_PENDING = "_pending"


class RatingArchive:
    """Deduplicated ratings in an append-only Parquet table, ``archive``, partitioned by ``period``.

    A period is a UTC month such as '2024-03', or 'undated'. Existing files are never rewritten:
    ``add`` writes new rows to a staging directory and commits the whole batch with one rename.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def read(self) -> DataFrame:
        """Read the archived ratings. Filtering on ``period`` enables partition pruning."""
        return read_batches(self._spark, f"{self._folder}/archive", _ARCHIVE_SCHEMA)

    def add(self, ratings: DataFrame, from_feed: bool) -> None:
        """Append new valid ratings to the archive and write invalid ones to ``quarantine``."""
        validated = _validate_ratings(ratings)
        rejected = validated.filter(F.col("reason").isNotNull()).drop("rating")
        rejected = rejected.withColumn("from_feed", F.lit(from_feed))
        append_new(rejected, f"{self._folder}/quarantine", "period")

        new_ratings = (
            validated.filter(F.col("reason").isNull())
            .select(*_RATING_COLUMNS, "period")
            .distinct()
        )
        archive = Folder(self._spark, f"{self._folder}/archive")
        if n_batches := sum(name.startswith("batch=") for name in archive.names()):
            periods = [
                row.period for row in validated.select("period").distinct().collect()
            ]
            existing = (
                self.read()
                .filter(F.col("period").isin(periods))
                .select(*_RATING_COLUMNS)
            )
            new_ratings = lookup_join(
                new_ratings, existing, _RATING_COLUMNS, "left_anti"
            )
        writer = (
            new_ratings.withColumn("from_feed", F.lit(from_feed))
            .hint("rebalance", "period")
            .write
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("period").parquet(f"{archive.path}/{_PENDING}")
        archive.rename(_PENDING, f"batch={n_batches}")


def archive_ratings_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the stored ratings by month, then append feed ratings, including late arrivals.

    All revisions are retained and withdrawals are ignored. Returns one row per ``period``, with
    ``n_received`` split into ``n_rejected`` (invalid), ``n_archived`` (stored) and ``n_repeats``
    (duplicates). ``n_from_feed`` counts the archived ratings that appeared only in the feed.
    """
    stored_ratings = read_table(spark, data_dir, "ratings")
    feed = read_table(spark, data_dir, "rating_feed")
    feed_ratings = feed.filter(F.col("change_kind") == "rate").select(
        *stored_ratings.columns
    )
    archive = RatingArchive(
        spark, output_folder(spark, data_dir, output_dir, "archive")
    )
    archive.add(stored_ratings, from_feed=False)
    archive.add(feed_ratings, from_feed=True)

    is_archived = F.col("from_feed").isNotNull()
    return (
        _validate_ratings(stored_ratings.union(feed_ratings))
        .unionByName(archive.read(), allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.count_if(~is_archived).alias("n_received"),
            F.count("reason").alias("n_rejected"),
            F.count_if(is_archived).alias("n_archived"),
            F.count_if("from_feed").alias("n_from_feed"),
        )
        .withColumn(
            "n_repeats", F.col("n_received") - F.col("n_rejected") - F.col("n_archived")
        )
        .select(
            "period",
            "n_received",
            "n_rejected",
            "n_archived",
            "n_repeats",
            "n_from_feed",
        )
    )


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention, grouping users into cohorts by the UTC month they first rated.

    Returns one row per ``cohort_month`` and ``months_since`` offset with any activity. Of the
    ``n_cohort`` users, ``n_active`` rated in that month and ``n_remaining`` rated then or later.
    ``retention`` is ``n_active / n_cohort``. The user and cohort window partitions are bounded by
    the number of calendar months.
    """
    month = F.trunc(utc_date("rated_at"), "month").alias("month")
    user_window = Window.partitionBy("user_id")
    cohort_window = Window.partitionBy("cohort_month")
    activity_bounds = {
        "cohort_month": F.min("month").over(user_window),
        "last": F.max("month").over(user_window),
    }
    years_since = F.year("month") - F.year("cohort_month")
    return (
        dated_ratings(read_valid_ratings(spark, data_dir))
        .select("user_id", month)
        .distinct()
        .withColumns(activity_bounds)
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("n_active"),
            F.expr("count_if(month = last)").alias("n_leaving"),
        )
        .select(
            "cohort_month",
            (12 * years_since + F.month("month") - F.month("cohort_month")).alias(
                "months_since"
            ),
            F.sum("n_leaving").over(cohort_window).alias("n_cohort"),
            "n_active",
            F.sum("n_leaving")
            .over(cohort_window.orderBy(F.desc("month")))
            .alias("n_remaining"),
        )
        .withColumn("retention", F.col("n_active") / F.col("n_cohort"))
    )


def _validate_ratings(ratings: DataFrame) -> DataFrame:
    """Add the parsed ``rating``, its ``period`` and a rejection ``reason`` (null if valid)."""
    period = F.coalesce(
        F.date_format(utc_date("rated_at"), "yyyy-MM"), F.lit("undated")
    )
    is_missing_id = F.col("user_id").isNull() | F.col("movie_id").isNull()
    reason = F.when(is_missing_id, "no_id").when(F.col("rating").isNull(), "bad_rating")
    parsed = ratings.withColumn("rating", parse_rating(F.col("rating_raw")))
    return parsed.withColumns({"period": period, "reason": reason})
