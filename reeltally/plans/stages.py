"""The report's intermediate tables, saved so that a later run can resume from any one of them.

``movie_ratings`` contains every rating with its movie title, plus a row for each unrated movie.
``picks`` contains each user's favourite, and ``title_counts`` the number of users per title.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.catalogue import with_titles
from reeltally.operators.favourites import count_titles, pick_favourites
from reeltally.operators.movie_ratings import full_join
from reeltally.operators.ratings import count_by
from reeltally.sources.folders import Folder
from reeltally.sources.tables import InvalidInputError, replace_table

# Ids are strings in stages built from a delivery, and bigints in those built from stored tables.
STAGES = {
    "movie_ratings": "movie_id {0}, user_id {0}, rating double, title string, has_floor boolean",
    "picks": "user_id {0}, movie_id {0}, rating double, title string",
    "title_counts": "title string, n_users bigint",
}


def save_stages(
    ratings: DataFrame, movies: DataFrame, stage_dir: str, positive_only: bool = True
) -> dict[str, DataFrame]:
    """Write each of the ``STAGES`` to a folder of the same name, and return them by name.

    Each stage reads the previous one from storage and overwrites any output from an earlier or
    failed run. A failing stage raises, so downstream stages never run.
    """
    joined = full_join(ratings.select("movie_id", "user_id", "rating"), movies)
    joined = joined.withColumn("has_floor", F.lit(positive_only))
    movie_ratings = replace_table(joined, f"{stage_dir}/movie_ratings")
    picks = with_titles(_picks(movie_ratings, positive_only), movies)
    picks = replace_table(picks, f"{stage_dir}/picks")
    counts = replace_table(
        count_by(picks, "title", "n_users"), f"{stage_dir}/title_counts"
    )
    return dict(zip(STAGES, [movie_ratings, picks, counts]))


def counts_from_stage(spark: SparkSession, stage: str) -> DataFrame:
    """Compute the title counts from one saved stage, identifying the stage by its schema."""
    if "_SUCCESS" not in Folder(spark, stage).names():
        raise InvalidInputError(f"{stage} is missing, or was not written to the end")
    df = spark.read.parquet(stage)
    stage_by_schema = {
        STAGES[name].format(id_type): name
        for name in STAGES
        for id_type in ("string", "bigint")
    }
    match stage_by_schema.get(", ".join(map(" ".join, df.dtypes))):
        case "movie_ratings":
            positive_only = all(row.has_floor for row in df.select("has_floor").take(1))
            titles = df.select("movie_id", "title").distinct()
            return count_titles(_picks(df, positive_only), titles)
        case "picks":
            return count_by(df, "title", "n_users")
        case "title_counts":
            return df
    raise InvalidInputError(
        f"{stage} is no stage of the report: it has {df.schema.simpleString()}"
    )


def _picks(movie_ratings: DataFrame, positive_only: bool) -> DataFrame:
    return pick_favourites(
        movie_ratings.filter(F.col("user_id").isNotNull()), positive_only
    )
