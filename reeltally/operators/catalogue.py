"""Resolve duplicate and conflicting catalogue entries to one title and genre list per movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.titles import (
    display_name,
    null_to_empty,
    release_year,
    min_non_empty,
    unquote,
)
from reeltally.operators.joins import lookup_join


def listed(movies: DataFrame) -> DataFrame:
    """Return the catalogue entries with a non-null ``movie_id``."""
    return movies.filter(F.col("movie_id").isNotNull())


def titles(movies: DataFrame) -> DataFrame:
    """Return one row per movie with its bytewise smallest non-empty title, or '' if it has none."""
    return listed(movies).groupBy("movie_id").agg(min_non_empty("title").alias("title"))


def title_conflicts(movies: DataFrame) -> DataFrame:
    """Return ``titles`` with each movie's counts of entries and distinct non-empty titles."""
    return (
        listed(movies)
        .groupBy("movie_id")
        .agg(
            min_non_empty("title").alias("title"),
            F.count("*").alias("n_rows"),
            F.count_distinct(F.nullif("title", F.lit(""))).alias("n_titles"),
        )
    )


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the ``title`` of each row's movie, or '' if it has none. Preserves the row count."""
    return lookup_join(df, titles(movies), "movie_id").withColumn(
        "title", null_to_empty("title")
    )


def with_titles_per_movie(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Like ``with_titles``, for one row per movie. With no key skew, the partitioning is reused."""
    return df.join(titles(movies), "movie_id", "left").withColumn(
        "title", null_to_empty("title")
    )


def genre_lists(movies: DataFrame) -> DataFrame:
    """Collect each movie's sorted, distinct genres from all entries, omitting movies with none."""
    return (
        listed(movies)
        .select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre"))
        .filter(F.col("genre") != "")
        .groupBy("movie_id")
        .agg(F.sort_array(F.collect_set("genre")).alias("genre_list"))
    )


def explode_genres(
    df: DataFrame, movies: DataFrame, deal_by: str | None = None
) -> DataFrame:
    """Explode each row into one per ``genre`` of its movie, indexed from 0 in ``genre_no``.

    If ``deal_by`` is set, rows are repartitioned by that column before the explode.
    """
    joined = lookup_join(df, genre_lists(movies), "movie_id", "inner")
    if deal_by:
        joined = joined.repartition(deal_by)
    return joined.select(
        *df.columns, F.posexplode("genre_list").alias("genre_no", "genre")
    )


def display_fields(movies: DataFrame) -> DataFrame:
    """Return one row per movie with its display name, release year and genre list."""
    unquoted_titles = titles(movies).withColumn("title", unquote(F.col("title")))
    return unquoted_titles.join(genre_lists(movies), "movie_id", "left").select(
        "movie_id",
        display_name(F.col("title")).alias("display_name"),
        release_year(F.col("title")).alias("release_year"),
        F.coalesce("genre_list", F.array()).alias("genre_list"),
    )
