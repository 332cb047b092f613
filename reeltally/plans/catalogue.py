"""Clean the catalogue and find data quality issues that distort the report."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import catalogue, catalogue_checks, films, spelling
from reeltally.operators.changes import entry_changes
from reeltally.plans._inputs import read_movies, read_valid_ratings, read_with_rentals
from reeltally.sources.tables import read_table


def title_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical title that all jobs use for each movie.

    ``n_rows`` counts the movie's catalogue entries. An ``n_titles`` above 1 indicates conflicting
    titles.
    """
    return catalogue.title_conflicts(read_movies(spark, data_dir))


def catalogue_display_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the catalogue for display.

    Returns one row per movie: a ``display_name`` with CSV quoting and the year removed and the
    article moved to the front, the ``release_year`` if the title ends in one, and a sorted
    ``genre_list``.
    """
    return catalogue.display_fields(read_movies(spark, data_dir))


def catalogue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with a missing catalogue entry, a missing title or no ratings.

    ``problem`` is 'unlisted', 'untitled' or 'unrated'. Use ``n_ratings`` and ``n_fans`` to
    prioritise fixes.
    """
    return catalogue_checks.find_catalogue_gaps(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down fan counts by movie for titles shared by multiple movies.

    Returns one row per affected movie, with its own ``n_fans`` and the title's ``n_movies`` and
    ``n_title_fans``.
    """
    ratings = read_valid_ratings(spark, data_dir)
    return catalogue_checks.find_title_collisions(ratings, read_movies(spark, data_dir))


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of titles that are likely spelling variants of each other.

    The report counts these separately. ``n_edits`` is the edit distance (0 or 1), ignoring case,
    quotes and leading or trailing spaces. All pairs within that distance are found.
    """
    return spelling.spelling_variants(read_movies(spark, data_dir))


def resolve_same_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve catalogue IDs that refer to the same film and aggregate their fan counts.

    Returns one row per ID in the catalogue or its edits, with its ``film_id`` and ``film_title``,
    the film's ID count (``n_movies``), and fan counts per ID (``n_fans``) and per film
    (``n_film_fans``).
    """
    entries = _union_put_edits(
        read_movies(spark, data_dir), read_table(spark, data_dir, "movie_edits")
    )
    return films.resolve_films(entries, read_valid_ratings(spark, data_dir))


def resolve_rental_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rental shop entries to catalogue films and aggregate their fan counts.

    Returns the same schema as ``resolve_same_films``, using IDs and ratings from both sources.
    """
    movies, ratings = read_with_rentals(spark, data_dir)
    entries = _union_put_edits(movies, read_table(spark, data_dir, "movie_edits"))
    return films.resolve_films(entries, ratings)


def _union_put_edits(movies: DataFrame, edits: DataFrame) -> DataFrame:
    return movies.unionByName(
        entry_changes(edits).filter("not is_removed").select(movies.columns)
    )
