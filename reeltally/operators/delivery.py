"""Parse delivered text files, given as rows with a ``file_name`` and a ``line_text``.

A file whose base name contains ``movies`` holds ``id,title,genres`` lines. Every other file holds
``user,movie,rating[,time]`` lines. Headers may appear anywhere and any number of times. Any other
input columns, such as ``line_no``, are passed through.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions import lines as text
from reeltally.functions.numbers import parse_epoch_seconds, parse_id, parse_rating

# The file name substring that marks a catalogue, and the movie id that marks a header line.
CATALOGUE_FILE_MARKER = "movies"
HEADER_ID = "movieId"


class MalformedInputError(ValueError):
    """A strict run met a line with too few fields."""


class ParsedDelivery(NamedTuple):
    """A delivery's catalogue entries, parsed ratings and ``find_problem_lines`` output."""

    movies: DataFrame
    ratings: DataFrame
    problems: DataFrame


def is_catalogue_file() -> Column:
    """Return whether a row's ``file_name`` identifies a catalogue file."""
    return F.col("file_name").contains(CATALOGUE_FILE_MARKER)


def with_file_kind(lines: DataFrame) -> DataFrame:
    """Add ``file_kind``: 'movies' or 'ratings'."""
    return lines.withColumn(
        "file_kind", F.when(is_catalogue_file(), "movies").otherwise("ratings")
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Filter out header lines."""
    return lines.filter(_has_too_few_fields() | ~_is_header())


def catalogue_fields(lines: DataFrame) -> DataFrame:
    """Extract raw ``movie_id``, ``title`` and ``genres`` strings from complete catalogue lines."""
    fields = {
        "movie_id": _field(1),
        "title": text.inner_fields(_line()),
        "genres": text.last_field(_line()),
    }
    return (
        lines.filter(is_catalogue_file() & _is_record())
        .withColumns(fields)
        .drop("line_text")
    )


def rating_fields(lines: DataFrame) -> DataFrame:
    """Extract the ids, ``rating_raw`` and ``time_raw`` verbatim from complete rating lines."""
    names = ["user_id", "movie_id", "rating_raw", "time_raw"]
    fields = {name: _field(position) for position, name in enumerate(names, start=1)}
    return (
        lines.filter(~is_catalogue_file() & _is_record())
        .withColumns(fields)
        .drop("line_text")
    )


def typed_catalogue(lines: DataFrame) -> DataFrame:
    """Parse catalogue lines with a numeric ``movie_id``, dropping those with an invalid id."""
    typed = catalogue_fields(lines).withColumn("movie_id", parse_id(F.col("movie_id")))
    return typed.dropna(subset="movie_id")


def typed_ratings(lines: DataFrame) -> DataFrame:
    """Parse rating lines with numeric ids. An unparseable rating or timestamp becomes null."""
    typed = rating_fields(lines).withColumns(
        {
            "user_id": parse_id(F.col("user_id")),
            "movie_id": parse_id(F.col("movie_id")),
            "rating": parse_rating(F.col("rating_raw")),
            "rated_at": parse_epoch_seconds(F.col("time_raw")),
        }
    )
    return typed.dropna(subset=["user_id", "movie_id"]).drop("rating_raw", "time_raw")


def find_problem_lines(lines: DataFrame, numeric_ids: bool = False) -> DataFrame:
    """Return the raw lines that fail validation, with a ``reason``.

    Lines with 'too_few_fields', or with a 'bad_id' when ``numeric_ids`` is set, are
    ``quarantined`` and excluded from the job. A line with an 'invalid_rating' is still processed
    with a null rating, and is reported with the offending text in ``rating_raw``.
    """
    return _with_reasons(lines, numeric_ids).filter(F.col("reason").isNotNull())


def parse_delivery(
    lines: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> ParsedDelivery:
    """Parse all lines in one pass and ``materialize`` the result for the three output tables."""
    validated = _with_reasons(lines, numeric_ids=False)
    parsed = materialize(
        validated.select(
            F.when(_is_record(), is_catalogue_file()).alias("is_movie"),
            _switch_on_file_kind(None, _field(1)).alias("user_id"),
            _switch_on_file_kind(_field(1), _field(2)).alias("movie_id"),
            _switch_on_file_kind(None, parse_rating(_field(3))).alias("rating"),
            _switch_on_file_kind(text.inner_fields(_line()), None).alias("title"),
            F.when(F.col("reason").isNotNull(), F.struct(*validated.columns)).alias(
                "problem"
            ),
        )
    )
    return ParsedDelivery(
        parsed.filter("is_movie").select("movie_id", "title"),
        parsed.filter("NOT is_movie").select("user_id", "movie_id", "rating"),
        parsed.filter("problem.reason IS NOT NULL").select("problem.*"),
    )


def validate_field_counts(lines: DataFrame) -> None:
    """Raise ``MalformedInputError`` if any line has fewer than three fields."""
    bad_row = lines.filter(_has_too_few_fields()).first()
    if bad_row is not None:
        raise MalformedInputError(
            f"{bad_row.file_name}: too few fields in line {bad_row.line_text!r}"
        )


def audit(lines: DataFrame) -> DataFrame:
    """Report each file's kind, its line counts by category and whether it passes strict mode."""
    categories = ["n_short", "n_headers", "n_bad_ids", "n_bad_values", "n_good"]
    line_category = (
        F.when(_has_too_few_fields(), "n_short")
        .when(_is_header(), "n_headers")
        .when(_has_bad_id(), "n_bad_ids")
        .when(_has_bad_value(), "n_bad_values")
        .otherwise("n_good")
    )
    count_exprs = [
        F.count_if(F.col("class") == name).alias(name) for name in categories
    ]
    return (
        with_file_kind(lines)
        .withColumn("class", line_category)
        .groupBy("file_name", "file_kind")
        .agg(F.count("*").alias("n_lines"), *count_exprs)
        .withColumn("passes_strict", F.col("n_short") == 0)
    )


def split_key_values(lines: DataFrame) -> DataFrame:
    """Split every line at its first tab into ``line_key`` and ``line_value``."""
    fields = {
        "line_key": text.before_tab(_line()),
        "line_value": text.after_tab(_line()),
    }
    return lines.withColumns(fields).drop("line_text")


def parse_title_votes(lines: DataFrame) -> DataFrame:
    """Extract the ``title`` from each ``user<TAB>title`` vote line."""
    return lines.filter(_line().contains("\t")).select(
        text.after_tab(_line()).alias("title")
    )


def find_invalid_vote_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_title_votes`` drops, with a ``reason``."""
    error_columns = {"reason": F.lit("no_tab"), "quarantined": F.lit(True)}
    return lines.filter(~_line().contains("\t")).withColumns(error_columns)


def _with_reasons(lines: DataFrame, numeric_ids: bool) -> DataFrame:
    reason = (
        F.when(_has_too_few_fields(), "too_few_fields")
        .when(_is_header(), None)
        .when(F.lit(numeric_ids) & _has_bad_id(), "bad_id")
        .when(~is_catalogue_file() & _has_bad_value(), "invalid_rating")
    )
    is_warning = F.col("reason") == "invalid_rating"
    return (
        with_file_kind(lines)
        .withColumn("reason", reason)
        .withColumn("quarantined", ~is_warning)
        .withColumn("rating_raw", F.when(is_warning, _field(3)))
    )


def _line() -> Column:
    return F.col("line_text")


def _field(position: int) -> Column:
    return text.field(_line(), position)


def _switch_on_file_kind(
    catalogue_expr: Column | None, ratings_expr: Column | None
) -> Column:
    return F.when(is_catalogue_file(), catalogue_expr).otherwise(ratings_expr)


def _has_too_few_fields() -> Column:
    return ~text.has_min_commas(_line(), 2)


def _is_header() -> Column:
    return _switch_on_file_kind(_field(1), _field(2)) == HEADER_ID


def _is_record() -> Column:
    return ~_has_too_few_fields() & ~_is_header()


def _has_bad_id() -> Column:
    return parse_id(_field(1)).isNull() | (
        ~is_catalogue_file() & parse_id(_field(2)).isNull()
    )


def _has_bad_value() -> Column:
    return _switch_on_file_kind(
        text.inner_fields(_line()) == "", parse_rating(_field(3)).isNull()
    )
