"""Take catalogue titles such as ``"Harbor, The (1994)"`` apart."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRAILING_YEAR_PATTERN = r"\(([0-9]{4})\)\z"


def min_non_empty(text: Column | str) -> Column:
    """Aggregate to the smallest non-null, non-empty string in byte order, or '' if none exists."""
    return F.coalesce(F.min(F.nullif(text, F.lit(""))), F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def unquote(title: Column) -> Column:
    """Undo CSV quoting: strip enclosing double quotes and unescape embedded ones."""
    text = F.trim(title)
    is_quoted = text.startswith('"') & text.endswith('"') & (F.length(text) > 1)
    inner_text = text.substr(F.lit(2), F.length(text) - 2)
    return F.when(
        is_quoted, F.trim(F.replace(inner_text, F.lit('""'), F.lit('"')))
    ).otherwise(text)


def release_year(title: Column) -> Column:
    """Extract the trailing parenthesized year from an unquoted title, or null if there is none."""
    return F.regexp_extract(title, _TRAILING_YEAR_PATTERN, 1).try_cast("int")


def display_name(title: Column) -> Column:
    """Strip the trailing year from an unquoted title and move a trailing article to the front."""
    name = F.trim(F.regexp_replace(title, _TRAILING_YEAR_PATTERN, ""))
    return F.trim(F.regexp_replace(name, r"(?s)\A(.*), (The|An|A)\z", "$2 $1"))


def release_decade(title: Column) -> Column:
    """Return the decade of a title's last parenthesized year, such as '1990s', or 'unknown'."""
    digits = F.regexp_extract(title, r"(?s)\A.*\(([0-9]{3})[0-9]\)", 1)
    return F.when(digits == "", "unknown").otherwise(F.concat(digits, F.lit("0s")))


def normalize_title(title: Column) -> Column:
    """Remove double quotes, trim spaces and lowercase ASCII letters only."""
    stripped = F.trim(F.replace(title, F.lit('"'), F.lit("")))
    return F.translate(stripped, ascii_uppercase, ascii_lowercase)
