"""Split raw input lines into fields.

Spark's CSV reader is not used because titles must be preserved verbatim: it would strip their
quotes and truncate them at an unquoted comma.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_min_commas(line: Column, min_commas: int) -> Column:
    """Return whether a line contains at least ``min_commas`` commas."""
    return F.substring_index(line, ",", min_commas) != line


def field(line: Column, position: int) -> Column:
    """Return the comma-separated field at a 1-based position, or null if it is missing."""
    prefix = F.substring_index(line, ",", position)
    if position == 1:
        return prefix
    return F.when(has_min_commas(line, position - 1), last_field(prefix))


def last_field(line: Column) -> Column:
    """Return the text after the last comma."""
    return F.substring_index(line, ",", -1)


def inner_fields(line: Column) -> Column:
    """Return the text between the first and last commas, including any embedded commas."""
    prefix_length = F.length(field(line, 1)) + 1
    return line.substr(
        prefix_length + 1,
        F.length(line) - prefix_length - F.length(last_field(line)) - 1,
    )


def before_tab(line: Column) -> Column:
    """Return the text before the first tab, or the whole line if there is no tab."""
    return F.substring_index(line, "\t", 1)


def after_tab(line: Column) -> Column:
    """Return the text after the first tab, including any later tabs, or '' if there is no tab."""
    return F.substr(line, F.length(before_tab(line)) + 2)
