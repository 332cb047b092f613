"""Build the report by grouping titles by their user count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.ordered import collect_in_chunks
from reeltally.sources.scratch import materialize

TITLES_PER_CHUNK = 1_000

# Spark requires a single value to be smaller than 2 GiB.
MAX_ROW_BYTES = 2_000_000_000

_FRAGMENT_BITS = 10
_ROW_TOO_LONG_MESSAGE = "the titles of one count do not fit in a row: use the report file or titles_by_count"


def report_fragments(title_counts: DataFrame) -> DataFrame:
    """Build report fragments of up to 1,024 ``titles``, sequenced by ``n_users`` and ``fragment``.

    Most of a catalogue can share one count, so the titles are sorted across tasks. Materialize the
    result before reading it twice: fragment boundaries are non-deterministic.
    """
    fragment_id = F.shiftright(F.monotonically_increasing_id(), _FRAGMENT_BITS)
    return (
        title_counts.orderBy("n_users", "title")
        .withColumn("fragment", fragment_id)
        .groupBy("n_users", "fragment")
        .agg(F.array_join(F.sort_array(F.collect_list("title")), " ").alias("titles"))
    )


def report_rows(fragments: DataFrame) -> DataFrame:
    """Merge materialized fragments into one row per count, ascending. Fails on oversized rows."""
    row_sizes = fragments.groupBy("n_users").agg(
        F.sum(F.octet_length("titles") + 1).alias("n_bytes")
    )
    is_within_limit = row_sizes.agg(F.max("n_bytes")).scalar() <= MAX_ROW_BYTES
    sorted_titles = F.sort_array(F.collect_list(F.struct("fragment", "titles")))[
        "titles"
    ]
    return (
        fragments.filter(F.assert_true(is_within_limit, _ROW_TOO_LONG_MESSAGE).isNull())
        .groupBy("n_users")
        .agg(F.array_join(sorted_titles, " ").alias("titles"))
        .orderBy("n_users")
    )


def build_report(title_counts: DataFrame) -> DataFrame:
    """Return one row per count, ascending, with its titles sorted and space-separated."""
    return report_rows(materialize(report_fragments(title_counts)))


def title_lists(title_counts: DataFrame) -> DataFrame:
    """Collect each count's ``titles``, ascending, into bounded lists numbered by ``chunk_no``."""
    return collect_in_chunks(
        title_counts, "titles", ["title"], ["n_users"], TITLES_PER_CHUNK
    )
