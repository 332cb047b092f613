"""Build the favourites report: a text file of favourite titles grouped by user count.

The ``*_from_folder(s)`` functions are the entry points for raw files. The jobs at the end apply
the same logic to deliveries already stored as tables of raw lines. Ids are compared as raw
strings, without normalisation.

Each run overwrites its output folder with the report file and a ``_problems`` table containing
quarantined lines and invalid ratings. Spark ignores names that start with ``_``, so reading the
folder returns only the report.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.titles import null_to_empty
from reeltally.operators import delivery
from reeltally.operators.favourites import count_titles, pick_favourites
from reeltally.operators.joins import union_labelled
from reeltally.operators.movie_ratings import explode_lists
from reeltally.operators.ratings import count_by, parse_ratings, rejected_ratings
from reeltally.operators.report import report_fragments, report_rows
from reeltally.plans._inputs import read_identified_ratings, read_movies
from reeltally.plans.favourites import favourite_counts
from reeltally.plans.stages import STAGES, counts_from_stage, save_stages
from reeltally.sources.folders import require_no_overlap
from reeltally.sources.scratch import materialize, workspace
from reeltally.sources.tables import (
    SCHEMAS,
    output_folder,
    read_checked,
    read_table,
    replace_table,
    create_local_dataframe,
)
from reeltally.sources.text import read_lines, read_report, write_report

log = logging.getLogger(__name__)

PROBLEMS = "_problems"


def report_from_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    stage_dir: str | None = None,
    positive_only: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Write the report for a folder of catalogue and rating files, and return its rows.

    See ``report_from_lines`` for the options.
    """
    for target_dir in filter(None, [output_dir, stage_dir]):
        require_no_overlap(spark, target_dir, [input_dir])
    lines = read_lines(spark, [input_dir])
    return report_from_lines(lines, output_dir, stage_dir, positive_only, strict)


def report_from_lines(
    lines: DataFrame,
    output_dir: str,
    stage_dir: str | None = None,
    positive_only: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Write the report for raw input lines and return its rows.

    If ``stage_dir`` is set, every intermediate result is saved there. If ``positive_only`` is
    false, zero and negative ratings are also eligible as favourites. In ``strict`` mode, a line
    with too few fields raises ``MalformedInputError`` before any output is written; otherwise
    such lines are quarantined.
    """
    if stage_dir is None:
        if strict:
            delivery.validate_field_counts(lines)
        picks = pick_favourites(
            parse_ratings(delivery.rating_fields(lines)), positive_only
        )
        title_counts = count_titles(picks, delivery.catalogue_fields(lines))
        return publish(title_counts, delivery.find_problem_lines(lines), output_dir)

    require_no_overlap(lines.sparkSession, output_dir, [stage_dir])
    with workspace(lines.sparkSession) as checkpoint:
        movies, ratings, problems = delivery.parse_delivery(lines, checkpoint)
        if strict:
            delivery.validate_field_counts(problems)
        stages = save_stages(ratings, checkpoint(movies), stage_dir, positive_only)
        return publish(stages["title_counts"], problems, output_dir)


def report_from_stage(spark: SparkSession, stage: str, output_dir: str) -> DataFrame:
    """Resume the report from a stage saved by a previous run, and return its rows.

    Only that stage is read. If it is missing, is incomplete or has an unexpected schema, the run
    raises ``InvalidInputError`` and leaves any existing report unchanged.
    """
    require_no_overlap(spark, output_dir, [stage])
    empty_problems = create_local_dataframe(spark, [], "reason string")
    return publish(counts_from_stage(spark, stage), empty_problems, output_dir)


def report_from_list_folder(
    spark: SparkSession, lists_dir: str, output_dir: str
) -> DataFrame:
    """Write the report for a Parquet table of per-movie rating lists, and return its rows.

    Ratings may be strings or, as written by ``cogroup_movie_ratings``, numbers.
    """
    require_no_overlap(spark, output_dir, [lists_dir])
    entries = explode_lists(_read_lists(spark, lists_dir))
    ratings = parse_ratings(entries).withColumn("lacks_id", F.col("movie_id").isNull())
    picks = pick_favourites(ratings, tie_break=["lacks_id", "movie_id", "title"])
    title_counts = count_by(
        picks.withColumn("title", null_to_empty("title")), "title", "n_users"
    )
    return publish(title_counts, rejected_ratings(entries), output_dir)


def report_from_pick_folders(
    spark: SparkSession, input_dirs: Sequence[str], output_dir: str
) -> DataFrame:
    """Write one report for several folders of ``user<TAB>title`` files, and return its rows."""
    require_no_overlap(spark, output_dir, input_dirs)
    return report_from_pick_lines(read_lines(spark, input_dirs), output_dir)


def report_from_pick_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the report, counting each line containing a tab as one vote, and return its rows."""
    title_counts = count_by(delivery.parse_title_votes(lines), "title", "n_users")
    return publish(title_counts, delivery.find_invalid_vote_lines(lines), output_dir)


def publish(title_counts: DataFrame, problems: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the report and problems table in the output folder, and return the report's rows.

    The report is materialized first, so a failure caused by bad input preserves the previous one.
    """
    fragments = materialize(report_fragments(title_counts))
    write_report(fragments, output_dir)
    if n_problems := replace_table(problems, f"{output_dir}/{PROBLEMS}").count():
        log.warning(
            "%d input rows need attention; see %s/%s", n_problems, output_dir, PROBLEMS
        )
    return report_rows(fragments)


def favourite_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the favourites report for a delivery.

    Returns the report's lines as ``n_users`` and ``titles``. Unless ``strict`` is set, lines with
    too few fields are quarantined rather than failing the run.
    """
    output_dir = output_folder(spark, data_dir, output_dir, "report")
    return report_from_lines(
        read_table(spark, data_dir, "input_lines"), output_dir, strict=strict
    )


def favourite_report_any(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the report for a delivery, selecting favourites from all valid ratings.

    Users whose highest rating is zero or negative still count towards that movie's title. Users
    with no valid rating are excluded. Writes the ``report`` and ``stages`` subfolders.
    """
    folder = output_folder(spark, data_dir, output_dir, "report")
    lines = read_table(spark, data_dir, "input_lines")
    return report_from_lines(
        lines,
        f"{folder}/report",
        f"{folder}/stages",
        positive_only=False,
        strict=strict,
    )


def favourite_report_staged(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the report for a delivery, keeping each intermediate table for inspection.

    Writes ``stages`` and ``report``, then reads the report file back and returns it as ``line_no``
    (1-based) and ``line_text``.
    """
    folder = output_folder(spark, data_dir, output_dir, "report")
    lines = read_table(spark, data_dir, "input_lines")
    report_from_lines(lines, f"{folder}/report", f"{folder}/stages", strict=strict)
    return read_report(spark, f"{folder}/report").orderBy("line_no")


def resume_report_from_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the stages of a delivery's report, then resume the report from each one independently.

    Returns the three identical reports as ``from_stage``, ``n_users`` and ``titles``.
    """
    folder = output_folder(spark, data_dir, output_dir, "report")
    lines = read_table(spark, data_dir, "input_lines")
    report_from_lines(lines, f"{folder}/report", f"{folder}/stages")
    reports_by_stage = {
        name: report_from_stage(
            spark, f"{folder}/stages/{name}", f"{folder}/from_{name}"
        )
        for name in STAGES
    }
    return union_labelled(reports_by_stage, "from_stage").select(
        "from_stage", "n_users", "titles"
    )


def favourite_report_from_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report for archived rating lists whose source files are no longer available.

    Each list supplies its own title. Rating ties are broken by ascending movie id (nulls last),
    then by ascending title.
    """
    output_dir = output_folder(spark, data_dir, output_dir, "report")
    return report_from_list_folder(
        spark, f"{data_dir}/rating_lists.parquet", output_dir
    )


def favourite_report_from_picks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one report from the favourites that other sites computed for their own users.

    Every ``user<TAB>title`` line counts as a vote, including duplicates, because user names are
    not comparable across sites. Lines without a tab are quarantined.
    """
    output_dir = output_folder(spark, data_dir, output_dir, "report")
    return report_from_pick_lines(read_table(spark, data_dir, "pick_lines"), output_dir)


def sink_key_value_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report file for the stored tables, and read it back as keys and values.

    Line breaks in titles are replaced with spaces, and those titles go in the problems table.
    """
    output_dir = output_folder(spark, data_dir, output_dir, "report")
    invalid_ratings = rejected_ratings(read_table(spark, data_dir, "ratings"))
    multiline = read_movies(spark, data_dir).filter(F.col("title").contains("\n"))
    multiline = multiline.select(
        "movie_id", "title", F.lit("line_break").alias("reason")
    )
    problems = invalid_ratings.unionByName(multiline, allowMissingColumns=True)
    publish(favourite_counts(spark, data_dir), problems, output_dir)
    return delivery.split_key_values(read_report(spark, output_dir))


def sink_stage_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the report stages for the stored tables and count rows and distinct titles in each."""
    folder = output_folder(spark, data_dir, output_dir, "stages")
    ratings = read_identified_ratings(spark, data_dir)
    stages = save_stages(ratings, read_movies(spark, data_dir), folder)
    stages["favourites"] = stages.pop("picks")
    return (
        union_labelled(
            {name: df.select("title") for name, df in stages.items()}, "stage"
        )
        .groupBy("stage")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("title").alias("n_titles"))
    )


def _read_lists(spark: SparkSession, lists_dir: str) -> DataFrame:
    """Read stored lists with ratings as strings. A null numeric rating means parsing failed."""

    def stringify_rating(pair: Column) -> Column:
        rating_raw = null_to_empty(pair["rating"].cast("string")).alias("rating_raw")
        return F.struct(pair["user_id"].alias("user_id"), rating_raw)

    schema = SCHEMAS["rating_lists"]
    if "rating:double" not in dict(spark.read.parquet(lists_dir).dtypes).get(
        "pairs", ""
    ):
        return read_checked(spark, lists_dir, schema)
    lists = read_checked(
        spark, lists_dir, schema.replace("rating_raw: string", "rating: double")
    )
    return lists.withColumn("pairs", F.transform("pairs", stringify_rating))
