"""Physical plan tests covering scans, shuffles and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from reeltally import settings
from reeltally.jobs import discover_jobs
from reeltally.operators import delivery
from reeltally.operators.catalogue import titles, with_titles
from reeltally.operators.joins import lookup_join
from reeltally.operators.ordered import add_row_number
from reeltally.operators.pairs import tiled_pairs
from reeltally.operators.twins import find_similar_accounts
from reeltally.session import configured
from reeltally.sources.text import read_lines
from tests.helpers import assert_same_rows, collect_rows, write_files

SMALL_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_ratings(spark):
    """Return skewed ratings in which one movie accounts for a third of the rows."""
    movie_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return (
        spark.range(150_000, numPartitions=16)
        .select("id", movie_id)
        .toDF("user_id", "movie_id")
    )


def max_task_row_share(df, *required_columns):
    """Return the largest fraction of rows produced by a single task in the final stage."""
    arrow_table = df.select(
        F.spark_partition_id().alias("task"), *required_columns
    ).toArrow()
    return max(arrow_table["task"].value_counts().field("counts").to_pylist()) / len(
        arrow_table
    )


def test_favourite_counts_aggregates_before_shuffle_and_join(spark, sample, plan_of):
    plan = plan_of(discover_jobs()["favourite_counts"](spark, sample))
    assert not re.search(
        "SinglePartition|Python|Arrow|NestedLoop|Cartesian|rated_at|genres", plan
    )
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id)]" in plan
    assert re.search(
        r"(?s)Join.*partial_count.*hashpartitioning\(user_id.*partial_min", plan
    )


@pytest.mark.parametrize("name", ["user_top_movies", "favourites_by_genre"])
def test_top_n_limit_is_applied_before_shuffle(spark, odd, plan_of, name):
    assert re.search(
        "WindowGroupLimit .*Partial", plan_of(discover_jobs()[name](spark, odd))
    )


@pytest.mark.filterwarnings("ignore:hot keys")
@pytest.mark.parametrize(
    "name", ["collect_movie_ratings", "feed_titles_as_of", "repeat_raters"]
)
def test_range_boundary_search_uses_codegen_to_avoid_copies(spark, odd, plan_of, name):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = plan_of(discover_jobs()[name](spark, odd))
    node_prefixes = re.findall(r"(\S+) Project .*_cuts", plan)
    assert node_prefixes and all(prefix.startswith("*(") for prefix in node_prefixes)


def test_catalogue_scan_skips_rating_files(spark, tmp_path):
    # The rating file is deliberately unreadable: it has a .gz extension but is not compressed.
    write_files(
        tmp_path, {"movies.csv": "1,One,Drama\n", "ratings.gz": "not compressed"}
    )
    movies = delivery.catalogue_fields(read_lines(spark, [str(tmp_path)]))
    assert collect_rows(movies.select("title")) == [("One",)]


def test_join_splits_hot_key_across_tasks(spark, hot_ratings):
    movies = (
        spark.range(2000)
        .select(F.col("id") % 1000, F.lit("x"))
        .toDF("movie_id", "title")
    )
    with configured(spark, SMALL_TASKS_CONF):
        plain_join = hot_ratings.join(titles(movies), "movie_id", "left")
        assert max_task_row_share(plain_join, "user_id", "title") > 0.33
        assert (
            max_task_row_share(with_titles(hot_ratings, movies), "user_id", "title")
            < 0.1
        )


def test_lookup_join_warns_when_skew_join_is_disabled(spark, hot_ratings):
    skew_join_disabled = configured(
        spark, {"spark.sql.adaptive.skewJoin.enabled": False}
    )
    with skew_join_disabled, pytest.warns(UserWarning, match="hot keys"):
        lookup_join(hot_ratings, hot_ratings.select("movie_id"), "movie_id")


@pytest.mark.filterwarnings("ignore:hot keys")
def test_hot_key_is_salted_when_aqe_is_disabled(spark, hot_ratings):
    movies = (
        spark.range(2000)
        .select(F.col("id") % 1000, F.lit("x"))
        .toDF("movie_id", "title")
    )
    with configured(spark, SMALL_TASKS_CONF | {"spark.sql.adaptive.enabled": False}):
        assert (
            max_task_row_share(with_titles(hot_ratings, movies), "user_id", "title")
            < 0.2
        )


@pytest.mark.filterwarnings("ignore:hot keys")
@pytest.mark.parametrize(
    "how, n_rows",
    [
        ("left", 300),
        ("inner", 300),
        ("left_semi", 300),
        ("left_anti", 300),
        ("left", 0),
    ],
)
def test_salted_join_matches_unsalted_join(spark, how, n_rows):
    """There are three hot keys: null and 1 match two lookup rows each, and -1 matches none."""
    key_expr = (
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE id END AS key"
    )
    skewed_df = spark.range(n_rows, numPartitions=5).selectExpr(
        key_expr, "id % 7 AS value"
    )
    lookup_df = spark.range(100).selectExpr(
        "int(nullif(id % 50, 0)) AS key", "id AS detail"
    )
    expected = collect_rows(lookup_join(skewed_df, lookup_df, "key", how))
    with configured(spark, {"spark.sql.adaptive.skewJoin.enabled": False}):
        assert_same_rows(lookup_join(skewed_df, lookup_df, "key", how), expected)


def test_sort_splits_hot_key_across_tasks(spark, hot_ratings):
    with configured(spark, SMALL_TASKS_CONF | {settings.SLICE_ROWS.key: 500}):
        numbered_df = add_row_number(hot_ratings, "place", ["movie_id"], ["user_id"])
        assert max_task_row_share(numbered_df, "place") < 0.1


def test_pair_generation_splits_large_group_across_tasks(spark):
    members = spark.range(1500).withColumn("group", F.floor(F.col("id") / 1500))
    with configured(spark, {settings.TILE_SIZE.key: 50}):
        assert (
            max_task_row_share(tiled_pairs(members, "group", F.col("id")), "left")
            < 0.25
        )


def test_users_sharing_only_popular_movies_are_not_compared(spark):
    """All 50,000 users rate the same seven popular movies, plus three unique to each user."""
    user_id = F.floor(F.col("id") / 10)
    rating_idx = F.col("id") % 10
    base_ratings = spark.range(500_000).select(
        user_id, F.when(rating_idx < 7, rating_idx).otherwise(F.col("id"))
    )
    similar_user_ratings = spark.range(-1, 10).select(F.lit(-1), "id")
    ratings = base_ratings.union(similar_user_ratings).toDF("user_id", "movie_id")
    assert collect_rows(find_similar_accounts(ratings)) == [(-1, 0, 10, 10 / 11)]
