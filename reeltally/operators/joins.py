"""Skew-aware join, repartitioning and union helpers."""

import math
import warnings
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally import settings
from reeltally.session import SHUFFLE_PARTITIONS, is_skew_join_enabled
from reeltally.sources.scratch import materialize

_LANE = "_lookup_lane"
_N_LANES = "_lookup_lanes"
_N_ROWS = "_lookup_rows"

# Rows sampled per slice: enough to estimate a key's row count to within about 25%.
_SAMPLES_PER_SLICE = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of ``df`` (many rows per key) to ``lookup_df`` (few rows per key).

    Spark broadcasts the lookup table if it is small, and otherwise splits a hot key's rows across
    tasks according to their size. This skew join optimisation only applies when both sides come
    directly from a shuffle and nothing downstream relies on the join's partitioning. A plain join
    against an aggregate on the same key meets neither condition and leaves the hot key in one
    task. A null-safe comparison partitions on its own expressions, so it meets both.

    If skew joins are not enabled in the session, hot keys are counted first and salted. That gives
    the same result at the cost of an extra pass. ``how`` is 'inner' or one of the left joins.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_skew_join_enabled(df.sparkSession):
        return _null_safe_join(df, lookup_df, keys, how)
    warnings.warn(
        "hot keys take an extra pass to find; see session.SKEW_SETTINGS", stacklevel=1
    )
    return _null_safe_join(
        *_salt_hot_keys(df, lookup_df, keys), [*keys, _LANE], how
    ).drop(_LANE)


def broadcast_if_small(materialized_df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to materialized, fixed-width rows if there are at most ``max_rows``."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def repartition_for_fanout(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before an operation that multiplies rows.

    Spark would otherwise coalesce the rows into a few tasks based on their current size.
    """
    return df.repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *cols)


def repartition_by_row_count(
    df: DataFrame, n_rows: int, *cols: Column | str
) -> DataFrame:
    """Repartition up to ``n_rows`` rows so that each partition can be aggregated in memory.

    Spark sizes partitions by compressed bytes, a small fraction of what narrow rows occupy in a
    hash table, and never uses more tasks than there are shuffle partitions.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(n_rows / settings.TASK_ROWS.get(spark))
    return df.repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *cols)


def separate_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split distinct rows into regular-key rows and hot-key rows (over ``SLICE_ROWS`` per key).

    Key sizes are estimated from a hash-based sample, which only affects the split: no rows are
    dropped. The number of keys larger than an average partition cannot exceed the shuffle
    partition count, which bounds the broadcast.
    """
    spark = df.sparkSession
    slice_rows = settings.SLICE_ROWS.get(spark)
    sample_interval = math.ceil(slice_rows / _SAMPLES_PER_SLICE)
    hot_keys = materialize(
        df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(sample_interval)) == 0)
        .groupBy(key)
        .agg((F.count("*") * sample_interval).alias(_N_ROWS))
        .filter(F.col(_N_ROWS) > slice_rows)
        .orderBy(F.desc(_N_ROWS), key)
        .limit(int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )
    return (
        _null_safe_join(df, F.broadcast(hot_keys), [key], "left_anti"),
        _null_safe_join(df, F.broadcast(hot_keys), [key], "left_semi"),
    )


def union_labelled(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same columns, recording each row's source table in ``label_col``."""
    labelled = [df.withColumn(label_col, F.lit(name)) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, labelled)


def _null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    aliases = {key: f"_detail_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of each hot key and replicate its lookup rows for every salt value.

    A key is hot if it has more rows than an average shuffle partition, so there are fewer hot keys
    to broadcast than partitions. The salt derives from the partition id and is stable on retry.
    """
    n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    key_counts = df.groupBy(*keys).agg(F.count("*").alias(_N_ROWS))
    salts_needed = F.ceil(
        F.col(_N_ROWS) * n_partitions / key_counts.agg(F.sum(_N_ROWS)).scalar()
    )
    hot_keys = materialize(
        key_counts.select(*keys, salts_needed.alias(_N_LANES)).filter(
            F.col(_N_LANES) > 1
        )
    )
    n_salts = F.coalesce(_N_LANES, F.lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined = _null_safe_join(side_df, F.broadcast(hot_keys), keys, "left")
        return joined.withColumn(_LANE, salt).drop(_N_LANES)

    return (
        with_salt(df, F.spark_partition_id() % n_salts),
        with_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )
