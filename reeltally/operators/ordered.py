"""Order-dependent operations that scale to groups of any size.

A plain window sorts each group in a single task. These operators either filter rows before the
shuffle or range-partition large groups into slices that are sorted in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from reeltally import settings
from reeltally.functions.numbers import floor_divide
from reeltally.operators.joins import (
    repartition_by_row_count,
    lookup_join,
    repartition_for_fanout,
)
from reeltally.session import SHUFFLE_PARTITIONS
from reeltally.sources.scratch import materialize

_BOUNDARIES_PER_PARTITION = 16
_RANGE_STRIDE = 65_536


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    For ``n`` up to 1,000 Spark also applies the limit before the shuffle, so each task shuffles
    at most ``n`` rows of a hot group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def top_overall(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows of the whole table, with a 1-based rank in ``place``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def add_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    include_current: bool = True,
) -> DataFrame:
    """Add a running ``F.sum``, ``F.min`` or ``F.max`` of ``value`` within each group.

    ``order_by`` is ascending with nulls first, and should be unique within a group: negate a
    number to sort descending, and aggregate duplicate rows beforehand. Each slice of a large group
    is scanned by its own task, starting with an extra row that aggregates all earlier slices.
    """
    marked = df.withColumns({"_value": value, "_is_row": F.lit(True)})
    sliced = _with_range_slices(marked, group_cols, order_by)
    start = Window.unboundedPreceding

    earlier_slices = (
        Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(start, -1)
    )
    prefix_aggregates = (
        sliced.filter("_is_cut")
        .groupBy(*group_cols, "_slice")
        .agg(agg_func("_value").alias("_value"))
        .withColumn("_value", agg_func("_value").over(earlier_slices))
    )
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(
        "_is_row", *order_by
    )
    running_window = slice_window.rowsBetween(start, 0 if include_current else -1)
    return (
        sliced.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(running_window))
        .filter("_is_row")
        .select(*df.columns, output_col)
    )


def add_row_number(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a 1-based row number per group. See ``add_running_aggregate`` for the ordering rules."""
    return add_running_aggregate(
        df, output_col, F.sum, F.lit(1).cast("long"), group_cols, order_by
    )


def close_periods(periods: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``valid_to`` as the group's next ``valid_from``. A null ``valid_from`` sorts first."""
    start = F.col("valid_from")
    latest_first = [start.isNull(), -F.unix_micros(start)]
    return add_running_aggregate(
        periods,
        "valid_to",
        F.min,
        start,
        group_cols,
        latest_first,
        include_current=False,
    )


def join_as_of(
    df: DataFrame, periods: DataFrame, on: str, at: str, row_id: str
) -> DataFrame:
    """Join each row to its key's period with the latest ``valid_from`` at or before ``at``.

    Rows and periods are scanned as one timeline per key. A range join would instead compare
    every row of a key with every period of that key.
    """
    attribute_cols = [
        name for name in periods.columns if name not in (on, "valid_from")
    ]
    period_starts = periods.select(
        on,
        F.col("valid_from").alias(at),
        F.struct("valid_from", *attribute_cols).alias("_period"),
    )
    timeline = df.unionByName(period_starts, allowMissingColumns=True)
    is_input_row = F.col("_period").isNull()
    return (
        add_running_aggregate(
            timeline,
            "_in_force",
            F.max,
            F.col("_period"),
            [on],
            [at, is_input_row, row_id],
        )
        .filter(is_input_row)
        .select(*df.columns, *[f"_in_force.{name}" for name in attribute_cols])
    )


def group_for_lists(df: DataFrame, n_rows: int, *group_cols: str) -> GroupedData:
    """Group up to ``n_rows`` rows for collecting bounded lists, in partitions that fit in memory.

    Partial list aggregation does not shrink a shuffle, so the rows are repartitioned first. Each
    task holds its partition twice, as rows and as lists.
    """
    return repartition_by_row_count(df, 2 * n_rows, *group_cols).groupBy(*group_cols)


def collect_in_chunks(
    df: DataFrame,
    output_col: str,
    fields: Sequence[str],
    group_cols: Sequence[str],
    chunk_size: int,
) -> DataFrame:
    """Collect each group's sorted items, keeping duplicates, into lists of at most ``chunk_size``.

    An item is the value of a single field, or a struct of several. Returns the group columns, a
    0-based ``chunk_no`` and the list. Duplicates are run-length encoded and only expanded inside
    their chunk. Counts are materialized because ``add_running_aggregate`` reads them three times.
    """
    item_counts = materialize(
        df.groupBy(*group_cols, *fields).agg(F.count("*").alias("copies"))
    )
    with_offsets = add_running_aggregate(
        item_counts, "end", F.sum, F.col("copies"), group_cols, fields
    )
    start = F.col("end") - F.col("copies")
    end = F.col("end")
    chunk = F.col("chunk_no")
    item = F.struct(*fields) if len(fields) > 1 else F.col(fields[0])
    run_length = (
        F.least(end, (chunk + 1) * chunk_size) - F.greatest(start, chunk * chunk_size)
    ).cast("int")
    runs = F.sort_array(F.collect_list(F.struct(item.alias("item"), "copies")))
    items = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run["item"], run["copies"]))
    )
    chunked = explode_range(
        with_offsets,
        "chunk_no",
        floor_divide(start, chunk_size),
        floor_divide(end - 1, chunk_size),
    )
    chunk_runs = chunked.select(
        *group_cols, chunk.cast("int"), *fields, run_length.alias("copies")
    )
    return group_for_lists(
        chunk_runs, item_counts.count(), *group_cols, "chunk_no"
    ).agg(items.alias(output_col))


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column, shuffle: bool = False
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive, in bounded strides.

    With ``shuffle`` the strides are repartitioned first, to spread a long range across tasks.
    """
    starts = F.explode(F.sequence(first, F.col("_last"), F.lit(_RANGE_STRIDE)))
    strides = df.withColumn("_last", last).withColumn("_start", starts)
    if shuffle:
        strides = repartition_for_fanout(strides, *strides.columns)
    numbers = F.sequence(
        "_start", F.least(F.col("_start") + (_RANGE_STRIDE - 1), "_last")
    )
    return strides.select(*df.columns, F.explode(numbers).alias(output_col))


def _with_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``_slice``, non-decreasing in sort order, and ``_is_cut``, true if the group was split.

    Boundaries are sampled by hash, so their number is proportional to group size and they are
    stable across task retries. More than a few slices per shuffle partition would add no
    parallelism, which bounds the broadcast. Sampling only picks boundaries: no rows are dropped.
    """
    n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    search_steps = (_BOUNDARIES_PER_PARTITION * n_partitions).bit_length()
    sort_key = F.struct(
        *[_to_column(column).alias(f"by{i}") for i, column in enumerate(order_by)]
    )
    df = df.withColumn("_position", sort_key)
    sample_hash = F.xxhash64(*group_cols, "_position")
    boundaries = (
        df.filter(
            F.pmod(sample_hash, F.lit(settings.SLICE_ROWS.get(df.sparkSession))) == 0
        )
        .select(*group_cols, "_position")
        .distinct()
        .orderBy(sample_hash, *group_cols, "_position")
        .limit(2**search_steps - 1)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
        .filter(F.size("_cuts") > 1)
    )
    if group_cols:
        sliced = lookup_join(df, F.broadcast(boundaries), list(group_cols))
    else:
        sliced = df.withColumn("_cuts", boundaries.scalar())

    # Binary search for the number of boundaries at or before the row's sort key.
    sliced = sliced.withColumn("_slice", F.lit(0))
    for step in (2**power for power in reversed(range(search_steps))):
        reached_boundary = f"get(_cuts, _slice + {step - 1}) <= _position"
        sliced = sliced.withColumn(
            "_slice", F.expr(f"_slice + if({reached_boundary}, {step}, 0)")
        )
    return sliced.withColumn("_is_cut", F.col("_cuts").isNotNull()).drop(
        "_cuts", "_position"
    )


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
