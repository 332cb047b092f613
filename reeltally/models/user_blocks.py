"""Partition ratings into user blocks, for models that alternate between user and movie updates.

Joining user and movie values to the ratings in turn shuffles nearly one row per rating. A block
computes its users' values locally, so only movie values are shuffled: once to each block that has
raters of the movie, and once back. The load of a hot movie is spread over all blocks.

Movies are hash-partitioned into as many shards as there are blocks. A message between a shard and a
block is one row of arrays ordered by movie id. Each rating's index in those arrays (its slot) is
precomputed, so a sweep sends no ids to the blocks and does no id lookups there. Between sweeps,
movie values also stay in arrays within their shards.

Ratings are shuffled to blocks as arrays too, since they are narrow and Spark's overhead is per row.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reeltally import settings
from reeltally.session import configured
from reeltally.sources.scratch import materialize, materialize_iteration

BlockUpdateFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
ShardUpdateFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
ReduceFn = Callable[[pa.Table], pa.Table]

# With any smaller limit, Spark checks the Arrow batch size after every row. Rating batches are
# already bounded by row count.
_UNLIMITED_BATCH_BYTES_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1}

# Pickle this module's helpers by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class UserBlocks:
    """Ratings partitioned into user blocks, with a routing table to the movie shards.

    Each row of ``pieces`` is a chunk: all ratings of some users in one ``block``, as packed arrays.
    ``movies`` holds each ``movie_id`` with its ``shard``, rating count ``n`` and rating ``total``.
    Each row of ``routes`` holds the indices (``places``) in a shard of the movies one block rates.
    """

    n_blocks: int
    pieces: DataFrame
    routes: DataFrame
    movies: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, concurrent_sweeps: int = 1) -> "UserBlocks":
        """Split materialized ratings into the fewest blocks that use all cores and fit in memory."""
        return cls._of_folded(
            ratings, lambda table: table, ratings.count(), concurrent_sweeps
        )

    @classmethod
    def of_highest(
        cls, ratings: DataFrame, expected_rows: int | None = None
    ) -> "UserBlocks":
        """Build blocks of the ``highest_ratings`` without materializing those first.

        ``expected_rows`` only sets the number of deduplication tasks. If omitted, rows are counted.
        """
        return cls._of_folded(
            ratings, _keep_highest_ratings, expected_rows or ratings.count(), 1
        )

    @classmethod
    def _of_folded(
        cls,
        ratings: DataFrame,
        reduce_fn: ReduceFn,
        n_rows: int,
        concurrent_sweeps: int,
    ) -> "UserBlocks":
        spark = ratings.sparkSession
        with configured(spark, _UNLIMITED_BATCH_BYTES_CONF):
            packed = materialize(_pack_ratings(ratings, reduce_fn, n_rows))
        n_ratings = packed.agg(F.sum("n")).first()[0] or 0
        n_chunks = max(1, math.ceil(n_ratings / settings.SLICE_ROWS.get(spark)))
        n_blocks = max(
            min(
                n_chunks,
                math.ceil(spark.sparkContext.defaultParallelism / concurrent_sweeps),
            ),
            math.ceil(n_ratings / settings.BLOCK_RATINGS.get(spark)),
        )
        with_block = packed.withColumn("block", (F.col("turn") % n_blocks).cast("int"))
        chunks = materialize_iteration(packed, _assign_slots(with_block, n_blocks))
        routes = materialize(_build_routing_table(chunks, n_blocks))
        movies = materialize(
            _explode_route_movies(
                routes, ratings.schema["movie_id"].dataType.simpleString()
            )
        )
        return cls(n_blocks, chunks.drop("tallies"), routes, movies)

    def sweep(
        self,
        movies: DataFrame,
        value_exprs: Mapping[str, Column],
        block_update_fn: BlockUpdateFn,
        input_col: Literal["ratings", "totals"] = "ratings",
        shard_update_fn: ShardUpdateFn = lambda n, total, sums: sums,
        iterations: int = 1,
    ) -> DataFrame:
        """Scatter movie values to user blocks and sum the updates per movie under the same names.

        ``movies`` and the result are both ``self.movies`` with extra columns. ``block_update_fn``
        is called for each chunk and value column with three arrays: each user's rating count; the
        ``input_col`` data, either individual ratings or per-user totals; and the value of each
        rating's movie. It returns one update per rating.

        ``shard_update_fn`` computes the new movie values from ``n``, ``total`` and the summed
        updates. These feed the next iteration, for ``iterations`` in total.
        """
        names = list(value_exprs)

        def scatter(routes: pa.Table, shard: pa.Table) -> pa.Table:
            id_order = pc.sort_indices(shard["movie_id"]).to_numpy()
            positions = _unpack_arrays(routes["places"], np.int32)
            messages = {"to_block": routes["block"], "from_shard": routes["shard"]}
            for name in names:
                values = shard[name].to_numpy()[id_order]
                messages[name] = _pack_arrays(values[indices] for indices in positions)
            return pa.table(messages)

        def compute_updates(chunks: pa.Table, messages: pa.Table) -> pa.Table:
            order = pc.sort_indices(messages["from_shard"]).to_numpy()
            counts, slots = (
                _unpack_arrays(chunks[name], np.int32) for name in ("counts", "slots")
            )
            ratings = _unpack_arrays(chunks[input_col])
            updates = messages.select(["to_block", "from_shard"]).take(order)
            for name in names:
                shard_values = _unpack_arrays(messages[name])
                values = np.concatenate([shard_values[i] for i in order])
                sums = np.zeros(len(values))
                for user_counts, chunk_ratings, indices in zip(counts, ratings, slots):
                    np.add.at(
                        sums,
                        indices,
                        block_update_fn(
                            user_counts, chunk_ratings, values.take(indices)
                        ),
                    )
                end_offsets = np.cumsum([len(shard_values[i]) for i in order])
                updates = updates.append_column(
                    name, _pack_arrays(np.split(sums, end_offsets[:-1]))
                )
            return updates

        def gather(routes: pa.Table, updates: pa.Table) -> pa.Table:
            routes = routes.sort_by("block")
            positions = _unpack_arrays(routes["places"], np.int32)
            shard = pa.concat_tables(_deserialize_tables(routes["movies"]))
            n = shard["n"].to_numpy()
            total = shard["total"].to_numpy()
            for name in names:
                updates_by_block = dict(
                    zip(updates["to_block"].to_pylist(), _unpack_arrays(updates[name]))
                )
                sums = np.zeros(len(shard))
                for block, indices in zip(routes["block"].to_pylist(), positions):
                    np.add.at(sums, indices, updates_by_block[block])
                shard = shard.append_column(
                    name, pa.array(shard_update_fn(n, total, sums))
                )
            return shard

        def gather_and_scatter(routes: pa.Table, updates: pa.Table) -> pa.Table:
            return scatter(routes, gather(routes, updates))

        def group_by_partition(df: DataFrame, partition_col: str) -> GroupedData:
            # With only one partition, Spark would add another shuffle for the cogroup.
            return df.repartitionById(max(2, self.n_blocks), partition_col).groupBy(
                partition_col
            )

        value_cols = [value_exprs[name].cast("double").alias(name) for name in names]
        message_schema = ", ".join(
            ["to_block int, from_shard int", *[f"{name} binary" for name in names]]
        )
        blocks = group_by_partition(
            self.pieces.select("block", "counts", input_col, "slots"), "block"
        )
        shards = group_by_partition(self.routes, "shard")
        shard_inputs = group_by_partition(
            movies.select("shard", "movie_id", *value_cols), "shard"
        )
        for step in [scatter] + [gather_and_scatter] * (iterations - 1):
            block_inputs = group_by_partition(
                shards.cogroup(shard_inputs).applyInArrow(step, message_schema),
                "to_block",
            )
            shard_inputs = group_by_partition(
                blocks.cogroup(block_inputs).applyInArrow(
                    compute_updates, message_schema
                ),
                "from_shard",
            )
        output_schema = self.movies.withColumns(
            dict.fromkeys(names, F.lit(0.0))
        ).schema.toNullable()
        return shards.cogroup(shard_inputs).applyInArrow(gather, output_schema)


def _keep_highest_ratings(ratings: pa.Table) -> pa.Table:
    """Deduplicate by user and movie, keeping the highest rating."""
    highest = ratings.group_by(["user_id", "movie_id"], False).aggregate(
        [("rating", "max")]
    )
    return highest.rename_columns(["user_id", "movie_id", "rating"])


def _pack_ratings(ratings: DataFrame, reduce_fn: ReduceFn, n_rows: int) -> DataFrame:
    """Pack each chunk into a row of ``n`` ratings by user, with user ``counts`` and ``totals``.

    Each task splits one partition of users into chunks; ``turn`` assigns them to blocks
    round-robin. ``reduce_fn`` runs map-side, to limit skew from users who resubmit repeatedly, and
    again after the shuffle.
    """
    spark = ratings.sparkSession
    chunk_rows = settings.SLICE_ROWS.get(spark)
    task_rows = settings.TASK_ROWS.get(spark)
    n_partitions = max(
        math.ceil(n_rows / task_rows), spark.sparkContext.defaultParallelism
    )

    def partition_by_user(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(reduce_fn, _coalesce_batches(batches, task_rows)):
            buckets = _hash_buckets(table["user_id"].combine_chunks(), n_partitions)
            table = table.take(pc.sort_indices(pa.array(buckets)))
            partition_ids, payloads = _serialize_by_bucket(table, buckets)
            yield pa.record_batch({"share": partition_ids, "parcel": payloads})

    def pack_partition(payloads: pa.Table) -> pa.Table:
        partition = reduce_fn(
            pa.concat_tables(_deserialize_tables(payloads["parcel"])).combine_chunks()
        )
        user_codes = _factorize(partition["user_id"])
        # Keep a user's equal ratings adjacent for better compression.
        order = np.argsort(user_codes << 32 | _factorize(partition["rating"]))
        rating_values = partition["rating"].to_numpy()[order]
        movie_ids = partition.select(["movie_id"]).take(order)
        counts = np.bincount(user_codes)
        user_offsets = np.cumsum(counts) - counts
        first_users = np.flatnonzero(np.diff(user_offsets // chunk_rows, prepend=-1))
        chunk_offsets = np.append(user_offsets[first_users], len(partition)).astype(
            np.int32
        )
        return pa.table(
            {
                "turn": payloads["share"][0].as_py() + np.arange(len(first_users)),
                "n": np.diff(chunk_offsets),
                "counts": _pack_arrays(
                    np.split(counts.astype(np.int32), first_users[1:])
                ),
                "totals": _pack_arrays(
                    np.split(
                        np.add.reduceat(rating_values, user_offsets), first_users[1:]
                    )
                ),
                "ratings": _pack_arrays(np.split(rating_values, chunk_offsets[1:-1])),
                "movie_ids": _serialize_slices(movie_ids, chunk_offsets),
            }
        )

    ratings = ratings.select("user_id", "movie_id", F.col("rating").cast("double"))
    partitioned = ratings.mapInArrow(
        partition_by_user, "share int, parcel binary"
    ).repartitionById(n_partitions, "share")
    schema = "turn bigint, n int, counts binary, totals binary, ratings binary, movie_ids binary"
    return partitioned.groupBy("share").applyInArrow(pack_partition, schema)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into non-empty tables of about ``target_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _factorize(values: pa.ChunkedArray) -> np.ndarray:
    """Encode values as zero-based integer codes, giving null its own code."""
    encoded = pc.dictionary_encode(values.combine_chunks(), null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64)


def _serialize_ipc(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _serialize_slices(table: pa.Table, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [_serialize_ipc(table[start:end]) for start, end in pairwise(offsets)],
        pa.binary(),
    )


def _serialize_by_bucket(
    table: pa.Table, buckets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the non-empty bucket ids and their payloads. ``table`` must be sorted by bucket."""
    sizes = np.bincount(buckets)
    bucket_ids = np.flatnonzero(sizes).astype(np.int32)
    return bucket_ids, _serialize_slices(
        table, np.append(0, np.cumsum(sizes[bucket_ids]))
    )


def _deserialize_tables(payloads: Iterable[pa.BinaryScalar]) -> list[pa.Table]:
    return [pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in payloads]


def _even_split_offsets(n_rows: int, n_parts: int) -> np.ndarray:
    return (np.arange(n_parts + 1) * n_rows // n_parts).astype(np.int32)


def _assign_slots(packed: DataFrame, n_blocks: int) -> DataFrame:
    """Replace movie ids with ``slots``: indices into the block's movies, sorted by shard and id.

    Each block's per-movie rating counts and totals are serialized into one payload per shard. The
    payloads are distributed over the block's rows as ``tallies``.
    """

    def index_block(chunks: pa.Table) -> pa.Table:
        movie_ids = pa.concat_tables(_deserialize_tables(chunks["movie_ids"]))[
            "movie_id"
        ]
        movies = _assign_shards(pc.unique(movie_ids), n_blocks)
        ratings = _unpack_arrays(chunks["ratings"])
        slots = pc.index_in(movie_ids, movies["movie_id"]).to_numpy()
        slots = np.split(
            slots, np.cumsum([len(chunk_ratings) for chunk_ratings in ratings])[:-1]
        )
        n = np.zeros(len(movies), np.int64)
        total = np.zeros(len(movies))
        for chunk_ratings, indices in zip(ratings, slots):
            np.add.at(n, indices, 1)
            np.add.at(total, indices, chunk_ratings)
        movie_stats = pa.table({"movie_id": movies["movie_id"], "n": n, "total": total})
        shard_payloads = _serialize_by_bucket(movie_stats, movies["shard"].to_numpy())
        partial_aggs = pa.StructArray.from_arrays(shard_payloads, ["shard", "parcel"])
        offsets = _even_split_offsets(len(partial_aggs), len(chunks))
        return (
            chunks.select(["block", "counts", "totals", "ratings"])
            .append_column("slots", _pack_arrays(slots))
            .append_column("tallies", pa.ListArray.from_arrays(offsets, partial_aggs))
        )

    schema = (
        "block int, counts binary, totals binary, ratings binary, slots binary, "
        "tallies array<struct<shard: int, parcel: binary>>"
    )
    return (
        packed.repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(index_block, schema)
    )


def _build_routing_table(chunks: DataFrame, n_shards: int) -> DataFrame:
    """For each shard and block, find the indices (``places``) of the block's movies in the shard.

    The shard's ``movies``, sorted by id with their merged counts and totals, are distributed over
    its rows in block order.
    """

    def build_shard_routes(partial_aggs: pa.Table) -> pa.Table:
        partial_aggs = partial_aggs.sort_by("block")
        block_stats = _deserialize_tables(partial_aggs["parcel"])
        combined = pa.concat_tables(block_stats)
        movies = combined.group_by("movie_id", False).aggregate(
            [("n", "sum"), ("total", "sum")]
        )
        movies = movies.rename_columns(combined.column_names).sort_by("movie_id")
        positions = pc.index_in(
            combined["movie_id"], movies["movie_id"].combine_chunks()
        ).to_numpy()
        positions = np.split(
            positions, np.cumsum([len(stats) for stats in block_stats])[:-1]
        )
        movies = movies.add_column(
            1, "shard", pa.repeat(partial_aggs["shard"][0], len(movies))
        )
        return (
            partial_aggs.select(["shard", "block"])
            .append_column("places", _pack_arrays(positions))
            .append_column(
                "movies",
                _serialize_slices(
                    movies, _even_split_offsets(len(movies), len(block_stats))
                ),
            )
        )

    partial_aggs = chunks.select("block", F.inline("tallies")).repartitionById(
        n_shards, "shard"
    )
    schema = "shard int, block int, places binary, movies binary"
    return partial_aggs.groupBy("shard").applyInArrow(build_shard_routes, schema)


def _explode_route_movies(routes: DataFrame, id_type: str) -> DataFrame:
    """Deserialize the routing table's ``movies`` column into one row per movie."""

    def deserialize_movies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for movies in _deserialize_tables(batch["movies"]):
                yield from movies.to_batches()

    schema = f"movie_id {id_type}, shard int, n bigint, total double"
    return routes.select("movies").mapInArrow(deserialize_movies, schema)


def _assign_shards(ids: pa.Array, n_shards: int) -> pa.RecordBatch:
    """Assign distinct ids a ``shard`` and sort by shard and id. A null id sorts last in shard 0."""
    movies = pa.record_batch({"shard": _hash_buckets(ids, n_shards), "movie_id": ids})
    return movies.sort_by([("shard", "ascending"), ("movie_id", "ascending")])


def _hash_buckets(ids: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash each id to a bucket in ``[0, n_buckets)``. Null ids go to bucket 0."""
    buckets = np.zeros(len(ids), np.int32)
    hashes = pd.util.hash_array(np.asarray(ids.drop_null()))
    buckets[np.asarray(ids.is_valid())] = hashes % np.uint64(n_buckets)
    return buckets


def _pack_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Serialize each array to raw bytes so Spark can shuffle it without per-element overhead."""
    return pa.array([values.tobytes() for values in arrays], pa.binary())


def _unpack_arrays(
    column: pa.ChunkedArray, dtype: type = np.float64
) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype) for value in column]
