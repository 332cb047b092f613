"""Store a corpus as a single sequence of token ids, in patched frame-of-reference (PFOR) blocks.

Documents are concatenated in ascending ``doc_id`` order. Each task writes one range partition, a
*shard*, as *segments* of whole documents. A token store is a folder with two tables:

``segments``
    ``shard``; ``offset`` and ``n_tokens`` within the shard; ``doc_ids`` and their ``lengths``; the
    encoded ``blocks`` (see ``pfor``); and ``block_starts``, the block index.
``shards``
    The global offset, ``shard_start``, of each shard. This table is written last, so its presence
    marks the store as complete.

The container format is uncompressed Parquet, so that Spark commits each file atomically on any
file system and task retries leave no partial output.
"""

import functools
import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reeltally.llm import pfor
from reeltally.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
)
from reeltally.llm.words import WordCache
from reeltally.llm.workers import map_slices, iter_slices, text_or_empty

SEGMENT_TOKENS = 65_536

_SEGMENT_SCHEMA = (
    "offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "blocks binary, block_starts array<bigint>"
)
_ROW_GROUP_BYTES = 16 * 2**20
_SLICE_BYTES = 6 * 2**20

IdEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def write_texts(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, percentile: float = 90
) -> None:
    """Tokenize each ``text`` with a ``tokenizers`` file, append ``end_id`` and write the ids.

    No other special tokens are added. A null text is treated as empty and stored as just
    ``end_id``. Otherwise this behaves like ``write_ids``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = from_list_array(_get_text_encoder(definition.value)(texts))
        terminated_ids = np.insert(ids.view(np.uint32), offsets[1:], end_id)
        return terminated_ids, offsets + np.arange(len(offsets))

    _write(
        docs.select("doc_id", text_or_empty().alias("content")),
        tokenize,
        path,
        percentile,
    )


def write_ids(sequences: DataFrame, path: str, percentile: float = 90) -> None:
    """Write each row's ``ids``, integers from 0 to 2^32 - 1, to a path with no existing store.

    Rows are not deduplicated. Rows with a null ``doc_id`` sort first, and ties on ``doc_id`` are
    broken by content. A null list is treated as empty, and null elements are dropped. Empty input
    produces an empty store. Other columns are not read. Blocks are packed at the bit width that
    fits ``percentile`` percent of their values.
    """
    ids = F.array_compact(F.col("ids").cast("array<bigint>"))
    _write(
        sequences.select("doc_id", ids.alias("content")),
        _validate_ids,
        path,
        percentile,
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document, with ``doc_id``, its global ``start`` offset and ``n_tokens``.

    ``ids`` holds the token ids as little-endian uint32 bytes, ready to load into a tensor.
    """

    def decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for segment in batch.to_struct_array():
            ids = pfor.unpack(
                segment["blocks"].as_py(), segment["block_starts"].values.to_numpy()
            )
            offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + offsets[:-1],
                    "n_tokens": segment["lengths"].values,
                    "ids": to_binary_array(ids, offsets),
                }
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_slices(_read_segments_with_offsets(spark, path), decode, schema)


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the tokens at positions ``[start, end)`` as rows of ``start`` and an ``ids`` array.

    Only shards that overlap the range are read, and only overlapping blocks are decoded.
    """

    def decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for segment in batch.to_struct_array():
            base_offset = segment["start"].as_py()
            lo = max(start - base_offset, 0)
            hi = min(end - base_offset, segment["n_tokens"].as_py())
            first_block, n_skipped = divmod(lo, pfor.BLOCK_VALUES)
            last_block = (hi - 1) // pfor.BLOCK_VALUES
            block_starts = segment["block_starts"].values.to_numpy()[
                first_block : last_block + 1
            ]
            ids = pfor.unpack(segment["blocks"].as_py(), block_starts)[n_skipped:][
                : hi - lo
            ]
            yield pa.record_batch(
                {"start": [base_offset + lo], "ids": [ids.astype(np.int64)]}
            )

    def filter_overlapping(df: DataFrame, start_col: str) -> DataFrame:
        overlap_end = F.least(F.col(start_col) + F.col("n_tokens"), F.lit(end))
        return df.filter(F.greatest(start_col, F.lit(start)) < overlap_end)

    shards = filter_overlapping(spark.read.parquet(f"{path}/shards"), "shard_start")
    shard_filter = F.col("shard").between(
        *shards.agg(F.min("shard"), F.max("shard")).first()
    )
    segments = filter_overlapping(
        _read_segments_with_offsets(spark, path).filter(shard_filter), "start"
    )
    return map_slices(segments, decode, "start bigint, ids array<bigint>")


def _write(df: DataFrame, to_ids: IdEncoder, path: str, percentile: float) -> None:
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, not {percentile}"
        )
    df = df.withColumn("doc_id", F.col("doc_id").cast("long"))
    sorted_df = df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "content"
    )
    segments = map_slices(
        sorted_df, _ShardWriter(to_ids, percentile), _SEGMENT_SCHEMA, _SLICE_BYTES
    )
    writer = segments.withColumn("shard", F.spark_partition_id()).write
    writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(f"{path}/segments", compression="none")

    # There is one row per write task, so the unpartitioned window and its later broadcast are small.
    shards = (
        _read_segments(df.sparkSession, path).groupBy("shard").agg(F.sum("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_index = shards.toDF("shard", "n_tokens").withColumn(
        "shard_start", shard_start
    )
    shard_index.write.parquet(f"{path}/shards")


class _ShardWriter:
    """Encode one partition's documents as segments. Each task gets its own copy of this writer."""

    def __init__(self, to_ids: IdEncoder, percentile: float):
        self._to_ids = to_ids
        self._percentile = percentile
        self._n_written = 0

    def __call__(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, offsets = self._to_ids(docs["content"])
        first_doc_indices = np.unique(
            offsets[:-1] // SEGMENT_TOKENS, return_index=True
        )[1]
        doc_bounds = np.append(first_doc_indices, len(docs))
        token_bounds = offsets[doc_bounds]
        packed = [
            pfor.pack(ids[lo:hi], self._percentile)
            for lo, hi in itertools.pairwise(token_bounds)
        ]
        yield pa.record_batch(
            {
                "offset": self._n_written + token_bounds[:-1],
                "n_tokens": np.diff(token_bounds),
                "doc_ids": to_list_array(docs["doc_id"], doc_bounds),
                "lengths": to_list_array(np.diff(offsets), doc_bounds),
                "blocks": pa.array([blocks for blocks, _ in packed], pa.binary()),
                "block_starts": pa.array(
                    [starts for _, starts in packed], pa.list_(pa.int64())
                ),
            }
        )
        self._n_written += len(ids)


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, shard int").parquet(
        f"{path}/segments"
    )


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    shards = spark.read.parquet(f"{path}/shards").select("shard", "shard_start")
    segments = _read_segments(spark, path).join(F.broadcast(shards), "shard")
    return segments.withColumn("start", F.col("shard_start") + F.col("offset"))


def _validate_ids(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = from_list_array(lists)
    if (ids >> 32).any():
        raise ValueError("token ids must lie between 0 and 2^32 - 1")
    return ids, offsets


def _split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split before ASCII whitespace, and between a letter a-z and a following period or comma."""
    data, offsets = from_binary_array(texts)
    is_boundary = np.append(
        (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r"))), True
    )
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


@functools.lru_cache(maxsize=1)
def _get_text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return this worker's encoder, using a word cache if it gives the same ids on a probe text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        ids = [
            encoding.ids
            for chunk in iter_slices(texts, max_bytes=2**18)
            for encoding in tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    cache = WordCache(encode)

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        return cache.encode(*_split_words(texts))

    probe = pa.array([" One, two\tthree's\n\n4  five\r\x0b\x0csix... e.g.,  "])
    return encode_by_word if encode_by_word(probe).equals(encode(probe)) else encode
