"""Compute corpus-wide n-gram counts and look them up for each token.

The counts of a large corpus are too big to broadcast, and one row per token would make the join far
larger than the corpus. Documents are therefore stored in *blocks* of hashed tokens. Each block
hash-partitions its distinct n-grams and local counts into requests to *shards*. A shard sums the
counts and responds in request order, so responses can omit the keys. Each block sends an n-gram
only once, regardless of its frequency.

The shard of a frequent n-gram would still receive a request from every block. With many blocks,
tree aggregation limits this fan-in: each *relay* merges the requests of several blocks into one and
fans the response back out. This adds an aggregation level without changing the counts.

N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from enum import IntEnum
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    from_binary_array,
    mix64,
    lengths_to_offsets,
)
from reeltally.llm.words import SPLIT_ON_WHITESPACE, TokenizedTexts
from reeltally.llm.workers import map_slices
from reeltally.sources.scratch import materialize

BLOCK_BYTES = 6 * 2**20

_BEGIN, _END = np.uint64(1), np.uint64(2)
_BLOCK_SCHEMA = (
    "role bigint, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, "
    "vocabulary binary, codes binary"
)
# Counts are serialized as one byte. This sentinel means the count is stored in the "large" column.
_OVERFLOW_MARKER = 255
_COUNTS_SCHEMA = "small binary, large binary"
_REQUEST_SCHEMA = (
    f"block bigint, shard bigint, role bigint, keys binary, {_COUNTS_SCHEMA}"
)
_RESPONSE_SCHEMA = f"block bigint, shard bigint, after_deletion boolean, n_types bigint, {_COUNTS_SCHEMA}"


class Role(IntEnum):
    """Whether a document's n-grams are counted, and whether they still count after deletion."""

    RETAINED = 0
    DELETED = 1
    UNCOUNTED = 2


def make_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize rows of ``doc_id``, ``text`` and ``role`` into single-role blocks.

    Materialize the result before use, because block IDs are nondeterministic.
    """
    blocks = map_slices(docs, _tokenize, _BLOCK_SCHEMA, BLOCK_BYTES)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def count_ngrams(
    blocks: DataFrame, n: int, n_shards: int, n_blocks: int, fan_in: int
) -> DataFrame:
    """Return the shard responses for each block's n-grams, to be decoded by ``Block.counts``.

    Blocks of deleted documents get a second response, flagged ``after_deletion``, that counts only
    the retained documents. Summed over all rows, ``n_types`` is the number of distinct n-grams
    counted. Each shard or relay receives at most about ``fan_in`` requests per role.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, not {fan_in}")
    requests = map_slices(
        blocks, partial(_build_requests, n, n_shards), _REQUEST_SCHEMA
    )
    return _resolve_requests(requests, n_blocks, fan_in).withColumn("n", F.lit(n))


def compute_shard_count(n_tokens: int, shard_tokens: int) -> int:
    """Return the number of shards needed to limit each to about ``shard_tokens`` requested keys."""
    return max(1, math.ceil(n_tokens / shard_tokens))


class Block:
    """A block's documents as a flat token array, with an end token after each document."""

    def __init__(self, row: pa.StructScalar):
        self.doc_ids = row["doc_ids"].values
        self.lengths = row["lengths"].values.to_numpy()
        self.firsts = lengths_to_offsets(self.lengths)[:-1]
        byte_planes = np.frombuffer(
            zstandard.decompress(row["codes"].as_buffer()), np.uint8
        )
        codes = np.ascontiguousarray(byte_planes.reshape(4, -1).T).view("<u4").ravel()
        self._tokens = np.frombuffer(row["vocabulary"].as_py(), np.uint64)[codes]

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, padding with ``fill_value``."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def counts(self, answers: pa.Table, n: int, n_shards: int) -> np.ndarray:
        """Return the corpus-wide count of the n-gram ending at each token."""
        answers = answers.filter(pc.equal(answers["n"], n)).sort_by("shard")
        codes, keys = self.distinct_ngrams(n)
        counts = np.empty(len(keys), np.int64)
        counts[_sort_by_shard(keys, n_shards)[0]] = _unpack_counts(answers)
        return counts[codes]

    def distinct_ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the n-grams. Return the code at each token and the distinct hashes."""
        keys = self._tokens
        for _ in range(n - 1):
            keys = mix64(self.previous(keys, _BEGIN) * GOLDEN_GAMMA + self._tokens)
        return pd.factorize(keys)


def _tokenize(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for role in docs["role"].unique().to_pylist():
        role_docs = docs.filter(pc.equal(docs["role"], role))
        tokens = TokenizedTexts(role_docs["text"], SPLIT_ON_WHITESPACE)
        codes, vocabulary = pd.factorize(
            np.insert(tokens.hashes(), tokens.offsets[1:], _END)
        )
        byte_planes = codes.astype("<u4").view(np.uint8).reshape(-1, 4).T
        single_row_offsets = np.array([0, len(role_docs)])
        yield pa.record_batch(
            {
                "role": [role],
                "doc_ids": to_list_array(role_docs["doc_id"], single_row_offsets),
                "lengths": to_list_array(tokens.counts + 1, single_row_offsets),
                "n_tokens": [len(codes)],
                "vocabulary": [vocabulary.tobytes()],
                "codes": [zstandard.compress(byte_planes.tobytes(), 1)],
            }
        )


def _sort_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort keys by shard (the request order) and the sorted shard IDs."""
    shards = (keys % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    return order, shards[order].astype(np.int64)


def _build_requests(
    n: int, n_shards: int, blocks: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for row in blocks.to_struct_array():
        codes, keys = Block(row).distinct_ngrams(n)
        order, shards = _sort_by_shard(keys, n_shards)
        offsets = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
        yield pa.record_batch(
            {
                "block": pa.repeat(row["block"], len(offsets) - 1),
                "shard": shards[offsets[:-1]],
                "role": pa.repeat(row["role"], len(offsets) - 1),
                "keys": to_binary_array(keys[order], offsets),
                **_pack_counts(np.bincount(codes)[order], offsets),
            }
        )


def _resolve_requests(
    questions: DataFrame, n_requesters: int, fan_in: int
) -> DataFrame:
    if n_requesters <= fan_in:
        return questions.groupBy("shard").applyInArrow(_answer, _RESPONSE_SCHEMA)
    n_relays = math.ceil(n_requesters / fan_in)
    relay_id = F.pmod(F.xxhash64("block"), F.lit(n_relays)) * len(Role) + F.col("role")
    grouped = questions.withColumn("relay", relay_id).groupBy("relay", "shard")
    responses = materialize(
        _resolve_requests(
            grouped.applyInArrow(_merge_requests, _REQUEST_SCHEMA), n_relays, fan_in
        )
    )
    return grouped.cogroup(responses.groupBy("block", "shard")).applyInArrow(
        _fan_out_responses, _RESPONSE_SCHEMA
    )


def _answer(questions: pa.Table) -> pa.Table:
    keys, offsets = from_binary_array(questions["keys"], np.uint64)
    codes, _ = pd.factorize(keys)
    local_counts = _unpack_counts(questions)
    request_roles = questions["role"].to_numpy()
    roles = np.repeat(request_roles.astype(np.int8), np.diff(offsets))

    total_counts = np.bincount(codes, local_counts * (roles != Role.UNCOUNTED)).astype(
        np.int64
    )
    pre_deletion = _build_responses(
        questions, total_counts[codes], offsets, False, np.count_nonzero(total_counts)
    )
    retained_counts = np.bincount(
        codes, local_counts * (roles == Role.RETAINED)
    ).astype(np.int64)
    post_deletion = _build_responses(
        questions, retained_counts[codes], offsets, True, 0
    )
    return pa.concat_tables(
        [pre_deletion, post_deletion.filter(request_roles == Role.DELETED)]
    )


def _merge_requests(questions: pa.Table) -> pa.Table:
    """Merge a relay's requests into one, summing the counts per key.

    Keys are sorted so that ``_fan_out_responses`` can reconstruct their order.
    """
    keys, codes = np.unique(
        from_binary_array(questions["keys"], np.uint64)[0], return_inverse=True
    )
    counts = np.bincount(codes, _unpack_counts(questions)).astype(np.int64)
    single_row_offsets = np.array([0, len(keys)])
    return pa.table(
        {
            "block": questions["relay"][:1],
            "shard": questions["shard"][:1],
            "role": questions["role"][:1],
            "keys": to_binary_array(keys, single_row_offsets),
            **_pack_counts(counts, single_row_offsets),
        }
    )


def _fan_out_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    """Split each response a relay received into one response per original request."""
    keys, offsets = from_binary_array(questions["keys"], np.uint64)
    _, codes = np.unique(keys, return_inverse=True)
    return pa.concat_tables(
        _build_responses(
            questions, _unpack_counts(answers.slice(i, 1))[codes], offsets, **metadata
        )
        for i, metadata in enumerate(
            answers.select(["after_deletion", "n_types"]).to_pylist()
        )
    )


def _build_responses(
    questions: pa.Table,
    counts: np.ndarray,
    offsets: np.ndarray,
    after_deletion: bool,
    n_types: int,
) -> pa.Table:
    """Build one response per request. ``n_types`` is set on the first row and is 0 elsewhere."""
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "after_deletion": pa.repeat(after_deletion, len(questions)),
            "n_types": np.pad([n_types], (0, len(questions) - 1)),
            **_pack_counts(counts, offsets),
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_idx = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    return {
        "small": to_binary_array(
            np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": to_binary_array(
            counts[overflow_idx], np.searchsorted(overflow_idx, offsets)
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = from_binary_array(table["small"])[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = from_binary_array(table["large"], np.int64)[0]
    return counts
