"""SentencePiece encoding with a max-plus parallel scan, and decoding.

An encoding is the best path through a lattice of pieces (see ``piece_model``). Large documents are
split into chunks at fixed offsets, even mid-word, so no single task searches the whole lattice:

1. The *state* at a chunk boundary is the piece that covers it. Each chunk yields a transfer matrix:
   the weight of the best path from every entry state to every exit state.
2. The max-plus matrix product is associative, so the matrices are combined by a balanced tree
   reduction. The down-sweep then recovers the best state at each boundary.
3. With both boundary states resolved, each chunk is backtraced independently.

A single-chunk document has no internal boundary, so it skips to the last step without a shuffle.
The resulting ids are independent of the chunk size.
"""

import itertools
from collections.abc import Iterator
from functools import partial, reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.arrays import from_list_array
from reeltally.llm.piece_model import ModelFile, PieceModel
from reeltally.llm.workers import (
    SLICE_BYTES,
    make_column_udf,
    map_slices,
    text_or_empty,
)
from reeltally.operators.joins import repartition_for_fanout
from reeltally.sources.scratch import materialize

CHUNK_SIZE = 32_768


def encode(docs: DataFrame, model_file: str, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Encode each ``text`` with a SentencePiece model, without BOS or EOS tokens.

    Returns one row per input row, including rows with a null or duplicate id: ``doc_id``, ``ids``,
    ``n_pieces`` and ``round_trip``, which is true if decoding the ids reproduces the text. It is
    false only when the model's normaliser is lossy, as it is for U+2581. Null text is treated as
    empty and produces no ids. Other columns are ignored.

    Texts over ``chunk_size`` bytes are split across tasks in chunks of ``chunk_size`` characters.
    """
    proto = _broadcast_model(docs.sparkSession, model_file)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    needs_chunking = F.coalesce(F.octet_length("text"), F.lit(0)) > chunk_size
    unchunked = map_slices(
        docs.filter(~needs_chunking).select("doc_id", text_or_empty()),
        partial(_encode_whole, proto),
        "doc_id bigint, ids array<int>, round_trip boolean",
    )
    chunked = _encode_in_chunks(docs.filter(needs_chunking), proto, chunk_size)
    n_pieces = F.size("ids").cast("long").alias("n_pieces")
    return unchunked.unionByName(chunked).select(
        "doc_id", "ids", n_pieces, "round_trip"
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null list is treated as empty. Null ids and control ids are skipped, out-of-vocabulary ids
    decode to the unknown-token marker, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    spark = encoded.sparkSession
    text = _decode_ids(
        spark, _broadcast_model(spark, model_file), F.array_compact("ids")
    )
    return encoded.select("doc_id", text.alias("text"))


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the max-plus matrix product: ``out[i, j] = max_k(left[i, k] + right[k, j])``."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def viterbi_path(matrices: list[np.ndarray]) -> list[int]:
    """Return the best state sequence through the transfer matrices, including both endpoints."""
    if len(matrices) == 1:
        return [
            int(i) for i in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = viterbi_path(
        [max_plus(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]


def _broadcast_model(spark: SparkSession, model_file: str) -> Broadcast:
    return spark.sparkContext.broadcast(ModelFile(Path(model_file).read_bytes()))


def _decode_ids(spark: SparkSession, proto: Broadcast, ids: Column) -> Column:
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return proto.value.model.decode(*from_list_array(id_lists))

    return F.make_valid_utf8(
        make_column_udf(spark, decode_batch, "binary")(ids).cast("string")
    )


def _encode_whole(proto: Broadcast, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    model = proto.value.model
    ids = model.encode(
        pa.array(map(model.normalise, docs["text"].to_pylist()), pa.string())
    )
    round_trip = pc.equal(
        model.decode(*from_list_array(ids)), docs["text"].cast(pa.binary())
    )
    yield pa.record_batch(
        {"doc_id": docs["doc_id"], "ids": ids, "round_trip": round_trip}
    )


def _encode_in_chunks(docs: DataFrame, proto: Broadcast, chunk_size: int) -> DataFrame:
    # A surrogate key distinguishes rows with the same id. Materializing the chunks keeps it stable.
    surrogate_key = F.monotonically_increasing_id().alias("serial")
    keyed_docs = docs.select(surrogate_key, "doc_id", text_or_empty()).withColumn(
        "digest", F.sha2("text", 256)
    )
    key_schema = "serial bigint, doc_id bigint, digest string, chunk bigint"
    schema = f"{key_schema}, window string, since bigint, until bigint"
    chunks = materialize(
        map_slices(keyed_docs, partial(_split_into_chunks, proto, chunk_size), schema)
    )
    chunks = repartition_for_fanout(chunks, "serial", "chunk")

    schema = "serial bigint, chunk bigint, entries array<bigint>, exits array<bigint>"
    matrices = map_slices(
        chunks,
        partial(_compute_transfer_matrices, proto),
        f"{schema}, weights array<double>",
    )
    schema = "serial bigint, chunk bigint, entry bigint, exit bigint"
    # Materialize so this step and the next cannot run in one task with a Python worker each.
    boundaries = materialize(
        matrices.groupBy("serial").applyInArrow(_resolve_boundary_states, schema)
    )

    resolved_chunks = chunks.join(boundaries, ["serial", "chunk"])
    paths = map_slices(
        resolved_chunks, partial(_backtrace, proto), f"{key_schema}, ids array<int>"
    )
    ids = F.flatten(F.sort_array(F.collect_list(F.struct("chunk", "ids")))["ids"])
    encoded = paths.groupBy("serial", "doc_id", "digest").agg(ids.alias("ids"))
    round_trip = F.sha2(
        _decode_ids(docs.sparkSession, proto, F.col("ids")), 256
    ) == F.col("digest")
    return encoded.select("doc_id", "ids", round_trip.alias("round_trip"))


def _split_into_chunks(
    proto: Broadcast, size: int, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks, ``window[since:until]``, padded by the maximum piece length."""
    model = proto.value.model
    size = max(size, model.longest)
    for row_index, text in enumerate(map(model.normalise, docs["text"].to_pylist())):
        boundaries = np.append(np.arange(0, max(len(text), 1), size), len(text))
        window_starts = np.maximum(boundaries[:-1] - model.longest, 0)
        keys = docs.select(["serial", "doc_id", "digest"]).take(
            np.full(len(window_starts), row_index)
        )
        yield pa.record_batch(
            dict(zip(keys.column_names, keys.columns))
            | {
                "chunk": np.arange(len(window_starts)),
                "window": [
                    text[a : b + model.longest]
                    for a, b in zip(window_starts, boundaries[1:])
                ],
                "since": boundaries[:-1] - window_starts,
                "until": boundaries[1:] - window_starts,
            }
        )


class _PathSegment(NamedTuple):
    """The lattice section between two boundaries in a window. Each state is a piece's span."""

    window: str
    entries: list[tuple[int, int]]
    exits: list[tuple[int, int]]

    def texts(self) -> set[str]:
        starts = {start for start, _ in self.entries}
        ends = {end for _, end in self.exits}
        return {self.window[start:end] for start in starts for end in ends}

    def matrix(self, model: PieceModel, paths: dict[str, np.ndarray]) -> np.ndarray:
        """Compute best-path weights between states, counting the entry piece but not the exit.

        If the best path for the text between two states passes through different states, so does
        the best path for the document, and the pair keeps a weight of negative infinity.
        """
        weights = np.full((len(self.entries), len(self.exits)), -np.inf)
        starts = dict(self.entries)
        ends = {end: start for start, end in self.exits}
        for start, end in itertools.product(starts, ends):
            ids = paths[self.window[start:end]]
            n_entry_ids = int(starts[start] > start)
            n_exit_ids = int(ends[end] < end)
            scored_ids, exit_ids = np.split(ids, [len(ids) - n_exit_ids])
            entry_state = start, start + model.lengths[ids[:n_entry_ids]].sum()
            exit_state = end - model.lengths[exit_ids].sum(), end
            if entry_state in self.entries and exit_state in self.exits:
                index = self.entries.index(entry_state), self.exits.index(exit_state)
                weights[index] = model.scores[scored_ids].sum()
        return weights


def _candidate_states(
    model: PieceModel, window: str, boundary: int
) -> list[tuple[int, int]]:
    """Return spans of pieces that may cover ``boundary``, or an empty span at a document's ends."""
    if boundary in (0, len(window)):
        return [(boundary, boundary)]
    return [
        (start, end)
        for start in range(max(boundary + 1 - model.longest, 0), boundary + 1)
        for end in range(boundary + 1, min(start + model.longest, len(window)) + 1)
        if end - start == 1 or window[start:end] in model.ids
    ]


def _get_path_segments(
    model: PieceModel, window: str, since: int, until: int
) -> list[_PathSegment]:
    """Return the segments of a chunk that determine its transfer matrix.

    Every path passes through the boundaries that no piece can span. The text between the first and
    last of these adds a constant weight to the whole matrix, so it need not be searched yet.
    """
    entries = _candidate_states(model, window, since)
    exits = _candidate_states(model, window, until)
    inner_start = max(end for _, end in entries)
    inner_end = exits[0][0]
    inner = window[inner_start:inner_end].encode()
    boundaries = np.flatnonzero(model.forced_cuts(np.frombuffer(inner, np.uint8)))[1:-1]
    if not len(boundaries):
        return [_PathSegment(window, entries, exits)]
    first = inner_start + len(inner[: boundaries[0]].decode())
    last = inner_end - len(inner[boundaries[-1] :].decode())
    return [
        _PathSegment(window, entries, [(first, first)]),
        _PathSegment(window, [(last, last)], exits),
    ]


def _compute_transfer_matrices(
    proto: Broadcast, chunks: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Compute each chunk's transfer matrix and the start offsets of its entry and exit states."""
    model = proto.value.model
    rows = chunks.select(["window", "since", "until"]).to_pylist()
    segments_by_chunk = [_get_path_segments(model, **row) for row in rows]
    matrices, texts, n_pending_chars = [], set(), 0
    for n_seen, segments in enumerate(segments_by_chunk, 1):
        new_texts = set().union(*(segment.texts() for segment in segments)) - texts
        texts |= new_texts
        n_pending_chars += sum(map(len, new_texts))
        if n_pending_chars > SLICE_BYTES or n_seen == len(segments_by_chunk):
            ids, offsets = from_list_array(
                model.encode(pa.array(list(texts), pa.string()))
            )
            paths = dict(zip(texts, np.split(ids, offsets[1:])))
            for pending in segments_by_chunk[len(matrices) : n_seen]:
                matrices.append(
                    reduce(
                        max_plus, [segment.matrix(model, paths) for segment in pending]
                    )
                )
            texts, n_pending_chars = set(), 0
    yield pa.record_batch(
        {
            "serial": chunks["serial"],
            "chunk": chunks["chunk"],
            "entries": [
                [start for start, _ in segments[0].entries]
                for segments in segments_by_chunk
            ],
            "exits": [
                [start for start, _ in segments[-1].exits]
                for segments in segments_by_chunk
            ],
            "weights": [matrix.ravel() for matrix in matrices],
        }
    )


def _resolve_boundary_states(matrices: pa.Table) -> pa.Table:
    """Return each chunk's entry and exit offsets on the best path through one document."""
    matrices = matrices.sort_by("chunk")
    entries = matrices["entries"].to_pylist()
    exits = matrices["exits"].to_pylist()
    flat_weights = (weights.values.to_numpy() for weights in matrices["weights"])
    states = viterbi_path(
        [values.reshape(len(rows), -1) for values, rows in zip(flat_weights, entries)]
    )
    return pa.table(
        {
            "serial": matrices["serial"],
            "chunk": matrices["chunk"],
            "entry": [starts[state] for starts, state in zip(entries, states)],
            "exit": [starts[state] for starts, state in zip(exits, states[1:])],
        }
    )


def _backtrace(proto: Broadcast, chunks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows = chunks.select(["window", "entry", "exit"]).to_pylist()
    texts = pa.array(
        [row["window"][row["entry"] : row["exit"]] for row in rows], pa.string()
    )
    keys = chunks.select(["serial", "doc_id", "digest", "chunk"])
    yield keys.append_column("ids", proto.value.model.encode(texts))
