"""Test the max-plus encoder against the sentencepiece library."""

import itertools
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from reeltally.llm import pieces
from reeltally.llm.piece_model import load_model
from reeltally.llm.queries import PIECE_MODEL, sentencepiece_ids
from reeltally.llm.tables import tokenizer_file
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    read_sample_rows,
    table,
)

# Synthetic strings whose token boundaries depend on distant context in either direction.
UNBROKEN = [
    " " * 333,
    "a" * 501,
    "=" * 200 + "-" * 77,
    "thereinterest" * 30,
    " lead",
    "mark▁here",
]


def expected_rows(model_file, rows):
    processor = SentencePieceProcessor(model_file=model_file)
    encoded = (
        (doc_id, text or "", processor.encode(text or "")) for doc_id, text in rows
    )
    return [
        (i, tuple(ids), len(ids), processor.decode(ids) == text)
        for i, text, ids in encoded
    ]


def random_texts(alphabet, n_texts, length_limit):
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
        for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    """Write a synthetic unigram model over 'a' and 'b' in protobuf format and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )

    rng = random.Random(0)
    texts = ["".join(t) for n in range(1, 5) for t in itertools.product("ab", repeat=n)]
    vocab_bytes = encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(f"<0x{b:02X}>", 0, 6) for b in range(256)
    )
    for text in [*texts, "▁", "▁a"]:
        vocab_bytes += encode_piece(text, -rng.randrange(256, 2_048) / 256, 1)
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(
        vocab_bytes
        + encode_field(2, unigram_with_byte_fallback)
        + encode_field(3, preserve_whitespace)
    )
    return str(path)


def test_viterbi_path_matches_brute_force():
    rng = np.random.default_rng(0)
    for n_matrices in range(1, 8):
        sizes = rng.integers(1, 4, n_matrices + 1)
        matrices = [rng.normal(size=shape) for shape in itertools.pairwise(sizes)]
        path_scores = {
            path: sum(m[step] for m, step in zip(matrices, itertools.pairwise(path)))
            for path in itertools.product(*map(range, sizes))
        }
        assert tuple(pieces.viterbi_path(matrices)) == max(
            path_scores, key=path_scores.get
        )


def test_lattice_encoding_matches_sentencepiece_bpe():
    model = load_model(Path(tokenizer_file(PIECE_MODEL)).read_bytes())
    texts = [*model.ids, *random_texts(list(model.ids), 3_000, 6)]
    texts += random_texts(" -=ae\n", 999, 60)
    actual = model.encode(pa.array(map(model.normalise, texts))).to_pylist()
    assert actual == SentencePieceProcessor(
        model_file=tokenizer_file(PIECE_MODEL)
    ).encode(texts)


@pytest.mark.parametrize("chunk_size", [16, 101, pieces.CHUNK_SIZE])
def test_token_ids_are_independent_of_chunk_size(spark, chunk_size):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + UNBROKEN),
        (None, "no id " * 30),
        (None, "no id " * 30),
    ]
    if chunk_size == pieces.CHUNK_SIZE:
        rows += edge_case_rows()
    encoded_df = pieces.encode(
        documents(spark, rows), tokenizer_file(PIECE_MODEL), chunk_size
    )
    assert_same_rows(encoded_df, expected_rows(tokenizer_file(PIECE_MODEL), rows))


def test_unigram_encoding_has_optimal_score(spark, unigram_file):
    rows = list(enumerate(random_texts("ab" * 20 + " é", 30, 200)))
    processor = SentencePieceProcessor(model_file=unigram_file)

    def compute_scores(encoded):
        return [
            (i, sum(map(processor.get_score, ids)), round_trip)
            for i, ids, _, round_trip in encoded
        ]

    actual = pieces.encode(documents(spark, rows), unigram_file, chunk_size=9).collect()
    assert_same_rows(
        compute_scores(actual), compute_scores(expected_rows(unigram_file, rows))
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [1, 264, None, 2]),
        (4, [264, 99_999, -1]),
        (5, [264, 258]),
    ]
    encoded_df = table(spark, rows, "doc_id bigint, ids array<int>")
    expected = [(1, ""), (2, ""), (3, "a"), (4, "a ⁇  ⁇ "), (5, "a�")]
    assert_same_rows(pieces.decode(encoded_df, tokenizer_file(PIECE_MODEL)), expected)


def test_empty_table(spark):
    assert pieces.encode(documents(spark, []), tokenizer_file(PIECE_MODEL)).isEmpty()


def test_query_matches_sentencepiece(spark, sample):
    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    expected = expected_rows(tokenizer_file(PIECE_MODEL), rows)
    assert_same_rows(sentencepiece_ids(spark, sample), expected)
