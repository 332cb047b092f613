"""Test PFOR block encoding round trips and check token files against the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from reeltally.llm import pfor
from reeltally.llm.queries import WORD_TOKENIZER, token_file_checksums
from reeltally.llm.tables import tokenizer_file
from reeltally.llm.token_files import read_documents, read_range, write_ids, write_texts
from reeltally.llm.words import WordCache
from reeltally.session import configured
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.helpers import documents, edge_case_rows, read_sample_rows, table

IDS = pa.list_(pa.int32())


def expected_layout(sequences):
    offset = 0
    for doc_id, ids in sorted(sequences, key=lambda row: (row[0] is not None, row[0])):
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


def encode_documents(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return expected_layout(
        (doc_id, [*encoding.ids, 2]) for (doc_id, _), encoding in zip(rows, encodings)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 9) | st.integers(0, 2**32 - 1) | st.just(2**32 - 1), max_size=400
    ),
    st.sampled_from([1, 50, 90, 100]),
)
def test_blocks_round_trip(values, percentile):
    unpacked = pfor.unpack(*pfor.pack(np.array(values, np.int64), percentile))
    assert unpacked[: len(values)].tolist() == values


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(128) % 8
    values[[5, 77]] += 2**18
    packed, _ = pfor.pack(values)
    assert len(packed) == 7 + 16 * 3 + 2 * (1 + 2)


def test_word_cache_encodes_correctly_when_full():
    cache = WordCache(
        lambda words: pa.array([[int(w)] for w in words.to_pylist()], IDS), 200
    )
    for start in range(0, 100, 10):
        token_ids = list(range(start, start + 25))
        encoded = cache.encode(pa.array(map(str, token_ids)), np.array([0, 25]))
        assert encoded.to_pylist() == [token_ids]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_stored_edge_case_texts_match_reference_tokenizer(spark, tmp_path, name):
    rows = [*edge_case_rows(), (None, "no id"), (-1, "first")]
    write_texts(documents(spark, rows), str(tmp_path), tokenizer_file(name), end_id=2)
    assert_same_rows(read_documents(spark, str(tmp_path)), encode_documents(rows, name))


def test_reads_ids_and_ranges_across_shards(spark, tmp_path):
    rows = [(n, [n * 70_001 + i for i in range(n % 7 * 900)]) for n in range(200)]
    rows_with_nulls = [(200, None), (201, [None, 2**32 - 1])]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_ids(
            table(spark, rows + rows_with_nulls, "doc_id bigint, ids array<bigint>"),
            str(tmp_path),
        )
    rows += [(200, []), (201, [2**32 - 1])]
    assert_same_rows(read_documents(spark, str(tmp_path)), expected_layout(rows))
    all_ids = [i for _, ids in rows for i in ids]
    for start, end in [
        (130, 131),
        (60_000, 300_001),
        (len(all_ids) - 3, 10**8),
        (10**8, 10**9),
    ]:
        chunks = sorted(collect_rows(read_range(spark, str(tmp_path), start, end)))
        assert [i for _, ids in chunks for i in ids] == all_ids[start:end]


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    write_args = documents(spark, []), str(tmp_path), tokenizer_file(WORD_TOKENIZER), 2
    write_texts(*write_args)
    assert read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_texts(*write_args)


def test_query_matches_reference_tokenizer(spark, sample):
    expected = encode_documents(
        read_sample_rows(sample, "documents", "doc_id", "text"), WORD_TOKENIZER
    )
    checksums = [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected]
    assert_same_rows(token_file_checksums(spark, sample), checksums)
