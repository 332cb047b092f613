"""Test benchmark decontamination against a brute-force n-gram search."""

import re

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm.decontamination import _WindowIndex, decontaminate, find_overlap
from reeltally.llm.queries import benchmark_overlap
from reeltally.llm.words import SPLIT_ON_PUNCTUATION, TokenizedTexts
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    assert_query_matches_sql,
    documents,
    edge_case_rows,
    physical_plan,
    random_prose,
    table,
)

LONG_ITEM = random_prose(30, seed=1)
ITEMS = [
    (2, LONG_ITEM),
    (2, LONG_ITEM),
    (10, f"{LONG_ITEM} and more"),
    (3, "One, two"),
    (4, None),
    (5, "..."),
    (None, "梦想"),
]
DOCS = [
    (1, f"Before: {LONG_ITEM.upper()}! After."),
    (2, " ".join(LONG_ITEM.split()[:12])),
    (3, " ".join(LONG_ITEM.split()[12:24])),
    (4, f"{random_prose(38, seed=2)} one-two"),
    (5, f"{random_prose(39, seed=3)} one-two"),
    (None, "one two one two one"),
    *edge_case_rows(),
]


def benchmark(spark, items=ITEMS):
    return table(spark, items, "item_id bigint, text string")


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(doc_id, text):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in ITEMS
    ):
        window_size = min(len(item_words), 13)
        windows = {
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
            if window_size
        }
        for start in (
            i for i in range(len(words)) if words[i : i + window_size] in windows
        ):
            matched_positions |= set(range(start, start + window_size))
            matched_ids |= {str(item_id)} - {"None"}
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        words
    )
    return (
        doc_id,
        len(words),
        len(matched_positions),
        tuple(sorted(matched_ids)),
        is_contaminated,
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 150])
def test_overlap_is_independent_of_broadcast_size(spark, broadcast_bytes):
    overlap_df = find_overlap(
        documents(spark, DOCS), benchmark(spark), broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(
        overlap_df.drop("spans", "clean_text"), [brute_force(*row) for row in DOCS]
    )


def test_removes_contaminated_documents_or_spans(spark):
    docs_df = documents(spark, DOCS)
    clean_df = decontaminate(docs_df, benchmark(spark))
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text"), [r for r in DOCS if not brute_force(*r)[-1]]
    )
    clean_texts = dict(
        decontaminate(docs_df, benchmark(spark), "spans")
        .select("doc_id", "text")
        .collect()
    )
    assert [clean_texts[i] for i in (1, 2, None, 10_000)] == [
        "Before: ! After.",
        DOCS[1][1],
        " one",
        None,
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    index = _WindowIndex(pa.table({"item_id": ["a", "b"], "text": ["x y", "y z"]}), 13)
    matches = index.occurrences(
        TokenizedTexts(pa.array(["p q y z"]), SPLIT_ON_PUNCTUATION)
    )
    assert list(matches) == [(0, 2, 4, {"b"})]


def test_empty_tables(spark):
    assert find_overlap(documents(spark, []), benchmark(spark)).isEmpty()
    assert decontaminate(documents(spark, DOCS), benchmark(spark, [])).count() == len(
        DOCS
    )


def test_query_matches_sql_without_a_shuffle(spark, sample):
    assert_query_matches_sql(spark, benchmark_overlap, sample)
    assert "Exchange" not in physical_plan(benchmark_overlap(spark, sample))
