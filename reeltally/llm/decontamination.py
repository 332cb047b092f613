"""Find benchmark passages in training documents, and remove the passages or the documents.

Words are runs of digits, a-z and non-ASCII characters, after lowercasing A-Z. A *window* is a
13-word n-gram of a benchmark item, or the whole item if it is shorter. The window hashes are
broadcast, each document's n-grams are looked up against them, and every match is verified on the
actual words to rule out hash collisions. The corpus is not shuffled.

A benchmark too large for one broadcast is sharded by item, and the corpus is scanned once per
shard.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import concat_ranges
from reeltally.llm.words import SPLIT_ON_PUNCTUATION, TokenizedTexts, window_hashes
from reeltally.llm.workers import make_column_udf, text_or_empty
from reeltally.operators.joins import lookup_join
from reeltally.sources.scratch import materialize, workspace

WINDOW_WORDS = 13
BROADCAST_BYTES = 16 * 2**20

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_OVERLAP_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "spans array<struct<start: bigint, end: bigint>>, clean_text string"
)


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Measure how much of each document's ``text`` occurs in a benchmark (``item_id``, ``text``).

    Returns one row per input row, including duplicates, with these columns:

    - ``doc_id`` and ``n_words``: the document's id and word count.
    - ``n_hit``: the number of words covered by a matching window.
    - ``spans``: the matched ranges as word indices, from ``start`` to ``end`` (exclusive).
    - ``item_ids``: the ids of the matched benchmark items, as sorted strings.
    - ``clean_text``: the text with the spans removed.
    - ``contaminated``: whether at least one word, and at least ``min_percent`` of all, matched.

    Null texts in either input are treated as empty. Duplicate benchmark items count once. Items
    with a null id still match but are omitted from ``item_ids``. An empty benchmark matches
    nothing. About ``broadcast_bytes`` of benchmark text are broadcast at a time.
    """
    overlap_df = _with_overlap(
        docs.select("doc_id", "text"), benchmark, window_words, broadcast_bytes
    )
    return overlap_df.select(
        "row.doc_id",
        *[f"findings.{name}" for name in ("n_words", "n_hit", "spans", "item_ids")],
        F.coalesce("findings.clean_text", "row.text").alias("clean_text"),
        _is_contaminated(min_percent).alias("contaminated"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop contaminated 'documents' or strip matched 'spans' from every text, per ``remove``.

    See ``find_overlap`` for the matching rules. All other rows and columns are returned unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    overlap_df = _with_overlap(docs, benchmark, window_words, broadcast_bytes)
    if remove == "documents":
        return overlap_df.filter(~_is_contaminated(min_percent)).select("row.*")
    clean_row = F.col("row").withField(
        "text", F.coalesce("findings.clean_text", "row.text")
    )
    return overlap_df.select(clean_row.alias("row")).select("row.*")


class _WindowIndex:
    """An index of benchmark windows: sorted hashes with a prefilter on their leading bits."""

    def __init__(self, items: pa.Table, window_words: int):
        self._item_ids = items["item_id"].to_pylist()
        self._words = words = TokenizedTexts(items["text"], SPLIT_ON_PUNCTUATION)
        n_bits = min(max(len(words.starts).bit_length() + 5, 20), 26)
        self._shift = np.uint64(64 - n_bits)
        self._occupied = np.zeros(2**n_bits, bool)
        self._by_length = {}
        word_hashes = words.hashes()
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            has_length = lengths == length
            positions = concat_ranges(
                words.offsets[:-1][has_length], words.counts[has_length] - length + 1
            )
            hashes = window_hashes(word_hashes, length)[positions]
            self._occupied[hashes >> self._shift] = True
            order = np.argsort(hashes)
            self._by_length[length] = hashes[order], positions[order]

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, frozenset[str]]]:
        """Yield (text index, start word, end word, item ids) for each verified window match."""
        word_hashes, items_by_phrase = words.hashes(), {}
        for length, (indexed_hashes, indexed_positions) in self._by_length.items():
            hashes = window_hashes(word_hashes, length)
            positions = np.flatnonzero(
                self._occupied[(hashes >> self._shift).view(np.int64)]
            )
            lower, upper = (
                np.searchsorted(indexed_hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            text_indices = np.searchsorted(words.offsets, positions, "right") - 1
            starts = positions - words.offsets[text_indices]
            is_candidate = (lower < upper) & (
                starts + length <= words.counts[text_indices]
            )
            candidates = np.column_stack(
                [text_indices, starts, positions, lower, upper]
            )[is_candidate]
            for text_index, start, position, lo, hi in candidates.tolist():
                phrase = words.phrase(position, length)
                if phrase not in items_by_phrase:
                    items_by_phrase[phrase] = self._items_with(
                        phrase, length, indexed_positions[lo:hi]
                    )
                if items_by_phrase[phrase]:
                    yield text_index, start, start + length, items_by_phrase[phrase]

    def _items_with(
        self, phrase: bytes, length: int, positions: np.ndarray
    ) -> frozenset[str]:
        matches = [
            position
            for position in positions
            if self._words.phrase(position, length) == phrase
        ]
        item_indices = np.searchsorted(self._words.offsets, matches, "right") - 1
        return frozenset(self._item_ids[i] for i in item_indices)


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark overlap in ``findings``."""
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty()
    ).distinct()
    n_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = max(1, math.ceil((n_bytes or 0) / broadcast_bytes))

    def broadcast_shard(shard: int) -> Broadcast:
        shard_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        return spark.sparkContext.broadcast(
            _WindowIndex(shard_df.toArrow(), window_words)
        )

    def scan(windows: Broadcast, prior_matches: Column) -> Column:
        overlap_udf = make_column_udf(
            spark, partial(_scan_for_overlap, windows), _OVERLAP_SCHEMA
        )
        return overlap_udf(F.struct("text", prior_matches.alias("earlier"))).alias(
            "findings"
        )

    rows = docs.select(F.struct("*").alias("row"), text_or_empty())
    null_matches = F.lit(None).cast("array<int>")
    if n_shards == 1:
        return rows.select("row", scan(broadcast_shard(0), null_matches))

    rows = rows.withColumn("digest", F.sha2("text", 256))
    with workspace(spark) as store:
        matched_dfs = []
        for windows in map(broadcast_shard, range(1, n_shards)):
            matched_df = rows.select("digest", scan(windows, null_matches)).filter(
                "findings.n_hit > 0"
            )
            matched_dfs.append(
                store(
                    matched_df.select("digest", "findings.spans", "findings.item_ids")
                )
            )
            windows.destroy()
        shard_matches = F.collect_set(F.struct("spans", "item_ids")).alias("earlier")
        prior_matches_df = materialize(
            reduce(DataFrame.union, matched_dfs).groupBy("digest").agg(shard_matches)
        )
    return lookup_join(rows, prior_matches_df, "digest").select(
        "row", scan(broadcast_shard(0), F.col("earlier"))
    )


def _is_contaminated(min_percent: int) -> Column:
    n_hit = F.col("findings.n_hit")
    n_words = F.col("findings.n_words")
    return (n_hit > 0) & (100 * n_hit >= min_percent * n_words)


def _scan_for_overlap(windows: Broadcast, rows: pa.StructArray) -> pa.StructArray:
    """Compute each text's overlap and merge in the matches from ``earlier`` benchmark shards."""
    texts, prior_matches = rows.flatten()
    words = TokenizedTexts(texts, SPLIT_ON_PUNCTUATION)
    spans, matched_items = [[] for _ in range(len(rows))], [
        set() for _ in range(len(rows))
    ]
    for text_index, start, end, item_ids in windows.value.occurrences(words):
        spans[text_index].append((start, end))
        matched_items[text_index].add(item_ids)
    for text_index, shard_matches in enumerate(prior_matches.to_pylist()):
        for shard_match in shard_matches or []:
            spans[text_index] += [
                (span["start"], span["end"]) for span in shard_match["spans"]
            ]
            matched_items[text_index].add(frozenset(shard_match["item_ids"]))

    spans = [_merge_spans(text_spans) for text_spans in spans]
    item_ids = [
        sorted(frozenset().union(*id_sets) - {None}) for id_sets in matched_items
    ]
    clean_texts = [
        _remove_spans(texts[i], words, i, text_spans) if text_spans else None
        for i, text_spans in enumerate(spans)
    ]
    findings = {
        "n_words": pa.array(words.counts),
        "n_hit": pa.array(
            [sum(end - start for start, end in text_spans) for text_spans in spans]
        ),
        "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
        "clean_text": pa.array(clean_texts, pa.string()),
    }
    return pa.record_batch(findings).to_struct_array()


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    text: pa.Scalar,
    words: TokenizedTexts,
    text_index: int,
    spans: list[tuple[int, int]],
) -> bytes:
    """Remove each span from the text, from the start of its first word to the end of its last."""
    content = text.as_buffer().to_pybytes()
    word_starts, word_ends = np.transpose(spans) + words.offsets[text_index]
    byte_starts = words.starts[word_starts] - words.text_starts[text_index]
    byte_ends = words.ends[word_ends - 1] - words.text_starts[text_index]
    return b"".join(
        content[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, len(content)])
    )
