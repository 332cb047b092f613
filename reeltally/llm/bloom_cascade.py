"""Bloom filter cascade for exact membership over a known key universe (Larisch et al., 2017).

The first level contains the member keys. The second contains the first level's false positives
from the universe, the third contains the members that are false positives of the second, and so on
until a level has none. A key is a member if the first level to reject it is even (1-based).

Levels are built and probed with built-in Spark expressions. They take a few bytes per member and
grow only logarithmically with the size of the universe.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.sources.scratch import workspace

MAX_BYTES = 64 * 2**20

# Each level has a false positive rate of 2^-n_hashes. Fewer hashes would save a few bits but
# require more levels, each of which takes several Spark jobs to build.
_MIN_HASHES = 4


@dataclass(frozen=True)
class Level:
    """A Bloom filter at ``depth`` in the cascade, with bits stored as signed 64-bit ``words``."""

    depth: int
    n_hashes: int
    words: list[int]

    @classmethod
    def holding(
        cls, keys: DataFrame, n_keys: int, n_excluded: int, depth: int
    ) -> "Level":
        """Build a filter on ``keys``, sized to yield fewer than ``n_keys`` false positives."""
        n_hashes = max(_MIN_HASHES, math.ceil(math.log2(max(n_excluded, 1) / n_keys)))
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        if 8 * n_words > MAX_BYTES:
            raise ValueError(
                f"a filter for {n_keys} keys would take over {MAX_BYTES} bytes"
            )
        bits_df = keys.select(
            F.explode(_bit_positions(F.col("key"), depth, n_hashes, n_words)).alias(
                "bit"
            )
        )
        words_df = bits_df.groupBy(F.shiftright("bit", 6)).agg(
            F.expr("bit_or(shiftleft(1L, bit % 64))")
        )
        words = [0] * n_words
        for word_index, word in words_df.collect():
            words[word_index] = word
        return cls(depth, n_hashes, words)

    def passes(self, key: Column) -> Column:
        """Return whether the filter might contain the key. False positives are possible."""
        # Spark constant-folds this expression. A literal list would be sent one element at a time.
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        return F.forall(
            _bit_positions(key, self.depth, self.n_hashes, len(self.words)),
            lambda bit: F.getbit(F.get(words, F.shiftright(bit, 6)), bit % 64) == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact only for the members and universe it was built from."""

    levels: tuple[Level, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> "BloomCascade":
        """Build the cascade from two DataFrames with a ``key`` column. Duplicate keys are allowed.

        The universe is scanned once, and only keys that pass the first level are shuffled.
        ``universe_size`` is an estimate that affects the cascade's size but not its correctness.
        """
        levels = []
        with workspace(members.sparkSession) as store:
            included = store(members.select("key").distinct())
            excluded, n_excluded = universe.select("key"), universe_size
            while n_included := included.count():
                level = Level.holding(included, n_included, n_excluded, len(levels))
                false_positives = excluded.filter(level.passes(F.col("key")))
                if not levels:
                    false_positives = _exclude_keys(false_positives, included)
                levels.append(level)
                included, excluded, n_excluded = (
                    store(false_positives),
                    included,
                    n_included,
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member

    def n_bytes(self) -> int:
        """Return the total size of all levels in bytes."""
        return sum(8 * len(level.words) for level in self.levels)


def _bit_positions(key: Column, depth: int, n_hashes: int, n_words: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(n_hashes)),
        lambda hash_index: F.pmod(
            F.xxhash64(F.lit(depth), hash_index, key), F.lit(64 * n_words)
        ),
    )


def _exclude_keys(keys: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct keys not in ``members``. Hot keys are aggregated before the shuffle."""
    combined = keys.withColumn("listed", F.lit(False)).union(
        members.withColumn("listed", F.lit(True))
    )
    flagged = combined.groupBy("key").agg(F.max("listed").alias("listed"))
    return flagged.filter(~F.col("listed")).select("key")
