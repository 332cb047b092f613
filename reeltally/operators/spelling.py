"""Find all pairs of strings at edit distance 1, exactly and without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.titles import normalize_title
from reeltally.operators.catalogue import titles
from reeltally.operators.joins import lookup_join, repartition_for_fanout
from reeltally.operators.pairs import tiled_pairs
from reeltally.sources.scratch import materialize

_BLOCK_SIZE = 256


def spelling_variants(movies: DataFrame) -> DataFrame:
    """Return title pairs within edit distance 1, ignoring case, quotes and surrounding spaces."""
    normalized = materialize(
        titles(movies)
        .filter(F.col("title") != "")
        .select("title", normalize_title(F.col("title")).alias("text"))
        .distinct()
    )
    exact_matches = tiled_pairs(normalized, "text", F.col("title")).withColumn(
        "n_edits", F.lit(0)
    )

    near_matches = one_edit_pairs(normalized.select("text").distinct())
    for side in "ab":
        near_matches = lookup_join(
            near_matches,
            normalized.toDF(f"title_{side}", f"text_{side}"),
            f"text_{side}",
        )
    near_matches = near_matches.select(
        F.least("title_a", "title_b"), F.greatest("title_a", "title_b"), F.lit(1)
    )
    return exact_matches.union(near_matches).toDF("title_a", "title_b", "n_edits")


def one_edit_pairs(texts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Given distinct values of ``text``, return each pair at edit distance 1.

    An edit inserts, deletes or replaces a code point. Such texts become equal once at most one
    character is deleted from each, so only texts that share a deletion variant are compared. Both
    must also match on ``group_cols``, which are included in the output.
    """
    texts = texts.withColumn("id", F.xxhash64("text", *group_cols))
    variant_hashes = materialize(
        _deletion_hashes(repartition_for_fanout(texts, "id"), group_cols)
    )
    candidates = tiled_pairs(
        variant_hashes, "remainder", F.struct("id", "position")
    ).select(
        F.col("left.id").alias("id_a"),
        F.col("right.id").alias("id_b"),
        F.greatest("left.position", "right.position").alias("position"),
    )
    for side, columns in {"a": group_cols, "b": []}.items():
        side_texts = texts.select("text", "id", *columns).toDF(
            f"text_{side}", f"id_{side}", *columns
        )
        candidates = lookup_join(candidates, side_texts, f"id_{side}")

    # The edit position is known, so this check runs in linear time, unlike `levenshtein`.
    a, b = F.col("text_a"), F.col("text_b")
    variant_a = _delete_char_at(a, F.col("position"))
    variant_b = _delete_char_at(b, F.col("position"))
    is_one_edit = (a != b) & (
        (variant_a == variant_b) | (variant_a == b) | (a == variant_b)
    )
    return candidates.filter(is_one_edit).select(a, b, *group_cols).distinct()


def _delete_char_at(text: Column, position: Column) -> Column:
    return F.overlay(text, F.lit(""), position, 1)


def _deletion_hashes(texts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Hash each text and its deletion variants, which each omit the character at one ``position``.

    A variant's hash combines the block containing the deletion with digests of the prefix and
    suffix around that block. The digests are computed once per block, which avoids rehashing a
    long text for every character. In a run of equal characters only the first is deleted.
    """
    text, window = F.col("text"), F.col("window")
    start, delete_pos = F.col("start"), F.col("cut")
    block_starts = F.explode(
        F.sequence(F.lit(1), F.length(text) + 1, F.lit(_BLOCK_SIZE))
    )
    blocks = texts.withColumn("start", block_starts).select(
        "id",
        "start",
        F.xxhash64(F.left(text, start - 1), *group_cols).alias("before"),
        F.substr(text, start, F.lit(_BLOCK_SIZE + 1)).alias("window"),
        F.xxhash64(F.substr(text, start + _BLOCK_SIZE)).alias("after_block"),
        F.xxhash64(F.substr(text, start + _BLOCK_SIZE + 1)).alias("after_window"),
    )
    original_hash = F.xxhash64(
        "before", F.left(window, F.lit(_BLOCK_SIZE)), "after_block"
    )
    variant_hash = F.xxhash64(
        "before", _delete_char_at(window, delete_pos), "after_window"
    )
    is_repeated_char = (delete_pos > 1) & (
        window.substr(delete_pos, F.lit(1)) == window.substr(delete_pos - 1, F.lit(1))
    )
    return (
        blocks.withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(window))))
        .filter(~is_repeated_char)
        .select(
            "id",
            F.when(delete_pos > 0, start + delete_pos - 1).alias("position"),
            F.when(delete_pos > 0, variant_hash)
            .otherwise(original_hash)
            .alias("remainder"),
        )
    )
