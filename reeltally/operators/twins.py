"""Find users with near-duplicate item sets using MinHash LSH banding (Broder, 1997)."""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally import settings
from reeltally.functions.numbers import WORD_BITS, bit
from reeltally.operators.joins import (
    broadcast_if_small,
    lookup_join,
    repartition_for_fanout,
)
from reeltally.operators.ordered import add_row_number
from reeltally.operators.pairs import star_pairs, tiled_pairs
from reeltally.operators.ratings import count_by
from reeltally.operators.sieve import probably_in, sparse_lookup
from reeltally.sources.scratch import materialize

# Jaccard similarity threshold, and the target LSH false negative rate for pairs at that threshold.
DESIGN_JACCARD = 0.8
DESIGN_MISS_RATE = 0.001

_MIN_HASHES_PER_BAND = 4
_AFFORDABLE_BANDS = 64

# Bitmap sketch size in words, enough to distinguish sets of up to about 200 items.
_SKETCH_WORDS = 4

# Users per item, as a multiple of the tile size, above which an item is considered common or too
# frequent for pairwise comparison of its users, respectively.
_COMMON_THRESHOLD_TILES = 1 / 8
_OVERSIZED_THRESHOLD_TILES = 4

_MAX_BROADCAST_ITEMS = 2_000_000


class SimilarSets(NamedTuple):
    """Similar sets in linear space: identical sets are represented by their smallest user ID.

    ``owners`` maps each ``user_id`` to its representative (``leader``) and set ``size``. ``pairs``
    holds ``leader_a`` < ``leader_b`` with their exact ``n_common`` and ``jaccard``. Users with no
    match may be absent from both.
    """

    owners: DataFrame
    pairs: DataFrame


def find_similar_accounts(ratings: DataFrame, min_movies: int = 10) -> DataFrame:
    """Return pairs of users whose rated movies have a Jaccard similarity of at least 0.8.

    Every returned pair is verified exactly. All pairs with identical sets are found; for other
    pairs, the false negative rate is below 0.1%.
    """
    items = ratings.select("user_id", F.col("movie_id").alias("item")).distinct()
    owners, pairs = similar_sets(materialize(items), min_movies, DESIGN_JACCARD)

    identical_pairs = tiled_pairs(owners, "leader", F.struct("user_id", "size")).select(
        "left.user_id", "right.user_id", "left.size", F.lit(1.0)
    )
    for side in "ab":
        users = owners.select("leader", "user_id").toDF(f"leader_{side}", side)
        pairs = lookup_join(users, pairs, f"leader_{side}", "inner")
    similar_pairs = pairs.select(
        F.least("a", "b"), F.greatest("a", "b"), "n_common", "jaccard"
    )
    columns = ["user_a", "user_b", "n_common", "jaccard"]
    return identical_pairs.toDF(*columns).unionByName(similar_pairs.toDF(*columns))


def similar_sets(
    items: DataFrame, min_size: int, min_jaccard: float, only_connect: bool = False
) -> SimilarSets:
    """Find similar sets among users with at least ``min_size`` distinct ``user_id, item`` rows.

    With ``only_connect``, two members of a bucket are not compared if both match its smallest
    member. This preserves the connected components without generating all pairs in a large
    cluster of near-duplicates.
    """
    sizes = materialize(
        count_by(items, "user_id", "size").filter(F.col("size") >= min_size)
    )
    candidates = materialize(_candidate_users(items, sizes, min_jaccard))
    items = materialize(sparse_lookup(items, candidates, "user_id", "left_semi"))

    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half) for half in ("hi", "lo")
    ]
    sets = items.groupBy("user_id").agg(F.count("*").alias("size"), *fingerprint)
    leaders = sets.groupBy("size", "hi", "lo").agg(F.min("user_id").alias("leader"))
    owners = materialize(
        lookup_join(sets, leaders, ["size", "hi", "lo"]).drop("hi", "lo")
    )

    leader_sizes = owners.filter(F.col("user_id") == F.col("leader")).drop("leader")
    items = materialize(lookup_join(items, leader_sizes, "user_id", "inner"))
    buckets = materialize(
        _buckets(items, *choose_lsh_params(sizes.count(), min_size, min_jaccard))
    )
    buckets = _split_oversized_buckets(buckets, items, min_jaccard)
    member = F.struct("user_id", "size")
    verify = partial(_filter_similar_pairs, items, min_jaccard)
    if not only_connect:
        return SimilarSets(owners, verify(tiled_pairs(buckets, "bucket", member)))

    star_edges = materialize(star_pairs(buckets, "bucket", member))
    matched = materialize(verify(star_edges))
    is_match = F.expr("left.user_id = leader_a AND right.user_id = leader_b")
    unmatched = star_edges.join(matched, is_match, "left_anti").selectExpr(
        "bucket", "right AS stray"
    )
    extra_pairs = lookup_join(star_edges, unmatched, "bucket", "inner").filter(
        "right != stray"
    )
    extra_pairs = extra_pairs.select(
        F.least("right", "stray"), F.greatest("right", "stray")
    )
    return SimilarSets(owners, matched.union(verify(extra_pairs.toDF("left", "right"))))


def choose_lsh_params(
    n_sets: int, min_size: int, min_jaccard: float = DESIGN_JACCARD
) -> tuple[int, int]:
    """Return the number of LSH bands and hashes per band for ``n_sets`` sets.

    Two minimum-size sets that share only one popular item collide on a hash with probability
    ``1 / (2 * min_size - 1)``. Hashes per band grow with the number of sets to keep such collisions
    linear in ``n_sets``, as long as this needs at most ``_AFFORDABLE_BANDS`` bands. The target
    false negative rate does not depend on the number of sets.
    """

    def required_bands(n_hashes: int) -> int:
        return math.ceil(math.log(DESIGN_MISS_RATE, 1 - min_jaccard**n_hashes))

    target_hashes, n_hashes = (
        math.log(n_sets + 1, max(2, 2 * min_size - 1)),
        _MIN_HASHES_PER_BAND,
    )
    while (
        n_hashes < target_hashes and required_bands(n_hashes + 1) <= _AFFORDABLE_BANDS
    ):
        n_hashes += 1
    return required_bands(n_hashes), n_hashes


def _candidate_users(
    items: DataFrame, sizes: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return the users who may have a match, pruning the rest before LSH with no false negatives.

    Prefix and positional filters: with items sorted by ascending frequency, similar sets share a
    prefix item, and their overlap is bounded by the items from that position on (Xiao et al.,
    2008). Bitmap filter: each differing sketch bit implies an item that is in only one set (Sandes,
    Teodoro and Melo, 2020). Sets that are expensive to prune, because they are very large or have
    very frequent items in their prefix, remain candidates.
    """
    max_set_size = settings.SLICE_ROWS.get(items.sparkSession)
    oversized_sets = F.broadcast(sizes.filter(F.col("size") > max_set_size))
    eligible_items = lookup_join(
        probably_in(items, sizes, "user_id"), oversized_sets, "user_id", "left_anti"
    )
    prefixes = _prefix_items(eligible_items, min_jaccard)

    total_size = F.expr("a.size + b.size")
    hamming_distance = sum(
        F.expr(f"bit_count(a.sketch{i} ^ b.sketch{i})") for i in range(_SKETCH_WORDS)
    )
    max_overlap = F.least("a.n_left", "b.n_left", (total_size - hamming_distance) / 2)
    may_match = F.expr("a.user_id != b.user_id") & (
        max_overlap / (total_size - max_overlap) >= min_jaccard
    )
    candidates = (
        prefixes.repartition("venue")
        .groupBy("venue")
        .agg(F.collect_list(F.struct(*prefixes.drop("venue").columns)).alias("guests"))
        .select("guests", F.explode("guests").alias("a"))
        .select("a", F.explode("guests").alias("b"))
        .filter(F.col("a.is_crowded") | may_match)
        .select("a.user_id")
        .distinct()
    )
    may_match_oversized = F.col("size") / max_set_size >= min_jaccard
    return (
        sizes.join(candidates.withColumn("has_met", F.lit(True)), "user_id", "left")
        .filter(F.col("has_met") | may_match_oversized)
        .select("user_id")
    )


def _prefix_items(items: DataFrame, min_jaccard: float) -> DataFrame:
    """Return each set's prefix: the items that could be the rarest it shares with a similar set.

    Each row has the set's ``size``, its sketch and ``n_left``, the number of items from this
    position on. ``venue`` is the blocking key: a hash of the item, salted with the user ID for hot
    items (``is_crowded``) so that each user gets a separate block.
    """
    tile_size = settings.TILE_SIZE.get(items.sparkSession)
    n_owners = F.col("n_owners")
    frequent_items = count_by(items, "item", "n_owners").filter(
        n_owners > tile_size * _COMMON_THRESHOLD_TILES
    )
    frequent_items = broadcast_if_small(
        materialize(frequent_items), _MAX_BROADCAST_ITEMS
    )

    rank_window = Window.partitionBy("user_id").orderBy(
        n_owners.asc_nulls_first(), "item"
    )
    user_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bit_position = F.pmod(F.xxhash64("item"), F.lit(_SKETCH_WORDS * WORD_BITS))
    sketch = [
        F.bit_xor(bit(F.col("position"), i)).over(user_window)
        for i in range(_SKETCH_WORDS)
    ]
    size = F.count("*").over(user_window)
    is_hot_item = n_owners > tile_size * _OVERSIZED_THRESHOLD_TILES
    return (
        lookup_join(items, frequent_items, "item")
        .repartition("user_id")
        .withColumn("position", bit_position)
        .select(
            "user_id",
            F.xxhash64("item", F.when(is_hot_item, F.col("user_id"))).alias("venue"),
            is_hot_item.alias("is_crowded"),
            size.alias("size"),
            (size - F.row_number().over(rank_window) + 1).alias("n_left"),
            *[word.alias(f"sketch{i}") for i, word in enumerate(sketch)],
        )
        .filter(F.col("n_left") / F.col("size") >= min_jaccard)
    )


def _filter_similar_pairs(
    items: DataFrame, min_jaccard: float, pairs: DataFrame
) -> DataFrame:
    """Keep the ``left``/``right`` pairs whose Jaccard similarity is at least ``min_jaccard``."""
    size_columns = ["left.size", "right.size"]
    candidates = (
        pairs.filter(F.least(*size_columns) / F.greatest(*size_columns) >= min_jaccard)
        .select(
            "left.user_id", "right.user_id", F.col("left.size") + F.col("right.size")
        )
        .toDF("leader_a", "leader_b", "n_both")
        .distinct()
    )
    return _count_common_items(candidates, items).filter(
        F.col("jaccard") >= min_jaccard
    )


def _buckets(items: DataFrame, n_bands: int, n_hashes: int) -> DataFrame:
    """Compute each set's LSH ``bucket`` for every band.

    Items are first repartitioned by user, salted to bound the rows per key, so that the rows
    exploded per band are aggregated map-side rather than after a shuffle.
    """
    n_salts = F.ceil(F.col("size") / settings.SLICE_ROWS.get(items.sparkSession))
    minhashes = [F.min(F.xxhash64("item", "band", F.lit(i))) for i in range(n_hashes)]
    return (
        repartition_for_fanout(items, "user_id", F.pmod(F.xxhash64("item"), n_salts))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(n_bands))))
        .groupBy("user_id", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
    )


def _split_oversized_buckets(
    buckets: DataFrame, items: DataFrame, min_jaccard: float
) -> DataFrame:
    """Split buckets larger than a tile by their members' prefix items, without losing matches.

    Dissimilar users who rated the same few popular movies can hash to one bucket. Similar sets
    differ in only a few items, so their prefixes (their rarest items) always overlap.
    """
    tile_size = settings.TILE_SIZE.get(items.sparkSession)
    oversized = materialize(
        count_by(buckets, "bucket", "n_sets").filter(F.col("n_sets") > tile_size)
    )
    if oversized.isEmpty():
        return buckets
    members = lookup_join(buckets, oversized, "bucket", "left_semi")
    member_items = lookup_join(
        items, members.select("user_id").distinct(), "user_id", "left_semi"
    )
    member_items = materialize(
        lookup_join(member_items, count_by(member_items, "item", "n_owners"), "item")
    )
    prefixes = add_row_number(
        member_items, "rank", ["user_id"], ["n_owners", "item"]
    ).filter((F.col("size") - F.col("rank") + 1) / F.col("size") >= min_jaccard)
    sub_buckets = lookup_join(
        prefixes.select("user_id", "item"), members, "user_id", "inner"
    )
    sub_buckets = sub_buckets.withColumn("bucket", F.xxhash64("bucket", "item")).drop(
        "item"
    )
    return materialize(
        lookup_join(buckets, oversized, "bucket", "left_anti").unionByName(sub_buckets)
    )


def _count_common_items(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each pair's overlap and Jaccard similarity, using joins to avoid collecting sets."""
    items = items.select("user_id", "item")
    left_items = lookup_join(
        items.toDF("leader_a", "item"), candidates, "leader_a", "inner"
    )
    return (
        left_items.join(
            items.toDF("leader_b", "item"), ["leader_b", "item"], "left_semi"
        )
        .groupBy("leader_a", "leader_b", "n_both")
        .agg(F.count("*").alias("n_common"))
        .withColumn(
            "jaccard", F.col("n_common") / (F.col("n_both") - F.col("n_common"))
        )
        .drop("n_both")
    )
