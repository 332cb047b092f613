"""Generate pairs within groups without letting one large group dominate the runtime."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally import settings
from reeltally.operators.joins import lookup_join, repartition_for_fanout

_TILE_HASH_BITS = 31


def lot(value: Column | str) -> Column:
    """Return the hash that ``build_tile_pairs`` uses to assign a member to a tile."""
    return F.pmod(F.xxhash64(value), F.lit(2**_TILE_HASH_BITS))


def build_tile_pairs(
    members: DataFrame, group_col: str, item: Column, tile_hash: Column
) -> DataFrame:
    """Tile each group of two or more into bounded rows that cover every member pair exactly once.

    Groups are split into tiles by ranges of ``tile_hash``, computed with ``lot``. There is one row
    per tile, with its sorted ``items`` and null ``others``, and one row per pair of tiles, where
    ``others`` is the tile with the lower hashes. No task holds a whole group, and the work for a
    large group is distributed across the cluster.
    """
    tile_size = settings.TILE_SIZE.get(members.sparkSession)
    tile_counts = (
        members.groupBy(group_col)
        .count()
        .filter(F.col("count") > 1)
        .select(group_col, F.ceil(F.col("count") / tile_size).alias("n_tiles"))
    )
    tile = F.shiftright(tile_hash * F.col("n_tiles"), _TILE_HASH_BITS)
    tiled_members = lookup_join(members, tile_counts, group_col, "inner").withColumns(
        {"tile": tile, "item": item}
    )
    tiles = (
        repartition_for_fanout(tiled_members, group_col, "tile")
        .groupBy(group_col, "n_tiles", "tile")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    replicated_tiles = (
        tiles.withColumn("host", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .filter((F.col("n_tiles") > 1) & (F.col("host") != F.col("tile")))
        .withColumn("meeting", F.sort_array(F.array("tile", "host")))
    )
    tile_pairs = (
        repartition_for_fanout(replicated_tiles, group_col, "meeting")
        .groupBy(group_col, "meeting")
        .agg(
            F.sort_array(F.collect_list(F.struct("tile", "items")))["items"].alias(
                "both"
            )
        )
        .filter(F.size("both") == 2)
        .select(F.col("both")[1].alias("items"), F.col("both")[0].alias("others"))
    )
    return tiles.select("items").unionByName(tile_pairs, allowMissingColumns=True)


def tiled_pairs(members: DataFrame, group_col: str, item: Column) -> DataFrame:
    """Return each pair of distinct items within a group once, as ``left`` < ``right``.

    Use this for groups of matches, such as equal sets, where the pairs themselves are the output.
    To count pairs see ``co_ratings``; if only connectivity is needed see ``star_pairs``.
    """
    other_items = F.coalesce("others", F.slice("items", 1, F.col("position")))
    return (
        build_tile_pairs(members, group_col, item, lot(item))
        .select("*", F.posexplode("items").alias("position", "one"))
        .select("one", F.explode(other_items).alias("other"))
        .select(
            F.least("one", "other").alias("left"),
            F.greatest("one", "other").alias("right"),
        )
    )


def star_pairs(members: DataFrame, group_col: str, item: Column) -> DataFrame:
    """Pair each item only with its group's minimum, which is enough to connect the group."""
    min_items = members.groupBy(group_col).agg(
        F.min(item).alias("left"), F.count("*").alias("n")
    )
    paired = lookup_join(members, min_items.filter(F.col("n") > 1), group_col, "inner")
    return paired.select(group_col, "left", item.alias("right")).filter(
        F.col("left") < F.col("right")
    )
