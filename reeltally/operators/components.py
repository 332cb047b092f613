"""Connected components by star contraction (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter,
and no step collects a node's adjacency list. Each iteration also contracts the edges locally
within partitions of bounded size, which avoids most of the shuffles.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally import settings
from reeltally.operators.joins import lookup_join
from reeltally.sources.scratch import materialize, materialize_iteration


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` and its component's ``root``.

    The root is the component's smallest id. Self-loops are ignored.
    """
    edges_per_partition = settings.LINKS_PER_TASK.get(edges.sparkSession)
    edges = materialize(_canonicalize_edges(edges))
    while True:
        n_partitions = max(1, math.ceil(edges.count() / edges_per_partition))
        edges = materialize_iteration(
            edges, _contract_within_partitions(edges.repartition(n_partitions))
        )
        if n_partitions == 1 or _is_star_forest(edges):
            return edges.unionByName(
                edges.select(F.col("root").alias("node"), "root").distinct()
            )
        edges = materialize_iteration(edges, _small_star(_large_star(edges)))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    return (
        edges.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, "root")
    return _canonicalize_edges(
        joined.select("node", F.coalesce("lowest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    min_ids = _min_neighbours(edges)
    return _canonicalize_edges(
        lookup_join(edges, min_ids, "node").select("root", "lowest").union(min_ids)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    is_unconverged = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with stars that preserve its connectivity."""

    def contract_partition(batches):
        batches = list(batches)
        if not batches:
            return
        columns = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        ids, endpoint_indices = np.unique(np.concatenate(columns), return_inverse=True)
        roots = np.arange(len(ids))
        while True:
            src_roots, dst_roots = roots[endpoint_indices].reshape(2, -1)
            if np.array_equal(src_roots, dst_roots):
                break
            np.minimum.at(
                roots,
                np.maximum(src_roots, dst_roots),
                np.minimum(src_roots, dst_roots),
            )
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
        is_leaf = ids[roots] != ids
        yield pa.record_batch({"node": ids[is_leaf], "root": ids[roots][is_leaf]})

    return edges.mapInArrow(contract_partition, "node bigint, root bigint")
