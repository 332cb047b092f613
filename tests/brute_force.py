"""Brute-force reference implementations for testing operators on small inputs."""

import os
from collections import defaultdict
from collections.abc import Iterable


def group_by_key(pairs: Iterable[tuple]) -> dict:
    """Group key-value pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest id in its connected component."""
    neighbours = group_by_key(pair for a, b in edges for pair in ((a, b), (b, a)))
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def one_edit_apart(a: str, b: str) -> bool:
    """Return whether the strings differ by exactly one insertion, deletion or substitution."""
    prefix_len = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])
