"""Brute-force reference implementations of the graph operators."""

from collections.abc import Iterable


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    edges = list(edges)
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def within_one_edit(a: str, b: str) -> bool:
    """Return whether the Levenshtein distance between two strings is at most 1."""
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]
