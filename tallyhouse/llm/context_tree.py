"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is predicted bit by bit, most significant first. Each bit position has one tree per prefix of
preceding bits in that byte, and a node at depth d represents a context of d bytes. A node's weighted
probability is the mean of its Krichevsky-Trofimov (KT) estimate and the product of its children's
weighted probabilities. This yields a mixture of all fixed- and variable-depth models, weighted by
how well each fits the counts. Counts are order-independent, so they can be aggregated in parallel.

A gram is an integer that packs the predicted byte above the `MAX_DEPTH` preceding bytes, with the
oldest byte least significant. A node's key is any of its grams masked with `node_mask`.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_DEPTH = 6


class NodeCounts(NamedTuple):
    """Counts for the nodes at one depth and bit position, sorted by key."""

    depth: int
    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None
    """The log of the product of the children's weighted probabilities; None for leaves."""


class MixtureTerms(NamedTuple):
    """Mixture terms that the nodes at one depth contribute to the prediction of a bit."""

    mask: int
    keys: np.ndarray
    own: np.ndarray
    """The node's KT estimates for 0 and 1, scaled by the posterior weight of stopping at this depth."""
    deeper: np.ndarray
    """The posterior weight of descending to a longer context."""


def context_mask(depth: int) -> int:
    """Return the gram bitmask that selects the `depth` bytes preceding the predicted byte."""
    return (1 << 8 * MAX_DEPTH) - (1 << 8 * (MAX_DEPTH - depth))


def node_mask(depth: int, bit: int) -> int:
    """Return the gram bitmask for a node's context and the bits preceding `bit` (0 is the MSB)."""
    return context_mask(depth) | (0xFF00 >> bit & 0xFF) << 8 * MAX_DEPTH


def count_leaves(
    grams: np.ndarray, counts: np.ndarray, depth: int, bit: int
) -> NodeCounts:
    """Count how often the bit is 0 and 1 in each leaf context."""
    keys, node_idx = np.unique(grams & node_mask(depth, bit), return_inverse=True)
    ones = np.bincount(node_idx, counts * _extract_bit(grams, bit))
    return NodeCounts(depth, keys, np.bincount(node_idx, counts) - ones, ones, None)


def aggregate_ancestors(
    nodes: NodeCounts, bit: int, min_depth: int
) -> list[NodeCounts]:
    """Return the nodes and their ancestors up to `min_depth`, deepest level first."""
    levels = [nodes]
    for depth in reversed(range(min_depth, nodes.depth)):
        children = levels[-1]
        log_weighted = _log_kt_estimate(children)
        if children.log_children is not None:
            log_weighted = np.logaddexp(log_weighted, children.log_children) - math.log(
                2
            )
        keys, parent_idx = np.unique(
            children.keys & node_mask(depth, bit), return_inverse=True
        )
        sums = (
            np.bincount(parent_idx, values)
            for values in (children.zeros, children.ones, log_weighted)
        )
        levels.append(NodeCounts(depth, keys, *sums))
    return levels


def compute_mixture_terms(nodes: NodeCounts, bit: int) -> MixtureTerms:
    """Weight each node's KT estimate and its children's prediction by their posterior probabilities."""
    counts = np.column_stack([nodes.zeros, nodes.ones]) + 0.5
    estimates = counts / counts.sum(axis=1, keepdims=True)
    if nodes.log_children is None:
        log_odds = np.full(len(nodes.keys), np.inf)
    else:
        log_odds = _log_kt_estimate(nodes) - nodes.log_children
    stop_weight, child_weight = np.exp(-np.logaddexp(0, [-log_odds, log_odds]))
    return MixtureTerms(
        node_mask(nodes.depth, bit),
        nodes.keys,
        stop_weight[:, None] * estimates,
        child_weight,
    )


def log10_probabilities(
    grams: np.ndarray, trees: Sequence[Sequence[MixtureTerms]]
) -> np.ndarray:
    """Return log10 P(byte | context) for each gram. `trees` holds each bit's levels, deepest first."""
    total = np.zeros(len(grams))
    for bit, levels in enumerate(trees):
        bit_values = _extract_bit(grams, bit)
        probability = np.full(len(grams), 0.5)
        for mask, keys, stop_terms, child_weight in levels:
            node_idx = np.searchsorted(keys, grams & mask)
            seen = np.flatnonzero(np.append(keys, -1)[node_idx] == grams & mask)
            node_idx = node_idx[seen]
            probability[seen] = (
                stop_terms[node_idx, bit_values[seen]]
                + child_weight[node_idx] * probability[seen]
            )
        total += np.log10(probability)
    return total


def _extract_bit(grams: np.ndarray, bit: int) -> np.ndarray:
    return grams >> (8 * MAX_DEPTH + 7 - bit) & 1


def _log_kt_estimate(nodes: NodeCounts) -> np.ndarray:
    """Return the log of the Krichevsky-Trofimov probability of each node's zeros and ones."""
    gamma_args = np.concatenate(
        [nodes.zeros + 0.5, nodes.ones + 0.5, nodes.zeros + nodes.ones + 1]
    )
    unique_args, inverse = np.unique(gamma_args, return_inverse=True)
    zeros_term, ones_term, total_term = np.fromiter(
        map(math.lgamma, unique_args), float
    )[inverse].reshape(3, -1)
    return zeros_term + ones_term - total_term - math.log(math.pi)
