"""Learn a partitioning of a vector space from the neighbour graph of a bounded sample.

This follows Dong, Indyk, Razenshteyn and Wagner (2020). The graph is split into balanced partitions
with a small edge cut, and a classifier generalises them from the sample to every vector.
"""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import expand_run_lengths

_SEED_EXPANSION_HOPS = 6
_REFINEMENT_ITERATIONS = 12
_TRAINING_STEPS = 400
_BATCH_ROWS = 512
_LEARNING_RATE = 0.3


def partition_graph(edges: np.ndarray, n_nodes: int, n_partitions: int) -> np.ndarray:
    """Assign nodes to partitions of equal capacity while cutting few `edges`.

    Partitions grow from evenly spaced seeds and are refined by label propagation. Each node picks
    the most common partition nearby, and each partition accepts its highest-affinity candidates.
    """
    graph = _Graph(edges, n_nodes)
    affinity = np.zeros((n_nodes, n_partitions), np.float32)
    affinity[
        np.arange(n_partitions) * n_nodes // n_partitions, np.arange(n_partitions)
    ] = 1
    labels = _assign_with_capacity(graph.spread(affinity, _SEED_EXPANSION_HOPS))
    for iteration in range(_REFINEMENT_ITERATIONS):
        # Multi-hop iterations shape the partitions; the final one-hop ones refine the boundaries.
        hops = 3 if iteration < _REFINEMENT_ITERATIONS - 3 else 1
        labels = _assign_with_capacity(
            graph.spread(np.eye(n_partitions, dtype=np.float32)[labels], hops)
        )
    return labels


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps a vector's direction to the partitions of its neighbours."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def train(
        cls, vectors: np.ndarray, edges: np.ndarray, n_partitions: int
    ) -> "Router":
        """Partition the graph and train on the partition distribution of each neighbourhood."""
        labels = partition_graph(edges, len(vectors), n_partitions)
        soft_labels = _Graph(edges, len(vectors)).spread(
            np.eye(n_partitions, dtype=np.float32)[labels], 1
        )
        directions = _normalize_vectors(vectors)
        centroid = directions.mean(axis=0)
        radius = np.linalg.norm(directions - centroid, axis=1).mean() + 1e-9
        features = np.column_stack(
            [(directions - centroid) / radius, np.full(len(vectors), 0.1)]
        )
        coefficients = _fit_softmax(features.astype(np.float32), soft_labels)
        weights = coefficients[:-1] / radius
        return cls(weights, 0.1 * coefficients[-1] - centroid @ weights)

    def log_odds(self, vectors: np.ndarray) -> np.ndarray:
        """Return unnormalised log probabilities with shape (n_vectors, n_partitions)."""
        return _normalize_vectors(vectors) @ self.weights + self.biases

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self.log_odds(vectors), axis=1, kind="stable")


class _Graph:
    """An undirected graph with a self-loop on every node and edges sorted by source node."""

    def __init__(self, edges: np.ndarray, n_nodes: int):
        self_loops = np.tile(np.arange(n_nodes), (2, 1))
        sources, targets = np.hstack([edges, edges[::-1], self_loops])
        order = np.lexsort((targets, sources))
        self._degrees = np.bincount(sources)
        # Layer i holds the i-th edge of every node, so no source appears twice in a layer.
        ranks = expand_run_lengths(self._degrees)[1]
        layers = np.split(
            order[np.argsort(ranks, kind="stable")], np.cumsum(np.bincount(ranks))
        )
        self._layers = [(sources[layer], targets[layer]) for layer in layers]

    def spread(self, values: np.ndarray, hops: int) -> np.ndarray:
        """Average the rows of `values` over each node's neighbours, `hops` times."""
        for _ in range(hops):
            sums = np.zeros_like(values)
            for sources, targets in self._layers:
                sums[sources] += values[targets]
            values = sums / self._degrees[:, None].astype(values.dtype)
        return values


def _assign_with_capacity(affinity: np.ndarray) -> np.ndarray:
    """Assign each node to its highest-affinity partition that has capacity left."""
    n_nodes, n_partitions = affinity.shape
    labels = np.full(n_nodes, -1)
    capacity = np.full(n_partitions, -(-n_nodes // n_partitions))
    while len(unassigned := np.flatnonzero(labels < 0)):
        scores = np.where(capacity > 0, affinity[unassigned], -1)
        choices = scores.argmax(axis=1)
        order = np.lexsort((-scores.max(axis=1), choices))
        partitions, ranks = expand_run_lengths(
            np.bincount(choices, minlength=n_partitions)
        )
        accepted = ranks < capacity[partitions]
        labels[unassigned[order[accepted]]] = partitions[accepted]
        capacity -= np.bincount(partitions[accepted], minlength=n_partitions)
    return labels


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest component first so that squaring extreme values does not overflow.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1)


def _fit_softmax(features: np.ndarray, soft_labels: np.ndarray) -> np.ndarray:
    """Fit weights to minimise cross-entropy, using Adam with linear decay on seeded minibatches."""
    rng = np.random.default_rng(0)
    weights, moment1, moment2 = np.zeros(
        (3, features.shape[1], soft_labels.shape[1]), np.float32
    )
    for step in range(_TRAINING_STEPS):
        batch = rng.integers(len(features), size=_BATCH_ROWS)
        logits = features[batch] @ weights
        exps = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad = features[batch].T @ (
            exps / exps.sum(axis=1, keepdims=True) - soft_labels[batch]
        )
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        weights -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * moment1
            / (np.sqrt(moment2) + 1e-8)
        )
    return weights
