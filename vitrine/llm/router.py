"""Learned space partitioning from a sample of vectors (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions, and a small neural network is trained to predict which
partitions contain the neighbours of a unit vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from vitrine.llm.training import Adam
from vitrine.operators.arrow_arrays import normalize_rows

N_NEIGHBOURS = 20
ROWS_PER_PARTITION = 64
MAX_IMBALANCE = 0.1

_N_HIDDEN = 256
_N_STEPS = 600
_BATCH_ROWS = 256
_RATE = 0.003
_N_REFINEMENTS = 20
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer. Queries probe partitions up to a cumulative probability of ``mass``."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    mass: float = math.inf

    @property
    def n_inputs(self) -> int:
        return len(self.hidden_weights)

    @property
    def n_partitions(self) -> int:
        return len(self.output_bias)

    def activations(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward pass and return the hidden activations and partition probabilities."""
        hidden = np.maximum(unit_vectors @ self.hidden_weights + self.hidden_bias, 0)
        logits = hidden @ self.output_weights + self.output_bias
        exp_logits = np.exp(np.maximum(logits - logits.max(axis=1, keepdims=True), -30))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self.activations(normalize_rows(vectors))[1].argmax(axis=1)

    def ranking(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's partitions by descending probability, and their exclusive cumulative probabilities."""
        probabilities = self.activations(normalize_rows(vectors))[1]
        partitions = np.argsort(-probabilities, axis=1, kind="stable")
        sorted_probabilities = np.take_along_axis(probabilities, partitions, axis=1)
        return partitions, sorted_probabilities.cumsum(axis=1) - sorted_probabilities


def fit_router(sample: np.ndarray, max_partitions: int, recall: float) -> Router:
    """Fit a router with one partition per ``ROWS_PER_PARTITION`` training vectors, up to ``max_partitions``.

    ``sample`` is deduplicated, and one eighth is held out to calibrate the probability mass needed to reach the
    target ``recall`` of inner-product neighbours. On the full table, that recall only holds for vectors with norms
    like those in the sample.
    """
    rng = np.random.default_rng(0)
    sample = rng.permutation(np.unique(sample, axis=0))
    n_held_out = len(sample) // 8
    unit_vectors = normalize_rows(sample[n_held_out:]).astype(np.float32)
    n_partitions = min(max_partitions, len(unit_vectors) // ROWS_PER_PARTITION)
    if n_partitions < 2:
        return _init_router(sample.shape[1], 1, rng)

    graph = find_nearest_neighbours(unit_vectors, len(unit_vectors))
    labels = partition_graph(unit_vectors, graph, n_partitions, rng)
    router = _train(
        unit_vectors, np.column_stack([labels, labels[graph]]), n_partitions, rng
    )

    partitions, mass_before = router.ranking(sample[:n_held_out])
    mass_by_partition = np.take_along_axis(
        mass_before, np.argsort(partitions, axis=1), axis=1
    )
    required_mass = np.take_along_axis(
        mass_by_partition,
        router.home(sample)[find_nearest_neighbours(sample, n_held_out)],
        axis=1,
    )
    return replace(
        router, mass=float(np.quantile(required_mass, recall, method="higher"))
    )


def find_nearest_neighbours(vectors: np.ndarray, n_rows: int) -> np.ndarray:
    """Return indices of the top ``N_NEIGHBOURS`` other vectors by inner product for each of the first ``n_rows``."""
    neighbours = []
    for start in range(0, n_rows, _ROWS_PER_BATCH):
        scores = vectors[start : min(start + _ROWS_PER_BATCH, n_rows)] @ vectors.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        neighbours.append(
            np.argpartition(scores, -N_NEIGHBOURS, axis=1)[:, -N_NEIGHBOURS:].copy()
        )
    return np.concatenate(neighbours)


def partition_graph(
    unit_vectors: np.ndarray,
    graph: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign nodes to partitions, keeping the edge cut small and all sizes within ``MAX_IMBALANCE`` of the mean.

    Recursive bisection produces equal-sized initial partitions. Refinement then moves nodes to the partition with
    most of their neighbours, highest gain first, subject to the balance constraint.
    """
    nodes = np.arange(len(unit_vectors))
    labels = np.empty(len(unit_vectors), dtype=np.int64)
    for partition, members in enumerate(
        _bisect(
            unit_vectors[graph[:, :4]].sum(axis=1) + unit_vectors, nodes, n_partitions
        )
    ):
        labels[members] = partition

    sources = np.repeat(nodes, graph.shape[1])
    edge_src = np.concatenate([sources, graph.ravel()])
    edge_dst = np.concatenate([graph.ravel(), sources])
    mean_size = len(nodes) / n_partitions
    for _ in range(_N_REFINEMENTS):
        edge_counts = np.bincount(
            edge_src * n_partitions + labels[edge_dst],
            minlength=len(nodes) * n_partitions,
        ).reshape(-1, n_partitions)
        targets = edge_counts.argmax(axis=1)
        gains = edge_counts[nodes, targets] - edge_counts[nodes, labels]
        # Move a random subset, since moving all nodes at once would make neighbours oscillate between partitions.
        candidates = np.flatnonzero((gains > 0) & (rng.random(len(nodes)) < 0.6))
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        while True:
            new_labels = labels.copy()
            new_labels[candidates] = targets[candidates]
            sizes = np.bincount(new_labels, minlength=n_partitions)
            excess = sizes - math.ceil(mean_size * (1 + MAX_IMBALANCE))
            deficit = math.floor(mean_size * (1 - MAX_IMBALANCE)) - sizes
            rejected = _is_in_group_tail(
                targets[candidates], excess
            ) | _is_in_group_tail(labels[candidates], deficit)
            if not rejected.any():
                break
            candidates = candidates[~rejected]
        labels = new_labels
    return labels


def _bisect(
    points: np.ndarray, members: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    """Split ``members`` into equal-sized partitions by recursive bisection along the first principal component."""
    if n_partitions == 1:
        return [members]
    centred = points[members] - points[members].mean(axis=0)
    direction = centred[0]
    for _ in range(8):
        direction = normalize_rows([(centred @ direction) @ centred])[0].astype(
            np.float32
        )
    lower, upper = np.split(
        members[np.argsort(centred @ direction)],
        [len(members) * (n_partitions // 2) // n_partitions],
    )
    return _bisect(points, lower, n_partitions // 2) + _bisect(
        points, upper, n_partitions - n_partitions // 2
    )


def _is_in_group_tail(groups: np.ndarray, tail_sizes: np.ndarray) -> np.ndarray:
    """Return a mask selecting the last ``tail_sizes[group]`` entries of each group."""
    order = np.argsort(groups, kind="stable")
    rank_from_end = np.empty_like(order)
    rank_from_end[order] = np.searchsorted(
        groups[order], groups[order], side="right"
    ) - np.arange(len(order))
    return rank_from_end <= tail_sizes[groups]


def _init_router(n_inputs: int, n_partitions: int, rng: np.random.Generator) -> Router:
    shapes = ((_N_HIDDEN,), (_N_HIDDEN, n_partitions), (n_partitions,))
    hidden_weights = rng.standard_normal((n_inputs, _N_HIDDEN), dtype=np.float32)
    return Router(
        hidden_weights, *(np.zeros(shape, dtype=np.float32) for shape in shapes)
    )


def _train(
    unit_vectors: np.ndarray,
    neighbourhood_labels: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
) -> Router:
    """Train a router by minimizing cross-entropy against the partition labels of each vector and its neighbours."""
    router = _init_router(unit_vectors.shape[1], n_partitions, rng)
    params = [
        router.hidden_weights,
        router.hidden_bias,
        router.output_weights,
        router.output_bias,
    ]
    optimizer = Adam(params, _RATE, _N_STEPS)
    for _ in range(_N_STEPS):
        batch_indices = rng.integers(len(unit_vectors), size=_BATCH_ROWS)
        hidden, errors = router.activations(unit_vectors[batch_indices])
        flat_indices = (
            np.arange(len(batch_indices))[:, None] * n_partitions
            + neighbourhood_labels[batch_indices]
        ).ravel()
        errors -= (
            np.bincount(flat_indices, minlength=errors.size).reshape(errors.shape)
            / neighbourhood_labels.shape[1]
        )
        hidden_grad = (errors @ router.output_weights.T) * (hidden > 0)
        optimizer.step(
            [
                unit_vectors[batch_indices].T @ hidden_grad,
                hidden_grad.sum(axis=0),
                hidden.T @ errors,
                errors.sum(axis=0),
            ]
        )
    return router
