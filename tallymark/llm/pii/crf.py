"""A pairwise conditional random field, with loopy belief propagation for inference and training.

Arrays have one row per label and one column per node or edge.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

EdgeBuilder = Callable[[np.ndarray], Sequence[tuple[np.ndarray, np.ndarray]]]
"""Maps each node's unary score relative to label 0 to the left and right nodes of each edge type.

The first type is the linear chain. The others are skip edges, initialized to enforce equal labels.
Within a type, a node may be the left endpoint of many edges, but the right endpoint of only one.
"""

# A fixed iteration count keeps a text's result independent of the other texts in its batch.
NUM_SWEEPS = 5
# A trained cue only barely outweighs its context-free repeats, so down-weight them at inference.
REPEAT_VOTE_WEIGHT = 0.5

_LEARNING_RATE = 0.3
_MOMENTUM, _SQUARE_MOMENTUM = 0.8, 0.95
_INITIAL_AGREEMENT = 16.0
_MIN_LOG_VALUE = -40.0
# Number of nodes or edges processed at a time, chosen so the arrays fit in the CPU cache.
_BLOCK_SIZE = 4096


class _EdgeSet:
    """The edges of one type and their most recent log messages.

    Messages to a left node are averaged rather than summed. Repeats of a token are not independent
    evidence, and hundreds of them in a long text would otherwise outweigh the one informative
    mention. ``pooled_left`` lists the left endpoints of all edges in that average, including edges
    of other types.
    """

    def __init__(
        self,
        log_potential: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        pooled_left: np.ndarray,
    ) -> None:
        self.potential = np.exp(log_potential)
        self.left = left
        self.right = right
        self.degrees = np.bincount(pooled_left)[left].astype(np.float32)
        self.to_left, self.to_right = np.zeros(
            (2, len(log_potential), len(left)), np.float32
        )

    def send(self, beliefs: np.ndarray) -> None:
        for block in _block_slices(len(self.left)):
            from_left, from_right = self._cavities(beliefs, block)
            self.to_left[:, block] = (
                np.log(self.potential @ from_right) / self.degrees[block]
            )
            self.to_right[:, block] = np.log(self.potential.T @ from_left)

    def deliver(self, beliefs: np.ndarray) -> None:
        for belief, to_left, to_right in zip(beliefs, self.to_left, self.to_right):
            np.add.at(belief, self.left, to_left)
            np.add.at(belief, self.right, to_right)

    def expected_pairs(self, beliefs: np.ndarray) -> np.ndarray:
        pairs = np.zeros(self.potential.shape)
        for block in _block_slices(len(self.left)):
            from_left, from_right = self._cavities(beliefs, block)
            normalizer = (from_left * (self.potential @ from_right)).sum(axis=0)
            pairs += (from_left / normalizer) @ from_right.T
        return pairs * self.potential

    def observed_pairs(self, labels: np.ndarray) -> np.ndarray:
        pair_ids = labels[self.left] * len(self.potential) + labels[self.right]
        return np.bincount(pair_ids, minlength=self.potential.size).reshape(
            self.potential.shape
        )

    def _cavities(
        self, beliefs: np.ndarray, block: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the beliefs at both endpoints of each edge, excluding that edge's messages."""
        left, right = (
            beliefs.take(nodes[block], axis=1) for nodes in (self.left, self.right)
        )
        # Subtract the full, unaveraged message. Otherwise a repeat's own negative evidence would
        # feed back to it through the identical messages of the other repeats.
        left -= self.to_left[:, block] * self.degrees[block]
        return _softmax(left), _softmax(right - self.to_right[:, block])


@dataclass(frozen=True)
class PairwiseCrf:
    """Log potentials: ``unary`` by label and feature, ``pairwise`` by edge type and label pair."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, features: np.ndarray, build_edges: EdgeBuilder) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return _softmax(self._propagate(features, build_edges, REPEAT_VOTE_WEIGHT)[0])

    def gradients(
        self, features: np.ndarray, build_edges: EdgeBuilder, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the unary and pairwise gradients, computed as expected minus observed counts."""
        beliefs, edge_sets = self._propagate(features, build_edges)
        one_hot = np.eye(len(self.unary), dtype=np.float32).take(labels, axis=1)
        # Repeats of a token share a total weight of 1 in training, as they do in message passing.
        node_weights = np.ones(len(labels), np.float32)
        for edge_set in edge_sets[1:]:
            node_weights[edge_set.right] = 1 / edge_set.degrees
        unary = np.zeros(self.unary.shape)
        for grad, residual in zip(
            unary, ((_softmax(beliefs) - one_hot) * node_weights).astype(np.float64)
        ):
            for template in features:
                grad += np.bincount(template, residual, len(grad))
        pairwise = [
            edge_set.expected_pairs(beliefs) - edge_set.observed_pairs(labels)
            for edge_set in edge_sets
        ]
        return [unary, np.stack(pairwise)]

    def _propagate(
        self, features: np.ndarray, build_edges: EdgeBuilder, repeat_weight: float = 1.0
    ) -> tuple[np.ndarray, list[_EdgeSet]]:
        """Run synchronous sum-product message passing and return the log beliefs and edge sets."""
        beliefs = evidence = np.empty((len(self.unary), features.shape[1]), np.float32)
        feature_weights = np.ascontiguousarray(self.unary.T)
        for block in _block_slices(features.shape[1]):
            evidence[:, block] = (
                feature_weights.take(features[:, block], axis=0).sum(axis=0).T
            )
        edges = build_edges(evidence[1:].max(axis=0, initial=-np.inf) - evidence[0])
        hubs = np.concatenate([np.zeros(0, np.intp), *(left for left, _ in edges[1:])])
        edge_sets = [
            _EdgeSet(self.pairwise[edge_type], left, right, hubs if edge_type else left)
            for edge_type, (left, right) in enumerate(edges)
        ]
        for edge_set in edge_sets[1:]:
            edge_set.degrees /= repeat_weight
        for _ in range(NUM_SWEEPS):
            updated = evidence.copy()
            for edge_set in edge_sets:
                edge_set.send(beliefs)
                edge_set.deliver(updated)
            beliefs = updated
        return beliefs, edge_sets


def train(
    features: np.ndarray,
    build_edges: EdgeBuilder,
    labels: np.ndarray,
    shape: tuple[int, int],
    epochs: int = 60,
    ridge: float = 0.1,
) -> PairwiseCrf:
    """Train a CRF with Adam by matching expected counts to observed counts.

    ``shape`` is ``(n_labels, n_features)``.
    """
    pairwise_shape = (len(build_edges(np.zeros(len(labels)))), shape[0], shape[0])
    crf = PairwiseCrf(np.zeros(shape, np.float32), np.zeros(pairwise_shape, np.float32))
    crf.pairwise[1:] = _INITIAL_AGREEMENT * (np.eye(shape[0]) - 1)
    params = (crf.unary, crf.pairwise)
    optimizer_state = [
        (param.copy(), np.zeros_like(param), np.zeros_like(param)) for param in params
    ]
    for epoch in range(epochs):
        learning_rate = _LEARNING_RATE * (1 - epoch / epochs)
        grads = crf.gradients(features, build_edges, labels)
        for param, grad, (initial, first_moment, second_moment) in zip(
            params, grads, optimizer_state
        ):
            grad = grad + ridge * (param - initial)
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + ridge)
    return crf


def _block_slices(length: int) -> list[slice]:
    return [
        slice(start, start + _BLOCK_SIZE) for start in range(0, length, _BLOCK_SIZE)
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(logits - logits.max(axis=0), _MIN_LOG_VALUE))
    return weights / weights.sum(axis=0)
