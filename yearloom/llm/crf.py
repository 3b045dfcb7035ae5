"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001).

Each position has named features, whose weights sum to the score of the label True, and a link type
connecting it to the previous position. Each link type has its own transition score matrix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Training splits sequences into segments of this length so they can be processed as one batch.
_SEGMENT_LENGTH = 48


class PositionFeatures(NamedTuple):
    """The features and link type of one position in a sequence."""

    features: Sequence[str]
    link: int


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted CRF: a weight per training feature, and ``transitions[link][previous][current]``."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(self, sequence: Sequence[PositionFeatures]) -> list[bool]:
        """Return the most likely labels using the Viterbi algorithm. Ties resolve to False."""
        get_weight = self.weights.get
        false_score = 0.0
        true_score = 0.0
        backpointers = []
        for features, link in sequence:
            (false_to_false, false_to_true), (true_to_false, true_to_true) = (
                self.transitions[link] if backpointers else ((0, 0), (0, 0))
            )
            to_false = (false_score + false_to_false, true_score + true_to_false)
            to_true = (false_score + false_to_true, true_score + true_to_true)
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            false_score = max(to_false)
            true_score = max(to_true) + sum(
                [get_weight(name, 0.0) for name in features]
            )
        labels, label = [], true_score > false_score
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def fit_crf(
    sequences: Sequence[Sequence[PositionFeatures]],
    labels: Sequence[Sequence[bool]],
    links: int,
    l2_penalty: float = 0.5,
    num_steps: int = 150,
) -> LinearChainCRF:
    """Fit a CRF by maximising log-likelihood minus ``l2_penalty`` times half the squared L2 norm."""
    segments = [
        (
            sequence[start : start + _SEGMENT_LENGTH],
            sequence_labels[start : start + _SEGMENT_LENGTH],
        )
        for sequence, sequence_labels in zip(sequences, labels, strict=True)
        for start in range(0, len(sequence), _SEGMENT_LENGTH)
    ]
    shape, feature_to_id, flat_indices, feature_ids = (
        (_SEGMENT_LENGTH, len(segments)),
        {},
        [],
        [],
    )
    # Segment starts and padding use an extra link type whose transition scores are fixed at zero.
    link_types = np.full(shape, links)
    targets = np.zeros(shape, np.intp)
    for column, (segment, segment_labels) in enumerate(segments):
        link_types[1 : len(segment), column] = [
            position.link for position in segment[1:]
        ]
        targets[: len(segment), column] = segment_labels
        for row, position in enumerate(segment):
            feature_ids += [
                feature_to_id.setdefault(name, len(feature_to_id))
                for name in position.features
            ]
            flat_indices += [row * len(segments) + column] * len(position.features)
    flat_indices, feature_ids = np.array(flat_indices, np.intp), np.array(
        feature_ids, np.intp
    )
    observed_counts = np.zeros((links + 1, 2, 2))
    np.add.at(observed_counts, (link_types[1:], targets[:-1], targets[1:]), 1)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[4 * links :]
        transitions = parameters[: 4 * links]
        scores = np.bincount(
            flat_indices, weights[feature_ids], link_types.size
        ).reshape(shape)
        unary_marginals, pairwise_marginals = compute_marginals(
            scores, np.append(transitions, [0] * 4).reshape(-1, 2, 2)[link_types]
        )
        expected_counts = np.array(
            [
                pairwise_marginals[link_types[1:] == link_type].sum(axis=0)
                for link_type in range(links)
            ]
        )
        feature_gradient = np.bincount(
            feature_ids,
            (targets - unary_marginals).ravel()[flat_indices],
            len(feature_to_id),
        )
        return (
            np.append(observed_counts[:links] - expected_counts, feature_gradient)
            - l2_penalty * parameters
        )

    # Full-batch Adam (Kingma and Ba, 2015) with linear learning rate decay.
    parameters, first_moment, second_moment = np.zeros(
        (3, 4 * links + len(feature_to_id))
    )
    for step in range(1, num_steps + 1):
        gradient = compute_gradient(parameters)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        bias_correction = 1 - 0.9**step
        parameters = parameters + 0.3 * (1 - step / num_steps) * first_moment / (
            np.sqrt(second_moment * bias_correction) + 1e-9
        )
    weights = dict(zip(feature_to_id, parameters[4 * links :].tolist()))
    return LinearChainCRF(
        weights, parameters[: 4 * links].reshape(links, 2, 2).tolist()
    )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of True at each position and of each adjacent label pair.

    ``scores`` is indexed by position and sequence, and ``transitions`` also by the previous and
    current label. Uses the forward-backward algorithm, normalizing at every step.
    """

    def normalize(values: np.ndarray, *axes: int) -> np.ndarray:
        return values / values.sum(axis=axes, keepdims=True)

    unary_potentials = np.exp(scores.clip(-60, 60)[..., None] * [-0.5, 0.5])
    edge_potentials = np.exp(transitions) * unary_potentials[:, :, None, :]
    forward = unary_potentials.copy()
    backward = np.ones_like(unary_potentials)
    for t in range(1, len(scores)):
        forward[t] = normalize(
            np.einsum("ci,cij->cj", forward[t - 1], edge_potentials[t]), 1
        )
        backward[-t - 1] = normalize(
            np.einsum("cij,cj->ci", edge_potentials[-t], backward[-t]), 1
        )
    pairwise = forward[:-1, :, :, None] * edge_potentials[1:] * backward[1:, :, None, :]
    return normalize(forward * backward, 2)[..., 1], normalize(pairwise, 2, 3)
