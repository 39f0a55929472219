"""A linear-chain conditional random field (Lafferty et al., 2001) over batches of sequences."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyard.llm.kernels.adam import Adam
from tallyard.llm.kernels.arrays import lengths_to_offsets, segment_ids, concat_ranges


class _PackedSequences:
    """Sequences packed in time-major order, longest first, so that no time step needs padding."""

    def __init__(self, lengths: np.ndarray):
        starts_by_length = lengths_to_offsets(lengths)[
            np.argsort(-lengths, kind="stable")
        ]
        batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
        self.order = starts_by_length[concat_ranges(0, batch_sizes)] + segment_ids(
            batch_sizes
        )
        offsets = lengths_to_offsets(batch_sizes).tolist()
        # (previous, current) token slices for the sequences still active at each time step.
        self.moves = [
            (slice(previous_start, previous_start + end - start), slice(start, end))
            for previous_start, start, end in zip(offsets, offsets[1:], offsets[2:])
        ]


@dataclass(frozen=True)
class ChainModel:
    """A CRF with an emission weight per feature and tag, and a transition weight per tag pair.

    A token has one feature from each of several templates, so ``features`` is a list of arrays.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[np.ndarray],
        tags: np.ndarray,
        lengths: np.ndarray,
        shape: tuple[int, int],
        num_iterations: int,
        l2_penalty: float,
    ) -> ChainModel:
        """Maximise the L2-regularised likelihood of the tags. Unseen features get zero weight."""
        seen_features, feature_indices = np.unique(features, return_inverse=True)
        feature_indices, num_tags = feature_indices.reshape(len(features), -1), shape[1]
        model = cls(
            np.zeros((len(seen_features), num_tags)), np.zeros((num_tags, num_tags))
        )
        has_previous = np.ones(len(tags), bool)
        has_previous[lengths_to_offsets(lengths)[:-1]] = False
        observed_counts = np.zeros((num_tags, num_tags))
        np.add.at(
            observed_counts, (np.roll(tags, 1)[has_previous], tags[has_previous]), 1
        )

        parameters = {"weights": model.weights, "transitions": model.transitions}
        optimiser = Adam(parameters, rate=0.3)
        for _ in range(num_iterations):
            errors, expected_counts = model.marginals(feature_indices, lengths)
            errors[np.arange(len(tags)), tags] -= 1
            weight_gradients = [
                sum(
                    np.bincount(template, error, len(seen_features))
                    for template in feature_indices
                )
                for error in errors.T.copy()
            ]
            gradients = {
                "weights": np.transpose(weight_gradients),
                "transitions": expected_counts - observed_counts,
            }
            optimiser.step(
                {
                    name: gradients[name] + l2_penalty * parameters[name]
                    for name in gradients
                }
            )

        weights = np.zeros(shape, np.float32)
        weights[seen_features] = model.weights
        return cls(weights, model.transitions.astype(np.float32))

    def marginals(
        self, features: Sequence[np.ndarray], lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag probabilities and expected transition counts with forward-backward."""
        packed = _PackedSequences(lengths)
        scores = self._scores(features)[packed.order]
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        transitions = np.exp(self.transitions)
        forward = _normalize_rows(emissions)
        backward = np.ones_like(emissions)
        for previous, current in packed.moves:
            forward[current] = _normalize_rows(
                forward[previous] @ transitions * emissions[current]
            )
        pair_weights = np.zeros_like(transitions)
        for previous, current in reversed(packed.moves):
            weighted_backward = _normalize_rows(emissions[current] * backward[current])
            backward[previous] = weighted_backward @ transitions.T
            normalizer = (forward[previous] * backward[previous]).sum(
                axis=1, keepdims=True
            )
            pair_weights += (forward[previous] / normalizer).T @ weighted_backward
        probabilities = np.empty_like(emissions)
        probabilities[packed.order] = _normalize_rows(forward * backward)
        return probabilities, pair_weights * transitions

    def decode(self, features: Sequence[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """Find the most likely tag path for each sequence with Viterbi. Ties go to the lower tag."""
        packed = _PackedSequences(lengths)
        best_scores = self._scores(features).take(packed.order, axis=0).T.copy()
        transitions = self.transitions[:, :, None]
        for previous, current in packed.moves:
            best_scores[:, current] += (
                best_scores[:, None, previous] + transitions
            ).max(axis=0)
        best_tags = best_scores.argmax(axis=0)
        for previous, current in reversed(packed.moves):
            transition_scores = self.transitions.take(best_tags[current], axis=1)
            best_tags[previous] = (best_scores[:, previous] + transition_scores).argmax(
                axis=0
            )
        tags = np.empty_like(best_tags)
        tags[packed.order] = best_tags
        return tags

    def _scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        return scores


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1)))
