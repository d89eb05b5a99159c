"""Vectorized forward-backward algorithm over all word sequences in a batch."""

from __future__ import annotations

import numpy as np

# Sequences are concatenated and split into lanes of this many words, processed in lockstep.
_LANE_WORDS = 128


class LinearChainCRF:
    """A linear-chain CRF's distribution over the labels of a batch of sequences.

    ``emission_scores`` has shape (labels, words). ``transition_scores[a, b]`` is the score of
    label b following label a. ``is_first`` marks the first word of each sequence.
    """

    def __init__(
        self,
        emission_scores: np.ndarray,
        transition_scores: np.ndarray,
        is_first: np.ndarray,
    ) -> None:
        self._peaks = emission_scores.max(axis=0)
        self._evidence = np.exp(np.maximum(emission_scores - self._peaks, -60))
        self._moves = np.exp(transition_scores).astype(emission_scores.dtype)
        self._is_first = is_first
        is_last = np.roll(is_first, -1)
        self._forward = (
            _forward_messages(self._evidence, self._moves, is_first) * self._evidence
        )
        self._backward = _forward_messages(
            self._evidence[:, ::-1], self._moves.T, is_last[::-1]
        )[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each word."""
        joint = self._forward * self._backward
        return joint / joint.sum(axis=0)

    def log_partition(self) -> float:
        """Return the log partition function, summed over all sequences."""
        return float(
            np.sum(np.log(self._forward.sum(axis=0)) + self._peaks, dtype=np.float64)
        )

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        prev_forward = self._forward[:, :-1]
        next_backward = (self._evidence * self._backward)[:, 1:]
        normalizers = (prev_forward * (self._moves @ next_backward)).sum(axis=0)
        return (
            (prev_forward * (~self._is_first[1:] / normalizers))
            @ next_backward.T
            * self._moves
        )


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each word from the preceding words of its sequence.

    Each lane depends on the previous lane's outgoing message, so all lanes start from a uniform
    message and iterate until the boundary messages converge. The influence of earlier words decays
    quickly, so two iterations usually suffice regardless of sequence length.
    """
    num_labels, num_words = emissions.shape
    num_lanes = num_words // _LANE_WORDS + 1
    padding = (0, num_lanes * _LANE_WORDS - num_words)
    emissions = np.pad(emissions, ((0, 0), padding), constant_values=1).reshape(
        num_labels, num_lanes, -1
    )
    emissions = np.ascontiguousarray(emissions.transpose(2, 0, 1))
    is_first = np.pad(is_first, padding, constant_values=True).reshape(num_lanes, -1).T

    messages = np.empty_like(emissions)
    incoming = np.ones((num_labels, num_lanes), emissions.dtype)
    while True:
        message = incoming
        for step in range(_LANE_WORDS):
            messages[step] = np.where(is_first[step], 1, message)
            belief = messages[step] * emissions[step]
            message = transitions.T @ (belief / belief.sum(axis=0))
        next_incoming = np.roll(message, 1, axis=1)
        if np.allclose(
            next_incoming[:, 1:], incoming[:, 1:], rtol=1e-5, atol=0, equal_nan=True
        ):
            return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]
        incoming = next_incoming
