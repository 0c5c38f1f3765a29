"""Logistic context mixing (Mahoney, 2005), vectorised over arrays of bits.

An *n-gram* is a byte and its preceding context bytes, packed into one little-endian integer. The
trained model's prediction for a byte depends only on its n-gram, so duplicates are evaluated once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from colsift.llm.common.arrays import splitmix64

MAX_LOGIT = 12
_PRIOR_COUNT = np.float32(0.4)
_N_KNOTS = 2 * MAX_LOGIT + 2
_LEARNING_RATE = 0.05
_BIT_POSITIONS = np.arange(8, dtype=np.int32)


def unpack_bits_with_prefixes(byte_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's bits (MSB first) and their prefixes: a sentinel 1, then earlier bits."""
    with_sentinel = byte_values.astype(np.int32)[:, None] | 256
    return (with_sentinel >> (7 - _BIT_POSITIONS)) & 1, with_sentinel >> (
        8 - _BIT_POSITIONS
    )


def compute_slot_indices(
    contexts: np.ndarray, order, prefixes: np.ndarray, n_slots: int
) -> np.ndarray:
    """Hash each context of ``order`` bytes and its bit ``prefixes`` to count table slots."""
    base = splitmix64(contexts * 8 + order) & np.uint64(n_slots - 1)
    return (base.astype(np.int32)[:, None] + prefixes) & (n_slots - 1)


class MixerInputs(NamedTuple):
    """Predictor outputs for a batch of bits.

    Attributes:
        inputs: One row of logits per context order, plus a bias row.
        gates: For each mixer, the index of the weight set that each bit selects.
        prefixes: The preceding bits within each bit's byte.
        bits: The observed bits.
    """

    inputs: np.ndarray
    gates: tuple[np.ndarray, np.ndarray]
    prefixes: np.ndarray
    bits: np.ndarray


class BitPredictors(NamedTuple):
    """Counts of the 0 and 1 bits that followed each hashed context of 0 to ``max_order`` bytes."""

    counts: np.ndarray
    max_order: int

    def evidence(self, ngrams: np.ndarray, counted: bool = False) -> MixerInputs:
        """Predict the bits of ``ngrams``, using leave-one-out counts if already ``counted``."""
        bits, prefixes = unpack_bits_with_prefixes(ngrams >> 8 * self.max_order)
        bits = bits.ravel().astype(np.float32)
        history = ngrams & (2 ** (8 * self.max_order) - 1)
        inputs = np.ones((self.max_order + 2, len(bits)), np.float32)
        n_matched_orders = np.zeros(len(bits), np.int32)
        for order in range(self.max_order + 1):
            contexts = history >> 8 * (self.max_order - order)
            slots = compute_slot_indices(
                contexts, order, prefixes, len(self.counts)
            ).ravel()
            zeros, ones = self.counts.take(slots, axis=0).T.astype(
                np.float32, order="C"
            )
            if counted:
                zeros = np.maximum(zeros - (1 - bits), 0)
                ones = np.maximum(ones - bits, 0)
            inputs[order] = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
            n_matched_orders += zeros + ones > 0
        # The first gate combines the number of matched orders with the highest order's log count.
        confidence = np.minimum(np.log2(zeros + ones + 1), 7).astype(np.int32)
        gates = (8 * n_matched_orders + confidence, prefixes.ravel())
        return MixerInputs(inputs, gates, prefixes.ravel(), bits)


class GatedMixer:
    """Two gated logistic mixers, and an adaptive probability map that refines their mean.

    All weights are stored in the flat ``parameters`` vector, so replicas are easy to average.
    """

    def __init__(self, max_order: int, parameters: np.ndarray | None = None) -> None:
        n_inputs = max_order + 2
        shapes = [(n_inputs, 8 * (max_order + 2)), (n_inputs, 256), (256 * _N_KNOTS,)]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        self.parameters = np.zeros(ends[-1], np.float32)
        views = np.split(self.parameters, ends[:-1])
        *self._weight_sets, self._corrections = map(np.reshape, views, shapes)
        for weights in self._weight_sets:
            weights[:-1] = 1 / (max_order + 1)
        if parameters is not None:
            self.parameters[:] = parameters
        self._squared_gradients = np.ones(ends[-1])

    def logits(self, batch: MixerInputs) -> tuple[Sequence[np.ndarray], np.ndarray]:
        """Return each mixer's logits for a 1 bit, and the refined logits."""
        mixer_logits = [
            np.einsum("ie,ie->e", weights.take(gate, axis=1), batch.inputs)
            for weights, gate in zip(self._weight_sets, batch.gates)
        ]
        mean, knots, fraction = self._between_knots(mixer_logits, batch)
        lower = self._corrections.take(knots)
        upper = self._corrections.take(knots + 1)
        return mixer_logits, mean + lower + fraction * (upper - lower)

    def learn(self, batch: MixerInputs, sample_weights: np.ndarray) -> None:
        """Take one AdaGrad step on the log loss, weighting each bit by ``sample_weights``."""
        mixer_logits, refined_logits = self.logits(batch)
        gradients = []
        for logit, weights, gate in zip(mixer_logits, self._weight_sets, batch.gates):
            error = sample_weights * (sigmoid(logit) - batch.bits)
            n_sets = weights.shape[1]
            gradients += [
                np.bincount(gate, error * row, n_sets) for row in batch.inputs
            ]
        error = sample_weights * (sigmoid(refined_logits) - batch.bits)
        _, knots, fraction = self._between_knots(mixer_logits, batch)
        knot_errors = (
            np.r_[knots, knots + 1],
            np.r_[error * (1 - fraction), error * fraction],
        )
        gradient = np.concatenate(
            [*gradients, np.bincount(*knot_errors, len(self._corrections))]
        )
        self._squared_gradients += gradient**2
        self.parameters -= _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)

    @staticmethod
    def _between_knots(
        mixer_logits: Sequence[np.ndarray], batch: MixerInputs
    ) -> tuple[np.ndarray, ...]:
        """Return the clipped mean logit, its lower knot index and the interpolation fraction."""
        mean = np.clip(sum(mixer_logits) / len(mixer_logits), -MAX_LOGIT, MAX_LOGIT)
        floor = np.floor(mean)
        return (
            mean,
            batch.prefixes * _N_KNOTS + floor.astype(np.int32) + MAX_LOGIT,
            mean - floor,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
