"""Vectorized NumPy implementation of a context-mixing model.

Text is predicted bit by bit. Each *n-gram* packs a byte and its preceding bytes into one integer, with the
most recent byte in the lowest position, and is the only input the predictors need.

1. The context of each order is hashed to a slot that counts the zeros and ones that followed it.
2. Two gated logistic mixers combine the predictors. One selects its weights by the counts of the two longest
   contexts, the other by the bits of the current byte seen so far.
3. An adaptive probability map (APM) refines the first mixer's output.
4. A final mixer combines those two outputs with a low-order context, and adapts online to the text being scored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylens.llm.buffers import (
    TokenizedTexts,
    sizes_to_offsets,
    find_run_starts,
    mix64,
)

# Tokens never contain a line feed, so it can serve as the end-of-sequence marker.
EOS_BYTE = 0x0A
# Logits are clipped to this magnitude, which caps the code length of a single bit at 16 bits.
MAX_LOGIT = 11.0
# The count table has 2 ** BLOCK_BITS blocks. A context's slots share one block, so one task can aggregate them.
BLOCK_BITS = 7
_MAX_COUNT = np.iinfo(np.uint16).max
_PRIOR_COUNT = np.float32(0.2)
_CONFIDENCE_LEVELS = 8
_APM_KNOTS = 23
_TRAINING_BATCH_SIZE = 256
_TRAINING_LEARNING_RATE = 0.08
SCORING_STEP_BYTES = 64
SCORING_LEARNING_RATE = np.float32(0.0005)
_NGRAMS_PER_BATCH = 2048

_BIT_SHIFTS = np.arange(7, -1, -1)
_BYTE_VALUES = np.arange(256)[:, None]
_BYTE_BITS = _BYTE_VALUES >> _BIT_SHIFTS & 1
_BIT_SIGNS = (2 * _BYTE_BITS - 1).astype(np.float32)
# For each bit of a byte: the preceding bits of its byte and of its nibble, prefixed with a sentinel 1 bit.
_BYTE_PREFIXES = (_BYTE_VALUES | 256) >> (_BIT_SHIFTS + 1)
_NIBBLE_PREFIXES = (
    np.where(_BIT_SHIFTS >= 4, _BYTE_VALUES >> 4, _BYTE_VALUES & 15) | 16
) >> (_BIT_SHIFTS % 4 + 1)


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's n-gram and the text offsets. Texts are encoded as lowercase, space-terminated words plus EOS."""
    tokens = TokenizedTexts.of(pc.ascii_lower(texts))
    bounds = tokens.starts[tokens.firsts]
    offsets = bounds + np.arange(len(bounds))
    data = np.concatenate(
        [np.full(7, EOS_BYTE, np.uint8), np.insert(tokens.data, bounds[1:], EOS_BYTE)]
    )
    ngrams = np.ndarray(offsets[-1], ">u8", data, strides=(1,)) & _low_byte_mask(
        order + 1
    )
    # Mask the first n-grams of each text so they include the preceding EOS but none of the previous text.
    for position in range(order - 1):
        ngrams[
            (offsets[:-1] + position)[np.diff(offsets) > position]
        ] &= _low_byte_mask(position + 2)
    return ngrams, offsets


def count_contexts(
    ngrams: np.ndarray, frequencies: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return (key, count) rows for each table block, where a key packs a context hash and the next byte."""
    keys = _hash_contexts(ngrams, order).ravel()
    sort_order = np.argsort(keys)
    run_starts = find_run_starts(keys[sort_order])
    keys = keys[sort_order[run_starts]]
    totals = np.add.reduceat(frequencies[sort_order % len(ngrams)], run_starts)
    bounds = np.searchsorted(
        keys >> (64 - BLOCK_BITS), np.arange(1, 1 << BLOCK_BITS, dtype=np.uint64)
    )
    return np.split(np.column_stack([keys, totals.view(np.uint64)]), bounds)


def update_bit_counts(block: np.ndarray, context_counts: np.ndarray) -> None:
    """Add a block's rows from :func:`count_contexts` to its per-slot zero and one counts, in place."""
    keys, frequencies = context_counts.T
    flat_indices = 2 * _block_indices(keys, len(block)) + _BYTE_BITS[keys & 255]
    np.add.at(block.reshape(-1), flat_indices.ravel(), np.repeat(frequencies, 8))


def quantize_counts(block: np.ndarray) -> np.ndarray:
    """Convert counts to uint16, scaling down slots that would overflow while preserving their odds."""
    slot_max = np.maximum(block.max(axis=1, keepdims=True), _MAX_COUNT)
    return np.minimum(np.ceil(block * (_MAX_COUNT / slot_max)), _MAX_COUNT).astype(
        np.uint16
    )


class MixerWeights(NamedTuple):
    """Model parameters: the weight sets of the two gated mixers, the APM corrections and the final mixer weights."""

    by_confidence: np.ndarray
    by_bits: np.ndarray
    corrections: np.ndarray
    final: np.ndarray

    @classmethod
    def untrained(cls, order: int) -> MixerWeights:
        """Return initial weights that give each context order twice the weight of the next lower one."""
        order_weights = (2 ** np.arange(order + 1) / (2 ** (order + 1) - 1)).astype(
            np.float32
        )[:, None]
        return cls(
            np.tile(order_weights, _CONFIDENCE_LEVELS**2),
            np.tile(order_weights, 256),
            np.zeros(256 * _APM_KNOTS + 1, np.float32),
            np.array([0.8, 0.2, 0.0], np.float32),
        )

    @classmethod
    def from_flat(cls, values: np.ndarray, order: int) -> MixerWeights:
        """Rebuild the weights from a vector produced by :meth:`flat`."""
        template = cls.untrained(order)
        parts = np.split(
            values.astype(np.float32), np.cumsum([part.size for part in template[:-1]])
        )
        return cls(
            *(
                part.reshape(like.shape)
                for part, like in zip(parts, template, strict=True)
            )
        )

    @property
    def order(self) -> int:
        """The length of the longest context, in bytes."""
        return len(self.by_bits) - 1

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([part.ravel() for part in self])


class Prediction:
    """Forward pass up to the final mixer: the logit that each bit is a one, for a batch of n-grams."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        weights: MixerWeights,
        counted: bool = False,
    ) -> None:
        byte = (ngrams & 255).view(np.int64)
        self.signs = _BIT_SIGNS[byte]
        self.bits_gate = _BYTE_PREFIXES[byte]
        bit_counts = counts.take(
            _slot_indices(ngrams, weights.order, len(counts)), axis=0
        )
        zeros = bit_counts[..., 0].astype(np.float32)
        ones = bit_counts[..., 1].astype(np.float32)
        if counted:
            # Leave-one-out: exclude the bit's own count, or the mixers would overfit to rare contexts.
            zeros = zeros - (self.signs < 0)
            ones = ones - (self.signs > 0)
        self.inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))

        shorter, longest = np.minimum(
            (np.frexp(zeros[-2:] + ones[-2:])[1] + 1) >> 1, _CONFIDENCE_LEVELS - 1
        )
        self.confidence_gate = (shorter * _CONFIDENCE_LEVELS + longest).astype(np.intp)
        self.by_confidence = _apply_gated_mixer(
            weights.by_confidence, self.confidence_gate, self.inputs
        )
        self.by_bits = _apply_gated_mixer(weights.by_bits, self.bits_gate, self.inputs)

        apm_pos = (self.by_confidence + MAX_LOGIT) * (
            (_APM_KNOTS - 1) / (2 * MAX_LOGIT)
        )
        self.knot = self.bits_gate * _APM_KNOTS + apm_pos.astype(np.intp)
        self.past_knot = apm_pos - np.floor(apm_pos)
        lower = weights.corrections.take(self.knot)
        upper = weights.corrections[1:].take(self.knot)
        self.refined = self.by_confidence + lower + (upper - lower) * self.past_knot
        self.opinions = np.stack([self.refined, self.by_bits, self.inputs[1]])

    def gradients(self, weights: MixerWeights, frequencies: np.ndarray) -> MixerWeights:
        """Return the negative gradient of each component's own log loss with respect to its weights."""

        def residual(logits: np.ndarray) -> np.ndarray:
            return (
                frequencies[:, None]
                * self.signs
                / (1 + np.exp(_clip_logits(self.signs * logits)))
            )

        def sum_by_gate(
            gate: np.ndarray, values: np.ndarray, like: np.ndarray
        ) -> np.ndarray:
            return np.bincount(gate.ravel(), values.ravel(), like.shape[-1])

        def mixer_gradient(
            gate: np.ndarray, logits: np.ndarray, like: np.ndarray
        ) -> np.ndarray:
            return np.stack(
                [
                    sum_by_gate(gate, values, like)
                    for values in self.inputs * residual(logits)
                ]
            )

        apm_residual = residual(self.refined)
        return MixerWeights(
            mixer_gradient(
                self.confidence_gate, self.by_confidence, weights.by_confidence
            ),
            mixer_gradient(self.bits_gate, self.by_bits, weights.by_bits),
            sum_by_gate(
                self.knot, apm_residual * (1 - self.past_knot), weights.corrections
            )
            + sum_by_gate(
                self.knot + 1, apm_residual * self.past_knot, weights.corrections
            ),
            (
                self.opinions
                * residual(np.einsum("k,kgb->gb", weights.final, self.opinions))
            ).sum(axis=(1, 2)),
        )


def train_weights(
    ngrams: np.ndarray, frequencies: np.ndarray, counts: np.ndarray, order: int
) -> MixerWeights:
    """Train the weights with one epoch of mini-batch AdaGrad over deterministically shuffled n-grams."""
    weights = MixerWeights.untrained(order)
    accumulators = [np.ones(part.shape) for part in weights]
    permutation = np.argsort(mix64(ngrams))
    for start in range(0, len(permutation), _TRAINING_BATCH_SIZE):
        batch = permutation[start : start + _TRAINING_BATCH_SIZE]
        gradients = Prediction(ngrams[batch], counts, weights, counted=True).gradients(
            weights, frequencies[batch]
        )
        for part, gradient, accumulator in zip(
            weights, gradients, accumulators, strict=True
        ):
            accumulator += gradient**2
            part += _TRAINING_LEARNING_RATE * gradient / np.sqrt(accumulator)
    return weights


def compute_code_lengths(
    texts: pa.Array, counts: np.ndarray, weights: MixerWeights
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in bits and its size in bytes. Texts are scored independently."""
    ngrams, offsets = extract_byte_ngrams(texts, weights.order)
    ngrams = pa.array(ngrams).dictionary_encode()
    distinct = ngrams.dictionary.to_numpy()
    sizes = np.diff(offsets)

    # Logits are signed so that positive favours the observed bit. The all-zero last row pads texts to whole steps.
    logits = np.zeros((len(weights.final), len(distinct) + 1, 8), np.float32)
    for start in range(0, len(distinct), _NGRAMS_PER_BATCH):
        prediction = Prediction(
            distinct[start : start + _NGRAMS_PER_BATCH], counts, weights
        )
        logits[:, start : start + len(prediction.signs)] = (
            prediction.opinions * prediction.signs
        )
    padding = -sizes % SCORING_STEP_BYTES
    steps = np.insert(
        ngrams.indices.to_numpy(), np.repeat(offsets[1:], padding), len(distinct)
    )
    step_counts = (sizes + padding) // SCORING_STEP_BYTES
    return (
        _mix_online(
            logits, steps.reshape(-1, SCORING_STEP_BYTES), step_counts, weights.final
        )
        - 8 * padding,
        sizes,
    )


def _mix_online(
    logits: np.ndarray,
    steps: np.ndarray,
    step_counts: np.ndarray,
    init_weights: np.ndarray,
) -> np.ndarray:
    """Run one final mixer per text in lockstep, scoring each step's bytes before updating the weights on them."""
    longest_first = np.argsort(-step_counts)
    first_step = sizes_to_offsets(step_counts)[longest_first]
    weights = np.repeat(init_weights[:, None], len(step_counts), axis=1)
    bits = np.zeros(len(step_counts))
    for step, active in enumerate(
        np.searchsorted(
            -step_counts[longest_first], -np.arange(step_counts.max())
        ).tolist()
    ):
        inputs = logits.take(steps[first_step[:active] + step], axis=1).reshape(
            len(init_weights), active, -1
        )
        odds_against = np.exp(
            _clip_logits(np.einsum("kt,ktb->tb", -weights[:, :active], inputs))
        )
        inverse_prob = 1 + odds_against
        # The product of eight clipped factors cannot overflow a float, so one logarithm replaces eight.
        bits[:active] += np.log2(inverse_prob.reshape(active, 8, -1).prod(axis=1)).sum(
            axis=1, dtype=np.float64
        )
        weights[:, :active] += SCORING_LEARNING_RATE * np.einsum(
            "tb,ktb->kt", odds_against / inverse_prob, inputs
        )
    return bits[np.argsort(longest_first)]


def _hash_contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return a key per order and n-gram: the context hash in the high bits and the target byte in the low 8."""
    orders = np.arange(order + 1, dtype=np.uint64)[:, None]
    return (
        mix64((ngrams >> 8) & ((1 << 8 * orders) - 1) | (orders + 1) << 56) << 8
        | ngrams & 255
    )


def _block_indices(keys: np.ndarray, block_size: int) -> np.ndarray:
    """Map :func:`_hash_contexts` keys to each bit's index within its block. A nibble's four slots are close together."""
    hashes = np.stack([keys >> 8, mix64(keys >> 4)], axis=-1).view(np.int64)
    return (
        np.repeat(hashes, 4, axis=-1)
        + _NIBBLE_PREFIXES.take(keys.view(np.int64) & 255, axis=0)
    ) & (block_size - 1)


def _slot_indices(ngrams: np.ndarray, order: int, table_size: int) -> np.ndarray:
    """Return the count table index for each order, n-gram and bit."""
    keys = _hash_contexts(ngrams, order)
    block_size = table_size >> BLOCK_BITS
    return (keys >> (64 - BLOCK_BITS)).view(np.int64)[
        ..., None
    ] * block_size + _block_indices(keys, block_size)


def _apply_gated_mixer(
    weight_sets: np.ndarray, gate: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    return _clip_logits((weight_sets.take(gate, axis=1) * inputs).sum(axis=0))


def _clip_logits(logits: np.ndarray) -> np.ndarray:
    return np.minimum(np.maximum(logits, -MAX_LOGIT), MAX_LOGIT)


def _low_byte_mask(num_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * num_bytes) - 1)
