"""Bitwise text prediction with hashed contexts and an online logistic mixer.

Each byte is encoded as about three binary decisions, using a Huffman code selected by the previous
byte. For each decision, several contexts of preceding bytes look up zero and one counts in a hash
table whose slots store check bits to detect collisions. A match model adds a prediction based on
repetition within the text. The mixer combines the log-odds using one of several weight sets, gated
by the observation count of the longest context, and an adaptive probability map (APM) refines the
result. The weights and the APM are updated online by gradient descent on the coding cost
(Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression", 2005).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallymill.llm.arrays import (
    factorize,
    lengths_to_offsets,
    concat_ranges,
    mask_through_first_true,
)
from tallymill.llm.repetition import predict_bytes
from tallymill.llm.texts import NEWLINE, Texts

# An n-gram is packed into an int64: the predicted byte and up to seven preceding bytes.
MAX_ORDER = 7
# Observation counts of the longest context at which the mixer switches to the next weight set.
GATE_COUNTS = (1, 8, 64)
GATES = len(GATE_COUNTS) + 1
# Number of APM bins. Each holds a correction for one unit of log-odds, centred on 0.
BANDS = 16
# Number of decisions between weight updates for a text (about 300 bytes).
STEP_DECISIONS = 1_024
# The low bits of a key are stored in its slot to detect collisions; higher bits select the slot.
CHECK_BITS = 16

_PRIOR = np.float32(0.4)
_MAX_LOG_ODDS = 20
# Number of inverse probabilities multiplied per logarithm; their product still fits in float32.
_FACTORS = 4
# Longer texts are processed one window at a time. The window size does not affect results.
_WINDOW_BYTES = 1 << 19
_ECHOES_AT_ONCE = 1 << 16
# Index bits of a lookup table that fits in the CPU cache. The size does not affect results.
_LOOKUP_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class BinaryDecisions(NamedTuple):
    """Binary decisions for a batch of n-grams. Those of n-gram ``i`` start at ``offsets[i]``."""

    offsets: np.ndarray
    bits: np.ndarray
    keys: list[np.ndarray]


class _MixerInputs(NamedTuple):
    """Mixer inputs for a byte sequence. The decisions of byte ``i`` start at ``offsets[i]``.

    ``sequence`` maps each decision to its row in ``inputs`` and ``signed_gates``. ``echoes`` holds
    the match model's signed hit counts: positive for a correct prediction, 0 for no prediction.
    """

    offsets: np.ndarray
    sequence: np.ndarray
    echoes: np.ndarray
    inputs: np.ndarray
    signed_gates: np.ndarray


@dataclass(frozen=True)
class Contexts:
    """Encodes n-grams as binary decisions, each with one hashed key per context.

    For each byte pair, ``nodes`` and ``bits`` hold the second byte's path in the Huffman tree of
    the first.
    """

    orders: Sequence[int]
    code_offsets: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, pair_counts: np.ndarray, orders: Sequence[int]) -> "Contexts":
        """Build all 256 Huffman trees in one vectorized pass. Unseen pairs also get a code."""
        weights = pair_counts.reshape(256, 256) + 1.0
        tree = np.arange(256)
        subtree = np.tile(tree, (256, 1))
        branches = np.full((255, 256, 256), -1, np.int8)
        for branch in branches[::-1]:
            merged = 0
            for bit in (0, 1):
                lightest = weights.argmin(1)
                branch[subtree == lightest[:, None]] = bit
                merged, weights[tree, lightest] = (
                    merged + weights[tree, lightest],
                    np.inf,
                )
            weights[tree, lightest] = merged
            subtree = np.where(branch >= 0, lightest[:, None], subtree)
        paths = np.ascontiguousarray(branches.reshape(255, -1).T)
        pair, node = np.divmod(np.flatnonzero(paths >= 0), 255)
        codes = (
            lengths_to_offsets(np.bincount(pair)),
            node.astype(np.uint8),
            paths[pair, node] > 0,
        )
        return cls(sorted(orders), *codes)

    def decisions(self, grams: np.ndarray) -> BinaryDecisions:
        """Return the bits that encode each n-gram's last byte, with their key in each context."""
        lengths, path_indices = self._paths(grams & 0xFFFF)
        nodes = self.nodes[path_indices].astype(np.int64) << CHECK_BITS
        keys = []
        for order in self.orders:
            context = (_last_bytes(grams.view(np.uint64) >> 8, order) << 3) | order
            hashed = context * _HASH_MULTIPLIER
            hashed = (hashed ^ (hashed >> 32)) * _HASH_MULTIPLIER
            keys.append(np.repeat((hashed >> 8).view(np.int64), lengths) + nodes)
        return BinaryDecisions(
            lengths_to_offsets(lengths), self.bits[path_indices], keys
        )

    def agreement(self, grams: np.ndarray, predicted: np.ndarray) -> np.ndarray:
        """Compare each decision with the predicted byte's code.

        Returns 1 while the bits match, -1 at the first mismatch, and 0 after it.
        """
        lengths, path_indices = self._paths(grams & 0xFFFF)
        predicted_indices = concat_ranges(
            self.code_offsets[grams & 0xFF00 | predicted], lengths
        )
        differs = self.bits[path_indices] != self.bits.take(
            predicted_indices, mode="clip"
        )
        return np.where(differs, -1, 1) * mask_through_first_true(
            differs, lengths_to_offsets(lengths)
        )

    def _paths(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.code_offsets[pairs + 1] - self.code_offsets[pairs]
        return lengths, concat_ranges(self.code_offsets[pairs], lengths)


class Mixer:
    """Logistic mixer with gated weight sets and an APM for each independent lane."""

    def __init__(self, state: np.ndarray, lanes: int):
        self._weights = np.tile(
            state[:-BANDS].astype(np.float32).reshape(GATES, -1), (lanes, 1, 1)
        )
        self._first_bands = BANDS * np.arange(lanes)[:, None]
        self._corrections = np.tile(state[-BANDS:].astype(np.float32), lanes)
        self._echo_weights = np.ones(lanes, np.float32)

    @staticmethod
    def untrained_state(num_inputs: int) -> np.ndarray:
        """Return an initial state with uniform weights and zero corrections."""
        return np.concatenate(
            [np.full(GATES * num_inputs, 1 / num_inputs), np.zeros(BANDS)]
        )

    def state(self) -> np.ndarray:
        """Return the first lane's weights and corrections."""
        return np.concatenate([self._weights[0].ravel(), self._corrections[:BANDS]])

    def step(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        match_hits: np.ndarray,
        outcomes: np.ndarray,
        rate: float,
    ) -> np.ndarray:
        """Predict one block in each of the leading lanes, then apply a gradient update.

        ``outcomes`` are positive for ones and negative for zeros; the magnitude is the sample weight.
        ``match_hits`` are the match model's hit counts, positive where it agrees with the outcome.
        Returns the predicted odds against each outcome.
        """
        lanes, length, width = inputs.shape
        weights = self._weights[:lanes]
        corrections = self._corrections[: lanes * BANDS]
        # Most contexts have high counts, so one matrix product with the last weight set covers
        # nearly all decisions. Weights for the rare contexts are then looked up individually.
        by_context = np.ascontiguousarray(inputs.transpose(0, 2, 1))
        logits = (weights[:, -1:] @ by_context).reshape(lanes, length)
        rare_indices = np.flatnonzero(gates < GATES - 1)
        weight_sets = weights.reshape(-1, width)
        rare_inputs = inputs.reshape(-1, width).take(rare_indices, axis=0)
        rare_set_ids = rare_indices // length * GATES + gates.take(rare_indices)
        logits.put(
            rare_indices,
            np.einsum("di,di->d", rare_inputs, weight_sets.take(rare_set_ids, axis=0)),
        )

        match_indices = np.flatnonzero(match_hits != 0)
        hits = match_hits.take(match_indices) * outcomes.take(match_indices)
        match_lanes = match_indices // length
        match_logits = np.sign(hits) * np.log1p(np.abs(hits) / _PRIOR)
        logits.ravel()[match_indices] += (
            self._echo_weights.take(match_lanes) * match_logits
        )

        bins = (logits + BANDS // 2).clip(0, BANDS - 1).astype(np.intp)
        bins += self._first_bands[:lanes]
        logits += corrections.take(bins, mode="wrap")
        logits *= np.sign(-outcomes)
        odds_against = np.exp(
            logits.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS, out=logits), out=logits
        )

        errors = outcomes * odds_against / (odds_against + 1)
        corrections += rate * np.bincount(
            bins.ravel(), errors.ravel(), len(corrections)
        )
        match_gradients = np.bincount(
            match_lanes,
            match_logits * errors.take(match_indices),
            len(self._echo_weights),
        )
        self._echo_weights += rate * match_gradients
        for column, gradients in zip(
            weight_sets.T, rare_inputs.T * errors.take(rare_indices), strict=True
        ):
            column += rate * np.bincount(rare_set_ids, gradients, len(weight_sets))
        errors.put(rare_indices, 0)
        weights[:, -1] += rate * np.vecdot(by_context, errors[:, None])
        return odds_against


@dataclass(frozen=True)
class Predictor:
    """Context-mixing model backed by the ``counts`` hash table.

    Each slot holds a zero count, a one count and check bits. The table size is a power of two.
    """

    contexts: Contexts
    counts: np.ndarray

    @property
    def load(self) -> float:
        """The load factor: the fraction of slots that are occupied."""
        return float(np.mean(self.counts[:, :2].any(1)))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's zero and one counts, both 0 if another key occupies its slot."""
        slots = (keys >> CHECK_BITS) & (len(self.counts) - 1)
        zeros, ones, checks = self.counts.take(slots, axis=0, mode="clip").T
        key_matches = checks == keys.astype(f"u{CHECK_BITS // 8}")
        return zeros * key_matches, ones * key_matches

    def opinions(
        self, decisions: BinaryDecisions, counted: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's log-odds of a one, and the gate index, for every decision.

        Set ``counted`` if the decisions are already in the table, to use leave-one-out counts.
        Otherwise the target leaks and the mixer learns to trust contexts that have seen nothing else.
        """
        inputs = np.empty((len(decisions.bits), len(decisions.keys)), np.float32)
        for column, keys in enumerate(decisions.keys):
            zeros, ones = self.look_up(keys)
            if counted:
                zeros = (zeros - ~decisions.bits).clip(0)
                ones = (ones - decisions.bits).clip(0)
            inputs[:, column] = np.log((ones + _PRIOR) / (zeros + _PRIOR))
        observations = zeros + ones
        return inputs, sum(
            (observations >= threshold).view(np.int8) for threshold in GATE_COUNTS
        )

    def train_mixer(
        self, grams: np.ndarray, frequencies: np.ndarray, steps: int
    ) -> np.ndarray:
        """Train a mixer on n-grams that are already in the table and return its state.

        Makes one online pass with a linearly decaying learning rate.
        """
        mixer = Mixer(Mixer.untrained_state(len(self.contexts.orders)), lanes=1)
        blocks = np.array_split(np.arange(len(grams)), min(steps, len(grams)))
        mean_block_weight = frequencies.sum() / len(blocks)
        for block_index, block in enumerate(blocks):
            decisions = self.contexts.decisions(grams[block])
            inputs, gates = self.opinions(decisions, counted=True)
            weights = np.repeat(frequencies[block], np.diff(decisions.offsets)).astype(
                np.float32
            )
            # Scale the update by block weight, capped so heavy blocks cannot destabilize training.
            scale = min(1, frequencies[block].sum() / mean_block_weight) / weights.sum()
            outcomes = np.where(decisions.bits, weights, -weights)
            rate = scale * (1 - block_index / len(blocks))
            mixer.step(
                inputs[None],
                gates[None],
                np.zeros_like(gates[None]),
                outcomes[None],
                rate,
            )
        return mixer.state()

    def code_lengths(
        self, streams: Texts, state: np.ndarray, rate: float
    ) -> np.ndarray:
        """Return each stream's code length in bits, adapting independently from ``state``."""
        byte_features = ngrams(streams, max(self.contexts.orders)), *predict_bytes(
            streams
        )
        sizes = np.diff(streams.offsets)
        nats = np.zeros(len(streams))
        fits_window = sizes <= _WINDOW_BYTES
        selection = slice(None) if fits_window.all() else np.repeat(fits_window, sizes)
        prepared = self._prepare(*(values[selection] for values in byte_features))
        bounds = prepared.offsets[lengths_to_offsets(sizes[fits_window])]
        nats[fits_window] = _run_mixer(
            prepared, bounds, Mixer(state, fits_window.sum()), rate
        )
        for index in np.flatnonzero(~fits_window):
            stream_features = (
                values[slice(*streams.offsets[index : index + 2])]
                for values in byte_features
            )
            nats[index] = self._run_in_windows(
                list(stream_features), Mixer(state, 1), rate
            )
        return nats / math.log(2)

    def _run_in_windows(
        self, byte_features: list[np.ndarray], mixer: Mixer, rate: float
    ) -> float:
        """Return a long stream's cost in nats, carrying partial steps over to the next window."""
        nats = 0.0
        start = 0
        width = max(_WINDOW_BYTES, STEP_DECISIONS)
        while remaining := len(byte_features[0]):
            prepared = self._prepare(*(values[:width] for values in byte_features))
            end = prepared.offsets[-1]
            if remaining > width:
                end -= (end - start) % STEP_DECISIONS
            nats += _run_mixer(prepared, np.array([start, end]), mixer, rate)[0]
            consumed = np.searchsorted(prepared.offsets, end, side="right") - 1
            byte_features, start = [
                values[consumed:] for values in byte_features
            ], end - prepared.offsets[consumed]
        return nats

    def _prepare(
        self, grams: np.ndarray, predicted: np.ndarray, hits: np.ndarray
    ) -> _MixerInputs:
        codes, unique_grams = factorize_ngrams(grams)
        decisions = self.contexts.decisions(unique_grams)
        inputs, gates = self.opinions(decisions)
        sequence, offsets = _get_decision_indices(decisions, codes)
        match_hits = np.zeros(len(sequence), np.int8)
        match_indices = np.flatnonzero(hits > 0)
        for indices in np.array_split(
            match_indices, len(match_indices) // _ECHOES_AT_ONCE + 1
        ):
            lengths = offsets[indices + 1] - offsets[indices]
            agreement = self.contexts.agreement(grams[indices], predicted[indices])
            match_hits[concat_ranges(offsets[indices], lengths)] = (
                agreement * np.repeat(hits[indices], lengths)
            )
        signed_gates = np.where(decisions.bits, gates + 1, -gates - 1)
        return _MixerInputs(offsets, sequence, match_hits, inputs, signed_gates)


def _run_mixer(
    prepared: _MixerInputs, bounds: np.ndarray, mixer: Mixer, rate: float
) -> np.ndarray:
    """Return the cost in nats of each range between consecutive bounds.

    The ranges are processed in lockstep, one per lane, with the longest in lane 0.
    """
    order = np.argsort(-np.diff(bounds), kind="stable")
    starts = bounds[order]
    lengths = np.diff(bounds)[order]
    blocks = sliding_window_view(prepared.sequence, STEP_DECISIONS)
    match_hits = sliding_window_view(prepared.echoes, STEP_DECISIONS)
    nats = np.zeros(len(order))
    for offset in range(0, lengths.max(initial=0), STEP_DECISIONS):
        active_lanes, full_lanes = np.searchsorted(
            -lengths, [-offset, -offset - STEP_DECISIONS]
        )
        block = blocks[starts[:active_lanes] + offset].astype(np.intp)
        signed_gates = prepared.signed_gates.take(block, mode="clip")
        outcomes = np.sign(signed_gates).astype(np.float32)
        in_bounds = (
            np.arange(offset, offset + STEP_DECISIONS)
            < lengths[full_lanes:active_lanes, None]
        )
        outcomes[full_lanes:] *= in_bounds
        inputs_and_gates = (
            prepared.inputs.take(block, axis=0, mode="clip"),
            np.abs(signed_gates) - 1,
        )
        odds_against = mixer.step(
            *inputs_and_gates,
            match_hits[starts[:active_lanes] + offset],
            outcomes,
            rate,
        )
        odds_against[full_lanes:] *= in_bounds
        nats[:active_lanes] += np.log(
            (odds_against + 1).reshape(active_lanes, _FACTORS, -1).prod(1)
        ).sum(1)
    return nats[np.argsort(order)]


def build_token_streams(texts: Texts) -> Texts:
    """Normalize each text for modelling: lower-cased words, each with a space, then a newline."""
    words = texts.lower_words
    spaced = words.spaced()
    offsets = spaced.offsets[words.offsets]
    return Texts(
        np.insert(spaced.data, offsets[1:], NEWLINE), offsets + np.arange(len(offsets))
    )


def ngrams(streams: Texts, order: int) -> np.ndarray:
    """Pack each byte and the ``order`` bytes before it into an int64, zero-padding stream starts."""
    padded = np.concatenate([np.zeros(MAX_ORDER, np.uint8), streams.data])
    windows = np.ndarray(len(streams.data), ">u8", padded, strides=(1,))
    grams = _last_bytes(windows.astype(np.uint64), order + 1)
    for position in range(order):
        indices = streams.offsets[:-1][np.diff(streams.offsets) > position] + position
        grams[indices] = _last_bytes(grams[indices], position + 1)
    return grams.view(np.int64)


def factorize_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each n-gram, and the distinct n-grams that the codes index.

    All n-grams are written to a hash table, overwriting on collision. Only the few that were
    overwritten fall back to the slower, general-purpose ``factorize``.
    """

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        hashed = values.view(np.uint64) * _HASH_MULTIPLIER
        return np.right_shift(hashed, 64 - _LOOKUP_BITS, out=hashed).view(np.int64)

    if not len(grams):
        return np.empty(0, np.int32), grams
    table = np.full(1 << _LOOKUP_BITS, grams[0])
    slots = hash_to_slots(grams)
    table[slots] = grams
    occupied = hash_to_slots(table) == np.arange(len(table))
    codes = (np.cumsum(occupied, dtype=np.int32) - 1).take(slots, mode="clip")
    collisions = np.flatnonzero(table.take(slots, mode="clip") != grams)
    fallback_codes, fallback_grams = factorize(grams[collisions])
    codes[collisions] = fallback_codes + np.count_nonzero(occupied)
    return codes, np.concatenate([table[occupied], fallback_grams.to_numpy()])


def _get_decision_indices(
    decisions: BinaryDecisions, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decision indices of an n-gram sequence, padded by one step, and their offsets.

    Indices are consecutive within an n-gram and jump between n-grams, so they can be computed as a
    cumulative sum of deltas.
    """
    bounds = decisions.offsets.astype(np.int32)
    starts, ends = np.column_stack([bounds[:-1], bounds[1:]]).take(codes, axis=0).T
    offsets = lengths_to_offsets(ends - starts)
    deltas = np.ones(offsets[-1] + STEP_DECISIONS, np.int32)
    deltas[offsets[:-1]] = starts - np.append(1, ends[:-1]).astype(np.int32) + 1
    return np.cumsum(deltas, dtype=np.int32, out=deltas), offsets


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & (256**count - 1)
