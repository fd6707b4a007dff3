"""Forward-backward algorithm for a hidden Markov model, with scaling as in Rabiner's tutorial (Proc. IEEE, 1989).

Each task processes all sequences in a batch one time step at a time, so every step is a single matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from feedmart.llm.words import lengths_to_offsets

# Small enough for a batch's indices to fit in the CPU cache.
_SYMBOLS_PER_BATCH = 1 << 12


@dataclass(frozen=True)
class PackedSequences:
    """Sequences packed in time-major order: all first symbols, then all second symbols, and so on.

    Sequences are sorted by descending length within each step, so those that continue always form a prefix.
    """

    symbols: np.ndarray
    owners: np.ndarray
    steps: list[slice]
    sequences: int

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: np.ndarray) -> PackedSequences:
        """Pack concatenated sequences. Every sequence must be non-empty."""
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        step_offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
        order = np.empty(len(symbols), np.int64)
        indices = np.arange(len(symbols))
        order[
            step_offsets[indices - lengths_to_offsets(lengths)[sequence_ids]]
            + ranks[sequence_ids]
        ] = indices
        steps = [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]
        return cls(
            symbols[order].astype(np.intp), sequence_ids[order], steps, len(lengths)
        )

    def predecessors(self) -> np.ndarray:
        """Return the index of the previous symbol in the same sequence, for each symbol after the first step."""
        step_sizes = np.array([step.stop - step.start for step in self.steps])
        return np.arange(self.sequences, len(self.symbols)) - np.repeat(
            step_sizes[:-1], step_sizes[1:]
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: ``initial[state]``, ``transitions[state, next state]`` and ``emissions[symbol, state]``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def guess(cls, frequencies: np.ndarray, n_states: int) -> HiddenMarkovModel:
        """Initialize a model that favors self-transitions and emits the given symbol frequencies in every state."""
        emissions = np.repeat(frequencies[:, None], n_states, axis=1)
        return cls(
            np.full(n_states, 1 / n_states),
            0.95 * np.eye(n_states) + 0.05 / n_states,
            _normalize_counts(emissions, axis=0),
        )

    @property
    def size(self) -> int:
        """The number of parameters."""
        return self.initial.size + self.transitions.size + self.emissions.size

    def log10_likelihoods(self, batch: PackedSequences) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        scales = self._forward(self.emissions.take(batch.symbols, axis=0), batch)
        return np.bincount(batch.owners, np.log10(scales.ravel()), batch.sequences)

    def expected_counts(
        self, batch: PackedSequences, counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the expected initial, transition and emission counts as one flat array (the E-step).

        If ``counts`` from other batches is given, accumulate into it in place.
        """
        n_states = len(self.initial)
        first_step = batch.steps[0]
        counts = np.zeros(self.size) if counts is None else counts
        initial_counts, transition_counts, emission_counts = np.split(
            counts, [n_states, n_states + n_states**2]
        )
        evidence = self.emissions.take(batch.symbols, axis=0)
        forward = evidence.copy()
        evidence /= self._forward(forward, batch)
        backward = np.ones_like(forward)
        transitions_t = self.transitions.T.copy()
        for step, prev_step in pairwise(reversed(batch.steps)):
            step_evidence = evidence[step]
            step_evidence *= backward[step]
            step_evidence.dot(
                transitions_t,
                out=backward[prev_step.start : prev_step.start + len(step_evidence)],
            )
        transition_counts += (
            forward.take(batch.predecessors(), axis=0).T
            @ evidence[first_step.stop :]
            * self.transitions
        ).ravel()
        forward *= backward
        initial_counts += forward[first_step].sum(axis=0, dtype=float)
        for start in range(0, len(forward), _SYMBOLS_PER_BATCH):
            chunk = slice(start, start + _SYMBOLS_PER_BATCH)
            flat_indices = batch.symbols[chunk, None] * n_states + np.arange(n_states)
            np.add.at(
                emission_counts,
                flat_indices.ravel(),
                forward[chunk].astype(float).ravel(),
            )
        return counts

    def reestimated(
        self, counts: np.ndarray, prior_emissions: np.ndarray
    ) -> HiddenMarkovModel:
        """Re-estimate the model from expected counts (the M-step), adding pseudocounts to avoid zero probabilities."""
        n_states = len(self.initial)
        initial_counts, transition_counts, emission_counts = np.split(
            counts, [n_states, n_states + n_states**2]
        )
        return HiddenMarkovModel(
            _normalize_counts(initial_counts + 0.1, axis=0),
            _normalize_counts(
                transition_counts.reshape(n_states, n_states) + 0.1, axis=1
            ),
            _normalize_counts(
                emission_counts.reshape(-1, n_states) + prior_emissions[:, None], axis=0
            ),
        )

    def _forward(self, forward: np.ndarray, batch: PackedSequences) -> np.ndarray:
        """Overwrite emissions with scaled forward probabilities and return the scales, P(symbol | earlier symbols)."""
        scales = np.empty((len(forward), 1), forward.dtype)
        ones = np.ones((len(self.initial), 1), forward.dtype)
        predicted = np.tile(self.initial, (batch.sequences, 1))
        for step in batch.steps:
            current = forward[step]
            current *= predicted[: len(current)]
            current /= current.dot(ones, out=scales[step])
            predicted = current.dot(self.transitions)
        return scales


def _normalize_counts(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)
