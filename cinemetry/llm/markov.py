"""Forward-backward algorithm for a hidden Markov model over one batch of non-empty sequences (Rabiner, 1989).

The recursions are vectorized across sequences, with one array operation per time step. A very long sequence
would defeat that, so it is split into chunks that are vectorized too. The result is still exact: products
of transition matrices give each chunk the forward and backward messages at its boundaries.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cinemetry.llm.tasks import bounded_ranges
from cinemetry.llm.words import counts_to_offsets

# Maximum cells (states times symbols) processed at once; each cell takes 16 bytes.
_MAX_CELLS_PER_BATCH = 1 << 22
_PIECE_SYMBOLS = 4096
_INITIAL_SELF_TRANSITION_PROBABILITY = 0.9


class _SequenceChunk(NamedTuple):
    """A contiguous chunk of a sequence, with its boundary messages.

    ``entry`` is the distribution of its first state given the preceding symbols. ``onward`` is proportional
    to the probability of the following symbols given the next state, and is zero for the last chunk.
    """

    sequence_no: int
    is_first: bool
    symbols: np.ndarray
    entry: np.ndarray
    onward: np.ndarray


class _TimeMajorBatch:
    """A batch of chunks, longest first, in time-major layout.

    Step ``t`` is the range of ``symbols`` that holds symbol ``t`` of every chunk that is long enough.
    """

    def __init__(self, chunks: Sequence[_SequenceChunk]):
        sequence_nos, is_first, symbols, forward_msgs, backward_msgs = zip(
            *chunks, strict=True
        )
        self.is_first = np.array(is_first)
        self.entries = np.array(forward_msgs).T
        self.onwards = np.array(backward_msgs).T
        lengths = np.array(list(map(len, symbols)))
        step_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = counts_to_offsets(step_sizes)
        chunk_ids = np.arange(offsets[-1]) - np.repeat(offsets[:-1], step_sizes)
        time_steps = np.repeat(range(len(step_sizes)), step_sizes)
        self.steps = list(pairwise(offsets.tolist()))
        self.symbols = np.concatenate(symbols)[
            counts_to_offsets(lengths)[chunk_ids] + time_steps
        ].astype(np.intp)
        self.sequence_nos = np.array(sequence_nos)[chunk_ids]
        self.lasts = offsets[lengths - 1] + np.arange(len(lengths))


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities ``start[state]``, ``transition[state, next state]`` and ``emission[state, symbol]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def first_guess(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize a model with likely self-transitions and randomly perturbed ``frequencies`` as emissions."""
        perturbed = frequencies * np.random.default_rng(seed).lognormal(
            size=(num_states, len(frequencies))
        )
        transition = (
            _INITIAL_SELF_TRANSITION_PROBABILITY * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROBABILITY) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states), transition, _normalize(perturbed)
        )

    @property
    def count_size(self) -> int:
        """The length of the vector returned by ``expected_counts``."""
        return self.start.size + self.transition.size + self.emission.size + 1

    def log10_likelihoods(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        log_likelihoods = np.zeros(len(sequences))
        for batch in self._locksteps(sequences):
            _, _, scale = self._forward(batch)
            log_likelihoods += np.bincount(
                batch.sequence_nos, np.log10(scale), len(log_likelihoods)
            )
        return log_likelihoods

    def expected_counts(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """E-step: return expected start, transition and emission counts and log10 likelihood as one summable vector."""
        starts, transitions, emissions = map(
            np.zeros_like, (self.start, self.transition, self.emission)
        )
        log10_likelihood = 0.0
        for batch in self._locksteps(sequences):
            emission_probs, state_probs, scale = self._forward(batch)
            emission_probs /= scale
            transitions += self._backward(batch, emission_probs, state_probs)
            starts += state_probs[:, slice(*batch.steps[0])] @ batch.is_first
            emissions += [
                np.bincount(batch.symbols, weights, emissions.shape[1])
                for weights in state_probs
            ]
            log10_likelihood += np.log10(scale).sum()
        return np.concatenate(
            [starts, transitions.ravel(), emissions.ravel(), [log10_likelihood]]
        )

    def reestimated(
        self, counts: np.ndarray, pseudo_counts: np.ndarray
    ) -> "HiddenMarkovModel":
        """M-step: fit a new model to ``expected_counts``, splitting each symbol's ``pseudo_counts`` across states."""
        num_states = len(self.start)
        starts, transitions, emissions = np.split(
            counts[:-1], [num_states, num_states + num_states**2]
        )
        return HiddenMarkovModel(
            _normalize(starts + 1 / num_states),
            _normalize(transitions.reshape(num_states, num_states) + 1 / num_states),
            _normalize(emissions.reshape(num_states, -1) + pseudo_counts / num_states),
        )

    def _forward(
        self, batch: _TimeMajorBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each symbol's emission probabilities, filtered state distribution and predictive probability.

        Rescaling at each step prevents underflow for sequences of any length.
        """
        emission_probs = self.emission.take(batch.symbols, axis=1)
        state_probs = np.empty_like(emission_probs)
        scale = np.empty(len(batch.symbols))
        predicted = batch.entries
        transition_transposed = self.transition.T.copy()
        for start, end in batch.steps:
            joint = predicted[:, : end - start] * emission_probs[:, start:end]
            scale[start:end] = total = np.add.reduce(joint)
            joint /= total
            state_probs[:, start:end] = joint
            predicted = transition_transposed @ joint
        return emission_probs, state_probs, scale

    def _backward(
        self, batch: _TimeMajorBatch, evidence: np.ndarray, state_probs: np.ndarray
    ) -> np.ndarray:
        """Convert the forward ``state_probs`` to posteriors in place and return the expected transition counts."""
        last_indices = batch.lasts
        transitions = np.zeros_like(self.transition)

        def backward_step(
            indices: slice | np.ndarray, next_evidence: np.ndarray
        ) -> None:
            transitions[:] += state_probs[:, indices] @ next_evidence.T
            backward = self.transition @ next_evidence
            state_probs[:, indices] *= backward
            evidence[:, indices] *= backward

        normalizers = (
            state_probs[:, last_indices] * (self.transition @ batch.onwards)
        ).sum(axis=0)
        has_next = normalizers > 0
        backward_step(
            last_indices[has_next], batch.onwards[:, has_next] / normalizers[has_next]
        )
        for (next_start, next_end), (start, _) in pairwise(reversed(batch.steps)):
            backward_step(
                slice(start, start + next_end - next_start),
                evidence[:, next_start:next_end],
            )
        return transitions * self.transition

    def _locksteps(self, sequences: Sequence[np.ndarray]) -> Iterator[_TimeMajorBatch]:
        chunks = [
            chunk
            for sequence_no, symbols in enumerate(sequences)
            for chunk in self._pieces(sequence_no, symbols)
        ]
        chunks.sort(key=lambda chunk: -len(chunk.symbols))
        lengths = np.array([len(chunk.symbols) for chunk in chunks], np.int64)
        ranges = bounded_ranges(lengths, _MAX_CELLS_PER_BATCH // len(self.start))
        return (
            _TimeMajorBatch(chunks[start:end]) for start, end in ranges if end > start
        )

    def _pieces(
        self, sequence_no: int, symbols: np.ndarray
    ) -> Iterator[_SequenceChunk]:
        chunks = [
            symbols[start : start + _PIECE_SYMBOLS]
            for start in range(0, len(symbols), _PIECE_SYMBOLS)
        ]
        transfers = list(map(self._transfer, chunks)) if len(chunks) > 1 else []
        forward_msgs = [self.start]
        backward_msgs = [np.zeros(len(self.start))]
        backward_msg = np.ones(len(self.start))
        for forward_transfer, backward_transfer in zip(
            transfers[:-1], transfers[:0:-1], strict=True
        ):
            forward_msgs.append(_normalize(forward_msgs[-1] @ forward_transfer))
            backward_msgs.append(
                backward_msg := _normalize(backward_transfer @ backward_msg)
            )
        for index, chunk in enumerate(chunks):
            yield _SequenceChunk(
                sequence_no,
                index == 0,
                chunk,
                forward_msgs[index],
                backward_msgs[-1 - index],
            )

    def _transfer(self, symbols: np.ndarray) -> np.ndarray:
        """Return the transfer matrix P(``symbols``, next state | first state), up to a constant factor."""
        matrices = self.emission.T[symbols][:, :, None] * self.transition
        while len(matrices) > 1:
            num_paired = len(matrices) // 2 * 2
            matrices = np.concatenate(
                [
                    matrices[:num_paired:2] @ matrices[1:num_paired:2],
                    matrices[num_paired:],
                ]
            )
            matrices /= matrices.sum(axis=(1, 2), keepdims=True)
        return matrices[0]


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
