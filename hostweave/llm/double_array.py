"""A double-array trie of symbol sequences (Aoe 1989), with vectorised construction and traversal.

State ``s`` has a transition on ``d`` if ``check[base[s] + d] == s``; the next state is ``base[s] + d``. With a word
vocabulary as the alphabet, a state's transitions would be too far apart to interleave, so each symbol is encoded as a
sequence of small-radix digits.
"""

from dataclasses import dataclass

import numpy as np

from hostweave.llm.batches import lengths_to_offsets, ragged_range, run_offsets

_DIGIT_BITS = 6
_RADIX = 1 << _DIGIT_BITS
_DEAD, _ROOT = 0, 1
_FREE, _RESERVED = -1, -2
_MAX_FREE_SLOT_PROBES = 6


@dataclass(frozen=True)
class DoubleArray:
    """A trie of sequences with maximum length ``depth``, over an alphabet of size ``symbols``."""

    base: np.ndarray
    check: np.ndarray
    symbols: int
    depth: int

    @classmethod
    def of(cls, sequences: np.ndarray) -> tuple["DoubleArray", np.ndarray]:
        """Return a trie of the matrix rows and each row's accepting state. Rows are padded with -1 and may repeat."""
        alphabet_size = int(sequences.max(initial=0)) + 1
        rng = np.random.default_rng(0)
        base = np.zeros(_RADIX, np.int32)
        check = np.full(_RADIX, _RESERVED, np.int32)
        states = np.full(len(sequences), _ROOT, np.int64)
        for column in sequences.T:
            active_rows = np.flatnonzero(column >= 0)
            for digits in _to_radix_digits(column[active_rows], alphabet_size):
                parents, labels = np.divmod(
                    np.unique(states[active_rows] * _RADIX + digits), _RADIX
                )
                slots, check = _place_transitions(parents, labels, check, rng)
                base = np.pad(base, (0, len(check) - len(base)))
                base[parents] = slots - labels
                states[active_rows] = base[states[active_rows]] + digits
        return (
            cls(
                base,
                np.pad(check, (0, _RADIX), constant_values=_FREE),
                alphabet_size,
                sequences.shape[1],
            ),
            states,
        )

    def visits(self, text: np.ndarray) -> np.ndarray:
        """Count the start positions in ``text`` that reach each state. Matches never span an unknown symbol or -1.

        All positions are traversed together, and those that still match advance by one symbol per level.
        """
        text = np.append(np.where(text < self.symbols, text, -1), np.int32(-1))
        root_transitions = np.append(
            self._advanced(np.full(self.symbols, _ROOT), np.arange(self.symbols)), _DEAD
        )
        positions = np.flatnonzero((root_transitions != _DEAD)[text])
        states = root_transitions[text[positions]]
        counts = np.zeros(len(self.check), np.int64)
        for level in range(self.depth):
            if level:
                states = self._advanced(states, text[positions + level])
                positions = positions[states != _DEAD]
                states = states[states != _DEAD]
            counts += np.bincount(states, minlength=len(counts))
        return counts

    def _advanced(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        states = np.where(symbols >= 0, states, _DEAD)
        for digits in _to_radix_digits(symbols, self.symbols):
            slots = self.base[states] + digits
            states = np.where(self.check[slots] == states, slots, _DEAD)
        return states


def _to_radix_digits(values: np.ndarray, alphabet_size: int) -> list[np.ndarray]:
    return [
        values >> shift & _RADIX - 1
        for shift in reversed(range(0, alphabet_size.bit_length(), _DIGIT_BITS))
    ]


def _place_transitions(
    parents: np.ndarray, labels: np.ndarray, check: np.ndarray, rng: np.random.Generator
):
    """Allocate a slot for each of the sorted transitions, and return the slots and the updated ``check`` array.

    States with a high out-degree are placed first. States of similar degree probe a few random free slots together,
    and any that still do not fit get new slots at the end of the array.
    """
    edge_offsets = run_offsets(parents)
    first_edges = edge_offsets[:-1]
    degrees = np.diff(edge_offsets)
    label_offsets = labels - labels[first_edges].repeat(degrees)
    slots = np.empty(len(labels), np.int64)
    for min_degree, max_degree in ((16, _RADIX), (8, 15), (4, 7), (2, 3), (1, 1)):
        pending = np.flatnonzero((degrees >= min_degree) & (degrees <= max_degree))
        for _ in range(_MAX_FREE_SLOT_PROBES):
            free_slots = (
                np.flatnonzero(check[:-_RADIX] == _FREE) if len(pending) else ()
            )
            if not len(batch := pending[: len(free_slots)]):
                break
            edges = ragged_range(first_edges[batch], degrees[batch])
            candidate_slots = (
                rng.choice(free_slots, len(batch), replace=False).repeat(degrees[batch])
                + label_offsets[edges]
            )
            slot_owners = np.empty_like(check)
            slot_owners[candidate_slots] = parents[edges]
            is_available = (check[candidate_slots] == _FREE) & (
                slot_owners[candidate_slots] == parents[edges]
            )
            fits = np.logical_and.reduceat(
                is_available, lengths_to_offsets(degrees[batch])[:-1]
            )
            is_placed = fits.repeat(degrees[batch])
            slots[edges[is_placed]], check[candidate_slots[is_placed]] = (
                candidate_slots[is_placed],
                parents[edges[is_placed]],
            )
            pending = np.append(pending[len(batch) :], batch[~fits])
        edges = ragged_range(first_edges[pending], degrees[pending])
        starts = lengths_to_offsets(label_offsets[edge_offsets[pending + 1] - 1] + 1)
        slots[edges] = (
            len(check) + starts[:-1].repeat(degrees[pending]) + label_offsets[edges]
        )
        check = np.pad(check, (0, starts[-1]), constant_values=_FREE)
        check[slots[edges]] = parents[edges]
    return slots, check
