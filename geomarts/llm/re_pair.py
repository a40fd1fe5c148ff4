"""Re-Pair grammar compression of the token ids in one shard.

Re-Pair (Larsson and Moffat, "Off-line dictionary-based compression", 2000) repeatedly replaces the
most frequent pair of adjacent symbols with a new symbol. A new pair is never more frequent than the
pair it derives from, so a pair that outranks both pairs overlapping it would be replaced before
them. This implementation therefore replaces all such pairs in a single pass.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Grammar:
    """Symbols below ``n_terminals`` are token ids; ``n_terminals + i`` expands to ``rules[i]``."""

    n_terminals: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @functools.cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.n_terminals, np.int64), self.rule_lengths])

    @functools.cached_property
    def _offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self._lengths[self.sequence])])

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)`` without expanding rules outside that range."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} is not within {len(self)} ids")
        first = np.searchsorted(self._offsets, start, side="right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - start
        ids = np.empty(stop - start, np.uint32)
        while len(symbols):
            if len(ids) < len(self):
                in_range = (positions < len(ids)) & (
                    positions + self._lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            is_rule = symbols >= self.n_terminals
            terminals = np.flatnonzero(~is_rule)
            nonterminals = np.flatnonzero(is_rule)
            ids[positions[terminals]] = symbols[terminals]
            left, right = self.rules.take(
                symbols[nonterminals] - self.n_terminals, axis=0
            ).T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[nonterminals], positions[nonterminals] + self._lengths[left]]
            )
        return ids


def _sorted_by_key(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and their positions by key. ``positions`` must be ascending.

    Packs each key and position into one 64-bit integer when they fit, which is several times faster.
    """
    position_bits = int(positions[-1]).bit_length()
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], positions[order]
    keys <<= position_bits
    keys |= positions
    keys.sort()
    return keys >> position_bits, keys & ((1 << position_bits) - 1)


def _overlaps_in_runs(sequence: np.ndarray) -> np.ndarray:
    """Return every second pair position in runs of one symbol.

    Pairs in such a run overlap, so they can't all be replaced.
    """
    equal_pairs = np.flatnonzero(sequence[1:] == sequence[:-1])
    run_starts = np.maximum.accumulate(
        np.where(np.diff(equal_pairs, prepend=-2) > 1, equal_pairs, 0)
    )
    return equal_pairs[(equal_pairs - run_starts) % 2 == 1]


def _select_replacements(
    sequence: np.ndarray, candidate_mask: np.ndarray, n_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the pairs to replace in this pass and the new rule index for each.

    Counts only positions set in ``candidate_mask``, and clears those of infrequent pairs in place.
    """
    overlaps = _overlaps_in_runs(sequence)
    candidate_mask[overlaps] = False
    positions = np.flatnonzero(candidate_mask[:-1])
    if not len(positions):
        return positions, positions
    keys = sequence[positions].astype(np.int64) * n_symbols + sequence[1:][positions]
    keys, positions = _sorted_by_key(keys, positions)
    pair_counts = np.diff(
        np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    )

    # Break ties by hash; otherwise a long repeated passage could need one pass per pair.
    frequent = np.flatnonzero(pair_counts >= min_uses)
    ranking = frequent[
        np.argsort(pair_counts[frequent] << 32 | (frequent * 0x9E3779B1) & 0xFFFFFFFF)
    ]
    pair_ranks = np.zeros(len(pair_counts), np.int32)
    pair_ranks[ranking] = np.arange(1, len(ranking) + 1)
    padded = np.zeros(len(sequence) + 2, np.int32)
    ranks = padded[1:-1]
    ranks[positions] = np.repeat(pair_ranks, pair_counts)
    np.greater(ranks, 0, out=candidate_mask)
    candidate_mask[overlaps] = True

    peaks = np.flatnonzero((ranks > padded[:-2]) & (ranks > padded[2:]))
    peak_ranks = ranks[peaks].astype(np.intp)
    meets_min_uses = np.bincount(peak_ranks) >= min_uses
    selected = np.flatnonzero(meets_min_uses[peak_ranks])
    return peaks[selected], (np.cumsum(meets_min_uses) - 1)[peak_ranks[selected]]


def build_grammar(ids: np.ndarray, min_uses: int = 6) -> Grammar:
    """Build a grammar by replacing pairs until none has ``min_uses`` non-overlapping occurrences.

    The default is the count at which a rule saves more space than it costs to store.
    """
    if min_uses < 2:
        raise ValueError("min_uses must be at least 2")
    sequence = np.array(ids, np.uint32)
    n_terminals = int(sequence.max(initial=0)) + 1
    rules = [np.zeros((0, 2), np.uint32)]
    lengths = np.ones(n_terminals, np.uint32)
    candidate_mask = np.ones(len(sequence), bool)
    while True:
        positions, rule_indices = _select_replacements(
            sequence, candidate_mask, len(lengths), min_uses
        )
        if not len(positions):
            return Grammar(
                n_terminals, np.concatenate(rules), lengths[n_terminals:], sequence
            )
        rule_positions = np.empty(rule_indices.max() + 1, np.intp)
        rule_positions[rule_indices] = positions
        rules.append(
            np.stack([sequence[rule_positions], sequence[rule_positions + 1]], axis=1)
        )
        sequence[positions] = len(lengths) + rule_indices
        lengths = np.concatenate(
            [lengths, lengths[rules[-1]].sum(axis=1, dtype=np.uint32)]
        )
        # After replacing (a, b) with X, the pair (X, c) can be frequent only if (b, c) was.
        candidate_mask[positions] = candidate_mask[1:][positions]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[1:][positions] = False
        sequence = sequence.compress(keep_mask)
        candidate_mask = candidate_mask.compress(keep_mask)
