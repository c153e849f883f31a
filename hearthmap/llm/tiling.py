"""Greedy string tiling of two token sequences by running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from hearthmap.llm.arrays import ranges
from hearthmap.llm.words import RollingHash


class Tile(NamedTuple):
    """A match of `length` tokens starting at pattern index `in_pattern` and text index `in_text`."""

    in_pattern: int
    in_text: int
    length: int


class _TokenSequence:
    """A token sequence that tracks which positions are still available for tiling."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.hash = RollingHash(tokens)
        self.unmarked = np.arange(len(tokens))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of every window of `length` consecutive unmarked tokens."""
        last_indices = self.unmarked[length - 1 :]
        first_indices = self.unmarked[: len(last_indices)]
        starts = first_indices[last_indices - first_indices == length - 1]
        return starts, self.hash(starts, starts + length)

    def mark(self, start: int, length: int) -> None:
        self.unmarked = self.unmarked[
            (self.unmarked < start) | (self.unmarked >= start + length)
        ]


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest unmarked common substring of at least `min_match` tokens.

    Ties are broken by earliest position in the pattern, then in the text. Match lengths are found
    by binary search over window hashes, to avoid enumerating position pairs on repetitive input.
    """
    sequences = _TokenSequence(pattern), _TokenSequence(text)
    seeds = [sequence.windows(min_match) for sequence in sequences]
    for sequence, (starts, hashes), (_, other_hashes) in zip(
        sequences, seeds, reversed(seeds)
    ):
        shared_starts = starts[np.isin(hashes, other_hashes)]
        sequence.unmarked = np.unique(
            ranges(shared_starts, np.full(len(shared_starts), min_match))
        )

    tiles: list[Tile] = []
    length = min(len(sequence.unmarked) for sequence in sequences)
    while length >= min_match:
        if tile := _find_first_match(*sequences, length):
            tiles.append(tile)
            sequences[0].mark(tile.in_pattern, length)
            sequences[1].mark(tile.in_text, length)
        else:
            shorter_lengths = range(min_match, length)
            n_feasible = bisect_left(
                shorter_lengths,
                True,
                key=lambda n: not _find_first_match(*sequences, n),
            )
            length = min_match + n_feasible - 1
    return tiles


def _find_first_match(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> Tile | None:
    pattern_starts, pattern_hashes = pattern.windows(length)
    text_starts, text_hashes = text.windows(length)
    for hit in np.flatnonzero(np.isin(pattern_hashes, text_hashes)):
        pattern_window = pattern.tokens[pattern_starts[hit] :][:length]
        for start in text_starts[text_hashes == pattern_hashes[hit]]:
            if np.array_equal(pattern_window, text.tokens[start:][:length]):
                return Tile(int(pattern_starts[hit]), int(start), length)
    return None
