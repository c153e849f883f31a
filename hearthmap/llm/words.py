"""Vectorized tokenization of text batches into hashed words and word n-grams."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from hearthmap.functions.hashing import splitmix64
from hearthmap.llm.arrays import MAX_BATCH_BYTES, lengths_to_offsets, ranges

_N_CODE_POINTS = 0x110000
_BASE = 0x9FB21C651E98DF25
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_POWERS_PER_ROW = 8192
_MAX_CACHED_POWERS = 3 * MAX_BATCH_BYTES // 2


class CharMap:
    """Applies a character-to-integer function to code point arrays, memoizing each result."""

    def __init__(self, rule: Callable[[str], int]):
        self.rule = rule

    def __getstate__(self) -> dict:
        return {"rule": self.rule}

    @cached_property
    def _table(self) -> np.ndarray:
        return np.full(_N_CODE_POINTS, -1, np.int32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        mapped = self._table.take(code_points)
        if mapped.min(initial=0) >= 0:
            return mapped
        uncached = np.unique(code_points[mapped < 0])
        self._table[uncached] = [self.rule(chr(code_point)) for code_point in uncached]
        return self._table.take(code_points)


def is_mark(char: str) -> bool:
    """Return whether a character is a Unicode combining mark, such as an accent or vowel sign."""
    return unicodedata.category(char).startswith("M")


def lower_case(char: str) -> int:
    """Return the code point of a character's lowercase form."""
    return ord(char.lower()[0])


# Case-insensitive tokenization into runs of letters and digits.
ALPHANUMERIC = CharMap(
    lambda char: lower_case(char) if char.isalnum() or is_mark(char) else 0
)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, with a newline after each, and the per-text offsets."""
    encoded = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(encoded, np.int32), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def from_code_points(code_points: np.ndarray) -> str:
    """Decode an array of code points into a string."""
    return code_points.astype("<i4", copy=False).tobytes().decode("utf-32-le")


class RollingHash:
    """Computes the Karp-Rabin hash of any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        weighted = values.astype(np.uint64)
        weighted *= _get_powers(_BASE, len(values))
        np.cumsum(weighted, out=self._sums[1:])
        self._inverses = _get_powers(_INVERSE_BASE, len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of `width` values."""
        return splitmix64(
            (self._sums[width:] - self._sums[:-width]) * self._inverses[:-width]
        )


def _get_powers(base: int, count: int) -> np.ndarray:
    return (
        _get_cached_powers(base)[:count]
        if count <= _MAX_CACHED_POWERS
        else _compute_powers(base, count)
    )


@cache
def _get_cached_powers(base: int) -> np.ndarray:
    return _compute_powers(base, _MAX_CACHED_POWERS)


def _compute_powers(base: int, count: int) -> np.ndarray:
    low = np.cumprod(
        np.broadcast_to(np.uint64(base), max(1, min(count, _POWERS_PER_ROW)))
    )
    high = np.power(low[-1], np.arange(-(-count // len(low)), dtype=np.uint64))
    return np.outer(high, low).ravel()[:count]


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words, in input order.

    `letters` holds the normalized code points, with 0 for separators, and `char_offsets` holds
    each text's start offset in that array. Word i is `letters[starts[i]:ends[i]]`, and text t
    contains the words from `offsets[t]` up to, but excluding, `offsets[t + 1]`.
    """

    letters: np.ndarray
    char_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], char_map: CharMap = ALPHANUMERIC) -> "Words":
        """Tokenize texts, splitting on characters `char_map` maps to 0. Newline must map to 0."""
        code_points, char_offsets = to_code_points(texts)
        letters = char_map(code_points)
        boundaries = np.flatnonzero(np.diff(letters != 0, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            letters, char_offsets, starts, ends, np.searchsorted(starts, char_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def hash_letters(self) -> RollingHash:
        """A rolling hash over `letters`."""
        return RollingHash(self.letters)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_letters(self.starts, self.ends)

    @cached_property
    def hash_words(self) -> RollingHash:
        """A rolling hash over the word hashes."""
        return RollingHash(self.hashes)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the word n-grams within each text, and the per-text offsets."""
        counts = np.maximum(self.counts - n + 1, 0)
        starts = ranges(self.offsets[:-1], counts)
        return self.hash_words(starts, starts + n), lengths_to_offsets(counts)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `grams`, but a text with 1 to `n - 1` words yields one shingle of all its words."""
        widths = np.minimum(self.counts, n)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        starts = ranges(self.offsets[:-1], counts)
        return self.hash_words(
            starts, starts + np.repeat(widths, counts)
        ), lengths_to_offsets(counts)

    def of_text(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def char_span(
        self, text_index: int, start_word: int, end_word: int
    ) -> tuple[int, int]:
        """Convert a text's word range `[start_word, end_word)` to code point offsets within it."""
        word_offset = self.offsets[text_index]
        char_offset = self.char_offsets[text_index]
        start = self.starts[word_offset + start_word]
        end = self.ends[word_offset + end_word - 1]
        return int(start - char_offset), int(end - char_offset)

    def normalized(self) -> list[str]:
        """Return each text as its normalized words joined by single spaces."""
        keep_mask = self.letters != 0
        keep_mask[self.ends] = True
        joined = from_code_points(self.letters[keep_mask]).replace("\0", " ")
        bounds = lengths_to_offsets(self.ends - self.starts + 1)[self.offsets].tolist()
        return [joined[start:end][:-1] for start, end in zip(bounds, bounds[1:])]
