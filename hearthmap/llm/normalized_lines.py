"""Line normalization for comparison: lowercase words separated by single spaces."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthmap.llm.arrays import lengths_to_offsets
from hearthmap.llm.words import ALPHANUMERIC, RollingHash, Words, from_code_points

_SPACE = ord(" ")
_FIRST_WIDE_BYTE, _FIRST_LEADING_BYTE = 0x80, 0xC0
_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte >= _FIRST_WIDE_BYTE else ALPHANUMERIC.rule(chr(byte)) or _SPACE
    for byte in range(256)
)


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts into newline-terminated lines and return them with per-text offsets.

    Invalid bytes are replaced with U+FFFD.
    """
    try:
        texts = texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        sanitized = [text.decode(errors="replace") for text in texts.to_pylist()]
        texts = pa.array(sanitized, pa.large_string())
    terminated = pc.binary_join_element_wise(texts, *pa.array(["", "\n"], texts.type))
    bounds, encoded = _get_offsets_and_bytes(terminated)
    starts = np.append(
        0, np.flatnonzero(np.frombuffer(encoded, np.uint8) == ord("\n")) + 1
    )
    lines = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), encoded
    )
    return lines, np.searchsorted(starts, bounds)


def _get_offsets_and_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, pa.Buffer]:
    _, offsets, encoded = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return offsets - offsets[0], encoded[offsets[0] : offsets[-1]]


@dataclass(frozen=True)
class NormalizedLines:
    """Normalized lines that contain at least one word; `worded` holds their input indices.

    Line i is the code points `points[offsets[i]:offsets[i + 1]]`, with one space after each word.
    """

    points: np.ndarray
    offsets: np.ndarray
    worded: np.ndarray

    @classmethod
    def of(cls, lines: pa.Array) -> "NormalizedLines":
        """Normalize lines from `split_lines` as bytes, decoding only non-ASCII characters."""
        offsets, encoded = _get_offsets_and_bytes(lines)
        utf8_bytes = np.frombuffer(
            bytearray(encoded).translate(_ASCII_NORMALIZATION_TABLE), np.uint8
        )

        non_ascii = np.flatnonzero(utf8_bytes >= _FIRST_WIDE_BYTE)
        is_lead_byte = utf8_bytes[non_ascii] >= _FIRST_LEADING_BYTE
        utf32_bytes = utf8_bytes[non_ascii].tobytes().decode().encode("utf-32-le")
        letters = ALPHANUMERIC(np.frombuffer(utf32_bytes, np.int32))
        utf8_bytes[non_ascii[letters[np.cumsum(is_lead_byte) - 1] == 0]] = _SPACE

        is_dropped = utf8_bytes == _SPACE
        is_dropped[1:] &= is_dropped[:-1].copy()
        is_dropped[non_ascii[~is_lead_byte]] = True
        code_points = utf8_bytes[~is_dropped].astype(np.int32)
        dropped = np.flatnonzero(is_dropped)
        non_ascii = non_ascii[is_lead_byte][letters != 0]
        code_points[non_ascii - np.searchsorted(dropped, non_ascii)] = letters[
            letters != 0
        ]
        offsets -= np.searchsorted(dropped, offsets)
        non_empty = np.flatnonzero(np.diff(offsets))
        return cls(
            code_points, np.append(offsets[non_empty], len(code_points)), non_empty
        )

    @property
    def lengths(self) -> np.ndarray:
        """The character count of each line, excluding the trailing space."""
        return np.diff(self.offsets) - 1

    @cached_property
    def hash_points(self) -> RollingHash:
        """The rolling hash over slices of `points`."""
        return RollingHash(self.points)

    def hashes(self) -> np.ndarray:
        """Return the signed 64-bit hash that identifies each line."""
        return self.hash_points(self.offsets[:-1], self.offsets[1:]).view(np.int64)

    def texts(self) -> list[str]:
        """Return each line as a string."""
        joined = from_code_points(self.points)
        bounds = self.offsets.tolist()
        return [joined[start : end - 1] for start, end in zip(bounds, bounds[1:])]

    def words(self) -> Words:
        """Split the lines into words."""
        ends = np.flatnonzero(self.points == _SPACE)
        starts = np.append(0, ends + 1)[:-1]
        offsets = np.searchsorted(ends, self.offsets)
        return _SpacedWords(
            self.points, self.offsets, starts, ends, offsets, self.hash_points
        )


@dataclass(frozen=True)
class _SpacedWords(Words):
    """Space-separated words that reuse a precomputed rolling hash."""

    hash_points: RollingHash

    @property
    def hash_letters(self) -> RollingHash:
        return self.hash_points
