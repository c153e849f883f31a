"""Normalize words obfuscated by leetspeak, inserted separators or repeated letters.

The input text is modeled as the output of a noisy channel. Each potentially obfuscated character
becomes a lattice node with up to four arcs: keep it, substitute either of two lookalike letters, or
drop it. The Viterbi algorithm finds the path that minimizes the channel cost plus the character
language model cost, so `1d10t`, `i d i o t` and `idiooot` all become `idiot`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.llm.arrays import (
    lengths_to_offsets,
    rebatch_by_bytes,
    ranges,
    run_bounds,
    slice_by_bytes,
)
from hearthmap.llm.corpus import broadcast_model, sanitize_text
from hearthmap.llm.words import (
    CharMap,
    from_code_points,
    to_code_points,
    is_mark,
    lower_case,
)

# Maps leetspeak digits and signs to the letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
}

# Decoding batch size. All lattices in a batch are decoded with one vectorized step per character.
DECODE_BYTES = 1 << 20

# Costs are negative log probabilities, quantized to quarters of a nat.
_COST_PER_NAT = 4
_LOOKALIKE_AS_LETTER_COST = 1 * _COST_PER_NAT
_TRAILING_SIGN_AS_LETTER_COST = 4 * _COST_PER_NAT
_KEEP_LOOKALIKE_IN_WORD_COST = 7 * _COST_PER_NAT
_DROP_FROM_LONG_RUN_COST = 1 * _COST_PER_NAT
_DROP_FROM_PAIR_COST = 6 * _COST_PER_NAT
_JOIN_SINGLE_LETTERS_COST = 1 * _COST_PER_NAT
_JOIN_ACROSS_PUNCTUATION_COST = 4 * _COST_PER_NAT
_NO_ARC = -1

# Model alphabet: 0 for word separators, a-z, and 13 buckets for all other letters.
_N_SYMBOLS = 40
_NGRAM_ORDER = 4
_N_CONTEXTS = _N_SYMBOLS ** (_NGRAM_ORDER - 1)
_MAX_SOFT_GAP_LENGTH = 3
_MAX_LATTICE_LENGTH = 96
_COST_BITS = 20

_LINE_END, _SPACE, _PUNCTUATION, _SIGN, _DIGIT, _LETTER = range(6)


def _classify_char(char: str) -> int:
    if char.isalpha() or is_mark(char):
        return _LETTER
    if char.isalnum():
        return _DIGIT
    if char.isspace():
        return _LINE_END if char == "\n" else _SPACE
    return _SIGN if char in LOOKALIKES else _PUNCTUATION


def _char_to_symbol(char: str) -> int:
    if _classify_char(char) != _LETTER:
        return 0
    letter_index = lower_case(char) - ord("a")
    return 1 + (letter_index if letter_index < 26 else 26 + letter_index % 13)


_LOWER = CharMap(lower_case)
_KIND = CharMap(_classify_char)
_SYMBOL = CharMap(_char_to_symbol)
_PRIMARY_SUBSTITUTION = CharMap(lambda char: ord(LOOKALIKES.get(char, "")[:1] or "\0"))
_SECONDARY_SUBSTITUTION = CharMap(
    lambda char: ord(LOOKALIKES.get(char, "")[1:] or "\0")
)


@dataclass(frozen=True)
class CharacterModel:
    """A within-word character 4-gram model, stored as a fixed 2.5 MB `costs[context, symbol]`."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, text_column: str = "text") -> "CharacterModel":
        """Fit the model on the full corpus. An empty corpus gives a uniform letter distribution."""
        ngram_counts = (
            docs.select(sanitize_text(text_column).alias("text"))
            .mapInArrow(_count_ngrams, "gram int, occurrences long")
            .groupBy("gram")
            .agg(F.sum("occurrences").alias("occurrences"))
            .toArrow()
        )
        counts = np.zeros(_N_SYMBOLS**_NGRAM_ORDER, np.float32)
        counts[ngram_counts["gram"].to_numpy()] = ngram_counts["occurrences"].to_numpy()
        # Consecutive separators after the first are not counted and have zero cost.
        counts[0] = 0
        probs = _witten_bell(counts.reshape([_N_SYMBOLS] * _NGRAM_ORDER)).reshape(
            _N_CONTEXTS, _N_SYMBOLS
        )
        probs[0, 0] = 1
        return cls(
            np.rint(-_COST_PER_NAT * np.log(np.maximum(probs, 1e-12))).astype(np.uint8)
        )

    def restore(
        self,
        docs: DataFrame,
        text_column: str = "text",
        restored_column: str = "restored",
    ) -> DataFrame:
        """Add the lowercased, deobfuscated text as `restored_column`; nulls become empty strings."""
        model_broadcast = broadcast_model(docs.sparkSession, self)

        @F.arrow_udf("string")
        def restore_udf(texts: pa.Array) -> pa.Array:
            chunks = (
                texts[rows].to_pylist() for rows in slice_by_bytes(texts, DECODE_BYTES)
            )
            return pa.concat_arrays(
                pa.array(model_broadcast.value.decode(chunk)) for chunk in chunks
            )

        return docs.withColumn(restored_column, restore_udf(sanitize_text(text_column)))

    def decode(self, texts: Sequence[str]) -> list[str]:
        """Return the most likely deobfuscated form of each text, lowercased."""
        code_points, offsets = to_code_points(texts)
        chars = _LOWER(code_points)
        kinds = _KIND(chars)
        drop_costs = _compute_drop_costs(chars, kinds)
        starts, lengths = _find_ambiguous_spans(kinds, drop_costs)
        positions = ranges(starts, lengths)
        emitted, channel_costs = _build_arcs(
            chars[positions], kinds[positions], drop_costs[positions]
        )
        best_arcs = viterbi(self.costs, _SYMBOL(emitted), channel_costs, lengths)
        chars[positions] = emitted[np.arange(len(positions)), best_arcs]
        dropped = positions[best_arcs == channel_costs.shape[1] - 1]
        decoded = from_code_points(np.delete(chars, dropped))
        bounds = (offsets - np.searchsorted(dropped, offsets)).tolist()
        return [decoded[start : end - 1] for start, end in pairwise(bounds)]


def viterbi(
    model_costs: np.ndarray,
    symbols: np.ndarray,
    channel_costs: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the arc chosen at each node on the minimum-cost path of each lattice in a batch.

    Lattice nodes are consecutive rows of `symbols` and `channel_costs`, with one column per arc.
    A negative channel cost marks a missing arc, and the last arc emits nothing.
    """
    by_length = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[by_length]
    lengths = lengths[by_length]
    lattice = np.arange(len(lengths))
    context = np.zeros_like(lattice)
    cost = np.zeros_like(lattice)
    backpointers = []
    for step in range(lengths.max(initial=0)):
        parent, arc = np.nonzero(channel_costs[starts[lattice] + step] >= 0)
        lattice = lattice[parent]
        context = context[parent]
        node = starts[lattice] + step
        symbol = symbols[node, arc]
        emits = arc < channel_costs.shape[1] - 1
        cost = (
            cost[parent]
            + channel_costs[node, arc]
            + model_costs[context, symbol] * emits
        )
        context = np.where(
            emits, (context * _N_SYMBOLS + symbol) % _N_CONTEXTS * (symbol > 0), context
        )
        has_next = lengths[lattice] > step + 1
        # Paths that reach the same context merge, and all paths of a lattice merge at its end.
        state = lattice * _N_CONTEXTS + context * has_next
        order = np.argsort(state << _COST_BITS | cost, kind="stable")
        best = order[run_bounds(state[order])[:-1]]
        active = best[has_next[best]]
        backpointers.append((parent[best], node[best], arc[best], len(active)))
        lattice = lattice[active]
        context = context[active]
        cost = cost[active]

    best_arcs = np.zeros(len(channel_costs), np.int64)
    path = np.arange(0)
    for parent, node, arc, n_active in reversed(backpointers):
        path = np.append(path, np.arange(n_active, len(node)))
        best_arcs[node[path]] = arc[path]
        path = parent[path]
    return best_arcs


def _compute_drop_costs(chars: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Compute the cost of dropping each character as a repeat or a separator inside a word."""
    costs = np.full(len(chars), _NO_ARC, np.int8)
    repeats = np.flatnonzero((chars[1:] == chars[:-1]) & (kinds[1:] >= _SIGN)) + 1
    is_long_run = (chars[repeats + 1] == chars[repeats]) | (
        chars[repeats - 2] == chars[repeats]
    )
    costs[repeats] = np.where(
        is_long_run, _DROP_FROM_LONG_RUN_COST, _DROP_FROM_PAIR_COST
    )

    token_bounds = np.flatnonzero(np.diff(kinds >= _SIGN, prepend=False))
    is_single_char = token_bounds[1::2] - token_bounds[0::2] == 1
    gap_starts = token_bounds[1:-1:2]
    widths = token_bounds[2::2] - token_bounds[1:-1:2]
    gap_kinds = np.minimum.reduce(
        [kinds[gap_starts + offset] for offset in (0, widths // 2, widths - 1)]
    )
    is_spelled_out = is_single_char[:-1] & is_single_char[1:] & (gap_kinds != _LINE_END)
    is_droppable = is_spelled_out | (gap_kinds == _PUNCTUATION)
    soft_gaps = np.flatnonzero(is_droppable & (widths <= _MAX_SOFT_GAP_LENGTH))
    join_costs = np.where(
        is_spelled_out[soft_gaps],
        _JOIN_SINGLE_LETTERS_COST,
        _JOIN_ACROSS_PUNCTUATION_COST,
    )
    costs[ranges(gap_starts[soft_gaps], widths[soft_gaps])] = np.repeat(
        join_costs, widths[soft_gaps]
    )
    return costs


def _find_ambiguous_spans(
    kinds: np.ndarray, drop_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of ambiguous spans between definite word boundaries.

    The model context resets at word boundaries, so spans are decoded independently. Spans with no
    letters, such as numbers, are skipped. Spans far longer than any word are split into chunks.
    """
    ends = np.flatnonzero((kinds < _SIGN) & (drop_costs == _NO_ARC)) + 1
    ambiguous = np.flatnonzero(
        (kinds == _SIGN) | (kinds == _DIGIT) | (drop_costs != _NO_ARC)
    )
    spans = np.searchsorted(ends, ambiguous, "right")
    spans = spans[run_bounds(spans)[:-1]]
    starts = np.append(0, ends)[spans]
    lengths = ends[spans] - starts
    is_letter = kinds[ranges(starts, lengths)] == _LETTER
    has_letter = np.logical_or.reduceat(is_letter, lengths_to_offsets(lengths)[:-1])
    n_chunks = -(-lengths // _MAX_LATTICE_LENGTH) * has_letter
    chunk_offsets = ranges(0, n_chunks) * _MAX_LATTICE_LENGTH
    remaining = np.repeat(lengths, n_chunks) - chunk_offsets
    return np.repeat(starts, n_chunks) + chunk_offsets, np.minimum(
        remaining, _MAX_LATTICE_LENGTH
    )


def _build_arcs(
    chars: np.ndarray, kinds: np.ndarray, drop_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the emitted character and channel cost for each arc of each node."""
    emitted = np.stack(
        [chars, _PRIMARY_SUBSTITUTION(chars), _SECONDARY_SUBSTITUTION(chars), chars],
        axis=1,
    )
    # Signs at the end of a word are usually ordinary punctuation.
    bounds = run_bounds(kinds)
    next_kinds = np.repeat(np.append(kinds, _SPACE)[bounds[1:]], np.diff(bounds))
    is_trailing = (kinds == _SIGN) & (next_kinds < _SIGN)
    substitution_costs = np.where(
        is_trailing, _TRAILING_SIGN_AS_LETTER_COST, _LOOKALIKE_AS_LETTER_COST
    ).astype(np.int8)
    channel_costs = np.where(emitted > 0, substitution_costs[:, None], np.int8(_NO_ARC))
    channel_costs[:, 0] = (
        (emitted[:, 1] > 0) & ~is_trailing
    ) * _KEEP_LOOKALIKE_IN_WORD_COST
    channel_costs[:, -1] = drop_costs
    return emitted, channel_costs


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_N_SYMBOLS**_NGRAM_ORDER, np.int64)
    for batch in rebatch_by_bytes(batches):
        symbols = _SYMBOL(to_code_points(batch["text"].to_pylist())[0])
        ngrams = symbols.copy()
        is_letter = symbols[:-1] > 0
        for _ in range(_NGRAM_ORDER - 1):
            ngrams[1:] = ngrams[:-1] * is_letter * _N_SYMBOLS + symbols[1:]
        np.add.at(counts, ngrams.astype(np.intp), 1)
    seen = np.flatnonzero(counts).astype(np.int32)
    yield pa.record_batch({"gram": seen, "occurrences": counts[seen]})


def _witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed probabilities of the last axis, conditioned on the others."""
    backoff_probs = (
        _witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _N_SYMBOLS
    )
    n_distinct = np.maximum(
        (counts > 0).sum(axis=-1, keepdims=True, dtype=np.float32), 1
    )
    return (counts + n_distinct * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )
