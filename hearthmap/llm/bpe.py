"""Byte-pair encoding and decoding with a pretrained vocabulary, using a pair occurrence index.

Instead of merging word by word, each task concatenates the distinct words in its partition and
builds an inverted index from adjacent symbol pairs to their positions. It then processes the merge
ranks present in ascending order, applies each merge at all of its positions at once, and indexes
the newly adjacent pairs. No shuffle is required.
"""

import heapq
import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Regex, normalizers, pre_tokenizers

from hearthmap.errors import SettingsError
from hearthmap.functions import sql
from hearthmap.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    rebatch_by_bytes,
    ranges,
    run_bounds,
    slice_by_bytes,
    count_values,
)
from hearthmap.llm.corpus import select_keyed_text, broadcast_model

# Partitions with more text than this are indexed in chunks to bound task memory.
INDEX_BYTES = 4 << 20

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_PRE_TOKENIZERS = ["Split", "ByteLevel"]
_END_OF_LATIN = "\u0250"
_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merge rules of a byte-level BPE tokenizer with an end-of-word suffix.

    Rule r merges `rules[r, 0]` and `rules[r, 1]` into `rules[r, 2]`. `pairs` holds the rules' pairs
    as sorted keys, and `pair_ranks` their ranks. `byte_ids[1]` holds the ids of word-final bytes.
    """

    tokens: pa.Array
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    rules: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    find_words: Callable[[str], list[str]]
    normalizer: normalizers.Normalizer
    splitter: pre_tokenizers.PreTokenizer

    @classmethod
    def load(cls, path: str | PathLike) -> "Vocabulary":
        """Load a `tokenizers` JSON file. It must apply NFC, lowercase text and drop whitespace."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        normalizer_specs = (spec["normalizer"] or {}).get("normalizers", [])
        pre_tokenizer_specs = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        steps = [step["type"] for step in normalizer_specs + pre_tokenizer_specs]
        if steps != _NORMALIZERS + _PRE_TOKENIZERS or not model.get(
            "end_of_word_suffix"
        ):
            raise SettingsError(
                f"{path} is not a lower-casing BPE tokenizer with word ends"
            )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = model["vocab"] | special_ids
        extra_code_points = iter(range(0x100, 0x200))
        chars = [
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        ]
        suffixes = "", model["end_of_word_suffix"]
        byte_ids = [[ids[char + suffix] for char in chars] for suffix in suffixes]
        merges = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32)
        pairs = _pair_keys(rules[:, 0], rules[:, 1])
        order = np.argsort(pairs).astype(np.int32)
        pattern = pre_tokenizer_specs[0]["pattern"]["Regex"]
        return cls(
            tokens=pa.array(sorted(ids, key=ids.get)),
            special_ids=special_ids,
            byte_ids=np.array(byte_ids, np.int32),
            rules=rules,
            pairs=pairs[order],
            pair_ranks=order,
            find_words=regex.compile(pattern).findall,
            normalizer=normalizers.Sequence(
                [normalizers.NFC(), normalizers.Lowercase()]
            ),
            splitter=pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or -1 if no rule applies."""
        keys = _pair_keys(left, right)
        indices = np.minimum(self.pairs.searchsorted(keys), len(self.pairs) - 1)
        return np.where(self.pairs[indices] == keys, self.pair_ranks[indices], _NONE)

    def words(self, text: str) -> list[str]:
        """Pre-tokenize text into special tokens and normalized words."""
        for special_token in self.special_ids:
            if special_token in text:
                parts = text.split(special_token)
                return [
                    word
                    for part in parts
                    for word in (special_token, *self.words(part))
                ][1:]
        if text.isascii() or max(text) < _END_OF_LATIN:
            return self.find_words(text.lower())
        # Beyond Latin, Unicode versions disagree on what is a letter, so defer to the tokenizer.
        normalized = self.normalizer.normalize_str(text)
        return [word for word, _ in self.splitter.pre_tokenize_str(normalized)]

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Encode texts with one shared pair index, yielding (row slice, token ids) batches."""
        fields = pc.ascii_split_whitespace(texts)
        field_offsets, fields = (
            fields.offsets.to_numpy(),
            fields.flatten().dictionary_encode(),
        )
        words = pa.concat_arrays(
            pa.array(
                map(self.words, fields.dictionary[chunk].to_pylist()),
                pa.list_(pa.string()),
            )
            for chunk in slice_by_bytes(fields.dictionary)
        )
        distinct_words = words.flatten().dictionary_encode()
        word_token_ids = self._encode_words(distinct_words.dictionary)
        field_token_ids = _concat_selected_lists(
            word_token_ids, distinct_words.indices, words.offsets.to_numpy()
        )
        for row_slice in slice_by_bytes(texts):
            offsets = field_offsets[row_slice.start : row_slice.stop + 1]
            yield row_slice, _concat_selected_lists(
                field_token_ids, fields.indices, offsets
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(_NONE).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self.tokens))
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        tokens = to_list_array(
            lengths_to_offsets(is_known)[offsets], self.tokens.take(flat_ids[is_known])
        )
        return pc.binary_join(tokens, " ")

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        symbols = self.byte_ids[0][data]
        symbols[offsets[1:] - 1] = self.byte_ids[1][data[offsets[1:] - 1]]
        for special_token, token_id in self.special_ids.items():
            if (word_idx := words.index(special_token).as_py()) >= 0:
                symbols[offsets[word_idx] : offsets[word_idx + 1]] = _NONE
                symbols[offsets[word_idx]] = token_id
        symbols = PairIndex(self, symbols, offsets).merge_all()
        return to_list_array(
            lengths_to_offsets(symbols != _NONE)[offsets], symbols[symbols != _NONE]
        )


class PairIndex:
    """Stores words as linked lists of symbols and indexes the positions of mergeable pairs.

    Deletion is lazy: stale positions stay in the index and are skipped when their rank is applied.
    """

    def __init__(
        self, vocabulary: Vocabulary, symbols: np.ndarray, offsets: np.ndarray
    ):
        self.vocabulary = vocabulary
        # Links past a word boundary are -1, so they point to this trailing sentinel.
        self.symbols = np.append(symbols, np.int32(_NONE))
        all_positions = np.arange(len(self.symbols), dtype=np.int32)
        self.before = all_positions - 1
        self.after = all_positions + 1
        self.before[offsets], self.after[offsets - 1] = _NONE, _NONE
        self.positions: dict[int, list[np.ndarray]] = defaultdict(list)
        self.active_ranks: list[int] = []
        for chunk in np.array_split(all_positions, len(all_positions) // (1 << 18) + 1):
            self._list_pairs_at(chunk)

    def merge_all(self) -> np.ndarray:
        """Merge until no rule applies and return the symbols, with -1 at removed positions."""
        while self.active_ranks:
            self._apply(heapq.heappop(self.active_ranks))
        return self.symbols[:-1]

    def _apply(self, rank: int) -> None:
        left, right, merged = self.vocabulary.rules[rank]
        positions = np.concatenate(self.positions.pop(rank))
        positions = positions[
            (self.symbols[positions] == left)
            & (self.symbols[self.after[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(count_values(positions)[0])
        right_positions = self.after[positions]
        self.symbols[positions], self.symbols[right_positions] = merged, _NONE
        self.after[positions] = next_positions = self.after[right_positions]
        self.before[next_positions] = positions
        self._list_pairs_at(np.concatenate([self.before[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        bounds = run_bounds(
            np.cumsum(np.append(True, self.after[positions[:-1]] != positions[1:]))
        )
        return positions[ranges(0, np.diff(bounds)) % 2 == 0]

    def _list_pairs_at(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.ranks(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NONE) :]
        positions, ranks = positions[order], ranks[order]
        bounds = run_bounds(ranks).tolist()
        for rank, start, end in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in self.positions:
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(positions[start:end])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id` and token `ids` for each row. Null, empty or blank text has no tokens.

    No special tokens are added, but any that appear in the text are encoded with their own ids.
    """
    texts = select_keyed_text(docs, id_column, text_column)
    return _encode_texts(texts, vocabulary, "ids array<int>", lambda _, ids: [ids])


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Decode `ids_column` into `text_column` as raw vocabulary tokens separated by spaces.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    broadcast_vocab = broadcast_model(df.sparkSession, vocabulary)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(ids)

    return df.withColumn(text_column, decode_ids(sql.name(ids_column)))


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `packed_ids` and `decoded` for each row.

    Ids are packed in the training shard format: little-endian unsigned 32-bit integers.
    """

    def pack_and_decode(vocab: Vocabulary, ids: pa.ListArray) -> list[pa.Array]:
        rows = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
        )
        return [
            pa.array([row.tobytes() for row in rows], pa.binary()),
            vocab.decode(ids),
        ]

    texts = select_keyed_text(docs, id_column, text_column)
    return _encode_texts(
        texts, vocabulary, "packed_ids binary, decoded string", pack_and_decode
    )


def _encode_texts(
    texts: DataFrame,
    vocabulary: Vocabulary,
    columns_ddl: str,
    build_columns: Callable[[Vocabulary, pa.ListArray], list[pa.Array]],
) -> DataFrame:
    broadcast_vocab = broadcast_model(texts.sparkSession, vocabulary)
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(columns_ddl)])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, max_bytes=INDEX_BYTES):
            for row_slice, ids in broadcast_vocab.value.encode(batch["text"]):
                columns = [
                    batch["doc_id"][row_slice],
                    *build_columns(broadcast_vocab.value, ids),
                ]
                yield pa.record_batch(columns, names=schema.names)

    return texts.select("doc_id", "text").mapInArrow(encode_batches, schema)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _concat_selected_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by `indices` within each group delimited by `offsets`."""
    selected = lists.take(indices[offsets[0] : offsets[-1]])
    return to_list_array(
        selected.offsets.to_numpy()[offsets - offsets[0]], selected.values
    )
