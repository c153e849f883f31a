"""Remove exact and near-duplicate lines across a corpus.

Each distinct normalised line gets a SimHash of its words (Charikar, 2002), split into 32-bit
blocks. By the pigeonhole principle, two fingerprints that differ in fewer bits than there are
blocks agree on a whole block. That finds only the closest lines, so each line also gets `anchors`,
substrings that tolerate many more edits. Lines that share a block or an anchor become candidates,
unless their lengths or anchor positions differ too much (see `line_buckets`). Candidates are
matched on edit similarity alone, and each connected component keeps only its first occurrence.

The random projections are sparse: each word contributes to only half of the blocks. Changing one
word flips many bits in a short line's fingerprint, but sparsity leaves some blocks unchanged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthmap.errors import SettingsError, require_count
from hearthmap.functions import sql
from hearthmap.functions.hashing import splitmix64
from hearthmap.llm import anchors, line_buckets, linking
from hearthmap.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    rebatch_by_bytes,
    ranges,
    run_bounds,
    count_values,
)
from hearthmap.llm.corpus import Sieve
from hearthmap.llm.line_groups import find_line_components
from hearthmap.llm.normalized_lines import NormalizedLines, split_lines
from hearthmap.llm.words import Words
from hearthmap.session import SHUFFLE_CLEANUP_SETTINGS, tuned
from hearthmap.sources.scratch import Workspace, stage

_LOWEST_BIT_OF_NIBBLES = np.uint64(0x1111111111111111)
_LOW_NIBBLES = np.uint64(0x0F0F0F0F0F0F0F0F)
_NIBBLE_LIMIT, _COLUMNS_PER_BYTE = 15, 17
_HALF_MASKS = np.array([0x00000000FFFFFFFF, 0xFFFFFFFF00000000], np.uint64)
_MIN_LETTERS = 20
_PHRASE_WORDS, _WORDS_PER_PHRASE = 8, 128
_MIN_WAVE_BLOCKS = 16
_FILTER_BATCH_BYTES = 2 << 20

# Each wave of postings rehashes every line, so cap the number of waves.
_POSTING_WAVES = 3

# A word feature packs 31 bits of the word's hash above 5 bits of its length.
_FEATURE_MASK, _LENGTH_MASK = (1 << 36) - 1, 31


@dataclass(frozen=True)
class LineDeduplicator:
    """Deduplicates lines, keeping one occurrence per group of identical or similar lines.

    Text is split on line feeds. Each line is normalised to its words (runs of letters and digits),
    lowercased and joined by single spaces. Exact duplicates are identified by a 64-bit hash. Two
    lines match if `1 - edit distance / longer length` is at least `similarity`. They are compared
    if they share an anchor or one of `blocks` fingerprint blocks; a pair with typos in most of its
    words may share neither.

    The first occurrence is kept, ordered by document ID (nulls last) and then by line number.
    Lines without words, such as blank lines, are always kept. Null text stays null. Rows with the
    same ID and text are treated as one document and all get the same result.
    """

    similarity: float = 0.85
    blocks: int = 8
    block_bytes: int = linking.BLOCK_BYTES

    def __post_init__(self):
        require_count("blocks", self.blocks, 1)
        if not 0 < self.similarity <= 1:
            raise SettingsError("similarity must be within (0, 1]")

    def apply(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        removed_column: str = "removed_lines",
    ) -> DataFrame:
        """Remove duplicate lines and record their zero-based line numbers in `removed_column`."""
        row = F.col("row").withField(
            sql.name(removed_column), F.expr("coalesce(removed, array())")
        )
        return (
            self._trimmed(docs, id_column, text_column)
            .select(row.alias("row"))
            .select("row.*")
        )

    def drop(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Remove duplicate lines and drop any rows that become blank as a result."""
        has_text = F.col(f"row.{sql.name(text_column)}").rlike(r"\S")
        deduplicated_df = self._trimmed(docs, id_column, text_column)
        return deduplicated_df.filter(F.col("removed").isNull() | has_text).select(
            "row.*"
        )

    def _trimmed(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        """Return each `row` with deduplicated text and `removed` line numbers (null if none)."""
        text_sql = f"row.{sql.name(text_column)}"
        lines_sql = f"split({text_sql}, '\\n')"
        # Bind the split result via a one-element array to avoid re-splitting for every line.
        kept_text_sql = f"""transform(array({lines_sql}), lines -> array_join(transform(
            array_except(sequence(0, size(lines) - 1), removed), at -> lines[at]), '\\n'))[0]"""
        new_text = F.expr(f"if(removed IS NULL, {text_sql}, {kept_text_sql})")
        # The text is read several times, and Arrow validates its bytes much faster than Spark.
        text_bytes = F.expr(f"binary(coalesce(string({sql.name(text_column)}), ''))")
        doc_id = F.col(sql.name(id_column))
        row_key = F.xxhash64(doc_id, text_bytes).alias("row_key")
        texts_df = docs.select(
            doc_id.alias("doc_id"), row_key, text_bytes.alias("text")
        )
        rows_df = docs.select(row_key, F.struct("*").alias("row"))
        joined_df = rows_df.join(self._removals(texts_df), "row_key", "left")
        return joined_df.withColumn(
            "row", F.col("row").withField(sql.name(text_column), new_text)
        )

    def _removals(self, texts_df: DataFrame) -> DataFrame:
        """Return `row_key` and sorted `removed` line numbers for documents with lines to remove."""
        line_fields = StructType.fromDDL("number int, node long, n_bytes int")
        schema = StructType(
            [texts_df.schema["doc_id"], texts_df.schema["row_key"], *line_fields]
        )
        sort_key = F.expr("struct(doc_id IS NULL AS lacks_id, doc_id, number, row_key)")
        with tuned(texts_df.sparkSession, SHUFFLE_CLEANUP_SETTINGS), Workspace(
            texts_df.sparkSession
        ) as workspace:
            lines_df = workspace.stage(texts_df.mapInArrow(_hash_lines, schema))
            distinct_df = workspace.stage(
                lines_df.groupBy("node").agg(
                    F.expr("min(row_key ^ number)").alias("line_key"),
                    F.min("n_bytes").alias("n_bytes"),
                    F.count("*").alias("occurrences"),
                )
            )
            roots_df = self._similar_lines(texts_df, distinct_df, workspace)
            exact_duplicates_df = distinct_df.filter("occurrences > 1").select("node")
            self_edges_df = exact_duplicates_df.union(
                roots_df.select("root")
            ).selectExpr("node", "node AS root")
            roots_df = workspace.stage(
                roots_df.union(self_edges_df)
                .groupBy("node")
                .agg(F.min("root").alias("root"))
            )
            duplicates_df = workspace.stage(
                lines_df.join(roots_df, "node").drop("node", "n_bytes")
            )
            canonical_df = workspace.stage(
                duplicates_df.groupBy("root").agg(F.min(sort_key).alias("keeper"))
            )
            return stage(
                duplicates_df.join(canonical_df, "root")
                .filter("row_key != keeper.row_key OR number != keeper.number")
                .groupBy("row_key")
                .agg(F.sort_array(F.collect_set("number")).alias("removed"))
            )

    def _similar_lines(
        self, texts_df: DataFrame, distinct_df: DataFrame, workspace: Workspace
    ) -> DataFrame:
        ((n_lines, n_bytes),) = (
            distinct_df.selectExpr("count(*)", "sum(n_bytes)").fillna(0).collect()
        )
        texts_df = texts_df.select("row_key", "text")
        wave_bytes = max(n_bytes, _MIN_WAVE_BLOCKS * self.block_bytes)
        with Workspace(texts_df.sparkSession) as bucket_workspace:
            buckets_df = self._buckets(
                texts_df, distinct_df, n_lines, wave_bytes, bucket_workspace
            )
            neighbourhoods_df = workspace.stage(
                line_buckets.build_neighbourhoods(buckets_df, bucket_workspace)
            )
        members_df = neighbourhoods_df.join(
            distinct_df, F.col("tag") == line_buckets.tag("node")
        )
        members_df = members_df.select("hood", "node", "line_key", "n_bytes")
        text_source = linking.TextSource(
            lambda df: _join_line_text(df, texts_df), wave_bytes
        )
        return linking.find_verified_components(
            members_df, self._verify, workspace, self.block_bytes, texts=text_source
        )

    def _buckets(
        self,
        texts_df: DataFrame,
        distinct_df: DataFrame,
        n_lines: int,
        wave_bytes: int,
        workspace: Workspace,
    ) -> DataFrame:
        """Run `line_buckets.build_buckets` on all blocks and anchors of the distinct lines.

        Postings for short lines take more space than the text itself. In that case they are split
        by key and shuffled in several waves.
        """
        distinct_filter = Sieve.of(distinct_df, "line_key")
        n_postings = n_lines * (anchors.ANCHORS_PER_CLASS + self.blocks)
        n_waves = min(
            1 + n_postings * line_buckets.POSTING_BYTES // (3 * wave_bytes // 2),
            _POSTING_WAVES,
        )
        n_partitions = 1 + n_postings // (n_waves * line_buckets.POSTINGS_PER_PARTITION)
        n_partitions = max(
            n_partitions, texts_df.sparkSession.sparkContext.defaultParallelism
        )

        def build_wave_buckets(wave: int) -> DataFrame:
            def build_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
                keys, postings = self._seats(NormalizedLines.of(batch["text"]))
                in_wave = slice(None) if n_waves == 1 else keys % n_waves == wave
                return keys[in_wave], postings[in_wave]

            def pack_postings(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                lines = rebatch_by_bytes(_bloom_filter_lines(batches, distinct_filter))
                return line_buckets.pack_postings_by_partition(
                    map(build_postings, lines), n_partitions
                )

            packed_df = texts_df.mapInArrow(
                pack_postings, line_buckets.PACKED_POSTINGS_SCHEMA
            )
            return line_buckets.build_buckets(packed_df, self.similarity, workspace)

        return reduce(DataFrame.union, map(build_wave_buckets, range(n_waves)))

    def _seats(self, lines: NormalizedLines) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and encoded postings for the lines' anchors and fingerprint blocks."""
        line_indices, keys, positions = self._anchors.placed(
            lines.hash_points, lines.offsets
        )
        blocks = simhash(lines.words(), self.blocks).astype(np.uint32)
        keys = np.append(
            keys,
            splitmix64(splitmix64(np.arange(self.blocks) << 32 | blocks)).view(
                np.int64
            ),
        )
        line_indices = np.append(
            line_indices, np.arange(len(blocks)).repeat(self.blocks)
        )
        positions = np.append(positions, np.full(blocks.size, anchors.ANY_POSITION))
        return keys, line_buckets.encode_postings(
            lines.hashes(), lines.lengths, line_indices, positions
        )

    @cached_property
    def _anchors(self) -> anchors.AnchorGenerator:
        return anchors.AnchorGenerator(self.similarity)

    def _verify(self, batch: pa.RecordBatch) -> np.ndarray:
        return find_line_components(
            batch["text"].to_pylist(), batch["cell"].to_numpy(), self.similarity
        )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the location, hash and byte size of every line that contains words."""
    for batch in rebatch_by_bytes(batches):
        raw_lines, line_offsets = split_lines(batch["text"])
        lines = NormalizedLines.of(raw_lines)
        doc_indices = get_parent_indices(line_offsets)[lines.worded]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "row_key": batch["row_key"].take(doc_indices),
                "number": (lines.worded - line_offsets[doc_indices]).astype(np.int32),
                "node": lines.hashes(),
                "n_bytes": pc.binary_length(raw_lines)
                .take(lines.worded)
                .cast(pa.int32()),
            }
        )


def _bloom_filter_lines(
    batches: Iterator[pa.RecordBatch], bloom_filter: Sieve
) -> Iterator[pa.RecordBatch]:
    """Yield `line_key` and `text` for the lines whose keys pass the Bloom filter."""
    for batch in rebatch_by_bytes(batches, max_bytes=_FILTER_BATCH_BYTES):
        lines, offsets = split_lines(batch["text"])
        counts = np.diff(offsets)
        keys = np.repeat(batch["row_key"].to_numpy(), counts) ^ ranges(0, counts)
        line_batch = pa.record_batch({"line_key": keys, "text": lines})
        yield line_batch.filter(bloom_filter.passes(keys))


def _join_line_text(requested_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Replace `line_key` with the line's normalised `text`.

    A Bloom filter keeps almost all unrequested lines out of the shuffle.
    """
    bloom_filter = Sieve.of(requested_df, "line_key")

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(_bloom_filter_lines(batches, bloom_filter)):
            lines = NormalizedLines.of(batch["text"])
            keys = batch["line_key"].take(lines.worded)
            texts = pa.array(lines.texts(), pa.string())
            yield pa.record_batch({"line_key": keys, "text": texts})

    lines_df = texts_df.mapInArrow(normalize, "line_key long, text string")
    return (
        lines_df.dropDuplicates(["line_key"])
        .join(requested_df, "line_key")
        .drop("line_key")
    )


def simhash(words: Words, n_blocks: int) -> np.ndarray:
    """Compute a SimHash of `n_blocks` 32-bit blocks for each text that contains words.

    Each bit is a majority vote over distinct words. A word's hash selects which block of each pair
    it votes in. If the words assigned to a block have too few letters to represent the text, all
    words vote in that block.
    """
    features, bounds = _extract_features(words)
    n_words = np.diff(bounds)
    # Lay out each text in consecutive grid columns so the first summation adds whole rows.
    n_columns = -(-n_words // _NIBBLE_LIMIT)
    column_offsets = lengths_to_offsets(n_columns)
    grid = np.full((column_offsets[-1], _NIBBLE_LIMIT), -1)
    grid.ravel()[ranges(column_offsets[:-1] * _NIBBLE_LIMIT, n_words)] = features
    grid = grid.T.copy()
    is_word = grid >= 0
    hashes = splitmix64(grid).view(np.int64)
    word_mask = ~(grid >> 63).view(np.uint64)
    lengths = (np.uint16(grid) & _LENGTH_MASK) * is_word

    def sum_per_block(values: np.ndarray, is_high: np.ndarray) -> np.ndarray:
        sums = [
            (values * mask).sum(axis=0, dtype=values.dtype)
            for mask in (~is_high, is_high)
        ]
        return np.add.reduceat(np.int64(sums), column_offsets[:-1], axis=1).T

    fingerprints = np.empty((len(n_words), -(-n_blocks // 2), 8), np.uint8)
    for pair in range(fingerprints.shape[1]):
        block_selectors = (hashes << 63 - min(pair, 63) >> 63).view(np.uint64)
        is_high = block_selectors != 0
        use_all_words = sum_per_block(lengths, is_high) < _MIN_LETTERS
        n_votes = np.where(
            use_all_words,
            n_words[:, None],
            sum_per_block(is_word.view(np.uint8), is_high),
        )
        vote_mask = (
            block_selectors ^ _HALF_MASKS[0]
            | np.repeat(use_all_words @ _HALF_MASKS, n_columns)
        ) & word_mask
        bit_counts = _count_bits(splitmix64(hashes + pair) & vote_mask, column_offsets)
        is_set = (
            bit_counts.reshape(len(n_words), 2, 32) > np.int32(n_votes // 2)[:, :, None]
        )
        fingerprints[:, pair] = np.packbits(is_set).reshape(-1, 8)
    return fingerprints.view(np.int32).reshape(len(n_words), 2 * fingerprints.shape[1])[
        :, :n_blocks
    ]


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word features and per-text offsets for texts that contain words.

    A few phrases, sampled by hash, are included as features. They have little effect on short
    texts, but distinguish long ones that use the same vocabulary.
    """
    phrases = words.hash_words.windows(_PHRASE_WORDS)
    text_indices = get_parent_indices(words.offsets)
    sampled = np.flatnonzero(phrases < (1 << 64) // _WORDS_PER_PHRASE)
    sampled = sampled[
        text_indices[sampled] == text_indices[sampled + _PHRASE_WORDS - 1]
    ]
    text_indices = np.append(text_indices, text_indices[sampled])
    features = np.append(words.hashes, phrases[sampled]).view(np.int64)
    features &= _FEATURE_MASK ^ _LENGTH_MASK
    features[: len(words.starts)] |= np.minimum(words.ends - words.starts, _LENGTH_MASK)
    distinct, _ = count_values(text_indices * (_FEATURE_MASK + 1) + features)
    return distinct & _FEATURE_MASK, run_bounds(distinct & ~_FEATURE_MASK)


def _count_bits(grid: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count set bits at each of the 64 positions, lowest first, for each run of columns.

    Within a column, one addition updates 16 nibble counters. Across columns, it updates eight byte
    counters, for as many columns as fit without overflow.
    """
    nibbles = np.stack(
        [(grid >> bit & _LOWEST_BIT_OF_NIBBLES).sum(axis=0) for bit in range(4)]
    )
    n_segments = -(-np.diff(bounds) // _COLUMNS_PER_BYTE)
    segment_starts = (
        np.repeat(bounds[:-1], n_segments) + ranges(0, n_segments) * _COLUMNS_PER_BYTE
    )
    sums = np.add.reduceat(
        np.concatenate([nibbles, nibbles >> 4]) & _LOW_NIBBLES, segment_starts, axis=1
    )
    counts = np.stack([row.view(np.uint8) for row in sums], axis=1).reshape(
        len(segment_starts), 64
    )
    first_segments = np.cumsum(n_segments) - n_segments
    totals = counts[first_segments].astype(np.int32)
    for run in np.flatnonzero(n_segments > 1):
        totals[run] = counts[first_segments[run] :][: n_segments[run]].sum(axis=0)
    return totals
