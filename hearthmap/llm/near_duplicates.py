"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes independent minhashes for every hash table. Here each text gets m small
collections of minhashes, and every pair of collections forms one table's key (Andoni and Indyk,
2006), so m(m - 1)/2 tables need only m collections: 190 tables of 8 minhashes take 80 minhashes
instead of 1,520. A key can only match if both of its collections do, so keys are built only from
collections shared with another text. Candidates that share a key are then verified against their
full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.errors import SettingsError, require_count
from hearthmap.functions.hashing import splitmix64
from hearthmap.llm import linking
from hearthmap.llm.arrays import (
    to_list_array,
    get_parent_indices,
    ranges,
    matrix_to_list_array,
    run_bounds,
    slice_by_bytes,
    count_values,
)
from hearthmap.llm.components import find_component_roots
from hearthmap.llm.corpus import nest_rows_with_key, fetch, select_keyed_text
from hearthmap.llm.suffix_array import suffix_array
from hearthmap.llm.words import CharMap, Words
from hearthmap.sources.scratch import Workspace, stage

_ASCII_WHITESPACE = " \t\n\v\f\r"
_COLUMN_BATCH_SIZE = 1024
_ROUNDING_TOLERANCE = 1e-6

# Lowercase only A-Z and split only on ASCII whitespace. Add 1 so that NUL is not a separator.
_NORMALIZATION_MAP = CharMap(
    lambda char: (
        0
        if char in _ASCII_WHITESPACE
        else ord(char.lower() if char.isascii() else char) + 1
    )
)


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. Null, empty and blank texts have no shingles and never match.
    The number of collections, each of `collection_size` minhashes, is chosen so that the false
    negative rate for a pair exactly at the threshold is at most `miss_rate`. Verification rules
    out false positives. Exact duplicates, identified by a 64-bit hash, are processed only once.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    collection_size: int = 4
    miss_rate: float = 1e-5
    block_bytes: int = linking.BLOCK_BYTES

    def __post_init__(self):
        require_count("shingle_words", self.shingle_words, 1)
        require_count("collection_size", self.collection_size, 1)
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise SettingsError(
                "threshold must be within (0, 1] and miss_rate within (0, 1)"
            )

    @property
    def n_collections(self) -> int:
        """The minimum number of collections that meets `miss_rate`, given that two must match."""
        p_match = self.threshold**self.collection_size
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** (m - 1) * (1 - p_match + m * p_match) <= self.miss_rate
        )

    def groups(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

        `component_id` is the smallest id in the connected component, and the row with that id is
        marked as kept. It is null only if the component has no non-null id.
        """
        return self._with_first_member(docs, id_column, text_column).select(
            "doc_id",
            "n_shingles",
            F.col("first.doc_id").alias("component_id"),
            F.expr("doc_id <=> first.doc_id").alias("kept"),
        )

    def drop(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Deduplicate `docs`, keeping the row with the smallest id in each group."""
        members = self._with_first_member(docs, id_column, text_column)
        duplicates = members.filter("row_key != first.row_key").select("row_key")
        keyed_rows = nest_rows_with_key(docs, id_column, text_column).dropDuplicates(
            ["row_key"]
        )
        return keyed_rows.join(duplicates, "row_key", "left_anti").select("row.*")

    def _with_first_member(
        self, docs: DataFrame, id_column: str, text_column: str
    ) -> DataFrame:
        texts = select_keyed_text(docs, id_column, text_column).withColumn(
            "node", F.xxhash64("text")
        )
        signature_schema = "struct<n_shingles: long, collections: array<long>>"
        signature_udf = F.arrow_udf(self._sign, signature_schema)
        with Workspace(docs.sparkSession) as workspace:
            signatures = workspace.stage(
                texts.withColumn("signature", signature_udf("text")).select(
                    "doc_id", "row_key", "node", "signature.*"
                )
            )
            neighbourhoods = linking.neighbourhoods(
                _build_lsh_keys(signatures, workspace), workspace
            )
            candidates = fetch(texts.select("node", "text"), neighbourhoods, "node")
            roots = linking.find_verified_components(
                candidates,
                linking.make_per_cell_verifier(self._verify),
                workspace,
                self.block_bytes,
                self._screen,
            )
            members = workspace.stage(
                signatures.join(roots, "node", "left").selectExpr(
                    "n_shingles",
                    "if(n_shingles = 0, row_key, coalesce(root, node)) AS root",
                    "struct(doc_id IS NULL AS lacks_id, doc_id, row_key) AS member",
                )
            )
            representatives = workspace.stage(
                members.groupBy("root").agg(F.min("member").alias("first"))
            )
            return stage(
                members.join(representatives, "root").select(
                    "member.doc_id", "member.row_key", "n_shingles", "first"
                )
            )

    def _sign(self, texts: pa.Array) -> pa.Array:
        signatures = []
        for rows in slice_by_bytes(texts):
            words = Words.of(texts[rows].to_pylist(), _NORMALIZATION_MAP)
            shingles, offsets = words.shingles(self.shingle_words)
            sizes = [
                len(count_values(hashes)[0])
                for hashes in np.split(shingles, offsets[1:-1])
            ]
            keys = minhash_collections(
                shingles, offsets, self.n_collections, self.collection_size
            )
            columns = {
                "n_shingles": pa.array(sizes, pa.int64()),
                "collections": matrix_to_list_array(keys),
            }
            signatures.append(pa.record_batch(columns).to_struct_array())
        return pa.concat_arrays(signatures)

    def _screen(self, members: DataFrame, workspace: Workspace) -> DataFrame:
        """Prune texts with too many unshared shingles to reach the threshold with any neighbour.

        This eliminates, in linear time, large groups of texts that only quote the same passage.
        """

        @F.arrow_udf("array<long>")
        def hash_shingles(texts: pa.Array) -> pa.Array:
            word_batches = (
                Words.of(texts[rows].to_pylist(), _NORMALIZATION_MAP)
                for rows in slice_by_bytes(texts)
            )
            shingle_batches = (
                words.shingles(self.shingle_words) for words in word_batches
            )
            return pa.concat_arrays(
                to_list_array(offsets, hashes.view(np.int64))
                for hashes, offsets in shingle_batches
            )

        shingle_sets = members.select(
            "hood", "node", F.array_distinct(hash_shingles("text")).alias("shingles")
        )
        unshared = (
            shingle_sets.selectExpr(
                "hood", "node", "explode_outer(shingles) AS shingle"
            )
            .groupBy("hood", "shingle")
            .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
            .filter("holders = 1")
            .selectExpr("hood", "node", "0 AS size", "1 AS own")
        )
        counts = workspace.stage(
            unshared.union(
                shingle_sets.selectExpr("hood", "node", "size(shingles)", "0")
            )
            .groupBy("hood", "node")
            .agg(F.sum("size").alias("size"), F.expr("sum(size - own)").alias("shared"))
            .filter(
                F.col("shared") >= F.col("size") * self.threshold - _ROUNDING_TOLERANCE
            )
        )
        min_sizes = workspace.stage(
            counts.groupBy("hood").agg(F.min("size").alias("smallest"))
        )
        min_union_size = F.col("size") + F.col("smallest") - F.col("shared")
        return (
            counts.join(min_sizes, "hood")
            .filter(
                F.col("shared") >= min_union_size * self.threshold - _ROUNDING_TOLERANCE
            )
            .selectExpr("hood", "node", "1 - shared / size AS oddness")
        )

    def _verify(self, block: pa.RecordBatch) -> np.ndarray:
        sizes, intersection = _count_shingle_overlaps(block["text"], self.shingle_words)
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        union = sizes[:, None] + sizes - intersection
        is_match = np.triu(
            intersection * threshold.denominator >= union * threshold.numerator, 1
        )
        return find_component_roots(len(block), *np.nonzero(is_match))


def minhash_collections(
    shingles: np.ndarray, offsets: np.ndarray, n_collections: int, size: int
) -> np.ndarray:
    """Return an int64 hash per text and collection of `size` minhashes, or 0 without shingles."""
    has_shingles = np.diff(offsets) > 0
    starts = offsets[:-1][has_shingles]
    values = shingles.astype(np.uint32)
    factors = splitmix64(np.arange(n_collections * size)).astype(np.uint32) | np.uint32(
        1
    )
    minhashes = np.array(
        [np.minimum.reduceat(values * factor, starts) for factor in factors]
    )
    digests = splitmix64(np.arange(n_collections))[:, None]
    for minhash_slice in minhashes.reshape(size, n_collections, len(starts)):
        digests = splitmix64(digests + minhash_slice)
    collections = np.zeros((len(has_shingles), n_collections), np.int64)
    collections[has_shingles] = digests.T.view(np.int64)
    return collections


def _build_lsh_keys(signatures: DataFrame, workspace: Workspace) -> DataFrame:
    """Build one `key` per `node` for each pair of its collections that occur in other texts."""
    distinct_signatures = signatures.filter("n_shingles > 0").dropDuplicates(["node"])
    collections = distinct_signatures.select("node", F.col("collections").alias("keys"))
    shared_collections = workspace.stage(
        linking.find_shared_key_postings(collections, workspace)
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("key")).alias("shared"))
        .filter("size(shared) > 1")
    )
    return (
        shared_collections.selectExpr(
            "node", "shared", "posexplode(shared) AS (place, first)"
        )
        .selectExpr(
            "node", "first", "explode(slice(shared, place + 2, size(shared))) AS second"
        )
        .select("node", F.xxhash64("first", "second").alias("key"))
    )


def _count_shingle_overlaps(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle set sizes and pairwise intersection sizes (valid off the diagonal only)."""
    shingle_ids, text_ids = np.divmod(_shingle_occurrences(texts, width), len(texts))
    bounds = run_bounds(shingle_ids)
    # Group shingles with identical posting lists, so a shared passage becomes one weighted column.
    posting_hashes = np.add.reduceat(splitmix64(text_ids), bounds[:-1])
    shared = np.flatnonzero(np.diff(bounds) > 1)
    _, first_indices, weights = np.unique(
        posting_hashes[shared], return_index=True, return_counts=True
    )
    starts = bounds[shared[first_indices]]
    lengths = np.diff(bounds)[shared[first_indices]]
    intersection = np.zeros((len(texts), len(texts)))
    for batch_start in range(0, len(weights), _COLUMN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros((len(texts), len(weights[batch])))
        columns = np.repeat(np.arange(incidence.shape[1]), lengths[batch])
        incidence[text_ids[ranges(starts[batch], lengths[batch])], columns] = 1
        intersection += (incidence * weights[batch]) @ incidence.T
    return np.bincount(text_ids, minlength=len(texts)), intersection


def _shingle_occurrences(texts: pa.Array, width: int) -> np.ndarray:
    """Return the sorted distinct values of `shingle_id * len(texts) + text_id`.

    Shingle ids come from exact word comparison rather than hashing.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    counts = pc.list_value_length(words).to_numpy().astype(np.int64)
    # Pad each text so that a short text still yields one full shingle.
    starts = np.cumsum(counts + width) - counts - width
    tokens = np.full(counts.sum() + width * len(texts), -1)
    tokens[ranges(starts, counts)] = (
        words.flatten().dictionary_encode().indices.to_numpy()
    )
    order, intervals = suffix_array(tokens, width)
    shingle_ids = np.empty_like(order)
    shingle_ids[order] = get_parent_indices(intervals)
    n_shingles = np.maximum(counts - width + 1, 1)
    text_ids = np.repeat(np.arange(len(texts)), n_shingles)
    return count_values(
        shingle_ids[ranges(starts, n_shingles)] * len(texts) + text_ids
    )[0]
