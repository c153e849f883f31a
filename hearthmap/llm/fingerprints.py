"""Bottom-k document fingerprints, implemented with built-in Spark functions only.

A sketch is the k smallest distinct hashes of a text's word shingles, in ascending order (Broder,
1997; Beyer et al., 2007). It is a uniform sample of the shingles. The sketch of a union is the
bottom k of its parts' sketches, so sketches can be merged, e.g. from documents to sources. Estimates
are exact below k shingles, and otherwise have a standard error of at most about 1 / sqrt(k).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmap.errors import require_count
from hearthmap.functions import sql
from hearthmap.llm.corpus import select_keyed_text

_HASH_RANGE = 2.0**63
_HEX_DIGITS = 16


@dataclass(frozen=True)
class BottomKSketcher:
    """Column expressions for sketches of `k` hashes over shingles of `shingle_words` words.

    Text is lowercased and split on whitespace. A text with too few words forms a single shingle.
    Null, empty or blank text produces the empty sketch, which is similar only to itself.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        require_count("k", self.k, 2)
        require_count("shingle_words", self.shingle_words, 1)

    def documents(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `sketch` and estimated `n_shingles` for each row, without a shuffle."""
        sketches = select_keyed_text(docs, id_column, text_column).select(
            "doc_id", self.sketch(F.col("text")).alias("sketch")
        )
        return sketches.withColumn("n_shingles", self.distinct_count(F.col("sketch")))

    def merge_groups(
        self, sketches: DataFrame, keys: Sequence[str], sketch_column: str = "sketch"
    ) -> DataFrame:
        """Group by `keys` and merge each group's sketches; null keys are grouped like any other.

        Each task emits at most k hashes per group, regardless of the group's size.
        """
        group_key = F.struct(*sql.names(keys)).alias("group")
        hash_rank = F.row_number().over(
            Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
        )
        return (
            sketches.select(
                group_key, F.explode_outer(sql.name(sketch_column)).alias("hash")
            )
            .distinct()
            .withColumn("turn", hash_rank)
            .filter(F.col("turn") <= self.k)
            .groupBy("group")
            .agg(F.sort_array(F.collect_list("hash")).alias("merged"))
            .select("group.*", F.col("merged").alias(sketch_column))
        )

    def sketch(self, text: Column) -> Column:
        """Compute the bottom-k sketch of a text column."""

        def hash_shingles(words: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                shingle = (
                    F.get(words, start + offset) for offset in range(self.shingle_words)
                )
                return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

            starts = F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            )
            return F.when(
                F.size(words) > 0, F.transform(starts, hash_shingle_at)
            ).otherwise(F.array())

        words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
        return self._bottom(_bind(words, hash_shingles))

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of their union, ignoring nulls.

        If chunks of a text overlap by `shingle_words - 1` words, this gives the full text's sketch.
        """
        return self._bottom(F.flatten(F.array_compact(F.array(*sketches))))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of the merged sketch found in both inputs."""
        intersection = F.array_intersect(left, right)
        union = self.merge(left, right)
        jaccard = F.try_divide(
            F.size(F.array_intersect(union, intersection)), F.size(union)
        )
        return F.coalesce(jaccard, F.lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of the shingles in `query` that also occur in `reference`.

        Returns 1 for an empty query, and null if `reference` is so much larger that all hashes in
        its sketch are below the query's smallest hash.
        """
        comparable = F.when(F.size(reference) < self.k, query).otherwise(
            F.filter(query, lambda value: value <= F.get(reference, self.k - 1))
        )
        fraction = F.try_divide(
            F.size(F.array_intersect(query, reference)), F.size(comparable)
        )
        return F.when(F.size(query) == 0, 1.0).otherwise(fraction)

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash (KMV estimator)."""
        estimate = F.lit((self.k - 1) * _HASH_RANGE) / F.get(sketch, self.k - 1)
        return F.coalesce(estimate, F.size(sketch).cast("double"))

    def _bottom(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)


def to_hex(sketch: Column) -> Column:
    """Serialize a sketch to a hex string with 16 digits per hash."""
    hex_hashes = F.transform(
        sketch, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")
    )
    return F.array_join(hex_hashes, "")


def from_hex(text: Column) -> Column:
    """Parse a sketch from a hex string produced by `to_hex`."""
    hex_hashes = F.regexp_extract_all(text, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda reads it for every element."""
    return F.transform(F.array(value), func)[0]
