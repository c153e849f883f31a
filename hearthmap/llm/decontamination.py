"""Detect benchmark items in a corpus, even when their sentences are reordered or edited.

Documents and items are joined on seeds (hashed word n-grams). The seeds a pair shares give an upper
bound on how much of the item the document can cover. Candidate pairs that may reach the threshold
are verified with greedy string tiling, which repeatedly marks the longest common run of unmarked
words as a tile. Tiles may appear in any order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.errors import SettingsError, require_count
from hearthmap.llm.arrays import (
    to_list_array,
    get_parent_indices,
    rebatch_by_bytes,
    slice_by_bytes,
)
from hearthmap.llm.corpus import Sieve, nest_rows_with_key, fetch, select_keyed_text
from hearthmap.llm.tiling import greedy_tiles
from hearthmap.llm.words import Words
from hearthmap.sources.scratch import Workspace, stage

_TILE_FIELDS = ("start", "end", "item_word", "n_words")


@dataclass(frozen=True)
class Decontaminator:
    """Flags a document if tiles of at least `min_match` words cover `threshold` of an item's words.

    Words are case-insensitive runs of letters and digits, so punctuation and spacing are ignored.
    Items that are null or shorter than `min_match` words never match, nor do null or empty
    documents. Duplicate items count once. With a low threshold, `min_words` filters out spurious
    matches: the tiles must also cover that many words, or all of a shorter item. If `long_tile` is
    set, a single tile of at least that many words flags a document regardless of coverage.

    Seeds that occur in more than `stock_items` items, such as those from a question template, are
    excluded from the join unless they can reach the threshold on their own. This does not affect
    results, and prevents boilerplate from pairing every document with every item.
    """

    threshold: float = 0.5
    min_match: int = 4
    min_words: int = 0
    stock_items: int = 8
    long_tile: int | None = None

    def __post_init__(self):
        require_count("min_match", self.min_match, 1)
        if self.long_tile is not None:
            require_count("long_tile", self.long_tile, self.min_match)
        if not 0 < self.threshold <= 1:
            raise SettingsError("threshold must be within (0, 1]")

    def matches(
        self,
        docs: DataFrame,
        items: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return `doc_id`, `row_key`, `item_id`, `coverage` and `tiles` per document-item match.

        `items` must have `item_id` and `text` columns. Each tile holds its `start` and `end` code
        point offsets in the document, the index of its first word in the item, and its word count.
        Tiles are ordered longest first.
        """
        texts = select_keyed_text(docs, id_column, text_column)
        tile_ddl = ", ".join(f"{field}: long" for field in _TILE_FIELDS)
        # Marked nondeterministic only to stop Catalyst from duplicating the call in the filter.
        tile_udf = F.arrow_udf(
            self._tile, f"array<struct<{tile_ddl}>>"
        ).asNondeterministic()
        max_tile_words = F.array_max("tiles.n_words")
        with Workspace(docs.sparkSession) as workspace:
            items = workspace.stage(self._with_seeds(items))
            candidates = workspace.stage(
                self._candidates(texts, self._seed_index(items, workspace))
            )
            return stage(
                fetch(texts, candidates, "row_key")
                .join(items.drop("seeds"), "item_key")
                .withColumn("tiles", tile_udf("text", "item_text"))
                .withColumn(
                    "covered",
                    F.expr("aggregate(tiles.n_words, 0L, (sum, n) -> sum + n)"),
                )
                .filter(
                    F.expr("covered >= needed")
                    | (max_tile_words >= F.lit(self.long_tile))
                )
                .withColumn("coverage", F.expr("covered / n_words"))
                .select("doc_id", "row_key", "item_id", "coverage", "tiles")
            )

    def report(
        self,
        docs: DataFrame,
        items: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return `doc_id`, `contaminated`, `n_items` and the highest-coverage match for each row.

        Ties are broken by the smallest `item_id`. Clean rows have coverage 0, no item and no tiles.
        """
        ranked_match = F.struct(
            (-F.col("coverage")).alias("rank"), "item_id", "coverage", "tiles"
        )
        best_matches = (
            self.matches(docs, items, id_column, text_column)
            .groupBy("row_key")
            .agg(F.count("*").alias("n_items"), F.min(ranked_match).alias("best"))
        )
        return (
            select_keyed_text(docs, id_column, text_column)
            .join(best_matches, "row_key", "left")
            .selectExpr(
                "doc_id",
                "best IS NOT NULL AS contaminated",
                "coalesce(n_items, 0) AS n_items",
                "best.item_id",
                "coalesce(best.coverage, 0D) AS coverage",
                "coalesce(best.tiles, array()) AS tiles",
            )
        )

    def drop(
        self,
        docs: DataFrame,
        items: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return the rows of `docs` that are not contaminated."""
        contaminated_keys = self.matches(docs, items, id_column, text_column).select(
            "row_key"
        )
        keyed_docs = nest_rows_with_key(docs, id_column, text_column)
        return keyed_docs.join(contaminated_keys, "row_key", "left_anti").select(
            "row.*"
        )

    def _with_seeds(self, items: DataFrame) -> DataFrame:
        @F.arrow_udf("array<long>")
        def compute_seeds(texts: pa.Array) -> pa.Array:
            word_batches = (
                Words.of(texts[row_slice].to_pylist())
                for row_slice in slice_by_bytes(texts)
            )
            ngram_batches = (words.grams(self.min_match) for words in word_batches)
            return pa.concat_arrays(
                to_list_array(offsets, ngrams.view(np.int64))
                for ngrams, offsets in ngram_batches
            )

        threshold_words = F.ceil(F.col("n_words") * self.threshold - 1e-9)
        return (
            select_keyed_text(items, "item_id", "text")
            .toDF("item_id", "item_key", "item_text")
            .dropDuplicates(["item_key"])
            .withColumn("seeds", compute_seeds("item_text"))
            .withColumn("n_words", F.size("seeds") + self.min_match - 1)
            .withColumn(
                "needed",
                F.greatest(threshold_words, F.least("n_words", F.lit(self.min_words))),
            )
        )

    def _seed_index(self, items: DataFrame, workspace: Workspace) -> DataFrame:
        """Index the seeds to join on, with the item words each covers and the required count."""
        required_words = F.least("needed", F.lit(self.long_tile)).alias("needed")
        seeds = items.select(
            "item_key", required_words, F.posexplode("seeds").alias("place", "seed")
        )
        frequent_seeds = workspace.stage(
            seeds.groupBy("seed")
            .agg((F.count_distinct("item_key") > self.stock_items).alias("is_stock"))
            .filter("is_stock")
        )
        word_positions = F.sequence("place", F.col("place") + self.min_match - 1)
        frequent_positions_expr = "collect_list(if(is_stock, words, NULL))"
        return workspace.stage(
            seeds.join(frequent_seeds, "seed", "left")
            .withColumn("words", word_positions)
            .groupBy("item_key", "needed")
            .agg(
                F.expr(
                    f"size(array_distinct(flatten({frequent_positions_expr})))"
                ).alias("n_stock"),
                F.collect_list(F.struct("seed", "words", "is_stock")).alias("seeds"),
            )
            .selectExpr("item_key", "needed", "n_stock", "inline(seeds)")
            .filter("is_stock IS NULL OR n_stock >= needed")
            .withColumn(
                "needed", F.expr("if(n_stock < needed, needed - n_stock, needed)")
            )
            .select("seed", "item_key", "words", "needed")
        )

    def _candidates(self, texts: DataFrame, seed_index: DataFrame) -> DataFrame:
        bloom_filter = Sieve.of(seed_index, "seed")

        def extract_candidate_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches):
                ngrams, offsets = Words.of(batch["text"].to_pylist()).grams(
                    self.min_match
                )
                keys = batch["row_key"].to_numpy()[get_parent_indices(offsets)]
                seeds = ngrams.view(np.int64)
                yield pa.record_batch({"row_key": keys, "seed": seeds}).filter(
                    bloom_filter.passes(seeds)
                )

        return (
            texts.select("row_key", "text")
            .mapInArrow(extract_candidate_seeds, "row_key long, seed long")
            .distinct()
            .join(seed_index, "seed")
            .groupBy("row_key", "item_key", "needed")
            .agg(
                F.expr("size(array_distinct(flatten(collect_list(words))))").alias(
                    "reach"
                )
            )
            .filter("reach >= needed")
            .select("row_key", "item_key")
        )

    def _tile(self, texts: pa.Array, item_texts: pa.Array) -> pa.Array:
        tiles = []
        for row_slice in slice_by_bytes(texts):
            doc_words, item_words = Words.of(texts[row_slice].to_pylist()), Words.of(
                item_texts[row_slice].to_pylist()
            )
            for row in range(row_slice.stop - row_slice.start):
                matches = greedy_tiles(
                    item_words.of_text(row), doc_words.of_text(row), self.min_match
                )
                row_tiles = [
                    (*doc_words.char_span(row, doc_start, doc_start + n), item_start, n)
                    for item_start, doc_start, n in matches
                ]
                tiles.append(row_tiles)
        return pa.array(
            tiles, pa.list_(pa.struct(dict.fromkeys(_TILE_FIELDS, pa.int64())))
        )
